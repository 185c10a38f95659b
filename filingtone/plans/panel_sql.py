"""DuckDB SQL equivalents of the panel queries."""

from filingtone.layout import COMPANY_IDS, FIGURES, RATIOS
from filingtone.plans.shared_sql import cik, expand_template

_IDS = ", ".join(COMPANY_IDS)
_PANEL_WITH_CIK = (
    f"SELECT *, {cik('cik_extracted')} AS cik FROM company_panel WHERE cik IS NOT NULL"
)

EXPORT_CELLS_SQL = rf"""
SELECT *, try_cast(regexp_extract(variable, '\d{{4}}') AS INTEGER) AS year,
       trim(regexp_replace(variable, '\d{{4}}', '', 'g'), '_') AS data_type,
       CASE WHEN regexp_full_match(cell, ' *-?\d+(\.\d+)? *') THEN cell::DOUBLE END AS amount
FROM (SELECT *, {cik("cik_extracted")} AS cik FROM wide_financials WHERE cik IS NOT NULL)
     UNPIVOT INCLUDE NULLS (cell FOR variable IN (COLUMNS(* EXCLUDE (row_id, cik_extracted, cik, {_IDS}))))
JOIN (SELECT column_name AS variable, row_number() OVER () AS place FROM (DESCRIBE wide_financials))
     USING (variable)"""

MELT_FINANCIALS_SQL = f"SELECT row_id, variable, cik, year, data_type, cell, amount FROM ({EXPORT_CELLS_SQL})"

FIRST_CELLS_SQL = f"""
SELECT cik, {_IDS}, year, {expand_template("first(cell ORDER BY place, row_id) FILTER (data_type = '@') AS @", FIGURES)}
FROM ({EXPORT_CELLS_SQL}) WHERE {expand_template("@ IS NOT NULL", [*COMPANY_IDS, "year", "cell"], " AND ")}
GROUP BY cik, {_IDS}, year"""

PIVOT_FIRST_SQL = f"""
SELECT cik, year AS fiscal_year,
       {expand_template("first(amount ORDER BY place, row_id) FILTER (data_type = '@') AS @", FIGURES)}
FROM ({EXPORT_CELLS_SQL}) WHERE year IS NOT NULL AND amount IS NOT NULL GROUP BY cik, year"""

PANEL_CSV_LOAD_SQL = f"""
SELECT * REPLACE ({expand_template("nullif(@, '') AS @", ["cik_extracted", *COMPANY_IDS[:3]])}) FROM company_panel"""

PANEL_FIRST_ROWS_SQL = f"""
SELECT cik, fiscal_year, row_id, {_IDS}, {", ".join(FIGURES)}, count(*) OVER pair AS n_rows
FROM ({_PANEL_WITH_CIK}) WHERE fiscal_year IS NOT NULL
WINDOW pair AS (PARTITION BY cik, fiscal_year) QUALIFY row_id = min(row_id) OVER pair"""

PANEL_EXCLUSION_FLAGS_SQL = f"""
SELECT cik, fiscal_year, row_id, ultimo_anno_disp - 1 AS year_before,
       NOT (EXISTS (FROM already_analyzed WHERE {cik("cik_code")} = cik)
            AND fiscal_year IS NOT DISTINCT FROM ultimo_anno_disp - 1) AS run_analysis
FROM ({PANEL_FIRST_ROWS_SQL})"""

COMPANY_YEAR_WORKLIST_SQL = f"""
WITH keyed AS ({_PANEL_WITH_CIK}),
companies AS (SELECT cik, (row_number() OVER (ORDER BY min(row_id)) - 1) // 200 AS batch
              FROM keyed GROUP BY cik),
years AS (SELECT DISTINCT fiscal_year AS year FROM keyed WHERE fiscal_year IS NOT NULL)
SELECT cik, year, EXISTS (FROM keyed k WHERE k.cik = c.cik AND fiscal_year = year) AS in_panel,
       make_date(year, 1, 1) AS date_start, make_date(year, 12, 31) AS date_end, batch
FROM companies c, years"""

PANEL_UPSERT_SQL = f"""
SELECT cik, fiscal_year, {expand_template("coalesce(d.@, s.@) AS @", FIGURES)},
       CASE WHEN d.cik IS NULL THEN 'stored' WHEN s.cik IS NULL THEN 'delivered' ELSE 'both' END AS origin
FROM ({PANEL_FIRST_ROWS_SQL}) s FULL JOIN ({PIVOT_FIRST_SQL}) d USING (cik, fiscal_year)"""

PANEL_UNIT_ERRORS_SQL = f"""
WITH figures AS (
    SELECT cik, fiscal_year, metric, value
    FROM ({PANEL_FIRST_ROWS_SQL}) UNPIVOT (value FOR metric IN ({", ".join(FIGURES)}))
    WHERE metric NOT IN ('ebit', 'utile_netto') AND isfinite(value) AND value > 0)
FROM figures
JOIN (SELECT cik, metric, median(value) AS usual, count(*) AS n_years FROM figures GROUP BY ALL) USING (cik, metric)
WHERE n_years >= 3 AND greatest(value, usual) > 100 * least(value, usual)"""


def _ratio(numerator: str, denominator: str) -> str:
    is_valid = (
        f"isfinite({numerator}) AND isfinite({denominator}) AND {denominator} > 0"
    )
    return f"CASE WHEN {is_valid} THEN ({numerator}) / {denominator} END"


FINANCIAL_RATIOS_SQL = f"""
WITH firsts AS ({PANEL_FIRST_ROWS_SQL})
SELECT cik, fiscal_year, left(codice_nace, 2) AS industry,
       {_ratio("utile_netto", "totale_attivo")} AS roa,
       {_ratio("totale_debiti", "totale_attivo")} AS leverage,
       {_ratio("attivo_corrente", "passivo_corrente")} AS current_ratio,
       {_ratio("ricavi", "totale_attivo")} AS turnover,
       {_ratio("ricavi - previous", "previous")} AS revenue_growth
FROM firsts LEFT JOIN (SELECT cik, fiscal_year + 1 AS fiscal_year, ricavi AS previous FROM firsts)
     USING (cik, fiscal_year)"""

INDUSTRY_ADJUSTED_RATIOS_SQL = f"""
WITH clipped_values AS (
    SELECT cik, fiscal_year, ratio, industry,
           least(greatest(v, quantile_cont(v, 0.01) OVER year), quantile_cont(v, 0.99) OVER year) AS clipped
    FROM ({FINANCIAL_RATIOS_SQL}) UNPIVOT (v FOR ratio IN ({", ".join(RATIOS)}))
    WINDOW year AS (PARTITION BY ratio, fiscal_year))
SELECT *, count(*) OVER peers AS n_peers, rank() OVER (peers ORDER BY clipped) - 1 AS peers_below,
       median(clipped) OVER peers AS peer_median, clipped - median(clipped) OVER peers AS adjusted
FROM clipped_values WINDOW peers AS (PARTITION BY ratio, fiscal_year, industry)"""
