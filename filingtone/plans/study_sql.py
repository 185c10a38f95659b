"""The study queries in DuckDB SQL."""

from filingtone.layout import CATEGORIES, METRICS, RATIOS
from filingtone.plans.panel_sql import FINANCIAL_RATIOS_SQL, PANEL_FIRST_ROWS_SQL
from filingtone.plans.results_sql import LATEST_RESULTS_SQL, unpivot_metrics
from filingtone.plans.shared_sql import KEYED_CASES_SQL, days_to_case, expand_template

RESEARCH_DATASET_SQL = f"""
WITH filings AS (
    SELECT cik, filing_date, sum(word_count)::BIGINT AS word_count,
           {expand_template("sum(@ * word_count) / sum(word_count) FILTER (@ IS NOT NULL) AS @", CATEGORIES)}
    FROM ({LATEST_RESULTS_SQL}) GROUP BY cik, filing_date)
SELECT *, coalesce(days_to_case <= 730, false) AS failed
FROM (SELECT f.*, fiscal_year, industry, {", ".join(RATIOS)}, {days_to_case("f")} AS days_to_case
      FROM filings f ASOF LEFT JOIN ({FINANCIAL_RATIOS_SQL}) r
           ON f.cik = r.cik AND year(filing_date) > fiscal_year)"""

TONE_BY_INDUSTRY_YEAR_SQL = f"""
SELECT ['industry_year', 'industry', 'year', 'total'][grouping(industry, year) + 1] AS level, industry, year,
       count(*) AS n_filings, count(DISTINCT cik) AS n_companies, avg(failed::INTEGER) AS failed_share,
       avg(negative) AS mean_negative, stddev_samp(negative) AS sd_negative,
       median(negative) AS median_negative
FROM (SELECT * REPLACE (coalesce(industry, 'unknown') AS industry), year(filing_date)::INTEGER AS year
      FROM ({RESEARCH_DATASET_SQL}))
GROUP BY CUBE (industry, year) HAVING count(*) > 0"""

TONE_CHANGES_SQL = f"""
SELECT cik, filing_date, section_name, lag(filing_date) OVER history AS previous_date,
       {expand_template("@ - lag(@) OVER history AS @_change", ["negative", "uncertainty", "litigious"])},
       word_count / lag(word_count) OVER history AS length_ratio,
       avg(negative) OVER (history ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS trailing_negative
FROM ({LATEST_RESULTS_SQL}) WINDOW history AS (PARTITION BY cik, section_name ORDER BY filing_date)"""

_RESULTS_WITH_DAYS_TO_CASE = (
    f"SELECT *, {days_to_case('r')} AS days_to_case FROM ({LATEST_RESULTS_SQL}) r"
)

TONE_BEFORE_BANKRUPTCY_SQL = f"""
WITH toned AS (SELECT *, year(filing_date) AS year FROM ({_RESULTS_WITH_DAYS_TO_CASE}) WHERE negative IS NOT NULL),
benchmarks AS (SELECT section_name, year, avg(negative) AS benchmark
               FROM toned ANTI JOIN ({KEYED_CASES_SQL}) USING (cik) GROUP BY ALL)
SELECT section_name, ceil(days_to_case / 365)::INTEGER AS years_before, count(*) AS n_filings,
       count(DISTINCT cik) AS n_companies, avg(negative) AS mean_negative, avg(benchmark) AS sound_negative
FROM toned LEFT JOIN benchmarks USING (section_name, year) WHERE days_to_case IS NOT NULL GROUP BY ALL"""

SURVIVAL_BY_TONE_SQL = f"""
WITH entries AS (
    SELECT *, (SELECT max(date_filed) FROM bankruptcy_cases) - filing_date AS days_to_end
    FROM ({_RESULTS_WITH_DAYS_TO_CASE}) WHERE section_name = 'item7' AND negative IS NOT NULL
    QUALIFY filing_date = min(filing_date) OVER (PARTITION BY cik)),
spells AS (
    SELECT if(negative > median(negative) OVER (), 'high', 'low') AS tone_group, days_to_case,
           coalesce(days_to_case, days_to_end)::INTEGER AS days
    FROM entries WHERE days_to_end > 0),
steps AS (
    SELECT tone_group, days,
           (SELECT count(*) FROM spells o WHERE o.tone_group = s.tone_group AND o.days >= s.days) AS at_risk,
           count(*) AS failures
    FROM spells s WHERE days_to_case IS NOT NULL GROUP BY tone_group, days)
SELECT *, product(1 - failures / at_risk) OVER (PARTITION BY tone_group ORDER BY days) AS survival
FROM steps"""

MATCHED_CONTROLS_SQL = f"""
WITH sized AS (SELECT cik, fiscal_year, left(codice_nace, 2) AS industry, totale_attivo AS assets
               FROM ({PANEL_FIRST_ROWS_SQL}) WHERE industry IS NOT NULL AND isfinite(assets) AND assets > 0),
listed AS (SELECT cik, min(date_filed) AS date_filed FROM ({KEYED_CASES_SQL}) GROUP BY cik),
base AS (FROM sized JOIN listed USING (cik) WHERE fiscal_year < year(date_filed)
         QUALIFY fiscal_year = max(fiscal_year) OVER (PARTITION BY cik))
SELECT b.cik, date_filed, fiscal_year, industry, b.assets, c.cik AS control_cik, c.assets AS control_assets
FROM base b LEFT JOIN (FROM sized ANTI JOIN listed USING (cik)) c USING (fiscal_year, industry)
QUALIFY row_number() OVER (PARTITION BY b.cik ORDER BY abs(b.assets - c.assets), c.cik::BIGINT) = 1"""

_COMPLETE_RESULTS = f"FROM ({LATEST_RESULTS_SQL}) WHERE {expand_template('isfinite(@::DOUBLE)', METRICS, ' AND ')}"

FEATURE_CORRELATIONS_SQL = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY section_name, metric ORDER BY v)
              + (count(*) OVER (PARTITION BY section_name, metric, v) - 1) / 2 AS place
    FROM ({unpivot_metrics(_COMPLETE_RESULTS)}))
SELECT section_name, a.metric AS metric_a, b.metric AS metric_b, count(*) AS n,
       CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS pearson,
       CASE WHEN pearson IS NOT NULL THEN corr(a.place, b.place) END AS spearman
FROM ranked a JOIN ranked b USING (cik, filing_date, section_name) WHERE a.metric < b.metric
GROUP BY section_name, a.metric, b.metric"""

PREDICTOR_RANKING_SQL = f"""
WITH ranked AS (
    SELECT section_name, metric, v, coalesce(days_to_case <= 730, false) AS failing,
           rank() OVER (PARTITION BY section_name, metric ORDER BY v)
           + (count(*) OVER (PARTITION BY section_name, metric, v) - 1) / 2 AS place
    FROM ({unpivot_metrics(_RESULTS_WITH_DAYS_TO_CASE)}))
SELECT section_name, metric, count(*) FILTER (failing) AS n_failing, count(*) FILTER (NOT failing) AS n_other,
       avg(v) FILTER (failing) AS mean_failing, avg(v) FILTER (NOT failing) AS mean_other,
       (avg(place) FILTER (failing) - (n_failing + 1) / 2) / nullif(n_other, 0) AS auc
FROM ranked GROUP BY section_name, metric"""
