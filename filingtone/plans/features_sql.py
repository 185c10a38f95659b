"""DuckDB SQL equivalents of the feature scoring queries."""

from filingtone.layout import CATEGORIES, LABELS, METRICS, MODELS, SECTIONS
from filingtone.plans.companies_sql import RESOLVED_CASES_SQL, RESOLVED_FINANCIALS_SQL
from filingtone.plans.filings_sql import DOWNLOAD_SECTIONS_SQL, READABLE_REPORTS_SQL
from filingtone.plans.panel_sql import (
    COMPANY_YEAR_WORKLIST_SQL,
    PANEL_EXCLUSION_FLAGS_SQL,
)
from filingtone.plans.shared_sql import expand_template, sql_literals, syllables
from filingtone.plans.text_sql import (
    CURRENT_SECTIONS_SQL,
    WORD_FLAGS_SQL,
    explode_tokens_sql,
)

_METRIC_COLUMNS = ", ".join(METRICS)


def _build_scoring_ctes(sections_sql: str, keys: str) -> str:
    """Build the ``verdicts``, ``chunks`` and ``scored`` CTEs over a query that returns section texts."""
    return f"""
WITH occurrences AS ({explode_tokens_sql(sections_sql)}),
label_values AS (
    SELECT {keys}, chunk_id, model_name, count(*) AS n_tokens,
           {expand_template("coalesce(sum(w_@), 0) / count(*) AS v_@", LABELS)}
    FROM (SELECT *, unnest([{sql_literals(MODELS)}]) AS model_name FROM occurrences)
    LEFT JOIN tone_weights USING (model_name, token) GROUP BY {keys}, chunk_id, model_name),
verdicts AS (
    SELECT *, {expand_template("exp(v_@) / (exp(v_negative) + exp(v_neutral) + exp(v_positive)) AS p_@", LABELS)},
           CASE WHEN v_negative >= greatest(v_neutral, v_positive) THEN 'negative'
                WHEN v_neutral >= v_positive THEN 'neutral' ELSE 'positive' END AS label,
           greatest(p_negative, p_neutral, p_positive) AS score
    FROM label_values),
chunks AS (
    FROM (SELECT {keys}, chunk_id, count(*) AS word_count,
                 (sum(length(token) + 1) - 1) / count(*) AS avg_word_length,
                 206.835 - 1.015 * count(*) - 84.6 * avg({syllables("token")}) AS reading_ease,
                 {expand_template("coalesce(sum(@), 0)::DOUBLE AS @", CATEGORIES)}
          FROM occurrences LEFT JOIN ({WORD_FLAGS_SQL}) USING (token) GROUP BY {keys}, chunk_id)
    JOIN (SELECT {keys}, chunk_id, {expand_template("max(score) FILTER (model_name = '@') AS @_score", MODELS)},
                 {expand_template("max(label) FILTER (model_name = '@') AS @_label", MODELS)}
          FROM verdicts GROUP BY {keys}, chunk_id) USING ({keys}, chunk_id)),
scored AS (
    SELECT {keys}, sum(word_count)::BIGINT AS word_count, {expand_template("avg(@) AS @", METRICS[1:5])},
           {expand_template("sum(@) / sum(word_count) AS @", CATEGORIES)}
    FROM chunks GROUP BY {keys})"""


_DELIVERED_SCORING_CTES = _build_scoring_ctes(
    "FROM section_texts", "section_id, cik, filing_date, section_name"
)

CHUNK_MODEL_SCORES_SQL = f"""{_DELIVERED_SCORING_CTES}
SELECT section_id, chunk_id, model_name, label, score, p_negative, p_neutral, p_positive FROM verdicts"""

SIGNED_MODEL_TONE_SQL = f"""{_DELIVERED_SCORING_CTES}
SELECT section_id, model_name, count(*) AS n_chunks, count(*) FILTER (label = 'negative') AS negative_chunks,
       count(*) FILTER (label = 'positive') AS positive_chunks,
       sum((p_positive - p_negative) * n_tokens) / sum(n_tokens) AS tone, max(p_negative) AS peak_negative
FROM verdicts GROUP BY section_id, model_name"""

CHUNK_FEATURES_SQL = f"{_DELIVERED_SCORING_CTES} SELECT section_id, chunk_id, {_METRIC_COLUMNS} FROM chunks"

SECTION_FEATURES_SQL = f"{_DELIVERED_SCORING_CTES} FROM scored"

MODEL_AGREEMENT_SQL = f"""{_build_scoring_ctes(CURRENT_SECTIONS_SQL, "section_id, section_name")}
SELECT section_name, finbert_label, polarity_label, count(*) AS n_chunks,
       count(*) / sum(count(*)) OVER (PARTITION BY section_name) AS share,
       {expand_template("sum(@) / sum(word_count) AS lexicon_@", ["negative", "positive"])}
FROM chunks GROUP BY section_name, finbert_label, polarity_label"""

_SIZE_AND_TONE_TEMPLATE = """max(word_count) FILTER (s.section_name = '@') AS @_word_count,
       max(negative) FILTER (s.section_name = '@') AS @_negative"""

WIDE_FILING_FEATURES_SQL = f"""
SELECT s.cik AS cik_code, accession_number, s.filing_date AS date, year(s.filing_date)::INTEGER AS year,
       {expand_template(_SIZE_AND_TONE_TEMPLATE, SECTIONS)}
FROM ({CURRENT_SECTIONS_SQL}) s LEFT JOIN ({SECTION_FEATURES_SQL}) USING (section_id) GROUP BY ALL"""

BATCHED_RESULT_SINK_SQL = f"""
SELECT 'sections_5_9_7_' || batch AS dataset, batch, count(DISTINCT cik_code) AS n_companies,
       count(*) AS n_filings, sum({expand_template("coalesce(@_word_count, 0)", SECTIONS, " + ")})::BIGINT AS total_words
FROM (SELECT *, (dense_rank() OVER (ORDER BY cik_code::BIGINT) - 1) // 200 AS batch
      FROM ({WIDE_FILING_FEATURES_SQL}))
GROUP BY batch"""

REPORT_FEATURES_SQL = f"""{_build_scoring_ctes(DOWNLOAD_SECTIONS_SQL, "download_id, section_name")}
SELECT cik AS cik_code, filing_date AS date, section_name, year(filing_date)::INTEGER AS year, {_METRIC_COLUMNS},
       accession_number, download_id
FROM (SELECT *, unnest([{sql_literals(SECTIONS)}]) AS section_name FROM ({READABLE_REPORTS_SQL}))
LEFT JOIN scored USING (download_id, section_name)"""

COMPANY_FEATURES_SQL = f"""
SELECT f.* EXCLUDE (accession_number, download_id) FROM ({REPORT_FEATURES_SQL}) f
JOIN ({COMPANY_YEAR_WORKLIST_SQL}) w ON w.cik = f.cik_code AND w.year = f.year"""

COMPANY_FEATURES_RESUMED_SQL = f"""
FROM ({COMPANY_FEATURES_SQL})
ANTI JOIN (FROM ({PANEL_EXCLUSION_FLAGS_SQL}) WHERE NOT run_analysis)
     ON cik = cik_code AND fiscal_year = year"""

SINGLE_COMPANY_FEATURES_SQL = f"""
SELECT * EXCLUDE (accession_number, download_id) FROM ({REPORT_FEATURES_SQL})
WHERE cik_code = '2900417' AND year = 2020"""

BANKRUPT_COHORT_FEATURES_SQL = rf"""
WITH financials AS ({RESOLVED_FINANCIALS_SQL}),
cases AS (FROM ({RESOLVED_CASES_SQL}) SEMI JOIN financials USING (cik)),
figures AS (SELECT cik, row_id, right(variable, 4)::INTEGER AS assets_year, try_cast(cell AS DOUBLE) AS assets
            FROM financials UNPIVOT (cell FOR variable IN (COLUMNS('^totale_attivo_')))
            WHERE regexp_full_match(cell, ' *-?\d+(\.\d+)? *')),
last_assets AS (SELECT case_id, assets_year, assets FROM cases JOIN figures USING (cik)
                WHERE assets_year < year(date_filed)
                QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY assets_year DESC, row_id) = 1)
SELECT case_id, section_name, cik_code, date, assets_year, assets, {_METRIC_COLUMNS}
FROM cases LEFT JOIN last_assets USING (case_id)
JOIN ({REPORT_FEATURES_SQL}) ON cik_code = cik AND date < date_filed
QUALIFY date = max(date) OVER (PARTITION BY case_id)"""
