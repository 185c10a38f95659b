"""DuckDB SQL equivalents of the result file queries. Quoted CSV fields are not supported."""

from filingtone.layout import METRICS, SECTIONS
from filingtone.plans.features_sql import SECTION_FEATURES_SQL
from filingtone.plans.filings_sql import WORKLIST_FILINGS_SQL
from filingtone.plans.shared_sql import cik, expand_template, iso_date, sql_literals
from filingtone.plans.text_sql import CURRENT_SECTIONS_SQL

_METRICS = ", ".join(METRICS)

SPLIT_FILES_SQL = r"""
SELECT file_name, modified_at, split_part(file_name, '.', 1) AS dataset,
       CASE WHEN ends_with(file_name, '.csv')
            THEN list_filter(regexp_split_to_array(csv_text, '\r?\n'), lambda l: l <> '') END AS lines,
       string_split(lines[1], ',') AS header
FROM result_files"""

RESULT_LINES_SQL = f"""
SELECT *, string_split(line, ',') AS cells
FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line, unnest(range(len(lines))) AS place
      FROM ({SPLIT_FILES_SQL}))
WHERE place > 0"""


def cell(name_expr: str) -> str:
    """Return SQL that looks up a CSV field by header name, yielding null if it is empty or missing."""
    return f"nullif(cells[list_position(header, {name_expr})], '')"


def whole_number(text: str) -> str:
    """Return SQL that parses a field as an integer, allowing a trailing ``.0``."""
    return rf"try_cast(regexp_extract({text}, '^(-?\d+)(\.0*)?$', 1) AS BIGINT)"


_SECTION_CELLS = f"""{whole_number(cell("section_name || '_word_count'"))} AS word_count,
       {expand_template("try_cast(" + cell("section_name || '_@'") + " AS DOUBLE) AS @", METRICS[1:])}"""

_LINES_WITH_KEYS = f"""
SELECT *, {cik(cell("'cik_code'"))} AS cik, {iso_date(cell("'date'"))} AS filing_date
FROM ({RESULT_LINES_SQL}) WHERE cik IS NOT NULL AND filing_date IS NOT NULL"""

_LATEST_LINES = f"""
FROM ({_LINES_WITH_KEYS}) QUALIFY row_number() OVER (
    PARTITION BY cik, filing_date ORDER BY modified_at DESC, file_name DESC, place DESC) = 1"""


def _unpivot_sections(lines_sql: str) -> str:
    return f"""
SELECT cik, filing_date, section_name, {_SECTION_CELLS}, file_name
FROM (SELECT *, unnest([{sql_literals(SECTIONS)}]) AS section_name FROM ({lines_sql}))"""


RESULT_FOLDER_REPORT_SQL = f"""
SELECT file_name, dataset,
       CASE WHEN lines IS NULL THEN 'ignored' WHEN header IS NULL THEN 'empty' ELSE 'read' END AS status,
       len(header)::INTEGER AS n_columns,
       {expand_template("if(header IS NULL, NULL, coalesce(@, 0)) AS @_rows", ["n", "blank", "keyless", "repeated"])}
FROM ({SPLIT_FILES_SQL})
LEFT JOIN (SELECT file_name, count(*) AS n, count(*) FILTER (regexp_full_match(line, '[^,]*,*')) AS blank,
                  count(*) FILTER ({cell("'cik_code'")} IS NULL OR {cell("'date'")} IS NULL) AS keyless,
                  count(*) - count(DISTINCT line) AS repeated
           FROM ({RESULT_LINES_SQL}) GROUP BY file_name) USING (file_name)"""

LATEST_RESULTS_SQL = f"FROM ({_unpivot_sections(_LATEST_LINES)}) WHERE word_count > 0"


def unpivot_metrics(sections_sql: str) -> str:
    """Return SQL that unpivots section rows to one row per non-null ``metric``, with its value in ``v``."""
    return f"""
FROM (SELECT * REPLACE (word_count::DOUBLE AS word_count) FROM ({sections_sql}))
UNPIVOT (v FOR metric IN ({_METRICS}))"""


RESULT_CONFLICTS_SQL = f"""
SELECT cik, filing_date, section_name, metric, count(DISTINCT v) AS n_values, min(v) AS lowest,
       max(v) AS highest, count(DISTINCT file_name) AS n_files
FROM ({unpivot_metrics(_unpivot_sections(_LINES_WITH_KEYS))}) GROUP BY ALL HAVING n_values > 1"""

UNSCORED_REPORTS_SQL = f"""
SELECT cik, filing_date, accession_number
FROM ({WORKLIST_FILINGS_SQL}) ANTI JOIN ({_LINES_WITH_KEYS}) USING (cik, filing_date)"""

FEATURE_TABLE_UPSERT_SQL = f"""
WITH fresh AS (
    FROM ({SECTION_FEATURES_SQL}) SEMI JOIN ({CURRENT_SECTIONS_SQL}) USING (section_id)
    QUALIFY section_id = max(section_id) OVER (PARTITION BY cik, filing_date, section_name))
SELECT * EXCLUDE (section_id), 'fresh' AS origin FROM fresh
UNION ALL
SELECT * EXCLUDE (file_name), 'stored'
FROM ({LATEST_RESULTS_SQL}) ANTI JOIN fresh USING (cik, filing_date, section_name)"""
