"""DuckDB SQL equivalents of the filing queries."""

from filingtone.layout import SECTIONS
from filingtone.plans.panel_sql import COMPANY_YEAR_WORKLIST_SQL
from filingtone.plans.shared_sql import (
    KEYED_CASES_SQL,
    WHITESPACE_PATTERN,
    cik,
    iso_date,
    sql_literals,
    plain_text,
    strip_to_null,
    tokens,
)

USABLE_INDEX_FILES_SQL = r"""
SELECT fetch_id, fetched_at, ltrim(file_name[4:13], '0') AS cik,
       (CASE WHEN json_valid(json_text) THEN json_text END)::JSON -> '$.filings.recent' AS recent
FROM submission_files
WHERE regexp_full_match(file_name, 'CIK\d{10}\.json') AND json_type(recent, '$.form') = 'ARRAY'"""

INDEX_ENTRIES_SQL = f"""
SELECT * EXCLUDE (n_entries) REPLACE ({iso_date("filing_date")} AS filing_date)
FROM (SELECT cik, unnest(recent ->> '$.accessionNumber[*]') AS accession_number,
             unnest(recent ->> '$.filingDate[*]') AS filing_date, unnest(recent ->> '$.form[*]') AS form,
             unnest(recent ->> '$.primaryDocument[*]') AS primary_document,
             unnest(recent ->> '$.primaryDocDescription[*]') AS description,
             json_array_length(recent, '$.form')::INTEGER AS n_entries,
             unnest(range(n_entries))::INTEGER AS listing_pos, fetch_id, fetched_at
      FROM ({USABLE_INDEX_FILES_SQL}))
WHERE listing_pos IS NOT NULL AND accession_number IS NOT NULL"""

WINNING_ENTRIES_SQL = f"""
SELECT * EXCLUDE (fetched_at) FROM ({INDEX_ENTRIES_SQL})
QUALIFY row_number() OVER (PARTITION BY cik, accession_number
                           ORDER BY fetched_at DESC, fetch_id DESC, listing_pos DESC) = 1"""

ANNUAL_REPORTS_SQL = f"""
SELECT cik, filing_date, accession_number, primary_document, description,
       count(*) OVER same_day AS same_day_reports
FROM ({WINNING_ENTRIES_SQL}) WHERE lower(form) = '10-k' AND filing_date IS NOT NULL
WINDOW same_day AS (PARTITION BY cik, filing_date)
QUALIFY row_number() OVER (same_day ORDER BY listing_pos DESC, accession_number DESC) = 1"""

WORKLIST_FILINGS_SQL = f"""
SELECT r.* FROM ({ANNUAL_REPORTS_SQL}) r
JOIN ({COMPANY_YEAR_WORKLIST_SQL}) w ON w.cik = r.cik AND filing_date BETWEEN date_start AND date_end"""

AMENDMENT_LINKS_SQL = f"""
SELECT a.cik, a.accession_number, a.filing_date, r.accession_number AS original_accession,
       r.filing_date AS original_date, (a.filing_date - r.filing_date)::INTEGER AS days_after
FROM (FROM ({WINNING_ENTRIES_SQL}) WHERE lower(form) = '10-k/a' AND filing_date IS NOT NULL) a
ASOF LEFT JOIN ({ANNUAL_REPORTS_SQL}) r ON a.cik = r.cik AND a.filing_date >= r.filing_date"""

REPORTING_DELAYS_SQL = f"""
SELECT cik, filing_date, previous_date, (filing_date - previous_date)::INTEGER AS days_since,
       len(range(year(previous_date) + 1, year(filing_date)))::INTEGER AS missed_years,
       (SELECT count(*) FROM ({WINNING_ENTRIES_SQL}) n
        WHERE n.cik = r.cik AND lower(form) = 'nt 10-k' AND n.filing_date <= r.filing_date
          AND (previous_date IS NULL OR n.filing_date > previous_date)) AS late_notices,
       filing_date = max(filing_date) OVER (PARTITION BY cik) AS is_latest
FROM (SELECT *, lag(filing_date) OVER (PARTITION BY cik ORDER BY filing_date) AS previous_date
      FROM ({ANNUAL_REPORTS_SQL})) r"""

CASE_WINDOW_REPORTS_SQL = f"""
SELECT case_id, filing_date, cik, accession_number, (date_filed - filing_date)::INTEGER AS days_before,
       filing_date IS NOT DISTINCT FROM
           max(filing_date) FILTER (filing_date < date_filed) OVER (PARTITION BY case_id) AS is_last_before,
       count(*) OVER (PARTITION BY case_id) AS n_reports
FROM ({KEYED_CASES_SQL}) JOIN ({ANNUAL_REPORTS_SQL}) USING (cik)
WHERE year(date_filed) - year(filing_date) BETWEEN 0 AND 3"""

CURRENT_BODIES_SQL = """
FROM raw_filings WHERE raw_text IS NOT NULL
QUALIFY download_id = max(download_id) OVER (PARTITION BY cik, accession_number)"""

ARCHIVE_RANGE_EXTRACT_SQL = f"""
SELECT cik, filing_date, accession_number, download_id, strlen(raw_text) AS n_bytes, sha256(raw_text) AS digest
FROM ({ANNUAL_REPORTS_SQL}) LEFT JOIN ({CURRENT_BODIES_SQL}) USING (cik, accession_number)
WHERE year(filing_date) = 2020 AND cik IN (SELECT {cik("cik_extracted")} FROM company_panel)"""

FETCH_MANIFEST_SQL = f"""
SELECT DISTINCT 'submissions/CIK' || lpad(cik, 10, '0') || '.json' AS path, 'index' AS kind, cik,
       NULL::VARCHAR AS accession_number
FROM ({COMPANY_YEAR_WORKLIST_SQL}) ANTI JOIN ({USABLE_INDEX_FILES_SQL}) USING (cik)
UNION ALL
SELECT concat_ws('/', 'Archives/edgar/data', cik, replace(accession_number, '-', ''), accession_number)
       || '.txt', 'body', cik, accession_number
FROM ({WORKLIST_FILINGS_SQL}) ANTI JOIN ({CURRENT_BODIES_SQL}) USING (cik, accession_number)"""

FILING_ARCHIVE_LOAD_SQL = f"""
SELECT cik, accession_number, strlen(raw_text) AS n_bytes, length(raw_text) AS n_chars,
       sha256(raw_text) AS digest
FROM ({CURRENT_BODIES_SQL}) WHERE raw_text <> ''"""


def _header_field(label: str) -> str:
    return strip_to_null(
        f"list_filter(lines, lambda l: starts_with(l, '{label}'))[1][{len(label) + 1}:]"
    )


def _header_date_field(label: str) -> str:
    return rf"try_strptime(regexp_extract({_header_field(label)}, '^\d{{8}}$'), '%Y%m%d')::DATE"


FISCAL_PERIODS_SQL = f"""
WITH headers AS (
    SELECT cik, accession_number, list_transform(
        string_split(split_part(raw_text, '<DOCUMENT>', 1), chr(10)), lambda l: {strip_to_null("l")}) AS lines
    FROM ({CURRENT_BODIES_SQL}))
SELECT *, year(period_end)::INTEGER AS fiscal_year, (filed_on - period_end)::INTEGER AS lag_days
FROM (SELECT cik, accession_number, {_header_field("CONFORMED SUBMISSION TYPE:")} AS form,
             {_header_date_field("CONFORMED PERIOD OF REPORT:")} AS period_end,
             {_header_date_field("FILED AS OF DATE:")} AS filed_on
      FROM headers)"""

_TYPE_LINE = r"regexp_extract(body, '<TYPE>([^\n]*)', 1)"

DOCUMENT_BLOCKS_SQL = f"""
SELECT *, doc_pos IS NOT DISTINCT FROM
          max(doc_pos) FILTER (doc_type = '10-K') OVER (PARTITION BY download_id) AS is_main
FROM (SELECT *, {strip_to_null(_TYPE_LINE)} AS doc_type
      FROM (SELECT download_id, unnest(range(len(blocks)))::INTEGER AS doc_pos, unnest(blocks) AS body
            FROM (SELECT *, regexp_extract_all(raw_text, '(?s)<DOCUMENT>(.*?)</DOCUMENT>', 1) AS blocks
                  FROM raw_filings)))"""

MAIN_DOCUMENTS_SQL = (
    f"SELECT download_id, body FROM ({DOCUMENT_BLOCKS_SQL}) WHERE is_main"
)

SPLIT_DOCUMENTS_SQL = f"""
SELECT download_id, doc_pos, doc_type, length(body) AS n_chars, is_main FROM ({DOCUMENT_BLOCKS_SQL})"""

HTML_TO_TEXT_SQL = f"SELECT download_id, {plain_text('body')} AS plain_text FROM ({MAIN_DOCUMENTS_SQL})"

LOCATED_REPORTS_SQL = f"""
SELECT cik, filing_date, accession_number, download_id, coalesce(tries, 0) AS attempts,
       CASE WHEN tries IS NULL THEN 'not_downloaded' WHEN download_id IS NULL THEN 'download_failed'
            WHEN has_main IS NULL THEN 'no_documents' WHEN NOT has_main THEN 'no_main_document' END AS reason
FROM ({ANNUAL_REPORTS_SQL})
LEFT JOIN (SELECT cik, accession_number, count(*) AS tries FROM raw_filings GROUP BY ALL)
     USING (cik, accession_number)
LEFT JOIN ({CURRENT_BODIES_SQL}) USING (cik, accession_number)
LEFT JOIN (SELECT download_id, bool_or(is_main) AS has_main FROM ({DOCUMENT_BLOCKS_SQL}) GROUP BY ALL)
     USING (download_id)"""

READABLE_REPORTS_SQL = f"""
SELECT cik, filing_date, accession_number, download_id FROM ({LOCATED_REPORTS_SQL}) WHERE reason IS NULL"""

REJECTED_FILINGS_SQL = f"""
SELECT cik, filing_date, accession_number, reason, attempts FROM ({LOCATED_REPORTS_SQL})
WHERE reason IS NOT NULL"""

ROW_COUNTS_SQL = f"""
SELECT cik, year(min(filing_date))::INTEGER AS start_year, year(max(filing_date))::INTEGER AS end_year,
       count(*) - count(reason) AS n_extracted, count(reason) AS n_rejected
FROM ({LOCATED_REPORTS_SQL}) GROUP BY cik"""


def _headings_sql(item_pattern: str) -> str:
    """Build the item heading query. DuckDB has no regex lookaround, so split documents into words and separators."""
    space_pattern, word_chars = (
        f"(?:{WHITESPACE_PATTERN}|&#160;|&nbsp;)",
        r"\p{L}\p{N}_",
    )
    return f"""
WITH cut AS (SELECT download_id, regexp_extract_all(
                 body, '(?i)item{space_pattern}*[0-9][{word_chars}]*|[{word_chars}]+|[^{word_chars}]+') AS pieces
             FROM ({MAIN_DOCUMENTS_SQL})),
placed AS (SELECT *, sum(length(piece)) OVER (PARTITION BY download_id ORDER BY place)::BIGINT AS end_pos
           FROM (SELECT download_id, unnest(pieces) AS piece, unnest(range(len(pieces))) AS place FROM cut)),
found AS (SELECT *, regexp_replace(lower(piece), '{space_pattern}', '', 'g') AS section_name
          FROM placed WHERE regexp_full_match(piece, '(?i)item{space_pattern}*({item_pattern})'))
SELECT download_id, row_number() OVER (PARTITION BY download_id ORDER BY place)::INTEGER - 1 AS heading_pos,
       section_name, end_pos - length(piece) AS start_pos, end_pos,
       place = max(place) OVER (PARTITION BY download_id, section_name) AS kept
FROM found"""


def _sections_sql(headings_sql: str) -> str:
    return f"""
SELECT download_id, section_name, section_pos, {plain_text("html")} AS section_text
FROM (SELECT download_id, section_name, row_number() OVER in_order::INTEGER - 1 AS section_pos,
             body[end_pos + 1:coalesce(lead(start_pos) OVER in_order, length(body))] AS html
      FROM ({headings_sql}) JOIN ({MAIN_DOCUMENTS_SQL}) USING (download_id) WHERE kept
      WINDOW in_order AS (PARTITION BY download_id ORDER BY start_pos))"""


ITEM_HEADINGS_SQL = _headings_sql("1|1A|7|7A|9A")
DOWNLOAD_SECTIONS_SQL = _sections_sql(ITEM_HEADINGS_SQL)

FILING_SECTIONS_SQL = f"""
SELECT cik, filing_date, section_name, accession_number, section_pos, section_text
FROM ({READABLE_REPORTS_SQL}) JOIN ({DOWNLOAD_SECTIONS_SQL}) USING (download_id)"""

ALL_ITEM_SECTIONS_SQL = f"""
SELECT cik, accession_number, section_name, section_pos, section_text,
       len({tokens("section_text")}) AS word_count
FROM ({CURRENT_BODIES_SQL}) JOIN ({_sections_sql(_headings_sql("([1-9]|1[0-6])[ABC]?"))}) USING (download_id)"""

SECTION_COVERAGE_SQL = f"""
SELECT year(filing_date)::INTEGER AS year, section_name, count(*) AS listed,
       count(*) - count(reason) AS readable, count(n_words) AS found, count(nullif(n_words, 0)) AS scored,
       median(nullif(n_words, 0)::DOUBLE) AS median_words
FROM (SELECT *, unnest([{sql_literals(SECTIONS)}]) AS section_name FROM ({LOCATED_REPORTS_SQL}))
LEFT JOIN (SELECT download_id, section_name, len({tokens("section_text")}) AS n_words
           FROM ({DOWNLOAD_SECTIONS_SQL})) USING (download_id, section_name)
GROUP BY ALL"""

INDEX_CONFLICTS_SQL = f"""
SELECT cik, accession_number, filing_date, form, earliest_date, latest_date, forms_differ
FROM ({WINNING_ENTRIES_SQL})
JOIN (SELECT cik, accession_number, min(filing_date) AS earliest_date, max(filing_date) AS latest_date,
             count(DISTINCT lower(form)) > 1 AS forms_differ
      FROM ({INDEX_ENTRIES_SQL}) GROUP BY ALL HAVING forms_differ OR count(DISTINCT filing_date) > 1)
     USING (cik, accession_number)"""

SECTION_CUT_AUDIT_SQL = f"""
SELECT download_id, cik, accession_number, section_name, section_pos, len({tokens("section_text")}) AS word_count,
       section_name < max(section_name) OVER (PARTITION BY download_id ORDER BY section_pos) AS out_of_order,
       word_count < 20 AS too_short
FROM ({CURRENT_BODIES_SQL}) JOIN ({DOWNLOAD_SECTIONS_SQL}) USING (download_id)
QUALIFY out_of_order OR too_short"""

SHARED_REPORTS_SQL = f"""
SELECT cik, accession_number, filing_date, count(DISTINCT cik) OVER filers AS n_companies,
       (min(cik::BIGINT) OVER filers)::VARCHAR AS lead_cik
FROM ({ANNUAL_REPORTS_SQL}) WINDOW filers AS (PARTITION BY accession_number) QUALIFY n_companies > 1"""
