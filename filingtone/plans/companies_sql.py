"""DuckDB SQL equivalents of the company queries."""

from filingtone.plans.shared_sql import cik, strip_to_null


def _clean_name_sql(name_col: str) -> str:
    prefix = rf"regexp_extract({name_col}, '^([^\n]+?)(,|\.|THE|US MARKET AGGREGATE|/[A-Z][A-Z]|\([^)]*\))', 1)"
    return f"coalesce(nullif({prefix}, ''), {name_col})"


def _search_name_sql(name_col: str) -> str:
    return f"nullif(upper(trim({_clean_name_sql(name_col)}, ' ')), '')"


def _normalized_name_sql(name_col: str) -> str:
    return (
        rf"nullif(regexp_replace(upper({name_col}), '[^\p{{L}}\p{{N}}]', '', 'g'), '')"
    )


REGISTRY_SQL = f"""
SELECT company_name, upper(trim(company_name, ' ')) AS entry, {cik("d.cik")} AS cik
FROM company_directory d WHERE {cik("d.cik")} IS NOT NULL"""


def _resolve_cik_sql(table: str, name_col: str) -> str:
    return f"""
SELECT *, (SELECT r.cik FROM ({REGISTRY_SQL}) r WHERE starts_with(entry, search_name)
           ORDER BY entry, r.cik::BIGINT LIMIT 1) AS cik
FROM (SELECT *, {_search_name_sql(name_col)} AS search_name FROM {table})"""


RESOLVED_CASES_SQL = _resolve_cik_sql("bankruptcy_cases", "name_corp")
RESOLVED_FINANCIALS_SQL = _resolve_cik_sql("wide_financials", "ragione_sociale")

CLEAN_COMPANY_NAMES_SQL = f"""
SELECT company_name, {_clean_name_sql("company_name")} AS clean_name, {_search_name_sql("company_name")} AS search_name,
       count(*) AS n_rows
FROM (SELECT name_corp AS company_name FROM bankruptcy_cases
      UNION ALL SELECT ragione_sociale FROM wide_financials)
WHERE company_name IS NOT NULL GROUP BY company_name"""

LOOKUP_PAGE_IDS_SQL = rf"""
WITH links AS (SELECT *, regexp_extract_all(html, '(?is)<a(\s[^>]*)?>(.*?)</a\s*>', 2)[1] AS link
               FROM lookup_pages),
texts AS (SELECT *, {strip_to_null("regexp_replace(link, '<[^>]*>', '', 'g')")} AS shown FROM links)
SELECT lookup_id, company_name, {cik("shown")} AS cik,
       CASE WHEN html IS NULL THEN 'no_page' WHEN link IS NULL THEN 'no_link'
            WHEN cik IS NOT NULL THEN 'found' ELSE 'no_match' END AS outcome
FROM texts"""

CIK_LINK_AUDIT_SQL = f"""
WITH registry AS ({REGISTRY_SQL}),
listed AS (SELECT row_id, cik_extracted, {cik("cik_extracted")} AS cik, {_search_name_sql("ragione_sociale")} AS term
           FROM wide_financials)
SELECT row_id, cik, lpad(cik, 10, '0') AS cik_padded,
       CASE WHEN cik_extracted IS NULL THEN 'missing'
            WHEN cik_extracted = 'Perform another Company-CIK Lookup.' THEN 'no_match'
            WHEN cik IS NULL THEN 'malformed'
            WHEN cik NOT IN (SELECT cik FROM registry) THEN 'unknown_cik'
            WHEN EXISTS (FROM registry r WHERE r.cik = l.cik AND starts_with(entry, term)) THEN 'confirmed'
            ELSE 'name_differs' END AS verdict,
       CASE WHEN cik IS NOT NULL THEN count(DISTINCT term) OVER (PARTITION BY cik) END AS names_on_cik
FROM listed l"""

COMPANY_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE registry AS ({REGISTRY_SQL}),
links AS (SELECT DISTINCT a.cik AS a, b.cik AS b FROM registry a JOIN registry b USING (entry)
          WHERE entry <> ''),
reach(cik, other) AS (SELECT cik, cik FROM registry UNION SELECT cik, b FROM reach JOIN links ON other = a)
SELECT cik, min(other::BIGINT)::VARCHAR AS group_cik, count(DISTINCT other) AS group_size
FROM reach GROUP BY cik"""

# DuckDB computes edit distance on bytes, so first translate each pair to single-byte characters.
FUZZY_NAME_MATCHES_SQL = f"""
WITH asked AS (SELECT row_id, {_normalized_name_sql("ragione_sociale")} AS a FROM ({RESOLVED_FINANCIALS_SQL})
               WHERE cik IS NULL),
listed AS (SELECT cik, {_normalized_name_sql("company_name")} AS b FROM ({REGISTRY_SQL})),
alphabet AS (SELECT string_agg(chr(code::INTEGER), '') AS letters FROM range(1, 128) t(code))
SELECT row_id, cik,
       min(levenshtein(translate(a, a || b, letters), translate(b, a || b, letters)))::INTEGER AS distance
FROM asked JOIN listed ON abs(length(a) - length(b)) <= 2, alphabet
GROUP BY row_id, cik HAVING distance <= 2"""
