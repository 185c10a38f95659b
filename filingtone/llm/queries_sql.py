"""DuckDB SQL for the queries whose result it can state. The tests compare the two."""

EXACT_DEDUP_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_DECONTAMINATION_SQL = f"""
WITH items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words FROM benchmark),
texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
windows AS (
    SELECT item_id, words[place:place + 9] AS span
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 8, 2))) AS place FROM items WHERE len(words) > 0)
),
places AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
),
stretches AS (
    SELECT doc_id, place, n, ahead[1:n] AS span
    FROM places, (SELECT DISTINCT len(span) AS n FROM windows) WHERE len(ahead) >= n
),
hits AS (SELECT doc_id, item_id, unnest(range(place, place + n)) AS place FROM stretches JOIN windows USING (span)),
found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, found.doc_id IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
"""

URL_RULE_MATCHES_SQL = """
WITH rules(verdict, domain, prefix) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
        ('allow', 'org', '/fr/')
),
parts AS (
    SELECT page_id, lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule,
    arg_max(verdict, length(domain || prefix)) AS verdict
FROM parts JOIN rules ON (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, prefix)
GROUP BY ALL
"""

LEXICAL_SEARCH_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents WHERE len(words) > 0),
corpus AS (SELECT count(*) AS n_documents, sum(len(words))::BIGINT AS n_terms FROM texts),
counts AS (
    SELECT doc_id, n, term, count(*) AS tf
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS term FROM texts) GROUP BY ALL
),
impacts AS (
    SELECT doc_id, term,
        floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS weight,
        1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * n_documents // n_terms)) AS impact
    FROM counts, corpus
),
items AS (SELECT DISTINCT item_id, unnest({_WORDS_SQL}) AS term FROM benchmark),
scores AS (
    SELECT item_id, doc_id, sum(weight * impact)::BIGINT AS score FROM items JOIN impacts USING (term) GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
