"""The text and lexicon queries in DuckDB SQL."""

from filingtone.functions.text import STOP_WORDS
from filingtone.layout import CATEGORIES
from filingtone.plans.shared_sql import (
    WHITESPACE_PATTERN,
    expand_template,
    sql_literals,
    syllables,
    tokens,
    words,
)

WORD_FLAGS_SQL = f"""
SELECT lower(word) AS token, {expand_template("bool_or(@ IS DISTINCT FROM 0)::INTEGER AS @", CATEGORIES)}
FROM tone_lexicon WHERE word <> '' GROUP BY token"""

CURRENT_SECTIONS_SQL = """
FROM section_texts
QUALIFY section_id = max(section_id) OVER (PARTITION BY cik, accession_number, section_name)"""


def explode_tokens_sql(sections_sql: str) -> str:
    """Build SQL that explodes a query's ``section_text`` into one row per token, with ``place`` and ``chunk_id``."""
    return f"""
SELECT *, (place // 512)::INTEGER AS chunk_id
FROM (SELECT * EXCLUDE (listed), unnest(listed) AS token, unnest(range(len(listed))) AS place
      FROM (SELECT * EXCLUDE (section_text), {tokens("section_text")} AS listed FROM ({sections_sql})))"""


DELIVERED_TOKENS_SQL = explode_tokens_sql("FROM section_texts")
CURRENT_TOKENS_SQL = explode_tokens_sql(CURRENT_SECTIONS_SQL)
CURRENT_TERMS_SQL = f"""
SELECT section_id, cik, section_name, filing_date, token, count(*) AS n
FROM ({CURRENT_TOKENS_SQL}) GROUP BY ALL"""

CURRENT_PHRASES_SQL = f"""
SELECT *, token || ' ' || lead(token) OVER (PARTITION BY section_id ORDER BY place) AS phrase
FROM ({CURRENT_TOKENS_SQL}) QUALIFY phrase IS NOT NULL"""

CLEAN_TOKENS_SQL = f"""
SELECT section_id, string_agg(token, ' ' ORDER BY place) AS clean_text, count(*) AS word_count
FROM ({DELIVERED_TOKENS_SQL}) GROUP BY ALL"""

TOKEN_CHUNKS_SQL = f"""
SELECT section_id, chunk_id, string_agg(token, ' ' ORDER BY place) AS chunk_text, count(*) AS word_count
FROM ({DELIVERED_TOKENS_SQL}) GROUP BY ALL"""

TERM_FREQUENCIES_SQL = f"""
SELECT section_id, chunk_id, token, n, positive IS NOT NULL AS in_lexicon,
       {expand_template("coalesce(@, 0) AS @", CATEGORIES)}
FROM (SELECT section_id, chunk_id, token, count(*) AS n FROM ({DELIVERED_TOKENS_SQL}) GROUP BY ALL)
LEFT JOIN ({WORD_FLAGS_SQL}) USING (token)"""

LEXICON_SCORES_SQL = f"""
SELECT section_id, chunk_id, count(*) AS word_count, {expand_template("count(*) FILTER (@ = 1) AS @", CATEGORIES)}
FROM ({DELIVERED_TOKENS_SQL}) LEFT JOIN ({WORD_FLAGS_SQL}) USING (token) GROUP BY section_id, chunk_id"""

SENTENCE_READABILITY_SQL = f"""
WITH sentences AS (SELECT section_id, unnest(pieces) AS sentence, unnest(range(len(pieces))) AS place
                   FROM (SELECT *, regexp_split_to_array(section_text, '[.?!]{WHITESPACE_PATTERN}') AS pieces
                         FROM section_texts)),
counts AS (SELECT section_id, count(*) AS n_words, count(DISTINCT place) AS n_sentences,
                  sum({syllables("word")})::BIGINT AS n_syllables,
                  count(*) FILTER ({syllables("word")} >= 3) AS n_complex
           FROM (SELECT section_id, place, unnest({words("sentence")}) AS word FROM sentences) GROUP BY ALL)
SELECT *, 206.835 - 1.015 * n_words / n_sentences - 84.6 * n_syllables / n_words AS reading_ease,
       0.4 * (n_words / n_sentences + 100 * n_complex / n_words) AS fog_index
FROM counts"""

DATED_LEXICON_SCORES_SQL = f"""
WITH in_force AS (
    SELECT section_id, year, place,
           {expand_template("bool_or((@ > 0 AND @ <= year) OR (@ < 0 AND abs(@) > year)) AS @", CATEGORIES)}
    FROM (SELECT *, year(filing_date)::INTEGER AS year FROM ({DELIVERED_TOKENS_SQL}))
    LEFT JOIN tone_lexicon ON lower(word) = token GROUP BY section_id, year, place)
SELECT section_id, year, count(*) AS word_count, {expand_template("count(*) FILTER (@) / count(*) AS @", CATEGORIES)}
FROM in_force GROUP BY section_id, year"""

NEGATED_POSITIVE_TONE_SQL = f"""
WITH marked AS (
    SELECT *, bool_or(token IN ('no', 'not', 'none', 'neither', 'never', 'nobody')) OVER (
        PARTITION BY section_id ORDER BY place ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS negated
    FROM (SELECT section_id, unnest(listed) AS token, unnest(range(len(listed))) AS place
          FROM (SELECT section_id, {words("section_text")} AS listed FROM section_texts)))
SELECT section_id, count(*) AS word_count, count(*) FILTER (positive = 1) AS positive_hits,
       count(*) FILTER (positive = 1 AND negated) AS negated_hits,
       count(*) FILTER (negative = 1) AS negative_hits,
       (positive_hits - negated_hits - negative_hits) / word_count AS net_tone
FROM marked LEFT JOIN ({WORD_FLAGS_SQL}) USING (token)
WHERE token NOT IN ({sql_literals(STOP_WORDS)}) GROUP BY section_id"""

WEIGHTED_LEXICON_SCORES_SQL = f"""
WITH terms AS ({CURRENT_TERMS_SQL}),
weights AS (
    SELECT section_id, token, (1 + ln(n)) / (1 + ln(avg(n) OVER (PARTITION BY section_id)))
           * ln((SELECT count(DISTINCT section_id) FROM terms) / count(*) OVER (PARTITION BY token)) AS weight
    FROM terms)
SELECT section_id, {expand_template("coalesce(sum(weight * @), 0) AS @", CATEGORIES)}
FROM weights LEFT JOIN ({WORD_FLAGS_SQL}) USING (token) GROUP BY section_id"""

TOP_LEXICON_WORDS_SQL = f"""
WITH used AS (
    SELECT year(filing_date)::INTEGER AS year, category, token AS word, sum(n)::BIGINT AS occurrences,
           count(*) AS n_sections
    FROM ({CURRENT_TERMS_SQL})
    JOIN (FROM ({WORD_FLAGS_SQL}) UNPIVOT (flag FOR category IN ({", ".join(CATEGORIES)}))) USING (token)
    WHERE flag = 1 GROUP BY ALL)
SELECT year, category, row_number() OVER (grouped ORDER BY occurrences DESC, word)::INTEGER AS place, word,
       occurrences, n_sections, occurrences / sum(occurrences) OVER grouped AS share
FROM used WINDOW grouped AS (PARTITION BY year, category) QUALIFY place <= 20"""

CORPUS_VOCABULARY_SQL = f"""
SELECT token, count(*) AS occurrences, count(DISTINCT section_id) AS n_sections,
       count(DISTINCT cik) AS n_companies, min(filing_date) AS first_date,
       count(*) / sum(count(*)) OVER () AS share,
       token IN (SELECT token FROM ({WORD_FLAGS_SQL})) AS in_lexicon
FROM ({CURRENT_TOKENS_SQL}) GROUP BY token"""

DISTRESS_PHRASES_SQL = f"""
SELECT cik, accession_number, filing_date, phrase, count(*) AS mentions,
       count(DISTINCT section_id) AS n_sections,
       filing_date = min(filing_date) OVER (PARTITION BY cik, phrase) AS is_first
FROM ({CURRENT_PHRASES_SQL})
WHERE phrase IN ('going concern', 'substantial doubt', 'material weakness', 'covenant violation',
                 'chapter 11')
GROUP BY cik, accession_number, filing_date, phrase"""

SECTION_TEXT_CHANGE_SQL = f"""
WITH terms AS ({CURRENT_TERMS_SQL}),
sizes AS (SELECT section_id, cik, section_name, filing_date, count(*) AS n_terms, sum(n * n) AS norm
          FROM terms GROUP BY ALL),
pairs AS (SELECT s.section_id, p.section_id AS previous_id, s.n_terms AS n_new, p.n_terms AS n_old,
                 sqrt(s.norm * p.norm) AS norms
          FROM sizes s JOIN sizes p USING (cik, section_name) WHERE p.filing_date < s.filing_date
          QUALIFY row_number() OVER (PARTITION BY s.section_id
                                     ORDER BY p.filing_date DESC, p.section_id DESC) = 1)
SELECT pairs.section_id, previous_id, coalesce(sum(a.n * b.n), 0) / norms AS cosine,
       count(b.n) / (n_new + n_old - count(b.n)) AS jaccard,
       n_new - count(b.n) AS added, n_old - count(b.n) AS dropped
FROM pairs JOIN terms a USING (section_id)
LEFT JOIN terms b ON b.section_id = previous_id AND b.token = a.token
GROUP BY pairs.section_id, previous_id, norms, n_new, n_old"""
