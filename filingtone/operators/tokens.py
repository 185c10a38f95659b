"""Convert sections to tokens, chunks and term counts. None of these transformations requires a shuffle."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    inline,
    lit,
    posexplode,
    sequence,
    transform,
    when,
)

from filingtone.functions import text
from filingtone.functions.arrays import explode_if, term_counts

CHUNK_SIZE = 512


def tokenize(
    sections: DataFrame, stop_words: Collection[str] = text.STOP_WORDS
) -> DataFrame:
    """Replace ``section_text`` with ``tokens``, dropping sections that have no tokens."""
    tokens = explode_if(
        text.tokens("section_text", stop_words),
        lambda token_array: F.size(token_array) > 0,
    )
    return sections.withColumn("tokens", tokens).drop("section_text")


def chunk_tokens(tokenized: DataFrame, size: int = CHUNK_SIZE) -> DataFrame:
    """Split ``tokens`` into consecutive chunks of ``size``, one per row. A section's last chunk may be shorter."""
    if size < 1:
        raise ValueError("A chunk must hold at least one token.")
    starts = when(F.size("tokens") > 0, sequence(lit(1), F.size("tokens"), lit(size)))
    chunks = tokenized.select("*", posexplode(starts).alias("chunk_id", "_start"))
    return chunks.withColumn("tokens", F.slice("tokens", "_start", size)).drop("_start")


def count_terms(tokenized: DataFrame) -> DataFrame:
    """Explode ``tokens`` into one row per distinct ``token``, with its count ``n``."""
    return tokenized.select("*", inline(term_counts(col("tokens")))).drop("tokens")


def join_tokens(tokenized: DataFrame, output_col: str) -> DataFrame:
    """Replace ``tokens`` with space-separated text in ``output_col`` and a ``word_count``."""
    columns = {
        output_col: array_join("tokens", " "),
        "word_count": F.size("tokens").cast("long"),
    }
    return tokenized.withColumns(columns).drop("tokens")


def score_readability(sections: DataFrame) -> DataFrame:
    """Replace ``section_text`` with readability metrics, using actual sentence boundaries and keeping stop words."""
    keys = [name for name in sections.columns if name != "section_text"]
    syllables = transform(text.words("section_text"), text.syllable_count)
    with_syllables = sections.select(
        *keys,
        text.sentence_count("section_text").alias("n_sentences"),
        explode_if(
            syllables, lambda syllable_counts: F.size(syllable_counts) > 0
        ).alias("syllables"),
    )
    counts = with_syllables.select(
        *keys,
        F.size("syllables").cast("long").alias("n_words"),
        "n_sentences",
        aggregate("syllables", lit(0).cast("long"), lambda total, n: total + n).alias(
            "n_syllables"
        ),
        F.size(F.filter("syllables", lambda n: n >= 3)).cast("long").alias("n_complex"),
    )
    n_words = col("n_words")
    n_sentences = col("n_sentences")
    return counts.withColumns(
        {
            "reading_ease": text.reading_ease(n_words, n_sentences, col("n_syllables")),
            "fog_index": text.fog_index(n_words, n_sentences, col("n_complex")),
        }
    )
