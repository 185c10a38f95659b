"""Lexicon-based tone scoring: derive category flags per word and score text by counting flagged tokens."""

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    bit_get,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    explode_outer,
    greatest,
    inline,
    lit,
    ln,
    lower,
    posexplode_outer,
    row_number,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from filingtone.functions.arrays import let, lookup_constant, shift_right, term_counts
from filingtone.functions.text import STOP_WORDS, words
from filingtone.layout import CATEGORIES
from filingtone.operators.joins import broadcast_if_small
from filingtone.workspace import materialize

# Words that negate a positive word within the next NEGATION_REACH tokens.
NEGATIONS = ("no", "not", "none", "neither", "never", "nobody")
NEGATION_REACH = 3

MAX_TONE_WORDS = 200_000


def _group_by_word(lexicon: DataFrame) -> GroupedData:
    return lexicon.filter(col("word") != "").groupBy(lower("word").alias("word"))


def category_flags(lexicon: DataFrame) -> DataFrame:
    """Return one row per lowercased word with a 0/1 flag per category. Any value but 0, even null, sets the flag."""
    return _group_by_word(lexicon).agg(
        *(F.max((~col(c).eqNullSafe(0)).cast("int")).alias(c) for c in CATEGORIES)
    )


def _build_token_lookup(df: DataFrame) -> DataFrame:
    return broadcast_if_small(materialize(df.withColumnRenamed("word", "token")))


def _build_tone_lookup(flags: DataFrame) -> DataFrame:
    return _build_token_lookup(flags.filter(greatest(*CATEGORIES) > 0))


def _sum_or_zero(values: Column | str) -> Column:
    return coalesce(F.sum(values), lit(0))


def flag_terms(terms: DataFrame, flags: DataFrame) -> DataFrame:
    """Add ``in_lexicon`` and the seven category flags by ``token``; flags are 0 for tokens not in the lexicon."""
    flagged = terms.join(_build_token_lookup(flags), "token", "left")
    in_lexicon = col(CATEGORIES[0]).isNotNull().alias("in_lexicon")
    return flagged.select(*terms.columns, in_lexicon, *CATEGORIES).fillna(
        0, list(CATEGORIES)
    )


def category_hits(tokenized: DataFrame, flags: DataFrame) -> DataFrame:
    """Replace ``tokens`` with ``word_count`` and a hit count per category; all are 0 if there are no tokens.

    Counts are summed across rows that match on all other columns.
    """
    keys = [name for name in tokenized.columns if name != "tokens"]
    occurrences = tokenized.select(*keys, explode_outer("tokens").alias("token"))
    return (
        occurrences.join(_build_tone_lookup(flags), "token", "left")
        .groupBy(*keys)
        .agg(
            count("token").alias("word_count"),
            *(_sum_or_zero(c).alias(c) for c in CATEGORIES),
        )
    )


def stateless_category_hits(tokenized: DataFrame, flags: DataFrame) -> DataFrame:
    """Compute ``category_hits`` per row, avoiding a stateful aggregation in streaming queries.

    Words with a category are embedded in the query plan as a literal, so at most ``MAX_TONE_WORDS`` are allowed.
    """
    bitmask = sum(
        col(category) * (1 << bit_index)
        for bit_index, category in enumerate(CATEGORIES)
    ).alias("bits")
    mask_by_word = dict(
        flags.select("word", bitmask).filter("bits > 0").take(MAX_TONE_WORDS + 1)
    )
    if len(mask_by_word) > MAX_TONE_WORDS:
        raise ValueError(
            f"The lexicon has more than {MAX_TONE_WORDS} words with a category."
        )

    def count_hits(masks: Column, bit_index: int) -> Column:
        hits = F.filter(masks, lambda mask: bit_get(mask, lit(bit_index)) == 1)
        return size(hits).cast("long").alias(CATEGORIES[bit_index])

    def build_counts(tokens: Column) -> Column:
        word_count = size(tokens).cast("long").alias("word_count")
        token_masks = array_compact(
            transform(tokens, lambda token: lookup_constant(mask_by_word, "int", token))
        )
        return let(
            token_masks,
            lambda masks: struct(
                word_count, *(count_hits(masks, i) for i in range(len(CATEGORIES)))
            ),
        )

    return tokenized.select(
        "*", inline(array(let(coalesce("tokens", array()), build_counts)))
    ).drop("tokens")


def hits_to_shares(hits: DataFrame) -> DataFrame:
    """Convert each category's hit count to a fraction of ``word_count``."""
    return hits.withColumns({c: try_divide(c, "word_count") for c in CATEGORIES})


def tfidf_scores(tokenized: DataFrame, flags: DataFrame) -> DataFrame:
    """Sum TF-IDF weights per section and category, which down-weights common words."""
    with_terms = tokenized.withColumn("terms", term_counts(col("tokens")))
    with_mean_count = with_terms.withColumn(
        "mean_count", size("tokens") / size("terms")
    )
    terms = with_mean_count.select(
        "section_id", "mean_count", posexplode_outer("terms").alias("place", "term")
    )
    # Keep each section's first term even if it has no category, so the section is counted and gets an output row.
    hits = materialize(
        terms.select("section_id", "mean_count", "place", "term.*")
        .join(_build_tone_lookup(flags), "token", "left")
        .filter((col("place") == 0) | col(CATEGORIES[0]).isNotNull())
    )
    n_sections = hits.filter(col("place") == 0).count()
    token_idf = (
        hits.dropna(subset=CATEGORIES[0])
        .groupBy("token")
        .agg(ln(n_sections / count("*")).alias("idf"))
    )
    weight = (1 + ln("n")) / (1 + ln("mean_count")) * col("idf")
    weighted = hits.join(
        broadcast_if_small(materialize(token_idf)), "token", "left"
    ).withColumn("weight", weight)
    return weighted.groupBy("section_id").agg(
        *(_sum_or_zero(col("weight") * col(c)).alias(c) for c in CATEGORIES)
    )


def word_categories(flags: DataFrame) -> DataFrame:
    """Unpivot the flags into one ``(word, category)`` row for each flag that is set."""
    unpivoted = flags.unpivot("word", CATEGORIES, "category", "flag")
    return unpivoted.filter(col("flag") == 1).drop("flag")


def top_words(tokenized: DataFrame, flags: DataFrame, limit: int = 20) -> DataFrame:
    """Return the ``limit`` most frequent words per filing year and category, with their share of the group's hits."""
    occurrences = tokenized.withColumn("year", F.year("filing_date")).withColumn(
        "token", explode("tokens")
    )
    word_counts = (
        occurrences.join(_build_tone_lookup(flags), "token", "left_semi")
        .groupBy("year", col("token").alias("word"))
        .agg(
            count("*").alias("occurrences"),
            count_distinct("section_id").alias("n_sections"),
        )
    )
    # Each window partition is bounded by the number of words in one category.
    category_window = Window.partitionBy("year", "category")
    ranked = word_counts.join(word_categories(flags), "word").select(
        "year",
        "category",
        row_number()
        .over(category_window.orderBy(desc("occurrences"), "word"))
        .alias("place"),
        "word",
        "occurrences",
        "n_sections",
        (col("occurrences") / F.sum("occurrences").over(category_window)).alias(
            "share"
        ),
    )
    return ranked.filter(col("place") <= limit)


def point_in_time_scores(tokenized: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute each section's category shares using the lexicon as of the filing year.

    A positive lexicon value is the year a word was added to a category; a negative one encodes the year it was removed.
    """
    validity_periods = _group_by_word(lexicon).agg(
        *(F.min(when(col(c) > 0, col(c))).alias(f"{c}_joined") for c in CATEGORIES),
        *(F.min(when(col(c) < 0, col(c))).alias(f"{c}_left") for c in CATEGORIES),
    )
    year = col("year")
    hit_counts = (
        count_if((col(f"{c}_joined") <= year) | (col(f"{c}_left") < -year)).alias(c)
        for c in CATEGORIES
    )
    occurrences = tokenized.withColumn("year", F.year("filing_date")).withColumn(
        "token", explode("tokens")
    )
    joined = occurrences.join(
        _build_token_lookup(validity_periods.dropna(thresh=2)), "token", "left"
    )
    return hits_to_shares(
        joined.groupBy("section_id", "year").agg(
            count("*").alias("word_count"), *hit_counts
        )
    )


def negation_aware_tone(
    sections: DataFrame, flags: DataFrame, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Count each section's positive and negative hits and compute its net tone, excluding negated positive words."""
    lag_columns = {
        f"before_{n}": shift_right(col("token"), n)
        for n in range(1, NEGATION_REACH + 1)
    }
    with_context = (
        sections.select("section_id", words("section_text").alias("token"))
        .withColumns(lag_columns)
        .select("section_id", inline(arrays_zip("token", *lag_columns)))
    )
    tokens = with_context.filter(~col("token").isin(*stop_words)).join(
        _build_tone_lookup(flags), "token", "left"
    )
    is_negated = reduce(or_, (col(name).isin(*NEGATIONS) for name in lag_columns))
    counts = tokens.groupBy("section_id").agg(
        count("*").alias("word_count"),
        _sum_or_zero("positive").alias("positive_hits"),
        count_if((col("positive") == 1) & is_negated).alias("negated_hits"),
        _sum_or_zero("negative").alias("negative_hits"),
    )
    net_hits = col("positive_hits") - col("negated_hits") - col("negative_hits")
    return counts.withColumn("net_tone", net_hits / col("word_count"))
