"""Corpus-level word and phrase statistics. Each function takes tokenized current sections."""

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    regexp_count,
    sort_array,
    spark_partition_id,
    split,
    sqrt,
    struct,
    when,
    year,
)

from filingtone.functions import text
from filingtone.functions.arrays import shift_right, vector_size
from filingtone.operators.joins import lookup_join
from filingtone.operators.lexicon import flag_terms
from filingtone.operators.tokens import count_terms
from filingtone.workspace import materialize, materialize_table

# Phrases that auditors and managers use to disclose a risk of business failure.
WARNING_PHRASES = (
    "going concern",
    "substantial doubt",
    "material weakness",
    "covenant violation",
    "chapter 11",
)

SKETCH_GROUPS = 1000


def build_vocabulary(tokenized: DataFrame, flags: DataFrame) -> DataFrame:
    """Return each token's frequency, section and company counts, first filing date and lexicon membership."""
    by_company = (
        count_terms(tokenized)
        .groupBy("token", "cik")
        .agg(
            F.sum("n").alias("occurrences"),
            F.count("*").alias("n_sections"),
            F.min("filing_date").alias("first_date"),
        )
    )
    vocabulary = materialize(
        by_company.groupBy("token").agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("n_sections").alias("n_sections"),
            F.count("*").alias("n_companies"),
            F.min("first_date").alias("first_date"),
        )
    )
    shares = vocabulary.withColumn(
        "share", col("occurrences") / vocabulary.agg(F.sum("occurrences")).scalar()
    )
    return flag_terms(shares, flags).select(*shares.columns, "in_lexicon")


def vocabulary_sizes(tokenized: DataFrame, precision: int = 14) -> DataFrame:
    """Count tokens and estimate distinct tokens by year and section, by year, and overall.

    Estimates use HyperLogLog sketches with ``2 ** precision`` buckets (about 1% error at precision 14). Only the
    finest level reads tokens; the rollup levels merge its sketches.
    """
    sketches = (
        tokenized.select(
            year("filing_date").alias("year"),
            "section_name",
            explode("tokens").alias("token"),
        )
        .groupBy("year", "section_name")
        .agg(
            F.count("*").alias("n_tokens"),
            hll_sketch_agg("token", precision).alias("sketch"),
        )
    )
    level = when(grouping("year") == 1, "total").when(
        grouping("section_name") == 1, "year"
    )
    rolled_up = sketches.rollup("year", "section_name").agg(
        level.otherwise("year_section").alias("level"),
        F.sum("n_tokens").alias("n_tokens"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("vocabulary"),
    )
    return rolled_up.select("level", "year", "section_name", "n_tokens", "vocabulary")


def frequent_pairs(tokenized: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find bigrams with a relative frequency of at least ``1 / one_in`` for each section name.

    Each task keeps a fixed-size sketch instead of every bigram. The sketch never underestimates, and
    overestimates by less than a quarter of the threshold, so no frequent bigram is missed.
    """
    sketch_size = 2 ** math.ceil(math.log2(16 * one_in))
    token_pairs = arrays_zip(shift_right(col("tokens"), 1), "tokens")
    bigrams = tokenized.select(
        "section_name", inline(token_pairs).alias("first", "second")
    ).dropna(subset="first")
    # Merge sketches in two stages so that no single task has to merge all of them.
    partial_sketches = bigrams.groupBy(
        "section_name", spark_partition_id() % SKETCH_GROUPS
    ).agg(
        F.count("*").alias("n"),
        expr(
            f"approx_top_k_accumulate(first || ' ' || second, {sketch_size}) AS sketch"
        ),
    )
    top_k = partial_sketches.groupBy("section_name").agg(
        F.sum("n").alias("total_pairs"),
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {sketch_size}), {2 * one_in}) AS top"
        ),
    )
    candidates = top_k.select(
        "section_name", inline("top").alias("phrase", "occurrences"), "total_pairs"
    )
    return candidates.filter(col("occurrences") * one_in >= col("total_pairs"))


def phrase_mentions(
    tokenized: DataFrame,
    phrases: Sequence[str] = WARNING_PHRASES,
    stop_words: Collection[str] = text.STOP_WORDS,
) -> DataFrame:
    """Count mentions of each phrase per filing and flag the company's first use of it."""

    def count_mentions(phrase: str) -> Column:
        normalized = " ".join(
            word for word in phrase.lower().split() if word not in stop_words
        )
        # The pattern consumes only the leading space, so overlapping mentions are all counted.
        count = regexp_count("padded", lit(rf" (?=\Q{normalized}\E )"))
        count_or_null = when(col("padded").contains(f" {normalized} "), count)
        return struct(lit(phrase).alias("phrase"), count_or_null.alias("mentions"))

    filing_keys = ["cik", "accession_number", "filing_date"]
    padded = tokenized.withColumn(
        "padded", concat(lit(" "), array_join("tokens", " "), lit(" "))
    )
    mentions = materialize(
        padded.select(
            *filing_keys, inline(array(*map(count_mentions, dict.fromkeys(phrases))))
        )
        .dropna(subset="mentions")
        .groupBy(*filing_keys, "phrase")
        .agg(F.sum("mentions").alias("mentions"), F.count("*").alias("n_sections"))
    )
    first_uses = mentions.groupBy("cik", "phrase").agg(
        F.min("filing_date").alias("first_date")
    )
    is_first = col("filing_date") == col("first_date")
    return lookup_join(mentions, first_uses, ["cik", "phrase"]).select(
        *mentions.columns, is_first.alias("is_first")
    )


def term_odds(tokenized: DataFrame) -> DataFrame:
    """Compute each token's smoothed odds ratio of occurring in sections where ``failed`` is true versus false."""
    # Append a null sentinel token to every section; its counts give the total number of sections per class.
    distinct_tokens = explode(
        array_append(array_distinct("tokens"), lit(None).cast("string"))
    )
    counts = materialize(
        tokenized.select("failed", distinct_tokens.alias("token"))
        .groupBy("token")
        .agg(
            count_if("failed").alias("failing_sections"),
            count_if(~col("failed")).alias("other_sections"),
        )
    )

    def odds(count_col: str) -> Column:
        total = counts.filter(col("token").isNull()).select(count_col).scalar()
        return (col(count_col) + 0.5) / (total - col(count_col) + 0.5)

    return counts.dropna(subset="token").withColumn(
        "odds_ratio", odds("failing_sections") / odds("other_sections")
    )


def _link_previous_sections(sections: DataFrame) -> DataFrame:
    """Map each ``section_id`` to the highest ID on the previous filing date for its company and section name."""
    partition_keys = ["cik", "section_name"]
    keys = [*partition_keys, "filing_date"]
    # Aggregate to one row per day, so the date range bounds the window partition size.
    daily = sections.groupBy(*keys).agg(F.max("section_id").alias("last_id"))
    previous_id = lag("last_id").over(
        Window.partitionBy(*partition_keys).orderBy("filing_date")
    )
    return lookup_join(
        sections, daily.withColumn("previous_id", previous_id), keys
    ).select("section_id", "previous_id")


def text_changes(tokenized: DataFrame) -> DataFrame:
    """Compare each section's terms with those of the company's previous section of the same name.

    The dot product and overlap of two count vectors follow from the squared norms and distinct term counts of
    the vectors and their sum, so each pair is compared within one row. Tokens are stored in sorted order, so
    adding two vectors is a merge.
    """
    vector = struct(
        array_join("tokens", " ").alias("text"),
        vector_size(col("tokens")).alias("size"),
    )
    vectors = (
        tokenized.withColumn("tokens", sort_array("tokens"))
        .withColumn("vector", vector)
        .drop("tokens")
    )
    sections = materialize_table(vectors)
    by_id = sections.select("section_id", "vector")
    with_previous = lookup_join(
        _link_previous_sections(sections),
        by_id.toDF("previous_id", "old"),
        ["previous_id"],
    )
    pairs = with_previous.join(
        by_id.toDF("section_id", "new"), "section_id"
    ).withColumn(
        "both", vector_size(split(concat_ws(" ", "new.text", "old.text"), " "))
    )

    new = col("new.size")
    old = col("old.size")
    combined = col("both")
    dot_product = (
        combined["squared_norm"] - new["squared_norm"] - old["squared_norm"]
    ) / 2
    return pairs.select(
        "section_id",
        "previous_id",
        (
            dot_product / sqrt(new["squared_norm"].cast("double") * old["squared_norm"])
        ).alias("cosine"),
        (
            (new["n_terms"] + old["n_terms"] - combined["n_terms"])
            / combined["n_terms"]
        ).alias("jaccard"),
        (combined["n_terms"] - old["n_terms"]).alias("added"),
        (combined["n_terms"] - new["n_terms"]).alias("dropped"),
    )
