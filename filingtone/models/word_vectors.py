"""Build word vectors from co-occurrence counts and use them to suggest new lexicon words.

A word's vector holds its positive pointwise mutual information (PPMI) with each context word (Levy, Goldberg
and Dagan, 2015). Vectors are stored sparsely as DataFrame rows, so the vocabulary need not fit on one machine.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    ln,
    row_number,
    sqrt,
    stack,
    try_divide,
)

from filingtone.functions.arrays import shift_right
from filingtone.layout import CATEGORIES
from filingtone.operators.joins import lookup_join
from filingtone.workspace import materialize

# Raising context counts to this power keeps rare context words from dominating a vector.
CONTEXT_SMOOTHING = 0.75


def cooccurrences(tokenized: DataFrame, reach: int) -> DataFrame:
    """Count token pairs at most ``reach`` positions apart, in both directions, as ``(word, context, n)``."""
    lagged = {f"before_{n}": shift_right(col("tokens"), n) for n in range(1, reach + 1)}
    windows = tokenized.withColumns(lagged).select(
        inline(arrays_zip("tokens", *lagged)).alias("token", *lagged)
    )
    pairs = windows.select("token", explode(array(*lagged)).alias("other")).dropna()
    pair_keys = least("token", "other").alias("a"), greatest("token", "other").alias(
        "b"
    )
    pair_counts = pairs.groupBy(*pair_keys).count()
    return pair_counts.select(
        stack(lit(2), "a", "b", "b", "a").alias("word", "context"),
        col("count").alias("n"),
    )


def word_vectors(pair_counts: DataFrame) -> DataFrame:
    """Return PPMI vectors as ``(word, context, weight)``, with each word's total co-occurrence count ``n_word``."""
    totals = materialize(pair_counts.groupBy("word").agg(F.sum("n").alias("n_word")))
    contexts = totals.select(
        col("word").alias("context"), (col("n_word") ** CONTEXT_SMOOTHING).alias("mass")
    )
    expected = col("n_word") * col("mass") / contexts.agg(F.sum("mass")).scalar()
    with_marginals = lookup_join(
        lookup_join(pair_counts, contexts, ["context"]), totals, ["word"]
    )
    weighted = with_marginals.withColumn("weight", ln(col("n") / expected))
    return weighted.filter(col("weight") > 0).select(
        "word", "context", "weight", "n_word"
    )


def suggest_lexicon_words(
    tokenized: DataFrame,
    flags: DataFrame,
    limit: int = 25,
    reach: int = 2,
    prior_contexts: int = 20,
) -> DataFrame:
    """For each category, suggest the ``limit`` non-lexicon words closest to the centroid of its lexicon words.

    Returns ``(category, place, word, similarity)``, where ``similarity`` is cosine similarity times the word's
    reliability: ``n / (n + prior_contexts)`` for ``n`` co-occurrences. Lexicon words are also weighted by reliability.
    All tokens serve as contexts, but only alphabetic words are suggested.
    """
    vectors = materialize(word_vectors(materialize(cooccurrences(tokenized, reach))))
    weight = col("weight")
    reliability = col("n_word") / (col("n_word") + prior_contexts)
    norms = vectors.groupBy("word").agg(sqrt(F.sum(weight**2)).alias("length"))
    seeds = lookup_join(
        vectors, norms.join(flags.filter(greatest(*CATEGORIES) > 0), "word"), ["word"]
    )
    centroid_exprs = (
        F.sum(col(c) * reliability * weight / col("length")).alias(c)
        for c in CATEGORIES
    )
    centroids = materialize(seeds.groupBy("context").agg(*centroid_exprs))
    centroid_norms = centroids.agg(
        *(sqrt(F.sum(col(c) ** 2)).alias(c) for c in CATEGORIES)
    ).first()

    def compute_similarity(category: str) -> Column:
        norm_product = sqrt(F.sum(weight**2)) * lit(centroid_norms[category])
        return try_divide(F.sum(reliability * weight * col(category)), norm_product)

    candidates = vectors.filter(col("word").rlike(r"^\p{L}+\z")).join(
        flags, "word", "left_anti"
    )
    with_centroids = lookup_join(candidates, centroids, ["context"], "left")
    scores = with_centroids.groupBy("word").agg(
        *(compute_similarity(c).alias(c) for c in CATEGORIES)
    )
    suggestions = scores.unpivot("word", CATEGORIES, "category", "similarity").filter(
        col("similarity") > 0
    )
    rank = row_number().over(
        Window.partitionBy("category").orderBy(desc("similarity"), "word")
    )
    return suggestions.select(
        "category", rank.alias("place"), "word", "similarity"
    ).filter(col("place") <= limit)
