"""Fuzzy-match company names to registry names within edit distance 2, without a cross join.

Each registry name is split into equal segments. Two edits affect at most two segments, so a matching name contains
all the others unchanged. Both sides therefore remove two segments and hash the remainder into a signature, which
serves as a blocking key: only names that share one are compared. Similar names, such as a sponsor's trusts, may
differ only in the two removed segments; those are split recursively until few names share a signature. Blocking
produces no false negatives.

Spark estimates the size of a signature table from the compressed source names, which is hundreds of times too low,
and would collect it on the driver for a broadcast. All joins here therefore use a sort-merge join hint.
"""

from functools import reduce
from itertools import combinations, pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    floor,
    inline,
    length,
    levenshtein,
    lit,
    substr,
    xxhash64,
)

from filingtone.functions.arrays import explode_if, collection_literal
from filingtone.functions.names import folded_name
from filingtone.operators.companies import with_valid_cik
from filingtone.operators.joins import many_to_many_join
from filingtone.workspace import materialize, materialize_table

MAX_DISTANCE = 2
SEGMENTS = 8
NAMES_PER_SIGNATURE = 32


def _build_signatures(
    names: DataFrame, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Build a signature for each pair of segments in ``rest`` and each of that pair's possible ``length_deltas``.

    The text outside the pair is hashed into ``signature``, and the two segments become the new ``rest``.
    """
    split_specs = [
        {"a": a, "b": b, "a_growth": a_delta, "b_growth": b_delta}
        for a, b in combinations(range(SEGMENTS), 2)
        for a_delta, b_delta in length_deltas
    ]
    # Set the partition count explicitly: the input is small until exploded, so its size must not drive parallelism.
    distinct_names = names.repartition(
        names.sparkSession.sparkContext.defaultParallelism, "name"
    ).distinct()
    exploded = distinct_names.select(
        "*",
        inline(
            collection_literal(
                split_specs, "array<struct<a int, b int, a_growth int, b_growth int>>"
            )
        ),
    )

    text, a, b = col("rest"), col("a"), col("b")
    shift_after_a = col("a_growth")
    shift_after_b = col("a_growth") + col("b_growth")
    original_length = length(text) - shift_after_b

    def get_offset(segment: Column, shift: Column | int) -> Column:
        return floor(segment * original_length / SEGMENTS) + shift

    offsets = (
        lit(0),
        get_offset(a, 0),
        get_offset(a + 1, shift_after_a),
        get_offset(b, shift_after_a),
        get_offset(b + 1, shift_after_b),
        length(text),
    )
    substrings = [
        substr(text, start + 1, stop - start) for start, stop in pairwise(offsets)
    ]
    signature = xxhash64("signature", original_length, a, b, *substrings[::2])
    return exploded.select(
        "name", signature.alias("signature"), concat(*substrings[1::2]).alias("rest")
    )


def candidate_pairs(queries: DataFrame, registry: DataFrame) -> DataFrame:
    """Return ``(asked, listed)`` candidate pairs from two single-column name tables, once per shared signature."""
    delta_range = range(-MAX_DISTANCE, MAX_DISTANCE + 1)
    length_deltas = [
        (a, b)
        for a, b in product(delta_range, delta_range)
        if abs(a) + abs(b) <= MAX_DISTANCE
    ]
    initial_columns = {"signature": lit(0), "rest": col("name")}
    queries, registry = (
        names.toDF("name").dropna().withColumns(initial_columns)
        for names in (queries, registry)
    )
    # All ``rest`` values of up to two characters match each other, so splitting them again would not shrink the block.
    needs_split = (count("*") > NAMES_PER_SIGNATURE) & (
        F.max(length("rest")) > MAX_DISTANCE
    )
    levels = []
    while not levels or not registry.isEmpty():
        registry = _build_signatures(registry, [(0, 0)])
        blocks = materialize_table(
            registry.groupBy("signature").agg(needs_split.alias("crowded"))
        )
        sides = [
            side.join(blocks.hint("merge"), "signature")
            for side in (_build_signatures(queries, length_deltas), registry)
        ]
        sides = list(map(materialize_table, sides))
        levels.append(
            [side.filter("NOT crowded").select("signature", "name") for side in sides]
        )
        queries, registry = (side.filter("crowded") for side in sides)
    queries, registry = (
        reduce(DataFrame.union, parts) for parts in zip(*levels, strict=True)
    )
    queries, registry = queries.toDF("signature", "asked"), registry.toDF(
        "signature", "listed"
    )
    return many_to_many_join(queries, registry.hint("merge"), ["signature"]).drop(
        "signature"
    )


def fuzzy_match_names(queries: DataFrame, registry: DataFrame) -> DataFrame:
    """Return all ``(asked, listed, distance)`` matches within edit distance 2 from two single-column name tables."""
    distance = levenshtein("asked", "listed", MAX_DISTANCE)
    return (
        candidate_pairs(queries, registry)
        .distinct()
        .withColumn("distance", explode_if(distance, lambda n: n >= 0))
    )


def suggest_entries(
    companies: DataFrame, name_column: str, directory: DataFrame
) -> DataFrame:
    """Return ``(row_id, cik, distance)`` for each registry CIK with a name that fuzzy-matches the company's.

    Matching ignores case, spaces and punctuation.
    """
    queries = materialize(
        companies.select("row_id", folded_name(name_column).alias("asked"))
    )
    registry = with_valid_cik(directory, "cik").select(
        "cik", folded_name("company_name").alias("listed")
    )
    matches = fuzzy_match_names(queries.select("asked"), registry.select("listed"))
    matched_entries = matches.join(registry.distinct().hint("merge"), "listed")
    min_distances = matched_entries.groupBy("asked", "cik").agg(
        F.min("distance").alias("distance")
    )
    return queries.join(min_distances.hint("merge"), "asked").select(
        "row_id", "cik", "distance"
    )
