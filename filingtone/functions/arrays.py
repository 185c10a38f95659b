"""Array helpers for processing each document within a single row."""

import json
import zlib
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_repeat,
    coalesce,
    concat,
    crc32,
    explode,
    from_json,
    get,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    transform,
)


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal of SQL type ``data_type``, avoiding a JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def lookup_constant(
    mapping: Mapping[str, object], value_type: str, key: Column
) -> Column:
    """Look up ``key`` in a constant mapping, returning a value of SQL type ``value_type`` or null if absent.

    Spark map lookups are linear scans, so entries are hashed into small buckets by the key's CRC-32.
    """
    buckets = [{} for _ in range(len(mapping) // 2 + 1)]
    for entry_key, value in mapping.items():
        buckets[zlib.crc32(entry_key.encode()) % len(buckets)][entry_key] = value
    bucket_id = (crc32(key.cast("binary")) % len(buckets)).cast("int")
    keys = collection_literal(
        [list(bucket) for bucket in buckets], "array<array<string>>"
    )[bucket_id]
    values = collection_literal(
        [list(bucket.values()) for bucket in buckets], f"array<array<{value_type}>>"
    )[bucket_id]
    return get(values, array_position(keys, key).cast("int") - 1)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def explode_if(value: Column, condition: Callable[[Column], Column]) -> Column:
    """Return a generator column that emits ``value`` if it satisfies ``condition`` and drops the row otherwise.

    With a plain ``where``, predicate pushdown through the projection would evaluate an expensive ``value`` twice.
    """
    return explode(F.filter(array(value), lambda x: condition(x)))


def indices(items: Column) -> Column:
    """Return the 0-based indices of an array."""
    return transform(items, lambda _, i: i)


def drop_last(items: Column) -> Column:
    """Drop the last element of an array."""
    return let(items, lambda arr: F.slice(arr, 1, greatest(size(arr) - 1, lit(0))))


def shift_right(items: Column, offset: int) -> Column:
    """Shift a string array right by ``offset``, left-padding with nulls and preserving its length."""
    padding = array_repeat(lit(None).cast("string"), offset)
    return F.slice(concat(padding, items), 1, size(items))


def term_counts(tokens: Column) -> Column:
    """Count occurrences of each distinct token, returning ``array<struct<token, n>>``."""

    def run_length_encode(sorted_tokens: Column) -> Column:
        def encode_run(ends: Column, end: Column, run_index: Column) -> Column:
            length = end - coalesce(get(ends, run_index - 1), lit(-1))
            return struct(
                get(sorted_tokens, end).alias("token"), length.cast("long").alias("n")
            )

        run_ends = F.filter(
            indices(sorted_tokens),
            lambda i: ~get(sorted_tokens, i).eqNullSafe(get(sorted_tokens, i + 1)),
        )
        return let(
            run_ends,
            lambda ends: transform(
                ends, lambda end, run_index: encode_run(ends, end, run_index)
            ),
        )

    return let(sort_array(tokens), run_length_encode)


def vector_size(tokens: Column) -> Column:
    """Return ``struct<n_terms, squared_norm>`` for the term frequency vector of a token array."""

    def compute_stats(terms: Column) -> Column:
        squared_norm = aggregate(
            terms["n"], lit(0).cast("long"), lambda acc, n: acc + n * n
        )
        return struct(
            size(terms).cast("long").alias("n_terms"),
            squared_norm.alias("squared_norm"),
        )

    return let(term_counts(tokens), compute_stats)
