"""Join helpers that keep tasks balanced when join keys are skewed."""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc_nulls_first,
    explode,
    last,
    least,
    lit,
    max_by,
    octet_length,
    percentile_approx,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, DataType, StringType, StructType

from filingtone.functions.cells import named
from filingtone.operators.ordered import RunningAggregate, with_running_aggregates
from filingtone.workspace import materialize

BROADCAST_LIMIT_SETTING = "spark.filingtone.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024
MAX_RANGES = 32
PAIRS_PER_TASK = 1_000_000

_BYTES_PER_FIELD = 8
_BYTES_PER_ROW = 16


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            lit(_BYTES_PER_ROW),
        )
    if isinstance(data_type, StringType | BinaryType):
        return coalesce(octet_length(value), lit(0)) + _BYTES_PER_FIELD
    if isinstance(data_type, AtomicType):
        return lit(_BYTES_PER_FIELD)
    raise TypeError(f"Can't measure a column of type {data_type.simpleString()}.")


def _broadcasts_needed(df: DataFrame) -> float:
    size_bytes = df.agg(F.sum(_estimate_bytes(struct("*"), df.schema))).first()[0] or 0
    return size_bytes / max(
        1,
        int(
            df.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
            )
        ),
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size of ``df`` is within the limit; otherwise leave it to a shuffle join.

    Estimating the size scans ``df``, so materialize it first.
    """
    return broadcast(df) if _broadcasts_needed(df) <= 1 else df


def join_in_ranges(
    documents: DataFrame, details: DataFrame, row_id: str
) -> Iterator[DataFrame]:
    """Yield an inner join on a unique ``row_id`` in chunks, each broadcasting one key range of ``details``.

    Document text is not shuffled, and each range is pushed down to the scan. Run the chunks sequentially so that
    only one broadcast is in memory. Above ``MAX_RANGES``, a single shuffle join is cheaper than the repeated scans.
    """
    details = materialize(details)
    n_broadcasts = _broadcasts_needed(details)
    if n_broadcasts > MAX_RANGES:
        yield documents.join(details, row_id)
    elif n_broadcasts <= 1:
        yield documents.join(broadcast(details), row_id)
    else:
        n_ranges = math.ceil(n_broadcasts * 1.25)
        bounds = details.agg(
            percentile_approx(row_id, [n / n_ranges for n in range(1, n_ranges)])
        ).first()[0]
        above_bounds = [
            lit(True),
            *(col(row_id) > bound for bound in bounds),
            lit(False),
        ]
        for above_lower, above_upper in pairwise(above_bounds):
            yield documents.filter(above_lower & ~above_upper).join(
                broadcast_if_small(details.filter(above_lower & ~above_upper)), row_id
            )


def select_rows(
    documents: DataFrame, selection: DataFrame, row_id: str, flags: Sequence[str] = ()
) -> DataFrame:
    """Return the ``documents`` whose unique ``row_id`` is in ``selection``, adding the selection's boolean ``flags``.

    The selection is packed into a bitmap with one bit per ID, so 250 million consecutive IDs are still small enough
    to broadcast and document text is not shuffled. Above the broadcast limit, documents are shuffled once,
    on a join key shared by at most 64 rows.
    """
    word_index = shiftright(col(row_id).cast("long"), 6)
    bit_index = pmod(row_id, lit(64)).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitmaps = {"_chosen": mask} | {
        flag: when(col(flag), mask).otherwise(0) for flag in flags
    }
    packed = selection.groupBy(word_index.alias("_word")).agg(
        *(bit_or(bits).alias(name) for name, bits in bitmaps.items())
    )
    joined = documents.withColumn("_word", word_index).join(
        broadcast_if_small(materialize(packed)), "_word"
    )
    unpacked = joined.withColumns(
        {name: bit_get(name, bit_index) == 1 for name in bitmaps}
    )
    return unpacked.filter("_chosen").drop("_word", "_chosen")


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join to a lookup table with one row per key, allowing Spark to split hot keys.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on its partitioning. A lookup just grouped by the key reuses that shuffle, which prevents the
    split; joining on a struct of the keys forces a new shuffle on both sides.
    """
    join_key = struct(*keys)
    keyed_lookup = (
        lookup.dropna(subset=list(keys)).withColumn("_key", join_key).drop(*keys)
    )
    return df.withColumn("_key", join_key).join(keyed_lookup, "_key", how).drop("_key")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Keep the row that sorts last by ``order_by`` for each key, using partial aggregation before the shuffle.

    Columns named in ``aggregates`` instead hold that aggregate over all rows for the key.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *aggregates)]
    latest_row = max_by(struct(*value_columns), struct(*order_by)).alias("_row")
    deduplicated = df.groupBy(*keys).agg(
        latest_row, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return deduplicated.select(*keys, "_row.*", *aggregates).select(*df.columns)


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    pairs_per_task: int = PAIRS_PER_TASK,
) -> DataFrame:
    """Inner-join two DataFrames, salting keys with very large output to spread them across tasks.

    Spark detects skewed partitions by input size, which misses keys that are moderate on both sides
    but huge in the output. The left rows of such keys are salted and their right rows replicated.
    """
    keys = list(keys)
    left_counts, right_counts = (side.groupBy(*keys).count() for side in (left, right))
    n_splits = least(
        left_counts["count"],
        ceil(left_counts["count"] / pairs_per_task * right_counts["count"]),
    )
    hot_keys = materialize(
        left_counts.join(right_counts, keys)
        .select(*keys, n_splits.alias("_splits"))
        .filter("_splits > 1")
    )
    if hot_keys.isEmpty():
        return left.join(right, keys)

    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = least(coalesce("_splits", lit(1)), lit(4 * n_partitions))
    hot_keys = broadcast_if_small(hot_keys)
    left_salt = pmod(xxhash64(*map(named, left.columns)), n_salts)
    right_salts = explode(sequence(lit(0), n_salts - 1))
    salted, replicated = (
        side.join(hot_keys, keys, "left")
        .withColumn("_salt", salt)
        .drop("_splits")
        .repartition(n_partitions, *keys, "_salt")
        for side, salt in ((left, left_salt), (right, right_salts))
    )
    return salted.join(replicated, [*keys, "_salt"]).drop("_salt")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_time: str,
    right_time: str,
    *,
    forward: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Join each left row to the latest right row at or before its time; unmatched rows get nulls.

    ``forward`` matches the earliest right row at or after that time instead, and ``strict`` excludes equal times.
    Times must be days or years, with at most a few rows per key and time on each side, so that the date range
    bounds the size of each window partition. Use ``asof_join_many`` if the left side has no such bound.
    """
    right_columns = [name for name in right.columns if name not in by]
    # At equal times, right rows sort before left rows, or after them in strict mode so that they do not match.
    tiebreaker = lit(1 if strict else -1)
    candidates = right.dropna(subset=[*by, right_time]).select(
        *by,
        col(right_time).alias("_time"),
        tiebreaker.alias("_tie"),
        struct(*right_columns).alias("_match"),
    )
    timeline = left.withColumns({"_time": col(left_time), "_tie": lit(0)}).unionByName(
        candidates, allowMissingColumns=True
    )
    time_order = desc_nulls_first("_time") if forward else asc_nulls_first("_time")
    running_window = (
        Window.partitionBy(*by)
        .orderBy(time_order, "_tie")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matched = timeline.withColumn(
        "_match", last("_match", ignorenulls=True).over(running_window)
    )
    return matched.filter(col("_tie") == 0).select(*left.columns, "_match.*")


def asof_join_many(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_time: str,
    right_time: str,
    **options: bool,
) -> DataFrame:
    """Run ``asof_join`` with any number of left rows per key and time, looking up each distinct pair once."""
    distinct_keys = left.select(*by, left_time).distinct()
    return lookup_join(
        left,
        asof_join(distinct_keys, right, by, left_time, right_time, **options),
        [*by, left_time],
        "left",
    )


def first_with_prefix(
    prefixes: DataFrame,
    entries: DataFrame,
    prefix_column: str,
    name_column: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """For each distinct prefix, return the entry with the smallest ``name_column`` that starts with it, if any.

    Ties on the name are broken by the remaining columns. Names with a given prefix sort directly after
    that prefix, so only the next entry needs checking, regardless of how many match.
    """
    entry = struct(
        name_column,
        *(column for column in entries.columns if column not in (name_column, *by)),
    )
    queries = prefixes.select(*by, prefix_column, lit(True).alias("_asked"))
    candidates = entries.select(
        *by, col(name_column).alias(prefix_column), entry.alias("_entry")
    )
    merged = (
        queries.unionByName(candidates, allowMissingColumns=True)
        .dropna(subset=[*by, prefix_column])
        .groupBy(*by, prefix_column)
        .agg(F.max("_asked").alias("_asked"), F.min("_entry").alias("_entry"))
    )
    with_next_entry = with_running_aggregates(
        merged,
        by,
        [prefix_column],
        _next=RunningAggregate("min", "_entry", backwards=True),
    )
    matches = with_next_entry.filter(
        col("_asked") & col("_next")[name_column].startswith(col(prefix_column))
    )
    return matches.select(*by, prefix_column, "_next.*")
