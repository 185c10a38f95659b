"""Order-dependent operations on groups of any size: running aggregates, ranks, percentiles and batches.

A window function processes each group in a single task. Here rows are range-partitioned instead; each partition
evaluates its own window and combines the result with the aggregate of the preceding partitions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
)

from filingtone.workspace import materialize


def _null_safe_add(own: Column, carried: Column) -> Column:
    return coalesce(own + carried, own, carried)


def _null_safe_xor(own: Column, carried: Column) -> Column:
    return coalesce(own.bitwiseXOR(carried), own, carried)


# Maps each kind of running aggregate to its aggregate function and a function that merges two partial results.
_AGGREGATE_FUNCTIONS = {
    "sum": (F.sum, _null_safe_add),
    "min": (F.min, least),
    "max": (F.max, greatest),
    "xor": (bit_xor, _null_safe_xor),
}


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative sum, min, max or XOR of ``value``, including the current row; ``backwards`` reverses the order."""

    kind: Literal["sum", "min", "max", "xor"]
    value: Column | str
    backwards: bool = False


def with_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregates within each group. ``order_by`` must uniquely identify the rows of a group."""
    group_key = struct(*group_by) if group_by else lit(0)
    # Range bounds are sampled, so materialize to ensure both downstream branches read the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumns(
            {"_group": group_key, "_slice": spark_partition_id()}
        )
    )
    partition_aggregates = []
    carry_columns = []
    result_columns = []
    for name, spec in columns.items():
        aggregate, combine = _AGGREGATE_FUNCTIONS[spec.kind]
        direction = desc if spec.backwards else asc
        carry_window = Window.partitionBy("_group").orderBy(direction("_slice"))
        local_window = Window.partitionBy("_group", "_slice").orderBy(
            *map(direction, order_by)
        )
        carry_value = aggregate(name).over(
            carry_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        local_value = aggregate(spec.value).over(
            local_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        partition_aggregates.append(aggregate(spec.value).alias(name))
        carry_columns.append(carry_value.alias(name))
        result_columns.append(combine(local_value, col("_carry")[name]).alias(name))

    # Only groups that span a partition boundary need a carry value, so the lookup has at most two rows per partition.
    n_partitions = count("*").over(Window.partitionBy("_group"))
    carry_lookup = (
        partitioned.groupBy("_group", "_slice")
        .agg(*partition_aggregates)
        .select(
            "_group",
            "_slice",
            struct(*carry_columns).alias("_carry"),
            n_partitions.alias("_n_slices"),
        )
        .filter(col("_n_slices") > 1)
    )
    joined = partitioned.join(broadcast(carry_lookup), ["_group", "_slice"], "left")
    return joined.select("*", *result_columns).drop(
        "_group", "_slice", "_carry", "_n_slices"
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a global row number, starting at 1."""
    return with_running_aggregates(
        df, [], order_by, **{output_column: RunningAggregate("sum", lit(1))}
    )


def with_batches(df: DataFrame, order_by: Sequence[str], batch_size: int) -> DataFrame:
    """Add ``batch``: 0 for the first ``batch_size`` rows, 1 for the next, and so on."""
    if batch_size < 1:
        raise ValueError("A batch must hold at least one row.")
    numbered = with_row_numbers(df, order_by, "batch")
    return numbered.withColumn("batch", floor((col("batch") - 1) / batch_size))


def value_ranks(df: DataFrame, group_by: Sequence[str], value_column: str) -> DataFrame:
    """Return the row counts ``n_equal``, ``n_below`` and ``n_total`` for each group and distinct non-null value."""
    counts = (
        df.filter(col(value_column).isNotNull())
        .groupBy(*group_by, value_column)
        .agg(count("*").alias("n_equal"))
    )
    ranked = with_running_aggregates(
        counts,
        group_by,
        [value_column],
        up=RunningAggregate("sum", "n_equal"),
        down=RunningAggregate("sum", "n_equal", backwards=True),
    )
    n_below = col("up") - col("n_equal")
    n_total = n_below + col("down")
    return ranked.select(
        *group_by,
        value_column,
        "n_equal",
        n_below.alias("n_below"),
        n_total.alias("n_total")
    )


def percentile_from_ranks(value_column: str, percent: float) -> Column:
    """Build an aggregate expression for the exact, linearly interpolated percentile of a group's ``value_ranks``."""
    position = (col("n_total") - 1) * percent / 100
    lower = F.max(when(col("n_below") <= floor(position), col(value_column)))
    upper = F.max(when(col("n_below") <= ceil(position), col(value_column)))
    fraction = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(lower + (upper - lower) * fraction)


def exact_percentiles(
    df: DataFrame, group_by: Sequence[str], value_column: str, **percentiles: float
) -> DataFrame:
    """Return one row per group, with a column for each named percentile of its non-null values."""
    percentile_columns = [
        percentile_from_ranks(value_column, percent).alias(name)
        for name, percent in percentiles.items()
    ]
    return (
        value_ranks(df, group_by, value_column)
        .groupBy(*group_by)
        .agg(*percentile_columns)
    )
