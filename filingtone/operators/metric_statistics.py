"""Summary statistics, pairwise correlations and bankruptcy prediction performance for the text metrics."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    inline,
    lit,
    monotonically_increasing_id,
    nullif,
    percentile_approx,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from filingtone.functions.arrays import collection_literal
from filingtone.functions.cells import all_finite, is_finite
from filingtone.layout import METRICS
from filingtone.operators.joins import lookup_join
from filingtone.operators.ordered import (
    RunningAggregate,
    value_ranks,
    with_running_aggregates,
)
from filingtone.operators.outcomes import with_outcome
from filingtone.operators.results import SECTION_RESULT_KEYS, unpivot_metrics
from filingtone.workspace import materialize

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

_SERIES_KEYS = ["section_name", "metric"]


def quantile_summary(results: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute each metric's count, range, mean and approximate quantiles; rank error is at most n / accuracy."""
    values = unpivot_metrics(results, "section_name").filter(is_finite(col("value")))
    summary = values.groupBy(*_SERIES_KEYS).agg(
        count("*").alias("n"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        avg("value").alias("mean"),
        percentile_approx("value", list(QUANTILES.values()), accuracy).alias(
            "quantiles"
        ),
    )
    return summary.withColumns(
        {name: col("quantiles")[i] for i, name in enumerate(QUANTILES)}
    ).drop("quantiles")


def _mean_ranks(df: DataFrame) -> DataFrame:
    """For each ``row_id``, return the rank of every metric within its section. Ties get their average rank."""
    metric_index = array_position(lit(list(METRICS)), col("metric"))
    values = unpivot_metrics(df, "row_id", "section_name").withColumn(
        "metric", metric_index
    )
    rank = (col("n_below") + (col("n_equal") + 1) / 2).alias("rank")
    # The lookup returns section and metric with the rank, so the left side only shuffles them inside its join key.
    ranks = value_ranks(values, _SERIES_KEYS, "value").withColumn(
        "found", struct(*_SERIES_KEYS, rank)
    )
    ranked = lookup_join(values, ranks, [*_SERIES_KEYS, "value"]).select(
        "row_id", "found.*"
    )
    # Repartition first: a row's ranks are spread across partitions, so partial aggregation would only add null padding.
    by_row = ranked.repartition("row_id").groupBy("row_id", "section_name")
    return by_row.agg(
        *(
            F.max(when(col("metric") == i, col("rank"))).alias(name)
            for i, name in enumerate(METRICS, 1)
        )
    )


def correlations(results: DataFrame) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations per section, over rows where all metrics are finite.

    ``results`` must have one row per filing and section. Only the ranking step shuffles individual values.
    """
    metric_names = sorted(METRICS)
    valid_rows = results.filter(col("section_name").isNotNull() & all_finite(METRICS))
    # Checkpoint to keep the surrogate IDs stable; they are much smaller than the filing keys.
    with_ids = materialize(
        valid_rows.select(
            monotonically_increasing_id().alias("row_id"), "section_name", *METRICS
        )
    )
    values, ranks = (
        df.select(
            "section_name",
            lit(method).alias("method"),
            array(*metric_names).alias("numbers"),
        )
        for method, df in (("pearson", with_ids), ("spearman", _mean_ranks(with_ids)))
    )

    def pivot_correlation(method: str) -> Column:
        return F.max(when(col("method") == method, col("correlation"))).alias(method)

    x = col("numbers")[col("a")]
    y = col("numbers")[col("b")]
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = when(
        both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    )
    metric_pairs = [
        {"a": a, "b": b} for a, b in combinations(range(len(metric_names)), 2)
    ]
    return (
        values.unionByName(ranks)
        .select(
            "*", inline(collection_literal(metric_pairs, "array<struct<a int, b int>>"))
        )
        .groupBy("section_name", "a", "b", "method")
        .agg(count("*").alias("n"), correlation.alias("correlation"))
        .groupBy("section_name", "a", "b", "n")
        .agg(pivot_correlation("pearson"), pivot_correlation("spearman"))
        .withColumns({column: lit(metric_names)[col(column)] for column in ("a", "b")})
        .withColumnsRenamed({"a": "metric_a", "b": "metric_b"})
    )


def area_under_roc(
    df: DataFrame, group_by: list[str], score: str, label: str = "failed"
) -> DataFrame:
    """Compute the exact ROC ``auc`` per group, plus each class's size and mean score. Tied pairs count as 0.5."""
    class_counts = count_if(label).alias("failing"), count_if(~col(label)).alias(
        "other"
    )
    counts = df.groupBy(*group_by, score).agg(*class_counts)
    cumulative = with_running_aggregates(
        counts, group_by, [score], other_so_far=RunningAggregate("sum", "other")
    )
    mann_whitney_u = F.sum(col("failing") * (col("other_so_far") - col("other") / 2))

    def mean_score(count_column: str) -> Column:
        return F.sum(
            when(col(count_column) > 0, col(count_column) * col(score))
        ) / nullif(F.sum(count_column), lit(0))

    return cumulative.groupBy(*group_by).agg(
        F.sum("failing").alias("n_failing"),
        F.sum("other").alias("n_other"),
        mean_score("failing").alias("mean_failing"),
        mean_score("other").alias("mean_other"),
        try_divide(try_divide(mann_whitney_u, F.sum("failing")), F.sum("other")).alias(
            "auc"
        ),
    )


def predictive_power(results: DataFrame, cases: DataFrame) -> DataFrame:
    """Compute the ROC AUC of each metric, per section, as a univariate predictor of bankruptcy."""
    labelled = with_outcome(results.select(*SECTION_RESULT_KEYS, *METRICS), cases)
    return area_under_roc(
        unpivot_metrics(labelled, "section_name", "failed"), _SERIES_KEYS, "value"
    )
