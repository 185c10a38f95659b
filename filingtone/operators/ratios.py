"""Compute raw and industry-adjusted distress ratios from the panel."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, max_by, struct, substring, when

from filingtone.functions.cells import is_finite
from filingtone.layout import FIGURES, RATIOS
from filingtone.operators.joins import broadcast_if_small
from filingtone.operators.ordered import (
    exact_percentiles,
    percentile_from_ranks,
    value_ranks,
)
from filingtone.operators.panel import PANEL_KEYS, deduplicate_panel
from filingtone.workspace import materialize


def industry() -> Column:
    """Return the NACE division: the first two characters of the vendor's industry code."""
    return substring("codice_nace", 1, 2).alias("industry")


def _safe_ratio(numerator: Column, denominator: Column) -> Column:
    return when(
        is_finite(numerator) & is_finite(denominator) & (denominator > 0),
        numerator / denominator,
    )


def distress_ratios(panel: DataFrame) -> DataFrame:
    """Compute profitability, leverage, liquidity, turnover and growth ratios; invalid inputs yield null."""
    # Deduplication leaves one row per company-year, so duplicates in the panel can't inflate the window partitions.
    prior_year_window = (
        Window.partitionBy("cik").orderBy("fiscal_year").rangeBetween(-1, -1)
    )
    company_years = deduplicate_panel(panel, "codice_nace", *FIGURES).withColumn(
        "previous", F.max("ricavi").over(prior_year_window)
    )
    assets = col("totale_attivo")
    revenue = col("ricavi")
    prior_revenue = col("previous")
    return company_years.select(
        *PANEL_KEYS,
        industry(),
        _safe_ratio(col("utile_netto"), assets).alias("roa"),
        _safe_ratio(col("totale_debiti"), assets).alias("leverage"),
        _safe_ratio(col("attivo_corrente"), col("passivo_corrente")).alias(
            "current_ratio"
        ),
        _safe_ratio(revenue, assets).alias("turnover"),
        _safe_ratio(revenue - prior_revenue, prior_revenue).alias("revenue_growth"),
    )


def adjust_to_industry(
    ratios: DataFrame, low: float = 1, high: float = 99
) -> DataFrame:
    """Winsorize each ratio at its year's ``low`` and ``high`` percentiles and compare it with its industry peers."""
    values = materialize(
        ratios.unpivot([*PANEL_KEYS, "industry"], RATIOS, "ratio", "value").dropna(
            subset="value"
        )
    )
    group_keys = ["ratio", "fiscal_year"]
    bounds = materialize(
        exact_percentiles(values, group_keys, "value", low=low, high=high)
    )
    clipped = values.join(broadcast_if_small(bounds), group_keys).select(
        *PANEL_KEYS,
        "ratio",
        "industry",
        least(greatest("value", "low"), "high").alias("clipped"),
        struct(*group_keys, "industry").alias("peers"),
    )
    ranks = materialize(value_ranks(clipped, ["peers"], "clipped"))
    medians = ranks.groupBy("peers").agg(
        percentile_from_ranks("clipped", 50).alias("peer_median")
    )
    ranked = clipped.join(ranks, ["peers", "clipped"]).join(
        broadcast_if_small(materialize(medians)), "peers"
    )
    return ranked.select(
        *PANEL_KEYS,
        "ratio",
        "industry",
        "clipped",
        col("n_total").alias("n_peers"),
        col("n_below").alias("peers_below"),
        "peer_median",
        (col("clipped") - col("peer_median")).alias("adjusted"),
    )


def latest_industry(panel: DataFrame) -> DataFrame:
    """Return each company's latest non-null industry."""
    industries = (
        deduplicate_panel(panel, "codice_nace").select(*PANEL_KEYS, industry()).dropna()
    )
    return industries.groupBy("cik").agg(
        max_by("industry", "fiscal_year").alias("industry")
    )
