"""Deduplicate and upsert the company-year panel, and build the worklist for a feature run."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    median,
    min_by,
    struct,
    when,
    year,
)

from filingtone.functions.cells import is_finite
from filingtone.functions.keys import year_end, year_start
from filingtone.layout import FIGURES
from filingtone.operators.companies import with_valid_cik
from filingtone.operators.joins import broadcast_if_small
from filingtone.operators.ordered import with_batches
from filingtone.workspace import materialize

BATCH_SIZE = 200
PANEL_KEYS = ["cik", "fiscal_year"]


def deduplicate_panel(panel: DataFrame, *columns: str) -> DataFrame:
    """Keep ``columns`` from each company-year's first row in file order, and add its row count as ``n_rows``."""
    valid_rows = with_valid_cik(panel).filter(col("fiscal_year").isNotNull())
    first_values = [
        min_by(column, "row_id").alias(column) for column in ("row_id", *columns)
    ]
    return valid_rows.groupBy(*PANEL_KEYS).agg(
        *first_values, count("*").alias("n_rows")
    )


def exclusion_flags(panel: DataFrame, analyzed: DataFrame) -> DataFrame:
    """Flag each company-year with ``run_analysis``.

    The flag is false if the company is already analyzed and the year is the one before its last available year.
    """
    analyzed_ciks = (
        with_valid_cik(analyzed, "cik_code")
        .select("cik", lit(True).alias("finished"))
        .distinct()
    )
    company_years = deduplicate_panel(panel, "ultimo_anno_disp").withColumn(
        "year_before", col("ultimo_anno_disp") - 1
    )
    is_excluded = col("finished").isNotNull() & col("fiscal_year").eqNullSafe(
        col("year_before")
    )
    flagged = company_years.join(analyzed_ciks, "cik", "left")
    return flagged.select(
        *PANEL_KEYS, "row_id", "year_before", (~is_excluded).alias("run_analysis")
    )


def panel_companies(panel: DataFrame) -> DataFrame:
    """Return each company's lowest row ID (``first_row``) and distinct fiscal years (``own_years``)."""
    return (
        with_valid_cik(panel)
        .groupBy("cik")
        .agg(
            F.min("row_id").alias("first_row"),
            collect_set("fiscal_year").alias("own_years"),
        )
    )


def panel_years(panel: DataFrame) -> DataFrame:
    """Return the distinct fiscal years of panel rows with a valid CIK."""
    return (
        with_valid_cik(panel)
        .select(col("fiscal_year").alias("year"))
        .dropna()
        .distinct()
    )


def company_batches(panel: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Assign the rows of ``panel_companies`` to batches in file order."""
    return with_batches(panel_companies(panel), ["first_row"], batch_size)


def build_worklist(panel: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Build the cross product of companies and panel years, with each year's date range and each company's batch."""
    all_years = panel_years(panel).agg(collect_list("year")).scalar()
    companies = company_batches(panel, batch_size).withColumn("all_years", all_years)
    return companies.withColumn("year", explode("all_years")).select(
        "cik",
        "year",
        array_contains("own_years", col("year")).alias("in_panel"),
        year_start("year").alias("date_start"),
        year_end("year").alias("date_end"),
        "batch",
    )


def filter_to_panel_years(reports: DataFrame, panel: DataFrame) -> DataFrame:
    """Keep the reports filed in a year covered by the panel."""
    years = broadcast_if_small(materialize(panel_years(panel)))
    return reports.join(years, year("filing_date") == years["year"], "left_semi")


def worklist_reports(reports: DataFrame, panel: DataFrame) -> DataFrame:
    """Return the reports matching the worklist without building its company-year cross product."""
    return filter_to_panel_years(reports, panel).join(
        panel_companies(panel), "cik", "left_semi"
    )


def upsert_delivery(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """Upsert delivered figures into the stored panel. Missing figures never overwrite stored values.

    ``origin`` tracks which sources a company-year has appeared in, so the upsert is idempotent.
    """
    update_columns = [figure for figure in FIGURES if figure in delivery.columns]
    merged = stored.join(
        delivery.select(*PANEL_KEYS, struct(*update_columns).alias("new")),
        PANEL_KEYS,
        "full",
    )
    origin = (
        when(col("new").isNull(), col("origin"))
        .when(col("origin").isin("stored", "both"), "both")
        .otherwise("delivered")
    )
    updates = {
        figure: coalesce(col("new")[figure], figure) for figure in update_columns
    }
    return merged.withColumns({**updates, "origin": origin}).drop("new")


def find_unit_errors(
    panel: DataFrame, factor: float = 100, min_years: int = 3
) -> DataFrame:
    """Find figures more than ``factor`` times larger or smaller than the company's median for that metric.

    These outliers usually come from mixing units and thousands. Profits are excluded because they can cross zero.
    """
    size_metrics = [
        figure for figure in FIGURES if figure not in ("ebit", "utile_netto")
    ]
    value = col("value")
    figures = deduplicate_panel(panel, *size_metrics).unpivot(
        PANEL_KEYS, size_metrics, "metric", "value"
    )
    # After deduplication, each window partition has at most one row per year.
    metric_window = Window.partitionBy("cik", "metric")
    with_stats = figures.filter(is_finite(value) & (value > 0)).withColumns(
        {
            "usual": median(value).over(metric_window),
            "n_years": count("*").over(metric_window),
        }
    )
    is_outlier = (value > factor * col("usual")) | (value * factor < col("usual"))
    return with_stats.filter((col("n_years") >= min_years) & is_outlier)
