"""Join bankruptcy outcomes to reports, financials and matched non-bankrupt control companies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
)

from filingtone.functions.cells import is_finite
from filingtone.layout import CATEGORIES, RATIOS
from filingtone.operators.companies import with_valid_cik
from filingtone.operators.joins import asof_join, asof_join_many, many_to_many_join
from filingtone.operators.ordered import RunningAggregate, with_running_aggregates
from filingtone.operators.panel import PANEL_KEYS, deduplicate_panel
from filingtone.operators.ratios import industry
from filingtone.workspace import materialize

# A report counts as preceding a bankruptcy if a case starts within this many days after it.
HORIZON_DAYS = 730


def case_dates(cases: DataFrame) -> DataFrame:
    """Return the distinct ``(cik, date_filed)`` pairs, dropping cases where either is null."""
    return with_valid_cik(cases).select("cik", "date_filed").dropna().distinct()


def first_cases(cases: DataFrame) -> DataFrame:
    """Return the earliest ``date_filed`` per company, or null if none of its cases has a date."""
    return (
        with_valid_cik(cases)
        .groupBy("cik")
        .agg(F.min("date_filed").alias("date_filed"))
    )


def with_days_to_case(
    filings: DataFrame, cases: DataFrame, many_per_day: bool = False
) -> DataFrame:
    """Add the number of days from ``filing_date`` to the company's next case, or null if there is no later case.

    Set ``many_per_day`` unless each company has at most a few rows per day.
    """
    join_fn = asof_join_many if many_per_day else asof_join
    matched = join_fn(
        filings,
        case_dates(cases),
        ["cik"],
        "filing_date",
        "date_filed",
        forward=True,
        strict=True,
    )
    return matched.select(
        *filings.columns, datediff("date_filed", "filing_date").alias("days_to_case")
    )


def fails_within_horizon() -> Column:
    """Return a non-null boolean indicating whether ``days_to_case`` is within the horizon."""
    return coalesce(col("days_to_case") <= HORIZON_DAYS, lit(False))


def with_outcome(
    filings: DataFrame, cases: DataFrame, many_per_day: bool = False
) -> DataFrame:
    """Add the ``days_to_case`` and ``failed`` outcome columns."""
    return with_days_to_case(filings, cases, many_per_day).withColumn(
        "failed", fails_within_horizon()
    )


def build_study_table(
    results: DataFrame, ratios: DataFrame, cases: DataFrame
) -> DataFrame:
    """Build one row per filing with its tone across all sections, the latest prior year's ratios and its outcome."""

    def weighted_mean(share: Column) -> Column:
        return F.sum(share * col("word_count")) / F.sum(
            when(share.isNotNull(), col("word_count"))
        )

    filings = results.groupBy("cik", "filing_date").agg(
        F.sum("word_count").alias("word_count"),
        *(weighted_mean(col(c)).alias(c) for c in CATEGORIES),
    )
    financials = ratios.select(*PANEL_KEYS, "industry", *RATIOS)
    with_year = filings.withColumn("year", F.year("filing_date"))
    return with_outcome(
        asof_join(
            with_year, financials, ["cik"], "year", "fiscal_year", strict=True
        ).drop("year"),
        cases,
    )


def align_ratios_to_fiscal_period(
    study: DataFrame, reports: DataFrame, periods: DataFrame, ratios: DataFrame
) -> DataFrame:
    """Replace each study row's ratios with those of the exact year in which its reporting period ends.

    Use the ``period_end`` stated in the report body, falling back to the report's ``listed_period``.
    """
    period_source = when(col("period_end").isNotNull(), "body").when(
        col("listed_period").isNotNull(), "index"
    )
    period_end = coalesce("period_end", "listed_period")
    report_periods = reports.join(
        periods.select("cik", "accession_number", "period_end"),
        ["cik", "accession_number"],
        "left",
    )
    report_periods = report_periods.withColumns(
        {
            "period_end": period_end,
            "period_source": period_source,
            "fiscal_year": F.year(period_end),
        }
    )
    with_periods = study.drop("fiscal_year", "industry", *RATIOS).join(
        report_periods, ["cik", "filing_date"], "left"
    )
    financials = ratios.select(
        *PANEL_KEYS, lit(True).alias("has_accounts"), "industry", *RATIOS
    )
    period_columns = "accession_number", "period_end", "period_source", "fiscal_year"
    feature_columns = "word_count", *CATEGORIES, "has_accounts", "industry", *RATIOS
    joined = with_periods.join(financials, PANEL_KEYS, "left").fillna(
        {"has_accounts": False}
    )
    return joined.select(
        "cik",
        "filing_date",
        *period_columns,
        *feature_columns,
        "days_to_case",
        "failed",
    )


def reports_in_years(ranges: DataFrame, reports: DataFrame) -> DataFrame:
    """Join each range to the reports that its ``cik`` filed from ``start_year`` through ``end_year``."""
    start = col("start_year")
    end = col("end_year")
    years = ranges.withColumn("year", explode(when(start <= end, sequence(start, end))))
    reports_with_year = materialize(reports.withColumn("year", F.year("filing_date")))
    return many_to_many_join(years, reports_with_year, ["cik", "year"])


def reports_around_cases(
    cases: DataFrame, reports: DataFrame, years_before: int = 3
) -> DataFrame:
    """Return each case's annual reports filed in the case year or the preceding ``years_before`` calendar years."""
    year = F.year("date_filed")
    year_ranges = with_valid_cik(cases).select(
        "case_id",
        "cik",
        "date_filed",
        (year - years_before).alias("start_year"),
        year.alias("end_year"),
    )
    case_reports = reports_in_years(
        year_ranges, reports.select("cik", "filing_date", "accession_number")
    )
    days = datediff("date_filed", "filing_date")
    # Window partitions are bounded: a case has at most one report per day in its year range.
    case_window = Window.partitionBy("case_id")
    return case_reports.select(
        "case_id",
        "filing_date",
        "cik",
        "accession_number",
        days.alias("days_before"),
        days.eqNullSafe(F.min(when(days > 0, days)).over(case_window)).alias(
            "is_last_before"
        ),
        count("*").over(case_window).alias("n_reports"),
    )


def match_nearest_controls(panel: DataFrame, cases: DataFrame) -> DataFrame:
    """Match each bankrupt company to the non-bankrupt company with the closest total assets.

    Controls come from the same industry and the company's last available fiscal year before bankruptcy.
    When sorted by assets, the nearest control is the next one above or below, so no pairwise join is needed.
    """
    assets = col("assets")
    company_assets = materialize(
        deduplicate_panel(panel, "codice_nace", "totale_attivo")
        .select(*PANEL_KEYS, industry(), col("totale_attivo").alias("assets"))
        .filter(col("industry").isNotNull() & is_finite(assets) & (assets > 0))
        .join(first_cases(cases).withColumn("listed", lit(True)), "cik", "left")
    )
    bankrupt = (
        company_assets.filter(col("fiscal_year") < F.year("date_filed"))
        .groupBy("cik", "date_filed")
        .agg(F.max(struct("fiscal_year", "industry", "assets")).alias("base"))
        .select("cik", "date_filed", "base.*")
    )
    peer_keys = ["fiscal_year", "industry"]
    candidate = struct("assets", col("cik").cast("long").alias("cik")).alias("offer")
    asset_levels = (
        company_assets.filter(col("listed").isNull())
        .select(*peer_keys, "assets", candidate)
        .unionByName(bankrupt.select(*peer_keys, "assets"), allowMissingColumns=True)
        .groupBy(*peer_keys, "assets")
        .agg(F.min("offer").alias("offer"))
    )
    with_neighbours = with_running_aggregates(
        asset_levels,
        peer_keys,
        ["assets"],
        below=RunningAggregate("max", "offer"),
        above=RunningAggregate("min", "offer", backwards=True),
    )

    def sort_key(control: Column) -> Column:
        distance = F.abs(control["assets"] - assets).alias("gap")
        return when(
            control.isNotNull(),
            struct(
                distance, control["cik"].alias("cik"), control["assets"].alias("assets")
            ),
        )

    nearest = with_neighbours.select(
        *peer_keys,
        "assets",
        least(sort_key(col("below")), sort_key(col("above"))).alias("best"),
    )
    return bankrupt.join(nearest, [*peer_keys, "assets"]).select(
        *bankrupt.columns,
        col("best.cik").cast("string").alias("control_cik"),
        col("best.assets").alias("control_assets"),
    )
