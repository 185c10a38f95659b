"""Analyze tone by industry, over time and in the years before bankruptcy."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    lag,
    lit,
    min_by,
    product,
    stddev_samp,
    struct,
    when,
)

from filingtone.operators.joins import broadcast_if_small
from filingtone.operators.ordered import exact_percentiles
from filingtone.operators.outcomes import first_cases, with_days_to_case
from filingtone.operators.results import SECTION_RESULT_KEYS
from filingtone.workspace import materialize


def industry_year_summary(study: DataFrame) -> DataFrame:
    """Summarize negative tone and failure rates by industry and year, by each separately, and overall."""
    industry = coalesce("industry", lit("unknown"))
    year = F.year("filing_date")
    grouping_sets = {
        "industry_year": (industry, year),
        "industry": (industry, lit(None)),
        "year": (lit(None), year),
        "total": (lit(None), lit(None)),
    }
    group_keys = [
        struct(
            lit(level).alias("level"),
            industry_key.alias("industry"),
            year_key.alias("year"),
        )
        for level, (industry_key, year_key) in grouping_sets.items()
    ]
    filings = study.select("cik", "filing_date", "industry", "negative", "failed")
    exploded = filings.withColumn("group", explode(array(*group_keys)))
    summary = exploded.groupBy("group").agg(
        count("*").alias("n_filings"),
        count_distinct("cik").alias("n_companies"),
        avg(col("failed").cast("int")).alias("failed_share"),
        avg("negative").alias("mean_negative"),
        stddev_samp("negative").alias("sd_negative"),
    )
    medians = exact_percentiles(exploded, ["group"], "negative", median_negative=50)
    return summary.join(medians, "group", "left").select("group.*", "*").drop("group")


def changes_over_time(results: DataFrame) -> DataFrame:
    """Compute each section's change in tone and length since the company's previous report."""
    # Results have one row per company, section and day, so the date range bounds the window partition size.
    window = Window.partitionBy("cik", "section_name").orderBy("filing_date")
    tone_cols = ("negative", "uncertainty", "litigious")
    changes = ((col(c) - lag(c).over(window)).alias(f"{c}_change") for c in tone_cols)
    return results.select(
        *SECTION_RESULT_KEYS,
        lag("filing_date").over(window).alias("previous_date"),
        *changes,
        (col("word_count") / lag("word_count").over(window)).alias("length_ratio"),
        avg("negative").over(window.rowsBetween(-3, -1)).alias("trailing_negative"),
    )


def run_up_to_bankruptcy(results: DataFrame, cases: DataFrame) -> DataFrame:
    """Compare mean negative tone by years before bankruptcy with non-bankrupt companies in the same filing years."""
    scored = results.filter(col("negative").isNotNull())
    tones = materialize(
        scored.select(
            *SECTION_RESULT_KEYS, F.year("filing_date").alias("year"), "negative"
        )
    )
    bankruptcies = first_cases(cases)
    non_bankrupt = tones.join(bankruptcies, "cik", "left_anti")
    benchmarks = non_bankrupt.groupBy("section_name", "year").agg(
        avg("negative").alias("benchmark")
    )
    failing = with_days_to_case(
        tones.join(bankruptcies, "cik", "left_semi"), cases
    ).dropna(subset="days_to_case")
    return (
        failing.join(
            broadcast_if_small(materialize(benchmarks)),
            ["section_name", "year"],
            "left",
        )
        .groupBy(
            "section_name",
            ceil(col("days_to_case") / 365).cast("int").alias("years_before"),
        )
        .agg(
            count("*").alias("n_filings"),
            count_distinct("cik").alias("n_companies"),
            avg("negative").alias("mean_negative"),
            avg("benchmark").alias("sound_negative"),
        )
    )


def survival_curves(
    results: DataFrame, cases: DataFrame, section_name: str = "item7"
) -> DataFrame:
    """Compute Kaplan-Meier curves for companies with above-median initial negative tone and for the rest.

    The study ends on the date of the last case. Companies without a subsequent case are right-censored at that date.
    """
    study_end = lit(cases.agg(F.max("date_filed")).first()[0]).cast("date")
    is_eligible = (col("section_name") == section_name) & col("negative").isNotNull()
    first_filings = (
        results.filter(is_eligible & (col("filing_date") < study_end))
        .groupBy("cik")
        .agg(
            F.min("filing_date").alias("filing_date"),
            min_by("negative", "filing_date").alias("negative"),
        )
    )
    cohort = materialize(with_days_to_case(first_filings, cases))
    median = exact_percentiles(cohort, [], "negative", median=50).scalar()
    exits = (
        cohort.withColumns(
            {
                "tone_group": when(col("negative") > median, "high").otherwise("low"),
                "days": coalesce("days_to_case", datediff(study_end, "filing_date")),
            }
        )
        .groupBy("tone_group", "days")
        .agg(count("*").alias("leaving"), count("days_to_case").alias("failures"))
    )
    # After aggregation, each window partition has at most one row per day.
    window = Window.partitionBy("tone_group")
    events = exits.withColumn(
        "at_risk", F.sum("leaving").over(window.orderBy(desc("days")))
    ).filter("failures > 0")
    survival = product(1 - col("failures") / col("at_risk")).over(
        window.orderBy("days")
    )
    return events.select(
        "tone_group", "days", "at_risk", "failures", survival.alias("survival")
    )
