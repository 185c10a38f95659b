"""Build the bankruptcy cohort: each case with its latest prior assets and annual report features."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, year

from filingtone.functions.cells import amount
from filingtone.layout import FEATURE_COLUMNS
from filingtone.operators.bodies import readable
from filingtone.operators.companies import resolve_lists
from filingtone.operators.features import report_features
from filingtone.operators.filing_index import FILING_KEYS
from filingtone.operators.joins import asof_join, lookup_join
from filingtone.operators.reshape import pivot_metrics_by_year
from filingtone.operators.scoring import Scorer
from filingtone.operators.sections import cut_sections
from filingtone.sources.filings import Filings
from filingtone.sources.stored import save_table
from filingtone.sources.tables import Tables
from filingtone.workspace import materialize

log = logging.getLogger(__name__)


def _resolve_company_lists(tables: Tables) -> list[DataFrame]:
    company_lists = [
        (tables["bankruptcy_cases"], "name_corp"),
        (tables["wide_financials"], "ragione_sociale"),
    ]
    return resolve_lists(company_lists, tables["company_directory"])


def _get_pre_failure_reports(filings: Filings, bankruptcies: DataFrame) -> DataFrame:
    """Return the reports filed before each company's latest bankruptcy, matched to their downloads."""
    latest_dates = bankruptcies.groupBy("cik").agg(
        F.max("date_filed").alias("date_filed")
    )
    reports = (
        filings.index.reports()
        .join(latest_dates, "cik")
        .filter("filing_date < date_filed")
    )
    return filings.archive.locate(reports.select(*FILING_KEYS, "filing_date"))


def build_cohort(tables: Tables, scorer: Scorer, output: str) -> DataFrame:
    """Write and return one row per case that matches the financials by company name and has a prior report.

    Cases and financials are each reduced per company before the join to avoid a many-to-many fan-out. Only the latest
    report before each case is split into sections and scored.
    """
    cases, financials = (
        df.dropna(subset="cik") for df in _resolve_company_lists(tables)
    )
    bankruptcies = (
        cases.select("cik", "date_filed")
        .dropna()
        .distinct()
        .join(financials.select("cik").distinct(), "cik")
    )
    bankruptcies = materialize(bankruptcies)

    filings = Filings.open(tables)
    reports = materialize(readable(_get_pre_failure_reports(filings, bankruptcies)))
    keys = ["cik", "filing_date", "download_id"]
    assets = pivot_metrics_by_year(financials, ["cik"], amount, ["totale_attivo"]).toDF(
        "cik", "assets_year", "assets"
    )
    with_report = asof_join(
        bankruptcies,
        reports.select(*keys),
        ["cik"],
        "date_filed",
        "filing_date",
        strict=True,
    )
    with_report = with_report.dropna(subset="download_id").withColumn(
        "case_year", year("date_filed")
    )
    members = materialize(
        asof_join(with_report, assets, ["cik"], "case_year", "assets_year", strict=True)
    )

    latest_reports = materialize(
        reports.join(members.select("download_id").distinct(), "download_id")
    )
    sections = cut_sections(filings.archive.bodies(latest_reports))
    features = members.join(
        report_features(latest_reports.select(*keys), sections, scorer), "download_id"
    )
    cohort = lookup_join(cases, features, ["cik", "date_filed"])
    return save_table(
        cohort.select(
            "case_id", "date_filed", "assets_year", "assets", *FEATURE_COLUMNS
        ),
        output,
    )


def trace_case_attrition(tables: Tables) -> DataFrame:
    """Return each case's counts of financial rows, prior reports and readable reports, and its attrition ``stage``.

    Cases with stage ``included`` are the ones ``build_cohort`` returns. The number of cases per stage is logged.
    """
    cases, financials = _resolve_company_lists(tables)
    cases = materialize(cases.select("case_id", "cik", "date_filed"))
    bankruptcies = cases.select("cik", "date_filed").dropna().distinct()
    # A company has at most one report per day, which bounds the size of each window partition.
    running_window = Window.partitionBy("cik").orderBy("filing_date")
    counts = count("*").over(running_window), count_if(col("reason").isNull()).over(
        running_window
    )
    history = _get_pre_failure_reports(Filings.open(tables), bankruptcies).select(
        "cik", "filing_date", *counts
    )
    history = history.toDF("cik", "filing_date", "n_reports", "n_readable")
    prior_counts = asof_join(
        bankruptcies, history, ["cik"], "date_filed", "filing_date", strict=True
    )

    joined = lookup_join(
        cases,
        financials.groupBy("cik").agg(count("*").alias("n_financials")),
        ["cik"],
        "left",
    )
    stage = (
        when(col("date_filed").isNull(), "no_date")
        .when(col("cik").isNull(), "unresolved")
        .when(col("n_financials") == 0, "no_financials")
        .when(col("n_reports") == 0, "no_report")
        .when(col("n_readable") == 0, "unreadable")
        .otherwise("included")
    )
    case_counts = lookup_join(
        joined, prior_counts, ["cik", "date_filed"], "left"
    ).fillna(0)
    attrition = case_counts.select(
        "case_id",
        "cik",
        "n_financials",
        "n_reports",
        "n_readable",
        stage.alias("stage"),
    )
    attrition = materialize(attrition)
    log.info(
        "Cases per stage: %s",
        dict(sorted(attrition.groupBy("stage").count().collect())),
    )
    return attrition
