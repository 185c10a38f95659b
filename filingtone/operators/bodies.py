"""Select the download that holds each filing's text, and identify filings without a usable one.

A filing's *current body* is its latest download with non-null text. Deduplication runs on a narrow projection,
so the text of repeated downloads is never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    datediff,
    lit,
    max_by,
    struct,
    when,
    year,
)

from filingtone.functions.cells import compact_date
from filingtone.functions.keys import index_file_name, submission_file_path
from filingtone.functions.submissions import defect, header, header_field
from filingtone.operators.filing_index import FILING_KEYS, usable_files
from filingtone.operators.joins import lookup_join, latest_per_key, select_rows
from filingtone.operators.panel import panel_companies, worklist_reports
from filingtone.workspace import materialize


def _landed(downloads: DataFrame) -> DataFrame:
    return downloads.filter(col("raw_text").isNotNull())


def current_downloads(downloads: DataFrame) -> DataFrame:
    """Return the ``download_id`` of each filing's current body."""
    return (
        _landed(downloads)
        .groupBy(*FILING_KEYS)
        .agg(F.max("download_id").alias("download_id"))
    )


def select_bodies(selection: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return the downloads whose ``download_id`` appears in ``selection``, once each."""
    return select_rows(
        downloads.select("download_id", *FILING_KEYS, "raw_text"),
        selection,
        "download_id",
    )


def current_bodies(downloads: DataFrame) -> DataFrame:
    """Return the current body of each filing, with its keys and ``download_id``."""
    return select_bodies(current_downloads(downloads), downloads)


def validation_columns() -> dict[str, Column]:
    """Return a download's ``has_text`` flag and the rejection ``reason`` if its text has no main document."""
    return {"has_text": col("raw_text").isNotNull(), "reason": defect("raw_text")}


def validate_downloads(downloads: DataFrame) -> DataFrame:
    """Add the ``validation_columns`` and drop ``raw_text``."""
    return downloads.withColumns(validation_columns()).drop("raw_text")


def attach_current_bodies(
    reports: DataFrame, validated_downloads: DataFrame
) -> DataFrame:
    """Add each report's current body columns, the ``reason`` if it has no usable body, and its download ``attempts``."""
    body = struct(*validated_downloads.drop(*FILING_KEYS, "has_text").columns)
    current_body = max_by(body, when(col("has_text"), col("download_id"))).alias("body")
    filings = validated_downloads.groupBy(*FILING_KEYS).agg(
        current_body, count("*").alias("attempts")
    )
    reason = (
        when(col("attempts").isNull(), "not_downloaded")
        .when(col("download_id").isNull(), "download_failed")
        .otherwise(col("reason"))
    )
    joined = reports.join(
        filings.select(*FILING_KEYS, "body.*", "attempts"), FILING_KEYS, "left"
    )
    return joined.withColumns(
        {"reason": reason, "attempts": coalesce("attempts", lit(0))}
    )


def locate_bodies(reports: DataFrame, downloads: DataFrame) -> DataFrame:
    """Add each report's ``download_id``, its download ``attempts``, and the ``reason`` if it can't be read.

    The text is scanned once, and only these reports' downloads are checked for a main document.
    """
    reports = materialize(reports)
    attempts = lookup_join(
        downloads.select("download_id", *FILING_KEYS), reports, FILING_KEYS
    )
    return attach_current_bodies(
        reports, validate_downloads(select_bodies(attempts, downloads))
    )


def readable(located_reports: DataFrame) -> DataFrame:
    """Return the reports whose current body has a main document."""
    return located_reports.filter(col("reason").isNull())


def rejected(located_reports: DataFrame) -> DataFrame:
    """Return the unreadable reports as a rejects table, so their downloads can be retried."""
    unreadable = located_reports.filter(col("reason").isNotNull())
    return unreadable.select(
        "cik", "filing_date", "accession_number", "reason", "attempts"
    )


def find_missing_files(
    panel: DataFrame, index_files: DataFrame, reports: DataFrame, current: DataFrame
) -> DataFrame:
    """Return the EDGAR paths of the indexes and submissions the panel still needs, given the ``current`` bodies."""

    def with_path_and_kind(
        df: DataFrame, kind: str, prefix: str, file_path: Column
    ) -> DataFrame:
        return df.select(
            concat(lit(prefix), file_path).alias("path"), lit(kind).alias("kind"), "*"
        )

    indexed_ciks = usable_files(index_files).select("cik").distinct()
    unindexed_ciks = (
        panel_companies(panel).select("cik").join(indexed_ciks, "cik", "left_anti")
    )
    required_filings = worklist_reports(reports, panel).select(*FILING_KEYS)
    missing_filings = required_filings.join(current, FILING_KEYS, "left_anti")
    return with_path_and_kind(
        missing_filings,
        "body",
        "Archives/edgar/data/",
        submission_file_path(*FILING_KEYS),
    ).unionByName(
        with_path_and_kind(
            unindexed_ciks, "index", "submissions/", index_file_name("cik")
        ),
        allowMissingColumns=True,
    )


def reporting_periods(downloads: DataFrame) -> DataFrame:
    """Parse the form, reporting period and filing date from the header of each current body."""
    headers = _landed(downloads).select(
        *FILING_KEYS, "download_id", header("raw_text").alias("header")
    )
    parsed = headers.select(
        *FILING_KEYS,
        "download_id",
        header_field("header", "CONFORMED SUBMISSION TYPE:").alias("form"),
        header_field("header", "CONFORMED PERIOD OF REPORT:").alias("period_end"),
        header_field("header", "FILED AS OF DATE:").alias("filed_on"),
    )
    return (
        latest_per_key(parsed, FILING_KEYS, ["download_id"])
        .drop("download_id")
        .withColumns(
            {name: compact_date(col(name)) for name in ("period_end", "filed_on")}
        )
        .withColumns(
            {
                "fiscal_year": year("period_end"),
                "lag_days": datediff("filed_on", "period_end"),
            }
        )
    )
