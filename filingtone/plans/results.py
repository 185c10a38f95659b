"""Queries on the result files of earlier feature runs."""

from pyspark.sql import DataFrame, SparkSession

from filingtone.jobs.inputs import build_scorer_from_tables
from filingtone.jobs.results import store_results, upsert_features
from filingtone.operators.results import (
    RESULT_KEYS,
    find_metric_conflicts,
    audit_results_folder,
    extract_keyed_lines,
    newest_results,
)
from filingtone.plans.filings import worklist_filings
from filingtone.sources.stored import VersionedTable
from filingtone.sources.tables import Tables
from filingtone.workspace import resolve_output_folder


def result_folder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each file in the results folder. Review this report before merging the files."""
    return audit_results_folder(Tables(spark, data_dir)["result_files"])


def latest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's latest features across all runs, one row per scored section."""
    return newest_results(Tables(spark, data_dir)["result_files"])


def result_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find features with conflicting values for the same filing across runs."""
    return find_metric_conflicts(Tables(spark, data_dir)["result_files"])


def unscored_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the worklist's annual reports that have no result row from any run and so need a rerun."""
    reports = worklist_filings(spark, data_dir).select(*RESULT_KEYS, "accession_number")
    scored_keys = (
        extract_keyed_lines(Tables(spark, data_dir)["result_files"])
        .select(*RESULT_KEYS)
        .distinct()
    )
    return reports.join(scored_keys, RESULT_KEYS, "left_anti")


def feature_table_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store earlier results, upsert features computed from ``section_texts``, and return the merged table."""
    tables = Tables(spark, data_dir)
    feature_table = VersionedTable(
        spark, resolve_output_folder(spark, output, "feature-table")
    )
    store_results(tables["result_files"], feature_table)
    return upsert_features(
        feature_table, tables["section_texts"], build_scorer_from_tables(tables)
    )
