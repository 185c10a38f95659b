"""Jobs that save, merge and update the results of feature runs."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from filingtone.functions.keys import batch_label, parse_batch_number
from filingtone.jobs.inputs import read_input
from filingtone.layout import METRICS, SECTIONS
from filingtone.operators.features import merge_fresh_features
from filingtone.operators.joins import lookup_join
from filingtone.operators.ordered import with_batches
from filingtone.operators.panel import BATCH_SIZE
from filingtone.operators.results import (
    SECTION_RESULT_KEYS,
    COUNTER_COLUMNS,
    distinct_records,
    finished_companies,
    newest_results,
)
from filingtone.operators.scoring import Scorer
from filingtone.operators.sections import current_sections
from filingtone.operators.tallies import observe_sums
from filingtone.sources.csv_files import save_csv
from filingtone.sources.filesystem import require_no_overlap
from filingtone.sources.stored import VersionedTable
from filingtone.sources.text_files import ResultFolder

log = logging.getLogger(__name__)


class ConsolidationResult(NamedTuple):
    """The merged table, with counts of CSV files, rows before deduplication, and malformed records."""

    rows: DataFrame
    n_files: int
    n_rows: int
    n_malformed: int


def consolidate_folder(
    spark: SparkSession, folder: str, output: str, across_files: bool = False
) -> ConsolidationResult:
    """Merge a folder's CSV files into one CSV table, dropping blank and duplicate rows.

    Rows are deduplicated per dataset. With ``across_files``, a shared row is kept only in the first dataset by name.
    Malformed records (an unclosed quote, or a field count that differs from the header) are merged using the
    fields they have, and reported. Nothing is written if the folder has no CSV files.
    """
    require_no_overlap(spark, output, folder)
    files = ResultFolder(spark, folder)
    rows = distinct_records(files.named_headers(), files.records(), across_files)
    n_files = files.count_files()
    if not n_files:
        log.warning("%s holds no CSV file, so nothing was written.", folder)
        return ConsolidationResult(rows.drop(*COUNTER_COLUMNS), 0, 0, 0)
    is_non_blank = ~col("_blank")
    observed, get_totals = observe_sums(
        rows, n_rows=when(is_non_blank, col("_copies")), n_malformed="_malformed"
    )
    result = ConsolidationResult(
        save_csv(observed.filter(is_non_blank).drop(*COUNTER_COLUMNS), output),
        n_files,
        **get_totals(),
    )
    log.info(
        "Merged %d files with %d rows, repeats included, into %s.",
        n_files,
        result.n_rows,
        output,
    )
    if result.n_malformed:
        log.warning(
            "%d records in %s don't fit the header of their file.",
            result.n_malformed,
            folder,
        )
    return result


def refresh_exclusions(
    spark: SparkSession, folder: str, exclusions_path: str, output: str
) -> DataFrame:
    """Save and return the next exclusion list: all companies in ``exclusions_path`` or the results folder."""
    require_no_overlap(spark, output, folder, exclusions_path)
    analyzed = read_input(spark, exclusions_path, "cik_code string")
    files = ResultFolder(spark, folder)
    return save_csv(
        finished_companies(files.named_headers(), files.records(), analyzed), output
    )


def label_batches(
    features: DataFrame,
    input_name: str,
    started_at: datetime,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Add a ``dataset`` batch label to each wide feature row. Companies are batched in numeric CIK order."""
    companies = features.select(
        "cik_code", col("cik_code").cast("long").alias("number")
    ).distinct()
    label = batch_label(input_name, started_at, col("batch")).alias("dataset")
    labels = with_batches(companies, ["number"], batch_size).select("cik_code", label)
    return lookup_join(features, labels, ["cik_code"])


def describe_batches(features: DataFrame) -> DataFrame:
    """Return the company, filing and word counts for each batch label."""
    word_count = sum(coalesce(f"{section}_word_count", lit(0)) for section in SECTIONS)
    return features.groupBy(
        "dataset", parse_batch_number("dataset").alias("batch")
    ).agg(
        count_distinct("cik_code").alias("n_companies"),
        count("*").alias("n_filings"),
        F.sum(word_count).alias("total_words"),
    )


def store_results(results: DataFrame, table: VersionedTable) -> None:
    """Initialize a feature table with the latest results from previous runs."""
    table.write(
        newest_results(results).select(
            *SECTION_RESULT_KEYS, *METRICS, lit("stored").alias("origin")
        )
    )


def upsert_features(
    table: VersionedTable, deliveries: DataFrame, scorer: Scorer
) -> DataFrame:
    """Score the current sections, upsert them into the feature table, and return the updated table.

    Readers see the previous version until the write completes.
    """
    updates = scorer.section_metrics(
        current_sections(deliveries).drop("accession_number")
    )
    table.write(merge_fresh_features(table.read(), updates))
    return table.read()
