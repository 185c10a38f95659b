"""Incrementally ingest index files and submissions, and extract reports or their sections."""

import logging
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from filingtone.jobs.threads import run_concurrently
from filingtone.operators.bodies import readable, rejected
from filingtone.operators.filing_index import select_fetched_files, find_new_fetches
from filingtone.operators.sections import cut_sections
from filingtone.operators.tallies import observe_sums
from filingtone.sources.archive import StoredArchive, read_catalog, append_to_archive
from filingtone.sources.filesystem import exists, require_no_overlap
from filingtone.sources.filings import Filings, index_path
from filingtone.sources.index import Index, StoredIndex
from filingtone.sources.stored import save_parts, save_table
from filingtone.sources.tables import Tables, create_small_table
from filingtone.sources.text_files import read_index_folder, read_new_downloads

log = logging.getLogger(__name__)

_REPORT_COLUMNS = ["cik", "filing_date", "accession_number", "download_id"]
_SECTION_COLUMNS = [
    "cik",
    "filing_date",
    "section_name",
    "accession_number",
    "section_pos",
    "section_text",
]


class ExtractionResult(NamedTuple):
    """The output tables written by ``extract_sections``."""

    sections: DataFrame
    rejected: DataFrame
    counts: DataFrame


def load_index(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Ingest new and changed index files from ``folder`` into the data folder ``output``, and return all entries.

    Files are appended to ``submission_files.parquet``, so each is read only once and its contents are retained if a
    later fetch overwrites it. From there, valid files are loaded into ``index`` and the rest go to ``quarantine``.
    """
    require_no_overlap(spark, output, folder)
    tables = Tables(spark, output)
    files = read_index_folder(spark, folder)
    if exists(spark, tables.path("submission_files")):
        files = select_fetched_files(
            find_new_fetches(files, tables["submission_files"]), files
        )
    files.write.parquet(tables.path("submission_files"), mode="append")
    return StoredIndex.write(
        tables["submission_files"], index_path(tables), f"{output}/quarantine"
    ).entries()


def load_archive(
    spark: SparkSession, folder: str, output: str, index: Index | None = None
) -> StoredArchive:
    """Append a folder's new and changed files, one per submission, to a stored archive, and return the archive.

    Existing rows are never modified, so a ``download_id`` always identifies the same text.
    """
    require_no_overlap(spark, output, folder)
    for downloads in read_new_downloads(folder, read_catalog(spark, output)):
        append_to_archive(downloads, output, index)
    return StoredArchive.open(spark, output)


def store_filings(index_files: DataFrame, downloads: DataFrame, output: str) -> Filings:
    """Write the index and downloads to ``output`` for later queries. Subsequent calls append only new rows."""
    tables = Tables(downloads.sparkSession, output)
    index = StoredIndex.write(index_files, index_path(tables))
    append_to_archive(downloads, tables.path("raw_filings"), index)
    return Filings(index, StoredArchive.open(tables.spark, tables.path("raw_filings")))


def extract_bodies(
    filings: Filings,
    companies: DataFrame | Iterable[str | int],
    start_year: int | None,
    end_year: int | None,
    output: str,
) -> DataFrame:
    """Write and return the annual reports filed by ``companies`` in a range of years, with their ``raw_text``.

    ``companies`` is an iterable of CIKs or a DataFrame with a ``cik`` column; CIKs need not be normalized. The text is
    the current body, unmodified even if corrupt. ``raw_text`` and ``download_id`` are null for reports with no body.
    """
    if not isinstance(companies, DataFrame):
        companies = create_small_table(
            filings.index.rows.sparkSession,
            [(str(cik),) for cik in companies],
            "cik string",
        )
    reports, archive = filings.request(companies, start_year, end_year)
    missing = reports.filter(col("download_id").isNull()).withColumn(
        "raw_text", lit(None).cast("string")
    )
    parts = [missing, *archive.bodies_with(reports, "filing_date")]
    return save_parts(
        [part.select(*_REPORT_COLUMNS, "raw_text") for part in parts], output
    )


def filing_counts(
    reports: DataFrame, start_year: int | None = None, end_year: int | None = None
) -> DataFrame:
    """Count extracted and rejected reports per company, labelled with the year range.

    An omitted start or end year defaults to the year of the company's first or last report.
    """
    year = F.year("filing_date")
    return reports.groupBy("cik").agg(
        coalesce(lit(start_year), F.min(year)).alias("start_year"),
        coalesce(lit(end_year), F.max(year)).alias("end_year"),
        count_if(col("reason").isNull()).alias("n_extracted"),
        count("reason").alias("n_rejected"),
    )


def extract_sections(
    filings: Filings,
    output: str,
    companies: DataFrame | None = None,
    start_year: int | None = None,
    end_year: int | None = None,
) -> ExtractionResult:
    """Write the plain-text sections of annual reports, the rejected reports, and per-company counts.

    Reports can be filtered by filing year and by ``companies``, a DataFrame whose ``cik`` need not be normalized.
    Sections are extracted in the task that reads the body and are written once.
    """
    reports, archive = filings.request(companies, start_year, end_year)
    bodies = archive.bodies_with(readable(reports), "filing_date")
    counts, totals = observe_sums(
        filing_counts(reports, start_year, end_year),
        saved="n_extracted",
        rejected="n_rejected",
    )
    output_tables = run_concurrently(
        lambda: save_parts(
            [cut_sections(part).select(*_SECTION_COLUMNS) for part in bodies],
            f"{output}/sections",
        ),
        lambda: save_table(rejected(reports), f"{output}/rejected"),
        lambda: save_table(counts, f"{output}/counts"),
    )
    log.info(
        "Sections are in %s/sections, and the filings per company in %s/counts: %s.",
        output,
        output,
        totals(),
    )
    return ExtractionResult(*output_tables)
