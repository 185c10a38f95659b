"""Queries on the filing index, downloaded filings and their documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, sha2, size

from filingtone.functions.markup import plain_text
from filingtone.functions.submissions import ALL_ITEMS
from filingtone.functions.text import tokens
from filingtone.jobs.filings import (
    extract_bodies,
    extract_sections,
    filing_counts,
    load_archive,
    store_filings,
)
from filingtone.operators import filing_index
from filingtone.operators.bodies import (
    find_missing_files,
    readable,
    rejected,
    reporting_periods,
)
from filingtone.operators.outcomes import reports_around_cases
from filingtone.operators.panel import worklist_reports
from filingtone.operators.sections import (
    summarize_section_coverage,
    cut_sections,
    list_documents,
    list_headings,
    extract_main_documents,
    find_suspect_sections,
)
from filingtone.sources.csv_files import save_csv
from filingtone.sources.filings import Filings, open_archive, open_index
from filingtone.sources.stored import save_table
from filingtone.sources.tables import Tables
from filingtone.sources.text_files import write_archive
from filingtone.workspace import resolve_output_folder


def _index(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_index(Tables(spark, data_dir)).entries()


def _located_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_archive(Tables(spark, data_dir)).locate(annual_reports(spark, data_dir))


def _current_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = open_archive(Tables(spark, data_dir))
    return archive.bodies(archive.current())


def annual_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10-K filings, deduplicated by company and filing date."""
    return open_index(Tables(spark, data_dir)).reports()


def worklist_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annual reports in the panel's scoring worklist, whether or not they have been downloaded."""
    return worklist_reports(
        annual_reports(spark, data_dir), Tables(spark, data_dir)["company_panel"]
    )


def index_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filings whose date or form type changed in the registry, leaving earlier features with stale keys."""
    return filing_index.find_conflicting_entries(
        Tables(spark, data_dir)["submission_files"]
    )


def amendment_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each 10-K/A to the annual report it most likely amends."""
    return filing_index.link_amendments(_index(spark, data_dir))


def reporting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps and late-filing notices between a company's annual reports. Both often precede distress."""
    return filing_index.reporting_gaps(_index(spark, data_dir))


def case_window_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annual reports each bankrupt company filed in the year of its case and the three prior years."""
    return reports_around_cases(
        Tables(spark, data_dir)["bankruptcy_cases"], annual_reports(spark, data_dir)
    )


def fetch_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a CSV manifest of the registry paths that still need downloading for the feature job."""
    tables = Tables(spark, data_dir)
    reports = annual_reports(spark, data_dir)
    current_downloads = open_archive(tables).current()
    missing_files = find_missing_files(
        tables["company_panel"], tables["submission_files"], reports, current_downloads
    )
    return save_csv(
        missing_files, resolve_output_folder(spark, output, "fetch-manifest")
    )


def rejected_filings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save annual reports that have no usable body, with the rejection reason, so downloads can be retried."""
    return save_table(
        rejected(_located_reports(spark, data_dir)),
        resolve_output_folder(spark, output, "rejected-filings"),
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's filing year range and its counts of extractable and rejected annual reports."""
    return filing_counts(_located_reports(spark, data_dir))


def filing_archive_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Round-trip the current filing bodies through an archive and return each file's size and checksum."""
    output_dir = resolve_output_folder(spark, output, "archive")
    write_archive(_current_bodies(spark, data_dir), f"{output_dir}/files")
    return load_archive(
        spark, f"{output_dir}/files", f"{output_dir}/table"
    ).rows.select(
        *filing_index.FILING_KEYS,
        octet_length("raw_text").cast("long").alias("n_bytes"),
        length("raw_text").cast("long").alias("n_chars"),
        sha2("raw_text", 256).alias("digest"),
    )


def archive_range_extract(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start_year: int = 2020,
    end_year: int = 2020,
) -> DataFrame:
    """Store the index and archive, extract the panel's reports for a year range, and return sizes and checksums."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output, "range-extract")
    filings = store_filings(
        tables["submission_files"], tables["raw_filings"], f"{output_dir}/store"
    )
    companies = tables["company_panel"].select(col("cik_extracted").alias("cik"))
    bodies = extract_bodies(
        filings, companies, start_year, end_year, f"{output_dir}/bodies"
    )
    metadata_columns = {
        "n_bytes": octet_length("raw_text").cast("long"),
        "digest": sha2("raw_text", 256),
    }
    return bodies.withColumns(metadata_columns).drop("raw_text")


def fiscal_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's fiscal period, used to align its features with the same year's financials."""
    return reporting_periods(Tables(spark, data_dir)["raw_filings"])


def split_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents in each download, with a flag distinguishing the annual report from its exhibits."""
    return list_documents(Tables(spark, data_dir)["raw_filings"])


def item_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate mentions of the five scored items in each report and flag those that start a section."""
    return list_headings(Tables(spark, data_dir)["raw_filings"])


def html_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each downloaded annual report to plain text."""
    reports = extract_main_documents(Tables(spark, data_dir)["raw_filings"])
    return reports.select("download_id", plain_text("document").alias("plain_text"))


def filing_sections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the five scored items from each annual report as plain text and save them as a table."""
    return extract_sections(
        Filings.open(Tables(spark, data_dir)),
        resolve_output_folder(spark, output, "sections"),
    ).sections


def all_item_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each current filing body on all items (1 to 16), so no section includes text from later items."""
    sections = cut_sections(_current_bodies(spark, data_dir), ALL_ITEMS)
    return sections.drop("download_id").withColumn(
        "word_count", size(tokens("section_text")).cast("long")
    )


def section_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports remaining at each stage from the index to section scoring, by filing year."""
    located_reports, archive = Filings.open(Tables(spark, data_dir)).request()
    return summarize_section_coverage(
        located_reports, archive.bodies(readable(located_reports))
    )


def section_cut_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sections of current filing bodies with likely boundary errors, which make their scores unreliable."""
    return find_suspect_sections(cut_sections(_current_bodies(spark, data_dir)))


def shared_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find annual reports filed jointly by several companies, which can leak data across cross-validation folds."""
    return filing_index.joint_reports(annual_reports(spark, data_dir))
