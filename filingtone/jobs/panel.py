"""Build, import, export and upsert the company-year panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from filingtone.jobs.inputs import read_input
from filingtone.layout import FIGURES
from filingtone.operators.panel import PANEL_KEYS, deduplicate_panel, upsert_delivery
from filingtone.operators.reshape import delivered_figures, financial_panel
from filingtone.sources.csv_files import (
    from_vendor_headers,
    read_csv,
    save_csv,
    to_vendor_headers,
    vendor_schema,
    write_csv,
)
from filingtone.sources.filesystem import require_no_overlap
from filingtone.sources.stored import VersionedTable
from filingtone.sources.tables import SCHEMAS, VENDOR_IDS_DDL


def read_export(
    spark: SparkSession, path: str, rejects_path: str | None = None
) -> DataFrame:
    """Read the vendor export as a ``wide_financials`` table."""
    return read_input(spark, path, VENDOR_IDS_DDL, rejects_path, row_id="row_id")


def reshape_export(
    spark: SparkSession, export_path: str, output: str, rejects_path: str | None = None
) -> DataFrame:
    """Reshape the vendor export into a panel, write it as CSV for the feature job, and return it."""
    require_no_overlap(spark, output, export_path)
    panel = financial_panel(read_export(spark, export_path, rejects_path))
    return save_csv(
        to_vendor_headers(panel.withColumnRenamed("cik", "cik_extracted")), output
    ).toDF(*panel.columns)


def save_panel(panel: DataFrame, path: str) -> None:
    """Write a ``company_panel`` table as CSV with vendor headers."""
    write_csv(to_vendor_headers(panel), path)


def load_panel(spark: SparkSession, path: str, rejects_path: str) -> DataFrame:
    """Read ``save_panel`` output as a ``company_panel`` table, writing malformed records to ``rejects_path``."""
    require_no_overlap(spark, rejects_path, path)
    records = read_csv(spark, path, vendor_schema(SCHEMAS["company_panel"]))
    write_csv(records.rejected, rejects_path)
    return from_vendor_headers(records.accepted)


def store_panel(panel: DataFrame, table: VersionedTable) -> None:
    """Initialize the stored panel, deduplicating by company-year and keeping the first row's figures."""
    table.write(
        deduplicate_panel(panel, *FIGURES).select(
            *PANEL_KEYS, *FIGURES, lit("stored").alias("origin")
        )
    )


def upsert_panel(table: VersionedTable, export: DataFrame) -> DataFrame:
    """Upsert an export into the stored panel and return the result. Readers see the old version until it commits."""
    table.write(upsert_delivery(table.read(), delivered_figures(export)))
    return table.read()
