"""The input tables and their declared schemas."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from filingtone.layout import CATEGORIES, FIGURES, LABELS

VENDOR_IDS_DDL = (
    "cik_extracted string, ragione_sociale string, codice_nace string, "
    "codice_consolidamento string, ultimo_anno_disp int"
)

# ``wide_financials`` has no fixed schema: its non-ID columns depend on the metrics and years the vendor exported.
SCHEMAS = {
    "bankruptcy_cases": "case_id bigint, name_corp string, cik_extracted string, date_filed date, chapter int",
    "company_panel": f"row_id bigint, {VENDOR_IDS_DDL}, fiscal_year int, "
    + ", ".join(f"{figure} double" for figure in FIGURES),
    "already_analyzed": "cik_code string",
    "company_directory": "company_name string, cik string",
    "lookup_pages": "lookup_id bigint, company_name string, fetched_at timestamp_ntz, html string",
    "submission_files": "fetch_id bigint, file_name string, fetched_at timestamp_ntz, json_text string",
    "raw_filings": "download_id bigint, cik string, accession_number string, landed_at timestamp_ntz, "
    "raw_text string",
    "section_texts": "section_id bigint, cik string, accession_number string, filing_date date, "
    "section_name string, landed_at timestamp_ntz, section_text string",
    "result_files": "file_name string, modified_at timestamp_ntz, csv_text string",
    "tone_lexicon": "word string, "
    + ", ".join(f"{category} int" for category in CATEGORIES),
    "tone_weights": "model_name string, token string, "
    + ", ".join(f"w_{label} double" for label in LABELS),
}

# Tables with one whole document per row and a unique key in the first column.
DOCUMENT_TABLES = ("submission_files", "raw_filings", "section_texts", "result_files")


def spread(documents: DataFrame) -> DataFrame:
    """Repartition by the first column if there are fewer partitions than the default parallelism.

    Parsing a document costs far more than shuffling it. Input with enough partitions is returned unchanged.
    """
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    if documents.rdd.getNumPartitions() >= parallelism:
        return documents
    return documents.repartition(parallelism, documents.columns[0])


def create_small_table(
    spark: SparkSession, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of fitted parameters, via Arrow so that reading it starts no Python worker."""
    schema = StructType.fromDDL(ddl)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(schema.fieldNames())
    }
    return spark.createDataFrame(pa.table(columns), schema)


def _select_schema_columns(df: DataFrame, name: str) -> DataFrame:
    """Select the columns of the declared schema, dropping any extra partition columns."""
    return df.selectExpr(*(field.split()[0] for field in SCHEMAS[name].split(",")))


@dataclass(frozen=True)
class Tables:
    """A data folder with one ``NAME.parquet`` file or folder per table, read as ``tables["NAME"]``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            return self.spark.read.parquet(self.path(name))
        df = _select_schema_columns(
            self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name)), name
        )
        return spread(df) if name in DOCUMENT_TABLES else df

    def stream(self, name: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of the Parquet files added to its folder."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if max_files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return _select_schema_columns(reader.parquet(self.path(name)), name)
