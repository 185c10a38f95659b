"""Read job inputs from Parquet tables or CSV exports with vendor headers."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from filingtone.operators.lexicon import category_flags
from filingtone.operators.scoring import Scorer, load_weight_models
from filingtone.sources.csv_files import (
    from_vendor_headers,
    read_csv,
    vendor_schema,
    write_csv,
)
from filingtone.sources.tables import Tables

log = logging.getLogger(__name__)


def read_input(
    spark: SparkSession,
    path: str,
    ddl: str,
    rejects_path: str | None = None,
    row_id: str | None = None,
) -> DataFrame:
    """Read an input that must contain the columns in ``ddl``, as Parquet if the path ends in ``.parquet``, else CSV.

    CSV records that don't match the schema are written to ``rejects_path``, or raise ``ValueError`` if it isn't set.
    ``row_id`` names a column that holds the row order in the file; it is added to CSV inputs if missing.
    """
    if path.rstrip("/").endswith(".parquet"):
        df = spark.read.parquet(path)
        expected_schema = StructType.fromDDL(
            f"{ddl}, {row_id} bigint" if row_id else ddl
        )
        missing_columns = [
            name for name in expected_schema.fieldNames() if name not in df.columns
        ]
        if missing_columns:
            raise ValueError(f"{path} lacks the columns {missing_columns}.")
        return df.withColumns(
            {
                field.name: df[field.name].cast(field.dataType)
                for field in expected_schema
            }
        )

    records = read_csv(
        spark, path, vendor_schema(ddl), row_id=row_id, keep_empty_strings=True
    )
    first_rejected = records.rejected.first()
    if first_rejected is not None:
        if rejects_path is None:
            raise ValueError(
                f"{path} has records that don't fit its schema, such as {first_rejected}."
            )
        write_csv(records.rejected, rejects_path)
        log.warning(
            "Some records of %s don't fit its schema; they are in %s.",
            path,
            rejects_path,
        )
    return from_vendor_headers(records.accepted)


def build_scorer_from_tables(tables: Tables) -> Scorer:
    """Build a scorer from the lexicon and the two token-weight models in a data folder."""
    return Scorer(
        category_flags(tables["tone_lexicon"]),
        load_weight_models(tables["tone_weights"]),
    )
