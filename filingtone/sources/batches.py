"""Read and write feature batches as CSV, with one ``dataset=LABEL`` partition per batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from filingtone.layout import FEATURE_SCHEMA
from filingtone.sources.csv_files import CSV_DIALECT


def write_batches(df: DataFrame, folder: str) -> None:
    """Write rows partitioned by ``dataset``, overwriting only the partitions present in ``df``.

    Each batch is written as one file, or several if a high-volume filer makes it too large for one task.
    """
    writer = df.hint("rebalance", "dataset").write.partitionBy("dataset")
    writer.options(**CSV_DIALECT, partitionOverwriteMode="dynamic").csv(
        folder, mode="overwrite"
    )


def read_batches(
    spark: SparkSession, folder: str, schema: StructType = FEATURE_SCHEMA
) -> DataFrame:
    """Read the saved batches using ``schema`` plus the ``dataset`` partition column."""
    full_schema = StructType([*schema, StructField("dataset", StringType())])
    return spark.read.options(**CSV_DIALECT).csv(
        folder, schema=full_schema, enforceSchema=False
    )
