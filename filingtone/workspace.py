"""Shared checkpoint storage for intermediate results that must survive executor loss."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_local_folder: str | None = None


def set_local_checkpoint_fallback(folder: str) -> None:
    """Set the checkpoint folder for local-mode sessions that have none configured. It is never used on a cluster."""
    global _local_folder
    _local_folder = folder


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder."""
    sc = spark.sparkContext
    configured_folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder.rstrip("/")
    if _local_folder and (sc.master == "local" or sc.master.startswith("local[")):
        return _local_folder
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
    )


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output_folder: str | None, output_name: str
) -> str:
    """Return ``output_folder`` if given, otherwise a new path under the checkpoint folder."""
    folder = output_folder or new_scratch_folder(spark, output_name)
    log.info("Saving %s in %s.", output_name, folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint so that several steps can read them without recomputation."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_folder(rows.sparkSession))
    return rows.checkpoint()


def materialize_table(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but use Parquet for compression, column pruning and accurate size statistics.

    Use this in iterative algorithms. A checkpoint inherits its plan's size estimate, which every join multiplies,
    so after a dozen iterations the optimizer stalls on numbers with millions of digits.
    """
    path = new_scratch_folder(rows.sparkSession, "intermediate")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
