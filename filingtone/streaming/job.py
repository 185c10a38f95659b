"""Base classes for streaming jobs, each with a checkpoint and tables that hold one Parquet partition per micro-batch.

Keyed state is held in Spark's state store, so the cost of a micro-batch depends on its size, not on the history.
Filings and corrections can arrive years late, so no job uses a watermark and keys never expire.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from filingtone.operators.joins import latest_per_key
from filingtone.sources.filesystem import list_child_names, touch_file
from filingtone.sources.stored import VersionedTable

# Filename prefix of the empty marker file in a job's folder. The job's digest is appended to it.
_DIGEST_MARKER_PREFIX = "_STARTED_WITH-"


def save_batch(table: VersionedTable, batch_df: DataFrame, batch_id: int) -> None:
    """Write a micro-batch idempotently. A replayed batch is still evaluated so that Spark commits its state."""
    if table.has(batch_id):
        batch_df.write.format("noop").save(mode="append")
    else:
        table.write(batch_df, batch_id)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint, state and tables in one folder. Reuse the folder to resume it."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def digest(self) -> str:
        """Return a fingerprint of the static inputs and settings that must not change for rows to stay comparable."""
        return ""

    def require_same_inputs(self) -> None:
        """Record the job's digest, raising ``ValueError`` if the folder was initialized with a different one."""
        marker = _DIGEST_MARKER_PREFIX + self.digest()
        if {
            name
            for name in list_child_names(self.spark, self.folder)
            if name.startswith(_DIGEST_MARKER_PREFIX)
        } - {marker}:
            raise ValueError(
                f"The stream in {self.folder} was started with another lexicon, model or setting."
            )
        touch_file(self.spark, f"{self.folder}/{marker}")

    def updates(self, stream: DataFrame) -> DataFrame:
        """Build the streaming plan, including all stateful operators. It emits the changed rows of each micro-batch."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``updates``. Must be idempotent, since Spark replays the batch after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result of all batches processed so far."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or trigger repeatedly at an ``interval`` such as ``"5 minutes"``."""
        self.require_same_inputs()
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        writer = (
            self.updates(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.process)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process the available data and block until the query terminates."""
        self.start(stream).awaitTermination()


class KeyedAggregationJob(StreamJob):
    """A job whose ``updates`` aggregate by ``keys``. The new row for each updated key is appended to ``changes``."""

    keys: list[str]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.changes = VersionedTable(spark, f"{folder}/changes")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        save_batch(
            self.changes,
            batch_df.withColumn("batch_id", lit(batch_id).cast("long")),
            batch_id,
        )

    def result(self) -> DataFrame:
        return latest_per_key(self.changes.read_all(), self.keys, ["batch_id"]).drop(
            "batch_id"
        )
