"""Spark session configuration tuned for tables that store entire documents."""

from pyspark.sql import SparkSession

_STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A row may hold a filing of several megabytes; the default of 4096 rows per batch would not fit in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    # Recording a call site for every column expression makes the wide feature tables slow to plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Steps and micro-batches repeat the same plans, which need more than the default 100 compiled classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each job uses one session. Per-session class loaders make executors query the driver for each class in codegen.
    "spark.sql.artifact.isolation.enabled": "false",
    # Streaming state keys never expire, so keep state on disk in RocksDB and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "filingtone") -> SparkSession:
    """Start or reuse a session. Master, resources and ``spark.checkpoint.dir`` come from spark-submit."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()
