"""Helpers for reading document tables and filtering them by operator results."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    length,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from filingtone.functions.cells import named
from filingtone.operators.joins import select_rows
from filingtone.sources.tables import create_small_table, spread
from filingtone.workspace import materialize_table

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size limit unless the session already configures one.

    Spark sends up to 10,000 rows to Python per batch. When rows hold full documents, the buffers use hundreds of
    megabytes of off-heap memory.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def text_bytes(text_col: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(named(text_col).cast("string"), lit("")).cast("binary")


def document_id(id_col: str) -> Column:
    """Cast an integer ID column to long and alias it as ``doc_id``."""
    return named(id_col).cast("long").alias("doc_id")


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``(doc_id, text)``, partitioned across all cores. Dropping other columns avoids name collisions."""
    limit_arrow_batch_size(docs.sparkSession)
    return spread(docs.select(document_id(id_col), text_bytes(text_col).alias("text")))


def shard_count(df: DataFrame, load: float = 0, load_per_shard: float = 1) -> int:
    """Return the number of shards needed for ``load``, with at least one per shuffle partition."""
    return max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(load / load_per_shard),
    )


def sample_ids(df: DataFrame, n: int) -> list[int]:
    """Sample up to ``n`` distinct ``doc_id`` values, ordered by hash so the result is deterministic."""
    ids = df.select("doc_id").dropna().distinct()
    return [doc_id for (doc_id,) in ids.orderBy(xxhash64("doc_id")).take(n)]


def fetch_texts(texts: DataFrame, doc_ids: list[int], max_bytes: int) -> DataFrame:
    """Fetch full training texts, selecting greedily in ``doc_ids`` order within a total budget of ``max_bytes``.

    If several texts share an ID, the one that sorts first is used.
    """

    def broadcast_ids(ids: list[int]) -> DataFrame:
        return broadcast(
            create_small_table(texts.sparkSession, list(zip(ids)), "doc_id long")
        )

    matched = materialize_table(
        texts.join(broadcast_ids(doc_ids), "doc_id")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
    )
    sizes = dict(matched.select("doc_id", length("text")).collect())
    selected_ids = []
    for doc_id in doc_ids:
        if sizes.get(doc_id, math.inf) <= max_bytes:
            selected_ids.append(doc_id)
            max_bytes -= sizes[doc_id]
    return matched.join(broadcast_ids(selected_ids), "doc_id")


def filter_documents(
    docs: DataFrame, decisions: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Filter ``docs`` using ``decisions``, which holds one ``(doc_id, text_hash, kept)`` row per input row.

    The retained IDs are applied at the scan as a bitmap, so texts aren't shuffled as long as it can be broadcast.
    Rows with null or duplicate IDs are distinguished by the XXH64 of their text. Among rows with the same ID
    and text, the one whose JSON representation sorts first is kept.
    """
    text_hash = xxhash64(text_bytes(text_col)).alias("text_hash")
    keyed_docs = docs.select(document_id(id_col), text_hash, struct("*").alias("row"))
    is_unique_id = (count("*") == 1) & col("doc_id").isNotNull()
    ids = decisions.groupBy("doc_id").agg(
        is_unique_id.alias("is_key"), F.max("kept").alias("kept")
    )
    ids = materialize_table(ids.filter("kept"))
    filtered_docs = select_rows(keyed_docs, ids.filter("is_key"), "doc_id").select(
        "row"
    )

    ambiguous_ids = ids.filter("NOT is_key").select(col("doc_id").alias("shared_id"))
    if not ambiguous_ids.isEmpty():
        join_key = struct("doc_id", "text_hash").alias("key")
        keep_decisions = decisions.filter("kept").join(
            ambiguous_ids, col("doc_id").eqNullSafe(col("shared_id")), "left_semi"
        )
        candidates = keyed_docs.select(join_key, "row").join(
            keep_decisions.select(join_key).distinct(), "key", "left_semi"
        )
        filtered_docs = filtered_docs.union(
            candidates.groupBy("key").agg(min_by("row", to_json("row"))).drop("key")
        )
    return filtered_docs.select("row.*")
