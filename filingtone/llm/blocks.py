"""Corpus storage in blocks of a few megabytes, for operators that run corpus-wide lookups on parts of each text.

Blocks are written as a bucketed table in the shared folder, so they survive executor loss and can be joined with
their lookup responses (see ``shards``) without shuffling the blocks.
"""

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filingtone.llm.documents import shard_count
from filingtone.workspace import new_scratch_folder

SPLITS_PER_BUCKET = 4

_BYTES_PER_DOCUMENT = 64


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def _release_memory() -> None:
    """Release memory that Arrow's pool retains from the previous block, since NumPy can't reuse it."""
    pa.default_memory_pool().release_unused()


def _batch_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[list, list[bytes]]]:
    doc_ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(
            batch["doc_id"].to_pylist(), batch["text"], strict=True
        ):
            doc_ids.append(doc_id)
            texts.append(text.as_py())
            size += len(texts[-1]) + _BYTES_PER_DOCUMENT
            if size >= block_bytes:
                yield doc_ids, texts
                doc_ids, texts, size = [], [], 0
    if texts:
        yield doc_ids, texts


def store_blocks(
    texts: DataFrame,
    encode: Callable[[list[bytes]], dict],
    columns: str,
    block_bytes: int,
) -> DataFrame:
    """Store ``(doc_id, text)`` as rows of ``block``, ``doc_ids`` and the ``columns`` returned by ``encode``.

    A block ends with the document that reaches ``block_bytes``, so texts are never split. Downstream stages run one
    task per bucket, so the bucket count scales with the number of input splits.
    """
    ddl = f"doc_ids array<long>, {columns}"
    schema = arrow_schema(ddl)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, block in _batch_into_blocks(batches, block_bytes):
            yield pa.RecordBatch.from_pylist(
                [{"doc_ids": doc_ids, **encode(block)}], schema
            )
            _release_memory()

    spark = texts.sparkSession
    table_name = f"blocks_{uuid.uuid4().hex}"
    n_buckets = shard_count(texts, texts.rdd.getNumPartitions(), SPLITS_PER_BUCKET)
    n_buckets = min(
        n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    blocks = texts.mapInArrow(encode_partition, ddl).withColumn(
        "block", monotonically_increasing_id()
    )
    blocks.write.bucketBy(n_buckets, "block").saveAsTable(
        table_name, "parquet", path=new_scratch_folder(spark, "blocks")
    )
    bucketed_blocks = spark.table(table_name)
    # The DataFrame retains the bucket spec, and dropping an external table does not delete its files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_blocks


def map_blocks(
    blocks: DataFrame, func: Callable[[dict], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each block and return the resulting rows."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from func(row).to_batches()
                _release_memory()

    return blocks.mapInArrow(process_partition, schema)


def map_blocks_with_responses(
    blocks: DataFrame,
    responses: DataFrame,
    func: Callable[[dict, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block and its responses, matched on ``sender``. A block may have no responses."""
    output_schema = arrow_schema(schema)

    def process_cogroup(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        _release_memory()
        rows = func(block.to_pylist()[0], block_responses)
        return rows.cast(output_schema) if len(rows) else output_schema.empty_table()

    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("sender"))
        .applyInArrow(process_cogroup, schema)
    )
