from pyspark.sql.functions import col, explode

from filingtone.llm.blocks import (
    SPLITS_PER_BUCKET,
    store_blocks,
    map_blocks_with_responses,
)
from tests.compare import assert_rows_equal, physical_plan


def test_partition_count_scales_with_input_without_shuffling_blocks(spark, setting):
    setting("spark.sql.shuffle.partitions", 2)
    texts = spark.range(60, numPartitions=3 * SPLITS_PER_BUCKET).selectExpr(
        "id AS doc_id", "binary('x') AS text"
    )
    blocks = store_blocks(
        texts, lambda block: {"n": len(block)}, "n long", block_bytes=1 << 20
    )
    responses = blocks.select(
        col("block").alias("sender"), explode("doc_ids").alias("doc_id")
    ).checkpoint()
    actual = map_blocks_with_responses(
        blocks,
        responses,
        lambda _, received: received.select(["doc_id"]),
        "doc_id long",
    )
    assert "Exchange hashpartitioning(block" not in physical_plan(actual)
    assert actual.rdd.getNumPartitions() == 3
    assert_rows_equal(actual, zip(range(60)))
