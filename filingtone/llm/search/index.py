"""A lexical index stored as tiles of term frequencies, with exhaustive top-k search for any number of query items."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    inline,
    length,
    lit,
    ln,
    pmod,
    regexp_extract_all,
    row_number,
    struct,
    translate,
    xxhash64,
)

from filingtone.functions.cells import named
from filingtone.llm.arrays import slices_by_weight, string_parts
from filingtone.llm.documents import select_id_and_text, limit_arrow_batch_size
from filingtone.llm.search.tiles import (
    TILE_COLUMNS,
    DocumentTile,
    ItemBlock,
    BM25Weighting,
    TileShape,
    find_candidates,
    index_documents,
)
from filingtone.operators.joins import broadcast_if_small, lookup_join
from filingtone.operators.ordered import RunningAggregate, with_running_aggregates
from filingtone.workspace import materialize_table, new_scratch_folder

_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BYTES_PER_ENTRY = 16
_MERGE_FAN_IN = 64
# Each tile is a single multi-megabyte row. Small row groups stop readers from buffering hundreds of them at once.
_TILE_WRITE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def _item_terms(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    lowercase_text = translate(
        named(text_col).cast("string"), _CAPITALS, _CAPITALS.lower()
    )
    terms = regexp_extract_all(lowercase_text, lit(_TERM), 0).cast("array<binary>")
    return items.select(
        named(id_col).alias("item_id"), explode(terms).alias("term")
    ).distinct()


def _top_k_per_item(candidates: DataFrame, k: int) -> DataFrame:
    """Return each item's top ``k``. Candidates grow with the number of tiles, so a salted pass prunes them first."""
    order = desc("score"), asc_nulls_last("doc_id")
    candidates = candidates.withColumn(
        "way", pmod(xxhash64("doc_id"), lit(_MERGE_FAN_IN))
    )
    for partition_cols in (["item_id", "way"], ["item_id"]):
        candidates = candidates.withColumn(
            "rank",
            row_number().over(Window.partitionBy(*partition_cols).orderBy(*order)),
        )
        candidates = candidates.filter(col("rank") <= k)
    return candidates.select("item_id", "rank", "doc_id", "score")


class LexicalIndex:
    """A reusable search index backed by the tiles stored at ``path``.

    The full text is tokenized into runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    Documents with null or empty text have no terms and are excluded from results and corpus statistics. Rows are not
    deduplicated, so a duplicate row is counted twice and may be returned twice. Extra columns are ignored, and an
    empty corpus returns no results.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        limit_arrow_batch_size(spark)
        self._tiles = spark.read.schema(TILE_COLUMNS).parquet(path)
        doc_lengths = self._tiles.select(explode("n_terms").alias("n")).filter("n > 0")
        self.n_documents, self.n_terms = doc_lengths.agg(
            count("*"), coalesce(F.sum("n"), lit(0))
        ).first()

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
        shape: TileShape | None = None,
    ) -> "LexicalIndex":
        """Index ``docs`` without a shuffle, writing to the new folder ``path`` (default: a shared scratch folder)."""
        shape, path = shape or TileShape(), path or new_scratch_folder(
            docs.sparkSession, "tiles"
        )

        def build_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                weights = np.maximum(
                    string_parts(batch["text"])[0],
                    -(-shape.text_bytes // shape.documents),
                )
                yield from (
                    index_documents(batch[rows])
                    for rows in slices_by_weight(weights, shape.text_bytes)
                )

        tiles = select_id_and_text(docs, id_col, text_col).mapInArrow(
            build_tiles, TILE_COLUMNS
        )
        tiles.write.options(**_TILE_WRITE_OPTIONS).parquet(path)
        return cls(docs.sparkSession, path)

    def term_weights(self, terms: DataFrame) -> DataFrame:
        """Return the document frequency ``df`` and IDF ``weight`` of each binary ``term`` found in the corpus."""
        query_terms = broadcast_if_small(
            materialize_table(terms.select("term").distinct())
        )
        tile_doc_freqs = self._tiles.select(inline(arrays_zip("term", "df"))).join(
            query_terms, "term", "left_semi"
        )
        idf = floor(1000 * ln((2.0 * self.n_documents + 2) / (2 * col("df") + 1)))
        return (
            tile_doc_freqs.groupBy("term")
            .agg(F.sum("df").alias("df"))
            .withColumn("weight", idf)
        )

    def _item_blocks(self, item_terms: DataFrame, block_bytes: int) -> DataFrame:
        """Return each item's weighted ``terms`` and ``block`` id. A block's last item may overflow ``block_bytes``."""
        weighted_terms = lookup_join(
            item_terms, self.term_weights(item_terms).filter("weight > 0"), ["term"]
        )
        size = F.sum(length("term") + _BYTES_PER_ENTRY).alias("size")
        items = weighted_terms.groupBy("item_id").agg(
            collect_list(struct("term", "weight")).alias("terms"), size
        )
        with_running_size = with_running_aggregates(
            items, [], ["item_id"], filled=RunningAggregate("sum", "size")
        )
        block_id = expr(f"(filled - size) div {block_bytes:d}").alias("block")
        return materialize_table(
            with_running_size.select("item_id", "terms", block_id).sortWithinPartitions(
                "block"
            )
        )

    def _candidates(
        self,
        broadcast_block: Broadcast,
        schema: str,
        weighting: BM25Weighting,
        k: int,
        shape: TileShape,
    ) -> DataFrame:
        def score_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block = ItemBlock(*broadcast_block.value)
            min_scores = np.ones(len(block.item_ids), np.int64)
            for batch in batches:
                for i in range(len(batch)):
                    yield from find_candidates(
                        block,
                        DocumentTile(batch.slice(i, 1), weighting),
                        k,
                        min_scores,
                        shape,
                    )

        return self._tiles.mapInArrow(score_tiles, schema)

    def search(
        self,
        items: DataFrame,
        k: int = 10,
        *,
        id_col: str = "item_id",
        text_col: str = "text",
        k1_tenths: int = 8,
        b_percent: int = 90,
        block_bytes: int = 32 << 20,
        shape: TileShape | None = None,
    ) -> DataFrame:
        """Return ``(item_id, rank, doc_id, score)`` for each item's top ``k`` documents with a positive score.

        The score is integer BM25: the sum of ``w * (10^9 tf div (1000 tf + k1_tenths m))`` over the item's distinct
        terms, where ``w = floor(1000 ln((2N + 2) / (2 df + 1)))`` and ``m = 100 - b_percent + b_percent n N div L``,
        for a document of ``n`` terms in a corpus of ``N`` documents and ``L`` terms. Ties are broken by ascending
        ``doc_id``, nulls last. Rows with the same item id, including null, are merged into one item with the union of
        their terms. Items with null or empty text, or with no matches, return no rows.

        Items are grouped into blocks of about ``block_bytes``. Each is broadcast in turn and scored against every tile.
        """
        if k < 1 or k1_tenths < 0 or not 0 <= b_percent <= 100:
            raise ValueError(
                "k must be positive, k1_tenths not negative, and b_percent between 0 and 100."
            )
        spark = items.sparkSession
        weighting = BM25Weighting(self.n_documents, self.n_terms, k1_tenths, b_percent)
        blocks = self._item_blocks(
            materialize_table(_item_terms(items, id_col, text_col)), block_bytes
        )
        item_id_ddl = f"item_id {blocks.schema['item_id'].dataType.simpleString()}"
        path = new_scratch_folder(spark, "ranking")
        block_ids = sorted(
            block_id for (block_id,) in blocks.select("block").distinct().collect()
        ) or [0]
        for block_id in block_ids:
            broadcast_block = spark.sparkContext.broadcast(
                tuple(ItemBlock.of(blocks.filter(col("block") == block_id).toArrow()))
            )
            candidates = self._candidates(
                broadcast_block,
                f"{item_id_ddl}, doc_id long, score long",
                weighting,
                k,
                shape or TileShape(),
            )
            _top_k_per_item(candidates, k).write.parquet(f"{path}/{block_id}")
            broadcast_block.destroy()
        reader = spark.read.schema(f"{item_id_ddl}, rank int, doc_id long, score long")
        return reader.parquet(path, recursiveFileLookup=True)
