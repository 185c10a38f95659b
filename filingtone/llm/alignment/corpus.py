"""Corpus-level token alignment: count how often ids from two vocabularies cover the same bytes.

Each block of texts is encoded and linked once, then stored with its partial pair counts. Spark aggregates the counts
and joins each block to the totals for its own pairs only, so tokens are never shuffled and the pair table doesn't
need to be small enough to broadcast.
"""

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline

from filingtone.llm.alignment.encoding import EncodedBlock, TokenizerPair
from filingtone.llm.alignment.links import (
    PAIR_COLUMNS,
    merge_pair_counts,
    count_pairs,
    document_totals,
    group_sizes,
    encode_link_ends,
    link_tokens,
    build_id_strings,
    restore_links,
    format_groups,
)
from filingtone.llm.arrays import offsets_of, pack, string_array, string_parts, unpack
from filingtone.llm.blocks import store_blocks, map_blocks_with_responses
from filingtone.llm.documents import select_id_and_text
from filingtone.workspace import materialize_table

TOTAL_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")

_BLOCK_SCHEMA = (
    "tokens binary, ends binary, a_id array<int>, b_id array<int>, n array<long>"
)
# Maps each array column of an aligned document to the total column that holds its length.
_ARRAY_LENGTH_COLUMNS = {
    "a_ids": "n_a",
    "b_ids": "n_b",
    "a_sizes": "n_groups",
    "b_sizes": "n_groups",
}


@dataclass(frozen=True)
class _BlockAligner:
    """Aligns one block within a task, one passage at a time so that memory use doesn't grow with text length."""

    widths: tuple[pa.Array, pa.Array]
    passage_tokens: int

    def link(self, block: EncodedBlock) -> dict[str, np.ndarray | bytes]:
        """Return the block's partial pair counts and its link ``ends``, which let ``documents`` skip a second join."""
        counts, ends = [], []
        for _, *ids in block.passages(self.widths, self.passage_tokens):
            links = link_tokens(*ids, *self.widths)
            counts.append(count_pairs(links))
            ends.append(encode_link_ends(links))
        merged_counts = merge_pair_counts(counts) if counts else None
        return {"ends": pack(*ends)} | {
            name: merged_counts[name].to_numpy() if counts else []
            for name in (*PAIR_COLUMNS, "n")
        }

    def documents(
        self, block: EncodedBlock, ends: bytes, pair_counts: pa.Table, as_text: bool
    ) -> dict[str, pa.Array]:
        """Return the totals and groups of each document in the block, given the corpus-wide counts of its pairs."""
        totals = {
            name: np.zeros(len(block.n_chunks), np.int64)
            for name in (*TOTAL_COLUMNS, "n_bytes")
        }
        id_strings = build_id_strings(max(map(len, self.widths))) if as_text else None
        parts = [
            (
                [np.zeros(0, np.uint8)]
                if as_text
                else [np.zeros(0, np.int32)] * len(_ARRAY_LENGTH_COLUMNS)
            )
        ]
        passages = block.passages(self.widths, self.passage_tokens)
        for (doc_slice, *ids), passage_ends in zip(passages, unpack(ends), strict=True):
            links = restore_links(*ids, passage_ends)
            passage_totals = document_totals(links, pair_counts)
            sizes = group_sizes(links)
            if as_text:
                lengths, data = string_parts(
                    format_groups(ids, sizes, totals["n_a"][doc_slice] == 0, id_strings)
                )
                totals["n_bytes"][doc_slice] += lengths
                parts.append([data])
            else:
                parts.append([*(side.flatten().to_numpy() for side in ids), *sizes])
            for name in TOTAL_COLUMNS:
                totals[name][doc_slice][passage_totals["document"].to_numpy()] += (
                    passage_totals[name].cast(pa.int64()).to_numpy()
                )

        n_bytes = totals.pop("n_bytes")
        columns = map(np.concatenate, zip(*parts, strict=True))
        if as_text:
            return totals | {
                "groups": string_array(n_bytes, *columns).view(pa.string())
            }
        offsets = (
            offsets_of(totals[length_col])
            for length_col in _ARRAY_LENGTH_COLUMNS.values()
        )
        return totals | dict(
            zip(
                _ARRAY_LENGTH_COLUMNS,
                map(pa.ListArray.from_arrays, offsets, columns),
                strict=True,
            )
        )


@dataclass(frozen=True)
class Alignment:
    """The alignment of two tokenizations of a corpus.

    A *link* is a pair of A and B tokens whose byte ranges overlap. Token boundaries shared by both tokenizers split
    a text into *groups*. ``pair_counts`` is the vocabulary mapping: one row per linked ``a_id`` and ``b_id``, with
    the link ``count`` and ``is_best``, which flags the highest count for that B id, including ties.
    """

    pair_counts: DataFrame
    _blocks: DataFrame
    _aligner: _BlockAligner

    def documents(self, as_text: bool = False) -> DataFrame:
        """Return ``doc_id``, the ``TOTAL_COLUMNS`` and the token groups for each input row.

        ``n_best`` counts the links whose pair is flagged ``is_best``, and ``count_sum`` sums the pair counts of all
        the row's links. Groups are returned as ``a_ids`` and ``b_ids``, with per-group token counts in ``a_sizes``
        and ``b_sizes``. With ``as_text``, they are one ``groups`` string instead, such as ``a1,a2|b1;a3|b2,b3``.
        """
        aligner = self._aligner

        def build_document_rows(block: dict, responses: pa.Table) -> pa.Table:
            encoded = EncodedBlock.unpack(block["tokens"])
            pair_counts = responses.drop_columns("sender")
            columns = aligner.documents(encoded, block["ends"], pair_counts, as_text)
            return pa.table(
                {"doc_id": pa.array(block["doc_ids"], pa.int64())} | columns
            )

        requests = self._blocks.select(
            col("block").alias("sender"), inline(arrays_zip(*PAIR_COLUMNS))
        )
        group_fields = (
            ["groups string"]
            if as_text
            else [f"{name} array<int>" for name in _ARRAY_LENGTH_COLUMNS]
        )
        schema = ", ".join(
            [*(f"{name} long" for name in ("doc_id", *TOTAL_COLUMNS)), *group_fields]
        )
        token_blocks = self._blocks.select("block", "doc_ids", "tokens", "ends")
        return map_blocks_with_responses(
            token_blocks,
            requests.join(self.pair_counts, PAIR_COLUMNS),
            build_document_rows,
            schema,
        )


def align_tokenizers(
    docs: DataFrame,
    a_file: str,
    b_file: str,
    *,
    folder: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 8 << 20,
    passage_tokens: int = 1 << 18,
) -> Alignment:
    """Encode each text with a byte-level ``tokenizers`` file and a SentencePiece model, and align the tokens.

    ``folder`` defaults to ``$TOKENIZER_DIR``. Each text is prefixed with one space. Special tokens are neither added
    nor recognised. A text that is null, empty, or doesn't round-trip byte for byte through both tokenizers gets no
    tokens and zero totals. Long texts, even those without spaces, are aligned in full, in passages that end on group
    boundaries. All rows are counted, including duplicates and rows with a null id. Extra columns are ignored, and
    empty input produces empty results.
    """
    tokenizer_dir = Path(folder or os.environ.get("TOKENIZER_DIR", ""))
    tokenizer_pair = TokenizerPair.load(tokenizer_dir / a_file, tokenizer_dir / b_file)
    broadcast_pair = docs.sparkSession.sparkContext.broadcast(tuple(tokenizer_pair))
    aligner = _BlockAligner(tokenizer_pair.widths(), passage_tokens)

    def encode_block(texts: list[bytes]) -> dict:
        block = TokenizerPair(*broadcast_pair.value).encode(texts)
        return {"tokens": block.pack()} | aligner.link(block)

    blocks = store_blocks(
        select_id_and_text(docs, id_col, text_col),
        encode_block,
        _BLOCK_SCHEMA,
        block_bytes,
    )
    counts = (
        blocks.select(inline(arrays_zip(*PAIR_COLUMNS, "n")))
        .groupBy(*PAIR_COLUMNS)
        .agg(F.sum("n").alias("count"))
    )
    # Each window partition is bounded by the size of A's vocabulary.
    is_best = col("count") == F.max("count").over(Window.partitionBy("b_id"))
    return Alignment(
        materialize_table(counts.withColumn("is_best", is_best)), blocks, aligner
    )
