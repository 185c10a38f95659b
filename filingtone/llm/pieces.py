"""SentencePiece encoding and decoding, using a lookup table of distinct chunks to encode.

A chunk is a run of whitespace markers followed by a word. As long as no piece contains a marker after a non-marker
character, pieces never cross chunk boundaries, so a text's token IDs are the concatenation of its chunks' IDs. Each
distinct chunk in the corpus is therefore tokenized only once.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from filingtone.functions.cells import named
from filingtone.llm.arrays import (
    flatten_strings,
    offsets_of,
    segment_sums,
    string_array,
)
from filingtone.llm.documents import select_id_and_text
from filingtone.llm.word_blocks import BLOCK_BYTES, WordBlock, WordBlocks

SPACE_MARKER = "▁"

_PACKED_ID = np.dtype("<u4")


def _split_chunks(model: SentencePieceProcessor, texts: list[bytes]) -> pa.ListArray:
    """Normalise each text and split it into chunks, replacing whitespace markers with spaces."""
    lengths, data = flatten_strings(
        [model.normalize(text).replace(SPACE_MARKER.encode(), b" ") for text in texts]
    )
    is_marker = data == ord(" ")
    is_boundary = np.concatenate([[False], is_marker[1:] > is_marker[:-1], [False]])
    is_boundary[offsets_of(lengths)] = True
    boundaries = np.flatnonzero(is_boundary)
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, offsets_of(lengths)),
        string_array(np.diff(boundaries), data),
    )


def _segment(model: SentencePieceProcessor, chunks: list[bytes]) -> list[list[int]]:
    # Strip the leading marker because the model adds it back, unless the rest of the chunk is empty.
    chunk_token_ids = model.encode([chunk[1:] for chunk in chunks], num_threads=1)
    return [ids or [model.piece_to_id(SPACE_MARKER)] for ids in chunk_token_ids]


def _assemble_document_ids(
    block: WordBlock, chunk_token_ids: pa.ListArray, bos_eos_ids: tuple[int, int] | None
) -> pa.ListArray:
    """Concatenate each document's chunk token IDs in order, adding the BOS and EOS IDs if given."""
    ids_by_position = chunk_token_ids.take(block.codes)
    ids = ids_by_position.flatten().to_numpy()
    lengths = segment_sums(ids_by_position.value_lengths().to_numpy(), block.lengths)
    if bos_eos_ids:
        ids = np.insert(
            ids,
            np.repeat(offsets_of(lengths), 2)[1:-1],
            np.tile(bos_eos_ids, len(lengths)),
        )
        lengths += len(bos_eos_ids)
    return pa.ListArray.from_arrays(offsets_of(lengths), ids)


def _decode(model: SentencePieceProcessor, rows: pa.Array) -> pa.Array:
    def decode_row(ids: pa.Scalar) -> bytes:
        is_array = isinstance(ids, pa.ListScalar)
        token_ids = (
            ids.values.drop_null().to_numpy()
            if is_array
            else np.frombuffer(ids.as_buffer(), _PACKED_ID)
        )
        return model.decode(token_ids.tolist()).encode()

    return pa.array(
        [decode_row(ids) if ids.is_valid else None for ids in rows], pa.string()
    )


class PieceTokenizer:
    """Tokenizer that exactly matches the SentencePiece library's output with sampling disabled.

    The model file is read once and broadcast, so executors don't need a local copy. ``folder`` defaults to
    ``$TOKENIZER_DIR``. Models whose pieces could cross chunk boundaries are rejected.
    """

    def __init__(self, file_name: str, folder: str | None = None):
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), file_name)
        model = self._model = SentencePieceProcessor(model_proto=path.read_bytes())
        pieces = model.id_to_piece(list(range(model.get_piece_size())))
        if cross_chunk_pieces := [
            piece for piece in pieces if SPACE_MARKER in piece.lstrip(SPACE_MARKER)
        ]:
            raise ValueError(
                f"{path} has pieces that cross white space, such as {cross_chunk_pieces[0]!r}."
            )
        if (
            SPACE_MARKER not in pieces
            or model.normalize("a b") != f"{SPACE_MARKER}a{SPACE_MARKER}b"
        ):
            raise ValueError(f"{path} doesn't mark the start of every word.")

    def encode(
        self,
        docs: DataFrame,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
        add_ends: bool = True,
        packed: bool = False,
        with_decoded: bool = False,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Tokenize each row into ``doc_id``, ``n_tokens`` and ``ids``, adding BOS and EOS tokens if ``add_ends``.

        ``ids`` is an array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers.
        ``with_decoded`` adds the decoded text, avoiding the extra pass and Python worker that ``decode`` needs.

        Null or empty text produces no content tokens, and long texts and words are never truncated. Rows with
        null or duplicate document IDs are encoded normally. Other columns are ignored, and empty input returns
        no rows.
        """
        bos_eos_ids = (self._model.bos_id(), self._model.eos_id()) if add_ends else None
        if bos_eos_ids and min(bos_eos_ids) < 0:
            raise ValueError("The model has no begin and end ids.")
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self._model)

        def build_columns(block: WordBlock, chunk_token_ids: pa.ListArray) -> dict:
            ids = _assemble_document_ids(block, chunk_token_ids, bos_eos_ids)
            lengths = ids.value_lengths().to_numpy()
            output_ids = (
                string_array(lengths * _PACKED_ID.itemsize, ids.values.to_numpy())
                if packed
                else ids
            )
            columns = {
                "doc_id": pa.array(block.doc_ids, pa.int64()),
                "n_tokens": lengths,
                "ids": output_ids,
            }
            return (
                columns | {"decoded": _decode(broadcast_model.value, ids)}
                if with_decoded
                else columns
            )

        def encode_block(block: WordBlock, chunk_token_ids: pa.ListArray) -> pa.Table:
            int32_ids = chunk_token_ids.cast(pa.list_(pa.int32()))
            return pa.concat_tables(
                pa.table(build_columns(sub_block, int32_ids))
                for sub_block in block.portions()
            )

        texts = select_id_and_text(docs, id_col, text_col)
        chunks = WordBlocks(
            texts,
            lambda block: _split_chunks(broadcast_model.value, block),
            block_bytes,
        )
        schema = (
            f"doc_id long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
        )
        schema += ", decoded string" if with_decoded else ""
        return chunks.look_up(
            lambda distinct_chunks: _segment(broadcast_model.value, distinct_chunks)
        ).join_back(encode_block, schema)

    def decode(
        self, encoded: DataFrame, *, ids_col: str = "ids", text_col: str = "decoded"
    ) -> DataFrame:
        """Decode array or packed token IDs into ``text_col``, adding or replacing it. Null input decodes to null."""
        broadcast_model = encoded.sparkSession.sparkContext.broadcast(self._model)

        @arrow_udf("string")
        def decode(rows: pa.Array) -> pa.Array:
            return _decode(broadcast_model.value, rows)

        return encoded.withColumn(text_col, decode(named(ids_col)))
