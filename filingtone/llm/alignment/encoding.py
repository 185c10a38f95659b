"""Encode a block of texts with a byte-level BPE tokenizer (A) and a SentencePiece model (B).

Neither tokenizer has a token that spans the boundary from a non-whitespace character to a space. Texts are split into
chunks at these boundaries, and each distinct chunk in a block is encoded once. The ids are identical to those from
encoding the full texts.
"""

import json
import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from filingtone.llm.alignment.stretches import encode_in_windows, group_bounds
from filingtone.llm.arrays import (
    flatten_strings,
    offsets_of,
    pack_columns,
    segment_sums,
    slices_by_weight,
    string_array,
    string_parts,
    unpack_columns,
)

_MARKER = "▁"
_CHUNKS_PER_CALL = 64
_WINDOW_BYTES = 1 << 14
_ID_LISTS = pa.list_(pa.int32())

# Lead bytes of the UTF-8 sequences that may encode whitespace or the SentencePiece space marker.
_MAY_BE_SPACE = [*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3, 0xEF]


def _byte_alphabet() -> dict[int, int]:
    """Map the code points of a byte-level vocabulary to bytes.

    Visible Latin-1 bytes represent themselves, and the rest are assigned code points in order from U+0100.
    """
    visible = [
        byte
        for byte in range(256)
        if chr(byte).isprintable() and not chr(byte).isspace()
    ]
    remapped = sorted(set(range(256)) - set(visible))
    return {byte: byte for byte in visible} | dict(enumerate(remapped, 256))


def _follows_non_whitespace(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return whether the character ending at each offset is guaranteed not to be whitespace."""
    lead_bytes = data[offsets - 1]
    for lookback in (2, 3):
        lead_bytes = np.where(
            lead_bytes >> 6 == 2, data[np.maximum(offsets - lookback, 0)], lead_bytes
        )
    return ~np.isin(lead_bytes, _MAY_BE_SPACE, kind="table")


def _prepare_text(text: bytes) -> bytes:
    """Prefix the text with a space. Return empty bytes if it is empty, invalid UTF-8, or contains B's space marker."""
    is_encodable = (
        text
        and text.decode(errors="ignore").encode() == text
        and _MARKER.encode() not in text
    )
    return b" " + text if is_encodable else b""


def _slice_list_values(lists: pa.ListArray, start: int, stop: int) -> pa.ListArray:
    """Slice the flattened values to ``[start, stop)``, preserving the number of lists."""
    return pa.ListArray.from_arrays(
        lists.offsets.to_numpy().clip(start, stop) - start, lists.values[start:stop]
    )


class EncodedBlock(NamedTuple):
    """A dictionary-encoded block: chunk counts per document, a code per chunk, and both tokenizers' ids per code."""

    n_chunks: pa.Array
    codes: pa.Array
    a_ids: pa.ListArray
    b_ids: pa.ListArray

    def pack(self) -> bytes:
        """Serialize the block to compressed bytes."""
        return pack_columns(self)

    @classmethod
    def unpack(cls, packed: bytes) -> "EncodedBlock":
        """Deserialize a block produced by ``pack``."""
        n_chunks, codes, *ids = unpack_columns(packed)
        return cls(n_chunks, codes, *(side.cast(_ID_LISTS) for side in ids))

    def passages(
        self, widths: tuple[pa.Array, pa.Array], max_tokens: int
    ) -> Iterator[tuple[slice, pa.ListArray, pa.ListArray]]:
        """Yield each passage's document slice and per-document A and B ids. Long documents span several passages."""
        codes = self.codes.to_numpy()
        doc_offsets = offsets_of(self.n_chunks.to_numpy())
        if not len(codes):
            return
        token_counts = pc.add(
            self.a_ids.value_lengths(), self.b_ids.value_lengths()
        ).to_numpy()[codes]
        for batch in slices_by_weight(token_counts, max_tokens):
            doc_start = np.searchsorted(doc_offsets, batch.start, "right") - 1
            doc_stop = np.searchsorted(doc_offsets, batch.stop)
            bounds = (
                doc_offsets[doc_start : doc_stop + 1].clip(batch.start, batch.stop)
                - batch.start
            )
            ids_by_chunk = self.a_ids.take(codes[batch]), self.b_ids.take(codes[batch])
            ids_by_doc = [
                pa.ListArray.from_arrays(side.offsets.take(bounds), side.flatten())
                for side in ids_by_chunk
            ]
            for starts, stops in pairwise(
                group_bounds([side.values for side in ids_by_doc], widths, max_tokens)
            ):
                yield slice(doc_start, doc_stop), *map(
                    _slice_list_values, ids_by_doc, starts, stops
                )


class TokenizerPair(NamedTuple):
    """The two tokenizers and their id-to-bytes lookup tables."""

    a: Tokenizer
    b: SentencePieceProcessor
    a_bytes: pa.Array
    b_bytes: pa.Array

    @classmethod
    def load(cls, a_path: Path, b_path: Path) -> "TokenizerPair":
        """Load both tokenizers, rejecting any that alter whitespace or whose tokens could span it."""
        tokenizer_json = a_path.read_text(encoding="utf-8")
        alphabet = _byte_alphabet()
        a = Tokenizer.from_str(tokenizer_json)
        pre_tokenizer = json.loads(tokenizer_json)["pre_tokenizer"] or {}
        is_supported = not (
            a.normalizer or a.truncation or a.padding
        ) and pre_tokenizer.get("use_regex", True)
        if (
            not is_supported
            or pre_tokenizer.get("type") != "ByteLevel"
            or None in map(a.token_to_id, map(chr, alphabet))
        ):
            raise ValueError(f"{a_path} is not a plain byte-level tokenizer.")
        a_bytes = [
            a.id_to_token(token_id).translate(alphabet).encode("latin-1", "replace")
            for token_id in range(a.get_vocab_size())
        ]

        b = SentencePieceProcessor(model_proto=b_path.read_bytes())
        pieces = b.id_to_piece(list(range(b.get_piece_size())))
        preserves_spaces = (
            b.normalize("a  b ") == " a  b ".replace(" ", _MARKER) and _MARKER in pieces
        )
        spans_whitespace = (
            _MARKER in piece.lstrip(_MARKER) or "\n" in piece
            for piece in pieces
            if len(piece) > 1
        )
        if not preserves_spaces or any(spans_whitespace):
            raise ValueError(
                f"{b_path} changes white space or has pieces that cross it."
            )
        b_bytes = [
            (
                bytes.fromhex(piece[3:-1])
                if b.is_byte(token_id)
                else piece.replace(_MARKER, " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        ]
        return cls(a, b, pa.array(a_bytes), pa.array(b_bytes))

    def widths(self) -> tuple[pa.Array, pa.Array]:
        """Return the byte length of every token in A and in B, indexed by id."""
        return pc.binary_length(self.a_bytes), pc.binary_length(self.b_bytes)

    def _ids_a(self, text: str) -> list[int]:
        return self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _ids_b(self, text: str) -> list[int]:
        """Encode with B, omitting its dummy prefix space.

        A leading newline, which never merges with other pieces, absorbs the prefix and is then dropped.
        """
        return self.b.encode(f"\n{text}")[len(self.b.encode("\n")) :]

    def _encode_a(self, chunks: pa.Array) -> pa.ListArray:
        """Encode chunks with A, concatenating them to amortize call overhead and splitting the ids by byte offset."""
        lengths, data = string_parts(chunks)
        ends = np.cumsum(lengths)
        is_batch_end = ~_follows_non_whitespace(data, ends)
        is_batch_end[::-_CHUNKS_PER_CALL] = True
        batches = (
            string_array(np.diff(ends[is_batch_end], prepend=0), data)
            .view(pa.string())
            .to_pylist()
        )
        ids = pa.array(
            [np.array(self._ids_a(batch), np.int32) for batch in batches], _ID_LISTS
        ).flatten()
        token_offsets = offsets_of(pc.binary_length(self.a_bytes).take(ids).to_numpy())
        return pa.ListArray.from_arrays(
            np.searchsorted(token_offsets, offsets_of(lengths)), ids
        )

    def _encode_b(self, chunks: pa.Array) -> pa.ListArray:
        """Encode chunks with B, stripping the leading space. The model adds it back unless the remainder is empty."""
        space_ids = [self.b.piece_to_id(_MARKER)]
        parts = [pa.array([], _ID_LISTS)]
        for start in range(0, len(chunks), _CHUNKS_PER_CALL**2):
            batch = pc.binary_slice(
                chunks.slice(start, _CHUNKS_PER_CALL**2), 1, 1 << 31
            ).to_pylist()
            parts.append(
                pa.array(
                    [ids or space_ids for ids in self.b.encode(batch, num_threads=1)],
                    _ID_LISTS,
                )
            )
        return pa.concat_arrays(parts)

    def _encode_chunks(self, chunks: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the per-chunk ids for A, then for B.

        Long chunks are encoded in windows because the libraries use over 100 bytes of memory per input byte.
        """
        # Spark already runs one task per core. The encode_special_tokens flag is lost when the tokenizer is broadcast.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a.encode_special_tokens = True
        is_long = string_parts(chunks)[0] > _WINDOW_BYTES
        short_chunks = chunks.filter(~is_long)
        long_chunks = chunks.filter(is_long).to_pylist()
        original_order = (
            np.where(
                is_long, len(short_chunks) + np.cumsum(is_long), np.cumsum(~is_long)
            )
            - 1
        )
        encoders = zip(
            (self._encode_a, self._encode_b),
            (self._ids_a, self._ids_b),
            self.widths(),
            strict=True,
        )
        for encode_many, encode_one, widths in encoders:
            long_chunk_ids = [
                encode_in_windows(chunk, encode_one, widths.to_numpy(), _WINDOW_BYTES)
                for chunk in long_chunks
            ]
            yield pa.concat_arrays(
                [encode_many(short_chunks), pa.array(long_chunk_ids, _ID_LISTS)]
            ).take(original_order)

    def encode(self, texts: list[bytes]) -> EncodedBlock:
        """Encode each text with a prefix space. Texts that don't round-trip through both tokenizers get no chunks."""
        lengths, data = flatten_strings(list(map(_prepare_text, texts)))
        spaces = np.flatnonzero(data == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[_follows_non_whitespace(data, spaces)]] = is_boundary[
            offsets_of(lengths)
        ] = True
        bounds = np.flatnonzero(is_boundary)
        dict_encoded = string_array(np.diff(bounds), data).dictionary_encode()
        n_chunks = np.diff(np.searchsorted(bounds, offsets_of(lengths)))
        chunks = dict_encoded.dictionary

        ids = list(self._encode_chunks(chunks))
        is_mismatch = np.zeros(len(chunks), bool)
        for side, token_bytes in zip(ids, (self.a_bytes, self.b_bytes), strict=True):
            decoded = pc.binary_join(
                pa.ListArray.from_arrays(
                    side.offsets, token_bytes.take(side.flatten())
                ),
                b"",
            )
            is_mismatch |= pc.not_equal(decoded, chunks).to_numpy(zero_copy_only=False)
        is_lossless = (
            segment_sums(is_mismatch[dict_encoded.indices.to_numpy()], n_chunks) == 0
        )
        return EncodedBlock(
            pa.array(n_chunks * is_lossless),
            dict_encoded.indices.filter(np.repeat(is_lossless, n_chunks)),
            *ids,
        )
