"""Tiled term-document matrix and blocked matrix multiplication for scoring query items against documents."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from filingtone.llm.arrays import (
    offsets_of,
    pack,
    passages,
    concat_ranges,
    string_array,
    string_parts,
    unpack,
)

TILE_COLUMNS = "doc_ids array<long>, n_terms array<long>, term array<binary>, df array<int>, postings binary"
MAX_IMPACT = 1_000_000

# float64 represents every integer below this limit, so sums of products that stay below it are exact in any order.
_EXACT_LIMIT = 1 << 53
# Byte lookup table that lowercases A-Z and maps term separators to 0.
_FOLDED = np.array(
    [
        byte if byte > 127 else chr(byte).isalnum() * ord(chr(byte).lower())
        for byte in range(256)
    ],
    "u1",
)
_GAP = rb"[^0-9A-Za-z\x80-\xFF]"
_WORKING_BYTES = 1 << 20


@dataclass(frozen=True)
class TileShape:
    """Maximum items, terms and documents per dense tile, and the text size at which a document tile is closed."""

    items: int = 256
    terms: int = 512
    documents: int = 2048
    text_bytes: int = 4 << 20


@dataclass(frozen=True)
class BM25Weighting:
    """BM25 term-frequency weighting for a corpus of the given size, in fixed-point millionths."""

    n_documents: int
    n_terms: int
    k1_tenths: int
    b_percent: int

    def damping(self, doc_lengths: np.ndarray) -> np.ndarray:
        """Return the length normalization term of the BM25 denominator, using Python integers to avoid overflow."""
        relative_lengths = (
            doc_lengths.astype(object)
            * self.b_percent
            * self.n_documents
            // max(self.n_terms, 1)
        )
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )

    @staticmethod
    def impacts(counts: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Convert term frequencies to impact scores of at most ``MAX_IMPACT``."""
        scaled_counts = 1000 * counts.astype(np.int64)
        return MAX_IMPACT * scaled_counts // (scaled_counts + length_norms)


def _count_terms(texts: pa.Array) -> pa.RecordBatch:
    """Return the count ``n`` of each ``(term, document)`` pair. Every text must be empty or end in a separator."""
    lengths, data = string_parts(texts)
    normalized = _FOLDED[data]
    is_term_byte = normalized > 0
    starts, ends = np.flatnonzero(np.diff(is_term_byte, prepend=False)).reshape(-1, 2).T
    terms = string_array(ends - starts, normalized[is_term_byte]).dictionary_encode()
    doc_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets_of(lengths)))
    )
    flat_indices, counts = np.unique(
        terms.indices.to_numpy().astype(np.int64) * len(texts) + doc_indices,
        return_counts=True,
    )
    rows, columns = np.divmod(flat_indices, len(texts))
    term = pa.DictionaryArray.from_arrays(rows, terms.dictionary)
    return pa.record_batch({"term": term, "document": columns, "n": counts})


def index_documents(documents: pa.RecordBatch) -> pa.RecordBatch:
    """Index ``(doc_id, text)`` rows into a single ``TILE_COLUMNS`` row, with documents sorted by id.

    Terms are counted one passage at a time to avoid materializing every token of a long text.
    """
    documents = documents.sort_by("doc_id")
    texts = pc.binary_join_element_wise(documents["text"], b"", b" ")
    term_counts = pa.concat_batches(
        list(map(_count_terms, passages(texts, _GAP, _WORKING_BYTES)))
    )
    terms = term_counts["term"]
    doc_indices = term_counts["document"].to_numpy()
    counts = term_counts["n"].to_numpy()
    n_terms = np.bincount(doc_indices, counts, len(documents)).astype(np.int64)

    flat_indices, inverse = np.unique(
        terms.indices.to_numpy() * len(documents) + doc_indices, return_inverse=True
    )
    rows, columns = np.divmod(flat_indices, len(documents))
    postings = pack(
        columns.astype(np.int32), np.bincount(inverse, counts).astype(np.int32)
    )
    doc_freqs = np.bincount(rows, minlength=len(terms.dictionary)).astype(np.int32)
    list_columns = {
        "doc_ids": documents["doc_id"],
        "n_terms": n_terms,
        "term": terms.dictionary,
        "df": doc_freqs,
    }
    row = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in list_columns.items()
    }
    return pa.record_batch(row | {"postings": [postings]})


class DocumentTile:
    """A stored tile of the index, with postings grouped by term."""

    def __init__(self, row: pa.RecordBatch, weighting: BM25Weighting) -> None:
        self.doc_ids, n_terms, self.terms, doc_freqs = (
            row[name].flatten() for name in ("doc_ids", "n_terms", "term", "df")
        )
        self._df = doc_freqs.to_numpy()
        self._damping = weighting.damping(n_terms.to_numpy())
        self._starts, (self._columns, self._counts) = offsets_of(self._df), unpack(
            row["postings"][0].as_py()
        )

    def impacts(self, terms: np.ndarray) -> np.ndarray:
        """Return the dense term-by-document impact matrix for the given term indices."""
        posting_indices = concat_ranges(self._starts[terms], self._df[terms])
        rows = np.repeat(np.arange(len(terms)), self._df[terms])
        columns = self._columns[posting_indices]
        dense = np.zeros((len(terms), len(self.doc_ids)))
        dense[rows, columns] = BM25Weighting.impacts(
            self._counts[posting_indices], self._damping[columns]
        )
        return dense


class ItemBlock(NamedTuple):
    """A sparse item-by-term matrix in CSR format: ``offsets`` are row pointers and ``terms`` index ``vocabulary``."""

    item_ids: pa.Array
    offsets: np.ndarray
    vocabulary: pa.Array
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, items: pa.Table) -> "ItemBlock":
        """Build a block from rows of ``item_id`` and ``terms``, a list of ``(term, weight)`` structs."""
        term_lists = items["terms"].combine_chunks()
        terms, weights = term_lists.flatten().flatten()
        encoded = terms.dictionary_encode()
        offsets = offsets_of(term_lists.value_lengths().to_numpy())
        item_ids = items["item_id"].combine_chunks()
        return cls(
            item_ids,
            offsets,
            encoded.dictionary,
            encoded.indices.to_numpy(),
            weights.to_numpy(),
        )


def max_exact_terms(max_weight: int) -> int:
    """Return the maximum number of terms a dot product can sum without risking float64 rounding."""
    return (_EXACT_LIMIT - 1) // (max(max_weight, 1) * MAX_IMPACT)


def _scores(
    n_items: int,
    rows: np.ndarray,
    terms: np.ndarray,
    weights: np.ndarray,
    tile: DocumentTile,
    chunk_size: int,
) -> np.ndarray:
    """Compute the item-by-document score matrix from sparse ``weights`` indexed by item ``rows`` and tile ``terms``.

    Only terms shared by the items and the tile get a column. Columns are multiplied ``chunk_size`` at a time, and
    the partial products are accumulated as integers.
    """
    shared_terms, columns = np.unique(terms, return_inverse=True)
    scores = np.zeros((n_items, len(tile.doc_ids)), np.int64)
    for start in range(0, len(shared_terms), chunk_size):
        impacts = tile.impacts(shared_terms[start : start + chunk_size])
        in_chunk = columns // chunk_size == start // chunk_size
        dense = np.zeros((n_items, len(impacts)))
        dense[rows[in_chunk], columns[in_chunk] - start] = weights[in_chunk]
        scores += (dense @ impacts).astype(np.int64)
    return scores


def tile_top_k(
    scores: np.ndarray, k: int, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` scores that meet its threshold.

    Each threshold is raised in place to the row's k-th best score, if that is higher. Ties go to the leftmost column.
    A score equal to a threshold set by an earlier tile still qualifies, because its document id may be smaller.
    """
    if scores.shape[1] >= k:
        np.maximum(thresholds, np.partition(scores, -k, axis=1)[:, -k], out=thresholds)
    is_above = scores > thresholds[:, None]
    is_tied = scores == thresholds[:, None]
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(is_above | is_tied & (is_tied.cumsum(axis=1) <= remaining_slots))


def find_candidates(
    block: ItemBlock,
    tile: DocumentTile,
    k: int,
    thresholds: np.ndarray,
    shape: TileShape,
) -> Iterator[pa.RecordBatch]:
    """Yield ``(item_id, doc_id, score)`` batches for the tile's documents that may rank in an item's top ``k``."""
    tile_term_indices = (
        pc.index_in(block.vocabulary, value_set=tile.terms).fill_null(-1).to_numpy()
    )
    chunk_size = min(shape.terms, max_exact_terms(int(block.weights.max(initial=0))))
    for start in range(0, len(block.item_ids), shape.items):
        offsets = block.offsets[start : start + shape.items + 1]
        n_items = len(offsets) - 1
        entry_slice = slice(offsets[0], offsets[-1])
        entries = (
            np.repeat(np.arange(n_items), np.diff(offsets)),
            tile_term_indices[block.terms[entry_slice]],
            block.weights[entry_slice],
        )
        scores = _scores(
            n_items, *(values[entries[1] >= 0] for values in entries), tile, chunk_size
        )
        rows, columns = tile_top_k(scores, k, thresholds[start : start + n_items])
        candidates = (
            block.item_ids.take(start + rows),
            tile.doc_ids.take(columns),
            pa.array(scores[rows, columns]),
        )
        yield pa.record_batch(list(candidates), ["item_id", "doc_id", "score"])
