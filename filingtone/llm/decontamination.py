"""Benchmark decontamination using a single Aho-Corasick automaton over the normalized words of all test items.

Indexing every overlapping ten-word window would add each word to the automaton ten times. Instead, it stores a
five-word *anchor* at a stride of six words, since every window fully contains one anchor. The few candidate windows
around each match are then verified exactly, so there are no false negatives or false positives.
"""

import string
from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    length,
    lit,
    octet_length,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from filingtone.functions.cells import named
from filingtone.llm.arrays import (
    HASH_MULTIPLIER,
    concat_ranges,
    run_starts,
    slices_by_weight,
    string_array,
    string_parts,
)
from filingtone.llm.automaton import Automaton
from filingtone.llm.documents import (
    select_id_and_text,
    limit_arrow_batch_size,
    text_bytes,
)

# The automaton and the window table use about eight times as much memory as the benchmark text.
MAX_BENCHMARK_BYTES = 64 << 20

# Lowercases A-Z and replaces non-alphanumeric ASCII with spaces. Byte offsets are preserved.
_NORMALIZATION_TABLE = bytes(
    (
        byte
        if byte >= 0x80 or chr(byte) in string.ascii_letters + string.digits
        else ord(" ")
    )
    for byte in range(256)
).lower()
# Sentinel placed around each text. It never occurs in normalized text and shares symbol 0 with unknown words.
_BOUNDARY = b" . "
_BYTES_PER_BATCH = 1 << 20
_WORDS_PER_BATCH = 1 << 18
_MATCHES_SCHEMA = "n_words long, item_ids array<string>, spans array<struct<start: long, end: long, first_word: long, n_words: long>>"


def _find_run_bounds(mask: np.ndarray) -> np.ndarray:
    """Return one ``[start, end)`` row for each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def _tokenize(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a flat word array with boundary tokens around each text, plus each text's offset and word count."""
    data = np.frombuffer(
        _BOUNDARY.join(
            [b"", *(text.translate(_NORMALIZATION_TABLE) for text in texts), b""]
        ),
        np.uint8,
    )
    starts, ends = _find_run_bounds(is_word_byte := data != ord(" ")).T
    boundaries = np.flatnonzero(data[starts] == ord("."))
    return (
        string_array(ends - starts, data[is_word_byte]),
        boundaries[:-1] + 1,
        np.diff(boundaries) - 1,
    )


def _anchor_length(window_words: int) -> int:
    return (window_words + 1) // 2


class _Stretches(NamedTuple):
    """Word spans in a symbol array, given by start offset and length."""

    symbols: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> "_Stretches":
        return _Stretches(self.symbols, self.starts[indices], self.sizes[indices])

    def _columns(self, width: int) -> Iterator[np.ndarray]:
        return (
            self.symbols.take(self.starts + n, mode="clip") * (n < self.sizes)
            for n in range(width)
        )

    def hashes(self, width: int, seed: int) -> np.ndarray:
        hashes = np.full(len(self.starts), seed, np.uint64)
        for column in self._columns(width):
            hashes = (
                hashes ^ hashes >> 32 ^ column.astype(np.uint64)
            ) * HASH_MULTIPLIER
        return hashes

    def equal(self, other: "_Stretches", width: int) -> np.ndarray:
        is_equal = self.sizes == other.sizes
        for left, right in zip(
            self._columns(width), other._columns(width), strict=True
        ):
            is_equal &= left == right
        return is_equal


def _sort_by_hash(
    windows: _Stretches, width: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Sort windows by hash using the first collision-free seed. Return the sort order, sorted hashes and seed."""
    for seed in count():
        order = np.argsort(hashes := windows.hashes(width, seed))
        ties = np.flatnonzero(np.diff(hashes := hashes[order]) == 0)
        if windows.take(order[ties]).equal(windows.take(order[ties + 1]), width).all():
            return order, hashes, seed


class _Index(NamedTuple):
    """An automaton over anchors and short items, plus a hash-sorted inverted index from distinct windows to items.

    Components are stored as plain tuples because executors can't deserialize a broadcast whose classes they lack.
    """

    width: int
    vocabulary: pa.Array
    automaton: tuple
    windows: tuple
    hashes: np.ndarray
    seed: int
    owner_offsets: np.ndarray
    owners: np.ndarray
    item_ids: pa.Array

    @classmethod
    def build(cls, item_ids: pa.Array, texts: list[bytes], width: int) -> "_Index":
        words, offsets, n_words = _tokenize(texts)
        encoded = words.dictionary_encode()
        item_indices = np.flatnonzero(n_words).astype(np.int32)
        symbols = encoded.indices.to_numpy()
        offsets = offsets[item_indices]
        n_words = n_words[item_indices]

        lengths = np.where(n_words < width, n_words, _anchor_length(width))
        stride = width - _anchor_length(width) + 1
        first_anchor = np.minimum(stride - 1, n_words - lengths)
        n_anchors = (n_words - lengths - first_anchor) // stride + 1
        anchor_starts = np.repeat(
            offsets + first_anchor, n_anchors
        ) + stride * concat_ranges(0 * offsets, n_anchors)
        automaton = Automaton.build(
            symbols, anchor_starts, np.repeat(lengths, n_anchors)
        )

        lengths = np.minimum(n_words, width).astype(np.min_scalar_type(width))
        n_windows = n_words - lengths + 1
        windows = _Stretches(
            symbols,
            concat_ranges(offsets, n_windows).astype(np.int32),
            np.repeat(lengths, n_windows),
        )
        order, hashes, seed = _sort_by_hash(windows, width)
        group_starts = run_starts(hashes).astype(np.int32)
        window_table = (
            tuple(windows.take(order[group_starts])),
            hashes[group_starts],
            seed,
        )
        postings = (
            np.append(group_starts, np.int32(len(order))),
            np.repeat(item_indices, n_windows)[order],
        )
        return cls(
            width,
            encoded.dictionary,
            tuple(automaton),
            *window_table,
            *postings,
            item_ids,
        )

    def symbols(self, words: pa.Array) -> np.ndarray:
        """Map each word to its symbol. The vocabulary is the probe side because it may be far larger than the input."""
        encoded = words.dictionary_encode()
        codes = (
            pc.index_in(self.vocabulary, encoded.dictionary).fill_null(-1).to_numpy()
        )
        code_to_symbol = np.zeros(len(encoded.dictionary), np.int32)
        code_to_symbol[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
        return code_to_symbol[encoded.indices.to_numpy()]

    def _candidates(self, symbols: np.ndarray) -> Iterator[_Stretches]:
        """Yield every automaton match (which may be a short item) and every full-width span containing an anchor."""
        anchor_words = _anchor_length(self.width)
        is_candidate_start = np.zeros(len(symbols), bool)
        for starts, lengths in Automaton(*self.automaton).matches(symbols):
            yield _Stretches(symbols, starts, lengths)
            for shift in range(self.width - anchor_words + 1):
                is_candidate_start[
                    np.maximum(starts[lengths == anchor_words] - shift, 0)
                ] = True
        starts = np.flatnonzero(
            is_candidate_start[: max(len(symbols) - self.width + 1, 0)]
        )
        yield _Stretches(symbols, starts, np.full(len(starts), self.width))

    def occurrences(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the start offsets, lengths and ids of all matching windows in batches. May yield duplicates."""
        for offset in range(0, len(symbols), _WORDS_PER_BATCH):
            for candidates in self._candidates(
                symbols[offset : offset + _WORDS_PER_BATCH + self.width]
            ):
                window_ids = (
                    np.searchsorted(
                        self.hashes, candidates.hashes(self.width, self.seed), "right"
                    )
                    - 1
                )
                is_match = candidates.equal(
                    _Stretches(*self.windows).take(window_ids), self.width
                )
                yield offset + candidates.starts[is_match], candidates.sizes[
                    is_match
                ], window_ids[is_match]

    def owner_ids(self, window_ids: np.ndarray) -> list[str]:
        """Return the sorted ids of the benchmark items that contain any of the given windows."""
        starts = self.owner_offsets[window_ids]
        item_indices = np.unique(
            self.owners[
                concat_ranges(starts, self.owner_offsets[window_ids + 1] - starts)
            ]
        )
        return sorted(set(self.item_ids.take(item_indices).drop_null().to_pylist()))


def _hits_to_spans(text: bytes, is_hit: np.ndarray) -> list[dict]:
    """Convert runs of matched words to spans with code point offsets into the original text."""
    data = np.frombuffer(text.translate(_NORMALIZATION_TABLE), np.uint8)
    runs = _find_run_bounds(is_hit)
    offsets = _find_run_bounds(data != ord(" "))[runs - [0, 1], [0, 1]]
    offsets -= np.searchsorted(np.flatnonzero(data & 0xC0 == 0x80), offsets)
    return [
        {
            "start": start,
            "end": end,
            "first_word": word_start,
            "n_words": word_end - word_start,
        }
        for (start, end), (word_start, word_end) in zip(offsets, runs, strict=True)
    ]


def _scan(texts: list[bytes], index: _Index) -> list[dict]:
    """Find benchmark matches in each text. Hits are merged incrementally so their count doesn't drive memory use."""
    words, offsets, n_words = _tokenize(texts)
    is_hit = np.zeros(len(words), bool)
    match_keys = [np.zeros(0, np.int64)]
    for starts, lengths, window_ids in index.occurrences(index.symbols(words)):
        is_hit[concat_ranges(starts, lengths)] = True
        match_keys.append(
            np.unique(np.searchsorted(offsets, starts, "right") - 1 << 32 | window_ids)
        )

    results = [{"n_words": n, "item_ids": [], "spans": []} for n in n_words.tolist()]
    doc_indices, window_ids = np.divmod(np.unique(np.concatenate(match_keys)), 1 << 32)
    for i, doc_windows in zip(
        np.unique(doc_indices),
        np.split(window_ids, run_starts(doc_indices)[1:]),
        strict=False,
    ):
        spans = _hits_to_spans(texts[i], is_hit[offsets[i] :][: n_words[i]])
        results[i] |= {"item_ids": index.owner_ids(doc_windows), "spans": spans}
    return results


class Decontaminator:
    """Finds document passages that match benchmark items.

    Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z lowercased. Each of an item's
    ``text_cols`` (e.g. question and answer) is split into sliding windows of ``window_words`` words. A shorter text
    forms a single window, and a text that is null or has no words produces none. Duplicate items count once. Items
    with a null id still match, but are omitted from ``item_ids``.

    The automaton is broadcast, so each document is scanned once without a shuffle. The benchmark's size is checked
    first, and a ``ValueError`` is raised if its texts and ids exceed ``max_benchmark_bytes``.

    Null or empty documents have no words and count as clean, and long documents are not truncated. Rows are checked
    independently, regardless of id. An empty benchmark matches nothing, and an empty corpus returns no rows.
    """

    def __init__(
        self,
        benchmark: DataFrame,
        *,
        item_col: str = "item_id",
        text_cols: Sequence[str] = ("text",),
        window_words: int = 10,
        max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
    ):
        if window_words < 1:
            raise ValueError("A window must hold at least one word.")
        texts = explode(array(*map(text_bytes, text_cols))).alias("text")
        items = benchmark.select(named(item_col).cast("string").alias("item_id"), texts)
        item_bytes = (
            length("text") + coalesce(octet_length("item_id"), lit(0)) + len(_BOUNDARY)
        )
        if (size := items.agg(F.sum(item_bytes)).first()[0] or 0) > max_benchmark_bytes:
            raise ValueError(
                f"The benchmark has {size} bytes. Raise max_benchmark_bytes, or apply its parts in turn."
            )
        item_ids, texts = items.toArrow().columns
        index = _Index.build(item_ids.combine_chunks(), texts.to_pylist(), window_words)
        self._index = benchmark.sparkSession.sparkContext.broadcast(tuple(index))

    def _findings(self, text: Column) -> Column:
        broadcast_index = self._index
        schema = StructType.fromDDL(_MATCHES_SCHEMA)

        @arrow_udf(schema)
        def scan(texts: pa.Array) -> pa.Array:
            index = _Index(*broadcast_index.value)
            batches = slices_by_weight(string_parts(texts)[0], _BYTES_PER_BATCH)
            results = [
                row
                for batch in batches
                for row in _scan(texts[batch].to_pylist(), index)
            ]
            return pa.array(results, to_arrow_type(schema))

        return scan(text)

    def report(
        self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_hit``, sorted ``item_ids`` and maximal matching ``spans`` for each row.

        Span ``start`` and exclusive ``end`` are code point offsets into the original text. Extra columns are ignored.
        """
        texts = select_id_and_text(docs, id_col, text_col)
        results = texts.withColumn("findings", self._findings(col("text"))).select(
            "doc_id", "findings.*"
        )
        n_hit = aggregate(
            "spans", lit(0).cast("long"), lambda acc, span: acc + span.n_words
        )
        return results.select(
            "doc_id", "n_words", n_hit.alias("n_hit"), "item_ids", "spans"
        )

    def drop_contaminated(
        self, docs: DataFrame, *, text_col: str = "text"
    ) -> DataFrame:
        """Drop the rows of ``docs`` that contain a benchmark window, leaving the rest unchanged."""
        limit_arrow_batch_size(docs.sparkSession)
        return docs.where(F.size(self._findings(text_bytes(text_col)).spans) == 0)
