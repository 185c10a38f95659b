"""Corpus-wide counts and lookups per distinct word, without shuffling a row per occurrence.

Each block is dictionary-encoded: it stores its distinct words, and its texts as indices into that dictionary. Only
the dictionaries are shuffled, so each word is sent once per block regardless of its frequency.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from filingtone.llm.arrays import (
    list_array,
    list_parts,
    offsets_of,
    pack,
    run_starts,
    slices_by_weight,
    string_array,
    string_hashes,
    string_parts,
    unpack,
)
from filingtone.llm.blocks import map_blocks, store_blocks, map_blocks_with_responses
from filingtone.llm.shards import (
    PACKET_DDL,
    Entries,
    RoutingPlan,
    lookup_by_shard,
    reduce_by_shard,
    plan_routing,
)
from filingtone.workspace import materialize_table

BLOCK_BYTES = 16 << 20
WORDS_PER_SHARD = 500_000

_BYTES_PER_BATCH = 1 << 20
_OCCURRENCES_PER_BATCH = 1 << 17
_NEW_WORDS_PER_BATCH = 20_000
_CELLS_PER_BATCH = 1 << 18
_BATCHES_PER_SENDER = 32
_INT64_LIST_TYPE = pa.list_(pa.int64())


@dataclass(frozen=True)
class WordBlock:
    """Dictionary-encoded documents. ``lengths`` holds their word counts, ``codes`` each occurrence's index in ``words``."""

    number: int
    doc_ids: list[int | None]
    lengths: np.ndarray
    codes: np.ndarray
    words: pa.Array

    @staticmethod
    def encode(
        texts: list[bytes], tokenize: Callable[[list[bytes]], pa.ListArray]
    ) -> dict:
        """Tokenise, dictionary-encode and serialise the texts for storage."""
        sizes = np.fromiter(map(len, texts), int)
        documents = pa.chunked_array(
            [
                tokenize(texts[batch])
                for batch in slices_by_weight(sizes, _BYTES_PER_BATCH)
            ]
        )
        encoded = pc.list_flatten(documents).dictionary_encode().combine_chunks()
        codes = encoded.indices.to_numpy()
        # Assign the smallest codes to the most frequent words for better compression.
        order = np.argsort(-np.bincount(codes), kind="stable")
        code_mapping = np.empty(len(order), np.int32)
        code_mapping[order] = np.arange(len(order))
        lengths = pc.list_value_length(documents).to_numpy()
        word_buffers = string_parts(encoded.dictionary.take(order))
        return {
            "content": pack(lengths, code_mapping[codes], *word_buffers),
            "n_words": len(order),
        }

    @classmethod
    def decode(cls, row: dict) -> "WordBlock":
        """Deserialise a block from a stored row."""
        lengths, codes, *word_buffers = unpack(row["content"])
        return cls(
            row["block"], row["doc_ids"], lengths, codes, string_array(*word_buffers)
        )

    def portions(self) -> Iterator["WordBlock"]:
        """Yield the documents in smaller batches that share this block's dictionary."""
        offsets = offsets_of(self.lengths)
        for batch in slices_by_weight(self.lengths, _OCCURRENCES_PER_BATCH):
            codes = self.codes[offsets[batch.start] : offsets[batch.stop]]
            yield WordBlock(
                self.number, self.doc_ids[batch], self.lengths[batch], codes, self.words
            )

    def questions(self) -> Entries:
        """Return the block's lookup requests: each word with an empty list as its value."""
        return [self.words, list_array(np.zeros(len(self.words), int), np.empty(0))]


def _word_hashes(entries: Entries) -> np.ndarray:
    return string_hashes(entries[0])


def _build_counter_entries(
    words: pa.Array, flat_indices: np.ndarray, counts: np.ndarray, n_counters: int
) -> Entries:
    """Group sorted ``flat_indices`` by word, returning each word present with its lists of counter ids and counts."""
    codes, counter_ids = np.divmod(flat_indices, n_counters)
    starts = run_starts(codes)
    lengths = np.diff(starts, append=len(codes))
    return [
        words.take(codes[starts]),
        list_array(lengths, counter_ids),
        list_array(lengths, counts),
    ]


def _merge_counters(entries: Entries, n_counters: int) -> tuple[Entries, np.ndarray]:
    encoded, (lengths, counter_ids), (_, counts) = entries[0].dictionary_encode(), *map(
        list_parts, entries[1:]
    )
    codes = encoded.indices.to_numpy()
    flat_indices = np.repeat(codes.astype(np.int64), lengths) * n_counters + counter_ids
    order = np.argsort(flat_indices)
    starts = run_starts(flat_indices[order])
    return (
        _build_counter_entries(
            encoded.dictionary,
            flat_indices[order[starts]],
            np.add.reduceat(counts[order], starts),
            n_counters,
        ),
        codes,
    )


def _deduplicate_words(entries: Entries) -> tuple[Entries, np.ndarray]:
    """Deduplicate entries by word, preferring a non-empty value. Also return each input entry's index in the result."""
    encoded = entries[0].dictionary_encode()
    values = entries[1]
    codes = encoded.indices.to_numpy()
    selected_indices = np.empty(len(encoded.dictionary), int)
    for indices in (np.arange(len(codes)), np.flatnonzero(values.value_lengths())):
        selected_indices[codes[indices]] = indices
    return [encoded.dictionary, values.take(selected_indices)], codes


def _fill_missing_values(
    entries: Entries, compute_values: Callable[[list[bytes]], list[list[int]]]
) -> Entries:
    (words, values), indices = entries, np.arange(len(entries[0]))
    missing = np.flatnonzero(values.value_lengths().to_numpy() == 0)
    batches = (
        missing[start : start + _NEW_WORDS_PER_BATCH]
        for start in range(0, len(missing), _NEW_WORDS_PER_BATCH)
    )
    computed = [
        pa.array(compute_values(words.take(batch).to_pylist()), _INT64_LIST_TYPE)
        for batch in batches
    ]
    indices[missing] = len(words) + np.arange(len(missing))
    return [pa.concat_arrays([values, *computed]).take(indices)]


def _pack_known_values(known_df: DataFrame, routing: RoutingPlan) -> DataFrame:
    """Pack precomputed words and values into packets, using negative sender ids to avoid colliding with block ids."""

    def build_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(filter(len, batches), _BATCHES_PER_SENDER):
            row_ids, *entries = pa.concat_batches(batch_group).columns
            yield from routing.send(~row_ids[0].as_py(), entries).to_batches()

    return known_df.select(monotonically_increasing_id(), "word", "value").mapInArrow(
        build_packets, PACKET_DDL
    )


@dataclass(frozen=True)
class Lookup:
    """Word blocks together with the lookup results for their words."""

    blocks: DataFrame
    routing: RoutingPlan
    replies: DataFrame

    def stored(self) -> "Lookup":
        """Return a copy with the lookup results materialised, so that they can be joined back more than once."""
        return replace(self, replies=materialize_table(self.replies))

    def join_back(
        self,
        transform: Callable[[WordBlock, pa.ListArray], dict | pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``transform`` to each block and its looked-up values, which are aligned with the block's dictionary."""
        routing = self.routing

        def process_block(row: dict, responses: pa.Table) -> pa.Table:
            block = WordBlock.decode(row)
            values = (
                routing.receive(block.questions(), responses)[0]
                if len(responses)
                else pa.array([], _INT64_LIST_TYPE)
            )
            return pa.table(transform(block, values))

        return map_blocks_with_responses(
            self.blocks, self.replies, process_block, schema
        )


class WordBlocks:
    """``(doc_id, text)`` rows stored as word blocks. ``tokenize`` returns the list of words for each text in a block."""

    def __init__(
        self,
        texts: DataFrame,
        tokenize: Callable[[list[bytes]], pa.ListArray],
        block_bytes: int = BLOCK_BYTES,
    ):
        schema = "content binary, n_words long"
        self._blocks = store_blocks(
            texts, lambda block: WordBlock.encode(block, tokenize), schema, block_bytes
        )
        self._n_words = self._blocks.agg(F.sum("n_words")).first()[0] or 0

    def count(
        self,
        extract_events: Callable[..., np.ndarray],
        n_counters: int,
        finalize: Callable[[pa.Array, np.ndarray], dict],
        schema: str,
        lookup: Lookup | None = None,
    ) -> DataFrame:
        """Aggregate ``n_counters`` counters per word over the whole corpus.

        ``extract_events`` returns a block's events encoded as ``code * n_counters + counter_id``; if ``lookup`` is
        given, it also receives the values of the block's words. ``finalize`` converts the words with at least one
        event, and their rows of totals, into the columns of ``schema``.
        """
        n_shards = self._n_words / WORDS_PER_SHARD
        routing = plan_routing(
            self._blocks,
            n_shards,
            _word_hashes,
            lambda entries: _merge_counters(entries, n_counters),
        )

        def build_packets(block: WordBlock, *values: pa.ListArray) -> pa.Table:
            events = extract_events(block, *values).astype(
                np.min_scalar_type((len(block.words) + 1) * n_counters)
            )
            return routing.send(
                block.number,
                _build_counter_entries(
                    block.words, *np.unique(events, return_counts=True), n_counters
                ),
            )

        def finalize_shard(entries: Entries) -> Iterator[dict]:
            batch_size = max(1, _CELLS_PER_BATCH // n_counters)
            for start in range(0, len(entries[0]), batch_size):
                words, *list_columns = (
                    column[start : start + batch_size] for column in entries
                )
                (lengths, counter_ids), (_, counts) = map(list_parts, list_columns)
                totals = np.zeros((len(words), n_counters), np.int64)
                totals[np.repeat(np.arange(len(words)), lengths), counter_ids] = counts
                yield finalize(words, totals)

        if lookup:
            return reduce_by_shard(
                lookup.join_back(build_packets, PACKET_DDL),
                routing,
                finalize_shard,
                schema,
            )
        packets = map_blocks(
            self._blocks, lambda row: build_packets(WordBlock.decode(row)), PACKET_DDL
        )
        return reduce_by_shard(packets, routing, finalize_shard, schema)

    def look_up(
        self,
        compute_values: Callable[[list[bytes]], list[list[int]]],
        known_df: DataFrame | None = None,
    ) -> Lookup:
        """Map every distinct word to a non-empty list of non-negative integers.

        Values are read from the materialised table ``known_df`` (``word``, ``value``). Missing values are produced
        by ``compute_values``, once per word for the whole corpus.
        """
        n_words = self._n_words + (0 if known_df is None else known_df.count())
        routing = plan_routing(
            self._blocks, n_words / WORDS_PER_SHARD, _word_hashes, _deduplicate_words
        )

        def build_packets(row: dict) -> pa.Table:
            return routing.send(row["block"], WordBlock.decode(row).questions())

        packets = map_blocks(self._blocks, build_packets, PACKET_DDL)
        if known_df is not None:
            packets = packets.union(_pack_known_values(known_df, routing))
        responses = lookup_by_shard(
            packets,
            routing,
            lambda entries: _fill_missing_values(entries, compute_values),
        )
        return Lookup(self._blocks, routing, responses.filter("sender >= 0"))
