"""Suffix-array deduplication: remove substrings that also occur in an earlier document.

1. Blocks of texts are parsed into phrases (see ``prefix_free``) and stored.
2. Phrase keys are counted across the corpus. A key that occurs once can't be part of a duplicate, so ordinary
   text is shuffled as one hash per phrase, and only repetitive text is shuffled as bytes.
3. The remaining phrases are partitioned by key. Each shard builds suffix arrays for its dictionary and parse, and
   finds runs of equal substrings in their combined sort order. Equal substrings always go to the same shard.
4. Suffixes that also occur in an earlier document are returned to their blocks as bitmasks and removed.

Hashes are only used for routing; matches are decided by comparing bytes. Phrases with the same context are
deduplicated before each shuffle, so a shard's load is its number of distinct contexts. If a key is too skewed for one
shard, such as the end of a common line, its phrases are halved and recounted under finer-grained keys until they fit.
Split and unsplit phrases are then sorted the same way.
"""

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingtone.llm.arrays import (
    flatten_strings,
    offsets_of,
    pack,
    segment_sums,
    string_array,
    string_parts,
    unpack,
)
from filingtone.llm.blocks import store_blocks, map_blocks_with_responses
from filingtone.llm.documents import select_id_and_text
from filingtone.llm.prefix_free import (
    MAX_HALVINGS,
    MIN_DEPTH,
    PHRASE_DTYPE,
    PrefixFreeParser,
)
from filingtone.llm.shards import (
    PACKET_DDL,
    Entries,
    RoutingPlan,
    lookup_by_shard,
    plan_routing,
)
from filingtone.workspace import materialize_table

BLOCK_BYTES = 8 << 20
FINGERPRINTS_PER_SHARD = 1_000_000
PHRASES_PER_SHARD = 60_000

# Frequency classes for keys that occur more than once. _CROWDED marks a skewed key that is too large for one shard.
_REPEATED, _CROWDED = 1, 2
# 56 hash bits are enough for counting: a collision only causes two phrases to be shuffled unnecessarily.
_UNUSED_HASH_BITS = 8
_PHRASE_BATCH_SIZE = 1 << 16
_PHRASE_COUNTS_SCHEMA = (
    "sender long, frequencies binary, n_contexts long, n_pending long"
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def _merge_counts(entries: Entries) -> tuple[Entries, np.ndarray]:
    """Sum counts by key, returning the merged entries and the inverse indices."""
    keys, inverse = np.unique(entries[0], return_inverse=True)
    return [
        pa.array(keys),
        pa.array(np.bincount(inverse, entries[1]).astype(np.int64)),
    ], inverse


def _deduplicate_contexts(entries: Entries) -> tuple[Entries, np.ndarray]:
    """Return the distinct contexts with their minimum document ids, and the inverse indices."""
    encoded = entries[0].dictionary_encode()
    inverse = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, inverse, entries[1].to_numpy())
    return [encoded.dictionary, pa.array(min_doc_ids)], inverse


def _context_rows(parser: PrefixFreeParser, entries: Entries) -> np.ndarray:
    return string_parts(entries[0])[1].reshape(-1, parser.context_size)


def _context_keys(parser: PrefixFreeParser, entries: Entries) -> np.ndarray:
    return parser.context_keys(_context_rows(parser, entries))


def _find_repeats(parser: PrefixFreeParser, entries: Entries) -> Entries:
    """Return each context's minimum document id and a bitmask of its suffixes that occur in an earlier document."""
    # Only keys whose contexts come from different documents can have such suffixes. Exact copies share one context.
    (_, min_id_by_key), key_indices = _deduplicate_contexts(
        [pa.array(_context_keys(parser, entries)), entries[1]]
    )
    candidates = np.flatnonzero(
        np.isin(
            key_indices,
            key_indices[np.greater(entries[1], min_id_by_key.take(key_indices))],
        )
    )
    context_indices, suffix_offsets, run_starts = parser.corpus_order(
        _context_rows(parser, entries)[candidates]
    )
    min_doc_ids = entries[1].to_numpy()[candidates[context_indices]]
    is_repeat = min_doc_ids > np.repeat(
        np.minimum.reduceat(min_doc_ids, run_starts),
        np.diff(run_starts, append=len(context_indices)),
    )
    masks = np.bincount(
        candidates[context_indices[is_repeat]],
        1 << suffix_offsets[is_repeat],
        len(key_indices),
    )
    return [entries[1], pa.array(masks.astype(np.uint32))]


def _decode_frequencies(responses: pa.Table) -> list[np.ndarray]:
    """Decode a block's phrase frequency classes, one array per counting pass.

    The first pass covers all phrases; each later pass covers the halves of the previous pass's skewed phrases.
    """
    return unpack(responses["frequencies"].drop_null()[0].as_py())


class _Block:
    """A stored block, with the phrases found ``repeated`` and those still ``pending`` after the given counting passes.

    Phrases from documents with a null id are excluded.
    """

    def __init__(
        self, row: dict, parser: PrefixFreeParser, frequencies: list[np.ndarray]
    ):
        self.lengths, self.data, gaps, *fields = unpack(row["content"])
        self.doc_ids = pa.array(row["doc_ids"], pa.int64())
        self.parser = parser
        starts = offsets_of(fields[0])[:-1] + np.cumsum(gaps)
        phrases = np.rec.fromarrays(
            [starts, *fields, 0 * fields[0]], PHRASE_DTYPE
        ).view(np.ndarray)
        n_phrases = np.diff(np.searchsorted(starts, offsets_of(self.lengths)))
        self.pending = phrases[
            np.repeat(self.doc_ids.is_valid().to_numpy(zero_copy_only=False), n_phrases)
        ]
        self.repeated = phrases[:0]
        for freq_classes in frequencies:
            self.repeated = np.concatenate(
                [self.repeated, self.pending[freq_classes == _REPEATED]]
            )
            self.pending = parser.halve(self.pending[freq_classes == _CROWDED])

    @staticmethod
    def encode(texts: list[bytes], parser: PrefixFreeParser) -> dict:
        lengths, data = flatten_strings(texts)
        n_suffixes = np.maximum(lengths - parser.depth + 1, 0)
        run_lengths = np.column_stack([n_suffixes, lengths - n_suffixes]).ravel()
        phrases = parser.parse(
            data, np.repeat(np.tile([True, False], len(texts)), run_lengths)
        )
        gaps = np.diff(
            phrases["start"] - offsets_of(phrases["count"])[:-1], prepend=0
        ).astype(np.int32)
        content = pack(
            lengths, data, gaps, phrases["count"], phrases["lead"], phrases["open"]
        )
        return {"content": content, "n_phrases": len(phrases)}

    def loads(self) -> tuple[Entries, np.ndarray]:
        """Return the pending phrases' distinct keys with their loads, and each phrase's key index.

        A key's load is its number of distinct contexts, with a minimum of two if the key occurs more than once.
        """
        hashes = self.parser.phrase_keys(self.data, self.pending) >> _UNUSED_HASH_BITS
        keys, inverse, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        duplicate_indices = np.flatnonzero(counts[inverse] > 1)
        distinct_indices = np.unique(
            self.parser.context_hashes(self.data, self.pending[duplicate_indices]),
            return_index=True,
        )[1]
        n_contexts = np.bincount(
            inverse[duplicate_indices[distinct_indices]], minlength=len(keys)
        )
        return [
            pa.array(keys),
            pa.array(np.maximum(n_contexts, counts.clip(max=2))),
        ], inverse

    def _repeated_ids(self) -> np.ndarray:
        doc_indices = np.searchsorted(
            np.cumsum(self.lengths), self.repeated["start"], "right"
        )
        return self.doc_ids.fill_null(0).to_numpy()[doc_indices]

    def contexts(self) -> tuple[Entries, np.ndarray]:
        """Return the repeated phrases' distinct contexts with minimum document ids, and each phrase's context index."""
        batches = []
        inverses = []
        n_entries = 0
        doc_ids = self._repeated_ids()
        for start in range(0, len(self.repeated), _PHRASE_BATCH_SIZE):
            batch_slice = slice(start, start + _PHRASE_BATCH_SIZE)
            rows = self.parser.contexts(self.data, self.repeated[batch_slice])
            context_bytes = string_array(
                np.full(len(rows), self.parser.context_size), rows.ravel()
            )
            batch, batch_inverse = _deduplicate_contexts(
                [context_bytes, pa.array(doc_ids[batch_slice])]
            )
            batches.append(batch)
            inverses.append(n_entries + batch_inverse)
            n_entries += len(batch[0])
        distinct, merged_inverse = _deduplicate_contexts(
            list(map(pa.concat_arrays, zip(*batches, strict=True)))
        )
        return distinct, merged_inverse[np.concatenate(inverses)]

    def repeat_starts(
        self, context_routing: RoutingPlan, responses: pa.Table
    ) -> np.ndarray:
        """Return the sorted start offsets of substrings that also occur in a document with a smaller id."""
        if not len(self.repeated):
            return np.zeros(0, np.int32)
        (distinct, inverse), replies = (
            self.contexts(),
            responses.select(["shard", "packet"]).drop_null(),
        )
        min_doc_ids, context_masks = map(
            np.asarray, context_routing.receive(distinct, replies)
        )
        full_masks = (1 << self.repeated["count"].astype(np.uint32)) - 1
        masks = np.where(
            self._repeated_ids() > min_doc_ids[inverse],
            full_masks,
            context_masks[inverse],
        )
        starts = self.repeated["start"][masks > 0]
        masks = masks[masks > 0]
        is_repeat_start = np.zeros(len(self.data), bool)
        for suffix_offset in range(self.parser.reach + 1):
            is_repeat_start[starts[masks >> suffix_offset & 1 == 1] + suffix_offset] = (
                True
            )
        return np.flatnonzero(is_repeat_start).astype(np.int32)

    def without(self, repeat_starts: np.ndarray) -> pa.Table:
        """Remove the substrings at ``repeat_starts``, returning each document's merged spans and remaining bytes."""
        offsets = offsets_of(self.lengths)
        depth = self.parser.depth
        gap_boundaries = np.flatnonzero(np.diff(repeat_starts) > depth) + 1
        boundaries = np.union1d(
            gap_boundaries, np.searchsorted(repeat_starts, offsets.astype(np.int32))
        )
        starts = repeat_starts[boundaries[:-1]]
        ends = repeat_starts[boundaries[1:] - 1] + depth

        n_spans = np.diff(np.searchsorted(starts, offsets))
        doc_starts = np.repeat(offsets[:-1], n_spans)
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(self.data)
        )
        remaining_bytes = self.data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "n_bytes": self.lengths,
                "spans": pa.ListArray.from_arrays(offsets_of(n_spans), spans),
                "kept": string_array(
                    self.lengths - segment_sums(ends - starts, n_spans), remaining_bytes
                ),
            }
        )


def _count_pending_phrases(
    blocks: DataFrame,
    phrase_counts: DataFrame,
    parser: PrefixFreeParser,
    n_pending: int,
    max_load: float,
) -> DataFrame:
    """Run one counting pass over every block's pending phrases and return the updated phrase counts."""
    key_routing = plan_routing(
        blocks,
        n_pending / FINGERPRINTS_PER_SHARD,
        lambda entries: entries[0].to_numpy(),
        _merge_counts,
    )

    def send_key_loads(row: dict, responses: pa.Table) -> pa.Table:
        if not responses["n_pending"][0].as_py():
            return pa.table({})
        return key_routing.send(
            row["block"], _Block(row, parser, _decode_frequencies(responses)).loads()[0]
        )

    def classify_keys(entries: Entries) -> Entries:
        return [
            pa.array(
                np.digitize(entries[1], [1, max_load], right=True).astype(np.uint8)
            )
        ]

    def update_counts(row: dict, responses: pa.Table) -> pa.Table:
        if not len(replies := responses.select(["shard", "packet"]).drop_null()):
            return responses.drop_columns(["shard", "packet"])
        block = _Block(row, parser, previous_classes := _decode_frequencies(responses))
        loads, inverse = block.loads()
        freq_classes = key_routing.receive(loads, replies)[0].to_numpy()
        n_contexts = (
            responses["n_contexts"].drop_null()[0].as_py()
            + loads[1].to_numpy()[freq_classes == _REPEATED].sum()
        )
        counts = {
            "n_contexts": n_contexts,
            "n_pending": len(
                parser.halve(block.pending[freq_classes[inverse] == _CROWDED])
            ),
        }
        return pa.Table.from_pylist(
            [
                {
                    "sender": row["block"],
                    "frequencies": pack(*previous_classes, freq_classes[inverse]),
                    **counts,
                }
            ]
        )

    replies = lookup_by_shard(
        map_blocks_with_responses(blocks, phrase_counts, send_key_loads, PACKET_DDL),
        key_routing,
        classify_keys,
    )
    return materialize_table(
        map_blocks_with_responses(
            blocks,
            phrase_counts.unionByName(replies, allowMissingColumns=True),
            update_counts,
            _PHRASE_COUNTS_SCHEMA,
        )
    )


def _count_phrases(
    blocks: DataFrame, parser: PrefixFreeParser, max_load: int
) -> tuple[DataFrame, int]:
    """Return one row of phrase ``frequencies`` per block, and the total number of contexts to shuffle."""
    phrase_counts = blocks.selectExpr(
        "block AS sender",
        "X'' AS frequencies",
        "0L AS n_contexts",
        "n_phrases AS n_pending",
    )
    for n_halvings in count():
        n_contexts, n_pending = (
            phrase_counts.agg(F.sum("n_contexts"), F.sum("n_pending")).fillna(0).first()
        )
        if not n_pending:
            return phrase_counts, n_contexts
        # The last pass needs no load limit: each key then has a single context, however many blocks send it.
        phrase_counts = _count_pending_phrases(
            blocks,
            phrase_counts,
            parser,
            n_pending,
            max_load if n_halvings < MAX_HALVINGS else np.inf,
        )


def _resolve_repeated_contexts(
    blocks: DataFrame,
    phrase_counts: DataFrame,
    parser: PrefixFreeParser,
    context_routing: RoutingPlan,
) -> DataFrame:
    """Shuffle the contexts of repeated phrases to their shards and return the replies from ``_find_repeats``."""

    def send_contexts(row: dict, responses: pa.Table) -> pa.Table:
        block = _Block(row, parser, _decode_frequencies(responses))
        return (
            context_routing.send(row["block"], block.contexts()[0])
            if len(block.repeated)
            else pa.table({})
        )

    return lookup_by_shard(
        map_blocks_with_responses(blocks, phrase_counts, send_contexts, PACKET_DDL),
        context_routing,
        partial(_find_repeats, parser),
    )


def remove_duplicate_substrings(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_bytes: int = 50,
    block_bytes: int = BLOCK_BYTES,
    phrases_per_shard: int = PHRASES_PER_SHARD,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (end exclusive) and the ``kept`` bytes per row.

    A byte of the UTF-8 text is removed if it lies in a substring of length ``min_bytes`` that also occurs in a
    document with a smaller id. Substrings are matched against the original input and never cross document
    boundaries. A span may split a multi-byte character, so ``kept`` is binary. ``block_bytes`` and
    ``phrases_per_shard`` bound task memory and don't affect the result.

    Null texts are treated as empty, texts shorter than ``min_bytes`` are unchanged, and long texts are searched in
    full. Rows with the same id are not deduplicated against each other, and rows with a null id are excluded from
    matching and keep their text. Extra columns are ignored, and empty input returns no rows.
    """
    if min_bytes < MIN_DEPTH:
        raise ValueError(f"A repeat must be at least {MIN_DEPTH} bytes long.")
    parser = PrefixFreeParser(min_bytes)
    texts = select_id_and_text(docs, id_col, text_col)
    block_ddl = "content binary, n_phrases long"
    blocks = store_blocks(
        texts, lambda block: _Block.encode(block, parser), block_ddl, block_bytes
    )
    phrase_counts, n_contexts = _count_phrases(blocks, parser, phrases_per_shard)
    context_routing = plan_routing(
        blocks,
        n_contexts / phrases_per_shard,
        partial(_context_keys, parser),
        _deduplicate_contexts,
    )
    responses = phrase_counts.unionByName(
        _resolve_repeated_contexts(blocks, phrase_counts, parser, context_routing),
        allowMissingColumns=True,
    )

    def remove_repeats(row: dict, block_responses: pa.Table) -> pa.Table:
        block = _Block(row, parser, _decode_frequencies(block_responses))
        return block.without(block.repeat_starts(context_routing, block_responses))

    return map_blocks_with_responses(blocks, responses, remove_repeats, _RESULT_SCHEMA)
