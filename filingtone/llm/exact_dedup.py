"""Exact deduplication by a tree-merge of sorted digest runs.

Each partition sorts its digests into a run, and the runs are merged level by level. At each level, a node
exchanges data with the peers whose node ID differs from its own in one digit, and keeps the digest subrange
that matches its own digit. Each subrange is thus reduced along its own binomial tree, rooted at a different
node, so no node holds more than its share of the data. Duplicates are combined at every level, which limits
skew: a text that makes up a third of the corpus takes only one entry per run.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    lit,
    lower,
    sha2,
    unhex,
    xxhash64,
)

from filingtone.llm.arrays import groups, run_starts, string_array
from filingtone.llm.documents import select_id_and_text, filter_documents, shard_count
from filingtone.operators.joins import lookup_join, select_rows
from filingtone.workspace import materialize_table

# Runs are sorted by ``digest``; ``proof`` is the SHA-256 that verifies a match. The smallest ``rank`` is kept.
ENTRY_DTYPE = np.dtype(
    [
        ("digest", "<u8"),
        ("proof", "<u8", (4,)),
        ("rank", "<i8"),
        ("has_id", "?"),
        ("size", "<i8"),
    ]
)
ENTRIES_PER_NODE = 500_000

_BATCHES_PER_RUN = 32
_RUNS_SCHEMA = "node long, run binary"


def merge_runs(runs: Sequence[np.ndarray]) -> np.ndarray:
    """Merge runs into one sorted run with one entry per text. Entries combine only if digest and SHA-256 both match."""
    entries = np.concatenate(runs)
    # NumPy's stable sort detects presorted runs and merges them.
    entries = entries[np.argsort(entries["digest"], kind="stable")]
    starts = run_starts(entries["proof"])
    if len(starts) > len(run_starts(entries["digest"])):
        entries = entries[np.lexsort((*entries["proof"].T, entries["digest"]))]
        starts = run_starts(entries["proof"])
    merged = entries[starts]
    for field, reducer in (
        ("rank", np.minimum),
        ("has_id", np.logical_or),
        ("size", np.add),
    ):
        merged[field] = reducer.reduceat(entries[field], starts)
    return merged


def _build_sorted_run(digests: pa.RecordBatch) -> np.ndarray:
    entries = np.ones(len(digests), ENTRY_DTYPE)
    entries["digest"] = digests["text_hash"].to_numpy().view(np.uint64)
    entries["proof"] = np.frombuffer(
        b"".join(digests["proof"].to_pylist()), np.uint64
    ).reshape(-1, 4)
    entries["rank"] = digests["rank"].fill_null(np.iinfo(np.int64).max).to_numpy()
    entries["has_id"] = digests["rank"].is_valid().to_numpy(zero_copy_only=False)
    return merge_runs([entries])


def _merge_received(runs: pa.Table) -> np.ndarray:
    return merge_runs(
        [np.frombuffer(run, ENTRY_DTYPE) for run in runs["run"].to_pylist()]
    )


def _select_survivors(runs: pa.Table) -> pa.Table:
    entries = _merge_received(runs)
    sha256_hashes = string_array(
        np.full(len(entries), ENTRY_DTYPE["proof"].itemsize), entries["proof"].ravel()
    )
    ranks = pa.array(entries["rank"].copy(), mask=~entries["has_id"])
    return pa.table(
        {
            "proof": sha256_hashes,
            "best_rank": ranks,
            "group_size": entries["size"].copy(),
        }
    )


@dataclass(frozen=True)
class _MergeLevel:
    """One merge tree level, after which a node's ID shares its leading ``settled_bits`` bits with all its digests."""

    node_bits: int
    settled_bits: int

    def _send(self, node_id: int, entries: np.ndarray) -> pa.Table:
        remaining_bits = self.node_bits - self.settled_bits
        buckets = list(groups(entries["digest"] >> np.uint64(64 - self.settled_bits)))
        target_nodes = [
            prefix << remaining_bits | node_id % (1 << remaining_bits)
            for prefix, _ in buckets
        ]
        return pa.table(
            {
                "node": target_nodes,
                "run": [entries[bucket].tobytes() for _, bucket in buckets],
            }
        )

    def start(self, digests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batches in batched(filter(len, digests), _BATCHES_PER_RUN):
            run = merge_runs([_build_sorted_run(batch) for batch in batches])
            yield from self._send(TaskContext.get().partitionId(), run).to_batches()

    def merge(self, runs: pa.Table) -> pa.Table:
        return self._send(runs["node"][0].as_py(), _merge_received(runs))


def merge_digests(digests: DataFrame, bits_per_level: int = 3) -> DataFrame:
    """Aggregate per-document ``(text_hash, proof, rank)`` rows into ``(proof, best_rank, group_size)`` per text.

    At each level, a node merges the runs of ``2 ** bits_per_level`` peers.
    """
    if bits_per_level < 1:
        raise ValueError("A level must merge the runs of at least two nodes.")
    node_bits = max(
        1, (shard_count(digests, digests.count(), ENTRIES_PER_NODE) - 1).bit_length()
    )
    prefix_lengths = [*range(bits_per_level, node_bits, bits_per_level), node_bits]
    runs = digests.mapInArrow(
        _MergeLevel(node_bits, prefix_lengths[0]).start, _RUNS_SCHEMA
    )
    for prefix_length in prefix_lengths[1:]:
        runs = _merge_next_level(runs, _MergeLevel(node_bits, prefix_length))
    return _group_by_node(runs, node_bits).applyInArrow(
        _select_survivors, "proof binary, best_rank long, group_size long"
    )


def _group_by_node(runs: DataFrame, node_bits: int) -> GroupedData:
    return runs.repartition(1 << node_bits, "node").groupBy("node")


def _merge_next_level(runs: DataFrame, level: _MergeLevel) -> DataFrame:
    return _group_by_node(runs, level.node_bits).applyInArrow(
        lambda node_runs: level.merge(node_runs), _RUNS_SCHEMA
    )


def _verify_texts_equal(texts: DataFrame, decisions: DataFrame) -> None:
    """Raise unless the texts in each duplicate group are byte-identical. Each task shuffles one text per group."""
    duplicate_texts = (
        select_rows(texts, decisions.filter("group_size > 1"), "doc_id")
        .select("text")
        .distinct()
    )
    collision = (
        duplicate_texts.groupBy(sha2("text", 256)).count().filter("count > 1").first()
    )
    if collision:
        raise RuntimeError(f"Different texts have the SHA-256 {collision[0]}.")


def find_exact_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_largest: bool = True,
    compare_texts: bool = True,
    bits_per_level: int = 3,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``text_hash`` (XXH64) per row.

    Rows with identical text are duplicates. With ``keep_largest``, the largest ID is kept, which the merge tracks as
    the smallest bitwise complement; otherwise the smallest ID is kept. Every level verifies digest matches with
    SHA-256, and ``compare_texts`` rereads the duplicates to compare them byte for byte.

    Null text is treated as empty, and texts are hashed in full regardless of length. Repeated rows are each counted
    and get the same result. Non-null IDs take precedence; ``keep_id`` is null only if all IDs in the group are null.
    Other columns are ignored, and empty input returns no rows.
    """

    def convert_id_or_rank(value: Column) -> Column:
        return bitwise_not(value) if keep_largest else value

    texts = select_id_and_text(docs, id_col, text_col)
    hashes = xxhash64("text").alias("text_hash"), unhex(sha2("text", 256)).alias(
        "proof"
    )
    digests = materialize_table(texts.select("doc_id", *hashes))
    text_groups = merge_digests(
        digests.withColumn("rank", convert_id_or_rank(col("doc_id"))).drop("doc_id"),
        bits_per_level,
    )

    # Unique texts are always kept, so they don't need an entry in the lookup table.
    duplicate_groups = materialize_table(text_groups.filter("group_size > 1"))
    keep_id = coalesce(convert_id_or_rank(col("best_rank")), "doc_id")
    decisions = lookup_join(digests, duplicate_groups, ["proof"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        lower(F.hex("proof")).alias("text_sha256"),
        "text_hash",
    )
    if compare_texts:
        _verify_texts_equal(texts, decisions)
    return decisions


def drop_exact_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Return one unmodified row of ``docs`` per distinct text, as selected by ``find_exact_duplicates``."""
    return filter_documents(
        docs,
        find_exact_duplicates(docs, id_col=id_col, text_col=text_col, **options),
        id_col,
        text_col,
    )
