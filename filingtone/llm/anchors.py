"""Find 64-bit fingerprints within a given Hamming distance of each other, using anchors from a covering code.

The anchors are the 2^26 codewords of the length-31 Hamming code, whose covering radius is one: every 31-bit
value is at most one bit from its *home* anchor. If two values differ in at most ``t`` bits, each is therefore
within ``1 + t`` of the other's home. A fingerprint probes all anchors within that radius (each probe is a *visit*),
and each anchor compares its home fingerprints with the probing ones.

A code over all bits would replicate a fingerprint to over 100,000 anchors at distance 4. Instead, the two halves are
covered separately and split the distance: a pair within distance 4 differs in at most 2 bits of the first half or at
most 1 bit of the second. This takes about 172 probes per fingerprint and has no false negatives.

Anchors with the same leading bits form a *bucket*. A fingerprint is shuffled once to each bucket that it probes, and
is expanded to the individual anchors there.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from filingtone.llm.arrays import (
    concat_ranges,
    run_starts,
    slices_by_weight,
    string_array,
    string_parts,
)
from filingtone.llm.documents import shard_count
from filingtone.operators.joins import broadcast_if_small
from filingtone.workspace import materialize_table

CODE_LENGTH = 31
CHECK_BITS = 5
COVERING_RADIUS = 1
HOMES_PER_TILE = 16_384
VISITS_PER_TILE = 1_000_000

# Bit ``i`` participates in the parity checks given by the set bits of ``i + 1``.
_PARITY_CHECKS = [
    sum(1 << i for i in range(CODE_LENGTH) if (i + 1) >> check & 1)
    for check in range(CHECK_BITS)
]
_CODE_MASK = (1 << CODE_LENGTH) - 1
_VISITS_PER_TASK = 4_000_000
_PAIRS_PER_BATCH = 1_000_000


def _syndromes(values: np.ndarray) -> np.ndarray:
    parities = (
        (np.bitwise_count(values & mask) & 1) << check
        for check, mask in enumerate(_PARITY_CHECKS)
    )
    return sum(parities).astype(np.int64)


class HammingBall:
    """Finds the anchors within ``radius`` of a value by looking up the XOR masks that cancel its syndrome."""

    def __init__(self, radius: int):
        bits = [1 << i for i in range(CODE_LENGTH)]
        xor_masks = np.array(
            [
                sum(flipped_bits)
                for n in range(radius + 1)
                for flipped_bits in combinations(bits, n)
            ]
        )
        # Sort so that masks are contiguous by syndrome, then by leading bits.
        self._ways = np.sort(_syndromes(xor_masks) << CODE_LENGTH | xor_masks)
        self.mean_anchors = len(xor_masks) / 2**CHECK_BITS

    def reach(
        self, values: np.ndarray, bucket: int = 0, bucket_bits: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the value index and XOR mask for each (value, anchor) pair within the radius.

        Only anchors whose leading ``bucket_bits`` equal ``bucket`` are included.
        """
        suffix_bits = CODE_LENGTH - bucket_bits
        lower_bounds = (
            _syndromes(values) << CODE_LENGTH
            | (values >> suffix_bits ^ bucket) << suffix_bits
        )
        starts, ends = np.searchsorted(
            self._ways, [lower_bounds, lower_bounds + (1 << suffix_bits)]
        )
        xor_masks = (
            self._ways[concat_ranges(starts, ends - starts)] & _CODE_MASK
        ).astype(np.uint32)
        return np.repeat(np.arange(len(values)), ends - starts), xor_masks


@dataclass(frozen=True)
class _Half:
    """The anchor lookup and bucketing plan for one half of the fingerprint bits."""

    number: int
    home: HammingBall
    visits: HammingBall
    bucket_bits: int

    @classmethod
    def plan(
        cls, half_index: int, distance: int, n_fingerprints: int, visits_per_bucket: int
    ) -> "_Half":
        probe_ball = HammingBall(COVERING_RADIUS + distance)
        n_buckets = 1.25 * max(
            1,
            n_fingerprints
            * max(probe_ball.mean_anchors / visits_per_bucket, 1 / HOMES_PER_TILE),
        )
        bucket_bits = min(math.ceil(math.log2(n_buckets)), CODE_LENGTH - CHECK_BITS)
        return cls(half_index, HammingBall(COVERING_RADIUS), probe_ball, bucket_bits)

    def _reach(
        self, fingerprints: np.ndarray, at_home: bool, *bucket_args: int
    ) -> tuple[np.ndarray, np.ndarray]:
        values = (fingerprints >> 32 * self.number & _CODE_MASK).astype(np.uint32)
        indices, xor_masks = (self.home if at_home else self.visits).reach(
            values, *bucket_args
        )
        return indices, values[indices] ^ xor_masks

    def packets(self, fingerprints: np.ndarray, at_home: bool) -> pa.RecordBatch:
        """Return one row per bucket with its fingerprints, each packed once, and their total probe count."""
        indices, anchors = self._reach(fingerprints, at_home)
        buckets = anchors.astype(np.int64) >> CODE_LENGTH - self.bucket_bits
        composite_keys, n_probes = np.unique(
            buckets * len(fingerprints) + indices, return_counts=True
        )
        buckets, member_indices = np.divmod(composite_keys, len(fingerprints))
        starts = run_starts(buckets)
        sizes = np.diff(starts, append=len(member_indices)) * fingerprints.itemsize
        return pa.record_batch(
            {
                "half": np.full(len(starts), self.number),
                "bucket": buckets[starts],
                "at_home": np.full(len(starts), at_home),
                "n": np.add.reduceat(n_probes, starts),
                "packet": string_array(sizes, fingerprints[member_indices]),
            }
        )

    def members(self, tile: pa.Table, at_home: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchors and fingerprints on a tile's home side or probe side."""
        packets = tile["packet"].filter(tile["at_home"].to_numpy() == at_home)
        fingerprints = string_parts(packets.combine_chunks())[1].view(np.int64)
        indices, anchors = self._reach(
            fingerprints, at_home, tile["bucket"][0].as_py(), self.bucket_bits
        )
        return anchors, fingerprints[indices]


def _replicate(fingerprints: DataFrame, halves: list[_Half]) -> DataFrame:
    def emit_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            values = batch["fingerprint"].to_numpy()
            for half in halves:
                yield half.packets(values, at_home=True)
                step = math.ceil(VISITS_PER_TILE / half.visits.mean_anchors)
                for start in range(0, len(values), step):
                    yield half.packets(values[start : start + step], at_home=False)

    return fingerprints.mapInArrow(
        emit_packets, "half long, bucket long, at_home boolean, n long, packet binary"
    )


def _assign_tiles(
    packets: DataFrame, homes_per_tile: int, visits_per_tile: int
) -> DataFrame:
    """Add a ``tile`` column that salts each skewed bucket into a grid.

    Each home packet is replicated across one grid row, and each probe packet across one grid column.
    """
    at_home = col("at_home")
    grids = packets.groupBy("half", "bucket").agg(
        ceil(F.sum(when(at_home, col("n"))) / homes_per_tile).alias("n_rows"),
        ceil(F.sum(when(~at_home, col("n"))) / visits_per_tile).alias("n_columns"),
    )
    skewed_buckets = broadcast_if_small(
        materialize_table(grids.filter("n_rows * n_columns > 1"))
    )
    n_rows = coalesce("n_rows", lit(1))
    n_columns = coalesce("n_columns", lit(1))
    row = pmod(xxhash64("packet"), n_rows)
    column = pmod(xxhash64("packet"), n_columns)
    tiles = when(
        at_home, sequence(row * n_columns, (row + 1) * n_columns - 1)
    ).otherwise(sequence(column, n_rows * n_columns - 1, n_columns))
    joined = packets.join(skewed_buckets, ["half", "bucket"], "left")
    return joined.select(
        "half", "bucket", explode(tiles).alias("tile"), "at_home", "packet"
    )


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of each pair in place (union-find). ``roots`` maps each node to the smallest node in its set."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents


def _link_tile(tile: pa.Table, halves: list[_Half], max_distance: int) -> pa.Table:
    """Compare candidate pairs per anchor in bounded batches, and link non-root fingerprints to their component root."""
    half = halves[tile["half"][0].as_py()]
    (home_anchors, homes), (probe_anchors, probes) = half.members(
        tile, at_home=True
    ), half.members(tile, at_home=False)
    order = np.argsort(home_anchors)
    home_anchors = home_anchors[order]
    homes = homes[order]
    starts = np.searchsorted(home_anchors, probe_anchors)
    counts = np.searchsorted(home_anchors, probe_anchors, "right") - starts
    probes, starts, counts = (values[counts > 0] for values in (probes, starts, counts))

    nodes, node_ids = np.unique(np.concatenate([homes, probes]), return_inverse=True)
    roots = np.arange(len(nodes))
    for batch in slices_by_weight(counts, _PAIRS_PER_BATCH):
        a = node_ids[concat_ranges(starts[batch], counts[batch])]
        b = np.repeat(node_ids[len(homes) :][batch], counts[batch])
        is_match = (
            np.bitwise_count((nodes[a] ^ nodes[b]).view(np.uint64)) <= max_distance
        )
        _union_sets(roots, a[is_match], b[is_match])
    is_non_root = nodes != nodes[roots]
    return pa.table({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})


def spanning_links(
    fingerprints: DataFrame,
    max_distance: int,
    homes_per_tile: int = HOMES_PER_TILE,
    visits_per_tile: int = VISITS_PER_TILE,
    visits_per_bucket: int = VISITS_PER_TILE,
) -> DataFrame:
    """Return spanning edges ``(a, b)`` between distinct fingerprints.

    The edges give the same connected components as the graph of all pairs within ``max_distance``. The tile sizes
    and average bucket size only bound the work per task, and don't affect the components.
    """
    if not 0 <= max_distance <= 8:
        raise ValueError(
            "The distance must be from 0 to 8 bits; beyond that a fingerprint visits too many anchors."
        )
    n_fingerprints = fingerprints.count()
    half_distances = [
        distance
        for distance in (max_distance // 2, (max_distance - 1) // 2)
        if distance >= 0
    ]
    halves = [
        _Half.plan(i, distance, n_fingerprints, visits_per_bucket)
        for i, distance in enumerate(half_distances)
    ]
    n_probes = n_fingerprints * sum(half.visits.mean_anchors for half in halves)
    n_partitions = shard_count(fingerprints, n_probes, _VISITS_PER_TASK)
    packets = _replicate(
        fingerprints.select("fingerprint").repartition(n_partitions, "fingerprint"),
        halves,
    )
    tiles = _assign_tiles(materialize_table(packets), homes_per_tile, visits_per_tile)
    keys = "half", "bucket", "tile"
    by_tile = tiles.repartition(n_partitions, *keys).groupBy(*keys)
    return by_tile.applyInArrow(
        lambda tile: _link_tile(tile, halves, max_distance), "a long, b long"
    )
