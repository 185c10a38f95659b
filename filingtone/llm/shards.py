"""Batched shuffle that co-locates equal entries from all blocks and routes responses back, using a few large rows.

Each block hash-partitions its distinct entries and sends one compressed packet per shard. With very many shards,
those packets would shrink to single entries. Fan-out is therefore capped (at 1024 receivers by default), and
larger shard counts are reached through multiple relay levels. Entries are deduplicated at every level, which also
limits the skew caused by a hot key that appears in every block.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from filingtone.llm.arrays import (
    HASH_MULTIPLIER,
    groups,
    offsets_of,
    pack_columns,
    unpack_columns,
)
from filingtone.llm.blocks import arrow_schema
from filingtone.llm.documents import shard_count
from filingtone.workspace import materialize_table

FAN_OUT_SETTING = "spark.filingtone.maxFanOut"
DEFAULT_FAN_OUT = 1024
PACKET_DDL = "shard long, sender long, packet binary"

_PACKET_SCHEMA = pa.schema(
    {"shard": pa.int64(), "sender": pa.int64(), "packet": pa.binary()}
)
_SHARDS_PER_TASK = 32

# Equal-length columns of numbers, byte strings or lists of non-negative integers.
Entries = Sequence[pa.Array]


def _take_entries(entries: Entries, indices: np.ndarray) -> Entries:
    return [column.take(indices) for column in entries]


def _unpack_packets(packets: pa.Table) -> tuple[Entries, np.ndarray]:
    """Return the concatenated entries of all packets, and each packet's offset into them."""
    parts = list(map(unpack_columns, packets["packet"].to_pylist()))
    return list(map(pa.concat_arrays, zip(*parts, strict=True))), offsets_of(
        [len(part[0]) for part in parts]
    )


def _build_replies(
    packets: pa.Table, offsets: np.ndarray, inverse: np.ndarray, responses: Entries
) -> pa.Table:
    replies = [
        pack_columns(_take_entries(responses, indices))
        for indices in np.split(inverse, offsets[1:-1])
    ]
    return packets.drop_columns("packet").append_column("packet", pa.array(replies))


@dataclass(frozen=True)
class RoutingPlan:
    """Multi-level routing of entries to shards.

    ``collapse`` merges duplicates and returns the distinct entries with the inverse index of each input entry.
    """

    hashes: Callable[[Entries], np.ndarray]
    collapse: Callable[[Entries], tuple[Entries, np.ndarray]]
    fan_out: int
    n_levels: int

    def _shares(self, entries: Entries, level: int) -> Iterator[tuple[int, np.ndarray]]:
        """Partition entries by this level's digit of the shard id, in base ``fan_out``."""
        return groups(self.hashes(entries) // self.fan_out**level % self.fan_out)

    def send(self, sender: int, entries: Entries, level: int = 0) -> pa.Table:
        """Pack a sender's distinct entries into one packet per destination. Sender ids must be unique."""
        source_shard = (
            sender
            if level
            else (sender * HASH_MULTIPLIER >> 40) % self.fan_out**self.n_levels
        )
        stride = self.fan_out**level
        base_shard = source_shard - source_shard // stride % self.fan_out * stride
        rows = [
            {
                "shard": base_shard + digit * stride,
                "sender": sender,
                "packet": pack_columns(_take_entries(entries, indices)),
            }
            for digit, indices in self._shares(entries, level)
        ]
        return pa.Table.from_pylist(rows, _PACKET_SCHEMA)

    def receive(self, entries: Entries, replies: pa.Table, level: int = 0) -> Entries:
        """Return the responses in the same order as the sent ``entries``, which must be non-empty."""
        send_order = np.concatenate(
            [indices for _, indices in self._shares(entries, level)]
        )
        inverse_order = np.empty_like(send_order)
        inverse_order[send_order] = np.arange(len(send_order))
        return _take_entries(
            _unpack_packets(replies.sort_by("shard"))[0], inverse_order
        )

    def merged(self, packets: pa.Table) -> Entries:
        """Return the deduplicated entries received by a shard or relay."""
        return self.collapse(_unpack_packets(packets.sort_by("sender"))[0])[0]

    def answer(
        self, packets: pa.Table, resolve: Callable[[Entries], Entries]
    ) -> pa.Table:
        """Apply ``resolve`` to the ``merged`` entries and build one reply per packet."""
        packets = packets.sort_by("sender")
        entries, offsets = _unpack_packets(packets)
        distinct, inverse = self.collapse(entries)
        return _build_replies(packets, offsets, inverse, resolve(distinct))


def plan_routing(
    blocks: DataFrame, n_shards: float, hash_fn: Callable, merge_fn: Callable
) -> RoutingPlan:
    """Return the plan with the fewest levels that reaches ``n_shards``.

    The shard count is at least the session's parallelism or the maximum fan-out, whichever is smaller.
    """
    max_fan_out = max(
        2, int(blocks.sparkSession.conf.get(FAN_OUT_SETTING, str(DEFAULT_FAN_OUT)))
    )
    n_shards = max(n_shards, min(shard_count(blocks), max_fan_out))
    n_levels = max(1, math.ceil(math.log(n_shards, max_fan_out)))
    return RoutingPlan(
        hash_fn, merge_fn, math.ceil(n_shards ** (1 / n_levels)), n_levels
    )


def _repartition_and_group(
    packets: DataFrame, key: str, routing: RoutingPlan
) -> GroupedData:
    n_partitions = shard_count(
        packets, routing.fan_out**routing.n_levels, _SHARDS_PER_TASK
    )
    return packets.repartition(n_partitions, key).groupBy(key)


def _relay_packets(packets: DataFrame, routing: RoutingPlan, level: int) -> DataFrame:
    def relay(received: pa.Table) -> pa.Table:
        return routing.send(
            received["shard"][0].as_py(), routing.merged(received), level
        )

    return _repartition_and_group(packets, "shard", routing).applyInArrow(
        relay, PACKET_DDL
    )


def reduce_by_shard(
    packets: DataFrame,
    routing: RoutingPlan,
    reduce_fn: Callable[[Entries], Iterator[dict]],
    ddl: str,
) -> DataFrame:
    """Apply ``reduce_fn`` to each shard's distinct entries and return its output with schema ``ddl``."""
    schema = arrow_schema(ddl)

    def reduce_shard(received: pa.Table) -> pa.Table:
        batches = (
            pa.record_batch(columns, schema)
            for columns in reduce_fn(routing.merged(received))
        )
        return pa.Table.from_batches(batches, schema)

    for level in range(1, routing.n_levels):
        packets = _relay_packets(packets, routing, level)
    return _repartition_and_group(packets, "shard", routing).applyInArrow(
        reduce_shard, ddl
    )


def lookup_by_shard(
    packets: DataFrame,
    routing: RoutingPlan,
    resolve: Callable[[Entries], Entries],
    level: int = 1,
) -> DataFrame:
    """Return one reply per packet. ``resolve`` runs on each shard's distinct entries, so each is resolved once."""
    if level == routing.n_levels:
        return _repartition_and_group(packets, "shard", routing).applyInArrow(
            lambda received: routing.answer(received, resolve), PACKET_DDL
        )

    def relay_replies(received: pa.Table, replies: pa.Table) -> pa.Table:
        return routing.answer(
            received, lambda distinct: routing.receive(distinct, replies, level)
        )

    packets = materialize_table(packets)
    replies = lookup_by_shard(
        _relay_packets(packets, routing, level), routing, resolve, level + 1
    )
    return (
        _repartition_and_group(packets, "shard", routing)
        .cogroup(_repartition_and_group(replies, "sender", routing))
        .applyInArrow(relay_replies, PACKET_DDL)
    )
