"""Format chat logs as training texts, dropping snapshots that are a prefix of a longer conversation.

Services often log the full history on every turn. A rolling hash over each conversation's prefixes identifies
these snapshots without comparing texts. This module uses only built-in Spark functions.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    floor,
    lead,
    length,
    lit,
    replace,
    row_number,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from filingtone.functions.cells import named
from filingtone.operators.joins import broadcast_if_small
from filingtone.operators.ordered import RunningAggregate, with_running_aggregates
from filingtone.workspace import materialize_table

# Two independent 64-bit hashes make up the rolling hash.
_HASH_COLUMNS = ("hash_a", "hash_b")
_PREFIX_KEY = ["n_turns", *_HASH_COLUMNS]
_DIGEST_BYTES = 16


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text, ``closing``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    unknown_role: str = "unknown"
    trained_role: str = "assistant"

    def _defused(self, text: Column) -> Column:
        """Escape template markers in a text or role by inserting a space, to prevent turn injection."""
        for marker in (self.opening.strip(), self.closing.strip()):
            if len(marker) > 1:
                text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text

    def render(self, message: Column) -> Column:
        """Render a message as a struct of ``header``, ``body`` and ``trained`` (whether to train on the body)."""
        role = self._defused(coalesce(message.role, lit(self.unknown_role)))
        return struct(
            concat(lit(self.opening), role, lit(self.separator)).alias("header"),
            concat(self._defused(message.text), lit(self.closing)).alias("body"),
            message.role.eqNullSafe(self.trained_role).alias("trained"),
        )


def _trained_spans(rendered: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.end + length(turn.header)
        span = struct(start.alias("start"), (start + length(turn.body)).alias("end"))
        spans = when(turn.trained, array_append(acc.spans, span)).otherwise(acc.spans)
        return struct(span.end.alias("end"), spans.alias("spans"))

    initial = struct(lit(0), array()).cast(
        "struct<end: long, spans: array<struct<start: long, end: long>>>"
    )
    return aggregate(rendered, initial, accumulate_spans).spans


def _digest(message: Column) -> Column:
    return substring(unhex(sha2(to_json(message), 256)), 1, _DIGEST_BYTES).alias(
        "digest"
    )


def _turn_hash(salt: str) -> Column:
    """Compute one turn's term of the rolling hash. Terms include the position, so their XOR is order-sensitive."""
    return xxhash64(lit(salt), "n_turns", "digest")


def _part_index(turns_per_part: int) -> Column:
    """Return the index of the part that contains turn number ``n_turns``."""
    return floor((col("n_turns") - 1) / turns_per_part).alias("part")


class _HashedConversations(NamedTuple):
    """Prefix hashes (one per distinct turn, with an ``is_last`` flag) and messages with their ``part`` index."""

    prefixes: DataFrame
    messages: DataFrame


def _hash_short_conversations(df: DataFrame) -> _HashedConversations:
    """Hash conversations that fit in a single part, and therefore in a single window partition."""
    turns = (
        df.select("conv_id", "turn", _digest(col("message")))
        .repartition("conv_id")
        .distinct()
    )
    turn_window = Window.partitionBy("conv_id").orderBy("turn", "digest")
    numbered = turns.withColumn("n_turns", row_number().over(turn_window).cast("long"))
    hashes = (
        bit_xor(_turn_hash(hash_col)).over(turn_window).alias(hash_col)
        for hash_col in _HASH_COLUMNS
    )
    is_last = lead("digest").over(turn_window).isNull().alias("is_last")
    messages = df.withColumn("part", lit(0).cast("long"))
    return _HashedConversations(
        numbered.select("conv_id", "n_turns", *hashes, is_last), messages
    )


def _hash_long_conversations(
    df: DataFrame, turns_per_part: int
) -> _HashedConversations:
    """Compute the same hashes for conversations of any length, range by range, so no task holds an entire one."""
    key = struct("conv_id", "turn", _digest(col("message"))).alias("key")
    turns = df.select(key).distinct().select("key", "key.*")
    numbered = materialize_table(
        with_running_aggregates(
            turns,
            ["conv_id"],
            ["turn", "digest"],
            n_turns=RunningAggregate("sum", lit(1)),
        )
    )
    hash_aggs = {
        hash_col: RunningAggregate("xor", _turn_hash(hash_col))
        for hash_col in _HASH_COLUMNS
    }
    hashed = with_running_aggregates(
        numbered,
        ["conv_id"],
        ["n_turns"],
        end=RunningAggregate("max", "n_turns", backwards=True),
        **hash_aggs,
    )
    is_last = (col("n_turns") == col("end")).alias("is_last")
    numbered_messages = (
        df.select(key, "message").dropDuplicates(["key"]).join(numbered, "key")
    )
    messages = numbered_messages.select(
        "conv_id", "turn", "message", _part_index(turns_per_part)
    )
    return _HashedConversations(
        hashed.select("conv_id", *_PREFIX_KEY, is_last), messages
    )


def _hash_conversations(df: DataFrame, turns_per_part: int) -> _HashedConversations:
    row_counts = df.groupBy("conv_id").count()
    long_ids = materialize_table(
        row_counts.filter(col("count") > turns_per_part).select("conv_id")
    )
    if long_ids.isEmpty():
        return _hash_short_conversations(df)
    long_ids = broadcast_if_small(long_ids)
    short = _hash_short_conversations(df.join(long_ids, "conv_id", "left_anti"))
    long = _hash_long_conversations(
        df.join(long_ids, "conv_id", "left_semi"), turns_per_part
    )
    return _HashedConversations(
        short.prefixes.unionByName(long.prefixes),
        short.messages.unionByName(long.messages),
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``n_turns`` and ``n_copies`` for conversations that are not a prefix of a longer one."""
    dedup_aggs = F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    conversations = prefixes.filter("is_last").groupBy(*_PREFIX_KEY).agg(*dedup_aggs)
    proper_prefixes = prefixes.filter("NOT is_last").select(*_PREFIX_KEY).distinct()
    return conversations.join(proper_prefixes, _PREFIX_KEY, "left_anti").drop(
        *_HASH_COLUMNS
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render each maximal conversation: ``conv_id``, ``part``, ``n_turns``, ``n_copies``, ``text``, ``trained_spans``.

    A conversation is dropped if its roles and texts are a prefix of a longer one. Identical conversations are
    deduplicated to the smallest id and counted in ``n_copies``. Those longer than ``turns_per_part`` turns are split
    across rows, with a zero-based ``part`` index. ``trained_spans`` holds the code point ranges of the assistant's
    texts, including their closing markers.

    Turn numbers are used only for ordering, nulls first. Rows with the same turn number, role and text are
    deduplicated; distinct rows that share a turn number are all kept, ordered by digest. A null text is treated as
    empty, a null role is rendered as unknown, and long texts are not truncated. Rows with a null id are dropped.
    Extra columns are ignored, and empty input returns no rows.
    """
    if turns_per_part < 1:
        raise ValueError("A part must hold at least one turn.")
    message = struct(
        named(role_col).alias("role"), coalesce(named(text_col), lit("")).alias("text")
    )
    df = turns.select(named(id_col), named(turn_col), message).toDF(
        "conv_id", "turn", "message"
    )
    prefixes, messages = _hash_conversations(
        df.dropna(subset=["conv_id"]), turns_per_part
    )
    part_indices = explode(sequence(lit(0), _part_index(turns_per_part)))
    maximal_parts = materialize_table(
        _find_maximal_conversations(materialize_table(prefixes)).withColumn(
            "part", part_indices
        )
    )

    # Texts are shuffled only once: after a broadcast join has filtered out the snapshots, or else for the join itself.
    group_keys = ["conv_id", "part", "n_turns", "n_copies"]
    maximal_messages = messages.join(
        broadcast_if_small(maximal_parts), ["conv_id", "part"]
    )
    parts = maximal_messages.groupBy(*group_keys).agg(
        collect_set(struct("turn", "message")).alias("turns")
    )
    sorted_turns = sort_array(
        transform(
            "turns", lambda row: struct(row.turn, _digest(row.message), row.message)
        )
    )
    rendered = parts.withColumn(
        "rendered", transform(sorted_turns, lambda row: template.render(row.message))
    )
    text = array_join(
        transform("rendered", lambda turn: concat(turn.header, turn.body)), ""
    ).alias("text")
    return rendered.select(
        *group_keys, text, _trained_spans(col("rendered")).alias("trained_spans")
    )
