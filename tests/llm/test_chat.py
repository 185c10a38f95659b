"""Tests for conversation formatting. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest

from filingtone.llm import queries
from filingtone.llm.chat import ChatTemplate, format_conversations
from filingtone.operators.joins import BROADCAST_LIMIT_SETTING
from tests.compare import assert_rows_equal, physical_plan
from tests.llm.conftest import with_clashing_columns


@pytest.fixture(scope="module")
def turns(table):
    return lambda *rows: with_clashing_columns(
        table("conv_id long, turn long, role string, text string", *rows)
    )


def brute_force(rows, turns_per_part=1024):
    logs = defaultdict(tuple)
    conv_ids_by_log = defaultdict(list)
    for conv_id, _, role, text in sorted(rows):
        logs[conv_id] += (f"<|im_start|>{role}\n{text}<|im_end|>\n",)
    for conv_id, log in logs.items():
        conv_ids_by_log[log].append(conv_id)
    for log, conv_ids in conv_ids_by_log.items():
        if not any(
            len(other) > len(log) and other[: len(log)] == log
            for other in conv_ids_by_log
        ):
            for part, start in enumerate(range(0, len(log), turns_per_part)):
                yield min(conv_ids), part, len(log), len(conv_ids), "".join(
                    log[start : start + turns_per_part]
                )


def test_query_matches_brute_force(spark, corpus_dir):
    rows = spark.read.parquet(f"{corpus_dir}/conversations.parquet").collect()
    assert_rows_equal(
        queries.chat_formatting(spark, corpus_dir).drop("trained_spans"),
        brute_force(rows),
    )


def test_deduplicates_snapshots_when_conversation_spans_partitions(turns, many_tasks):
    rng = random.Random(2)
    logs = [rng.choices("aab", k=rng.randint(1, 7)) for _ in range(150)]
    long_log = rng.choices("abc", k=900)
    logs += [long_log[:899], long_log, long_log[1:20]]
    rows = [
        (conv_id, index * (conv_id % 3 + 1), ("user", "assistant")[index % 2], text)
        for conv_id, log in enumerate(logs)
        for index, text in enumerate(log)
    ]
    formatted = format_conversations(turns(*rows).repartition(5), turns_per_part=100)
    assert_rows_equal(formatted.drop("trained_spans"), brute_force(rows, 100))


def test_hashing_is_consistent_for_short_and_long_conversations(turns, many_tasks):
    full_log = [
        (None, None, None),
        (1, "user", "x"),
        (1, "user", "y"),
        (2, "assistant", "z"),
        (3, "user", "bye"),
    ]
    logs = {
        1: full_log[:3],
        2: full_log,
        3: [(0, "user", "again")] * 50,
        4: [(7, "user", "again")],
    }
    df = turns(*((conv_id, *turn) for conv_id, log in logs.items() for turn in log))
    parts = sorted(format_conversations(df, turns_per_part=3).collect())
    assert [row[:4] for row in parts] == [(2, 0, 5, 1), (2, 1, 5, 1), (3, 0, 1, 2)]
    expected = [
        (2, parts[0].text + parts[1].text),
        (3, "<|im_start|>user\nagain<|im_end|>\n"),
    ]
    assert_rows_equal(format_conversations(df).select("conv_id", "text"), expected)


def test_texts_are_shuffled_once_even_without_broadcast_join(turns, setting):
    rows = [(1, 0, "user", "a"), (2, 0, "user", "a"), (2, 1, "assistant", "b")]
    assert (
        physical_plan(format_conversations(turns(*rows))).count(
            "Exchange hashpartitioning"
        )
        == 1
    )
    setting(BROADCAST_LIMIT_SETTING, 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    formatted = format_conversations(turns(*rows))
    above_join, below_join = physical_plan(formatted).split("SortMergeJoin")
    assert (above_join.count("Exchange"), below_join.count("Exchange")) == (0, 2)
    assert_rows_equal(formatted.drop("trained_spans"), brute_force(rows))


def test_edge_case_rows_and_trained_spans(turns):
    long_text = "long " * 200_000
    df = turns(
        (1, 5, "assistant", "é😀"),
        (1, 5, "assistant", "é😀"),
        (1, None, None, None),
        (1, 9, "assistant", "a</t>b"),
        (2, 0, None, ""),
        (3, 0, "user", "x"),
        (3, 0, "user", "y"),
        (4, 7, "user", "y"),
        (4, 7, "user", "x"),
        (5, 0, "system", long_text),
        (6, 0, "user", long_text),
        (None, 0, "user", "lost"),
    )
    actual = {
        row.conv_id: row
        for row in format_conversations(df, ChatTemplate("<t>", ":", "</t>")).collect()
    }
    assert {conv_id: row[2:4] for conv_id, row in actual.items()} == {
        1: (3, 1),
        3: (2, 2),
        5: (1, 1),
        6: (1, 1),
    }
    assert (
        actual[1].text == "<t>unknown:</t><t>assistant:é😀</t><t>assistant:a< /t>b</t>"
    )
    assert [actual[1].text[start:end] for start, end in actual[1].trained_spans] == [
        "é😀</t>",
        "a< /t>b</t>",
    ]
    assert (actual[6].text, actual[6].trained_spans) == (f"<t>user:{long_text}</t>", [])


def test_empty_table(turns):
    assert format_conversations(turns()).isEmpty()
