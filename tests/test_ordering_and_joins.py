"""Test generic operators against brute-force results, including a group that spans multiple partitions."""

import random
import re
from itertools import accumulate, pairwise
from operator import xor

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, repeat, spark_partition_id, when

from filingtone.operators import joins
from filingtone.operators.components import component_roots
from filingtone.operators.ordered import (
    RunningAggregate,
    exact_percentiles,
    with_batches,
    with_running_aggregates,
)
from tests.compare import assert_rows_equal, physical_plan

pytestmark = pytest.mark.usefixtures("many_tasks")


def test_running_aggregates_span_partitions(table):
    rng = random.Random(1)
    groups = {
        key: [rng.randint(-9, 99) for _ in range(n)]
        for key, n in (("hot", 300), (None, 90), ("one", 1))
    }
    df = table(
        "g string, i int, v int",
        *((g, i, v) for g, vs in groups.items() for i, v in enumerate(vs)),
    )
    result = with_running_aggregates(
        df,
        ["g"],
        ["i"],
        total=RunningAggregate("sum", "v"),
        low=RunningAggregate("min", "v", backwards=True),
    )
    expected = [
        (g, i, vs[i], total, min(vs[i:]))
        for g, vs in groups.items()
        for i, total in enumerate(accumulate(vs))
    ]
    assert_rows_equal(result, expected)


def test_running_xor_spans_partitions(spark):
    result = with_running_aggregates(
        spark.range(99), [], ["id"], bits=RunningAggregate("xor", "id")
    )
    assert_rows_equal(result, enumerate(accumulate(range(99), xor)))


def test_all_batches_except_last_are_full(spark):
    batches = (
        with_batches(spark.range(450, 0, -1), ["id"], 200)
        .groupBy("batch")
        .agg(F.min("id"), F.max("id"))
    )
    assert_rows_equal(batches, [(0, 1, 200), (1, 201, 400), (2, 401, 450)])


def test_percentiles_are_exact(table):
    rng = random.Random(2)
    groups = {
        "spread": [rng.random() for _ in range(400)],
        "tied": [1.0] * 99 + [5.0],
        "single": [3.0],
    }
    df = table(
        "g string, v double",
        ("spread", None),
        *((g, v) for g, vs in groups.items() for v in vs),
    )
    result = exact_percentiles(df, ["g"], "v", low=1, middle=50, high=99)
    assert_rows_equal(
        result, [(g, *np.percentile(vs, [1, 50, 99])) for g, vs in groups.items()]
    )


@pytest.mark.parametrize(
    ("options", "matches"),
    [
        ({}, [None, 2, 2, 4, 4, None]),
        ({"strict": True}, [None, None, 2, 2, 4, None]),
        ({"forward": True}, [2, 2, 4, 4, None, None]),
        ({"forward": True, "strict": True}, [2, 4, 4, None, None, None]),
    ],
)
@pytest.mark.parametrize("join", [joins.asof_join, joins.asof_join_many])
def test_asof_join(table, join, options, matches):
    times = [1, 2, 3, 4, 5, None]
    left = table(
        "k string, t int", ("other", 3), (None, 3), *[("a", t) for t in times] * 2
    )
    right = table("k string, at int", ("a", 2), ("a", 4), ("a", None), (None, 3))
    expected = [("a", t, match) for t, match in zip(times, matches, strict=True)] * 2
    assert_rows_equal(
        join(left, right, ["k"], "t", "at", **options),
        [*expected, ("other", 3, None), (None, 3, None)],
    )


def test_first_with_prefix_matches_brute_force(table):
    rng = random.Random(3)
    words = [
        "".join(rng.choices("AB %É\uffee𝐀", k=rng.randint(1, 4))) for _ in range(500)
    ]
    prefixes = words[:200]
    entries = [(name, rng.randint(1, 9)) for name in words[200:]]
    result = joins.first_with_prefix(
        table("p string", (None,), *zip(prefixes)),
        table("name string, key int", *entries),
        "p",
        "name",
    )
    matches = {
        p: [entry for entry in entries if entry[0].startswith(p)] for p in prefixes
    }
    assert_rows_equal(result, [(p, *min(hits)) for p, hits in matches.items() if hits])


def test_many_to_many_join_splits_skewed_key_across_partitions(table):
    left = [
        *(("hot", i) for i in range(90)),
        ("hot", 0),
        ("cold", 1),
        (None, 1),
        ("left", 1),
    ]
    right = [*(("hot", i) for i in range(40)), ("cold", 2), (None, 2)]
    joined = joins.many_to_many_join(
        table("k string, a int", *left), table("k string, b int", *right), ["k"], 100
    )
    expected = [(k, a, b) for k, a in left for key, b in right if k == key and k]
    assert_rows_equal(joined, expected)
    assert (
        joined.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < len(expected) / 2
    )


def test_lookup_join_with_own_aggregate_uses_aqe_skew_join(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1000)
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)
    df = spark.range(0, 20_000, 1, 8).select(
        "id", when(col("id") > 0, least("id", lit(99))).alias("k")
    )
    joined = joins.lookup_join(df, df.groupBy("k").count(), ["k"], "left")
    totals = joined.groupBy("k").agg(F.max("id"), F.max("count"))
    assert_rows_equal(
        totals,
        [(None, 0, None), *((k, k, 1) for k in range(1, 99)), (99, 19_999, 19_901)],
    )
    assert "skew=true" in physical_plan(totals)


def test_select_rows_is_exact_for_negative_and_boundary_ids(table):
    ids = [*range(-130, 130), 2**63 - 1, -(2**63)]
    expected = [(i, i % 2 == 0) for i in ids if i % 3]
    selection = table(
        "id long, even boolean", *expected, *expected, (None, True), (500, True)
    )
    selected = joins.select_rows(table("id long", *zip(ids)), selection, "id", ["even"])
    assert_rows_equal(selected, expected)


def test_broadcast_if_small_respects_size_limit(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting(joins.BROADCAST_LIMIT_SETTING, 1000)

    def get_join_plan(n_characters):
        lookup_df = spark.range(2).withColumn("text", repeat(lit("x"), n_characters))
        return physical_plan(
            spark.range(9).join(joins.broadcast_if_small(lookup_df), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan(10)
    assert "Broadcast" not in get_join_plan(1000)


def test_size_estimate_stays_bounded_across_iterations(spark, capsys):
    component_roots(
        spark.range(40).selectExpr("id AS a", "id + 1 AS b"), "a", "b"
    ).explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ (B|KiB)", capsys.readouterr().out)


def test_connected_components_of_long_chains_stars_and_cycles(table):
    nodes = random.Random(4).sample(range(10_000), 400)
    chain = nodes[:200]
    star = nodes[200:390]
    cycle = nodes[390:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise([*cycle, cycle[0]]),
        (-1, -1),
    ]
    expected = [
        (node, min(group))
        for group in (chain, star, cycle)
        for node in group
        if node != min(group)
    ]
    assert_rows_equal(
        component_roots(table("a long, b long", *edges), "a", "b"), expected
    )
