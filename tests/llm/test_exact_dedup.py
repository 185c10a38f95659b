import hashlib
import random

import pytest

from filingtone.llm import queries
from filingtone.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_digests,
)
from filingtone.llm.queries_sql import EXACT_DEDUP_SQL
from tests.compare import assert_matches_sql, assert_rows_equal

LONG_TEXT = "long " * 400_000
EDGE_CASE_ROWS = [
    (1, "a"),
    (7, "a"),
    (-3, "a"),
    (2, "A"),
    (3, "a "),
    (4, None),
    (5, ""),
    (6, "twice"),
    (6, "twice"),
    (6, "other"),
    (None, "a"),
    (None, "nameless"),
    (None, "nameless"),
    (8, LONG_TEXT),
    (9, LONG_TEXT),
    (10, LONG_TEXT + "!"),
    (2**63 - 1, "ends"),
    (-(2**63), "ends"),
]


def test_query_matches_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.exact_dedup(spark, corpus_dir), EXACT_DEDUP_SQL, corpus_dir
    )


def test_query_digests_match_hashlib(spark, corpus_dir, corpus_rows):
    expected = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in corpus_rows
    ]
    assert_rows_equal(
        queries.exact_dedup(spark, corpus_dir).select("doc_id", "text_sha256"), expected
    )


def test_find_exact_duplicates_handles_edge_cases(documents):
    result_df = find_exact_duplicates(documents(*EDGE_CASE_ROWS)).select(
        "doc_id", "keep_id", "group_size", "kept"
    )
    expected = [
        (1, 7, 4, False),
        (7, 7, 4, True),
        (-3, 7, 4, False),
        (None, 7, 4, False),
        (2, 2, 1, True),
        (3, 3, 1, True),
        (4, 5, 2, False),
        (5, 5, 2, True),
        (6, 6, 2, True),
        (6, 6, 2, True),
        (6, 6, 1, True),
        (None, None, 2, True),
        (None, None, 2, True),
        (8, 9, 2, False),
        (9, 9, 2, True),
        (10, 10, 1, True),
        (2**63 - 1, 2**63 - 1, 2, True),
        (-(2**63), 2**63 - 1, 2, False),
    ]
    assert_rows_equal(result_df, expected)


def test_dedup_keeps_one_unchanged_row_per_text(documents):
    expected = [
        (7, "a"),
        (2, "A"),
        (3, "a "),
        (5, ""),
        (6, "twice"),
        (6, "other"),
        (None, "nameless"),
        (9, LONG_TEXT),
        (10, LONG_TEXT + "!"),
        (2**63 - 1, "ends"),
    ]
    deduplicated_df = drop_exact_duplicates(documents(*EDGE_CASE_ROWS))
    assert deduplicated_df.dtypes == documents().dtypes
    assert_rows_equal(deduplicated_df, documents(*expected))


def test_empty_table(documents):
    assert drop_exact_duplicates(documents()).isEmpty()


def test_binary_tree_aggregation_keeps_smallest_id_with_skewed_keys(documents):
    rng = random.Random(1)
    texts = [
        "hot" if rng.random() < 1 / 3 else str(rng.randrange(900)) for _ in range(3000)
    ]
    result_df = find_exact_duplicates(
        documents(*enumerate(texts)).repartition(11),
        keep_largest=False,
        bits_per_level=1,
    )
    expected = [
        (doc_id, texts.index(text), texts.count(text))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(result_df.select("doc_id", "keep_id", "group_size"), expected)


@pytest.mark.parametrize("bits_per_level", [1, 2])
def test_merge_digests_resolves_hash_collisions_at_every_level(table, bits_per_level):
    digests = [hashlib.sha256(bytes([i])).digest() for i in range(12)]
    # Force collisions: each synthetic text_hash is shared by four distinct texts.
    rows = [((rank % 3 - 1) << 62, digests[rank % 12], rank) for rank in range(600)]
    digests_df = table("text_hash long, proof binary, rank long", *rows).repartition(8)
    assert_rows_equal(
        merge_digests(digests_df, bits_per_level),
        [(digest, rank, 50) for rank, digest in enumerate(digests)],
    )
