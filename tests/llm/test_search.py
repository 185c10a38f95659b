"""Test BM25 search against SQL and a brute-force reference that scores every pair with Python integers."""

import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from filingtone.llm.queries import lexical_search
from filingtone.llm.queries_sql import LEXICAL_SEARCH_SQL
from filingtone.llm.search import tiles
from filingtone.llm.search.index import LexicalIndex
from filingtone.llm.search.tiles import (
    MAX_IMPACT,
    BM25Weighting,
    TileShape,
    max_exact_terms,
    tile_top_k,
)
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.conftest import with_clashing_columns
from tests.llm.prose import random_words


def extract_terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(docs, items, k, k1_tenths=8, b_percent=90):
    doc_term_counts = [
        (doc_id, Counter(terms))
        for doc_id, text in docs
        if (terms := extract_terms(text))
    ]
    n_docs = len(doc_term_counts)
    total_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freq = Counter(term for _, counts in doc_term_counts for term in counts)
    query_terms = defaultdict(set)
    for item_id, text in items:
        query_terms[item_id].update(extract_terms(text))

    def score(terms, counts):
        length_norm = (
            100 - b_percent + b_percent * counts.total() * n_docs // total_terms
        )
        idf = {
            term: math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1))
            )
            for term in terms & set(counts)
        }
        return sum(
            w
            * (10**9 * counts[term] // (1000 * counts[term] + k1_tenths * length_norm))
            for term, w in idf.items()
        )

    for item_id, terms in query_terms.items():
        scores = [(doc_id, score(terms, counts)) for doc_id, counts in doc_term_counts]
        scores.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        yield from (
            (item_id, rank, *hit)
            for rank, hit in enumerate(scores[:k], 1)
            if hit[1] > 0
        )


def test_query_matches_sql_and_brute_force(spark, corpus_dir, corpus_rows):
    result_df = lexical_search(spark, corpus_dir)
    assert_matches_sql(result_df, LEXICAL_SEARCH_SQL, corpus_dir)
    assert_rows_equal(
        result_df,
        brute_force(
            corpus_rows,
            spark.read.parquet(f"{corpus_dir}/benchmark.parquet").collect(),
            10,
        ),
    )


def test_ties_and_edge_cases_across_small_tiles_and_blocks(
    spark, documents, table, tmp_path
):
    rng = random.Random(2)
    words = [*random_words(25, 1), "É", "é", "A1", "a1", "x_y", "📉", "it's", "[z]"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 6))) for _ in range(200)] + [
        "same text"
    ] * 100
    docs = list(zip(rng.sample(range(-50, 900), len(texts)), texts, strict=True))
    docs += [
        (None, "lone"),
        (901, "lone"),
        (901, "lone"),
        (902, None),
        (903, ""),
        (904, "?!"),
    ]
    docs += [(905, "w " * 300 + "end")]
    items = [(f"q{n}", " ".join(rng.choices(words, k=12))) for n in range(12)]
    items += [
        ("tied", "SAME same"),
        (None, "lone"),
        ("two", "end"),
        ("two", "text"),
        ("null", None),
        ("none", "zzz ?"),
    ]

    shape = TileShape(items=3, terms=4, documents=7)
    LexicalIndex.build(documents(*docs), f"{tmp_path}/index", shape=shape)
    queries_df = with_clashing_columns(table("item_id string, text string", *items))
    index = LexicalIndex(spark, f"{tmp_path}/index")
    assert_rows_equal(
        index.search(queries_df, 4, block_bytes=1000, shape=shape),
        brute_force(docs, items, 4),
    )
    assert_rows_equal(
        index.search(queries_df, 500, k1_tenths=0, b_percent=100),
        brute_force(docs, items, 500, 0, 100),
    )


def test_long_texts_are_not_truncated(documents, table):
    long_text = " ".join(random_words(40_000, 3))
    docs = [(1, "pad " * 1_500_000 + "needle"), (2, long_text), (3, "other")]
    items = [(1, "needle"), (2, long_text)]
    result_df = LexicalIndex.build(documents(*docs)).search(
        table("item_id long, text string", *items)
    )
    assert_rows_equal(result_df, brute_force(docs, items, 10))


@pytest.mark.parametrize("working_bytes", [1, 50])
def test_tile_is_independent_of_chunk_boundaries(monkeypatch, working_bytes):
    rng = random.Random(6)
    parts = ["a", "B", "7", "é", " ", "?", "\n"]
    texts = [
        "".join(rng.choices(parts, k=rng.choice([0, 2, 90]))).encode()
        for _ in range(40)
    ]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    expected = tiles.index_documents(batch)
    monkeypatch.setattr(tiles, "_WORKING_BYTES", working_bytes)
    assert tiles.index_documents(batch) == expected


def test_indexing_memory_is_bounded_for_10mb_document():
    batch = pa.record_batch({"doc_id": [1], "text": [b"0 " * 5_000_000]})
    tracemalloc.start()
    tile = tiles.index_documents(batch)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert tile["n_terms"].to_pylist() == [[5_000_000]] and peak_bytes < 50 << 20


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_empty_index_or_queries_return_no_results(documents, table, docs, items):
    result_df = LexicalIndex.build(documents(*docs)).search(
        table("item_id long, text string", *items)
    )
    assert (result_df.columns, result_df.count()) == (
        ["item_id", "rank", "doc_id", "score"],
        0,
    )


def test_tile_top_k_keeps_leftmost_ties_and_respects_existing_thresholds():
    thresholds = np.array([1, 5, 1])
    rows, columns = tile_top_k(
        np.array([[3, 9, 3, 3], [4, 5, 5, 5], [0, 0, 2, 0]]), 2, thresholds
    )
    assert list(zip(rows, columns, strict=True)) == [
        (0, 0),
        (0, 1),
        (1, 1),
        (1, 2),
        (2, 2),
    ]
    assert thresholds.tolist() == [3, 5, 1]


def test_score_arithmetic_is_exact_for_large_corpora():
    assert (
        max_exact_terms(44_000) * 44_000 * MAX_IMPACT
        < 2**53
        <= (max_exact_terms(44_000) + 1) * 44_000 * MAX_IMPACT
    )
    assert BM25Weighting(10**11, 10**14, 8, 90).damping(
        np.array([10**9])
    ).tolist() == [8 * (10 + 90 * 10**6)]
