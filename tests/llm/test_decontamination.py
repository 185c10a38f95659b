import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from filingtone.llm import queries
from filingtone.llm.automaton import Automaton
from filingtone.llm.decontamination import Decontaminator, _Index, _scan
from filingtone.llm.queries_sql import BENCHMARK_DECONTAMINATION_SQL
from tests.compare import assert_matches_sql, assert_rows_equal, physical_plan
from tests.llm.conftest import with_clashing_columns, measure_peak_memory_mb

# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    (2, "What is the capital of Freedonia?", "Fredville"),
    (10, "the capital of Sylvania", None),
    (10, "the capital of Sylvania", None),
    (3, "?!", ""),
    (None, "nameless item here", None),
    (4, "Ærø øl på", None),
]
TEXTS = [
    None,
    "",
    "ünï 😀 -- WHAT  is,\nthe capital of; nowhere",
    "fredvilles and xfredville",
    "Fredville. the capital",
    "a nameless item here",
    "ærø øl på, Ærø ØL på, Ærø øl på",
    "pad " * 300_000 + "is the capital",
]


@pytest.fixture(scope="module")
def items(table):
    return with_clashing_columns(
        table("item_id long, question string, answer string", *BENCHMARK_ITEMS)
    )


def test_query_matches_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.benchmark_decontamination(spark, corpus_dir),
        BENCHMARK_DECONTAMINATION_SQL,
        corpus_dir,
    )


def test_matches_whole_words_and_reports_original_offsets(documents, items):
    decontaminator = Decontaminator(
        items, text_cols=["question", "answer"], window_words=3
    )
    actual = [
        (
            row.n_words,
            row.n_hit,
            row.item_ids,
            [TEXTS[row.doc_id][span.start : span.end] for span in row.spans],
        )
        for row in sorted(decontaminator.report(documents(*enumerate(TEXTS))).collect())
    ]
    assert actual == [
        (0, 0, [], []),
        (0, 0, [], []),
        (8, 5, ["10", "2"], ["WHAT  is,\nthe capital of"]),
        (3, 0, [], []),
        (3, 1, ["2"], ["Fredville"]),
        (4, 3, [], ["nameless item here"]),
        (9, 3, ["4"], ["Ærø øl på"]),
        (300_003, 3, ["2"], ["is the capital"]),
    ]


def brute_force(words, items, window_words):
    matched_positions, item_ids = set(), set()
    for item_id, item in items:
        size = min(window_words, len(item))
        windows = [item[start : start + size] for start in range(len(item) - size + 1)]
        for start in range(len(words)):
            if words[start : start + size] in windows:
                matched_positions.update(range(start, start + size))
                item_ids.add(str(item_id))
    return len(words), len(matched_positions), sorted(item_ids)


@pytest.mark.parametrize("window_words", [1, 2, 5, 10, 13])
def test_report_matches_brute_force_for_every_item_excerpt(
    documents, table, window_words
):
    rng = random.Random(window_words)
    items = [
        (size, rng.choices(["a", "b", "ab", "é"], k=size))
        for size in (3, 5, 7, 9, 10, 11, 15, 16, 17, 30)
    ]
    items.append((0, items[-1][1][4:25]))
    excerpts = [
        item[start:end]
        for _, item in items
        for end in range(len(item) + 1)
        for start in range(end)
    ]
    texts = [
        ["x"] * rng.randrange(3) + excerpt + ["a"] * rng.randrange(3)
        for excerpt in excerpts
    ]
    benchmark_df = table(
        "item_id long, text string",
        *((item_id, " ".join(item)) for item_id, item in items),
    )
    report_df = Decontaminator(benchmark_df, window_words=window_words).report(
        documents(*enumerate(map(" ".join, texts)))
    )
    expected = [
        (doc_id, *brute_force(words, items, window_words))
        for doc_id, words in enumerate(texts)
    ]
    assert_rows_equal(report_df.drop("spans"), expected)


def test_drop_contaminated_preserves_clean_rows_without_shuffle(documents, items):
    clean_rows = [(1, "nothing"), (1, "nothing"), (None, "nameless"), (2, None)]
    decontaminator = Decontaminator(items, text_cols=["answer"])
    clean_df = decontaminator.drop_contaminated(
        documents(*clean_rows, (1, "in Fredville"), (None, "FREDVILLE"))
    )
    assert "Exchange" not in physical_plan(clean_df)
    assert_rows_equal(clean_df, documents(*clean_rows))


def test_empty_tables(documents, items):
    assert Decontaminator(items, text_cols=["answer"]).report(documents()).isEmpty()
    report_df = Decontaminator(items.limit(0), text_cols=["answer"]).report(
        documents((1, "Fredville"))
    )
    assert_rows_equal(report_df, [(1, 1, 0, [], [])])


def test_query_item_ids_match_reference_lookup(spark, corpus_dir, corpus_rows):
    def tokenize(text):
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower()))

    ngram_index = defaultdict(set)
    for item_id, text in spark.read.parquet(
        f"{corpus_dir}/benchmark.parquet"
    ).collect():
        for start in range(max(len(item_tokens := tokenize(text)) - 9, 1)):
            ngram_index[item_tokens[start : start + 10]].add(str(item_id))

    def hash_matched_ids(tokens):
        sizes = set(map(len, ngram_index))
        matched_ids = (
            ngram_index.get(tokens[start : start + size], ())
            for size in sizes
            for start in range(len(tokens))
        )
        return sha256(",".join(sorted(set().union(*matched_ids))).encode()).hexdigest()

    expected = [
        (doc_id, hash_matched_ids(tokenize(text))) for doc_id, text in corpus_rows
    ]
    assert_rows_equal(
        queries.benchmark_decontamination(spark, corpus_dir).select(
            "doc_id", "items_sha256"
        ),
        expected,
    )


def test_automaton_finds_every_occurrence_once():
    rng = np.random.default_rng(1)
    text = rng.integers(1, 4, 1000)
    starts = rng.integers(0, 900, 40)
    sizes = rng.integers(1, 9, 40)
    patterns = {
        tuple(text[start : start + size])
        for start, size in zip(starts, sizes, strict=True)
    }
    matches = [
        pair
        for batch in Automaton.build(text, starts, sizes).matches(text)
        for pair in zip(*batch, strict=True)
    ]
    spans = (
        (start, size)
        for start in range(1000)
        for size in range(1, min(9, 1001 - start))
    )
    assert sorted(matches) == [
        (start, size) for start, size in spans if tuple(text[start:][:size]) in patterns
    ]


def test_scan_memory_is_bounded_when_every_window_matches():
    index = _Index.build(pa.array(["zeros"]), [b"0 " * 12], 10)
    (result,), peak_mb = measure_peak_memory_mb(
        lambda: _scan([b"0 " * 1_000_000], index)
    )
    assert result["spans"] == [
        {"start": 0, "end": 1_999_999, "first_word": 0, "n_words": 1_000_000}
    ]
    assert result["item_ids"] == ["zeros"] and peak_mb < 150


def test_50mb_benchmark_uses_one_scan_and_oversized_benchmark_raises(spark, documents):
    text_expr = "array_join(transform(sequence(1, 30), n -> md5(string(pmod(hash(id, n), 50000)))), ' ') AS text"
    benchmark_df = spark.range(53_000).selectExpr("id AS item_id", text_expr)
    first, last = (
        row.text for row in benchmark_df.filter("item_id IN (0, 52999)").collect()
    )
    report_df = Decontaminator(benchmark_df).report(
        documents((1, f"{first[:329]} and {last[33:]}"), (2, first[:296]))
    )
    assert physical_plan(report_df).count(
        "ArrowEvalPython"
    ) == 1 and "Join" not in physical_plan(report_df)
    assert_rows_equal(
        report_df.drop("spans"), [(1, 40, 39, ["0", "52999"]), (2, 9, 0, [])]
    )
    with pytest.raises(ValueError, match="max_benchmark_bytes"):
        Decontaminator(benchmark_df.limit(9), max_benchmark_bytes=1000)
