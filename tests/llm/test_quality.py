"""Test the quality classifier against reference implementations and held-out labels."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from filingtone.llm.quality import statistics
from filingtone.llm.quality.classifier import QualityModel, extract_document_features
from filingtone.llm.quality.statistics import (
    BYTE_KINDS,
    STATISTICS,
    document_statistics,
)
from filingtone.llm.quality.trees import BoostingParams, fit_boosted_trees
from filingtone.llm.queries import quality_scores
from tests.compare import assert_rows_equal, physical_plan
from tests.llm.conftest import with_clashing_columns
from tests.llm.prose import random_text


def plain_statistics(text: bytes) -> list[float]:
    def mean(values):
        return sum(values) / max(len(values), 1)

    def repetition_ratios(items):
        counts = Counter(items).values()
        return [
            len(counts) / max(len(items), 1),
            max(counts, default=0) / max(len(items), 1),
        ]

    byte_freqs = {byte: n / len(text) for byte, n in Counter(text).items()}
    words = text.lower().split()
    lines = [line.strip() for line in text.split(b"\n") if line.strip()]
    return [
        *(
            sum(byte_freqs.get(byte, 0) for byte in kind)
            for kind in BYTE_KINDS.values()
        ),
        len(text),
        -sum(freq * math.log2(freq) for freq in byte_freqs.values()),
        len(words),
        mean([len(word) for word in words]),
        mean([len(word) <= 3 for word in words]),
        mean([len(word) >= 20 for word in words]),
        *repetition_ratios(words),
        *repetition_ratios([tuple(words[i : i + 4]) for i in range(len(words) - 3)]),
        len(lines),
        mean([len(line) for line in lines]),
        mean([line[-1] in b'.?!"' for line in lines]),
        *repetition_ratios(lines),
    ]


def reference_tree_predictions(features, gradients, hessians, depth, params):
    """Return each row's leaf value from a tree built by evaluating every split of every feature."""

    def leaf_score(mask):
        return gradients[mask].sum() ** 2 / (hessians[mask].sum() + params.l2)

    splits = (
        [column <= value for column in features.T for value in np.unique(column)[:-1]]
        if depth
        else []
    )
    splits = [
        split
        for split in splits
        if min(hessians[split].sum(), hessians[~split].sum()) >= params.min_child_weight
    ]
    best = max(
        splits, key=lambda split: leaf_score(split) + leaf_score(~split), default=None
    )
    values = np.full(
        len(features),
        -params.learning_rate * gradients.sum() / (hessians.sum() + params.l2),
    )
    if (
        best is not None
        and (leaf_score(best) + leaf_score(~best) - leaf_score(best | ~best)) / 2
        > params.min_gain
    ):
        for mask in (best, ~best):
            values[mask] = reference_tree_predictions(
                features[mask], gradients[mask], hessians[mask], depth - 1, params
            )
    return values


def test_statistics_match_reference(corpus_rows):
    edge_cases = [
        "",
        " \n\r\n",
        "a",
        "A a a a a\r\nA a a a a\n\n",
        "x" * 2_500_000,
        "",
        random_text(200_000, 1),
        'é📉 "q"',
    ]
    texts = [
        text.encode()
        for text in [*edge_cases, *(text for _, text in corpus_rows[:600])]
    ] + [b"\xff\xfe broken"]
    assert np.allclose(
        document_statistics(pa.array(texts)),
        list(map(plain_statistics, texts)),
        rtol=1e-5,
    )


@pytest.mark.parametrize("working_bytes", [1, 9, 700])
def test_statistics_are_independent_of_chunk_boundaries(monkeypatch, working_bytes):
    monkeypatch.setattr(statistics, "_WORKING_BYTES", working_bytes)
    rng = random.Random(4)
    parts = ["a", "A", "bb.", "é", " ", " ", "\n", "\r\n", "\t"]
    texts = [
        "".join(rng.choices(parts, k=rng.choice([0, 3, 40, 900]))).encode()
        for _ in range(12)
    ]
    assert np.allclose(
        document_statistics(pa.array(texts)),
        list(map(plain_statistics, texts)),
        rtol=1e-5,
    )


@pytest.mark.parametrize("unit", [b"0 ", b"0\n", b"xx"])
def test_statistics_memory_is_bounded_for_10mb_document(unit):
    texts = pa.array([unit * 5_000_000])
    tracemalloc.start()
    stats = dict(zip(STATISTICS, document_statistics(texts)[0], strict=True))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        stats["n_words"] == (1 if unit == b"xx" else 5_000_000)
        and peak_bytes < 80 << 20
    )


def test_histogram_training_and_flat_traversal_match_exhaustive_search():
    rng = np.random.default_rng(3)
    params = BoostingParams(max_trees=8, depth=3)
    features = rng.integers(0, 12, (500, 4)).astype(np.float32)
    labels = (
        (features[:, 0] > 4) ^ (features[:, 2] > 7) ^ (rng.random(500) < 0.1)
    ).astype(int)
    margins = np.full(500, math.log((labels.sum() + 1) / (501 - labels.sum())))
    for _ in range(params.max_trees):
        probs = 1 / (1 + np.exp(-margins))
        margins += reference_tree_predictions(
            features, probs - labels, probs * (1 - probs), params.depth, params
        )
    assert np.allclose(
        fit_boosted_trees(features, labels, params).probabilities(features),
        1 / (1 + np.exp(-margins)),
    )


def test_per_class_recall_on_held_out_documents(spark, samples):
    labels_df = spark.read.parquet(f"{samples}/sf0.1/labels.parquet")
    held_out_pdf = (
        quality_scores(spark, f"{samples}/sf0.1")
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    recalls = (
        (held_out_pdf.predicted == held_out_pdf.quality)
        .groupby(held_out_pdf.quality)
        .mean()
    )
    assert len(held_out_pdf) > 1000 and recalls.min() > 0.95


def test_held_out_labels_do_not_leak_into_scores(spark, corpus_dir, tmp_path):
    scores_df = quality_scores(spark, corpus_dir)
    labels_df = spark.read.parquet(f"{corpus_dir}/labels.parquet").join(
        scores_df, "doc_id"
    )
    flipped_df = labels_df.select(
        "doc_id", expr("if(held_out, 1 - quality, quality) AS quality")
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    spark.read.parquet(f"{corpus_dir}/documents.parquet").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows_equal(quality_scores(spark, str(tmp_path)), scores_df)


@pytest.fixture(scope="module")
def model(documents, table):
    rows = [(n, random_text(40, n) if n % 2 else "$$$ " * (n + 1)) for n in range(60)]
    edge_cases = [(None, 1), (1, None), (3, 7), (2, 1), (999, 0)]
    labels_df = with_clashing_columns(
        table("doc_id long, quality int", *((n, n % 2) for n in range(60)), *edge_cases)
    )
    return QualityModel.fit(documents(*rows, *rows[:5], (None, None)), labels_df)


def test_row_score_depends_only_on_text(model, documents):
    good_text = random_text(40, 100)
    docs_df = documents(
        (1, good_text),
        (1, good_text),
        (None, good_text),
        (2, None),
        (3, ""),
        (4, "$$$ " * 500_000),
    )
    scores = [score for _, score in sorted(model.score(docs_df).fillna(0).collect())]
    assert (
        scores[0] == scores[1] == scores[2] > 0.5 > scores[5]
        and 0 < scores[3] == scores[4] < 1
    )
    assert_rows_equal(
        model.drop_junk(docs_df.where("doc_id IN (1, 4)")), docs_df.where("doc_id = 1")
    )
    assert_rows_equal(
        extract_document_features(docs_df).where("doc_id = 2"),
        [(2, *[0.0] * len(STATISTICS))],
    )
    assert model.score(documents()).count() == 0
    assert "Exchange" not in physical_plan(model.drop_junk(docs_df))


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/trees")
    assert all(
        map(
            np.array_equal,
            QualityModel.load(spark, f"{tmp_path}/trees").forest,
            model.forest,
        )
    )


@pytest.mark.parametrize(
    ("n_labels", "max_examples", "score"), [(0, 10, 0.5), (8, 10, 0.9), (8, 2, 0.75)]
)
def test_falls_back_to_capped_sample_prior_with_fewer_than_two_classes(
    documents, table, n_labels, max_examples, score
):
    docs_df = documents(*((n, random_text(9, n)) for n in range(8)))
    labels_df = table("doc_id long, quality int", *((n, 1) for n in range(n_labels)))
    assert_rows_equal(
        QualityModel.fit(docs_df, labels_df, max_examples=max_examples)
        .score(docs_df)
        .select("score"),
        [(score,)] * 8,
    )
