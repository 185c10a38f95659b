import random
import re
import string
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr

from filingtone.llm import queries, subwords
from filingtone.llm.arrays import HASH_MULTIPLIER
from filingtone.llm.documents import fetch_texts, select_id_and_text
from filingtone.llm.subwords import SubwordClassifier
from filingtone.llm.toxicity import THRESHOLD, ToxicityModel
from tests.compare import area_under_curve, assert_rows_equal, physical_plan
from tests.llm.conftest import measure_peak_memory_mb
from tests.llm.prose import random_words

# Synthetic insults.
INSULTS = ["blargwit", "snorkface", "grumbleton"]
VOCABULARY = random_words(2000, 1)


def random_text_with(words, seed):
    rng = random.Random(seed)
    return " ".join(
        [*rng.choices(VOCABULARY, k=20), *words, *rng.choices(VOCABULARY, k=20)]
    )


@pytest.fixture(scope="module")
def model(documents, table):
    rows = [
        (doc_id, random_text_with([INSULTS[doc_id % 3]] * (doc_id < 60), doc_id))
        for doc_id in range(400)
    ]
    edge_case_labels = [
        (None, 1),
        (5, None),
        (6, 0),
        (70, 7),
        (400, 0),
        (401, 0),
        (999, 1),
    ]
    labels = table(
        "doc_id long, toxic int",
        *((doc_id, int(doc_id < 60)) for doc_id, _ in rows),
        *edge_case_labels,
    )
    return ToxicityModel.fit(
        documents(*rows, rows[0], (400, None), (401, ""), (None, "nameless")), labels
    )


def reference_buckets(text):
    """Return the hash bucket of every character n-gram, grouped by word."""

    def hash_ngram(ngram):
        value = 0
        for char in ngram:
            value = (value ^ value >> 29 ^ ord(char)) * HASH_MULTIPLIER % 2**64
        return value >> 64 - subwords.BUCKET_BITS

    padded = (
        f"<{word}>"
        for word in re.findall(
            rf"(?a)[^\s{re.escape(string.punctuation)}]+", text.lower()
        )
    )
    return [
        [
            hash_ngram(word[i : i + n])
            for n in range(3, 11)
            for i in range(len(word) - n + 1)
        ]
        for word in padded
    ]


def reference_probability(classifier, text):
    embeddings = dict(zip(classifier.buckets, classifier.embeddings, strict=True))
    words = reference_buckets(text)
    total = sum(
        (embeddings.get(bucket, 0) for word in words for bucket in word),
        np.zeros(subwords.DIMENSIONS),
    )
    exp_logits = np.exp(
        total / (len(words) + subwords.EMPTY_WORDS) @ classifier.output
        + classifier.bias
    )
    return exp_logits[1] / exp_logits.sum()


@pytest.mark.parametrize("passage_size", [1 << 17, 16])
def test_scores_and_gradients_match_reference_regardless_of_passage_size(
    monkeypatch, passage_size
):
    monkeypatch.setattr(subwords, "_PASSAGE_SIZE", passage_size)
    long_words = " ".join("xyz"[n % 3] * n for n in range(10, 36))
    texts = ["", " ?! ", "a", "Ab, AB\tÉ📉ß", long_words, "".join(VOCABULARY[:30])]
    rng = np.random.default_rng(1)
    encoded = [text.encode() for text in texts]
    buckets = np.unique(
        [
            bucket
            for text in texts
            for word in reference_buckets(text)
            for bucket in word
        ]
    )[::2]
    parameters = [rng.normal(size=shape) for shape in ((len(buckets), 8), (8, 2), (2,))]
    classifier = SubwordClassifier(buckets, *parameters)
    labels = np.arange(6) % 2
    weights = rng.random(6)
    assert np.allclose(
        classifier.probabilities(encoded),
        [reference_probability(classifier, text) for text in texts],
    )

    def loss(step, directions):
        perturbed = SubwordClassifier(
            buckets,
            *(p + step * d for p, d in zip(parameters, directions, strict=True)),
        )
        return -weights @ np.log(
            np.abs(
                1 - labels - [reference_probability(perturbed, text) for text in texts]
            )
        )

    cross_entropy, gradients = classifier._loss_and_gradients(
        classifier._sparse_bags(encoded), labels, weights
    )
    assert cross_entropy == pytest.approx(loss(0, parameters))
    for param_index, gradient in enumerate(gradients):
        directions = [
            rng.normal(size=p.shape) * (n == param_index)
            for n, p in enumerate(parameters)
        ]
        finite_difference = (loss(1e-5, directions) - loss(-1e-5, directions)) / 2e-5
        assert (gradient * directions[param_index]).sum() == pytest.approx(
            finite_difference, rel=1e-4
        )


def test_very_long_word_is_scored_in_bounded_memory(model):
    text = b"x" * 10_000_000 + b"blargwit" * 10
    (score,), peak_mb = measure_peak_memory_mb(
        lambda: next(model.leanings.probabilities([[text]]))
    )
    assert score >= THRESHOLD and peak_mb < 150


def test_subwords_generalise_to_unseen_spellings(documents, model):
    words = [
        "BLARGWIT!!",
        "blargwitt",
        "snorkfaaace",
        "grumbl3ton",
        "harmless",
        "grateful",
    ]
    rows = [
        (doc_id, random_text_with([word] * 2, -doc_id))
        for doc_id, word in enumerate(words, 1000)
    ]
    scores = dict(model.score(documents(*rows)).collect())
    assert [scores[n] >= THRESHOLD for n in sorted(scores)] == [
        True,
        True,
        True,
        True,
        False,
        False,
    ]


def test_load_restores_saved_model_and_rejects_other_tables(
    spark, documents, model, tmp_path
):
    docs = documents(
        (1, random_text_with(INSULTS, 1)), (2, random_text_with([], 2)), (3, None)
    )
    model.save(spark, f"{tmp_path}/model")
    assert_rows_equal(
        ToxicityModel.load(spark, f"{tmp_path}/model").score(docs), model.score(docs)
    )
    spark.range(1).write.parquet(f"{tmp_path}/other")
    with pytest.raises(ValueError, match="toxicity model"):
        ToxicityModel.load(spark, f"{tmp_path}/other")


def test_learns_every_word_of_large_toxic_vocabulary():
    # Synthetic insults, 20 per document; the second half occurs less often in the training set.
    insults = [word for word in random_words(6000, 2) if len(word) > 7][:1200]
    groups = [
        " ".join(insults[start : start + 20]).encode()
        for start in range(0, len(insults), 20)
    ]
    toxic = groups * 2 + groups[:30]
    clean = [random_text_with([], seed).encode() for seed in range(150)]
    labels = np.repeat([1, 0], [len(toxic), len(clean)])
    classifier = SubwordClassifier.fit(toxic + clean, labels, np.array([0.5, 0.5]))
    baseline, *scores = classifier.probabilities([b"", *map(str.encode, insults)])
    assert sum(score > baseline for score in scores) == len(insults)
    assert (
        classifier.probabilities(groups).min()
        >= THRESHOLD
        > classifier.probabilities(clean).max()
    )


def test_scores_edge_cases_and_preserves_clean_rows(documents, model):
    filler = "plain words " * 100_000
    clean = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "fine"),
        (4, "fine"),
        (None, "fine"),
        (5, filler),
        (6, "x" * 200_000),
    ]
    docs = documents(
        *clean, (None, "blargwit"), (4, "snorkface"), (7, filler + "blargwit " * 20_000)
    )
    filtered = model.drop_toxic(docs)
    assert "Exchange" not in physical_plan(filtered)
    assert_rows_equal(filtered, documents(*clean))
    assert all(0 <= row.score <= 1 for row in model.score(docs).collect())
    assert model.score(documents()).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_score_is_zero_unless_trained_on_both_classes(documents, table, labels):
    docs = documents((1, "blargwit"))
    assert_rows_equal(
        ToxicityModel.fit(docs, table("doc_id long, toxic int", *labels)).score(docs),
        [(1, 0.0)],
    )


def test_predicts_base_rate_with_only_two_training_examples(documents, table):
    docs = documents((1, "blargwit"), (2, None))
    model = ToxicityModel.fit(docs, table("doc_id long, toxic int", (1, 1), (2, 0)))
    assert_rows_equal(model.score(docs), [(1, 0.5), (2, 0.5)])


def test_fetch_texts_returns_untruncated_texts_within_max_bytes(documents):
    texts = select_id_and_text(
        documents((1, "aaaa"), (2, "b" * 50), (3, "cccc"), (4, "dddd")),
        "doc_id",
        "text",
    )
    assert_rows_equal(
        fetch_texts(texts, [3, 9, 2, 1, 4], max_bytes=10), [(1, b"aaaa"), (3, b"cccc")]
    )


def test_query_finds_held_out_toxic_documents(spark, samples):
    labels = spark.read.parquet(f"{samples}/sf0.1/labels.parquet")
    scores = (
        queries.toxicity_scores(spark, f"{samples}/sf0.1")
        .join(labels, "doc_id")
        .toPandas()
    )
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores.doc_id
    ]
    holdout = scores[scores.held_out]
    assert (
        area_under_curve(holdout.assign(risk=holdout.score, failed=holdout.toxic == 1))
        > 0.95
    )
    assert holdout.predicted[holdout.toxic == 1].mean() > 0.9
    assert holdout.predicted[holdout.toxic == 0].mean() < 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, samples, tmp_path):
    source = f"{samples}/sf0.001"
    spark.read.parquet(f"{source}/documents.parquet").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped = expr("if(crc32(binary(string(doc_id))) % 4 = 2, 1 - toxic, toxic)")
    labels = spark.read.parquet(f"{source}/labels.parquet").withColumn("toxic", flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert_rows_equal(
        queries.toxicity_scores(spark, str(tmp_path)),
        queries.toxicity_scores(spark, source),
    )
