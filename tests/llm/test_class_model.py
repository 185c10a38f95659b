import math
import random
import re
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from filingtone.llm import queries
from filingtone.llm.class_model import ClassModel
from filingtone.llm.exchange import (
    FIRST_OPEN_CLASS,
    cluster_frequent_words,
    exchange_words,
)
from tests.compare import assert_rows_equal

# Vocabulary of a synthetic language in which every sentence has one word from each class, in order.
WORD_CLASSES = [
    [f"{prefix}{i}" for i in range(12)] for prefix in ("who", "does", "what")
]


def plain_tokens(text):
    return [
        *re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ),
        "",
    ]


def reference_unigram_scores(training_texts, texts):
    counts = Counter(token for text in training_texts for token in plain_tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for words in map(plain_tokens, texts):
        score = sum(math.log10((counts[word] + 0.1) / smoothed_total) for word in words)
        yield len(words), sum(word in counts for word in words), counts.total(), score


def reference_scorer(training_texts, classes):
    """Build a pure-Python scorer that evaluates the class trigram model one token at a time."""
    counts = Counter(token for text in training_texts for token in plain_tokens(text))
    n_singletons = sum(n == 1 for n in counts.values())
    oov_mass = (n_singletons + 1) / (counts.total() + n_singletons + 1)
    transition_counts = {}
    for text in training_texts:
        class_ids = [0, 0, *(classes[word] for word in plain_tokens(text))]
        for end in range(2, len(class_ids)):
            for start in range(end - 2, end + 1):
                transition_counts.setdefault(tuple(class_ids[start:end]), Counter())[
                    class_ids[end]
                ] += 1

    def transition_prob(history, word_class):
        seen = transition_counts.get(history, Counter())
        if not history:
            return seen[word_class] / seen.total()
        n_distinct = max(len(seen), 1)
        return (
            seen[word_class] + n_distinct * transition_prob(history[1:], word_class)
        ) / (seen.total() + n_distinct)

    def word_prob(history, word):
        if word not in counts:
            return oov_mass / (len(counts) + 1)
        return (
            (1 - oov_mass)
            * transition_prob(history, classes[word])
            * counts[word]
            / transition_counts[()][classes[word]]
        )

    def score(text):
        history, total = (0, 0), 0.0
        for word in plain_tokens(text):
            total += math.log10(word_prob(history, word))
            history = (history[1], classes[word]) if word in counts else history
        return total

    assert sum(word_prob((0, 0), word) for word in counts) + oov_mass == pytest.approx(
        1
    )
    return score


@pytest.fixture(scope="module")
def training_texts():
    rng = random.Random(5)
    texts = [
        " ".join(rng.choice(words) for _ in range(8) for words in WORD_CLASSES)
        for _ in range(150)
    ]
    return [*texts, texts[0], None, "", "once"]


@pytest.fixture(scope="module")
def model(documents, training_texts):
    return ClassModel.fit(
        documents(*enumerate(training_texts)),
        n_classes=5,
        n_frequent=24,
        block_bytes=2000,
    )


@pytest.fixture(scope="module")
def classes(model):
    return {row.word.decode(): row.word_class for row in model.words.collect()}


def test_clustering_recovers_classes_of_frequent_and_rare_words(classes):
    assigned_classes = [{classes[word] for word in words} for words in WORD_CLASSES]
    assert sorted(map(sorted, assigned_classes)) == [[2], [3], [4]]


def test_exchange_iterations_increase_likelihood_until_convergence(
    documents, corpus_rows
):
    model = ClassModel.fit(documents(*corpus_rows[:150]), n_classes=12, n_frequent=100)
    gains = np.diff(model.likelihoods)
    assert len(gains) > 1 and gains[:-1].min() > 0.05 and gains[-1] > 0

    classes = {row.word.decode(): row.word_class for row in model.words.collect()}
    class_ids = [
        classes[token] for _, text in corpus_rows[:150] for token in plain_tokens(text)
    ]
    unigrams = Counter(class_ids)
    bigrams = Counter(pairwise([0, *class_ids]))
    expected = sum(
        n * math.log(n * len(class_ids) / unigrams[a] / unigrams[b])
        for (a, b), n in bigrams.items()
    ) / len(class_ids)
    assert model.likelihoods[-1] == pytest.approx(expected)


def test_tie_break_prefers_current_class_then_lowest_class_id():
    assert cluster_frequent_words(np.ones((8, 8)), 5)[0].tolist() == [
        0,
        1,
        2,
        3,
        4,
        2,
        3,
        4,
    ]
    class_bigrams = np.array(
        [[0, 10, 400, 400], [10, 5000, 0, 0], [400, 0, 0, 0], [400, 0, 0, 0]]
    )
    boundary_contexts = np.array([[10, 0, 0, 0] * 2] * 2)
    assert exchange_words(
        boundary_contexts, np.array([1, 3]), class_bigrams
    ).tolist() == [2, 3]


def test_scores_match_reference(documents, model, classes, training_texts):
    texts = [
        None,
        "",
        " \n",
        "WHO1 does2\twhat3",
        "what3 does2 who1",
        "new who1 É\xa0x does2",
    ]
    texts.append("who1 does1 what1 " * 30_000)
    rows = [(i % 3 or None, text) for i, text in enumerate(texts * 2)]
    score = reference_scorer(training_texts, classes)
    expected = [
        (doc_id, *baseline, score(text), 10 ** (-score(text) / baseline[0]))
        for (doc_id, text), baseline in zip(
            rows, reference_unigram_scores(training_texts, texts * 2), strict=True
        )
    ]
    assert_rows_equal(model.score(documents(*rows)), expected)
    assert score(texts[3]) > score(texts[4]) + 5


def test_model_is_independent_of_relays_and_block_size(
    documents, model, training_texts, relays
):
    refitted = ClassModel.fit(
        documents(*enumerate(training_texts)),
        n_classes=5,
        n_frequent=24,
        block_bytes=700,
    )
    assert_rows_equal(refitted.words, model.words)
    assert np.array_equal(refitted.class_grams, model.class_grams)


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, corpus_dir, corpus_rows
):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in corpus_rows
    }
    baseline = reference_unigram_scores(
        [text for doc_id, text in corpus_rows if not held_out[doc_id]],
        dict(corpus_rows).values(),
    )
    scores_df = queries.language_model_scores(spark, corpus_dir).checkpoint()
    expected = [
        (*split, *row) for split, row in zip(held_out.items(), baseline, strict=True)
    ]
    assert_rows_equal(scores_df.drop("score", "perplexity"), expected)
    held_out_pdf = scores_df.where("held_out").toPandas()
    assert (
        held_out_pdf.score.sum() - held_out_pdf.base_score.sum()
    ) / held_out_pdf.n_tokens.sum() > math.log10(1.5)


def test_empty_tables(documents, model):
    assert model.score(documents()).isEmpty()
    assert_rows_equal(
        ClassModel.fit(documents()).score(documents((1, "a b"))),
        [(1, 3, 0, 0, 0.0, 0.0, 1.0)],
    )


def test_clustering_reaches_local_optimum():
    def log_likelihood(classes):
        class_bigrams = np.eye(6)[classes].T @ bigrams @ np.eye(6)[classes]
        return sum(n * math.log(n) for n in class_bigrams.flat if n) - 2 * sum(
            n * math.log(n) for n in class_bigrams.sum(1) if n
        )

    tokens = np.random.default_rng(1).integers(0, 16, 900)
    bigrams = (
        np.bincount(tokens * 16 + np.roll(tokens, -1), minlength=256)
        .reshape(16, 16)
        .astype(float)
    )
    classes, _ = cluster_frequent_words(bigrams, 6)
    for word in range(FIRST_OPEN_CLASS, 16):
        for new_class in range(FIRST_OPEN_CLASS, 6):
            assert (
                log_likelihood(np.where(np.arange(16) == word, new_class, classes))
                <= log_likelihood(classes) + 1e-6
            )
