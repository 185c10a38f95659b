"""Test text metrics and both tone model types (weight-based and batch) against hand-calculated values."""

import math

import numpy as np
import pytest

from filingtone.layout import LABELS
from filingtone.models.transformer import (
    batch_model,
    onnx_model,
    transformer_tone_scores,
)
from filingtone.operators.lexicon import category_flags, negation_aware_tone
from filingtone.operators.scoring import Scorer
from filingtone.operators.tokens import chunk_tokens, join_tokens, tokenize
from filingtone.sources.lexicon_file import read_lexicon
from tests.compare import assert_rows_equal
from tests.samples import delivery
from tests.tiny_onnx import classifier_files


@pytest.fixture
def sections(table):
    return lambda *texts: table(
        "section_id long, section_text string", *enumerate(texts)
    )


def _confidence(*logits: float) -> float:
    return math.exp(max(logits)) / sum(map(math.exp, logits))


def test_only_last_chunk_is_partial(sections):
    chunks = join_tokens(
        chunk_tokens(tokenize(sections("x " * 512, "x " * 1025, "the", None))), "text"
    ).drop("text")
    assert_rows_equal(chunks, [(0, 0, 512), (1, 0, 512), (1, 1, 512), (1, 2, 1)])


def test_computes_all_metrics_for_short_section(sections, scorer):
    metrics = scorer.section_metrics(
        sections("Litigation will cause a loss, loss.", "The and of...", "", None)
    )
    text_stats = (
        4,
        len("litigation cause loss loss") / 4,
        206.835 - 1.015 * 4 - 84.6 * 8 / 4,
    )
    assert_rows_equal(
        metrics,
        [
            (
                0,
                *text_stats,
                _confidence(1.0, 0.0, -0.5),
                1 / 3,
                0.0,
                0.75,
                0.0,
                0.25,
                0.0,
                0.0,
                0.0,
            )
        ],
    )


def test_partial_and_full_chunks_are_weighted_equally(sections, scorer):
    metrics = scorer.section_metrics(sections("loss " * 513)).select(
        "word_count", "avg_word_length", "negative"
    )
    assert_rows_equal(metrics, [(513, (2559 / 512 + 4) / 2, 1.0)])


def test_scores_are_null_without_lexicon_or_models(sections):
    empty_scorer = Scorer(flags=None, models={})
    metrics = empty_scorer.section_metrics(sections("loss")).select(
        "word_count", "finbert_score", "negative"
    )
    assert_rows_equal(metrics, [(1, None, None)])
    with pytest.raises(ValueError, match="No tone model"):
        empty_scorer.model_verdicts(sections("loss"))


def test_syllable_dictionary_overrides_estimate(sections, table):
    scorer = Scorer(
        None, {}, syllables=table("word string, syllables int", ("CAUSE", 1))
    )
    metrics = scorer.section_metrics(sections("cause damage")).select("reading_ease")
    assert_rows_equal(metrics, [(206.835 - 1.015 * 2 - 84.6 * 4 / 2,)])


def test_ties_break_by_label_order_and_large_weights_do_not_overflow(sections, table):
    weights = table(
        "tone_weights", ("m", "tie", 0.0, 1.0, 1.0), ("m", "huge", 0.0, 0.0, 5000.0)
    )
    predictions = Scorer(None, {"any.name": weights}).model_verdicts(
        sections("unknown", "tie", "huge")
    )
    assert_rows_equal(
        predictions.select("section_id", "label", "score"),
        [
            (0, "negative", 1 / 3),
            (1, "neutral", _confidence(0, 1, 1)),
            (2, "positive", 1.0),
        ],
    )


def test_scorer_supports_batch_and_weight_models_together(sections, scorer):
    length_model = batch_model(
        lambda: lambda texts: np.array([[0, 0, len(text)] for text in texts]),
        batch_size=2,
    )
    mixed_scorer = Scorer(
        scorer.flags, {"finbert": scorer.models["finbert"], "polarity": length_model}
    )
    metrics = mixed_scorer.section_metrics(sections("Loss!", "x", "xx").coalesce(1))
    assert_rows_equal(
        metrics.select("section_id", "finbert_score", "polarity_score", "negative"),
        [
            (0, _confidence(2, 0, -1), _confidence(0, 0, 4), 1.0),
            (1, 1 / 3, _confidence(0, 0, 1), 0.0),
            (2, 1 / 3, _confidence(0, 0, 2), 0.0),
        ],
    )


def test_onnx_models_use_configured_label_order(spark, table, tmp_path):
    label_orders = {
        "finbert": ["Neutral", "Positive", "Negative"],
        "polarity": ["negative", "neutral", "positive"],
    }
    for name, labels in label_orders.items():
        _write_model(tmp_path / "models" / name, {"loss": [0, 0, 2]}, labels)
    texts = table("section_texts", delivery(1, 1, "Loss."), delivery(2, 2, "loss x"))
    assert_rows_equal(
        transformer_tone_scores(texts, f"{tmp_path}/models"),
        [
            (section_id, 0, name, label, _confidence(0, 0, 2 / section_id))
            for section_id in (1, 2)
            for name, label in (("finbert", "negative"), ("polarity", "positive"))
        ],
    )


def test_onnx_model_ignores_padding_and_truncates_to_max_tokens(sections, tmp_path):
    _write_model(tmp_path, {"loss": [4, 0, 0], "gain": [0, 0, 99]}, LABELS)
    scorer = Scorer(None, {"short": onnx_model(str(tmp_path), max_tokens=2)})
    predictions = scorer.model_verdicts(sections("loss", "loss loss gain").coalesce(1))
    assert_rows_equal(
        predictions.select("label", "score"), [("negative", _confidence(4, 0, 0))] * 2
    )


def _write_model(model_dir, weights, labels):
    model_dir.mkdir(parents=True, exist_ok=True)
    for name, content in classifier_files(weights, labels).items():
        (model_dir / name).write_bytes(content)


def test_negation_window_is_three_words_including_stop_words(sections, flags):
    tone = negation_aware_tone(
        sections("not at all strong", "not at all very strong", "no no strong loss"),
        flags,
    )
    assert_rows_equal(
        tone, [(0, 1, 1, 1, 0, 0.0), (1, 1, 1, 0, 0, 1.0), (2, 2, 1, 1, 1, -0.5)]
    )


def test_read_lexicon_accepts_arbitrary_headers(spark, tmp_path):
    (tmp_path / "list.csv").write_text(
        "Term.,N,NEGATIVE,positive\nLOSS,5,2009,0\nLoss,1,0,-2020\nNULL,1,,0\n,1,1,1\n"
    )
    flags = category_flags(read_lexicon(spark, f"{tmp_path}/list.csv"))
    assert_rows_equal(
        flags, [("loss", 1, 1, 0, 0, 0, 0, 0), ("null", 0, 1, 0, 0, 0, 0, 0)]
    )
