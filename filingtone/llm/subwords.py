"""A fastText-style text classifier (Joulin et al., 2017): averaged subword embeddings with a linear softmax layer.

A word's embedding is the sum of its hashed character n-gram embeddings, so an out-of-vocabulary spelling still shares
much of its embedding with known ones. A text's embedding is the mean over its words plus ``EMPTY_WORDS`` zero
vectors. This smoothing keeps a single matching subword from dominating the prediction for a very short text.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, count, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np

from filingtone.llm.arrays import (
    HASH_MULTIPLIER,
    offsets_of,
    concat_ranges,
    segment_sums,
    slices_by_weight,
)

GRAM_SIZES = range(3, 11)
BUCKET_BITS = 22
DIMENSIONS = 8
EMPTY_WORDS = 128

_SEPARATORS = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_BYTES_AT_ONCE = 1 << 20
_PASSAGE_SIZE = 1 << 17
_CHARACTERS_AT_ONCE = 1 << 14
_TEXTS_AT_ONCE = 16
_SIGNS = np.array([-1, 1])
_STEPS_PER_REVIEW = 10
# Adam learning rates (embeddings, output weights, bias) and moment decay rates (beta1, beta2).
_STEP_SIZES = (1.0, 0.01, 0.05)
_DECAYS = (0.9, 0.95)


def _hash_ngrams(tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram count of each token and the hash bucket of every n-gram.

    Only n-grams that start within a token's first ``_PASSAGE_SIZE`` characters are included.
    """
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    code_points = np.frombuffer("".join(tokens).encode("utf-32-le"), np.uint32)
    remaining_chars = np.repeat(np.cumsum(lengths), lengths) - np.arange(
        len(code_points)
    )
    overlaps = np.maximum(lengths - _PASSAGE_SIZE, 0)
    remaining_chars[concat_ranges(np.cumsum(lengths) - overlaps, overlaps)] = 0
    hashes = np.zeros(len(code_points), np.uint64)
    buckets = np.empty((len(GRAM_SIZES), len(code_points)), np.int32)
    for size in range(1, GRAM_SIZES.stop):
        hashes = (
            hashes ^ hashes >> 29 ^ np.roll(code_points, 1 - size)
        ) * HASH_MULTIPLIER
        if size in GRAM_SIZES:
            buckets[size - GRAM_SIZES.start] = hashes >> 64 - BUCKET_BITS
    ngram_counts = (
        (lengths[:, None] + 1 - GRAM_SIZES).clip(0, _PASSAGE_SIZE).sum(axis=1)
    )
    return ngram_counts, buckets.T[remaining_chars[:, None] >= GRAM_SIZES]


def _hash_ngrams_in_batches(
    tokens: list[str],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Apply ``_hash_ngrams`` in small batches so that the working arrays fit in the CPU cache."""
    batch_slices = list(
        slices_by_weight(
            np.fromiter(map(len, tokens), np.int64, len(tokens)), _CHARACTERS_AT_ONCE
        )
    )
    return (
        _hash_ngrams(tokens[batch_slice]) for batch_slice in batch_slices or [slice(0)]
    )


def _split_passages(text: bytes) -> Iterator[tuple[list[bytes] | list[str], int, int]]:
    """Split a text into one or more passages of bounded size, yielding ``(tokens, word count, batching weight)``.

    Tokens are normally words. A word too long for one passage gets its boundary markers here and is split into
    slices that overlap enough to preserve every n-gram.
    """
    normalized = text.decode(errors="replace").lower().encode().translate(_SEPARATORS)
    for passage in re.finditer(
        rb"(?s)(\A\s*\Z|\S.{0,%d}(?!\S))|\S+" % (_PASSAGE_SIZE - 3), normalized
    ):
        if passage[1] is not None:
            yield (words := passage[1].split()), len(words), len(passage[1])
            continue
        marked_word = f"<{passage[0].decode()}>"
        for start in range(0, len(marked_word), _PASSAGE_SIZE):
            yield [
                marked_word[start : start + _PASSAGE_SIZE + GRAM_SIZES[-1] - 1]
            ], int(start == 0), _BYTES_AT_ONCE


class _PassageBatch(NamedTuple):
    """Dictionary-encoded passages as ``(text index, word count, token ids)``, with ``units`` as the vocabulary."""

    passages: list[tuple[int, int, np.ndarray]]
    units: list[str]


def _batch_passages(texts: Iterable[bytes]) -> Iterator[_PassageBatch]:
    def build_batch() -> _PassageBatch:
        return _PassageBatch(
            encoded_passages,
            [
                token if isinstance(token, str) else f"<{token.decode()}>"
                for token in vocabulary
            ],
        )

    vocabulary, encoded_passages, size = defaultdict(count().__next__), [], 0
    for text_index, text in enumerate(texts):
        for tokens, n_words, weight in _split_passages(text):
            encoded_passages.append(
                (
                    text_index,
                    n_words,
                    np.fromiter(
                        map(vocabulary.__getitem__, tokens), np.int32, len(tokens)
                    ),
                )
            )
            if (size := size + weight) >= _BYTES_AT_ONCE:
                yield build_batch()
                vocabulary, encoded_passages, size = (
                    defaultdict(count().__next__),
                    [],
                    0,
                )
    if encoded_passages:
        yield build_batch()


def _buckets_by_passage(
    texts: Iterable[bytes],
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield ``(text index, word count, n-gram buckets)`` for each passage."""
    for passages, tokens in _batch_passages(texts):
        ngram_counts, buckets = map(
            np.concatenate, zip(*_hash_ngrams_in_batches(tokens), strict=True)
        )
        starts = offsets_of(ngram_counts)
        for text_index, n_words, token_ids in passages:
            yield text_index, n_words, buckets[
                concat_ranges(starts[token_ids], ngram_counts[token_ids])
            ]


def _select_predictive_buckets(
    texts: Sequence[bytes], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets that are overrepresented in positive texts and occur in at least two, with their scores.

    The score is the log-likelihood ratio of a bucket's document counts times its smoothed positive rate,
    normalized to [0, 1].
    """
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for text_index, passages in groupby(_buckets_by_passage(texts), itemgetter(0)):
        counts[
            labels[text_index], reduce(np.union1d, map(itemgetter(2), passages))
        ] += 1
    base_rates = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    selected = np.flatnonzero(counts[1] >= 2)
    selected = selected[
        counts[1, selected] * base_rates[0] > counts[0, selected] * base_rates[1]
    ]
    counts, totals = counts[:, selected], counts[:, selected].sum(axis=0)
    log_likelihood_ratios = (
        counts * np.log(np.maximum(counts, 1) / (totals * base_rates))
    ).sum(axis=0)
    scores = log_likelihood_ratios * (counts[1] + base_rates[1]) / (totals + 1)
    return selected, scores / scores.max(initial=np.finfo(float).tiny)


def _softmax(margins: np.ndarray) -> np.ndarray:
    """Return the probability of label 1, given its logit minus that of label 0."""
    return np.exp(-np.logaddexp(0, -margins))


def _adam_step(
    values: np.ndarray,
    gradient: np.ndarray,
    first_moment: np.ndarray,
    second_moment: np.ndarray,
    size: np.ndarray,
    step: int,
) -> None:
    """Update ``values`` and both moment estimates in place, with learning rate ``size``.

    ``gradient`` is overwritten, as it serves as the only scratch buffer.
    """
    gradient *= 1 - _DECAYS[0]
    first_moment *= _DECAYS[0]
    first_moment += gradient
    gradient *= gradient
    gradient *= (1 - _DECAYS[1]) / (1 - _DECAYS[0]) ** 2
    second_moment *= _DECAYS[1]
    second_moment += gradient
    denominator = np.sqrt(
        np.divide(second_moment, 1 - _DECAYS[1] ** step, out=gradient), out=gradient
    )
    denominator += 1e-12
    values -= np.multiply(
        np.divide(first_moment, denominator, out=denominator),
        size / (1 - _DECAYS[0] ** step),
        out=denominator,
    )


class BucketWeights(NamedTuple):
    """Compact inference model (8 bytes per bucket) holding each bucket's contribution to the margin for label 1."""

    buckets: np.ndarray
    values: np.ndarray
    bias: float

    def probabilities(self, batches: Iterable[Iterable[bytes]]) -> Iterator[np.ndarray]:
        """Yield the probabilities of label 1 for each batch of texts. A text with no words is scored on bias alone."""
        weight_by_bucket = np.zeros(1 << BUCKET_BITS, self.values.dtype)
        weight_by_bucket[self.buckets] = self.values
        for texts in batches:
            passage_stats = [np.empty((3, 0))]
            for passages, tokens in _batch_passages(texts):
                text_indices, n_words, token_ids = zip(*passages, strict=True)
                token_scores = np.concatenate(
                    [
                        segment_sums(weight_by_bucket[buckets], n)
                        for n, buckets in _hash_ngrams_in_batches(tokens)
                    ]
                )
                sums = segment_sums(
                    token_scores[np.concatenate(token_ids)],
                    np.array(list(map(len, token_ids))),
                )
                passage_stats.append(np.array([text_indices, n_words, sums]))
            text_indices, *columns = np.hstack(passage_stats)
            n_words, sums = (
                np.bincount(text_indices.astype(int), column) for column in columns
            )
            yield _softmax(sums / (n_words + EMPTY_WORDS) + self.bias)


@dataclass(frozen=True)
class SubwordClassifier:
    """Binary classifier. ``embeddings`` has one row per entry in ``buckets``; all other buckets have zero vectors."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: Sequence[bytes],
        labels: np.ndarray,
        class_priors: np.ndarray,
        tolerance: float = 0.005,
    ) -> "SubwordClassifier":
        """Jointly train the embeddings and softmax layer, weighting samples to match ``class_priors``.

        Two rules allow training on a few dozen positive examples. Each bucket's learning rate is scaled by its
        feature selection score, and embeddings may only contribute towards label 1, so benign words can't offset
        offensive ones. Training stops once ten steps reduce the cross-entropy by less than ``tolerance``.
        """
        buckets, bucket_scores = _select_predictive_buckets(texts, labels)
        output = np.random.default_rng(0).normal(size=(DIMENSIONS, 2))
        model = cls(
            buckets,
            np.zeros((len(buckets), DIMENSIONS), np.float32),
            output,
            np.zeros(2),
        )
        bags = model._sparse_bags(texts)
        weights = (class_priors / np.bincount(labels))[labels]

        parameters = model.embeddings, model.output, model.bias
        learning_rates = (_STEP_SIZES[0] * bucket_scores[:, None]).astype(
            np.float32
        ), *_STEP_SIZES[1:]
        adam_state = [
            np.zeros((2, *parameter.shape), parameter.dtype) for parameter in parameters
        ]
        last_checked_loss = np.inf
        for step in count():
            loss, gradients = model._loss_and_gradients(bags, labels, weights)
            if step % _STEPS_PER_REVIEW == 0:
                if not last_checked_loss - loss >= tolerance:
                    return model
                last_checked_loss = loss
            for parameter, gradient, moments, learning_rate in zip(
                parameters, gradients, adam_state, learning_rates, strict=True
            ):
                _adam_step(parameter, gradient, *moments, learning_rate, step + 1)
            model.embeddings[model.leanings().values < 0] = 0

    def _used_rows(
        self, texts: Sequence[bytes]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's embedding row indices and their counts, normalized by the smoothed word count."""
        rows_by_bucket = np.full(1 << BUCKET_BITS, -1, np.int32)
        rows_by_bucket[self.buckets] = np.arange(len(self.buckets))
        for _, passages in groupby(_buckets_by_passage(texts), itemgetter(0)):
            n_words, parts = EMPTY_WORDS, []
            for _, n, buckets in passages:
                rows = rows_by_bucket[buckets]
                n_words = n_words + n
                parts.append(np.unique(rows[rows >= 0], return_counts=True))
            rows, counts = map(np.concatenate, zip(*parts, strict=True))
            yield rows, (counts / n_words).astype(np.float32)

    def _sparse_bags(
        self, texts: Sequence[bytes]
    ) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Concatenate ``_used_rows`` into ``(lengths, rows, frequencies)`` batches to keep temporary arrays small."""
        batches = (
            zip(*batch, strict=True)
            for batch in batched(self._used_rows(texts), _TEXTS_AT_ONCE)
        )
        return [
            (
                np.array(list(map(len, rows))),
                np.concatenate(rows),
                np.concatenate(frequencies),
            )
            for rows, frequencies in batches
        ]

    def _loss_and_gradients(
        self, bags: list[tuple], labels: np.ndarray, weights: np.ndarray
    ) -> tuple[float, tuple[np.ndarray, ...]]:
        """Return the weighted cross-entropy and its gradients.

        The output layer is linear and commutes with averaging, so it is applied first.
        """
        _, bucket_weights, bias = self.leanings()
        loss = 0
        bucket_grad = np.zeros_like(bucket_weights)
        bias_grad = 0
        for start, (lengths, rows, frequencies) in zip(count(0, _TEXTS_AT_ONCE), bags):
            batch_slice = slice(start, start + _TEXTS_AT_ONCE)
            rows = rows.astype(np.intp)
            margins = segment_sums(bucket_weights[rows] * frequencies, lengths) + bias
            loss += weights[batch_slice] @ np.logaddexp(
                0, -_SIGNS[labels[batch_slice]] * margins
            )
            errors = (_softmax(margins) - labels[batch_slice]) * weights[batch_slice]
            np.add.at(
                bucket_grad,
                rows,
                frequencies * np.repeat(errors.astype(frequencies.dtype), lengths),
            )
            bias_grad += errors.sum()
        embedding_grad = np.outer(
            bucket_grad, (self.output @ _SIGNS).astype(bucket_grad.dtype)
        )
        return loss, (
            embedding_grad,
            np.outer(bucket_grad @ self.embeddings, _SIGNS),
            bias_grad * _SIGNS,
        )

    def leanings(self) -> BucketWeights:
        """Project the embeddings through the output layer to get one scalar weight per bucket."""
        values = self.embeddings @ (self.output @ _SIGNS).astype(self.embeddings.dtype)
        return BucketWeights(
            self.buckets.astype(np.int32), values.astype(np.float32), self.bias @ _SIGNS
        )

    def probabilities(self, texts: Iterable[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return next(self.leanings().probabilities([texts]))
