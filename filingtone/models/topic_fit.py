"""Fit latent Dirichlet allocation (LDA) by expectation-maximisation (Asuncion, Welling, Smyth and Teh, 2009).

Sections stay in their partitions, stored as sparse batches alongside their topic counts. Each iteration broadcasts the
topics and sums one count matrix per partition, so network traffic scales with the feature count, not the corpus size.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, unwrap_udt

# Pickle this module by value so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SECTION_PRIOR, WORD_PRIOR = 1.1, 1.001
TERMS_PER_BATCH = 20_000

_MULTIPLIER = 0x5DEECE66D
_INCREMENT = 11
_MODULUS = 2**48


class _SparseBatch(NamedTuple):
    """A batch of sparse vectors: the number of terms per section, and each term's feature index and count."""

    lengths: np.ndarray
    features: np.ndarray
    counts: np.ndarray

    def split(self, weights: np.ndarray) -> np.ndarray:
        """Distribute each term's count across topics in proportion to its column of ``weights``."""
        return weights * (self.counts / np.maximum(weights.sum(axis=0), 1e-100))

    def by_section(self, term_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            term_values, np.cumsum(self.lengths) - self.lengths, axis=1
        )

    def by_term(self, section_values: np.ndarray) -> np.ndarray:
        return np.repeat(section_values, self.lengths, axis=-1)


def _sparse_vector_columns() -> list[Column]:
    return [
        unwrap_udt("features")[field].alias(field) for field in ("indices", "values")
    ]


def _iter_sparse_batches(indices: pa.Array, values: pa.Array) -> Iterator[_SparseBatch]:
    """Yield the non-empty sections in order, in batches sized to fit the CPU cache."""
    lengths = indices.value_lengths().to_numpy().astype(np.int32)
    lengths = lengths[lengths > 0]
    features, counts = (
        array.flatten().to_numpy().astype(np.int32) for array in (indices, values)
    )
    offsets = np.r_[0, np.cumsum(lengths)]
    batch_starts = np.unique(offsets[:-1] // TERMS_PER_BATCH, return_index=True)[1]
    for start, end in pairwise([*batch_starts, len(lengths)]):
        term_slice = slice(offsets[start], offsets[end])
        yield _SparseBatch(lengths[start:end], features[term_slice], counts[term_slice])


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for record_batch in batches:
        for batch in _iter_sparse_batches(*record_batch.columns):
            yield pa.record_batch(
                {name: [array.tobytes()] for name, array in batch._asdict().items()}
            )


def _accumulate_topic_counts(
    weighted_batches: Iterable[tuple[_SparseBatch, np.ndarray]], shape: tuple[int, int]
) -> Iterator[tuple]:
    """Yield a partition's state: ``(arrays, section-topic counts)`` per batch, then ``(None, feature-topic counts)``."""
    totals = np.zeros(shape)
    for batch, weights in weighted_batches:
        # An unpickled array has its own dtype instance, which would keep ``add.at`` off its fast path.
        expected_counts = batch.split(weights).view(totals.dtype)
        for topic_totals, topic_counts in zip(totals, expected_counts, strict=True):
            np.add.at(topic_totals, batch.features, topic_counts)
        yield tuple(batch), batch.by_section(expected_counts)
    yield None, totals.astype(np.float32)


def _start(
    shape: tuple[int, int], seed: int, partition: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Initialise topic assignments at random. Uses Java's RNG so a seed yields the same topics as MLlib's LDA."""

    def iter_weighted_batches() -> Iterator[tuple[_SparseBatch, np.ndarray]]:
        rng_state = np.uint64(((seed + partition) ^ _MULTIPLIER) % _MODULUS)
        for row in rows:
            batch = _SparseBatch(*(np.frombuffer(buffer, np.int32) for buffer in row))
            powers = np.cumprod(
                np.full(2 * shape[0] * len(batch.features), _MULTIPLIER, np.uint64)
            )
            rng_states = (
                powers * rng_state + (np.cumsum(powers) - powers + 1) * _INCREMENT
            ) & (_MODULUS - 1)
            rng_state = rng_states[-1]
            yield batch, rng_states[::2].reshape(-1, shape[0]).T / _MODULUS

    return _accumulate_topic_counts(iter_weighted_batches(), shape)


def _em_step(topics: Broadcast, state: Iterator[tuple]) -> Iterator[tuple]:
    """Redistribute each term's count by its likelihood in each topic times that topic's weight in the section."""
    likelihoods = topics.value
    batches = (
        (_SparseBatch(*arrays), mix + (SECTION_PRIOR - 1))
        for arrays, mix in state
        if arrays
    )
    weighted_batches = (
        (batch, likelihoods.take(batch.features, axis=1) * batch.by_term(mix))
        for batch, mix in batches
    )
    return _accumulate_topic_counts(weighted_batches, likelihoods.shape)


def fit_topics(
    vectors: DataFrame, n_topics: int, n_features: int, iterations: int, seed: int
) -> np.ndarray:
    """Fit LDA on the sparse count vectors in ``features`` and return the feature-by-topic expected counts."""
    sc = vectors.sparkSession.sparkContext
    broadcasts = []
    serialized = vectors.select(*_sparse_vector_columns()).mapInArrow(
        _serialize_batches, "lengths binary, features binary, counts binary"
    )
    previous_state = None
    state = serialized.rdd.mapPartitionsWithIndex(
        partial(_start, (n_topics, n_features), seed)
    )
    n_reducers = min(n_topics, state.getNumPartitions() // 8 + 1)
    for iteration in range(iterations + 1):
        state.persist(StorageLevel.MEMORY_AND_DISK)
        partial_counts = state.flatMap(
            lambda item: () if item[0] else enumerate(item[1])
        )
        totals = partial_counts.reduceByKey(np.add, n_reducers, int).collectAsMap()
        counts = np.array([totals[topic] for topic in range(n_topics)], np.float64)
        if previous_state is not None:
            previous_state.unpersist()
            broadcasts[-1].unpersist()
        if iteration < iterations:
            smoothed = counts + (WORD_PRIOR - 1)
            broadcasts.append(
                sc.broadcast(
                    (smoothed / smoothed.sum(axis=1, keepdims=True)).astype(np.float32)
                )
            )
            previous_state = state
            state = state.mapPartitions(partial(_em_step, broadcasts[-1]))
    state.unpersist()
    for topics in broadcasts:
        topics.destroy()
    return counts.T


def _digamma(x: np.ndarray) -> np.ndarray:
    x = np.maximum(x, 1e-30)
    shifted = x + 6
    series = (
        np.log(shifted)
        - 1 / (2 * shifted)
        - (1 / 12 - (1 / 120 - 1 / (252 * shifted**2)) / shifted**2) / shifted**2
    )
    return series - sum(1 / (x + n) for n in range(6))


def _infer_topic_weights(
    batch: _SparseBatch, likelihoods: np.ndarray, tolerance: float = 1e-3
) -> np.ndarray:
    """Return one row of topic weights per section, running variational updates until each section converges."""
    mixtures = np.ones((len(likelihoods), len(batch.lengths)))
    active = np.arange(len(batch.lengths))
    while len(active):
        weights = likelihoods.take(batch.features, axis=1) * batch.by_term(
            np.exp(_digamma(mixtures[:, active]))
        )
        updated = batch.by_section(batch.split(weights)) + SECTION_PRIOR
        unconverged = np.abs(updated - mixtures[:, active]).mean(axis=0) > tolerance
        mixtures[:, active], term_mask = updated, batch.by_term(unconverged)
        active = active[unconverged]
        batch = _SparseBatch(
            batch.lengths[unconverged],
            batch.features[term_mask],
            batch.counts[term_mask],
        )
    return (mixtures / mixtures.sum(axis=0)).T


def topic_weights(spark: SparkSession, counts: np.ndarray) -> Column:
    """Infer topic weights for each row's ``features`` from the fitted ``counts``. Empty vectors get all zeros."""
    likelihoods = spark.sparkContext.broadcast(
        np.exp(_digamma(counts) - _digamma(counts.sum(axis=0))).T.copy()
    )

    @arrow_udf("array<double>")
    def infer_weights(indices: pa.Array, values: pa.Array) -> pa.Array:
        mixtures = np.zeros((len(indices), len(likelihoods.value)))
        if inferred := [
            _infer_topic_weights(batch, likelihoods.value)
            for batch in _iter_sparse_batches(indices, values)
        ]:
            mixtures[indices.value_lengths().to_numpy() > 0] = np.concatenate(inferred)
        return pa.array(mixtures.tolist(), pa.list_(pa.float64()))

    return infer_weights(*_sparse_vector_columns())
