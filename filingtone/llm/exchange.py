"""Exchange clustering (Kneser and Ney, 1993): greedily reassign words to maximise the class bigram likelihood."""

import numpy as np

from filingtone.llm.arrays import run_starts

# End-of-text has its own class. Words start in the rare class until there is evidence for another.
END_CLASS, RARE_CLASS, FIRST_OPEN_CLASS = 0, 1, 2

# Gains below this fraction of the likelihood's magnitude may be floating-point rounding errors.
_ROUNDING_TOLERANCE = 1e-13


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def log_likelihood(pair_counts: np.ndarray) -> float:
    """Return the per-token log-likelihood gain of the class bigram model over the unigram model."""
    class_counts = pair_counts.sum(axis=1)
    total = pair_counts.sum()
    return float(
        (
            _x_log_x(pair_counts).sum()
            - 2 * _x_log_x(class_counts).sum()
            + _x_log_x(total)
        )
        / max(total, 1)
    )


def _likelihood_gains(
    pair_counts: np.ndarray,
    class_counts: np.ndarray,
    left_counts: np.ndarray,
    right_counts: np.ndarray,
    self_loops: float,
) -> np.ndarray:
    """Compute the log-likelihood change from adding a word with these context counts to each class."""
    baseline = _x_log_x(pair_counts)
    diagonal = pair_counts.diagonal()
    row_delta = (_x_log_x(pair_counts + right_counts) - baseline).sum(axis=1)
    column_delta = (_x_log_x(pair_counts + left_counts[:, None]) - baseline).sum(axis=0)
    diagonal_correction = (
        _x_log_x(diagonal + right_counts)
        + _x_log_x(diagonal + left_counts)
        - baseline.diagonal()
    )
    unigram_delta = _x_log_x(class_counts + right_counts.sum() + self_loops) - _x_log_x(
        class_counts
    )
    return (
        row_delta
        + column_delta
        + _x_log_x(diagonal + right_counts + left_counts + self_loops)
        - diagonal_correction
        - 2 * unigram_delta
    )


def cluster_frequent_words(
    bigrams: np.ndarray, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the rows of a bigram count matrix and return the class assignments and class pair counts.

    The first two rows represent end-of-text and all rare words combined. The remaining words, most frequent first,
    are reassigned one at a time until convergence. Ties go to the current class, then to the lowest class index.
    """
    words = range(FIRST_OPEN_CLASS, len(bigrams))
    initial_classes = FIRST_OPEN_CLASS + np.arange(len(words)) % (
        n_classes - FIRST_OPEN_CLASS
    )
    classes = np.concatenate([[END_CLASS, RARE_CLASS], initial_classes])
    membership = np.eye(n_classes)[classes]
    pair_counts = membership.T @ bigrams @ membership
    class_counts = pair_counts.sum(axis=1)

    def update_counts(
        word_class: int,
        left_counts: np.ndarray,
        right_counts: np.ndarray,
        self_loops: float,
    ) -> None:
        pair_counts[:, word_class] += left_counts
        pair_counts[word_class] += right_counts
        pair_counts[word_class, word_class] += self_loops
        class_counts[word_class] += right_counts.sum() + self_loops

    previous_classes = None
    tolerance = _ROUNDING_TOLERANCE * _x_log_x(pair_counts.sum())
    while not np.array_equal(classes, previous_classes):
        previous_classes = classes.copy()
        for word in words:
            self_loops = bigrams[word, word]
            left_counts, right_counts = (
                np.bincount(classes, counts, n_classes)
                for counts in (bigrams[:, word], bigrams[word])
            )
            left_counts[classes[word]] -= self_loops
            right_counts[classes[word]] -= self_loops
            update_counts(classes[word], -left_counts, -right_counts, -self_loops)
            gains = _likelihood_gains(
                pair_counts, class_counts, left_counts, right_counts, self_loops
            )
            gains[classes[word]] += tolerance
            classes[word] = FIRST_OPEN_CLASS + gains[FIRST_OPEN_CLASS:].argmax()
            update_counts(classes[word], left_counts, right_counts, self_loops)
    return classes, pair_counts


def exchange_words(
    context_counts: np.ndarray, classes: np.ndarray, pair_counts: np.ndarray
) -> np.ndarray:
    """Return new classes for a batch of words, scoring each move with all other assignments held fixed.

    Each row of ``context_counts`` holds a word's left-context class counts followed by its right-context counts; the
    two sides are scored separately. A word moves only if the gain exceeds the cost of encoding a class,
    ``log(n_classes)``, which avoids overitting to a single noisy context. Ties go to the lowest class index.
    """
    stacked_counts = np.vstack([pair_counts, pair_counts.T])
    class_counts = pair_counts.sum(axis=1)
    n_contexts = context_counts.shape[1]
    words, contexts = np.nonzero(context_counts)
    counts = context_counts[words, contexts]
    starts = run_starts(words)
    word_counts = context_counts.sum(axis=1) // 2

    def x_log_x_delta(base: np.ndarray, increment: np.ndarray) -> np.ndarray:
        return _x_log_x(base + increment) - _x_log_x(base)

    # Most words are rare and share the same few counts, so compute each distinct term only once.
    (terms, term_indices), (totals, total_indices) = (
        np.unique(v, return_inverse=True)
        for v in (counts * n_contexts + contexts, word_counts)
    )
    gains = np.add.reduceat(
        x_log_x_delta(
            stacked_counts[terms % n_contexts], (terms // n_contexts)[:, None]
        )[term_indices],
        starts,
    )
    gains -= 2 * x_log_x_delta(class_counts, totals[:, None])[total_indices]
    current_class_gains = np.add.reduceat(
        x_log_x_delta(stacked_counts[contexts, classes[words]] - counts, counts), starts
    )
    gains[np.arange(len(classes)), classes] = (
        current_class_gains
        - 2 * x_log_x_delta(class_counts[classes] - word_counts, word_counts)
        + np.log(len(pair_counts))
    )
    gains[:, END_CLASS] = -np.inf
    return np.where(classes == END_CLASS, END_CLASS, gains.argmax(axis=1))
