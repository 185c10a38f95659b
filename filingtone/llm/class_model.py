"""A class-based n-gram language model (Brown et al., 1992), for scoring documents by perplexity.

``P(word | history) = P(class | classes of the history) * P(word | class)``. Counts are computed over the full
training corpus, and each word's count and class are stored in a distributed table. Only arrays whose size is bounded
by the parameters are collected to the driver: the frequent-word bigrams and the class n-grams.
"""

from collections.abc import Callable
from dataclasses import dataclass
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, desc, length, lit, when

from filingtone.llm.arrays import pack, segment_sums, unpack
from filingtone.llm.documents import select_id_and_text
from filingtone.llm.exchange import (
    END_CLASS,
    FIRST_OPEN_CLASS,
    RARE_CLASS,
    cluster_frequent_words,
    exchange_words,
    log_likelihood,
)
from filingtone.llm.word_blocks import BLOCK_BYTES, Lookup, WordBlock, WordBlocks
from filingtone.workspace import materialize_table

# Sentinel tokens that cannot collide with a real word.
END, _ANY_RARE_WORD = b"", b" "
MAX_COLLECTED_CELLS = 1 << 24

# Longer words are not used to seed the classes, which bounds the size of the frequent-word list.
_FREQUENT_WORD_BYTES = 64


def _tokenize(texts: list[bytes]) -> pa.ListArray:
    """Lowercase A-Z, split each text on ASCII whitespace and append the end token."""
    padded = pa.array([(text.lower() + b" ").lstrip() for text in texts], pa.binary())
    return pc.ascii_split_whitespace(padded.view(pa.string())).cast(
        pa.list_(pa.binary())
    )


def _words_to_symbols(words: pa.Array, frequent_words: list[bytes]) -> np.ndarray:
    """Map each word to its index in ``frequent_words``. All rare words share one index."""
    return pc.index_in(words, pa.array(frequent_words)).fill_null(RARE_CLASS).to_numpy()


def _class_ngram_indices(classes: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
    """Return the flat index of the class n-gram ending at each token. Histories do not cross document boundaries."""
    indices = [np.roll(classes, 1), classes]
    while len(indices) < len(shape):
        indices.insert(
            0, np.where(indices[0] == END_CLASS, END_CLASS, np.roll(indices[0], 1))
        )
    return np.ravel_multi_index(indices, shape)


def _witten_bell(counts: np.ndarray) -> np.ndarray:
    """Estimate ``P(class | history)``, interpolating with lower orders by the number of distinct continuations."""
    totals = counts.sum(axis=-1, keepdims=True)
    if counts.ndim == 1:
        return counts / np.maximum(totals, 1)
    n_continuations = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    return (counts + n_continuations * _witten_bell(counts.sum(axis=0))) / (
        totals + n_continuations
    )


def _count_frequent_bigrams(
    corpus: WordBlocks, n_frequent: int
) -> tuple[list[bytes], np.ndarray]:
    """Return the frequent-word list and its bigram count matrix."""
    word_counts = corpus.count(
        attrgetter("codes"),
        1,
        lambda words, n: {"word": words, "n": n[:, 0]},
        "word binary, n long",
    )
    vocabulary = materialize_table(word_counts)
    is_end = col("word") == lit(END)
    n_tokens, n_ends = (
        vocabulary.agg(F.sum("n"), F.sum(when(is_end, col("n")))).fillna(0).first()
    )
    eligible = vocabulary.filter(~is_end & (length("word") <= _FREQUENT_WORD_BYTES))
    top_counts = {
        bytes(word): n
        for word, n in eligible.orderBy(desc("n"), "word").take(n_frequent)
    }
    counts = {
        END: n_ends,
        _ANY_RARE_WORD: n_tokens - n_ends - sum(top_counts.values()),
    } | top_counts
    frequent_words = list(counts)
    n_symbols = len(counts)

    def get_bigram_indices(block: WordBlock) -> np.ndarray:
        symbols = _words_to_symbols(block.words, frequent_words)[block.codes]
        is_frequent = symbols != RARE_CLASS
        return (
            block.codes[is_frequent].astype(np.int64) * n_symbols
            + np.roll(symbols, -1)[is_frequent]
        )

    def pack_counts(words: pa.Array, totals: np.ndarray) -> dict:
        return {
            "symbol": _words_to_symbols(words, frequent_words),
            "counts": list(map(pack, totals)),
        }

    bigrams = np.zeros((n_symbols, n_symbols))
    for symbol, packed in corpus.count(
        get_bigram_indices, n_symbols, pack_counts, "symbol int, counts binary"
    ).collect():
        bigrams[symbol] = unpack(packed)[0]
    # Any token that doesn't follow a frequent-list entry must follow a rare word.
    bigrams[RARE_CLASS] = list(counts.values()) - bigrams.sum(axis=0)
    return frequent_words, bigrams


def _run_exchange_round(
    corpus: WordBlocks,
    get_classes: Callable[..., np.ndarray],
    class_bigrams: np.ndarray,
    lookup: Lookup | None = None,
) -> DataFrame:
    """Run one exchange round over all words and return ``(word, n, word_class)``.

    ``get_classes`` returns the current class of each word in a block's dictionary.
    """
    n_classes = len(class_bigrams)

    def get_context_indices(block: WordBlock, *values: pa.ListArray) -> np.ndarray:
        """Return the counters to increment. Each word has counters for its preceding, following and current class."""
        word_classes = get_classes(block, *values)
        offsets = 3 * n_classes * np.arange(len(block.words))
        offsets = offsets.astype(np.min_scalar_type(offsets[-1] + 3 * n_classes))
        classes = word_classes.astype("u2")[block.codes]
        neighbour_indices = offsets[block.codes] + np.stack(
            [np.roll(classes, 1), n_classes + np.roll(classes, -1)]
        )
        return np.append(
            neighbour_indices, offsets + 2 * n_classes + word_classes.astype("u2")
        )

    def reassign_classes(words: pa.Array, totals: np.ndarray) -> dict:
        neighbour_counts, current_class_counts = np.hsplit(totals, [2 * n_classes])
        new_classes = exchange_words(
            neighbour_counts, current_class_counts.argmax(axis=1), class_bigrams
        )
        return {
            "word": words,
            "n": totals[:, :n_classes].sum(axis=1),
            "word_class": new_classes,
        }

    schema = "word binary, n long, word_class long"
    return materialize_table(
        corpus.count(
            get_context_indices, 3 * n_classes, reassign_classes, schema, lookup
        )
    )


def _build_word_lookup(corpus: WordBlocks, words: DataFrame) -> Lookup:
    """Look up each word's count and class. Out-of-vocabulary words get a count of zero."""
    vocabulary = words.select("word", array("n", "word_class").alias("value"))
    return corpus.look_up(
        lambda oov_words: [[0, RARE_CLASS]] * len(oov_words), vocabulary
    )


def _counts_and_classes(values: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    counts, classes = values.flatten().to_numpy().reshape(-1, 2).T
    return counts, classes.astype(np.int16)


def _count_class_ngrams(lookup: Lookup, shape: tuple[int, ...]) -> np.ndarray:
    def count_block_ngrams(block: WordBlock, values: pa.ListArray) -> dict:
        counts = np.bincount(
            _class_ngram_indices(_counts_and_classes(values)[1][block.codes], shape)
        )
        return {"cell": np.flatnonzero(counts), "n": counts[counts > 0]}

    totals = (
        lookup.join_back(count_block_ngrams, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    ngram_counts = np.zeros(shape, np.int64)
    ngram_counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return ngram_counts


@dataclass(frozen=True)
class ClassModel:
    """A fitted model: ``words`` (``word``, ``n``, ``word_class``) and the counts of all class n-grams.

    ``likelihoods`` holds the per-token log-likelihood gain of the class bigrams over a unigram model, after seeding
    and after each accepted round.
    """

    words: DataFrame
    class_grams: np.ndarray
    likelihoods: tuple[float, ...]
    _training: Lookup

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
        n_classes: int = 64,
        order: int = 3,
        n_frequent: int = 2000,
        tolerance: float = 0.05,
        block_bytes: int = BLOCK_BYTES,
    ) -> "ClassModel":
        """Fit the model on every row of ``docs``, including duplicates. Null texts are treated as empty.

        Classes are seeded from the ``n_frequent`` most frequent words, with ties broken by byte order. Each exchange
        round then reassigns all words on the shards that hold their contexts and recounts the class bigrams.
        Training stops at the first round whose relative reduction in training perplexity is below ``tolerance``.
        A round that increases perplexity is rolled back, unless it is the first.
        """
        if order < 2 or n_classes <= FIRST_OPEN_CLASS:
            raise ValueError(
                "The model needs an order of at least two and at least three classes."
            )
        if max(n_classes**order, n_frequent**2) > MAX_COLLECTED_CELLS:
            raise ValueError(
                f"The class n-grams and frequent bigrams may have {MAX_COLLECTED_CELLS} cells each."
            )
        corpus = WordBlocks(
            select_id_and_text(docs, id_col, text_col), _tokenize, block_bytes
        )
        frequent_words, bigrams = _count_frequent_bigrams(corpus, n_frequent)
        seed_classes, class_bigrams = cluster_frequent_words(bigrams, n_classes)
        words = _run_exchange_round(
            corpus,
            lambda block: seed_classes[_words_to_symbols(block.words, frequent_words)],
            class_bigrams,
        )
        model = None
        likelihoods = [log_likelihood(class_bigrams)]
        while True:
            lookup = _build_word_lookup(corpus, words).stored()
            ngram_counts = _count_class_ngrams(lookup, (n_classes,) * order)
            likelihoods.append(
                log_likelihood(
                    class_bigrams := ngram_counts.reshape(-1, n_classes, n_classes).sum(
                        axis=0
                    )
                )
            )
            gain = likelihoods[-1] - likelihoods[-2]
            if gain > 0 or model is None:
                model = cls(words, ngram_counts, tuple(likelihoods), lookup)
            if gain <= -np.log1p(-tolerance):
                return model
            words = _run_exchange_round(
                corpus,
                lambda _, values: _counts_and_classes(values)[1],
                class_bigrams,
                lookup,
            )

    def score(
        self,
        docs: DataFrame,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
        added_count: float = 0.1,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Score each row: ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, two log10 scores and ``perplexity``.

        ``score`` comes from this model. Out-of-vocabulary words share the Good-Turing mass uniformly, assuming one
        more unseen word than there are known words, and are skipped in histories. ``base_score`` is a unigram
        baseline with additive smoothing by ``added_count``.

        A null or empty text consists of only the end token, and long texts are not truncated. A model fitted on no
        data scores every text 0. Rows are scored independently, regardless of id. Extra columns are ignored, and
        empty input returns no rows.
        """
        corpus = WordBlocks(
            select_id_and_text(docs, id_col, text_col), _tokenize, block_bytes
        )
        return self._scores(_build_word_lookup(corpus, self.words), added_count)

    def score_training_texts(self, added_count: float = 0.1) -> DataFrame:
        """Score the training rows as ``score`` does, without reading and tokenizing them again."""
        return self._scores(self._training, added_count)

    def _scores(self, lookup: Lookup, added_count: float) -> DataFrame:
        n_words, n_singletons = self.words.agg(
            count("*"), count_if(col("n") == 1)
        ).first()
        shape = self.class_grams.shape
        n_tokens = int(self.class_grams.sum())
        class_counts = np.maximum(
            self.class_grams.reshape(-1, shape[-1]).sum(axis=0), 1
        )
        oov_mass = (n_singletons + 1) / (n_tokens + n_singletons + 1)
        smoothed = np.maximum(_witten_bell(self.class_grams), np.finfo(float).tiny)
        transitions = self.words.sparkSession.sparkContext.broadcast(
            np.log10(smoothed).ravel()
        )

        def score_block(block: WordBlock, values: pa.ListArray) -> dict:
            counts, classes = _counts_and_classes(values)
            unigram = (counts + added_count) / (n_tokens + added_count * (n_words + 1))
            emission = np.where(
                counts,
                (1 - oov_mass) * counts / class_counts[classes],
                oov_mass / (n_words + 1),
            )
            is_known = (counts > 0)[block.codes]
            n_known = segment_sums(is_known, block.lengths)
            ngram_indices = _class_ngram_indices(
                classes.astype(np.int16)[block.codes[is_known]], shape
            )
            log_probs = segment_sums(transitions.value[ngram_indices], n_known)
            log_probs += segment_sums(np.log10(emission)[block.codes], block.lengths)
            return {
                "doc_id": block.doc_ids,
                "n_tokens": block.lengths,
                "n_known": n_known,
                "train_tokens": np.full(len(log_probs), n_tokens),
                "base_score": segment_sums(
                    np.log10(unigram)[block.codes], block.lengths
                ),
                "score": log_probs,
            }

        schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
        scores = lookup.join_back(score_block, schema)
        return scores.withColumn(
            "perplexity", F.pow(10, -col("score") / col("n_tokens"))
        )
