"""Compute the 12 text metrics for chunks and sections.

The lexicon and all token-weight models are merged into one lookup table, so each token is joined once. A
chunk's tokens are aggregated within a single task, so only one row of aggregates per chunk is shuffled.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce
from hashlib import sha256
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    greatest,
    length,
    lit,
    lower,
    map_from_arrays,
    struct,
    when,
)

from filingtone.functions.text import STOP_WORDS, reading_ease, syllable_count
from filingtone.layout import CATEGORIES, LABELS, METRICS, MODEL_SCORES, MODELS
from filingtone.operators.digests import table_digest
from filingtone.operators.joins import broadcast_if_small
from filingtone.operators.lexicon import hits_to_shares
from filingtone.operators.tokens import CHUNK_SIZE, chunk_tokens, tokenize
from filingtone.workspace import materialize

# A model is a table of token weights (token, w_negative, w_neutral, w_positive), or a function that maps a
# chunk's text to its three label logits, such as one created by ``models.transformer.batch_model``.
ToneModel = DataFrame | Callable[[Column], Column]


def load_weight_models(
    weights: DataFrame, names: Sequence[str] = MODELS
) -> dict[str, DataFrame]:
    """Split a ``tone_weights`` table into one DataFrame per requested model name."""
    return {name: weights.filter(col("model_name") == name) for name in names}


def verdict(logits: Sequence[Column]) -> Column:
    """Apply softmax and return ``struct<label, score, p_negative, p_neutral, p_positive>``.

    Ties resolve to the earlier label in ``LABELS``.
    """
    max_logit = greatest(*logits)
    exps = [F.exp(logit - max_logit) for logit in logits]
    exp_sum = reduce(add, exps)
    label = coalesce(
        *(
            when(logit == max_logit, name)
            for name, logit in zip(LABELS, logits, strict=True)
        )
    )
    probabilities = (
        (exp / exp_sum).alias(f"p_{name}")
        for name, exp in zip(LABELS, exps, strict=True)
    )
    return struct(label.alias("label"), (1 / exp_sum).alias("score"), *probabilities)


@dataclass(frozen=True)
class Scorer:
    """Score text with the given lexicon flags and tone models. Metrics for omitted inputs are null.

    The scoring methods take a DataFrame with a ``section_text`` column; the other columns must uniquely
    identify each row and are preserved. ``syllables`` is a table of ``word`` and ``syllables`` that overrides
    the estimated syllable count for those words.
    """

    flags: DataFrame | None
    models: Mapping[str, ToneModel]
    stop_words: Collection[str] = field(default=STOP_WORDS, repr=False)
    chunk_size: int = CHUNK_SIZE
    syllables: DataFrame | None = None

    def prepare(self) -> None:
        """Build the lookup table eagerly instead of on first use."""
        _ = self._token_table

    def digest(self) -> str:
        """Return a hash of all configuration and lookup data that can affect a score.

        A callable model is identified by its name and its ``digest`` attribute, if present.
        """
        models = {
            name: vars(model).get("digest") if callable(model) else ""
            for name, model in self.models.items()
        }
        lookup_digest = (
            None if self._token_table is None else table_digest(self._token_table)
        )
        return sha256(
            repr(
                [models, lookup_digest, sorted(self.stop_words), self.chunk_size]
            ).encode()
        ).hexdigest()

    def chunk_metrics(self, sections: DataFrame) -> DataFrame:
        """Return the 12 metrics per chunk, with categories as hit counts and model predictions in ``verdicts``."""
        keys = [*_keys(sections), "chunk_id"]
        sums = self._chunk_sums(
            chunk_tokens(tokenize(sections, self.stop_words), self.chunk_size), keys
        )
        predictions = (verdict(self._logits(name)).alias(name) for name in self.models)
        word_count = col("word_count")
        null_metric = lit(None).cast("double")
        scores = [
            col("verdicts")[name]["score"] if name in self.models else null_metric
            for name in MODELS
        ]
        hits = [
            null_metric if self.flags is None else col(category).cast("double")
            for category in CATEGORIES
        ]
        # Tokenization strips punctuation, so a chunk counts as one sentence. Its length includes spaces.
        stats = [
            word_count,
            col("n_chars") / word_count,
            reading_ease(word_count, lit(1), col("n_syllables")),
        ]
        metrics = (
            value.alias(name)
            for name, value in zip(METRICS, [*stats, *scores, *hits], strict=True)
        )
        return sums.withColumn("verdicts", struct(*predictions)).select(
            *keys, *metrics, "verdicts"
        )

    def section_metrics(self, sections: DataFrame) -> DataFrame:
        """Aggregate chunk metrics for each section with at least one token.

        Word length, reading ease and model scores are averaged; categories become shares of the total word count.
        """
        keys = _keys(sections)
        mean_metrics = ("avg_word_length", "reading_ease", *MODEL_SCORES)
        agg_exprs = (
            (avg if metric in mean_metrics else F.sum)(metric).alias(metric)
            for metric in METRICS
        )
        return hits_to_shares(
            self.chunk_metrics(sections).groupBy(*keys).agg(*agg_exprs)
        )

    def model_verdicts(self, sections: DataFrame) -> DataFrame:
        """Return one row per chunk and model, with ``word_count``, the predicted label and probabilities."""
        if not self.models:
            raise ValueError("No tone model was supplied.")
        by_model = map_from_arrays(lit(list(self.models)), array("verdicts.*"))
        keys = [*_keys(sections), "chunk_id", "word_count"]
        predictions = self.chunk_metrics(sections).select(
            *keys, explode(by_model).alias("model_name", "verdict")
        )
        return predictions.select(*keys, "model_name", "verdict.*")

    def _label_columns(self, model_name: str) -> list[str]:
        return [
            f"model{list(self.models).index(model_name)}_{label}" for label in LABELS
        ]

    def _logits(self, model_name: str) -> list[Column]:
        divisor = (
            col("word_count")
            if isinstance(self.models[model_name], DataFrame)
            else lit(1)
        )
        return [col(column) / divisor for column in self._label_columns(model_name)]

    @cached_property
    def _token_table(self) -> DataFrame | None:
        """Lookup table with one row per known token: its ``syllables``, lexicon flags and model weights."""
        tables = [
            model.select("token", *(f"w_{label}" for label in LABELS)).toDF(
                "token", *self._label_columns(name)
            )
            for name, model in self.models.items()
            if isinstance(model, DataFrame)
        ]
        if self.flags is not None:
            tables.append(self.flags.select(col("word").alias("token"), *CATEGORIES))
        if self.syllables is not None:
            tables.append(
                self.syllables.select(lower("word").alias("token"), "syllables")
            )
        if not tables:
            return None
        unioned = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), tables
        )
        merged = unioned.groupBy("token").agg(
            *(expr(f"max({name}) AS {name}") for name in unioned.columns[1:])
        )
        syllable_override = lit(None) if self.syllables is None else col("syllables")
        lookup = merged.withColumn(
            "syllables", coalesce(syllable_override, syllable_count("token"))
        )
        return broadcast_if_small(materialize(lookup))

    def _chunk_sums(self, chunks: DataFrame, keys: list[str]) -> DataFrame:
        """Aggregate word, character and syllable counts, callable-model logits and lookup sums per chunk."""
        logits = {}
        for name, model in self.models.items():
            if not isinstance(model, DataFrame):
                model_logits = model(array_join("tokens", " "))
                logits |= {
                    column: model_logits[i]
                    for i, column in enumerate(self._label_columns(name))
                }

        # Carry callable-model logits through the explode; joining them back would repeat the tokenization.
        tokens = chunks.withColumns(logits).select(
            *keys, *logits, explode_outer("tokens").alias("token")
        )
        syllables, lookup_cols = syllable_count("token"), []
        if self._token_table is not None:
            tokens = tokens.join(self._token_table, "token", "left")
            syllables = coalesce("syllables", syllables)
            lookup_cols = self._token_table.drop("token", "syllables").columns
        return tokens.groupBy(*keys).agg(
            count("*").alias("word_count"),
            (F.sum(length("token") + 1) - 1).alias("n_chars"),
            F.sum(syllables).alias("n_syllables"),
            *(expr(f"max({name}) AS {name}") for name in logits),
            *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in lookup_cols),
        )


def _keys(sections: DataFrame) -> list[str]:
    return [name for name in sections.columns if name != "section_text"]


def signed_tone(predictions: DataFrame) -> DataFrame:
    """Average positive minus negative probability per section and model, weighted by chunk word count."""
    weighted_tone = (col("p_positive") - col("p_negative")) * col("word_count")
    return predictions.groupBy("section_id", "model_name").agg(
        count("*").alias("n_chunks"),
        count_if(col("label") == "negative").alias("negative_chunks"),
        count_if(col("label") == "positive").alias("positive_chunks"),
        (F.sum(weighted_tone) / F.sum("word_count")).alias("tone"),
        F.max("p_negative").alias("peak_negative"),
    )


def label_agreement(chunk_metrics: DataFrame) -> DataFrame:
    """Cross-tabulate the two models' labels by section name, with lexicon shares for each label pair."""
    labels = {f"{model}_label": col("verdicts")[model]["label"] for model in MODELS}
    shares = {
        f"lexicon_{c}": F.sum(c) / F.sum("word_count") for c in ("negative", "positive")
    }
    crosstab = (
        chunk_metrics.withColumns(labels)
        .groupBy("section_name", *labels)
        .agg(
            count("*").alias("n_chunks"),
            *(share.alias(name) for name, share in shares.items()),
        )
    )
    share = col("n_chunks") / F.sum("n_chunks").over(Window.partitionBy("section_name"))
    return crosstab.select(
        "section_name", *labels, "n_chunks", share.alias("share"), *shares
    )
