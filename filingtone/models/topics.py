"""Topic modelling for one section type with latent Dirichlet allocation (LDA).

Every token is feature-hashed, so no vocabulary is collected or truncated, and every expectation-maximisation
iteration runs over all sections.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    unwrap_udt,
)

from filingtone.models.topic_fit import fit_topics, topic_weights
from filingtone.workspace import materialize_table

ITERATIONS = 40
N_FEATURES = 2**18


def _hash_tokens(tokenized: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=N_FEATURES
    ).transform(tokenized)


def _top_words(corpus: DataFrame, counts: np.ndarray, n_words: int) -> list[str]:
    """Return each topic's most distinctive words, given the feature-by-topic expected ``counts``.

    Words are ranked by their expected count in the topic times their log lift over the whole corpus.
    """
    active_features = np.flatnonzero(counts.sum(axis=1))
    topic_probs = counts[active_features] / counts[active_features].sum(
        axis=1, keepdims=True
    )
    relevance = topic_probs * np.log(
        np.maximum(topic_probs, np.finfo(float).tiny)
        / (counts.sum(axis=0) / counts.sum())
    )
    feature_scores = corpus.sparkSession.createDataFrame(
        pa.table({"feature": active_features, "typical": list(relevance)})
    )

    word_counts = (
        corpus.select(explode("tokens").alias("token")).groupBy("token").count()
    )
    feature_index = unwrap_udt("features")["indices"][0]
    hashed = _hash_tokens(word_counts.withColumn("tokens", array("token"))).withColumn(
        "feature", feature_index
    )
    # Safe to broadcast: at most N_FEATURES rows, each with one score per topic.
    scored = hashed.join(broadcast(feature_scores), "feature")
    rank_window = Window.partitionBy("topic").orderBy(
        desc(col("count") * col("weight")), "token"
    )
    exploded = scored.select(
        "token", "count", posexplode("typical").alias("topic", "weight")
    )
    top_words = exploded.select(
        "topic", row_number().over(rank_window).alias("place"), "token"
    ).filter(f"place <= {n_words}")
    rows = sorted(top_words.collect())
    return [
        " ".join(row.token for row in rows if row.topic == topic)
        for topic in range(counts.shape[1])
    ]


def fit_topic_mixtures(
    tokenized: DataFrame, n_topics: int = 10, n_words: int = 8, seed: int = 1
) -> DataFrame:
    """Return one row per section and ``topic``, with the topic's ``weight`` in the section and its ``top_words``.

    A section's weights sum to 1. An empty corpus has no topics and returns no rows.
    """
    keys = tokenized.drop("tokens").columns
    corpus = materialize_table(tokenized)
    if corpus.isEmpty():
        return corpus.select(*keys).withColumns(
            {"topic": lit(0), "weight": lit(0.0), "top_words": lit("")}
        )

    vectors = _hash_tokens(corpus).drop("tokens")
    counts = fit_topics(vectors, n_topics, N_FEATURES, ITERATIONS, seed)
    labels = _top_words(corpus, counts, n_words)
    weights = posexplode_outer(topic_weights(corpus.sparkSession, counts)).alias(
        "topic", "weight"
    )
    return vectors.select(*keys, weights).withColumn(
        "top_words", lit(labels)[col("topic")]
    )
