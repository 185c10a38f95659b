"""Train, save and load the document quality classifier, and score a corpus without a shuffle."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from filingtone.functions.cells import named
from filingtone.llm.documents import (
    document_id,
    select_id_and_text,
    limit_arrow_batch_size,
    text_bytes,
)
from filingtone.llm.quality.statistics import STATISTICS, document_statistics
from filingtone.llm.quality.trees import BoostingParams, Forest, fit_boosted_trees
from filingtone.sources.tables import create_small_table
from filingtone.workspace import materialize_table

THRESHOLD = 0.5

_TREES_SCHEMA = (
    "tree int, features array<string>, thresholds array<double>, leaves array<double>"
)


def _statistics(text: Column) -> Column:
    @arrow_udf("array<float>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        offsets = len(STATISTICS) * np.arange(len(texts) + 1)
        return pa.ListArray.from_arrays(offsets, document_statistics(texts).ravel())

    return compute_statistics(text)


def extract_document_features(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id`` and the classifier's features for each row. Null or empty texts get all-zero features."""
    features_df = select_id_and_text(docs, id_col, text_col).select(
        "doc_id", _statistics(col("text")).alias("row")
    )
    return features_df.select(
        "doc_id", *(col("row")[i].alias(name) for i, name in enumerate(STATISTICS))
    )


@dataclass(frozen=True)
class QualityModel:
    """Scores documents without a shuffle. The trees, bounded in size by ``BoostingParams``, ship in the task closure.

    Null text is treated as empty and scored with all-zero features; long text is not truncated.
    The score depends only on the text, so duplicate rows get the same score and rows with null ids are kept. Extra
    columns are ignored, and an empty input returns no rows.
    """

    forest: Forest

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "quality",
        max_examples: int = 50_000,
        params: BoostingParams | None = None,
    ) -> "QualityModel":
        """Train on at most ``max_examples`` labelled documents, sampled by smallest id hash.

        Features are extracted map-side, so only 100 bytes per document are collected for training. Labels other than
        0 and 1, labels with null ids and labels with no matching document are ignored; conflicting labels resolve to
        0. Duplicate ids keep the text whose feature vector sorts first. With no labels, every document scores 0.5.
        """
        label = named(label_col).try_cast("int").alias("label")
        valid_labels = labels.select(document_id(id_col), label).filter(
            "label IN (0, 1)"
        )
        valid_labels = valid_labels.groupBy("doc_id").agg(F.min("label").alias("label"))
        matched_labels = valid_labels.join(
            docs.select(document_id(id_col)).distinct(), "doc_id"
        )
        sampled_labels = materialize_table(
            matched_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
        )

        labelled_docs = select_id_and_text(docs, id_col, text_col).join(
            broadcast(sampled_labels), "doc_id"
        )
        features_df = labelled_docs.select(
            "doc_id", "label", _statistics(col("text")).alias("row")
        )
        examples = (
            features_df.groupBy("doc_id", "label")
            .agg(F.min("row").alias("row"))
            .toArrow()
            .sort_by("doc_id")
        )
        feature_matrix = (
            examples["row"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(STATISTICS))
        )
        return cls(
            fit_boosted_trees(
                feature_matrix, examples["label"].to_numpy(), params or BoostingParams()
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees to a new Parquet table, storing features by name."""
        feature_names = np.array(STATISTICS)[self.forest.features]
        trees = zip(
            feature_names.tolist(),
            self.forest.thresholds.tolist(),
            self.forest.leaves.tolist(),
            strict=True,
        )
        create_small_table(
            spark, [(i, *tree) for i, tree in enumerate(trees)], _TREES_SCHEMA
        ).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by ``save``."""
        _, feature_names, thresholds, leaves = zip(
            *sorted(spark.read.schema(_TREES_SCHEMA).parquet(path).collect()),
            strict=True,
        )
        features = [list(map(STATISTICS.index, names)) for names in feature_names]
        return cls(Forest(*map(np.array, (features, thresholds, leaves))))

    def _score(self, text: Column) -> Column:
        forest = self.forest

        @arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            return pa.array(forest.probabilities(document_statistics(texts)))

        return predict_quality(text)

    def score(
        self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``doc_id`` and ``score``, the predicted probability of good quality, for each row."""
        return select_id_and_text(docs, id_col, text_col).select(
            "doc_id", self._score(col("text")).alias("score")
        )

    def drop_junk(
        self, docs: DataFrame, *, text_col: str = "text", threshold: float = THRESHOLD
    ) -> DataFrame:
        """Filter ``docs`` to the rows that score at least ``threshold``, leaving those rows unchanged."""
        limit_arrow_batch_size(docs.sparkSession)
        return docs.filter(self._score(text_bytes(text_col)) >= threshold)
