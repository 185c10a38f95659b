"""Toxicity scoring with a subword classifier trained on a bounded sample of labelled documents."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from filingtone.functions.cells import named
from filingtone.llm.documents import (
    document_id,
    fetch_texts,
    select_id_and_text,
    limit_arrow_batch_size,
    sample_ids,
    text_bytes,
)
from filingtone.llm.subwords import BucketWeights, SubwordClassifier
from filingtone.workspace import materialize_table

THRESHOLD = 0.3

_WEIGHTS_SCHEMA = "buckets array<int>, values array<float>, bias double"


def _weights_to_row(weights: BucketWeights) -> pa.Table:
    return pa.table({name: [value] for name, value in weights._asdict().items()})


def _weights_from_row(row: pa.Table) -> BucketWeights:
    """Deserialise weights from a single-row table. An empty table gives weights that score every text as 0."""
    if not row.num_rows:
        return BucketWeights(np.empty(0, np.int32), np.empty(0, np.float32), -np.inf)
    buckets, values, bias = (column[0] for column in row.columns)
    return BucketWeights(
        buckets.values.to_numpy(), values.values.to_numpy(), bias.as_py()
    )


def _train(
    sample_df: DataFrame, toxic_ids: set[int], class_priors: np.ndarray
) -> BucketWeights:
    """Fit the classifier on an executor, which has more spare memory, and collect only the scoring weights."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Deduplicate by text so the model doesn't overfit to incidental words in repeated documents.
        rows = (row for batch in batches for row in batch.to_pylist())
        examples = dict(
            sorted((row["text"], int(row["doc_id"] in toxic_ids)) for row in rows)
        )
        if len(set(examples.values())) == 2:
            model = SubwordClassifier.fit(
                list(examples), np.array(list(examples.values())), class_priors
            )
            yield from _weights_to_row(model.leanings()).to_batches()

    return _weights_from_row(
        sample_df.coalesce(1).mapInArrow(train_partition, _WEIGHTS_SCHEMA).toArrow()
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Scores documents without a shuffle by broadcasting the classifier weights (at most 34 MB).

    Null or empty texts get the model's lowest score, and long texts are averaged over their full length. A row's
    score depends only on its text, not its id. Empty input produces no rows.
    """

    leanings: BucketWeights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "toxic",
        examples_per_class: int = 4000,
        max_sample_bytes: int = 32 << 20,
    ) -> "ToxicityModel":
        """Train on at most ``examples_per_class`` untruncated texts per class and ``max_sample_bytes`` in total.

        Classes are reweighted to match their proportions among all labelled documents. Labels other than 0 and 1,
        and labels with a null or unmatched id, are ignored; a document with both labels counts as toxic. If either
        class is missing, no classifier is trained and every text scores 0.
        """
        texts = select_id_and_text(docs, id_col, text_col)
        label = named(label_col).try_cast("int").alias("label")
        labels_df = labels.select(document_id(id_col), label).filter("label IN (0, 1)")
        labels_df = labels_df.groupBy("doc_id").agg(F.max("label").alias("label"))
        labels_df = materialize_table(
            labels_df.join(docs.select(document_id(id_col)).distinct(), "doc_id")
        )
        class_counts = dict(labels_df.groupBy("label").count().collect())

        clean_ids, toxic_ids = (
            sample_ids(labels_df.filter(col("label") == value), examples_per_class)
            for value in (0, 1)
        )
        interleaved_ids = [
            doc_id
            for doc_id in chain.from_iterable(zip_longest(toxic_ids, clean_ids))
            if doc_id is not None
        ]
        class_priors = np.array([class_counts.get(value, 0) for value in (0, 1)]) / max(
            1, sum(class_counts.values())
        )
        return cls(
            _train(
                fetch_texts(texts, interleaved_ids, max_sample_bytes),
                set(toxic_ids),
                class_priors,
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet table so that other corpora can be scored without retraining."""
        spark.createDataFrame(
            _weights_to_row(self.leanings), _WEIGHTS_SCHEMA
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by ``save``."""
        weights_table = (
            spark.read.schema(_WEIGHTS_SCHEMA).parquet(path).dropna().limit(2).toArrow()
        )
        if weights_table.num_rows != 1:
            raise ValueError(f"{path} doesn't hold one toxicity model.")
        return cls(_weights_from_row(weights_table))

    def _score(self, docs: DataFrame, text: Column) -> Column:
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(
            tuple(self.leanings)
        )

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            text_batches = ((text.as_py() for text in batch) for batch in batches)
            return map(
                pa.array,
                BucketWeights(*broadcast_weights.value).probabilities(text_batches),
            )

        return toxicity(text)

    def score(
        self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``doc_id`` and ``score`` (the toxicity probability) for each row. Other columns are ignored."""
        return select_id_and_text(docs, id_col, text_col).select(
            "doc_id", self._score(docs, col("text")).alias("score")
        )

    def drop_toxic(
        self, docs: DataFrame, *, text_col: str = "text", threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
        limit_arrow_batch_size(docs.sparkSession)
        return docs.filter(self._score(docs, text_bytes(text_col)) < threshold)
