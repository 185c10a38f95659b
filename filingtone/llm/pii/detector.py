"""Single-pass PII detection and redaction over a corpus."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from filingtone.functions.cells import named
from filingtone.llm.documents import (
    document_id,
    fetch_texts,
    select_id_and_text,
    sample_ids,
    text_bytes,
)
from filingtone.llm.pii.examples import bootstrap_examples
from filingtone.llm.pii.selection import SpanSelector

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, strict: boolean, probability: double>>"


@dataclass(frozen=True)
class PiiDetector:
    """Applies a ``SpanSelector`` map-side. The selector is about 50 KB and is serialised with the tasks.

    Null or empty text has no spans, and long texts are scanned in full. Each row's result depends only on its text,
    not its ID. Empty input returns no rows.
    """

    selector: SpanSelector

    @classmethod
    def bootstrap(
        cls,
        docs: DataFrame,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
        sample_documents: int = 1000,
        max_sample_bytes: int = 4 << 20,
        n_mentions: int = 10_000,
        precision: float = 0.98,
    ) -> "PiiDetector":
        """Train without annotations, using ``bootstrap_examples`` on a size-limited sample, which may be empty."""
        doc_ids = sample_ids(docs.select(document_id(id_col)), sample_documents)
        sample = fetch_texts(
            select_id_and_text(docs, id_col, text_col), doc_ids, max_sample_bytes
        )
        texts = [text.decode(errors="replace") for _, text in sorted(sample.collect())]
        return cls(SpanSelector.fit(bootstrap_examples(texts, n_mentions), precision))

    def find(
        self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``doc_id`` and PII ``spans`` for each row, with code point offsets. Other columns are ignored."""
        selector = self.selector
        spans_type = DataType.fromDDL(_SPANS_SCHEMA)

        @arrow_udf(spans_type)
        def find(texts: pa.Array) -> pa.Array:
            spans_per_text = (
                selector.spans(text.as_py().decode(errors="replace")).items()
                for text in texts
            )
            rows = [
                [
                    (*span, probability is None, probability)
                    for span, probability in spans
                ]
                for spans in spans_per_text
            ]
            return pa.array(rows, to_arrow_type(spans_type))

        return select_id_and_text(docs, id_col, text_col).select(
            "doc_id", find("text").alias("spans")
        )

    def redact(self, docs: DataFrame, *, text_col: str = "text") -> DataFrame:
        """Replace each PII span with its kind, e.g. ``[EMAIL]``. Null texts and other columns are unchanged."""
        selector = self.selector

        @arrow_udf("string")
        def redact(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    selector.redacted(text.as_py().decode(errors="replace"))
                    for text in texts
                ],
                pa.string(),
            )

        return docs.withColumn(
            text_col, when(named(text_col).isNotNull(), redact(text_bytes(text_col)))
        )
