"""Fixtures for the corpus operators."""

import tracemalloc
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from filingtone.llm.shards import FAN_OUT_SETTING

# Column names the operators use internally, added to test inputs to expose name collisions.
CLASHING_NAMES = (
    "row",
    "key",
    "kept",
    "keep_id",
    "rank",
    "proof",
    "text_hash",
    "fingerprint",
    "component_id",
    "root",
    "score",
    "label",
    "toxic",
    "spans",
    "findings",
    "earlier",
    "digest",
    "block",
    "shard",
    "ids",
    "host",
    "path",
    "rule",
    "verdict",
    "template",
    "part",
    "position",
    "_word",
    "_chosen",
    "_key",
    "a.b",
)


@pytest.fixture(scope="session")
def documents(table: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Return a factory for ``(doc_id, text)`` DataFrames with an extra column for each of ``CLASHING_NAMES``."""
    return lambda *rows: with_clashing_columns(table("doc_id long, text string", *rows))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )


def measure_peak_memory_mb[T](func: Callable[[], T]) -> tuple[T, float]:
    """Call ``func`` and return its result and its peak Python and NumPy memory usage in MB."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


@pytest.fixture(scope="session")
def corpus_dir(samples: str) -> str:
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def corpus_rows(spark: SparkSession, corpus_dir: str) -> list[tuple[int, str]]:
    return sorted(
        map(
            tuple,
            spark.read.parquet(f"{corpus_dir}/documents.parquet")
            .select("doc_id", "text")
            .collect(),
        )
    )


@pytest.fixture
def relays(setting: Callable[[str, object], None]) -> None:
    """Limit fan-out to three shards per sender so entries are routed through relays, as in a very large corpus."""
    setting(FAN_OUT_SETTING, 3)
