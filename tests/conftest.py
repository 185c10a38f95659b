"""Fixtures. ``TEST_DATA_DIR`` names the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from filingtone.layout import CATEGORIES
from filingtone.operators.lexicon import category_flags
from filingtone.operators.scoring import Scorer, load_weight_models
from filingtone.session import SETTINGS
from filingtone.sources.tables import SCHEMAS, create_small_table
from tests.odd_rows import write_with_edge_cases


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        **SETTINGS,
        "spark.driver.memory": "4g",
        # The tests run many short queries, for which the optimizing JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("workspace")))
    return session


@pytest.fixture(scope="session")
def samples() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(samples: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a folder containing the sf0.01 sample tables, each extended with handwritten edge-case rows."""
    folder = tmp_path_factory.mktemp("tables")
    write_with_edge_cases(f"{samples}/sf0.01", folder)
    return str(folder)


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema (or input table name) and rows."""
    return lambda schema, *rows: create_small_table(
        spark, rows, SCHEMAS.get(schema, schema)
    )


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark configs for one test. Teardown resets them to their defaults."""
    overridden_keys = []

    def set_conf(key: str, value: object) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def many_tasks(setting: Callable[[str, object], None]) -> None:
    """Disable AQE coalescing so small shuffles keep eight partitions and groups span several, as they do at scale."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture(scope="session")
def flags(table: Callable[..., DataFrame]) -> DataFrame:
    # Synthetic lexicon.
    categories = {
        "STRONG": ["positive"],
        "IMPROVE": ["positive"],
        "LOSS": ["negative"],
        "LITIGATION": ["negative", "litigious"],
        "MAY": ["uncertainty", "weak_modal"],
        "COULD": ["uncertainty", "weak_modal"],
        "WILL": ["strong_modal"],
        "REVENUE": [],
    }
    rows = [
        (word, *(2009 if c in labels else 0 for c in CATEGORIES))
        for word, labels in categories.items()
    ]
    return category_flags(table("tone_lexicon", *rows))


@pytest.fixture(scope="session")
def scorer(table: Callable[..., DataFrame], flags: DataFrame) -> Scorer:
    weights = table(
        "tone_weights",
        ("finbert", "loss", 2.0, 0.0, -1.0),
        ("polarity", "strong", 0.0, 1.0, 3.0),
    )
    return Scorer(flags, load_weight_models(weights))
