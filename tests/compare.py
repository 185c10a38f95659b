"""Helpers for comparing Spark results with DuckDB results and expected rows."""

import csv
import math
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from itertools import takewhile
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')")
    return connection


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple] | DataFrame) -> None:
    """Assert that the rows match in any order, including duplicates, with a float tolerance of 1e-9."""
    actual_rows = _sort_rows(actual.collect())
    expected_rows = _sort_rows(
        expected.collect() if isinstance(expected, DataFrame) else expected
    )
    for got, want in zip(actual_rows, expected_rows, strict=False):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"got {got}, expected {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the result of running ``sql`` in DuckDB."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        columns = [
            (name, _DUCKDB_TYPES.get(dtype, dtype.upper()))
            for name, dtype in actual.dtypes
        ]
        assert columns == list(
            zip(expected.columns, map(str, expected.types), strict=True)
        )
        assert_rows_equal(actual, expected.fetchall())


def csv_rows(folder: Path) -> list[dict[str, str]]:
    """Read all CSV files under ``folder`` independently of Spark and return the sorted records."""
    rows = []
    for path in folder.rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return sorted(rows, key=lambda row: list(row.values()))


def physical_plan(df: DataFrame) -> str:
    """Return the output of ``df.explain()``."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def count_files_read(df: DataFrame, column: str) -> int:
    """Run the query and sum Spark's ``numFiles`` metric over the scans that read ``column``."""

    def count_files(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_files(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_files(node.plan())
        if (
            node.getClass().getSimpleName() == "FileSourceScanExec"
            and column in node.requiredSchema().fieldNames()
        ):
            return node.metrics().apply("numFiles").value()
        return sum(
            count_files(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return count_files(df._jdf.queryExecution().executedPlan())


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of each query run inside the block."""

    def list_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            spark._jsparkSession.sharedState().statusStore().executionsList().reverse()
        )

    before, plans = list_executions(), []
    last_id = -1 if before.isEmpty() else before.head().executionId()
    yield plans
    after = list_executions()
    newest_first = (after.apply(i) for i in range(after.size()))
    plans += [
        run.physicalPlanDescription()
        for run in takewhile(lambda run: run.executionId() > last_id, newest_first)
    ]


def shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the session so far."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()


def operator_input_columns(operator: str, plans: Iterable[str]) -> list[str]:
    """Return the input column names of each ``operator`` node, such as ``Exchange``, in the recorded plans."""
    inputs = (
        match
        for plan in plans
        for match in set(re.findall(rf"\) {operator}\nInput \[\d+\]: (.*)", plan))
    )
    return [name for match in inputs for name in re.findall(r"(\w+)#\d+", match)]


def sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return a pandas DataFrame."""
    with connect(data_dir) as connection:
        result = connection.sql(sql)
        return pd.DataFrame(result.fetchall(), columns=result.columns)


def area_under_curve(pdf: pd.DataFrame) -> float:
    """Compute the ROC AUC of ``risk`` as a predictor of ``failed`` by pairwise comparison."""
    margins = (
        pdf.risk[pdf.failed].to_numpy()[:, None] - pdf.risk[~pdf.failed].to_numpy()
    )
    return (margins > 0).mean() + (margins == 0).mean() / 2
