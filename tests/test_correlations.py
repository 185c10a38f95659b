"""Tests for metric correlations, using pandas as the reference. All values are synthetic."""

import math
from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from filingtone.layout import METRICS
from filingtone.operators.metric_statistics import correlations
from filingtone.operators.results import newest_results
from tests.compare import assert_rows_equal, operator_input_columns, recorded_plans
from tests.samples import NOON

SCHEMA = "cik string, filing_date date, section_name string, " + ", ".join(
    f"{name} double" for name in METRICS
)
DAY = date(2020, 1, 1)


def values(n_rows):
    """Generate metrics with many ties, including one constant column and one that is mostly 0.0 or -0.0."""
    rng = np.random.default_rng(n_rows)
    pdf = pd.DataFrame(
        rng.integers(1, 30, (n_rows, len(METRICS))).astype(float), columns=METRICS
    )
    return pdf.assign(
        positive=0.5, weak_modal=rng.choice([0.0, -0.0, 0.0, 0.1], n_rows)
    )


def expected(section, pdf):
    matrices = [pdf.corr(method) for method in ("pearson", "spearman")]
    return [
        (
            section,
            a,
            b,
            len(pdf),
            *(
                None if math.isnan(matrix[a][b]) else matrix[a][b]
                for matrix in matrices
            ),
        )
        for a, b in combinations(sorted(METRICS), 2)
    ]


@pytest.mark.usefixtures("many_tasks")
def test_ties_share_a_rank_and_incomplete_rows_are_excluded(table):
    pdfs = {"item1": values(200), "item2": values(40), "item7": values(1)}
    rows = [
        (str(n), DAY, name, *metrics)
        for name, pdf in pdfs.items()
        for n, *metrics in pdf.itertuples()
    ]
    rows[:2] = (None, DAY, *rows[0][2:]), ("1", None, *rows[1][2:])
    ones = [1.0] * len(METRICS)
    invalid_rows = [
        (f"odd{x}", DAY, name, x, *ones[1:])
        for x in (None, math.nan, math.inf)
        for name in ("item1", "x")
    ]
    actual_df = correlations(
        table(SCHEMA, *rows, *invalid_rows, ("1", DAY, None, *ones)).repartition(3)
    )
    assert_rows_equal(
        actual_df, [row for name, pdf in pdfs.items() for row in expected(name, pdf)]
    )
    assert correlations(table(SCHEMA)).isEmpty()


def test_ignores_duplicates_and_rows_with_missing_keys(table):
    pdf = values(20)
    header = ",".join(["cik_code", "date", *(f"item1_{name}" for name in METRICS)])
    lines = [
        ",".join(map(str, [n + 1, DAY, *metrics])) for n, *metrics in pdf.itertuples()
    ]
    text = "\n".join([header, *lines, *lines[:5], f",{DAY}" + ",1" * len(METRICS)])
    files_df = table(
        "result_files",
        ("a.csv", NOON, text),
        ("b.csv", NOON, text),
        ("c.csv", NOON, None),
    )
    assert_rows_equal(correlations(newest_results(files_df)), expected("item1", pdf))


def test_ranking_does_not_shuffle_filing_keys(spark, table, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    results_df = table(
        SCHEMA,
        *((str(n), DAY, "item1", *metrics) for n, *metrics in values(20).itertuples()),
    )
    with recorded_plans(spark) as plans:
        correlations(results_df).collect()
    shuffled_cols = set(operator_input_columns("Exchange", plans))
    assert "value" in shuffled_cols and not shuffled_cols & {"cik", "filing_date"}
