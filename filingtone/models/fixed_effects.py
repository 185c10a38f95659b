"""Two-way fixed effects model that decomposes negative tone into a company effect, a year effect and a residual.

The least-squares fit is exact and non-iterative. Company effects, of which there may be millions, are eliminated
by demeaning within each company. That leaves one normal equation per section and calendar year; Spark aggregates
their coefficients, and only that small system is solved on the driver.
"""

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    struct,
)

from filingtone.functions.cells import is_finite
from filingtone.operators.results import SECTION_RESULT_KEYS
from filingtone.sources.tables import create_small_table
from filingtone.workspace import materialize

_SERIES_KEYS = ["section_name", "cik"]


def _build_normal_equations(company_year_df: DataFrame) -> list[Row]:
    """Collect the matrix entry for each section and pair of years. Diagonal entries also hold the right-hand side."""
    companies = company_year_df.groupBy(*_SERIES_KEYS).agg(
        collect_list(struct("year", "n", "total")).alias("years"),
        F.sum("n").alias("n"),
        (F.sum("total") / F.sum("n")).alias("mean"),
    )
    row, column = col("row"), col("column")
    on_diagonal = (row["year"] == column["year"]).cast("int")
    return (
        companies.withColumn("row", explode("years"))
        .withColumn("column", explode("years"))
        .groupBy(
            "section_name",
            row["year"].alias("year"),
            column["year"].alias("other_year"),
        )
        .agg(
            F.sum(row["n"] * (on_diagonal - column["n"] / col("n"))).alias(
                "coefficient"
            ),
            F.sum(on_diagonal * (row["total"] - row["n"] * col("mean"))).alias(
                "target"
            ),
        )
        .collect()
    )


def _solve_year_effects(equations: list[Row]) -> dict[int, float]:
    """Return the minimum-norm solution for one section's year effects, which are identified only up to constants."""
    year_index = {
        year: i for i, year in enumerate(sorted({entry.year for entry in equations}))
    }
    matrix = np.zeros((len(year_index), len(year_index)))
    targets = np.zeros(len(year_index))
    for entry in equations:
        matrix[year_index[entry.year], year_index[entry.other_year]] = entry.coefficient
        targets[year_index[entry.year]] += entry.target
    return dict(
        zip(
            year_index,
            np.linalg.lstsq(matrix, targets, rcond=1e-11)[0].tolist(),
            strict=True,
        )
    )


def tone_residuals(results: DataFrame) -> DataFrame:
    """Return each section's ``negative`` share, fitted value (``expected``) and residual (``abnormal``)."""
    valid_df = results.filter(is_finite(col("negative")))
    panel_df = materialize(
        valid_df.select(
            *SECTION_RESULT_KEYS, F.year("filing_date").alias("year"), "negative"
        )
    )
    company_year_df = panel_df.groupBy(*_SERIES_KEYS, "year").agg(
        count("*").alias("n"), F.sum("negative").alias("total")
    )

    equations_by_section = defaultdict(list)
    for entry in _build_normal_equations(company_year_df):
        equations_by_section[entry.section_name].append(entry)
    effect_rows = [
        (name, *effect)
        for name, equations in equations_by_section.items()
        for effect in _solve_year_effects(equations).items()
    ]
    year_effects = create_small_table(
        results.sparkSession, effect_rows, "section_name string, year int, mood double"
    )

    joined_df = panel_df.join(broadcast(year_effects), ["section_name", "year"])
    company_effects = joined_df.groupBy(*_SERIES_KEYS).agg(
        avg(col("negative") - col("mood")).alias("habit")
    )
    expected = col("habit") + col("mood")
    return joined_df.join(company_effects, _SERIES_KEYS).select(
        *SECTION_RESULT_KEYS,
        "negative",
        expected.alias("expected"),
        (col("negative") - expected).alias("abnormal")
    )
