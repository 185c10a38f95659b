"""Reshape the vendor's wide export (one column per metric and year) into long and company-year tables."""

import re
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, inline, posexplode

from filingtone.functions.arrays import collection_literal
from filingtone.functions.cells import amount, named, quoted
from filingtone.layout import COMPANY_IDS
from filingtone.operators.companies import with_valid_cik

ID_COLUMNS = ("row_id", "cik_extracted", *COMPANY_IDS)

_YEAR_PATTERN = re.compile("[0-9]{4}")


class Variable(NamedTuple):
    """A value column of the export, with the year and metric parsed from its name."""

    name: str
    year: int | None
    metric: str


def parse_variable(name: str) -> Variable:
    """Parse a column name into a year (the first four-digit match) and a metric (the name with all matches removed)."""
    years = _YEAR_PATTERN.findall(name)
    return Variable(
        name,
        int(years[0]) if years else None,
        _YEAR_PATTERN.sub("", name).strip("_ \t\r\n"),
    )


def parse_variables(export: DataFrame) -> list[Variable]:
    """Parse the export's value column names, preserving column order."""
    missing = [name for name in ID_COLUMNS if name not in export.columns]
    if missing:
        raise ValueError(f"The export lacks the id columns {missing}.")
    return [
        parse_variable(name)
        for name in export.columns
        if name not in (*ID_COLUMNS, "cik")
    ]


def melt(export: DataFrame) -> DataFrame:
    """Unpivot each export row with a valid CIK into one row per value column, with its string and numeric values."""
    columns = parse_variables(export)
    cells = array(*(named(column.name).cast("string") for column in columns))
    unpivoted = with_valid_cik(export).select(
        "row_id", "cik", posexplode(cells).alias("place", "cell")
    )

    def lookup_by_position(values: list, data_type: str) -> Column:
        return collection_literal(values, f"array<{data_type}>")[col("place")]

    return unpivoted.select(
        "row_id",
        lookup_by_position([column.name for column in columns], "string").alias(
            "variable"
        ),
        "cik",
        lookup_by_position([column.year for column in columns], "int").alias("year"),
        lookup_by_position([column.metric for column in columns], "string").alias(
            "data_type"
        ),
        "cell",
        amount(col("cell")).alias("amount"),
    )


def pivot_metrics_by_year(
    export: DataFrame,
    keys: Sequence[str],
    parse_cell: Callable[[Column], Column] = lambda cell: cell,
    include_metrics: Collection[str] | None = None,
) -> DataFrame:
    """Reshape to one row per key and year with data, and one column per metric (or those in ``include_metrics``).

    Each metric takes the first non-null value, ordered by column position and then by ``row_id``.
    Rows are aggregated in wide format, so one row per key is shuffled instead of one per cell.
    """
    year_columns = [
        c
        for c in parse_variables(export)
        if c.year is not None
        and (include_metrics is None or c.metric in include_metrics)
    ]
    if not year_columns:
        raise ValueError("No column of the export has a year in its name.")
    parsed = export.select(
        *keys,
        "row_id",
        *(parse_cell(named(c.name)).alias(c.name) for c in year_columns),
    )
    cells = {column: quoted(column.name) for column in year_columns}
    # min_by ignores rows whose ordering value is null.
    first_values = (
        expr(f"min_by({cell}, if({cell} IS NULL, NULL, row_id)) AS {cell}")
        for cell in cells.values()
    )
    merged = parsed.groupBy(*keys).agg(*first_values)
    metrics = list(dict.fromkeys(column.metric for column in year_columns))

    def build_year_struct(year: int) -> Column:
        sources = {
            m: [cell for c, cell in cells.items() if (c.year, c.metric) == (year, m)]
            for m in metrics
        }
        values = (
            f"coalesce({', '.join([*names, 'NULL'])}) AS {quoted(m)}"
            for m, names in sources.items()
        )
        return expr(f"struct({year} AS year, {', '.join(values)})")

    by_year = merged.select(
        *keys,
        inline(array(*map(build_year_struct, sorted({c.year for c in year_columns})))),
    )
    return by_year.filter(coalesce(*map(named, metrics)).isNotNull())


def financial_panel(export: DataFrame) -> DataFrame:
    """Reshape the export into a company-year panel of raw values, dropping rows with a missing ID."""
    return pivot_metrics_by_year(
        with_valid_cik(export).dropna(subset=list(COMPANY_IDS)), ["cik", *COMPANY_IDS]
    )


def delivered_figures(export: DataFrame) -> DataFrame:
    """Return the export's numeric values per ``cik`` and ``fiscal_year``, treating markers such as ``n.d.`` as null."""
    return pivot_metrics_by_year(
        with_valid_cik(export), ["cik"], amount
    ).withColumnRenamed("year", "fiscal_year")
