"""Full-scan type inference for string columns, and column profiling for typed tables.

Both explode rows into cells and aggregate by column position, so the query plan doesn't grow with the table's width.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, when
from pyspark.sql.types import DataType, DoubleType, LongType, NumericType, StringType

from filingtone.functions.cells import is_finite, quoted
from filingtone.sources.tables import create_small_table

# Ordered from narrowest to widest: each type can hold the values of those before it.
_CANDIDATE_TYPES = (LongType(), DoubleType(), StringType())
_INTEGER_PATTERN = r"^ *+[+-]?\d++ *+\z"
_DECIMAL_PATTERN = (
    r"^ *+(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|-?Infinity) *+\z"
)


def _narrowest_type(cell: Column) -> Column:
    is_integer = cell.rlike(_INTEGER_PATTERN) & cell.try_cast("long").isNotNull()
    return when(is_integer, 0).when(cell.rlike(_DECIMAL_PATTERN), 1).otherwise(2)


def infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, DataType]:
    """Infer the narrowest of bigint, double and string that fits all non-empty values of each column.

    Surrounding spaces are ignored. A code like ``0610`` is inferred as bigint, and a single ``n.d.`` widens its
    column to string. Dates and empty columns are strings.
    """
    cells = df.selectExpr(
        f"posexplode(cast(array({', '.join(map(quoted, columns))}) AS array<string>))"
    )
    type_indices = dict(
        cells.filter("col <> ''")
        .groupBy("pos")
        .agg(F.max(_narrowest_type(col("col"))))
        .collect()
    )
    return {
        name: _CANDIDATE_TYPES[type_indices.get(pos, -1)]
        for pos, name in enumerate(columns)
    }


def describe_columns(df: DataFrame) -> DataFrame:
    """Profile each column: its type, non-null and null counts, and the min, max and mean of its finite numbers."""

    def build_cell_sql(name: str, data_type: DataType) -> str:
        number_sql = quoted(name) if isinstance(data_type, NumericType) else "NULL"
        return (
            f"struct({quoted(name)} IS NULL AS is_null, double({number_sql}) AS number)"
        )

    cells = df.selectExpr(
        f"posexplode(array({', '.join(build_cell_sql(f.name, f.dataType) for f in df.schema)}))"
    )
    finite_value = when(is_finite(col("col.number")), col("col.number"))
    stats = cells.groupBy("pos").agg(
        count_if(~col("col.is_null")).alias("n_values"),
        count_if("col.is_null").alias("n_null"),
        F.min(finite_value).alias("lowest"),
        F.max(finite_value).alias("highest"),
        avg(finite_value).alias("mean"),
    )
    fields = [
        (pos, field.name, field.dataType.simpleString())
        for pos, field in enumerate(df.schema)
    ]
    columns = create_small_table(
        df.sparkSession, fields, "pos int, column_name string, data_type string"
    )
    return (
        columns.join(stats, "pos", "left").drop("pos").fillna(0, ["n_values", "n_null"])
    )
