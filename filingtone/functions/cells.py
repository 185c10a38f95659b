"""Strict parsers for string cells. Invalid values return null instead of raising or being coerced."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    get,
    regexp_extract,
    regexp_replace,
    when,
)
from pyspark.sql.types import DataType, DateType, DoubleType, IntegralType, StringType

_AMOUNT = r"^ *-?\d+(\.\d+)? *\z"
_WHOLE_NUMBER = r"^ *([+-]?\d+)(\.0*)? *\z"
_FLOAT = r"^ *[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity)) *\z"
_ISO_DATE = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_COMPACT_DATE = r"^(\d{4})(\d\d)(\d\d)\z"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. The name may contain dots, commas or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return col(quoted(name))


def blank_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return get(array_remove(array(text), ""), 0)


def is_finite(value: Column) -> Column:
    """Return true for finite values, false for NaN and infinity, and null for null."""
    return F.abs(value) < float("inf")


def all_finite(columns: Iterable[str]) -> Column:
    """Check whether all the given columns are finite."""
    return reduce(and_, (is_finite(col(name)) for name in columns))


def amount(cell: Column) -> Column:
    """Parse a vendor amount: digits with an optional minus sign and fraction. Markers like ``n.d.`` become null."""
    return when(cell.rlike(_AMOUNT), cell.try_cast("double"))


def iso_date(cell: Column) -> Column:
    """Parse a ``yyyy-mm-dd`` date, returning null if invalid."""
    return when(cell.rlike(_ISO_DATE), cell.try_cast("date"))


def compact_date(cell: Column) -> Column:
    """Parse a ``yyyymmdd`` date, returning null if invalid."""
    return when(
        cell.rlike(_COMPACT_DATE),
        iso_date(regexp_replace(cell, _COMPACT_DATE, "$1-$2-$3")),
    )


def cast_cell(cell: Column, data_type: DataType) -> Column:
    """Cast a CSV cell to ``data_type``. Integers may have a trailing ``.0``, which is common in exports."""
    if isinstance(data_type, StringType):
        return cell
    if isinstance(data_type, IntegralType):
        return regexp_extract(cell, _WHOLE_NUMBER, 1).try_cast(data_type)
    if isinstance(data_type, DoubleType):
        return when(cell.rlike(_FLOAT), cell.try_cast(data_type))
    if isinstance(data_type, DateType):
        return iso_date(cell)
    return cell.try_cast(data_type)
