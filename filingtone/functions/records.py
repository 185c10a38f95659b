"""CSV record parsing. A cell is quoted only if it starts with a quote; embedded quotes are escaped by doubling."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    get,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    transform,
    when,
)

QUOTED_CELL = '"(?:[^"]++|"")*+"'


def split_cells(record: Column) -> Column:
    """Split a record into cells. Quoted cells may contain commas, line breaks and escaped quotes."""

    def unquote(cell: Column) -> Column:
        unescaped = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
        return when(cell.rlike(rf"^{QUOTED_CELL}\z"), unescaped).otherwise(cell)

    raw_cells = regexp_extract_all(
        concat(record, lit(",")), lit(f"({QUOTED_CELL}|[^,]*+),"), 1
    )
    return when(record.contains('"'), transform(raw_cells, unquote)).otherwise(
        split(record, ",")
    )


def cell_at(record: Column, index: Column) -> Column:
    """Return the cell at ``index`` (empty or null if out of range). Avoids splitting records without quotes."""
    prefix = call_function(
        "substring_index", concat(record, lit(",")), lit(","), index + 1
    )
    unquoted_cell = substring_index(prefix, ",", -1)
    return when(record.contains('"'), get(split_cells(record), index)).otherwise(
        unquoted_cell
    )


def _strip_quoted_cells(record: Column) -> Column:
    stripped = regexp_replace(record, f"(?<![^,]){QUOTED_CELL}(?![^,])", "")
    return when(record.contains('"'), stripped).otherwise(record)


def has_unclosed_quote(record: Column) -> Column:
    """Check whether any cell has an opening quote without a matching closing quote at its end."""
    return record.contains('"') & concat(
        lit(","), _strip_quoted_cells(record)
    ).contains(',"')


def has_unquoted_carriage_return(record: Column) -> Column:
    """Check whether the record contains a carriage return outside quoted cells."""
    return _strip_quoted_cells(record).contains("\r")


def cell_count(record: Column) -> Column:
    """Count the cells in a record, returning null if it has an unclosed quote."""
    stripped = _strip_quoted_cells(record)
    return when(
        ~has_unclosed_quote(record),
        octet_length(stripped) - octet_length(replace(stripped, lit(","))) + 1,
    )
