"""Lossless CSV I/O: quotes are escaped by doubling, and surrounding whitespace and line breaks are preserved."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, from_csv, inline, when
from pyspark.sql.types import LongType, StringType, StructField, StructType

from filingtone.functions.cells import quoted, cast_cell
from filingtone.functions.records import has_unclosed_quote, split_cells
from filingtone.operators.column_types import infer_types
from filingtone.operators.ordered import with_row_numbers
from filingtone.sources.csv_scan import CsvScan
from filingtone.sources.filesystem import require_replaceable
from filingtone.sources.landed import Landed
from filingtone.workspace import materialize

# Maps internal column names to the vendor headers used in the company list and panel files.
VENDOR_HEADERS = {
    "cik_extracted": "CIK_extracted",
    "name_corp": "NameCorp",
    "ragione_sociale": "Ragione sociale",
    "codice_nace": "Codice NACE Rev. 2, core code (4 cifre)",
    "codice_consolidamento": "Codice di consolidamento",
    "ultimo_anno_disp": "Ultimo anno disp.",
    "fiscal_year": "year",
}

CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark also reads quoted empty strings as null unless ``nullValue`` is a sentinel that never occurs in the data.
_SENTINEL_CELL = "\x00"


class CsvRecords(NamedTuple):
    """The typed rows of a CSV input, and its rejected records as ``(file_name, reason, record)``."""

    accepted: DataFrame
    rejected: DataFrame


def to_vendor_headers(table: DataFrame) -> DataFrame:
    """Rename internal columns to their vendor headers."""
    return table.withColumnsRenamed(VENDOR_HEADERS)


def from_vendor_headers(table: DataFrame) -> DataFrame:
    """Rename vendor headers to their internal column names."""
    return table.withColumnsRenamed(
        {header: name for name, header in VENDOR_HEADERS.items()}
    )


def vendor_schema(ddl: str) -> StructType:
    """Parse a DDL schema and rename its fields to their vendor headers."""
    fields = StructType.fromDDL(ddl)
    return StructType(
        [StructField(VENDOR_HEADERS.get(f.name, f.name), f.dataType) for f in fields]
    )


def write_csv(table: DataFrame, path: str) -> None:
    """Write a folder of CSV files, each with a header and no index column, overwriting existing output."""
    require_replaceable(table.sparkSession, path)
    # Quote single-column output, where a null or whitespace-only value would otherwise become a blank line.
    table.write.options(**CSV_DIALECT, quoteAll=len(table.columns) == 1).csv(
        path, mode="overwrite"
    )


def save_csv(table: DataFrame, path: str) -> DataFrame:
    """Write a table as CSV and read it back."""
    write_csv(table, path)
    reader = table.sparkSession.read.options(**CSV_DIALECT, nullValue=_SENTINEL_CELL)
    return reader.csv(path, schema=table.schema, multiLine=True)


def _read_column_names(scan: CsvScan, path: str) -> list[str]:
    """Return the header shared by all files. Empty or duplicate names get a positional ``_cN`` suffix."""
    headers = (
        scan.headers()
        .groupBy(split_cells(col("header")).alias("names"))
        .agg(F.min(scan.file_name()))
    )
    sample = headers.coalesce(1).take(2)
    if len(sample) > 1:
        raise ValueError(
            f"A header does not conform to the others in {path}: compare {sample[0][1]} and {sample[1][1]}."
        )
    names = {}
    for position, name in enumerate(sample[0].names if sample else []):
        while not name or name.lower() in names:
            name += f"_c{position}"
        names[name.lower()] = name
    return list(names.values())


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    row_id: str | None = None,
    keep_empty_strings: bool = False,
    infer_others: bool = False,
) -> CsvRecords:
    """Read a CSV file, folder or glob pattern whose header contains the columns of ``schema``.

    Other columns are read as strings, or have their types inferred if ``infer_others`` is set. Records with an
    unclosed quote, the wrong number of cells or a value that can't be cast are rejected. ``row_id`` names an integer
    column that is read from the files if present, and otherwise generated by numbering the records in file order.
    """
    scan = CsvScan(Landed.with_hidden(spark, path, ".csv"))
    columns = _read_column_names(scan, path)
    if missing := [name for name in schema.fieldNames() if name not in columns]:
        raise ValueError(f"{path} lacks the columns {missing}.")
    if not columns:
        raise ValueError(f"{path} has no header.")
    dtypes = {field.name: field.dataType for field in schema} | (
        {row_id: LongType()} if row_id in columns else {}
    )

    # Use positional aliases until the final select, so header names can't collide with internal columns.
    aliases = {name: f"c{position}" for position, name in enumerate(columns)}
    options = CSV_DIALECT | {
        "nullValue": _SENTINEL_CELL * keep_empty_strings,
        "columnNameOfCorruptRecord": "misfit",
    }
    ddl = ", ".join(f"{name} string" for name in [*aliases.values(), "misfit"])
    parsed = from_csv(
        "record", ddl, {name: str(value) for name, value in options.items()}
    )
    # Spark validates the cell count only when all columns are read, so parse once before any column pruning.
    records = materialize(scan.records().select("*", inline(array(parsed))))

    parse_error = when(has_unclosed_quote(col("record")), "open quote")
    parse_error = parse_error.when(col("misfit").isNotNull(), "wrong number of cells")
    if infer_others:
        inferred = infer_types(
            records.filter(parse_error.isNull()),
            [aliases[name] for name in columns if name not in dtypes],
        )
        dtypes = {
            name: inferred[alias]
            for name, alias in aliases.items()
            if alias in inferred
        } | dtypes
    values = {
        name: cast_cell(col(aliases[name]), dtype)
        for name, dtype in dtypes.items()
        if not isinstance(dtype, StringType)
    }
    declared = [
        name for name in values if name == row_id or name in schema.fieldNames()
    ]
    cast_errors = (
        when((col(aliases[name]) != "") & values[name].isNull(), f"unreadable {name}")
        for name in declared
    )
    reason = coalesce(parse_error, *cast_errors).alias("reason")

    rejected = records.filter(reason.isNotNull()).select(
        scan.file_name().alias("file_name"), reason, "record"
    )
    accepted = records.filter(reason.isNull()).withColumns(
        {aliases[name]: value for name, value in values.items()}
    )
    if row_id is not None and row_id not in columns:
        accepted, aliases[row_id] = (
            with_row_numbers(accepted.drop("record"), ["file_path", "place"], "number"),
            "number",
        )
    return CsvRecords(
        accepted.selectExpr(
            *(f"{alias} AS {quoted(name)}" for name, alias in aliases.items())
        ),
        rejected,
    )


def load_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load CSV files without a schema, inferring column types with ``infer_types``. Empty cells are read as null.

    A record that doesn't match the header raises ``ValueError``; use ``read_csv`` to quarantine such records instead.
    """
    records = read_csv(spark, path, StructType(), infer_others=True)
    if example := records.rejected.first():
        raise ValueError(
            f"{path} has records that don't fit its header, such as {example}."
        )
    return records.accepted
