"""Parse result files from earlier runs. Schemas vary by file, so each line is parsed using its file's header."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    dense_rank,
    element_at,
    get,
    isnotnull,
    lead,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import DataType, StringType

from filingtone.functions.arrays import explode_if, let, collection_literal
from filingtone.functions.cells import blank_to_null, iso_date, quoted, cast_cell
from filingtone.functions.keys import canonical_cik
from filingtone.functions.records import QUOTED_CELL, cell_at, cell_count, split_cells
from filingtone.layout import (
    FEATURE_COLUMNS,
    FEATURE_SCHEMA,
    METRIC_TYPES,
    METRICS,
    SECTIONS,
)
from filingtone.operators.joins import lookup_join, latest_per_key

RESULT_KEYS = ["cik", "filing_date"]
SECTION_RESULT_KEYS = [*RESULT_KEYS, "section_name"]

# When a filing has multiple lines, deduplication keeps the last one in this sort order.
LINE_ORDER = ["modified_at", "file_name", "line_number"]

# Default column limit of Spark's CSV reader.
MAX_COLUMNS = 20480

# Data quality columns that ``distinct_records`` adds to each row.
COUNTER_COLUMNS = ("_copies", "_malformed", "_blank")

_KEY_COLUMNS = ("cik_code", "date")
_METRIC_COLUMNS = [f"{section}_{metric}" for section in SECTIONS for metric in METRICS]


def is_csv() -> Column:
    """Check whether a file in the results folder is a result file, based on its ``.csv`` extension."""
    return col("file_name").endswith(".csv")


def dataset() -> Column:
    """Return the dataset name: the file name up to the first dot, shared by all copies of a result."""
    return substring_index("file_name", ".", 1).alias("dataset")


def _split_plain_lines() -> Column:
    return array_remove(split(replace("csv_text", lit("\r\n"), lit("\n")), "\n"), "")


def _split_files(files: DataFrame) -> DataFrame:
    """Split each CSV file into its ``header`` and data ``records``. Quoted cells may contain line breaks."""
    text = replace("csv_text", lit("\r\n"), lit("\n"))
    cell_regex = f"(?:{QUOTED_CELL})?+[^,\n]*+"
    quote_aware_lines = regexp_extract_all(
        text, lit(f"{cell_regex}(?:,{cell_regex})*+"), 0
    )
    lines = when(
        col("csv_text").contains('"'), array_remove(quote_aware_lines, "")
    ).otherwise(_split_plain_lines())
    with_lines = files.filter(is_csv()).withColumn("lines", lines)
    return with_lines.withColumns(
        {"header": get("lines", 0), "records": _drop_header(col("lines"))}
    ).drop("csv_text", "lines")


def _drop_header(lines: Column) -> Column:
    return F.slice(lines, 2, size(lines))


def _column_positions(columns: Sequence[str]) -> Column:
    """Return the zero-based position of each column in the row's ``header``, or -1 if it is missing."""
    requested = collection_literal(list(columns), "array<string>")
    header = split_cells(col("header"))
    positions = let(
        header,
        lambda names: transform(
            requested, lambda name: array_position(names, name) - 1
        ),
    )
    return positions.cast("array<int>")


def _join_header_metadata(
    headers: DataFrame, records: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join each record, as ``line``, to metadata computed once per file: ``dataset``, ``places`` and ``width``."""
    n_columns = cell_count(col("header")).alias("width")
    metadata = headers.select(
        "file_path", dataset(), _column_positions(columns).alias("places"), n_columns
    )
    return lookup_join(
        records.select("file_path", col("record").alias("line")),
        metadata,
        ["file_path"],
    )


def audit_results_folder(files: DataFrame) -> DataFrame:
    """Report each file's status and its counts of blank, missing-key and duplicate rows.

    This audit ignores CSV quoting: every line break ends a row and every comma is a delimiter.
    """
    with_lines = files.select(
        "file_name", when(is_csv(), _split_plain_lines()).alias("lines")
    )
    has_header = size("lines") > 0
    status = when(~is_csv(), "ignored").when(has_header, "read").otherwise("empty")
    parsed = with_lines.select(
        "file_name",
        status.alias("status"),
        split(get("lines", 0), ",").alias("header"),
        when(has_header, _drop_header(col("lines"))).alias("body"),
    )

    def is_missing_key(line: Column) -> Column:
        keys = (
            get(split(line, ","), array_position("header", name).cast("int") - 1)
            for name in _KEY_COLUMNS
        )
        return concat(*map(blank_to_null, keys)).isNull()

    def count(items: Column) -> Column:
        return array_size(items).cast("long")

    return parsed.select(
        "file_name",
        dataset(),
        "status",
        array_size("header").alias("n_columns"),
        count(col("body")).alias("n_rows"),
        count(F.filter("body", lambda line: line.rlike(r"^[^,]*+,*+\z"))).alias(
            "blank_rows"
        ),
        count(F.filter("body", is_missing_key)).alias("keyless_rows"),
        (count(col("body")) - count(array_distinct("body"))).alias("repeated_rows"),
    )


def union_headers(headers: DataFrame) -> list[str]:
    """Return the distinct column names across all headers, ordered by first occurrence in files sorted by name."""
    names = headers.select(
        "file_name", posexplode(split_cells(col("header"))).alias("place", "name")
    )
    first_seen = names.groupBy("name").agg(
        F.min(struct("file_name", "place")).alias("seen")
    )
    rows = first_seen.orderBy("seen").take(MAX_COLUMNS + 1)
    if len(rows) > MAX_COLUMNS:
        raise ValueError(
            f"The files have more than {MAX_COLUMNS} different columns; some must lack a header."
        )
    return [row.name for row in rows]


def _safe_names(extra_columns: Sequence[str]) -> list[str]:
    """Append underscores to extra column names until they are non-empty and unique, ignoring case."""
    used_names = {*FEATURE_COLUMNS, "dataset", *COUNTER_COLUMNS, ""}
    names = []
    for name in extra_columns:
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        names.append(name)
    return names


def _cast_cells(positions: Column, data_type: DataType | None) -> Column:
    """Cast the ``cells`` at ``positions`` to ``data_type``, or normalize them as CIKs if it is None."""

    def parse_cell(position: Column) -> Column:
        cell = get("cells", position)
        return when(
            cell != "",
            canonical_cik(cell) if data_type is None else cast_cell(cell, data_type),
        )

    return transform(positions, parse_cell)


def distinct_records(
    headers: DataFrame, records: DataFrame, across_files: bool = False
) -> DataFrame:
    """Parse and deduplicate records into the 68 feature columns, extra columns, ``dataset`` and ``COUNTER_COLUMNS``.

    ``_copies`` counts a row's occurrences, and ``_malformed`` counts those with an unclosed quote or a column count
    that differs from their header's. ``_blank`` flags rows that are empty apart from the first file's first column.
    Rows are deduplicated per dataset, or globally with ``across_files``, keeping the first dataset by name.
    """
    header = union_headers(headers)
    extra_columns = [
        name for name in header if name not in (*FEATURE_COLUMNS, "dataset")
    ]
    column_types = {
        field.name: field.dataType for field in FEATURE_SCHEMA
    } | dict.fromkeys(extra_columns, StringType())
    # Pack cells of the same type into an array, so the plan has one cast per type and few grouping keys.
    columns_by_type = defaultdict(list)
    for name, data_type in column_types.items():
        columns_by_type[None if name == "cik_code" else data_type].append(name)

    arrays, cell_exprs = {}, {}
    for data_type, names in columns_by_type.items():
        array_name = f"values{len(arrays)}"
        arrays[array_name] = _cast_cells(
            F.slice("places", len(cell_exprs) + 1, len(names)), data_type
        )
        cell_exprs |= {
            name: f"{array_name}[{position}]" for position, name in enumerate(names)
        }

    line = col("line")
    lines = _join_header_metadata(headers, records, list(cell_exprs))
    is_malformed = ~coalesce(cell_count(line) == col("width"), lit(False))
    rows = lines.withColumn(
        "cells", explode_if(split_cells(line), isnotnull)
    ).withColumns(arrays)
    rows = rows.select(*arrays, "dataset", is_malformed.alias("_malformed"))
    counts = F.count("*").alias("_copies"), count_if("_malformed").alias("_malformed")
    if across_files:
        deduplicated = rows.groupBy(*arrays).agg(
            F.min("dataset").alias("dataset"), *counts
        )
    else:
        deduplicated = rows.groupBy(*arrays, "dataset").agg(*counts)

    n_non_null = " + ".join(
        f"size(array_compact({array_name}))" for array_name in arrays
    )
    first_cell = cell_exprs.get(header[0], "null") if header else "null"
    column_mapping = zip(
        column_types, [*FEATURE_COLUMNS, *_safe_names(extra_columns)], strict=True
    )
    select_exprs = (
        f"{cell_exprs[source]} AS {quoted(name)}" for source, name in column_mapping
    )
    is_blank = f"{n_non_null} <= int({first_cell} IS NOT NULL) AS _blank"
    return deduplicated.selectExpr(
        *select_exprs, "dataset", "_copies", "_malformed", is_blank
    )


def _with_filing_key(lines: DataFrame) -> DataFrame:
    """Add a ``key`` from the CIK and date at the last two positions in ``places``, dropping lines that lack either."""
    raw_cik, raw_date = (
        cell_at(col("line"), element_at("places", index)) for index in (-2, -1)
    )
    key = struct(
        canonical_cik(raw_cik).alias("cik"),
        let(raw_date, iso_date).alias("filing_date"),
    )
    valid_key = explode_if(
        key, lambda k: k["cik"].isNotNull() & k["filing_date"].isNotNull()
    )
    return lines.withColumn("key", valid_key)


def extract_keyed_lines(files: DataFrame) -> DataFrame:
    """Extract the lines that have a valid CIK and filing date.

    Only the two key cells are parsed here. The 60 metrics are parsed after the shuffle by filing, which skips
    superseded lines and distributes the work on a very large file across all tasks.
    """
    with_positions = _split_files(files).withColumn(
        "places", _column_positions([*_METRIC_COLUMNS, *_KEY_COLUMNS])
    )
    lines = with_positions.select(
        "*", posexplode("records").alias("line_number", "line")
    ).drop("header", "records")
    return _with_filing_key(lines).select("key.*", *LINE_ORDER, "line", "places")


def finished_companies(
    headers: DataFrame, records: DataFrame, analyzed: DataFrame
) -> DataFrame:
    """Return each company in ``records`` or ``analyzed`` with the count and range of its distinct filing dates."""
    analyzed_ciks = analyzed.select(canonical_cik("cik_code").alias("cik")).dropna()
    keys = _with_filing_key(
        _join_header_metadata(headers, records, _KEY_COLUMNS)
    ).select("key.*")
    all_keys = keys.unionByName(analyzed_ciks, allowMissingColumns=True).distinct()
    return all_keys.groupBy(col("cik").alias("cik_code")).agg(
        F.max(col("filing_date").isNull()).alias("was_listed"),
        F.count("filing_date").alias("n_filings"),
        F.min("filing_date").alias("first_date"),
        F.max("filing_date").alias("last_date"),
    )


def latest_lines(lines: DataFrame) -> DataFrame:
    """Return the latest keyed line for each filing."""
    return latest_per_key(lines, RESULT_KEYS, LINE_ORDER)


def _explode_sections(lines: DataFrame) -> DataFrame:
    def get_cell(metric: str) -> Column:
        return get(
            "cells",
            col("places")[col("section_number") * len(METRICS) + METRICS.index(metric)],
        )

    sections = posexplode(lit(list(SECTIONS))).alias("section_number", "section_name")
    metrics = (
        cast_cell(get_cell(metric), data_type).alias(metric)
        for metric, data_type in METRIC_TYPES.items()
    )
    with_cells = lines.withColumn("cells", split_cells(col("line")))
    return with_cells.select("*", sections).select(
        *SECTION_RESULT_KEYS, *metrics, "file_name"
    )


def scored_sections(lines: DataFrame) -> DataFrame:
    """Explode keyed lines into one row per non-empty section, with its 12 metrics and source file name."""
    return _explode_sections(lines).filter(col("word_count") > 0)


def newest_results(files: DataFrame) -> DataFrame:
    """Return the latest features for each filing, one row per scored section."""
    return scored_sections(latest_lines(extract_keyed_lines(files)))


def unpivot_metrics(sections: DataFrame, *keys: str) -> DataFrame:
    """Unpivot section metrics into rows of ``keys``, ``metric`` and ``value``, dropping null values."""
    return sections.unpivot(list(keys), METRICS, "metric", "value").filter(
        col("value").isNotNull()
    )


def find_metric_conflicts(files: DataFrame) -> DataFrame:
    """Find metrics with more than one distinct value for the same filing and section across all runs.

    Lines are shuffled once, by filing, and compared within each partition. Only conflicting cells are shuffled again.
    """

    def has_conflict(value: Column, keys: Sequence[str]) -> Column:
        window = Window.partitionBy(*keys)
        return F.min(value).over(window) < F.max(value).over(window)

    # Most filings have a single line or exact duplicates, so parse the 60 metrics only where lines differ.
    lines = extract_keyed_lines(files).withColumn(
        "disputed", has_conflict(struct("line", "places"), RESULT_KEYS)
    )
    conflicts = {
        metric: when(has_conflict(col(metric), SECTION_RESULT_KEYS), col(metric))
        for metric in METRICS
    }
    sections = _explode_sections(lines.filter("disputed")).withColumns(conflicts)
    values = unpivot_metrics(sections, *SECTION_RESULT_KEYS, "file_name")

    # dense_rank counts values and files in one shuffle; two distinct counts would double the rows and shuffle twice.
    metric_window = Window.partitionBy(*SECTION_RESULT_KEYS, "metric")
    ranked = values.withColumn(
        "file_number", dense_rank().over(metric_window.orderBy("file_name"))
    )
    value_window = metric_window.orderBy("value")
    running_stats = ranked.select(
        *SECTION_RESULT_KEYS,
        "metric",
        dense_rank().over(value_window).cast("long").alias("n_values"),
        F.min("value").over(value_window).alias("lowest"),
        col("value").alias("highest"),
        F.max("file_number").over(value_window).cast("long").alias("n_files"),
        lead("value").over(value_window).isNull().alias("is_last"),
    )
    return running_stats.filter(col("is_last") & (col("n_values") > 1)).drop("is_last")
