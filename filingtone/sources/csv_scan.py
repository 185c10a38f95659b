"""Read CSV files as raw records plus a header table, so each file can be parsed with its own header.

Spark lists, splits and reads the files. A file is splittable only if no field contains a line break, so an initial
line scan checks for unclosed quotes. Only files that have one are read in multiline mode, with one task per file.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    split,
    struct,
    when,
)

from filingtone.functions.records import (
    has_unquoted_carriage_return,
    has_unclosed_quote,
)
from filingtone.operators.joins import broadcast_if_small
from filingtone.sources.landed import Landed, get_input_files
from filingtone.workspace import materialize

# Maximum number of multiline files to list in a scan filter. Above this, all files are read in multiline mode.
_MAX_NAMED_FILES = 1000
_NO_NULL = "\x00"


def _record_position() -> Column:
    """Return a sort key that orders records within a file, regardless of which tasks read its blocks."""
    return struct(
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("number"),
    )


def _get_file_headers(records: DataFrame, *extra_aggs: Column) -> DataFrame:
    header = min_by("record", when(col("place.block") == 0, col("place"))).alias(
        "header"
    )
    return records.groupBy("file_path").agg(header, *extra_aggs)


def _take_file_paths(files: DataFrame) -> list[str]:
    return [
        path
        for (path,) in files.select("file_path").coalesce(1).take(_MAX_NAMED_FILES + 1)
    ]


class CsvScan:
    """A recursive scan of the CSV files in ``source`` whose relative path contains a match for ``pattern``.

    Records end in LF, CRLF or CR. Blank lines are skipped, and the first record of each file is its header.
    """

    def __init__(self, source: Landed, pattern: str = "") -> None:
        self._landed, self._pattern = source, pattern
        self._lines = source.spark.read.text(source.paths, recursiveFileLookup=True)
        file_info = materialize(self._probe())
        # Map each multiline line separator to a file filter. The None key selects files that can be split by line.
        self._ways = {None: lit(True)}
        self._headers = file_info.drop("is_open")
        if multiline_paths := _take_file_paths(file_info.filter("is_open")):
            self._stream(
                col("file_path").isin(multiline_paths)
                | lit(len(multiline_paths) > _MAX_NAMED_FILES),
                "\n",
            )
            cr_paths = _take_file_paths(
                self._headers.filter(has_unquoted_carriage_return(col("header")))
            )
            if len(cr_paths) > _MAX_NAMED_FILES:
                raise ValueError(
                    f"{source.root} has too many files with both CR line ends and breaks in cells."
                )
            if cr_paths:
                self._stream(col("file_path").isin(cr_paths), "\r")

    def _probe(self) -> DataFrame:
        """Return each file's first line (``header``) and whether any line has an unclosed quote (``is_open``)."""
        path = col("_metadata.file_path")
        lines = self._lines.filter(
            self._is_chosen(path) & col("value").rlike(r"[^\x00-\x20]")
        )
        lines = lines.select(
            path, _record_position().alias("place"), col("value").alias("record")
        )
        candidates = lines.withColumn(
            "is_open", has_unclosed_quote(col("record"))
        ).filter("is_open OR place.block = 0")
        return _get_file_headers(candidates, F.max("is_open").alias("is_open"))

    def _stream(self, file_filter: Column, line_sep: str) -> None:
        """Switch the matching files to multiline mode with ``line_sep`` and re-read their headers."""
        self._ways = {
            sep: condition & ~file_filter for sep, condition in self._ways.items()
        } | {line_sep: file_filter}
        headers = _get_file_headers(self._read(line_sep, header=False))
        self._headers = materialize(self._headers.filter(~file_filter).union(headers))

    def _is_chosen(self, path: Column | str) -> Column:
        return (
            self._landed.relative(path).rlike(self._pattern)
            if self._pattern
            else lit(True)
        )

    def _read(self, line_sep: str | None, header: bool) -> DataFrame:
        """Read raw records using a one-field schema, so Spark returns wider records intact as corrupt records."""
        options = {
            "escape": '"',
            "nullValue": _NO_NULL,
            "columnNameOfCorruptRecord": "record",
            "header": header,
        }
        reader = self._landed.spark.read.options(**options, recursiveFileLookup=True)
        scan = reader.csv(
            self._landed.paths,
            "cell string, record string",
            multiLine=bool(line_sep),
            lineSep=line_sep,
        )
        rows = scan.withColumn("file_path", col("_metadata.file_path")).filter(
            self._ways[line_sep]
        )
        cell = replace(regexp_replace("cell", r"\r\z", ""), lit('"'), lit('""'))
        record = coalesce(
            "record", when(col("cell") != "\r", concat(lit('"'), cell, lit('"')))
        )
        matched = rows.filter(self._is_chosen("file_path"))
        return matched.select(
            "file_path", _record_position().alias("place"), record.alias("record")
        ).dropna(subset="record")

    def count_files(self) -> int:
        """Count the matching files, including those without a header."""
        return get_input_files(self._lines).filter(self._is_chosen("file_path")).count()

    def file_name(self) -> Column:
        """Return ``file_path`` relative to the source root."""
        return self._landed.relative("file_path")

    def headers(self, for_join: bool = False) -> DataFrame:
        """Return ``(file_path, header)`` for files with a header. With ``for_join``, broadcast the result if small."""
        return broadcast_if_small(self._headers) if for_join else self._headers

    def records(self) -> DataFrame:
        """Return ``(file_path, place, record)`` for all non-header records.

        An unbalanced quote would merge all lines up to the next quote, so those lines are split into separate records.
        """

        def read_records(line_sep: str | None) -> DataFrame:
            records = self._read(line_sep, header=True)
            record = col("record")
            if line_sep is None:
                return records.withColumn(
                    "place", col("place").withField("line", lit(0))
                )
            lines = when(
                has_unclosed_quote(record), array_remove(split(record, r"[\r\n]+"), "")
            )
            exploded = records.select(
                "file_path", "place", posexplode(coalesce(lines, array(record)))
            )
            return exploded.select(
                "file_path", col("place").withField("line", col("pos")), "col"
            )

        return reduce(DataFrame.union, map(read_records, self._ways))
