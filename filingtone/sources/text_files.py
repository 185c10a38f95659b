"""Readers and writers for folders with one document per file: filing indexes, submissions and result files.

Each reader returns the schema of the matching input table, so files and tables are interchangeable. Batch and streaming
reads both use Spark's file source, except for large archives, which executors list and read through a ``FileTree``.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    timestamp_add,
    unix_micros,
    xxhash64,
)

from filingtone.functions.keys import canonical_cik, submission_file_path
from filingtone.operators.joins import broadcast_if_small
from filingtone.operators.ordered import with_row_numbers
from filingtone.sources.csv_scan import CsvScan
from filingtone.sources.file_tree import FileTree, resolve_arrow_path
from filingtone.sources.landed import Landed, get_input_files
from filingtone.workspace import materialize, materialize_table

FILES_PER_PART = 500_000
FILES_PER_TASK = 2_000
# Maximum number of archive files to read with Spark's file source, which holds the listing on the driver.
MAX_LISTED_FILES = 10_000

# Downloaders that retain every fetch of an index prefix the file name with "FETCH_ID-EPOCH_MICROSECONDS-".
_FETCH_PREFIX = r"^(-?\d+)-(-?\d+)-"
_ARCHIVE_PATH = r"(?:^|/)([^/]+)/[^/]+/([^/]+)\.txt\z"
_LANDING = ["cik", "accession_number", "landed_at"]
_BATCH_PART = r"^dataset=([^/]+)/([^/]+)\z"
_RESULT_FILE = r"^(dataset=[^/]+/)?[^/]*\.csv\z"
_WHOLE_FILE = "path string, modificationTime timestamp, length long, content binary"


def _micros_to_utc(epoch_microseconds: Column) -> Column:
    return timestamp_add(
        "MICROSECOND", epoch_microseconds, lit("1970-01-01").cast("timestamp_ntz")
    )


def read_text_files(
    spark: SparkSession, folder: str, streaming: bool = False
) -> DataFrame:
    """Recursively read non-hidden files as ``(path, modified_at, text)``, with ``path`` relative to ``folder``.

    A file is opened only if ``text`` is used and the file is not pruned by a path or timestamp filter. Empty files
    have a null ``modified_at`` and are omitted from streaming reads.
    """
    reader = spark.readStream if streaming else spark.read
    source = Landed(spark, folder)
    scan = reader.load(folder, "binaryFile", _WHOLE_FILE, recursiveFileLookup=True)
    files = scan.select(
        source.relative("_metadata.file_path").alias("path"),
        _micros_to_utc(unix_micros("_metadata.file_modification_time")).alias(
            "modified_at"
        ),
        make_valid_utf8(col("content").cast("string")).alias("text"),
    )
    if streaming:
        return files
    listing = get_input_files(scan).select(source.relative("file_path").alias("path"))
    empty_files = listing.join(files.select("path"), "path", "left_anti").withColumn(
        "text", lit("")
    )
    return files.unionByName(empty_files, allowMissingColumns=True)


def write_text_files(files: DataFrame, folder: str) -> int:
    """Write each ``(path, text)`` row as a UTF-8 file under ``folder`` and return the number of files written.

    Spark has no sink for this, so the executors write through PyArrow. Task retries are idempotent: they write the
    same bytes to the same paths.
    """
    fs, root = resolve_arrow_path(files.sparkSession, folder)
    fs.create_dir(root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, text in zip(
                batch["path"].to_pylist(), batch["text"], strict=True
            ):
                if ".." in path.split("/"):
                    raise ValueError(f"The path {path!r} leaves the folder.")
                fs.create_dir(f"{root}/{path}".rpartition("/")[0])
                with fs.open_output_stream(f"{root}/{path}", compression=None) as file:
                    file.write(text.as_buffer())
            yield pa.record_batch({"n_files": [batch.num_rows]})

    file_counts = files.select("path", "text").mapInArrow(
        write_partition, "n_files bigint"
    )
    return file_counts.agg(F.sum("n_files")).first()[0] or 0


def read_index_folder(
    spark: SparkSession, folder: str, streaming: bool = False
) -> DataFrame:
    """Read a folder of filing index files as a ``submission_files`` table.

    For files without the fetch prefix, ``fetched_at`` falls back to the modification time, and ``fetch_id`` to a hash
    of the path and modification time.
    """
    name = substring_index("path", "/", -1)
    fetch_id, fetched_at = (
        regexp_extract(name, _FETCH_PREFIX, group).try_cast("long") for group in (1, 2)
    )
    return read_text_files(spark, folder, streaming).select(
        coalesce(fetch_id, xxhash64("path", "modified_at")).alias("fetch_id"),
        regexp_replace(name, _FETCH_PREFIX, "").alias("file_name"),
        coalesce(_micros_to_utc(fetched_at), "modified_at").alias("fetched_at"),
        col("text").alias("json_text"),
    )


def _with_filing_keys(files: DataFrame) -> DataFrame:
    cik, accession_number = (
        regexp_extract("path", _ARCHIVE_PATH, group) for group in (1, 2)
    )
    keyed = files.withColumns(
        {"cik": canonical_cik(cik), "accession_number": accession_number}
    )
    return keyed.dropna(subset="cik").withColumnsRenamed(
        {"modified_at": "landed_at", "text": "raw_text"}
    )


def stream_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive of ``CIK/ACCESSION/ACCESSION.txt`` files as a ``raw_filings`` stream.

    Filing keys are parsed from the path. A stream processes each path once, so the path's hash is the ``download_id``.
    """
    files = _with_filing_keys(read_text_files(spark, folder, streaming=True))
    return files.select(xxhash64("path").alias("download_id"), *_LANDING, "raw_text")


def read_new_downloads(
    folder: str, existing: DataFrame, files_per_part: int = FILES_PER_PART
) -> Iterator[DataFrame]:
    """Yield archive files that are new or modified relative to ``existing`` as ``raw_filings`` DataFrames.

    IDs continue from the highest existing ID, in path order. Files are split into parts small enough to broadcast
    their IDs. Each part skips files outside its path range or older than its earliest file.
    """
    spark = existing.sparkSession
    tree = FileTree.open(spark, folder)
    is_large = (
        tree is not None and (listing := tree.files(spark)).count() > MAX_LISTED_FILES
    )
    modified_at = _micros_to_utc(col("modified_ms") * 1000).alias("modified_at")
    files = _with_filing_keys(
        listing.select("path", modified_at)
        if is_large
        else read_text_files(spark, folder)
    )
    join_key = struct(*_LANDING).alias("landing")
    new_files = materialize(
        files.select("path", join_key).join(
            existing.select(join_key), "landing", "left_anti"
        )
    )
    max_id = existing.agg(F.max("download_id")).first()[0] or 0
    id_exprs = (
        f"number + {max_id} AS download_id",
        f"(number - 1) div {files_per_part:d} AS part",
    )
    numbered = materialize_table(
        with_row_numbers(new_files, ["path"], "number").selectExpr(
            "path", "landing", *id_exprs
        )
    )
    bounds = F.min("path"), F.max("path"), F.min("landing.landed_at").cast("string")
    for part, n_files, min_path, max_path, min_ts in sorted(
        numbered.groupBy("part").agg(count("*"), *bounds).collect()
    ):
        part_ids = numbered.filter(col("part") == part)
        if is_large:
            n_tasks = max(
                spark.sparkContext.defaultParallelism, n_files // FILES_PER_TASK
            )
            text = make_valid_utf8(tree.content("path").cast("string"))
            downloads = part_ids.repartition(n_tasks, "download_id").withColumn(
                "raw_text", text
            )
        else:
            is_recent = col("landed_at").isNull() | (
                col("landed_at") >= lit(min_ts).cast("timestamp_ntz")
            )
            pruned = files.filter(
                col("path").between(min_path, max_path) & is_recent
            ).select("path", join_key, "raw_text")
            downloads = pruned.join(broadcast_if_small(part_ids), ["path", "landing"])
        yield downloads.select("download_id", "landing.*", "raw_text")


def write_archive(filings: DataFrame, folder: str) -> int:
    """Write one archive file per filing, skipping empty text, and return the number of files written."""
    path = submission_file_path("cik", "accession_number")
    files = filings.filter(col("raw_text") != "").select(
        path.alias("path"), col("raw_text").alias("text")
    )
    return write_text_files(files, folder)


def read_result_folder(
    spark: SparkSession, folder: str, streaming: bool = False
) -> DataFrame:
    """Read a results folder as a ``result_files`` table.

    Includes top-level files and the part files of batches written by the feature job, which are
    named ``LABEL.PART`` in the result. Other subfolders are ignored.
    """
    files = read_text_files(spark, folder, streaming).select(
        regexp_replace("path", _BATCH_PART, "$1.$2").alias("file_name"),
        "modified_at",
        col("text").alias("csv_text"),
    )
    return files.filter(~col("file_name").contains("/"))


class ResultFolder(CsvScan):
    """A scan of a results folder's CSV files, including hidden ones. Reads by record to support files of any size."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(Landed.with_hidden(spark, folder, ".csv"), _RESULT_FILE)

    def file_name(self) -> Column:
        return regexp_replace(super().file_name(), _BATCH_PART, "$1.$2")

    def named_headers(self) -> DataFrame:
        """Return ``(file_path, header, file_name)`` for joining to the records."""
        return self.headers(for_join=True).withColumn("file_name", self.file_name())
