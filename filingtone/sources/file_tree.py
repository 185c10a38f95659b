"""Distributed listing and reading of folders with very large file counts.

Spark's file sources collect every file status on the driver. Here the executors build the listing as a DataFrame.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from filingtone.sources.filesystem import resolve_path
from filingtone.workspace import materialize_table

BYTES_PER_BATCH = 8 * 1024 * 1024
ENTRIES_PER_BATCH = 10_000

# File names that Spark's file sources ignore.
_HIDDEN = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)
_ENTRY = pa.schema(
    {"path": pa.string(), "is_file": pa.bool_(), "modified_ms": pa.int64()}
)


def resolve_arrow_path(spark: SparkSession, folder: str) -> tuple[FileSystem, str]:
    """Resolve a folder to a PyArrow file system and path."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", resolve_path(spark, folder)))


@dataclass(frozen=True)
class FileTree:
    """A directory tree that executors can access through PyArrow."""

    system: FileSystem
    root: str

    @staticmethod
    def open(spark: SparkSession, folder: str) -> "FileTree | None":
        """Open a folder, or return None for a glob pattern, a missing folder or storage only Spark can access."""
        try:
            fs, root = resolve_arrow_path(spark, folder)
            is_folder = (
                not re.search(r"[*?\[{]", folder)
                and fs.get_file_info(root).type == FileType.Directory
            )
        except (OSError, pa.ArrowException):
            return None
        return FileTree(fs, root) if is_folder else None

    def files(self, spark: SparkSession) -> DataFrame:
        """List the relative ``path`` and ``modified_ms`` of each non-hidden file. Empty files have a null timestamp.

        Folders are repartitioned at each depth, so listing many subfolders is distributed across tasks.
        """
        fs, root = self.system, self.root

        def list_children(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            entries = (
                (
                    parent + entry.base_name,
                    entry.is_file,
                    entry.mtime_ns // 1_000_000 if entry.size else None,
                )
                for batch in batches
                for parent in batch["path"].to_pylist()
                for entry in fs.get_file_info(
                    FileSelector(f"{root}/{parent}".rstrip("/"))
                )
                if entry.type in (FileType.File, FileType.Directory)
                and not _HIDDEN.fullmatch(entry.base_name)
            )
            for chunk in batched(entries, ENTRIES_PER_BATCH):
                yield pa.record_batch(
                    list(map(list, zip(*chunk, strict=True))), schema=_ENTRY
                )

        folders = spark.range(1, numPartitions=1).select(lit("").alias("path"))
        levels = []
        while True:
            level = materialize_table(
                folders.mapInArrow(
                    list_children, "path string, is_file boolean, modified_ms bigint"
                )
            )
            levels.append(level.filter("is_file").drop("is_file"))
            folders = level.filter("NOT is_file").selectExpr("path || '/' AS path")
            if folders.isEmpty():
                return reduce(DataFrame.union, levels)
            folders = folders.repartition(spark.sparkContext.defaultParallelism, "path")

    def content(self, path: Column | str) -> Column:
        """Return the bytes of the file at a relative path. The file is opened only if the column is evaluated."""
        fs, root = self.system, self.root

        @arrow_udf("binary")
        def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for paths in batches:
                contents, batch_bytes = [], 0
                for file_number, relative_path in enumerate(paths.to_pylist(), 1):
                    with fs.open_input_file(f"{root}/{relative_path}") as file:
                        contents.append(file.read())
                    batch_bytes += len(contents[-1])
                    if batch_bytes >= BYTES_PER_BATCH or file_number == len(paths):
                        yield pa.array(contents, pa.binary())
                        contents, batch_bytes = [], 0

        return read(path)
