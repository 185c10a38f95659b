"""Parquet output that tolerates interrupted and retried writes.

A folder is committed only once Spark has written its ``_SUCCESS`` marker, and a committed version is never
rewritten. Superseded versions are retained for active readers; expire them with the storage system's
retention policy.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from filingtone.sources.filesystem import (
    list_child_names,
    exists,
    touch_file,
    require_replaceable,
)

_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_FULL_OVERWRITE_OPTIONS = {
    _SUCCESS_MARKER_KEY: True,
    "partitionOverwriteMode": "static",
}
_COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": 2}


def write_table(
    rows: DataFrame, path: str, *partition_by: str, sort_by: Sequence[str] = ()
) -> None:
    """Write or overwrite a Parquet table, rebalancing each partition into as few sorted files as its size allows."""
    require_replaceable(rows.sparkSession, path, *partition_by)
    if partition_by:
        rows = rows.hint("rebalance", *partition_by).sortWithinPartitions(
            *partition_by, *sort_by
        )
    rows.write.partitionBy(list(partition_by)).options(
        **_FULL_OVERWRITE_OPTIONS
    ).parquet(path, mode="overwrite")


def append_by_task(rows: DataFrame, path: str) -> None:
    """Append rows, committing each task's file when the task completes so that it survives a job failure.

    Use only where partial output is useful. No ``_SUCCESS`` marker is written.
    """
    rows.write.options(**_COMMITTER_V2_OPTIONS, **{_SUCCESS_MARKER_KEY: False}).parquet(
        path, mode="append"
    )


def save_parts(parts: Sequence[DataFrame], path: str, *partition_by: str) -> DataFrame:
    """Write DataFrames sequentially to one table without a shuffle, then read the table back."""
    spark = parts[0].sparkSession
    require_replaceable(spark, path, *partition_by)
    for part_number, part in enumerate(parts, 1):
        options = _FULL_OVERWRITE_OPTIONS | {
            _SUCCESS_MARKER_KEY: part_number == len(parts)
        }
        writer = part.write.partitionBy(list(partition_by)).options(**options)
        writer.parquet(path, mode="overwrite" if part_number == 1 else "append")
    return spark.read.schema(parts[0].schema).parquet(path)


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and read it back."""
    write_table(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table at ``path`` has a ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


@dataclass(frozen=True)
class VersionedTable:
    """Numbered versions of a Parquet table in one folder. Assumes a single writer per version."""

    spark: SparkSession
    folder: str

    def path(self, version: int) -> str:
        """Return the path of a version."""
        return f"{self.folder}/{version:09d}"

    def has(self, version: int) -> bool:
        """Return whether a version is committed."""
        return is_write_complete(self.spark, self.path(version))

    def versions(self, after: int = -1) -> list[int]:
        """List the committed versions greater than ``after`` in ascending order."""
        return [
            version
            for version in self._started()
            if version > after and self.has(version)
        ]

    def started(self, after: int = -1) -> list[int]:
        """List all versions greater than ``after`` in ascending order, including uncommitted ones."""
        return [version for version in self._started() if version > after]

    def latest(self, before: int | None = None) -> int:
        """Return the latest committed version (less than ``before``, if given), or -1 if there is none."""
        candidates = (
            version
            for version in reversed(self._started())
            if before is None or version < before
        )
        return next(filter(self.has, candidates), -1)

    def write(self, rows: DataFrame, version: int | None = None) -> None:
        """Write ``rows`` as ``version`` (by default the next one), skipping the write if it is already committed."""
        version = self.latest() + 1 if version is None else version
        if not self.has(version):
            write_table(rows, self.path(version))

    def finish(self, version: int) -> None:
        """Commit a version written with ``append_by_task`` by creating its ``_SUCCESS`` marker."""
        touch_file(self.spark, f"{self.path(version)}/_SUCCESS")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest committed version (less than ``before``, if given)."""
        latest = self.latest(before)
        return self._read([latest] if latest >= 0 else [])

    def read_all(self) -> DataFrame:
        """Read all committed versions of an append-only table."""
        return self._read(self.versions())

    def _read(self, versions: list[int]) -> DataFrame:
        if not versions:
            raise FileNotFoundError(f"Nothing has been stored in {self.folder} yet.")
        return self.spark.read.parquet(*map(self.path, versions))

    def _started(self) -> list[int]:
        return sorted(
            int(name)
            for name in list_child_names(self.spark, self.folder)
            if name.isdigit()
        )
