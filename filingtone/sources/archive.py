"""Access to downloaded submissions, as a plain ``raw_filings`` table or an archive laid out for partition pruning.

The stored archive is Parquet partitioned by load, form group, filing year and company bucket. A metadata-only
catalog records each download's partition and validation status, so bodies can be selected without reading their
text, and a filing can still be found after a later index changes its filing date.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, when

from filingtone.functions.keys import accession_year
from filingtone.operators.bodies import (
    select_bodies,
    attach_current_bodies,
    current_downloads,
    validation_columns,
    validate_downloads,
    locate_bodies,
)
from filingtone.operators.filing_index import ANNUAL_FORM, FILING_KEYS, has_form
from filingtone.operators.joins import join_in_ranges, lookup_join, latest_per_key
from filingtone.sources.filesystem import list_child_names
from filingtone.sources.index import Index
from filingtone.sources.stored import VersionedTable, write_table
from filingtone.sources.tables import SCHEMAS
from filingtone.workspace import materialize, materialize_table

log = logging.getLogger(__name__)

ARCHIVE_PARTITION_COLUMNS = ["load", "form_group", "shelf_year", "bucket"]
MIN_BUCKETS = 8
DOWNLOADS_PER_BUCKET = 10_000

_ARCHIVE_SCHEMA = (
    f"{SCHEMAS['raw_filings']}, has_text boolean, reason string, "
    "load int, form_group string, shelf_year int, bucket int"
)
# Spark skips underscore-prefixed paths, so the archive root can be read as a ``raw_filings`` table.
_CATALOG_DIR = "_catalog"


@dataclass(frozen=True)
class Archive:
    """A ``raw_filings`` table in any layout. Locating bodies and reading them each require a scan of the text."""

    rows: DataFrame

    def of_companies(self, ciks: Sequence[Column | str]) -> "Archive":
        """Filter the downloads to a small set of canonical CIKs, using predicate pushdown."""
        return _SmallArchiveSubset(self.rows.filter(col("cik").isin(list(ciks))))

    def keys(self) -> DataFrame:
        """Return each ``download_id`` with its filing keys, without reading any text."""
        return self.rows.select("download_id", *FILING_KEYS)

    def current(self) -> DataFrame:
        """Return the current download of every filing that has a body, whether or not it is in the index."""
        return current_downloads(self.rows)

    def locate(self, reports: DataFrame) -> DataFrame:
        """Add each report's ``download_id``, its download ``attempts``, and the ``reason`` if it can't be read."""
        return locate_bodies(reports, self.rows)

    def slices(self, located: DataFrame) -> dict[str, DataFrame]:
        """Split located reports into named slices backed by disjoint files, so that long jobs can resume."""
        return {"all": located}

    def _holding(self, located: DataFrame) -> DataFrame:
        return self.rows

    def bodies(self, located: DataFrame) -> DataFrame:
        """Return the keys, ``download_id`` and ``raw_text`` of located filings without shuffling the text."""
        return select_bodies(located, self._holding(located))

    def bodies_with(self, located: DataFrame, *columns: str) -> Iterator[DataFrame]:
        """Return the bodies with additional report ``columns``, in batches that should be written sequentially."""
        texts = self._holding(located).select("download_id", *FILING_KEYS, "raw_text")
        return join_in_ranges(
            texts, located.select("download_id", *columns).dropna(), "download_id"
        )


class _SmallArchiveSubset(Archive):
    """A subset of a plain table, small enough that validating every download is faster than filtering first."""

    def locate(self, reports: DataFrame) -> DataFrame:
        return attach_current_bodies(
            reports,
            validate_downloads(
                self.rows.select("download_id", *FILING_KEYS, "raw_text")
            ),
        )


@dataclass(frozen=True)
class StoredArchive(Archive):
    """A partitioned archive. Locating bodies scans only the catalog, and reading them scans only their partitions."""

    catalog: DataFrame

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether ``path`` has at least one committed load."""
        return _catalog_table(spark, path).latest() >= 0

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "StoredArchive":
        """Open the committed loads at ``path``, or return an empty archive if there are none."""
        downloads = spark.read.schema(_ARCHIVE_SCHEMA).parquet(
            *([path] if cls.exists(spark, path) else [])
        )
        return cls(downloads, read_catalog(spark, path))

    def of_companies(self, ciks: Sequence[Column | str]) -> "StoredArchive":
        cik_filter = col("cik").isin(list(ciks))
        return StoredArchive(
            self.rows.filter(cik_filter), self.catalog.filter(cik_filter)
        )

    def keys(self) -> DataFrame:
        return self.catalog.select("download_id", *FILING_KEYS)

    def current(self) -> DataFrame:
        return latest_per_key(
            self.catalog.filter("has_text"), FILING_KEYS, ["download_id"]
        )

    def locate(self, reports: DataFrame) -> DataFrame:
        return attach_current_bodies(
            reports, self.catalog.drop("landed_at", *ARCHIVE_PARTITION_COLUMNS)
        )

    def _shelved(self, located: DataFrame) -> DataFrame:
        """Look up partitions on every call, so a saved selection of downloads stays valid after an archive rebuild."""
        return located.select("download_id").join(
            self.catalog.select("download_id", *ARCHIVE_PARTITION_COLUMNS),
            "download_id",
        )

    def slices(self, located: DataFrame) -> dict[str, DataFrame]:
        with_partitions = materialize_table(
            located.join(self._shelved(located), "download_id")
        )
        years = sorted(
            year
            for (year,) in with_partitions.select("shelf_year").distinct().collect()
        )
        return {
            str(year): with_partitions.filter(col("shelf_year") == year)
            for year in years
        }

    def _holding(self, located: DataFrame) -> DataFrame:
        # Dynamic partition pruning needs a filter on the broadcast side, which has at most one row per partition.
        partitions = (
            self._shelved(located)
            .filter(col("load") >= 0)
            .select(*ARCHIVE_PARTITION_COLUMNS)
            .distinct()
        )
        return self.rows.join(
            broadcast(partitions), ARCHIVE_PARTITION_COLUMNS, "left_semi"
        )


def _catalog_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, f"{path}/{_CATALOG_DIR}")


def _assign_partitions(keys: DataFrame, index: Index | None) -> DataFrame:
    """Derive ``form_group`` and ``shelf_year`` for each ``download_id``; the year defaults to 0 if unknown."""
    if index is None:
        enriched = keys.withColumns(
            {"form": lit(None).cast("string"), "filing_date": lit(None).cast("date")}
        )
    else:
        enriched = lookup_join(
            keys,
            index.entries().select(*FILING_KEYS, "form", "filing_date"),
            FILING_KEYS,
            "left",
        )
    form_group = (
        when(has_form(ANNUAL_FORM), "annual")
        .when(col("form").isNull(), "unlisted")
        .otherwise("other")
    )
    year = coalesce(F.year("filing_date"), accession_year("accession_number"), lit(0))
    return enriched.select(
        "download_id", form_group.alias("form_group"), year.alias("shelf_year")
    )


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalog of the committed loads at ``path``, without listing their data files."""
    catalog = _catalog_table(spark, path)
    return (
        spark.read.schema(_ARCHIVE_SCHEMA)
        .parquet(*map(catalog.path, catalog.versions()))
        .drop("raw_text")
    )


def _write_load(downloads: DataFrame, path: str) -> None:
    catalog = _catalog_table(downloads.sparkSession, path)
    folder = f"{path}/load={catalog.latest() + 1}"
    write_table(
        downloads.withColumns(validation_columns()),
        folder,
        *ARCHIVE_PARTITION_COLUMNS[1:],
        sort_by=FILING_KEYS,
    )
    stored = (
        downloads.sparkSession.read.schema(_ARCHIVE_SCHEMA)
        .option("basePath", path)
        .parquet(folder)
    )
    catalog.write(
        stored.drop("raw_text").hint("rebalance", "bucket").sortWithinPartitions("cik")
    )


def append_to_archive(
    downloads: DataFrame, path: str, index: Index | None = None
) -> None:
    """Append the ``raw_filings`` rows whose ``download_id`` is not yet in the stored archive at ``path``.

    This is the only step that shuffles the text. ``index`` supplies form types and filing years; filings missing
    from it fall back to the year in their accession number. Millions of downloads are split into several loads by
    ID range. Each load is committed by writing its catalog, so an interruption loses only the load in progress.
    """
    spark = downloads.sparkSession
    if unexpected := [
        name
        for name in list_child_names(spark, path)
        if not name.startswith(("load=", _CATALOG_DIR))
    ]:
        raise FileExistsError(
            f"{path} is not a stored archive: it holds {unexpected[0]}."
        )
    new_keys = (
        Archive(downloads)
        .keys()
        .join(read_catalog(spark, path), "download_id", "left_anti")
    )
    partition_assignments = materialize(_assign_partitions(new_keys, index))
    if n_new := partition_assignments.count():
        batches = list(join_in_ranges(downloads, partition_assignments, "download_id"))
        n_buckets = max(
            MIN_BUCKETS, math.ceil(n_new / len(batches) / DOWNLOADS_PER_BUCKET)
        )
        for batch in batches:
            _write_load(
                batch.withColumn("bucket", pmod(F.hash("cik"), lit(n_buckets))), path
            )
    log.info("Added %d downloads to %s.", n_new, path)
