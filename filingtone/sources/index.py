"""The filing index, either parsed from fetched files or stored by filing year and updated incrementally."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import MAXYEAR, MINYEAR

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower, year

from filingtone.functions.keys import index_file_name
from filingtone.operators.filing_index import (
    ANNUAL_FORM,
    ENTRY_ORDER,
    FETCH_KEYS,
    FILING_KEYS,
    build_index,
    select_fetched_files,
    index_entries,
    select_reports,
    find_new_fetches,
    unusable_files,
    year_range,
)
from filingtone.operators.joins import latest_per_key
from filingtone.sources.stored import VersionedTable, write_table

# Spark can't push down a filter on ``lower(form)``, so the value is precomputed as ``form_key``.
_INDEX_SCHEMA = (
    "cik string, accession_number string, filing_date date, form string, primary_document string, "
    "description string, listing_pos int, fetch_id bigint, fetched_at timestamp_ntz, form_key string, filing_year int"
)


@dataclass(frozen=True)
class Index:
    """An index over ``submission_files``. Any fetch may change a filing's date, so every query parses all fetches."""

    rows: DataFrame

    def of_companies(self, ciks: Sequence[Column | str]) -> "Index":
        """Filter the index to a small list of canonical CIKs, pushing the filter down to the scan."""
        return Index(
            self.rows.filter(
                col("file_name").isin([index_file_name(lit(cik)) for cik in ciks])
            )
        )

    def entries(self) -> DataFrame:
        """Return one row per company and filing."""
        return build_index(self.rows)

    def reports(
        self,
        start_year: int | None = None,
        end_year: int | None = None,
        forms: Sequence[str] = (ANNUAL_FORM,),
    ) -> DataFrame:
        """Return one report per company and filing date within an inclusive year range."""
        return select_reports(self.entries(), *year_range(start_year, end_year), forms)


def _fetches_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the log of fetches added by each index version. Writing a version's fetches commits that version."""
    return VersionedTable(spark, f"{path}/_fetches")


class StoredIndex(Index):
    """The index stored as a table partitioned by filing year and sorted by form and company.

    Report queries prune partitions by year and use Parquet statistics to skip other forms and companies.
    """

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a committed version exists at ``path``."""
        return _fetches_table(spark, path).latest() >= 0

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "StoredIndex":
        """Open the latest committed version at ``path``, or an empty index if there is none."""
        version = _fetches_table(spark, path).latest()
        return cls(
            spark.read.schema(_INDEX_SCHEMA).parquet(
                *([f"{path}/version={version}"] if version >= 0 else [])
            )
        )

    @classmethod
    def pending(cls, files: DataFrame, path: str) -> DataFrame | None:
        """Return the ``submission_files`` rows not yet indexed at ``path``, or None if the index is up to date."""
        if not cls.exists(files.sparkSession, path):
            return files
        new_fetches = find_new_fetches(
            files, _fetches_table(files.sparkSession, path).read_all()
        )
        return (
            None if new_fetches.isEmpty() else select_fetched_files(new_fetches, files)
        )

    @classmethod
    def write(
        cls, files: DataFrame, path: str, quarantine_path: str | None = None
    ) -> "StoredIndex":
        """Upsert entries from pending ``submission_files`` rows into a new version and return the index.

        Only pending files are parsed, and invalid ones are written to ``quarantine_path``. Entries are retained even
        if their source file is deleted. Readers see the previous version until the new one is committed, so an
        interrupted write loses only this update.
        """
        if (new_files := cls.pending(files, path)) is not None:
            fetch_log = _fetches_table(files.sparkSession, path)
            version = fetch_log.latest() + 1
            updated = cls.open(files.sparkSession, path).with_files(new_files)
            write_table(
                updated.rows,
                f"{path}/version={version}",
                "filing_year",
                sort_by=("form_key", "cik"),
            )
            if quarantine_path:
                write_table(
                    unusable_files(new_files), f"{quarantine_path}/version={version}"
                )
            fetch_log.write(new_files.select(*FETCH_KEYS), version)
        return cls.open(files.sparkSession, path)

    def with_files(self, files: DataFrame) -> "StoredIndex":
        """Return this index merged with additional fetches, which may arrive out of order. Nothing is written."""
        derived_columns = {
            "form_key": lower("form"),
            "filing_year": year("filing_date"),
        }
        entries = self.rows.unionByName(
            index_entries(files).withColumns(derived_columns)
        )
        return StoredIndex(latest_per_key(entries, FILING_KEYS, ENTRY_ORDER))

    def of_companies(self, ciks: Sequence[Column | str]) -> "StoredIndex":
        return StoredIndex(self.rows.filter(col("cik").isin(list(ciks))))

    def entries(self) -> DataFrame:
        return self.rows.drop("fetched_at", "form_key", "filing_year")

    def reports(
        self,
        start_year: int | None = None,
        end_year: int | None = None,
        forms: Sequence[str] = (ANNUAL_FORM,),
    ) -> DataFrame:
        in_year_range = col("filing_year").between(
            start_year or MINYEAR, end_year or MAXYEAR
        )
        filtered = self.rows.filter(
            in_year_range & col("form_key").isin([form.lower() for form in forms])
        )
        return select_reports(filtered, *year_range(start_year, end_year), forms)
