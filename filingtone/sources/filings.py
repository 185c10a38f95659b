"""Combined access to the filing index and archive, the input to every annual report job."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from filingtone.operators.companies import with_valid_cik
from filingtone.operators.filing_index import FILING_KEYS
from filingtone.sources.archive import Archive, StoredArchive
from filingtone.sources.filesystem import exists
from filingtone.sources.index import Index, StoredIndex
from filingtone.sources.tables import Tables
from filingtone.workspace import materialize

log = logging.getLogger(__name__)

# Maximum number of CIKs to push down as a scan filter, which lets Spark skip row groups.
_MAX_PUSHED_KEYS = 1000


def index_path(tables: Tables) -> str:
    """Return the path of the stored index in a data folder."""
    return f"{tables.folder}/index"


def open_index(tables: Tables) -> Index:
    """Open the stored index merged with any new ``submission_files``, or index that table if none is stored."""
    spark, path = tables.spark, index_path(tables)
    if not StoredIndex.exists(spark, path):
        return Index(tables["submission_files"])
    index = StoredIndex.open(spark, path)
    has_files = exists(spark, tables.path("submission_files"))
    if (
        has_files
        and (pending := StoredIndex.pending(tables["submission_files"], path))
        is not None
    ):
        log.warning(
            "%s is out of date, so all its years are read. Store it again to spare that.",
            path,
        )
        return index.with_files(pending)
    return index


def open_archive(tables: Tables) -> Archive:
    """Open a data folder's ``raw_filings`` as an archive, using its catalog if one exists."""
    if StoredArchive.exists(tables.spark, tables.path("raw_filings")):
        return StoredArchive.open(tables.spark, tables.path("raw_filings"))
    return Archive(tables["raw_filings"])


class Filings(NamedTuple):
    """A filing index paired with the archive of downloaded filings."""

    index: Index
    archive: Archive

    @classmethod
    def open(cls, tables: Tables) -> "Filings":
        """Open a data folder's index and archive, using the stored form of each when available."""
        return cls(open_index(tables), open_archive(tables))

    @classmethod
    def landed(cls, index_files: DataFrame, downloads: DataFrame) -> "Filings":
        """Build the index and archive from ``submission_files`` and ``raw_filings`` DataFrames."""
        return cls(Index(index_files), Archive(downloads))

    def of_companies(self, ciks: Sequence[Column | str]) -> "Filings":
        """Filter the index and archive to a small list of canonical CIKs."""
        return Filings(self.index.of_companies(ciks), self.archive.of_companies(ciks))

    def request(
        self,
        companies: DataFrame | None = None,
        start_year: int | None = None,
        end_year: int | None = None,
    ) -> tuple[DataFrame, Archive]:
        """Locate and materialize the annual reports for a range of filing years, and return them with their archive.

        ``companies`` optionally filters the reports. It can be any size, and its ``cik`` need not be normalized.
        """
        if companies is None:
            filings = self
            reports = self.index.reports(start_year, end_year)
        else:
            ciks = materialize(
                with_valid_cik(companies, "cik").select("cik").distinct()
            )
            pushdown_ciks = [row.cik for row in ciks.take(_MAX_PUSHED_KEYS + 1)]
            filings = (
                self.of_companies(pushdown_ciks)
                if len(pushdown_ciks) <= _MAX_PUSHED_KEYS
                else self
            )
            reports = filings.index.reports(start_year, end_year).join(
                ciks, "cik", "left_semi"
            )
        return (
            materialize(
                filings.archive.locate(reports.select(*FILING_KEYS, "filing_date"))
            ),
            filings.archive,
        )
