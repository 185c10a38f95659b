"""Streaming jobs that maintain the filing index, body arrival status and features from index files and downloads."""

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when, year

from filingtone.operators.bodies import (
    attach_current_bodies,
    validate_downloads,
    readable,
)
from filingtone.operators.features import report_features
from filingtone.operators.filing_index import (
    ANNUAL_FORM,
    ENTRY_ORDER,
    FILING_KEYS,
    has_form,
    index_entries,
    unusable_files,
)
from filingtone.operators.joins import latest_per_key
from filingtone.operators.scoring import Scorer
from filingtone.operators.sections import cut_sections
from filingtone.sources.archive import Archive
from filingtone.sources.stored import VersionedTable
from filingtone.sources.tables import spread
from filingtone.streaming.job import KeyedAggregationJob, StreamJob
from filingtone.workspace import materialize, materialize_table


class IndexJob(KeyedAggregationJob):
    """Maintains the filing index from a stream of ``submission_files``, writing invalid files to ``quarantine``."""

    keys = FILING_KEYS

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.quarantine = VersionedTable(spark, f"{folder}/quarantine")

    def updates(self, stream: DataFrame) -> DataFrame:
        """Union updated ``entry`` rows with ``unusable`` file rows, since a query has only one sink."""
        entries = index_entries(stream, first_mention="n_fetches")
        latest_entries = latest_per_key(
            entries, FILING_KEYS, ENTRY_ORDER, n_fetches=count_if("n_fetches")
        )
        invalid_files = unusable_files(stream).select(struct("*").alias("unusable"))
        return latest_entries.select(struct("*").alias("entry")).unionByName(
            invalid_files, allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize_table(batch_df)
        self.quarantine.write(
            updates_df.filter("unusable IS NOT NULL").select("unusable.*"), batch_id
        )
        super().process(
            updates_df.filter("entry IS NOT NULL").select("entry.*"), batch_id
        )

    def result(self) -> DataFrame:
        """Return the latest entry for each filing and the number of fetches that list it."""
        entries = super().result()
        return entries.select(
            *entries.drop("fetched_at", "n_fetches").columns, "n_fetches"
        )


def arrival_events(index_files: DataFrame, downloads: DataFrame) -> DataFrame:
    """Union annual report listing times and body arrival times into a single event stream."""
    listings = index_entries(index_files).filter(has_form(ANNUAL_FORM))
    arrivals = downloads.filter(col("raw_text").isNotNull()).select(
        *FILING_KEYS, "landed_at"
    )
    return listings.select(
        *FILING_KEYS, col("fetched_at").alias("listed_at")
    ).unionByName(arrivals, True)


class ArrivalJob(KeyedAggregationJob):
    """Tracks each filing's earliest listing and arrival times from a stream of ``arrival_events``."""

    keys = FILING_KEYS

    def updates(self, stream: DataFrame) -> DataFrame:
        earliest = stream.groupBy(*FILING_KEYS).agg(
            *(F.min(name).alias(name) for name in ("listed_at", "landed_at"))
        )
        status = when(col("landed_at").isNull(), "pending").when(
            col("listed_at").isNull(), "unlisted"
        )
        wait_seconds = (
            (col("landed_at") - col("listed_at")).cast("interval second").cast("long")
        )
        return earliest.withColumns(
            {"status": status.otherwise("ready"), "wait_seconds": wait_seconds}
        )

    def result(self) -> DataFrame:
        """Return each filing's status (``ready``, ``pending`` or ``unlisted``) and its listing-to-arrival delay."""
        return super().result().drop("listed_at", "landed_at")


class FeatureJob(StreamJob):
    """Stateless job that scores a stream of ``raw_filings`` against a static table of annual ``reports``.

    Every body without a main document is written to ``rejected``, regardless of micro-batch boundaries. It is also
    stored with a rejection reason instead of features, so it supersedes an older download even if that arrives later.

    The job can be restarted with newer ``reports``, which then determine the filing dates and which same-day filing
    is used. Every download is recorded in ``seen``, so ``score_late_listings`` can backfill those not yet listed
    when they arrived.
    """

    def __init__(
        self, spark: SparkSession, folder: str, reports: DataFrame, scorer: Scorer
    ) -> None:
        super().__init__(spark, folder)
        self.reports = materialize(reports.select(*FILING_KEYS, "filing_date"))
        self.scorer = scorer
        self.seen = VersionedTable(spark, f"{folder}/seen")
        self.features = VersionedTable(spark, f"{folder}/features")
        self.late_features = VersionedTable(spark, f"{folder}/late_features")
        self.rejected = VersionedTable(spark, f"{folder}/rejected")

    @cached_property
    def _scorer_digest(self) -> str:
        return self.scorer.digest()

    def digest(self) -> str:
        return self._scorer_digest

    def _arrived(self, validated_df: DataFrame) -> DataFrame:
        return (
            attach_current_bodies(self.reports, validated_df)
            .dropna(subset="download_id")
            .drop("attempts")
        )

    def _score(self, arrived_df: DataFrame, archive: Archive) -> DataFrame:
        return report_features(
            arrived_df, cut_sections(archive.bodies(readable(arrived_df))), self.scorer
        )

    def _stored(self) -> DataFrame:
        df = self.features.read_all()
        return (
            df
            if self.late_features.latest() < 0
            else df.unionByName(self.late_features.read_all())
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        downloads = spread(batch_df.select("download_id", *FILING_KEYS, "raw_text"))
        # Persist for reuse by three steps. These rows exclude the text, which is reread only to score selected bodies.
        validated_df = validate_downloads(downloads).persist(StorageLevel.DISK_ONLY)
        try:
            self.seen.write(validated_df, batch_id)
            self.rejected.write(validated_df.drop("has_text").dropna(), batch_id)
            arrived_df = materialize(self._arrived(validated_df))
        finally:
            validated_df.unpersist()
        self.features.write(self._score(arrived_df, Archive(downloads)), batch_id)

    def score_late_listings(self, archive: Archive) -> None:
        """Backfill features for reports whose current body was processed before they were listed.

        Reads only those bodies from ``archive``. Call this before ``start``; it is idempotent.
        """
        self.require_same_inputs()
        if self.features.latest() < 0:
            return
        late_df = materialize(
            self._arrived(self.seen.read_all()).join(
                self._stored(), "download_id", "left_anti"
            )
        )
        if late_df.isEmpty():
            return
        if (
            not readable(late_df)
            .join(archive.keys(), ["download_id", *FILING_KEYS], "left_anti")
            .isEmpty()
        ):
            raise ValueError(
                f"The archive lacks downloads that the stream in {self.folder} has seen."
            )
        self.late_features.write(self._score(late_df, archive))

    def result(self) -> DataFrame:
        """Return each readable report's 68 feature columns and the scored ``accession_number`` and ``download_id``."""
        join_keys = ["cik_code", "accession_number"]
        latest_df = readable(
            latest_per_key(self._stored(), join_keys, ["download_id"])
        ).drop("reason")
        listed_df = latest_df.join(
            self.reports.withColumnRenamed("cik", "cik_code"), join_keys
        )
        dated_df = listed_df.withColumns(
            {"year": year("filing_date"), "date": col("filing_date")}
        )
        return dated_df.select(*latest_df.columns)
