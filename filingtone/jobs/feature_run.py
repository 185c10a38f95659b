"""Manage a feature run's output folder: its plan, progress checkpoints and results."""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, inline

from filingtone.functions.keys import batch_label, parse_batch_number
from filingtone.layout import FEATURE_COLUMNS, FEATURE_SCHEMA, METRIC_TYPES, SECTIONS
from filingtone.operators.bodies import readable
from filingtone.operators.features import unpivot_sections
from filingtone.operators.tallies import observe_sums
from filingtone.sources.batches import read_batches, write_batches
from filingtone.sources.filesystem import exists, make_folder, touch_file
from filingtone.sources.stored import (
    VersionedTable,
    append_by_task,
    is_write_complete,
    write_table,
)
from filingtone.sources.tables import create_small_table

log = logging.getLogger(__name__)

PIECE_SIZE = 5

_MANIFEST = (
    "input_name string, started_at timestamp_ntz, n_companies bigint, batch_size int, batches_per_wave int, "
    "panel string, exclusions string, scorer string, earlier_run string"
)
_PLAN = (
    "cik string, accession_number string, filing_date date, number bigint, download_id bigint, reason string, "
    "attempts bigint, is_carried boolean"
)
_CARRIED = (
    "wave bigint, number bigint, download_id bigint, section_name string, "
    + ", ".join(
        f"{metric} {data_type.simpleString()}"
        for metric, data_type in METRIC_TYPES.items()
    )
)
_COUNTS = ("n_companies", "listed", "saved", "rejected", "total_words")
_LEDGER = ", ".join(f"{name} bigint" for name in ("piece", "batch", *_COUNTS))
_PROGRESS = f"{_LEDGER}, features array<{FEATURE_SCHEMA.simpleString()}>"


class Manifest(NamedTuple):
    """Metadata fixed when a run is created: its label, its size, and digests of the inputs that determine its results.

    Companies are numbered in panel order and grouped into pieces of up to five and batches of ``batch_size``. A wave
    is a group of ``batches_per_wave`` batches.
    """

    input_name: str
    started_at: datetime
    n_companies: int
    batch_size: int
    batches_per_wave: int
    panel: str
    exclusions: str | None
    scorer: str
    earlier_run: str | None

    @property
    def piece_size(self) -> int:
        """Number of companies per piece; less than ``PIECE_SIZE`` if ``batch_size`` is not a multiple of it."""
        return math.gcd(self.batch_size, PIECE_SIZE)

    @property
    def n_pieces(self) -> int:
        """Total number of pieces; the last one may be partial."""
        return -(-self.n_companies // self.piece_size)

    @property
    def pieces_per_batch(self) -> int:
        """Number of pieces per batch. A piece never spans two batches."""
        return self.batch_size // self.piece_size

    @property
    def pieces_per_wave(self) -> int:
        """Number of pieces per wave, which is also the maximum step size."""
        return self.pieces_per_batch * self.batches_per_wave

    def batches_before(self, piece: int) -> int:
        """Return the number of complete batches once all pieces before ``piece`` are done."""
        return (
            math.ceil(piece / self.pieces_per_batch)
            if piece == self.n_pieces
            else piece // self.pieces_per_batch
        )

    def piece(self) -> Column:
        """Return an expression that derives the piece index from the company ``number`` column."""
        return expr(f"number div {self.piece_size}")

    def selects(self, pieces: range) -> Column:
        """Return a predicate for rows whose company ``number`` falls within ``pieces``."""
        return col("number").between(
            pieces.start * self.piece_size, pieces.stop * self.piece_size - 1
        )

    def by_batch(self, pieces: range, df: DataFrame) -> DataFrame:
        """Repartition the rows of ``pieces`` into one partition per batch, adding the partition ID as ``task``."""
        first_batch, last_batch = (
            piece // self.pieces_per_batch for piece in (pieces[0], pieces[-1])
        )
        partition_id = expr(f"int(number div {self.batch_size} - {first_batch})")
        return df.withColumn("task", partition_id).repartitionById(
            last_batch - first_batch + 1, "task"
        )


@dataclass(frozen=True)
class FeatureRun:
    """The persisted state and results of one feature run.

    ``plan`` holds each listed report with its selected download, ``rejected`` the reports that can't be scored,
    ``carried`` the scores reused from a previous run, and ``manifest``, which is written last, the run metadata.
    Each step writes one table to ``progress``. A piece's feature rows are nested in its ledger row, so both are
    committed atomically. A piece is committed as soon as its task finishes, even if its step never does.
    The batches that a step completes are then published to ``results``, as one labelled CSV dataset each.
    """

    spark: SparkSession
    folder: str

    @property
    def results_folder(self) -> str:
        """Folder containing the published CSV batches."""
        return f"{self.folder}/results"

    @property
    def _progress(self) -> VersionedTable:
        """Progress table, versioned by each step's exclusive end piece index."""
        return VersionedTable(self.spark, f"{self.folder}/progress")

    def is_planned(self) -> bool:
        """Return whether planning has completed, i.e. the manifest is fully written."""
        return is_write_complete(self.spark, f"{self.folder}/manifest")

    def save_manifest(self, manifest: Manifest) -> None:
        """Write the manifest, marking the run as planned. Call this only after the plan is written."""
        make_folder(self.spark, self.results_folder)
        write_table(
            create_small_table(self.spark, [manifest], _MANIFEST),
            f"{self.folder}/manifest",
        )

    @cached_property
    def manifest(self) -> Manifest:
        """The stored manifest."""
        return Manifest(
            *self.spark.read.schema(_MANIFEST)
            .parquet(f"{self.folder}/manifest")
            .first()
        )

    def pending_steps(self, pieces_per_step: int | None = None) -> Iterator[range]:
        """Yield the remaining pieces in ranges of at most ``pieces_per_step`` that never cross a wave boundary."""
        start = max(self._progress.latest(), 0)
        wave_size = self.manifest.pieces_per_wave
        while start < self.manifest.n_pieces:
            stop = min(
                start + (pieces_per_step or wave_size),
                (start // wave_size + 1) * wave_size,
                self.manifest.n_pieces,
            )
            yield range(start, stop)
            start = stop

    def unrecorded(self, pieces: range) -> Column:
        """Return a predicate on the company ``number`` that selects a step's uncommitted pieces."""
        manifest = self.manifest
        wave_size = self.manifest.pieces_per_wave
        versions = [
            v
            for v in self._progress.started(pieces.start)
            if v <= (pieces.start // wave_size + 1) * wave_size
        ]
        if not versions:
            return manifest.selects(pieces)
        committed = [
            piece
            for (piece,) in self._read(versions).select("piece").collect()
            if piece in pieces
        ]
        return manifest.selects(pieces) & ~manifest.piece().isin(committed)

    def record(self, pieces: range, reports: DataFrame) -> None:
        """Write a step's progress from its listed reports, each with a company ``number``, ``reason`` and features.

        Reports partitioned by ``Manifest.by_batch`` are not shuffled again.
        """
        manifest = self.manifest
        keys = ["task", "piece"] if "task" in reports.columns else ["piece"]
        word_count_sql = " + ".join(
            f"coalesce({section}_word_count, 0)" for section in SECTIONS
        )
        # A company has at most one report per day, which bounds the rows collected per piece.
        by_piece = reports.withColumn("piece", manifest.piece()).groupBy(*keys)
        aggregated = by_piece.agg(
            count("*").alias("listed"),
            count_if(col("reason").isNull()).alias("saved"),
            count("reason").alias("rejected"),
            expr(f"sum({word_count_sql}) AS total_words"),
            expr(
                f"collect_list(if(reason IS NULL, struct({', '.join(FEATURE_COLUMNS)}), NULL)) AS features"
            ),
        )
        planned = self.spark.range(pieces.start, pieces.stop).selectExpr(
            "id AS piece",
            f"id div {manifest.pieces_per_batch} AS batch",
            f"least({manifest.piece_size}, {manifest.n_companies} - id * {manifest.piece_size}) AS n_companies",
            f"id * {manifest.piece_size} AS number",
        )
        planned = planned.filter(self.unrecorded(pieces))
        if "task" in keys:
            planned = manifest.by_batch(pieces, planned).hint("merge")
        progress = (
            planned.join(aggregated, keys, "left").drop("task", "number").fillna(0)
        )
        ledger, totals = observe_sums(progress, **{name: name for name in _COUNTS})
        append_by_task(ledger, self._progress.path(pieces.stop))
        log.info(
            "Saved pieces %d-%d of %d in %s: %s.",
            pieces[0],
            pieces[-1],
            manifest.n_pieces,
            self.folder,
            totals(),
        )

    def finish(self, pieces: range) -> None:
        """Mark a recorded step as finished and publish the batches it completes. Steps must finish in order."""
        self._progress.finish(pieces.stop)
        self.publish()

    def _read(self, versions: list[int]) -> DataFrame:
        return self.spark.read.schema(_PROGRESS).parquet(
            *map(self._progress.path, versions)
        )

    def _recorded(self, after_piece: int = 0) -> DataFrame:
        return self._read(self._progress.started(after_piece))

    def _publication_mark(self, version: int) -> str:
        return f"{self._progress.path(version)}/_PUBLISHED"

    def _n_published(self) -> int:
        version = self._progress.latest()
        while version > 0 and not exists(self.spark, self._publication_mark(version)):
            version = self._progress.latest(before=version)
        return self.manifest.batches_before(max(version, 0))

    def _rows_from(self, start_batch: int) -> DataFrame:
        progress = self._recorded(start_batch * self.manifest.pieces_per_batch)
        return progress.filter(col("batch") >= start_batch).select(
            "batch", inline("features")
        )

    def publish(self) -> None:
        """Write all complete, unpublished batches as CSV in a single partitioned write."""
        manifest = self.manifest
        version = self._progress.latest()
        start_batch = self._n_published()
        end_batch = manifest.batches_before(max(version, 0))
        if start_batch < end_batch:
            label = batch_label(manifest.input_name, manifest.started_at, col("batch"))
            features = (
                self._rows_from(start_batch)
                .filter(col("batch") < end_batch)
                .withColumn("dataset", label)
            )
            write_batches(features.drop("batch"), self.results_folder)
            touch_file(self.spark, self._publication_mark(version))

    def ledger(self) -> DataFrame:
        """Return each committed piece's counts of companies, reports (listed, saved and rejected) and words."""
        return self._recorded().drop("features")

    def results(self) -> DataFrame:
        """Return the 68 feature columns for all committed pieces, including those in unpublished batches."""
        n_published = self._n_published()
        unpublished = self._rows_from(n_published).drop("batch")
        if not n_published:
            return unpublished
        published = read_batches(self.spark, self.results_folder).filter(
            parse_batch_number("dataset") < n_published
        )
        return unpublished.union(published.drop("dataset"))

    def plan(self) -> DataFrame:
        """Return the planned reports with their company ``number`` and ``download_id`` or rejection ``reason``."""
        return (
            self.spark.read.schema(_PLAN)
            .parquet(f"{self.folder}/plan")
            .fillna({"is_carried": False})
        )

    def scored_downloads(self) -> DataFrame:
        """Return the plan rows whose features are committed, including reports with no sections."""
        return readable(self.plan()).join(
            self.ledger(), self.manifest.piece() == col("piece"), "left_semi"
        )

    def carry_over(self, previous_run: "FeatureRun", companies_per_wave: int) -> None:
        """Copy the scores of downloads flagged ``is_carried``, so that resuming doesn't depend on the previous run."""
        scored = previous_run.scored_downloads().selectExpr(
            "cik AS cik_code", "filing_date AS date", "download_id"
        )
        reusable = self.plan().filter("is_carried").select("download_id", "number")
        features = previous_run._rows_from(0).join(
            scored.join(reusable, "download_id"), ["cik_code", "date"]
        )
        sections = unpivot_sections(features, ["number", "download_id"]).dropna(
            subset="word_count"
        )
        with_wave = sections.withColumn(
            "wave", expr(f"number div {companies_per_wave}")
        )
        write_table(with_wave, f"{self.folder}/carried", "wave", sort_by=["number"])

    def carried(self, pieces: range) -> DataFrame | None:
        """Return a step's reused section metrics by ``download_id``, or None if there is no previous run."""
        if self.manifest.earlier_run is None:
            return None
        metrics = self.spark.read.schema(_CARRIED).parquet(f"{self.folder}/carried")
        in_wave = col("wave") == pieces.start // self.manifest.pieces_per_wave
        return metrics.filter(in_wave & self.manifest.selects(pieces)).drop(
            "wave", "number"
        )

    def rejected(self) -> DataFrame:
        """Return the reports that can't be scored, with their rejection reason."""
        return self.spark.read.parquet(f"{self.folder}/rejected")
