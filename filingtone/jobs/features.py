"""Compute one wide row of text features per annual report for a company-year panel.

Downloads are selected using metadata only. Sections are extracted and scored in the task that reads their text, so
only numeric metrics are shuffled. Section text is shuffled only with ``save_each_batch``, which partitions it by batch.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from filingtone.functions.keys import canonical_cik
from filingtone.jobs.feature_run import FeatureRun, Manifest
from filingtone.jobs.inputs import read_input
from filingtone.jobs.threads import run_concurrently, run_pipelined
from filingtone.operators.bodies import readable, rejected
from filingtone.operators.digests import table_digest
from filingtone.operators.features import report_features, report_features_by_task
from filingtone.operators.filing_index import FILING_KEYS
from filingtone.operators.panel import (
    BATCH_SIZE,
    company_batches,
    exclusion_flags,
    panel_companies,
    panel_years,
)
from filingtone.operators.scoring import Scorer
from filingtone.operators.sections import cut_sections
from filingtone.sources.archive import Archive
from filingtone.sources.filesystem import (
    exists,
    is_folder,
    touch_file,
    require_no_overlap,
)
from filingtone.sources.filings import Filings
from filingtone.sources.index import Index
from filingtone.sources.stored import save_parts, save_table, write_table
from filingtone.workspace import materialize

PANEL_COLUMNS = "cik_extracted string, ultimo_anno_disp int, fiscal_year int"
BATCHES_PER_WAVE = 50
# Overlap waves to keep the cores busy while one is being planned, merged or published.
MAX_CONCURRENT_WAVES = 4

_STAGED_SECTIONS_SCHEMA = (
    "download_id bigint, number bigint, section_name string, section_text string"
)


def select_panel_reports(
    index: Index, years: list[int], panel: DataFrame, exclusions: DataFrame | None
) -> DataFrame:
    """Return the annual reports filed in ``years``, omitting excluded company-years."""
    reports = index.reports(min(years, default=None), max(years, default=None))
    reports = reports.withColumn("fiscal_year", F.year("filing_date")).filter(
        col("fiscal_year").isin(years)
    )
    if exclusions is not None:
        excluded_keys = exclusion_flags(panel, exclusions).filter(~col("run_analysis"))
        reports = reports.join(excluded_keys, ["cik", "fiscal_year"], "left_anti")
    return reports.select(*FILING_KEYS, "filing_date")


def _input_name(spark: SparkSession, path: str) -> str:
    """Return the input's base name, using a ``.csv`` extension for Parquet tables and folders of part files."""
    name = path.rstrip("/").rpartition("/")[2]
    return (
        f"{name.partition('.')[0]}.csv"
        if name.endswith(".parquet") or is_folder(spark, path)
        else name
    )


def _compute_input_digests(
    panel: DataFrame, exclusions: DataFrame | None, scorer: Scorer
) -> dict[str, str | None]:
    """Hash the inputs that, along with the plan, determine a run's results. Row order and extra columns are ignored."""
    return {
        "scorer": scorer.digest(),
        "panel": table_digest(
            panel.select("cik_extracted", "ultimo_anno_disp", "fiscal_year")
        ),
        "exclusions": (
            None if exclusions is None else table_digest(exclusions.select("cik_code"))
        ),
    }


def _open_previous_run(run: FeatureRun, folder: str, scorer: Scorer) -> FeatureRun:
    require_no_overlap(run.spark, run.folder, folder)
    previous_run = FeatureRun(run.spark, folder)
    if not previous_run.is_planned():
        raise FileNotFoundError(f"{folder} holds no feature run.")
    if previous_run.manifest.scorer != scorer.digest():
        raise ValueError(
            f"The run in {folder} has another lexicon or model, so its scores can't be carried over."
        )
    return previous_run


def _flag_carried_over(
    reports: DataFrame, previous_run: FeatureRun | None
) -> DataFrame:
    """Add ``is_carried``: whether the previous run scored the same download, regardless of filing date."""
    if previous_run is None:
        return reports.withColumn("is_carried", lit(False))
    join_keys = ["download_id", *FILING_KEYS]
    scored = previous_run.scored_downloads().select(
        *join_keys, lit(True).alias("is_carried")
    )
    return reports.join(scored, join_keys, "left").fillna({"is_carried": False})


def _filter_reports_to_score(plan: DataFrame) -> DataFrame:
    return readable(plan).filter("NOT is_carried")


def _write_plan(
    run: FeatureRun,
    panel: DataFrame,
    exclusions: DataFrame | None,
    filings: Filings,
    previous_run: FeatureRun | None,
) -> int:
    """Write the plan and the rejected reports, and return the company count, or 0 if the panel has no years."""

    def locate_reports() -> tuple[DataFrame, bool]:
        # Clamp out-of-range years to 0 or 10000, so at most about ten thousand rows are collected to the driver.
        years = (
            panel_years(panel)
            .selectExpr("greatest(0, least(year, 10000))")
            .distinct()
            .collect()
        )
        reports = select_panel_reports(
            filings.index,
            [year for (year,) in years if 0 < year < 10000],
            panel,
            exclusions,
        )
        return filings.archive.locate(
            reports.join(panel_companies(panel), "cik", "left_semi")
        ), bool(years)

    def number_companies() -> tuple[DataFrame, int]:
        companies = materialize(
            company_batches(panel, 1).select("cik", col("batch").alias("number"))
        )
        return companies, companies.count()

    (reports, has_years), (companies, n_companies) = run_concurrently(
        locate_reports, number_companies
    )
    # Sort by company number so that each step can skip the Parquet pages of other companies.
    sorted_reports = (
        _flag_carried_over(reports, previous_run)
        .join(companies, "cik")
        .sortWithinPartitions("number")
    )
    plan = save_table(sorted_reports, f"{run.folder}/plan")
    write_table(rejected(plan), f"{run.folder}/rejected")
    return n_companies * has_years


def _require_same_inputs(
    run: FeatureRun, current_inputs: dict, archive: Archive
) -> None:
    changed = [
        name
        for name, value in current_inputs.items()
        if getattr(run.manifest, name) != value
    ]
    if (
        not _filter_reports_to_score(run.plan())
        .join(archive.keys(), ["download_id", *FILING_KEYS], "left_anti")
        .isEmpty()
    ):
        changed.append("downloads")
    if changed:
        raise ValueError(
            f"The run in {run.folder} was started with other inputs: {', '.join(changed)}."
        )


def _stage_sections(
    run: FeatureRun, plan: DataFrame, archive: Archive, first_piece: int
) -> Callable[[range], DataFrame]:
    """Stage the sections of all pending reports, partitioned by wave, and return a reader for a step's sections.

    A wave's companies are spread across the archive, so without staging every wave would need a full scan. Archive
    slices staged by a previous attempt are skipped.
    """
    spark = run.spark
    manifest = run.manifest
    folders = []
    pending = _filter_reports_to_score(plan).filter(
        manifest.selects(range(first_piece, manifest.n_pieces))
    )
    pending = pending.withColumn(
        "wave", floor(manifest.piece() / manifest.pieces_per_wave)
    )
    for name, reports in archive.slices(pending).items():
        folders.append(folder := f"{run.folder}/sections/{name}")
        if not exists(spark, f"{folder}/_CUT"):
            bodies = (
                part.drop(*FILING_KEYS)
                for part in archive.bodies_with(reports, "wave", "number")
            )
            save_parts(
                [
                    cut_sections(part).sortWithinPartitions("wave", "number")
                    for part in bodies
                ],
                folder,
                "wave",
            )
            touch_file(spark, f"{folder}/_CUT")

    def read_sections(step: range) -> DataFrame:
        paths = (
            f"{folder}/wave={step.start // manifest.pieces_per_wave}"
            for folder in folders
        )
        sections = spark.read.schema(_STAGED_SECTIONS_SCHEMA).parquet(
            *(path for path in paths if exists(spark, path))
        )
        return sections.filter(manifest.selects(step))

    return read_sections


def _run_steps(
    run: FeatureRun,
    steps: list[range],
    archive: Archive,
    scorer: Scorer,
    save_each_batch: bool,
) -> None:
    """Score and commit the given steps.

    A single step without per-batch commits reads directly from the archive, unless staged sections already exist.
    """
    plan = run.plan()
    use_staging = (
        save_each_batch or len(steps) > 1 or exists(run.spark, f"{run.folder}/sections")
    )
    read_staged = (
        _stage_sections(run, plan, archive, steps[0].start) if use_staging else None
    )

    def process_step(step: range) -> None:
        is_pending = run.unrecorded(step)
        reports = plan.filter(is_pending)
        sections = (
            read_staged(step).filter(is_pending)
            if read_staged
            else cut_sections(archive.bodies(_filter_reports_to_score(reports)))
        )
        inputs = reports, sections, scorer, run.carried(step)
        by_batch = partial(run.manifest.by_batch, step)
        run.record(
            step,
            (
                report_features_by_task(*inputs, by_batch)
                if save_each_batch
                else report_features(*inputs)
            ),
        )

    # Steps smaller than a wave are meant to limit the work lost on interruption, so run them sequentially.
    has_full_waves = any(len(step) == run.manifest.pieces_per_wave for step in steps)
    run_pipelined(
        steps, process_step, run.finish, MAX_CONCURRENT_WAVES if has_full_waves else 1
    )


def run_features(
    panel_file: str,
    output_folder: str,
    exclusion_file: str | None = None,
    *,
    filings: Filings,
    scorer: Scorer,
    earlier_run: str | None = None,
    started_at: datetime | None = None,
    batch_size: int = BATCH_SIZE,
    batches_per_wave: int = BATCHES_PER_WAVE,
    save_each_batch: bool = False,
    pieces_per_step: int | None = None,
    max_steps: int | None = None,
) -> FeatureRun:
    """Score the annual reports of a panel's companies, and write the results in batches of companies.

    Results and progress are committed once per wave of batches, which should be large enough to saturate the cluster,
    or after every ``pieces_per_step`` pieces of up to five companies. ``max_steps`` limits the steps run by this call.
    With ``save_each_batch``, each batch is scored and immediately committed by a single task, so an interruption loses
    only the batches in progress.

    If the output folder already contains a run, it is resumed with its original plan, labels and waves, and only
    uncommitted pieces are scored. Resuming fails if the panel, exclusion list, lexicon, model or batch size has
    changed, or if a planned download is missing from the archive. Newly archived downloads are ignored.

    To incrementally process data that has landed since a previous run, finished or not, start a new run with that
    run's folder as ``earlier_run``. The result matches a full recompute, but bodies that were already scored aren't
    read again. The panel may differ; the scorer must be the same, and each ``download_id`` must still identify the
    same text.
    """
    if (
        min(
            batch_size,
            batches_per_wave,
            1 if pieces_per_step is None else pieces_per_step,
        )
        < 1
    ):
        raise ValueError("Batches, waves and steps can't be empty.")
    spark = filings.index.rows.sparkSession
    bad_records_path = f"{output_folder}/bad_records"
    run, exclusions = FeatureRun(spark, output_folder), None
    panel = read_input(
        spark, panel_file, PANEL_COLUMNS, f"{bad_records_path}/panel", row_id="row_id"
    )
    if exclusion_file:
        exclusions = read_input(
            spark, exclusion_file, "cik_code string", f"{bad_records_path}/exclusions"
        )

    if run.is_planned():
        _require_same_inputs(
            run,
            _compute_input_digests(panel, exclusions, scorer)
            | {"batch_size": batch_size},
            filings.archive,
        )
        run.publish()
    else:
        label = _input_name(spark, panel_file), (started_at or datetime.now()).replace(
            tzinfo=None
        )
        previous_run = (
            None
            if earlier_run is None
            else _open_previous_run(run, earlier_run, scorer)
        )
        n_companies, digests = run_concurrently(
            lambda: _write_plan(run, panel, exclusions, filings, previous_run),
            lambda: _compute_input_digests(panel, exclusions, scorer),
        )
        if previous_run is not None:
            run.carry_over(previous_run, batch_size * batches_per_wave)
        sizes = n_companies, batch_size, batches_per_wave
        run.save_manifest(Manifest(*label, *sizes, **digests, earlier_run=earlier_run))
    if save_each_batch and any(map(callable, scorer.models.values())):
        # Spark reshuffles after a Python function, so callable models need a separate step for each batch.
        pieces_per_batch = run.manifest.pieces_per_batch
        save_each_batch = False
        pieces_per_step = min(pieces_per_step or pieces_per_batch, pieces_per_batch)
    if steps := list(islice(run.pending_steps(pieces_per_step), max_steps)):
        _run_steps(run, steps, filings.archive, scorer, save_each_batch)
    return run


def score_company(
    cik: str,
    start_year: int | None,
    end_year: int | None,
    *,
    filings: Filings,
    scorer: Scorer,
) -> DataFrame:
    """Return the wide feature rows for one company's reports in a range of filing years.

    Every scan is filtered by CIK, and a stored archive is pruned to the partitions for that company and those years.
    """
    index, archive = filings.of_companies([canonical_cik(lit(str(cik)))])
    located, _ = run_concurrently(
        lambda: materialize(
            readable(archive.locate(index.reports(start_year, end_year)))
        ),
        scorer.prepare,
    )
    reports = located.select("cik", "filing_date", "download_id")
    return report_features(reports, cut_sections(archive.bodies(located)), scorer).drop(
        "download_id"
    )
