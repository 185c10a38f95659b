"""Queries that score sections and filings with the lexicon and the tone models."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from filingtone.functions.keys import parse_batch_number
from filingtone.jobs.cohort import build_cohort
from filingtone.jobs.feature_run import FeatureRun
from filingtone.jobs.features import run_features, score_company
from filingtone.jobs.inputs import build_scorer_from_tables
from filingtone.jobs.results import describe_batches, label_batches
from filingtone.layout import SECTIONS
from filingtone.operators.features import delivered_features, unpivot_sections
from filingtone.operators.scoring import (
    Scorer,
    label_agreement,
    signed_tone,
    load_weight_models,
)
from filingtone.operators.sections import current_sections
from filingtone.sources.batches import read_batches, write_batches
from filingtone.sources.filings import Filings
from filingtone.sources.stored import save_table
from filingtone.sources.tables import Tables
from filingtone.workspace import materialize, resolve_output_folder


def _archive_kwargs(tables: Tables) -> dict:
    """Build the keyword arguments for raw filing jobs from the input tables."""
    return {"filings": Filings.open(tables), "scorer": build_scorer_from_tables(tables)}


def _feature_job(tables: Tables, output: str | None) -> Callable[..., FeatureRun]:
    output_dir = resolve_output_folder(tables.spark, output, "feature-run")
    return partial(
        run_features,
        tables.path("company_panel"),
        output_dir,
        **_archive_kwargs(tables),
    )


def _unpivot_features(wide_df: DataFrame) -> DataFrame:
    return unpivot_sections(wide_df, ["cik_code", "date"], ["year"])


def _model_predictions(tables: Tables) -> DataFrame:
    scorer = Scorer(flags=None, models=load_weight_models(tables["tone_weights"]))
    return scorer.model_verdicts(
        tables["section_texts"].select("section_id", "section_text")
    )


def _save_filing_features(tables: Tables, output: str | None = None) -> DataFrame:
    features = delivered_features(
        tables["section_texts"], build_scorer_from_tables(tables)
    )
    return save_table(
        features, resolve_output_folder(tables.spark, output, "filing-features")
    )


def chunk_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tone model's label, confidence and three class probabilities for every chunk."""
    return _model_predictions(Tables(spark, data_dir)).drop("word_count")


def signed_model_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tone from -1 to 1 per section and model, since confidence scores alone don't indicate polarity."""
    return signed_tone(_model_predictions(Tables(spark, data_dir)))


def chunk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12 metrics for every chunk to show how tone varies within a section."""
    tables = Tables(spark, data_dir)
    sections = tables["section_texts"].select("section_id", "section_text")
    return build_scorer_from_tables(tables).chunk_metrics(sections).drop("verdicts")


def section_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12 metrics for every delivered section with at least one token."""
    tables = Tables(spark, data_dir)
    return build_scorer_from_tables(tables).section_metrics(
        tables["section_texts"].drop("accession_number", "landed_at")
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize label agreement between the two models, with lexicon shares for the same chunks."""
    tables = Tables(spark, data_dir)
    sections = current_sections(tables["section_texts"]).select(
        "section_id", "section_name", "section_text"
    )
    return label_agreement(build_scorer_from_tables(tables).chunk_metrics(sections))


def wide_filing_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one wide feature row per filing and return each delivered section's word count and negative tone."""
    metric_cols = [
        f"{section}_{metric}"
        for section in SECTIONS
        for metric in ("word_count", "negative")
    ]
    features = _save_filing_features(Tables(spark, data_dir), output)
    return features.select("cik_code", "accession_number", "date", "year", *metric_cols)


def batched_result_sink(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    input_name: str = "sections.csv",
    started_at: datetime = datetime(2025, 4, 5, 9, 7),
    rewritten_batch: int = 0,
) -> DataFrame:
    """Write the filing features as labelled CSV batches, rewrite one batch, and summarize the output."""
    labelled = materialize(
        label_batches(
            _save_filing_features(Tables(spark, data_dir)), input_name, started_at
        )
    )
    output_dir = resolve_output_folder(spark, output, "batches")
    write_batches(labelled, output_dir)
    write_batches(
        labelled.filter(parse_batch_number("dataset") == rewritten_batch), output_dir
    )
    return describe_batches(
        read_batches(spark, output_dir, labelled.drop("dataset").schema)
    )


def company_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the feature job on the panel and unpivot each saved report into five rows, one per section."""
    return _unpivot_features(_feature_job(Tables(spark, data_dir), output)().results())


def company_features_resumed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the feature job for one work unit, then resume it to completion, skipping already analyzed company-years."""
    tables = Tables(spark, data_dir)
    run_job = partial(_feature_job(tables, output), tables.path("already_analyzed"))
    run_job(pieces_per_step=1, max_steps=1)
    return _unpivot_features(run_job().results())


def feature_run_progress(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pieces_per_step: int | None = None,
) -> DataFrame:
    """Run the feature job, saving after every batch, and return its progress ledger per five-company work unit."""
    run_job = _feature_job(Tables(spark, data_dir), output)
    return run_job(save_each_batch=True, pieces_per_step=pieces_per_step).ledger()


def single_company_features(
    spark: SparkSession,
    data_dir: str,
    cik: str = "0002900417",
    start_year: int = 2020,
    end_year: int = 2020,
) -> DataFrame:
    """Compute section features for one company's annual reports in a range of filing years."""
    return _unpivot_features(
        score_company(
            cik, start_year, end_year, **_archive_kwargs(Tables(spark, data_dir))
        )
    )


def bankrupt_cohort_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the company's latest assets and its last report's section features for each bankruptcy case."""
    tables = Tables(spark, data_dir)
    cohort = build_cohort(
        tables,
        build_scorer_from_tables(tables),
        resolve_output_folder(spark, output, "cohort"),
    )
    return unpivot_sections(
        cohort, ["case_id"], ["cik_code", "date", "assets_year", "assets"]
    )
