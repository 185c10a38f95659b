"""Tests for the feature job's batching, batch labels and restarts."""

import time
from dataclasses import replace
from datetime import datetime
from functools import partial
from threading import Event

import pytest
from pyspark.sql.functions import udf

from filingtone.jobs import feature_run
from filingtone.jobs.chain import run_pipeline
from filingtone.jobs.feature_run import FeatureRun
from filingtone.jobs.features import run_features, score_company
from filingtone.jobs.filings import load_archive, store_filings
from filingtone.layout import FEATURE_COLUMNS
from filingtone.sources.archive import Archive
from filingtone.sources.filings import Filings
from filingtone.sources.text_files import write_archive
from tests.compare import (
    assert_rows_equal,
    operator_input_columns,
    csv_rows,
    recorded_plans,
)
from tests.samples import (
    ID_HEADERS,
    REPORT,
    TEXT_COLUMNS,
    document,
    raw_filing_row,
    submission_file_row,
)

START = datetime(2025, 4, 5, 9, 7)
FILERS = (1, 5, 6, 200, 201, 211)


@pytest.fixture
def archive(table, scorer):
    """Index 2019-2021 reports for companies 1-3. Only the first download has headings; company 3 has no downloads."""
    entries = [(year, f"{year}-03-01", "10-K") for year in (2019, 2020, 2021)]
    filing_keys = [(cik, year) for cik in (1, 2) for year in (2019, 2020, 2021)]
    downloads = (
        raw_filing_row(i, *key, document("" if i else REPORT))
        for i, key in enumerate(filing_keys)
    )
    index_files_df = table(
        "submission_files",
        *(submission_file_row(cik, cik, *entries) for cik in (1, 2, 3)),
    )
    return {
        "filings": Filings.landed(index_files_df, table("raw_filings", *downloads)),
        "scorer": scorer,
    }


@pytest.fixture
def panel_file(tmp_path):
    path = tmp_path / "panel.csv"
    path.write_text(
        "CIK_extracted,Ultimo anno disp.,year\n2.0,2020,2019\n1,2020,2020\n3,2020,2020\n02,2020,2019\n"
    )
    return str(path)


def test_interrupted_run_resumes_without_losing_or_repeating_work(
    spark, archive, panel_file, tmp_path, monkeypatch
):
    (tmp_path / "done.csv").write_text("cik_code\n2\n")
    results_dir = tmp_path / "run" / "results"

    def run_job(**options):
        options |= {"batch_size": 1, "batches_per_wave": 1}
        return run_features(
            panel_file, f"{tmp_path}/run", f"{tmp_path}/done.csv", **archive, **options
        )

    def interrupt(*_):
        raise InterruptedError

    run_job(started_at=START, max_steps=1)
    initial_files = set(results_dir.rglob("*.csv"))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(feature_run, "write_batches", interrupt)
        run_job()
    assert set(results_dir.rglob("*.csv")) == initial_files
    committed_df = FeatureRun(spark, f"{tmp_path}/run").results()
    assert_rows_equal(
        committed_df.select("cik_code", "year"), [("2", 2020), ("1", 2019), ("1", 2020)]
    )

    run = run_job()
    assert_rows_equal(
        run.results().select(
            "cik_code", "year", "item1_section", "item1a_word_count", "item1a_negative"
        ),
        [
            ("1", 2019, "item1", 8, 3 / 8),
            ("1", 2020, None, None, None),
            ("2", 2020, None, None, None),
        ],
    )
    assert_rows_equal(
        run.rejected().select("cik", "reason"), [("3", "not_downloaded")] * 2
    )
    assert [tuple(row) for row in csv_rows(results_dir)] == [FEATURE_COLUMNS] * 3
    all_files = set(results_dir.rglob("*.csv"))
    assert initial_files < all_files

    run_job()
    assert set(results_dir.rglob("*.csv")) == all_files


def test_archive_reload_before_restart_preserves_ids_and_scores(
    spark, archive, panel_file, table, tmp_path
):
    def ingest_filings(*word_counts):
        rows = (
            raw_filing_row(0, cik, 2020, document("Item 1 " + "word " * n_words))
            for cik, n_words in word_counts
        )
        write_archive(table("raw_filings", *rows), f"{tmp_path}/files")
        return load_archive(spark, f"{tmp_path}/files", f"{tmp_path}/table")

    def run_job(downloads, **options):
        inputs = archive | {"filings": archive["filings"]._replace(archive=downloads)}
        return run_features(
            panel_file, f"{tmp_path}/run", batch_size=1, **inputs, **options
        )

    run_job(ingest_filings((1, 10), (2, 20), (3, 30)), max_steps=1)
    reloaded = ingest_filings((19, 999))
    assert_rows_equal(
        reloaded.rows.select("download_id", "cik"),
        [(1, "1"), (2, "2"), (3, "3"), (4, "19")],
    )
    assert_rows_equal(
        run_job(reloaded).results().select("cik_code", "item1_word_count"),
        [("1", 10), ("2", 20), ("3", 30)],
    )


def test_restart_with_different_inputs_raises(
    archive, panel_file, table, flags, tmp_path
):
    run_features(panel_file, f"{tmp_path}/run", max_steps=0, **archive)
    (tmp_path / "other.csv").write_text(
        "CIK_extracted,Ultimo anno disp.,year\n1,2020,2020\n"
    )
    (tmp_path / "done.csv").write_text("cik_code\n2\n")
    changed_inputs = {
        "scorer": replace(archive["scorer"], flags=flags.filter("word <> 'loss'")),
        "filings": archive["filings"]._replace(
            archive=Archive(table("raw_filings", raw_filing_row(0, 9, 1, "another")))
        ),
    }
    with pytest.raises(
        ValueError, match="scorer, panel, exclusions, batch_size, downloads"
    ):
        run_features(
            f"{tmp_path}/other.csv",
            f"{tmp_path}/run",
            f"{tmp_path}/done.csv",
            batch_size=5,
            **changed_inputs,
        )


@pytest.fixture
def start_large(table, scorer, tmp_path):
    """Return a job runner for 211 companies. Each of the ``FILERS`` has a report whose word count equals its CIK."""
    lines = [
        "CIK_extracted,Ultimo anno disp.,year",
        *(f"{cik},,2020" for cik in range(1, 212)),
    ]
    (tmp_path / "panel.csv").write_text("\n".join(lines))
    filings = Filings.landed(
        table(
            "submission_files",
            *(
                submission_file_row(n, n, (1, "2020-03-01", "10-K"))
                for n in (2, *FILERS)
            ),
        ),
        table(
            "raw_filings",
            *(
                raw_filing_row(n, n, 1, document("Item 7 " + "word " * n))
                for n in FILERS
            ),
        ),
    )
    return partial(
        run_features,
        f"{tmp_path}/panel.csv",
        filings=filings,
        scorer=scorer,
        started_at=START,
    )


def test_wave_query_count_is_independent_of_batch_count_and_text_is_not_shuffled(
    spark, start_large, tmp_path
):
    query_counts = set()
    for batch_size in (500, 5):
        with recorded_plans(spark) as plans:
            start_large(f"{tmp_path}/run{batch_size}", batch_size=batch_size)
        query_counts.add(len(plans))
    assert len(query_counts) == 1
    assert not TEXT_COLUMNS & {
        *operator_input_columns("Exchange", plans),
        *operator_input_columns("WriteFiles", plans),
    }
    labels = {path.name for path in (tmp_path / "run5/results").glob("dataset=*")}
    assert labels == {f"dataset=panel_5_9_7_{batch}" for batch in (0, 1, 39, 40, 42)}


def test_stored_archive_is_not_reread_on_resume(spark, archive, panel_file, tmp_path):
    stored_filings = store_filings(
        *(source.rows for source in archive["filings"]), f"{tmp_path}/store"
    )
    inputs = archive | {
        "filings": stored_filings,
        "batch_size": 1,
        "batches_per_wave": 1,
    }
    (tmp_path / "panel.csv").write_text(
        "CIK_extracted,Ultimo anno disp.,year\n3,,2019\n2,,2020\n1,,2020\n"
    )
    with recorded_plans(spark) as plans:
        run_features(panel_file, f"{tmp_path}/run", max_steps=2, **inputs)
    assert not TEXT_COLUMNS & set(operator_input_columns("Exchange", plans))
    # Corrupt the stored filing bodies so that any attempt to read them fails.
    for path in tmp_path.glob("store/raw_filings.parquet/load=*/**/*.parquet"):
        path.write_bytes(b"gone")
    results_df = run_features(panel_file, f"{tmp_path}/run", **inputs).results()
    expected = [("1", 2019, 8), ("1", 2020, None), ("2", 2019, None), ("2", 2020, None)]
    assert_rows_equal(
        results_df.select("cik_code", "year", "item1a_word_count"), expected
    )


def test_late_interruption_preserves_completed_batches_and_pieces(
    spark, start_large, tmp_path, monkeypatch
):
    run_job = partial(start_large, f"{tmp_path}/run", batches_per_wave=1)
    run = FeatureRun(spark, f"{tmp_path}/run")
    original_record = FeatureRun.record

    def fail_on_second_batch(self, pieces, reports):
        if pieces.start > 0:
            raise InterruptedError
        original_record(self, pieces, reports)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FeatureRun, "record", fail_on_second_batch)
        run_job()
    assert_rows_equal(run.results().select("item7_word_count"), zip(FILERS[:4]))
    assert_rows_equal(
        run_job(pieces_per_step=1, max_steps=1).results().select("item7_word_count"),
        zip(FILERS[:5]),
    )
    assert list(run.pending_steps()) == [range(41, 43)]

    assert run_job().ledger().count() == 43
    assert_rows_equal(
        run.ledger().filter("listed > 0"),
        [
            (0, 0, 5, 3, 2, 1, 6),
            (1, 0, 5, 1, 1, 0, 6),
            (39, 0, 5, 1, 1, 0, 200),
            (40, 1, 5, 1, 1, 0, 201),
            (42, 1, 1, 1, 1, 0, 211),
        ],
    )
    assert [
        row["cik_code"]
        for row in csv_rows(tmp_path / "run/results/dataset=panel_5_9_7_1")
    ] == ["201", "211"]


def test_save_each_batch_query_count_is_independent_of_batch_count(
    spark, start_large, scorer, tmp_path
):
    scorer.prepare()
    query_counts = set()
    for batch_size, n_batches in ((200, 2), (20, 11)):
        with recorded_plans(spark) as plans:
            run = start_large(
                f"{tmp_path}/run{batch_size}",
                batch_size=batch_size,
                save_each_batch=True,
            )
        query_counts.add(len(plans))
        assert len(run.ledger().inputFiles()) == n_batches
    assert len(query_counts) == 1

    refreshed_run = start_large(
        f"{tmp_path}/refreshed", earlier_run=run.folder, save_each_batch=True
    )
    assert_rows_equal(refreshed_run.results().select("item7_word_count"), zip(FILERS))


def test_committed_batch_is_preserved_when_its_wave_fails(
    spark, start_large, tmp_path, monkeypatch
):
    run_job = partial(start_large, f"{tmp_path}/run", save_each_batch=True)
    append = feature_run.append_by_task

    @udf("boolean")
    def fail_after_first_batch(batch):
        deadline = time.monotonic() + 60
        while (
            batch
            and not any(tmp_path.glob("run/progress/*/*.parquet"))
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        if batch:
            raise InterruptedError("the task died")
        return True

    failing_filter = fail_after_first_batch.asNondeterministic()("batch")
    with recorded_plans(spark) as plans, monkeypatch.context() as patch, pytest.raises(
        Exception, match="task died"
    ):
        patch.setattr(
            feature_run,
            "append_by_task",
            lambda df, path: append(df.filter(failing_filter), path),
        )
        run_job()
    assert "word_count" not in operator_input_columns("Exchange", plans)
    assert_rows_equal(
        FeatureRun(spark, f"{tmp_path}/run").results().select("item7_word_count"),
        zip(FILERS[:4]),
    )

    run = run_job(pieces_per_step=41)
    assert_rows_equal(run.ledger().select("piece"), zip(range(43)))
    assert_rows_equal(run.results().select("item7_word_count"), zip(FILERS))


def test_batch_is_committed_while_next_is_scored_and_is_not_rescored(
    spark, start_large, scorer, tmp_path
):
    def run_with_failing_model(failing_word_count, **options):
        @udf("array<double>")
        def model(text):
            if len(text.split()) != failing_word_count:
                return [0.0, 1.0, 0.0]
            deadline = time.monotonic() + 60
            while (
                not any(tmp_path.glob("run/progress/*/*.parquet"))
                and time.monotonic() < deadline
            ):
                time.sleep(0.1)
            raise InterruptedError("the model died")

        failing_scorer = replace(scorer, models={"finbert": model})
        return start_large(
            f"{tmp_path}/run", scorer=failing_scorer, save_each_batch=True, **options
        )

    with pytest.raises(Exception, match="the model died"):
        run_with_failing_model(211)
    run = FeatureRun(spark, f"{tmp_path}/run")
    assert_rows_equal(run.ledger().select("piece"), zip(range(40)))
    assert_rows_equal(run.results().select("item7_word_count"), zip(FILERS[:4]))

    run_with_failing_model(200, pieces_per_step=41)
    assert_rows_equal(run.ledger().select("piece"), zip(range(43)))
    assert_rows_equal(run.results().select("item7_word_count"), zip(FILERS))


def test_waves_run_concurrently_and_later_commit_is_preserved_when_earlier_wave_fails(
    spark, start_large, tmp_path, monkeypatch
):
    run_job = partial(start_large, f"{tmp_path}/run", batches_per_wave=1)
    run = FeatureRun(spark, f"{tmp_path}/run")
    original_record = FeatureRun.record
    later_wave_committed = Event()

    def fail_after_later_wave_commits(self, pieces, reports):
        if pieces.start == 0:
            later_wave_committed.wait(120)
            raise InterruptedError
        original_record(self, pieces, reports)
        later_wave_committed.set()

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FeatureRun, "record", fail_after_later_wave_commits)
        run_job()
    assert_rows_equal(run.results().select("item7_word_count"), zip(FILERS[4:]))
    assert not csv_rows(tmp_path / "run/results")

    assert_rows_equal(run_job().ledger().select("piece"), zip(range(43)))
    assert_rows_equal(run.results().select("item7_word_count"), zip(FILERS))


def test_empty_archive_produces_empty_results(archive, panel_file, table, tmp_path):
    filings = archive["filings"]._replace(archive=Archive(table("raw_filings")))
    run = run_features(panel_file, f"{tmp_path}/run", **archive | {"filings": filings})
    assert run.results().columns == list(FEATURE_COLUMNS)
    assert (run.results().count(), run.rejected().count()) == (0, 6)


@pytest.mark.parametrize(
    ("cik", "years"), [(" 01.0", [2020, 2021]), ("3", []), ("n.d.", [])]
)
def test_score_company_normalizes_cik(archive, cik, years):
    assert_rows_equal(
        score_company(cik, 2020, 2021, **archive).select("year"), zip(years)
    )


def test_pipeline_resolves_by_name_preserves_input_and_is_idempotent(
    archive, table, tmp_path
):
    export_csv = f'{ID_HEADERS},Ricavi 2019,Ricavi 2021\n2,"Acme, Inc.",0111,C1,2020,n.d.,\n2,Unknown,0111,C1,2020,1,1\n'
    (tmp_path / "export.csv").write_text(export_csv)
    directory_df = table("company_directory", ("ACME CORP", "0000000001"))
    for _ in range(2):
        merged = run_pipeline(
            f"{tmp_path}/export.csv",
            f"{tmp_path}/out",
            directory=directory_df,
            **archive,
        )
        assert_rows_equal(
            merged.rows.select("cik_code", "year", "item1a_negative"),
            [("1", 2019, 3 / 8)],
        )
    (row,) = csv_rows(tmp_path / "out/features")
    assert list(row) == [*FEATURE_COLUMNS, "dataset"] and row["dataset"].startswith(
        "panel_"
    )
    assert (tmp_path / "export.csv").read_text() == export_csv
