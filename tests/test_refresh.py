"""Test that incremental refreshes match a full rebuild while reading only new files."""

import os
from dataclasses import replace
from datetime import date, timedelta

import pytest

from filingtone.jobs.features import run_features
from filingtone.jobs.filings import load_index, store_filings
from filingtone.operators.filing_index import (
    annual_reports,
    select_fetched_files,
    find_new_fetches,
)
from filingtone.plans.filings_sql import WINNING_ENTRIES_SQL
from filingtone.sources.archive import Archive
from filingtone.sources.filings import Filings
from filingtone.sources.index import StoredIndex
from filingtone.sources.stored import VersionedTable
from filingtone.sources.tables import Tables
from filingtone.sources.text_files import read_index_folder
from filingtone.streaming.filings import FeatureJob
from filingtone.streaming.tone import MonthlyToneJob, ToneAlertJob
from tests.compare import assert_matches_sql, assert_rows_equal, count_files_read
from tests.samples import (
    NOON,
    accession,
    document,
    raw_filing_row,
    submission_file_row,
    index_json,
    panel_row,
)

LATER = NOON + timedelta(days=1)


def body(n_words):
    return document("Item 1 " + "word " * n_words)


@pytest.fixture
def panel(table, tmp_path):
    rows = [panel_row(1, "7", 2018), panel_row(2, "8", 2019), panel_row(3, "8", 2020)]
    table("company_panel", *rows).write.parquet(path := f"{tmp_path}/panel.parquet")
    return path


def test_index_with_out_of_order_fetches_matches_full_rebuild(
    spark, data_dir, tmp_path
):
    files = Tables(spark, data_dir)["submission_files"]
    latest_files = files.orderBy("fetched_at", "fetch_id", ascending=False).limit(100)
    StoredIndex.write(latest_files, str(tmp_path))
    assert_matches_sql(
        StoredIndex.write(files, str(tmp_path)).entries(), WINNING_ENTRIES_SQL, data_dir
    )
    assert StoredIndex.pending(files, str(tmp_path)) is None


def test_reload_reads_only_new_index_files_and_retains_overwritten_entries(
    spark, tmp_path, monkeypatch
):
    def write_index_file(cik, text, mtime):
        (path := tmp_path / "landed" / f"CIK{cik:010d}.json").write_text(text)
        os.utime(path, (mtime, mtime))

    def interrupt_write(*_):
        raise InterruptedError

    (tmp_path / "landed").mkdir()
    landing_dir = f"{tmp_path}/landed"
    tables = Tables(spark, f"{tmp_path}/data")
    for cik, text in {
        5: "",
        6: "{",
        7: index_json((1, "2019-01-01", "10-K")),
        8: index_json((3, None, "8-K")),
    }.items():
        write_index_file(cik, text, 100)
    load_index(spark, landing_dir, tables.folder)
    write_index_file(7, index_json((2, "2020-01-01", "10-K")), 200)
    write_index_file(9, "{}", 200)
    files = read_index_folder(spark, landing_dir)
    assert (
        count_files_read(
            select_fetched_files(
                find_new_fetches(files, tables["submission_files"]), files
            ),
            "content",
        )
        == 2
    )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "write", interrupt_write)
        load_index(spark, landing_dir, tables.folder)
    assert StoredIndex.open(spark, f"{tables.folder}/index").entries().count() == 2

    entries = load_index(spark, landing_dir, tables.folder).select(
        "cik", "accession_number"
    )
    assert_rows_equal(
        entries, [("7", accession(1)), ("7", accession(2)), ("8", accession(3))]
    )
    reasons = spark.read.parquet(f"{tables.folder}/quarantine").select("reason")
    assert_rows_equal(reasons, zip(["invalid_json", "invalid_json", "no_form_array"]))
    assert (
        tables["submission_files"].count()
        == tables["submission_files"].select("fetch_id").distinct().count()
        == 6
    )


def test_refresh_reads_only_new_and_replaced_filing_bodies(
    table, scorer, panel, tmp_path
):
    def run_job(name, **options):
        filings = store_filings(
            table("submission_files", *files),
            table("raw_filings", *raw_rows),
            f"{tmp_path}/store",
        )
        return run_features(
            panel, f"{tmp_path}/{name}", filings=filings, scorer=scorer, **options
        )

    index_entries = [
        (1, "2018-03-01", "10-K"),
        (2, "2019-03-01", "10-K"),
        (3, "2020-03-01", "10-K"),
    ]
    files = [submission_file_row(cik, cik, *index_entries) for cik in (7, 8)]
    raw_rows = [
        raw_filing_row(1, 7, 1, body(1)),
        raw_filing_row(2, 7, 2, body(2)),
        raw_filing_row(3, 8, 1, document("no headings")),
    ]
    raw_rows += [raw_filing_row(4, 8, 2, body(4)), raw_filing_row(5, 8, 3, body(5))]
    first_run = run_job("first")

    files.append(submission_file_row(9, 7, (1, "2018-04-04", "10-K"), at=LATER))
    raw_rows += [
        raw_filing_row(6, 7, 2, body(6)),
        raw_filing_row(7, 7, 3, body(7)),
        raw_filing_row(8, 8, 2, "error page"),
    ]
    # Corrupt the first load's Parquet files so that any attempt to reread them fails.
    for path in tmp_path.glob("store/raw_filings.parquet/load=0/**/*.parquet"):
        path.write_bytes(b"gone")
    run_job(
        "second",
        earlier_run=first_run.folder,
        batch_size=1,
        batches_per_wave=1,
        max_steps=1,
    )
    run = run_job("second", batch_size=1)
    assert_rows_equal(
        run.results().select("cik_code", "date", "item1_word_count"),
        [
            ("7", date(2018, 4, 4), 1),
            ("7", date(2019, 3, 1), 6),
            ("7", date(2020, 3, 1), 7),
            ("8", date(2018, 3, 1), None),
            ("8", date(2020, 3, 1), 5),
        ],
    )
    assert_rows_equal(
        run.ledger().select("saved", "rejected", "total_words"), [(3, 0, 14), (2, 1, 5)]
    )


def test_refresh_reuses_only_committed_scores_from_same_scorer(
    table, scorer, panel, tmp_path
):
    def run_job(name, scorer=scorer, **options):
        return run_features(
            panel, f"{tmp_path}/{name}", filings=filings, scorer=scorer, **options
        )

    files = table(
        "submission_files",
        *(submission_file_row(cik, cik, (1, "2020-03-01", "10-K")) for cik in (7, 8)),
    )
    filings = Filings.landed(
        files,
        table(
            "raw_filings", *(raw_filing_row(cik, cik, 1, body(cik)) for cik in (7, 8))
        ),
    )
    partial_run_dir = run_job(
        "stopped", batch_size=1, pieces_per_step=1, max_steps=1
    ).folder
    with pytest.raises(ValueError, match="another lexicon or model"):
        run_job("run", replace(scorer, chunk_size=2), earlier_run=partial_run_dir)
    with pytest.raises(FileNotFoundError):
        run_job("run", earlier_run=f"{tmp_path}/nothing")
    run = run_job("run", earlier_run=partial_run_dir)
    assert_rows_equal(
        run.plan().select("cik", "is_carried"), [("7", True), ("8", False)]
    )
    assert_rows_equal(run.results().select("item1_word_count"), [(7,), (8,)])


def test_restarted_stream_uses_updated_index(spark, table, scorer, tmp_path):
    def create_job(*files):
        return FeatureJob(
            spark,
            f"{tmp_path}/state",
            annual_reports(table("submission_files", *files)),
            scorer,
        )

    landing = Tables(spark, f"{tmp_path}/landing")
    table(
        "raw_filings", *(raw_filing_row(n, 7, n, body(n)) for n in (1, 2, 3))
    ).write.parquet(landing.path("raw_filings"))
    first_fetch = submission_file_row(
        1, 7, (1, "2019-12-31", "10-K"), (2, "2018-01-01", "10-K")
    )
    create_job(first_fetch).catch_up(landing.stream("raw_filings"))

    index_updates = (
        (1, "2020-01-02", "10-K"),
        (2, "2018-01-01", "10-Q"),
        (3, "2021-01-01", "10-K"),
    )
    restarted_job = create_job(
        first_fetch, submission_file_row(2, 7, *index_updates, at=LATER)
    )
    with pytest.raises(ValueError, match="lacks downloads"):
        restarted_job.score_late_listings(Archive(table("raw_filings")))
    for _ in range(2):
        restarted_job.score_late_listings(Archive(landing["raw_filings"]))
    assert restarted_job.late_features.versions() == [0]
    expected = [(2020, date(2020, 1, 2), 1), (2021, date(2021, 1, 1), 3)]
    assert_rows_equal(
        restarted_job.result().select("year", "date", "item1_word_count"), expected
    )


def test_stream_rejects_restart_with_different_lexicon(
    spark, table, scorer, flags, tmp_path
):
    def create_jobs(flags):
        reports = annual_reports(table("submission_files"))
        yield FeatureJob(
            spark, f"{tmp_path}/features", reports, replace(scorer, flags=flags)
        )
        yield MonthlyToneJob(spark, f"{tmp_path}/tone", flags)
        yield ToneAlertJob(spark, f"{tmp_path}/alerts", flags)

    for job in (*create_jobs(flags), *create_jobs(flags.repartition(3))):
        job.require_same_inputs()
    for job in create_jobs(flags.filter("word <> 'loss'")):
        with pytest.raises(ValueError, match="another lexicon"):
            job.start(spark.readStream.format("rate").load())
