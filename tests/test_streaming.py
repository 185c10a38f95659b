"""Tests for the streaming jobs with late-arriving data, restarts and replayed micro-batches."""

import re
from datetime import date, timedelta

import pytest

from filingtone.operators.filing_index import annual_reports
from filingtone.sources.tables import Tables
from filingtone.sources.text_files import read_result_folder
from filingtone.streaming.filings import (
    ArrivalJob,
    FeatureJob,
    IndexJob,
    arrival_events,
)
from filingtone.streaming.results import ResultJob
from filingtone.streaming.tone import MonthlyToneJob, ToneAlertJob
from tests.compare import assert_rows_equal, recorded_plans
from tests.samples import (
    NOON,
    REPORT,
    accession,
    delivery,
    document,
    raw_filing_row,
    submission_file_row,
)


@pytest.fixture
def landing(spark, tmp_path):
    return Tables(spark, f"{tmp_path}/landing")


@pytest.fixture
def state(tmp_path):
    return f"{tmp_path}/state"


@pytest.fixture
def feed(landing, table, monkeypatch):
    """Return a function that appends each batch of rows to a landing table and restarts the job.

    The job fails after writing the last batch but before committing it, so Spark replays that batch.
    """

    def run_batches(job, table_name, *batches):
        def process_then_fail(batch_df, batch_id):
            type(job).process(job, batch_df, batch_id)
            raise InterruptedError("lost before the commit")

        for rows in batches:
            table(table_name, *rows).write.parquet(
                landing.path(table_name), mode="append"
            )
            if rows is batches[-1]:
                with monkeypatch.context() as patch, pytest.raises(
                    Exception, match="lost before the commit"
                ):
                    patch.setattr(job, "process", process_then_fail)
                    job.catch_up(landing.stream(table_name))
            job.catch_up(landing.stream(table_name))
        return job.result()

    return run_batches


def test_late_arriving_fetch_does_not_overwrite_newer_data(spark, state, feed):
    newer = submission_file_row(
        1, 7, (1, "2020-01-02", "10-K"), at=NOON + timedelta(days=1)
    )
    older = submission_file_row(
        2, 7, (1, "2020-01-01", "10-K"), (1, "2020-01-01", "10-K"), (2, None, "8-K")
    )
    job = IndexJob(spark, state)
    index_df = feed(
        job,
        "submission_files",
        [newer],
        [older, (3, "CIK0000000007.json", NOON, "<html>")],
    )
    assert_rows_equal(
        index_df.select("filing_date", "fetch_id", "n_fetches"),
        [(date(2020, 1, 2), 1, 2), (None, 2, 1)],
    )
    assert_rows_equal(
        job.quarantine.read_all().select("fetch_id", "reason"), [(3, "invalid_json")]
    )


def test_malformed_download_invalidates_earlier_download_in_any_arrival_order(
    spark, state, feed, table, scorer
):
    index_entries = [(n, f"2020-01-0{n}", "10-K") for n in (1, 2, 3)]
    reports_df = annual_reports(
        table("submission_files", submission_file_row(1, 7, *index_entries))
    )
    valid_body = document(REPORT)
    first_batch = [
        raw_filing_row(1, 7, 1, valid_body),
        raw_filing_row(4, 7, 2, "error page"),
        raw_filing_row(5, 7, 3, valid_body),
    ]
    second_batch = [
        raw_filing_row(2, 7, 1, ""),
        raw_filing_row(3, 7, 2, valid_body),
        raw_filing_row(6, 7, 3, None),
        raw_filing_row(7, 7, 9, valid_body),
    ]
    job = FeatureJob(spark, state, reports_df, scorer)
    features_df = feed(job, "raw_filings", first_batch, second_batch)
    assert_rows_equal(
        features_df.select("accession_number", "download_id", "item1a_word_count"),
        [(accession(3), 5, 8)],
    )
    assert_rows_equal(job.rejected.read_all().select("download_id"), [(2,), (4,)])


def test_malformed_body_is_quarantined_even_if_superseded_in_same_batch(
    spark, state, feed, table, scorer
):
    reports_df = annual_reports(
        table("submission_files", submission_file_row(1, 7, (1, "2020-01-01", "10-K")))
    )
    job = FeatureJob(spark, state, reports_df, scorer)
    batch = [
        raw_filing_row(1, 7, 1, ""),
        raw_filing_row(2, 7, 1, document(REPORT)),
        raw_filing_row(3, 7, 9, document("", "EX-21")),
    ]
    assert_rows_equal(
        feed(job, "raw_filings", [*batch, raw_filing_row(4, 7, 1, None)]).select(
            "download_id"
        ),
        [(2,)],
    )
    assert_rows_equal(
        job.rejected.read_all().select("download_id", "reason"),
        [(1, "no_documents"), (3, "no_main_document")],
    )


def test_duplicates_null_keys_failed_downloads_and_empty_batches_add_no_features(
    spark, state, feed, table, scorer
):
    reports_df = annual_reports(
        table("submission_files", submission_file_row(1, 7, (1, "2020-01-01", "10-K")))
    )
    job = FeatureJob(spark, state, reports_df, scorer)
    valid_body = document(REPORT)
    null_key_rows = [
        (2, None, accession(1), NOON, valid_body),
        (3, "7", None, NOON, ""),
    ]
    batch = [
        raw_filing_row(1, 7, 1, valid_body),
        *null_key_rows,
        raw_filing_row(4, 7, 1, None),
        *[raw_filing_row(5, 7, 9, "")] * 2,
    ]
    features_df = feed(
        job, "raw_filings", [], batch, [raw_filing_row(1, 7, 1, valid_body)]
    )
    assert_rows_equal(features_df.select("download_id", "item1a_word_count"), [(1, 8)])
    assert_rows_equal(
        job.seen.read_all().select("download_id"), [(n,) for n in (1, 1, 2, 3, 4, 5, 5)]
    )
    assert_rows_equal(job.rejected.read_all().select("download_id"), [(5,), (5,)])


def test_feature_job_does_not_reread_output_and_hashes_lexicon_once(
    spark, state, landing, table, scorer
):
    reports_df = annual_reports(
        table("submission_files", submission_file_row(1, 7, (1, "2020-01-01", "10-K")))
    )
    job = FeatureJob(spark, state, reports_df, scorer)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    with recorded_plans(spark) as plans:
        for download_id in (1, 2):
            batch_df = table(
                "raw_filings", raw_filing_row(download_id, 7, 1, document(REPORT))
            )
            batch_df.write.parquet(landing.path("raw_filings"), mode="append")
            job.catch_up(landing.stream("raw_filings"))
    assert not any(re.search("ReadSchema: .*has_text", plan) for plan in plans)
    assert sum("xxhash64" in plan for plan in plans) == 1
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids
    assert_rows_equal(job.result().select("download_id"), [(2,)])


def test_index_entry_and_download_match_in_any_arrival_order(
    spark, state, landing, table
):
    index_file = submission_file_row(
        1, 7, (1, None, "10-k"), (2, None, "10-K"), (3, None, "10-K"), (4, None, "8-K")
    )
    early_ts = NOON - timedelta(seconds=1.9)
    late_ts = NOON + timedelta(days=1000, seconds=0.9)
    job = ArrivalJob(spark, state)
    for index_files, downloads in (
        ([], [raw_filing_row(1, 7, 1, "x", early_ts), raw_filing_row(2, 7, 4, "")]),
        (
            [index_file],
            [
                raw_filing_row(3, 7, 1, "x"),
                raw_filing_row(4, 7, 2, "x", late_ts),
                raw_filing_row(5, 7, 3, None),
            ],
        ),
    ):
        table("submission_files", *index_files).write.parquet(
            landing.path("submission_files"), mode="append"
        )
        table("raw_filings", *downloads).write.parquet(
            landing.path("raw_filings"), mode="append"
        )
        job.catch_up(
            arrival_events(
                landing.stream("submission_files"), landing.stream("raw_filings")
            )
        )
    assert_rows_equal(
        job.result().select("status", "wait_seconds"),
        [("ready", -1), ("ready", 86_400_000), ("pending", None), ("unlisted", None)],
    )


def test_newer_result_row_deletes_sections_it_omits(spark, state, feed):
    header = "cik_code,date,item1_word_count,item7_word_count\n"
    older = (
        "z.csv",
        NOON,
        f"{header}1,2020-01-01,5,6\n2,2020-01-01,5,6\n3,2020-01-01,5,\n",
    )
    newer = (
        "a.csv",
        NOON + timedelta(days=1),
        f"{header}1,2020-01-01,,7\n2,2020-01-01,,\n",
    )
    results_df = feed(
        ResultJob(spark, state),
        "result_files",
        [newer],
        [older, ("empty.csv", NOON, "\n")],
    )
    assert_rows_equal(
        results_df.select("cik", "section_name", "word_count"),
        [("1", "item7", 7), ("3", "item1", 5)],
    )


def test_result_folder_is_read_incrementally_as_stream(spark, state, tmp_path):
    (tmp_path / "results").mkdir()
    job = ResultJob(spark, state)
    for cik in (1, 2):
        (tmp_path / "results" / f"{cik}.csv").write_text(
            f"cik_code,date,item1_word_count\n{cik},2020-01-01,5\n"
        )
        query = job.start(
            read_result_folder(spark, f"{tmp_path}/results", streaming=True)
        )
        query.awaitTermination()
        assert [progress.numInputRows for progress in query.recentProgress] == [1]
    assert_rows_equal(
        job.result().select("cik", "file_name"), [("1", "1.csv"), ("2", "2.csv")]
    )


def test_monthly_tone_handles_repeated_corrections_without_pandas_udfs(
    spark, state, feed, landing, flags, capsys
):
    job = MonthlyToneJob(spark, state, flags)
    first_batch = [
        delivery(1, 1, "loss"),
        delivery(3, 1, "loss loss x"),
        delivery(7, 2, "strong"),
    ]
    second_batch = [
        delivery(2, 1, "outdated"),
        delivery(7, 2, "strong"),
        delivery(7, 2, "strong"),
    ]
    tone_df = feed(
        job,
        "section_texts",
        first_batch,
        second_batch,
        [delivery(4, 1, None), delivery(5, 1, "loss x x")],
    )
    assert_rows_equal(
        tone_df.select("n_sections", "word_count", "positive", "negative"),
        [(2, 4, 0.25, 0.25)],
    )
    job.updates(landing.stream("section_texts")).explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan


def test_corrections_reassign_and_retract_monthly_counts(spark, state, feed, flags):
    april, may = date(2020, 4, 30), date(2020, 5, 1)
    first_batch = [
        delivery(1, 1, "loss loss"),
        delivery(2, 2, "loss", may),
        delivery(9, 3, "strong x"),
    ]
    second_batch = [
        delivery(4, 1, "loss x x x", april),
        delivery(5, 2, None, may),
        delivery(3, 3, "loss"),
    ]
    tone_df = feed(
        MonthlyToneJob(spark, state, flags), "section_texts", first_batch, second_batch
    )
    assert_rows_equal(
        tone_df.select(
            "month_start", "n_sections", "word_count", "positive", "negative"
        ),
        [(date(2020, 3, 1), 1, 2, 0.5, 0.0), (date(2020, 4, 1), 1, 4, 0.0, 0.25)],
    )


def test_alerts_use_history_accumulated_across_batches(spark, state, feed, flags):
    def make_section(section_id, n_hits, n_words=100, cik=1):
        return delivery(
            section_id, 1, "loss " * n_hits + "x " * (n_words - n_hits), cik=cik
        )

    first_batch = [make_section(2, 15), make_section(1, 10)]
    second_batch = [
        make_section(3, 19),
        make_section(4, 99, n_words=99),
        make_section(5, 54),
        make_section(6, 90, cik=2),
        delivery(7, 1, None),
    ]
    alerts_df = feed(
        ToneAlertJob(spark, state, flags), "section_texts", first_batch, second_batch
    )
    assert_rows_equal(
        alerts_df.select("section_id", "history_words", "history_hits"),
        [(3, 200, 25), (5, 399, 143)],
    )


def test_batch_reads_input_once_and_updates_only_affected_state_rows(
    spark, state, landing, table, flags
):
    job = ToneAlertJob(spark, state, flags)
    for ciks in ([1, 2, 3], [3, 4]):
        sections = (delivery(10 * len(ciks) + cik, 1, "loss", cik=cik) for cik in ciks)
        table("section_texts", *sections).write.parquet(
            landing.path("section_texts"), mode="append"
        )
        query = job.start(landing.stream("section_texts"))
        query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert (
        query.lastProgress.numInputRows,
        state_operator.numRowsUpdated,
        state_operator.numRowsTotal,
    ) == (2, 2, 4)
