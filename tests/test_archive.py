"""Tests that the stored index and archive match the landing tables and prune unneeded files on read."""

import re
from datetime import date, timedelta

import pytest

from filingtone.jobs.filings import extract_bodies, extract_sections, store_filings
from filingtone.operators.joins import BROADCAST_LIMIT_SETTING
from filingtone.sources import filings as filing_sources
from filingtone.sources.archive import append_to_archive
from filingtone.sources.filings import Filings, open_index
from filingtone.sources.index import StoredIndex
from filingtone.sources.stored import VersionedTable
from filingtone.sources.tables import Tables
from tests.compare import (
    assert_rows_equal,
    operator_input_columns,
    count_files_read,
    physical_plan,
    recorded_plans,
)
from tests.samples import (
    NOON,
    TEXT_COLUMNS,
    accession,
    document,
    raw_filing_row,
    submission_file_row,
)

CIKS = range(1, 13)
# All accession numbers encode the year 2020, regardless of filing date.
INDEX_ENTRIES = [
    (1, "2019-03-01", "10-K"),
    (2, "2020-03-01", "10-k"),
    (3, "2021-03-01", "10-K"),
    (4, "2020-05-01", "8-K"),
]


def body(cik, seq):
    return document(f"Item 1 of {cik} and {seq}")


@pytest.fixture(scope="module")
def landed(table):
    files = [
        submission_file_row(cik, cik, *INDEX_ENTRIES, (5, "2020-02-30", "10-K"))
        for cik in (*CIKS, 99)
    ]
    downloads = [
        raw_filing_row(10 * cik + n, cik, n, body(cik, n))
        for cik in CIKS
        for n in (1, 2, 3, 4, 6)
    ]
    retries = [
        raw_filing_row(1000, 1, 2, None),
        raw_filing_row(1001, 2, 2, ""),
        raw_filing_row(1002, 99, 2, None),
    ]
    return Filings.landed(
        table("submission_files", *files), table("raw_filings", *downloads, *retries)
    )


@pytest.fixture(scope="module")
def folder(landed, tmp_path_factory):
    store_filings(
        landed.index.rows,
        landed.archive.rows,
        str(path := tmp_path_factory.mktemp("store")),
    )
    return path


@pytest.fixture
def stored(spark, folder):
    return Filings.open(Tables(spark, str(folder)))


def test_store_round_trip_preserves_all_rows(spark, landed, stored, folder):
    assert_rows_equal(stored.index.entries(), landed.index.entries())
    assert_rows_equal(stored.index.reports(), landed.index.reports())
    assert_rows_equal(
        stored.index.reports(2020, None, ["8-K"]),
        landed.index.reports(2020, None, ["8-K"]),
    )
    assert_rows_equal(Tables(spark, str(folder))["raw_filings"], landed.archive.rows)


def test_current_downloads_are_resolved_from_catalog(landed, stored):
    assert count_files_read(stored.archive.current(), "raw_text") == 0
    assert_rows_equal(
        *(
            archive.bodies(archive.current())
            for archive in (stored.archive, landed.archive)
        )
    )


def test_selection_from_landing_table_can_be_read_from_stored_archive(landed, stored):
    selected, landed_archive = landed.request(start_year=2021)
    assert_rows_equal(stored.archive.bodies(selected), landed_archive.bodies(selected))


def test_index_prunes_year_partitions_and_pushes_down_form_and_date(stored, setting):
    setting("spark.sql.maxMetadataStringLength", 1000)
    plan = physical_plan(reports := stored.index.reports(2020, 2020))
    assert (
        "EqualTo(form_key,10-k)" in plan
        and "GreaterThanOrEqual(filing_date,2020-01-01)" in plan
    )
    assert "from_json" not in plan and count_files_read(reports, "cik") == 1


@pytest.mark.parametrize("ciks", [CIKS, [7]])
def test_request_prunes_partitions_by_form_year_and_company(
    spark, stored, folder, table, ciks
):
    with recorded_plans(spark) as plans:
        selected, archive = stored.request(
            table("cik string", *((f"00{cik}",) for cik in ciks)), 2020, 2020
        )
    assert not any(re.search("raw_text|from_json", plan) for plan in plans)
    year_files = list(
        folder.glob(
            "raw_filings.parquet/load=0/form_group=annual/shelf_year=2020/*/*.parquet"
        )
    )
    assert 1 < len(year_files) < len(stored.archive.rows.inputFiles()) / 4
    assert count_files_read(archive.bodies(selected), "raw_text") <= min(
        len(year_files), len(ciks)
    )
    assert archive.bodies(selected).count() == len(ciks)


@pytest.mark.parametrize("max_pushed_keys", [1000, 1])
def test_extract_bodies_preserves_text_and_returns_null_if_missing(
    stored, tmp_path, monkeypatch, max_pushed_keys
):
    monkeypatch.setattr(filing_sources, "_MAX_PUSHED_KEYS", max_pushed_keys)
    actual = extract_bodies(
        stored, [1, "01.0", " 2", 99, "n.d.", 404], 2020, 2020, str(tmp_path)
    )
    report = date(2020, 3, 1), accession(2)
    assert_rows_equal(
        actual,
        [
            ("1", *report, 12, body(1, 2)),
            ("2", *report, 1001, ""),
            ("99", *report, None, None),
        ],
    )


def test_empty_request_returns_empty_table(stored, tmp_path):
    assert extract_bodies(stored, [], 2020, 2020, str(tmp_path)).count() == 0


def test_extraction_scans_and_writes_text_once(spark, stored, tmp_path):
    with recorded_plans(spark) as plans:
        extraction = extract_sections(
            stored, str(tmp_path), start_year=2020, end_year=2020
        )
    assert_rows_equal(
        extraction.sections.select("section_text"),
        [(f"of {cik} and 2",) for cik in CIKS if cik != 2],
    )
    assert_rows_equal(
        extraction.rejected.select("cik", "reason"),
        [("2", "no_documents"), ("99", "download_failed")],
    )
    (text_plan,) = [plan for plan in plans if re.search("raw_text|section_text", plan)]
    assert "dynamicpruning" in text_plan and not TEXT_COLUMNS & set(
        operator_input_columns("Exchange", plans)
    )


def test_incremental_loads_handle_failures_reruns_and_updates(
    spark, table, tmp_path, monkeypatch
):
    def run_load():
        return store_filings(
            table("submission_files", *files),
            table("raw_filings", *downloads),
            str(tmp_path),
        )

    def fail_write(*_):
        raise InterruptedError

    files = [submission_file_row(1, 7, (1, "2019-12-31", "10-K"))]
    downloads = [
        raw_filing_row(1, 7, 1, "redated"),
        raw_filing_row(2, 7, 2, "listed later"),
        raw_filing_row(3, 7, 3, "replaced"),
    ]
    run_load()
    files.append(
        submission_file_row(
            2,
            7,
            *((n, f"2021-01-0{n}", "10-K") for n in (1, 2, 3)),
            at=NOON + timedelta(days=1),
        )
    )
    downloads.append(raw_filing_row(4, 7, 3, "newer"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "write", fail_write)
        run_load()
    assert Filings.open(Tables(spark, str(tmp_path))).archive.keys().count() == 3

    run_load()
    actual = extract_bodies(
        filings := run_load(), [7], 2021, 2021, f"{tmp_path}/bodies"
    )
    assert_rows_equal(
        actual.select("download_id", "raw_text"),
        [(1, "redated"), (2, "listed later"), (4, "newer")],
    )
    assert filings.archive.rows.count() == 4


def test_stale_index_merges_new_fetches_on_read_until_rewritten(
    spark, table, tmp_path, caplog
):
    def append_fetch(fetch_id, filing_date):
        fetch = submission_file_row(fetch_id, 7, (1, filing_date, "10-K"))
        table("submission_files", fetch).write.parquet(
            tables.path("submission_files"), mode="append"
        )

    tables = Tables(spark, str(tmp_path))
    expected = [(date(2021, 1, 2),)]
    append_fetch(1, "2019-12-31")
    StoredIndex.write(tables["submission_files"], f"{tmp_path}/index")
    append_fetch(2, "2021-01-02")
    assert_rows_equal(open_index(tables).reports().select("filing_date"), expected)
    assert "out of date" in caplog.text

    StoredIndex.write(tables["submission_files"], f"{tmp_path}/index")
    assert "from_json" not in physical_plan((index := open_index(tables)).reports())
    assert_rows_equal(index.reports().select("filing_date"), expected)


def test_load_over_broadcast_limit_is_split_and_shuffles_each_text_once(
    spark, table, setting, tmp_path
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting(BROADCAST_LIMIT_SETTING, 700)
    downloads = table(
        "raw_filings", *(raw_filing_row(n, 7, n, f"text {n}") for n in range(20))
    )
    with recorded_plans(spark) as plans:
        append_to_archive(downloads, f"{tmp_path}/raw_filings.parquet")
    assert (
        len(
            list(
                tmp_path.glob(
                    "raw_filings.parquet/load=*/form_group=unlisted/shelf_year=2020"
                )
            )
        )
        == 2
    )
    assert operator_input_columns("Exchange", plans).count("raw_text") == 2
    assert_rows_equal(Tables(spark, str(tmp_path))["raw_filings"], downloads)


def test_append_rejects_existing_non_archive_table(table, tmp_path):
    table("raw_filings", raw_filing_row(1, 7, 1, "x")).write.parquet(
        f"{tmp_path}/plain"
    )
    with pytest.raises(FileExistsError, match="not a stored archive"):
        append_to_archive(table("raw_filings"), f"{tmp_path}/plain")
