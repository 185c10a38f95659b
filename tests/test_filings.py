"""Tests for index files, downloads and section extraction."""

import os
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, raise_error, when

from filingtone.jobs.filings import extract_sections, load_archive, load_index
from filingtone.operators import bodies as body_operators
from filingtone.operators.bodies import locate_bodies
from filingtone.operators.filing_index import (
    annual_reports,
    build_index,
    select_reports,
)
from filingtone.operators.joins import BROADCAST_LIMIT_SETTING
from filingtone.operators.sections import list_headings
from filingtone.plans.filings_sql import FILING_SECTIONS_SQL, WINNING_ENTRIES_SQL
from filingtone.sources import file_tree, text_files
from filingtone.sources.filings import Filings
from filingtone.sources.tables import Tables
from filingtone.sources.text_files import (
    read_new_downloads,
    write_archive,
    write_text_files,
)
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    operator_input_columns,
    count_files_read,
    physical_plan,
    recorded_plans,
)
from tests.samples import (
    NOON,
    REPORT,
    TEXT_COLUMNS,
    accession,
    document,
    raw_filing_row,
    submission_file_row,
    index_json,
)


def test_index_matches_sql(spark, data_dir):
    assert_matches_sql(
        build_index(Tables(spark, data_dir)["submission_files"]),
        WINNING_ENTRIES_SQL,
        data_dir,
    )


def test_load_index_keeps_latest_entries_and_quarantines_invalid_files(spark, tmp_path):
    landing_dir = tmp_path / "landed files"
    landing_dir.mkdir()
    files = {
        "CIK0000000007.json": index_json((1, "2020-01-02", "10-K")),
        "5-1000000-CIK0000000007.json": index_json(
            (1, "2020-01-01", "10-K"), (2, "2020-02-30", "8-K")
        ),
        "CIK0000000008.json": index_json()[:-1],
        "CIK0000000009.json": "{}",
        "CIK0000000006.json": "",
        "CIK0000000007.json.tmp": index_json(),
    }
    for name, text in files.items():
        (landing_dir / name).write_text(text)
    os.utime(landing_dir / "CIK0000000007.json", (2, 2))
    index_df = load_index(spark, str(landing_dir), f"{tmp_path}/data")
    assert_rows_equal(
        index_df.select("cik", "filing_date", "form"),
        [("7", date(2020, 1, 2), "10-K"), ("7", None, "8-K")],
    )
    reasons_df = spark.read.parquet(f"{tmp_path}/data/quarantine").select("reason")
    assert_rows_equal(
        reasons_df,
        [("invalid_json",), ("invalid_json",), ("no_form_array",), ("bad_file_name",)],
    )


def test_date_range_is_inclusive_and_later_fetch_overrides_form(table):
    dates = ["2019-12-31", "2020-01-01", "2020-06-01", "2020-12-31", "2021-01-01"]
    entries = [(n, day, "10-k") for n, day in enumerate(dates)] + [
        (8, dates[1], "10-K"),
        (9, dates[2], "10-K/A"),
    ]
    corrected_row = submission_file_row(
        0, 7, (2, dates[2], "10-Q"), at=NOON + timedelta(seconds=1)
    )
    index_df = build_index(
        table("submission_files", submission_file_row(1, 7, *entries), corrected_row)
    )
    reports_df = select_reports(index_df, date(2020, 1, 1), date(2020, 12, 31))
    assert_rows_equal(
        reports_df.select("accession_number", "same_day_reports"),
        [(accession(8), 2), (accession(3), 1)],
    )


def test_archive_round_trip_preserves_text_exactly(spark, table, tmp_path):
    texts = ["\ufeffline\r\nends\r\n\n", " é📉 ", "x" * 3_000_000]
    downloads_df = table(
        "raw_filings",
        raw_filing_row(9, 7, 9, ""),
        *(raw_filing_row(n, 7, n, t) for n, t in enumerate(texts)),
    )
    assert write_archive(downloads_df, f"{tmp_path}/files") == len(texts)
    loaded_df = load_archive(spark, f"{tmp_path}/files", f"{tmp_path}/table").rows
    expected = [("7", accession(n), text) for n, text in enumerate(texts)]
    assert_rows_equal(loaded_df.select("cik", "accession_number", "raw_text"), expected)


def test_incremental_load_reads_only_new_or_modified_files_with_native_scan(
    spark, tmp_path
):
    def write_filing(number, text, mtime):
        path = tmp_path / "files" / "007" / str(number) / f"{accession(number)}.txt"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
        os.utime(path, (mtime, mtime))

    for number, text in enumerate(["a", "b", "c", ""]):
        write_filing(number, text, 100)
    archive = load_archive(spark, f"{tmp_path}/files", f"{tmp_path}/table")
    write_filing(1, "changed", 200)
    write_filing(4, "new", 300)
    (new_df,) = read_new_downloads(f"{tmp_path}/files", archive.catalog)
    assert [
        count_files_read(df, "content")
        for df in read_new_downloads(f"{tmp_path}/files", archive.catalog, 1)
    ] == [1, 1]
    assert count_files_read(new_df, "content") == 2 and "MapIn" not in physical_plan(
        new_df
    )
    loaded_df = load_archive(spark, f"{tmp_path}/files", f"{tmp_path}/table").rows
    assert_rows_equal(
        loaded_df.select("download_id", "raw_text"),
        enumerate(["a", "b", "c", "", "changed", "new"], 1),
    )


def test_large_archive_loads_same_rows_without_driver_side_listing(
    spark, table, tmp_path, monkeypatch
):
    # Synthetic files: one is not UTF-8, one is empty, and the last three are hidden or have no CIK.
    files = {
        "007/1/a.txt": "é\r\n".encode(),
        "7/2/b c+%41.txt": b"\xff!",
        "x/8/3/c.txt": b"",
        "8/4/d.txt": b"d" * 99,
    }
    files |= {f"9/{n}/{n}.txt": b"more" for n in range(30)}
    files |= {"8/_tmp/e.txt": b"e", "8/5/.f.txt": b"f", "notes/6/g.txt": b"g"}
    for name, content in files.items():
        (path := tmp_path / "files" / name).parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    (baseline_df,) = read_new_downloads(f"{tmp_path}/files", table("raw_filings"))
    expected = baseline_df.collect()

    monkeypatch.setattr(text_files, "MAX_LISTED_FILES", 3)
    monkeypatch.setattr(file_tree, "BYTES_PER_BATCH", 6)
    monkeypatch.delattr(text_files, "read_text_files")
    archive = load_archive(spark, f"{tmp_path}/files", f"{tmp_path}/table")
    assert len(expected) == 34
    assert_rows_equal(archive.rows.select(*baseline_df.columns), expected)
    assert not list(read_new_downloads(f"{tmp_path}/files", archive.catalog))


def test_write_text_files_rejects_path_traversal(table, tmp_path):
    with pytest.raises(Exception, match="leaves the folder"):
        write_text_files(
            table("path string, text string", ("../outside", "x")), f"{tmp_path}/files"
        )
    assert not (tmp_path / "outside").exists()


def test_heading_offsets_are_relative_to_document_start(table):
    headings_df = list_headings(
        table(
            "raw_filings",
            raw_filing_row(1, 7, 1, document(REPORT) + document("Item 9A", "EX-21")),
        )
    )
    assert headings_df.count() == 6
    selected_df = headings_df.filter("kept").select(
        "heading_pos", "section_name", "start_pos", "end_pos"
    )
    assert_rows_equal(
        selected_df,
        [(3, "item1", 56, 67), (4, "item1a", 107, 119), (5, "item7", 201, 207)],
    )


def test_extraction_rejects_invalid_filings_without_failing(table, tmp_path):
    entries = [(n, f"2020-01-0{n}", "10-K") for n in range(1, 6)] + [
        (6, "2021-01-01", "10-K")
    ]
    index_files_df = table(
        "submission_files",
        submission_file_row(1, 7, *entries),
        submission_file_row(2, 8, *entries),
    )
    bodies = [
        (1, document(REPORT)),
        (1, None),
        (2, None),
        (3, document(REPORT)),
        (3, ""),
        (4, document("", "EX")),
    ]
    downloads_df = table(
        "raw_filings", *(raw_filing_row(i, 7, *body) for i, body in enumerate(bodies))
    )
    companies_df = table("cik string", ("007",))
    extraction = extract_sections(
        Filings.landed(index_files_df, downloads_df),
        str(tmp_path),
        companies_df,
        2019,
        2020,
    )
    assert_rows_equal(
        extraction.sections.select("section_pos", "section_name", "section_text"),
        [
            (0, "item1", ". We make strong products."),
            (1, "item1a", ". Litigation may cause a loss, loss. Item 2. Properties"),
            (2, "item7", ". Revenue could improve."),
        ],
    )
    assert_rows_equal(
        extraction.rejected.select("reason", "attempts"),
        [
            ("download_failed", 1),
            ("no_documents", 2),
            ("no_main_document", 1),
            ("not_downloaded", 0),
        ],
    )
    assert_rows_equal(extraction.counts, [("7", 2019, 2020, 1, 4)])


def test_parses_only_bodies_of_selected_reports(table, monkeypatch):
    def raise_on_unwanted(column):
        return when(col(column) == "unwanted", raise_error("parsed")).cast("string")

    monkeypatch.setattr(body_operators, "defect", raise_on_unwanted)
    reports_df = annual_reports(
        table("submission_files", submission_file_row(1, 7, (1, "2020-01-01", "10-K")))
    )
    unwanted_rows = raw_filing_row(2, 7, 2, "unwanted"), raw_filing_row(
        3, 8, 1, "unwanted"
    )
    downloads_df = table("raw_filings", raw_filing_row(1, 7, 1, ""), *unwanted_rows)
    assert_rows_equal(
        locate_bodies(reports_df, downloads_df).select("download_id", "reason"),
        [(1, None)],
    )


def test_text_is_not_shuffled_when_dates_exceed_broadcast_limit(
    spark, data_dir, setting, tmp_path
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting(BROADCAST_LIMIT_SETTING, 4000)
    tables = [
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("submission_files", "raw_filings")
    ]
    with recorded_plans(spark) as plans:
        sections_df = extract_sections(Filings.landed(*tables), str(tmp_path)).sections
    assert_matches_sql(sections_df, FILING_SECTIONS_SQL, data_dir)
    text_write_plans = [
        plan
        for plan in plans
        if TEXT_COLUMNS & set(operator_input_columns("WriteFiles", [plan]))
    ]
    assert len(text_write_plans) > 1 and all(
        f"{tmp_path}/sections" in plan for plan in text_write_plans
    )
    assert (
        "download_id"
        in (shuffled_cols := set(operator_input_columns("Exchange", plans)))
        and not TEXT_COLUMNS & shuffled_cols
    )
