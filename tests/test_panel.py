"""Test reshaping the vendor export, persisting the panel and building the worklist."""

import pytest
from pyspark.sql.functions import col, raise_error

from filingtone.jobs.panel import (
    load_panel,
    reshape_export,
    save_panel,
    store_panel,
    upsert_panel,
)
from filingtone.operators.panel import exclusion_flags, build_worklist
from filingtone.operators.reshape import financial_panel, parse_variable
from filingtone.plans.panel_sql import FIRST_CELLS_SQL
from filingtone.sources.stored import VersionedTable
from filingtone.sources.tables import VENDOR_IDS_DDL, Tables
from tests.compare import assert_matches_sql, assert_rows_equal, csv_rows
from tests.samples import ID_HEADERS, panel_row


@pytest.mark.parametrize(
    ("name", "year", "metric"),
    [
        ("Ricavi 2019", 2019, "Ricavi"),
        ("ricavi_2022_2023", 2022, "ricavi"),
        ("paese", None, "paese"),
    ],
)
def test_parses_year_and_metric_from_column_name(name, year, metric):
    assert parse_variable(name) == (name, year, metric)


def test_financial_panel_matches_sql(spark, data_dir):
    assert_matches_sql(
        financial_panel(Tables(spark, data_dir)["wide_financials"]),
        FIRST_CELLS_SQL,
        data_dir,
    )


@pytest.mark.parametrize("last_header", ["Debiti 2018", '"Debiti\n2018"'])
def test_reshape_prefers_leftmost_column_then_first_row(spark, tmp_path, last_header):
    (tmp_path / "export.csv").write_bytes(
        f'\ufeff,{ID_HEADERS},"Ricavi\nmigl. 2019","Ricavi\nmigl. 2019 2020",{last_header}\r\n'
        "0,7.0,A,0111,C1,2020.0,,1,\r\n"
        "1,007,A,0111,C1,2020,5,2,\r\n"
        "2,7,A,0111,C1,2020,7,3,\r\n"
        "3,7,A,,C1,2020,9,9,9\r\n".encode()
    )
    panel = reshape_export(spark, f"{tmp_path}/export.csv", f"{tmp_path}/panel")
    assert_rows_equal(panel, [("7", "A", "0111", "C1", 2020, 2019, "5", None)])
    assert list(csv_rows(tmp_path / "panel")[0])[-3:] == [
        "year",
        "Ricavi\nmigl.",
        "Debiti",
    ]


def test_reshape_rejects_export_with_missing_id_column(spark, tmp_path):
    (tmp_path / "export.csv").write_text("CIK_extracted,Ricavi 2019\n7,1\n")
    with pytest.raises(ValueError, match="Ragione sociale"):
        reshape_export(spark, f"{tmp_path}/export.csv", f"{tmp_path}/panel")


def test_load_quarantines_malformed_records(spark, table, tmp_path):
    panel = table("company_panel", panel_row(1, "007", 2020))
    save_panel(panel, f"{tmp_path}/panel")
    header = next((tmp_path / "panel").glob("*.csv")).read_text().splitlines()[0]
    # These records are intentionally malformed.
    (tmp_path / "panel" / "more.csv").write_text(
        f"{header}\n2,too short\n3,7,,,,,soon,,,,,,,,\n"
    )
    assert_rows_equal(load_panel(spark, f"{tmp_path}/panel", f"{tmp_path}/bad"), panel)
    assert [row["reason"] for row in csv_rows(tmp_path / "bad")] == [
        "unreadable year",
        "wrong number of cells",
    ]


def test_reshape_rejects_files_with_mismatched_column_order(spark, tmp_path):
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "a.csv").write_text(
        f"{ID_HEADERS},Ricavi 2019,Ricavi 2020\n7,A,0111,C1,2020,1,2\n"
    )
    (tmp_path / "export" / "b.csv").write_text(
        f"{ID_HEADERS},Ricavi 2020,Ricavi 2019\n8,B,0111,C1,2020,2,1\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        reshape_export(spark, f"{tmp_path}/export", f"{tmp_path}/panel")


def test_excludes_only_penultimate_year_of_analyzed_company(table):
    rows = [panel_row(year, "1", year) for year in (2018, 2019, 2020)]
    panel = table("company_panel", *rows, panel_row(1, "2", 2019))
    flags = exclusion_flags(
        panel, table("already_analyzed", ("1.0",), ("01",), (None,))
    )
    assert flags.count() == 4
    assert_rows_equal(
        flags.filter(~col("run_analysis")).select("cik", "fiscal_year"), [("1", 2019)]
    )


def test_worklist_includes_every_company_year(table):
    rows = [
        panel_row(1, "9", None),
        panel_row(2, "1", 2019),
        panel_row(3, "1.0", 2020),
        panel_row(4, "n.d.", 1999),
    ]
    worklist = build_worklist(table("company_panel", *rows), batch_size=1).select(
        "cik", "year", "in_panel", "batch"
    )
    assert_rows_equal(
        worklist,
        [
            ("9", 2019, False, 0),
            ("9", 2020, False, 0),
            ("1", 2019, True, 1),
            ("1", 2020, True, 1),
        ],
    )


def test_upsert_is_atomic_and_idempotent(spark, table, tmp_path):
    panel_table = VersionedTable(spark, str(tmp_path))
    store_panel(
        table(
            "company_panel",
            panel_row(1, "1", 2019, 10.0),
            panel_row(2, "1", 2020, 20.0),
        ),
        panel_table,
    )
    schema = f"row_id long, {VENDOR_IDS_DDL}, ricavi_2021 string, ricavi_2020 string, ricavi_2019 string"
    export = table(schema, (1, "1", None, None, None, None, "31", "21", "n.d."))

    failing_export = export.repartition(1).withColumn(
        "ricavi_2021", raise_error("stopped").cast("string")
    )
    with pytest.raises(Exception, match="stopped"):
        upsert_panel(panel_table, failing_export)
    assert_rows_equal(
        panel_table.read().select("ricavi", "origin"),
        [(10.0, "stored"), (20.0, "stored")],
    )

    for _ in range(2):
        merged = upsert_panel(panel_table, export).select("ricavi", "origin")
        assert_rows_equal(
            merged, [(10.0, "stored"), (21.0, "both"), (31.0, "delivered")]
        )
