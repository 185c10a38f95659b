"""Test merging result files and upserting into the feature table."""

import math
import random
from datetime import date

import pytest

from filingtone.jobs.results import (
    consolidate_folder,
    refresh_exclusions,
    store_results,
    upsert_features,
)
from filingtone.layout import FEATURE_COLUMNS, METRICS, SECTIONS
from filingtone.models.text_classifiers import train_distress_classifier
from filingtone.operators.results import (
    find_metric_conflicts,
    audit_results_folder,
    newest_results,
)
from filingtone.sources.stored import VersionedTable
from filingtone.sources.text_files import ResultFolder
from tests.compare import (
    assert_rows_equal,
    csv_rows,
    physical_plan,
    recorded_plans,
    shuffle_write_bytes,
)
from tests.samples import NOON, delivery


@pytest.fixture
def consolidate(spark, tmp_path):
    def write_and_consolidate(files, **options):
        for name, text in files.items():
            (tmp_path / "results" / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "results" / name).write_bytes(text.encode())
        return consolidate_folder(
            spark, f"{tmp_path}/results", f"{tmp_path}/merged", **options
        )

    return write_and_consolidate


MIXED_FILES = {
    "a+ 1%.v1.csv": "year,cik_code\r\n2020,7\r\n2020.0,007\r\n2021,\r\n",
    "b.csv": "cik_code,year\n7.0,2020\nn.d.,2022\n",
    "blank.csv": "\n",
    "notes.txt": "cik_code\n8\n",
    "upper.CSV": "cik_code\n8\n",
    "older/c.csv": "cik_code\n8\n",
}


def test_aligns_columns_by_header_and_drops_blank_and_duplicate_rows(consolidate):
    merged = consolidate(MIXED_FILES)
    assert_rows_equal(
        merged.rows.select("dataset", "cik_code", "year"),
        [("a+ 1%", "7", 2020), ("b", "7", 2020)],
    )
    assert (merged.n_files, merged.n_rows) == (3, 3)


def test_deduplicates_across_files_when_enabled(consolidate):
    assert_rows_equal(
        consolidate(MIXED_FILES, across_files=True).rows.select("dataset", "year"),
        [("a+ 1%", 2020)],
    )


def test_extra_columns_are_preserved_and_used_for_deduplication(consolidate, tmp_path):
    merged = consolidate(
        {
            "a.csv": 'id,"note, v.2",Year\n1,"x, ""y""",\n1,z,\n2,,\n',
            "b.csv": "dataset,year\nx,1\n",
        }
    )
    assert merged.rows.columns == [
        *FEATURE_COLUMNS,
        "id",
        "note, v.2",
        "Year_",
        "dataset",
    ]
    saved_rows = [
        (row["dataset"], row["note, v.2"]) for row in csv_rows(tmp_path / "merged")
    ]
    assert saved_rows == [("a", 'x, "y"'), ("a", "z"), ("b", "")]


def test_includes_hidden_and_empty_files(consolidate):
    files = {
        name: f"cik_code,year\n{cik},2020\n"
        for cik, name in enumerate(["a.csv", "_rerun.csv", ".b.csv"], 1)
    }
    merged = consolidate(
        files
        | {"empty.csv": "", "_temporary/dataset=x/part.csv": "cik_code,year\n9,2020\n"}
    )
    assert_rows_equal(
        merged.rows.select("dataset", "cik_code"),
        [("a", "1"), ("_rerun", "2"), ("", "3")],
    )
    assert merged.n_files == 4


def test_splits_large_file_alongside_multiline_file_without_codegen_fallback(
    spark, consolidate, setting, tmp_path
):
    setting("spark.sql.files.maxPartitionBytes", 2000)
    setting("spark.sql.codegen.fallback", False)
    notes = {"broken": "line\n{},break", "plain": "one line,{}"}
    lines = {
        name: [f'{cik},"{note.format(cik)}",5" disk' for cik in range(1, 1501)]
        for name, note in notes.items()
    }
    merged = consolidate(
        {
            f"{name}.csv": "\n".join(["cik_code,note,size", *lines[name]])
            for name in notes
        }
    )
    assert (
        ResultFolder(spark, f"{tmp_path}/results").records().rdd.getNumPartitions() > 10
    )
    expected = [
        (str(cik), note.format(cik), '5" disk')
        for cik in range(1, 1501)
        for note in notes.values()
    ]
    assert_rows_equal(merged.rows.select("cik_code", "note", "size"), expected)
    assert merged.n_malformed == 0


def test_preserves_rows_after_unclosed_quote_and_counts_malformed_records_on_write(
    spark, consolidate, caplog
):
    # The first record and the last two are intentionally malformed.
    records = [
        '1,"open',
        *(f"{cik},x" for cik in range(2, 100)),
        '100,"quoted"',
        "101,x,surplus",
        "102",
    ]
    with recorded_plans(spark) as plans:
        merged = consolidate({"a.csv": "\n".join(["cik_code,note", *records])})
    assert (merged.rows.count(), merged.n_rows, merged.n_malformed) == (101, 101, 3)
    assert "3 records" in caplog.text
    assert sum("_copies#" in plan for plan in plans) == 1


def test_classifier_trains_after_write_with_observed_metrics(
    consolidate, table, tmp_path
):
    consolidate({"a.csv": "cik_code,year\n7,2020\n"})
    filings = table(
        "cik string, failed boolean, tokens array<string>",
        ("7", True, ["loss"]),
        ("8", False, ["gain"]),
    )
    assert len(train_distress_classifier(filings, f"{tmp_path}/model").collect()) == 2


def test_refresh_exclusions_adds_new_companies_and_keeps_existing(spark, tmp_path):
    (tmp_path / "results").mkdir()
    records = '"x\n,9,2020-01-01\n",07,2020-03-01\r\n,7.0,2019-03-01\n,7,2020-03-01\n,8,2020-02-30\n,5,2021-01-01'
    (tmp_path / "results" / "a.csv").write_text(
        f"note,cik_code,date\n{records}", newline=""
    )
    (tmp_path / "done.csv").write_text("cik_code\n7\n006\nn.d.\n")
    exclusions = refresh_exclusions(
        spark, f"{tmp_path}/results", f"{tmp_path}/done.csv", f"{tmp_path}/next"
    )
    assert_rows_equal(
        exclusions,
        [
            ("7", True, 2, date(2019, 3, 1), date(2020, 3, 1)),
            ("6", True, 0, None, None),
            ("5", False, 1, date(2021, 1, 1), date(2021, 1, 1)),
        ],
    )


def test_audit_splits_on_commas_ignoring_quotes(table):
    files = table(
        "result_files",
        ("a.csv", NOON, 'cik_code,date,"a,b"\n1,,\n1,,\n1,2020-01-01,""\n'),
    )
    assert_rows_equal(
        audit_results_folder(files), [("a.csv", "a", "read", 4, 3, 2, 2, 1)]
    )


def test_header_only_file_produces_empty_table(consolidate):
    merged = consolidate({"a.csv": "cik_code,year\n"})
    assert (merged.rows.count(), merged.n_files, merged.n_rows) == (0, 1, 0)


def test_skips_write_when_no_csv_files_exist(consolidate, tmp_path, caplog):
    assert consolidate({"notes.txt": "x"}).n_files == 0
    assert "no CSV file" in caplog.text
    assert not (tmp_path / "merged").exists()


def test_newest_results_parses_quoted_fields(table):
    text = 'note,cik_code,date,item1_word_count\n"a,\n""b""","7",2020-01-01,"5"\n5" disk,8,2020-01-01,6\nshort,9\n'
    results = newest_results(table("result_files", ("a.csv", NOON, text)))
    assert_rows_equal(results.select("cik", "word_count"), [("7", 5), ("8", 6)])


@pytest.mark.usefixtures("many_tasks")
def test_conflict_detection_compares_numerically_and_ignores_nulls_duplicates_and_missing_keys(
    table,
):
    # Synthetic runs. The first and last share an identical line for company 4, but their column order differs.
    header = "cik_code,date,item1_word_count,item1_negative"
    swapped_header = "cik_code,date,item1_negative,item1_word_count"
    run_a = [
        *["1,2020-01-01,12,0.5"] * 2,
        "2,2020-01-01,5,0.0",
        "3,2020-01-01,,nan",
        "4,2020-01-01,1,2",
    ]
    run_b = [
        "01,2020-01-01,12.0,0.25",
        "2,2020-01-01,,-0.0",
        "3,2020-01-01,0,NaN",
        ",2020-01-01,1,1",
        "5,,1,1",
    ]
    run_c = [
        "1,2020-01-01,x,0.5",
        "1,2020-01-01,,0.75",
        "3,2020-01-01,,1",
        ",2020-01-01,2,2",
        "5,,2,2",
        ",,,",
    ]
    lines_by_file = {
        "a.csv": [header, *run_a],
        "b.csv": [header, *run_b],
        "c.csv": [header, *run_c],
        "d.csv": [swapped_header, "4,2020-01-01,1,2", "1,2020-01-01,,12"],
        "empty.csv": [],
    }
    files = [(name, NOON, "\n".join(lines)) for name, lines in lines_by_file.items()]
    conflicts = find_metric_conflicts(
        table("result_files", *files, ("null.csv", NOON, None))
    )
    assert_rows_equal(
        conflicts.select("cik", "metric", "n_values", "lowest", "highest", "n_files"),
        [
            ("1", "negative", 3, 0.25, 0.75, 3),
            ("3", "negative", 2, 1.0, math.nan, 3),
            ("4", "negative", 2, 1.0, 2.0, 2),
            ("4", "word_count", 2, 1.0, 2.0, 2),
        ],
    )
    assert find_metric_conflicts(table("result_files")).isEmpty()


def test_conflict_detection_scans_once_and_limits_shuffle_size(spark, table, tmp_path):
    # Two synthetic runs that differ in one field per row. Matching fields should not be shuffled individually.
    columns = [f"{section}_{metric}" for section in SECTIONS for metric in METRICS]
    rng = random.Random(1)
    shared_values = [
        ",".join(str(rng.randrange(10**6)) for _ in columns[1:]) for _ in range(500)
    ]
    header = ",".join(["cik_code", "date", *columns])
    runs = [
        [
            f"{cik},2020-01-01,{n_words},{fields}"
            for cik, fields in enumerate(shared_values, 1)
        ]
        for n_words in (7, 8)
    ]
    files = [
        (f"{run_id}.csv", NOON, "\n".join([header, *lines]))
        for run_id, lines in enumerate(runs)
    ]
    table("result_files", *files).write.parquet(path := f"{tmp_path}/files")

    conflicts = find_metric_conflicts(spark.read.parquet(path))
    bytes_before = shuffle_write_bytes(spark)
    assert physical_plan(conflicts).count("FileScan") == 1
    assert len(conflicts.collect()) == len(shared_values)
    assert shuffle_write_bytes(spark) - bytes_before < 2 * sum(
        len(text) for _, _, text in files
    )


def test_upsert_replaces_stored_scores_idempotently(spark, table, scorer, tmp_path):
    csv_text = "cik_code,date,item1_word_count,item7_word_count\n1,2020-03-09,50,70\n2,2020-03-09,,80\n"
    feature_table = VersionedTable(spark, str(tmp_path))
    store_results(table("result_files", ("a.csv", NOON, csv_text)), feature_table)
    deliveries = table(
        "section_texts",
        delivery(1, 1, "x"),
        delivery(2, 2, "x x"),
        delivery(3, 3, "the", cik=2),
    )
    for _ in range(2):
        merged = upsert_features(feature_table, deliveries, scorer).select(
            "cik", "section_name", "word_count", "origin"
        )
        assert_rows_equal(
            merged,
            [
                ("1", "item1", 50, "stored"),
                ("1", "item7", 2, "fresh"),
                ("2", "item7", 80, "stored"),
            ],
        )
