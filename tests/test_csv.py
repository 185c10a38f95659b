"""Tests for reading CSV with Spark data sources: dialects, row order, malformed records and type inference."""

import csv
import gzip
import random
import re
from itertools import product

import pytest
from pyspark.sql.types import StructType

from filingtone.operators.column_types import describe_columns
from filingtone.sources import csv_scan
from filingtone.sources.csv_files import load_csv, read_csv, save_csv, write_csv
from tests.compare import assert_rows_equal, recorded_plans


@pytest.fixture
def read(spark, tmp_path):
    """Return a helper that writes files under ``tmp_path`` and reads a relative path with the schema ``n int``."""

    def write_and_read(files, path="", **options):
        for name, content in files.items():
            (tmp_path / name).parent.mkdir(exist_ok=True)
            (tmp_path / name).write_bytes(
                content if isinstance(content, bytes) else content.encode()
            )
        return read_csv(
            spark, str(tmp_path / path), StructType.fromDDL("n int"), **options
        )

    return write_and_read


def test_csv_round_trip_preserves_arbitrary_text(spark, table, tmp_path):
    chars = ["a", ",", '"', "\\", "\n", "\r", " ", "\t", "#", "é"]
    texts = [
        None,
        "x" * 100_000,
        *("".join(text) for n in range(4) for text in product(chars, repeat=n)),
    ]
    df = table(
        "first string, n int, last string",
        *((text, n, text) for n, text in enumerate(texts)),
    )
    assert_rows_equal(save_csv(df, str(tmp_path)), df)
    assert_rows_equal(
        read_csv(spark, str(tmp_path), df.schema, keep_empty_strings=True).accepted, df
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_preserves_multiline_fields_and_row_order(read, setting, tmp_path, line_end):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(['"', ",", "\n", "\n", "é", "1,x"], k=rng.randint(1, 30)))
        for _ in range(2000)
    ]
    texts[900] = '2,"y"\n' * 9000
    with (tmp_path / "export.csv").open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("n", "two\nlines"), *enumerate(texts)]
        )
    setting("spark.sql.files.maxPartitionBytes", 12_000)
    assert_rows_equal(
        read({}, "export.csv", row_id="row_id").accepted,
        [(n, text, n + 1) for n, text in enumerate(texts)],
    )


def test_large_plain_file_is_partitioned_natively_and_preserves_row_order(
    spark, read, setting
):
    setting("spark.sql.files.maxPartitionBytes", 2000)
    lines = (
        f'{n},"a, ""b"""' + ["\n", "\r\n", "\r", "\n\n"][n % 4] for n in range(2000)
    )
    with recorded_plans(spark) as plans:
        records = read(
            {"a.csv": "\n\nn,text\n" + "".join(lines), "b.csv": "n,text\r2000,z\r"},
            row_id="row_id",
        )
    assert records.rejected.rdd.getNumPartitions() > 10
    assert_rows_equal(
        records.accepted,
        [(n, 'a, "b"' if n < 2000 else "z", n + 1) for n in range(2001)],
    )
    assert not any(re.search("MapIn|EvalPython", plan) for plan in plans)


@pytest.mark.parametrize(
    ("path", "numbers"),
    [
        ("", [1, 2, 3, 4, 5]),
        ("a*.csv", [1, 2]),
        ("b.csv.gz", [3]),
        ("_hidden.csv", [4]),
    ],
)
def test_reads_globs_subdirectories_and_compressed_and_hidden_files(
    read, path, numbers
):
    files = {
        "a1.csv": "n\n1",
        "a2.csv": '"n"\n2',
        "b.csv.gz": gzip.compress(b"n\n3"),
        "_hidden.csv": "n\n4",
    }
    assert_rows_equal(
        read(
            files | {"year=2020/c.csv": "n\n5", "_SUCCESS": "", "empty.csv": ""}, path
        ).accepted,
        zip(numbers),
    )


@pytest.mark.parametrize("max_named_files", [1000, 0])
def test_rejects_malformed_records_without_dropping_valid_rows(
    read, monkeypatch, max_named_files
):
    monkeypatch.setattr(csv_scan, "_MAX_NAMED_FILES", max_named_files)
    # This input intentionally contains malformed records.
    malformed_csv = 'n,text\r\n1,"stray\n2,b\r\n3,"c"\n\r\n4\r\n5,e,f\nsix,g\n7,"never closed\n8,h\n'
    records = read({"a b.csv": malformed_csv, "c.csv": "n,text\n9,i\n"})
    assert_rows_equal(records.accepted, [(2, "b"), (3, "c"), (8, "h"), (9, "i")])
    reasons = [
        "open quote",
        "wrong number of cells",
        "wrong number of cells",
        "unreadable n",
        "open quote",
    ]
    texts = ['1,"stray', '"4"', "5,e,f", "six,g", '7,"never closed']
    assert_rows_equal(
        records.rejected, zip(["a b.csv"] * 5, reasons, texts, strict=True)
    )


def test_infers_narrowest_type_that_fits_all_column_values(read):
    columns = {
        "n": ("int", ["1", "2.0", ""]),
        "code": ("bigint", ["0610", " +7 ", '""']),
        "huge": ("double", ["1", "9223372036854775808", ""]),
        "record": ("double", ["-Infinity", ".5e1", "NaN"]),
        "place": ("string", ["1", "2", "n.d."]),
        "almost": ("string", ["inf", "1d", "0x1"]),
        "day": ("string", ["2020-01-01", "", ""]),
        "a.b": ("string", ["", "", ""]),
        "spaces": ("string", [" 1", "  ", "2"]),
    }
    header, *lines = map(
        ",".join,
        [columns, *zip(*(cells for _, cells in columns.values()), strict=True)],
    )
    typed_df = read(
        {f"{n}.csv": f"{header}\n{line}" for n, line in enumerate(lines)},
        infer_others=True,
    ).accepted
    assert typed_df.dtypes == [(name, dtype) for name, (dtype, _) in columns.items()]
    assert_rows_equal(
        typed_df.select("code", "spaces"), [(610, " 1"), (7, "  "), (None, "2")]
    )
    assert_rows_equal(
        describe_columns(typed_df.select("code", "record", "place", "`a.b`")),
        [
            ("code", "bigint", 2, 1, 7.0, 610.0, 308.5),
            ("record", "double", 3, 0, 5.0, 5.0, 5.0),
            ("place", "string", 3, 0, None, None, None),
            ("a.b", "string", 0, 3, None, None, None),
        ],
    )


@pytest.mark.parametrize("cells", [[None, " ", "a"], []])
def test_single_column_csv_preserves_blank_rows(spark, table, tmp_path, cells):
    write_csv(table("only string", *zip(cells)), str(tmp_path))
    loaded_df = load_csv(spark, str(tmp_path))
    assert_rows_equal(loaded_df, zip(cells))
    assert_rows_equal(
        describe_columns(loaded_df).select("column_name", "n_null"),
        [("only", cells.count(None))],
    )


def test_disambiguates_blank_and_duplicate_column_names(read):
    assert read({"a.csv": ",n,N\n0,1,2"}).accepted.columns == ["_c0", "n", "N_c2"]
