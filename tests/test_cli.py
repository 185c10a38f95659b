"""End-to-end CLI tests, from a vendor export and raw landing files to merged features."""

import json

from filingtone.cli import main
from filingtone.streaming.filings import IndexJob
from tests.compare import csv_rows
from tests.samples import (
    ID_HEADERS,
    NOON,
    REPORT,
    accession,
    document,
    submission_file_row,
    index_json,
)


def test_pipeline_commands_run_end_to_end(spark, table, tmp_path, capsys):
    files = {
        "export.csv": f'{ID_HEADERS},Ricavi 2020\n,"Acme, Inc.",0111,C1,2020,5\n',
        "cases.csv": "NameCorp\nAcme\n",
        "wanted.csv": "cik\n7.0\n",
        "done.csv": "cik_code\n5\n",
        "lexicon.csv": "Word,Negative\nLOSS,2009\n",
        "indexes/CIK0000000007.json": index_json((1, "2020-03-01", "10-K")),
        f"archive/7/{accession(1).replace('-', '')}/{accession(1)}.txt": document(
            REPORT
        ),
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    table("company_directory", ("ACME CORP", "0000000007")).write.parquet(
        f"{tmp_path}/data/company_directory.parquet"
    )
    table("tone_weights", ("finbert", "loss", 1.0, 0.0, 0.0)).write.parquet(
        f"{tmp_path}/data/tone_weights.parquet"
    )
    table("lookup_pages", (1, "ACME", NOON, "<a>0008</a>")).write.parquet(
        f"{tmp_path}/data/lookup_pages.parquet"
    )

    for command in (
        "index @/indexes --data @/data",
        "archive @/archive --data @/data",
        "resolve @/export.csv --data @/data --output @/resolved",
        "reshape @/resolved --output @/panel",
        "features @/panel --data @/data --lexicon @/lexicon.csv --output @/run",
        "consolidate @/run/results --output @/merged",
        "exclusions @/run/results @/done.csv --output @/finished",
        "answers @/cases.csv @/export.csv --data @/data --output @/answered",
        "query annual_reports --data @/data --output @/reports",
        "query filing_sections --data @/data --output @/sections --artifacts @/extraction",
        "store --data @/data --output @/store",
        "bodies @/wanted.csv --data @/data --store @/store --start-year 2020 --output @/bodies",
        "company 007 --data @/data --lexicon @/lexicon.csv --start-year 2020",
    ):
        main([arg.replace("@", str(tmp_path)) for arg in command.split()])

    (row,) = csv_rows(tmp_path / "merged")
    assert (row["cik_code"], row["date"], row["item1a_negative"]) == (
        "7",
        "2020-03-01",
        "0.25",
    )
    assert row["dataset"].startswith("panel_")
    assert json.loads(capsys.readouterr().out)["item1a_negative"] == 0.25
    assert spark.read.parquet(f"{tmp_path}/bodies").first().raw_text == document(REPORT)
    assert spark.read.parquet(f"{tmp_path}/reports").count() == 1
    assert spark.read.parquet(f"{tmp_path}/extraction/counts").first().n_extracted == 1
    assert [row["cik_code"] for row in csv_rows(tmp_path / "finished")] == ["5", "7"]
    assert [row["CIK_extracted"] for row in csv_rows(tmp_path / "answered")] == [
        "8",
        "8",
    ]


def test_stream_processes_backlog_in_micro_batches(spark, table, tmp_path):
    for seq in (1, 2):
        files = table(
            "submission_files", submission_file_row(seq, 7, (seq, "2020-03-01", "10-K"))
        )
        files.coalesce(1).write.parquet(
            f"{tmp_path}/data/submission_files.parquet", mode="append"
        )
    main(
        [
            "stream",
            "index",
            "--data",
            f"{tmp_path}/data",
            "--output",
            f"{tmp_path}/live",
            "--max-files-per-batch=1",
        ]
    )
    job = IndexJob(spark, f"{tmp_path}/live")
    assert (job.changes.read(before=1).count(), job.result().count()) == (1, 2)


def test_load_infers_schema_and_prints_column_stats(spark, tmp_path, capsys):
    (tmp_path / "figures.csv").write_text("n,name\n1,a\n3,\n")
    main(["load", f"{tmp_path}/figures.csv", "--output", f"{tmp_path}/table"])
    assert spark.read.parquet(f"{tmp_path}/table").dtypes == [
        ("n", "bigint"),
        ("name", "string"),
    ]
    column_stats = {
        stats["column_name"]: stats
        for stats in map(json.loads, capsys.readouterr().out.splitlines())
    }
    assert (column_stats["n"]["mean"], column_stats["name"]["n_null"]) == (2.0, 1)
