"""Build a yearly bankruptcy risk ranking of annual reports from raw submissions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    flatten,
    lit,
    size,
    transform,
    year,
)

from filingtone.functions.arrays import explode_if, let
from filingtone.functions.markup import plain_text
from filingtone.functions.submissions import main_document, section_slices
from filingtone.functions.text import tokens
from filingtone.models.text_classifiers import score_filings
from filingtone.operators.bodies import readable, rejected
from filingtone.operators.ordered import RunningAggregate, with_running_aggregates
from filingtone.operators.outcomes import with_outcome
from filingtone.sources.filings import Filings
from filingtone.sources.stored import save_table, write_table
from filingtone.sources.tables import Tables
from filingtone.workspace import materialize_table

_REPORT_KEY = ("cik", "filing_date", "accession_number")


def build_watchlist(tables: Tables, model_path: str, output: str) -> DataFrame:
    """Score annual reports with a saved classifier and rank them within each year (1 is the highest risk).

    Reports with no tokens are skipped. Writes the ``ranking`` and ``rejected`` tables under ``output`` and returns
    the ranking. No training happens here: the ``failed`` label is added after scoring, for evaluation only.
    """
    located, archive = Filings.open(tables).request()
    write_table(rejected(located), f"{output}/rejected")

    # Deduplicate tokens within each section, as in training.
    sections = section_slices(main_document("raw_text"))
    report_tokens = flatten(
        transform(
            sections,
            lambda section: array_distinct(let(plain_text(section["html"]), tokens)),
        )
    )
    non_empty_tokens = explode_if(report_tokens, lambda arr: size(arr) > 0).alias(
        "tokens"
    )
    scored = score_filings(
        archive.bodies(readable(located)).select("download_id", non_empty_tokens),
        model_path,
    )
    reports = scored.join(
        readable(located).select("download_id", *_REPORT_KEY), "download_id"
    )
    labeled = materialize_table(with_outcome(reports, tables["bankruptcy_cases"]))

    ranking_input = labeled.withColumns(
        {"year": year("filing_date"), "safety": -col("risk")}
    )
    ranked = with_running_aggregates(
        ranking_input,
        ["year"],
        ["safety", "cik", "filing_date"],
        place=RunningAggregate("sum", lit(1)),
    )
    return save_table(
        ranked.select(*_REPORT_KEY, "year", "risk", "place", "failed"),
        f"{output}/ranking",
    )
