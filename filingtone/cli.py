"""Command-line interface for the jobs: ``python -m filingtone COMMAND --help``."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from filingtone.jobs.chain import run_pipeline
from filingtone.jobs.cohort import build_cohort
from filingtone.jobs.companies import (
    CompanyList,
    apply_lookup_results,
    link_lists,
    merge_keyed_lists,
    resolve_list,
)
from filingtone.jobs.features import BATCHES_PER_WAVE, run_features, score_company
from filingtone.jobs.filings import (
    extract_bodies,
    extract_sections,
    load_archive,
    load_index,
    store_filings,
)
from filingtone.jobs.inputs import read_input
from filingtone.jobs.panel import reshape_export
from filingtone.jobs.results import consolidate_folder, refresh_exclusions
from filingtone.jobs.watchlist import build_watchlist
from filingtone.models.transformer import onnx_models, transformer_tone_scores
from filingtone.operators.column_types import describe_columns
from filingtone.operators.lexicon import category_flags
from filingtone.operators.scoring import Scorer, load_weight_models
from filingtone.plans.catalog import named_queries
from filingtone.session import build_session
from filingtone.sources.csv_files import load_csv
from filingtone.sources.filesystem import require_no_overlap
from filingtone.sources.filings import Filings, index_path, open_archive, open_index
from filingtone.sources.index import StoredIndex
from filingtone.sources.lexicon_file import read_lexicon
from filingtone.sources.stored import save_table, write_table
from filingtone.sources.tables import Tables
from filingtone.streaming.filings import (
    ArrivalJob,
    FeatureJob,
    IndexJob,
    arrival_events,
)
from filingtone.streaming.results import ResultJob
from filingtone.streaming.tone import MonthlyToneJob, ToneAlertJob
from filingtone.workspace import CHECKPOINT_DIR_KEY


def _load_category_flags(tables: Tables, args: Namespace) -> DataFrame:
    return category_flags(
        read_lexicon(tables.spark, args.lexicon)
        if args.lexicon
        else tables["tone_lexicon"]
    )


def _build_scorer(tables: Tables, args: Namespace) -> Scorer:
    models = (
        onnx_models(args.models)
        if args.models
        else load_weight_models(tables["tone_weights"])
    )
    return Scorer(_load_category_flags(tables, args), models)


def _open_filings(spark: SparkSession, args: Namespace) -> Filings:
    return Filings.open(Tables(spark, args.store or args.data))


def _read_companies(spark: SparkSession, path: str | None) -> DataFrame | None:
    return read_input(spark, path, "cik string") if path else None


def _build_company_lists(args: Namespace) -> tuple[CompanyList, CompanyList]:
    return CompanyList(args.cases, "name_corp"), CompanyList(
        args.financials, "ragione_sociale"
    )


def resolve(spark: SparkSession, args: Namespace) -> None:
    """Resolve each company's CIK and write the list with a CIK_extracted column."""
    directory_df = Tables(spark, args.data)["company_directory"]
    resolve_list(
        CompanyList(args.input, args.name_column),
        directory_df,
        args.output,
        cik="cik_extracted",
    )


def answers(spark: SparkSession, args: Namespace) -> None:
    """Write both company lists with CIK_extracted populated from saved name lookups."""
    company_lists = dict(
        zip(("cases", "financials"), _build_company_lists(args), strict=True)
    )
    apply_lookup_results(
        company_lists, Tables(spark, args.data)["lookup_pages"], args.output
    )


def link(spark: SparkSession, args: Namespace) -> None:
    """Resolve the bankruptcy list and the financial list by name, and join them."""
    link_lists(
        *_build_company_lists(args),
        Tables(spark, args.data)["company_directory"],
        args.output,
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Join the two company lists on their existing CIKs."""
    merge_keyed_lists(spark, *_build_company_lists(args), args.output)


def reshape(spark: SparkSession, args: Namespace) -> None:
    """Reshape the vendor export into a company-year panel."""
    reshape_export(spark, args.input, args.output, args.rejects)


def index(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new and changed filing index files into a data directory."""
    load_index(spark, args.input, args.data)


def archive(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new and changed archive submissions into a data directory. Load the index first."""
    tables = Tables(spark, args.data)
    stored_index = (
        open_index(tables) if StoredIndex.exists(spark, index_path(tables)) else None
    )
    load_archive(spark, args.input, tables.path("raw_filings"), stored_index)


def store(spark: SparkSession, args: Namespace) -> None:
    """Store index files and raw filings by year and company, for use with --store in other commands."""
    tables = Tables(spark, args.data)
    store_filings(tables["submission_files"], tables["raw_filings"], args.output)


def bodies(spark: SparkSession, args: Namespace) -> None:
    """Extract raw annual reports filed within a year range by the companies in the input's cik column."""
    extract_bodies(
        _open_filings(spark, args),
        _read_companies(spark, args.input),
        args.start_year,
        args.end_year,
        args.output,
    )


def sections(spark: SparkSession, args: Namespace) -> None:
    """Extract the sections of annual reports as plain text."""
    companies_df = _read_companies(spark, args.companies)
    extract_sections(
        _open_filings(spark, args),
        args.output,
        companies_df,
        args.start_year,
        args.end_year,
    )


def features(spark: SparkSession, args: Namespace) -> None:
    """Score the annual reports of a panel in batches. Rerun with the same output to resume."""
    inputs = {
        "filings": _open_filings(spark, args),
        "scorer": _build_scorer(Tables(spark, args.data), args),
    }
    batch_options = {
        "pieces_per_step": args.pieces_per_step,
        "batches_per_wave": args.batches_per_wave,
    }
    run_features(
        args.input,
        args.output,
        args.exclude,
        earlier_run=args.earlier_run,
        **inputs,
        **batch_options,
    )


def chain(spark: SparkSession, args: Namespace) -> None:
    """Run resolve, reshape, features and consolidate in sequence to build a feature table from the vendor export."""
    tables = Tables(spark, args.data)
    inputs = {
        "filings": _open_filings(spark, args),
        "scorer": _build_scorer(tables, args),
    }
    run_pipeline(
        args.input, args.output, directory=tables["company_directory"], **inputs
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Convert CSV files to Parquet with an inferred schema, and print one JSON summary line per column."""
    require_no_overlap(spark, args.output, args.input)
    for line in (
        describe_columns(save_table(load_csv(spark, args.input), args.output))
        .toJSON()
        .collect()
    ):
        print(line)


def company(spark: SparkSession, args: Namespace) -> None:
    """Print the features of one company's annual reports as JSON lines."""
    inputs = {
        "filings": _open_filings(spark, args),
        "scorer": _build_scorer(Tables(spark, args.data), args),
    }
    features_df = score_company(args.cik, args.start_year, args.end_year, **inputs)
    # Safe to collect: a company has at most one annual report per day.
    for line in features_df.orderBy("date").toJSON().collect():
        print(line)


def cohort(spark: SparkSession, args: Namespace) -> None:
    """Write each bankruptcy case with its latest assets and the features of its latest report."""
    tables = Tables(spark, args.data)
    build_cohort(tables, _build_scorer(tables, args), args.output)


def watchlist(spark: SparkSession, args: Namespace) -> None:
    """Rank each year's annual reports by risk, using a model saved by distress_text_classifier."""
    build_watchlist(Tables(spark, args.data), args.input, args.output)


def chunks(spark: SparkSession, args: Namespace) -> None:
    """Write each chunk's top label and confidence, using the finbert and polarity ONNX models in a directory."""
    write_table(
        transformer_tone_scores(Tables(spark, args.data)["section_texts"], args.input),
        args.output,
    )


def consolidate(spark: SparkSession, args: Namespace) -> None:
    """Merge a directory of result files into one table."""
    consolidate_folder(spark, args.input, args.output, args.across_files)


def exclusions(spark: SparkSession, args: Namespace) -> None:
    """Add the companies in a results directory to the processed list, for the next run's --exclude."""
    refresh_exclusions(spark, args.input, args.finished, args.output)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a stored table as Parquet files arrive in the data directory's tables."""
    tables = Tables(spark, args.data)
    read_stream = partial(tables.stream, max_files_per_batch=args.max_files_per_batch)
    match args.job:
        case "index":
            job = IndexJob(spark, args.output)
            source_df = read_stream("submission_files")
        case "arrivals":
            job = ArrivalJob(spark, args.output)
            source_df = arrival_events(
                read_stream("submission_files"), read_stream("raw_filings")
            )
        case "features":
            job = FeatureJob(
                spark,
                args.output,
                open_index(tables).reports(),
                _build_scorer(tables, args),
            )
            job.score_late_listings(open_archive(tables))
            source_df = read_stream("raw_filings")
        case "results":
            job = ResultJob(spark, args.output)
            source_df = read_stream("result_files")
        case "monthly-tone":
            job = MonthlyToneJob(spark, args.output, _load_category_flags(tables, args))
            source_df = read_stream("section_texts")
        case "alerts":
            job = ToneAlertJob(spark, args.output, _load_category_flags(tables, args))
            source_df = read_stream("section_texts")
    job.start(source_df, args.interval).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data directory and write its result as Parquet."""
    query_fn = named_queries()[args.name]
    if args.artifacts:
        if "output" not in inspect.signature(query_fn).parameters:
            raise SystemExit(f"{args.name} saves nothing but its result.")
        require_no_overlap(spark, args.artifacts, args.data)
        require_no_overlap(spark, args.output, args.artifacts)
        query_fn = partial(query_fn, output=args.artifacts)
    write_table(query_fn(spark, args.data), args.output)


ARGUMENTS = {
    "input": {"help": "the file or folder to read"},
    "cases": {"help": "the list of bankrupt companies"},
    "financials": {"help": "the vendor's list of companies"},
    "finished": {
        "help": "a file with the cik_code of the companies that were finished before"
    },
    "cik": {"help": "the company's key, in any spelling"},
    "name": {
        "choices": named_queries(),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "job": {
        "choices": [
            "index",
            "arrivals",
            "features",
            "results",
            "monthly-tone",
            "alerts",
        ]
    },
    "--data": {"required": True, "help": "the folder of the input tables"},
    "--store": {
        "help": "a folder that the command store wrote, in place of the data folder's index and archive"
    },
    "--output": {"required": True, "help": "the folder to write to"},
    "--artifacts": {
        "help": "where the query puts the tables or model that it saves besides its result"
    },
    "--name-column": {
        "choices": ["ragione_sociale", "name_corp"],
        "default": "ragione_sociale",
    },
    "--rejects": {
        "help": "where to put records that don't fit; without it they stop the job"
    },
    "--companies": {
        "help": "a file with a cik column, to extract only those companies"
    },
    "--start-year": {"type": int, "help": "the first filing year"},
    "--end-year": {"type": int, "help": "the last filing year"},
    "--exclude": {
        "help": "a file with the cik_code of companies that are already analysed"
    },
    "--earlier-run": {
        "help": "the output of an earlier run, whose scores are kept for all unchanged reports"
    },
    "--pieces-per-step": {
        "type": int,
        "help": "save after so many pieces of five companies, not only after a batch",
    },
    "--batches-per-wave": {
        "type": int,
        "default": BATCHES_PER_WAVE,
        "help": "how many batches are saved together",
    },
    "--lexicon": {"help": "a word list as CSV, in place of the table tone_lexicon"},
    "--models": {
        "help": "a folder with the ONNX models finbert and polarity, in place of the table tone_weights"
    },
    "--across-files": {
        "action": "store_true",
        "help": "also remove rows that different data sets share",
    },
    "--max-files-per-batch": {
        "type": int,
        "help": "work off a backlog in micro-batches of this many files",
    },
    "--interval": {
        "help": "keep running and look for new files this often, such as '5 minutes'"
    },
}

COMMANDS: dict[Callable[[SparkSession, Namespace], None], str] = {
    resolve: "input --data --output --name-column",
    answers: "cases financials --data --output",
    link: "cases financials --data --output",
    merge: "cases financials --output",
    reshape: "input --output --rejects",
    index: "input --data",
    archive: "input --data",
    store: "--data --output",
    bodies: "input --data --store --output --start-year --end-year",
    sections: "--data --store --output --companies --start-year --end-year",
    features: "input --data --store --output --exclude --earlier-run --pieces-per-step --batches-per-wave "
    "--lexicon --models",
    chain: "input --data --store --output --lexicon --models",
    load: "input --output",
    company: "cik --data --store --start-year --end-year --lexicon --models",
    cohort: "--data --output --lexicon --models",
    watchlist: "input --data --output",
    chunks: "input --data --output",
    consolidate: "input --output --across-files",
    exclusions: "input finished --output",
    stream: "job --data --output --interval --max-files-per-batch --lexicon --models",
    query: "name --data --output --artifacts",
}


def build_parser() -> ArgumentParser:
    """Build the argument parser, with one subcommand per entry in ``COMMANDS``."""
    parser = ArgumentParser(
        prog="filingtone", description="Text and financial features of annual reports."
    )
    parser.add_argument(
        "--scratch",
        help=f"a shared folder for intermediate results, if {CHECKPOINT_DIR_KEY} is unset",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, arg_names in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in arg_names.split():
            subparser.add_argument(name, **ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("filingtone").setLevel(logging.INFO)
    spark = build_session()
    if args.scratch and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(args.scratch)
    if "data" in args and "output" in args:
        require_no_overlap(spark, args.output, args.data)
    args.command(spark, args)
