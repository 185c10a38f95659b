"""Parse fetched index files into one row per filing and select the annual reports."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    count_if,
    datediff,
    from_json,
    isnotnull,
    lag,
    lead,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_extract,
    size,
    struct,
    transform,
    when,
    year,
)

from filingtone.functions.arrays import explode_if, let
from filingtone.functions.cells import iso_date
from filingtone.functions.keys import canonical_cik
from filingtone.operators.joins import (
    asof_join_many,
    lookup_join,
    latest_per_key,
    select_rows,
)
from filingtone.workspace import materialize

FILING_KEYS = ["cik", "accession_number"]
FETCH_KEYS = ["fetch_id", "file_name", "fetched_at"]

# Deduplication keeps the entry that sorts last by these columns for each filing.
ENTRY_ORDER = ["fetched_at", "fetch_id", "listing_pos"]

# Maps each output column to one of the parallel arrays in an index file.
INDEX_ARRAYS = {
    "accession_number": "accessionNumber",
    "filing_date": "filingDate",
    "form": "form",
    "primary_document": "primaryDocument",
    "description": "primaryDocDescription",
}

ANNUAL_FORM = "10-k"
AMENDMENT_FORM = "10-k/a"
LATE_NOTICE_FORM = "nt 10-k"


def _parse_index_file(arrays: Mapping[str, str] = INDEX_ARRAYS) -> Column:
    """Parse a fetched file into ``struct<cik, recent, reason>``; ``reason`` is null for a valid file."""
    cik = canonical_cik(regexp_extract("file_name", r"^CIK(\d{10})\.json\z", 1))
    fields_ddl = ", ".join(
        f"{array_name}: array<string>" for array_name in arrays.values()
    )
    # Spark returns partial results for malformed JSON. The sentinel field is only parsed after a complete value.
    parsed = from_json(
        concat(lit('{"file":'), "json_text", lit(',"complete":true}')),
        f"file struct<filings: struct<recent: struct<{fields_ddl}>>>, complete boolean",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )

    def validate(content: Column) -> Column:
        recent = content["file"]["filings"]["recent"]
        reason = (
            when(cik.isNull(), "bad_file_name")
            .when(col("json_text").isNull(), "no_text")
            .when(content["complete"].isNull(), "invalid_json")
            .when(recent["form"].isNull(), "no_form_array")
        )
        return struct(cik.alias("cik"), recent.alias("recent"), reason.alias("reason"))

    return let(parsed, validate)


def usable_files(
    files: DataFrame, arrays: Mapping[str, str] = INDEX_ARRAYS
) -> DataFrame:
    """Return the ``cik`` and ``recent`` arrays of each file whose name and content are valid."""
    valid_file = explode_if(
        _parse_index_file(arrays), lambda file: file["reason"].isNull()
    ).alias("file")
    return files.select("fetch_id", "fetched_at", valid_file).select(
        "fetch_id", "fetched_at", "file.cik", "file.recent"
    )


def unusable_files(files: DataFrame) -> DataFrame:
    """Return the files that fail validation, with all input columns and the rejection ``reason``."""
    return files.select(
        "*", explode_if(_parse_index_file()["reason"], isnotnull).alias("reason")
    )


def find_new_fetches(files: DataFrame, known_fetches: DataFrame) -> DataFrame:
    """Return the materialized ``FETCH_KEYS`` of files not in ``known_fetches``, without reading their text."""
    fetch_key = struct(*FETCH_KEYS).alias("fetch")
    return materialize(
        files.select(fetch_key)
        .join(known_fetches.select(fetch_key), "fetch", "left_anti")
        .select("fetch.*")
    )


def select_fetched_files(fetches: DataFrame, files: DataFrame) -> DataFrame:
    """Select the files for ``fetches`` without shuffling them, filtering the scan by the earliest fetch time."""
    min_fetched_at = lit(
        fetches.agg(F.min("fetched_at").cast("string")).first()[0]
    ).cast("timestamp_ntz")
    recent_files = files.filter(
        col("fetched_at").isNull() | (col("fetched_at") >= min_fetched_at)
    )
    return select_rows(recent_files, fetches, "fetch_id")


def _first_occurrence_flags(numbers: Column) -> Column:
    """Flag the first occurrence of each number. Only arrays that contain duplicates are searched."""
    flags = transform(
        numbers, lambda number, pos: array_position(numbers, number) == pos + 1
    )
    has_duplicates = size(array_distinct(numbers)) < size(numbers)
    return when(has_duplicates, flags).otherwise(array_repeat(lit(True), size(numbers)))


def index_entries(
    files: DataFrame,
    arrays: Mapping[str, str] = INDEX_ARRAYS,
    first_mention: str | None = None,
) -> DataFrame:
    """Explode valid files into one row per entry with an accession number; overlapping fetches yield duplicates.

    ``first_mention`` names an optional column that flags the first entry for each filing within a file.
    """
    columns = {
        name: coalesce(col("recent")[array_name], array())
        for name, array_name in arrays.items()
    }
    if first_mention:
        columns[first_mention] = let(
            columns["accession_number"], _first_occurrence_flags
        )
    entries = F.slice(arrays_zip(*columns), 1, size("form"))
    parsed_files = usable_files(files, arrays).withColumns(columns)
    return (
        parsed_files.select(
            "cik",
            "fetch_id",
            "fetched_at",
            posexplode(entries).alias("listing_pos", "entry"),
        )
        .select("cik", "entry.*", "listing_pos", "fetch_id", "fetched_at")
        .withColumn("filing_date", iso_date(col("filing_date")))
        .filter(col("accession_number").isNotNull())
    )


def build_index(files: DataFrame) -> DataFrame:
    """Deduplicate index entries by company and filing, keeping the most recently fetched entry."""
    return latest_per_key(index_entries(files), FILING_KEYS, ENTRY_ORDER).drop(
        "fetched_at"
    )


def find_conflicting_entries(files: DataFrame) -> DataFrame:
    """Return the filings whose date or form differs across fetches, with the values kept in the index."""
    sort_key = struct(*ENTRY_ORDER)
    form = lower("form")
    filings = (
        index_entries(files)
        .groupBy(*FILING_KEYS)
        .agg(
            max_by("filing_date", sort_key).alias("filing_date"),
            max_by("form", sort_key).alias("form"),
            F.min("filing_date").alias("earliest_date"),
            F.max("filing_date").alias("latest_date"),
            (~F.min(form).eqNullSafe(F.max(form))).alias("forms_differ"),
        )
    )
    return filings.filter(
        col("forms_differ") | (col("earliest_date") < col("latest_date"))
    )


def has_form(*forms: str) -> Column:
    """Check whether an entry's form equals one of ``forms``, ignoring case."""
    return lower("form").isin([form.lower() for form in forms])


def select_reports(
    index: DataFrame,
    start: date | None = None,
    end: date | None = None,
    forms: Sequence[str] = (ANNUAL_FORM,),
) -> DataFrame:
    """Return the last-listed annual report per company and filing date, from ``start`` to ``end`` inclusive."""
    in_range = col("filing_date").isNotNull()
    if start is not None:
        in_range &= col("filing_date") >= start
    if end is not None:
        in_range &= col("filing_date") <= end
    last_entry = F.max(
        struct("listing_pos", "accession_number", "primary_document", "description")
    )
    return (
        index.filter(has_form(*forms) & in_range)
        .groupBy("cik", "filing_date")
        .agg(last_entry.alias("winner"), count("*").alias("same_day_reports"))
        .select("cik", "filing_date", "winner.*", "same_day_reports")
        .drop("listing_pos")
    )


def year_range(
    start_year: int | None, end_year: int | None
) -> tuple[date | None, date | None]:
    """Return the first and last day of a range of years; ``None`` leaves that end unbounded."""
    return start_year and date(start_year, 1, 1), end_year and date(end_year, 12, 31)


def annual_reports(
    files: DataFrame, start_year: int | None = None, end_year: int | None = None
) -> DataFrame:
    """Build the index from ``files`` and apply ``select_reports`` to a range of filing years."""
    return select_reports(build_index(files), *year_range(start_year, end_year))


def reports_with_listed_period(files: DataFrame) -> DataFrame:
    """Return each annual report's keys, ``filing_date`` and period end date from the index (``listed_period``)."""
    entries = index_entries(files, INDEX_ARRAYS | {"listed_period": "reportDate"})
    index = latest_per_key(
        entries.drop("primary_document", "description"), FILING_KEYS, ENTRY_ORDER
    )
    dated_reports = index.filter(has_form(ANNUAL_FORM) & col("filing_date").isNotNull())
    reports = latest_per_key(
        dated_reports, ["cik", "filing_date"], ["listing_pos", "accession_number"]
    )
    return reports.select(
        *FILING_KEYS,
        "filing_date",
        iso_date(col("listed_period")).alias("listed_period"),
    )


def joint_reports(reports: DataFrame) -> DataFrame:
    """Return the reports listed by multiple companies, with the company count and the lowest CIK as ``lead_cik``."""
    filings = materialize(reports.select(*FILING_KEYS, "filing_date"))
    filer_stats = filings.groupBy("accession_number").agg(
        count("*").alias("n_companies"),
        F.min(col("cik").cast("long")).cast("string").alias("lead_cik"),
    )
    return lookup_join(
        filings, filer_stats.filter(col("n_companies") > 1), ["accession_number"]
    )


def link_amendments(index: DataFrame) -> DataFrame:
    """Join each amendment to the company's latest annual report filed on or before the amendment date."""
    filings = materialize(
        index.filter(
            has_form(ANNUAL_FORM, AMENDMENT_FORM) & col("filing_date").isNotNull()
        )
    )
    amendments = filings.filter(has_form(AMENDMENT_FORM)).select(
        *FILING_KEYS, "filing_date"
    )
    originals = select_reports(filings).select(
        "cik",
        col("accession_number").alias("original_accession"),
        col("filing_date").alias("original_date"),
    )
    return asof_join_many(
        amendments, originals, ["cik"], "filing_date", "original_date"
    ).select(
        *amendments.columns,
        "original_accession",
        "original_date",
        datediff("filing_date", "original_date").alias("days_after"),
    )


def reporting_gaps(index: DataFrame) -> DataFrame:
    """For each annual report, count the days, missed years and late-filing notices since the previous report."""
    daily_filings = (
        index.filter(
            has_form(ANNUAL_FORM, LATE_NOTICE_FORM) & col("filing_date").isNotNull()
        )
        .groupBy("cik", "filing_date")
        .agg(
            F.max(has_form(ANNUAL_FORM)).alias("reported"),
            count_if(has_form(LATE_NOTICE_FORM)).alias("n"),
        )
    )
    # There is at most one row per company and day, so the date range bounds the size of each window partition.
    company_window = Window.partitionBy("cik").orderBy("filing_date")
    reports = daily_filings.withColumn(
        "notices_so_far", F.sum("n").over(company_window)
    ).filter("reported")
    previous_date = lag("filing_date").over(company_window)
    years_between = year("filing_date") - year(previous_date) - 1
    return reports.select(
        "cik",
        "filing_date",
        previous_date.alias("previous_date"),
        datediff("filing_date", previous_date).alias("days_since"),
        when(years_between < 0, 0).otherwise(years_between).alias("missed_years"),
        (
            col("notices_so_far") - lag("notices_so_far", 1, 0).over(company_window)
        ).alias("late_notices"),
        lead("filing_date").over(company_window).isNull().alias("is_latest"),
    )
