"""Split submissions into documents and sections, and deduplicate section deliveries."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    length,
    lit,
    max_by,
    median,
    posexplode,
    row_number,
    size,
    struct,
    transform,
    when,
    year,
)

from filingtone.functions.arrays import explode_if, let
from filingtone.functions.markup import plain_text
from filingtone.functions.submissions import (
    ALL_ITEMS,
    MAIN_TYPE,
    document_type,
    documents,
    main_document,
    passages,
    section_slices,
)
from filingtone.functions.text import tokens
from filingtone.layout import SECTIONS
from filingtone.operators.bodies import readable
from filingtone.operators.joins import select_rows

SECTION_KEYS = ["cik", "accession_number", "section_name"]


def list_documents(downloads: DataFrame) -> DataFrame:
    """Return one row per embedded document in each download, with its type, size and ``is_main`` flag."""

    def build_metadata(text: Column) -> Column:
        return struct(
            document_type(text).alias("doc_type"),
            length(text).cast("long").alias("n_chars"),
        )

    def flag_main(docs: Column) -> Column:
        main_pos = array_max(
            transform(docs, lambda doc, i: when(doc["doc_type"] == MAIN_TYPE, i))
        )
        return let(
            main_pos,
            lambda pos: transform(
                docs, lambda doc, i: doc.withField("is_main", i.eqNullSafe(pos))
            ),
        )

    exploded = posexplode(
        let(transform(documents("raw_text"), build_metadata), flag_main)
    )
    return downloads.select("download_id", exploded.alias("doc_pos", "doc")).select(
        "download_id", "doc_pos", "doc.*"
    )


def extract_main_documents(bodies: DataFrame) -> DataFrame:
    """Replace ``raw_text`` with the main ``document``, dropping rows that have none."""
    return bodies.withColumn(
        "document", explode_if(main_document("raw_text"), isnotnull)
    ).drop("raw_text")


def list_headings(downloads: DataFrame, items: Sequence[str] = SECTIONS) -> DataFrame:
    """Return each report's item headings with their offsets; ``kept`` flags those that start a section."""

    def get_lengths(passage: Column) -> Column:
        lengths = (
            length(passage[field]).alias(f"{field}_length")
            for field in ("heading", "text")
        )
        return struct(passage["section_name"].alias("section_name"), *lengths)

    exploded = posexplode(
        transform(passages(main_document("raw_text"), items), get_lengths)
    )
    parts = (
        downloads.select("download_id", exploded.alias("place", "part"))
        .select("*", "part.*")
        .drop("part")
    )
    # Only lengths are shuffled, and each window partition holds the headings of a single document.
    doc_window = Window.partitionBy("download_id").orderBy("place")
    with_offsets = parts.withColumn(
        "start_pos", F.sum("text_length").over(doc_window) - col("text_length")
    )
    return with_offsets.filter(col("section_name").isNotNull()).select(
        "download_id",
        (row_number().over(doc_window) - 1).alias("heading_pos"),
        "section_name",
        "start_pos",
        (col("start_pos") + col("heading_length")).alias("end_pos"),
        (
            col("place")
            == F.max("place").over(Window.partitionBy("download_id", "section_name"))
        ).alias("kept"),
    )


@cache
def _section_extraction_columns(items: tuple[str, ...]) -> tuple[Column, Column]:
    """Build the column expressions for section slices and their plain text.

    Cached because building them takes thousands of JVM calls, and every step and micro-batch reuses them.
    """
    slices = posexplode(section_slices(main_document("raw_text"), items)).alias(
        "section_pos", "slice"
    )
    return slices, plain_text("slice.html").alias("section_text")


def cut_sections(bodies: DataFrame, items: Sequence[str] = SECTIONS) -> DataFrame:
    """Split ``raw_text`` into one row per report section, with its position and plain text.

    Requires no shuffle. A body without a report, or a report without headings, produces no rows.
    """
    keys, (slices, text) = [
        name for name in bodies.columns if name != "raw_text"
    ], _section_extraction_columns(tuple(items))
    return bodies.select(*keys, slices).select(
        *keys, "slice.section_name", "section_pos", text
    )


def find_suspect_sections(sections: DataFrame, min_words: int = 20) -> DataFrame:
    """Return extracted sections that follow a later item's section or have fewer than ``min_words`` tokens.

    Both happen when a mention near the end of a report is mistaken for the item's heading.
    """
    word_counts = sections.withColumn(
        "word_count", size(tokens("section_text")).cast("long")
    ).drop("section_text")
    item_pos = array_position(lit(list(ALL_ITEMS)), col("section_name"))
    doc_window = Window.partitionBy("download_id").orderBy("section_pos")
    flags = {
        "out_of_order": item_pos < F.max(item_pos).over(doc_window),
        "too_short": col("word_count") < min_words,
    }
    return word_counts.withColumns(flags).filter("out_of_order OR too_short")


def summarize_section_coverage(
    located_reports: DataFrame, bodies: DataFrame
) -> DataFrame:
    """Count listed and readable reports, and found and non-empty sections, by filing year and section."""
    reports = located_reports.withColumn("year", year("filing_date"))
    sections = cut_sections(bodies)
    word_counts = sections.select(
        "download_id", "section_name", size(tokens("section_text")).alias("words")
    )
    with_year = word_counts.join(
        readable(reports).select("download_id", "year"), "download_id"
    )
    scored_words = when(col("words") > 0, col("words"))
    # The median keeps one counter per distinct length, so its memory doesn't grow with the number of reports.
    section_stats = with_year.groupBy("year", "section_name").agg(
        count("*").alias("found"),
        count(scored_words).alias("scored"),
        median(scored_words).alias("median_words"),
    )
    yearly_counts = reports.groupBy("year").agg(
        count("*").alias("listed"), count_if(col("reason").isNull()).alias("readable")
    )
    year_sections = yearly_counts.withColumn(
        "section_name", explode(lit(list(SECTIONS)))
    )
    return year_sections.join(section_stats, ["year", "section_name"], "left").fillna(
        0, ["found", "scored"]
    )


def current_section_keys(deliveries: DataFrame) -> DataFrame:
    """Return the keys, ``section_id`` and ``filing_date`` of each section's latest delivery, without reading text."""
    return deliveries.groupBy(*SECTION_KEYS).agg(
        F.max("section_id").alias("section_id"),
        max_by("filing_date", "section_id").alias("filing_date"),
    )


def select_sections(
    selection: DataFrame, deliveries: DataFrame, flags: Sequence[str] = ()
) -> DataFrame:
    """Filter deliveries to the ``section_id`` values in ``selection`` and attach its boolean ``flags``."""
    return select_rows(deliveries.drop("landed_at"), selection, "section_id", flags)


def current_sections(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery of each section, regardless of its text."""
    return select_sections(current_section_keys(deliveries), deliveries)
