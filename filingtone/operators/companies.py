"""Resolve company names to CIKs and join company lists."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, struct, when

from filingtone.functions.cells import named, quoted
from filingtone.functions.keys import NO_MATCH_SENTENCE, canonical_cik, padded_cik
from filingtone.functions.markup import first_link_text
from filingtone.functions.names import clean_name, registry_name, search_name
from filingtone.operators.components import component_roots
from filingtone.operators.joins import (
    first_with_prefix,
    lookup_join,
    many_to_many_join,
    latest_per_key,
)
from filingtone.workspace import materialize


def with_valid_cik(
    df: DataFrame, source_column: str = "cik_extracted", cik_column: str = "cik"
) -> DataFrame:
    """Keep rows with a valid CIK in ``source_column`` and write its canonical form to ``cik_column``."""
    return df.withColumn(cik_column, canonical_cik(named(source_column))).filter(
        named(cik_column).isNotNull()
    )


def cleaned_names(*name_dfs: DataFrame) -> DataFrame:
    """Return each distinct name in the single-column DataFrames with its cleaned form, search term and row count."""
    counts = (
        reduce(DataFrame.union, name_dfs)
        .toDF("company_name")
        .dropna()
        .groupBy("company_name")
        .count()
    )
    return counts.select(
        "company_name",
        clean_name("company_name").alias("clean_name"),
        search_name("company_name").alias("search_name"),
        col("count").alias("n_rows"),
    )


def registry_entries(directory: DataFrame) -> DataFrame:
    """Project the directory to ``(registry_name, cik_number, cik)``, so entries sort by name, then numeric CIK."""
    return with_valid_cik(directory, "cik").select(
        registry_name("company_name").alias("registry_name"),
        col("cik").cast("long").alias("cik_number"),
        "cik",
    )


def resolve_lists(
    company_lists: Sequence[tuple[DataFrame, str]],
    directory: DataFrame,
    cik_column: str = "cik",
    whole_words: bool = False,
) -> list[DataFrame]:
    """Add ``search_name`` and a CIK to each list, given as ``(DataFrame, name column)``, in one registry lookup.

    The CIK comes from the first registry name, in code-point order, that starts with the search name;
    it is null if there is no match. Rows are neither added nor dropped.
    """
    search_dfs = [
        df.withColumn("search_name", search_name(named(name), whole_words))
        for df, name in company_lists
    ]
    search_terms = reduce(
        DataFrame.union, (df.select("search_name") for df in search_dfs)
    )
    matches = first_with_prefix(
        search_terms, registry_entries(directory), "search_name", "registry_name"
    )
    cik_lookup = materialize(
        matches.select("search_name", col("cik").alias(cik_column))
    )

    def attach_cik(df: DataFrame) -> DataFrame:
        output_columns = dict.fromkeys([*df.columns, cik_column])
        return lookup_join(
            df.drop(cik_column), cik_lookup, ["search_name"], "left"
        ).select(*map(quoted, output_columns))

    return [attach_cik(df) for df in search_dfs]


def resolve_ids(
    companies: DataFrame,
    name_column: str,
    directory: DataFrame,
    cik_column: str = "cik",
    whole_words: bool = False,
) -> DataFrame:
    """Run ``resolve_lists`` on a single company list."""
    return resolve_lists(
        [(companies, name_column)], directory, cik_column, whole_words
    )[0]


def merge_lists(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join two lists many-to-many on the canonical CIK. Shared non-key columns get ``_x`` and ``_y`` suffixes."""
    shared_columns = {name.lower() for name in left.columns} & {
        name.lower() for name in right.columns
    } - {key.lower()}
    left, right = (
        with_valid_cik(df, key, key).withColumnsRenamed(
            {c: c + suffix for c in df.columns if c.lower() in shared_columns}
        )
        for df, suffix in ((left, "_x"), (right, "_y"))
    )
    return many_to_many_join(left, right, [key])


def extract_page_ciks(pages: DataFrame, *extra_columns: str) -> DataFrame:
    """Extract the CIK from the first link of each saved search page, with an ``outcome`` that explains null CIKs."""
    parsed = pages.withColumn("link", first_link_text(col("html"))).withColumn(
        "cik", canonical_cik("link")
    )
    outcome = (
        when(col("html").isNull(), "no_page")
        .when(col("link").isNull(), "no_link")
        .when(col("cik").isNotNull(), "found")
        .otherwise("no_match")
    )
    return parsed.select(
        "lookup_id", "company_name", "cik", outcome.alias("outcome"), *extra_columns
    )


def latest_search_results(pages: DataFrame) -> DataFrame:
    """Return the latest conclusive result for each ``search_name``, falling back to the latest failed fetch."""
    results = extract_page_ciks(pages, "fetched_at").withColumns(
        {
            "search_name": search_name("company_name"),
            "answers": col("outcome").isin("found", "no_match"),
        }
    )
    latest = latest_per_key(
        results, ["search_name"], ["answers", "fetched_at", "lookup_id"]
    )
    return latest.select("search_name", "lookup_id", "outcome", "cik")


def with_search_result(
    companies: DataFrame, name_column: str, search_results: DataFrame
) -> DataFrame:
    """Add each name's ``latest_search_results`` row as ``_answer``. Names without one get the outcome ``not_asked``."""
    pages = search_results.select(
        col("search_name").alias("_name"), struct("*").alias("_page")
    )
    joined = lookup_join(
        companies.withColumn("_name", search_name(named(name_column))),
        pages,
        ["_name"],
        "left",
    )
    outcome = coalesce("_page.outcome", lit("not_asked")).alias("outcome")
    search_result = struct(
        col("_name").alias("search_name"), "_page.lookup_id", outcome, "_page.cik"
    )
    return joined.withColumn("_answer", search_result).drop("_name", "_page")


def audit_links(financials: DataFrame, directory: DataFrame) -> DataFrame:
    """Validate each financial row's CIK against the directory and count the distinct company names that use it."""
    links = financials.select(
        "row_id",
        "cik_extracted",
        canonical_cik("cik_extracted").alias("cik"),
        search_name("ragione_sociale").alias("search_name"),
    )
    entries = registry_entries(directory).select("cik", "registry_name")
    matches = first_with_prefix(
        links, entries, "search_name", "registry_name", by=["cik"]
    )
    name_counts = links.groupBy("cik").agg(
        count_distinct("search_name").alias("names_on_cik")
    )
    known_ciks = entries.select("cik", lit(True).alias("known")).distinct()
    status = (
        when(col("cik_extracted").isNull(), "missing")
        .when(col("cik_extracted") == NO_MATCH_SENTENCE, "no_match")
        .when(col("cik").isNull(), "malformed")
        .when(col("known").isNull(), "unknown_cik")
        .when(col("registry_name").isNotNull(), "confirmed")
        .otherwise("name_differs")
    )
    joined = lookup_join(links, matches, ["cik", "search_name"], "left")
    return lookup_join(
        joined, name_counts.join(known_ciks, "cik", "left"), ["cik"], "left"
    ).select(
        "row_id",
        "cik",
        padded_cik("cik").alias("cik_padded"),
        status.alias("verdict"),
        "names_on_cik",
    )


def identity_groups(directory: DataFrame) -> DataFrame:
    """Group CIKs that are linked by shared names, directly or transitively."""
    entries = registry_entries(directory)
    # Linking each name's CIKs to the smallest one connects them all without enumerating every pair.
    anchors = entries.groupBy("registry_name").agg(F.min("cik_number").alias("anchor"))
    roots = component_roots(
        lookup_join(entries, anchors, ["registry_name"]), "cik_number", "anchor"
    )
    nodes = entries.select(col("cik_number").alias("node")).distinct()
    members = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    non_root_counts = roots.groupBy("root").count()
    return lookup_join(members, non_root_counts, ["root"], "left").select(
        col("node").cast("string").alias("cik"),
        col("root").cast("string").alias("group_cik"),
        (coalesce("count", lit(0)) + 1).alias("group_size"),
    )
