"""Queries on company names and CIKs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from filingtone.operators.companies import (
    audit_links,
    cleaned_names,
    identity_groups,
    extract_page_ciks,
    resolve_ids,
)
from filingtone.operators.fuzzy_names import suggest_entries
from filingtone.sources.tables import Tables


def clean_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry search term for every company name in the bankruptcy and financials tables."""
    tables = Tables(spark, data_dir)
    cases = tables["bankruptcy_cases"]
    financials = tables["wide_financials"]
    return cleaned_names(
        cases.select("name_corp"), financials.select("ragione_sociale")
    )


def lookup_page_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CIK from each saved name lookup page, or the reason none was found."""
    return extract_page_ciks(Tables(spark, data_dir)["lookup_pages"])


def cik_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CIK in the financials table against the registry to detect incorrect and shared links."""
    tables = Tables(spark, data_dir)
    return audit_links(tables["wide_financials"], tables["company_directory"])


def company_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group CIKs that belong to the same company across name changes and successors."""
    return identity_groups(Tables(spark, data_dir)["company_directory"])


def fuzzy_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest CIKs for unmatched names in the financials table, using registry names within edit distance 2."""
    tables = Tables(spark, data_dir)
    directory = tables["company_directory"]
    resolved = resolve_ids(
        tables["wide_financials"].select("row_id", "ragione_sociale"),
        "ragione_sociale",
        directory,
    )
    return suggest_entries(
        resolved.filter(col("cik").isNull()), "ragione_sociale", directory
    )
