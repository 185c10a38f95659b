"""Queries on the vendor's financials and the company-year panel."""

from pyspark.sql import DataFrame, SparkSession

from filingtone.jobs.panel import load_panel, save_panel, store_panel, upsert_panel
from filingtone.layout import COMPANY_IDS, FIGURES
from filingtone.operators.panel import (
    exclusion_flags,
    deduplicate_panel,
    find_unit_errors,
    build_worklist,
)
from filingtone.operators.ratios import adjust_to_industry, distress_ratios
from filingtone.operators.reshape import delivered_figures, melt
from filingtone.sources.stored import VersionedTable
from filingtone.sources.tables import Tables
from filingtone.workspace import resolve_output_folder


def melt_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the vendor export to one row per cell, parsing the metric, year and amount."""
    return melt(Tables(spark, data_dir)["wide_financials"])


def pivot_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the vendor export into a panel, keeping the first numeric value per company, year and metric."""
    return delivered_figures(Tables(spark, data_dir)["wide_financials"])


def panel_csv_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Round-trip the panel through the CSV format shared with partners, which uses the vendor's headers."""
    output_dir = resolve_output_folder(spark, output, "panel-exchange")
    save_panel(Tables(spark, data_dir)["company_panel"], f"{output_dir}/panel")
    return load_panel(spark, f"{output_dir}/panel", f"{output_dir}/bad_records")


def panel_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the panel, keeping the first row per company and year."""
    return deduplicate_panel(
        Tables(spark, data_dir)["company_panel"], *COMPANY_IDS, *FIGURES
    )


def panel_exclusion_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the company-years in the panel that still need analysis."""
    tables = Tables(spark, data_dir)
    return exclusion_flags(tables["company_panel"], tables["already_analyzed"])


def company_year_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature job's worklist: panel companies cross-joined with panel years, with batch numbers."""
    return build_worklist(Tables(spark, data_dir)["company_panel"])


def panel_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the panel, upsert the newer vendor export into it, and return the merged table."""
    tables = Tables(spark, data_dir)
    panel_table = VersionedTable(spark, resolve_output_folder(spark, output, "panel"))
    store_panel(tables["company_panel"], panel_table)
    return upsert_panel(panel_table, tables["wide_financials"])


def panel_unit_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values with likely unit errors, which should be corrected before computing ratios."""
    return find_unit_errors(Tables(spark, data_dir)["company_panel"])


def financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute financial distress ratios for each company and year."""
    return distress_ratios(Tables(spark, data_dir)["company_panel"])


def industry_adjusted_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winsorize each ratio, rank it among industry peers, and subtract the peer median."""
    return adjust_to_industry(financial_ratios(spark, data_dir))
