"""Queries that summarize the features and relate them to financials and bankruptcies."""

from pyspark.sql import DataFrame, SparkSession

from filingtone.jobs.cohort import trace_case_attrition
from filingtone.models.fixed_effects import tone_residuals
from filingtone.models.profiles import cluster_profiles, principal_components
from filingtone.operators import metric_statistics, tone_studies
from filingtone.operators.bodies import reporting_periods
from filingtone.operators.filing_index import reports_with_listed_period
from filingtone.operators.outcomes import (
    align_ratios_to_fiscal_period,
    match_nearest_controls,
    build_study_table,
)
from filingtone.plans.panel import financial_ratios
from filingtone.plans.results import latest_results
from filingtone.sources.stored import save_table, write_table
from filingtone.sources.tables import Tables
from filingtone.workspace import resolve_output_folder


def _read_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["bankruptcy_cases"]


def research_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and save the study table: each filing's tone, point-in-time ratios and bankruptcy outcome."""
    study = build_study_table(
        latest_results(spark, data_dir),
        financial_ratios(spark, data_dir),
        _read_cases(spark, data_dir),
    )
    return save_table(study, resolve_output_folder(spark, output, "research-dataset"))


def fiscal_research_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and save the study table with financial ratios aligned to each report's stated fiscal period."""
    tables = Tables(spark, data_dir)
    periods = reports_with_listed_period(tables["submission_files"]), reporting_periods(
        tables["raw_filings"]
    )
    study = align_ratios_to_fiscal_period(
        research_dataset(spark, data_dir), *periods, financial_ratios(spark, data_dir)
    )
    return save_table(
        study, resolve_output_folder(spark, output, "fiscal-research-dataset")
    )


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stage, from name matching to a readable report, at which each bankruptcy case leaves the sample."""
    return trace_case_attrition(Tables(spark, data_dir))


def tone_by_industry_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate negative tone and bankruptcy rates by industry and year, with subtotals."""
    return tone_studies.industry_year_summary(research_dataset(spark, data_dir))


def tone_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each section's tone and length with the company's earlier reports."""
    return tone_studies.changes_over_time(latest_results(spark, data_dir))


def tone_before_bankruptcy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate negative tone by years until bankruptcy, benchmarked against companies that never go bankrupt."""
    return tone_studies.run_up_to_bankruptcy(
        latest_results(spark, data_dir), _read_cases(spark, data_dir)
    )


def survival_by_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier survival curves for companies with high or low negative tone in their first MD&A."""
    return tone_studies.survival_curves(
        latest_results(spark, data_dir), _read_cases(spark, data_dir)
    )


def matched_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each bankrupt company to the non-bankrupt control closest in size within the same industry and year."""
    return match_nearest_controls(
        Tables(spark, data_dir)["company_panel"], _read_cases(spark, data_dir)
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics: the range, mean and approximate quantiles of each metric per section."""
    return metric_statistics.quantile_summary(latest_results(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations among the 12 metrics to identify redundant ones."""
    return metric_statistics.correlations(latest_results(spark, data_dir))


def predictor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of each metric as a univariate predictor of bankruptcy."""
    return metric_statistics.predictive_power(
        latest_results(spark, data_dir), _read_cases(spark, data_dir)
    )


def abnormal_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each section's residual negative tone after removing company and year fixed effects."""
    return tone_residuals(latest_results(spark, data_dir))


def tone_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each section to one of eight tone clusters and save the centroids."""
    profiles = cluster_profiles(latest_results(spark, data_dir))
    write_table(
        profiles.summary, resolve_output_folder(spark, output, "cluster-centres")
    )
    return profiles.sections


def tone_components(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Project each section's tone onto two principal components and save their loadings and explained variance."""
    profiles = principal_components(latest_results(spark, data_dir))
    write_table(
        profiles.summary, resolve_output_folder(spark, output, "component-loadings")
    )
    return profiles.sections
