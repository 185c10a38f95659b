"""Queries that train and evaluate bankruptcy prediction and industry classification models."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from filingtone.jobs.watchlist import build_watchlist
from filingtone.models.distress import (
    cross_validated_risks,
    logit_coefficients,
    walk_forward_risks,
)
from filingtone.models.text_classifiers import (
    filing_tokens,
    predict_industries,
    train_distress_classifier,
)
from filingtone.operators.metric_statistics import area_under_roc
from filingtone.operators.outcomes import with_outcome
from filingtone.operators.ratios import latest_industry
from filingtone.operators.sections import (
    current_section_keys,
    current_sections,
    select_sections,
)
from filingtone.operators.tokens import tokenize
from filingtone.operators.vocabulary import term_odds
from filingtone.plans.study import research_dataset
from filingtone.sources.stored import save_table
from filingtone.sources.tables import Tables
from filingtone.workspace import resolve_output_folder

log = logging.getLogger(__name__)


def _labelled_tokens(tables: Tables) -> DataFrame:
    """Return current sections' tokens with the ``failed`` label. Labels are joined before the text is read."""
    section_texts = tables["section_texts"]
    labelled_keys = with_outcome(
        current_section_keys(section_texts),
        tables["bankruptcy_cases"],
        many_per_day=True,
    )
    return tokenize(select_sections(labelled_keys, section_texts, ["failed"]))


def _report_auc(risk_scores: DataFrame, group_col: str, output: str | None) -> None:
    path = resolve_output_folder(risk_scores.sparkSession, output, "accuracy")
    for row in save_table(
        area_under_roc(risk_scores, [group_col], "risk"), path
    ).collect():
        log.info(
            "Area under the ROC curve for %s %s: %s", group_col, row[group_col], row.auc
        )


def distress_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each token's odds ratio for sections filed in the two years before a bankruptcy versus the rest."""
    return term_odds(_labelled_tokens(Tables(spark, data_dir)))


def distress_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic regression coefficients for bankruptcy on four tone proportions and four financial ratios."""
    return logit_coefficients(research_dataset(spark, data_dir))


def distress_risk_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute cross-validated risk scores from ratios, tone and both, to measure the gain from text features."""
    risk_scores = cross_validated_risks(research_dataset(spark, data_dir))
    _report_auc(risk_scores, "feature_set", output)
    return risk_scores


def walk_forward_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute walk-forward risk scores for each year, using only data available at the time."""
    risk_scores = walk_forward_risks(research_dataset(spark, data_dir))
    _report_auc(risk_scores, "year", output)
    return risk_scores


def distress_text_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a text-only classifier and return each filing's risk. The model is saved for scoring later filings."""
    model_path = resolve_output_folder(spark, output, "distress-classifier")
    risk_scores = train_distress_classifier(
        filing_tokens(_labelled_tokens(Tables(spark, data_dir))), model_path
    )
    return risk_scores.select(
        "cik", "accession_number", "filing_date", "failed", "held_out", "risk"
    )


def distress_watchlist(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank each year's archived reports by risk, using a classifier trained only on ``section_texts``."""
    output_dir = resolve_output_folder(spark, output, "watchlist")
    distress_text_classifier(spark, data_dir, f"{output_dir}/model")
    return build_watchlist(Tables(spark, data_dir), f"{output_dir}/model", output_dir)


def industry_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the industry from each business description, to impute and validate the vendor's codes."""
    tables = Tables(spark, data_dir)
    descriptions = tables["section_texts"].filter(col("section_name") == "item1")
    sections = tokenize(
        current_sections(descriptions).select("section_id", "cik", "section_text")
    )
    return predict_industries(sections, latest_industry(tables["company_panel"]))
