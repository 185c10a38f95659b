"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import col, lit

from filingtone.functions.keys import canonical_cik
from filingtone.operators.joins import BROADCAST_LIMIT_SETTING
from filingtone.operators.sections import (
    current_section_keys,
    current_sections,
    cut_sections,
)
from filingtone.operators.tokens import chunk_tokens, count_terms, tokenize
from filingtone.plans import features, features_sql, filings, panel, results, text
from filingtone.sources.tables import Tables
from tests.compare import assert_matches_sql, physical_plan


@pytest.fixture
def scan(spark, data_dir):
    return lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")


def test_term_counts_from_raw_filings_require_no_shuffle(scan):
    assert "Exchange" not in physical_plan(
        count_terms(chunk_tokens(tokenize(cut_sections(scan("raw_filings")))))
    )


def test_current_sections_are_selected_without_reading_or_shuffling_text(scan, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert "section_text#" not in physical_plan(
        current_section_keys(scan("section_texts"))
    )
    assert "Exchange hashpartitioning" not in physical_plan(
        current_sections(scan("section_texts"))
    )


@pytest.mark.parametrize(
    "query",
    [
        features.section_features,
        text.clean_tokens,
        text.negated_positive_tone,
        text.sentence_readability,
    ],
)
def test_each_text_is_read_and_tokenized_once(spark, data_dir, query):
    plan = physical_plan(query(spark, data_dir))
    assert (
        plan.count("FileScan parquet [section_id"),
        plan.count("regexp_extract_all(section_text"),
    ) == (1, 1)


@pytest.mark.parametrize(
    "query",
    [
        features.chunk_features,
        filings.html_to_text,
        panel.company_year_worklist,
        results.latest_results,
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, data_dir, query):
    assert not re.search(
        "EvalPython|MapIn|Cartesian|NestedLoop", physical_plan(query(spark, data_dir))
    )


def test_canonical_cik_filter_is_pushed_down(spark, data_dir, setting):
    setting("spark.sql.maxMetadataStringLength", 1000)
    company_filings = Tables(spark, data_dir)["raw_filings"].filter(
        col("cik") == canonical_cik(lit("007.0"))
    )
    assert "EqualTo(cik,7)" in physical_plan(company_filings)


@pytest.mark.usefixtures("many_tasks")
def test_company_features_match_sql_with_broadcast_disabled(spark, data_dir, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting(BROADCAST_LIMIT_SETTING, 0)
    assert_matches_sql(
        features.company_features(spark, data_dir),
        features_sql.COMPANY_FEATURES_SQL,
        data_dir,
    )
