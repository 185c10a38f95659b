"""Test data for five companies covering the study's boundary cases: 730 vs. 731 days, same day and same year."""

from datetime import date
from statistics import stdev

from tests.samples import NOON

END = date(2020, 1, 1)
RESULTS = """cik_code,date,item7_word_count,item7_negative,item1_word_count,item1_negative
1,2018-01-01,100,0.4,300,0.0
1,2019-01-01,200,0.5,,
2,2017-12-31,100,0.3,100,
3,2018-01-01,100,0.2,,
4,2018-01-01,100,0.1,,
5,2018-01-01,100,0.0,,
"""
# Columns: CIK, industry code, year, revenue, net income and assets.
ACCOUNTS = [
    ("1", "0111", 2016, None, 10.0, 100.0),
    ("1", "0111", 2018, None, 50.0, 200.0),
    ("1.0", "0111", 2018, None, 99.0, 100.0),
    ("1", "0111", 2020, None, 0.0, 999.0),
    ("2", "0111", 2017, None, 30.0, 300.0),
    ("3", "2011", 2017, None, 0.0, 300.0),
    ("3", "0111", 2018, None, 19.0, 190.0),
    ("10", "0112", 2018, None, 105.0, 210.0),
    ("5", "0111", 2018, None, None, 200.0),
    ("6", None, 2018, None, 0.0, 200.0),
    *(("20", "0111", year, 10.0, 1.0, 0.0) for year in (2009, 2010, 2013)),
    ("20", "0111", 2011, 1000.0, 1.0, 0.0),
    ("20", "0111", 2014, 1001.0, 1.0, 0.0),
]
CASES = [
    ("1", END),
    ("01", END),
    ("2", END),
    ("4", date(2018, 1, 1)),
    ("4", date(2018, 1, 11)),
    ("5", None),
]

TABLES = {
    "result_files": [("a.csv", NOON, RESULTS)],
    "bankruptcy_cases": [
        (case_id, None, cik, case_date, 11)
        for case_id, (cik, case_date) in enumerate(CASES)
    ],
    "company_panel": [
        (
            row_id,
            cik,
            None,
            industry_code,
            None,
            None,
            year,
            revenue,
            None,
            income,
            assets,
            50.0,
            30.0,
            20.0,
            None,
        )
        for row_id, (cik, industry_code, year, revenue, income, assets) in enumerate(
            ACCOUNTS
        )
    ],
}

EXPECTED = {
    "research_dataset": (
        "true",
        "cik word_count negative fiscal_year roa days_to_case failed",
        [
            ("1", 400, 0.1, 2016, 0.1, 730, True),
            ("1", 200, 0.5, 2018, 0.25, 365, True),
            ("2", 200, 0.3, None, None, 731, False),
            ("3", 100, 0.2, 2017, 0.0, None, False),
            ("4", 100, 0.1, None, None, 10, True),
            ("5", 100, 0.0, None, None, None, False),
        ],
    ),
    # Companies 3 and 10 tie on distance in assets. Company 5 is closer but is excluded as bankrupt.
    "matched_controls": (
        "true",
        "cik fiscal_year industry assets control_cik control_assets",
        [("1", 2018, "01", 200.0, "3", 190.0), ("2", 2017, "01", 300.0, None, None)],
    ),
    # Company 3 is exactly at the median, so it falls in the low group.
    "survival_by_tone": (
        "true",
        "tone_group days at_risk failures survival",
        [("high", 730, 2, 1, 0.5), ("high", 731, 1, 1, 0.0), ("low", 10, 3, 1, 2 / 3)],
    ),
    "tone_before_bankruptcy": (
        "true",
        "section_name years_before n_filings n_companies mean_negative sound_negative",
        [
            ("item7", 1, 2, 2, 0.3, 0.2),
            ("item7", 2, 1, 1, 0.4, 0.2),
            ("item7", 3, 1, 1, 0.3, None),
            ("item1", 2, 1, 1, 0.0, None),
        ],
    ),
    "tone_by_industry_year": (
        "level IN ('industry', 'total')",
        "industry n_filings n_companies failed_share mean_negative sd_negative median_negative",
        [
            ("01", 2, 1, 1.0, 0.3, stdev([0.1, 0.5]), 0.3),
            ("20", 1, 1, 0.0, 0.2, None, 0.2),
            ("unknown", 3, 3, 1 / 3, 0.4 / 3, stdev([0.3, 0.1, 0.0]), 0.1),
            (None, 6, 5, 0.5, 0.2, stdev([0.1, 0.5, 0.3, 0.2, 0.1, 0.0]), 0.15),
        ],
    ),
    "predictor_ranking": (
        "true",
        "section_name metric n_failing n_other mean_other auc",
        [
            ("item7", "negative", 3, 3, 0.5 / 3, 7 / 9),
            ("item7", "word_count", 3, 3, 100.0, 6 / 9),
            ("item1", "negative", 1, 0, None, None),
            ("item1", "word_count", 1, 1, 100.0, 1.0),
        ],
    ),
    # For the values 0, 0.1, 0.25 and 0.5, the 1st percentile is 0.003 and the 99th is 0.4925.
    "industry_adjusted_ratios": (
        "ratio = 'roa' AND fiscal_year = 2018",
        "cik clipped n_peers peers_below peer_median adjusted",
        [
            ("3", 0.1, 3, 0, 0.25, -0.15),
            ("1", 0.25, 3, 1, 0.25, 0.0),
            ("10", 0.4925, 3, 2, 0.25, 0.2425),
            ("6", 0.003, 1, 0, 0.003, 0.0),
        ],
    ),
    "financial_ratios": (
        "cik IN ('2', '20')",
        "fiscal_year roa leverage current_ratio revenue_growth",
        [
            (2017, 0.1, 1 / 6, 1.5, None),
            (2009, None, None, 1.5, None),
            (2010, None, None, 1.5, 0.0),
            (2011, None, None, 1.5, 99.0),
            (2013, None, None, 1.5, None),
            (2014, None, None, 1.5, 99.1),
        ],
    ),
    "panel_unit_errors": (
        "true",
        "cik fiscal_year metric value usual",
        [("20", 2014, "ricavi", 1001.0, 10.0)],
    ),
}
