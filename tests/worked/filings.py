"""Test data for the filing queries, covering company 7 and two other companies.

Company 7 has four annual reports: one is malformed and one was filed on the same day as its bankruptcy case.
"""

import json
from datetime import date, timedelta
from hashlib import sha256

from filingtone.functions.keys import NO_MATCH_SENTENCE
from filingtone.sources.tables import VENDOR_IDS_DDL
from tests.samples import (
    NOON,
    REPORT,
    accession,
    document,
    raw_filing_row,
    submission_file_row,
)

DATES = dict(
    enumerate(
        [date(2016, 12, 31), date(2017, 1, 1), date(2019, 3, 1), date(2020, 6, 1)], 1
    )
)
ENTRIES = [
    *((number, str(filing_date), "10-K") for number, filing_date in DATES.items()),
    (5, "2019-03-01", "10-K/A"),
    (6, "2015-01-01", "10-K/A"),
    (8, "2019-03-01", "NT 10-K"),
    (9, "2017-01-01", "NT 10-K"),
]
HEADER = "CONFORMED SUBMISSION TYPE: 10-K\r\n CONFORMED PERIOD OF REPORT:\t20160930\r\nFILED AS OF DATE: 20170101\r\n"
RESULTS = (
    "cik_code,date,item7_word_count\n7,2016-12-31,3\n7,2017-01-01,20\n7,2018-05-05,1"
)


def _with_periods(row: tuple, *report_dates: str) -> tuple:
    content = json.loads(row[-1])
    content["filings"]["recent"]["reportDate"] = report_dates
    return *row[:-1], json.dumps(content)


SCHEMAS = {
    "wide_financials": f"row_id long, {VENDOR_IDS_DDL}, "
    "totale_attivo_2020 string, totale_attivo_2019 string, totale_attivo_2018 string"
}
TABLES = {
    "submission_files": [
        _with_periods(submission_file_row(1, 7, *ENTRIES), "2015-12-31", "2014-01-01"),
        submission_file_row(
            2, 7, (1, "2016-12-30", "10-K"), at=NOON - timedelta(days=1)
        ),
        submission_file_row(3, 12, ENTRIES[3]),
    ],
    "raw_filings": [
        raw_filing_row(
            1, 7, 1, "CONFORMED PERIOD OF REPORT: 20150230\n" + document(REPORT)
        ),
        raw_filing_row(2, 7, 2, HEADER + document(f"Item 7 {'loss ' * 20} Item 1 the")),
        raw_filing_row(3, 7, 3, "error page"),
        raw_filing_row(4, 7, 4, document(REPORT)),
        raw_filing_row(5, 12, 4, None),
    ],
    "bankruptcy_cases": [
        (1, "Acme Inc.", "7", DATES[4], 11),
        (2, "Acme", None, None, 11),
        (3, "Nobody", None, DATES[4], 11),
        (4, "Bolt", None, date(2021, 1, 1), 11),
        (5, "Acme", None, DATES[1], 11),
        (6, "Cord", None, DATES[4], 11),
    ],
    "company_directory": [
        ("ACME INC", "0000000007"),
        ("BOLT", "0000000012"),
        ("CORD", "0000000013"),
    ],
    "wide_financials": [
        (1, "007", "Acme", None, None, None, "9", "n.d.", " 5 "),
        (2, "7.0", "Acme Inc", None, None, None, None, None, "6"),
        (3, "7", "Bolt", *[None] * 6),
        *(
            (row_id, cik, *[None] * 7)
            for row_id, cik in enumerate([None, NO_MATCH_SENTENCE, "n.d.", "99"], 4)
        ),
    ],
    "company_panel": [
        (row_id, cik, None, "0111", None, None, year, *[1.0] * 8)
        for row_id, (cik, year) in enumerate(
            [("7", 2016), ("7", 2017), ("12", 2020), ("13", 2020)]
        )
    ],
    "result_files": [("a.csv", NOON, RESULTS)],
    "tone_lexicon": [("LOSS", 0, 2009, 0, 0, 0, 0, 0)],
    "tone_weights": [],
}

EXPECTED = {
    "all_item_sections": (
        f"accession_number = '{accession(1)}'",
        "section_pos section_name word_count",
        [(0, "item1", 3), (1, "item1a", 5), (2, "item2", 1), (3, "item7", 3)],
    ),
    "archive_range_extract": (
        "true",
        "cik filing_date download_id digest",
        [
            ("7", DATES[4], 4, sha256(document(REPORT).encode()).hexdigest()),
            ("12", DATES[4], None, None),
        ],
    ),
    "cik_link_audit": (
        "true",
        "row_id verdict names_on_cik",
        [
            (1, "confirmed", 3),
            (2, "confirmed", 3),
            (3, "name_differs", 3),
            (4, "missing", None),
            (5, "no_match", None),
            (6, "malformed", None),
            (7, "unknown_cik", 0),
        ],
    ),
    "melt_financials": (
        "row_id IN (1, 6)",
        "year data_type cell amount",
        [
            (2020, "totale_attivo", "9", 9.0),
            (2019, "totale_attivo", "n.d.", None),
            (2018, "totale_attivo", " 5 ", 5.0),
        ],
    ),
    "worklist_filings": (
        "true",
        "cik filing_date",
        [("7", DATES[1]), ("7", DATES[2]), ("7", DATES[4]), ("12", DATES[4])],
    ),
    "unscored_reports": (
        "true",
        "cik filing_date",
        [("7", DATES[4]), ("12", DATES[4])],
    ),
    "index_conflicts": (
        "true",
        "filing_date earliest_date forms_differ",
        [(DATES[1], date(2016, 12, 30), False)],
    ),
    "shared_reports": (
        "true",
        "cik n_companies lead_cik",
        [("7", 2, "7"), ("12", 2, "7")],
    ),
    "amendment_links": (
        "true",
        "accession_number original_accession days_after",
        [(accession(5), accession(3), 0), (accession(6), None, None)],
    ),
    "reporting_delays": (
        "cik = '7'",
        "days_since missed_years late_notices is_latest",
        [
            (None, None, 0, False),
            (1, 0, 1, False),
            (789, 1, 1, False),
            (458, 0, 0, True),
        ],
    ),
    "case_window_reports": (
        "true",
        "case_id filing_date days_before is_last_before n_reports",
        [
            (1, DATES[2], 1247, False, 3),
            (1, DATES[3], 458, True, 3),
            (1, DATES[4], 0, False, 3),
        ],
    ),
    "fetch_manifest": (
        "true",
        "kind path",
        [
            (
                "body",
                "Archives/edgar/data/12/000000000020000004/0000000000-20-000004.txt",
            ),
            ("index", "submissions/CIK0000000013.json"),
        ],
    ),
    "fiscal_periods": (
        "true",
        "form period_end filed_on fiscal_year lag_days",
        [("10-K", date(2016, 9, 30), DATES[2], 2016, 93), *[(None,) * 5] * 3],
    ),
    "section_coverage": (
        "section_name = 'item1'",
        "year listed readable found scored median_words",
        [
            (2016, 1, 1, 1, 1, 3.0),
            (2017, 1, 1, 1, 0, None),
            (2019, 1, 0, 0, 0, None),
            (2020, 2, 1, 1, 1, 3.0),
        ],
    ),
    # Twenty tokens is exactly the minimum section length.
    "section_cut_audit": (
        "download_id = 2",
        "section_name out_of_order too_short",
        [("item1", True, True)],
    ),
    "bankrupt_cohort_features": (
        "section_name = 'item7'",
        "case_id date assets_year assets word_count negative",
        [(1, DATES[2], 2018, 5.0, 20, 1.0)],
    ),
    "cohort_attrition": (
        "true",
        "case_id cik n_financials n_reports n_readable stage",
        [
            (1, "7", 2, 3, 2, "included"),
            (2, "7", 2, 0, 0, "no_date"),
            (3, None, 0, 0, 0, "unresolved"),
            (4, "12", 1, 1, 0, "unreadable"),
            (5, "7", 2, 0, 0, "no_report"),
            (6, "13", 0, 0, 0, "no_financials"),
        ],
    ),
    "fiscal_research_dataset": (
        "true",
        "accession_number period_end period_source fiscal_year has_accounts roa",
        [
            (accession(1), date(2015, 12, 31), "index", 2015, False, None),
            (accession(2), date(2016, 9, 30), "body", 2016, True, 1.0),
            (None, None, None, None, False, None),
        ],
    ),
    "feature_run_progress": (
        "true",
        "piece n_companies listed saved rejected total_words",
        [(0, 3, 4, 3, 1, 48)],
    ),
}
