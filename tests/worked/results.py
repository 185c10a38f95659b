"""Test data with five years of results for one company, plus an older run with some conflicting values."""

from datetime import date, timedelta
from statistics import correlation

from filingtone.layout import METRICS
from tests.samples import NOON

WORDS = [1, 2, 3, 4, 100]
NEGATIVE = [0.1, 0.2, 0.2, 0.4, 0.5]
CONSTANT = [
    f"item7_{metric}" for metric in METRICS if metric not in ("word_count", "negative")
]
HEADER = "cik_code,date,item7_word_count,item7_negative"
LINES = [
    f"7,{2016 + n}-01-01,{WORDS[n]},{NEGATIVE[n]}" + ",0" * len(CONSTANT)
    for n in range(5)
]

TABLES = {
    "result_files": [
        ("a.csv", NOON, "\n".join([",".join([HEADER, *CONSTANT]), *LINES])),
        (
            "b.csv",
            NOON - timedelta(days=1),
            f"{HEADER}\n7,2020-01-01,100.0,0.25\n7,2020-01-01,,0.25\n7,2019-01-01,4,",
        ),
    ],
}

EXPECTED = {
    "tone_changes": (
        "year(filing_date) IN (2016, 2020)",
        "previous_date negative_change length_ratio trailing_negative",
        [(None, None, None, None), (date(2019, 1, 1), 0.1, 25.0, 0.8 / 3)],
    ),
    # The two tied values in NEGATIVE both get the average rank, 2.5.
    "feature_correlations": (
        "metric_a IN ('negative', 'positive') AND metric_b = 'word_count'",
        "metric_a n pearson spearman",
        [
            ("negative", 5, correlation(NEGATIVE, WORDS), 0.95**0.5),
            ("positive", 5, None, None),
        ],
    ),
    "result_conflicts": (
        "true",
        "filing_date metric n_values lowest highest n_files",
        [(date(2020, 1, 1), "negative", 2, 0.25, 0.5, 2)],
    ),
}
