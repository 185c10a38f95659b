"""Input tables and expected results for the text analysis tests.

The corpus has three current sections totaling ten tokens, one superseded section,
and one section containing only stop words.
"""

from datetime import date
from math import log

from tests.samples import accession, delivery

EARLY, LATE = date(2019, 3, 1), date(2020, 3, 1)
# If half of a text's tokens have this weight for a label, that label is twice as likely as each other label.
DOUBLING = 2 * log(2)
# TF-IDF normalization divisor, 1 + log(mean term frequency), for a section with four tokens, three distinct.
DAMPING = 1 + log(4 / 3)

TABLES = {
    "section_texts": [
        delivery(1, 1, "gain gain", EARLY),
        delivery(2, 1, "loss loss fraud risk", EARLY),
        delivery(3, 2, "fraud risk gain gain", LATE),
        delivery(4, 3, "gain x", LATE, cik=2),
        delivery(5, 4, "the", LATE, cik=2),
    ],
    "tone_lexicon": [
        (word, positive, negative, 0, 0, 0, 0, 0)
        for word, positive, negative in [
            ("GAIN", 2009, 0),
            ("LOSS", 0, 2009),
            ("FRAUD", 0, 2020),
            ("RISK", 0, -2020),
        ]
    ],
    "tone_weights": [
        ("finbert", "loss", DOUBLING, 0.0, 0.0),
        ("finbert", "gain", 0.0, DOUBLING, 0.0),
        ("polarity", "gain", 0.0, 0.0, DOUBLING),
    ],
    # The bankruptcy date is 731 days after the EARLY filing date.
    "bankruptcy_cases": [(1, None, "1", date(2021, 3, 1), 11)],
}

EXPECTED = {
    "term_frequencies": (
        "section_id IN (2, 4)",
        "token n in_lexicon negative",
        [
            ("loss", 2, True, 1),
            ("fraud", 1, True, 1),
            ("risk", 1, True, 1),
            ("gain", 1, True, 0),
            ("x", 1, False, 0),
        ],
    ),
    "lexicon_scores": (
        "true",
        "section_id positive negative",
        [(1, 2, 0), (2, 0, 4), (3, 2, 2), (4, 1, 0)],
    ),
    "chunk_features": (
        "section_id IN (2, 5)",
        "chunk_id word_count avg_word_length reading_ease finbert_score polarity_score negative",
        [(0, 4, 20 / 4, 206.835 - 1.015 * 4 - 84.6, 0.5, 1 / 3, 4.0)],
    ),
    "dated_lexicon_scores": (
        "true",
        "section_id year word_count negative",
        [(1, 2019, 2, 0.0), (2, 2019, 4, 0.75), (3, 2020, 4, 0.25), (4, 2020, 2, 0.0)],
    ),
    "weighted_lexicon_scores": (
        "true",
        "section_id positive negative",
        [
            (2, 0.0, ((1 + log(2)) * log(3) + 2 * log(3 / 2)) / DAMPING),
            (3, (1 + log(2)) * log(3 / 2) / DAMPING, 2 * log(3 / 2) / DAMPING),
            (4, log(3 / 2), 0.0),
        ],
    ),
    "top_lexicon_words": (
        "true",
        "year category place word occurrences n_sections share",
        [
            (2019, "negative", 1, "loss", 2, 1, 0.5),
            (2019, "negative", 2, "fraud", 1, 1, 0.25),
            (2019, "negative", 3, "risk", 1, 1, 0.25),
            (2020, "negative", 1, "fraud", 1, 1, 0.5),
            (2020, "negative", 2, "risk", 1, 1, 0.5),
            (2020, "positive", 1, "gain", 3, 2, 1.0),
        ],
    ),
    "corpus_vocabulary": (
        "true",
        "token occurrences n_sections n_companies first_date share in_lexicon",
        [
            ("loss", 2, 1, 1, EARLY, 0.2, True),
            ("fraud", 2, 2, 1, EARLY, 0.2, True),
            ("risk", 2, 2, 1, EARLY, 0.2, True),
            ("gain", 3, 2, 2, LATE, 0.3, True),
            ("x", 1, 1, 1, LATE, 0.1, False),
        ],
    ),
    "section_text_change": (
        "true",
        "section_id previous_id cosine jaccard added dropped",
        [(3, 2, 1 / 3, 0.5, 1, 1)],
    ),
    "distress_terms": (
        "true",
        "token failing_sections other_sections odds_ratio",
        [
            ("loss", 0, 1, 1 / 3),
            ("fraud", 1, 1, 3.0),
            ("risk", 1, 1, 3.0),
            ("gain", 1, 1, 3.0),
            ("x", 0, 1, 1 / 3),
        ],
    ),
    # A three-way probability tie resolves to the first label, negative.
    "signed_model_tone": (
        "section_id IN (2, 3)",
        "section_id model_name negative_chunks positive_chunks tone peak_negative",
        [
            (2, "finbert", 1, 0, -0.25, 0.5),
            (2, "polarity", 1, 0, 0.0, 1 / 3),
            (3, "finbert", 0, 0, 0.0, 0.25),
            (3, "polarity", 0, 1, 0.25, 0.25),
        ],
    ),
    "model_agreement": (
        "true",
        "finbert_label polarity_label n_chunks share lexicon_negative lexicon_positive",
        [
            ("negative", "negative", 1, 1 / 3, 1.0, 0.0),
            ("neutral", "positive", 2, 2 / 3, 2 / 6, 3 / 6),
        ],
    ),
    "wide_filing_features": (
        "true",
        "accession_number item1_word_count item7_word_count item7_negative",
        [
            (accession(1), None, 4, 1.0),
            (accession(2), None, 4, 0.5),
            (accession(3), None, 2, 0.0),
            (accession(4), None, None, None),
        ],
    ),
    "batched_result_sink": (
        "true",
        "dataset n_companies n_filings total_words",
        [("sections_5_9_7_0", 2, 4, 10)],
    ),
}
