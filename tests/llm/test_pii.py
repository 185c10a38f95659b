"""All PII and credentials in these tests are synthetic."""

import random
import re
import time
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filingtone.llm import queries
from filingtone.llm.pii.boosting import (
    BoostedTrees,
    calibrate,
    sigmoid,
    threshold_for_precision,
)
from filingtone.llm.pii.detector import PiiDetector
from filingtone.llm.pii.examples import _fill_template, _with_check_digits
from filingtone.llm.pii.patterns import find_candidates, find_strict_spans
from tests.compare import assert_rows_equal

# Handwritten examples, independent of the training templates.
PII_EXAMPLES = [
    ("Reach me under ", "jo.doe [at] mailbox [dot] example", " any time.", "email"),
    ("", "zoë@müller.example", "", "email"),
    ("The attacker used ", "203[.]0[.]113[.]7", ".", "ip"),
    ("It resolves to ", "2001:db8:85a3::8a2e:370:7334", " now", "ip"),
    ("paid with ", "4111.1111.1111.1111", " today", "card"),
    ("Ring ", "(415) 555-0132", ".", "phone"),
    ("Tel: ", "4155550132", "", "phone"),
    ("My SSN is ", "219-09-9999", ".", "national_id"),
    ("Send it to ", "DE89 3704 0044 0532 0130 00", " please", "iban"),
    ("DB_PASSWORD=", "c0rrect-h0rse9", "\n", "secret"),
    ('api_key = "', "9f2c47d1e0b3a6587c1d", '"', "secret"),
]
NON_PII_TEXTS = [
    "Released on 2021-03-04 at 10:15:30 as version 4.2.1.",
    "The city has 1.234.567 inhabitants and a budget of 25000000.",
    "See commit 9fceb02d0ae598e95dc970b74767f19372d61af8 and order 4155550132.",
    "ISBN 978-3-16-148410-0, printed 1998-2004.",
    "Warning: something failed, see https://docs.example/errors/12345",
    "Look at the dot product of 3.14159265 and mode=strict.",
]
# (PII kind, prefix, template) for formats that are absent from the training data.
UNSEEN_PII_TEMPLATES = [
    ("email", "", "?_? [AT] ?-? [DOT] ~"),
    ("email", "write to ", "?+?{at}?.?.~"),
    ("email", "", "?é.?@?ö.~"),
    ("ip", "", "$(.)$(.)$(.)$"),
    ("ip", "from ", "fe80::&&&&:&&&&:&&&&:&&&&"),
    ("ip", "", "$[.]$.$.$"),
    ("card", "", "6011.####.####.####"),
    ("card", "card ", "34##/######/#####"),
    ("phone", "call ", "(0%#) ####-####"),
    ("phone", "", "%##/%##-####"),
    ("phone", "mobile: ", "0%.##.##.##.##"),
    ("national_id", "SSN ", "0##-##-####"),
    ("national_id", "social security number ", "%##-######"),
    ("iban", "", "NL00 ^^^^ #### #### ##"),
    ("iban", "IBAN ", "CH00" + "#" * 17),
    ("secret", "token: ", "*" * 14 + "-" + "*" * 14),
    ("secret", "password=", "??!##"),
    ("secret", "secret_key=", "&" * 48),
]
UNSEEN_NON_PII_TEMPLATES = [
    "20##/<",
    "#.##.#-rc#",
    "%##.%##,##",
    "<-<-20##",
    "ref ####/###",
    "%### %###",
    "ZX-#####-^^",
]


def reference_spans(text):
    def get_digits(match):
        return [int(char) for char in match[0] if char in "0123456789"]

    def passes_luhn(digits):
        return (
            sum(digits[-1::-2]) + sum(2 * n - 9 * (n > 4) for n in digits[-2::-2])
        ) % 10 == 0

    rules = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match[0].split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 13 <= len(get_digits(match)) <= 19
            and passes_luhn(get_digits(match)),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(get_digits(match)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match)
    ]


@pytest.fixture(scope="module")
def detector(documents):
    corpus_df = documents(
        (1, None), (None, "nameless"), (2, "Some plain words, and more.\nAnd so on.")
    )
    return PiiDetector.bootstrap(corpus_df)


@settings(deadline=None, database=None, max_examples=1500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@.+_- (😀٣01",
                "b@c.d",
                "256",
                "1.2.",
                "4111111111111111",
                "+49 30",
                "0000000",
            ]
        )
    )
)
def test_strict_spans_match_reference_regexes(parts):
    assert list(find_strict_spans("".join(parts))) == reference_spans("".join(parts))


@pytest.mark.parametrize("at", ["@", " ＠ ", " at ", " AT ", " [At] ", "(aT)", "{at}"])
def test_plain_and_obfuscated_emails_are_candidates(at):
    for dot in (".", " [dot] ", "(dot)", "{.}", " Dot "):
        address = f"jane{at}mailbox{dot}example"
        assert ("email", 0, len(address)) in find_candidates(address)


def test_query_keeps_all_strict_spans_and_ignores_plain_prose(
    spark, corpus_dir, corpus_rows
):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, corpus_dir).collect()
    }
    assert len(rows_by_id) == len(corpus_rows)
    for doc_id, text in corpus_rows:
        expected_spans = ["{}:{}:{}".format(*span) for span in reference_spans(text)]
        counts = [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert rows_by_id[doc_id][1:6] == (
            *counts,
            sha256(",".join(expected_spans).encode()).hexdigest(),
        )
        assert [
            span
            for span in rows_by_id[doc_id].spans.split(",")
            if span in expected_spans
        ] == expected_spans
        assert rows_by_id[doc_id].spans == "" or re.search("[0-9]{2}|[@=]|AKIA", text)
        assert "secret" in rows_by_id[doc_id].spans or 'token = "' not in text


@pytest.mark.parametrize(("before", "value", "after", "kind"), PII_EXAMPLES)
def test_classifier_detects_pii_missed_by_strict_patterns(
    detector, before, value, after, kind
):
    spans = detector.selector.spans(before + value + after)
    assert list(spans) == [(kind, len(before), len(before + value))]
    assert None not in spans.values()


@pytest.mark.parametrize("text", NON_PII_TEXTS)
def test_classifier_rejects_hard_negatives(detector, text):
    assert detector.selector.spans(text) == {}


def test_edge_case_rows_are_redacted_in_place(documents, detector):
    long_text = "word " * 200_000
    clean_rows = [(1, None), (2, ""), (3, "same"), (3, "same")]
    df = documents(
        *clean_rows,
        (None, "😀 a@b.example or (415) 555-0132!"),
        (4, long_text + "10.0.0.1"),
    )
    assert_rows_equal(
        detector.redact(df),
        documents(
            *clean_rows, (None, "😀 [EMAIL] or [PHONE]!"), (4, long_text + "[IP]")
        ),
    )
    starts_df = detector.find(df).select("doc_id", "spans.start")
    assert_rows_equal(
        starts_df,
        [(1, []), (2, []), (3, []), (3, []), (None, [2, 17]), (4, [len(long_text)])],
    )


def test_empty_table(documents):
    assert (
        PiiDetector.bootstrap(documents(), n_mentions=200).find(documents()).isEmpty()
    )


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "a.", "1 ", "=", "a:", "@", "+1", "-", "a at "]
)
def test_long_repetitive_input_takes_linear_time(detector, unit):
    start_time = time.process_time()
    detector.selector.spans(unit * (100_000 // len(unit)) + " @ 1")
    assert time.process_time() - start_time < 10


def test_trees_learn_feature_interaction_and_calibration_recovers_probabilities():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 10, (8000, 4)).astype(float)
    true_probs = np.where((features[:, 0] > 2) != (features[:, 1] > 5), 0.9, 0.1)
    labels = rng.random(8000) < true_probs
    margins = BoostedTrees.fit(
        features[:6000], labels[:6000], n_trees=20, depth=2
    ).margins(features[6000:])
    calibrated_probs = sigmoid(np.polyval(calibrate(margins, labels[6000:]), margins))
    assert np.abs(calibrated_probs - true_probs[6000:]).mean() < 0.03


def test_selects_lowest_threshold_meeting_target_precision():
    probs = np.array([0.2, 0.6, 0.7, 0.8, 0.9])
    labels = np.array([1, 1, 0, 1, 1], bool)
    assert [
        threshold_for_precision(probs, labels, precision) for precision in (0.75, 0.9)
    ] == [0.5, 0.8]
    assert threshold_for_precision(probs, ~labels, 0.9) == np.inf


def test_recall_on_injected_pii_in_unseen_formats(documents, detector, corpus_rows):
    rng = random.Random(1)
    injected_spans = []
    rows = []
    for kind, prefix, template in UNSEEN_PII_TEMPLATES * 20:
        before = f"{rng.choice(corpus_rows)[1][:80]} {prefix}"
        value = _with_check_digits(kind, _fill_template(template, rng))
        injected_spans.append((len(rows), kind, len(before), len(before) + len(value)))
        rows.append((len(rows), f"{before}{value} and so on"))
    rows += [
        (-1, f"the {_fill_template(template, rng)} of")
        for template in UNSEEN_NON_PII_TEMPLATES * 20
    ]
    spans_df = detector.find(documents(*rows)).selectExpr("doc_id", "inline(spans)")
    detected_spans = set(
        map(tuple, spans_df.select("doc_id", "kind", "start", "end").collect())
    )
    assert len(detected_spans.intersection(injected_spans)) / len(injected_spans) > 0.9
    assert sum(doc_id == -1 for doc_id, *_ in detected_spans) <= 2
