import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filingtone.llm import queries
from filingtone.llm.prefix_free import PrefixFreeParser, suffix_ranks
from filingtone.llm.shards import FAN_OUT_SETTING
from filingtone.llm.substring_dedup import remove_duplicate_substrings
from tests.compare import assert_rows_equal
from tests.llm.prose import random_text, random_words


def brute_force(rows, size=50):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, data in sorted(
        (row for row in texts if row[0] is not None), reverse=True
    ):
        min_doc_ids.update(
            (data[start : start + size], doc_id)
            for start in range(len(data) - size + 1)
        )
    for doc_id, data in texts:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - size + 1):
            if doc_id is not None and min_doc_ids[data[start : start + size]] < doc_id:
                duplicate_mask[start : start + size] = b"\1" * size
        deduped = b"".join(
            data[run.start() : run.end()] for run in re.finditer(b"\0+", duplicate_mask)
        )
        yield doc_id, len(data), [
            run.span() for run in re.finditer(b"\1+", duplicate_mask)
        ], deduped


def edge_case_rows():
    rng = random.Random(7)
    source = random_text(400, 1)
    line = random_text(6, 2)
    long_text = random_text(50_000, 3)

    def join_random_substrings():
        starts = rng.choices(range(len(source)), k=rng.randint(1, 5))
        return rng.choice([line, "", "\0"]).join(
            source[start : start + rng.randint(20, 130)] for start in starts
        )

    texts = [
        None,
        "",
        "x" * 49,
        "x" * 50,
        "x" * 51,
        "x" * 5000,
        "ab" * 300,
        "ba" * 40,
        "\0" * 70,
        "\0" * 60 + "😀" * 20,
    ]
    texts += [
        long_text,
        long_text[100:] + long_text[:100],
        *(join_random_substrings() for _ in range(300)),
    ]
    texts += ["".join(rng.choices("aaaaaaaaaaab", k=200)) for _ in range(40)]
    rows = list(zip(rng.sample(range(-200, 900), len(texts)), texts, strict=True))
    text = random_text(30, 4)
    return [
        *rows,
        (None, source),
        (None, text),
        (1000, text + text),
        (1000, text),
        (-500, text[:30]),
        (-499, text[30:60]),
    ]


def test_query_matches_brute_force(spark, samples):
    rows = (
        spark.read.parquet(f"{samples}/sf0.001/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            len(spans),
            sha256(deduped).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped in brute_force(rows)
    ]
    assert_rows_equal(queries.suffix_array_dedup(spark, f"{samples}/sf0.001"), expected)


@pytest.mark.parametrize(
    "options",
    [
        {"min_bytes": 50},
        {"min_bytes": 50, "block_bytes": 3000, "phrases_per_shard": 400},
        {"min_bytes": 17},
    ],
)
def test_edge_cases_match_brute_force_regardless_of_sharding(
    documents, setting, options
):
    setting(FAN_OUT_SETTING, 6 if "block_bytes" in options else 1024)
    rows = edge_case_rows()
    result = remove_duplicate_substrings(documents(*rows), **options).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in result
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force(rows, options["min_bytes"]), key=repr
    )


def test_deduplicates_line_repeated_100_000_times_in_varying_contexts(documents):
    line = random_text(9, 5)
    words = random_words(3000, 6)
    texts = (line.join(random.Random(n).choices(words, k=101)) for n in range(1000))
    rows = list(enumerate(texts))
    result = remove_duplicate_substrings(
        documents(*rows), phrases_per_shard=8000
    ).select("doc_id", "kept")
    assert dict(result.collect()) == {
        doc_id: deduped for doc_id, *_, deduped in brute_force(rows)
    }


def test_handles_empty_input_and_short_texts(documents):
    assert remove_duplicate_substrings(documents()).isEmpty()
    assert_rows_equal(
        remove_duplicate_substrings(documents((1, None), (2, "a"))),
        [(1, 0, [], b""), (2, 1, [], b"a")],
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [b"a", b"\0", b"\xff", b"abracadabra", b"a longer phrase that repeats"]
        ),
        min_size=20,
    )
)
def test_corpus_order_matches_sorted_suffixes(parts):
    text = b"".join(parts)
    parser = PrefixFreeParser(20)
    data = np.frombuffer(text, np.uint8)
    phrases = parser.parse(data, np.arange(len(data)) <= len(data) - 20)
    phrase_indices, offsets, run_starts = parser.corpus_order(
        parser.contexts(data, phrases)
    )
    ordered = [
        text[start : start + 20] for start in phrases["start"][phrase_indices] + offsets
    ]
    assert ordered == sorted(
        text[start : start + 20] for start in range(len(text) - 19)
    )
    assert [ordered[start] for start in run_starts] == sorted(set(ordered))


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=12), min_size=1))
def test_suffix_ranks_match_lexicographic_order(sequences):
    suffixes = [
        tuple(sequence[start:])
        for sequence in sequences
        for start in range(len(sequence))
    ]
    ranks = suffix_ranks(np.concatenate(sequences), np.array(list(map(len, sequences))))
    assert np.unique(ranks, return_inverse=True)[1].tolist() == list(
        map(sorted(set(suffixes)).index, suffixes)
    )
