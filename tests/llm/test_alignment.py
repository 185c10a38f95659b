"""Test token alignment against a reference that runs both tokenizers on full texts and aligns them byte by byte."""

import os
import random
from collections import Counter
from hashlib import sha256
from itertools import accumulate, pairwise
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from filingtone.llm.alignment import encoding
from filingtone.llm.alignment.corpus import align_tokenizers
from filingtone.llm.queries import BYTE_TOKENIZER, PIECE_MODEL, tokenizer_alignment
from tests.compare import assert_rows_equal
from tests.llm.prose import random_text


@pytest.fixture(scope="module")
def brute_force():
    tok_a = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)))
    tok_a.encode_special_tokens = True
    tok_b = SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    )

    def piece_to_bytes(piece_id):
        piece = tok_b.id_to_piece(piece_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if tok_b.is_byte(piece_id)
            else piece.replace("▁", " ").encode()
        )

    def align(text):
        """Return the alignment links and groups for a text. A byte-level token has one character per byte."""
        if (
            not text
            or b"".join(map(piece_to_bytes, tok_b.encode(text))) != f" {text}".encode()
        ):
            return [], []
        ids = tok_a.encode(f" {text}", add_special_tokens=False).ids, tok_b.encode(text)
        widths = [len(tok_a.id_to_token(n)) for n in ids[0]], [
            len(piece_to_bytes(n)) for n in ids[1]
        ]
        byte_to_token = (
            [index for index, width in enumerate(side) for _ in range(width)]
            for side in widths
        )
        links = [
            (ids[0][i], ids[1][j]) for i, j in set(zip(*byte_to_token, strict=True))
        ]
        a_ends, b_ends = (
            {end: n for n, end in enumerate(accumulate(side, initial=0))}
            for side in widths
        )
        spans = pairwise(sorted(a_ends.keys() & b_ends.keys()))
        return links, [
            (ids[0][a_ends[s] : a_ends[e]], ids[1][b_ends[s] : b_ends[e]])
            for s, e in spans
        ]

    def compute_expected(rows):
        aligned = [(doc_id, *align(text)) for doc_id, text in rows]
        counts = Counter(link for _, links, _ in aligned for link in links)
        max_counts = Counter()
        for (_, b_id), count in counts.items():
            max_counts[b_id] = max(max_counts[b_id], count)
        is_best_by_link = {
            link: count == max_counts[link[1]] for link, count in counts.items()
        }
        documents = []
        for doc_id, links, groups in aligned:
            token_counts = [
                sum(len(group[side]) for group in groups) for side in (0, 1)
            ]
            link_totals = sum(map(is_best_by_link.get, links)), sum(
                map(counts.get, links)
            )
            documents.append(
                (doc_id, *token_counts, len(groups), len(links), *link_totals, groups)
            )
        return documents, [
            (*link, counts[link], is_best) for link, is_best in is_best_by_link.items()
        ]

    return compute_expected


def format_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def edge_case_rows():
    rng = random.Random(5)
    fragments = [
        *" " * 8,
        *"\n\t\r\x00\x1c\x85\xa0 ᠎ 　﻿",
        "a",
        "the",
        "'s",
        "'",
        "7",
        ".",
        *"éß語한📉",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    special = [
        "<|endoftext|> <s> </s><unk> <0x41>",
        "a ▁ b",
        "▁",
        " ",
        "a ",
        "  a  ",
        " " * 3000,
        "x" * 20_000,
    ]
    long_text = random_text(15_000, 1)
    return [
        *enumerate([None, "", *special, long_text, "", *texts, None]),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
    ]


def test_query_matches_brute_force(spark, corpus_dir, corpus_rows, brute_force):
    def hash_groups(groups):
        return sha256(format_groups(groups).encode()).hexdigest() if groups else ""

    expected = [
        (*totals, hash_groups(groups))
        for *totals, groups in brute_force(corpus_rows)[0]
    ]
    assert_rows_equal(tokenizer_alignment(spark, corpus_dir), expected)


def test_edge_cases_match_brute_force_across_blocks_and_passages(
    documents, brute_force
):
    rows = edge_case_rows()
    expected, expected_pairs = brute_force(rows)
    alignment = align_tokenizers(
        documents(*rows),
        BYTE_TOKENIZER,
        PIECE_MODEL,
        block_bytes=9000,
        passage_tokens=700,
    )
    assert_rows_equal(alignment.pair_counts, expected_pairs)
    assert_rows_equal(
        alignment.documents(as_text=True),
        [(*totals, format_groups(groups)) for *totals, groups in expected],
    )

    def to_arrays(groups):
        sides = [[group[side] for group in groups] for side in (0, 1)]
        return *([n for ids in side for n in ids] for side in sides), *(
            list(map(len, side)) for side in sides
        )

    assert_rows_equal(
        alignment.documents(),
        [(*totals, *to_arrays(groups)) for *totals, groups in expected],
    )


@pytest.fixture(scope="module")
def pair():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return encoding.TokenizerPair.load(folder / BYTE_TOKENIZER, folder / PIECE_MODEL)


@pytest.mark.parametrize("window_bytes", [16, 200])
def test_windowed_encoding_matches_full_text_encoding(pair, monkeypatch, window_bytes):
    monkeypatch.setattr(encoding, "_WINDOW_BYTES", window_bytes)
    rng = random.Random(window_bytes)
    alphabets = [
        "x",
        "ab",
        "etaoinshr",
        " \n",
        " ",
        "'s!re",
        "=-",
        "0123456789",
        "語한📉é",
        "aZ09+/\n\t'",
    ]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 1500)))
        for alphabet in alphabets * 10
    ]
    ((_, a_ids, b_ids),) = pair.encode(list(map(str.encode, texts))).passages(
        pair.widths(), 1 << 30
    )
    assert a_ids.to_pylist() == [
        pair.a.encode(f" {text}", add_special_tokens=False).ids for text in texts
    ]
    assert b_ids.to_pylist() == pair.b.encode(texts)


def test_text_without_spaces_is_encoded_and_aligned_in_bounded_chunks(
    pair, monkeypatch
):
    sizes, encode = [], encoding.TokenizerPair._ids_a
    monkeypatch.setattr(
        type(pair),
        "_ids_a",
        lambda self, text: sizes.append(len(text)) or encode(self, text),
    )
    block = pair.encode(
        ["".join(random.Random(1).choices("etaoinshr", k=200_000)).encode()]
    )
    assert max(sizes) <= encoding._WINDOW_BYTES
    assert (
        0
        < max(
            len(a.values) + len(b.values)
            for _, a, b in block.passages(pair.widths(), 1000)
        )
        <= 2000
    )


def test_handles_untokenizable_texts_and_empty_input(documents, table):
    # The last text is intentionally invalid UTF-8.
    df = table(
        "doc_id long, text binary",
        (1, None),
        (2, b""),
        (3, "a▁b".encode()),
        (4, b"a \xff b"),
    )
    actual = align_tokenizers(df, BYTE_TOKENIZER, PIECE_MODEL).documents(as_text=True)
    assert_rows_equal(actual, [(n, 0, 0, 0, 0, 0, 0, "") for n in range(1, 5)])
    empty_alignment = align_tokenizers(documents(), BYTE_TOKENIZER, PIECE_MODEL)
    assert (
        empty_alignment.documents().count() == empty_alignment.pair_counts.count() == 0
    )


def test_rejects_tokenizer_that_drops_whitespace(documents):
    with pytest.raises(ValueError, match="byte-level"):
        align_tokenizers(documents(), "word_bpe_49k.json", PIECE_MODEL)
