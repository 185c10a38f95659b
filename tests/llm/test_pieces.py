import os
import random
import struct
from hashlib import sha256
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from filingtone.llm import queries
from filingtone.llm.pieces import PieceTokenizer
from tests.compare import assert_rows_equal, physical_plan
from tests.llm.prose import random_text


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def tokenizer():
    return PieceTokenizer(queries.PIECE_MODEL)


def test_query_matches_sentencepiece(spark, corpus_dir, corpus_rows, library):
    expected = []
    for doc_id, text in corpus_rows:
        ids = library.encode(text, add_bos=True, add_eos=True)
        payloads = struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode()
        expected.append(
            (doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads))
        )
    assert_rows_equal(queries.sentencepiece_encoding(spark, corpus_dir), expected)


def test_edge_case_texts_match_sentencepiece(documents, tokenizer, library, relays):
    rng = random.Random(3)
    parts = [
        " ",
        " ",
        "  ",
        "▁",
        "\n",
        "\r",
        "\t",
        "\0",
        "\xa0",
        "the",
        "é",
        "1",
        ";",
        "{",
        "😀",
        "漢",
        "<s>",
        "�",
    ]
    texts = [None, "", " ", "a ", " " * 37, "a" + " " * 19 + "1", "twice", "twice"]
    texts += ["x" * 50_000, random_text(40_000, 1)]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(1500)]
    rows = [(i % 700 or None, text) for i, text in enumerate(texts)]
    expected_ids = [
        (doc_id, library.encode(text or "", add_bos=True, add_eos=True))
        for doc_id, text in rows
    ]

    result_df = tokenizer.decode(tokenizer.encode(documents(*rows), block_bytes=5000))
    assert "Bucketed: true" in physical_plan(result_df)
    assert_rows_equal(
        result_df,
        [(doc_id, len(ids), ids, library.decode(ids)) for doc_id, ids in expected_ids],
    )


def test_null_and_empty_texts_have_no_tokens_without_bos_eos(documents, tokenizer):
    encoded_df = tokenizer.encode(
        documents((1, None), (2, "")), add_ends=False, packed=True
    )
    assert_rows_equal(tokenizer.decode(encoded_df), [(1, 0, b"", ""), (2, 0, b"", "")])


def test_null_ids_and_empty_table(table, documents, tokenizer):
    assert tokenizer.encode(documents()).isEmpty()
    assert_rows_equal(
        tokenizer.decode(table("ids array<int>", (None,), ([1, None, 2],))).drop("ids"),
        [(None,), ("",)],
    )


def test_rejects_model_with_piece_crossing_word_boundary(model_file, tmp_path):
    # Copy the model and append one synthetic piece as a serialised protobuf field.
    piece = "of▁the".encode()
    field = bytes([10, len(piece) + 2, 10, len(piece)]) + piece
    (tmp_path / "crossing.model").write_bytes(model_file.read_bytes() + field)
    with pytest.raises(ValueError, match="cross white space"):
        PieceTokenizer("crossing.model", str(tmp_path))
