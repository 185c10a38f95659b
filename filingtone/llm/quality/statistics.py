"""Language-agnostic text quality features: character classes, word and line statistics, and repetition.

Texts are processed in chunks, so a long text only needs memory for its distinct words, n-grams and lines.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from filingtone.llm.arrays import (
    HASH_MULTIPLIER,
    offsets_of,
    passages,
    run_starts,
    segment_sums,
    slices_by_weight,
    string_hashes,
    string_parts,
)

# The byte values counted by each character class ratio.
BYTE_KINDS = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "sentence_ends": b".?",
    "exclamations": b"!",
    "commas": b",;:",
    "symbols": b"#$%&*+=@^_`~",
    "markup": b"<>[]{}|/\\",
    "beyond_ascii": bytes(range(128, 256)),
}
STATISTICS = (
    *BYTE_KINDS,
    "n_bytes",
    "byte_entropy",
    "n_words",
    "word_length",
    "short_words",
    "long_words",
    "distinct_words",
    "top_word",
    "distinct_phrases",
    "top_phrase",
    "n_lines",
    "line_length",
    "finished_lines",
    "distinct_lines",
    "top_line",
)
PHRASE_WORDS = 4

_WORKING_BYTES = 1 << 20
_HASH_BITS = 40


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _byte_statistics(texts: pa.Array) -> list[np.ndarray]:
    lengths, data = string_parts(texts)
    offsets = offsets_of(lengths)
    bin_offsets = 256 * np.arange(len(texts))
    counts = np.zeros(256 * len(texts), np.int64)
    for start in range(0, len(data), _WORKING_BYTES):
        end = start + _WORKING_BYTES
        bins = (
            np.repeat(bin_offsets, np.diff(offsets.clip(start, end))) + data[start:end]
        )
        counts += np.bincount(bins, minlength=len(counts))
    freqs = _safe_ratio(counts.reshape(-1, 256), lengths[:, None])
    entropy = -(freqs * np.log2(np.where(freqs > 0, freqs, 1))).sum(axis=1)
    return [
        *(freqs[:, list(byte_class)].sum(axis=1) for byte_class in BYTE_KINDS.values()),
        lengths,
        entropy,
    ]


def _flatten_non_empty(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten the lists and drop empty strings, returning the parent text indices and the values."""
    values = lists.flatten()
    is_non_empty = pc.greater(pc.binary_length(values), 0)
    return pc.list_parent_indices(lists).filter(is_non_empty).to_numpy(), values.filter(
        is_non_empty
    )


def _keys(text_idx: np.ndarray, items: pa.Array) -> np.ndarray:
    """Build a key per item with its text index in the high bits and its hash in the low ``_HASH_BITS`` bits."""
    return (text_idx << _HASH_BITS | string_hashes(items) % (1 << _HASH_BITS)).view(
        np.uint64
    )


def _ngram_keys(words: np.ndarray) -> np.ndarray:
    """Combine word keys into a key for each n-gram of ``PHRASE_WORDS`` words within a single text."""
    text_idx = words >> _HASH_BITS
    word_hashes = words & (1 << _HASH_BITS) - 1
    n_ngrams = max(len(words) - PHRASE_WORDS + 1, 0)
    hashes = np.zeros(n_ngrams, np.uint64)
    for offset in range(PHRASE_WORDS):
        hashes = (
            hashes ^ hashes >> 32 ^ word_hashes[offset : offset + n_ngrams]
        ) * HASH_MULTIPLIER
    is_same_text = text_idx[:n_ngrams] == text_idx[PHRASE_WORDS - 1 :]
    return (text_idx[:n_ngrams] << _HASH_BITS | hashes >> 64 - _HASH_BITS)[is_same_text]


def _repetition_statistics(
    chunk_counts: list[tuple[np.ndarray, np.ndarray]], n_texts: int
) -> list[np.ndarray]:
    """Merge per-chunk key counts into each text's distinct ratio and the relative frequency of its most common item."""
    keys, counts = map(np.concatenate, zip(*chunk_counts, strict=True))
    counts = counts[np.argsort(keys, kind="stable")]
    keys.sort(kind="stable")
    starts = run_starts(keys)
    text_idx = (keys[starts] >> _HASH_BITS).view(np.int64)
    totals = np.add.reduceat(counts, starts)
    n_items = np.bincount(text_idx, totals, n_texts)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, text_idx, totals)
    return [
        _safe_ratio(np.bincount(text_idx, minlength=n_texts), n_items),
        _safe_ratio(max_counts, n_items),
    ]


def _word_statistics(texts: pa.Array) -> list[np.ndarray]:
    sums = np.zeros((4, len(texts)), np.int64)
    key_buffer = np.zeros(0, np.uint64)
    word_counts = []
    ngram_counts = []
    for chunk in passages(texts, rb"\s", _WORKING_BYTES):
        text_idx, words = _flatten_non_empty(
            pc.ascii_split_whitespace(pc.ascii_lower(chunk.view(pa.string())))
        )
        n_words, lengths, keys = (
            np.bincount(text_idx, minlength=len(texts)),
            string_parts(words)[0],
            _keys(text_idx, words),
        )
        sums += [
            n_words,
            *(
                segment_sums(values, n_words)
                for values in (lengths, lengths <= 3, lengths >= 20)
            ),
        ]
        key_buffer = np.concatenate([key_buffer[1 - PHRASE_WORDS :], keys])
        word_counts.append(np.unique(keys, return_counts=True))
        ngram_counts.append(np.unique(_ngram_keys(key_buffer), return_counts=True))
    repetition_stats = *_repetition_statistics(
        word_counts, len(texts)
    ), *_repetition_statistics(ngram_counts, len(texts))
    return [sums[0], *_safe_ratio(sums[1:], sums[0]), *repetition_stats]


def _line_statistics(texts: pa.Array) -> list[np.ndarray]:
    sums = np.zeros((3, len(texts)), np.int64)
    line_counts = []
    for chunk in passages(texts, b"\n", _WORKING_BYTES):
        raw_lines = pc.split_pattern(chunk.view(pa.string()), "\n")
        text_idx, lines = _flatten_non_empty(
            pa.ListArray.from_arrays(
                raw_lines.offsets, pc.ascii_trim_whitespace(raw_lines.flatten())
            )
        )
        n_lines, (lengths, data) = np.bincount(
            text_idx, minlength=len(texts)
        ), string_parts(lines)
        has_terminal_punctuation = np.isin(data[np.cumsum(lengths) - 1], list(b'.?!"'))
        sums += [
            n_lines,
            *(
                segment_sums(values, n_lines)
                for values in (lengths, has_terminal_punctuation)
            ),
        ]
        line_counts.append(np.unique(_keys(text_idx, lines), return_counts=True))
    return [
        sums[0],
        *_safe_ratio(sums[1:], sums[0]),
        *_repetition_statistics(line_counts, len(texts)),
    ]


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per full UTF-8 text. Lengths are in bytes, and a 0/0 ratio is 0."""
    feature_matrix = np.zeros((len(texts), len(STATISTICS)), np.float32)
    for batch_slice in slices_by_weight(string_parts(texts)[0] + 256, _WORKING_BYTES):
        batch = texts[batch_slice]
        feature_matrix[batch_slice] = np.column_stack(
            [
                *_byte_statistics(batch),
                *_word_statistics(batch),
                *_line_statistics(batch),
            ]
        )
    return feature_matrix
