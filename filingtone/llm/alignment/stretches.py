"""Process long text spans without spaces, such as encoded files or Chinese prose, in windows of bounded size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from filingtone.llm.arrays import offsets_of


def encode_in_windows(
    text: bytes,
    encode: Callable[[str], list[int]],
    widths: np.ndarray,
    window_bytes: int,
) -> np.ndarray:
    """Encode a text in overlapping windows of ``window_bytes``, returning the same ids as encoding it in full.

    A token sequence is a valid BPE encoding if and only if every adjacent pair is. Each window therefore starts at a
    token boundary of the previous one and must reproduce the overlapping tokens. On a mismatch, encoding restarts
    with double the window size.
    """

    def encode_window(start: int) -> np.ndarray:
        return np.array(
            encode(text[start : start + window_bytes].decode(errors="ignore")), np.int32
        )

    data, start, ids, parts = np.frombuffer(text, np.uint8), 0, encode_window(0), []
    while start + window_bytes < len(text):
        offsets = start + offsets_of(widths[ids])
        n_candidates, n_stable = np.searchsorted(
            offsets, [start + window_bytes * 7 // 8, start + window_bytes * 15 // 16]
        )
        n_accepted = np.flatnonzero(data[offsets[:n_candidates]] >> 6 != 2)[-1]
        parts.append(ids[:n_accepted])
        start, overlap, ids = (
            offsets[n_accepted],
            ids[n_accepted:n_stable],
            encode_window(offsets[n_accepted]),
        )
        if not (
            n_accepted and len(overlap) and np.array_equal(ids[: len(overlap)], overlap)
        ):
            return encode_in_windows(text, encode, widths, 2 * window_bytes)
    return np.concatenate([*parts, ids])


def group_bounds(
    sequences: Sequence[pa.Array], widths: Sequence[pa.Array], step: int
) -> Iterator[np.ndarray]:
    """Yield index pairs where two token sequences share a byte boundary, about ``step`` tokens apart.

    The start and end of the sequences are always included.
    """
    positions, lengths = np.zeros(2, int), np.array(list(map(len, sequences)))
    yield positions
    while (lengths - positions).sum() > 2 * step:
        lookahead = (
            side_widths.take(ids[pos : pos + step])
            for ids, side_widths, pos in zip(sequences, widths, positions, strict=True)
        )
        _, *shared_bounds = np.intersect1d(
            *(offsets_of(window.to_numpy()) for window in lookahead),
            return_indices=True,
        )
        if shared_bounds[0][-1]:
            yield (positions := positions + [side[-1] for side in shared_bounds])
        else:
            step *= 2
    if (positions < lengths).any():
        yield lengths
