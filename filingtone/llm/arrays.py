"""NumPy helpers for tasks: ragged arrays, grouping, and a compact form for sending arrays through a shuffle."""

import re
import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard

# An odd multiplier made from the golden ratio, for hashing.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Before each packed array: its NumPy type code and its compressed size.
_HEADER = "<3sI"
_NUMBERS, _STRINGS, _LISTS = range(3)


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive segments starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` of each pair, concatenated."""
    offsets = offsets_of(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each of consecutive segments; zero for an empty one."""
    sums = np.zeros(len(lengths), np.result_type(values.dtype, np.int64))
    filled = lengths > 0
    sums[filled] = np.add.reduceat(
        values, offsets_of(lengths)[:-1][filled], dtype=sums.dtype
    )
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values, or of equal rows, begins."""
    changes = values[1:] != values[:-1]
    changes = changes.any(axis=1) if changes.ndim > 1 else changes
    return np.flatnonzero(np.concatenate([[len(values) > 0], changes]))


def groups(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct non-negative key with the ascending positions that hold it."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    starts = run_starts(keys[order])
    return zip(keys[order[starts]].tolist(), np.split(order, starts[1:]), strict=False)


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose weight, apart from that of their last element, stays below ``limit``."""
    starts = run_starts(offsets_of(weights)[:-1] // limit).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def passages(texts: pa.Array, gap: bytes, size: int) -> Iterator[pa.Array]:
    """The texts' bytes in parts that end with the first match of the pattern ``gap`` after ``size`` bytes.

    Every part has a row for each text, which is empty if the text lies outside it. There is at least one part.
    """
    lengths, data = string_parts(texts)
    offsets = offsets_of(lengths)
    search = re.compile(gap).search
    cuts = [0]
    while found := search(data, cuts[-1] + size):
        cuts.append(found.end())
    for start, stop in zip(cuts, [*cuts[1:], len(data)], strict=True):
        yield string_array(np.diff(offsets.clip(start, stop)), data[start:stop])


def flatten_strings(strings: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The lengths of byte strings and their concatenation."""
    return np.fromiter(map(len, strings), np.int32, len(strings)), np.frombuffer(
        b"".join(strings), np.uint8
    )


def string_array(lengths: np.ndarray, data: np.ndarray) -> pa.Array:
    """The inverse of ``flatten_strings``, as an Arrow array that shares ``data``."""
    offsets = pa.array(offsets_of(lengths)).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(data)]
    )


def string_parts(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``flatten_strings`` for an Arrow array without nulls, whose bytes it shares."""
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32)[strings.offset :][: len(strings) + 1]
    return (
        np.diff(offsets),
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def string_hashes(strings: pa.Array) -> np.ndarray:
    """A non-negative hash of each string, to which every group of eight bytes adds a mixed term."""
    lengths, data = string_parts(strings)
    eight_bytes = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    n_groups = lengths // 8 + 1
    firsts = offsets_of(n_groups)
    left = np.repeat(lengths + 8 * firsts[:-1], n_groups) - np.arange(
        0, 8 * firsts[-1], 8
    )
    own_bits = (1 << 8 * np.minimum(left, 8).astype(np.uint64)) - 1
    terms = (
        (eight_bytes[np.repeat(np.cumsum(lengths), n_groups) - left] & own_bits)
        + left.view(np.uint64)
    ) * HASH_MULTIPLIER
    return (
        np.add.reduceat(terms ^ terms >> 32, firsts[:-1]) * HASH_MULTIPLIER >> 16
    ).view(np.int64)


def list_array(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Consecutive segments of integers as an Arrow array of lists."""
    return pa.ListArray.from_arrays(
        offsets_of(lengths), values.astype(np.int64, copy=False)
    )


def list_parts(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of ``list_array``."""
    return lists.value_lengths().to_numpy(), lists.flatten().to_numpy()


def pack(*arrays: np.ndarray) -> bytes:
    """Numeric arrays as one compressed value. Bytes of equal significance lie together, so small numbers are cheap."""
    parts = []
    for array in arrays:
        planes = array.ravel().view(np.uint8).reshape(-1, array.itemsize).T
        compressed = zstandard.compress(planes.tobytes(), 1)
        parts += [
            struct.pack(_HEADER, array.dtype.str.encode(), len(compressed)),
            compressed,
        ]
    return b"".join(parts)


def unpack(packed: bytes) -> list[np.ndarray]:
    """The arrays given to ``pack``, flattened."""
    arrays, position = [], 0
    while position < len(packed):
        code, size = struct.unpack_from(_HEADER, packed, position)
        position += struct.calcsize(_HEADER) + size
        kind = np.dtype(code.decode())
        planes = np.frombuffer(
            zstandard.decompress(packed[position - size : position]), np.uint8
        )
        arrays.append(
            np.stack(planes.reshape(kind.itemsize, -1), axis=1).ravel().view(kind)
        )
    return arrays


def pack_columns(columns: Sequence[pa.Array]) -> bytes:
    """``pack`` for Arrow columns of numbers, byte strings or lists of non-negative integers, without nulls."""
    kinds, arrays = [], []
    for column in columns:
        if pa.types.is_list(column.type):
            lengths, values = list_parts(column)
            kind = _LISTS
            parts = (lengths, values.astype(np.min_scalar_type(values.max(initial=0))))
        elif pa.types.is_primitive(column.type):
            kind, parts = _NUMBERS, (column.to_numpy(),)
        else:
            kind, parts = _STRINGS, string_parts(column)
        kinds.append(kind)
        arrays += parts
    return bytes([len(kinds), *kinds]) + pack(*arrays)


def unpack_columns(packed: bytes) -> list[pa.Array]:
    """The columns given to ``pack_columns``."""
    kinds = packed[1 : 1 + packed[0]]
    arrays = iter(unpack(packed[1 + packed[0] :]))
    ragged = {_STRINGS: string_array, _LISTS: list_array}
    return [
        (
            ragged[kind](next(arrays), next(arrays))
            if kind in ragged
            else pa.array(next(arrays))
        )
        for kind in kinds
    ]
