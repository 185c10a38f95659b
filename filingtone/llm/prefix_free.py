"""Prefix-free parsing (Boucher et al., 2019) and fixed-depth suffix sorting based on it.

A *trigger* is a window whose rolling hash is below a threshold, and a *phrase* runs from just after the start of
one trigger to the end of the next. Every suffix of a text starts with a phrase suffix, and no phrase suffix is
a prefix of another. Text suffixes are therefore sorted by their phrase suffix first and by the rest of the parse
second. Repetitive text has few distinct phrases, so few bytes need to be compared.

Only the first ``depth`` bytes of a suffix are used, and their first trigger is the suffix's *anchor*. If they contain
no trigger, they lie inside one phrase and are compared in full; such a long phrase is stored as *open* segments, each
anchored at its minimizer (the window with the smallest hash). In both cases the anchor depends only on the ``depth``
bytes, so equal strings have equal anchors.

Suffixes are sorted in shards, partitioned by a *key* that equal strings share. The initial key is the anchor. A phrase
can be split in half by the distance from its suffixes to the anchor. The suffixes in each half share more bytes,
which gives a finer-grained key.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from filingtone.llm.arrays import HASH_MULTIPLIER, offsets_of, concat_ranges, run_starts

# One phrase occurrence: ``count`` consecutive suffixes from ``start``, anchored ``lead`` bytes after ``start``.
PHRASE_DTYPE = np.dtype(
    [
        ("start", "<i4"),
        ("count", "u1"),
        ("lead", "u1"),
        ("open", "?"),
        ("halvings", "u1"),
    ]
)
MIN_DEPTH = 16
# After this many halvings, a phrase is a single suffix and its key is the whole string.
MAX_HALVINGS = 5
WINDOWS_PER_TRIGGER = 16

_MAX_REACH = 26
_POSITION_BITS = 18
_SUFFIXES_PER_BATCH = (1 << _POSITION_BITS) - _MAX_REACH - 1
_NO_SUFFIX = np.iinfo(np.uint32).max
# The rolling hash base must be odd to be invertible modulo 2^32.
_BASE = 0x9E3779B1


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint32), dtype=np.uint32)


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def rank_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct byte row, in lexicographic order, and the dense rank of every row."""
    strings = np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()
    return np.unique(strings, return_index=True, return_inverse=True)[1:]


def suffix_ranks(phrase_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rank every suffix of each of the concatenated phrase id sequences using prefix doubling."""
    remaining = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(phrase_ids))
    ranks = phrase_ids
    for prefix_length in 1 << np.arange((int(lengths.max(initial=1)) - 1).bit_length()):
        next_ranks = np.where(
            remaining > prefix_length, np.roll(ranks, -prefix_length) + 1, 0
        )
        ranks = np.unique(
            ranks * (next_ranks.max() + 1) + next_ranks, return_inverse=True
        )[1]
    return ranks


def _hash_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each substring. Substrings must be at least eight bytes long."""
    hashes = lengths.astype(np.uint64)
    uint64_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
    for offset in range(0, lengths.max(initial=0), 8):
        mixed = (
            hashes ^ uint64_view[starts + np.minimum(offset, lengths - 8)]
        ) * HASH_MULTIPLIER
        np.bitwise_xor(mixed, mixed >> 32, out=hashes, where=offset < lengths)
    return hashes


@dataclass(frozen=True)
class PrefixFreeParser:
    """Parses texts so that their suffixes can be sorted by the first ``depth`` bytes."""

    depth: int

    @property
    def reach(self) -> int:
        """Maximum offset of the anchor within a suffix."""
        return min(_MAX_REACH, self.depth - MIN_DEPTH // 2)

    @property
    def window(self) -> int:
        """Size in bytes of an anchor window (trigger or minimizer)."""
        return self.depth - self.reach

    @property
    def context_size(self) -> int:
        """Size in bytes of a row returned by ``contexts``."""
        return self.reach + self.depth + 4

    def _levels(self, data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each overlapping chunk's offset and the high bits of its windows' rolling hashes (0 for triggers)."""
        chunk_size = min(len(data), _SUFFIXES_PER_BATCH + self.depth)
        powers = _powers(_BASE, chunk_size + 1)[1:]
        inverses = _powers(pow(_BASE, -1, 1 << 32), chunk_size)
        for offset in range(0, len(data) - self.depth + 1, _SUFFIXES_PER_BATCH):
            chunk = data[offset : offset + _SUFFIXES_PER_BATCH + self.depth - 1]
            sums = np.cumulative_sum(
                chunk * powers[: len(chunk)], dtype=np.uint32, include_initial=True
            )
            hashes = (sums[self.window :] - sums[: -self.window]) * inverses[
                : len(chunk) - self.window + 1
            ]
            yield offset, (hashes >> _POSITION_BITS) * (
                hashes >= (1 << 32) // WINDOWS_PER_TRIGGER
            )

    def parse(self, data: np.ndarray, suffix_mask: np.ndarray) -> np.ndarray:
        """Return the phrases for the positions selected by ``suffix_mask``, in text order."""
        batches = [np.empty(0, PHRASE_DTYPE)]
        for offset, levels in self._levels(data):
            # All triggers tie at zero, so the minimum is the first trigger, or the smallest hash if there is none.
            anchors = _sliding_minimum(
                levels << _POSITION_BITS | np.arange(len(levels), dtype=np.uint32),
                self.reach + 1,
            )
            anchors[~suffix_mask[offset : offset + len(anchors)]] = _NO_SUFFIX

            starts = run_starts(anchors)
            level, position = np.divmod(anchors[starts], 1 << _POSITION_BITS)
            fields = [
                offset + starts,
                np.diff(starts, append=len(anchors)),
                position - starts,
                level > 0,
                0 * starts,
            ]
            batches.append(
                np.rec.fromarrays(fields, PHRASE_DTYPE)[anchors[starts] != _NO_SUFFIX]
            )
        return np.concatenate(batches)

    def _column_range(
        self, start_cols: np.ndarray, halvings: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open range of context columns where a phrase's suffixes start after ``halvings`` splits."""
        width = (1 << MAX_HALVINGS) >> halvings.astype(np.int32)
        low = start_cols & -width
        return low, np.minimum(low + width, self.reach + 1)

    def halve(self, phrases: np.ndarray) -> np.ndarray:
        """Split each phrase into at most two phrases that cover the same suffixes."""
        right = phrases.copy()
        left = phrases.copy()
        start_cols = self.reach - phrases["lead"]
        left["count"] = np.minimum(
            self._column_range(start_cols, phrases["halvings"] + 1)[1] - start_cols,
            phrases["count"],
        )
        right["start"] += left["count"]
        right["lead"] -= left["count"]
        right["count"] -= left["count"]
        halves = np.concatenate([left, right[right["count"] > 0]])
        halves["halvings"] += 1
        return halves

    def _keys(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        start_cols: np.ndarray,
        halvings: np.ndarray,
    ) -> np.ndarray:
        low, high = self._column_range(start_cols, halvings)
        return _hash_substrings(data, offsets + high - 1, low + self.depth - high + 1)

    def phrase_keys(self, data: np.ndarray, phrases: np.ndarray) -> np.ndarray:
        """Return the hashed shard key of each phrase."""
        start_cols = self.reach - phrases["lead"]
        return self._keys(
            data, phrases["start"] - start_cols, start_cols, phrases["halvings"]
        )

    def context_keys(self, contexts: np.ndarray) -> np.ndarray:
        """Return the hashed shard key of each context row, matching ``phrase_keys``."""
        offsets = self.context_size * np.arange(len(contexts))
        return self._keys(contexts.ravel(), offsets, contexts[:, -3], contexts[:, -4])

    def context_hashes(self, data: np.ndarray, phrases: np.ndarray) -> np.ndarray:
        """Hash all the bytes covered by each phrase's suffixes."""
        return _hash_substrings(
            data, phrases["start"], phrases["count"].astype(np.int32) + self.depth - 1
        )

    def contexts(self, data: np.ndarray, phrases: np.ndarray) -> np.ndarray:
        """Build one row per phrase with the bytes its suffixes cover, aligned at the anchor and zero-padded.

        The last four columns hold the halving count, the first suffix's column, the suffix count and the open flag.
        """
        columns = np.arange(self.reach + self.depth, dtype=np.int32)
        rows = sliding_window_view(np.pad(data, self.reach), len(columns))[
            phrases["start"] + phrases["lead"]
        ]
        start_cols = self.reach - phrases["lead"]
        end_cols = (start_cols + phrases["count"]).astype(np.int32) + self.depth - 1
        rows *= (columns >= start_cols[:, None]) & (columns < end_cols[:, None])
        return np.column_stack(
            [rows, phrases["halvings"], start_cols, phrases["count"], phrases["open"]]
        )

    def _dictionary_ranks(self, contexts: np.ndarray) -> np.ndarray:
        """For each suffix of each context, return the rank of its phrase suffix in the dictionary's suffix array."""
        phrase_bytes = contexts.copy()
        phrase_bytes[contexts[:, -1] == 0, self.depth : -4] = 0
        unique_idx, phrase_ids = rank_rows(phrase_bytes)
        dictionary = phrase_bytes[unique_idx]
        start_cols = dictionary[:, -3]
        counts = dictionary[:, -2]
        row_idx = np.repeat(np.arange(len(dictionary)), counts)
        _, ranks = rank_rows(
            sliding_window_view(dictionary, self.depth, axis=1)[
                row_idx, concat_ranges(start_cols, counts)
            ]
        )
        return ranks[concat_ranges(offsets_of(counts)[phrase_ids], counts[phrase_ids])]

    def _parse_onwards(self, tails: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Parse rows of ``depth`` bytes that start with a trigger, returning phrase id sequences and their lengths.

        Ids are ranks in the sorted dictionary. Each row's last phrase is truncated, since later bytes are irrelevant.
        """
        is_trigger = np.zeros(tails.size, bool)
        for offset, levels in self._levels(tails.ravel()):
            is_trigger[offset : offset + len(levels)] = levels == 0
        is_trigger[:: self.depth] = True
        rows, starts = np.nonzero(is_trigger.reshape(tails.shape)[:, : self.reach + 1])
        ends = np.where(
            np.roll(starts, -1) > 0, np.roll(starts, -1) + self.window, self.depth
        )
        phrase_bytes = sliding_window_view(
            np.pad(tails, ((0, 0), (0, self.reach))), self.depth, axis=1
        )[rows, starts]
        phrase_bytes *= np.arange(self.depth) < (ends - starts)[:, None]
        return rank_rows(phrase_bytes)[1], np.bincount(rows, minlength=len(tails))

    def _parse_ranks(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rank of the parse suffix following each context's phrase, and a prefix equivalence class table.

        No phrase is a prefix of another, so parse suffixes sort in the same order as the text they encode. Two ranks
        share the first ``n`` bytes after the anchor if they have the same class in column ``n`` of the table.
        """
        tails = contexts[:, self.reach : -4] * (contexts[:, -1:] == 0)
        phrase_ids, lengths = self._parse_onwards(tails)
        tail_ranks = suffix_ranks(phrase_ids, lengths)[offsets_of(lengths)[:-1]]
        _, unique_idx, ranks = np.unique(
            tail_ranks, return_index=True, return_inverse=True
        )
        after_anchor = tails[:, self.window :]
        prefix_differs = np.logical_or.accumulate(
            after_anchor[unique_idx[1:]] != after_anchor[unique_idx[:-1]], axis=1
        )
        return ranks, np.pad(np.cumsum(prefix_differs, axis=0, dtype=np.int32), (1, 0))

    def corpus_order(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sort all suffixes of the contexts lexicographically by combining the dictionary and parse suffix arrays.

        Returns each suffix's context index, its index within that context, and the start of each run of equal strings.
        """
        counts = contexts[:, -2]
        context_idx = np.repeat(np.arange(len(contexts)), counts)
        suffix_idx = concat_ranges(np.zeros(len(contexts), int), counts)
        phrase_ranks = self._dictionary_ranks(contexts)
        parse_ranks, prefix_classes = self._parse_ranks(contexts)
        order = np.argsort(phrase_ranks * len(contexts) + parse_ranks[context_idx])
        context_idx = context_idx[order]
        suffix_idx = suffix_idx[order]
        # A suffix that starts in column n extends n bytes past the end of its phrase.
        tail_classes = prefix_classes[
            parse_ranks[context_idx], contexts[context_idx, -3] + suffix_idx
        ]
        return (
            context_idx,
            suffix_idx,
            run_starts(phrase_ranks[order] * len(contexts) + tail_classes),
        )
