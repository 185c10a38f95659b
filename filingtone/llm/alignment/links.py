"""Compute alignment links and groups for two tokenizations of the same bytes, using Arrow columns."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from filingtone.llm.arrays import offsets_of

PAIR_COLUMNS = ["a_id", "b_id"]

_OFFSET_BITS = 32
# The separator before an id in formatted groups: at the start of a document, a group, a group's B side, or elsewhere.
_SEPARATORS = ("", ";", "|", ",")


def _token_ends(ids: pa.ListArray, widths: pa.Array, id_col: str) -> pa.Table:
    """Return each token's id in ``id_col``, with a join ``key`` packing its document index and end byte offset."""
    tokens = pc.list_flatten(ids)
    doc_indices = pc.list_parent_indices(ids)
    byte_offsets = pa.concat_arrays(
        [pa.array([0]), pc.cumulative_sum(widths.take(tokens).cast(pa.int64()))]
    )
    ends = pc.subtract(
        byte_offsets[1:], byte_offsets.take(ids.offsets).take(doc_indices)
    )
    return pa.table(
        {"key": pc.add(pc.shift_left(doc_indices, _OFFSET_BITS), ends), id_col: tokens}
    )


def link_tokens(
    a_ids: pa.ListArray, b_ids: pa.ListArray, a_widths: pa.Array, b_widths: pa.Array
) -> pa.Table:
    """Return one row per pair of overlapping tokens, in order, with ``document``, both ids and end flags.

    Every overlap ends where one of its tokens ends, so a full outer join on end offsets yields exactly one row per
    overlap. A side with no token ending there is backfilled from its next token. A group ends where both tokens end.
    """
    sides = _token_ends(a_ids, a_widths, "a_id"), _token_ends(b_ids, b_widths, "b_id")
    ends = (
        sides[0]
        .join(sides[1], "key", join_type="full outer", use_threads=False)
        .combine_chunks()
    )
    ends = ends.take(np.argsort(ends["key"].to_numpy(), kind="stable"))
    ends_a, ends_b = (pc.is_valid(ends[name]) for name in PAIR_COLUMNS)
    links = {"document": pc.shift_right(ends["key"], _OFFSET_BITS)} | {
        name: pc.fill_null_backward(ends[name]) for name in PAIR_COLUMNS
    }
    return pa.table(
        links
        | {"ends_a": ends_a, "ends_b": ends_b, "ends_group": pc.and_(ends_a, ends_b)}
    )


def encode_link_ends(links: pa.Table) -> np.ndarray:
    """Encode each link's ``ends_a`` and ``ends_b`` flags as a two-bit mask."""
    ends_a, ends_b = (
        links[side].to_numpy().view(np.uint8) for side in ("ends_a", "ends_b")
    )
    return ends_a | ends_b << 1


def restore_links(
    a_ids: pa.ListArray, b_ids: pa.ListArray, end_flags: np.ndarray
) -> pa.Table:
    """Rebuild the output of ``link_tokens`` from the flags produced by ``encode_link_ends``.

    On each side, a link refers to the first token that did not end at an earlier link.
    """
    ends_a = end_flags & 1 > 0
    ends_b = end_flags & 2 > 0
    a_indices, b_indices = (
        np.cumsum(side, dtype=np.int32) - side for side in (ends_a, ends_b)
    )
    links = {"document": pc.list_parent_indices(a_ids).take(a_indices)}
    links |= {
        "a_id": pc.list_flatten(a_ids).take(a_indices),
        "b_id": pc.list_flatten(b_ids).take(b_indices),
    }
    return pa.table(
        links | {"ends_a": ends_a, "ends_b": ends_b, "ends_group": ends_a & ends_b}
    )


def count_pairs(links: pa.Table) -> pa.Table:
    """Count the links for each id pair, in column ``n``."""
    return (
        links.group_by(PAIR_COLUMNS, use_threads=False)
        .aggregate([([], "count_all")])
        .rename_columns({"count_all": "n"})
    )


def merge_pair_counts(counts: list[pa.Table]) -> pa.Table:
    """Sum partial counts from ``count_pairs`` by id pair."""
    summed = (
        pa.concat_tables(counts)
        .group_by(PAIR_COLUMNS, use_threads=False)
        .aggregate([("n", "sum")])
    )
    return summed.rename_columns({"n_sum": "n"})


def document_totals(links: pa.Table, pair_counts: pa.Table) -> pa.Table:
    """Count tokens, groups and links per ``document``, and sum ``count`` and ``is_best`` over its links."""
    sum_aliases = {
        "ends_a": "n_a",
        "ends_b": "n_b",
        "ends_group": "n_groups",
        "is_best": "n_best",
        "count": "count_sum",
    }
    joined = links.join(pair_counts, PAIR_COLUMNS, join_type="inner", use_threads=False)
    totals = joined.group_by("document", use_threads=False).aggregate(
        [([], "count_all"), *((name, "sum") for name in sum_aliases)]
    )
    return totals.rename_columns(
        {"count_all": "n_links"}
        | {f"{name}_sum": alias for name, alias in sum_aliases.items()}
    )


def group_sizes(links: pa.Table) -> list[np.ndarray]:
    """Return the per-group token counts for A and for B."""
    group_ends = np.flatnonzero(links["ends_group"].to_numpy())
    sizes = (
        np.diff(np.cumsum(links[side].to_numpy())[group_ends], prepend=0)
        for side in ("ends_a", "ends_b")
    )
    return [size.astype(np.int32) for size in sizes]


def build_id_strings(n_ids: int) -> pa.Array:
    """Build the lookup table for ``format_groups``: every decimal id prefixed with every separator."""
    ids, separators = np.divmod(np.arange(n_ids * len(_SEPARATORS)), len(_SEPARATORS))
    parts = pa.array(_SEPARATORS).take(separators), pa.array(ids).cast(pa.string())
    return pc.binary_join_element_wise(*parts, "").view(pa.binary())


def format_groups(
    ids: list[pa.ListArray],
    sizes: list[np.ndarray],
    is_doc_start: np.ndarray,
    id_strings: pa.Array,
) -> pa.Array:
    """Format each document's groups as ``a1,a2|b1;a3|b2,b3``.

    A document continued from an earlier passage (``is_doc_start`` is false) gets a leading ``;``.
    """
    run_lengths = np.column_stack(sizes).ravel()
    is_a = np.repeat(np.tile([True, False], len(sizes[0])), run_lengths)
    tokens = np.empty(len(is_a), np.int32)
    separators = np.full(len(is_a), _SEPARATORS.index(","), np.int32)
    tokens[is_a], tokens[~is_a] = (side.flatten().to_numpy() for side in ids)
    separators[offsets_of(run_lengths)[:-1]] = np.tile(
        [_SEPARATORS.index(sep) for sep in ";|"], len(sizes[0])
    )
    offsets = pc.add(*(side.offsets for side in ids)).to_numpy()
    separators[offsets[:-1][is_doc_start & (np.diff(offsets) > 0)]] = _SEPARATORS.index(
        ""
    )
    formatted = id_strings.take(len(_SEPARATORS) * tokens + separators)
    return pc.binary_join(pa.ListArray.from_arrays(offsets, formatted), b"")
