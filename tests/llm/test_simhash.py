import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from filingtone.llm import queries
from filingtone.llm.anchors import HammingBall, spanning_links
from filingtone.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.compare import assert_rows_equal
from tests.llm.prose import random_text


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force(rows):
    hashes = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    roots = reference_connected_components(
        hashes,
        (
            (a, b)
            for a, b in combinations(hashes, 2)
            if (hashes[a] ^ hashes[b]).bit_count() <= 4
        ),
    )
    return [
        (doc_id, hashes[doc_id], roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, _ in rows
    ]


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def test_query_matches_brute_force(spark, corpus_dir, corpus_rows):
    expected = [
        (doc_id, f"{fingerprint:016x}", root, is_kept)
        for doc_id, fingerprint, root, is_kept in brute_force(corpus_rows)
    ]
    assert_rows_equal(queries.simhash_near_dedup(spark, corpus_dir), expected)


def test_edge_case_texts_match_brute_force(documents):
    long_text = random_text(70_000, 1)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one\x0b",
        "É",
        "é",
        "a b c",
        "a b c d e",
        "a\xa0b c",
        long_text,
        long_text + " more",
    ]
    rows = [*enumerate(texts), (3, "One")]
    expected = [
        (doc_id, to_signed_int64(fingerprint), root, is_kept)
        for doc_id, fingerprint, root, is_kept in brute_force(rows)
    ]
    assert_rows_equal(
        find_near_duplicates(documents(*rows)).drop("text_hash"), expected
    )


def test_dedup_keeps_one_unchanged_row_per_component(documents):
    text = random_text(3000, 2)
    rows = [
        (5, text),
        (2, text + " end"),
        (None, text),
        (None, "nameless"),
        (4, "twice"),
        (4, "twice"),
        (6, None),
    ]
    expected = [(2, text + " end"), (None, "nameless"), (4, "twice"), (6, None)]
    assert_rows_equal(drop_near_duplicates(documents(*rows)), documents(*expected))


def test_empty_table(documents):
    assert drop_near_duplicates(documents()).isEmpty()


def test_each_value_has_one_nearest_anchor_and_probes_neighbour_anchors():
    def get_anchors(values, radius):
        indices, flip_masks = HammingBall(radius).reach(values)
        return values[indices] ^ flip_masks

    value = np.uint32(0x2545F491)
    neighbours = np.array(
        [value ^ 1 << i ^ 1 << j for i in range(31) for j in range(31)], np.uint32
    )
    nearest_anchors = get_anchors(neighbours, 1)
    assert len(nearest_anchors) == len(neighbours)
    assert set(nearest_anchors) <= set(get_anchors(np.array([value]), 3))


@pytest.mark.parametrize("bucket_bits", [1, 12, 26])
def test_bucket_lookup_returns_exactly_the_anchors_in_that_bucket(bucket_bits):
    ball = HammingBall(3)
    value = np.array([0x2545F491], np.uint32)
    _, flip_masks = ball.reach(value)
    buckets = (value ^ flip_masks) >> 31 - bucket_bits
    for bucket in {0, *buckets.tolist()}:
        assert sorted(ball.reach(value, bucket, bucket_bits)[1]) == sorted(
            flip_masks[buckets == bucket]
        )


@pytest.mark.parametrize(
    ("distance", "tile_sizes"),
    [(4, ()), (4, (60, 9000)), (4, (60, 9000, 2000)), (3, ()), (0, ())],
)
def test_spanning_links_match_all_pairs_connected_components(
    table, distance, tile_sizes
):
    rng = random.Random(distance)

    def flip_random_bits(bits, n):
        return bits ^ sum(1 << position for position in rng.sample(range(64), n))

    centre, *others = (rng.getrandbits(64) for _ in range(400))
    values = {flip_random_bits(centre, rng.randint(1, 5)) for _ in range(500)} | {
        0,
        2**64 - 1,
        2**63 + 2**31,
        *others,
    }
    values |= {
        flip_random_bits(bits, distance + i % 2) for i, bits in enumerate(others)
    }
    near_pairs = [
        (to_signed_int64(a), to_signed_int64(b))
        for a, b in combinations(values, 2)
        if (a ^ b).bit_count() <= distance
    ]
    nodes = [to_signed_int64(bits) for bits in values]

    edges = spanning_links(
        table("fingerprint long", *zip(nodes)), distance, *tile_sizes
    ).collect()
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, near_pairs)
