import random
from itertools import combinations

import pytest
import xxhash

from relaylens.llm import simhash
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[n : n + 4] for n in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bits = [
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    ]
    return to_signed_int64(sum(is_set << bit for bit, is_set in enumerate(bits)))


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def find_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    distinct = {fp for _, fp in fingerprints}
    components = find_components(distinct, find_close_pairs(distinct, 4))
    for doc_id, fp in fingerprints:
        member_ids = [
            other_id
            for other_id, other_fp in fingerprints
            if other_fp in components[fp]
        ]
        yield doc_id, fp, min(
            (k for k in member_ids if k is not None), default=None
        ), len(member_ids)


def test_groups_match_brute_force_reference(spark):
    rows = [
        (
            10 * seed + edit,
            generate_text(seed, 400) + " more" * edit + " new" * (edit > 3),
        )
        for seed in range(8)
        for edit in range(6)
    ]
    actual = simhash.find_near_duplicate_groups(documents(spark, rows)).collect()
    assert_same_rows(actual, reference_groups(rows))
    assert len({row.component_id for row in actual}) < len(
        {row.fingerprint for row in actual}
    )


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_rows(odd_docs):
    assert_same_rows(
        simhash.find_near_duplicate_groups(odd_docs).collect(),
        reference_groups(make_edge_case_rows()),
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(odd_docs):
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    rows = deduplicated_df.collect()
    assert set(rows) <= set(odd_docs.collect())
    assert_same_rows(
        [row[:1] for row in rows], zip([1, 4, 5, 6, 7, 7, None, -(2**63), 8, 9])
    )


def test_empty_input(no_docs):
    assert simhash.find_near_duplicate_groups(no_docs).collect() == []


@pytest.mark.parametrize(
    ("distance", "bucket_rows"), [(0, 9), (2, 40), (4, 150), (4, 9_999)]
)
def test_splitting_skewed_buckets_preserves_connected_components(
    spark, distance, bucket_rows
):
    rng = random.Random(distance)
    base_fingerprint = rng.getrandbits(64)
    fingerprints = {
        to_signed_int64(
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(range(20, 64), rng.randint(2, 9)))
        )
        for _ in range(700)
    }
    df = spark.createDataFrame(zip(fingerprints), "fingerprint BIGINT")
    edges = simhash.find_near_duplicate_edges(df, distance, bucket_rows).collect()
    assert find_components(fingerprints, edges) == find_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )
    assert len(edges) < 3 * len(fingerprints)


@pytest.mark.parametrize("n_prints", [0, 10**9, 10**11])
def test_fingerprints_at_hamming_distance_four_share_an_lsh_bucket(n_prints):
    masks = simhash._build_lsh_masks(n_prints, 4)
    rng = random.Random(1)
    for _ in range(2_000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flipped_bits for mask in masks)
    assert n_prints >> min((mask % 2**64).bit_count() for mask in masks) <= 128
