import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from tests.llm.support import EDGE_CASE_ROWS, data_dir, words
from wattpath.llm.components import find_connected_components
from wattpath.llm.queries import read_table, simhash_groups
from wattpath.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)


def reference_fingerprint(text):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    bits = "".join("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes))
    return int(bits or "0", 2)


def reference_components(fingerprints):
    """Map each key to the smallest key in its connected component (Hamming distance <= 2)."""
    groups = {key: {key} for key in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (
            (fingerprints[a] ^ fingerprints[b]) % 2**64
        ).bit_count() <= 2 and b not in groups[a]:
            groups.update(dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b]))
    return {key: min(members) for key, members in groups.items()}


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    for fixed_bits in (0, build_covering_masks(radius)[0]):
        masks = build_covering_masks(radius, fixed_bits)
        free_bits = [1 << bit for bit in range(64) if not fixed_bits >> bit & 1]
        assert all(mask & fixed_bits == fixed_bits for mask in masks)
        assert all(
            any(not m & sum(bits) for m in masks)
            for bits in combinations(free_bits, radius)
        )


def test_oversized_buckets_preserve_connected_components(spark):
    rng = random.Random(0)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(3)]
    flips = (sum(1 << bit for bit in rng.sample(range(20), 4)) for _ in range(500))
    values = {rng.choice(centres) ^ flip for flip in flips} | {
        0,
        -(2**63),
        -(2**63) + 1,
        -1,
    }
    fingerprints = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    roots = dict(
        find_connected_components(
            link_fingerprints(fingerprints, 2, max_bucket=4)
        ).collect()
    )
    assert {v: roots.get(v, v) for v in values} == reference_components(
        {v: v for v in values}
    )


def test_long_chain_and_star_each_form_one_component(spark):
    edges = spark.range(1, 200).selectExpr("id AS high", "id - 1 AS low")
    edges = edges.union(spark.range(1000, 3000).selectExpr("3000L", "id"))
    component_sizes = Counter(
        row.root for row in find_connected_components(edges).collect()
    )
    assert component_sizes == {0: 200, 1000: 2001}


def test_groups_and_deduplicates_edge_case_rows(odd):
    rows = find_near_duplicate_groups(odd).collect()
    canonical_by_duplicate = {3: 2, 4: 2, 7: 1}
    expected = [
        (i, reference_fingerprint(text), canonical_by_duplicate.get(i, i))
        for i, text, _ in EDGE_CASE_ROWS
    ]
    assert Counter(
        (i, bits % 2**64, canonical_id) for i, bits, canonical_id in rows
    ) == Counter(expected)
    deduplicated = Counter(drop_near_duplicates(odd).collect())
    assert deduplicated == Counter(
        {row for row in odd.collect() if row.doc_id not in canonical_by_duplicate}
    )


def test_empty_input_produces_no_groups(empty):
    assert find_near_duplicate_groups(empty).collect() == []


def test_query_matches_brute_force(spark):
    documents = read_table(spark, data_dir("sf0.01"), "documents").collect()
    fingerprints = {row.doc_id: reference_fingerprint(row.text) for row in documents}
    canonical_ids = reference_components(fingerprints)
    expected = [
        (i, f"{bits:016x}", canonical_ids[i]) for i, bits in fingerprints.items()
    ]
    assert sorted(simhash_groups(spark, data_dir("sf0.01")).collect()) == sorted(
        expected
    )
