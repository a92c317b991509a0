from itertools import combinations

import numpy as np
import pytest
import xxhash

from tableloupe.llm import simhash
from tableloupe.llm.components import connected_components
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_rows, table


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bits = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return bits - (bits >> 63 << 64)


def reference_components(fingerprints, max_distance=2):
    """Map each node to the smallest node in its connected component, given ``(node, fingerprint)`` pairs."""
    components = {node: {node} for node, _ in fingerprints}
    for (a, x), (b, y) in combinations(fingerprints, 2):
        if ((x ^ y) % 2**64).bit_count() <= max_distance:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def make_fingerprint_clusters(n_clusters, cluster_size, varying_bits):
    """Generate distinct fingerprints within a small Hamming distance of random cluster centres."""
    rng = np.random.default_rng(1)
    bit_flips = (rng.random((n_clusters, cluster_size, varying_bits)) < 0.15) << (
        np.arange(varying_bits) * (63 // varying_bits)
    )
    return np.unique(rng.integers(-(2**63), 2**63, (n_clusters, 1)) ^ bit_flips.sum(2))


@pytest.mark.parametrize("max_distance", [0, 2, 5])
def test_pivot_pruning_preserves_all_close_pairs(max_distance):
    fingerprints = make_fingerprint_clusters(8, 150, 20).view(np.uint64)
    actual = [
        sorted(pair)
        for a, b in simhash.find_close_pairs(fingerprints, max_distance)
        for pair in zip(a.tolist(), b.tolist())
    ]
    is_close = np.triu(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance, 1
    )
    assert sorted(actual) == np.argwhere(is_close).tolist()


def test_splitting_oversized_buckets_preserves_connectivity(spark):
    fingerprints = list(enumerate(make_fingerprint_clusters(2, 250, 21).tolist()))
    edges_df = simhash.build_spanning_edges(
        table(spark, "node long, fingerprint long", fingerprints), bucket_rows=48
    )
    assert_rows(
        connected_components(edges_df),
        [
            pair
            for pair in reference_components(fingerprints).items()
            if pair[0] != pair[1]
        ],
    )


def test_long_chain_forms_single_component(spark):
    chain = np.random.default_rng(0).permutation(np.arange(-20, 40)).tolist()
    roots_df = connected_components(
        table(spark, "a long, b long", [*zip(chain, chain[1:]), (70, 70), (81, 80)])
    )
    assert_rows(roots_df, [(81, 80), *((node, -20) for node in range(-19, 40))])


def test_near_duplicate_groups_match_brute_force(spark):
    base_text = prose(1, 700)
    rows = [(n, f"{base_text} {prose(n, 1 + n // 3)}") for n in range(40)]
    rows += [(50, base_text.upper()), (51, "Two words"), *EDGE_CASE_ROWS]
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    roots = reference_components([pair for pair in fingerprints if pair[0] is not None])
    assert (
        len(
            {
                fingerprint
                for doc_id, fingerprint in fingerprints
                if roots.get(doc_id) == 0
            }
        )
        > 3
    )
    assert_rows(
        simhash.near_duplicate_groups(documents(spark, rows)),
        [(*pair, roots.get(pair[0])) for pair in fingerprints],
    )


def test_keeps_one_row_per_near_duplicate_group(spark, either_plan):
    docs_df = documents(
        spark, [*((n, prose(1)) for n in range(5, 35)), *EDGE_CASE_ROWS]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (5, 901, 904, 905, 906, None, 908, -909)],
    )


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark)).count() == 0
