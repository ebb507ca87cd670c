import random
from itertools import combinations

import pytest
import xxhash

from duebook.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from duebook.operators.bounded import create_small_dataframe
from tests.llm.support import (
    make_corpus,
    lower,
    make_edge_case_rows,
    generate_text,
    collect_and_check_results,
    split,
)

ALL_BITS = 2**64 - 1


def reference_simhash(text):
    words = split(lower(text))
    shingles = [words[start : start + 3] for start in range(max(1, len(words) - 2))]
    hashes = [
        xxhash.xxh64(" ".join(s).encode(), seed=42).intdigest() for s in shingles if s
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def distance(a, b):
    return ((a ^ b) & ALL_BITS).bit_count()


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if a not in components[b]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def cluster_by_hamming_distance(fingerprints, radius):
    return reference_components(
        fingerprints,
        (p for p in combinations(fingerprints, 2) if distance(*p) <= radius),
    )


@pytest.mark.parametrize("radius", [0, 2, 3])
def test_connected_components_match_all_pairs_comparison(spark, radius):
    rng = random.Random(radius)
    fingerprints = [0, ALL_BITS] + [rng.getrandbits(64) for _ in range(10)]
    for _ in range(600):
        flipped_bits = rng.sample(range(64), rng.randint(1, 5))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed_fingerprints = {value - 2**63 for value in fingerprints}
    edges = link_fingerprints(
        create_small_dataframe(spark, zip(signed_fingerprints), "fingerprint long"),
        radius,
    ).collect()
    assert all(0 < distance(*edge) <= radius for edge in edges)
    assert reference_components(
        signed_fingerprints, edges
    ) == cluster_by_hamming_distance(signed_fingerprints, radius)


def test_clusters_match_brute_force_and_dedup_keeps_one_row_per_cluster(spark):
    rows = [
        (100 - n, f"{generate_text(n % 3, 400)} {generate_text(n, n)}")
        for n in range(40)
    ]
    rows += [
        (200, "A b\tC d"),
        (201, "a B c  d"),
        (None, "a b c d"),
        (202, "a b"),
        *make_edge_case_rows(),
    ]
    fingerprints = {text: reference_simhash(text) for _, text in rows}
    clusters = cluster_by_hamming_distance(set(fingerprints.values()), 3)
    assert max(map(len, clusters.values())) > 2

    def get_cluster_min_id(text):
        ids = [
            n
            for n, other in rows
            if n is not None and fingerprints[other] in clusters[fingerprints[text]]
        ]
        return min(ids, default=None)

    docs_df = make_corpus(spark, rows)
    for row in collect_and_check_results(
        group_near_duplicates(docs_df), rows, "fingerprint", "component_id"
    ):
        assert row.fingerprint & ALL_BITS == fingerprints[row.text]
        assert row.component_id == get_cluster_min_id(row.text)
    deduplicated = drop_near_duplicates(docs_df)
    assert deduplicated.columns == docs_df.columns
    deduplicated = deduplicated.collect()
    assert (
        len(deduplicated)
        == len({clusters[fingerprints[row.text]] for row in deduplicated})
        == len(set(clusters.values()))
    )
    assert all(row.doc_id == get_cluster_min_id(row.text) for row in deduplicated)


def test_empty_corpus_returns_no_rows(spark):
    assert not collect_and_check_results(
        group_near_duplicates(make_corpus(spark, [])), [], "fingerprint", "component_id"
    )
