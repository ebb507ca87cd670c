"""Test vendor duplicate clustering against a brute-force pairwise name comparison."""

import random
from collections import Counter
from itertools import combinations

from duebook.quality.duplicates import vendor_duplicate_clusters
from duebook.schema import DIM_VENDOR, FACT_INVOICE
from tests.support import assert_same_rows, create_df, read_rows, collect_tuples


def _normalise_name(name: str) -> str:
    chars = (char for char in name if char.isalnum() or not char.isascii())
    return "".join(char.lower() if char.isascii() else char for char in chars)


def _is_fuzzy_match(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if shorter == longer or len(shorter) < 8:
        return shorter == longer != ""
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_clusters_equal_transitive_closure_of_pairwise_matches(
    spark, awkward_dir, sample_data
):
    rng = random.Random(6)
    near_duplicates = [
        {"vendor_id": f"R{index}", "vendor_name": "".join(rng.choices("a𝔸", k=length))}
        for index, length in enumerate(rng.choices(range(7, 12), k=250))
    ]
    vendors = near_duplicates + read_rows(awkward_dir, DIM_VENDOR)
    vendors += read_rows(sample_data / "sf0.001", DIM_VENDOR)
    invoices = read_rows(awkward_dir, FACT_INVOICE)

    names = {row["vendor_id"]: _normalise_name(row["vendor_name"]) for row in vendors}
    cluster_by_vendor = {vendor_id: {vendor_id} for vendor_id in names}
    for left_id, right_id in combinations(names, 2):
        if _is_fuzzy_match(names[left_id], names[right_id]):
            merged_cluster = cluster_by_vendor[left_id] | cluster_by_vendor[right_id]
            cluster_by_vendor.update(dict.fromkeys(merged_cluster, merged_cluster))
    paid_by_vendor = Counter()
    for row in (row for row in invoices if row["status"] == "Paid"):
        paid_by_vendor[row["vendor_id"]] += row["amount_usd"] or 0
    expected = [
        (
            vendor_id,
            min(members),
            len(members),
            sum(paid_by_vendor[member] for member in members),
        )
        for vendor_id, members in cluster_by_vendor.items()
    ]

    clusters_df = vendor_duplicate_clusters(
        create_df(spark, DIM_VENDOR, vendors), create_df(spark, FACT_INVOICE, invoices)
    )
    assert_same_rows(collect_tuples(clusters_df), expected)
