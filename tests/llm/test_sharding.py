from collections import defaultdict

import pyarrow.dataset as ds
import pytest
from pyspark.sql.functions import col, when

from duebook.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    make_corpus,
    make_edge_case_rows,
    generate_text,
    collect_and_check_results,
)
from tests.support import get_final_plan

ADDED_COLUMNS = ("size", "shard", "slot")


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return shards


def test_shards_are_balanced_under_duplicate_text_skew(spark):
    rows = [
        (n, generate_text(n % 350, 10 + n % 350 % 30), "aa", f"s{n % 3}")
        for n in range(400)
    ]
    rows += [
        (n, generate_text(0, 40), "aa", "s0") for n in range(1000, 1200)
    ] + make_edge_case_rows(long_words=50)
    sharded_rows = collect_and_check_results(
        assign_shards(make_corpus(spark, rows), n_shards=3), rows, *ADDED_COLUMNS
    )
    assert all(row.size == len((row.text or "").encode()) + 1 for row in sharded_rows)
    shard_sizes = [
        sum(row.size for row in group)
        for group in group_by_shard(sharded_rows).values()
    ]
    assert len(shard_sizes) == 3 and max(shard_sizes) < 1.05 * min(shard_sizes)
    non_skewed_assignments = {
        (row.text, row.shard)
        for row in sharded_rows
        if row.text != generate_text(0, 40)
    }
    assert len(non_skewed_assignments) == len(dict(non_skewed_assignments))


def test_splits_at_weighted_median_of_widest_dimension(spark, tmp_path):
    points = [
        (n, n * n % 101, n * 37 % 211 + n / 1000, f"{n:03}" * (1 + n % 7))
        for n in range(50)
    ]
    size_by_id = {point[0]: len(point[3]) + 1 for point in points}

    def get_axis_range(subset, axis):
        return max(p[axis] for p in subset) - min(p[axis] for p in subset)

    def partition_points(subset, n_shards):
        if n_shards == 1:
            return [{p[0] for p in subset}]
        axis = max(
            (1, 2),
            key=lambda axis: get_axis_range(subset, axis)
            / get_axis_range(points, axis),
        )
        subset = sorted(subset, key=lambda p: p[axis])
        weights = [size_by_id[p[0]] for p in subset]
        split_index = sum(
            2 * sum(weights[:n]) + w <= sum(weights) for n, w in enumerate(weights)
        )
        return partition_points(subset[:split_index], n_shards // 2) + partition_points(
            subset[split_index:], n_shards // 2
        )

    docs_df = spark.createDataFrame(points, "doc_id long, x int, y double, text string")
    sharded_df = assign_shards(
        docs_df, ["x", "y"], target_bytes=sum(size_by_id.values()) // 4 + 1
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_shards = [
        ds.dataset(tmp_path / "shards" / f"shard={n}").to_table() for n in range(4)
    ]
    assert [
        set(shard["doc_id"].to_pylist()) for shard in written_shards
    ] == partition_points(points, 4)


def test_handles_long_text_and_non_finite_coordinates(spark):
    rows = make_edge_case_rows()
    non_finite_value = when(col("doc_id") % 2 == 0, float("nan")).otherwise(
        float("inf")
    )
    docs_df = make_corpus(spark, rows).withColumn("n_chars", non_finite_value)
    assert set(
        group_by_shard(
            collect_and_check_results(
                assign_shards(docs_df, n_shards=2), rows, *ADDED_COLUMNS
            )
        )
    ) <= {0, 1}


def test_plan_has_no_nested_loop_or_cartesian_joins(spark):
    docs_df = make_corpus(spark, [(n, generate_text(n, 5)) for n in range(12)])
    plan = get_final_plan(assign_shards(docs_df, n_shards=4))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_empty_corpus_returns_no_rows(spark):
    assert not collect_and_check_results(
        assign_shards(make_corpus(spark, []), n_shards=2), [], *ADDED_COLUMNS
    )


def test_requires_target_bytes_or_n_shards(spark):
    with pytest.raises(ValueError, match="target_bytes or n_shards"):
        assign_shards(make_corpus(spark, []))
