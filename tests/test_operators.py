"""Test the generic operators against brute-force references on skewed data."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when, xxhash64

from duebook.operators.bounded import collect_at_most, create_small_dataframe
from duebook.operators.components import connected_components
from duebook.operators.keyed import keep_last_per_key, join_lookup, null_safe_join
from duebook.operators.ordered import (
    NextValue,
    OrderedScan,
    PreviousValue,
    RunningTotal,
    row_count,
    with_rank,
)
from duebook.operators.series import fill_gaps
from tests.support import (
    format_rows,
    assert_same_rows,
    get_final_plan,
    override_spark_conf,
    collect_tuples,
)

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.mark.parametrize(
    "groups",
    [
        ["hot"] * 20 + [None] * 15 + list("abcdefghijklmnopqrst"),
        [*map(str, range(300))],
        ["one"],
    ],
    ids=["hot groups", "small groups", "single group"],
)
def test_ordered_scan_matches_sequential_reference(spark, groups):
    rng = random.Random(1)
    timestamps = [
        None,
        *(datetime(2024, 9, 8) + timedelta(microseconds=n) for n in range(3)),
    ]
    rows = [
        (
            rng.choice(groups),
            rng.choice(timestamps),
            f'"𝔸\\{number}',
            rng.randint(-9, 9),
            number if rng.random() < 0.02 else None,
        )
        for number in range(3000)
    ]
    rows_by_group = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[1] or datetime.min, row[2])):
        rows_by_group[row[0]].append(row)
    expected = []
    for group_rows in rows_by_group.values():
        non_nulls = [
            (i, row[4]) for i, row in enumerate(group_rows) if row[4] is not None
        ]
        running_total = 0
        for position, row in enumerate(group_rows):
            running_total += row[3]
            prev_value = next(
                (value for i, value in reversed(non_nulls) if i < position), None
            )
            next_value = next((value for i, value in non_nulls if i > position), None)
            expected.append((*row, position + 1, running_total, prev_value, next_value))

    df = create_small_dataframe(
        spark, rows, "g string, at timestamp_ntz, id string, n long, mark long"
    )
    scanned = OrderedScan(df, ["at", "id"], group=["g"]).annotate(
        df,
        place=row_count(),
        running=RunningTotal(col("n")),
        before=PreviousValue(col("mark")),
        after=NextValue(col("mark")),
    )
    assert_same_rows(collect_tuples(scanned), expected)


def test_ordered_scan_splits_skewed_group_across_partitions(spark):
    group_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(60_000).withColumn("g", group_key)
    with override_spark_conf(spark, FORCE_SHUFFLE_CONF):
        scanned = OrderedScan(df, ["id"], group=["g"]).annotate(df, place=row_count())
        by_partition = scanned.withColumn("task", spark_partition_id()).groupBy("task")
        partitions = by_partition.agg(
            count("*").alias("rows"), F.max("place").alias("last")
        ).collect()
    assert max(partition.last for partition in partitions) == 20_000
    assert max(partition.rows for partition in partitions) < 4_000


def test_ordered_scan_does_not_split_small_groups(spark):
    df = spark.range(20_000).withColumn("g", col("id") % 5_000)
    assert OrderedScan(df, ["id"], group=["g"]).cut_count == 0


def test_rank_is_descending_with_ties_and_nulls_last(spark):
    rng = random.Random(2)
    values = [rng.choice((None, 7, 7, rng.randint(-200, 200))) for _ in range(800)]
    non_nulls = [value for value in values if value is not None]
    expected = [
        (v, 1 + sum(v is None or other > v for other in non_nulls)) for v in values
    ]
    ranked = with_rank(
        create_small_dataframe(spark, zip(values), "v long"), "v", "rank"
    )
    assert_same_rows(collect_tuples(ranked), expected)


def test_join_lookup_on_aggregate_uses_aqe_skew_join(spark):
    join_key = when(col("id") % 3 != 0, col("id"))
    df = spark.range(60_000, numPartitions=8).select(
        join_key.alias("k"), xxhash64("id").alias("v")
    )
    with override_spark_conf(spark, FORCE_SHUFFLE_CONF):
        joined = join_lookup(df, df.groupBy("k").count(), ["k"])
        summary = joined.agg(F.max("count"), F.max("v"))
        assert "skew=true" in get_final_plan(summary)
    assert summary.collect()[0][0] == 20_000


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_lookup_salts_hot_keys_when_aqe_is_disabled(spark, how):
    row_id = col("id")
    join_key = when(row_id % 3 == 1, -2).when(row_id % 3 == 2, row_id).alias("k")
    df = spark.range(30_000, numPartitions=16).select(row_id, join_key)
    int_keys = df.select(col("k").cast("int")).distinct()
    lookup = int_keys.filter("k IS NULL OR k % 4 = 0 OR k = -2").withColumn("v", lit(1))
    expected = collect_tuples(null_safe_join(df, lookup, ["k"], how))
    with override_spark_conf(
        spark, FORCE_SHUFFLE_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined = collect_tuples(
            join_lookup(df, lookup, ["k"], how).withColumn("task", spark_partition_id())
        )
    assert_same_rows([row[:-1] for row in joined], expected)
    assert max(Counter(row[-1] for row in joined).values()) < 3_000


def test_keep_last_per_key_preserves_nulls(spark):
    rows = [
        ("a", None, "stored"),
        ("a", 2, None),
        ("a", 1, "old"),
        ("b", None, "stored"),
    ]
    latest = keep_last_per_key(
        create_small_dataframe(spark, rows, "k string, at int, v string"), "k", ["at"]
    )
    assert format_rows(latest.orderBy("k")) == ["a 2 -", "b - stored"]


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = list(zip(chain, chain[1:])) + [(n, n + 1) for n in range(300, 599)]
    edges += [(999, n) for n in range(600, 999)] + [
        (1000, 1000),
        (1002, 1001),
        (1001, 1002),
    ]
    node_ranges = [(0, 300), (300, 600), (600, 1000), (1001, 1003)]
    expected = [
        (node, start) for start, end in node_ranges for node in range(start + 1, end)
    ]
    components = connected_components(
        create_small_dataframe(spark, edges, "a long, b long")
    )
    assert_same_rows(collect_tuples(components), expected)


def test_gaps_are_filled_within_each_group(spark):
    rows = [
        (None, date(2023, 10, 1), 1),
        (None, date(2024, 4, 1), 2),
        ("b", date(2024, 7, 1), 3),
    ]
    series = create_small_dataframe(spark, rows, "g string, q date, n long")
    filled = fill_gaps(
        series, "q", step="quarter", group=["g"], until=date(2024, 9, 30)
    )
    assert format_rows(filled.orderBy("g", "q")) == [
        "- 2023-10-01 1",
        "- 2024-01-01 0",
        "- 2024-04-01 2",
        "- 2024-07-01 0",
        "b 2024-07-01 3",
    ]


def test_collect_at_most_returns_none_only_above_limit(spark):
    assert len(collect_at_most(spark.range(5), 5)) == 5
    assert collect_at_most(spark.range(6), 5) is None
