"""Shuffles whose partition count scales with the row count, keeping per-task memory constant.

Spark sizes tasks by compressed bytes. Narrow rows compress so well that a single task can receive
millions of groups, all of which end up in its aggregation hash table.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, when, xxhash64, zeroifnull

ROWS_PER_TASK = 400_000
_SAMPLES_PER_TASK = 100


def repartition_by_size(
    rows: DataFrame, keys: Sequence[str], row_count: float
) -> DataFrame:
    """Hash-partition by ``keys``, sized for about ``row_count`` rows. Keys must not be skewed."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(parallelism, math.ceil(row_count / ROWS_PER_TASK)), *keys
    )


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``rows.groupBy(*keys).agg(*aggregates)`` for keys that are nearly unique.

    Map-side aggregation saves little at this cardinality, so it is used only for hot keys. A
    sampling pass detects those and sizes the shuffle, which affects the tasks but never the result.
    """
    fraction = _SAMPLES_PER_TASK / ROWS_PER_TASK
    key_hash = xxhash64(*keys)
    # A key is hot if it would fill over half a task, so at most two per task are collected.
    hash_if_hot = when(col("count") > _SAMPLES_PER_TASK / 2, col("key"))
    sample_count, hot_hashes = (
        rows.select(*keys)
        .sample(fraction=fraction, seed=0)
        .groupBy(key_hash.alias("key"))
        .count()
        .agg(zeroifnull(F.sum("count")), collect_list(hash_if_hot))
        .first()
    )
    is_hot = key_hash.isin(hot_hashes)
    non_skewed_df = (
        repartition_by_size(rows.filter(~is_hot), keys, sample_count / fraction)
        .groupBy(*keys)
        .agg(*aggregates)
    )
    return (
        non_skewed_df.union(rows.filter(is_hot).groupBy(*keys).agg(*aggregates))
        if hot_hashes
        else non_skewed_df
    )
