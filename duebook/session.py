"""Spark session setup tuned for these jobs. The jobs also work with any other session."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Above this partition count Spark averages shuffle block sizes, which hides skew, unless
# accurateBlockSkewedFactor is set to record the sizes of large blocks accurately.
_EXACTLY_SIZED_PARTITIONS = 2000

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Use a shuffled hash join when dimension partitions are small, to avoid sorting the fact table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Loops and micro-batches repeat their plans; the default cache size would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # A table partitioned by month has too few directories to justify a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("duebook").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def is_skew_join_enabled(spark: SparkSession) -> bool:
    """Return whether AQE can detect and split skewed join partitions in this session."""
    conf_keys = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    enabled = all(spark.conf.get(key).lower() == "true" for key in conf_keys)
    tracks_large_blocks = (
        float(spark.conf.get("spark.shuffle.accurateBlockSkewedFactor", "0")) > 0
    )
    return enabled and (
        tracks_large_blocks
        or get_shuffle_partitions(spark) <= _EXACTLY_SIZED_PARTITIONS
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle.

    Every action runs to completion even if another fails; the first failure is then raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
