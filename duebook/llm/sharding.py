"""Corpus partitioning into shards of equal byte size, using a k-d tree over document metadata.

Documents are points weighted by size. Each tree node is split at the exact weighted median of its
widest dimension, so a shard holds documents with similar metadata. All nodes at a level are split
together using one distributed running total over the points; text is not shuffled until the end.

A node is identified by its first ``shard`` and its number of ``leaves``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    ceil,
    coalesce,
    col,
    count,
    crc32,
    get,
    lit,
    octet_length,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from duebook.llm.corpus import (
    DOCUMENT_KEY,
    read_corpus_table,
    restore_columns,
    stash_columns,
)
from duebook.operators.keyed import join_lookup
from duebook.operators.ordered import OrderedScan, RunningTotal, row_count
from duebook.sources.workspace import materialize, release

DIMENSIONS = ("lang", "source", "n_chars")
SHARDS = 8


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    target_bytes: int | None = None,
    n_shards: int | None = None,
    max_group_share: float = 0.2,
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus one), ``shard`` and ``slot`` (zero-based index in the shard).

    Pass either ``target_bytes`` per shard or ``n_shards``. Non-numeric dimensions are hashed; null
    and non-finite values sort first. Duplicate texts share a shard unless their combined size
    exceeds ``max_group_share`` of a shard, and each split is within half such a group of its
    target. Every row, including duplicates, gets its own slot in ``doc_id`` order. With fewer texts
    than shards, some shards stay empty.
    """
    if (target_bytes is None) == (n_shards is None):
        raise ValueError("give either target_bytes or n_shards")
    point = array(*(_coordinate(docs, name) for name in dimensions))
    df = stash_columns(docs, point=point).withColumn(
        "size", octet_length("text").cast("long") + 1
    )
    metadata = materialize(df.select(*DOCUMENT_KEY, "point", "size"))
    aggregations = count("*"), F.sum("size"), array(*_extents(len(dimensions)))
    n_rows, total_bytes, extents = metadata.agg(*aggregations).first()
    n_leaves = n_shards or math.ceil((total_bytes or 1) / target_bytes)

    is_oversized = F.sum("size") > max_group_share * (total_bytes or 0) / n_leaves
    duplicate_groups = materialize(
        metadata.groupBy("text_hash")
        .agg(
            F.min("point").alias("shared"),
            is_oversized.alias("is_heavy"),
            count("*").alias("n"),
        )
        .filter("n > 1")
    )
    df, metadata = (
        _init_root_node(frame, duplicate_groups, n_leaves) for frame in (df, metadata)
    )
    points = metadata.groupBy("shard", "leaves", "point", "text_hash", "tie").agg(
        F.sum("size").alias("size")
    )
    level_points = points
    for depth in range((n_leaves - 1).bit_length()):
        level_points = materialize(
            points.filter("leaves > 1"), superseding=[level_points]
        )
        splits = _weighted_medians(level_points, n_rows, extents)
        df, metadata, points = (
            _assign_child_nodes(frame, splits, depth)
            for frame in (df, metadata, level_points)
        )
    release(level_points)

    scan = OrderedScan(metadata, DOCUMENT_KEY, ["shard"], n_rows)
    df = scan.annotate(df, like=metadata, number=row_count())
    shard = col("shard").cast("int")
    return restore_columns(
        df, docs, size=col("size"), shard=shard, slot=col("number") - 1
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard."""
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _coordinate(docs: DataFrame, name: str) -> Column:
    value = col(name)
    if isinstance(docs.select(value).schema[0].dataType, NumericType):
        return when(F.abs(value.cast("double")) < math.inf, value.cast("double"))
    return when(value.isNotNull(), F.hash(value).cast("double"))


def _extents(n_dimensions: int) -> list[Column]:
    point = col("point")
    return [F.max(point[axis]) - F.min(point[axis]) for axis in range(n_dimensions)]


def _init_root_node(
    df: DataFrame, duplicate_groups: DataFrame, n_leaves: int
) -> DataFrame:
    """Assign all rows to the root. Duplicate texts share a point, with ``tie`` as the tiebreaker."""
    root_columns = {
        "point": coalesce("shared", "point"),
        "tie": when(col("is_heavy"), col("doc_id")),
        "shard": lit(0).cast("long"),
        "leaves": lit(n_leaves).cast("long"),
    }
    return join_lookup(df, duplicate_groups, ["text_hash"]).withColumns(root_columns)


def _axis_sort_key() -> Column:
    """Return the sort key that orders points along their node's ``axis``."""
    return struct(get("point", "axis").alias("coordinate"), "text_hash", "tie")


def _lower_leaf_count() -> Column:
    return ceil(col("leaves") / 2)


def _weighted_medians(
    points: DataFrame, max_rows: int, corpus_extents: Sequence[float | None]
) -> DataFrame:
    """Return each node's split ``axis`` and ``cut``, the largest sort key in its lower half.

    Dimension widths are normalized by the corpus extents. A node with an odd number of leaves is
    split in proportion to its children's leaf counts.
    """
    extents = zip(_extents(len(corpus_extents)), corpus_extents, strict=True)
    widths = array(
        *(
            coalesce(extent / (corpus_extent or 1.0), lit(0.0))
            for extent, corpus_extent in extents
        )
    )
    widest_axis = (array_position(widths, array_max(widths)) - 1).cast("int")
    nodes = materialize(
        points.groupBy("shard").agg(
            widest_axis.alias("axis"), F.sum("size").alias("bytes")
        )
    )
    keyed_points = join_lookup(points, nodes, ["shard"]).withColumn(
        "position", _axis_sort_key()
    )
    scan = OrderedScan(keyed_points, ["position"], ["shard"], max_rows)
    lower_bytes = col("bytes") * (_lower_leaf_count() / col("leaves"))
    return materialize(
        scan.annotate(keyed_points, through=RunningTotal(col("size")))
        .filter(col("through") - col("size") / 2 <= lower_bytes)
        .groupBy("shard", "axis")
        .agg(F.max("position").alias("cut")),
        superseding=[nodes],
    )


def _assign_child_nodes(df: DataFrame, splits: DataFrame, depth: int) -> DataFrame:
    """Assign each row to a child of its node. The root has a single split, so it needs no join."""
    if depth:
        df = join_lookup(df, splits, ["shard"])
    else:
        df = df.withColumns(
            {name: splits.select(name).scalar() for name in ("axis", "cut")}
        )
    is_upper = _axis_sort_key() > col("cut")
    lower_leaves = _lower_leaf_count()
    child_columns = {
        "shard": col("shard") + when(is_upper, lower_leaves).otherwise(0),
        "leaves": when(is_upper, col("leaves") - lower_leaves).otherwise(lower_leaves),
    }
    return df.withColumns(child_columns).drop("axis", "cut")


def shard_manifest(docs: DataFrame, n_shards: int = SHARDS) -> DataFrame:
    """Return each row's shard and slot, with a size and checksum that readers can verify.

    The sharding strategy (``law``) is ``bytes``, which defines no resharding target, so
    ``grown_shard`` is null. Null and empty text both have checksum 0.
    """
    checksummed_docs = docs.withColumn("text_crc32", crc32(coalesce("text", lit(""))))
    return assign_shards(checksummed_docs, n_shards=n_shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def run_sharding(
    spark: SparkSession, data_dir: str, n_shards: int = SHARDS
) -> DataFrame:
    """Assign all documents to shards of equal byte size, clustered by language, source and length."""
    return shard_manifest(read_corpus_table(spark, data_dir), n_shards)
