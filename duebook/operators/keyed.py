"""Key-based join, filter and deduplication operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    max_by,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from duebook.operators.bounded import collect_at_most
from duebook.session import get_shuffle_partitions, is_skew_join_enabled

# Caps both the number of salted keys and the salts per key, which bounds lookup row replication.
MAX_SALTS = 2048
# Beyond this many keys, a pushed-down filter would match most pages of a file anyway.
_MAX_PUSHED_KEYS = 1000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, preserving the left column order."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with one row per key.

    Spark broadcasts the table if it is small enough, and otherwise shuffles both sides and splits
    skewed partitions. It cannot split them when an adjacent aggregate reuses the join's shuffle,
    which null-safe join keys prevent. Two lookups on the same keys can still share a shuffle, so
    materialize the result of the first before using it in the second.

    If skew join optimization is disabled, hot keys are detected in an extra pass and salted.
    """
    if is_skew_join_enabled(rows.sparkSession):
        return null_safe_join(rows, table, keys, how)
    num_salts = min(get_shuffle_partitions(rows.sparkSession), MAX_SALTS)
    key_hash = xxhash64(*(col(key).try_cast(rows.schema[key].dataType) for key in keys))
    hot_hashes = (
        rows.select(key_hash.alias("key"))
        .freqItems(["key"], support=1 / num_salts)
        .first()[0]
    )
    salts_per_key = when(key_hash.isin(hot_hashes), num_salts).otherwise(1)
    salted_df = rows.withColumn("_salt", spark_partition_id() % salts_per_key)
    replicated_df = table.withColumn(
        "_salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return null_safe_join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key appears in the single-column DataFrame ``keys``.

    A small key set is pushed down as a filter, so the scan skips most of a file sorted by that key.
    Larger sets use a semi join on a struct, so that nulls match and no lookup reuses the shuffle.
    """
    (key_field,) = keys.schema
    key_col = col(key_field.name)
    collected_keys = collect_at_most(
        keys.select(key_col.cast("string")), _MAX_PUSHED_KEYS
    )
    if collected_keys is None:
        distinct_keys_df = keys.distinct().select(struct(key_col).alias("_wanted"))
        return rows.join(
            distinct_keys_df, struct(key_col) == col("_wanted"), "left_semi"
        )
    values = {value for (value,) in collected_keys}
    non_null_values = list(values - {None})
    if key_field.dataType != StringType():
        non_null_values = [
            lit(value).cast(key_field.dataType) for value in non_null_values
        ]
    return rows.filter(
        key_col.isin(non_null_values) | (key_col.isNull() & lit(None in values))
    )


def keep_last_per_key(
    rows: DataFrame, key: str, order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the last row in ``order``. Uses map-side aggregation."""
    value_columns = [name for name in rows.columns if name != key]
    last_row = max_by(struct(*value_columns), struct(*order)).alias("_last")
    return rows.groupBy(key).agg(last_row).select(key, "_last.*").select(*rows.columns)


def duplicate_with_flag(rows: DataFrame, flag: str) -> DataFrame:
    """Emit each row twice, with ``flag`` false and true, to avoid scanning the input twice."""
    return rows.withColumn(flag, explode(lit([False, True])))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
