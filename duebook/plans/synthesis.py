"""Generate synthetic tables that resemble the stored ones, to test reports without real data.

Columns are split into blocks of related columns, and each block is shuffled independently using a
seed. Each block keeps its exact distribution, while a synthetic row combines the vendor of one real
invoice, the dates of a second and the perturbed amount of a third. This masks individual records
but is not a formal privacy guarantee: rare values still appear.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    conv,
    explode,
    lit,
    monotonically_increasing_id,
    shiftright,
    substring,
    xxhash64,
)

from duebook.operators.keyed import join_lookup, union_by_name
from duebook.operators.ordered import OrderedScan, RunningTotal
from duebook.operators.sized import repartition_by_size
from duebook.plans.loads import ConstraintViolation
from duebook.quality.stored import audit_tables
from duebook.schema import AMOUNT, DIM_VENDOR, FACT_INVOICE, FACT_SLO_LOG, Table
from duebook.session import run_concurrently
from duebook.sources.published import stage_and_publish
from duebook.sources.tables import conform_to_schema, read_tables_as_dict, read_table
from duebook.sources.workspace import materialize, resolve_output_dir, scratch_scope

# Per table: the stratification columns, and the column blocks to shuffle within each stratum.
_SYNTHESIS_SPECS = {
    DIM_VENDOR: (
        ["region", "platform"],
        [
            ["vendor_id"],
            ["category"],
            ["payment_terms_days", "is_discounting_eligible"],
        ],
    ),
    FACT_INVOICE: (
        ["status", "region", "platform"],
        [
            ["vendor_id"],
            ["invoice_date", "due_date", "paid_date"],
            ["amount_usd", "invoice_type"],
        ],
    ),
    FACT_SLO_LOG: (
        ["region", "approver_type"],
        [
            ["platform"],
            ["submitted_date", "approved_date", "days_to_approve", "slo_target_days"],
        ],
    ),
}
_AMOUNT_NOISE = 0.01
_ROWS_PER_PILE = 10_000
_SHUFFLE_GROUP_KEYS = ["band", "stratum"]


def synthesize(tables: Mapping[Table, DataFrame], seed: int) -> dict[Table, DataFrame]:
    """Generate vendors, invoices and approvals with the input row counts and new keys and names."""
    prefix = _find_unused_prefix(tables)
    shuffled = {
        table: _shuffle_column_blocks(df, table, seed, prefix)
        for table, df in tables.items()
    }
    vendors = materialize(shuffled[DIM_VENDOR])
    shuffled[DIM_VENDOR] = vendors.withColumn(
        "vendor_name", concat("new_key", lit(" Trading"))
    )

    noise = xxhash64(lit(seed), "new_key") / 2.0**63 * _AMOUNT_NOISE
    amount = coalesce((col("amount_usd") * (1 + noise)).try_cast(AMOUNT), "amount_usd")
    vendor_id_map = vendors.select("vendor_id", col("new_key").alias("new_vendor"))
    shuffled[FACT_INVOICE] = join_lookup(
        shuffled[FACT_INVOICE], vendor_id_map, ["vendor_id"]
    ).withColumns({"vendor_id": col("new_vendor"), "amount_usd": amount})
    return {
        table: conform_to_schema(df.withColumn(table.key, col("new_key")), table)
        for table, df in shuffled.items()
    }


def _find_unused_prefix(tables: Mapping[Table, DataFrame]) -> str:
    """Return a letter that no key or vendor name starts with.

    Only distinct first characters are collected, so the alphabet size bounds the collect.
    """
    text_dfs = [df.select(col(table.key).alias("text")) for table, df in tables.items()]
    text_dfs.append(tables[DIM_VENDOR].select(col("vendor_name").alias("text")))
    used = {
        row[0]
        for row in union_by_name(text_dfs)
        .select(substring("text", 1, 1))
        .distinct()
        .collect()
    }
    return next(c for c in map(chr, count(ord("A"))) if c.isalpha() and c not in used)


def _shuffle_column_blocks(
    rows: DataFrame, table: Table, seed: int, prefix: str
) -> DataFrame:
    """Shuffle each column block in a seeded order, then join the blocks on row number.

    Rows are ordered by stratum, then by a hash of the key. Hashes are uniformly distributed, so
    equal-width hash bands split any stratum into small buckets. Row numbers within each bucket are
    offset by the total size of the preceding buckets.
    """
    strata, blocks = _SYNTHESIS_SPECS[table]
    row_count, block = rows.count(), col("block")
    band_counts = rows.groupBy(*strata).agg(
        ceil(F.count("*") / _ROWS_PER_PILE).alias("bands")
    )
    band_counts = materialize(
        band_counts.withColumn("stratum", monotonically_increasing_id())
    )
    stratified = join_lookup(rows, band_counts, strata)

    def with_hash_band(df: DataFrame) -> DataFrame:
        band = shiftright(shiftright("draw", 32) * col("bands"), 32)
        key_hash = xxhash64(lit(seed), block, table.key)
        return df.withColumn("draw", key_hash).withColumn("band", band)

    exploded = with_hash_band(
        stratified.withColumn("block", explode(lit(list(range(len(blocks))))))
    )
    buckets = materialize(
        exploded.groupBy("block", *_SHUFFLE_GROUP_KEYS)
        .count()
        .join(band_counts, "stratum")
    )
    offsets = materialize(
        OrderedScan(buckets, [*strata, "band"], ["block"])
        .annotate(buckets, end=RunningTotal(col("count")))
        .select(
            "block", *_SHUFFLE_GROUP_KEYS, (col("end") - col("count")).alias("start")
        ),
        superseding=[buckets],
    )

    def shuffle_block(index: int, columns: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*_SHUFFLE_GROUP_KEYS).orderBy("draw", table.key)
        )
        return (
            repartition_by_size(
                with_hash_band(stratified.withColumn("block", lit(index))),
                _SHUFFLE_GROUP_KEYS,
                row_count,
            )
            .withColumn("place", row_number)
            .join(offsets.filter(block == index).drop("block"), _SHUFFLE_GROUP_KEYS)
            .select((col("start") + col("place")).alias("number"), *columns)
            .transform(repartition_by_size, ["number"], row_count)
        )

    shuffled_blocks = map(
        shuffle_block, count(), [["stratum", *blocks[0]], *blocks[1:]]
    )
    joined = reduce(lambda left, right: left.join(right, "number"), shuffled_blocks)
    new_key = concat(lit(prefix), conv(col("number").cast("string"), 10, 36))
    return join_lookup(joined, band_counts, ["stratum"]).select(
        new_key.alias("new_key"),
        *strata,
        *(name for columns in blocks for name in columns),
    )


def run_synthesize_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Publish synthetic tables to the ``synthetic`` data directory and return the invoices.

    The tables are published only if the staged files satisfy every constraint.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/synthetic"
    with scratch_scope(), stage_and_publish(spark, path) as staging_dir:
        synthetic = synthesize(
            read_tables_as_dict(spark, data_dir, *_SYNTHESIS_SPECS), seed
        )
        writes = [
            partial(synthetic[t].write.parquet, f"{staging_dir}/{t.name}.parquet")
            for t in synthetic
        ]
        run_concurrently(spark, writes)
        if finding := audit_tables(
            read_tables_as_dict(spark, staging_dir, *_SYNTHESIS_SPECS)
        ).first():
            raise ConstraintViolation(f"the invented books break a rule: {finding}")
    return read_table(spark, path, FACT_INVOICE)
