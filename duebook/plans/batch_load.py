"""Atomic inserts of invoice batches, with the same result as loading them sequentially."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, count_if, lit, struct, xxhash64

from duebook.operators.keyed import join_lookup, union_by_name
from duebook.plans.deliveries import FeedDelivery
from duebook.quality.validation import (
    get_accepted_rows,
    is_accepted,
    get_rejected_records,
    validate,
)
from duebook.schema import DIM_VENDOR, FACT_INVOICE, INVOICE_FEED, Table
from duebook.sources.tables import read_tables_as_dict, read_table
from duebook.sources.workspace import materialize, resolve_output_dir, scratch_scope


def load_atomic_batches(
    records_df: DataFrame, existing_tables: Mapping[Table, DataFrame], output_dir: str
) -> DataFrame:
    """Load each batch atomically and return a report with one row per batch.

    A batch commits if all of its records are valid and no earlier committed batch contains any of
    its invoice ids. A rejected batch reserves no ids, so a corrected resubmission can commit. All
    committed batches are written in a single table version, and invalid records go to
    ``invoice_batches_quarantine``. If the delivery is already loaded, its saved report is returned.
    """
    delivery = FeedDelivery(
        records_df, INVOICE_FEED, existing_tables, output_dir, name="invoice_batches"
    )
    if (saved_report_df := delivery.earlier_outcomes()) is not None:
        return saved_report_df
    with scratch_scope():
        validated_df = materialize(
            validate(
                records_df, INVOICE_FEED, existing_tables, unique_within=["batch_id"]
            )
        )
        invalid_batches_df = (
            validated_df.filter(~is_accepted()).select("batch_id").distinct()
        )
        candidates_df = join_lookup(
            validated_df, invalid_batches_df, ["batch_id"], "left_anti"
        )
        conflicting_batches_df = _find_conflicting_batches(
            candidates_df.select("batch_id", "key_value")
        )
        rejected_batches_df = materialize(
            union_by_name([invalid_batches_df, conflicting_batches_df])
        )
        committed_df = join_lookup(
            validated_df, rejected_batches_df, ["batch_id"], "left_anti"
        )
        report_df = delivery.save_outcomes(
            _build_batch_report(validated_df, committed_df)
        )
        delivery.commit(
            get_accepted_rows(committed_df), get_rejected_records(validated_df)
        )
    return report_df


def _build_batch_report(validated_df: DataFrame, committed_df: DataFrame) -> DataFrame:
    committed_keys_df = committed_df.select(
        "key_value", col("batch_id").alias("holder")
    )
    return (
        join_lookup(validated_df, committed_keys_df, ["key_value"])
        .groupBy("batch_id")
        .agg(
            count("*").alias("record_count"),
            count_if(~is_accepted()).alias("bad_count"),
            count_if(col("holder") < col("batch_id")).alias("conflict_count"),
        )
        .withColumn("committed", col("bad_count") + col("conflict_count") == 0)
    )


def _find_conflicting_batches(batch_keys_df: DataFrame) -> DataFrame:
    """Return the ids of batches that share a key with an earlier committed batch.

    A batch that is the earliest for all of its keys commits, and later batches sharing any of them
    are rejected. Each iteration removes the rejected batches, which lets more batches commit, until
    no conflicts remain. A chain of overlapping batches takes one iteration per two batches.
    """
    rejected_df = batch_keys_df.select("batch_id").limit(0)
    conflicts_df = materialize(
        join_lookup(
            batch_keys_df, _find_contested_keys(batch_keys_df), ["key_value"], "inner"
        )
    )
    while not conflicts_df.isEmpty():
        blocked_df = conflicts_df.filter(col("batch_id") != col("first"))
        unresolved_df = blocked_df.select(col("batch_id").alias("first")).distinct()
        newly_rejected_df = (
            join_lookup(blocked_df, unresolved_df, ["first"], "left_anti")
            .select("batch_id")
            .distinct()
        )
        rejected_df = materialize(
            rejected_df.union(newly_rejected_df), superseding=[rejected_df]
        )
        batch_keys_df = join_lookup(
            conflicts_df.drop("first"), rejected_df, ["batch_id"], "left_anti"
        )
        remaining_conflicts_df = join_lookup(
            batch_keys_df, _find_contested_keys(batch_keys_df), ["key_value"], "inner"
        )
        conflicts_df = materialize(remaining_conflicts_df, superseding=[conflicts_df])
    return rejected_df


def _find_contested_keys(batch_keys_df: DataFrame) -> DataFrame:
    """Return keys that appear in multiple batches, with the earliest batch id as ``first``.

    Keys shared by the same set of batches are deduplicated to one representative key.
    """
    checksums = [bit_xor(xxhash64(lit(seed), "batch_id")) for seed in (0, 1)]
    return (
        batch_keys_df.groupBy("key_value")
        .agg(
            F.min("batch_id").alias("first"),
            F.max("batch_id").alias("last"),
            struct(*checksums).alias("claimants"),
        )
        .filter(col("first") < col("last"))
        .groupBy("first", "claimants")
        .agg(F.min("key_value").alias("key_value"))
        .drop("claimants")
    )


def run_load_invoice_batches_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the invoice feed, committing or rejecting each batch atomically."""
    return load_atomic_batches(
        read_table(spark, data_dir, INVOICE_FEED),
        read_tables_as_dict(spark, data_dir, FACT_INVOICE, DIM_VENDOR),
        resolve_output_dir(spark, output_dir),
    )
