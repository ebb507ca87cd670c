"""Merge updates into the stored tables.

The latest change for each key wins, regardless of arrival order or duplicate delivery.
"""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, regexp_replace, when

from duebook.functions.approvals import met_target
from duebook.functions.changes import CHANGE_ORDER, is_delete
from duebook.functions.dates import date_literal, month_number
from duebook.functions.nulls import all_not_null
from duebook.operators.keyed import keep_last_per_key, join_lookup, filter_by_keys
from duebook.schema import (
    DIM_VENDOR,
    FACT_INVOICE,
    FACT_SLO_LOG,
    INVOICE_CHANGES,
    VENDOR_CHANGES,
    Table,
)
from duebook.sources.merged import MergedTable
from duebook.sources.tables import (
    conform_to_schema,
    read_table,
    read_tables,
    write_table,
)
from duebook.sources.versioned import VersionedTable, store
from duebook.sources.workspace import materialize, resolve_output_dir

# Regional approval targets, in days, effective from the start of 2024.
REGIONAL_TARGETS = MappingProxyType({"APAC": 10, "AMER": 5})
REGIONAL_TARGETS_START = date(2024, 1, 1)


def apply_changes(
    target_df: DataFrame, latest_changes: DataFrame, table: Table
) -> DataFrame:
    """Apply upserts and deletes. ``latest_changes`` must have at most one change per key."""
    unchanged = target_df.join(latest_changes.select(table.key), table.key, "left_anti")
    return unchanged.unionByName(
        latest_changes.filter(~is_delete()).select(*table.columns)
    )


def merge_invoice_changes(
    invoices: DataFrame, changes: DataFrame, output_dir: str
) -> DataFrame:
    """Merge any batch of changes into the invoice table in ``output_dir`` and return the table.

    Each invoice's latest change is persisted there, including deletes as tombstones, so that a
    late-arriving older change cannot overwrite a newer one or restore a deleted invoice. The first
    run copies ``invoices``, partitioned by invoice month. Later runs update that copy: they scan
    only the key column to find the partitions with changed invoices, and rewrite only those.
    """
    spark = invoices.sparkSession
    key = FACT_INVOICE.key
    table = VersionedTable(spark, f"{output_dir}/{FACT_INVOICE.name}")
    log = MergedTable(
        spark, f"{output_dir}/deciding_invoice_changes", key, CHANGE_ORDER
    )
    head, base_version = table.head(), None
    if head and "deciding" in head.note:
        log_version = log.merge_onto(
            log.versions.version(head.note["deciding"]), changes
        )
        changed_keys = log.added_by(log_version).select(key)
        latest_changes = log.read(log_version, only=changed_keys)
        keys = table.read(head).select(key, col("_metadata.file_path").alias("file"))
        dirs_df = (
            filter_by_keys(keys, changed_keys)
            .select(regexp_replace("file", "[^/]*$", ""))
            .distinct()
        )
        affected_dirs = "".join(directory for (directory,) in dirs_df.collect())
        affected_parts = [part for part in head.parts if f"/{part}/" in affected_dirs]
        base_version = replace(
            head, parts=[part for part in head.parts if part not in affected_parts]
        )
        invoices = (
            table.read_parts(head, *affected_parts)
            if affected_parts
            else invoices.limit(0)
        )
    else:
        log_version = log.merge(changes)
        latest_changes = log.read(log_version)
    merged = conform_to_schema(
        apply_changes(invoices, latest_changes, FACT_INVOICE), FACT_INVOICE
    )
    month = month_number("invoice_date")
    metadata = {"deciding": log_version.number}
    return table.read(
        table.write(merged, onto=base_version, split_by=month, note=metadata)
    )


def merge_vendor_changes(
    vendors: DataFrame, changes: DataFrame, invoices: DataFrame, output_dir: str
) -> DataFrame:
    """Merge the full change log into the vendor table and return it with rejected-change counts.

    A change is rejected if it would delete a vendor that has invoices or leave one without a name.
    Rejected changes are written to ``refused_vendor_changes`` with their reason.
    """
    invoiced_vendors = (
        invoices.select("vendor_id").distinct().withColumn("has_invoices", lit(True))
    )
    reason = when(is_delete() & col("has_invoices"), "has_invoices").when(
        ~is_delete() & col("vendor_name").isNull(), "missing_name"
    )
    validated = join_lookup(changes.distinct(), invoiced_vendors, ["vendor_id"])
    validated = materialize(validated.select(*changes.columns, reason.alias("reason")))

    rejected = store(
        validated.filter(all_not_null("reason")), f"{output_dir}/refused_vendor_changes"
    )
    latest_changes = keep_last_per_key(
        validated.filter(~all_not_null("reason")), "vendor_id", CHANGE_ORDER
    )
    merged = write_table(
        apply_changes(vendors, latest_changes, DIM_VENDOR), output_dir, DIM_VENDOR
    )
    rejected_counts = rejected.groupBy("vendor_id").agg(
        count("*").alias("refused_count")
    )
    return merged.join(rejected_counts, "vendor_id", "left").fillna(
        {"refused_count": 0}
    )


def apply_regional_targets(
    slo_log: DataFrame, targets: Mapping[str, int], start: date
) -> DataFrame:
    """Apply regional SLO targets from ``start``; ``flipped`` marks rows whose result changed."""
    in_effect = col("submitted_date") >= date_literal(start)
    overrides = [
        when(in_effect & (col("region") == region), days)
        for region, days in targets.items()
    ]
    target = coalesce(*overrides, "slo_target_days")
    slo_met = met_target(target=target)
    return slo_log.withColumns(
        {
            "slo_target_days": target,
            "slo_met": slo_met,
            "flipped": slo_met != met_target(),
        }
    )


def run_merge_invoice_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change log into the invoice table. Runs sharing ``output_dir`` are incremental."""
    invoices, changes = read_tables(spark, data_dir, FACT_INVOICE, INVOICE_CHANGES)
    return merge_invoice_changes(
        invoices, changes, resolve_output_dir(spark, output_dir)
    )


def run_merge_vendor_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the vendor change log into the vendor table, preserving referential integrity."""
    tables = read_tables(spark, data_dir, DIM_VENDOR, VENDOR_CHANGES, FACT_INVOICE)
    return merge_vendor_changes(*tables, resolve_output_dir(spark, output_dir))


def run_retarget_slo_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    targets: Mapping[str, int] = REGIONAL_TARGETS,
    start: date = REGIONAL_TARGETS_START,
) -> DataFrame:
    """Write the SLO log with new regional targets and flag rows whose compliance changed."""
    updated = apply_regional_targets(
        read_table(spark, data_dir, FACT_SLO_LOG), targets, start
    )
    write_table(updated, resolve_output_dir(spark, output_dir), FACT_SLO_LOG)
    return updated.select("process_id", "slo_target_days", "slo_met", "flipped")
