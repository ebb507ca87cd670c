"""Replay the vendor and invoice change logs in order, enforcing constraints as a database would.

Most outcomes come from time-ordered scans: whether a vendor or invoice exists at a point in time
follows from the last change that determined its existence. Vendor deletes are the only circular
dependency. A delete is rejected if invoices reference the vendor, but those invoices could only be
written if no earlier delete succeeded. This is resolved by fixed-point iteration: estimate which
deletes are rejected, derive all other outcomes, and update the estimate until it converges. Each
iteration corrects at least the earliest wrong estimate. Iterations read only the changes that can
affect a delete; the full logs are evaluated once, at the end.
"""

import operator
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from duebook.functions.changes import CHANGE_ORDER, is_delete, is_insert
from duebook.functions.nulls import all_not_null
from duebook.operators.keyed import keep_last_per_key, join_lookup, union_by_name
from duebook.operators.ordered import OrderedScan, PreviousValue, RunningTotal
from duebook.operators.sieve import BloomFilter
from duebook.plans.merges import apply_changes
from duebook.quality.records import value_rule_violations
from duebook.schema import CHANGE_LOGS, DIM_VENDOR, FACT_INVOICE, Table
from duebook.session import run_concurrently
from duebook.sources.published import stage_and_publish
from duebook.sources.tables import read_tables_as_dict, read_table
from duebook.sources.workspace import (
    materialize,
    resolve_output_dir,
    release,
    scratch_scope,
)

APPLIED = "applied"
_REPLAY_ORDER = ["changed_at", "is_invoice", "change_id"]
_CHANGE_KEY = ["is_invoice", "change_id"]

Tables = Mapping[Table, DataFrame]


def evaluate_changes(existing_tables: Tables, change_logs: Tables) -> DataFrame:
    """Return the ``outcome`` of each distinct change to the vendor and invoice tables.

    Changes are ordered by time, then vendors before invoices, then id. The outcome is the first
    match among ``duplicate_key``, ``no_row``, ``invalid`` and ``foreign_key``, or else ``applied``.
    """
    events = _events(existing_tables, change_logs)
    event_count = events.count()
    vendor_scan = OrderedScan(events, _REPLAY_ORDER, ["vendor_id"], event_count)
    key_scan = OrderedScan(
        events, CHANGE_ORDER, ["is_invoice", "key_value"], event_count
    )
    dependencies = _filter_delete_dependencies(events)
    deletes = dependencies.filter(_is_vendor_delete())
    estimate = deletes.withColumn("is_named", col("stored_invoices") > 0)
    while True:
        evaluated = materialize(
            _evaluate_outcomes(dependencies, estimate, vendor_scan, key_scan),
            superseding=[estimate],
        )
        estimate = _check_delete_references(evaluated, vendor_scan, key_scan)
        release(evaluated)
        if estimate.filter(col("is_named") != col("guessed")).isEmpty():
            break
    table_name = when(col("is_invoice"), FACT_INVOICE.name).otherwise(DIM_VENDOR.name)
    outcomes = _evaluate_outcomes(events, estimate, vendor_scan, key_scan).select(
        table_name.alias("table_name"), "change_id", "key_value", "outcome"
    )
    return materialize(outcomes, superseding=[events, dependencies, estimate])


def write_replay_results(
    existing_tables: Tables, change_logs: Tables, outcomes: DataFrame, output_dir: str
) -> None:
    """Write both tables with the applied changes merged in, plus each log's unapplied changes.

    Bloom filters limit the joins to changes that may be unapplied and rows that may have changed.
    """
    is_applied = col("outcome") == APPLIED

    @scratch_scope()
    def write_results(table: Table) -> None:
        change_log = change_logs[table]
        target_df = existing_tables[table]
        table_outcomes = outcomes.filter(col("table_name") == table.name).select(
            "change_id", "outcome"
        )
        unapplied_bloom = BloomFilter(
            table_outcomes.filter(~is_applied).select("change_id")
        )
        evaluated = materialize(
            join_lookup(
                *map(unapplied_bloom.candidates, (change_log, table_outcomes)),
                ["change_id"],
            )
        )
        applied = union_by_name(
            [unapplied_bloom.others(change_log), evaluated.filter(is_applied)]
        )
        applied = applied.select("op", *CHANGE_ORDER, *table.columns)
        key_bloom = BloomFilter(change_log.select(table.key))
        latest_changes = keep_last_per_key(applied, table.key, CHANGE_ORDER)
        replayed = [
            key_bloom.others(target_df),
            apply_changes(key_bloom.candidates(target_df), latest_changes, table),
        ]
        union_by_name(replayed).write.parquet(f"{output_dir}/{table.name}.parquet")
        unapplied = evaluated.filter(~is_applied).distinct()
        unapplied.write.parquet(
            f"{output_dir}/{CHANGE_LOGS[table].name}_unapplied.parquet"
        )

    run_concurrently(
        outcomes.sparkSession, [partial(write_results, table) for table in change_logs]
    )


def _events(existing_tables: Tables, change_logs: Tables) -> DataFrame:
    """Deduplicate the changes and enrich them with the existing vendor and invoice state."""

    def normalize_changes(table: Table) -> DataFrame:
        has_violation = reduce(operator.or_, value_rule_violations(table).values())
        return change_logs[table].select(
            lit(table == FACT_INVOICE).alias("is_invoice"),
            *CHANGE_ORDER,
            "op",
            col(table.key).alias("key_value"),
            "vendor_id",
            (~is_delete() & coalesce(has_violation, lit(False))).alias("is_invalid"),
        )

    invoices = existing_tables[FACT_INVOICE]
    vendors = existing_tables[DIM_VENDOR].select(
        "vendor_id", lit(True).alias("vendor_stored")
    )
    vendor_state = (
        union_by_name([vendors, invoices.select("vendor_id", "invoice_id")])
        .groupBy("vendor_id")
        .agg(
            F.max("vendor_stored").alias("vendor_stored"),
            count("invoice_id").alias("stored_invoices"),
        )
    )
    invoice_state = invoices.select(
        col("invoice_id").alias("key_value"), struct("vendor_id").alias("stored_row")
    )
    changes = union_by_name(map(normalize_changes, change_logs))
    key_bloom = BloomFilter(changes.select("key_value"))
    events = join_lookup(changes.distinct(), vendor_state, ["vendor_id"])
    events = join_lookup(events, key_bloom.candidates(invoice_state), ["key_value"])
    events = events.fillna({"vendor_stored": False, "stored_invoices": 0})
    return materialize(events, superseding=[key_bloom.words])


def _is_vendor_delete() -> Column:
    return ~col("is_invoice") & is_delete()


def _filter_delete_dependencies(events: DataFrame) -> DataFrame:
    """Keep all vendor changes, plus all changes to any invoice that can affect a vendor delete.

    A vendor with more existing invoices than there are changes to them is always referenced, so
    its deletes need no iteration. Bloom filter false positives do not affect any outcome.
    """
    invoice_events = events.filter("is_invoice")
    original_vendor = col("stored_row.vendor_id")
    change_counts = invoice_events.groupBy(original_vendor.alias("vendor_id")).count()
    unresolved_vendors = materialize(
        join_lookup(events.filter(_is_vendor_delete()), change_counts, ["vendor_id"])
        .filter(col("stored_invoices") <= zeroifnull("count"))
        .select("vendor_id")
    )
    vendor_bloom = BloomFilter(unresolved_vendors)
    vendor_ids = array(original_vendor, when(~is_delete(), col("vendor_id")))
    vendor_refs = invoice_events.select(
        "key_value", explode(vendor_ids).alias("vendor_id")
    )
    key_bloom = BloomFilter(vendor_bloom.candidates(vendor_refs).select("key_value"))
    dependencies = union_by_name(
        [events.filter(~col("is_invoice")), key_bloom.candidates(invoice_events)]
    )
    return materialize(
        dependencies,
        superseding=[unresolved_vendors, vendor_bloom.words, key_bloom.words],
    )


def _evaluate_outcomes(
    events: DataFrame,
    estimate: DataFrame,
    vendor_scan: OrderedScan,
    key_scan: OrderedScan,
) -> DataFrame:
    """Derive all outcomes, assuming ``estimate.is_named`` flags deletes of referenced vendors."""
    estimate = estimate.select(*_CHANGE_KEY, "is_named")
    deletes = join_lookup(events.filter(_is_vendor_delete()), estimate, _CHANGE_KEY)
    events = union_by_name([deletes, events.filter(~_is_vendor_delete())])
    is_invoice = col("is_invoice")
    is_invalid = col("is_invalid")

    def exists_after(is_ignored: Column) -> Column:
        """Return true after a valid insert (even a duplicate), false after a delete, else null."""
        return when(
            ~is_invalid & ~is_ignored & (is_insert() | is_delete()), is_insert()
        )

    is_referenced = coalesce("is_named", lit(False))
    events = vendor_scan.annotate(
        events, vendor=PreviousValue(exists_after(is_invoice | is_referenced))
    )
    vendor_exists = coalesce("vendor", "vendor_stored")
    is_orphan = is_invoice & ~is_delete() & all_not_null("vendor_id") & ~vendor_exists
    events = key_scan.annotate(events, row=PreviousValue(exists_after(is_orphan)))
    row_exists = when(
        is_invoice, coalesce("row", all_not_null("stored_row"))
    ).otherwise(vendor_exists)
    outcome = (
        when(is_insert() & row_exists, "duplicate_key")
        .when(~is_insert() & ~row_exists, "no_row")
        .when(is_invalid, "invalid")
        .when(is_orphan | is_referenced, "foreign_key")
        .otherwise(APPLIED)
    )
    return events.withColumn("outcome", outcome).drop("vendor", "row")


def _check_delete_references(
    evaluated: DataFrame, vendor_scan: OrderedScan, key_scan: OrderedScan
) -> DataFrame:
    """Recompute whether invoices reference the vendor at the time of each vendor delete.

    ``is_named`` holds the new result and ``guessed`` holds the previous estimate.
    """
    applied = evaluated.filter(col("is_invoice") & (col("outcome") == APPLIED))
    new_vendor = when(~is_delete(), col("vendor_id")).alias("vendor_id")
    old_vendor = coalesce("before", "stored_row").vendor_id.alias("vendor_id")
    deltas = array(struct(new_vendor, lit(1)), struct(old_vendor, lit(-1)))
    ref_changes = (
        key_scan.annotate(applied, before=PreviousValue(struct(new_vendor)))
        .filter(~new_vendor.eqNullSafe(old_vendor))
        .select(*_REPLAY_ORDER, inline(deltas).alias("vendor_id", "step"))
    )
    deletes = evaluated.filter(all_not_null("is_named")).select(
        *_REPLAY_ORDER, "vendor_id", "stored_invoices", col("is_named").alias("guessed")
    )
    ref_changes = join_lookup(
        ref_changes, deletes.select("vendor_id").distinct(), ["vendor_id"], "left_semi"
    )
    timeline = materialize(union_by_name([ref_changes, deletes]))
    checked_deletes = (
        vendor_scan.annotate(timeline, gained=RunningTotal(zeroifnull("step")))
        .filter(all_not_null("guessed"))
        .withColumn("is_named", col("stored_invoices") + col("gained") > 0)
    )
    return materialize(checked_deletes, superseding=[timeline])


def read_change_logs(spark: SparkSession, data_dir: str) -> Tables:
    return {
        table: read_table(spark, data_dir, log) for table, log in CHANGE_LOGS.items()
    }


def run_replay_constrained_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay vendor and invoice changes in order, rejecting constraint violations as they occur.

    Both tables and the unapplied changes are published atomically as data directory ``replayed``.
    """
    existing_tables = read_tables_as_dict(spark, data_dir, *CHANGE_LOGS)
    change_logs = read_change_logs(spark, data_dir)
    outcomes = evaluate_changes(existing_tables, change_logs)
    with stage_and_publish(
        spark, f"{resolve_output_dir(spark, output_dir)}/replayed"
    ) as staging_dir:
        write_replay_results(existing_tables, change_logs, outcomes, staging_dir)
    return outcomes
