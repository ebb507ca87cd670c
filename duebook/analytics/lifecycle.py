"""Invoice status history and status transitions, derived from the change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct

from duebook.functions.changes import CHANGE_ORDER, invoice_state, is_delete
from duebook.functions.dates import seconds_between
from duebook.functions.nulls import all_not_null
from duebook.functions.numbers import fraction
from duebook.operators.keyed import union_by_name
from duebook.operators.ordered import (
    NextValue,
    OrderedScan,
    PreviousValue,
    RunningTotal,
)
from duebook.schema import FACT_INVOICE, INVOICE_CHANGES
from duebook.sources.tables import read_table, read_tables
from duebook.sources.versioned import store
from duebook.sources.workspace import resolve_output_dir

_SECONDS_PER_HOUR = 3600


def state_changes(changes: DataFrame) -> tuple[DataFrame, OrderedScan]:
    """Return deduplicated changes with a non-null ``state``, plus the ``prior`` state and platform.

    Also returns the ``OrderedScan`` so that callers can reuse the per-invoice ordering.
    """
    states = changes.select(
        "invoice_id", *CHANGE_ORDER, "platform", invoice_state().alias("state")
    )
    states = states.filter(all_not_null("state"))
    scan = OrderedScan(states, CHANGE_ORDER, group=["invoice_id"])
    prior = PreviousValue(struct("state", "platform"))
    return scan.annotate(states.distinct(), prior=prior), scan


def invoice_status_history(invoices: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 status history with one row per invoice and validity period.

    ``valid_from`` is null for snapshot rows and ``valid_to`` is null for current rows. A delete
    closes a period without opening a new one. Most invoices have no changes and skip the sort.
    """
    versions = changes.select(
        "invoice_id", *CHANGE_ORDER, "status", is_delete().alias("deleted")
    )
    changed_ids = changes.select("invoice_id").distinct()
    snapshot = invoices.select("invoice_id", "status", lit(False).alias("deleted"))
    timeline = union_by_name(
        [snapshot.join(changed_ids, "invoice_id", "left_semi"), versions.distinct()]
    )

    scan = OrderedScan(versions, CHANGE_ORDER, group=["invoice_id"])
    state = struct("status", "deleted")
    transitions = scan.annotate(timeline, before=PreviousValue(state)).filter(
        ~col("before").eqNullSafe(state)
    )
    periods = scan.annotate(
        transitions,
        period_number=RunningTotal((~col("deleted")).cast("int")),
        valid_to=NextValue(col("changed_at")),
    )
    unchanged = snapshot.join(changed_ids, "invoice_id", "left_anti")
    return (
        union_by_name([periods, unchanged.withColumn("period_number", lit(1))])
        .filter(~col("deleted"))
        .select(
            "invoice_id",
            "period_number",
            "status",
            col("changed_at").alias("valid_from"),
            "valid_to",
            col("valid_to").isNull().alias("is_current"),
        )
    )


def status_transitions(changes: DataFrame) -> DataFrame:
    """Aggregate transition counts and wait times in hours by platform and state pair.

    Wait time is measured from the change that entered the state, and is attributed to that
    change's platform.
    """
    states, scan = state_changes(changes)
    state_entries = states.filter(~col("prior.state").eqNullSafe(col("state")))
    wait_seconds = seconds_between(col("left.changed_at"), col("changed_at"))
    group_keys = ["platform", "from_state", "to_state"]
    return (
        scan.annotate(
            state_entries, left=PreviousValue(struct("platform", "state", "changed_at"))
        )
        .filter(all_not_null("left"))
        .select(
            "left.platform",
            col("left.state").alias("from_state"),
            col("state").alias("to_state"),
            "invoice_id",
            wait_seconds.alias("wait"),
        )
        .groupBy(*group_keys)
        .agg(
            count("*").alias("transition_count"),
            count_distinct("invoice_id").alias("invoice_count"),
            fraction(F.sum("wait"), count("*") * _SECONDS_PER_HOUR).alias(
                "avg_wait_hours"
            ),
            fraction(F.max("wait"), lit(_SECONDS_PER_HOUR)).alias("max_wait_hours"),
        )
    )


def run_invoice_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the invoice status history with validity periods."""
    history = invoice_status_history(
        *read_tables(spark, data_dir, FACT_INVOICE, INVOICE_CHANGES)
    )
    return store(
        history, f"{resolve_output_dir(spark, output_dir)}/invoice_status_history"
    )


def run_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute invoice status transition counts and wait times per platform."""
    return status_transitions(read_table(spark, data_dir, INVOICE_CHANGES))
