"""Alerts for early-payment discounts that are still available."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, datediff

from duebook.functions.changes import is_delete
from duebook.functions.numbers import apply_rate
from duebook.operators.keyed import join_lookup
from duebook.policy import DISCOUNT_DAYS, DISCOUNT_RATE
from duebook.schema import AMOUNT, DIM_VENDOR, INVOICE_CHANGES
from duebook.sources.tables import read_table
from duebook.sources.versioned import VersionedTable
from duebook.sources.workspace import materialize, resolve_output_dir, release
from duebook.streaming.runner import (
    process_available,
    deduplicate_stream,
    empty_batch_like,
    read_stream,
)


def filter_discount_period_approvals(
    changes: DataFrame, rate: Decimal, within_days: int
) -> DataFrame:
    """Return deduplicated changes that approve an invoice within its discount period."""
    pay_by_date = date_add("invoice_date", within_days)
    return (
        changes.filter(
            ~is_delete() & (col("status") == "Approved") & (col("amount_usd") > 0)
        )
        .select(
            "change_id",
            "invoice_id",
            "vendor_id",
            pay_by_date.alias("pay_by_date"),
            datediff(pay_by_date, col("changed_at").cast("date")).alias("days_left"),
            apply_rate("amount_usd", rate).cast(AMOUNT).alias("saving_usd"),
        )
        .filter(col("days_left") >= 0)
        .transform(deduplicate_stream, "change_id")
    )


def run_stream_discount_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rate: Decimal = DISCOUNT_RATE,
    within_days: int = DISCOUNT_DAYS,
) -> DataFrame:
    """Append an alert whenever an eligible vendor's invoice is approved within the discount period.

    Stateful deduplication drops redelivered changes, and each commit records its micro-batch id so
    that a replayed batch is not appended again. Every alert is therefore written exactly once.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/discount_alerts"
    table = VersionedTable(spark, path)
    vendors = read_table(spark, data_dir, DIM_VENDOR)
    eligible_vendors = vendors.filter("is_discounting_eligible").select("vendor_id")

    def append_alerts(batch: DataFrame, batch_id: int) -> None:
        # Streaming state is committed as the batch is consumed, so read it once, even on a replay.
        approved = materialize(batch)
        if not (head := table.head()) or head.note["batch"] < batch_id:
            alerts = join_lookup(approved, eligible_vendors, ["vendor_id"], "inner")
            table.write(alerts, onto=table.compacted(head), note={"batch": batch_id})
        release(approved)

    approvals = filter_discount_period_approvals(
        read_stream(spark, data_dir, INVOICE_CHANGES), rate, within_days
    )
    process_available(
        spark, approvals.writeStream.foreachBatch(append_alerts), f"{path}_progress"
    )
    return table.read() if table.head() else empty_batch_like(approvals)
