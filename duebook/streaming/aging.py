"""Per-vendor aging, updated incrementally as invoices are created, corrected, paid and deleted."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from duebook.functions.dates import date_literal
from duebook.functions.invoices import aging_buckets, is_open
from duebook.plans.incremental import InvoiceTotals
from duebook.policy import NEXT_CLOSE
from duebook.schema import FACT_INVOICE, INVOICE_CHANGES
from duebook.sources.tables import read_table
from duebook.sources.workspace import resolve_output_dir
from duebook.streaming.runner import for_each_batch, read_stream


def live_aging(invoices: DataFrame, path: str, close: date) -> InvoiceTotals:
    """Build incremental totals of open exposure per vendor, aged as of the ``close`` date."""
    amount = col("amount_usd")
    buckets = aging_buckets(date_literal(close))
    bucket_amounts = {
        name: when(condition, amount) for name, condition in buckets.items()
    }
    return InvoiceTotals(
        invoices,
        path,
        group={"vendor_id": col("vendor_id")},
        amounts={"total_exposure_usd": amount, **bucket_amounts},
        counted=is_open(),
    )


def run_stream_invoice_aging(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    close: date = NEXT_CLOSE,
) -> DataFrame:
    """Update per-vendor aging as of the next close date from the invoice change log.

    Each close date has its own output table and checkpoint.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/live_aging_{close}"
    aging = live_aging(read_table(spark, data_dir, FACT_INVOICE), path, close)
    for_each_batch(
        read_stream(spark, data_dir, INVOICE_CHANGES), aging.apply, f"{path}_progress"
    )
    return aging.current()
