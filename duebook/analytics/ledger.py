"""Invoice-level running balances for vendor statements and audit sampling."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_function, coalesce, col, lit, pmod, when

from duebook.functions.invoices import is_paid
from duebook.functions.nulls import all_not_null
from duebook.functions.numbers import MONEY
from duebook.operators.keyed import duplicate_with_flag
from duebook.operators.ordered import OrderedScan, RunningTotal, row_count
from duebook.schema import FACT_INVOICE
from duebook.sources.tables import read_table

SAMPLING_INTERVAL = Decimal("100000.00")
SAMPLING_START = Decimal("50000.00")


def vendor_ledger(invoices: DataFrame) -> DataFrame:
    """Build each vendor's ledger of invoices and payments with a running balance.

    Entries are ordered by date, invoices before payments. A null payment date defaults to the
    invoice date. Rejected invoices and those with a null vendor, date or amount are excluded.
    """
    is_payment = col("is_payment")
    amount = col("amount_usd")
    entries = (
        invoices.filter(all_not_null("vendor_id", "invoice_date", "amount_usd"))
        .filter(col("status") != "Rejected")
        .transform(duplicate_with_flag, "is_payment")
        .filter(~is_payment | is_paid())
        .select(
            "invoice_id",
            when(is_payment, "payment").otherwise("invoice").alias("entry_type"),
            "vendor_id",
            coalesce(when(is_payment, col("paid_date")), "invoice_date").alias(
                "entry_date"
            ),
            when(is_payment, -amount).otherwise(amount).alias("entry_usd"),
        )
    )
    # This upper bound is cheap to compute: an unfiltered count reads no columns.
    max_entries = 2 * invoices.count()
    return (
        OrderedScan(
            entries,
            ["entry_date", "entry_type", "invoice_id"],
            ["vendor_id"],
            max_entries,
        )
        .annotate(
            entries,
            entry_number=row_count(),
            balance_usd=RunningTotal(col("entry_usd")),
        )
        .withColumn("balance_usd", col("balance_usd").cast(MONEY))
    )


def invoice_audit_sample(
    invoices: DataFrame,
    interval: Decimal = SAMPLING_INTERVAL,
    start: Decimal = SAMPLING_START,
) -> DataFrame:
    """Draw a deterministic, systematic monetary-unit sample of paid invoices.

    The cumulative amount, in invoice ID order, is sampled at ``start`` and then every ``interval``
    dollars. Selection is proportional to amount; invoices of ``interval`` or more are always drawn.
    """
    if not 0 < start <= interval:
        raise ValueError("the start must be above zero and at most the interval")

    def count_sample_points(upper_bound: Column) -> Column:
        return call_function("div", upper_bound + lit(interval - start), lit(interval))

    amount = col("amount_usd")
    cumulative = col("cumulative_usd")
    paid_invoices = invoices.filter(is_paid() & (amount > 0)).select(
        "invoice_id", "vendor_id", amount
    )
    return (
        OrderedScan(paid_invoices, ["invoice_id"])
        .annotate(paid_invoices, cumulative_usd=RunningTotal(amount))
        .withColumn("cumulative_usd", cumulative.cast(MONEY))
        .filter(pmod(cumulative - lit(start), lit(interval)) < amount)
        .withColumn(
            "hit_count",
            count_sample_points(cumulative) - count_sample_points(cumulative - amount),
        )
    )


def run_vendor_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's invoices and payments with a running balance."""
    return vendor_ledger(read_table(spark, data_dir, FACT_INVOICE))


def run_invoice_audit_sample(
    spark: SparkSession,
    data_dir: str,
    interval: Decimal = SAMPLING_INTERVAL,
    start: Decimal = SAMPLING_START,
) -> DataFrame:
    """Draw a deterministic, dollar-weighted audit sample of paid invoices."""
    return invoice_audit_sample(
        read_table(spark, data_dir, FACT_INVOICE), interval, start
    )
