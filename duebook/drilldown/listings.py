"""Invoice-level listings underlying the report figures."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from duebook.functions.dates import as_of_date
from duebook.functions.invoices import (
    aging_buckets,
    days_granted,
    is_exception,
    is_open,
    is_paid,
    is_stalled,
    paid_early,
)
from duebook.functions.nulls import all_not_null
from duebook.operators.keyed import join_lookup
from duebook.operators.ordered import OrderedScan, row_count
from duebook.policy import LAST_CLOSE
from duebook.schema import DIM_VENDOR, FACT_INVOICE
from duebook.sources.tables import read_table, read_tables

LISTING_COLUMNS = (
    "invoice_id",
    "vendor_id",
    "status",
    "due_date",
    "paid_date",
    "amount_usd",
)


def _list_invoices(spark: SparkSession, data_dir: str, condition: Column) -> DataFrame:
    return (
        read_table(spark, data_dir, FACT_INVOICE)
        .filter(condition)
        .select(*LISTING_COLUMNS)
    )


def run_paid_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List paid invoices, which count as spend."""
    return _list_invoices(spark, data_dir, is_paid())


def run_open_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List open invoices, which count as exposure."""
    return _list_invoices(spark, data_dir, is_open())


def run_exception_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List disputed and rejected invoices."""
    return _list_invoices(spark, data_dir, is_exception())


def run_dated_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invoices with a non-null payment date, regardless of status."""
    return _list_invoices(spark, data_dir, all_not_null("paid_date"))


def run_early_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invoices paid before their due date."""
    return _list_invoices(spark, data_dir, is_paid() & paid_early())


def run_stalled_invoices(
    spark: SparkSession, data_dir: str, as_of: date | None = LAST_CLOSE
) -> DataFrame:
    """List invoices that are past due and still pending."""
    return _list_invoices(spark, data_dir, is_stalled(as_of_date(as_of)))


def run_aging_bucket_invoices(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = LAST_CLOSE,
    bucket: str = "aged_31_60",
) -> DataFrame:
    """List open invoices in the given aging bucket."""
    return _list_invoices(
        spark, data_dir, is_open() & aging_buckets(as_of_date(as_of))[bucket]
    )


def run_open_invoices_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """List open invoices with row numbers, ordered by amount descending with nulls last."""
    open_invoices = run_open_invoices(spark, data_dir)
    amount = col("amount_usd")
    scan = OrderedScan(open_invoices, [amount.isNull(), -amount, "invoice_id"])
    return scan.annotate(open_invoices, size_position=row_count()).orderBy(
        "size_position"
    )


def run_invoice_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all invoices in the purchase register schema."""
    return read_table(spark, data_dir, FACT_INVOICE).select(
        "invoice_id",
        col("vendor_id").alias("account"),
        col("invoice_date").alias("booked_on"),
        days_granted().alias("credit_days"),
        col("amount_usd").alias("gross_usd"),
    )


def run_invoices_with_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invoices with a matching vendor, enriched with the vendor's name and region."""
    invoices, vendors = read_tables(spark, data_dir, FACT_INVOICE, DIM_VENDOR)
    invoice_facts = invoices.select("invoice_id", "vendor_id", "amount_usd", "region")
    vendor_lookup = vendors.select(
        "vendor_id", "vendor_name", col("region").alias("vendor_region")
    )
    return join_lookup(
        invoice_facts.filter(all_not_null("vendor_id")),
        vendor_lookup,
        ["vendor_id"],
        "inner",
    )
