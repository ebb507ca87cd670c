"""Reports that combine invoices with vendor attributes.

Invoices are pre-aggregated to one row per vendor before the join. Only partial aggregates are
shuffled, and a high-volume vendor cannot skew the join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from duebook.functions.invoices import days_to_pay, is_paid, paid_early
from duebook.functions.numbers import (
    MONEY,
    apply_rate,
    percent,
    rounded_ratio,
    sum_counts,
)
from duebook.operators.ordered import with_rank
from duebook.policy import DISCOUNT_RATE
from duebook.schema import DIM_VENDOR, FACT_INVOICE
from duebook.sources.tables import read_tables

VENDOR_SEGMENT_COLUMNS = ("category", "region", "is_discounting_eligible")
SUPPLIER_KEY = ("vendor_name", *VENDOR_SEGMENT_COLUMNS, "payment_terms_days")


def paid_spend_by_vendor(invoices: DataFrame) -> DataFrame:
    """Return the count and total amount of paid invoices for each non-null vendor id."""
    return (
        invoices.filter(is_paid() & col("vendor_id").isNotNull())
        .groupBy("vendor_id")
        .agg(count("*").alias("invoice_count"), F.sum("amount_usd").alias("spend_usd"))
    )


def paid_spend_by_supplier(invoices: DataFrame, vendors: DataFrame) -> DataFrame:
    """Aggregate paid spend by supplier, combining vendors that differ only in id and platform."""
    return (
        paid_spend_by_vendor(invoices)
        .join(vendors, "vendor_id")
        .groupBy(*SUPPLIER_KEY)
        .agg(
            F.sum("invoice_count").alias("invoice_count"),
            F.sum("spend_usd").cast(MONEY).alias("total_spend_usd"),
        )
    )


def vendor_spend_concentration(invoices: DataFrame, vendors: DataFrame) -> DataFrame:
    """Rank suppliers by paid spend, with their spend share and potential early-payment saving.

    The saving is reported regardless of discount eligibility. Ties share a rank.
    """
    suppliers = paid_spend_by_supplier(invoices, vendors)
    return with_rank(
        suppliers, "total_spend_usd", "spend_rank", total="all_spend"
    ).select(
        *suppliers.columns,
        percent("total_spend_usd", "all_spend", places=2).alias("spend_share_pct"),
        "spend_rank",
        apply_rate("total_spend_usd", DISCOUNT_RATE).alias("potential_2pct_saving"),
    )


def payment_behaviour(invoices: DataFrame, vendors: DataFrame) -> DataFrame:
    """Return average days to pay and early-payment rate per vendor segment, fastest first.

    Average terms are weighted by payment count. A payment on the due date is not early.
    """
    vendor_totals = (
        invoices.filter(is_paid() & col("paid_date").isNotNull())
        .groupBy("vendor_id")
        .agg(
            count("*").alias("payments"),
            count_if(paid_early()).alias("early"),
            count(days_to_pay()).alias("timed"),
            F.sum(days_to_pay()).alias("days"),
        )
    )
    terms = col("payment_terms_days").cast("decimal(10,0)")
    mean_terms = rounded_ratio(
        F.sum(terms * col("payments")),
        sum_counts("payments", terms.isNotNull()),
        places=0,
    )
    mean_days = rounded_ratio(F.sum("days"), F.sum("timed"), places=1)
    return (
        vendor_totals.join(vendors, "vendor_id")
        .groupBy(*VENDOR_SEGMENT_COLUMNS)
        .agg(
            F.sum("payments").alias("payment_count"),
            mean_days.cast("double").alias("avg_days_to_pay"),
            mean_terms.cast("double").alias("avg_terms_days"),
            percent(F.sum("early"), F.sum("payments")).alias("early_payment_rate_pct"),
        )
        .orderBy("avg_days_to_pay", *VENDOR_SEGMENT_COLUMNS)
    )


def run_vendor_spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suppliers by paid spend and report the potential discount saving for each."""
    return vendor_spend_concentration(
        *read_tables(spark, data_dir, FACT_INVOICE, DIM_VENDOR)
    )


def run_payment_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment speed by vendor category, region and discount eligibility."""
    return payment_behaviour(*read_tables(spark, data_dir, FACT_INVOICE, DIM_VENDOR))
