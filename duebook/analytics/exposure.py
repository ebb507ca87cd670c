"""Open payables exposure: aging, escalation priority, late fees and cash requirements.

``as_of=None`` means today. It only sets the overdue cutoff; statuses are not point-in-time.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_add, greatest, lit, when

from duebook.functions.dates import as_of_date, week_start
from duebook.functions.invoices import (
    aging_buckets,
    days_overdue,
    days_paid_late,
    is_open,
    is_paid,
)
from duebook.functions.numbers import apply_rate, sum_counts, total
from duebook.operators.keyed import join_lookup, union_by_name
from duebook.operators.ordered import OrderedScan, row_count
from duebook.policy import DAILY_LATE_FEE, LAST_CLOSE
from duebook.schema import DIM_VENDOR, FACT_INVOICE
from duebook.sources.tables import read_table, read_tables
from duebook.sources.workspace import materialize


def aging_rollup(
    invoices: DataFrame, vendors: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Roll up open exposure in additive aging buckets by vendor category, region and overall."""
    cutoff_date = as_of_date(as_of)
    buckets = {
        "total_exposure_usd": None,
        "no_due_date_usd": col("due_date").isNull(),
        "not_overdue_usd": days_overdue(cutoff_date) <= 0,
        **aging_buckets(cutoff_date),
    }
    agg_exprs = [
        sum_counts("invoice_count").alias("invoice_count"),
        *(total(b).alias(b) for b in buckets),
    ]
    category_totals = (
        invoices.filter(is_open())
        .groupBy("vendor_id")
        .agg(
            count("*").alias("invoice_count"),
            *(
                total("amount_usd", condition).alias(name)
                for name, condition in buckets.items()
            ),
        )
        .join(vendors, "vendor_id", "left")
        .groupBy("region", "category")
        .agg(*agg_exprs)
    )
    # The levels reuse one shuffle. Unlike rollup(), this emits a total even with no open invoices.
    levels = {
        "category": category_totals,
        "region": category_totals.groupBy("region").agg(*agg_exprs),
        "total": category_totals.agg(*agg_exprs),
    }
    return union_by_name(
        df.select(lit(level).alias("rollup_level"), "*") for level, df in levels.items()
    )


def escalation_queue(invoices: DataFrame, as_of: date | None = None) -> DataFrame:
    """Rank all overdue open invoices by escalation priority.

    Order by pending status first, then by vendor exposure and days overdue, both descending.
    """
    open_invoices = invoices.filter(is_open())
    vendor_exposure = open_invoices.groupBy("vendor_id").agg(
        total("amount_usd").alias("vendor_exposure_usd")
    )
    overdue_invoices = open_invoices.filter(col("due_date") < as_of_date(as_of)).select(
        "invoice_id",
        "vendor_id",
        "status",
        "amount_usd",
        days_overdue(as_of_date(as_of)).alias("days_overdue"),
    )
    queue = materialize(join_lookup(overdue_invoices, vendor_exposure, ["vendor_id"]))
    sort_keys = [
        col("status") != "Pending",
        -col("vendor_exposure_usd"),
        -col("days_overdue"),
        "invoice_id",
    ]
    return OrderedScan(queue, sort_keys).annotate(queue, queue_position=row_count())


def late_fee_exposure(
    invoices: DataFrame, as_of: date | None = None, daily_fee: Decimal = DAILY_LATE_FEE
) -> DataFrame:
    """Compute potential late fees per vendor on overdue invoices and on invoices paid late."""
    days_late = when(is_open(), days_overdue(as_of_date(as_of))).when(
        is_paid(), days_paid_late()
    )
    dollar_days = col("amount_usd") * days_late
    return (
        invoices.filter((col("amount_usd") > 0) & (days_late > 0))
        .groupBy("vendor_id")
        .agg(
            count_if(is_open()).alias("overdue_count"),
            total("amount_usd", is_open()).alias("overdue_usd"),
            apply_rate(total(dollar_days, is_open()), daily_fee).alias(
                "accruing_fee_usd"
            ),
            count_if(is_paid()).alias("paid_late_count"),
            apply_rate(total(dollar_days, is_paid()), daily_fee).alias("past_fee_usd"),
        )
    )


def cash_requirements(invoices: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute the cash required per region and week to pay open invoices on their due dates.

    Invoices due on or before ``as_of``, or with no due date, are scheduled for the day after it.
    """
    cutoff_date = as_of_date(as_of)
    payment_date = greatest("due_date", date_add(cutoff_date, 1))
    running_window = Window.partitionBy("region").orderBy("week_start")
    return (
        invoices.filter(is_open())
        .groupBy("region", week_start(payment_date).alias("week_start"))
        .agg(
            count("*").alias("invoice_count"),
            total("amount_usd").alias("required_usd"),
            total("amount_usd", col("due_date") < cutoff_date).alias("overdue_usd"),
            total("amount_usd", col("status") == "Disputed").alias("disputed_usd"),
        )
        .withColumn("cumulative_usd", F.sum("required_usd").over(running_window))
    )


def run_aging_rollup(
    spark: SparkSession, data_dir: str, as_of: date | None = LAST_CLOSE
) -> DataFrame:
    """Compute open exposure by aging bucket per vendor category, per region and in total."""
    return aging_rollup(*read_tables(spark, data_dir, FACT_INVOICE, DIM_VENDOR), as_of)


def run_escalation_queue(
    spark: SparkSession, data_dir: str, as_of: date | None = LAST_CLOSE
) -> DataFrame:
    """Rank all overdue open invoices by escalation priority."""
    return escalation_queue(read_table(spark, data_dir, FACT_INVOICE), as_of)


def run_late_fee_exposure(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = LAST_CLOSE,
    daily_fee: Decimal = DAILY_LATE_FEE,
) -> DataFrame:
    """Compute potential late-payment fees per vendor."""
    return late_fee_exposure(
        read_table(spark, data_dir, FACT_INVOICE), as_of, daily_fee
    )


def run_cash_requirements(
    spark: SparkSession, data_dir: str, as_of: date | None = LAST_CLOSE
) -> DataFrame:
    """Compute the weekly cash required to settle each region's open invoices."""
    return cash_requirements(read_table(spark, data_dir, FACT_INVOICE), as_of)
