"""Reports that use only the invoice table.

Each report needs one scan and one aggregation. Window functions run on the aggregated result,
which is at month or quarter grain regardless of invoice volume.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lag, when

from duebook.functions.dates import as_of_date, month_start, quarter_start
from duebook.functions.invoices import aging_buckets, is_open, is_paid, is_stalled
from duebook.functions.numbers import percent
from duebook.policy import LAST_CLOSE
from duebook.schema import FACT_INVOICE
from duebook.sources.tables import read_table


def invoice_aging(invoices: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return open exposure per vendor by aging bucket on ``as_of`` (default today), largest first.

    Invoices that are not overdue or have no due date count toward the total but not any bucket.
    """
    buckets = [
        F.sum(when(in_bucket, col("amount_usd")).otherwise(0)).alias(name)
        for name, in_bucket in aging_buckets(as_of_date(as_of)).items()
    ]
    return (
        invoices.filter(is_open())
        .groupBy("vendor_id")
        .agg(
            count("*").alias("invoice_count"),
            F.sum("amount_usd").alias("total_exposure_usd"),
            *buckets,
        )
        .orderBy(desc("total_exposure_usd"), "vendor_id")
    )


def monthly_volume_change(invoices: DataFrame) -> DataFrame:
    """Compare each month's invoice count and amount with the previous month that had invoices.

    All statuses are included. Undated invoices are grouped under a null month, which sorts first.
    """
    month_window = Window.orderBy("month")
    return (
        invoices.groupBy(month_start("invoice_date").alias("month"))
        .agg(
            count("*").alias("invoice_count"), F.sum("amount_usd").alias("total_amount")
        )
        .select(
            "*",
            lag("invoice_count").over(month_window).alias("prev_month_count"),
            lag("total_amount").over(month_window).alias("prev_month_amount"),
        )
        .withColumn("count_change", col("invoice_count") - col("prev_month_count"))
        .withColumn("pct_change", percent("count_change", "prev_month_count"))
        .orderBy("month")
    )


def platform_exception_rate(
    invoices: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return the rate of disputed or rejected invoices per platform, highest first.

    Pending invoices due before ``as_of`` (default today) are counted separately from the rate.
    """
    exception_count = col("disputed_count") + col("rejected_count")
    return (
        invoices.groupBy("platform")
        .agg(
            count("*").alias("total_invoices"),
            count_if(col("status") == "Disputed").alias("disputed_count"),
            count_if(col("status") == "Rejected").alias("rejected_count"),
            count_if(is_stalled(as_of_date(as_of))).alias("overdue_count"),
        )
        .withColumn("exception_rate_pct", percent(exception_count, "total_invoices"))
        .orderBy(desc("exception_rate_pct"), "platform")
    )


def cumulative_spend(invoices: DataFrame) -> DataFrame:
    """Return paid spend per quarter and invoice region, with each region's running total.

    ``cumulative_spend_ytd`` accumulates over all quarters and does not reset in January;
    see ``analytics.budget.ytd_spend_vs_budget`` for a true year-to-date total.
    """
    running_window = Window.partitionBy("region").orderBy("quarter")
    return (
        invoices.filter(is_paid())
        .groupBy(quarter_start("invoice_date").alias("quarter"), "region")
        .agg(F.sum("amount_usd").alias("quarterly_spend"))
        .withColumn(
            "cumulative_spend_ytd", F.sum("quarterly_spend").over(running_window)
        )
        .orderBy("quarter", "region")
    )


def run_invoice_aging(
    spark: SparkSession, data_dir: str, as_of: date | None = LAST_CLOSE
) -> DataFrame:
    """Report open exposure per vendor by days overdue, to prioritize escalations."""
    return invoice_aging(read_table(spark, data_dir, FACT_INVOICE), as_of)


def run_monthly_volume_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month invoice count and amount."""
    return monthly_volume_change(read_table(spark, data_dir, FACT_INVOICE))


def run_platform_exception_rate(
    spark: SparkSession, data_dir: str, as_of: date | None = LAST_CLOSE
) -> DataFrame:
    """Report disputed, rejected and overdue invoices per platform."""
    return platform_exception_rate(read_table(spark, data_dir, FACT_INVOICE), as_of)


def run_cumulative_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quarterly paid spend per region, with its running total."""
    return cumulative_spend(read_table(spark, data_dir, FACT_INVOICE))
