"""Report metrics aggregated by alternative dimensions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, lag

from duebook.functions.approvals import APPROVAL_SEGMENT
from duebook.functions.dates import as_of_date, month_start
from duebook.functions.invoices import aging_buckets, is_exception, is_open, is_paid
from duebook.functions.numbers import percent, total
from duebook.operators.ordered import with_rank
from duebook.policy import LAST_CLOSE
from duebook.schema import FACT_INVOICE, FACT_SLO_LOG
from duebook.sources.tables import read_table


def run_invoices_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoices by status."""
    invoices = read_table(spark, data_dir, FACT_INVOICE)
    return invoices.groupBy("status").agg(count("*").alias("invoice_count"))


def run_completeness_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null values per platform in the invoice columns that the reports require."""
    required_columns = ("invoice_id", "vendor_id", "due_date", "amount_usd")
    invoices = read_table(spark, data_dir, FACT_INVOICE)
    return invoices.groupBy("platform").agg(
        *(count(c).alias(f"with_{c}") for c in required_columns)
    )


def run_exposure_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum open invoice amounts per vendor; null if all of a vendor's amounts are null."""
    open_invoices = read_table(spark, data_dir, FACT_INVOICE).filter(is_open())
    return open_invoices.groupBy("vendor_id").agg(
        F.sum("amount_usd").alias("exposure_usd")
    )


def run_exposure_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vendors by exposure. Ties share a rank."""
    exposure = run_exposure_by_vendor(spark, data_dir)
    return with_rank(exposure, "exposure_usd", "exposure_rank")


def run_aging_by_platform(
    spark: SparkSession, data_dir: str, as_of: date | None = LAST_CLOSE
) -> DataFrame:
    """Sum open invoice amounts by platform and aging bucket."""
    buckets = aging_buckets(as_of_date(as_of))
    open_invoices = read_table(spark, data_dir, FACT_INVOICE).filter(is_open())
    return open_invoices.groupBy("platform").agg(
        *(
            total("amount_usd", condition).alias(name)
            for name, condition in buckets.items()
        )
    )


def run_exceptions_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoices and exceptions (disputed or rejected invoices) per vendor."""
    invoices = read_table(spark, data_dir, FACT_INVOICE)
    return invoices.groupBy("vendor_id").agg(
        count("*").alias("invoice_count"),
        count_if(is_exception()).alias("exception_count"),
    )


def run_vendors_by_exception_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vendors and their invoices, grouped by the vendor's exception count."""
    vendor_counts = run_exceptions_by_vendor(spark, data_dir)
    return vendor_counts.groupBy("exception_count").agg(
        count("*").alias("vendor_count"), F.sum("invoice_count").alias("invoice_count")
    )


def run_spend_share_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each platform's paid spend and its percentage of total spend."""
    return (
        read_table(spark, data_dir, FACT_INVOICE)
        .filter(is_paid())
        .groupBy("platform")
        .agg(total("amount_usd").alias("spend_usd"))
        .withColumn("all_spend_usd", F.sum("spend_usd").over(Window.partitionBy()))
        .withColumn("spend_share_pct", percent("spend_usd", "all_spend_usd", places=2))
    )


def run_running_spend_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly paid spend and its running total per platform."""
    platform_window = Window.partitionBy("platform").orderBy("month")
    return (
        read_table(spark, data_dir, FACT_INVOICE)
        .filter(is_paid())
        .groupBy("platform", month_start("invoice_date").alias("month"))
        .agg(total("amount_usd").alias("spend_usd"))
        .withColumn("running_usd", F.sum("spend_usd").over(platform_window))
    )


def run_approvals_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count approvals by region, platform and approver type, as the breach rate denominator."""
    slo_log = read_table(spark, data_dir, FACT_SLO_LOG)
    return slo_log.groupBy(*APPROVAL_SEGMENT).agg(count("*").alias("process_count"))


def run_approvals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count approvals by approver type and submission month."""
    month = month_start("submitted_date").alias("month")
    slo_log = read_table(spark, data_dir, FACT_SLO_LOG)
    return slo_log.groupBy("approver_type", month).agg(
        count("*").alias("process_count")
    )


def run_approval_volume_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each approver type's monthly approval count with its previous non-empty month."""
    previous_count = lag("process_count").over(
        Window.partitionBy("approver_type").orderBy("month")
    )
    return run_approvals_by_month(spark, data_dir).withColumn(
        "prev_process_count", previous_count
    )


def run_mean_days_by_approver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded mean approval time per approver type."""
    mean_days = avg("days_to_approve").alias("avg_days_to_approve")
    return (
        read_table(spark, data_dir, FACT_SLO_LOG)
        .groupBy("approver_type")
        .agg(mean_days)
    )


def run_longest_approval_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum approval time per platform."""
    max_days = F.max("days_to_approve").alias("max_days_to_approve")
    return read_table(spark, data_dir, FACT_SLO_LOG).groupBy("platform").agg(max_days)
