"""Row-level values that the reports derive before aggregation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, lit, nullif

from duebook.functions.dates import as_of_date, month_start, quarter_start
from duebook.functions.invoices import (
    aging_bucket,
    days_granted,
    days_overdue,
    days_paid_late,
    days_to_pay,
    is_open,
    is_paid,
)
from duebook.functions.numbers import apply_rate, percent
from duebook.policy import DISCOUNT_RATE, LAST_CLOSE
from duebook.schema import FACT_INVOICE, FACT_SLO_LOG, INVOICE_CHANGES
from duebook.sources.tables import read_table


def run_invoice_ages(
    spark: SparkSession, data_dir: str, as_of: date | None = LAST_CLOSE
) -> DataFrame:
    """Compute days past due for each open invoice; negative if it is not yet due."""
    cutoff_date = as_of_date(as_of)
    open_invoices = read_table(spark, data_dir, FACT_INVOICE).filter(is_open())
    return open_invoices.select(
        "invoice_id",
        cutoff_date.alias("as_of"),
        days_overdue(cutoff_date).alias("age_days"),
    )


def run_invoice_buckets(
    spark: SparkSession, data_dir: str, as_of: date | None = LAST_CLOSE
) -> DataFrame:
    """Return the aging bucket of each open invoice, or ``not_aged``."""
    open_invoices = read_table(spark, data_dir, FACT_INVOICE).filter(is_open())
    return open_invoices.select(
        "invoice_id", aging_bucket(as_of_date(as_of)).alias("bucket")
    )


def run_invoice_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month each invoice is attributed to for volume reporting."""
    invoices = read_table(spark, data_dir, FACT_INVOICE)
    return invoices.select(
        "invoice_id", month_start("invoice_date").alias("month"), "amount_usd"
    )


def run_spend_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paid invoice's spend quarter (by invoice date) and payment quarter."""
    paid_invoices = read_table(spark, data_dir, FACT_INVOICE).filter(is_paid())
    return paid_invoices.select(
        "invoice_id",
        quarter_start("invoice_date").alias("spend_quarter"),
        quarter_start("paid_date").alias("cash_quarter"),
    )


def run_payment_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each paid invoice's days to payment from its invoice date and from its due date."""
    paid_invoices = read_table(spark, data_dir, FACT_INVOICE).filter(is_paid())
    return paid_invoices.select(
        "invoice_id",
        days_to_pay().alias("days_to_pay"),
        days_paid_late().alias("days_late"),
    )


def run_credit_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of the credit period used per paid invoice; null without a period."""
    paid_invoices = read_table(spark, data_dir, FACT_INVOICE).filter(is_paid())
    credit_days = nullif(days_granted(), lit(0))
    return paid_invoices.select(
        "invoice_id",
        credit_days.alias("credit_days"),
        percent(days_to_pay(), credit_days).alias("credit_used_pct"),
    )


def run_invoice_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the early-payment discount on each open invoice, rounded to cents."""
    open_invoices = read_table(spark, data_dir, FACT_INVOICE).filter(is_open())
    discount = apply_rate("amount_usd", DISCOUNT_RATE)
    return open_invoices.select(
        "invoice_id", "amount_usd", discount.alias("saving_usd")
    )


def run_approval_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each approval's duration, its SLO target, and whether the target was met."""
    slo_log = read_table(spark, data_dir, FACT_SLO_LOG)
    return slo_log.select("process_id", "days_to_approve", "slo_target_days", "slo_met")


def run_breach_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each SLO breach's overrun in days and as a percentage of its target."""
    breaches = read_table(spark, data_dir, FACT_SLO_LOG).filter(~col("slo_met"))
    days_over = col("days_to_approve").cast("long") - col("slo_target_days")
    return breaches.select(
        "process_id",
        days_over.alias("days_over"),
        percent(days_over, "slo_target_days").alias("overrun_pct"),
    )


def run_change_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice change's arrival date and lag in calendar days, flagging nonzero lags."""
    received_date = col("received_at").cast("date")
    lag_days = datediff(received_date, col("changed_at").cast("date"))
    changes = read_table(spark, data_dir, INVOICE_CHANGES)
    return changes.select(
        "change_id",
        received_date.alias("received_on"),
        lag_days.cast("double").alias("days_in_transit"),
        lag_days.cast("boolean").alias("crossed_days"),
    ).distinct()
