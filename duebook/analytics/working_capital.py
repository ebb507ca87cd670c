"""Working capital metrics: days payable outstanding, payment survival curves and accruals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    last_day,
    lit,
    product,
    when,
)

from duebook.functions.dates import as_of_date, month_start
from duebook.functions.invoices import is_open, is_paid
from duebook.functions.nulls import all_not_null
from duebook.functions.numbers import MONEY, rounded_ratio, total
from duebook.operators.keyed import duplicate_with_flag
from duebook.operators.series import fill_gaps
from duebook.policy import LAST_CLOSE
from duebook.schema import FACT_INVOICE
from duebook.sources.tables import read_table

TRAILING_MONTHS = 3


def days_payable_outstanding(
    invoices: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute the month-end payables balance and days payable outstanding (DPO) per region.

    Purchases are averaged over the trailing three months. As in the vendor ledger, rejected
    invoices are excluded and a null payment date falls back to the invoice date. Every region's
    series ends with the month of ``as_of``, and entries booked after ``as_of`` are excluded.
    """
    as_of = as_of or date.today()
    is_payment = col("is_payment")
    month = col("month")
    booking_date = coalesce(when(is_payment, col("paid_date")), "invoice_date")
    region_window = Window.partitionBy("region").orderBy(month)
    balance = F.sum(col("billed_usd") - col("paid_usd")).over(region_window).cast(MONEY)
    trailing_purchases = F.sum("billed_usd").over(
        region_window.rowsBetween(1 - TRAILING_MONTHS, 0)
    )
    trailing_days = datediff(
        add_months(month, 1), add_months(month, 1 - TRAILING_MONTHS)
    )
    days_payable = rounded_ratio(
        col("balance_usd") * trailing_days, "purchases", places=1
    )
    return (
        invoices.filter(all_not_null("invoice_date") & (col("status") != "Rejected"))
        .transform(duplicate_with_flag, "is_payment")
        .filter((~is_payment | is_paid()) & (booking_date <= as_of_date(as_of)))
        .groupBy("region", month_start(booking_date).alias("month"))
        .agg(
            total("amount_usd", ~is_payment).alias("billed_usd"),
            total("amount_usd", is_payment).alias("paid_usd"),
        )
        .transform(fill_gaps, "month", step="month", group=["region"], until=as_of)
        .withColumns({"balance_usd": balance, "purchases": trailing_purchases})
        .withColumn(
            "days_payable", when(col("purchases") > 0, days_payable).cast("double")
        )
        .drop("purchases")
    )


def payment_survival(invoices: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the unpaid share by platform and invoice age in days.

    Averaging only paid invoices understates time to payment, because the slowest invoices are
    still open. Open invoices are therefore right-censored at ``as_of`` (default today).
    A prepayment counts as paid on day 0.
    """
    cutoff_date = as_of_date(as_of)
    days = col("days")
    was_paid = is_paid() & (col("paid_date") <= cutoff_date)
    duration = datediff(
        when(was_paid, col("paid_date")).otherwise(cutoff_date), "invoice_date"
    )
    platform_window = Window.partitionBy("platform")
    survival_factor = 1 - col("paid_count") / col("waiting_count")
    return (
        invoices.filter(is_open() | (is_paid() & all_not_null("paid_date")))
        .filter(col("invoice_date") <= cutoff_date)
        .groupBy("platform", greatest(duration, lit(0)).alias("days"))
        .agg(count("*").alias("ended"), count_if(was_paid).alias("paid_count"))
        .withColumn(
            "waiting_count", F.sum("ended").over(platform_window.orderBy(days.desc()))
        )
        .withColumn(
            "unpaid_share", product(survival_factor).over(platform_window.orderBy(days))
        )
        .filter(col("paid_count") > 0)
        .drop("ended")
    )


def recurring_invoice_accruals(
    invoices: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Estimate accruals for recurring invoices that are missing from the month of ``as_of``.

    An invoice is expected if the vendor sent a recurring one in each of the previous three months.
    The accrual is the vendor's mean monthly amount over those months.
    """
    closing_month = month_start(as_of_date(as_of))
    lookback_start = add_months(closing_month, -TRAILING_MONTHS)
    monthly_mean = rounded_ratio(total("amount_usd"), lit(TRAILING_MONTHS), places=2)
    return (
        invoices.filter(
            (col("invoice_type") == "Recurring") & (col("status") != "Rejected")
        )
        .filter(col("invoice_date").between(lookback_start, last_day(closing_month)))
        .filter(all_not_null("vendor_id"))
        .groupBy("vendor_id")
        .agg(
            count_distinct(month_start("invoice_date")).alias("months"),
            F.max("invoice_date").alias("last_invoice_date"),
            monthly_mean.cast(MONEY).alias("accrual_usd"),
        )
        .filter(
            (col("months") == TRAILING_MONTHS)
            & (col("last_invoice_date") < closing_month)
        )
        .drop("months")
    )


def run_days_payable_outstanding(
    spark: SparkSession, data_dir: str, as_of: date | None = LAST_CLOSE
) -> DataFrame:
    """Compute the month-end payables balance and days payable outstanding per region."""
    return days_payable_outstanding(read_table(spark, data_dir, FACT_INVOICE), as_of)


def run_payment_survival(
    spark: SparkSession, data_dir: str, as_of: date | None = LAST_CLOSE
) -> DataFrame:
    """Estimate the unpaid share of invoices by age and platform, right-censoring open invoices."""
    return payment_survival(read_table(spark, data_dir, FACT_INVOICE), as_of)


def run_recurring_invoice_accruals(
    spark: SparkSession, data_dir: str, as_of: date | None = LAST_CLOSE
) -> DataFrame:
    """Estimate accruals for recurring invoices not yet received for the closing month."""
    return recurring_invoice_accruals(read_table(spark, data_dir, FACT_INVOICE), as_of)
