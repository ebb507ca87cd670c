"""Historical month-end aging, reconstructed from invoice and payment dates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    date_add,
    explode,
    greatest,
    last_day,
    least,
    lit,
    sequence,
    when,
)

from duebook.functions.dates import date_literal, is_one_of, month_ends, month_number
from duebook.functions.invoices import aging_bucket, aging_buckets, is_open, is_paid
from duebook.functions.nulls import all_not_null
from duebook.functions.numbers import percent, sum_counts, total
from duebook.operators.sized import aggregate_by
from duebook.policy import HISTORY_START, LAST_CLOSE
from duebook.schema import FACT_INVOICE
from duebook.sources.tables import read_table


def outstanding_at(
    invoices: DataFrame, period_ends: Sequence[date], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the outstanding ``invoice_count`` and ``amount_usd`` per ``month_end`` in one scan.

    An invoice is outstanding from its invoice date until it is paid, or indefinitely if still open.
    Invoices are pre-aggregated by ``due_date``, month range and payment month end (``paid_by``)
    before being exploded into months. Pre-aggregation is skipped when ``by`` is given, because
    the group cardinality is then no longer bounded by the number of dates.
    """
    min_date = date_literal(min(period_ends))
    max_date = date_literal(max(period_ends))
    first_month = greatest(month_number("invoice_date"), month_number(min_date))
    last_open_month = when(is_open(), month_number(max_date)).otherwise(
        month_number("paid_date") - 1
    )
    last_month = least(last_open_month, month_number(max_date))
    paid_by = when(is_paid(), last_day("paid_date")).alias("paid_by")
    month_end = last_day(add_months(min_date, col("month") - month_number(min_date)))
    intervals = (
        invoices.filter(
            all_not_null("invoice_date")
            & (is_open() | (is_paid() & all_not_null("paid_date")))
        )
        .filter(first_month <= last_month)
        .select(
            *by,
            "due_date",
            paid_by,
            first_month.alias("first"),
            last_month.alias("last"),
            "amount_usd",
        )
        .withColumn("invoice_count", lit(1).cast("long"))
    )
    if not by:
        intervals = intervals.groupBy("due_date", "paid_by", "first", "last").agg(
            count("*").alias("invoice_count"), total("amount_usd").alias("amount_usd")
        )
    return (
        intervals.withColumn("month", explode(sequence("first", "last")))
        .withColumn("month_end", month_end)
        .filter(is_one_of("month_end", period_ends))
        .drop("month", "first", "last")
    )


def aging_at_month_ends(invoices: DataFrame, period_ends: Sequence[date]) -> DataFrame:
    """Compute exposure and aging per vendor at each of the given month ends."""
    buckets = aging_buckets(col("month_end"))
    return aggregate_by(
        outstanding_at(invoices, period_ends, by=["vendor_id"]),
        ["month_end", "vendor_id"],
        sum_counts("invoice_count").alias("invoice_count"),
        total("amount_usd").alias("total_exposure_usd"),
        *(
            total("amount_usd", condition).alias(name)
            for name, condition in buckets.items()
        ),
    )


def aging_roll_rates(invoices: DataFrame, period_ends: Sequence[date]) -> DataFrame:
    """Compute roll rates from each aging bucket to the next month's bucket or to ``paid``.

    ``roll_pct`` is the percentage of the source bucket's invoices that made the transition. Rising
    rates into older buckets reveal a payment backlog before the aging report does. The latest date
    in ``period_ends`` is used only as the end of the final transition.
    """
    month_end = col("month_end")
    next_month_end = last_day(date_add(month_end, 1))
    was_paid = col("paid_by") <= next_month_end
    bucket_total = F.sum("invoice_count").over(
        Window.partitionBy(month_end, "from_bucket")
    )
    return (
        outstanding_at(invoices, period_ends)
        .filter(month_end < date_literal(max(period_ends)))
        .groupBy(
            month_end,
            aging_bucket(month_end).alias("from_bucket"),
            when(was_paid, "paid")
            .otherwise(aging_bucket(next_month_end))
            .alias("to_bucket"),
        )
        .agg(
            sum_counts("invoice_count").alias("invoice_count"),
            total("amount_usd").alias("amount_usd"),
        )
        .withColumn("roll_pct", percent("invoice_count", bucket_total))
    )


def run_aging_roll_rates(
    spark: SparkSession,
    data_dir: str,
    first: date = HISTORY_START,
    last: date = LAST_CLOSE,
) -> DataFrame:
    """Compute month-over-month roll rates between aging buckets."""
    return aging_roll_rates(
        read_table(spark, data_dir, FACT_INVOICE), month_ends(first, last)
    )
