"""Early-payment discount analysis: target vendors, savings and the effect on days to pay."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_if,
    get,
    lit,
    sqrt,
    when,
    year,
)

from duebook.functions.invoices import days_to_pay, is_paid
from duebook.functions.nulls import all_not_null
from duebook.functions.numbers import MONEY, apply_rate, fraction, sum_counts, total
from duebook.operators.keyed import join_lookup
from duebook.policy import DISCOUNT_DAYS, DISCOUNT_RATE
from duebook.reports.vendors import VENDOR_SEGMENT_COLUMNS, paid_spend_by_supplier
from duebook.schema import DIM_VENDOR, FACT_INVOICE
from duebook.sources.tables import read_tables
from duebook.sources.workspace import materialize

TARGET_COUNT = 10
PERCENTILES = (50, 90, 99)


def _payments_with_days_to_pay(invoices: DataFrame) -> DataFrame:
    payments = invoices.filter(
        is_paid() & all_not_null("vendor_id", "invoice_date", "paid_date")
    )
    return payments.withColumn("days", days_to_pay())


def top_discount_vendors(
    invoices: DataFrame, vendors: DataFrame, top: int = TARGET_COUNT
) -> DataFrame:
    """Return the ``top`` discount-eligible suppliers by paid spend, with ties and overall rank.

    To avoid a global sort, only the top amounts are ranked, by counting suppliers with more spend.
    """
    spend = col("total_spend_usd")
    suppliers = materialize(
        paid_spend_by_supplier(invoices, vendors).filter(spend.isNotNull())
    )
    eligible_suppliers = suppliers.filter("is_discounting_eligible")
    top_amounts = [
        row[0]
        for row in eligible_suppliers.select(spend).orderBy(spend.desc()).take(top)
    ]
    overall_ranks = array(*(count_if(spend > amount) + 1 for amount in top_amounts))
    eligible_rank = array_position(lit(top_amounts).cast(f"array<{MONEY}>"), spend)
    spend_rank = get(
        suppliers.agg(overall_ranks).scalar(), (eligible_rank - 1).cast("int")
    )
    return (
        eligible_suppliers.filter(eligible_rank > 0)
        .select(
            "vendor_name",
            "category",
            "region",
            "payment_terms_days",
            spend,
            spend_rank.cast("long").alias("spend_rank"),
            eligible_rank.alias("eligible_rank"),
            apply_rate(spend, DISCOUNT_RATE).alias("potential_2pct_saving"),
        )
        .orderBy("eligible_rank")
    )


def discount_capture(
    invoices: DataFrame,
    vendors: DataFrame,
    rate: Decimal = DISCOUNT_RATE,
    within_days: int = DISCOUNT_DAYS,
) -> DataFrame:
    """Compute potential, captured and missed discounts per eligible vendor and year."""
    in_discount_period = col("days") <= within_days
    eligible_vendors = vendors.filter("is_discounting_eligible").select("vendor_id")
    return (
        _payments_with_days_to_pay(invoices)
        .filter(col("amount_usd") > 0)
        .groupBy("vendor_id", year("invoice_date").alias("year"))
        .agg(
            F.count("*").alias("payment_count"),
            count_if(in_discount_period).alias("in_time_count"),
            apply_rate(total("amount_usd"), rate).alias("potential_usd"),
            apply_rate(total("amount_usd", in_discount_period), rate).alias(
                "captured_usd"
            ),
        )
        .join(eligible_vendors, "vendor_id")
        .withColumn(
            "missed_usd", (col("potential_usd") - col("captured_usd")).cast(MONEY)
        )
    )


def payment_days_percentiles(invoices: DataFrame, vendors: DataFrame) -> DataFrame:
    """Compute exact percentiles of days to pay per vendor segment, without interpolation.

    Percentiles come from a histogram of days to pay, which stays small regardless of payment count.
    """
    segment_window = Window.partitionBy(*VENDOR_SEGMENT_COLUMNS)
    days = col("days")
    cumulative_count = col("through")
    segment_size = col("size")
    return (
        _payments_with_days_to_pay(invoices)
        .select("vendor_id", days)
        .transform(
            join_lookup,
            vendors.select("vendor_id", *VENDOR_SEGMENT_COLUMNS),
            ["vendor_id"],
            "inner",
        )
        .groupBy(*VENDOR_SEGMENT_COLUMNS, days)
        .count()
        .withColumn("through", F.sum("count").over(segment_window.orderBy(days)))
        .withColumn("size", F.sum("count").over(segment_window))
        .groupBy(*VENDOR_SEGMENT_COLUMNS)
        .agg(
            F.sum("count").alias("payment_count"),
            F.min(days).alias("min_days"),
            *(
                F.min(
                    when(cumulative_count * 100 >= segment_size * percentile, days)
                ).alias(f"p{percentile}_days")
                for percentile in PERCENTILES
            ),
            F.max(days).alias("max_days"),
        )
    )


def eligibility_effect(invoices: DataFrame, vendors: DataFrame) -> DataFrame:
    """Run Welch's t-test on days to pay, eligible vs. ineligible vendors, per category and region.

    Sums and sums of squares use exact integers, so identical values have exactly zero variance.
    """
    days = col("days").cast("long")
    vendor_stats = (
        _payments_with_days_to_pay(invoices)
        .groupBy("vendor_id")
        .agg(
            F.count("*").alias("payments"),
            F.sum(days).alias("days"),
            F.sum((days * days).cast("decimal(20,0)")).alias("squares"),
        )
    )

    def compute_group_stats(in_group: Column) -> tuple[Column, Column, Column]:
        """Return the group's payment count, mean days to pay and variance of that mean."""
        count = sum_counts("payments", in_group)
        day_sum = sum_counts("days", in_group).cast("decimal(19,0)")
        variance_numerator = count * sum_counts("squares", in_group) - day_sum * day_sum
        return (
            count,
            fraction(day_sum, count),
            fraction(variance_numerator, count**2 * (count - 1)),
        )

    is_eligible = col("is_discounting_eligible")
    eligible_count, eligible_mean, eligible_variance = compute_group_stats(is_eligible)
    other_count, other_mean, other_variance = compute_group_stats(~is_eligible)
    return (
        vendor_stats.join(vendors.filter(is_eligible.isNotNull()), "vendor_id")
        .groupBy("category", "region")
        .agg(
            eligible_count.alias("eligible_count"),
            other_count.alias("other_count"),
            eligible_mean.alias("eligible_mean_days"),
            other_mean.alias("other_mean_days"),
            (eligible_mean - other_mean).alias("difference_days"),
            sqrt(eligible_variance + other_variance).alias("standard_error"),
        )
        .withColumn("t_statistic", fraction("difference_days", "standard_error"))
    )


def run_top_discount_vendors(
    spark: SparkSession, data_dir: str, top: int = TARGET_COUNT
) -> DataFrame:
    """Return the discount-eligible suppliers with the highest paid spend."""
    return top_discount_vendors(
        *read_tables(spark, data_dir, FACT_INVOICE, DIM_VENDOR), top
    )


def run_discount_capture(
    spark: SparkSession,
    data_dir: str,
    rate: Decimal = DISCOUNT_RATE,
    within_days: int = DISCOUNT_DAYS,
) -> DataFrame:
    """Compute captured and missed early-payment discounts per eligible vendor and year."""
    invoices, vendors = read_tables(spark, data_dir, FACT_INVOICE, DIM_VENDOR)
    return discount_capture(invoices, vendors, rate, within_days)


def run_payment_days_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of days to pay per vendor segment."""
    return payment_days_percentiles(
        *read_tables(spark, data_dir, FACT_INVOICE, DIM_VENDOR)
    )


def run_eligibility_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether discount-eligible vendors are paid faster than their peers."""
    return eligibility_effect(*read_tables(spark, data_dir, FACT_INVOICE, DIM_VENDOR))
