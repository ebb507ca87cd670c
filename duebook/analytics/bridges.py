"""Bridge analyses that decompose the difference between two metrics into additive components."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_if,
    dense_rank,
    lag,
    lead,
    struct,
    when,
)

from duebook.functions.approvals import APPROVAL_SEGMENT
from duebook.functions.dates import month_start
from duebook.functions.invoices import is_paid
from duebook.functions.nulls import all_not_null
from duebook.functions.numbers import MONEY, fraction, rounded_ratio, sum_counts, total
from duebook.operators.keyed import duplicate_with_flag
from duebook.operators.series import fill_gaps
from duebook.schema import DIM_VENDOR, FACT_INVOICE, FACT_SLO_LOG
from duebook.sources.tables import read_table, read_tables


def volume_value_bridge(invoices: DataFrame) -> DataFrame:
    """Decompose each month's change in invoiced amount into volume and value effects.

    The volume effect is the change in invoice count times the prior month's mean amount; the value
    effect is the remainder. Each month is compared with the most recent prior month with invoices.
    """
    month_window = Window.orderBy("month")
    count = col("invoice_count")
    amount = col("total_amount")
    prev_count = col("prev.invoice_count")
    prev_amount = col("prev.total_amount")
    volume_effect = rounded_ratio(
        (count - prev_count) * prev_amount, prev_count, places=2
    )
    return (
        invoices.filter(all_not_null("invoice_date"))
        .groupBy(month_start("invoice_date").alias("month"))
        .agg(
            F.count("*").alias("invoice_count"),
            total("amount_usd").alias("total_amount"),
        )
        .withColumn("prev", lag(struct("month", count, amount)).over(month_window))
        .select(
            "month",
            count,
            amount,
            col("prev.month").alias("prev_month"),
            (amount - prev_amount).cast(MONEY).alias("amount_change"),
            volume_effect.cast(MONEY).alias("volume_effect"),
        )
        .withColumn(
            "value_effect", (col("amount_change") - col("volume_effect")).cast(MONEY)
        )
    )


def vendor_movement_bridge(invoices: DataFrame) -> DataFrame:
    """Attribute monthly changes in invoiced amount to vendor entry, exit, growth and contraction.

    Each calendar month is compared with the previous one. Null vendor IDs count as a single vendor.
    """
    is_current = col("is_now")
    current_amount = col("now")
    prev_amount = col("before")
    month = (
        when(is_current, col("month")).otherwise(add_months("month", 1)).alias("month")
    )
    monthly_movements = (
        invoices.filter(all_not_null("invoice_date"))
        .groupBy("vendor_id", month_start("invoice_date").alias("month"))
        .agg(total("amount_usd").alias("amount"))
        .transform(duplicate_with_flag, "is_now")
        .groupBy("vendor_id", month)
        .agg(
            F.max(when(is_current, col("amount"))).alias("now"),
            F.max(when(~is_current, col("amount"))).alias("before"),
        )
        .groupBy("month")
        .agg(
            total(prev_amount).alias("opening_usd"),
            count_if(prev_amount.isNull()).alias("entered_count"),
            total(current_amount, prev_amount.isNull()).alias("entered_usd"),
            count_if(current_amount.isNull()).alias("left_count"),
            total(-prev_amount, current_amount.isNull()).alias("left_usd"),
            total(current_amount - prev_amount, current_amount > prev_amount).alias(
                "grew_usd"
            ),
            total(current_amount - prev_amount, current_amount < prev_amount).alias(
                "shrank_usd"
            ),
            total(current_amount).alias("closing_usd"),
        )
    )
    # Drop the last row: it is the month after the data ends, so every vendor would appear to exit.
    has_next_month = lead("month").over(Window.orderBy("month")).isNotNull()
    return (
        fill_gaps(monthly_movements, "month", step="month")
        .withColumn("in_books", has_next_month)
        .filter("in_books")
        .drop("in_books")
    )


def slo_compliance_bridge(slo_log: DataFrame) -> DataFrame:
    """Decompose each month's compliance change into mix and rate effects, in percentage points.

    A segment is a combination of region, platform and approver level. A segment missing from one
    month uses its rate from the other, so it contributes only to the mix effect. Window functions
    run on data pre-aggregated to one row per month and segment.
    """
    is_current = col("is_now")
    month_index = col("step")
    count = col("process_count")
    prev_count = col("prev_process_count")
    compliance_rate = fraction("met", "approvals")
    comparison_window = Window.partitionBy("step")
    share = fraction(count, F.sum(count).over(comparison_window))
    prev_share = fraction(prev_count, F.sum(prev_count).over(comparison_window))
    rate = coalesce("rate", "prev_rate")
    prev_rate = coalesce("prev_rate", "rate")
    return (
        slo_log.filter(all_not_null("submitted_date"))
        .groupBy(month_start("submitted_date").alias("month"), *APPROVAL_SEGMENT)
        .agg(F.count("*").alias("approvals"), count_if("slo_met").alias("met"))
        .withColumn("step", dense_rank().over(Window.orderBy("month")))
        .transform(duplicate_with_flag, "is_now")
        .groupBy(
            when(is_current, month_index).otherwise(month_index + 1).alias("step"),
            *APPROVAL_SEGMENT,
        )
        .agg(
            F.max(when(is_current, col("month"))).alias("month"),
            sum_counts("approvals", is_current).alias("process_count"),
            sum_counts("approvals", ~is_current).alias("prev_process_count"),
            F.max(when(is_current, compliance_rate)).alias("rate"),
            F.max(when(~is_current, compliance_rate)).alias("prev_rate"),
        )
        .select(
            F.max("month").over(comparison_window).alias("month"),
            *APPROVAL_SEGMENT,
            count,
            prev_count,
            (100 * (share - prev_share) * prev_rate).alias("mix_points"),
            (100 * share * (rate - prev_rate)).alias("rate_points"),
        )
        .filter(all_not_null("mix_points"))
    )


def spend_reconciliation(invoices: DataFrame, vendors: DataFrame) -> DataFrame:
    """Reconcile paid spend by invoice region with paid spend by vendor region.

    The cumulative report uses the former and the concentration report the latter. Differences come
    from invoices with no matching vendor and invoices whose vendor is in another region.
    """
    vendor_regions = vendors.select("vendor_id", struct("region").alias("vendor"))
    has_vendor = all_not_null("vendor")
    on_invoice_side = col("on_invoice_side")
    is_cross_region = has_vendor & ~col("invoice_region").eqNullSafe(
        col("vendor.region")
    )
    region = when(on_invoice_side, col("invoice_region")).otherwise(
        col("vendor.region")
    )
    return (
        invoices.filter(is_paid())
        .groupBy("vendor_id", col("region").alias("invoice_region"))
        .agg(total("amount_usd").alias("spend"))
        .join(vendor_regions, "vendor_id", "left")
        .transform(duplicate_with_flag, "on_invoice_side")
        .filter(on_invoice_side | has_vendor)
        .groupBy(region.alias("region"))
        .agg(
            total("spend", on_invoice_side).alias("by_invoice_region_usd"),
            total("spend", ~has_vendor).alias("no_vendor_usd"),
            total("spend", on_invoice_side & is_cross_region).alias("moved_out_usd"),
            total("spend", ~on_invoice_side & is_cross_region).alias("moved_in_usd"),
            total("spend", ~on_invoice_side).alias("by_vendor_region_usd"),
        )
    )


def run_volume_value_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the monthly change in invoiced amount into volume and value effects."""
    return volume_value_bridge(read_table(spark, data_dir, FACT_INVOICE))


def run_vendor_movement_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the monthly change in invoiced amount by type of vendor movement."""
    return vendor_movement_bridge(read_table(spark, data_dir, FACT_INVOICE))


def run_slo_compliance_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the monthly change in approval compliance into mix and rate effects per segment."""
    return slo_compliance_bridge(read_table(spark, data_dir, FACT_SLO_LOG))


def run_spend_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile paid spend by invoice region with paid spend by vendor region."""
    return spend_reconciliation(*read_tables(spark, data_dir, FACT_INVOICE, DIM_VENDOR))
