"""Vendor spend concentration analysis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    min_by,
    row_number,
    when,
    zeroifnull,
)

from duebook.functions.invoices import days_to_pay, is_exception, is_open, is_paid
from duebook.functions.numbers import WIDE_MONEY, fraction, sum_counts, total
from duebook.operators.keyed import join_lookup, null_safe_join
from duebook.operators.ordered import OrderedScan, RunningTotal, row_count
from duebook.reports.vendors import paid_spend_by_vendor
from duebook.schema import DIM_VENDOR, FACT_INVOICE
from duebook.sources.tables import read_table, read_tables
from duebook.sources.workspace import materialize

# Exclusive upper bounds for classes A and B on the cumulative spend share of higher-ranked vendors.
CLASS_A_PCT = 80
CLASS_B_PCT = 95


def _positive_spend(invoices: DataFrame) -> DataFrame:
    return (
        paid_spend_by_vendor(invoices)
        .filter(col("spend_usd") > 0)
        .drop("invoice_count")
    )


def vendor_pareto(invoices: DataFrame) -> DataFrame:
    """Rank vendors with positive paid spend, highest first, with cumulative share and ABC class."""
    vendor_spend = materialize(_positive_spend(invoices))
    spend = col("spend_usd")
    cumulative_spend = col("cumulative")
    total_spend = col("all_spend")
    abc_class = (
        when((cumulative_spend - spend) * 100 < total_spend * CLASS_A_PCT, "A")
        .when((cumulative_spend - spend) * 100 < total_spend * CLASS_B_PCT, "B")
        .otherwise("C")
    )
    return (
        OrderedScan(vendor_spend, [-spend, "vendor_id"])
        .annotate(
            vendor_spend, spend_position=row_count(), cumulative=RunningTotal(spend)
        )
        .withColumn("all_spend", vendor_spend.agg(F.sum(spend)).scalar())
        .select(
            "vendor_id",
            spend,
            "spend_position",
            cumulative_spend.cast(WIDE_MONEY).alias("cumulative_usd"),
            fraction(cumulative_spend, total_spend).alias("cumulative_share"),
            abc_class.alias("abc_class"),
        )
    )


def category_concentration(invoices: DataFrame, vendors: DataFrame) -> DataFrame:
    """Compute the spend share of the top vendor and the top ten per vendor category and region.

    ``hhi`` is the Herfindahl-Hirschman index, the sum of all squared shares.
    """
    market_keys = ["category", "region"]
    spend = col("spend_usd")
    vendor_spend = _positive_spend(invoices).join(
        vendors.select("vendor_id", *market_keys), "vendor_id"
    )
    market_totals = vendor_spend.groupBy(*market_keys).agg(
        count("*").alias("vendor_count"),
        total(spend).alias("spend_usd"),
        F.sum(spend.cast("double") ** 2).alias("squares"),
    )
    # Spark applies the rank limit before the shuffle, so no task receives all of a large market.
    spend_rank = row_number().over(
        Window.partitionBy(*market_keys).orderBy(spend.desc(), "vendor_id")
    )
    top_vendor_stats = (
        vendor_spend.withColumn("place", spend_rank)
        .filter(col("place") <= 10)
        .groupBy(*market_keys)
        .agg(
            min_by("vendor_id", "place").alias("top_vendor_id"),
            F.max(spend).alias("top"),
            F.sum(spend).alias("top10"),
        )
    )
    return null_safe_join(market_totals, top_vendor_stats, market_keys, "inner").select(
        *market_keys,
        "vendor_count",
        spend,
        "top_vendor_id",
        fraction("top", spend).alias("top_share"),
        fraction("top10", spend).alias("top10_share"),
        fraction("squares", spend.cast("double") ** 2).alias("hhi"),
    )


def vendor_scorecard(vendors: DataFrame, invoices: DataFrame) -> DataFrame:
    """Summarize each vendor's spend, exposure, exceptions and days to pay vs. the category mean."""
    payment_days = when(is_paid(), days_to_pay())
    invoice_stats = invoices.groupBy("vendor_id").agg(
        count("*").alias("invoice_count"),
        count_if(is_exception()).alias("exception_count"),
        F.max("invoice_date").alias("last_invoice_date"),
        total("amount_usd", is_paid()).alias("paid_usd"),
        total("amount_usd", is_open()).alias("open_usd"),
        F.sum(payment_days).alias("days"),
        count(payment_days).alias("payments"),
    )
    scorecards = materialize(
        vendors.select("vendor_id", "category").join(invoice_stats, "vendor_id", "left")
    )
    category_averages = scorecards.groupBy("category").agg(
        fraction(sum_counts("days"), sum_counts("payments")).alias(
            "category_avg_days_to_pay"
        )
    )
    return join_lookup(scorecards, category_averages, ["category"]).select(
        "vendor_id",
        zeroifnull("invoice_count").alias("invoice_count"),
        zeroifnull("exception_count").alias("exception_count"),
        "last_invoice_date",
        zeroifnull("paid_usd").alias("paid_usd"),
        zeroifnull("open_usd").alias("open_usd"),
        fraction("days", "payments").alias("avg_days_to_pay"),
        "category_avg_days_to_pay",
    )


def run_vendor_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify vendors as A, B or C by their cumulative share of paid spend."""
    return vendor_pareto(read_table(spark, data_dir, FACT_INVOICE))


def run_category_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure vendor spend concentration per category and region."""
    return category_concentration(
        *read_tables(spark, data_dir, FACT_INVOICE, DIM_VENDOR)
    )


def run_vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of key metrics per vendor for use in negotiations."""
    return vendor_scorecard(*read_tables(spark, data_dir, DIM_VENDOR, FACT_INVOICE))
