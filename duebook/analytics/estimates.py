"""Single-pass approximations using mergeable sketches that shuffle only kilobytes per group."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    xxhash64,
    year,
)

from duebook.functions.dates import month_number, month_start
from duebook.functions.invoices import is_exception
from duebook.functions.nulls import all_not_null
from duebook.schema import FACT_INVOICE
from duebook.sources.tables import read_table

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000
QUANTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}

# This sketch size keeps the count error below 0.2% of a platform's exceptions. A 0.75% threshold
# thus includes all vendors with a share of 1% or more and none below 0.5%; fewer than 200 qualify.
_SKETCH_COUNTERS = 2000
_MIN_REPORTED_SHARE = 0.0075
_MAX_REPORTED_VENDORS = 200


def approx_active_vendors(invoices: DataFrame) -> DataFrame:
    """Estimate the distinct count of invoicing vendors per region, by month and trailing year."""
    trailing_year_window = (
        Window.partitionBy("region").orderBy(month_number("month")).rangeBetween(-11, 0)
    )
    return (
        invoices.filter(all_not_null("vendor_id", "invoice_date"))
        .groupBy("region", month_start("invoice_date").alias("month"))
        .agg(
            count("*").alias("invoice_count"),
            # Hash the ID first, because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("vendor_id"), _REGISTER_BITS).alias("this_month"),
        )
        .withColumn("this_year", hll_union_agg("this_month").over(trailing_year_window))
        .select(
            "region",
            "month",
            "invoice_count",
            hll_sketch_estimate("this_month").alias("month_vendors"),
            hll_sketch_estimate("this_year").alias("trailing_year_vendors"),
        )
    )


def approx_amount_quantiles(invoices: DataFrame) -> DataFrame:
    """Estimate invoice amount quantiles per platform and year, along with the exact min and max."""
    quantiles = percentile_approx(
        "amount_usd", list(QUANTILES.values()), _RANK_ACCURACY
    )
    return (
        invoices.filter(all_not_null("amount_usd"))
        .groupBy("platform", year("invoice_date").alias("year"))
        .agg(
            count("*").alias("invoice_count"),
            F.min("amount_usd").alias("min_usd"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("amount_usd").alias("max_usd"),
        )
    )


def approx_exception_vendors(invoices: DataFrame) -> DataFrame:
    """Find vendors that account for about 1% or more of a platform's disputes and rejections."""
    top_vendors = expr(
        f"approx_top_k(vendor_id, {_MAX_REPORTED_VENDORS}, {_SKETCH_COUNTERS})"
    )
    return (
        invoices.filter(is_exception() & all_not_null("vendor_id"))
        .groupBy("platform")
        .agg(top_vendors.alias("frequent"), count("*").alias("platform_exceptions"))
        .select(
            "platform",
            inline("frequent").alias("vendor_id", "estimated_exceptions"),
            "platform_exceptions",
        )
        .filter(
            col("estimated_exceptions")
            >= col("platform_exceptions") * _MIN_REPORTED_SHARE
        )
    )


def run_approx_active_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active vendors per region, by month and by trailing year."""
    return approx_active_vendors(read_table(spark, data_dir, FACT_INVOICE))


def run_approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of invoice amounts per platform and year."""
    return approx_amount_quantiles(read_table(spark, data_dir, FACT_INVOICE))


def run_approx_exception_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which vendors have the most exceptions on each platform."""
    return approx_exception_vendors(read_table(spark, data_dir, FACT_INVOICE))
