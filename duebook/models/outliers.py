"""Detect outliers in each vendor's invoice amounts with iterative sigma clipping."""

import math
from collections.abc import Iterator
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    collect_list,
    greatest,
    least,
    lit,
    log,
    stddev_samp,
    struct,
)

from duebook.functions.nulls import all_not_null
from duebook.functions.numbers import sum_counts
from duebook.operators.keyed import join_lookup, union_by_name
from duebook.schema import FACT_INVOICE
from duebook.sources.tables import read_table
from duebook.sources.workspace import materialize, release

MAX_DEVIATIONS = 3

# In a smaller sample, no value can be three sample standard deviations from the mean.
MIN_INVOICES = 11


def vendor_amount_outliers(invoices: DataFrame) -> DataFrame:
    """Sigma-clip each vendor's log amounts until convergence and return the outliers.

    An extreme outlier inflates the standard deviation and masks smaller ones, so clipping repeats
    on the remaining values. Each pass only tightens the vendor's bounds. A single final join then
    identifies the pass that removed each outlier.
    """
    log_amount = col("size")
    removal_pass = col("removal")
    amounts = invoices.filter(
        all_not_null("vendor_id") & (col("amount_usd") > 0)
    ).select("invoice_id", "vendor_id", "amount_usd", log("amount_usd").alias("size"))
    bounds = (
        union_by_name(
            _iter_sigma_clipping_passes(amounts.select("vendor_id", log_amount))
        )
        .groupBy("vendor_id")
        .agg(
            F.max("low").alias("low"),
            F.min("high").alias("high"),
            collect_list(struct("number", "mean", "deviation", "low", "high")).alias(
                "passes"
            ),
        )
    )
    excluding_passes = F.filter(
        "passes", lambda p: ~log_amount.between(p["low"], p["high"])
    )
    return (
        join_lookup(amounts, bounds, ["vendor_id"], "inner")
        .filter(~_in_range(log_amount))
        .withColumn("removal", array_min(excluding_passes))
        .select(
            "invoice_id",
            "vendor_id",
            "amount_usd",
            removal_pass["number"].alias("removal_round"),
            ((log_amount - removal_pass["mean"]) / removal_pass["deviation"]).alias(
                "z_score"
            ),
        )
    )


def _in_range(log_amount: Column) -> Column:
    return log_amount.between(col("low"), col("high"))


def _iter_sigma_clipping_passes(working_df: DataFrame) -> Iterator[DataFrame]:
    """Yield each pass's updated bounds for the vendors that have outliers in that pass.

    The working set is rematerialized only when it would shrink by at least half. Converged vendors
    are soon pruned, while a large vendor that needs many passes is rescanned rather than rewritten.
    """
    remaining = working_df.withColumns({"low": lit(-math.inf), "high": lit(math.inf)})
    working_count, materialized = math.inf, []
    for pass_number in count(1):
        bounds = materialize(_compute_clipping_bounds(remaining))
        yield bounds.withColumn("number", lit(pass_number))
        unconverged_count = bounds.agg(sum_counts("invoices")).first()[0]
        if not unconverged_count:
            release(*materialized)
            return
        remaining = join_lookup(
            working_df,
            bounds.select("vendor_id", "low", "high"),
            ["vendor_id"],
            "inner",
        )
        remaining = remaining.filter(_in_range(col("size")))
        if unconverged_count <= working_count / 2:
            remaining = materialize(remaining, superseding=materialized)
            materialized = [remaining]
            working_df = remaining.select(*working_df.columns)
            working_count = unconverged_count


def _compute_clipping_bounds(remaining: DataFrame) -> DataFrame:
    mean = avg("size")
    stddev = stddev_samp("size")
    lowest = col("lowest")
    highest = col("highest")
    return (
        remaining.groupBy("vendor_id")
        .agg(
            F.count("*").alias("invoices"),
            mean.alias("mean"),
            stddev.alias("deviation"),
            greatest(F.max("low"), mean - MAX_DEVIATIONS * stddev).alias("low"),
            least(F.min("high"), mean + MAX_DEVIATIONS * stddev).alias("high"),
            F.min("size").alias("lowest"),
            F.max("size").alias("highest"),
        )
        .filter((col("invoices") >= MIN_INVOICES) & (lowest < highest))
        .filter(~(_in_range(lowest) & _in_range(highest)))
    )


def run_vendor_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invoices whose amounts are outliers for their vendor."""
    return vendor_amount_outliers(read_table(spark, data_dir, FACT_INVOICE))
