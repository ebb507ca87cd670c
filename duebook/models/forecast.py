"""Forecast each region's second-half invoice volume and spend from a mid-year cutoff."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    make_date,
    posexplode,
    size,
    when,
    year,
)

from duebook.functions.nulls import all_not_null
from duebook.functions.numbers import fraction, sum_counts, total
from duebook.policy import LAST_CLOSE
from duebook.schema import FACT_INVOICE
from duebook.sources.tables import read_table
from duebook.sources.workspace import materialize

# The current year, plus the previous year as a backtest.
FORECAST_YEARS = (LAST_CLOSE.year - 1, LAST_CLOSE.year)

_SECOND_HALF_MONTHS = range(7, 13)


def forecast_year_end_spend(
    invoices: DataFrame, years: Sequence[int] = FORECAST_YEARS
) -> DataFrame:
    """Forecast July to December for each of ``years`` from invoices dated up to 30 June that year.

    A month's count is the region's first-half count times that month's historical ratio to the
    first half, which captures both seasonality and growth. Ratios are pooled across regions, and
    are uniform if no earlier year has a complete first half. Spend is the count times the region's
    mean amount over its full history, which reduces sensitivity to individual large invoices.
    """
    monthly = (
        invoices.filter(
            all_not_null("region", "invoice_date") & (col("status") != "Rejected")
        )
        .groupBy(
            "region",
            year("invoice_date").alias("year"),
            F.month("invoice_date").alias("m"),
        )
        .agg(count("*").alias("invoices"), total("amount_usd").alias("amount"))
    )
    is_first_half = col("m") <= 6
    is_target_year = col("year") == col("target_year")
    history = (
        materialize(monthly)
        .withColumn("target_year", explode(lit(list(years))))
        .filter((col("year") < col("target_year")) | (is_target_year & is_first_half))
    )
    seasonality = (
        history.filter(~is_target_year)
        .groupBy("target_year", "year")
        .agg(
            size(collect_set(when(is_first_half, col("m")))).alias("months_seen"),
            sum_counts("invoices", is_first_half).alias("base"),
            *(
                sum_counts("invoices", col("m") == m).alias(f"in_{m}")
                for m in _SECOND_HALF_MONTHS
            ),
        )
        .filter(col("months_seen") == 6)
        .groupBy("target_year")
        .agg(
            array(
                *(
                    fraction(F.sum(f"in_{month}"), F.sum("base"))
                    for month in _SECOND_HALF_MONTHS
                )
            ).alias("ratios")
        )
    )
    region_stats = history.groupBy("target_year", "region").agg(
        sum_counts("invoices", is_target_year).alias("ytd_count"),
        total("amount", is_target_year).alias("ytd_actual_usd"),
        fraction(F.sum("amount"), F.sum("invoices")).alias("mean_amount"),
    )
    ratios = coalesce("ratios", lit([1 / 6] * 6))
    forecast_count = col("ytd_count") * col("ratio")
    remaining_spend = F.sum("forecast_usd").over(
        Window.partitionBy("cutoff_date", "region")
    )
    return (
        region_stats.join(seasonality, "target_year", "left")
        .select("*", posexplode(ratios).alias("ahead", "ratio"))
        .select(
            make_date("target_year", lit(6), lit(30)).alias("cutoff_date"),
            "region",
            make_date(
                "target_year", col("ahead") + _SECOND_HALF_MONTHS[0], lit(1)
            ).alias("month"),
            forecast_count.alias("forecast_count"),
            (forecast_count * col("mean_amount")).alias("forecast_usd"),
            "ytd_actual_usd",
        )
        .withColumn("year_end_usd", col("ytd_actual_usd") + remaining_spend)
    )


def run_year_end_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each region's volume and spend to year end, with last year as a backtest."""
    return forecast_year_end_spend(read_table(spark, data_dir, FACT_INVOICE))
