"""Budget variance and trend analysis for quarterly paid spend."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when, year

from duebook.functions.dates import quarter_start
from duebook.functions.invoices import is_paid
from duebook.functions.numbers import MONEY, percent, total
from duebook.operators.keyed import union_by_name
from duebook.operators.series import fill_gaps
from duebook.schema import BUDGET_LINES, FACT_INVOICE
from duebook.sources.tables import read_table, read_tables


def _sum_by_region_quarter(
    df: DataFrame, date_col: str, amount_col: str, output_col: str
) -> DataFrame:
    return (
        df.filter(col(date_col).isNotNull())
        .groupBy("region", quarter_start(date_col).alias("quarter"))
        .agg(total(amount_col).alias(output_col))
    )


def _quarterly_spend(invoices: DataFrame) -> DataFrame:
    return _sum_by_region_quarter(
        invoices.filter(is_paid()), "invoice_date", "amount_usd", "spend_usd"
    )


def ytd_spend_vs_budget(invoices: DataFrame, budget_lines: DataFrame) -> DataFrame:
    """Compare spend with budget per region and quarter, including calendar year-to-date totals."""
    budget = _sum_by_region_quarter(
        budget_lines, "budget_date", "budget_usd", "budget_usd"
    )
    ytd_window = Window.partitionBy("region", year("quarter")).orderBy("quarter")
    ytd_spend = col("ytd_spend_usd")
    ytd_budget = col("ytd_budget_usd")
    return (
        union_by_name([_quarterly_spend(invoices), budget])
        .groupBy("region", "quarter")
        .agg(
            total("spend_usd").alias("spend_usd"),
            total("budget_usd").alias("budget_usd"),
        )
        .select(
            "*",
            F.sum("spend_usd").over(ytd_window).cast(MONEY).alias("ytd_spend_usd"),
            F.sum("budget_usd").over(ytd_window).cast(MONEY).alias("ytd_budget_usd"),
        )
        .select(
            "*",
            (ytd_spend - ytd_budget).cast(MONEY).alias("ytd_variance_usd"),
            percent(ytd_spend, ytd_budget).alias("budget_used_pct"),
        )
    )


def spend_acceleration(invoices: DataFrame) -> DataFrame:
    """Compute quarter-over-quarter and year-over-year spend changes per region.

    Missing quarters count as zero. Spend is accelerating when an increase exceeds the prior change.
    """
    region_window = Window.partitionBy("region").orderBy("quarter")
    spend = col("spend_usd")
    change = col("change_usd")
    prev_year_spend = lag(spend, 4).over(region_window)
    return (
        fill_gaps(
            _quarterly_spend(invoices), "quarter", step="quarter", group=["region"]
        )
        .withColumn("change_usd", (spend - lag(spend).over(region_window)).cast(MONEY))
        .withColumn(
            "acceleration_usd", (change - lag(change).over(region_window)).cast(MONEY)
        )
        .select(
            "*",
            ((change > 0) & (col("acceleration_usd") > 0)).alias("is_accelerating"),
            when(
                prev_year_spend > 0, percent(spend - prev_year_spend, prev_year_spend)
            ).alias("yoy_pct"),
        )
        .fillna({"is_accelerating": False})
    )


def run_ytd_spend_vs_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare year-to-date paid spend with budget per region and quarter."""
    return ytd_spend_vs_budget(
        *read_tables(spark, data_dir, FACT_INVOICE, BUDGET_LINES)
    )


def run_spend_acceleration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the regions and quarters in which paid spend is accelerating."""
    return spend_acceleration(read_table(spark, data_dir, FACT_INVOICE))
