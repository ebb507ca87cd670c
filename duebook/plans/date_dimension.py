"""The date dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    date_add,
    date_format,
    dayofyear,
    explode,
    last_day,
    lit,
    make_date,
    month,
    quarter,
    sequence,
    weekofyear,
)

from duebook.functions.dates import date_literal
from duebook.operators.keyed import union_by_name
from duebook.schema import DATE, DIM_DATE, FACT_INVOICE, FACT_SLO_LOG
from duebook.sources.published import publish
from duebook.sources.tables import read_table, read_tables
from duebook.sources.workspace import resolve_output_dir


def build_calendar(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Build a calendar with one row per day from ``start`` to ``end``, inclusive."""
    date_key = date_add(date_literal(start), col("id").cast("int"))
    offsets_df = spark.range((end - start).days + 1, numPartitions=1)
    return _with_date_attributes(offsets_df.select(date_key.alias("date_key")))


def build_calendar_for_facts(*fact_dfs: DataFrame) -> DataFrame:
    """Build a daily calendar for the full years spanned by the date columns of ``fact_dfs``."""

    def select_date_bounds(fact_df: DataFrame) -> DataFrame:
        dates = array(
            *(field.name for field in fact_df.schema if field.dataType == DATE)
        )
        return fact_df.select(
            array_min(dates).alias("first"), array_max(dates).alias("last")
        )

    year = col("year")
    year_start = make_date(year, lit(1), lit(1))
    days_in_year = dayofyear(make_date(year, lit(12), lit(31)))
    return (
        union_by_name(select_date_bounds(fact_df) for fact_df in fact_dfs)
        .agg(sequence(F.year(F.min("first")), F.year(F.max("last"))).alias("years"))
        .select(explode("years").alias("year"))
        .withColumn("offset", explode(sequence(lit(0), days_in_year - 1)))
        .withColumn("date_key", date_add(year_start, col("offset")))
        .transform(_with_date_attributes)
    )


def _with_date_attributes(days: DataFrame) -> DataFrame:
    """Derive date attributes. Weeks follow ISO 8601, so early January can be in week 52 or 53."""
    date_key = col("date_key")
    return days.select(
        date_key,
        F.year(date_key).alias("year"),
        quarter(date_key).alias("quarter"),
        month(date_key).alias("month"),
        date_format(date_key.cast("timestamp_ntz"), "MMMM").alias("month_name"),
        weekofyear(date_key).alias("week_of_year"),
        (date_key == last_day(date_key)).alias("is_month_end"),
    )


def read_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the date dimension from ``data_dir``, or build it from the fact tables if missing."""
    try:
        return read_table(spark, data_dir, DIM_DATE)
    except FileNotFoundError:
        return run_dim_date(spark, data_dir)


def run_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension for all years spanned by invoices and approvals."""
    return build_calendar_for_facts(
        *read_tables(spark, data_dir, FACT_INVOICE, FACT_SLO_LOG)
    )


def run_build_dim_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the date dimension as ``dim_date``, overwriting any existing table."""
    path = f"{resolve_output_dir(spark, output_dir)}/{DIM_DATE.name}"
    return publish(run_dim_date(spark, data_dir), path)
