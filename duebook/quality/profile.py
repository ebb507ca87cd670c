"""Column profiling for the raw invoice feed, by source platform."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, struct, when

from duebook.functions.numbers import sum_counts
from duebook.schema import FACT_INVOICE, INVOICE_FEED
from duebook.sources.tables import read_table


def profile_invoice_feed(records: DataFrame) -> DataFrame:
    """Compute null, empty and distinct counts, max length and mode per platform and column.

    All statistics are exact. They come from one frequency table, which is partitioned by value to
    avoid skew when one platform sends most of the records.
    """
    profiled_columns = [name for name in FACT_INVOICE.columns if name != "platform"]
    value, frequency = col("value"), col("count")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-frequency).alias("rarity"), value))
    )
    return (
        records.select("record_id", *FACT_INVOICE.columns)
        .distinct()
        .unpivot("platform", profiled_columns, "column_name", "value")
        .groupBy("platform", "column_name", "value")
        .count()
        .groupBy("platform", "column_name")
        .agg(
            sum_counts(frequency).alias("record_count"),
            sum_counts(frequency, value.isNull()).alias("null_count"),
            sum_counts(frequency, value == "").alias("empty_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["rarity"], lit(0)).alias("top_count"),
        )
    )


def run_profile_invoice_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw invoice column per source platform."""
    return profile_invoice_feed(read_table(spark, data_dir, INVOICE_FEED))
