"""Reports on the approval-time SLO."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from duebook.functions.approvals import APPROVAL_SEGMENT
from duebook.functions.dates import month_start
from duebook.functions.numbers import percent, rounded_mean
from duebook.schema import FACT_SLO_LOG
from duebook.sources.tables import read_table


def monthly_compliance(log: DataFrame) -> DataFrame:
    """Compute the ``slo_compliance`` metrics without sorting. Supports streaming DataFrames."""
    return log.groupBy("region", month_start("submitted_date").alias("month")).agg(
        count("*").alias("total_processes"),
        count_if("slo_met").alias("slo_met_count"),
        percent(count_if("slo_met"), count("*")).alias("slo_compliance_pct"),
        rounded_mean("days_to_approve").alias("avg_days_to_approve"),
    )


def slo_compliance(log: DataFrame) -> DataFrame:
    """Return the share of approvals that met their SLO target, by submission month and region."""
    return monthly_compliance(log).orderBy("month", "region")


def slo_breach_breakdown(log: DataFrame) -> DataFrame:
    """Summarize SLO breaches by region, platform and approver level, most frequent first.

    A null duration or target counts as a breach, and each average ignores rows with null inputs.
    """
    days_over = col("days_to_approve").cast("long") - col("slo_target_days")
    return (
        log.filter(~col("slo_met"))
        .groupBy(*APPROVAL_SEGMENT)
        .agg(
            count("*").alias("breach_count"),
            rounded_mean("days_to_approve").alias("avg_days_to_approve"),
            F.max("days_to_approve").alias("max_days_to_approve"),
            rounded_mean(days_over).alias("avg_days_over_slo"),
        )
        .orderBy(desc("breach_count"), *APPROVAL_SEGMENT)
    )


def run_slo_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approval SLO compliance per region and month."""
    return slo_compliance(read_table(spark, data_dir, FACT_SLO_LOG))


def run_slo_breach_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report SLO breach counts and days over target per approval segment."""
    return slo_breach_breakdown(read_table(spark, data_dir, FACT_SLO_LOG))
