"""Root-cause and workload analysis for approval SLO compliance."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    dayofmonth,
    greatest,
    inline,
    lag,
    last_day,
    lit,
    row_number,
    struct,
    when,
)

from duebook.functions.dates import date_literal, month_start
from duebook.functions.invoices import is_exception
from duebook.functions.nulls import all_not_null
from duebook.functions.numbers import fraction, percent, sum_counts, total
from duebook.operators.keyed import duplicate_with_flag, union_by_name
from duebook.operators.series import fill_gaps
from duebook.policy import HISTORY_START, LAST_CLOSE
from duebook.reports.approvals import monthly_compliance
from duebook.schema import FACT_INVOICE, FACT_SLO_LOG
from duebook.sources.tables import read_table, read_tables

# A breach is marginal at 8-14 days to approve and severe at 15 or more, regardless of its target.
MARGINAL_DAYS = 8
SEVERE_DAYS = 15


def slo_deterioration(slo_log: DataFrame) -> DataFrame:
    """Return the months in which a region's reported compliance declined, with streak lengths."""
    region_window = Window.partitionBy("region").orderBy("month")
    current_pct = col("compliance_pct")
    prev_pct = col("prev_compliance_pct")
    is_decline = coalesce(current_pct < prev_pct, lit(False))
    last_non_decline_row = F.max(when(~is_decline, col("place"))).over(region_window)
    return (
        monthly_compliance(slo_log.filter(all_not_null("submitted_date")))
        .select(
            "region",
            "month",
            col("slo_compliance_pct").alias("compliance_pct"),
            lag("month").over(region_window).alias("prev_month"),
            lag("slo_compliance_pct").over(region_window).alias("prev_compliance_pct"),
            row_number().over(region_window).cast("long").alias("place"),
        )
        .withColumn("drop_points", F.round(prev_pct - current_pct, 1))
        .withColumn("falling_months", col("place") - last_non_decline_row)
        .filter(is_decline)
        .drop("place")
    )


def slo_breach_severity(slo_log: DataFrame) -> DataFrame:
    """Count breaches per region and month by duration: marginal, severe, short or unknown."""
    days = col("days_to_approve")
    return (
        slo_log.filter(~col("slo_met"))
        .groupBy("region", month_start("submitted_date").alias("month"))
        .agg(
            count("*").alias("breach_count"),
            count_if((days >= MARGINAL_DAYS) & (days < SEVERE_DAYS)).alias(
                "marginal_count"
            ),
            count_if(days >= SEVERE_DAYS).alias("severe_count"),
            count_if(days < MARGINAL_DAYS).alias("short_count"),
            count_if(days.isNull()).alias("unknown_count"),
        )
        .withColumn("severe_pct", percent("severe_count", "breach_count"))
    )


def approval_backlog(slo_log: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count submitted, completed, pending and overdue approvals per region and day in the period.

    Each approval is expanded into increment and decrement events, and their running totals give
    the daily backlog. The cost is therefore independent of how long approvals remain pending.
    """
    start = date_literal(start_date)
    submitted_offset, approved_offset = (
        datediff(date_col, start) for date_col in ("submitted_date", "approved_date")
    )
    target_days = col("slo_target_days").cast("long")
    breach_offset = submitted_offset + greatest(target_days + 1, lit(0))
    breaches_target = target_days.isNotNull() & (
        approved_offset.isNull() | (breach_offset < approved_offset)
    )
    event_offsets = {
        "period_starts": lit(0),
        "submitted": submitted_offset,
        "approved": approved_offset,
        "passed_target": when(breaches_target, breach_offset),
        "approved_past_target": when(breaches_target, approved_offset),
    }
    events = [
        struct(lit(event).alias("event"), offset.cast("long").alias("day"))
        for event, offset in event_offsets.items()
    ]

    def count_events(event: str) -> Column:
        return sum_counts("count", col("event") == event)

    # Clamp earlier events to the day before the period starts to form the opening balance.
    event_date = date_add(start, greatest("day", lit(-1)).cast("int"))
    running_window = Window.partitionBy("region").orderBy("backlog_date")
    backlog_delta = col("submitted_count") - col("approved_count")
    return (
        slo_log.filter(
            all_not_null("submitted_date")
            & (approved_offset.isNull() | (approved_offset >= submitted_offset))
        )
        .groupBy("region", "submitted_date", "approved_date", "slo_target_days")
        .count()
        .select("region", "count", inline(array(*events)))
        .filter(col("day") <= (end_date - start_date).days)
        .groupBy(event_date.alias("backlog_date"), "region")
        .agg(
            count_events("submitted").alias("submitted_count"),
            count_events("approved").alias("approved_count"),
            (
                count_events("passed_target") - count_events("approved_past_target")
            ).alias("past_growth"),
        )
        .transform(
            fill_gaps, "backlog_date", step="day", group=["region"], until=end_date
        )
        .withColumn("waiting_count", F.sum(backlog_delta).over(running_window))
        .withColumn("past_target_count", F.sum("past_growth").over(running_window))
        .filter(col("backlog_date") >= start)
        .drop("past_growth")
    )


def month_end_close_load(invoices: DataFrame, slo_log: DataFrame) -> DataFrame:
    """Compare invoice volume and SLO compliance on each month's last day with its other days."""
    daily_invoices = invoices.groupBy(col("invoice_date").alias("day")).agg(
        count("*").alias("invoices"), F.sum("amount_usd").alias("amount")
    )
    daily_approvals = slo_log.groupBy(col("submitted_date").alias("day")).agg(
        count("*").alias("approvals"), count_if("slo_met").alias("met")
    )
    in_bucket = col("is_month_end") == (col("day") == last_day("day"))
    day_count = when(col("is_month_end"), 1).otherwise(dayofmonth(last_day("day")) - 1)
    return (
        union_by_name([daily_invoices, daily_approvals])
        .filter(all_not_null("day"))
        .transform(duplicate_with_flag, "is_month_end")
        .withColumn("day_count", day_count)
        .groupBy(month_start("day").alias("month"), "is_month_end", "day_count")
        .agg(
            sum_counts("invoices", in_bucket).alias("invoice_count"),
            total("amount", in_bucket).alias("invoice_usd"),
            fraction(sum_counts("invoices", in_bucket), "day_count").alias(
                "invoices_per_day"
            ),
            sum_counts("approvals", in_bucket).alias("process_count"),
            percent(
                sum_counts("met", in_bucket), sum_counts("approvals", in_bucket)
            ).alias("slo_compliance_pct"),
        )
    )


def platform_scorecard(invoices: DataFrame, slo_log: DataFrame) -> DataFrame:
    """Compute invoice exception and SLO breach counts and rates per platform, region and month."""
    exceptions = invoices.groupBy(
        "platform", "region", month_start("invoice_date").alias("month")
    ).agg(
        count("*").alias("invoice_count"),
        count_if(is_exception()).alias("exception_count"),
    )
    breaches = slo_log.groupBy(
        "platform", "region", month_start("submitted_date").alias("month")
    ).agg(
        count("*").alias("process_count"),
        count_if(~col("slo_met")).alias("breach_count"),
    )
    count_cols = ("invoice_count", "exception_count", "process_count", "breach_count")
    return (
        union_by_name([exceptions, breaches])
        .groupBy("platform", "region", "month")
        .agg(*(sum_counts(name).alias(name) for name in count_cols))
        .withColumn("exception_rate_pct", percent("exception_count", "invoice_count"))
        .withColumn("breach_rate_pct", percent("breach_count", "process_count"))
    )


def run_slo_deterioration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months in which a region's approval compliance declined."""
    return slo_deterioration(read_table(spark, data_dir, FACT_SLO_LOG))


def run_slo_breach_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count approval SLO breaches by severity per region and month."""
    return slo_breach_severity(read_table(spark, data_dir, FACT_SLO_LOG))


def run_approval_backlog(
    spark: SparkSession,
    data_dir: str,
    first: date = HISTORY_START,
    last: date = LAST_CLOSE,
) -> DataFrame:
    """Compute the daily approval backlog per region."""
    return approval_backlog(read_table(spark, data_dir, FACT_SLO_LOG), first, last)


def run_month_end_close_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare month-end workload and compliance with the rest of the month."""
    return month_end_close_load(
        *read_tables(spark, data_dir, FACT_INVOICE, FACT_SLO_LOG)
    )


def run_platform_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exception and breach rates per platform, region and month."""
    return platform_scorecard(*read_tables(spark, data_dir, FACT_INVOICE, FACT_SLO_LOG))
