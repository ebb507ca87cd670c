"""Streaming metrics, using Spark's state store for deduplication and running counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    lit,
    sequence,
)

from duebook.functions.approvals import met_target
from duebook.functions.changes import is_delete
from duebook.functions.numbers import percent, sum_counts
from duebook.quality.records import (
    is_type_violation,
    is_outside_domain,
    typed_value,
    with_raw_text_columns,
)
from duebook.reports.approvals import monthly_compliance
from duebook.schema import FACT_SLO_LOG, INVOICE_CHANGES, SLO_FEED
from duebook.sources.workspace import resolve_output_dir
from duebook.streaming.runner import (
    deduplicate_stream,
    maintain_summary_table,
    read_stream,
)

WINDOW_DAYS = 7


def parse_valid_approvals(records: DataFrame) -> DataFrame:
    """Return deduplicated approval records with a valid region, date, duration and target."""
    fields = {field.name: field for field in FACT_SLO_LOG.fields}
    metric_fields = [
        fields[name]
        for name in ("submitted_date", "days_to_approve", "slo_target_days")
    ]
    is_invalid = greatest(
        is_outside_domain(fields["region"]), *map(is_type_violation, metric_fields)
    )
    return (
        with_raw_text_columns(records, SLO_FEED)
        .filter(~col("malformed") & ~is_invalid)
        .select(
            "record_id",
            "region",
            *(typed_value(field).alias(field.name) for field in metric_fields),
        )
        .transform(deduplicate_stream, "record_id")
        .withColumn("slo_met", met_target())
    )


def count_daily_exceptions(changes: DataFrame) -> DataFrame:
    """Count inserts and updates per day and platform, with disputed and rejected subtotals."""
    return (
        changes.filter(~is_delete())
        .select(
            "change_id",
            col("changed_at").cast("date").alias("day"),
            "platform",
            "status",
        )
        .transform(deduplicate_stream, "change_id")
        .groupBy("day", "platform")
        .agg(
            count("*").alias("change_count"),
            count_if(col("status") == "Disputed").alias("disputed_count"),
            count_if(col("status") == "Rejected").alias("rejected_count"),
        )
    )


def aggregate_sliding_weeks(days: DataFrame) -> DataFrame:
    """Roll up daily counts into 7-day windows sliding by one day. Only daily totals are exploded."""
    day_offsets = explode(sequence(lit(0), lit(WINDOW_DAYS - 1)))
    count_columns = ("change_count", "disputed_count", "rejected_count")
    exception_count = col("disputed_count") + col("rejected_count")
    return (
        days.withColumn("days_in", day_offsets)
        .groupBy(date_sub("day", col("days_in")).alias("window_start"), "platform")
        .agg(*(sum_counts(name).alias(name) for name in count_columns))
        .withColumn("exception_rate_pct", percent(exception_count, "change_count"))
    )


def run_stream_slo_compliance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update approval SLO compliance per region and month from the raw approval feed."""
    approvals = parse_valid_approvals(read_stream(spark, data_dir, SLO_FEED))
    path = f"{resolve_output_dir(spark, output_dir)}/live_slo_compliance"
    return maintain_summary_table(monthly_compliance(approvals), path)


def run_stream_platform_exceptions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each platform's exception rate over a 7-day sliding window of invoice changes."""
    daily_counts = count_daily_exceptions(read_stream(spark, data_dir, INVOICE_CHANGES))
    path = f"{resolve_output_dir(spark, output_dir)}/live_platform_exceptions"
    return maintain_summary_table(daily_counts, path, finish=aggregate_sliding_weeks)
