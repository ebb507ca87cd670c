"""Audits for rows that pass all constraints but are inconsistent or conflict with vendor terms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    greatest,
    least,
    lit,
    struct,
    when,
)

from duebook.functions.approvals import met_target
from duebook.functions.changes import CHANGE_ORDER, is_delete, is_insert
from duebook.functions.invoices import days_granted, days_to_pay, is_paid
from duebook.functions.nulls import all_not_null
from duebook.operators.keyed import join_lookup, union_by_name
from duebook.operators.ordered import OrderedScan, PreviousValue
from duebook.schema import (
    DIM_VENDOR,
    FACT_INVOICE,
    FACT_SLO_LOG,
    INVOICE_CHANGES,
    VENDOR_CHANGES,
)
from duebook.sources.tables import read_table, read_tables


def audit_approval_durations(log: DataFrame) -> DataFrame:
    """Return approvals whose reported duration conflicts with their submitted and approved dates.

    ``verdict_differs`` flags rows whose SLO outcome would change if computed from the dates.
    """
    reported_days = col("days_to_approve")
    calendar_days = datediff("approved_date", "submitted_date")
    finding = (
        when(least(reported_days, calendar_days) < 0, "negative")
        .when(reported_days.isNull() & calendar_days.isNotNull(), "missing_duration")
        .when(reported_days.isNotNull() & calendar_days.isNull(), "missing_dates")
        .when(reported_days != calendar_days, "mismatch")
    )
    return log.select(
        "process_id",
        finding.alias("finding"),
        reported_days,
        calendar_days.alias("calendar_days"),
        (met_target(reported_days) != met_target(calendar_days)).alias(
            "verdict_differs"
        ),
    ).filter(all_not_null("finding"))


def payment_timing_flags(invoices: DataFrame, vendors: DataFrame) -> DataFrame:
    """Return invoices paid before issue or beyond terms, or whose status and paid date disagree."""
    paid = coalesce(is_paid(), lit(False))
    has_paid_date = col("paid_date").isNotNull()
    flags = {
        "paid_before_invoice": paid & (days_to_pay() < 0),
        "paid_beyond_terms": paid & (days_to_pay() > col("payment_terms_days")),
        "paid_without_date": paid & ~has_paid_date,
        "date_without_payment": ~paid & has_paid_date,
    }
    return (
        join_lookup(
            invoices, vendors.select("vendor_id", "payment_terms_days"), ["vendor_id"]
        )
        .select(
            "invoice_id",
            "vendor_id",
            days_to_pay().alias("days_to_pay"),
            *(coalesce(flag, lit(False)).alias(name) for name, flag in flags.items()),
        )
        .filter(greatest(*flags))
    )


def audit_due_date_terms(
    invoice_changes: DataFrame, vendor_changes: DataFrame, vendors: DataFrame
) -> DataFrame:
    """Compare each inserted invoice's days until due with its vendor's terms at insert time.

    This is an as-of join: inserts and versions of the terms are unioned into one timeline per
    vendor, where each insert takes the preceding version. That avoids joining every invoice to
    every version.
    """
    inserts = invoice_changes.filter(is_insert()).select(
        *CHANGE_ORDER,
        "invoice_id",
        "vendor_id",
        days_granted().alias("granted_days"),
        lit(True).alias("is_entry"),
    )
    terms = when(~is_delete(), col("payment_terms_days")).alias("days")
    versions = union_by_name([vendors, vendor_changes]).select(
        *CHANGE_ORDER,
        "vendor_id",
        struct(terms).alias("terms"),
        lit(False).alias("is_entry"),
    )
    timeline = union_by_name([inserts, versions])
    scan = OrderedScan(
        timeline, ["changed_at", "is_entry", "change_id"], group=["vendor_id"]
    )

    granted_days = col("granted_days")
    terms_days = col("in_force.days")
    comparison = (
        when(granted_days < terms_days, "shorter")
        .when(granted_days == terms_days, "equal")
        .when(granted_days > terms_days, "longer")
        .otherwise("unknown")
    )
    return (
        scan.annotate(timeline.distinct(), in_force=PreviousValue(col("terms")))
        .filter("is_entry")
        .select(
            "change_id",
            "invoice_id",
            "vendor_id",
            terms_days.alias("terms_days"),
            granted_days,
            comparison.alias("verdict"),
        )
    )


def run_approval_duration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List approvals whose duration and dates disagree."""
    return audit_approval_durations(read_table(spark, data_dir, FACT_SLO_LOG))


def run_payment_timing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invoices with a suspicious payment date."""
    return payment_timing_flags(*read_tables(spark, data_dir, FACT_INVOICE, DIM_VENDOR))


def run_due_date_terms_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check new invoices' due dates against the payment terms in effect at insert time."""
    tables = read_tables(spark, data_dir, INVOICE_CHANGES, VENDOR_CHANGES, DIM_VENDOR)
    return audit_due_date_terms(*tables)
