"""Business rules for open, paid and overdue invoices, as expressions on the invoice table."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, datediff, lit, when


def is_paid() -> Column:
    return col("status") == "Paid"


def is_open() -> Column:
    """Check whether an invoice is neither paid nor rejected. A null status is not open."""
    return ~col("status").isin("Paid", "Rejected")


def is_exception() -> Column:
    return col("status").isin("Disputed", "Rejected")


def is_stalled(as_of: Column) -> Column:
    """Check whether an invoice is past due and still pending approval."""
    return (col("status") == "Pending") & (col("due_date") < as_of)


def paid_early() -> Column:
    return col("paid_date") < col("due_date")


def days_to_pay() -> Column:
    return datediff("paid_date", "invoice_date")


def days_paid_late() -> Column:
    return datediff("paid_date", "due_date")


def days_granted() -> Column:
    return datediff("due_date", "invoice_date")


def days_overdue(as_of: Column) -> Column:
    return datediff(as_of, "due_date")


def aging_buckets(as_of: Column) -> dict[str, Column]:
    """Map each aging bucket name to its condition. Only overdue invoices match a bucket."""
    age_days = days_overdue(as_of)
    return {
        "aged_0_30": age_days.between(1, 30),
        "aged_31_60": age_days.between(31, 60),
        "aged_61_90": age_days.between(61, 90),
        "aged_90_plus": age_days > 90,
    }


def aging_bucket(as_of: Column) -> Column:
    """Return the name of the invoice's aging bucket, or ``not_aged``."""
    labels = [when(condition, name) for name, condition in aging_buckets(as_of).items()]
    return coalesce(*labels, lit("not_aged"))
