"""Column expressions for change data capture (CDC) logs."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Changes are applied in this order, regardless of arrival time. Snapshot rows are null in both
# columns, so they sort before all of their changes.
CHANGE_ORDER = ("changed_at", "change_id")


def is_insert() -> Column:
    return col("op").eqNullSafe("I")


def is_delete() -> Column:
    return col("op").eqNullSafe("D")


def invoice_state() -> Column:
    """Return the invoice's status after the change, or ``Deleted`` for a delete."""
    return when(is_delete(), "Deleted").otherwise(col("status"))
