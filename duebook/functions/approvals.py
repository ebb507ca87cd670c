"""Column expressions for evaluating the approval-time SLO on the approval log."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from duebook.functions.numbers import as_column

APPROVAL_SEGMENT = ("region", "platform", "approver_type")


def met_target(
    days: Column | str = "days_to_approve", target: Column | str = "slo_target_days"
) -> Column:
    """Check whether an approval met its SLO. A null duration or target gives false, never null."""
    return coalesce(as_column(days) <= as_column(target), lit(False))
