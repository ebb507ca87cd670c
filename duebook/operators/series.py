"""Gap filling for time series already aggregated to one row per group and period."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    when,
)

from duebook.functions.dates import date_literal, month_number

_MONTHS_PER_STEP = {"month": 1, "quarter": 3}


def fill_gaps(
    series: DataFrame,
    period: str,
    step: str,
    group: Sequence[str] = (),
    until: date | None = None,
) -> DataFrame:
    """Add a zero-filled row for each missing day, month or quarter after a group's first period.

    Each series ends at the group's last period, or is extended to the period containing ``until``.
    """
    period_start = col(period)
    offset = col("_offset")

    def count_periods_to(end_date: Column) -> Column:
        if step == "day":
            return datediff(end_date, period_start)
        return (
            (month_number(end_date) - month_number(period_start))
            / _MONTHS_PER_STEP[step]
        ).cast("int")

    def fill_column(name: str) -> Column:
        if name in group:
            return col(name)
        if name != period:
            return when(offset == 0, col(name)).otherwise(0)
        if step == "day":
            return date_add(period_start, offset)
        return add_months(period_start, offset * _MONTHS_PER_STEP[step])

    next_period = lead(period).over(Window.partitionBy(*group).orderBy(period))
    trailing_periods = (
        greatest(count_periods_to(date_literal(until)), lit(0)) if until else lit(0)
    )
    return (
        series.withColumn(
            "_missing", coalesce(count_periods_to(next_period) - 1, trailing_periods)
        )
        .withColumn("_offset", explode(sequence(lit(0), "_missing")))
        .select(*(fill_column(name).alias(name) for name in series.columns))
    )
