"""Persisted month-end snapshots of each vendor's aging."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.analytics.past_aging import aging_at_month_ends
from duebook.functions.dates import is_one_of, month_ends
from duebook.operators.keyed import union_by_name
from duebook.policy import HISTORY_START, LAST_CLOSE
from duebook.schema import FACT_INVOICE
from duebook.sources.tables import read_table
from duebook.sources.versioned import VersionedTable
from duebook.sources.workspace import resolve_output_dir


class AgingHistory:
    """A table of aging snapshots, partitioned by month end.

    Each commit's metadata maps every month end to the part that contains it. This distinguishes an
    empty snapshot from a missing one, and lets a rebuild overwrite only selected month ends.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._table = VersionedTable(spark, f"{output_dir}/aging_history")

    def finished(self) -> set[date]:
        head = self._table.head()
        return (
            {date.fromisoformat(month_end) for month_end in head.note}
            if head
            else set()
        )

    def rebuild(self, invoices_df: DataFrame, snapshot_dates: Sequence[date]) -> None:
        """Compute and overwrite the snapshots for the given month ends."""
        head = self._table.head()
        part_index_by_date, new_part_index = (
            (head.note, len(head.parts)) if head else ({}, 0)
        )
        # Without the rebalance every task would write a file for every month end.
        snapshots_df = aging_at_month_ends(invoices_df, snapshot_dates).hint(
            "rebalance", "month_end"
        )
        metadata = part_index_by_date | {
            month_end.isoformat(): new_part_index for month_end in snapshot_dates
        }
        self._table.write(
            snapshots_df, onto=head, partition_by=["month_end"], note=metadata
        )

    def complete(self, invoices_df: DataFrame, snapshot_dates: Sequence[date]) -> None:
        """Backfill any missing snapshots for the given month ends."""
        if missing_dates := sorted(set(snapshot_dates) - self.finished()):
            self.rebuild(invoices_df, missing_dates)

    def read(self, snapshot_dates: Sequence[date]) -> DataFrame:
        head = self._table.head()
        dates_by_part = {}
        for month_end in snapshot_dates:
            dates_by_part.setdefault(
                head.parts[head.note[month_end.isoformat()]], []
            ).append(month_end)
        return union_by_name(
            self._table.read_parts(head, part).filter(
                is_one_of("month_end", part_dates)
            )
            for part, part_dates in dates_by_part.items()
        )


def run_month_end_aging_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first: date = HISTORY_START,
    last: date = LAST_CLOSE,
    rebuild: bool = False,
) -> DataFrame:
    """Write each vendor's aging snapshot for every month end from ``first`` to ``last``.

    Existing snapshots are overwritten only if ``rebuild`` is set.
    """
    snapshot_dates = month_ends(first, last)
    invoices_df = read_table(spark, data_dir, FACT_INVOICE)
    history = AgingHistory(spark, resolve_output_dir(spark, output_dir))
    if rebuild:
        history.rebuild(invoices_df, snapshot_dates)
    else:
        history.complete(invoices_df, snapshot_dates)
    return history.read(snapshot_dates)
