"""Detect newly submitted invoices that receive no decision within the approval target."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, make_dt_interval, when

from duebook.functions.changes import CHANGE_ORDER, is_delete, is_insert
from duebook.operators.ordered import NextValue, OrderedScan
from duebook.policy import APPROVAL_TARGET_DAYS
from duebook.schema import TIMESTAMP, INVOICE_CHANGES
from duebook.sources.merged import MergedTable
from duebook.sources.workspace import materialize, resolve_output_dir
from duebook.streaming.runner import for_each_batch, empty_batch_like, read_stream


def approval_events(changes: DataFrame) -> DataFrame:
    """Select submissions (pending inserts) and decisions (deletes or non-pending changes)."""
    is_pending = col("status") == "Pending"
    is_decision = is_delete() | ~is_pending
    return changes.filter(is_decision | (is_insert() & is_pending)).select(
        "invoice_id", *CHANGE_ORDER, is_decision.alias("is_decision")
    )


def match_submissions_to_decisions(events: DataFrame) -> DataFrame:
    """Return each submission with its deadline and next decision time. Events must be distinct."""
    deadline = col("changed_at") + make_dt_interval(lit(APPROVAL_TARGET_DAYS))
    return (
        OrderedScan(events, CHANGE_ORDER, group=["invoice_id"])
        .annotate(
            events, decided_at=NextValue(when(col("is_decision"), col("changed_at")))
        )
        .filter(~col("is_decision"))
        .select("change_id", "invoice_id", deadline.alias("deadline"), "decided_at")
    )


class ApprovalTimeoutTracker:
    """Persist submissions and their deadlines, with an event-time clock in the commit metadata.

    The clock is the maximum event time across all invoices, so a submission can time out without
    further events of its own. Late-arriving changes can clear a timeout or add an earlier
    submission, so events are retained. Each batch recomputes and upserts only affected invoices.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        events_path = f"{output_dir}/approval_events"
        self._events = MergedTable(
            spark, events_path, "change_id", CHANGE_ORDER, "invoice_id"
        )
        submissions_path = f"{output_dir}/approval_timeouts"
        self._watched = MergedTable(spark, submissions_path, "change_id", ["revision"])

    def has_started(self) -> bool:
        return self._watched.versions.head() is not None

    def apply(self, changes: DataFrame) -> None:
        max_event_time = greatest(F.max("changed_at"), self._clock())
        clock = changes.agg(max_event_time.cast("string")).first()[0]

        version = self._events.merge(approval_events(changes))
        events = self._events.added_by(version)
        if len(version.parts) > 1:
            events = materialize(
                self._events.read(version, only=events.select("invoice_id"))
            )
        submissions = match_submissions_to_decisions(events).withColumn(
            "revision", lit(version.number)
        )
        self._watched.merge(submissions, note={"clock": clock})

    def timed_out(self) -> DataFrame:
        pending_until = coalesce("decided_at", self._clock())
        return (
            self._watched.read()
            .filter(pending_until > col("deadline"))
            .drop("revision")
        )

    def _clock(self) -> Column:
        head = self._watched.versions.head()
        return lit(head.note["clock"] if head else None).cast(TIMESTAMP)


def run_stream_approval_timeouts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track and return new invoices that had no decision for more than seven days."""
    output_dir = resolve_output_dir(spark, output_dir)
    tracker = ApprovalTimeoutTracker(spark, output_dir)
    changes = read_stream(spark, data_dir, INVOICE_CHANGES)
    changes = changes.select("invoice_id", *CHANGE_ORDER, "op", "status")
    for_each_batch(changes, tracker.apply, f"{output_dir}/approval_timeouts_progress")
    if not tracker.has_started():
        tracker.apply(empty_batch_like(changes))
    return tracker.timed_out()
