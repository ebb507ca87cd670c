"""Test that lookup joins stay eligible for AQE skew handling when broadcasting is disabled.

Spark only splits skewed partitions when both sides of a join read directly from a shuffle.
"""

from functools import partial

from pyspark.sql import DataFrameWriter

from duebook.cli import find_jobs
from duebook.session import run_concurrently
from tests.support import override_spark_conf

JOBS_WITH_LOOKUPS = """
    category_concentration check_foreign_key check_primary_key credit_note_allocation
    duplicate_invoices escalation_queue invoice_anomaly_scores invoice_file_exchange
    late_payment_model load_invoice_batches_strict load_invoices merge_vendor_changes
    payment_days_percentiles payment_run_proposal payment_timing_flags spend_cube
    stream_discount_alerts stream_invoice_aging stream_invoice_ingest vendor_amount_outliers
    vendor_category_fill vendor_duplicate_clusters vendor_scorecard vendor_spend_concentration
""".split()


def _get_children(node) -> list:
    children = node.children()
    return [children.apply(index) for index in range(children.size())]


def _find_shuffled_lookups(node):
    if node.nodeName() == "SortMergeJoin" and "isnull(" in node.leftKeys().toString():
        yield node
    for child in _get_children(node):
        yield from _find_shuffled_lookups(child)


def _is_shuffled(side) -> bool:
    return side.nodeName() == "Sort" and side.child().nodeName() == "Exchange"


def test_lookup_joins_are_eligible_for_skew_optimisation(
    spark, awkward_dir, monkeypatch
):
    queries, original_init = [], DataFrameWriter.__init__

    def record_write(writer, df):
        queries.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_write)
    jobs = find_jobs()
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        job_calls = [
            partial(jobs[name], spark, awkward_dir) for name in JOBS_WITH_LOOKUPS
        ]
        queries += run_concurrently(spark, job_calls)
        plans = [df._jdf.queryExecution().executedPlan() for df in queries]

    initial_plans = [
        plan.initialPlan() for plan in plans if plan.nodeName() == "AdaptiveSparkPlan"
    ]
    lookup_joins = [
        join for plan in initial_plans for join in _find_shuffled_lookups(plan)
    ]
    ineligible_joins = [
        join for join in lookup_joins if not all(map(_is_shuffled, _get_children(join)))
    ]
    assert len(lookup_joins) >= len(JOBS_WITH_LOOKUPS)
    assert [join.simpleString(10) for join in ineligible_joins] == []
