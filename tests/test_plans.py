"""Test that multi-step jobs produce the same tables across failures, batching and reruns."""

import csv
import json
import re
from datetime import date

import pytest
from pyspark.sql.functions import col

from duebook.cli import find_jobs
from duebook.functions.dates import month_ends
from duebook.plans import merges, publishing
from duebook.plans.aging_history import AgingHistory, run_month_end_aging_history
from duebook.plans.date_dimension import build_calendar_for_facts, run_build_dim_date
from duebook.plans.incremental import monthly_volume_totals, get_restatements
from duebook.plans.monthly_cycle import CONTROL_COLUMNS, run_monthly_reports
from duebook.policy import HISTORY_START, LAST_CLOSE
from duebook.schema import (
    DIM_DATE,
    DIM_VENDOR,
    FACT_INVOICE,
    FACT_SLO_LOG,
    INVOICE_CHANGES,
    VENDOR_CHANGES,
)
from duebook.sources.tables import read_table
from duebook.sources.versioned import VersionedTable
from duebook.sql_text import load_sql
from tests.support import (
    format_rows,
    assert_matches_sql,
    assert_same_rows,
    create_df,
    get_physical_plan,
    read_rows,
    expect_failure_before_commit,
    collect_tuples,
)


@pytest.fixture
def invoices(spark, awkward_dir):
    return read_table(spark, awkward_dir, FACT_INVOICE)


@pytest.fixture
def increments(spark, awkward_dir):
    """Split the change log into three batches with overlapping time ranges."""
    changes = read_rows(awkward_dir, INVOICE_CHANGES)
    return [create_df(spark, INVOICE_CHANGES, changes[start::3]) for start in range(3)]


def test_monthly_cycle_rerun_writes_only_missing_reports(spark, awkward_dir, tmp_path):
    report_dir = f"{tmp_path}/{LAST_CLOSE}"
    tables = {
        name: VersionedTable(spark, f"{report_dir}/{name}") for name in CONTROL_COLUMNS
    }
    with expect_failure_before_commit("cumulative_spend"):
        run_monthly_reports(spark, awkward_dir, str(tmp_path))
    assert [name for name, table in tables.items() if not table.head()] == [
        "cumulative_spend"
    ]

    resumed = run_monthly_reports(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(resumed, awkward_dir, load_sql("monthly_reports"))
    for name, table in tables.items():
        assert table.head().number == 1
        assert_matches_sql(table.read(), awkward_dir, load_sql(name))


def test_merge_handles_failed_and_replayed_batches(
    spark, awkward_dir, invoices, increments, tmp_path
):
    first, second, third = increments
    after_first = collect_tuples(
        merges.merge_invoice_changes(invoices, first, str(tmp_path))
    )
    with expect_failure_before_commit("fact_invoice"):
        merges.merge_invoice_changes(invoices, second, str(tmp_path))
    assert_same_rows(
        collect_tuples(read_table(spark, str(tmp_path), FACT_INVOICE)), after_first
    )

    for batch in (second, third, first):
        merged = merges.merge_invoice_changes(invoices, batch, str(tmp_path))
    assert_matches_sql(merged, awkward_dir, load_sql("merge_invoice_changes"))


def test_incremental_totals_handle_failures_and_replays(
    awkward_dir, invoices, increments, tmp_path
):
    def load_totals():
        return monthly_volume_totals(invoices, str(tmp_path))

    first, second, third = increments
    load_totals().apply(first)
    with expect_failure_before_commit("monthly_volume"):
        load_totals().apply(second)
    for batch in (third, second, first):
        load_totals().apply(batch)
    assert_matches_sql(
        get_restatements(load_totals()), awkward_dir, load_sql("refresh_monthly_volume")
    )


def test_rejected_vendor_change_falls_back_to_last_valid_change(spark, tmp_path):
    log = [("U", "V1", "New"), ("D", "V1", None), ("U", "V1", None), ("D", "V2", None)]
    changes = [
        dict(
            change_id=n, changed_at="2024-07-01", op=op, vendor_id=key, vendor_name=name
        )
        for n, (op, key, name) in enumerate(log)
    ]
    merged = merges.merge_vendor_changes(
        create_df(
            spark,
            DIM_VENDOR,
            [{"vendor_id": f"V{n}", "vendor_name": "Old"} for n in (1, 2)],
        ),
        create_df(spark, VENDOR_CHANGES, changes * 2),
        create_df(spark, FACT_INVOICE, [{"vendor_id": "V1"}, {"vendor_id": None}]),
        str(tmp_path),
    )
    assert format_rows(merged.select("vendor_id", "vendor_name", "refused_count")) == [
        "V1 New 2"
    ]
    rejected = VersionedTable(spark, f"{tmp_path}/refused_vendor_changes").read()
    reasons = dict(rejected.select("change_id", "reason").collect())
    assert reasons == {1: "has_invoices", 2: "missing_name"}


def test_retargeting_writes_full_slo_log_with_updated_flags(
    spark, awkward_dir, tmp_path
):
    result = merges.run_retarget_slo_log(
        spark, awkward_dir, str(tmp_path), targets={"EMEA": 999}, start=date(2023, 1, 1)
    )
    written = read_table(spark, str(tmp_path), FACT_SLO_LOG)
    assert written.columns == FACT_SLO_LOG.columns
    assert_same_rows(
        collect_tuples(written.select(result.columns[:3])),
        collect_tuples(result.drop("flipped")),
    )
    in_scope = written.filter("region = 'EMEA' AND submitted_date >= '2023-01-01'")
    assert_same_rows(
        collect_tuples(in_scope),
        collect_tuples(written.filter("slo_target_days = 999")),
    )


def test_aging_history_backfills_and_overwrites_individual_snapshots(
    spark, awkward_dir, invoices, tmp_path
):
    run_month_end_aging_history(
        spark, awkward_dir, str(tmp_path), last=date(2022, 12, 31)
    )
    with expect_failure_before_commit("aging_history"):
        run_month_end_aging_history(spark, awkward_dir, str(tmp_path))
    backfilled = run_month_end_aging_history(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(backfilled, awkward_dir, load_sql("month_end_aging_history"))

    history = AgingHistory(spark, str(tmp_path))
    cleared_dates = [date(2022, 3, 31), date(2024, 1, 31)]
    history.rebuild(invoices.limit(0), cleared_dates)
    history.complete(invoices, cleared_dates)
    assert_same_rows(
        collect_tuples(history.read(month_ends(HISTORY_START, LAST_CLOSE))),
        [row for row in collect_tuples(backfilled) if row[0] not in cleared_dates],
    )


def test_calendar_has_iso_weeks_and_leap_days(spark):
    rows = [{"invoice_date": "2021-06-01", "paid_date": "2024-01-01"}, {}]
    calendar = build_calendar_for_facts(create_df(spark, FACT_INVOICE, rows))
    edge_cases = calendar.filter(
        col("date_key").isin("2021-01-01", "2024-02-28", "2024-02-29")
    )
    assert calendar.count() == 1461
    assert format_rows(edge_cases.orderBy("date_key")) == [
        "2021-01-01 2021 1 1 January 53 False",
        "2024-02-28 2024 1 2 February 9 False",
        "2024-02-29 2024 1 2 February 9 True",
    ]


def test_build_dim_date_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        run_build_dim_date(spark, awkward_dir, str(tmp_path))
    written = read_table(spark, str(tmp_path), DIM_DATE)
    assert_matches_sql(written, awkward_dir, load_sql("dim_date"))
    assert spark.read.parquet(f"{tmp_path}/dim_date").count() == written.count()


def test_custom_range_calendar_is_queryable_and_keeps_inactive_weeks(
    spark, empty_dir, tmp_path
):
    weeks = publishing.run_publish_calendar_activity(
        spark, empty_dir, str(tmp_path), date(2020, 12, 31), date(2021, 1, 4), "default"
    )
    assert format_rows(weeks.select(weeks.columns[:5]).orderBy("week_start")) == [
        "- - 0 - 0",
        "2020-12-28 53 4 True 0",
        "2021-01-04 1 1 False 0",
    ]
    assert spark.newSession().table("dim_date").count() == 5


def test_publishing_registers_and_overwrites_tables(
    spark, awkward_dir, empty_dir, tmp_path
):
    publishing.run_publish_star_schema(
        spark, awkward_dir, str(tmp_path), database="default"
    )
    for session in (spark, spark.newSession()):
        for table in (*publishing.PUBLISHED_TABLES, DIM_DATE):
            assert_matches_sql(
                session.table(table.name), awkward_dir, load_sql(table.name)
            )
    assert len(list(tmp_path.glob("fact_invoice/*/status=*"))) == 6

    publishing.run_publish_star_schema(spark, empty_dir, str(tmp_path))
    assert spark.sql("SELECT * FROM fact_invoice").isEmpty()


def test_reports_on_published_tables_use_partition_pruning(
    spark, awkward_dir, tmp_path
):
    publishing.run_publish_star_schema(spark, awkward_dir, str(tmp_path))
    for report, partition_col in (
        ("invoice_aging", "status"),
        ("slo_breach_breakdown", "slo_met"),
    ):
        result = find_jobs()[report](spark, str(tmp_path))
        assert_matches_sql(result, awkward_dir, load_sql(report))
        assert re.search(
            rf"PartitionFilters: \[[^]]*{partition_col}", get_physical_plan(result)
        )


def test_exported_files_can_be_read_by_other_tools(spark, awkward_dir, tmp_path):
    exported = publishing.run_invoice_file_exchange(spark, awkward_dir, str(tmp_path))
    vendor_names = dict(exported.select("invoice_id", "vendor_name").collect())
    from_csv, from_json = {}, {}
    for path in tmp_path.glob("invoice_extract_csv/*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            from_csv |= {
                row["invoice_id"]: row["vendor_name"] for row in csv.DictReader(file)
            }
    for path in tmp_path.glob("invoice_extract_json/*.json"):
        with path.open(encoding="utf-8") as file:
            from_json |= {
                row["invoice_id"]: row["vendor_name"] for row in map(json.loads, file)
            }
    assert from_json == vendor_names
    assert from_csv == {key: name or "" for key, name in vendor_names.items()}
