"""Test job resource usage: small incremental updates do little I/O and clean up temporary data."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, date_add, format_string, lit, nullifzero

from duebook.operators.keyed import filter_by_keys
from duebook.plans.merges import merge_invoice_changes
from duebook.policy import NEXT_CLOSE
from duebook.reports.vendors import run_vendor_spend_concentration
from duebook.schema import DIM_VENDOR, FACT_INVOICE, INVOICE_CHANGES, INVOICE_FEED
from duebook.sources import versioned
from duebook.sources.merged import MergedTable
from duebook.sources.tables import conform_to_schema
from duebook.sources.workspace import CHECKPOINT_DIR_KEY
from duebook.streaming.aging import live_aging
from duebook.streaming.ingest import InvoiceIngestSink, run_stream_invoice_ingest
from duebook.streaming.timeouts import ApprovalTimeoutTracker
from tests.support import create_df, capture_job_metrics

ROW_COUNT = 120_000
SINGLE_UPDATE = {
    "change_id": ROW_COUNT,
    "op": "U",
    "changed_at": "2024-08-01",
    "invoice_id": "I000077",
    "vendor_id": "V1",
    "invoice_date": "2021-03-19",
    "status": "Approved",
}


@pytest.fixture
def entries(spark):
    """Return CDC insert records for pending invoices across 5,000 vendors and 40 months."""
    row_id = col("id").cast("int")
    inserts_df = spark.range(ROW_COUNT, numPartitions=2).select(
        row_id.alias("change_id"),
        lit("I").alias("op"),
        lit("2024-07-01").alias("changed_at"),
        format_string("I%06d", row_id).alias("invoice_id"),
        format_string("V%d", row_id % 5000).alias("vendor_id"),
        date_add(lit("2021-01-01"), row_id % 1200).alias("invoice_date"),
        lit("Pending").alias("status"),
    )
    return conform_to_schema(inserts_df, INVOICE_CHANGES)


@pytest.mark.parametrize("count", [0, 3, 3000])
@pytest.mark.parametrize("key_type", ["string", "date"])
def test_filter_by_keys_handles_small_and_large_key_sets(spark, count, key_type):
    day = date_add(lit("2021-01-01"), nullifzero("id").cast("int")).cast(key_type)
    keys_df = spark.range(count).select(day.alias("day"))
    matched_df = filter_by_keys(
        spark.range(4000).withColumn("day", day), keys_df.union(keys_df)
    )
    assert sorted(row.id for row in matched_df.collect()) == list(range(count))


def test_merge_rewrites_only_affected_month_partition(spark, entries, tmp_path):
    invoices_df = conform_to_schema(entries, FACT_INVOICE)
    merge_invoice_changes(invoices_df, entries.limit(0), str(tmp_path))
    change_df = create_df(spark, INVOICE_CHANGES, [SINGLE_UPDATE])
    with capture_job_metrics(spark) as metrics:
        merged_df = merge_invoice_changes(invoices_df, change_df, str(tmp_path))
    assert metrics.rows_written == 3100 + 1
    assert dict(merged_df.groupBy("status").count().collect()) == {
        "Pending": ROW_COUNT - 1,
        "Approved": 1,
    }


def test_live_aging_reads_few_pages_and_writes_only_changed_rows(
    spark, entries, tmp_path
):
    aging = live_aging(
        conform_to_schema(entries, FACT_INVOICE), f"{tmp_path}/aging", NEXT_CLOSE
    )
    with capture_job_metrics(spark) as metrics:
        aging.apply(create_df(spark, INVOICE_CHANGES, [SINGLE_UPDATE]))
    assert metrics.rows_written <= 5 and 0 < metrics.rows_read < ROW_COUNT / 20


def test_approval_timeout_tracker_reprocesses_only_changed_invoice(
    spark, entries, tmp_path
):
    tracker = ApprovalTimeoutTracker(spark, str(tmp_path))
    tracker.apply(entries)
    with capture_job_metrics(spark) as metrics:
        tracker.apply(create_df(spark, INVOICE_CHANGES, [SINGLE_UPDATE]))
    assert metrics.rows_written <= 5 and 0 < metrics.rows_read < ROW_COUNT / 10


def test_ingest_sink_looks_up_only_incoming_keys(spark, entries, tmp_path):
    table = versioned.VersionedTable(
        spark, f"{tmp_path}/stored", sorted_by="invoice_id"
    )
    invoices_df = table.read(table.write(conform_to_schema(entries, FACT_INVOICE)))
    existing_tables = {
        FACT_INVOICE: invoices_df,
        DIM_VENDOR: create_df(spark, DIM_VENDOR, []),
    }
    batch_df = create_df(
        spark, INVOICE_FEED, [{"record_id": 1, "invoice_id": "I000077"}]
    )
    with capture_job_metrics(spark) as metrics:
        InvoiceIngestSink(spark, str(tmp_path)).take_in(batch_df, existing_tables)
    assert metrics.rows_written <= 5 and 0 < metrics.rows_read < ROW_COUNT / 20


def test_small_merges_do_not_rewrite_base_part(spark, entries, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_PARTS", 3)
    table = MergedTable(spark, str(tmp_path), "invoice_id", ["change_id"])
    (base_part,) = table.merge(entries).parts
    for _ in range(4):
        parts = table.merge(create_df(spark, INVOICE_CHANGES, [SINGLE_UPDATE])).parts
        assert parts[0] == base_part and len(parts) <= 3


def test_micro_batches_clean_up_temp_tables(spark, awkward_dir, tmp_path):
    def list_temp_tables():
        return set(Path(spark.conf.get(CHECKPOINT_DIR_KEY)).glob("*/step-*"))

    before = list_temp_tables()
    run_stream_invoice_ingest(spark, awkward_dir, str(tmp_path))
    assert list_temp_tables() == before


def test_vendor_spend_concentration_triggers_few_spark_jobs(spark, awkward_dir):
    with capture_job_metrics(spark) as metrics:
        run_vendor_spend_concentration(spark, awkward_dir).collect()
    assert 0 < metrics.jobs <= 10
