"""Streaming results are independent of arrival order, batching, redelivery and restarts."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from duebook.cli import find_jobs
from duebook.policy import NEXT_CLOSE
from duebook.schema import (
    DIM_VENDOR,
    FACT_INVOICE,
    INVOICE_CHANGES,
    INVOICE_FEED,
    SLO_FEED,
)
from duebook.sql_text import load_sql
from duebook.streaming import alerts, runner
from duebook.streaming.ingest import InvoiceIngestSink
from tests.support import (
    create_arrow_table,
    format_rows,
    assert_matches_sql,
    read_rows,
    expect_failure_before_commit,
)

JOBS = find_jobs()

# Each job's source, and the table that it commits last in a batch.
STREAMS = {
    "stream_invoice_ingest": (INVOICE_FEED, "new_invoices"),
    "stream_slo_compliance": (SLO_FEED, "live_slo_compliance"),
    "stream_invoice_aging": (INVOICE_CHANGES, f"live_aging_{NEXT_CLOSE}"),
    "stream_platform_exceptions": (INVOICE_CHANGES, "live_platform_exceptions"),
    "stream_approval_timeouts": (INVOICE_CHANGES, "approval_timeouts"),
    "stream_discount_alerts": (INVOICE_CHANGES, None),
}


class Deployment:
    """Test harness that runs a streaming job against its own landing directory."""

    def __init__(self, spark, name: str, dataset_dir: str, root: Path):
        self.spark = spark
        self.job = JOBS[name]
        self.source = STREAMS[name][0]
        self.data_dir = root / "in"
        self.output_dir = root / "out"
        self.landing = self.data_dir / f"{self.source.name}.parquet"
        self.landing.mkdir(parents=True)
        for table in (FACT_INVOICE, DIM_VENDOR):
            shutil.copy(f"{dataset_dir}/{table.name}.parquet", self.data_dir)

    def deliver(self, rows) -> "Deployment":
        file_name = f"{len(list(self.landing.iterdir()))}.parquet"
        pq.write_table(create_arrow_table(self.source, rows), self.landing / file_name)
        return self

    def run(self):
        return self.job(self.spark, str(self.data_dir), str(self.output_dir))

    def lose_last_acknowledgement(self) -> None:
        """Delete the latest checkpoint commit so that Spark replays the batch.

        Simulates a crash after the batch was written to the sink.
        """
        commit_files = self.output_dir.glob("*_progress/commits/[0-9]*")
        latest_commit = max(commit_files, key=lambda path: int(path.name))
        latest_commit.unlink()
        latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_restarts_and_replays_do_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(runner, "MAX_BYTES_PER_BATCH", 1)
    source, last_table = STREAMS[name]
    rows = read_rows(awkward_dir, source)
    stream = Deployment(spark, name, awkward_dir, tmp_path)
    stream.run().collect()

    stream.deliver(rows[0::3]).run()
    stream.lose_last_acknowledgement()
    stream.run()

    stream.deliver(rows[1::3]).deliver(rows[2::3] + rows[:100])
    if last_table:
        with expect_failure_before_commit(last_table):
            stream.run()
    assert_matches_sql(stream.run(), awkward_dir, load_sql(name))
    assert not spark.streams.active


def test_read_stream_raises_on_missing_source(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="slo_feed"):
        runner.read_stream(spark, str(tmp_path), SLO_FEED)


def test_uses_rocksdb_state_store_without_changing_session_conf(
    spark, awkward_dir, tmp_path
):
    conf_before = spark.conf.getAll
    alerts.run_stream_discount_alerts(spark, awkward_dir, str(tmp_path))
    assert "RocksDB" in (tmp_path / "discount_alerts_progress/offsets/0").read_text()
    assert spark.conf.getAll == conf_before


def test_pending_invoice_times_out_and_late_arriving_approval_clears_it(
    spark, empty_dir, tmp_path
):
    def process_change(change_id, invoice_id, op, status, changed_at):
        change = {"change_id": change_id, "op": op, "changed_at": changed_at}
        stream.deliver([change | {"invoice_id": invoice_id, "status": status}])
        return format_rows(stream.run())

    stream = Deployment(spark, "stream_approval_timeouts", empty_dir, tmp_path)
    assert process_change(1, "A", "I", "Pending", "2024-09-01T00:30") == []
    assert process_change(3, "B", "U", None, "2024-09-20") == [
        "1 A 2024-09-08 00:30:00 -"
    ]
    assert process_change(2, "A", "U", "Approved", "2024-09-08T00:30") == []


def test_ingest_keeps_lowest_record_id_and_quarantines_invalid_row_once(
    spark, empty_dir, tmp_path
):
    def make_record(record_id, amount):
        return {"record_id": record_id, "invoice_id": "A", "amount_usd": amount}

    stream = Deployment(spark, "stream_invoice_ingest", empty_dir, tmp_path)
    stream.deliver([make_record(1, "n/a"), make_record(3, "3")]).run()
    accepted = stream.deliver([make_record(1, "n/a"), make_record(2, "2")]).run()
    assert format_rows(accepted.select("record_id", "amount_usd")) == ["2 2.00"]
    quarantine = InvoiceIngestSink(spark, str(stream.output_dir)).quarantine.read()
    assert format_rows(quarantine.select("record_id", "amount_usd", "violations")) == [
        "1 n/a type"
    ]
