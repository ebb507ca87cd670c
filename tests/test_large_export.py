"""Test that large exports are compressed and contain the same lines as uncompressed exports."""

import gzip

import pytest

from duebook.plans import publishing
from duebook.schema import DIM_VENDOR, FACT_INVOICE
from duebook.sql_text import load_sql
from tests.support import (
    assert_matches_sql,
    capture_job_metrics,
    read_rows,
    override_spark_conf,
    write_tables,
)


def test_large_export_is_compressed_losslessly(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(publishing, "MAX_PLAIN_INVOICES", 10)
    result_df = publishing.run_invoice_file_exchange(
        spark, awkward_dir, f"{tmp_path}/packed"
    )
    assert_matches_sql(result_df, awkward_dir, load_sql("invoice_file_exchange"))
    publishing.run_invoice_file_exchange(
        spark, awkward_dir, f"{tmp_path}/plain", "none"
    )
    for fmt in publishing.EXCHANGE_FORMATS:
        compressed = b"".join(
            path.read_bytes() for path in tmp_path.glob(f"packed/*/*.{fmt}.gz")
        )
        uncompressed = b"".join(
            path.read_bytes() for path in tmp_path.glob(f"plain/*/*.{fmt}")
        )
        assert sorted(gzip.decompress(compressed).splitlines()) == sorted(
            uncompressed.splitlines()
        )
        assert 0 < len(compressed) < len(uncompressed) / 2


def test_choosing_compression_requires_no_extra_scan(spark, awkward_dir, tmp_path):
    num_invoices, num_vendors = (
        len(read_rows(awkward_dir, table)) for table in (FACT_INVOICE, DIM_VENDOR)
    )
    with capture_job_metrics(spark) as metrics:
        publishing.run_invoice_file_exchange(spark, awkward_dir, str(tmp_path))
    assert metrics.rows_read <= num_invoices + num_vendors + num_invoices * len(
        publishing.EXCHANGE_FORMATS
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
@pytest.mark.parametrize(
    "count, suffixes", [(0, ".csv .json"), (4, ".csv .json"), (5, ".gz")]
)
def test_compression_depends_on_invoice_row_count_regardless_of_keys(
    spark, tmp_path, monkeypatch, broadcast_limit, count, suffixes
):
    monkeypatch.setattr(publishing, "MAX_PLAIN_INVOICES", 4)
    keys = [
        ("a", "twice"),
        ("a", "twice"),
        ("b", None),
        ("c", "unknown"),
        ("d", "twice"),
    ]
    tables = {
        FACT_INVOICE: [
            {"invoice_id": key, "vendor_id": vendor} for key, vendor in keys[:count]
        ],
        DIM_VENDOR: [
            {"vendor_id": "twice", "vendor_name": name} for name in ("", None)
        ],
    }
    data_dir = write_tables(tmp_path / "books", tables)
    with override_spark_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        result_df = publishing.run_invoice_file_exchange(
            spark, data_dir, f"{tmp_path}/out"
        )
    assert_matches_sql(result_df, data_dir, load_sql("invoice_file_exchange"))
    assert {path.suffix for path in tmp_path.glob("out/*/part-*")} == set(
        suffixes.split()
    )
