"""Test the output, failure recovery and idempotency of the load jobs."""

import json
import math
import shutil
from collections import Counter, defaultdict
from datetime import datetime
from itertools import product

import pytest

from duebook.operators.bounded import create_small_dataframe
from duebook.plans import batch_load, loads
from duebook.quality.repair import run_repair_domain_values
from duebook.schema import (
    DIM_VENDOR,
    FACT_INVOICE,
    FACT_SLO_LOG,
    FEEDS,
    INVOICE_FEED,
    SLO_FEED,
    VENDOR_FEED,
)
from duebook.sources.tables import read_table
from duebook.sources.versioned import VersionedTable
from duebook.sql_text import load_sql
from tests.support import (
    format_rows,
    assert_matches_sql,
    assert_same_rows,
    create_df,
    read_rows,
    run_duckdb,
    expect_failure_before_commit,
    collect_tuples,
    write_tables,
)

# Synthetic field overrides for a valid invoice, each paired with its expected rule violations.
CASES = [
    ({}, ""),
    ({"vendor_id": None, "amount_usd": "-1.005", "paid_date": "0001-01-01"}, ""),
    (
        {"invoice_id": "", "invoice_type": "𝔸" * 30, "amount_usd": "9999999999999.99"},
        "",
    ),
    ({"invoice_id": None}, "not_null"),
    ({"invoice_id": None, "status": "PAID"}, "domain,not_null"),
    ({"invoice_id": "STORED"}, "stored_key"),
    ({"invoice_id": "TWICE"}, "duplicate_key"),
    ({"invoice_id": "TWICE", "due_date": "2024-02-30"}, "duplicate_key,type"),
    ({"vendor_id": "v1"}, "foreign_key"),
    ({"vendor_id": "V1" + " " * 9}, "foreign_key,type"),
    ({"region": "Europe and Africa"}, "domain,type"),
    ({"amount_usd": "10000000000000"}, "type"),
]


@pytest.fixture
def books(spark):
    return {
        DIM_VENDOR: create_df(
            spark, DIM_VENDOR, [{"vendor_id": "V1", "vendor_name": "Acme"}]
        ),
        FACT_INVOICE: create_df(spark, FACT_INVOICE, [{"invoice_id": "STORED"}]),
    }


def test_validation_rules_reject_invalid_records(spark, books, tmp_path):
    records = [
        {"record_id": record_id, "invoice_id": f"N{record_id}", "vendor_id": "V1"}
        | overrides
        for record_id, (overrides, _) in enumerate(CASES)
    ]
    duplicated_feed_df = create_df(spark, INVOICE_FEED, records * 2)
    result_df = loads.load_feed(duplicated_feed_df, INVOICE_FEED, books, str(tmp_path))
    violations = [row.violations for row in result_df.orderBy("record_id").collect()]
    assert violations == [expected for _, expected in CASES]
    assert read_table(spark, str(tmp_path), FACT_INVOICE).count() == 4


def test_insert_is_atomic(spark, books, tmp_path):
    def insert_vendors(*rows):
        vendors_df = create_small_dataframe(
            spark, rows, "vendor_id string, vendor_name string"
        )
        loads.insert_rows(vendors_df, DIM_VENDOR, books, str(tmp_path))

    with pytest.raises(loads.ConstraintViolation, match="duplicate_key"):
        insert_vendors(("V2", "Borel"), ("V3", "Cedar"), ("V3", "Cedar"))
    assert not list(tmp_path.iterdir())
    insert_vendors(("V2", "Borel"))
    written_df = read_table(spark, str(tmp_path), DIM_VENDOR)
    eligibility = dict(
        written_df.select("vendor_id", "is_discounting_eligible").collect()
    )
    assert eligibility == {"V1": None, "V2": False}


def test_insert_casts_in_range_floats_and_timestamps(spark, books, tmp_path):
    noon = datetime(2024, 1, 31, 12)
    rows = [(1, "A", noon, 25e6), (2, "B", noon, 1e13), (3, "C", None, math.nan)]
    schema = (
        "record_id long, invoice_id string, due_date timestamp_ntz, amount_usd double"
    )
    result_df = loads.insert_rows(
        create_small_dataframe(spark, rows, schema),
        FACT_INVOICE,
        books,
        str(tmp_path),
        "quarantine",
    )
    actual_df = result_df.orderBy("record_id").select(
        "violations", "due_date", "amount_usd"
    )
    assert format_rows(actual_df) == [" 2024-01-31 25000000.00", "type - -", "type - -"]


def test_load_is_idempotent_for_accepted_and_quarantined_rows(
    spark, awkward_dir, tmp_path
):
    loads.run_load_slo_log(spark, awkward_dir, str(tmp_path))
    results = collect_tuples(loads.run_load_slo_log(spark, awkward_dir, str(tmp_path)))

    existing = collect_tuples(read_table(spark, awkward_dir, FACT_SLO_LOG))
    accepted = [row[2:] for row in results if not row[1]]
    assert_same_rows(
        collect_tuples(read_table(spark, str(tmp_path), FACT_SLO_LOG)),
        existing + accepted,
    )

    raw_by_id = {
        row["record_id"]: row.values() for row in read_rows(awkward_dir, SLO_FEED)
    }
    quarantine_df = VersionedTable(spark, f"{tmp_path}/slo_feed_quarantine").read()
    assert_same_rows(
        collect_tuples(quarantine_df),
        [(*raw_by_id[row[0]], row[1]) for row in results if row[1]],
    )


def test_in_place_load_appends_without_rewriting_table(spark, awkward_dir, tmp_path):
    data_dir = str(shutil.copytree(awkward_dir, tmp_path / "books"))
    loads.run_load_invoices(spark, data_dir, data_dir)
    table = VersionedTable(spark, f"{data_dir}/fact_invoice")
    first_version = table.head()

    records = [
        *read_rows(data_dir, INVOICE_FEED),
        {"record_id": -1, "invoice_id": "ONE MORE"},
    ]
    write_tables(tmp_path / "books", {INVOICE_FEED: records})
    loads.run_load_invoices(spark, data_dir, data_dir)
    assert table.head().parts[:-1] == first_version.parts
    assert table.read().count() == table.read(first_version).count() + 1


def test_star_schema_load_resumes_after_failure(spark, awkward_dir, tmp_path):
    with expect_failure_before_commit("fact_invoice"):
        loads.run_load_star_schema(spark, awkward_dir, str(tmp_path))
    resumed_df = loads.run_load_star_schema(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(resumed_df, awkward_dir, load_sql("load_star_schema"))
    for table in (DIM_VENDOR, FACT_INVOICE, FACT_SLO_LOG):
        assert VersionedTable(spark, f"{tmp_path}/{table.name}").head().number == 1


def _write_invoice_batches(data_dir, *invoices):
    """Write ``(record_id, invoice_id, vendor_id)`` tuples to the invoice feed, one per batch."""
    records = [
        {
            "record_id": record_id,
            "batch_id": record_id,
            "invoice_id": invoice_id,
            "vendor_id": vendor_id,
        }
        for record_id, invoice_id, vendor_id in invoices
    ]
    return write_tables(data_dir, {INVOICE_FEED: records})


def _read_invoice_ids(spark, path):
    return sorted(format_rows(VersionedTable(spark, path).read().select("invoice_id")))


@pytest.mark.parametrize(
    ("in_place", "expected"), [(False, ["I2"]), (True, ["I1", "I2"])]
)
def test_vendor_feed_change_revalidates_invoices(
    spark, empty_dir, tmp_path, in_place, expected
):
    data_dir = shutil.copytree(empty_dir, tmp_path / "books")
    output_dir = str(data_dir if in_place else tmp_path / "out")
    _write_invoice_batches(data_dir, (1, "I1", "V1"), (2, "I2", "V2"))
    for vendor_id in ("V1", "V2"):
        payload = json.dumps({"vendor_id": vendor_id, "vendor_name": "Acme"})
        write_tables(data_dir, {VENDOR_FEED: [{"record_id": 1, "payload": payload}]})
        loads.run_load_star_schema(spark, str(data_dir), output_dir)
    assert _read_invoice_ids(spark, f"{output_dir}/fact_invoice") == expected
    rejected_ids = _read_invoice_ids(spark, f"{output_dir}/invoice_feed_quarantine")
    assert rejected_ids + expected == ["I1", "I2"]


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (loads.run_load_invoices, "invoice_feed"),
        (batch_load.run_load_invoice_batches_strict, "invoice_batches"),
    ],
)
def test_in_place_loads_preserve_quarantine_and_results(
    spark, empty_dir, tmp_path, job, name
):
    data_dir = shutil.copytree(empty_dir, tmp_path / "books")
    first_feed = [(1, "A", None), (2, "B", "UNKNOWN")]
    results = collect_tuples(
        job(spark, _write_invoice_batches(data_dir, *first_feed), str(data_dir))
    )
    with expect_failure_before_commit("fact_invoice"):
        job(
            spark,
            _write_invoice_batches(data_dir, (3, "C", None), (4, "D", "UNKNOWN")),
            str(data_dir),
        )
    job(spark, str(data_dir), str(data_dir))
    assert_same_rows(
        collect_tuples(
            job(spark, _write_invoice_batches(data_dir, *first_feed), str(data_dir))
        ),
        results,
    )
    assert _read_invoice_ids(spark, f"{data_dir}/fact_invoice") == ["A", "C"]
    assert _read_invoice_ids(spark, f"{data_dir}/{name}_quarantine") == ["B", "D"]


def test_repaired_feed_needs_no_further_repair(spark, awkward_dir, tmp_path):
    repaired_df = run_repair_domain_values(spark, awkward_dir, str(tmp_path))
    written_df = read_table(spark, str(tmp_path), INVOICE_FEED)
    assert written_df.count() == repaired_df.filter("unrepaired_count = 0").count() > 0
    assert run_repair_domain_values(spark, str(tmp_path)).isEmpty()


def _insert_batches_sequentially(data_dir):
    """Simulate a sequential load and return the per-batch results and committed invoice IDs."""
    invalid_ids = {
        record_id
        for feed, record_id, rule in run_duckdb(data_dir, load_sql("broken_rules"))
        if feed == INVOICE_FEED.name and rule != "duplicate_key"
    }
    batches = defaultdict(dict)
    for record in read_rows(data_dir, INVOICE_FEED):
        batches[record["batch_id"]][record["record_id"]] = record["invoice_id"]
    committed_keys, results = set(), []
    for batch_id, keys in sorted(batches.items()):
        key_counts = Counter(keys.values())
        num_invalid = sum(
            record_id in invalid_ids or key_counts[key] > 1
            for record_id, key in keys.items()
        )
        num_conflicts = sum(key in committed_keys for key in keys.values())
        results.append(
            (
                batch_id,
                len(keys),
                num_invalid,
                num_conflicts,
                num_invalid + num_conflicts == 0,
            )
        )
        if num_invalid + num_conflicts == 0:
            committed_keys.update(key_counts)
    return results, committed_keys


def _assert_matches_sequential_load(spark, data_dir, output_dir):
    expected_results, committed_keys = _insert_batches_sequentially(data_dir)
    result_df = batch_load.run_load_invoice_batches_strict(
        spark, str(data_dir), str(output_dir)
    )
    assert_same_rows(collect_tuples(result_df), expected_results)
    expected_ids = [
        row["invoice_id"] for row in read_rows(data_dir, FACT_INVOICE)
    ] + list(committed_keys)
    written_df = read_table(spark, str(output_dir), FACT_INVOICE)
    assert_same_rows(collect_tuples(written_df.select("invoice_id")), zip(expected_ids))


def test_strict_batch_load_matches_sequential_load_on_sample_data(
    spark, sample_data, tmp_path
):
    _assert_matches_sequential_load(spark, sample_data / "sf0.01", tmp_path)


def test_strict_batch_load_resumes_after_failure(spark, awkward_dir, tmp_path):
    with expect_failure_before_commit("fact_invoice"):
        batch_load.run_load_invoice_batches_strict(spark, awkward_dir, str(tmp_path))
    _assert_matches_sequential_load(spark, awkward_dir, tmp_path)


def test_chained_key_conflicts_commit_alternate_batches(spark, tmp_path):
    batch_keys = [
        (100 * chain + batch, f"N{chain}-{batch + offset}-{suffix}")
        for chain, batch, offset, suffix in product(
            range(31), range(13), (0, 1), (0, 1)
        )
    ]
    records = [
        {"record_id": record_id, "batch_id": batch_id, "invoice_id": invoice_id}
        for record_id, (batch_id, invoice_id) in enumerate(batch_keys)
    ]
    tables = {INVOICE_FEED: records} | {feed.target: [] for feed in FEEDS}
    data_dir = write_tables(tmp_path / "in", dict.fromkeys(FEEDS, []) | tables)
    _assert_matches_sequential_load(spark, data_dir, tmp_path / "out")
