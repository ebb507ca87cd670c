"""Tests for constrained change replay, stored table audits, quarter close and synthetic data."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from duebook.plans.date_dimension import build_calendar_for_facts
from duebook.plans.merges import merge_invoice_changes
from duebook.plans.quarter_close import run_quarter_close
from duebook.plans.replay import run_replay_constrained_changes
from duebook.plans.synthesis import run_synthesize_star_schema, synthesize
from duebook.quality.stored import audit_tables
from duebook.schema import (
    CHANGE_LOGS,
    DIM_DATE,
    DIM_VENDOR,
    FACT_INVOICE,
    FACT_SLO_LOG,
    INVOICE_CHANGES,
    VENDOR_CHANGES,
)
from duebook.sources.tables import read_tables_as_dict, read_table
from duebook.sql_text import load_sql
from tests.support import (
    format_rows,
    assert_same_rows,
    create_df,
    read_rows,
    run_duckdb,
    expect_failure_before_commit,
    collect_tuples,
    write_tables,
)

STAR_SCHEMA_TABLES = (DIM_VENDOR, FACT_INVOICE, FACT_SLO_LOG)


def _apply_changes_sequentially(initial_rows, data_dir):
    """Replay the changes one at a time and return each outcome and the final rows per table."""
    rows = {
        table: {row[table.key]: row for row in initial_rows[table]}
        for table in CHANGE_LOGS
    }
    changes = {
        (change["changed_at"], table == FACT_INVOICE, change["change_id"]): (
            table,
            change,
        )
        for table, change_log in CHANGE_LOGS.items()
        for change in read_rows(data_dir, change_log)
    }

    def is_invalid(field, value):
        if value is None:
            return field.required
        is_too_long = field.length and len(value) > field.length
        return is_too_long or (field.allowed and value not in field.allowed)

    def try_apply_change(table, change):
        key = change[table.key]
        op = change["op"]
        vendor_id = change["vendor_id"]
        if (op == "I") == (key in rows[table]):
            return "duplicate_key" if op == "I" else "no_row"
        if op == "D":
            if table == DIM_VENDOR and key in (
                r["vendor_id"] for r in rows[FACT_INVOICE].values()
            ):
                return "foreign_key"
            del rows[table][key]
        elif any(is_invalid(field, change[field.name]) for field in table.fields):
            return "invalid"
        elif (
            table == FACT_INVOICE
            and vendor_id is not None
            and vendor_id not in rows[DIM_VENDOR]
        ):
            return "foreign_key"
        else:
            rows[table][key] = {name: change[name] for name in table.columns}
        return "applied"

    outcomes = [
        (
            table.name,
            change["change_id"],
            change[table.key],
            try_apply_change(table, change),
        )
        for table, change in map(changes.get, sorted(changes))
    ]
    return outcomes, rows


def _assert_tables_equal(output_dir, expected):
    for table, rows in expected.items():
        written_rows = read_rows(output_dir, table)
        assert (
            len(written_rows) == len(rows)
            and {row[table.key]: row for row in written_rows} == rows
        )


def _assert_matches_sequential_replay(spark, data_dir, output_dir):
    initial_rows = {table: read_rows(data_dir, table) for table in CHANGE_LOGS}
    outcomes, expected_rows = _apply_changes_sequentially(initial_rows, data_dir)
    outcomes_df = run_replay_constrained_changes(spark, str(data_dir), str(output_dir))
    assert_same_rows(collect_tuples(outcomes_df), outcomes)
    _assert_tables_equal(output_dir / "replayed", expected_rows)
    unapplied_changes = pq.read_table(
        output_dir / "replayed/invoice_changes_unapplied.parquet"
    )
    assert len(unapplied_changes) == sum(
        o[0] == "fact_invoice" and o[3] != "applied" for o in outcomes
    )
    return [outcome for *_, outcome in outcomes]


def test_replay_matches_sequential_reference(spark, awkward_dir, tmp_path):
    assert (
        len(set(_assert_matches_sequential_replay(spark, awkward_dir, tmp_path))) == 5
    )


def test_vendor_delete_outcome_can_depend_on_earlier_vendor_delete(spark, tmp_path):
    scenario = [
        ("U", "A", "V2", "applied"),
        ("D", None, "V1", "applied"),
        ("U", "A", "V1", "foreign_key"),
        ("D", None, "V2", "foreign_key"),
        ("I", "B", "V2", "applied"),
    ]
    changes = [
        dict(
            change_id=n,
            changed_at=f"2024-07-0{n + 1}",
            op=op,
            invoice_id=key,
            vendor_id=vendor,
        )
        for n, (op, key, vendor, _) in enumerate(scenario)
    ]
    input_tables = {
        DIM_VENDOR: [{"vendor_id": f"V{n}", "vendor_name": "Acme"} for n in (1, 2)],
        FACT_INVOICE: [{"invoice_id": "A", "vendor_id": "V1"}],
        INVOICE_CHANGES: [change for change in changes if change["invoice_id"]],
        VENDOR_CHANGES: [change for change in changes if not change["invoice_id"]],
    }
    outcomes = _assert_matches_sequential_replay(
        spark, write_tables(tmp_path / "in", input_tables), tmp_path
    )
    assert outcomes == [outcome for *_, outcome in scenario]


def test_audit_detects_constraint_violations_after_merge(spark, tmp_path):
    invalid_invoice = {
        "invoice_id": "A",
        "vendor_id": "GONE",
        "status": "PAID",
        "region": "North America",
    }
    changes_df = create_df(
        spark, INVOICE_CHANGES, [{"change_id": 1, "op": "U", **invalid_invoice}]
    )
    invoices_df = create_df(
        spark, FACT_INVOICE, [{"invoice_id": "B", "due_date": "2024-01-01"}]
    )
    calendar_df = build_calendar_for_facts(invoices_df)
    tables = {
        DIM_VENDOR: create_df(
            spark, DIM_VENDOR, [{"vendor_id": "𝔸" * 10, "category": ""}]
        ),
        FACT_INVOICE: merge_invoice_changes(invoices_df, changes_df, str(tmp_path)),
        FACT_SLO_LOG: create_df(
            spark, FACT_SLO_LOG, [{}, {}, {"process_id": "P", "region": ""}]
        ),
        DIM_DATE: calendar_df.union(calendar_df.filter("date_key = '2024-02-29'")),
    }
    assert sorted(format_rows(audit_tables(tables))) == [
        "dim_date 2024-02-29 date_key duplicate_key 2024-02-29",
        f"dim_vendor {'𝔸' * 10} vendor_name not_null -",
        "fact_invoice A region domain North America",
        "fact_invoice A region too_long North America",
        "fact_invoice A status domain PAID",
        "fact_invoice A vendor_id foreign_key GONE",
        "fact_slo_log - process_id not_null -",
        "fact_slo_log P region domain ",
    ]


def test_quarter_close_resumes_after_failure_and_publishes_atomically(
    spark, sample_data, tmp_path
):
    data_dir = str(sample_data / "sf0.001")
    close_dir = tmp_path / "close_2024-09-30"
    with expect_failure_before_commit("fact_invoice"):
        run_quarter_close(spark, data_dir, str(tmp_path))
    assert not close_dir.exists()
    summary = {
        row[0]: row
        for row in run_quarter_close(spark, data_dir, str(tmp_path)).collect()
    }

    loaded_rows = {
        t: read_table(spark, f"{tmp_path}/loaded", t).toArrow().to_pylist()
        for t in STAR_SCHEMA_TABLES
    }
    outcomes, expected_rows = _apply_changes_sequentially(loaded_rows, data_dir)
    _assert_tables_equal(close_dir, expected_rows)
    unapplied_counts = Counter(
        name for name, *_, outcome in outcomes if outcome != "applied"
    )
    rejected_counts = {
        row[0]: row[3] for row in run_duckdb(data_dir, load_sql("load_star_schema"))
    }
    assert len(summary) == 12
    for name, row in summary.items():
        assert row.row_count == len(pq.read_table(close_dir / f"{name}.parquet"))
        assert row[-2:] == (rejected_counts.get(name, 0), unapplied_counts[name])
    expected_reports = run_duckdb(
        close_dir, load_sql("monthly_reports").replace("2024-06-30", "2024-09-30")
    )
    assert_same_rows(
        [summary[report[0]][:3] for report in expected_reports], expected_reports
    )


def test_synthetic_data_preserves_distributions_without_copying_records(
    spark, sample_data, tmp_path
):
    data_dirs = [sample_data / "sf0.01", tmp_path / "synthetic"]
    run_synthesize_star_schema(spark, str(data_dirs[0]), str(tmp_path))
    for table, column in [
        *((table, table.key) for table in STAR_SCHEMA_TABLES),
        (DIM_VENDOR, "vendor_name"),
    ]:
        source, synthetic = (
            [row[column] for row in read_rows(data_dir, table)]
            for data_dir in data_dirs
        )
        assert len(source) == len(synthetic) and set(source).isdisjoint(synthetic)

    def count_values(*columns):
        datasets = (read_rows(data_dir, FACT_INVOICE) for data_dir in data_dirs)
        return [
            Counter(tuple(row[column] for column in columns) for row in rows)
            for rows in datasets
        ]

    date_columns = ("invoice_date", "due_date", "paid_date")
    for preserved_columns in (
        ("platform", "region", "status", "invoice_type"),
        ("status", *date_columns),
    ):
        source, synthetic = count_values(*preserved_columns)
        assert source == synthetic
    source, synthetic = count_values("vendor_id")
    assert sorted(source.values()) == sorted(synthetic.values())
    source, synthetic = (
        np.sort(
            [float(amount) for (amount,) in counts.elements() if amount is not None]
        )
        for counts in count_values("amount_usd")
    )
    cumulative_counts = [
        np.searchsorted(amounts, source, side="right")
        for amounts in (source, synthetic)
    ]
    assert np.abs(cumulative_counts[0] - cumulative_counts[1]).max() < 0.01 * len(
        source
    )
    source, synthetic = count_values("amount_usd", *date_columns)
    assert (source & synthetic).total() < 0.01 * source.total()


@pytest.mark.parametrize(("seed", "is_equal"), [(1, True), (2, False)])
def test_synthetic_data_depends_on_seed_but_not_partitioning(
    spark, awkward_dir, seed, is_equal
):
    source_tables = read_tables_as_dict(spark, awkward_dir, DIM_VENDOR, FACT_INVOICE)
    repartitioned_tables = {
        table: df.repartition(3) for table, df in source_tables.items()
    }
    first_df, second_df = (
        synthesize(*args)[FACT_INVOICE]
        for args in ((source_tables, 1), (repartitioned_tables, seed))
    )
    assert (set(collect_tuples(first_df)) == set(collect_tuples(second_df))) == is_equal
