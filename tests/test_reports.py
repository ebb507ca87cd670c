"""Test the eight reports against hand-computed results, including row order."""

import re
from datetime import date, timedelta

import pytest

from duebook import reports
from duebook.cli import find_jobs
from duebook.schema import DIM_VENDOR, FACT_INVOICE, FACT_SLO_LOG
from tests.support import format_rows, get_final_plan, create_df

AS_OF = date(2024, 6, 30)

VENDORS = [
    ("V1", "Acme", "IT", "AMER", 30, True, "Coupa"),
    ("V2", "Acme", "IT", "AMER", 30, True, "Other"),
    ("V3", "Borel", "Logistics", "EMEA", 45, False, "Coupa"),
    ("V4", "Cedar", "Logistics", "EMEA", 60, False, "Other"),
    ("V5", "Dune", None, None, None, None, None),
    ("V6", "Elm", "IT", "APAC", 30, True, "Other"),
]

# The first eight invoices fall on aging bucket boundaries. Their amounts are powers of two,
# so each can be identified in a sum.
INVOICES = [
    ("I01", "V1", "Coupa", "2024-03-01", "2024-06-30", None, 1, "Pending", "AMER"),
    ("I02", "V1", "Coupa", "2024-03-01", "2024-06-29", None, 2, "Pending", "AMER"),
    ("I03", "V1", "Coupa", "2024-03-01", "2024-05-31", None, 4, "Approved", "AMER"),
    ("I04", "V1", "Coupa", "2024-03-01", "2024-05-30", None, 8, "Disputed", "AMER"),
    ("I05", "V1", "Coupa", "2024-03-01", "2024-05-01", None, 16, "Approved", "AMER"),
    ("I06", "V1", "Coupa", "2024-03-01", "2024-04-30", None, 32, "Approved", "AMER"),
    ("I07", "V1", "Coupa", "2024-03-01", "2024-04-01", None, 64, "Approved", "AMER"),
    ("I08", "V1", "Coupa", "2024-03-01", "2024-03-31", None, 128, "Pending", "AMER"),
    ("I09", None, "Other", None, None, None, 50, "Pending", None),
    ("I10", "V3", "Other", "2024-03-31", "2024-04-15", None, 70, None, "EMEA"),
    ("I11", "V3", "Other", "2024-03-31", "2024-04-15", None, 80, "Rejected", "EMEA"),
    (
        "I12",
        "V1",
        "Other",
        "2023-12-31",
        "2024-01-30",
        "2024-01-20",
        100,
        "Paid",
        "AMER",
    ),
    (
        "I13",
        "V2",
        "Other",
        "2024-01-01",
        "2024-01-31",
        "2024-01-31",
        200,
        "Paid",
        "AMER",
    ),
    (
        "I14",
        "V3",
        "Other",
        "2024-01-10",
        "2024-02-24",
        "2024-01-05",
        300,
        "Paid",
        "APAC",
    ),
    (
        "I15",
        "V4",
        "Other",
        "2024-01-10",
        "2024-03-10",
        "2024-03-20",
        "7.25",
        "Paid",
        "EMEA",
    ),
    ("I16", "V5", None, "2024-04-01", "2024-05-01", None, None, "Paid", "EMEA"),
    ("I17", None, None, "2024-04-02", "2024-05-02", "2024-04-10", 40, "Paid", "AMER"),
]

APPROVALS = [
    ("P01", "AMER", "Coupa", "2024-01-05", None, 7, 7, "Manager"),
    ("P02", "AMER", "Coupa", "2024-01-20", None, 8, 7, "Manager"),
    ("P03", "AMER", "Coupa", "2024-01-31", None, None, 7, "Manager"),
    ("P04", "AMER", "Coupa", "2024-02-01", None, 3, None, "Manager"),
    ("P05", "EMEA", "Other", "2024-01-10", None, 6, 5, "VP"),
    ("P06", "EMEA", "Other", "2024-01-11", None, 9, 10, "VP"),
    ("P07", None, None, None, None, None, 7, None),
]


def _create_df_from_tuples(spark, table, rows):
    return create_df(
        spark, table, [dict(zip(table.source_schema.names, row)) for row in rows]
    )


@pytest.fixture(scope="module")
def vendors(spark):
    return _create_df_from_tuples(spark, DIM_VENDOR, VENDORS)


@pytest.fixture(scope="module")
def invoices(spark):
    return _create_df_from_tuples(spark, FACT_INVOICE, INVOICES)


@pytest.fixture(scope="module")
def log(spark):
    return _create_df_from_tuples(spark, FACT_SLO_LOG, APPROVALS)


def test_aging_buckets_have_inclusive_bounds_and_only_overdue_invoices(invoices):
    assert format_rows(reports.invoice_aging(invoices, AS_OF)) == [
        "V1 8 255.00 6.00 24.00 96.00 128.00",
        "- 1 50.00 0.00 0.00 0.00 0.00",
    ]


def test_aging_bucket_is_null_when_all_amounts_are_null(spark):
    rows = [{"invoice_id": "I", "status": "Pending", "due_date": "2024-06-29"}]
    aging = reports.invoice_aging(create_df(spark, FACT_INVOICE, rows), AS_OF)
    assert format_rows(aging) == ["- 1 - - 0.00 0.00 0.00"]


def test_as_of_date_defaults_to_today(spark):
    rows = [
        {
            "status": "Pending",
            "amount_usd": 1,
            "due_date": date.today() + timedelta(days),
        }
        for days in (-45, 5)
    ]
    pending = create_df(spark, FACT_INVOICE, rows)
    assert format_rows(reports.invoice_aging(pending)) == [
        "- 2 2.00 0.00 1.00 0.00 0.00"
    ]
    assert reports.platform_exception_rate(pending).first().overdue_count == 1


def test_slo_compliance_uses_per_approval_target(log):
    assert format_rows(reports.slo_compliance(log)) == [
        "- - 1 0 0.0 -",
        "AMER 2024-01-01 3 1 33.3 7.5",
        "EMEA 2024-01-01 2 1 50.0 7.5",
        "AMER 2024-02-01 1 0 0.0 3.0",
    ]


def test_monthly_volume_compares_with_previous_non_empty_month(invoices):
    assert format_rows(reports.monthly_volume_change(invoices)) == [
        "- 1 50.00 - - - -",
        "2023-12-01 1 100.00 1 50.00 0 0.0",
        "2024-01-01 3 507.25 1 100.00 2 200.0",
        "2024-03-01 10 405.00 3 507.25 7 233.3",
        "2024-04-01 2 40.00 10 405.00 -8 -80.0",
    ]


def test_spend_concentration_merges_duplicate_vendors_and_ranks_ties_equally(
    invoices, vendors
):
    assert format_rows(reports.vendor_spend_concentration(invoices, vendors)) == [
        "Acme IT AMER True 30 2 300.00 49.4 1 6.00",
        "Borel Logistics EMEA False 45 1 300.00 49.4 1 6.00",
        "Cedar Logistics EMEA False 60 1 7.25 1.19 3 0.15",
        "Dune - - - - 1 - - 4 -",
    ]


def test_spend_share_is_null_when_total_is_zero(spark, vendors):
    rows = [
        {"vendor_id": vendor, "amount_usd": amount, "status": "Paid"}
        for vendor, amount in (("V1", 5), ("V3", -5))
    ]
    ranked = reports.vendor_spend_concentration(
        create_df(spark, FACT_INVOICE, rows), vendors
    )
    assert format_rows(ranked.select("spend_share_pct", "spend_rank")) == ["- 1", "- 2"]


def test_platform_exception_rate_counts_only_pending_invoices_as_overdue(invoices):
    assert format_rows(reports.platform_exception_rate(invoices, AS_OF)) == [
        "Other 7 0 1 0 14.3",
        "Coupa 8 1 0 2 12.5",
        "- 2 0 0 0 0.0",
    ]


def test_null_durations_and_targets_count_as_breaches(log):
    assert format_rows(reports.slo_breach_breakdown(log)) == [
        "AMER Coupa Manager 3 5.5 8 1.0",
        "- - - 1 - - -",
        "EMEA Other VP 1 6.0 6 1.0",
    ]


def test_cumulative_spend_does_not_reset_at_year_end(invoices):
    assert format_rows(reports.cumulative_spend(invoices)) == [
        "2023-10-01 AMER 100.00 100.00",
        "2024-01-01 AMER 200.00 300.00",
        "2024-01-01 APAC 300.00 300.00",
        "2024-01-01 EMEA 7.25 7.25",
        "2024-04-01 AMER 40.00 340.00",
        "2024-04-01 EMEA - 7.25",
    ]


def test_payment_behaviour_keeps_negative_days_and_rounds_half_up(invoices, vendors):
    assert format_rows(reports.payment_behaviour(invoices, vendors)) == [
        "IT AMER True 2 25.0 30.0 50.0",
        "Logistics EMEA False 2 32.5 53.0 50.0",
    ]


@pytest.mark.parametrize(
    ("report", "columns_read", "pushed"),
    [
        ("invoice_aging", 4, "Not(In(status"),
        ("monthly_volume_change", 2, ""),
        ("platform_exception_rate", 3, ""),
        ("cumulative_spend", 4, "EqualTo(status,Paid)"),
        ("payment_behaviour", 5, "EqualTo(status,Paid)"),
        ("slo_compliance", 4, ""),
        ("slo_breach_breakdown", 5, ""),
    ],
)
def test_fact_table_is_scanned_once_with_column_pruning_and_predicate_pushdown(
    spark, awkward_dir, report, columns_read, pushed
):
    plan = get_final_plan(find_jobs()[report](spark, awkward_dir))
    (scan,) = [
        line for line in plan.splitlines() if "FileScan" in line and "/fact_" in line
    ]
    assert re.search(r"FileScan parquet \[(.*?)\]", scan)[1].count("#") == columns_read
    assert pushed in scan.split("PushedFilters")[1]
