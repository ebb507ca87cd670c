"""Tests against hand-calculated results. Each small case includes a null and a boundary value."""

from datetime import date

import pytest

from duebook.analytics import (
    approvals,
    bridges,
    ledger,
    lifecycle,
    settlement,
    working_capital,
)
from duebook.analytics.past_aging import aging_roll_rates
from duebook.quality import checks
from duebook.quality.duplicates import duplicate_invoices
from duebook.schema import (
    CASH_LINES,
    DIM_VENDOR,
    FACT_INVOICE,
    FACT_SLO_LOG,
    INVOICE_CHANGES,
    INVOICE_FEED,
    VENDOR_FEED,
)
from tests.support import format_rows, create_df

CLOSE_DATE = date(2024, 6, 30)


@pytest.fixture
def rows(spark):
    def build_df(table, columns, *values, **defaults):
        return create_df(
            spark, table, [defaults | dict(zip(columns.split(), row)) for row in values]
        )

    return build_df


def format_sorted_rows(df):
    return sorted(format_rows(df))


def test_days_payable_outstanding_excludes_activity_after_close_date(rows):
    invoices_df = rows(
        FACT_INVOICE,
        "status amount_usd invoice_date paid_date",
        ("Paid", 60, "2024-05-01", "2024-06-30"),
        ("Paid", 30, "2024-05-31", "2024-07-01"),
        ("Paid", 10, "2024-05-31", None),
        ("Pending", 999, "2024-07-01", None),
    )
    assert format_sorted_rows(
        working_capital.days_payable_outstanding(invoices_df, CLOSE_DATE)
    ) == [
        "- 2024-05-01 100.00 10.00 90.00 82.8",
        "- 2024-06-01 0.00 60.00 30.00 27.3",
    ]


def test_payment_run_includes_undated_invoices_and_respects_weekly_cash_limit(rows):
    invoices_df = rows(
        FACT_INVOICE,
        "invoice_id invoice_date due_date",
        ("discounted", "2024-06-21", "2024-08-01"),
        ("not yet due", "2024-06-20", "2024-07-08"),
        ("undated", None, "2024-07-07"),
        ("termless", "2024-01-01", None),
        ("post-dated", "2024-07-02", "2024-07-03"),
        vendor_id="V",
        status="Approved",
        amount_usd=100,
    )
    vendors_df = rows(DIM_VENDOR, "vendor_id is_discounting_eligible", ("V", True))
    cash_df = rows(
        CASH_LINES, "cash_date available_usd", ("2024-07-07", 198), ("2024-07-08", 500)
    )
    proposal_df = settlement.payment_run_proposal(
        invoices_df, vendors_df, cash_df, CLOSE_DATE
    )
    assert format_sorted_rows(
        proposal_df.select("run_position", "invoice_id", "running_usd", "is_funded")
    ) == [
        "1 discounted 98.00 True",
        "2 termless 198.00 True",
        "3 undated 298.00 False",
    ]


def test_credit_notes_are_allocated_to_oldest_invoices_first(rows):
    invoices_df = rows(
        FACT_INVOICE,
        "invoice_id invoice_date amount_usd",
        ("A", None, 30),
        ("B", "2024-01-01", 70),
        ("C", "2024-02-01", 5),
        ("X", "2024-03-01", -50),
        ("Y", "2024-03-02", -50),
        vendor_id="V",
        status="Pending",
    )
    allocations_df = settlement.credit_note_allocation(invoices_df)
    assert format_sorted_rows(allocations_df) == [
        "V X A 30.00",
        "V X B 20.00",
        "V Y B 50.00",
    ]


def test_payment_survival_right_censors_open_invoices(rows):
    invoices_df = rows(
        FACT_INVOICE,
        "status invoice_date paid_date",
        ("Paid", "2024-06-10", "2024-06-01"),
        ("Pending", "2024-06-25", None),
        ("Paid", "2024-06-20", "2024-06-30"),
        ("Paid", "2024-06-20", "2024-07-01"),
        ("Paid", "2024-06-20", None),
    )
    assert format_sorted_rows(
        working_capital.payment_survival(invoices_df, CLOSE_DATE)
    ) == [
        "- 0 1 4 0.75",
        "- 10 1 2 0.375",
    ]


def test_accrues_only_vendors_that_stop_billing_after_three_consecutive_months(rows):
    monthly_invoices = [("2024-03-01", 10), ("2024-04-15", None), ("2024-05-31", 10)]
    invoices_df = rows(
        FACT_INVOICE,
        "vendor_id invoice_date amount_usd",
        *(
            (vendor, *invoice)
            for vendor in ("stopped", "billed", None)
            for invoice in monthly_invoices
        ),
        ("billed", "2024-06-30", 10),
        ("stopped", "2024-07-01", 10),
        status="Paid",
        invoice_type="Recurring",
    )
    accruals_df = working_capital.recurring_invoice_accruals(invoices_df, CLOSE_DATE)
    assert format_sorted_rows(accruals_df) == ["stopped 2024-05-31 6.67"]


def test_roll_rates_track_monthly_aging_bucket_transitions(rows):
    invoices_df = rows(
        FACT_INVOICE,
        "status paid_date amount_usd",
        ("Paid", "2024-05-31", 1),
        ("Paid", "2024-06-30", 2),
        ("Paid", "2024-07-01", 4),
        ("Pending", None, None),
        invoice_date="2024-04-01",
        due_date="2024-05-01",
    )
    assert format_sorted_rows(
        aging_roll_rates(invoices_df, [date(2024, 5, 31), CLOSE_DATE])
    ) == [
        "2024-05-31 aged_0_30 aged_31_60 2 4.00 66.7",
        "2024-05-31 aged_0_30 paid 1 2.00 33.3",
    ]


def test_each_data_quality_check_detects_its_violations(rows):
    invoice_feed_df = rows(
        INVOICE_FEED,
        "record_id invoice_id vendor_id status due_date",
        (1, "K" * 15, None, None, "2024-02-29"),
        (1, "K" * 15, None, None, "2024-02-29"),
        (2, None, "V", "Paid ", None),
        (3, "OLD", "NEW", "Paid", "2023-02-29"),
        (4, "K" * 16, "v", None, None),
    )
    feeds = {INVOICE_FEED: invoice_feed_df}
    vendors_df = rows(DIM_VENDOR, "vendor_id", ("V",))
    stored_tables = {FACT_INVOICE: rows(FACT_INVOICE, "invoice_id", ("OLD",))}
    vendor_feed_df = rows(
        VENDOR_FEED, "received_at payload", ("2024-07-01", '{"vendor_id": "NEW"}')
    )
    key_violations_df = checks.check_primary_key(feeds, stored_tables)
    assert format_sorted_rows(key_violations_df.drop("feed")) == [
        "2 - 0 False",
        "3 OLD 1 True",
    ]
    assert format_sorted_rows(checks.check_not_null(feeds).drop("feed")) == [
        "2 invoice_id null"
    ]
    assert format_sorted_rows(checks.check_domain(feeds).drop("feed")) == [
        "2 status Paid "
    ]
    type_violations_df = checks.check_types(feeds).drop("feed")
    assert format_sorted_rows(type_violations_df) == [
        "3 due_date unreadable",
        "4 invoice_id too_long",
    ]
    orphans_df = checks.check_foreign_key(
        invoice_feed_df, vendors_df, vendor_feed_df
    ).drop("invoice_id")
    assert format_sorted_rows(orphans_df) == ["3 NEW 2024-07-01 00:00:00", "4 v -"]


def test_ledger_orders_invoices_before_same_day_payments(rows):
    invoices_df = rows(
        FACT_INVOICE,
        "invoice_id amount_usd paid_date",
        ("A", 10, None),
        ("B", 5, "2023-12-31"),
        ("C", None, None),
        vendor_id="V",
        status="Paid",
        invoice_date="2024-01-01",
    )
    entries_df = ledger.vendor_ledger(invoices_df)
    assert format_sorted_rows(
        entries_df.select("entry_number", "invoice_id", "entry_type", "balance_usd")
    ) == [
        "1 B payment -5.00",
        "2 A invoice 5.00",
        "3 B invoice 10.00",
        "4 A payment 0.00",
    ]


def test_duplicate_invoice_window_is_seven_days_inclusive(rows):
    invoices_df = rows(
        FACT_INVOICE,
        "invoice_id invoice_date status",
        ("A", "2024-01-01", "Paid"),
        ("B", "2024-01-08", "Paid"),
        ("C", "2024-01-08", None),
        ("D", "2024-01-16", "Paid"),
        vendor_id="V",
        amount_usd=9,
    )
    assert format_sorted_rows(duplicate_invoices(invoices_df)) == [
        "B V 9.00 A 7 1 True",
        "C V 9.00 B 0 2 False",
    ]


def test_approval_becomes_overdue_the_day_after_slo_target(rows):
    slo_log_df = rows(
        FACT_SLO_LOG,
        "submitted_date approved_date slo_target_days",
        ("2024-06-21", "2024-06-30", 7),
        ("2024-01-01", None, None),
        ("2024-06-29", "2024-06-29", 7),
    )
    assert format_sorted_rows(
        approvals.approval_backlog(slo_log_df, date(2024, 6, 28), CLOSE_DATE)
    ) == [
        "2024-06-28 - 0 0 2 0",
        "2024-06-29 - 1 1 2 1",
        "2024-06-30 - 0 1 1 0",
    ]


def test_status_history_keeps_zero_length_periods_and_merges_null_statuses(rows):
    changes_df = rows(
        INVOICE_CHANGES,
        "change_id op changed_at status",
        (1, "U", "2024-07-01", None),
        (2, "U", "2024-07-02", "Paid"),
        (3, "D", "2024-07-02", None),
        invoice_id="A",
    )
    history_df = lifecycle.invoice_status_history(
        rows(FACT_INVOICE, "invoice_id", ("A",)), changes_df
    )
    assert format_sorted_rows(history_df) == [
        "A 1 - - 2024-07-02 00:00:00 False",
        "A 2 Paid 2024-07-02 00:00:00 2024-07-02 00:00:00 False",
    ]


def test_volume_bridge_skips_empty_month_and_vendor_bridge_includes_it(rows):
    invoices_df = rows(
        FACT_INVOICE,
        "vendor_id invoice_date amount_usd",
        ("V", "2024-01-01", "0.05"),
        (None, "2024-01-31", None),
        ("V", "2024-02-01", 1),
        (None, "2024-04-30", 3),
    )
    assert format_sorted_rows(bridges.volume_value_bridge(invoices_df)) == [
        "2024-01-01 2 0.05 - - - -",
        "2024-02-01 1 1.00 2024-01-01 0.95 -0.03 0.98",
        "2024-04-01 1 3.00 2024-02-01 2.00 0.00 2.00",
    ]
    assert format_sorted_rows(bridges.vendor_movement_bridge(invoices_df)) == [
        "2024-01-01 0.00 2 0.05 0 0.00 0.00 0.00 0.05",
        "2024-02-01 0.05 0 0.00 1 0.00 0.95 0.00 1.00",
        "2024-03-01 1.00 0 0.00 1 -1.00 0.00 0.00 0.00",
        "2024-04-01 0.00 1 3.00 0 0.00 0.00 0.00 3.00",
    ]


def test_compliance_bridge_separates_mix_and_rate_effects(rows):
    slo_log_df = rows(
        FACT_SLO_LOG,
        "region submitted_date days_to_approve",
        ("APAC", "2024-01-31", 7),
        ("APAC", "2024-02-01", None),
        (None, "2024-02-01", 7),
        slo_target_days=7,
    )
    bridge_df = bridges.slo_compliance_bridge(slo_log_df).select(
        "region", "mix_points", "rate_points"
    )
    assert format_sorted_rows(bridge_df) == ["- 50.0 0.0", "APAC -50.0 -50.0"]
