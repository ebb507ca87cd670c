"""Test the spend cube with high vendor cardinality."""

from duebook.operators import sized
from duebook.plans.publishing import spend_cube
from duebook.schema import DIM_VENDOR, FACT_INVOICE
from tests.support import generate_rows, capture_job_metrics, get_peak_task_memory_mb


def test_distinct_vendor_count_is_exact_without_row_expansion(spark, monkeypatch):
    monkeypatch.setattr(sized, "ROWS_PER_TASK", 10_000)
    column_exprs = {
        "vendor_id": "id div 4",
        "region": "id % 2",
        "platform": "nullif(id % 4, 0)",
    }
    date_expr = "make_date(2023, 1, int(id % 31) + 1)"
    invoices_df = generate_rows(
        spark, FACT_INVOICE, 100_000, invoice_date=date_expr, **column_exprs
    )
    with capture_job_metrics(spark) as metrics:
        cells = spend_cube(invoices_df, generate_rows(spark, DIM_VENDOR, 10)).collect()
    assert len(cells) == 44 and {cell.vendor_count for cell in cells} == {25_000}
    assert metrics.rows_shuffled < 210_000
    assert get_peak_task_memory_mb(spark, metrics) < 24
