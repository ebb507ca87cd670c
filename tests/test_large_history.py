"""Test month-end aging history with high vendor cardinality."""

from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import count

from duebook.analytics.past_aging import aging_at_month_ends
from duebook.functions.dates import month_ends
from duebook.operators import sized
from duebook.schema import FACT_INVOICE
from tests.support import (
    generate_rows,
    capture_job_metrics,
    get_peak_task_memory_mb,
    collect_tuples,
)


def test_month_end_aging_keeps_task_memory_bounded(spark, monkeypatch):
    monkeypatch.setattr(sized, "ROWS_PER_TASK", 20_000)
    date_exprs = {"invoice_date": "'2023-01-10'", "due_date": "'2023-02-10'"}
    column_exprs = {"vendor_id": "id", "status": "'Pending'", "amount_usd": "2"}
    invoices_df = generate_rows(
        spark, FACT_INVOICE, 25_000, **date_exprs, **column_exprs
    )
    with capture_job_metrics(spark) as metrics:
        aging_df = aging_at_month_ends(
            invoices_df, month_ends(date(2023, 1, 31), date(2023, 12, 31))
        )
        totals = collect_tuples(
            aging_df.agg(count("*"), *map(F.sum, aging_df.columns[2:]))
        )
    assert totals == [(300_000, 300_000, 600_000, 50_000, 50_000, 50_000, 400_000)]
    assert get_peak_task_memory_mb(spark, metrics) < 24
