"""Test that sketch estimates stay within their error bounds when input exceeds sketch capacity."""

from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    exp,
    expr,
    floor,
    lit,
    month,
    rand,
    randn,
    when,
    year,
)

from duebook.analytics import estimates
from duebook.schema import FACT_INVOICE
from duebook.sources.tables import conform_to_schema, read_table


@pytest.fixture(scope="module", params=["many vendors", "awkward"])
def invoices(request, spark, awkward_dir):
    if request.param == "awkward":
        return read_table(spark, awkward_dir, FACT_INVOICE)
    generated_df = spark.range(120_000, numPartitions=6).select(
        floor(exp(rand(1) * 16)).alias("vendor_id"),
        expr("add_months(DATE '2023-01-15', int(id % 5) * 4)").alias("invoice_date"),
        (exp(randn(2) * 3) - 5).alias("amount_usd"),
        when(col("id") % 3 == 0, "Coupa").alias("platform"),
        lit("Disputed").alias("status"),
    )
    return conform_to_schema(generated_df, FACT_INVOICE)


@pytest.fixture(scope="module")
def exact(invoices):
    date_parts = {"year": year("invoice_date"), "month": month("invoice_date")}
    return invoices.withColumns(date_parts).toArrow().to_pandas()


def _null_safe_equals(column, value):
    return column.isna() if value is None else column == value


def test_approx_active_vendors_within_error_bounds(invoices, exact):
    exact = exact.dropna(subset=["vendor_id", "invoice_date"])
    approx_rows = estimates.approx_active_vendors(invoices).collect()
    assert sum(row.invoice_count for row in approx_rows) == len(exact)
    for row in approx_rows:
        region_pdf = exact[_null_safe_equals(exact.region, row.region)]
        months_ago = (
            (row.month.year - region_pdf.year) * 12 + row.month.month - region_pdf.month
        )
        for estimate, lookback_months in (
            (row.month_vendors, 0),
            (row.trailing_year_vendors, 11),
        ):
            exact_count = region_pdf.vendor_id[
                months_ago.between(0, lookback_months)
            ].nunique()
            assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_approx_amount_quantiles_within_error_bounds(invoices, exact):
    exact = exact.dropna(subset="amount_usd")
    approx_rows = estimates.approx_amount_quantiles(invoices).collect()
    assert sum(row.invoice_count for row in approx_rows) == len(exact)
    for row in approx_rows:
        group_mask = _null_safe_equals(
            exact.platform, row.platform
        ) & _null_safe_equals(exact.year, row.year)
        amounts = exact.amount_usd[group_mask]
        assert (row.min_usd, row.max_usd) == (amounts.min(), amounts.max())
        for name, quantile in estimates.QUANTILES.items():
            assert (amounts == row[name]).any()
            assert (amounts < row[name]).sum() <= (quantile + 0.002) * len(amounts) + 1
            assert (amounts <= row[name]).sum() >= (quantile - 0.002) * len(amounts) - 1


def test_approx_exception_vendors_within_error_bounds(invoices, exact):
    exact = exact[exact.status.isin(["Disputed", "Rejected"])].dropna(
        subset="vendor_id"
    )
    totals = Counter(exact.platform)
    counts = Counter(zip(exact.platform, exact.vendor_id))
    approx_rows = estimates.approx_exception_vendors(invoices).collect()
    heavy_hitters = {
        key for key, count in counts.items() if count >= 0.01 * totals[key[0]]
    }
    assert heavy_hitters and heavy_hitters <= {
        (row.platform, row.vendor_id) for row in approx_rows
    }
    for platform, vendor_id, estimate, total in approx_rows:
        assert total == totals[platform]
        assert counts[platform, vendor_id] >= 0.005 * total
        assert abs(estimate - counts[platform, vendor_id]) <= 0.005 * total
