"""Test audits of large tables and the operators that limit the data processed per task."""

import pytest
from pyspark.sql import functions as F

from duebook.operators import sieve, sized
from duebook.quality.stored import audit_tables
from duebook.schema import DIM_VENDOR, FACT_INVOICE
from tests.support import (
    format_rows,
    assert_same_rows,
    generate_rows,
    capture_job_metrics,
    get_peak_task_memory_mb,
    collect_tuples,
)


def test_audit_keeps_task_memory_bounded(spark, monkeypatch):
    monkeypatch.setattr(sized, "ROWS_PER_TASK", 20_000)
    column_exprs = {"invoice_id": "id % 399999", "vendor_id": "if(id = 5, 77, 0)"}
    tables = {
        DIM_VENDOR: generate_rows(spark, DIM_VENDOR, 10, vendor_name="'Acme'"),
        FACT_INVOICE: generate_rows(spark, FACT_INVOICE, 400_000, **column_exprs),
    }
    with capture_job_metrics(spark) as metrics:
        violations = sorted(format_rows(audit_tables(tables)))
    assert violations == [
        "fact_invoice 0 invoice_id duplicate_key 0",
        "fact_invoice 5 vendor_id foreign_key 77",
    ]
    assert get_peak_task_memory_mb(spark, metrics) < 16


def test_hot_keys_are_pre_aggregated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(sized, "ROWS_PER_TASK", 1000)
    df = spark.range(9000).selectExpr(
        "id", "elt(int(id % 3) + 1, 'hot', null, id % 700) AS key"
    )
    with capture_job_metrics(spark) as metrics:
        sums = collect_tuples(sized.aggregate_by(df, ["key"], F.sum("id")))
    assert_same_rows(sums, collect_tuples(df.groupBy("key").sum("id")))
    assert metrics.rows_shuffled < 4000


@pytest.mark.parametrize(("words", "most"), [(sieve.MAX_WORDS, 800), (1, 5000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    df = spark.range(5000).selectExpr("nullif(id, 7) AS key")
    keys_df = df.filter("key % 10 = 0 OR key IS NULL")
    bloom = sieve.BloomFilter(keys_df)
    candidates = collect_tuples(bloom.candidates(df))
    non_matches = collect_tuples(bloom.others(df))
    assert set(collect_tuples(keys_df)) <= set(candidates) and len(candidates) <= most
    assert_same_rows(candidates + non_matches, collect_tuples(df))
