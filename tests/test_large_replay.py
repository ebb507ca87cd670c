"""Test that a replay does not shuffle unchanged invoices or reshuffle the full log on every pass."""

from duebook.plans.replay import evaluate_changes, write_replay_results
from duebook.schema import DIM_VENDOR, FACT_INVOICE, INVOICE_CHANGES, VENDOR_CHANGES
from tests.support import (
    generate_rows,
    capture_job_metrics,
    override_spark_conf,
    collect_tuples,
)


def test_replay_shuffle_is_proportional_to_change_count(spark, tmp_path):
    base_tables = {
        DIM_VENDOR: generate_rows(spark, DIM_VENDOR, 3, vendor_name="'Acme'"),
        FACT_INVOICE: generate_rows(
            spark, FACT_INVOICE, 50_000, vendor_id="least(id, 1)"
        ),
    }
    update_exprs = {
        "op": "'U'",
        "changed_at": "'2024-07-01'",
        "invoice_id": "id",
        "vendor_id": "2",
    }
    delete_exprs = {"op": "'D'", "changed_at": "'2024-07-02'", "vendor_id": "id"}
    change_logs = {
        DIM_VENDOR: generate_rows(spark, VENDOR_CHANGES, 2, **delete_exprs),
        FACT_INVOICE: generate_rows(spark, INVOICE_CHANGES, 4000, **update_exprs),
    }
    with override_spark_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), capture_job_metrics(spark) as metrics:
        write_replay_results(
            base_tables,
            change_logs,
            evaluate_changes(base_tables, change_logs),
            str(tmp_path),
        )
    vendors_df, invoices_df = (
        spark.read.parquet(f"{tmp_path}/{table.name}.parquet") for table in base_tables
    )
    assert sorted(collect_tuples(vendors_df.select("vendor_id"))) == [("1",), ("2",)]
    assert dict(collect_tuples(invoices_df.groupBy("vendor_id").count())) == {
        "1": 46_000,
        "2": 4000,
    }
    assert metrics.rows_shuffled < 12 * 4000
