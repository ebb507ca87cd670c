"""Test the column block shuffle for synthetic data with many small buckets."""

from pyspark.sql import Window
from pyspark.sql.functions import concat, conv, lit, row_number, xxhash64

from duebook.plans import synthesis
from duebook.schema import FACT_SLO_LOG
from tests.support import (
    assert_same_rows,
    generate_rows,
    get_physical_plan,
    collect_tuples,
)


def test_bucketed_shuffle_matches_global_sort(spark, monkeypatch):
    monkeypatch.setattr(synthesis, "_ROWS_PER_PILE", 20)
    column_exprs = {
        "region": "nullif(id % 3, 0)",
        "platform": "id",
        "days_to_approve": "id",
    }
    log_df = generate_rows(spark, FACT_SLO_LOG, 1000, **column_exprs)

    def sort_block(block_index, *columns):
        sort_key = xxhash64(lit(7), lit(block_index), "process_id")
        row_num = row_number().over(Window.orderBy("region", sort_key)).cast("string")
        return log_df.select(
            concat(lit("X"), conv(row_num, 10, 36)).alias("new_key"), *columns
        )

    expected_df = sort_block(0, "region", "platform").join(
        sort_block(1, "days_to_approve"), "new_key"
    )
    shuffled_df = synthesis._shuffle_column_blocks(log_df, FACT_SLO_LOG, 7, "X")
    assert_same_rows(
        collect_tuples(shuffled_df.select(*expected_df.columns)),
        collect_tuples(expected_df),
    )
    assert "SortAggregate" not in get_physical_plan(shuffled_df)
