"""Quarter close: load the feeds, apply the change logs, and build the calendar and reports."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from duebook.functions.numbers import WIDE_MONEY
from duebook.operators.keyed import union_by_name
from duebook.plans import loads, monthly_cycle
from duebook.plans.date_dimension import build_calendar_for_facts
from duebook.plans.replay import (
    APPLIED,
    evaluate_changes,
    read_change_logs,
    write_replay_results,
)
from duebook.policy import NEXT_CLOSE
from duebook.schema import DIM_DATE, DIM_VENDOR, FACT_INVOICE, FACT_SLO_LOG, FEEDS, LONG
from duebook.session import run_concurrently
from duebook.sources.published import stage_and_publish
from duebook.sources.tables import read_tables_as_dict, read_tables
from duebook.sources.versioned import VersionedTable
from duebook.sources.workspace import resolve_output_dir, scratch_scope


def run_quarter_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = NEXT_CLOSE,
) -> DataFrame:
    """Run the quarter close on the feeds and change logs, and return each output's control totals.

    The four tables, eight reports, rejected records and unapplied changes are published atomically
    as plain Parquet in ``close_<as_of>``. Loads resume from the ``loaded`` directory. Everything
    else is recomputed from the loaded tables, so a rerun never applies a change twice.
    """
    as_of = as_of or date.today()
    output_dir = resolve_output_dir(spark, output_dir)
    loaded_dir = f"{output_dir}/loaded"
    close_dir = f"{output_dir}/close_{as_of}"
    load_summary = loads.run_load_star_schema(spark, data_dir, loaded_dir)
    rejected_counts = dict(
        load_summary.select("table_name", "rejected_count").collect()
    )
    loaded_tables = read_tables_as_dict(
        spark, loaded_dir, DIM_VENDOR, FACT_INVOICE, FACT_SLO_LOG
    )

    with scratch_scope(), stage_and_publish(spark, close_dir) as staging_dir:
        change_logs = read_change_logs(spark, data_dir)
        outcomes = evaluate_changes(loaded_tables, change_logs)
        unapplied = outcomes.filter(col("outcome") != APPLIED)
        unapplied_counts = dict(unapplied.groupBy("table_name").count().collect())
        write_replay_results(loaded_tables, change_logs, outcomes, staging_dir)

        invoices, vendors = read_tables(spark, staging_dir, FACT_INVOICE, DIM_VENDOR)
        slo_log = loaded_tables[FACT_SLO_LOG]
        builders = monthly_cycle.get_report_builders(invoices, vendors, slo_log, as_of)
        builders[FACT_SLO_LOG.name] = lambda: slo_log
        builders[DIM_DATE.name] = lambda: build_calendar_for_facts(invoices, slo_log)
        for name in (f"{feed.name}_quarantine" for feed in FEEDS):
            builders[name] = VersionedTable(spark, f"{loaded_dir}/{name}").read

        def write_output(name: str, build: Callable[[], DataFrame]) -> None:
            with scratch_scope():
                build().write.parquet(f"{staging_dir}/{name}.parquet")

        run_concurrently(
            spark, [partial(write_output, *output) for output in builders.items()]
        )

    def summarize_output(name: str, control_total: Column) -> DataFrame:
        return spark.read.parquet(f"{close_dir}/{name}.parquet").agg(
            lit(name).alias("output_name"),
            count("*").alias("row_count"),
            control_total.cast(WIDE_MONEY).alias("control_total"),
            lit(rejected_counts.get(name, 0)).cast(LONG).alias("rejected_count"),
            lit(unapplied_counts.get(name, 0)).cast(LONG).alias("unapplied_count"),
        )

    control_totals = {table.name: loads.control_total(table) for table in loaded_tables}
    control_totals[DIM_DATE.name] = count_if("is_month_end")
    control_totals |= {
        name: monthly_cycle.control_total(name)
        for name in monthly_cycle.CONTROL_COLUMNS
    }
    return union_by_name(
        run_concurrently(
            spark,
            [partial(summarize_output, *output) for output in control_totals.items()],
        )
    )
