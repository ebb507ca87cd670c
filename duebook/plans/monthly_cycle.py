"""Monthly reporting cycle: write all eight reports and compute their control totals."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from duebook import reports
from duebook.functions.numbers import WIDE_MONEY
from duebook.operators.keyed import union_by_name
from duebook.policy import LAST_CLOSE
from duebook.schema import DIM_VENDOR, FACT_INVOICE, FACT_SLO_LOG
from duebook.session import run_concurrently
from duebook.sources.tables import read_tables
from duebook.sources.versioned import VersionedTable
from duebook.sources.workspace import resolve_output_dir

# The column summed to reconcile each report against other accounting records.
CONTROL_COLUMNS = {
    "invoice_aging": "total_exposure_usd",
    "slo_compliance": "slo_met_count",
    "monthly_volume_change": "total_amount",
    "vendor_spend_concentration": "potential_2pct_saving",
    "platform_exception_rate": "overdue_count",
    "slo_breach_breakdown": "breach_count",
    "cumulative_spend": "cumulative_spend_ytd",
    "payment_behaviour": "payment_count",
}


def get_report_builders(
    invoices: DataFrame, vendors: DataFrame, slo_log: DataFrame, as_of: date
) -> dict[str, Callable[[], DataFrame]]:
    return {
        "invoice_aging": lambda: reports.invoice_aging(invoices, as_of),
        "slo_compliance": lambda: reports.slo_compliance(slo_log),
        "monthly_volume_change": lambda: reports.monthly_volume_change(invoices),
        "vendor_spend_concentration": lambda: reports.vendor_spend_concentration(
            invoices, vendors
        ),
        "platform_exception_rate": lambda: reports.platform_exception_rate(
            invoices, as_of
        ),
        "slo_breach_breakdown": lambda: reports.slo_breach_breakdown(slo_log),
        "cumulative_spend": lambda: reports.cumulative_spend(invoices),
        "payment_behaviour": lambda: reports.payment_behaviour(invoices, vendors),
    }


def control_total(report_name: str) -> Column:
    """Return the aggregate sum used to reconcile a report."""
    return coalesce(F.sum(CONTROL_COLUMNS[report_name]), lit(0)).cast(WIDE_MONEY)


def run_monthly_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = LAST_CLOSE,
) -> DataFrame:
    """Write the eight reports, read them back, and return their row counts and control totals.

    Each report is written to ``<output_dir>/<as_of>/<report>`` and is complete once committed.
    A rerun with the same directory and date skips reports that are already committed.
    """
    as_of = as_of or date.today()
    reports_dir = f"{resolve_output_dir(spark, output_dir)}/{as_of}"
    invoices, vendors, slo_log = read_tables(
        spark, data_dir, FACT_INVOICE, DIM_VENDOR, FACT_SLO_LOG
    )
    builders = get_report_builders(invoices, vendors, slo_log, as_of)

    def write_and_summarize(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        table = VersionedTable(spark, f"{reports_dir}/{name}")
        return table.read(table.head() or table.write(build())).agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            control_total(name).alias("control_total"),
        )

    return union_by_name(
        run_concurrently(
            spark,
            [partial(write_and_summarize, *report) for report in builders.items()],
        )
    )
