"""Credit note allocation and weekly payment run proposals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    lit,
    when,
    zeroifnull,
)

from duebook.functions.dates import as_of_date, week_start
from duebook.functions.invoices import is_open
from duebook.functions.nulls import all_not_null
from duebook.functions.numbers import MONEY, apply_rate, total
from duebook.operators.keyed import join_lookup
from duebook.operators.ordered import (
    NextValue,
    OrderedScan,
    PreviousValue,
    RunningTotal,
    row_count,
)
from duebook.policy import DISCOUNT_DAYS, DISCOUNT_RATE, LAST_CLOSE
from duebook.schema import AMOUNT, CASH_LINES, DIM_VENDOR, FACT_INVOICE
from duebook.sources.tables import read_table, read_tables
from duebook.sources.workspace import materialize

DAYS_BETWEEN_RUNS = 7


def credit_note_allocation(invoices: DataFrame) -> DataFrame:
    """Allocate each vendor's open credit notes to its open invoices in FIFO order.

    Running totals are computed separately for credits and invoices, ordered by date with nulls
    first. Each interval between consecutive totals maps to one credit and one invoice, which
    avoids a cross join and produces fewer rows than the input.
    """
    is_credit = col("is_credit")
    interval_end = col("end")
    invoice_id = col("invoice_id")
    open_items = invoices.filter(
        is_open() & all_not_null("vendor_id") & (col("amount_usd") != 0)
    ).select(
        "vendor_id",
        (col("amount_usd") < 0).alias("is_credit"),
        "invoice_date",
        invoice_id,
        F.abs("amount_usd").alias("size"),
    )
    vendors_with_credits = open_items.filter(is_credit).select("vendor_id").distinct()
    open_items = materialize(
        join_lookup(open_items, vendors_with_credits, ["vendor_id"], "left_semi")
    )
    fifo_scan = OrderedScan(
        open_items, ["invoice_date", invoice_id], group=["vendor_id", "is_credit"]
    )
    boundaries = materialize(
        fifo_scan.annotate(open_items, end=RunningTotal(col("size")))
    )

    credit_id = when(is_credit, invoice_id)
    debit_id = when(~is_credit, invoice_id)
    return (
        OrderedScan(boundaries, [interval_end, is_credit], group=["vendor_id"])
        .annotate(
            boundaries,
            start=PreviousValue(interval_end),
            credit=NextValue(credit_id),
            debit=NextValue(debit_id),
        )
        .select(
            "vendor_id",
            coalesce(credit_id, "credit").alias("credit_id"),
            coalesce(debit_id, "debit").alias("invoice_id"),
            (interval_end - zeroifnull("start")).cast(AMOUNT).alias("applied_usd"),
        )
        .filter(all_not_null("credit_id", "invoice_id") & (col("applied_usd") > 0))
    )


def payment_run_proposal(
    invoices: DataFrame,
    vendors: DataFrame,
    cash_lines: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Prioritize approved invoices for the weekly payment run on the day after ``as_of``.

    Invoices still eligible for a discount come first, then those due before the next run, ordered
    by due date. A null due date is treated as due immediately. Post-dated invoices are excluded,
    but those with a null invoice date are kept. ``is_funded`` is true while the running total is
    within the region's available cash for the week of the run.
    """
    run_date = date_add(as_of_date(as_of), 1)
    in_discount_period = col("invoice_date") >= date_sub(run_date, DISCOUNT_DAYS)
    has_discount = coalesce(
        col("is_discounting_eligible") & in_discount_period, lit(False)
    )
    discount = (
        when(has_discount, apply_rate("amount_usd", DISCOUNT_RATE))
        .otherwise(0)
        .cast(AMOUNT)
    )
    is_due = coalesce("due_date", run_date) < date_add(run_date, DAYS_BETWEEN_RUNS)
    candidates = materialize(
        invoices.filter((col("status") == "Approved") & (col("amount_usd") > 0))
        .filter(
            all_not_null("vendor_id") & (coalesce("invoice_date", run_date) <= run_date)
        )
        .transform(
            join_lookup,
            vendors.select("vendor_id", "is_discounting_eligible"),
            ["vendor_id"],
        )
        .filter(has_discount | is_due)
        .select(
            "region",
            "invoice_id",
            "vendor_id",
            "due_date",
            discount.alias("discount_usd"),
            (col("amount_usd") - discount).cast(AMOUNT).alias("pay_usd"),
        )
    )
    cash_by_region = (
        cash_lines.filter(week_start("cash_date") == week_start(run_date))
        .groupBy("region")
        .agg(total("available_usd").alias("cash"))
    )
    priority_order = [col("discount_usd") == 0, "due_date", "invoice_id"]
    return (
        OrderedScan(candidates, priority_order, group=["region"])
        .annotate(
            candidates,
            run_position=row_count(),
            running_usd=RunningTotal(col("pay_usd")),
        )
        .withColumn("running_usd", col("running_usd").cast(MONEY))
        .transform(join_lookup, cash_by_region, ["region"])
        .withColumn("is_funded", col("running_usd") <= zeroifnull("cash"))
        .drop("cash")
    )


def run_credit_note_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate open credit notes to open invoices and return the applied amounts."""
    return credit_note_allocation(read_table(spark, data_dir, FACT_INVOICE))


def run_payment_run_proposal(
    spark: SparkSession, data_dir: str, as_of: date | None = LAST_CLOSE
) -> DataFrame:
    """Propose next week's payments per region against available cash, prioritizing discounts."""
    tables = read_tables(spark, data_dir, FACT_INVOICE, DIM_VENDOR, CASH_LINES)
    return payment_run_proposal(*tables, as_of)
