"""Publish tables, extracts and aggregates for SQL users and dashboards."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    grouping_id,
    inline,
    lag,
    lit,
    row_number,
    shiftright,
    struct,
)

from duebook.functions.dates import quarter_start, week_start
from duebook.functions.invoices import is_open, is_paid
from duebook.functions.nulls import all_not_null
from duebook.functions.numbers import MONEY, sum_counts, total
from duebook.operators.keyed import join_lookup, union_by_name
from duebook.operators.sized import aggregate_by, repartition_by_size
from duebook.plans.date_dimension import build_calendar, read_calendar
from duebook.schema import DIM_DATE, DIM_VENDOR, FACT_INVOICE, FACT_SLO_LOG, Table
from duebook.session import run_concurrently
from duebook.sources.formats import COMPRESSIONS
from duebook.sources.published import publish
from duebook.sources.tables import read_table, read_tables, write_table
from duebook.sources.versioned import VersionedTable
from duebook.sources.workspace import materialize, resolve_output_dir, scratch_scope

# Per table: the partition column, chosen because reports filter on it, and the column that is
# summed to verify the published copy.
PUBLISHED_TABLES = {
    DIM_VENDOR: ("region", "payment_terms_days"),
    FACT_INVOICE: ("status", "amount_usd"),
    FACT_SLO_LOG: ("slo_met", "days_to_approve"),
}
EXCHANGE_FORMATS = ("csv", "json")
# Roughly a spreadsheet's row limit. Larger exports go to tools that read gzip.
MAX_PLAIN_INVOICES = 1_000_000
CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2024, 12, 31)
# Grouping mask bit for each cube dimension that can vary across one vendor's invoices.
_GROUPING_BITS = {"quarter": 4, "region": 2, "platform": 1}
# Every subset of those dimensions is a prefix of one of these sort orders.
_ROLLUP_ORDERS = (
    ("quarter", "region", "platform"),
    ("region", "platform"),
    ("platform", "quarter"),
)


def build_invoice_extract(invoices: DataFrame, vendors: DataFrame) -> DataFrame:
    """Left join invoices to their vendor's name, category and discounting eligibility."""
    attributes = vendors.select(
        "vendor_id", "vendor_name", "category", "is_discounting_eligible"
    )
    return join_lookup(invoices, attributes, ["vendor_id"])


def spend_cube(invoices: DataFrame, vendors: DataFrame) -> DataFrame:
    """Cube totals and exact distinct vendor counts by quarter, region, platform and category.

    ``rollup_mask`` distinguishes subtotals from real nulls: bits 8, 4, 2 and 1 are set when the
    respective dimension is rolled up. One row per vendor is flagged in every cell it appears in,
    so vendor counts are additive and only the finest grain is expanded into the 16 grouping sets.
    """
    amount_cols = ("total_usd", "paid_usd", "open_usd")
    sum_exprs = [
        sum_counts("invoice_count").alias("invoice_count"),
        *(total(c).alias(c) for c in amount_cols),
    ]
    vendor_totals = aggregate_by(
        invoices.withColumn("quarter", quarter_start("invoice_date")),
        ["vendor_id", *_GROUPING_BITS],
        count("*").alias("invoice_count"),
        total("amount_usd").alias("total_usd"),
        total("amount_usd", is_paid()).alias("paid_usd"),
        total("amount_usd", is_open()).alias("open_usd"),
    )
    flags = {
        f"vendors_{mask}": flag
        for mask, flag in sorted(_first_vendor_row_flags().items())
    }
    return (
        repartition_by_size(
            vendor_totals, ["vendor_id"], invoices.count() + vendors.count()
        )
        .join(vendors.select("vendor_id", "category"), "vendor_id", "left")
        .withColumns(flags)
        .groupBy(*_GROUPING_BITS, "category")
        .agg(*sum_exprs, *(count_if(name).alias(name) for name in flags))
        .cube(*_GROUPING_BITS, "category")
        .agg(
            grouping_id().cast("int").alias("rollup_mask"),
            array(*map(sum_counts, flags)).alias("vendor_counts"),
            *sum_exprs,
        )
        .select(
            "rollup_mask",
            *_GROUPING_BITS,
            "category",
            "invoice_count",
            # Each vendor has one category, so the category bit can be ignored.
            col("vendor_counts")[shiftright("rollup_mask", 1)].alias("vendor_count"),
            *amount_cols,
        )
    )


def _first_vendor_row_flags() -> dict[int, Column]:
    """Map each grouping mask to a flag marking each vendor's first row in a cube cell."""
    flags = {}
    for sort_cols in _ROLLUP_ORDERS:
        window = Window.partitionBy("vendor_id", "category").orderBy(*sort_cols)
        mask, is_first = sum(_GROUPING_BITS.values()), row_number().over(window) == 1
        flags.setdefault(mask, is_first)
        for name in sort_cols:
            mask -= _GROUPING_BITS[name]
            is_first |= ~lag(name).over(window).eqNullSafe(col(name))
            flags[mask] = is_first
    return {
        mask: all_not_null("vendor_id") & is_first for mask, is_first in flags.items()
    }


def weekly_activity(
    calendar: DataFrame, invoices: DataFrame, slo_log: DataFrame
) -> DataFrame:
    """Aggregate invoice and approval events by calendar week, including weeks with no activity.

    An extra row with a null week collects events whose date is null or outside the calendar.
    """
    invoice_date_cols = {
        "invoiced": "invoice_date",
        "due": "due_date",
        "paid": "paid_date",
    }
    slo_date_cols = {"submitted": "submitted_date", "approved": "approved_date"}

    def unpivot_dates(fact_df: DataFrame, date_cols: dict[str, str]) -> DataFrame:
        pairs = [
            struct(lit(event), col(c).alias("day")) for event, c in date_cols.items()
        ]
        return fact_df.select("*", inline(array(*pairs)).alias("event", "date_key"))

    event = col("event")
    invoice_events = unpivot_dates(invoices, invoice_date_cols).filter(
        (event != "paid") | is_paid()
    )
    daily_totals = (
        union_by_name([invoice_events, unpivot_dates(slo_log, slo_date_cols)])
        .groupBy("date_key", "event")
        .agg(count("*").alias("events"), total("amount_usd").alias("usd"))
    )
    days = calendar.withColumn("week_start", week_start("date_key"))
    null_week = calendar.sparkSession.range(1).select(
        lit(None).cast("date").alias("week_start")
    )
    metrics = []
    for name in (*invoice_date_cols, *slo_date_cols):
        metrics.append(sum_counts("events", event == name).alias(f"{name}_count"))
        if name in invoice_date_cols:
            metrics.append(total("usd", event == name).alias(f"{name}_usd"))
    return (
        union_by_name(
            [
                days,
                null_week,
                join_lookup(
                    daily_totals, days.select("date_key", "week_start"), ["date_key"]
                ),
            ]
        )
        .groupBy("week_start")
        .agg(
            F.max("week_of_year").alias("week_of_year"),
            count("week_of_year").cast("int").alias("day_count"),
            bool_or("is_month_end").alias("has_month_end"),
            *metrics,
        )
    )


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register the four star schema tables as temporary views."""
    for table in PUBLISHED_TABLES:
        read_table(spark, data_dir, table).createOrReplaceTempView(table.name)
    read_calendar(spark, data_dir).createOrReplaceTempView(DIM_DATE.name)


def _register_table_views(
    rows: DataFrame, table: Table, path: str, database: str
) -> None:
    """Register ``rows`` as a temp view and point a view in ``database``, if set, at ``path``."""
    rows.createOrReplaceTempView(table.name)
    if not database:
        return
    columns = ", ".join(
        f"CAST({field.name} AS {field.type.simpleString()}) AS {field.name}"
        for field in table.fields
    )
    rows.sparkSession.sql(
        f"CREATE OR REPLACE VIEW {database}.{table.name} AS"
        f" SELECT {columns} FROM parquet.`{path}`"
    )


def _publish_calendar(calendar: DataFrame, output_dir: str, database: str) -> DataFrame:
    path = f"{output_dir}/{DIM_DATE.name}"
    published = publish(calendar, path)
    _register_table_views(published, DIM_DATE, path, database)
    return published


def _materialize_extract_with_count(
    invoices: DataFrame, vendors: DataFrame
) -> tuple[DataFrame, int]:
    """Materialize the extract and count the invoices in the same pass."""
    input_obs = Observation()
    output_obs = Observation()
    row_count = count("*").alias("rows")
    joined = build_invoice_extract(invoices.observe(input_obs, row_count), vendors)
    extract = materialize(joined.observe(output_obs, row_count))
    # Spark prunes the inputs of an empty join from the plan, along with their observed metrics.
    if not output_obs.get["rows"]:
        return extract, 0
    # Duplicate vendors inflate the output count; a recomputed shuffle inflates the input count.
    return extract, min(output_obs.get["rows"], input_obs.get["rows"])


def run_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run an ad hoc Spark SQL query against the star schema."""
    register_views(spark, data_dir)
    return spark.sql(statement)


def run_publish_star_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = "",
) -> DataFrame:
    """Write the three tables, register their views, and summarize each partition as read back.

    Temporary views are always created, and shared catalog views too if ``database`` is given.
    The calendar is published alongside the tables.
    """
    output_dir = resolve_output_dir(spark, output_dir)

    def publish_table(table: Table) -> DataFrame:
        partition_col, control_col = PUBLISHED_TABLES[table]
        published = write_table(
            read_table(spark, data_dir, table), output_dir, table, [partition_col]
        )
        versioned = VersionedTable(spark, f"{output_dir}/{table.name}")
        _register_table_views(
            published, table, f"{versioned.path}/{versioned.head().parts[0]}", database
        )
        partition_value = col(partition_col).cast("string").alias("slice")
        return published.groupBy(
            lit(table.name).alias("table_name"), partition_value
        ).agg(
            count("*").alias("row_count"),
            F.min(table.key).alias("min_key"),
            F.max(table.key).alias("max_key"),
            F.sum(control_col).cast(MONEY).alias("value_total"),
        )

    calendar_task = partial(
        _publish_calendar, read_calendar(spark, data_dir), output_dir, database
    )
    table_tasks = [partial(publish_table, table) for table in PUBLISHED_TABLES]
    return union_by_name(run_concurrently(spark, [calendar_task, *table_tasks])[1:])


def run_publish_calendar_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
    database: str = "",
) -> DataFrame:
    """Publish a date range's calendar, register it and the fact views, and get weekly activity."""
    output_dir = resolve_output_dir(spark, output_dir)
    calendar = _publish_calendar(
        build_calendar(spark, start, end), output_dir, database
    )
    invoices, slo_log = read_tables(spark, data_dir, FACT_INVOICE, FACT_SLO_LOG)
    invoices.createOrReplaceTempView(FACT_INVOICE.name)
    slo_log.createOrReplaceTempView(FACT_SLO_LOG.name)
    return weekly_activity(calendar, invoices, slo_log)


def run_invoice_file_exchange(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compression: str = "auto",
) -> DataFrame:
    """Export invoices with vendor attributes as CSV and as JSON lines, and read both back.

    ``compression`` is ``none`` for plain files, ``gzip`` for ``.csv.gz`` and ``.json.gz``, or
    ``auto``, which compresses exports of more than a million invoices.
    """
    if compression not in ("auto", *COMPRESSIONS):
        raise ValueError(
            f"compression must be 'auto', 'none' or 'gzip', not {compression!r}"
        )
    output_dir = resolve_output_dir(spark, output_dir)
    invoices, vendors = read_tables(spark, data_dir, FACT_INVOICE, DIM_VENDOR)

    def export_extract(extract: DataFrame, file_format: str) -> DataFrame:
        path = f"{output_dir}/invoice_extract_{file_format}"
        published = publish(extract, path, file_format, compression)
        return published.select(lit(file_format).alias("file_format"), "*")

    with scratch_scope():
        extract, invoice_count = _materialize_extract_with_count(invoices, vendors)
        if compression == "auto":
            compression = "gzip" if invoice_count > MAX_PLAIN_INVOICES else "none"
        export_tasks = [
            partial(export_extract, extract, fmt) for fmt in EXCHANGE_FORMATS
        ]
        return union_by_name(run_concurrently(spark, export_tasks))


def run_spend_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the cube of invoice totals by quarter, region, platform and vendor category."""
    cube = spend_cube(*read_tables(spark, data_dir, FACT_INVOICE, DIM_VENDOR))
    return publish(cube, f"{resolve_output_dir(spark, output_dir)}/spend_cube")
