"""Load feeds into the star schema: validate, quarantine, then write the table.

A load commits the existing and accepted rows as one new table version. When the output directory
is the data directory, it runs in place and writes only the accepted rows. Loads are idempotent: a
rerun writes nothing and returns the outcomes saved by the first run.
"""

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    when,
)

from duebook.functions.changes import is_insert
from duebook.functions.numbers import total
from duebook.operators.keyed import union_by_name
from duebook.plans.deliveries import FeedDelivery
from duebook.quality.validation import (
    get_accepted_rows,
    is_accepted,
    get_rejected_records,
    validate,
)
from duebook.schema import (
    AMOUNT,
    DATE,
    DIM_VENDOR,
    FACT_INVOICE,
    FACT_SLO_LOG,
    INVOICE_CHANGES,
    INVOICE_FEED,
    LONG,
    SLO_FEED,
    TEXT,
    VENDOR_FEED,
    Feed,
    Field,
    Table,
)
from duebook.session import run_concurrently
from duebook.sources.tables import conform_to_schema, read_tables_as_dict, read_table
from duebook.sources.workspace import materialize, resolve_output_dir, scratch_scope

OnViolation = Literal["quarantine", "fail"]

# The column summed for each table's control total; booleans count as 1 or 0.
CONTROL_COLUMNS = {
    DIM_VENDOR: "is_discounting_eligible",
    FACT_INVOICE: "amount_usd",
    FACT_SLO_LOG: "slo_met",
}

# Source types that an insert casts to the target type first, because their string form can include
# an exponent or a time of day.
_CONVERTIBLE_SOURCE_TYPES = {
    AMOUNT: ("float", "double"),
    DATE: ("timestamp", "timestamp_ntz"),
}


class ConstraintViolation(ValueError):
    """Raised when a load in ``fail`` mode finds an invalid record. Nothing is written."""


def load_feed(
    records: DataFrame,
    feed: Feed,
    existing_tables: Mapping[Table, DataFrame],
    output_dir: str,
    on_violation: OnViolation = "quarantine",
) -> DataFrame:
    """Append a feed's valid records to its target table and return each record's outcome.

    ``existing_tables`` holds the target and its parent tables as of before the load. Rejected
    records go to ``<feed>_quarantine`` with their raw values, or abort the load in ``fail`` mode.
    If this delivery is already loaded but the parent tables have changed, its rejected records
    are revalidated.
    """
    if on_violation not in ("quarantine", "fail"):
        raise ValueError(
            f"on_violation must be 'quarantine' or 'fail', not {on_violation!r}"
        )
    delivery = FeedDelivery(records, feed, existing_tables, output_dir)
    already_loaded = []
    if (previous := delivery.earlier_outcomes()) is not None:
        if not delivery.parents_changed():
            return _outcomes(
                _enforce_violation_policy(previous, feed, on_violation), feed.target
            )
        records = get_rejected_records(previous).drop("violations")
        already_loaded = [
            previous.filter(is_accepted()).withColumn("is_new", lit(False))
        ]
    with scratch_scope():
        validated = _enforce_violation_policy(
            validate(records, feed, existing_tables), feed, on_violation
        )
        results = union_by_name(
            [validated.withColumn("is_new", lit(True)), *already_loaded]
        )
        results = delivery.save_outcomes(results)
    delivery.commit(
        get_accepted_rows(results.filter("is_new")), get_rejected_records(results)
    )
    return _outcomes(results, feed.target)


def _enforce_violation_policy(
    results: DataFrame, feed: Feed, on_violation: OnViolation
) -> DataFrame:
    if on_violation == "fail" and (example := get_rejected_records(results).first()):
        raise ConstraintViolation(
            f"{feed.name} breaks the rules of {feed.target.name}: {example}"
        )
    return results


def _outcomes(results: DataFrame, table: Table) -> DataFrame:
    """Return each record's violations and, for accepted records, the resulting table row."""
    value_cols = [
        (
            when(is_accepted(), field.computed()).alias(field.name)
            if field.computed
            else field.name
        )
        for field in table.fields
    ]
    audit_cols = ("record_id", "violations")
    return results.select(*audit_cols, "row.*").select(*audit_cols, *value_cols)


def control_total(table: Table) -> Column:
    """Return the aggregate sum used to reconcile a loaded table."""
    return total(col(CONTROL_COLUMNS[table]).cast(AMOUNT))


def insert_rows(
    df: DataFrame,
    table: Table,
    existing_tables: Mapping[Table, DataFrame],
    output_dir: str,
    on_violation: OnViolation = "fail",
) -> DataFrame:
    """Insert a DataFrame of typed or string columns, applying table defaults and constraints.

    Like a SQL ``INSERT``, this is all-or-nothing unless ``on_violation`` is ``quarantine``. Rows
    that share a ``record_id`` are duplicates of one record; without that column, each row is its
    own record. Inserting identical rows again is treated as a redelivery and is a no-op.
    """
    if "record_id" not in df.columns:
        df = materialize(df.withColumn("record_id", monotonically_increasing_id()))
    source_types = dict(df.dtypes)
    for field in table.supplied:
        if source_types.get(field.name) in _CONVERTIBLE_SOURCE_TYPES.get(
            field.type, ()
        ):
            value = col(field.name)
            converted = value.try_cast(field.type).cast(TEXT)
            df = df.withColumn(field.name, coalesce(converted, value.cast(TEXT)))
    string_fields = [
        Field(field.name, TEXT, default=field.default) for field in table.supplied
    ]
    feed = Feed(
        f"{table.name}_insert", (Field("record_id", LONG), *string_fields), table
    )
    return load_feed(
        conform_to_schema(df, feed), feed, existing_tables, output_dir, on_violation
    )


def _load_from_folder(
    spark: SparkSession, data_dir: str, feed: Feed, output_dir: str | None
) -> DataFrame:
    existing_tables = read_tables_as_dict(
        spark, data_dir, feed.target, *feed.target.parents
    )
    records = read_table(spark, data_dir, feed)
    return load_feed(
        records, feed, existing_tables, resolve_output_dir(spark, output_dir)
    )


def run_load_vendors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the vendor feed into the vendor table, quarantining invalid records."""
    return _load_from_folder(spark, data_dir, VENDOR_FEED, output_dir)


def run_load_invoices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the invoice feed into the invoice table, quarantining invalid records."""
    return _load_from_folder(spark, data_dir, INVOICE_FEED, output_dir)


def run_load_slo_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the approval feed into the SLO log, computing each row's compliance flag."""
    return _load_from_folder(spark, data_dir, SLO_FEED, output_dir)


def run_load_entered_invoices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the change log's new invoices, quarantining those that violate table constraints."""
    inserts = read_table(spark, data_dir, INVOICE_CHANGES).filter(is_insert())
    return insert_rows(
        inserts.withColumnRenamed("change_id", "record_id"),
        FACT_INVOICE,
        read_tables_as_dict(spark, data_dir, FACT_INVOICE, DIM_VENDOR),
        resolve_output_dir(spark, output_dir),
        on_violation="quarantine",
    )


def run_load_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all three feeds and return the counts that reconcile each table with its feed.

    Vendors load first so that invoices can reference newly accepted vendors. A rerun skips feeds
    that are already loaded, unless the existing table or the vendors have changed.
    """
    output_dir = resolve_output_dir(spark, output_dir)

    def load_and_reconcile(feed: Feed) -> DataFrame:
        existing_tables = read_tables_as_dict(spark, data_dir, feed.target)
        existing_tables |= read_tables_as_dict(spark, output_dir, *feed.target.parents)
        outcomes = load_feed(
            read_table(spark, data_dir, feed), feed, existing_tables, output_dir
        )
        counts = outcomes.agg(count_if(is_accepted()), count_if(~is_accepted())).first()
        accepted_count, rejected_count = (lit(count).cast(LONG) for count in counts)
        return read_table(spark, output_dir, feed.target).agg(
            lit(feed.target.name).alias("table_name"),
            (F.count("*") - accepted_count).alias("rows_before"),
            accepted_count.alias("accepted_count"),
            rejected_count.alias("rejected_count"),
            F.count("*").alias("rows_after"),
            control_total(feed.target).alias("control_total"),
        )

    def load_vendors_then_invoices() -> DataFrame:
        return union_by_name(
            [load_and_reconcile(VENDOR_FEED), load_and_reconcile(INVOICE_FEED)]
        )

    return union_by_name(
        run_concurrently(
            spark, [load_vendors_then_invoices, lambda: load_and_reconcile(SLO_FEED)]
        )
    )
