"""One check per constraint, listing the feed records and values that violate it.

Each check accepts records from any number of feeds. Value checks filter down to the few findings
before deduplicating redelivered records, so valid records are never shuffled.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from duebook.functions.nulls import all_not_null
from duebook.operators.keyed import join_lookup, union_by_name
from duebook.quality.records import (
    default_text,
    is_type_violation,
    is_omitted,
    is_outside_domain,
    with_raw_text_columns,
)
from duebook.quality.validation import find_key_conflicts
from duebook.schema import (
    DIM_VENDOR,
    FEEDS,
    INVOICE_FEED,
    TEXT,
    VENDOR_FEED,
    Feed,
    Field,
    Table,
)
from duebook.session import run_concurrently
from duebook.sources.tables import read_tables_as_dict, read_tables
from duebook.sources.workspace import materialize

RecordsByFeed = Mapping[Feed, DataFrame]


def check_primary_key(
    feeds: RecordsByFeed, stored_tables: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return records whose primary key is null, duplicated within the feed, or already stored."""

    def check_feed(feed: Feed, records: DataFrame) -> DataFrame:
        key = col(feed.target.key).alias("key_value")
        well_formed = with_raw_text_columns(records, feed).filter(~col("malformed"))
        keys = materialize(well_formed.select("record_id", key).distinct())
        return (
            join_lookup(
                keys,
                find_key_conflicts(keys, stored_tables[feed.target].select(key)),
                ["key_value"],
            )
            .filter(col("key_value").isNull() | col("sharing_count").isNotNull())
            .fillna({"sharing_count": 0, "is_stored": False})
            .select(lit(feed.name).alias("feed"), "*")
        )

    spark = next(iter(feeds.values())).sparkSession
    return union_by_name(
        run_concurrently(spark, [partial(check_feed, *item) for item in feeds.items()])
    )


def check_foreign_key(
    invoice_records: DataFrame, vendors: DataFrame, vendor_records: DataFrame
) -> DataFrame:
    """Return invoice records with an unknown vendor, and when it first arrived in the vendor feed."""
    vendor_refs = invoice_records.select("record_id", "invoice_id", "vendor_id")
    vendor_refs = vendor_refs.filter(all_not_null("vendor_id"))
    orphans = join_lookup(
        vendor_refs, vendors.select("vendor_id"), ["vendor_id"], "left_anti"
    ).distinct()
    first_received = (
        with_raw_text_columns(vendor_records, VENDOR_FEED)
        .groupBy("vendor_id")
        .agg(F.min("received_at").alias("vendor_received_at"))
    )
    return join_lookup(orphans, first_received, ["vendor_id"])


def check_not_null(feeds: RecordsByFeed) -> DataFrame:
    """Return missing required values with the reason: null, omitted or malformed payload."""

    def missing_reason(feed: Feed, field: Field) -> Column | None:
        if not field.required:
            return None
        reason = when(col("malformed"), "malformed")
        if feed.is_json:
            reason = reason.when(is_omitted(field), "omitted")
        return reason.when(col(field.name).isNull(), "null")

    return _list_findings(feeds, "reason", missing_reason)


def check_domain(feeds: RecordsByFeed) -> DataFrame:
    """Return values that are not exactly an allowed region, platform, status or approver level."""

    def bad_value(feed: Feed, field: Field) -> Column | None:
        return (
            when(is_outside_domain(field), col(field.name)) if field.allowed else None
        )

    return _list_findings(feeds, "bad_value", bad_value)


def check_types(feeds: RecordsByFeed) -> DataFrame:
    """Find values that exceed their column's length limit or cannot be parsed as its type."""

    def type_error(feed: Feed, field: Field) -> Column:
        return when(
            is_type_violation(field), "too_long" if field.type == TEXT else "unreadable"
        )

    return _list_findings(feeds, "problem", type_error)


def find_defaulted_values(feeds: RecordsByFeed) -> DataFrame:
    """Return fields omitted from a payload, with the default applied on load."""

    def applied_default(feed: Feed, field: Field) -> Column | None:
        has_default = feed.is_json and field.default is not None
        return when(is_omitted(field), default_text(field)) if has_default else None

    return _list_findings(feeds, "default_value", applied_default)


def _list_findings(
    feeds: RecordsByFeed, output_col: str, check: Callable[[Feed, Field], Column | None]
) -> DataFrame:
    """Return one row per feed, record and column where ``check`` applies and is not null."""
    finding_dfs = []
    for feed, records in feeds.items():
        column_findings = [
            struct(lit(field.name).alias("column_name"), finding.alias(output_col))
            for field in feed.target.supplied
            if (finding := check(feed, field)) is not None
        ]
        if column_findings:
            projection = (
                lit(feed.name).alias("feed"),
                "record_id",
                inline(array(*column_findings)),
            )
            finding_dfs.append(with_raw_text_columns(records, feed).select(*projection))
    return union_by_name(finding_dfs).filter(all_not_null(output_col)).distinct()


def run_check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List feed records whose primary key is null, duplicated or already stored."""
    stored_tables = read_tables_as_dict(
        spark, data_dir, *(feed.target for feed in FEEDS)
    )
    return check_primary_key(
        read_tables_as_dict(spark, data_dir, *FEEDS), stored_tables
    )


def run_check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List incoming invoices whose vendor is not in the vendor dimension."""
    return check_foreign_key(
        *read_tables(spark, data_dir, INVOICE_FEED, DIM_VENDOR, VENDOR_FEED)
    )


def run_check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List required values that are missing from feed records."""
    return check_not_null(read_tables_as_dict(spark, data_dir, *FEEDS))


def run_check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """List feed values outside their column's allowed set."""
    return check_domain(read_tables_as_dict(spark, data_dir, *FEEDS))


def run_check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List feed values that are too long or cannot be parsed."""
    return check_types(read_tables_as_dict(spark, data_dir, *FEEDS))


def run_defaulted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List omitted feed values that are filled with a default on load."""
    return find_defaulted_values(read_tables_as_dict(spark, data_dir, *FEEDS))
