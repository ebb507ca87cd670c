"""Columns, types and constraints for the star schema, its feeds and its change logs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from duebook.functions.approvals import met_target
from duebook.policy import APPROVAL_TARGET_DAYS

# Allowed values for the stored tables. Matching is exact, and null is always allowed.
REGIONS = ("APAC", "EMEA", "AMER")
PLATFORMS = ("SAP Ariba", "Coupa", "Tungsten Network", "Legacy ERP", "Other")
STATUSES = ("Paid", "Approved", "Pending", "Disputed", "Rejected")
APPROVERS = ("Manager", "Director", "VP", "MD")

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
AMOUNT = DecimalType(15, 2)


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    ``length`` is measured in code points. ``default`` applies to omitted values, never to explicit
    nulls. ``parent`` is the table that a foreign key references. A ``computed`` column is derived
    from other columns, and any source value for it is ignored.
    """

    name: str
    type: DataType
    length: int | None = None
    required: bool = False
    allowed: tuple[str, ...] = ()
    default: bool | int | None = None
    parent: Table | None = None
    computed: Callable[[], Column] | None = None


@dataclass(frozen=True)
class Table:
    """A table definition whose first field is the key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def supplied(self) -> list[Field]:
        """The fields provided by the source, excluding computed fields."""
        return [field for field in self.fields if not field.computed]

    @property
    def parents(self) -> list[Table]:
        return [field.parent for field in self.fields if field.parent]

    @property
    def source_schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.supplied]
        )


@dataclass(frozen=True)
class Feed(Table):
    """Unvalidated records to insert into ``target``, as string columns or a JSON payload."""

    target: Table

    @property
    def is_json(self) -> bool:
        return "payload" in self.columns


_REGION = Field("region", TEXT, 10, allowed=REGIONS)
_PLATFORM = Field("platform", TEXT, 100, allowed=PLATFORMS)

DIM_VENDOR = Table(
    "dim_vendor",
    (
        Field("vendor_id", TEXT, 10, required=True),
        Field("vendor_name", TEXT, 200, required=True),
        Field("category", TEXT, 100),
        _REGION,
        Field("payment_terms_days", INT),
        Field("is_discounting_eligible", BOOLEAN, default=False),
        _PLATFORM,
    ),
)

DIM_DATE = Table(
    "dim_date",
    (
        Field("date_key", DATE, required=True),
        Field("year", INT),
        Field("quarter", INT),
        Field("month", INT),
        Field("month_name", TEXT, 20),
        Field("week_of_year", INT),
        Field("is_month_end", BOOLEAN),
    ),
)

FACT_INVOICE = Table(
    "fact_invoice",
    (
        Field("invoice_id", TEXT, 15, required=True),
        Field("vendor_id", TEXT, 10, parent=DIM_VENDOR),
        _PLATFORM,
        Field("invoice_date", DATE),
        Field("due_date", DATE),
        Field("paid_date", DATE),
        Field("amount_usd", AMOUNT),
        Field("status", TEXT, 20, allowed=STATUSES),
        _REGION,
        Field("invoice_type", TEXT, 30),
    ),
)

FACT_SLO_LOG = Table(
    "fact_slo_log",
    (
        Field("process_id", TEXT, 15, required=True),
        _REGION,
        _PLATFORM,
        Field("submitted_date", DATE),
        Field("approved_date", DATE),
        Field("days_to_approve", INT),
        Field("slo_target_days", INT, default=APPROVAL_TARGET_DAYS),
        Field("slo_met", BOOLEAN, computed=met_target),
        Field("approver_type", TEXT, 50, allowed=APPROVERS),
    ),
)

BUDGET_LINES = Table(
    "budget_lines",
    (
        Field("budget_line_id", LONG, required=True),
        Field("cost_center", TEXT),
        Field("region", TEXT),
        Field("budget_date", DATE),
        Field("budget_usd", AMOUNT),
    ),
)

CASH_LINES = Table(
    "cash_lines",
    (
        Field("cash_line_id", LONG, required=True),
        Field("cash_account", TEXT),
        Field("region", TEXT),
        Field("cash_date", DATE),
        Field("available_usd", AMOUNT),
    ),
)

# Records and changes may be redelivered; rows with the same id are exact duplicates.
_FEED_METADATA_FIELDS = (
    Field("record_id", LONG),
    Field("batch_id", LONG),
    Field("received_at", TIMESTAMP),
)
_CHANGE_METADATA_FIELDS = (
    Field("change_id", LONG),
    Field("op", TEXT),
    Field("changed_at", TIMESTAMP),
    Field("received_at", TIMESTAMP),
)

VENDOR_FEED = Feed(
    "vendor_feed", (*_FEED_METADATA_FIELDS, Field("payload", TEXT)), DIM_VENDOR
)
SLO_FEED = Feed(
    "slo_feed", (*_FEED_METADATA_FIELDS, Field("payload", TEXT)), FACT_SLO_LOG
)
INVOICE_FEED = Feed(
    "invoice_feed",
    (*_FEED_METADATA_FIELDS, *(Field(name, TEXT) for name in FACT_INVOICE.columns)),
    FACT_INVOICE,
)
FEEDS = (VENDOR_FEED, INVOICE_FEED, SLO_FEED)

INVOICE_CHANGES = Table(
    "invoice_changes", _CHANGE_METADATA_FIELDS + FACT_INVOICE.fields
)
VENDOR_CHANGES = Table("vendor_changes", _CHANGE_METADATA_FIELDS + DIM_VENDOR.fields)
CHANGE_LOGS = {DIM_VENDOR: VENDOR_CHANGES, FACT_INVOICE: INVOICE_CHANGES}
