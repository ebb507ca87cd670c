"""Raw text column extraction for feed records, and field-level validation rules."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit, map_contains_key, when

from duebook.functions.payloads import with_payload_fields
from duebook.functions.text import try_parse
from duebook.schema import TEXT, Feed, Field, Table


def with_raw_text_columns(records: DataFrame, feed: Feed) -> DataFrame:
    """Return the records with one text column per target column and a ``malformed`` flag.

    Fields omitted from a payload take their default. A malformed payload yields all nulls.
    """
    if not feed.is_json:
        return records.withColumn("malformed", lit(False))
    fields = col("fields")

    def extract_text(field: Field) -> Column:
        if field.default is None:
            return fields[field.name]
        return when(is_omitted(field), default_text(field)).otherwise(
            fields[field.name]
        )

    text_columns = {field.name: extract_text(field) for field in feed.target.supplied}
    return with_payload_fields(records).withColumns(
        text_columns | {"malformed": fields.isNull()}
    )


def default_text(field: Field) -> str:
    return json.dumps(field.default)


def is_omitted(field: Field) -> Column:
    return ~map_contains_key("fields", field.name)


def typed_value(field: Field) -> Column:
    return try_parse(col(field.name), field.type)


def is_outside_domain(field: Field) -> Column:
    return ~col(field.name).isin(*field.allowed)


def is_type_violation(field: Field) -> Column:
    """Check whether the text exceeds the column's length limit or cannot be parsed as its type."""
    text = col(field.name)
    if field.type != TEXT:
        return text.isNotNull() & typed_value(field).isNull()
    return length(text) > field.length if field.length else lit(False)


def value_rule_violations(table: Table) -> dict[tuple[str, str], Column]:
    """Return violation predicates for the table's typed rows, keyed by (column, rule)."""
    rules = {}
    for field in table.supplied:
        if field.required:
            rules[field.name, "not_null"] = col(field.name).isNull()
        if field.allowed:
            rules[field.name, "domain"] = is_outside_domain(field)
        if field.length:
            rules[field.name, "too_long"] = is_type_violation(field)
    return rules
