"""Validate feed records against all constraints of their target table."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, lit, struct, when

from duebook.functions.nulls import all_not_null
from duebook.operators.keyed import join_lookup, filter_by_keys
from duebook.quality.records import (
    is_type_violation,
    is_outside_domain,
    typed_value,
    with_raw_text_columns,
)
from duebook.schema import Feed, Table
from duebook.sources.workspace import materialize


def validate(
    records: DataFrame,
    feed: Feed,
    stored_tables: Mapping[Table, DataFrame],
    unique_within: Sequence[str] | None = (),
) -> DataFrame:
    """Return one validation result per distinct record.

    ``stored_tables`` holds the target table and the tables it references. Keys must be unique
    within each ``unique_within`` group: the whole feed by default, while None allows duplicates.
    Records are unordered, so all records with a duplicate key are rejected.

    Each result has ``record_id``, the ``unique_within`` columns, the incoming ``key_value``, and
    ``violations``: the violated rules, comma-separated in alphabetical order. Accepted records
    have a typed ``row``; rejected records have their ``raw`` values instead. Materialize the
    results before reading them more than once.
    """
    table = feed.target
    scope_columns = unique_within or ()
    key = col(table.key).alias("key_value")
    incoming = materialize(
        with_raw_text_columns(records.distinct(), feed).drop("fields")
    )
    incoming = incoming.select("*", key)
    conflicts = find_key_conflicts(
        incoming, stored_tables[table].select(key), unique_within
    )
    incoming = join_lookup(incoming, conflicts, [*scope_columns, "key_value"])

    rules = {
        "domain": _any(
            is_outside_domain(field) for field in table.supplied if field.allowed
        ),
        "duplicate_key": col("sharing_count") > 1,
        "foreign_key": col("is_orphan"),
        "not_null": _any(
            ~all_not_null(field.name) for field in table.supplied if field.required
        ),
        "stored_key": col("is_stored"),
        "type": _any(is_type_violation(field) for field in table.supplied),
    }
    violations = concat_ws(
        ",", *(when(is_violated, rule) for rule, is_violated in rules.items())
    )
    typed_row = struct(
        *(typed_value(field).alias(field.name) for field in table.supplied)
    )
    return (
        _with_orphan_flag(incoming, table, stored_tables)
        .withColumn(
            "violations", when(col("malformed"), "malformed").otherwise(violations)
        )
        .select(
            "record_id",
            *scope_columns,
            "key_value",
            "violations",
            when(is_accepted(), typed_row).alias("row"),
            when(~is_accepted(), struct(*records.columns)).alias("raw"),
        )
    )


def find_key_conflicts(
    keys: DataFrame, stored_keys: DataFrame, unique_within: Sequence[str] | None = ()
) -> DataFrame:
    """Return each duplicate or existing ``key_value`` with ``sharing_count`` and ``is_stored``.

    Conflicts are usually rare. Once materialized, they can be joined back without shuffling the
    records.
    """
    keys = keys.filter(all_not_null("key_value"))
    # Filtering the stored keys by the incoming keys lets a small load skip most of the table.
    existing_keys = filter_by_keys(stored_keys, keys.select("key_value")).withColumn(
        "is_stored", lit(True)
    )
    if unique_within is None:
        return materialize(existing_keys.withColumn("sharing_count", lit(1)))
    return materialize(
        keys.groupBy(*unique_within, "key_value")
        .agg(count("*").alias("sharing_count"))
        .transform(join_lookup, existing_keys, ["key_value"])
        .filter((col("sharing_count") > 1) | col("is_stored"))
    )


def _with_orphan_flag(
    incoming: DataFrame, table: Table, stored_tables: Mapping[Table, DataFrame]
) -> DataFrame:
    orphan_conditions = []
    for field in (field for field in table.supplied if field.parent):
        found_col = f"{field.name}_found"
        parent_key = col(field.parent.key).alias(field.name)
        parents = stored_tables[field.parent].select(
            parent_key, lit(True).alias(found_col)
        )
        incoming = join_lookup(incoming, parents, [field.name])
        orphan_conditions.append(all_not_null(field.name) & ~all_not_null(found_col))
    return incoming.withColumn("is_orphan", _any(orphan_conditions))


def is_accepted() -> Column:
    return col("violations") == ""


def get_accepted_rows(results: DataFrame, *extra_columns: str) -> DataFrame:
    return results.filter(is_accepted()).select(*extra_columns, "row.*")


def get_rejected_records(results: DataFrame) -> DataFrame:
    return results.filter(~is_accepted()).select("raw.*", "violations")


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))
