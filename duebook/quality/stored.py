"""Audit the stored tables for constraint violations, which updates can introduce."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    lit,
    struct,
    when,
)

from duebook.functions.changes import CHANGE_ORDER
from duebook.functions.nulls import all_not_null
from duebook.operators.keyed import keep_last_per_key, join_lookup, union_by_name
from duebook.operators.sieve import BloomFilter
from duebook.operators.sized import aggregate_by
from duebook.plans.date_dimension import read_calendar
from duebook.plans.merges import apply_changes
from duebook.quality.records import value_rule_violations
from duebook.schema import (
    CHANGE_LOGS,
    DIM_DATE,
    DIM_VENDOR,
    FACT_INVOICE,
    FACT_SLO_LOG,
    Table,
)
from duebook.sources.published import publish
from duebook.sources.tables import read_tables_as_dict, read_table
from duebook.sources.workspace import materialize, resolve_output_dir, scratch_scope


def audit_tables(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return one finding per table, key, column and violated rule.

    ``tables`` must include each table's parent tables. If rows with the same key violate a rule
    with different values, the minimum value is reported.
    """
    return (
        union_by_name(_audit_table(table, tables) for table in tables)
        .groupBy("table_name", "key_value", "column_name", "rule")
        .agg(F.min("bad_value").alias("bad_value"))
    )


def _audit_table(table: Table, tables: Mapping[Table, DataFrame]) -> DataFrame:
    def build_finding(column: str, rule: str) -> Column:
        return struct(
            lit(table.name).alias("table_name"),
            col(table.key).cast("string").alias("key_value"),
            lit(column).alias("column_name"),
            lit(rule).alias("rule"),
            col(column).cast("string").alias("bad_value"),
        )

    df = tables[table]
    rules = value_rule_violations(table)
    row_findings = [
        when(is_violated, build_finding(*rule)) for rule, is_violated in rules.items()
    ]
    invalid_rows = df.filter(reduce(operator.or_, rules.values(), lit(False)))
    key_counts = aggregate_by(
        df.filter(all_not_null(table.key)), [table.key], count("*").alias("count")
    )
    finding_dfs = [
        invalid_rows.select(explode(array_compact(array(*row_findings)))),
        key_counts.filter("count > 1").select(
            build_finding(table.key, "duplicate_key")
        ),
    ]
    for field in (field for field in table.fields if field.parent):
        parent_keys = tables[field.parent].select(
            col(field.parent.key).alias(field.name)
        )
        finding_dfs.append(
            _find_orphans(df, parent_keys).select(
                build_finding(field.name, "foreign_key")
            )
        )
    return union_by_name(part.toDF("finding") for part in finding_dfs).select(
        "finding.*"
    )


def _find_orphans(df: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Return rows whose foreign key has no parent. Each distinct key is looked up only once."""
    (join_key,) = parent_keys.columns
    df = df.filter(all_not_null(join_key))
    missing_keys = materialize(
        join_lookup(
            df.select(join_key).distinct(), parent_keys, [join_key], "left_anti"
        )
    )
    return join_lookup(
        BloomFilter(missing_keys).candidates(df), missing_keys, [join_key], "left_semi"
    )


def run_audit_stored_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_stored: bool = False,
) -> DataFrame:
    """List the violations the four tables would have if their change logs were merged unvalidated.

    With ``as_stored``, audit the tables in their current state; no change logs are required. The
    tables are never modified, and the findings are published as ``audit_findings``.
    """
    tables = read_tables_as_dict(
        spark, data_dir, DIM_VENDOR, FACT_INVOICE, FACT_SLO_LOG
    )
    with scratch_scope():
        tables[DIM_DATE] = materialize(read_calendar(spark, data_dir))
        if not as_stored:
            for table, log in CHANGE_LOGS.items():
                changes = read_table(spark, data_dir, log)
                bloom_filter = BloomFilter(changes.select(table.key))
                latest_changes = keep_last_per_key(changes, table.key, CHANGE_ORDER)
                merged = apply_changes(
                    bloom_filter.candidates(tables[table]), latest_changes, table
                )
                tables[table] = union_by_name(
                    [bloom_filter.others(tables[table]), materialize(merged)]
                )
        return publish(
            audit_tables(tables),
            f"{resolve_output_dir(spark, output_dir)}/audit_findings",
        )
