"""Normalize spelling variants in the invoice feed so that the affected records can be loaded."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    map_from_arrays,
    regexp_replace,
    trim,
    try_element_at,
    when,
)

from duebook.functions.text import ascii_lower
from duebook.quality.records import is_outside_domain
from duebook.schema import FACT_INVOICE, INVOICE_FEED, Field
from duebook.sources.tables import read_table, write_table
from duebook.sources.workspace import materialize, resolve_output_dir

# Per column: synonyms used by source systems, mapped to their canonical values.
SYNONYMS = {"region": {"ASIA": "APAC"}}

_DOMAIN_FIELDS = [field for field in FACT_INVOICE.fields if field.allowed]


def repair_domain_values(records: DataFrame) -> DataFrame:
    """Return the distinct records with domain violations, repaired where it is safe to do so.

    A value is repaired if it differs from an allowed value or synonym only in ASCII case and extra
    spaces. ``repaired_count`` and ``unrepaired_count`` give each record's fixed and remaining
    violations.
    """
    violation_count = sum(
        when(is_outside_domain(field), 1).otherwise(0) for field in _DOMAIN_FIELDS
    )
    return (
        records.withColumn("faults_before", violation_count)
        .filter(col("faults_before") > 0)
        .distinct()
        .withColumns({field.name: _repaired_value(field) for field in _DOMAIN_FIELDS})
        .select(
            *records.columns,
            (col("faults_before") - violation_count).alias("repaired_count"),
            violation_count.alias("unrepaired_count"),
        )
    )


def _repaired_value(field: Field) -> Column:
    spellings = {value: value for value in field.allowed} | SYNONYMS.get(field.name, {})
    canonical_map = map_from_arrays(
        lit([spelling.lower() for spelling in spellings]), lit(list(spellings.values()))
    )
    normalized = ascii_lower(regexp_replace(trim(field.name), " +", " "))
    return coalesce(try_element_at(canonical_map, normalized), field.name)


def run_repair_domain_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair misspelled platforms, statuses and regions in incoming invoices.

    Fully repaired records are written as a separate invoice feed for reloading.
    """
    repaired = materialize(
        repair_domain_values(read_table(spark, data_dir, INVOICE_FEED))
    )
    loadable = repaired.filter(col("unrepaired_count") == 0)
    write_table(loadable, resolve_output_dir(spark, output_dir), INVOICE_FEED)
    return repaired.select(
        "record_id",
        *(field.name for field in _DOMAIN_FIELDS),
        "repaired_count",
        "unrepaired_count",
    )
