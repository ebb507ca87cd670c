"""Detect duplicate invoices and vendors stored under different keys."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    overlay,
    regexp_replace,
    sequence,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from duebook.functions.invoices import is_paid
from duebook.functions.nulls import all_not_null
from duebook.functions.numbers import total
from duebook.functions.text import ascii_lower
from duebook.operators.components import connected_components
from duebook.operators.keyed import join_lookup
from duebook.operators.ordered import OrderedScan, PreviousValue, row_count
from duebook.reports.vendors import paid_spend_by_vendor
from duebook.schema import DIM_VENDOR, FACT_INVOICE
from duebook.sources.tables import read_table, read_tables
from duebook.sources.workspace import materialize

DUPLICATE_WINDOW_DAYS = 7

# Shorter names are too likely to be one edit apart by chance.
MIN_TYPO_LENGTH = 8

_DUPLICATE_KEY = ["vendor_id", "amount_usd"]
_DUPLICATE_DAY_KEY = [*_DUPLICATE_KEY, "day"]


def duplicate_invoices(
    invoices: DataFrame, within_days: int = DUPLICATE_WINDOW_DAYS
) -> DataFrame:
    """Return invoices that follow another with the same vendor and amount within ``within_days``.

    Each row includes the previous match and the count of all earlier matches, so an invoice entered
    n times yields n - 1 rows rather than every pair. Daily counts identify candidate days first;
    only the invoices on those days are then sorted.
    """
    day, paid = col("day"), col("paid")
    eligible = (
        invoices.filter(all_not_null("vendor_id", "invoice_date"))
        .filter((col("amount_usd") > 0) & ~col("status").eqNullSafe("Rejected"))
        .select(
            "invoice_id",
            *_DUPLICATE_KEY,
            unix_date("invoice_date").alias("day"),
            coalesce(is_paid(), lit(False)).alias("paid"),
        )
    )

    def count_in_range(start: int, end: int) -> Column:
        window = (
            Window.partitionBy(*_DUPLICATE_KEY).orderBy(day).rangeBetween(start, end)
        )
        return F.sum("count").over(window)

    candidate_days = (
        eligible.groupBy(*_DUPLICATE_DAY_KEY)
        .count()
        .withColumn("nearby", count_in_range(-within_days, within_days))
        .filter(col("nearby") > 1)
        .select(
            *_DUPLICATE_DAY_KEY,
            count_in_range(Window.unboundedPreceding, -within_days - 1).alias(
                "too_old"
            ),
        )
    )
    candidates = materialize(
        join_lookup(eligible, candidate_days, _DUPLICATE_DAY_KEY, "inner")
    )
    return (
        OrderedScan(candidates, [day, "invoice_id"], group=_DUPLICATE_KEY)
        .annotate(
            candidates,
            place=row_count(),
            previous=PreviousValue(struct("invoice_id", day, paid)),
        )
        .select(
            "invoice_id",
            *_DUPLICATE_KEY,
            col("previous.invoice_id").alias("previous_invoice_id"),
            (day - col("previous.day")).alias("days_apart"),
            (col("place") - 1 - zeroifnull("too_old")).alias("earlier_match_count"),
            (paid & col("previous.paid")).alias("both_paid"),
        )
        .filter(col("earlier_match_count") > 0)
    )


def vendor_duplicate_clusters(vendors: DataFrame, invoices: DataFrame) -> DataFrame:
    """Assign every vendor to a cluster by fuzzy name matching.

    Matching ignores ASCII case, spaces and punctuation. Names match if they are equal, or if they
    are long enough and at edit distance one. Clusters are the connected components of the matches.
    """
    name = regexp_replace(
        ascii_lower("vendor_name"), r"[\x00-\x7f&&[^a-z0-9]]", ""
    ).alias("name")
    normalized = vendors.select("vendor_id", name)
    nodes = (
        normalized.filter(col("name") != "")
        .groupBy("name")
        .agg(F.min("vendor_id").alias("node"))
    )
    components = connected_components(_link_names_one_edit_apart(nodes))

    cluster_id = coalesce("root", "node", "vendor_id").alias("cluster_id")
    members = join_lookup(
        join_lookup(normalized, nodes, ["name"]), components, ["node"]
    )
    members = materialize(members.select("vendor_id", cluster_id))
    clusters = (
        members.join(paid_spend_by_vendor(invoices), "vendor_id", "left")
        .groupBy("cluster_id")
        .agg(
            count("*").alias("cluster_size"),
            total("spend_usd").alias("cluster_paid_usd"),
        )
    )
    return join_lookup(members, clusters, ["cluster_id"])


def _link_names_one_edit_apart(names: DataFrame) -> DataFrame:
    """Build edges connecting exactly the names at edit distance one, without pairwise comparison.

    Each name is expanded into itself (``gap`` 0) and all its single-character deletions. Names with
    the same variant at the same position differ by a substitution, and a name whose variant equals
    another full name differs from it by an insertion. One edge from each name to a representative
    connects the whole group. The names are distinct, so the alphabet size bounds the group size.
    """
    name = col("name")
    position = col("gap")
    node = col("node")
    variant = when(position == 0, name).otherwise(overlay(name, lit(""), position, 1))
    full_name_node = F.min(when(position == 0, node)).over(
        Window.partitionBy("remnant")
    )
    substitution_node = F.min(node).over(Window.partitionBy("remnant", "gap"))
    return (
        names.filter(length(name) >= MIN_TYPO_LENGTH)
        .withColumn("gap", explode(sequence(lit(0), length(name))))
        .select(node, position, variant.alias("remnant"))
        .withColumn("whole_name", full_name_node)
        .select(node, coalesce("whole_name", substitution_node).alias("partner"))
    )


def run_duplicate_invoices(
    spark: SparkSession, data_dir: str, within_days: int = DUPLICATE_WINDOW_DAYS
) -> DataFrame:
    """List potential duplicate invoices."""
    return duplicate_invoices(read_table(spark, data_dir, FACT_INVOICE), within_days)


def run_vendor_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vendors whose names are spelling variants, and total their paid spend."""
    return vendor_duplicate_clusters(
        *read_tables(spark, data_dir, DIM_VENDOR, FACT_INVOICE)
    )
