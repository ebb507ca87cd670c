"""Predict a vendor's category from its name using a decision list (Yarowsky, 1994).

The features are the name's tokens and the vendor's combined attributes. Each feature maps only to
its most frequent category, so the model is a table with one row per feature and scoring is a lookup
join regardless of the number of categories. A vendor's highest-confidence rule sets its category.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    concat_ws,
    explode,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    right,
    struct,
    trim,
    zeroifnull,
)

from duebook.functions.nulls import all_not_null
from duebook.functions.text import ascii_lower
from duebook.operators.keyed import join_lookup
from duebook.schema import DIM_VENDOR
from duebook.sources.tables import read_table

# Labelled vendors with these ID suffixes are held out of training so that accuracy can be measured.
HOLDOUT_ID_SUFFIXES = ("0", "5")

# Added to the denominator of each rule's confidence to down-weight rare features.
_SMOOTHING_PSEUDOCOUNT = 1


def _vendor_features() -> Column:
    """Explode the name tokens, the combined attributes and an empty fallback feature into rows."""
    tokens = regexp_extract_all(lower("vendor_name"), lit(r"[\p{L}\p{N}]+"), 0)
    attributes = concat_ws("|", lit(""), "region", "platform", "payment_terms_days")
    return explode(array_union(tokens, array(attributes, lit("")))).alias("clue")


def learn_category_rules(labelled_vendors: DataFrame) -> DataFrame:
    """Return each feature's most frequent ``known_category`` and its smoothed confidence."""
    top_category = F.max(struct(col("count").alias("hits"), "known_category"))
    return (
        labelled_vendors.select(_vendor_features(), "known_category")
        .groupBy("clue", "known_category")
        .count()
        .groupBy("clue")
        .agg(
            top_category["known_category"].alias("predicted_category"),
            (top_category["hits"] / (F.sum("count") + _SMOOTHING_PSEUDOCOUNT)).alias(
                "confidence"
            ),
        )
    )


def vendor_category_fill(vendors: DataFrame) -> DataFrame:
    """Predict a category for each unlabelled or held-out vendor.

    Categories are compared ignoring ASCII case and leading or trailing spaces.
    """
    label = nullif(ascii_lower(trim("category")), lit(""))
    vendors = vendors.withColumn("known_category", label)
    is_held_out = right("vendor_id", lit(1)).isin(*HOLDOUT_ID_SUFFIXES)
    is_training = all_not_null("known_category") & ~is_held_out
    best_rule = F.max(struct("confidence", "predicted_category"))
    return (
        vendors.filter(~is_training)
        .select("vendor_id", "known_category", _vendor_features())
        .transform(
            join_lookup, learn_category_rules(vendors.filter(is_training)), ["clue"]
        )
        .groupBy("vendor_id", "known_category")
        .agg(
            best_rule["predicted_category"].alias("predicted_category"),
            zeroifnull(best_rule["confidence"]).alias("confidence"),
        )
    )


def run_vendor_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for the vendors that lack one."""
    return vendor_category_fill(read_table(spark, data_dir, DIM_VENDOR))
