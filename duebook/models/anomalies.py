"""Rank invoices for review by how anomalous they are for their vendor.

Each invoice feature gets a surprise score: the negative log-likelihood of its value, given the
vendor's other invoices. These scores share a scale, so they sum to a single anomaly score.
Leave-one-out statistics stop an extreme value from masking itself, and smoothing with a prior
avoids inflated scores for vendors with little history.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    lit,
    log,
    log1p,
    struct,
    when,
    zeroifnull,
)

from duebook.functions.invoices import days_granted, days_to_pay
from duebook.functions.numbers import fraction
from duebook.operators.keyed import join_lookup
from duebook.operators.ordered import OrderedScan, row_count
from duebook.schema import DIM_VENDOR, FACT_INVOICE, PLATFORMS, REGIONS
from duebook.sources.tables import read_tables
from duebook.sources.workspace import materialize

_CATEGORICAL_DOMAINS = {
    "platform": PLATFORMS,
    "region": REGIONS,
    "sign": ("charge", "credit"),
}

# Weight of the prior relative to a vendor's own history, as a pseudocount of invoices.
_PRIOR_INVOICES = 3

# Student's t with few degrees of freedom has heavy tails, so no single feature dominates the score.
_DEGREES_OF_FREEDOM = 4


def _numeric_features() -> dict[str, Column]:
    return {
        "amount": log1p(F.abs("amount_usd")),
        "terms": days_granted().cast("double"),
        "payment": days_to_pay().cast("double"),
    }


def invoice_anomaly_scores(invoices: DataFrame, vendors: DataFrame) -> DataFrame:
    """Return each invoice's feature scores, total score, top-scoring feature and review rank.

    The features are the amount's magnitude and sign, days granted, days to pay, platform and
    region. Null values score zero. Invoices without a vendor are compared with each other.
    """
    sign = when(col("amount_usd") < 0, "credit").when(col("amount_usd") >= 0, "charge")
    features_df = invoices.withColumns(_numeric_features() | {"sign": sign})
    profiles = materialize(
        _build_vendor_profiles(features_df, vendors.withColumn("sign", lit("charge")))
    )
    global_stats = profiles.agg(
        *(_pooled_stats(name).alias(name) for name in _numeric_features())
    ).first()

    df = join_lookup(features_df, profiles, ["vendor_id"])
    for name, stats in global_stats.asDict().items():
        df = _with_numeric_anomaly_score(df, name, stats)
    df = df.withColumns(
        {
            f"{name}_surprise": _categorical_anomaly_score(name)
            for name in _CATEGORICAL_DOMAINS
        }
    )

    scores = {
        name: col(f"{name}_surprise")
        for name in (*_numeric_features(), *_CATEGORICAL_DOMAINS)
    }
    named_scores = [
        struct(score.alias("size"), lit(n).alias("name")) for n, score in scores.items()
    ]
    scored = materialize(
        df.select(
            "invoice_id",
            "vendor_id",
            "amount_usd",
            *scores.values(),
            sum(scores.values()).alias("anomaly_score"),
        )
    )
    return (
        OrderedScan(scored, [-col("anomaly_score"), "invoice_id"])
        .annotate(scored, review_position=row_count())
        .withColumn("main_reason", greatest(*named_scores)["name"])
    )


def _build_vendor_profiles(invoices: DataFrame, vendors: DataFrame) -> DataFrame:
    moments = [
        struct(
            F.count(name).cast("double").alias("n"),
            zeroifnull(F.sum(name)).alias("sum"),
            zeroifnull(F.sum(col(name) * col(name))).alias("squares"),
        ).alias(f"{name}_history")
        for name in _numeric_features()
    ]
    frequencies = [
        array(*(count_if(col(name) == value) for value in values)).alias(
            f"{name}_history"
        )
        for name, values in _CATEGORICAL_DOMAINS.items()
    ]
    defaults = vendors.select(
        "vendor_id",
        *(col(name).alias(f"usual_{name}") for name in _CATEGORICAL_DOMAINS),
    )
    histories = invoices.groupBy("vendor_id").agg(*moments, *frequencies)
    return histories.join(defaults, "vendor_id", "left")


def _sum_squared_deviations(
    count: Column, value_sum: Column, sum_squares: Column
) -> Column:
    """Return the sum of squared deviations from the mean."""
    return greatest(sum_squares - fraction(value_sum * value_sum, count), lit(0.0))


def _pooled_stats(name: str) -> Column:
    """Aggregate a feature's global mean, total variance and pooled within-vendor variance."""
    count, value_sum, sum_squares = (
        col(f"{name}_history")[field] for field in ("n", "sum", "squares")
    )
    ss_total = _sum_squared_deviations(
        F.sum(count), F.sum(value_sum), F.sum(sum_squares)
    )
    ss_within = F.sum(_sum_squared_deviations(count, value_sum, sum_squares))
    return struct(
        fraction(F.sum(value_sum), F.sum(count)).alias("mean"),
        fraction(ss_total, F.sum(count)).alias("variance"),
        fraction(ss_within, F.sum(greatest(count - 1, lit(0)))).alias(
            "within_variance"
        ),
    )


def _with_numeric_anomaly_score(
    df: DataFrame, name: str, global_stats: Row
) -> DataFrame:
    """Score a feature against the vendor's other invoices, or all invoices if it has no others."""
    value = col(name)
    history = col(f"{name}_history")
    n_others = col("others")
    mean = col("others_mean")
    ss_others = greatest(
        history["squares"] - value * value - n_others * mean * mean, lit(0.0)
    )
    ss_prior = lit(global_stats.within_variance) * _PRIOR_INVOICES
    variance = (
        (ss_others + ss_prior) / (n_others + (_PRIOR_INVOICES - 1)) * (1 + 1 / n_others)
    )
    expected_variance = when(n_others > 0, variance).otherwise(global_stats.variance)
    residual = value - coalesce(mean, lit(global_stats.mean))
    squared_z = fraction(residual * residual, expected_variance)
    score = (_DEGREES_OF_FREEDOM + 1) / 2 * log1p(squared_z / _DEGREES_OF_FREEDOM)
    return (
        df.withColumn("others", history["n"] - 1)
        .withColumn("others_mean", fraction(history["sum"] - value, n_others))
        .withColumn(f"{name}_surprise", zeroifnull(score))
    )


def _categorical_anomaly_score(name: str) -> Column:
    """Return the negative log of the value's smoothed leave-one-out frequency for the vendor.

    The prior favours the value on the vendor's record and spreads one pseudocount over all values.
    """
    values = _CATEGORICAL_DOMAINS[name]
    history = col(f"{name}_history")
    default = col(f"usual_{name}")
    position = array_position(lit(list(values)), col(name)).cast("int")
    n_matches = get(history, position - 1) - 1
    n_others = sum(history[index] for index in range(len(values))) - 1
    prior_matches = when(col(name) == default, _PRIOR_INVOICES).otherwise(0) + 1 / len(
        values
    )
    prior_total = when(default.isNotNull(), _PRIOR_INVOICES).otherwise(0) + 1
    return zeroifnull(-log(fraction(n_matches + prior_matches, n_others + prior_total)))


def run_invoice_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank invoices by how unusual their amount, timing, platform and region are."""
    return invoice_anomaly_scores(
        *read_tables(spark, data_dir, FACT_INVOICE, DIM_VENDOR)
    )
