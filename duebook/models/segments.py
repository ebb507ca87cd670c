"""Cluster vendors by payment speed and timeliness."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    lit,
    stddev_pop,
    struct,
)

from duebook.functions.invoices import days_paid_late, days_to_pay, is_paid, paid_early
from duebook.functions.nulls import all_not_null
from duebook.operators.bounded import collect_at_most
from duebook.schema import FACT_INVOICE
from duebook.session import run_concurrently
from duebook.sources.tables import read_table
from duebook.sources.workspace import materialize

SEGMENT_COUNT = 4
PAYMENT_FEATURES = ("avg_days_to_pay", "avg_days_late", "early_share")

# K-means can converge to a poor local optimum, so it is run once per seed.
_SEEDS = (1, 2, 3)


def cluster_vendors_by_payment(invoices: DataFrame) -> DataFrame:
    """Return each paid vendor's payment features and k-means segment, weighting features equally.

    Segments are numbered from fastest paid to slowest, so their meaning is stable across runs.
    """
    vendors = materialize(
        invoices.filter(
            is_paid()
            & all_not_null("vendor_id", "invoice_date", "due_date", "paid_date")
        )
        .groupBy("vendor_id")
        .agg(
            avg(days_to_pay()).alias("avg_days_to_pay"),
            avg(days_paid_late()).alias("avg_days_late"),
            avg(paid_early().cast("int")).alias("early_share"),
        )
    )
    features = _standardised_features(vendors)
    distinct_rows = collect_at_most(vendors.select(features).distinct(), SEGMENT_COUNT)
    if distinct_rows is not None:
        points = lit(sorted(row[0] for row in distinct_rows)).cast(
            "array<array<double>>"
        )
        return vendors.withColumn(
            "segment", (array_position(points, features) - 1).cast("int")
        )

    features_df = vendors.withColumn("features", array_to_vector(features))
    models = run_concurrently(
        invoices.sparkSession, [partial(_fit, features_df, seed) for seed in _SEEDS]
    )
    best_model = min(models, key=_clustering_cost)
    centres = [tuple(centre) for centre in best_model.clusterCenters()]
    segment = lit([sorted(centres).index(centre) for centre in centres])[
        col("prediction")
    ]
    return best_model.transform(features_df).select(
        *vendors.columns, segment.alias("segment")
    )


def _standardised_features(vendors: DataFrame) -> Column:
    """Scale the payment features to zero mean and unit variance; constant features become 0."""
    moments = vendors.agg(
        *(
            struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
            for name in PAYMENT_FEATURES
        )
    ).first()
    return array(
        *(
            (col(name) - mean) / stddev if has_variance else lit(0.0)
            for name, (mean, stddev, has_variance) in zip(PAYMENT_FEATURES, moments)
        )
    )


def _fit(placed: DataFrame, seed: int) -> KMeansModel:
    return KMeans(k=SEGMENT_COUNT, seed=seed, initSteps=4, maxIter=100, tol=1e-3).fit(
        placed
    )


def _clustering_cost(model: KMeansModel) -> tuple[int, float]:
    """Return (empty cluster count, within-cluster sum of squares); lower is better."""
    non_empty_count = sum(size > 0 for size in model.summary.clusterSizes)
    return SEGMENT_COUNT - non_empty_count, model.summary.trainingCost


def run_vendor_payment_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vendors into four segments by how they are paid."""
    return cluster_vendors_by_payment(read_table(spark, data_dir, FACT_INVOICE))
