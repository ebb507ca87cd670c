"""Train, save and apply linear models with target encoding by vendor or segment."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, coalesce, col, lit, log, rint, sinh, zeroifnull

from duebook.functions.nulls import all_not_null
from duebook.functions.numbers import as_column, fraction
from duebook.operators.keyed import join_lookup
from duebook.sources.versioned import VersionedTable
from duebook.sources.workspace import materialize

# Feature hashing bounds the model's size regardless of the cardinality of free-text columns.
HASHED_FEATURES = 4096

_SOLVER_SETTINGS = {
    "maxIter": 25,
    "regParam": 0.002,
    "tol": 1e-3,
    "weightCol": "weight",
}
_ROBUST_SETTINGS = {"loss": "huber", "solver": "l-bfgs", "maxIter": 60, "tol": 1e-6}
_STEPS_PER_LOGIT = 8
# Regression labels are target-encoded on an asinh scale: linear up to about here, then logarithmic.
_LINEAR_RANGE = 15.0


@dataclass(frozen=True)
class Predictor:
    """A linear model for ``label``: logistic regression if ``is_binary``, else linear regression.

    ``numbers`` and ``categories`` are the numeric and categorical features, and may be null. The
    ``peers`` columns are target-encoded as the group's mean label, shrunk towards the global mean
    with a pseudocount of ``prior_weight``. Group statistics grow with the data, so they are stored
    in a table outside the model. Features may also use ``peer_attributes``, joined on ``peers``.

    Rows with identical labels and features are aggregated into one weighted row. Keep ``numbers``
    low-cardinality so that the solver's input grows far more slowly than the data.

    Regression uses the Huber loss, so outlier labels do not need clipping.
    """

    label: Column
    is_binary: bool
    peers: Sequence[str]
    prior_weight: float
    numbers: Mapping[str, Column]
    categories: Sequence[Column | str]
    peer_attributes: DataFrame | None = None

    def train(self, df: DataFrame, model_dir: str) -> None:
        """Train on the labelled rows and commit the result as a new version in ``model_dir``."""
        train_df = df.withColumn("label", self.label.cast("double")).filter(
            all_not_null("label")
        )
        peer_stats = materialize(
            train_df.groupBy(*self.peers).agg(
                F.count("*").alias("peer_count"),
                F.sum(self._damped_label()).alias("peer_sum"),
                F.min("label").alias("lowest"),
                F.max("label").alias("highest"),
            )
        )
        mean_expr = fraction(F.sum("peer_sum"), F.sum("peer_count"))
        mean, has_variance = peer_stats.agg(
            mean_expr, F.min("lowest") < F.max("highest")
        ).first()
        if mean is None:
            mean = 0.5 if self.is_binary else 0.0
        peer_stats = peer_stats.drop("lowest", "highest")

        # With fewer than two distinct labels, skip fitting and predict the mean.
        model_name = f"model-{uuid.uuid4().hex}" if has_variance else None
        if model_name:
            self._fit(self._with_peers(train_df, peer_stats), mean).save(
                f"{model_dir}/{model_name}"
            )
        metadata = {"mean": mean, "fitted": model_name}
        VersionedTable(df.sparkSession, model_dir).write(peer_stats, note=metadata)

    def score(self, df: DataFrame, model_dir: str) -> DataFrame:
        """Add an ``estimate`` column from the latest model in ``model_dir``. Labels are ignored."""
        table = VersionedTable(df.sparkSession, model_dir)
        version = table.head()
        peer_stats = table.read(version)
        mean = version.note["mean"]
        model_name = version.note["fitted"]
        if not model_name:
            return df.withColumn("estimate", self._undamped(lit(mean)))
        if self.is_binary:
            model_cls = LogisticRegressionModel
            estimate = vector_to_array(col("probability"))[1]
        else:
            model_cls = LinearRegressionModel
            estimate = col("prediction")
        features = self._features(mean)
        hashed = _build_feature_hasher(features).transform(
            self._with_peers(df, peer_stats).withColumns(features)
        )
        scored = model_cls.load(f"{model_dir}/{model_name}").transform(hashed)
        return scored.select(*df.columns, estimate.alias("estimate"))

    def _with_peers(self, df: DataFrame, peer_stats: DataFrame) -> DataFrame:
        if self.peer_attributes is not None:
            peer_stats = peer_stats.join(self.peer_attributes, list(self.peers), "full")
        return join_lookup(df, peer_stats, self.peers)

    def _fit(
        self, train_df: DataFrame, mean: float
    ) -> LogisticRegressionModel | LinearRegressionModel:
        features = self._features(mean, leave_out_own=True)
        grouped = train_df.groupBy(
            "label", *(value.alias(name) for name, value in features.items())
        )
        weighted = _build_feature_hasher(features).transform(
            grouped.agg(F.count("*").alias("weight"))
        )
        weighted = materialize(weighted.select("label", "weight", "features"))
        if self.is_binary:
            return LogisticRegression(**_SOLVER_SETTINGS).fit(weighted)
        return LinearRegression(**_SOLVER_SETTINGS | _ROBUST_SETTINGS).fit(weighted)

    def _damped_label(self) -> Column:
        label = col("label")
        if self.is_binary:
            return label
        # Round to multiples of a power of two so that sums are exact and order-independent.
        return rint(asinh(label / _LINEAR_RANGE) * 2**20) / 2**20

    def _undamped(self, value: Column) -> Column:
        return value if self.is_binary else rint(sinh(value) * _LINEAR_RANGE)

    def _features(self, mean: float, leave_out_own: bool = False) -> dict[str, Column]:
        count = zeroifnull("peer_count")
        label_sum = zeroifnull("peer_sum")
        if leave_out_own:
            # Exclude the row's own label from its encoding to avoid target leakage.
            count = count - 1
            label_sum = label_sum - self._damped_label()
        smoothed_mean = (label_sum + self.prior_weight * mean) / (
            count + self.prior_weight
        )
        encoding = self._undamped(smoothed_mean)
        scaled = (
            log(encoding / (1 - encoding)) * _STEPS_PER_LOGIT
            if self.is_binary
            else encoding
        )
        numeric_features = {
            name: zeroifnull(value.cast("double"))
            for name, value in {"track_record": rint(scaled), **self.numbers}.items()
        }
        categorical_features = {
            f"level_{index}": coalesce(as_column(value).cast("string"), lit("unknown"))
            for index, value in enumerate(self.categories)
        }
        return numeric_features | categorical_features


def _build_feature_hasher(features: Mapping[str, Column]) -> FeatureHasher:
    return FeatureHasher(
        numFeatures=HASHED_FEATURES, inputCols=[*features], outputCol="features"
    )
