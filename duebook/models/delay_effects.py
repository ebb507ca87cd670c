"""Estimate the effect of each region, platform and approver level on approval time, in days."""

import math

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from duebook.functions.approvals import APPROVAL_SEGMENT
from duebook.functions.nulls import all_not_null
from duebook.operators.bounded import collect_at_most, create_small_dataframe
from duebook.schema import FACT_SLO_LOG
from duebook.sources.tables import read_table

# Number of combinations of allowed values in the segment columns, including null.
_MAX_SEGMENTS = math.prod(
    len(field.allowed) + 1
    for field in FACT_SLO_LOG.fields
    if field.name in APPROVAL_SEGMENT
)

_SCHEMA = "factor string, factor_level string, process_count long, effect_days double"


def fit_approval_delay_effects(slo_log: DataFrame) -> DataFrame:
    """Fit days = baseline + region + platform + approver level by least squares.

    Each factor's effects average zero over the approvals, so the baseline is the mean duration.
    Approvals in a segment share one prediction, so Spark aggregates the log to a count and mean
    per segment. Weighted least squares on those aggregates is equivalent to fitting all rows.
    """
    segment_stats = (
        slo_log.filter(all_not_null("days_to_approve"))
        .groupBy(*APPROVAL_SEGMENT)
        .agg(F.count("*").alias("approvals"), avg("days_to_approve").alias("mean_days"))
    )
    segments = collect_at_most(segment_stats, _MAX_SEGMENTS)
    if segments is None:
        raise ValueError(
            "the log breaks its allowed values; audit_stored_tables shows where"
        )
    return create_small_dataframe(
        slo_log.sparkSession, _fit(segments) if segments else [], _SCHEMA
    )


def _fit(segments: list[Row]) -> list[tuple]:
    levels = sorted(
        {(name, row[name]) for row in segments for name in APPROVAL_SEGMENT}, key=repr
    )
    design = np.array(
        [[row[name] == level for name, level in levels] for row in segments], float
    )
    counts = np.array([row.approvals for row in segments])
    means = np.array([row.mean_days for row in segments])

    baseline = np.average(means, weights=counts)
    weights = np.sqrt(counts)
    effects = np.linalg.lstsq(
        design * weights[:, None], (means - baseline) * weights, 1e-10
    )[0]

    level_counts = counts @ design
    for factor in APPROVAL_SEGMENT:
        factor_mask = np.array([name == factor for name, _ in levels])
        effects[factor_mask] -= np.average(
            effects[factor_mask], weights=level_counts[factor_mask]
        )
    effect_rows = [
        (*level, int(count), float(days))
        for level, count, days in zip(levels, level_counts, effects)
    ]
    return [("baseline", None, int(counts.sum()), float(baseline)), *effect_rows]


def run_approval_delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the main effect of each region, platform and approver level on approval time."""
    return fit_approval_delay_effects(read_table(spark, data_dir, FACT_SLO_LOG))
