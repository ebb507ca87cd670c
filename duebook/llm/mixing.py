"""Source mixing to target weights using capped water-filling.

A source that would repeat more than ``max_epochs`` times is capped, and its excess is redistributed
to the other sources by weight until none exceeds its cap. For a source at 2.4 epochs, every document
appears twice, and a seeded sample covering 40% of its words appears a third time. Sources stay in a
DataFrame throughout, so there is no limit on their number.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_repeat,
    coalesce,
    col,
    exists,
    explode,
    floor,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from duebook.llm.corpus import (
    DOCUMENT_KEY,
    read_corpus_table,
    restore_columns,
    stash_columns,
)
from duebook.llm.text import words
from duebook.operators.bounded import create_small_dataframe
from duebook.operators.keyed import join_lookup
from duebook.operators.ordered import OrderedScan, RunningTotal, row_count
from duebook.sources.workspace import materialize, release

MAX_EPOCHS = 3
# A partial epoch is sampled in three passes: up to the first document that does not fit, then again
# with shorter documents, and finally with documents that fit at least halfway.
_FILL_THRESHOLDS = (1.0, 1.0, 0.5)

Weights = Mapping[str | None, float] | Callable[[DataFrame], DataFrame]


def rotating_weights(sources: DataFrame) -> DataFrame:
    """Add a ``weight`` that cycles through 1, 2, 3 over sources in code point order, nulls last."""
    scan = OrderedScan(sources, [col("source").isNull(), "source"])
    numbered = scan.annotate(sources, weight=row_count())
    return numbered.withColumn("weight", (col("weight") - 1) % 3 + 1)


def plan_mix(
    docs: DataFrame,
    weights: Weights = rotating_weights,
    budget_share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``size`` in words, its source's ``source_size`` and ``target``, and ``repeats``.

    The mix contains ``budget_share`` of all words, or as many as the caps allow. ``weights`` is a
    mapping from source to weight, or a function that adds a ``weight`` column to a DataFrame of
    sources. Sources without a positive weight contribute nothing, and null is treated as a separate
    source. Every row counts towards its source's size. Each source is within half a document of its
    target, except that duplicate rows are sampled together and can cause an error of their combined
    size. The result is independent of partitioning.
    """
    planned = _with_mix_plan(docs, weights, budget_share, max_epochs, seed)
    output_columns = {
        name: col(name) for name in ("size", "source_size", "target", "repeats")
    }
    return restore_columns(planned, docs, **output_columns)


def mix_sources(
    docs: DataFrame,
    weights: Weights = rotating_weights,
    budget_share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row, unchanged, the number of times given by ``plan_mix`` (possibly zero)."""
    planned = _with_mix_plan(docs, weights, budget_share, max_epochs, seed)
    return restore_columns(
        planned.withColumn("copy", explode(array_repeat(lit(0), "repeats"))), docs
    )


def water_fill(sources: DataFrame, budget_share: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target``, computed from its ``source_size`` and non-negative ``weight``."""
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight:
            break
        next_level = (total_size * budget_share - capped_size * max_epochs) / float(
            uncapped_weight
        )
        if next_level <= level:
            break
        level = next_level
    return sources.withColumn("target", least(cap, weight * level))


def _with_mix_plan(
    docs: DataFrame, weights: Weights, budget_share: float, max_epochs: float, seed: int
) -> DataFrame:
    df = stash_columns(docs, source=col("source").cast("string")).withColumns(
        {
            "size": F.size(words(col("text"))).cast("long"),
            "draw": xxhash64(lit(seed), *DOCUMENT_KEY),
        }
    )
    metadata = materialize(df.select("source", "size", "draw"))
    source_sizes = materialize(
        metadata.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    weighted_sources = materialize(
        _with_weights(source_sizes, weights), superseding=[source_sizes]
    )
    plan = water_fill(weighted_sources, budget_share, max_epochs).withColumns(
        {
            "gap": col("target") - _whole_epochs() * col("source_size"),
            "drawn": array().cast("array<struct<up_to: long, max_size: long>>"),
        }
    )
    scan = OrderedScan(metadata, ["draw"], ["source"])
    for min_fit_fraction in _FILL_THRESHOLDS:
        plan = materialize(
            _fill_gaps(plan, metadata, scan, min_fit_fraction), superseding=[plan]
        )
    release(metadata, weighted_sources)
    repeats = _whole_epochs() + _is_sampled().cast("int")
    return join_lookup(df, plan, ["source"]).withColumn("repeats", repeats.cast("int"))


def _fill_gaps(
    plan: DataFrame, metadata: DataFrame, scan: OrderedScan, min_fit_fraction: float
) -> DataFrame:
    """Sample more documents in seeded order to fill each source's remaining word budget (``gap``).

    Sampling continues while ``min_fit_fraction`` of the next document fits within the budget.
    """
    size, gap = col("size"), col("gap")
    eligible = join_lookup(metadata, plan, ["source"]).filter(
        ~_is_sampled() & (size * min_fit_fraction < gap)
    )
    sample_stats = (
        scan.annotate(eligible, through=RunningTotal(size))
        .filter(col("through") - size * (1 - min_fit_fraction) < gap)
        .groupBy("source")
        .agg(
            F.max("through").alias("filled"),
            struct(F.max("draw").alias("up_to"), F.max(size).alias("max_size")).alias(
                "newly"
            ),
        )
    )
    cutoffs = array_compact(array_append("drawn", col("newly")))
    updates = {"gap": gap - zeroifnull("filled"), "drawn": cutoffs}
    return (
        join_lookup(plan, sample_stats, ["source"])
        .withColumns(updates)
        .select(*plan.columns)
    )


def _is_sampled() -> Column:
    sample_key, size = col("draw"), col("size")
    return exists(
        "drawn", lambda cutoff: (sample_key <= cutoff.up_to) & (size <= cutoff.max_size)
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if callable(weights):
        weighted_sources = weights(sources)
    else:
        weights_df = create_small_dataframe(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        weighted_sources = join_lookup(sources, weights_df, ["source"])
    # Decimal sums are order-independent, so reruns give identical results.
    return weighted_sources.withColumn(
        "weight", greatest("weight", lit(0)).cast("decimal(38,18)")
    )


def _whole_epochs() -> Column:
    return coalesce(floor(try_divide("target", "source_size")), lit(0))


def run_source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Report how many words each document contributes to a mix with rotating weights 1, 2, 3."""
    planned = plan_mix(read_corpus_table(spark, data_dir), seed=seed)
    sampled_words = (col("size") * col("repeats")).alias("taken")
    return planned.select(
        "doc_id", "size", "source_size", "target", sampled_words, "repeats"
    )
