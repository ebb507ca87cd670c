"""Estimate the expected payout on open invoices with an absorbing Markov chain per platform."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from duebook.analytics.lifecycle import state_changes
from duebook.functions.nulls import all_not_null
from duebook.functions.numbers import total
from duebook.operators.keyed import join_lookup, null_safe_join, union_by_name
from duebook.schema import FACT_INVOICE, INVOICE_CHANGES
from duebook.sources.tables import read_tables
from duebook.sources.workspace import materialize

OPEN_STATES = ("Approved", "Pending", "Disputed")
FINAL_STATES = ("Paid", "Rejected", "Deleted")


def estimate_open_invoice_outcomes(
    invoices: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the exposure and expected payout for each platform and open status.

    Transition probabilities are estimated per platform from the change log.
    """
    exposure = materialize(
        invoices.filter(col("status").isin(*OPEN_STATES))
        .groupBy("platform", "status")
        .agg(
            count("*").alias("invoice_count"), total("amount_usd").alias("exposure_usd")
        )
    )
    states, _ = state_changes(changes)
    observed = states.filter(
        all_not_null("prior") & ~col("prior.state").isin(*FINAL_STATES)
    ).select(
        "prior.platform",
        col("prior.state").alias("source"),
        col("state").alias("target"),
    )
    observed = join_lookup(
        observed, exposure.select("platform").distinct(), ["platform"], "left_semi"
    )
    # Rows with a status and no source track that status's probability mass through the chain.
    initial = exposure.select("platform", "status", col("status").alias("target"))
    transitions = materialize(
        _merge_transitions(
            union_by_name([observed, initial]).withColumn("weight", lit(1.0))
        )
    )
    while not transitions.filter(all_not_null("source")).isEmpty():
        transitions = _eliminate_states(transitions)

    paid_probabilities = transitions.filter(col("target") == "Paid").select(
        "platform", "status", least("weight", lit(1.0)).alias("paid_probability")
    )
    return (
        join_lookup(exposure, paid_probabilities, ["platform", "status"])
        .fillna({"paid_probability": 0.0})
        .withColumn(
            "expected_payout_usd", col("exposure_usd") * col("paid_probability")
        )
    )


def _eliminate_states(transitions: DataFrame) -> DataFrame:
    """Run one step of state elimination, which solves the chain exactly for any number of states.

    Transitions into an eliminated state are rerouted to its successors. Adjacent states are never
    eliminated in the same step. Open states appear in most transitions and are eliminated last.
    """

    def elimination_order(col_name: str) -> Column:
        state = col(col_name)
        return struct(state.isin(*OPEN_STATES), xxhash64(state), state.alias("state"))

    state_keys = ["platform", "source"]
    edges = transitions.filter(all_not_null("source"))
    out_weights = edges.groupBy(*state_keys).agg(F.sum("weight").alias("leaving"))
    targets = out_weights.select("platform", col("source").alias("target"))
    deferred = join_lookup(edges, targets, ["platform", "target"], "left_semi").select(
        "platform",
        greatest(elimination_order("source"), elimination_order("target")).state.alias(
            "source"
        ),
    )
    eliminated = materialize(
        join_lookup(out_weights, deferred.distinct(), state_keys, "left_anti")
    )
    flagged = join_lookup(transitions, eliminated, state_keys)
    successors = flagged.filter(all_not_null("leaving")).select(
        "platform",
        col("source").alias("target"),
        col("target").alias("onward"),
        (col("weight") / col("leaving")).alias("share"),
    )
    rerouted = {
        "target": coalesce("onward", "target"),
        "weight": col("weight") * coalesce("share", lit(1.0)),
    }
    remaining = null_safe_join(
        flagged.filter(~all_not_null("leaving")),
        successors,
        ["platform", "target"],
        "left",
    )
    return materialize(
        _merge_transitions(remaining.withColumns(rerouted)),
        superseding=[transitions, eliminated],
    )


def _merge_transitions(transitions: DataFrame) -> DataFrame:
    """Sum the weights of duplicate transitions and drop self-loops, which only delay absorption."""
    return (
        transitions.filter(~col("source").eqNullSafe(col("target")))
        .groupBy("platform", "status", "source", "target")
        .agg(F.sum("weight").alias("weight"))
    )


def run_open_invoice_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much of the open exposure will end up paid."""
    return estimate_open_invoice_outcomes(
        *read_tables(spark, data_dir, FACT_INVOICE, INVOICE_CHANGES)
    )
