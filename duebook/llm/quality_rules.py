"""Rule-based quality filtering as a short-circuit cascade, using only Spark built-in functions.

One pass over a sample times every rule and records which documents it rejects. The rules then
become the branches of one CASE expression, ordered by rejections per nanosecond, so evaluation
stops at the first rule that rejects a document. The order never changes which documents are kept.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    count,
    get,
    java_method,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from duebook.llm.corpus import read_corpus_table, restore_columns, stash_columns
from duebook.llm.text import WORD_PATTERN, bind, words

SAMPLE_ROWS = 2000
REPEAT_WINDOW = 8
BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

Metrics = Mapping[str, Column]


@dataclass(frozen=True)
class Rule:
    """A quality rule. ``rejects`` receives the metrics by name, plus ``text`` and ``words``."""

    name: str
    rejects: Callable[[Metrics], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's cost per document and its rejection rate among documents that pass earlier rules."""

    rule: Rule
    nanoseconds: float
    rejection_rate: float


TOO_SHORT = Rule("too_short", lambda m: m["n_words"] < 20)
REPETITIVE = Rule("repetitive", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"])
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("duplicate_lines", lambda m: 3 * m["n_dup_lines"] > m["n_worded_lines"]),
    Rule(
        "word_length",
        lambda m: ~try_divide(m["word_chars"], m["n_words"]).between(3, 12),
    ),
    Rule("shouting", lambda m: m["n_capitals"] > 2 * m["n_words"]),
    Rule("digits", lambda m: 2 * m["n_digits"] > length(m["text"])),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add the metrics named in ``report``, followed by ``rejected_by`` and ``kept``.

    ``rejected_by`` is the first rule in the cascade that rejects the text. If several would, it
    depends on the profiled order and may differ between runs. Null or empty text has all-zero
    metrics and is too short. A rule that evaluates to null does not reject. Each row is evaluated
    independently.
    """
    plan = plan_cascade(docs, rules, report, sample_rows)

    def build_result(metrics: Metrics) -> Column:
        report_columns = [metrics[name].alias(name) for name in report]
        return struct(
            *report_columns, _first_rejection(plan, metrics).alias("rejected_by")
        )

    evaluated = stash_columns(docs).withColumn(
        "verdict", _bind_metrics(report, build_result)
    )
    output_columns = {name: col("verdict")[name] for name in (*report, "rejected_by")}
    return restore_columns(
        evaluated, docs, **output_columns, kept=output_columns["rejected_by"].isNull()
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, unchanged."""
    plan = plan_cascade(docs, rules, sample_rows=sample_rows)
    rejected_by = _bind_metrics((), lambda metrics: _first_rejection(plan, metrics))
    return restore_columns(stash_columns(docs).filter(rejected_by.isNull()), docs)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleEstimate]:
    """Order the rules greedily by rejection rate per unit cost on the remaining sample."""
    outcomes = _profile_rules(docs, rules, report, sample_rows)
    n_sampled = max(1, sum(outcome.documents for outcome in outcomes))
    costs = {
        index: max(
            1.0, sum(outcome.nanoseconds[index] for outcome in outcomes) / n_sampled
        )
        for index in range(len(rules))
    }
    plan = []
    while costs:
        n_remaining = max(1, sum(outcome.documents for outcome in outcomes))
        rates = {
            index: sum(
                outcome.documents for outcome in outcomes if outcome.rejected[index]
            )
            / n_remaining
            for index in costs
        }
        best_index = max(
            costs, key=lambda index: (rates[index] / costs[index], -costs[index])
        )
        plan.append(
            RuleEstimate(rules[best_index], costs.pop(best_index), rates[best_index])
        )
        outcomes = [outcome for outcome in outcomes if not outcome.rejected[best_index]]
    return plan


def _profile_rules(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[str], sample_rows: int
) -> list:
    """Return a sample's document counts and rule timings, grouped by the set of rejecting rules."""

    def nano_time() -> Column:
        return java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def time_rules(metrics: Metrics) -> Column:
        timed_results = [
            struct(nano_time(), rule.rejects(metrics), nano_time()) for rule in rules
        ]
        return array(*timed_results).cast(
            "array<struct<began: long, rejected: boolean, ended: long>>"
        )

    trials = col("trials")
    durations = [
        F.sum(trials[index].ended - trials[index].began) for index in range(len(rules))
    ]
    return (
        stash_columns(
            docs.sample(fraction=min(1.0, sample_rows / max(1, docs.count())), seed=0)
        )
        .select(_bind_metrics(report, time_rules).alias("trials"))
        .groupBy(trials.rejected.alias("rejected"))
        .agg(count("*").alias("documents"), array(*durations).alias("nanoseconds"))
        .collect()
    )


def _first_rejection(plan: Sequence[RuleEstimate], metrics: Metrics) -> Column:
    cascade = when(lit(False), lit(""))
    for estimate in plan:
        cascade = cascade.when(estimate.rule.rejects(metrics), estimate.rule.name)
    return cascade


def _bind_metrics(
    eager_names: Sequence[str], body: Callable[[Metrics], Column]
) -> Column:
    """Tokenize and compute the ``eager_names`` metrics once; others are evaluated lazily in ``body``."""

    def with_tokens(tokens: Column) -> Column:
        lazy_metrics = _build_metrics(col("text"), tokens)
        return bind(
            struct(*(lazy_metrics[name].alias(name) for name in eager_names)),
            lambda precomputed: body(
                lazy_metrics | {name: precomputed[name] for name in eager_names}
            ),
        )

    return bind(words(col("text")), with_tokens)


def _build_metrics(text: Column, tokens: Column) -> dict[str, Column]:
    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size(tokens),
        "word_chars": length(concat_ws("", tokens)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_digits": regexp_count(text, lit("[0-9]")),
        "n_worded_lines": size(nonblank_lines),
        "n_dup_lines": bind(nonblank_lines, _count_duplicates),
        "n_repeat_words": _words_in_repeated_windows(tokens),
    }
    return {"text": text, "words": tokens} | {
        name: n.cast("long") for name, n in counts.items()
    }


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _words_in_repeated_windows(tokens: Column) -> Column:
    """Count the words covered by repeated windows of ``REPEAT_WINDOW`` words.

    A hash check short-circuits the common case of no repeats; otherwise windows are compared exactly.
    """
    starts = sequence(lit(1), size(tokens) - REPEAT_WINDOW + 1)
    windows = transform(
        starts,
        lambda start: struct(
            _window(tokens, start).alias("words"), start.alias("start")
        ),
    )

    def find_repeat_starts(sorted_windows: Column) -> Column:
        def is_repeated(window: Column, index: Column) -> Column:
            prev_window = get(sorted_windows, index - 1)
            next_window = get(sorted_windows, index + 1)
            return (window.words == prev_window.words) | (
                window.words == next_window.words
            )

        return sort_array(F.filter(sorted_windows, is_repeated).start)

    def count_covered_words(repeat_starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return least(start - get(repeat_starts, index - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(repeat_starts, count_newly_covered),
            lit(0),
            lambda acc, x: acc + x,
        )

    has_no_repeats = (size(tokens) <= REPEAT_WINDOW) | (
        bind(_window_hashes(tokens), _count_duplicates) == 0
    )
    repeat_starts = bind(sort_array(windows), find_repeat_starts)
    return when(has_no_repeats, 0).otherwise(bind(repeat_starts, count_covered_words))


def _window_hashes(tokens: Column, width: int = REPEAT_WINDOW) -> Column:
    """Hash each sliding window of ``width`` words by recursively combining half-width hashes."""
    if width == 1:
        return tokens

    def combine_hashes(half_hashes: Column) -> Column:
        shifted = F.slice(half_hashes, width // 2 + 1, size(half_hashes))
        return zip_with(half_hashes, shifted, lambda left, right: xxhash64(left, right))

    return bind(_window_hashes(tokens, width - width // 2), combine_hashes)


def _window(tokens: Column, start: Column) -> Column:
    return concat_ws(" ", F.slice(tokens, start, REPEAT_WINDOW))


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base metrics and whether it passes the quality rules."""
    evaluated = evaluate_quality(
        read_corpus_table(spark, data_dir), report=BASE_METRICS
    )
    metrics = {name: col(name) for name in BASE_METRICS}
    base_failed = TOO_SHORT.rejects(metrics) | REPETITIVE.rejects(metrics)
    return evaluated.select(
        "doc_id", *BASE_METRICS, base_failed.alias("base_failed"), "kept"
    )
