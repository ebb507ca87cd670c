import re
from collections import Counter

from pyspark.sql.functions import raise_error

from duebook.llm.quality_rules import (
    BASE_METRICS,
    Rule,
    drop_low_quality,
    evaluate_quality,
    plan_cascade,
)
from tests.llm.support import (
    make_corpus,
    make_edge_case_rows,
    generate_text,
    collect_and_check_results,
    split,
)
from tests.support import get_final_plan


def reference_metrics(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    texts = ["a " * 8, "a " * 9, "ab c " * 20_000, "x\n \nx\n \nx \n<b>"]
    texts += [
        f"{generate_text(1, n)} {generate_text(2, 3)}\n{generate_text(1, n)} {generate_text(3, 20)}"
        for n in (7, 8, 12)
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    evaluated_df = evaluate_quality(make_corpus(spark, rows), report=BASE_METRICS)
    for row in collect_and_check_results(
        evaluated_df, rows, *BASE_METRICS, "rejected_by", "kept"
    ):
        assert tuple(row[name] for name in BASE_METRICS) == reference_metrics(row.text)
    assert not re.search(
        "Python|Pandas|Arrow|hashpartitioning", get_final_plan(evaluated_df)
    )


def test_rules_reject_low_quality_text_and_keep_clean_text(spark):
    clean_text = generate_text(5, 100)
    # Synthetic texts, each mapped to the rule expected to reject it (None if it passes).
    expected = {
        clean_text: None,
        generate_text(6, 20): None,
        generate_text(6, 19): "too_short",
        f"{clean_text} {generate_text(5, 17)}": None,
        f"{clean_text} {generate_text(5, 18)}": "repetitive",
        clean_text.replace(" ", "# "): "symbols",
        clean_text + "\nmenu" * 3: "duplicate_lines",
        clean_text.replace(" ", "abcdefghij "): "word_length",
        clean_text.upper(): "shouting",
        " ".join(map(str, range(10_000, 10_050))): "digits",
    }
    docs_df = make_corpus(spark, [*enumerate(expected), (None, None)])
    rejection_reasons = {
        row.text: row.rejected_by for row in evaluate_quality(docs_df).collect()
    }
    assert rejection_reasons == expected | {None: "too_short"}
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert {row.text for row in filtered_df.collect()} == {
        t for t, rule in expected.items() if not rule
    }


def test_rules_are_ordered_by_rejections_per_cost(spark):
    docs_df = make_corpus(
        spark, [(n, generate_text(n, 3000 + n % 4)) for n in range(80)]
    )
    rules = [
        Rule("never", lambda m: m["n_words"] < 0),
        Rule("costly", lambda m: m["n_repeat_words"] + m["n_words"] <= 3002),
        Rule("cheap", lambda m: m["n_words"] <= 3001),
    ]
    plan = [
        (step.rule.name, step.rejection_rate) for step in plan_cascade(docs_df, rules)
    ]
    assert plan == [("cheap", 0.5), ("costly", 0.5), ("never", 0.0)]


def test_rules_short_circuit_after_first_rejection(spark):
    rules = [
        Rule("all", lambda m: m["n_words"] >= 0),
        Rule("trap", lambda m: raise_error(m["text"]).cast("boolean")),
    ]
    assert not drop_low_quality(
        make_corpus(spark, [(1, "a b")]), rules, sample_rows=0
    ).collect()


def test_empty_corpus_returns_no_rows(spark):
    assert not collect_and_check_results(
        evaluate_quality(make_corpus(spark, [])), [], "rejected_by", "kept"
    )
