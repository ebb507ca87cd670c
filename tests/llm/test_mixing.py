import math
from collections import Counter

import pytest

from duebook.llm.mixing import mix_sources, plan_mix, water_fill
from duebook.operators.bounded import create_small_dataframe
from tests.llm.support import (
    make_corpus,
    make_edge_case_rows,
    generate_text,
    collect_and_check_results,
    split,
)

ADDED_COLUMNS = ("size", "source_size", "target", "repeats")


@pytest.mark.parametrize(
    "share, targets",
    [
        (0.04, [10, 10, 20, 0, 0]),
        # Redistributing the first source's excess pushes the second over its cap too.
        (1.0, [30, 270, 700, 0, 0]),
        (9.0, [30, 270, 2400, 0, 0]),
    ],
)
def test_redistributes_excess_until_no_source_exceeds_cap(spark, share, targets):
    source_rows = [(10, 1), (90, 1), (800, 2), (0, 5), (100, 0)]
    allocations = water_fill(
        create_small_dataframe(spark, source_rows, "source_size long, weight long"),
        share,
        3,
    )
    assert [row.target for row in allocations.collect()] == pytest.approx(targets)


def test_sampled_sizes_are_within_half_a_document_of_targets(spark):
    sources = ["B"] * 300 + ["a"] * 60 + ["é"] * 4 + [None] * 36
    rows = [
        (n, generate_text(n, 5 + 10 * (n % 2)), None, source)
        for n, source in enumerate(sources)
    ]
    plan = collect_and_check_results(
        plan_mix(make_corpus(spark, rows)), rows, *ADDED_COLUMNS
    )
    targets = {row.source: row.target for row in plan}
    assert targets == pytest.approx({"B": 1040, "a": 1800, "é": 120, None: 1040})
    sampled_sizes = Counter()
    for row in plan:
        epochs = row.target / row.source_size
        assert math.floor(epochs) <= row.repeats <= math.ceil(epochs)
        sampled_sizes[row.source] += row.repeats * row.size
    assert all(
        abs(sampled_sizes[source] - target) <= 7.5 for source, target in targets.items()
    )

    expected_repeats = Counter({row.doc_id: row.repeats for row in plan})
    reordered_docs = make_corpus(spark, reversed(rows)).repartition(5)
    mixed = mix_sources(reordered_docs)
    assert mixed.columns == reordered_docs.columns
    assert Counter(row.doc_id for row in mixed.collect()) == expected_repeats
    assert (
        Counter(row.doc_id for row in mix_sources(reordered_docs, seed=1).collect())
        != expected_repeats
    )


def test_handles_edge_case_rows_with_explicit_weights(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "", None, "wordless"),
        (2, "left out", None, "unlisted"),
    ]
    plan = plan_mix(
        make_corpus(spark, rows), {None: 0.5, "wordless": 2.0}, budget_share=5
    )
    for row in collect_and_check_results(plan, rows, *ADDED_COLUMNS):
        assert (row.size, row.repeats) == (len(split(row.text)), 0 if row.source else 3)


def test_handles_empty_corpus(spark):
    assert not collect_and_check_results(
        plan_mix(make_corpus(spark, [])), [], *ADDED_COLUMNS
    )
