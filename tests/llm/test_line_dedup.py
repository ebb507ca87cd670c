from collections import Counter

import numpy as np
import pytest

from duebook.llm.line_dedup import (
    build_line_index,
    hash_lines,
    probe_line_index,
    remove_common_lines,
    run_line_dedup,
)
from duebook.llm.perfect_hash import PerfectHash
from duebook.operators import sieve
from duebook.sql_text import load_sql
from tests.llm.support import (
    make_corpus,
    lower,
    make_edge_case_rows,
    generate_text,
    collect_and_check_results,
)
from tests.support import assert_matches_sql, capture_job_metrics, override_spark_conf

ADDED_COLUMNS = ("n_lines", "n_dropped", "kept_text")
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize("count", [0, 1, 63, 20_000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.random.default_rng(count).integers(
        2**64, size=(count, 2), dtype=np.uint64
    )
    keys[: count // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert perfect_hash.bits.nbytes * 8 <= 3.6 * count + 256


def test_removes_common_lines_by_document_frequency(spark):
    variants = ["Accept cookies", "  accept COOKIES\r", "\taccept cookies"]
    rows = [
        (n, f"{variants[n % 3]}\n\n{generate_text(n, 5)}\nline {n % 20}\n")
        for n in range(50)
    ]
    rows += [(60, "É\n" * 500), (61, "é"), (62, "É"), (63, "accept cookies\n" * 20_000)]
    rows += [(64, "twice"), (64, "twice"), (65, "twice"), *make_edge_case_rows()]

    def normalize(line):
        return lower(line.strip(" \t\n\v\f\r"))

    doc_counts = Counter(
        k
        for _, text in set(rows)
        for k in set(map(normalize, (text or "").split("\n")))
    )
    for row in collect_and_check_results(
        remove_common_lines(make_corpus(spark, rows), min_documents=3),
        rows,
        *ADDED_COLUMNS,
    ):
        lines = (row.text or "").split("\n")
        expected_lines = [
            line
            for line in lines
            if not normalize(line) or doc_counts[normalize(line)] < 3
        ]
        assert row[-3:] == (
            len(lines),
            len(lines) - len(expected_lines),
            "\n".join(expected_lines),
        )


def make_pages(spark, num_pages, with_footer):
    """Generate pages of 20 unique lines, adding a shared footer to the first ``with_footer`` pages."""
    unique_lines_expr = (
        "transform(sequence(1, 20), line -> sha2(concat(id, '/', line), 256))"
    )
    text_expr = f"concat_ws('\\n', {unique_lines_expr}, if(id < {with_footer}, 'Back to top', null)) AS text"
    return spark.range(num_pages).selectExpr("id AS doc_id", text_expr)


def test_unchanged_documents_are_not_shuffled(spark):
    with override_spark_conf(spark, NO_BROADCASTS):
        cleaned = remove_common_lines(make_pages(spark, 1000, with_footer=100))
        with capture_job_metrics(spark) as metrics:
            assert Counter(row.n_dropped for row in cleaned.collect()) == {
                0: 900,
                1: 100,
            }
    assert metrics.rows_shuffled < 300


def test_skips_prefilter_when_nearly_all_documents_change(spark):
    cleaned = remove_common_lines(make_pages(spark, 1000, with_footer=950))
    with capture_job_metrics(spark) as metrics:
        assert Counter(row.n_dropped for row in cleaned.collect()) == {0: 50, 1: 950}
    assert metrics.rows_read <= 1000 + 950


def test_rare_lines_are_shuffled_only_to_build_the_index(spark):
    docs = make_pages(spark, 1000, with_footer=100)
    with capture_job_metrics(spark) as index_metrics:
        build_line_index(hash_lines(docs), 16).collect()
    with capture_job_metrics(spark) as dedup_metrics:
        remove_common_lines(docs)
    assert dedup_metrics.rows_shuffled - index_metrics.rows_shuffled < 2000


@pytest.mark.parametrize(
    "min_documents, dropped", [(1, 610), (10, 10), (11, 0), (1000, 0)]
)
def test_min_documents_threshold_is_inclusive(spark, min_documents, dropped):
    cleaned = remove_common_lines(make_pages(spark, 30, with_footer=10), min_documents)
    assert sum(row.n_dropped for row in cleaned.collect()) == dropped


@pytest.mark.parametrize("sieve_words", [sieve.MAX_WORDS, 1])
def test_preserves_edge_case_rows_regardless_of_prefilter_saturation(
    spark, monkeypatch, sieve_words
):
    monkeypatch.setattr(sieve, "MAX_WORDS", sieve_words)
    affected_rows = [(n, f"{generate_text(n, 5)}\nmenu") for n in range(40)]
    affected_rows += [
        affected_rows[0],
        (1, "same id\nmenu"),
        (None, "no id\nmenu"),
        (9007, "twin\nmenu"),
    ]
    unaffected_rows = [(n, f"only {n}") for n in range(200)] + make_edge_case_rows(
        long_words=300
    )
    rows = affected_rows + unaffected_rows
    with override_spark_conf(spark, NO_BROADCASTS):
        for row in collect_and_check_results(
            remove_common_lines(make_corpus(spark, rows)), rows, *ADDED_COLUMNS
        ):
            lines = (row.text or "").split("\n")
            expected_lines = [line for line in lines if line != "menu"]
            assert row[-3:] == (
                len(lines),
                len(lines) - len(expected_lines),
                "\n".join(expected_lines),
            )


def test_probing_with_another_corpus_returns_zero_for_unindexed_lines(spark):
    indexed_docs = make_corpus(
        spark, [(n, f"everywhere\nonly {n}") for n in range(300)]
    )
    probe_docs = make_corpus(
        spark, [(1, "\n".join(["everywhere", "only 5", *map(str, range(500))]))]
    )
    doc_counts = probe_line_index(
        build_line_index(hash_lines(indexed_docs), 2), 2, hash_lines(probe_docs), 100
    )
    assert [row.documents for row in doc_counts.orderBy("line").collect()] == [
        300,
        1,
    ] + [0] * 500


@pytest.mark.parametrize("lanes", [2, 9, 10])
def test_hot_shard_is_replicated_to_every_salt_bucket(spark, lanes):
    lines = hash_lines(make_corpus(spark, [(n, "everywhere") for n in range(360)]))
    doc_counts = probe_line_index(build_line_index(lines, 2), 2, lines, 360 // lanes)
    assert [row.documents for row in doc_counts.collect()] == [360] * 360


def test_handles_empty_corpus(spark):
    assert not collect_and_check_results(
        remove_common_lines(make_corpus(spark, [])), [], *ADDED_COLUMNS
    )


def test_job_matches_reference_sql(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    assert_matches_sql(
        run_line_dedup(spark, data_dir), data_dir, load_sql("line_dedup")
    )
