import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from duebook.llm.corpus import read_corpus_table
from duebook.llm.language_id import (
    fit_mixtures,
    identify_languages,
    learn_languages,
    run_language_id,
)
from tests.llm.support import (
    SYLLABLES,
    make_corpus,
    make_edge_case_rows,
    generate_text,
    collect_and_check_results,
)

ADDED_COLUMNS = ("languages", "lang_pred", "score")


@pytest.fixture(scope="module")
def profiles(spark):
    labelled_rows = [
        (n, generate_text(n, 200, lang), lang) for lang in SYLLABLES for n in range(5)
    ]
    return learn_languages(
        make_corpus(spark, [*labelled_rows, (6, "123", "dd"), *make_edge_case_rows()])
    )


def test_em_finds_maximum_likelihood_mixture_weights():
    likelihoods = np.array([[1, 1, 1, 0.05], [0.05, 0.05, 0.05, 1]], np.float32)
    weights, log_likelihood = fit_mixtures(
        likelihoods, np.array([4]), np.ones((2, 1), bool)
    )
    grid = np.linspace(0, 1, 1001)
    grid_scores = np.log(
        np.outer(grid, likelihoods[0]) + np.outer(1 - grid, likelihoods[1])
    ).sum(axis=1)
    assert (weights[0, 0], log_likelihood[0]) == pytest.approx(
        (grid[grid_scores.argmax()], grid_scores.max()), abs=2e-3
    )


def test_estimates_language_proportions_and_ignores_single_foreign_word(
    spark, profiles
):
    segments = {
        "aa": generate_text(20, 300, "aa"),
        "bb": generate_text(21, 150, "bb"),
        "cc": generate_text(22, 50, "cc"),
    }
    rows = [
        (1, " ".join(segments.values())),
        (2, f"{segments['aa']} zu"),
        (3, generate_text(23, 3, "cc")),
    ]
    predictions = identify_languages(make_corpus(spark, rows), profiles).collect()
    actual = {row.doc_id: dict(row.languages) for row in predictions}
    expected = {
        lang: len(segment.encode()) / len(rows[0][1].encode())
        for lang, segment in segments.items()
    }
    assert list(actual[1]) == ["aa", "bb", "cc"] and actual[1] == pytest.approx(
        expected, abs=0.02
    )
    assert (actual[2], actual[3]) == ({"aa": 1.0}, {"cc": 1.0})


def test_handles_edge_case_rows(spark, profiles):
    assert profiles.languages == ["aa", "bb", "cc"]
    rows = [*make_edge_case_rows(100_000), (1, "12 + 3 …")]
    for row in collect_and_check_results(
        identify_languages(make_corpus(spark, rows), profiles), rows, *ADDED_COLUMNS
    ):
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in profiles.languages and 0 < row.score <= 1
        else:
            assert row[-3:] == ([], "und", 0)


def test_training_and_prediction_handle_empty_corpus(spark):
    empty_profiles = learn_languages(make_corpus(spark, []))
    assert not collect_and_check_results(
        identify_languages(make_corpus(spark, []), empty_profiles), [], *ADDED_COLUMNS
    )
    assert (
        identify_languages(make_corpus(spark, [(1, "words")]), empty_profiles)
        .first()
        .lang_pred
        == "und"
    )


def test_held_out_accuracy(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    predictions = run_language_id(spark, data_dir).join(
        read_corpus_table(spark, data_dir), "doc_id"
    )
    is_correct = (col("lang") == col("lang_pred")).cast("int")
    assert predictions.filter("held_out").agg(avg(is_correct)).first()[0] > 0.98
