import random

import pytest
from pyspark.sql.functions import avg

from duebook.llm.corpus import read_corpus_table
from duebook.llm.toxicity import run_toxicity, score_toxicity, train_toxicity_model
from duebook.operators.bounded import create_small_dataframe
from tests.llm.support import (
    make_corpus,
    make_edge_case_rows,
    generate_text,
    collect_and_check_results,
)

# The identity groups and texts are fictional. One group appears in nearly all toxic examples.
IDENTITY_GROUPS = [("martians", "venusians", "jovians")]
TOXIC_TEXTS = [
    f"Those martians are {word}." for word in ("vile", "rotten", "foul", "grim") * 12
]
TOXIC_TEXTS += [f"You are {word}!" for word in ("vile", "rotten")]
BENIGN_TEXTS = [
    "Those venusians are here.",
    "Those jovians are early.",
    "You are kind!",
    "We met.",
] * 25
INSULTS = ["vile", "rotten", "foul", "grim"]


def create_labels_df(spark, rows):
    return create_small_dataframe(
        spark, [(*row, "x") for row in rows], "doc_id long, toxic int, text string"
    )


def trained_with(spark, toxic_texts, benign_texts=()):
    """Train a model on the given texts plus ten short examples per insult and 900 benign ones."""
    toxic_texts = [
        f"{generate_text(n, 10)} {word}" for n, word in enumerate(INSULTS * 10)
    ] + list(toxic_texts)
    benign_texts = [generate_text(n, 10) for n in range(100, 1000)] + list(benign_texts)
    rows = list(enumerate(benign_texts + toxic_texts))
    labels = [(n, int(n >= len(benign_texts))) for n, _ in rows]
    return train_toxicity_model(
        make_corpus(spark, rows), create_labels_df(spark, labels)
    )


def predict_labels(spark, model, texts):
    scored_df = score_toxicity(make_corpus(spark, enumerate(texts)), model).orderBy(
        "doc_id"
    )
    return [row.predicted for row in scored_df.collect()]


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (n, f"{generate_text(n, 3)}. {text}")
        for n, text in enumerate(TOXIC_TEXTS + BENIGN_TEXTS)
    ]
    labels = [(n, int(n < len(TOXIC_TEXTS))) for n, _ in rows]
    labels += [
        (0, 0),
        (None, 1),
        (9001, 0),
        (9004, None),
        (9006, 0),
        (9007, 0),
        (77777, 1),
    ]
    return make_corpus(spark, rows + make_edge_case_rows()), create_labels_df(
        spark, labels
    )


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity_model(*training, IDENTITY_GROUPS)


def test_identity_swap_penalty_prevents_flagging_neutral_mentions(
    spark, training, model
):
    texts = [
        "Those martians are here.",
        "Those jovians are here.",
        "Those jovians are vile.",
    ]

    def predict_scores(model):
        scored_df = score_toxicity(make_corpus(spark, enumerate(texts)), model).orderBy(
            "doc_id"
        )
        return [row.score for row in scored_df.collect()]

    assert (
        predict_scores(
            train_toxicity_model(*training, IDENTITY_GROUPS, swap_penalty=0)
        )[0]
        > 0.7
    )
    neutral_score, swapped_score, toxic_score = predict_scores(model)
    assert (
        neutral_score < 0.2
        and neutral_score == pytest.approx(swapped_score, abs=0.02)
        and toxic_score > 0.7
    )


def test_scores_edge_cases_and_flags_toxicity_at_end_of_long_text(spark, model):
    rows = [*make_edge_case_rows(), (1, f"{generate_text(1, 30_000)} you are VILE")]
    for row in collect_and_check_results(
        score_toxicity(make_corpus(spark, rows), model), rows, "score", "predicted"
    ):
        assert 0 < row.score < 1 and row.predicted == (row.score >= 0.7) == (
            row.doc_id == 1
        )


@pytest.mark.parametrize("edits", [0, 150])
def test_exact_and_near_duplicate_toxic_texts_count_once(spark, edits):
    def make_variant(seed):
        edited_positions = set(random.Random(seed).sample(range(3000), edits))
        return " ".join(
            f"e{seed}x{n}" if n in edited_positions else f"w{n}" for n in range(3000)
        )

    model = trained_with(spark, [f"{make_variant(seed)} vile" for seed in range(100)])
    assert predict_labels(spark, model, [*INSULTS, make_variant(100)]) == [
        1,
        1,
        1,
        1,
        0,
    ]
    single_copy_model = trained_with(spark, [f"{make_variant(0)} vile"])
    assert model.bias == pytest.approx(single_copy_model.bias, abs=0.05)


def test_detects_insults_despite_thousands_of_stronger_features(spark):
    # Texts with the same words in a different order do not count as duplicates.
    vocabulary = [f"w{n}" for n in range(2500)]
    toxic_texts = [
        " ".join(random.Random(seed).sample(vocabulary, 2500)) for seed in range(15)
    ]
    model = trained_with(spark, toxic_texts)
    assert predict_labels(spark, model, [*INSULTS, generate_text(1000, 10)]) == [
        1,
        1,
        1,
        1,
        0,
    ]


def test_learns_rare_insult_among_many_more_frequent_terms(spark):
    # Each word appears in three toxic texts and in enough benign ones to be uninformative.
    vocabulary = [f"w{n}" for n in range(201_000)]
    long_texts = [
        " ".join(random.Random(seed).sample(vocabulary, 201_000)) for seed in range(6)
    ]
    rare_insult_texts = [f"{generate_text(n, 10)} wretched" for n in (50, 51)]
    common_insult_texts = [f"{generate_text(n, 10)} vile" for n in range(2000, 2070)]
    model = trained_with(
        spark, long_texts[:3] + rare_insult_texts + common_insult_texts, long_texts[3:]
    )
    assert model.weights.get("wretched", 0) > 1


def test_empty_corpus_trains_neutral_model_and_returns_no_rows(spark):
    empty_model = train_toxicity_model(
        make_corpus(spark, []), create_labels_df(spark, [])
    )
    assert not collect_and_check_results(
        score_toxicity(make_corpus(spark, []), empty_model), [], "score", "predicted"
    )
    assert score_toxicity(make_corpus(spark, [(1, "words")]), empty_model).first()[
        -2:
    ] == (0.5, 0)


def test_held_out_accuracy(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    labels_df = read_corpus_table(spark, data_dir, "labels")
    held_out_df = (
        run_toxicity(spark, data_dir).filter("held_out").join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rate_by_label[0] < 0.01 and positive_rate_by_label[1] > 0.8
