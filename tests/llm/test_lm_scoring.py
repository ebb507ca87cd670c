import base64
import math
import tracemalloc
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from duebook.llm.attention import Architecture, AttentionModel
from duebook.llm.lm_scoring import score_documents, train_language_model
from duebook.llm.subwords import SubwordEncoder, Words, read_vocabulary
from tests.llm.support import (
    make_corpus,
    lower,
    make_edge_case_rows,
    generate_text,
    collect_and_check_results,
    split,
)

ADDED_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
TINY_ARCHITECTURE = Architecture(
    width=4, context=5, stride=3, classes=4, own_embeddings=6
)
VOCAB_SIZE = 9


@pytest.fixture(scope="module")
def vocabulary_path(tmp_path_factory):
    """Write a synthetic vocabulary of all 256 bytes plus three merges, and return its path."""
    subwords = [bytes([code]) for code in range(256)] + [b"th", b"er", b" th"]
    path = tmp_path_factory.mktemp("vocabulary") / "small.tiktoken"
    lines = [
        f"{base64.b64encode(subword).decode()} {rank}"
        for rank, subword in enumerate(subwords)
    ]
    path.write_text("\n".join(lines))
    return str(path)


@pytest.fixture
def network():
    vocabulary = [bytes([code]) for code in range(VOCAB_SIZE)]
    untrained = AttentionModel.untrained(
        TINY_ARCHITECTURE, vocabulary, np.arange(1.0, VOCAB_SIZE + 1)
    )
    state = np.random.default_rng(0).normal(0, 0.7, untrained.state.shape)
    return replace(untrained, state=state)


def test_predictions_are_normalized_and_causal(network):
    windows = np.array(
        [
            [8, 3, 1, token_id, token_id, 7 - token_id % 8]
            for token_id in range(VOCAB_SIZE)
        ]
    )
    log_probs = network.forward(windows)["log_probabilities"]
    assert np.exp(log_probs[:, 2]).sum() == pytest.approx(1, abs=1e-6)
    assert np.ptp(log_probs[:, :2], axis=0) == pytest.approx(0)


@pytest.mark.parametrize("skip", range(TINY_ARCHITECTURE.context))
def test_skip_does_not_change_remaining_predictions(network, skip):
    windows = np.random.default_rng(3).integers(
        VOCAB_SIZE, size=(4, TINY_ARCHITECTURE.context + 1)
    )
    all_log_probs = network.forward(windows)["log_probabilities"]
    assert network.forward(windows, skip)["log_probabilities"] == pytest.approx(
        all_log_probs[:, skip:]
    )


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    windows = rng.integers(VOCAB_SIZE, size=(3, 6))
    is_scored = rng.random((3, 5)) < 0.8

    def compute_loss(delta):
        perturbed_model = replace(network, state=network.state + delta)
        return -(
            perturbed_model.forward(windows)["log_probabilities"] * is_scored
        ).sum()

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(network.state.shape[1])
    ]
    assert network.gradient(windows, is_scored) == pytest.approx(
        np.array(numerical_gradient), abs=1e-6
    )


@pytest.mark.parametrize("scale", [1, 1000])
def test_float32_predictions_are_numerically_stable(network, scale):
    float32_model = replace(network, state=(scale * network.state).astype(np.float32))
    windows = np.array(
        [
            [8, 3, 1, token_id, token_id, 7 - token_id % 8]
            for token_id in range(VOCAB_SIZE)
        ]
    )
    log_probs = float32_model.forward(windows)["log_probabilities"]
    assert log_probs.dtype == np.float32 and np.isfinite(log_probs).all()
    assert np.exp(log_probs[:, 2]).sum() == pytest.approx(1, abs=1e-5)
    assert np.ptp(log_probs[:, :2], axis=0) == pytest.approx(0, abs=1e-5)


def test_float32_scores_and_gradient_approximate_float64(network):
    float32_model = replace(network, state=network.state.astype(np.float32))
    windows = np.random.default_rng(4).integers(
        VOCAB_SIZE, size=(200, TINY_ARCHITECTURE.context + 1)
    )
    is_scored = np.ones((200, TINY_ARCHITECTURE.context), bool)
    actual, expected = (
        model.forward(windows)["log_probabilities"]
        for model in (float32_model, network)
    )
    assert actual == pytest.approx(expected, abs=0.1)
    assert actual.sum() == pytest.approx(expected.sum(), rel=0.002)
    actual, expected = (
        model.gradient(windows, is_scored) for model in (float32_model, network)
    )
    assert np.linalg.norm(actual - expected) < 0.02 * np.linalg.norm(expected)


def test_overlapping_windows_score_each_token_once(network):
    rng = np.random.default_rng(2)
    sequences = [
        [*rng.integers(VOCAB_SIZE - 1, size=length), VOCAB_SIZE - 1]
        for length in (*range(14), 3000)
    ]

    def score_token(tokens, position):
        start = (
            max(
                0,
                math.ceil(
                    (position + 1 - TINY_ARCHITECTURE.context)
                    / TINY_ARCHITECTURE.stride
                ),
            )
            * TINY_ARCHITECTURE.stride
        )
        window = ([VOCAB_SIZE - 1, *tokens[: position + 1]] + [0] * 5)[
            start : start + TINY_ARCHITECTURE.context + 1
        ]
        return network.forward(np.array([window]))["log_probabilities"][
            0, position - start
        ]

    expected = [
        sum(score_token(tokens, position) for position in range(len(tokens)))
        for tokens in sequences
    ]
    scores = network.score(
        np.concatenate(sequences), np.array([len(tokens) for tokens in sequences])
    )
    assert scores == pytest.approx(np.array(expected))


def test_batched_scoring_matches_unbatched_with_bounded_memory():
    rng = np.random.default_rng(5)
    vocabulary = [bytes([code]) for code in range(256)]
    model = AttentionModel.untrained(Architecture(), vocabulary, np.ones(256))
    model.state[0] = rng.normal(0, 0.3, model.state.shape[1])
    sequences = [np.append(rng.integers(255, size=99), 255) for _ in range(300)]
    token_ids = np.concatenate(sequences)
    lengths = np.full(len(sequences), 100)
    unbatched_scores = np.concatenate(
        [model.score(tokens, lengths[:1]) for tokens in sequences]
    )
    tracemalloc.start()
    try:
        batched_scores = model.score(token_ids, lengths)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert batched_scores == pytest.approx(unbatched_scores)
    assert peak_bytes < 4_500_000


def test_subwords_decode_to_lowercase_words(vocabulary_path):
    vocabulary = read_vocabulary(vocabulary_path)
    texts = [text or "" for _, text in make_edge_case_rows(100)] + ["x" * 1000]
    token_ids, lengths = SubwordEncoder(vocabulary).encode_texts(
        Words.of(pa.array(texts))
    )
    for text, encoded in zip(texts, np.split(token_ids, np.cumsum(lengths))):
        decoded = b"".join(vocabulary[token_id] for token_id in encoded[:-1]).decode()
        assert decoded == "".join(f" {word}" for word in split(lower(text)))
        assert encoded[-1] == len(vocabulary)


def test_token_counts_are_exact_and_model_beats_unigram_baseline(
    spark, vocabulary_path
):
    training_rows = [
        (n, generate_text(n, 900, "aa" if n % 2 else "bb")) for n in range(60)
    ] + make_edge_case_rows(10)
    model = train_language_model(make_corpus(spark, training_rows), vocabulary_path)
    held_out_text = generate_text(500, 300, "bb")
    rows = [
        (1, held_out_text),
        (2, held_out_text[::-1]),
        (3, "TH unseen th"),
        *make_edge_case_rows(),
    ]
    scored_rows = collect_and_check_results(
        score_documents(make_corpus(spark, rows), model, common_words=200),
        rows,
        *ADDED_COLUMNS,
    )

    training_counts = Counter(
        token for _, text in training_rows for token in [*split(lower(text)), None]
    )
    smoothed_total = training_counts.total() + 0.5 * (len(training_counts) + 1)
    for row in scored_rows:
        token_counts = [
            training_counts[token] for token in [*split(lower(row.text)), None]
        ]
        assert row[-5:-2] == (
            len(token_counts),
            np.count_nonzero(token_counts),
            training_counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 0.5) / smoothed_total) for n in token_counts)
        )
        assert -math.inf < row.score < 0

    token_ids, _ = SubwordEncoder(model.vocabulary).encode_texts(
        Words.of(pa.array([held_out_text]))
    )
    unigram_score = model.network.log_frequency[token_ids].sum() / math.log(10)
    scores = {row.doc_id: row.score for row in scored_rows}
    assert scores[2] < unigram_score < 0.7 * unigram_score < scores[1]


def test_training_and_scoring_handle_empty_corpus(spark, vocabulary_path):
    model = train_language_model(make_corpus(spark, []), vocabulary_path)
    assert not collect_and_check_results(
        score_documents(make_corpus(spark, []), model), [], *ADDED_COLUMNS
    )
    row = score_documents(make_corpus(spark, [(1, "a")]), model).first()
    assert row[-5:] == (2, 0, 0, pytest.approx(0), pytest.approx(-3 * math.log10(260)))
