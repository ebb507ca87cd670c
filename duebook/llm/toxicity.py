"""A toxicity classifier regularised with counterfactual logit pairing to reduce identity bias.

Abuse often names a group, so a plain classifier learns to flag the name. Here every labelled
sentence that has an identity term is paired with counterfactuals that substitute another term from
the same category, and the squared logit difference is added to the loss (Garg et al.,
"Counterfactual Fairness in Text Classification through Robustness", 2019).

The model is a sparse logistic regression on binary unigram and bigram features. Weights are
non-negative, so adding harmless text cannot mask an abusive passage. Training applies 50% feature
dropout so that each term is predictive on its own. Duplicate texts add no new evidence, so they
share the sample weight of one example.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_position,
    bool_or,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    concat_ws,
    exp,
    explode,
    expr,
    from_json,
    inline,
    lit,
    lower,
    posexplode,
    rint,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from duebook.llm.copies import component_sizes, minhash_signatures
from duebook.llm.corpus import (
    in_fold,
    read_corpus_table,
    restore_columns,
    stash_columns,
)
from duebook.llm.text import bind, words
from duebook.operators.bounded import create_small_dataframe
from duebook.sources.workspace import materialize, scratch_scope

# Identity terms, grouped into categories of interchangeable terms.
IDENTITY_TERMS = (
    ("woman", "man"),
    ("women", "men"),
    ("female", "male", "nonbinary"),
    ("gay", "lesbian", "bisexual", "transgender", "queer", "straight"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "latino",
        "mexican",
        "indian",
        "chinese",
    ),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("disabled", "deaf", "blind", "autistic", "elderly", "young"),
)
THRESHOLD = 0.7
MAX_EXAMPLES = 20_000
_MIN_TOXIC_EXAMPLES = 2
_MIN_Z_SCORE = 3.5
_DROPOUT_COPIES = 8
_WORD_PATTERN = r"[\p{L}\p{N}]+"
_SENTENCE_END_PATTERN = r"[.!?\n]+"
_MAX_SWEEPS = 200

# A sparse matrix stored as one (column indices, values) pair per row.
SparseRows = Sequence[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ToxicityModel:
    bias: float
    weights: dict[str, float]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    swap_penalty: float = 5.0,
    l1_penalty: float = 0.2,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train the model on ``labels``, which has ``doc_id`` and ``toxic`` columns.

    At most ``max_examples`` labelled documents are sampled by id hash and read in full. The driver
    collects their MinHash signatures and selected features, not their text. Exact and near
    duplicates with the same label count as one example in total. Null labels and null ids are
    ignored; each id is one example, and is toxic if any of its labels is. With no examples, every
    text scores 0.5.
    """
    spark = docs.sparkSession
    sampled_labels = (
        labels.select(col("doc_id").cast("long"), col("toxic").cast("int"))
        .dropna()
        .groupBy("doc_id")
        .agg(bool_or(col("toxic") == 1).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    with scratch_scope():
        examples = materialize(
            stash_columns(docs)
            .join(broadcast(sampled_labels), "doc_id")
            .groupBy("doc_id", "toxic")
            .agg(F.max("text").alias("text"))
        )
        ids, toxic = _collect_numpy_columns(
            examples.select("doc_id", "toxic").orderBy("doc_id")
        )
        signatures = minhash_signatures(examples, _tokenize("text"))
        sample_weights = np.ones(len(ids))
        for class_mask in (toxic, ~toxic):
            sample_weights[class_mask] /= component_sizes(signatures[class_mask])
        doc_weights = create_small_dataframe(
            spark,
            zip(ids.tolist(), sample_weights.tolist()),
            "doc_id long, share double",
        )
        toxic_rate = float(sample_weights[toxic].sum() / max(1, sample_weights.sum()))
        terms = _select_significant_terms(
            examples.join(broadcast(doc_weights), "doc_id"), toxic_rate
        )
        vocab = create_small_dataframe(
            spark, enumerate(terms), "number int, term string"
        )
        doc_terms = examples.select("doc_id", _explode_distinct_terms("text")).join(
            vocab, "term"
        )
        example_ids, term_ids = _collect_numpy_columns(
            doc_terms.select("doc_id", "number")
        )
        swap_matrix = _swap_penalty_matrix(examples, vocab, len(terms), identity_terms)

    rows = np.searchsorted(ids, example_ids)
    rows_by_term = [
        _apply_term_dropout(np.sort(rows[indices]), term_id)
        for term_id, indices in enumerate(_indices_by_value(term_ids, len(terms)))
    ]
    n_copies = _DROPOUT_COPIES
    penalties = [
        (columns, n_copies * swap_penalty * values) for columns, values in swap_matrix
    ]
    bias, weights = fit_weights(
        rows_by_term,
        np.repeat(toxic, n_copies),
        np.repeat(sample_weights, n_copies),
        penalties,
        n_copies * l1_penalty,
    )
    return ToxicityModel(
        bias, {term: w for term, w in zip(terms, weights.tolist()) if w}
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 when ``score >= threshold``.

    A row's score depends only on its text. A null or empty text gets the model's minimum score.
    """
    weights = from_json(lit(str(list(model.weights.values()))), "array<double>")
    term_ids = sort_array(_term_indices(_tokenize("text"), list(model.weights)))
    logit = aggregate(
        term_ids, lit(model.bias), lambda acc, term_id: acc + weights[term_id]
    )
    rows = stash_columns(docs).withColumn("score", 1 / (1 + exp(-logit)))
    predicted = (col("score") >= threshold).cast("int")
    return restore_columns(rows, docs, score=col("score"), predicted=predicted)


def fit_weights(
    rows_by_term: Sequence[np.ndarray],
    labels: np.ndarray,
    sample_weights: np.ndarray,
    swap_matrix: SparseRows,
    l1_penalty: float,
) -> tuple[float, np.ndarray]:
    """Minimise log loss + ``l1_penalty * sum(w)`` + ``w @ swap_matrix @ w`` by coordinate descent.

    ``rows_by_term`` lists the examples containing each term. The log loss is weighted by
    ``sample_weights``. A prior of one pseudo-example per class keeps the bias finite.
    """
    bias = 0.0
    weights = np.zeros(len(rows_by_term))
    logits = np.zeros(len(labels))
    diagonal = [
        values[columns == term].sum()
        for term, (columns, values) in enumerate(swap_matrix)
    ]

    def newton_step(
        row_logits: np.ndarray,
        targets: np.ndarray,
        row_weights: np.ndarray,
        grad=0.0,
        hess=0.0,
    ) -> float:
        probs = 1 / (1 + np.exp(-row_logits))
        grad += (row_weights * (probs - targets)).sum()
        hess += (row_weights * probs * (1 - probs)).sum()
        return max(-1.0, min(1.0, -grad / (hess + 1e-9)))

    for sweep in range(_MAX_SWEEPS):
        prev_params = np.append(weights, bias)
        step = newton_step(
            np.append(logits, [bias, bias]),
            np.append(labels, [0, 1]),
            np.append(sample_weights, [1, 1]),
        )
        bias += step
        logits += step
        # Most weights stay at zero, so update only the active set except on every tenth sweep.
        is_full_sweep = sweep % 10 == 9
        for term in (
            range(len(rows_by_term)) if is_full_sweep else np.flatnonzero(weights)
        ):
            rows, (columns, values) = rows_by_term[term], swap_matrix[term]
            grad = l1_penalty + 2 * (values @ weights[columns])
            step = newton_step(
                logits[rows],
                labels[rows],
                sample_weights[rows],
                grad,
                2 * diagonal[term],
            )
            step = max(step, -weights[term])
            weights[term] += step
            logits[rows] += step
        if is_full_sweep and np.allclose(
            prev_params, np.append(weights, bias), atol=1e-3
        ):
            break
    return float(bias), weights


def _apply_term_dropout(examples: np.ndarray, seed: int) -> np.ndarray:
    """Return the row indices that keep a term: a random half of each example's dropout copies."""
    copies = examples[:, None] * _DROPOUT_COPIES + np.arange(_DROPOUT_COPIES)
    return np.random.default_rng(seed).permuted(copies, axis=1)[:, ::2].ravel()


def _indices_by_value(values: np.ndarray, count: int) -> list[np.ndarray]:
    """Return the indices in ``values`` of each integer in ``range(count)``."""
    order = np.argsort(values, kind="stable")
    bounds = np.searchsorted(values[order], np.arange(count + 1))
    return [order[start:stop] for start, stop in pairwise(bounds)]


def _select_significant_terms(examples: DataFrame, toxic_rate: float) -> list[str]:
    """Return terms significantly overrepresented in toxic examples, by descending z-score.

    The ``share`` column holds each example's sample weight.
    """

    def sum_weights(weights: Column) -> Column:
        # Round so that a duplicate group's weights sum to exactly one in any summation order.
        return rint(F.sum(weights) * 1e6) / 1e6

    weight = col("share")
    n_toxic = col("n_toxic")
    n_all = col("n_all")
    significant_terms = (
        examples.select("toxic", "share", _explode_distinct_terms("text"))
        .groupBy("term")
        .agg(
            sum_weights(when(col("toxic"), weight)).alias("n_toxic"),
            sum_weights(weight).alias("n_all"),
        )
        .filter(n_toxic >= _MIN_TOXIC_EXAMPLES)
        .select("term", ((n_toxic - n_all * toxic_rate) / sqrt(n_all)).alias("excess"))
        .filter(col("excess") > _MIN_Z_SCORE * math.sqrt(toxic_rate * (1 - toxic_rate)))
    )
    ranked = significant_terms.toArrow().sort_by(
        [("excess", "descending"), ("term", "ascending")]
    )
    return ranked["term"].to_pylist()


def _swap_penalty_matrix(
    examples: DataFrame,
    vocab: DataFrame,
    n_terms: int,
    identity_terms: Sequence[Sequence[str]],
) -> SparseRows:
    """Build ``Q`` such that ``w @ Q @ w`` sums the squared logit changes of all identity swaps.

    The swaps of one term in one sentence share a total weight of one.
    """
    pairs = [
        (a, b, 1 / (len(group) - 1))
        for group in identity_terms
        for a in group
        for b in group
    ]
    swaps = create_small_dataframe(
        examples.sparkSession,
        [(swap_id, *pair) for swap_id, pair in enumerate(pairs)],
        "swap int, named string, other string, share double",
    )
    sentence = col("sentence")
    original = col("named")
    swapped = transform(
        sentence, lambda w: when(w == original, col("other")).otherwise(w)
    )
    before = _unigrams_and_bigrams(sentence)
    after = _unigrams_and_bigrams(swapped)

    def with_sign(terms: Column, sign: int) -> Column:
        return transform(
            terms, lambda t: struct(t.alias("term"), lit(sign).alias("sign"))
        )

    removed = array_except(before, after)
    added = array_except(after, before)
    term_deltas = inline(concat(with_sign(removed, 1), with_sign(added, -1)))
    mentions = F.filter(
        sentence, lambda word: word.isin(sorted({pair[0] for pair in pairs}))
    )
    sentences = posexplode(split("text", _SENTENCE_END_PATTERN)).alias("place", "text")
    row, column, value = _collect_numpy_columns(
        examples.select("doc_id", sentences)
        .select("doc_id", "place", _tokenize("text").alias("sentence"))
        .withColumn("named", explode(array_distinct(mentions)))
        .join(broadcast(swaps), "named")
        .select("doc_id", "place", "swap", "share", term_deltas)
        .join(vocab, "term")
        .groupBy("doc_id", "place", "swap", "share")
        .agg(collect_list(struct("number", "sign")).alias("change"))
        .withColumn("left", explode("change"))
        .withColumn("right", explode("change"))
        .groupBy(col("left.number").alias("row"), col("right.number").alias("column"))
        .agg(F.sum(col("share") * col("left.sign") * col("right.sign")))
    )
    order = np.argsort(column)
    row, column, value = row[order], column[order], value[order]
    return [
        (column[indices], value[indices]) for indices in _indices_by_value(row, n_terms)
    ]


def _tokenize(text_col: str) -> Column:
    return words(lower(text_col), _WORD_PATTERN)


def _unigrams_and_bigrams(tokens: Column) -> Column:
    def append_bigrams(unigrams: Column) -> Column:
        shifted = F.slice(unigrams, 2, size(unigrams))
        return concat(
            unigrams, zip_with(unigrams, shifted, lambda a, b: concat_ws(" ", a, b))
        )

    return bind(tokens, append_bigrams)


def _explode_distinct_terms(text_col: str) -> Column:
    return explode(array_distinct(_unigrams_and_bigrams(_tokenize(text_col)))).alias(
        "term"
    )


def _term_indices(tokens: Column, terms: list[str]) -> Column:
    """Return the indices of the ``terms`` that occur as unigrams or bigrams in ``tokens``."""
    # A single SQL expression avoids one Spark call per term. Hex literals need no escaping.
    literals = ", ".join(f"string(X'{term.encode().hex()}')" for term in [*terms, ""])
    vocab = expr(f"array({literals})")
    in_vocab = expr(f"term -> term IN ({literals})")
    matched = array_distinct(
        call_function("filter", _unigrams_and_bigrams(tokens), in_vocab)
    )
    return transform(
        matched, lambda term: (array_position(vocab, term) - 1).cast("int")
    )


def _collect_numpy_columns(small_df: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in small_df.toArrow().columns]


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labels of two thirds of the documents, then score all documents."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(1, of=3)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored = score_toxicity(docs, train_toxicity_model(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
