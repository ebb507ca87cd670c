"""Language identification for documents that may mix languages.

Each language is a distribution over hashed byte n-grams, estimated from all labelled documents. A
text is split into short spans, each assumed to be in one language. Expectation-maximisation (EM)
finds the maximum-likelihood mixture proportions, and a language is added only if it improves the
likelihood by more than a penalty similar to the Bayesian information criterion (BIC).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    get,
    lit,
    size,
    when,
)

from duebook.llm.batches import (
    flatten_text_bytes,
    sliding_int_view,
    chunk_slices,
    concat_ranges,
    start_offsets,
    text_batches,
)
from duebook.llm.corpus import (
    in_fold,
    read_corpus_table,
    restore_columns,
    stash_columns,
)
from duebook.operators.bounded import collect_at_most

UNDETERMINED = "und"
# The model takes 256 KB per language, so this bounds what is collected and broadcast.
MAX_LANGUAGES = 1024
_BUCKET_BITS = 16
_MAX_NGRAM_LENGTH = 4
_SPAN_BYTES = 16
_EM_STEPS = 12
# Overlapping n-grams overstate the evidence, so span log-likelihoods are scaled down and clipped.
_EVIDENCE_SCALE = 0.25
_MAX_SPAN_EVIDENCE = 20.0
_UNIFORM_SHARE = 0.01
_CHUNK_BYTES = 1 << 18
# Lowercase ASCII letters, map other ASCII bytes to a space, and leave non-ASCII bytes unchanged.
_BYTE_NORMALIZATION_TABLE = np.array(
    [
        code if code > 127 else code | 32 if chr(code).isalpha() else 32
        for code in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram profiles: ``log_probabilities`` has a row per language and a column per bucket."""

    languages: list[str]
    log_probabilities: np.ndarray


def learn_languages(
    docs: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageProfiles:
    """Fit n-gram profiles on the rows with a non-null ``lang`` and a letter in their text."""
    rows = stash_columns(docs, lang=col("lang").cast("string")).filter(
        col("lang").isNotNull()
    )
    labels = collect_at_most(rows.select("lang").distinct(), max_languages)
    if labels is None:
        raise ValueError(f"lang has more than max_languages={max_languages} values")
    languages = sorted(label.lang for label in labels)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang_offsets = {
            lang: index << _BUCKET_BITS for index, lang in enumerate(languages)
        }
        counts = np.zeros(len(languages) << _BUCKET_BITS, np.int64)
        for batch in text_batches(batches, _CHUNK_BYTES):
            ngrams, lengths = _ngram_buckets(batch["text"])
            offsets = np.repeat(
                [lang_offsets[lang] for lang in batch["lang"].to_pylist()], lengths
            )
            for buckets in ngrams:
                np.add.at(counts, offsets + buckets, 1)
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        rows.filter(_has_letter())
        .select("lang", _padded_text().alias("text"))
        .mapInArrow(count_ngrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), 1 << _BUCKET_BITS))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    observed = np.flatnonzero(counts.any(axis=1))
    frequencies = counts[observed] / counts[observed].sum(axis=1, keepdims=True)
    smoothed = (1 - _UNIFORM_SHARE) * frequencies + _UNIFORM_SHARE / counts.shape[1]
    return LanguageProfiles(
        [languages[i] for i in observed], np.log(smoothed).astype(np.float32)
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, penalty: float = 2.0
) -> DataFrame:
    """Add ``languages``, the detected ``(lang, share)`` pairs sorted by descending share.

    ``lang_pred`` and ``score`` hold the top pair, with ties broken by language name. Each extra
    language must improve the log-likelihood by ``penalty`` times the log of the text length. Null
    texts and texts without letters get an empty array, ``und`` and 0, as do all texts if
    ``profiles`` is empty. Each row's result depends only on its own text.
    """
    languages = profiles.languages
    broadcast = docs.sparkSession.sparkContext.broadcast(profiles.log_probabilities)

    @arrow_udf("array<struct<lang: string, share: double>>")
    def predict_mixtures(texts: pa.Array) -> pa.Array:
        results = [
            _to_language_share_pairs(
                _estimate_language_shares(texts[chunk], broadcast.value, penalty),
                languages,
            )
            for chunk in chunk_slices(texts, _CHUNK_BYTES)
        ]
        return pa.concat_arrays(results)

    predictions = when(col("has_letter"), predict_mixtures("text")).otherwise(array())
    rows = stash_columns(docs).withColumns(
        {"has_letter": _has_letter(), "text": _padded_text()}
    )
    top_prediction = get("languages", 0)
    return restore_columns(
        rows.withColumn("languages", predictions),
        docs,
        languages=col("languages"),
        lang_pred=coalesce(top_prediction.lang, lit(UNDETERMINED)),
        score=coalesce(top_prediction.share, lit(0.0)),
    )


def fit_mixtures(
    likelihoods: np.ndarray, n_spans: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on a batch of texts and return their mixture proportions and log-likelihoods.

    ``likelihoods`` has shape (languages, spans), ``n_spans`` is the span count per text, and
    ``allowed`` is a (languages, texts) mask. The iteration count is fixed, so each result is
    independent of the other texts in the batch.
    """
    starts = start_offsets(n_spans)
    shares = (allowed / allowed.sum(axis=0)).astype(np.float32)
    for _ in range(_EM_STEPS):
        posteriors = likelihoods * np.repeat(shares, n_spans, axis=1)
        posteriors /= posteriors.sum(axis=0)
        shares = np.add.reduceat(posteriors, starts, axis=1) / n_spans.astype(
            np.float32
        )
        shares[shares < 1e-12] = 0
    marginals = (likelihoods * np.repeat(shares, n_spans, axis=1)).sum(axis=0)
    return shares, np.add.reduceat(np.log(marginals), starts, dtype=np.float64)


def _estimate_language_shares(
    texts: pa.Array, log_probabilities: np.ndarray, penalty: float
) -> np.ndarray:
    """Return (languages, texts) shares, selecting each text's languages by penalised likelihood."""
    best_shares = np.zeros((len(log_probabilities), len(texts)))
    if not len(best_shares):
        return best_shares
    span_scores, n_spans = _span_log_likelihoods(texts, log_probabilities)
    likelihoods = np.exp(span_scores)
    penalties = penalty * np.log(n_spans * _SPAN_BYTES)
    lang_scores = np.add.reduceat(
        span_scores, start_offsets(n_spans), axis=1, dtype=np.float64
    )
    best_scores = lang_scores.max(axis=0)
    best_shares[lang_scores.argmax(axis=0), np.arange(len(texts))] = 1

    # Add languages by descending share in the full mixture, whose likelihood is an upper bound.
    full_shares, upper_bound = fit_mixtures(
        likelihoods, n_spans, np.ones(best_shares.shape, bool)
    )
    ranks = np.argsort(np.argsort(-full_shares, axis=0, kind="stable"), axis=0)
    for n_languages in range(2, len(best_shares) + 1):
        can_improve = upper_bound - (n_languages - 1) * penalties > best_scores
        if not can_improve.any():
            break
        shares, scores = fit_mixtures(
            likelihoods.compress(np.repeat(can_improve, n_spans), axis=1),
            n_spans[can_improve],
            ranks[:, can_improve] < n_languages,
        )
        scores -= (n_languages - 1) * penalties[can_improve]
        is_better = scores > best_scores[can_improve]
        improved = np.flatnonzero(can_improve)[is_better]
        best_shares[:, improved], best_scores[improved] = (
            shares[:, is_better],
            scores[is_better],
        )
    return best_shares / best_shares.sum(axis=0)


def _span_log_likelihoods(
    texts: pa.Array, log_probabilities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-language log-likelihoods relative to each span's maximum, and spans per text."""
    ngrams, lengths = _ngram_buckets(texts)
    n_spans = -(-lengths // _SPAN_BYTES)
    starts = (
        np.repeat(start_offsets(lengths), n_spans)
        + concat_ranges(0, n_spans) * _SPAN_BYTES
    )
    span_scores = np.stack(
        [
            sum(np.add.reduceat(profile.take(buckets), starts) for buckets in ngrams)
            for profile in log_probabilities
        ]
    )
    relative_scores = (span_scores - span_scores.max(axis=0)) * _EVIDENCE_SCALE
    return np.maximum(relative_scores, -_MAX_SPAN_EVIDENCE), n_spans


def _ngram_buckets(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the 2-gram and 4-gram hash buckets at each position, and position counts per text."""
    data, offsets = flatten_text_bytes(texts)
    in_bounds = np.ones(len(data), bool)
    in_bounds[offsets[1:, None] - np.arange(1, _MAX_NGRAM_LENGTH)] = False
    fourgrams = sliding_int_view(_BYTE_NORMALIZATION_TABLE[data], "<u4")[
        in_bounds[: 1 - _MAX_NGRAM_LENGTH]
    ]
    hashed = [
        (ngram * 0x9E3779B1) >> (32 - _BUCKET_BITS)
        for ngram in (fourgrams & 0xFFFF00, fourgrams)
    ]
    return [buckets.astype(np.intp) for buckets in hashed], np.diff(
        offsets
    ) + 1 - _MAX_NGRAM_LENGTH


def _to_language_share_pairs(shares: np.ndarray, languages: list[str]) -> pa.Array:
    lang_ids, text_ids = np.nonzero(shares)
    order = np.lexsort((-shares[lang_ids, text_ids], text_ids))
    names = pa.array(languages, pa.string()).take(lang_ids[order])
    pairs = pa.StructArray.from_arrays(
        [names, shares[lang_ids, text_ids][order]], ["lang", "share"]
    )
    offsets = np.searchsorted(text_ids[order], np.arange(shares.shape[1] + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), pairs)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _padded_text() -> Column:
    return concat(lit(" "), "text", lit(" " * (_MAX_NGRAM_LENGTH - 1)))


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three quarters of the documents, then predict languages for the whole corpus."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", in_fold(2, of=4))
    predictions = identify_languages(
        docs, learn_languages(docs.filter(~col("held_out")))
    )
    n_languages = size("languages").alias("n_languages")
    return predictions.select("doc_id", "held_out", "lang_pred", "score", n_languages)
