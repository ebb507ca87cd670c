"""Document scoring with a self-attention language model trained on the corpus itself.

Training makes one pass over all tokens, split into a few stages. In each stage, every task starts
from the same weights and trains on its own partition, and Spark averages the updates. A word
unigram model built from exact counts provides a baseline score.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    log10,
    octet_length,
    pmod,
)

from duebook.llm.attention import Architecture, AttentionModel
from duebook.llm.batches import text_batches
from duebook.llm.corpus import (
    DOCUMENT_KEY,
    in_fold,
    read_corpus_table,
    restore_columns,
    stash_columns,
)
from duebook.llm.subwords import SubwordEncoder, Words, read_vocabulary
from duebook.operators.keyed import join_lookup
from duebook.sources.workspace import eager_shuffle_cleanup, materialize

# Limits on the number and byte length of words whose counts are sent to every task. Counts for
# all other words are looked up with a join.
COMMON_WORDS = 1 << 19
_COMMON_WORD_BYTES = 64
# Hash bucket range per training stage. Short early stages help tasks converge on one solution.
_TRAINING_STAGE_BOUNDS = (0, 1, 8, 32)
_CHUNK_BYTES = 1 << 23
_END_OF_TEXT = ""
_SCORE_SCHEMA = (
    "doc_id long, text_hash long, n_tokens long, n_known long, log_counts double, score double, "
    "rare_words array<string>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its subword vocabulary and unigram counts.

    ``word_counts`` has columns ``word`` and ``n``. The empty string is the end-of-text token.
    """

    vocabulary: list[bytes]
    network: AttentionModel
    word_counts: DataFrame


def train_language_model(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    architecture: Architecture = Architecture(),
    seed: int = 0,
) -> LanguageModel:
    """Train a language model on all rows, including duplicates.

    Empty input gives a uniform distribution over subwords. The weights depend on the input
    partitioning; the word counts do not.
    """
    texts = stash_columns(docs)
    vocabulary = read_vocabulary(vocabulary_path)
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "word string, n long"
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        word_counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
        )

    subword_counts = _summed(
        word_counts, partial(_count_subwords, vocabulary), len(vocabulary) + 1
    )
    network = AttentionModel.untrained(
        architecture, [*vocabulary, b""], subword_counts, seed
    )
    for low, high in pairwise(_TRAINING_STAGE_BOUNDS):
        stage_df = texts.filter(
            pmod("text_hash", lit(_TRAINING_STAGE_BOUNDS[-1])).between(low, high - 1)
        )
        train_fn = partial(_train_partition, vocabulary, network, seed)
        delta_sums = _summed(stage_df.select("text"), train_fn, network.state.size + 1)
        mean_delta = delta_sums[:-1].reshape(network.state.shape) / max(
            1.0, delta_sums[-1]
        )
        network = replace(
            network, state=(network.state + mean_delta).astype(np.float32)
        )
    return LanguageModel(vocabulary, network, word_counts)


def score_documents(
    docs: DataFrame, model: LanguageModel, common_words: int = COMMON_WORDS
) -> DataFrame:
    """Add ``score``, the network's log10 probability of each text, including the end-of-text token.

    Text is split on whitespace and ASCII-lowercased. ``n_tokens`` counts the words plus the
    end-of-text token, ``n_known`` counts those seen in training, and ``train_tokens`` is the total
    number of training tokens. ``base_score`` is the unigram log10 probability with add-0.5
    smoothing. Null or empty text has only the end-of-text token. A row's score depends only on its
    text.
    """
    counts = model.word_counts
    train_tokens, n_distinct = counts.agg(
        coalesce(F.sum("n"), lit(0)), count("*")
    ).first()
    score_fn = partial(
        _score_batches,
        model.vocabulary,
        model.network,
        _most_frequent_words(counts, common_words),
    )
    texts = stash_columns(docs).select(*DOCUMENT_KEY, "text")
    scored = materialize(
        texts.mapInArrow(score_fn, _SCORE_SCHEMA).dropDuplicates(DOCUMENT_KEY)
    )

    rare_words = scored.select(*DOCUMENT_KEY, explode("rare_words").alias("word"))
    rare_word_stats = join_lookup(rare_words, counts, ["word"]).select(
        *DOCUMENT_KEY,
        col("n").isNotNull().cast("long").alias("n_known"),
        log10(coalesce("n", lit(0)) + 0.5).alias("log_counts"),
    )
    sum_columns = ("n_tokens", "n_known", "log_counts", "score")
    totals = materialize(
        scored.unionByName(rare_word_stats, allowMissingColumns=True)
        .groupBy(*DOCUMENT_KEY)
        .agg(*(F.sum(name).alias(name) for name in sum_columns)),
        superseding=[scored],
    )
    log_normalizer = math.log10(train_tokens + 0.5 * (n_distinct + 1))
    return restore_columns(
        join_lookup(stash_columns(docs), totals, DOCUMENT_KEY),
        docs,
        n_tokens=col("n_tokens"),
        n_known=col("n_known"),
        train_tokens=lit(train_tokens).cast("long"),
        base_score=col("log_counts") - col("n_tokens") * log_normalizer,
        score=col("score"),
    )


def _summed(
    df: DataFrame, partition_fn: Callable[..., np.ndarray], size: int
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition's batches and sum the resulting vectors in Spark."""

    def emit_nonzero_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = partition_fn(batches)
        yield pa.record_batch(
            {"index": np.flatnonzero(vector), "value": vector[vector != 0]}
        )

    sums = (
        df.mapInArrow(emit_nonzero_entries, "index long, value double")
        .groupBy("index")
        .sum("value")
    )
    indices, values = (column.to_numpy() for column in sums.toArrow().columns)
    return np.bincount(indices, values, size)


def _most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Collect the counts of the most frequent short words and the end-of-text token.

    The frequency cutoff is the lowest power of two that selects at most ``limit`` words.
    """
    short_words = counts.filter(octet_length("word") <= _COMMON_WORD_BYTES)
    bit_length = length(F.bin("n"))
    cutoff_bits = 0
    for n_bits, n_words in sorted(
        short_words.groupBy(bit_length).count().collect(), reverse=True
    ):
        limit -= n_words
        if limit < 0:
            cutoff_bits = n_bits
            break
    return (
        short_words.filter((bit_length > cutoff_bits) | (col("word") == _END_OF_TEXT))
        .toArrow()
        .combine_chunks()
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches, _CHUNK_BYTES):
        words = Words.of(batch["text"])
        distinct_words = pa.concat_arrays(
            [words.distinct, pa.array([_END_OF_TEXT], words.distinct.type)]
        )
        counts = np.append(np.bincount(words.numbers), len(batch))
        yield pa.record_batch({"word": distinct_words, "n": counts})


def _count_subwords(
    vocabulary: list[bytes], batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    encoder = SubwordEncoder(vocabulary)
    totals = np.zeros(len(vocabulary) + 1)
    for batch in batches:
        is_end = pc.equal(batch["word"], _END_OF_TEXT)
        words = batch.filter(pc.invert(is_end))
        token_ids, lengths = encoder.encode_words(words["word"])
        totals += np.bincount(
            token_ids, np.repeat(words["n"].to_numpy(), lengths), len(totals)
        )
        totals[encoder.end] += batch["n"].filter(is_end).to_numpy().sum()
    return totals


def _train_partition(
    vocabulary: list[bytes],
    network: AttentionModel,
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> np.ndarray:
    """Train on one partition and return the token-weighted state delta, then the token count."""
    encoder = SubwordEncoder(vocabulary)
    rng = np.random.default_rng(seed)
    local_network = replace(network, state=network.state.copy())
    n_tokens = 0
    for batch in text_batches(batches, _CHUNK_BYTES):
        token_ids, lengths = encoder.encode_texts(Words.of(batch["text"]))
        local_network.learn(token_ids, lengths, rng)
        n_tokens += len(token_ids)
    return np.append(local_network.state - network.state, 1.0) * n_tokens


def _score_batches(
    vocabulary: list[bytes],
    network: AttentionModel,
    common: pa.Table,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = SubwordEncoder(vocabulary)
    log_counts = np.append(np.log10(common["n"].to_numpy() + 0.5), 0.0)
    end_count = (
        common["n"].filter(pc.equal(common["word"], _END_OF_TEXT)).to_numpy().sum()
    )
    for batch in text_batches(batches, _CHUNK_BYTES):
        words = Words.of(batch["text"])
        common_indices = (
            pc.index_in(words.distinct, common["word"])
            .fill_null(len(common))
            .to_numpy()
        )
        is_rare = common_indices == len(common)
        n_rare = words.total_per_text(is_rare)
        rare_words = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(n_rare)).astype(np.int32),
            words.distinct.take(words.numbers[is_rare.take(words.numbers)]),
        )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in DOCUMENT_KEY},
                "n_tokens": words.per_text + 1,
                "n_known": words.per_text - n_rare + (end_count > 0),
                "log_counts": words.total_per_text(log_counts[common_indices])
                + math.log10(end_count + 0.5),
                "score": network.score(*encoder.encode_texts(words)) / math.log(10),
                "rare_words": rare_words,
            }
        )


def run_lm_scoring(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Train a language model on 80% of the documents and score all of them."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", in_fold(1, of=5))
    model = train_language_model(docs.filter(~col("held_out")), vocabulary_path)
    return score_documents(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
