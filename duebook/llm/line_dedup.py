"""Remove boilerplate lines using a sharded minimal perfect hash index.

Each shard of the index holds a perfect hash of its distinct line hashes and two arrays in slot
order: 32-bit fingerprints and document counts. Neither lines nor their hashes are stored, so a line
costs six to nine bytes. The index grows with the corpus, so it is never collected: probes are
shuffled to the shards, and only the line numbers to drop are joined back to the documents.
Most lines are rare, and a Bloom filter of common fingerprints excludes them before that shuffle.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_except,
    array_join,
    btrim,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from duebook.llm.corpus import (
    DOCUMENT_KEY,
    read_corpus_table,
    restore_columns,
    stash_columns,
)
from duebook.llm.perfect_hash import PerfectHash
from duebook.llm.text import WHITE_SPACE, ascii_lower, bind
from duebook.operators.keyed import join_lookup, union_by_name
from duebook.operators.sieve import MAX_WORDS, BloomFilter
from duebook.session import get_shuffle_partitions
from duebook.sources.workspace import materialize

LINES_PER_SHARD = 1_000_000
_SHARDS_PER_PARTITION = 2
# A shuffle writes, transfers and reads each text, so a second scan pays off if a third skip it.
_MAX_PREFILTER_SHARE = 2 / 3
# At this many keys, the Bloom filter's false positive rate is about 50%.
_MAX_PREFILTER_KEYS = 32 * MAX_WORDS
_INDEX_SCHEMA = "shard long, level_sizes array<long>, bits binary, fingerprints binary, counts binary"


def remove_common_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Drop every line whose key occurs in at least ``min_documents`` documents.

    A line's key is the line with whitespace trimmed and ASCII letters lowercased. Keys shorter
    than ``min_length`` code points are never dropped. Adds ``n_lines``, ``n_dropped`` and
    ``kept_text``. A null or empty text is one empty line, and duplicate rows count as one document.
    """
    lines = materialize(hash_lines(docs, min_length))
    approx_documents = approx_count_distinct(xxhash64(*DOCUMENT_KEY))
    line_count, document_count = lines.agg(count("*"), approx_documents).first()
    n_shards = max(
        math.ceil(line_count / LINES_PER_SHARD),
        _SHARDS_PER_PARTITION * get_shuffle_partitions(docs.sparkSession),
    )
    index = materialize(build_line_index(lines, n_shards))
    bloom = BloomFilter(_common_fingerprints(index, min_documents))
    probes = materialize(bloom.candidates(lines), superseding=[lines, bloom.words])
    doc_frequencies = probe_line_index(
        index, n_shards, probes, 2 * probes.count() // n_shards + 1
    )
    lines_to_drop = materialize(
        doc_frequencies.filter(col("documents") >= min_documents)
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set("line").alias("doomed")),
        superseding=[index, probes],
    )

    drop_indices = coalesce("doomed", array().cast("array<int>"))
    text_lines = split("text", "\n")

    def rebuild_text(all_lines):
        keep_indices = array_except(sequence(lit(0), size(all_lines) - 1), drop_indices)
        return array_join(transform(keep_indices, lambda i: all_lines[i]), "\n")

    return restore_columns(
        _with_lines_to_drop(stash_columns(docs), lines_to_drop, document_count),
        docs,
        n_lines=size(text_lines).cast("long"),
        n_dropped=size(drop_indices).cast("long"),
        kept_text=when(col("doomed").isNull(), col("text")).otherwise(
            bind(text_lines, rebuild_text)
        ),
    )


def _with_lines_to_drop(
    rows: DataFrame, lines_to_drop: DataFrame, document_count: int
) -> DataFrame:
    """Join the line numbers to drop. When worthwhile, unaffected rows bypass the shuffle."""
    if lines_to_drop.count() > min(
        _MAX_PREFILTER_SHARE * document_count, _MAX_PREFILTER_KEYS
    ):
        return join_lookup(rows, lines_to_drop, DOCUMENT_KEY)
    bloom = BloomFilter(lines_to_drop.select("text_hash"))
    return union_by_name(
        [
            join_lookup(bloom.candidates(rows), lines_to_drop, DOCUMENT_KEY),
            bloom.others(rows),
        ]
    )


def hash_lines(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return each normalised line's document key, number, 64-bit hash and 32-bit fingerprint."""
    return (
        stash_columns(docs)
        .select(*DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line", "key"))
        .withColumn("key", btrim("key", lit(WHITE_SPACE)))
        .filter(length("key") >= min_length)
        .withColumn("key", ascii_lower(col("key")))
        .withColumns({"hash": xxhash64("key"), "fingerprint": F.hash("key")})
        .drop("key")
    )


def build_line_index(lines: DataFrame, n_shards: int) -> DataFrame:
    """Build an index with one row per shard. It can be saved and probed with another corpus."""
    return (
        lines.groupBy("hash", "fingerprint")
        .agg(count_distinct(struct(*DOCUMENT_KEY)).alias("documents"))
        .withColumn("shard", pmod("hash", lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(_build_shard, _INDEX_SCHEMA)
    )


def probe_line_index(
    index: DataFrame,
    n_shards: int,
    lines: DataFrame,
    probes_per_task: int = LINES_PER_SHARD,
) -> DataFrame:
    """Look up each line's document frequency in the index and return it as ``documents``.

    Skew from hot keys is handled by salting: a shard with more than ``probes_per_task`` probes is
    replicated once per salt value (``lane``). This takes two stages, so no task makes all replicas.
    """
    probes = lines.withColumn("shard", pmod("hash", lit(n_shards)))
    salt_counts = materialize(
        probes.groupBy("shard").agg(ceil(count("*") / probes_per_task).alias("lanes"))
    )
    salted_probes = join_lookup(probes, salt_counts, ["shard"]).withColumn(
        "lane", pmod(xxhash64(*DOCUMENT_KEY, "line"), "lanes")
    )
    fanout = ceil(sqrt("lanes"))
    replicas = (
        join_lookup(index, salt_counts, ["shard"])
        .withColumn("lane", explode(sequence(lit(0), fanout - 1)))
        .repartition(get_shuffle_partitions(index.sparkSession), "shard", "lane")
        .withColumn("lane", explode(sequence("lane", col("lanes") - 1, fanout)))
    )
    return (
        salted_probes.drop("lanes")
        .groupBy("shard", "lane")
        .cogroup(replicas.drop("lanes").groupBy("shard", "lane"))
        .applyInArrow(
            _probe_shard, "doc_id long, text_hash long, line int, documents long"
        )
    )


def _common_fingerprints(index: DataFrame, min_documents: int) -> DataFrame:
    def extract_common(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_struct_array():
                fingerprints, counts = _decode_shard_arrays(shard.as_py())
                yield pa.record_batch(
                    {"fingerprint": fingerprints[counts >= min_documents]}
                )

    return index.select("fingerprints", "counts").mapInArrow(
        extract_common, "fingerprint int"
    )


def _decode_shard_arrays(shard: dict) -> tuple[np.ndarray, np.ndarray]:
    fingerprints = np.frombuffer(shard["fingerprints"], np.int32)
    counts = np.frombuffer(
        shard["counts"], f"u{len(shard['counts']) // len(fingerprints)}"
    )
    return fingerprints, counts


def _line_keys(lines: pa.Table) -> np.ndarray:
    key_cols = [
        lines[name].to_numpy().astype(np.uint64) for name in ("hash", "fingerprint")
    ]
    return np.column_stack(key_cols)


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = _line_keys(lines)
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    counts = lines["documents"].to_numpy()[slot_order]
    shard = {
        "shard": lines["shard"][0].as_py(),
        "level_sizes": perfect_hash.level_sizes,
        "bits": perfect_hash.bits.tobytes(),
        "fingerprints": lines["fingerprint"].to_numpy()[slot_order].tobytes(),
        "counts": counts.astype(np.min_scalar_type(counts.max())).tobytes(),
    }
    return pa.Table.from_pylist([shard])


def _probe_shard(probes: pa.Table, index: pa.Table) -> pa.Table:
    doc_counts = np.zeros(probes.num_rows, np.int64)
    for shard in index.to_pylist():
        fingerprints, counts = _decode_shard_arrays(shard)
        perfect_hash = PerfectHash(
            shard["level_sizes"], np.frombuffer(shard["bits"], "<u8")
        )
        slots = perfect_hash.slots(_line_keys(probes))
        is_match = (slots >= 0) & (
            fingerprints[slots] == probes["fingerprint"].to_numpy()
        )
        doc_counts[is_match] = counts[slots[is_match]]
    return probes.select([*DOCUMENT_KEY, "line"]).append_column(
        "documents", pa.array(doc_counts)
    )


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents; return line counts and a cleaned-text SHA-256."""
    cleaned = remove_common_lines(read_corpus_table(spark, data_dir))
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)
