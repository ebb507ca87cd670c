"""Near-duplicate detection with SimHash and meet-in-the-middle ball hashing.

Two fingerprints within Hamming distance ``radius`` share a variant that is at most half the radius,
rounded up, from both. Each distinct fingerprint emits all variants in that Hamming ball (2,081 for
radius 3), the variants are shuffled, and fingerprints that collide on a variant are verified.

Variants are partitioned by bucket, the XOR of their bit chunks. That hash is linear, so a ball maps
to only a few buckets, and all its variants in one bucket are shuffled as a single record that is
expanded afterwards. Flipping any bit changes the bucket, which avoids skew by spreading even a
dense cluster of near duplicates over many tasks.
"""

import operator
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_json,
    lit,
    lower,
    lpad,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from duebook.llm.batches import changes, concat_ranges, rebatch_by_key
from duebook.llm.corpus import (
    DOCUMENT_KEY,
    read_corpus_table,
    restore_columns,
    stash_columns,
)
from duebook.operators.components import connected_components
from duebook.operators.keyed import join_lookup
from duebook.sources.workspace import materialize

SHINGLE_WORDS = 3
RADIUS = 3
_HASH_SEED = 42
_MIN_BUCKET_BITS = 12
_FINGERPRINTS_PER_BUCKET = 64
_VARIANTS_PER_CHUNK = 1 << 17


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash: a per-bit majority vote over XXH64 hashes of lowercase word shingles."""
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    bits = np.unpackbits(np.fromiter(hashes, "<u8").view(np.uint8)).reshape(-1, 64)
    votes = bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(votes > len(bits) // 2).tobytes(), "little")


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Add the 64-bit ``fingerprint`` and ``component_id``, the connected component's smallest id.

    Fingerprints within Hamming distance ``radius`` are linked. A text shorter than a shingle is
    treated as one shingle; a null or blank text has fingerprint zero and is linked like any other.
    A tied vote gives a zero bit. ``component_id`` is null only if all ids in the group are null.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, radius).distinct()
    rows = join_lookup(stash_columns(docs), groups, DOCUMENT_KEY)
    return restore_columns(
        rows, docs, fingerprint=col("fingerprint"), component_id=col("first.doc_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate group, unchanged.

    Ties on that id are broken by a hash of the row values, and identical rows are deduplicated too.
    """
    canonical = _assign_duplicate_groups(docs, shingle_words, radius).select(
        "first.doc_id", "first.text_hash"
    )
    key = struct(*DOCUMENT_KEY)
    tiebreak_cols = [
        f"_input{index}" for index, name in enumerate(docs.columns) if name != "text"
    ]
    window = Window.partitionBy("key").orderBy(
        xxhash64(struct(*tiebreak_cols).cast("string"))
    )
    rows = (
        stash_columns(docs)
        .withColumn("key", key)
        .withColumn("repeat", row_number().over(window))
        .filter("repeat = 1")
        .join(canonical.select(key.alias("key")).distinct(), "key")
    )
    return restore_columns(rows, docs)


def link_fingerprints(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Return verified edges giving the same connected components as all pairs within ``radius``.

    Distinct fingerprints that collide on a variant are paired only with the one nearest to that
    variant. This preserves connectivity: a close pair has a variant within ``radius // 2`` of one
    endpoint, and the fingerprint nearest to that variant is within the radius of both.
    """
    bits = max(
        _MIN_BUCKET_BITS,
        (fingerprints.count() // _FINGERPRINTS_PER_BUCKET).bit_length(),
    )
    masks = _hamming_ball_masks((radius + 1) // 2)
    masks = masks[np.argsort(_bucket(masks, bits))]
    bucket_deltas, mask_offsets, mask_counts = np.unique(
        _bucket(masks, bits), return_index=True, return_counts=True
    )
    batch_size = max(1, _VARIANTS_PER_CHUNK * len(bucket_deltas) // len(masks))

    def find_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket", batch_size):
            hashes = batch["fingerprint"].to_numpy().view(np.uint64)
            idx = np.searchsorted(
                bucket_deltas, batch["bucket"].to_numpy() ^ _bucket(hashes, bits)
            )
            sources = np.repeat(hashes, mask_counts[idx])
            variants = (
                sources ^ masks[concat_ranges(mask_offsets[idx], mask_counts[idx])]
            )
            pairs = _verified_pairs(variants, sources, radius).view(np.int64)
            yield pa.record_batch({"left": pairs[:, 0], "right": pairs[:, 1]})

    chunks = [shiftrightunsigned("fingerprint", shift) for shift in range(0, 64, bits)]
    base_bucket = reduce(lambda a, b: a.bitwiseXOR(b), chunks).bitwiseAND(
        (1 << bits) - 1
    )
    deltas_col = from_json(lit(str(bucket_deltas.tolist())), "array<long>")
    return (
        fingerprints.select(
            "fingerprint", base_bucket.alias("home"), explode(deltas_col).alias("move")
        )
        .select(col("home").bitwiseXOR(col("move")).alias("bucket"), "fingerprint")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(find_pairs, "left long, right long")
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and its group's canonical document (``first``)."""

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [
                fingerprint(text.as_py(), shingle_words) for text in batch["text"]
            ]
            signed = pa.array(np.array(hashes, np.uint64).view(np.int64))
            yield batch.select(DOCUMENT_KEY).append_column("fingerprint", signed)

    hashed_docs = materialize(
        stash_columns(docs)
        .select(*DOCUMENT_KEY, col("text").cast("binary"))
        .mapInArrow(
            compute_fingerprints, "doc_id long, text_hash long, fingerprint long"
        )
    )
    sort_key = struct(col("doc_id").isNull().alias("is_unnamed"), *DOCUMENT_KEY)
    distinct = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = connected_components(link_fingerprints(distinct, radius))
    labeled = join_lookup(
        distinct, roots.toDF("fingerprint", "root"), ["fingerprint"]
    ).withColumn("root", coalesce("root", "fingerprint"))
    canonical = labeled.groupBy("root").agg(F.min("first").alias("first"))
    groups = materialize(
        join_lookup(labeled.drop("first"), canonical, ["root"]).drop("root"),
        superseding=[distinct, roots],
    )
    return join_lookup(hashed_docs, groups, ["fingerprint"])


def _hamming_ball_masks(radius: int) -> np.ndarray:
    """Return every 64-bit mask with at most ``radius`` bits set."""
    single_bits = [1 << position for position in range(64)]
    subsets = (
        bits for count in range(radius + 1) for bits in combinations(single_bits, count)
    )
    return np.fromiter(map(sum, subsets), np.uint64)


def _bucket(values: np.ndarray, bits: int) -> np.ndarray:
    folded = reduce(operator.xor, (values >> shift for shift in range(0, 64, bits)))
    return (folded & ((1 << bits) - 1)).view(np.int64)


def _verified_pairs(
    variants: np.ndarray, sources: np.ndarray, radius: int
) -> np.ndarray:
    order = np.argsort(variants)
    is_group_start = changes(variants[order])
    colliding = order[~(is_group_start & np.roll(is_group_start, -1))]
    variants = variants[colliding]
    sources = sources[colliding]

    order = np.lexsort((sources, np.bitwise_count(variants ^ sources), variants))
    sources = sources[order]
    is_nearest = changes(variants[order])
    nearest = sources[is_nearest][np.cumsum(is_nearest) - 1]
    is_close = ~is_nearest & (np.bitwise_count(sources ^ nearest) <= radius)
    return np.unique(
        np.sort(np.column_stack([sources, nearest])[is_close], axis=1), axis=0
    )


def run_simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    grouped = group_near_duplicates(read_corpus_table(spark, data_dir))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return grouped.select("doc_id", fingerprint_hex, "component_id")
