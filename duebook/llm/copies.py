"""Count exact and near duplicates in a sample using MinHash.

Two texts are linked if their signatures match in at least half the positions, meaning their word
shingles have an estimated Jaccard similarity of at least 0.5. This is much looser than a SimHash
distance of a few bits, so that lightly edited duplicates do not count as independent evidence.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join

from duebook.llm.batches import splitmix64

_SHINGLE_WORDS = 3
_NUM_HASHES = 128
_MIN_MATCHING_HASHES = _NUM_HASHES // 2
_SHINGLES_PER_CHUNK = 1024


def minhash_signatures(sample: DataFrame, words_col: Column) -> np.ndarray:
    """Return the MinHash signature of each row's words, ordered by ``doc_id``."""
    multipliers = (
        splitmix64(np.arange(1, _NUM_HASHES + 1, dtype=np.uint64))[:, None] | 1
    )

    def minhash(text: bytes) -> bytes:
        words = text.split(b" ")
        shingles = zip(
            *(words[offset:] for offset in range(min(_SHINGLE_WORDS, len(words))))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles)), np.uint64
        )
        chunks = np.array_split(hashes, len(hashes) // _SHINGLES_PER_CHUNK + 1)
        min_hashes = np.min(
            [(multipliers * chunk).min(axis=1) for chunk in chunks], axis=0
        )
        return min_hashes.astype("<u4").tobytes()

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = pa.array(
                [minhash(text.as_py()) for text in batch["text"]], pa.binary()
            )
            yield batch.select(["doc_id"]).append_column("signature", signatures)

    table = (
        sample.select("doc_id", array_join(words_col, " ").cast("binary").alias("text"))
        .mapInArrow(compute_signatures, "doc_id long, signature binary")
        .toArrow()
        .sort_by("doc_id")
    )
    return np.frombuffer(b"".join(table["signature"].to_pylist()), "<u4").reshape(
        -1, _NUM_HASHES
    )


def component_sizes(signatures: np.ndarray) -> np.ndarray:
    """Return the size of each signature's connected component, including the signature itself."""
    n_shared = np.zeros(len(signatures), int)
    for column in signatures.T:
        _, inverse, counts = np.unique(column, return_inverse=True, return_counts=True)
        n_shared += counts[inverse] > 1
    # Prune signatures that share too few positions with all others combined to match any one.
    candidates = np.flatnonzero(n_shared >= _MIN_MATCHING_HASHES)
    hashes = np.ascontiguousarray(signatures[candidates].T)
    labels = np.arange(len(candidates))
    for i in range(len(candidates)):
        n_matching = (hashes[:, :i] == hashes[:, i, None]).sum(axis=0, dtype=np.uint8)
        prev_labels = labels[:i]
        prev_labels[
            np.isin(prev_labels, prev_labels[n_matching >= _MIN_MATCHING_HASHES])
        ] = i
    sizes = np.ones(len(signatures), int)
    sizes[candidates] = np.bincount(labels)[labels]
    return sizes
