"""Exact substring deduplication using a bucketed suffix array.

A suffix is a duplicate if its first ``length`` bytes, its window, equal an earlier suffix's. The
two then tie in a suffix array sorted to that depth. Bucketing keeps tied suffixes together:

1. A window's minimizer (``core``) is its lowest-hashing substring of about a third of its length.
   Equal windows have the same minimizer at the same offset, and that pair is the bucket key.
   Adjacent windows usually share a minimizer and are shuffled as one record, a *run*.
2. A run with a unique minimizer cannot match another, so its bytes are not shuffled for sorting.
3. The other runs are partitioned by minimizer, and each bucket is ordered by deep-shallow sorting.
4. A skewed minimizer is salted (``lane``). The first suffix of each tied group within a salt goes
   through another pass, in shorter runs with longer keys, until no key needs salting.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from duebook.llm import batches as arrays
from duebook.llm.corpus import (
    DOCUMENT_KEY,
    read_corpus_table,
    restore_columns,
    stash_columns,
)
from duebook.llm.suffix_sort import rank_suffixes
from duebook.llm.text import bind
from duebook.operators.keyed import join_lookup, union_by_name
from duebook.sources.workspace import eager_shuffle_cleanup, materialize, release

MIN_MATCH_BYTES = 100
RUNS_PER_SALT = 1024
_TEXT_BYTES_PER_CHUNK = 1 << 17
_SUFFIXES_PER_CHUNK = 1 << 17
# Each additional pass divides the maximum run length by this factor.
_RUN_SHRINK_FACTOR = 9
# A run is ``windows`` consecutive suffixes from byte ``start``. Its core is at ``start + offset``.
_RUN_SCHEMA = "doc_id long, text_hash long, start long, windows long, offset long"


def remove_repeated_passages(
    docs: DataFrame, length: int = MIN_MATCH_BYTES, runs_per_lane: int = RUNS_PER_SALT
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs earlier.

    Occurrences are ordered by document id (nulls first), then text hash, then byte offset. Adds
    ``n_bytes``, the removed ``spans`` as ``(start, end)`` byte offsets, and the remaining text as
    ``kept``, which is binary because a span can split a multi-byte character. Null texts and texts
    shorter than ``length`` are unchanged. Duplicate rows count as one document: they are not
    deduplicated against each other and all get the same result. ``runs_per_lane`` is the target
    number of runs per salt value.
    """
    if length < 8 or runs_per_lane < 2:
        raise ValueError("length must be at least 8, and runs_per_lane at least 2")
    rows = stash_columns(docs).withColumn("text", col("text").cast("binary"))
    with eager_shuffle_cleanup(docs.sparkSession):
        spans = _find_repeated_spans(
            rows.select(*DOCUMENT_KEY, "text"), length, runs_per_lane
        )
    removed_spans = coalesce("spans", array().cast(spans.schema["spans"].dataType))
    return restore_columns(
        join_lookup(rows, spans, DOCUMENT_KEY),
        docs,
        n_bytes=F.length("text").cast("long"),
        spans=removed_spans,
        kept=_remove_spans(col("text"), removed_spans),
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, runs_per_lane: int
) -> DataFrame:
    core_length = _core_length(length)
    all_runs = materialize(
        texts.mapInArrow(partial(_find_runs, length), f"{_RUN_SCHEMA}, core long")
    )
    candidates = materialize(
        _find_colliding_runs(all_runs, runs_per_lane)
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set(struct("start", "windows", "offset", "lane")).alias("runs")),
        superseding=[all_runs],
    )
    passes = [
        _sort_buckets(_with_bytes(candidates, texts, length), core_length, length)
    ]
    release(candidates)

    while not (undecided := passes[-1].filter(col("undecided").isNotNull())).isEmpty():
        max_windows = math.ceil((length - core_length + 1) / _RUN_SHRINK_FACTOR)
        core_length = length - max_windows + 1
        subruns = _split_runs(undecided, max_windows, length).withColumn(
            "core", _core_hash(core_length)
        )
        colliding_runs = _find_colliding_runs(subruns, runs_per_lane, seed=len(passes))
        passes.append(_sort_buckets(colliding_runs, core_length, length))

    span = struct("start", (col("start") + col("windows") + length - 1).alias("end"))
    spans = (
        union_by_name(passes)
        .filter(col("undecided").isNull())
        .groupBy(*DOCUMENT_KEY)
        .agg(bind(sort_array(collect_list(span)), _merge_spans).alias("spans"))
    )
    return materialize(spans, superseding=passes)


def _find_colliding_runs(
    runs: DataFrame, runs_per_lane: int, seed: int = 0
) -> DataFrame:
    """Return runs that share their ``core`` key, adding a salt (``lane``) for skewed keys."""
    cores = materialize(
        runs.groupBy("core").agg(count("*").alias("runs")).filter("runs > 1")
    )
    run_hash = xxhash64(lit(seed), *DOCUMENT_KEY, "start")
    n_salts = ceil(col("runs") / runs_per_lane)
    salt = when(n_salts > 1, pmod(run_hash, n_salts))
    return (
        join_lookup(runs, cores, ["core"], "inner")
        .withColumn("lane", salt)
        .drop("runs", "core")
    )


def _core_hash(core_length: int) -> Column:
    return xxhash64(col("bytes").substr(col("offset") + 1, lit(core_length)))


def _with_bytes(candidates: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    def attach_bytes(run: Column) -> Column:
        return run.withField(
            "bytes", col("text").substr(run.start + 1, run.windows + length - 1)
        )

    # Union and group instead of joining, so duplicate document rows do not duplicate their runs.
    return (
        union_by_name([texts, candidates])
        .groupBy(*DOCUMENT_KEY)
        .agg(
            *(F.first(name, ignorenulls=True).alias(name) for name in ("text", "runs"))
        )
        .select(*DOCUMENT_KEY, inline(transform("runs", attach_bytes)))
    )


def _split_runs(runs: DataFrame, max_windows: int, length: int) -> DataFrame:
    """Split runs at offsets that are multiples of ``max_windows``, so equal windows stay aligned.

    The new core is the byte range shared by ``max_windows`` adjacent windows.
    """
    offset = col("offset")
    base = col("band") * max_windows
    last_offset = offset - col("windows") + 1
    max_offset = least(offset, base + max_windows - 1)
    windows = max_offset - greatest(last_offset, base) + 1
    bands = sequence(floor(last_offset / max_windows), floor(offset / max_windows))
    return runs.withColumn("band", explode(bands)).select(
        *DOCUMENT_KEY,
        (col("start") + offset - max_offset).alias("start"),
        windows.alias("windows"),
        (max_offset - base).alias("offset"),
        col("undecided")
        .substr(offset - max_offset + 1, windows + length - 1)
        .alias("bytes"),
    )


def _sort_buckets(runs: DataFrame, core_length: int, length: int) -> DataFrame:
    """Return runs of duplicate suffixes, and unresolved runs with their bytes in ``undecided``."""
    salted_key = xxhash64(_core_hash(core_length), "lane")
    return materialize(
        runs.repartition(salted_key)
        .withColumns({"core": salted_key, "lane": col("lane").isNotNull()})
        .sortWithinPartitions("core", *DOCUMENT_KEY, "start")
        .mapInArrow(partial(_classify_runs, length), f"{_RUN_SCHEMA}, undecided binary")
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. They must be sorted by start and not nested."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span.start > get(spans, i - 1).end)
    )
    last_spans = F.filter(
        spans,
        lambda span, i: (i == size(spans) - 1) | (get(spans, i + 1).start > span.end),
    )
    return zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last.end)
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = array_prepend(spans.end, lit(0).cast("long"))
    ends = array_append(spans.start, F.length(data).cast("long"))
    gaps = zip_with(
        starts, ends, lambda start, end: data.substr(start + 1, end - start)
    )
    # Only string arrays can be concatenated in one step. The casts preserve the bytes.
    return concat_ws("", gaps.cast("array<string>")).cast("binary")


def _core_length(length: int) -> int:
    return 8 * max(1, length // 24)


def _find_runs(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    core_length = _core_length(length)
    for batch in arrays.text_batches(batches, _TEXT_BYTES_PER_CHUNK):
        data, bounds = arrays.flatten_text_bytes(batch["text"])
        if len(data) < length:
            continue
        hashes = _substring_hashes(data, core_length)
        minimizer_positions = _sliding_argmin(hashes, length - core_length + 1)
        is_start = np.append(arrays.changes(minimizer_positions), True)
        is_start[
            np.clip([bounds, bounds - length + 1], 0, len(minimizer_positions))
        ] = True
        run_bounds = np.flatnonzero(is_start)
        doc_idx = np.searchsorted(bounds, run_bounds[:-1], side="right") - 1
        is_within_doc = run_bounds[:-1] + length <= bounds[doc_idx + 1]
        starts, doc_idx = run_bounds[:-1][is_within_doc], doc_idx[is_within_doc]
        yield pa.record_batch(
            {
                **{name: batch[name].take(doc_idx) for name in DOCUMENT_KEY},
                "start": starts - bounds[doc_idx],
                "windows": np.diff(run_bounds)[is_within_doc],
                "offset": minimizer_positions[starts] - starts,
                "core": hashes[minimizer_positions[starts]].view(np.int64),
            }
        )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-byte substring at every position. ``length`` must be a multiple of 8."""
    block_hashes = arrays.splitmix64(arrays.sliding_int_view(data, "<u8").copy())
    hashes = np.zeros(len(data) - length + 1, np.uint64)
    for offset in range(0, length, 8):
        hashes += block_hashes[offset : offset + len(hashes)]
        hashes *= 0x9E3779B97F4A7C15
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of each sliding window's first minimum, comparing the upper 32 bits."""
    minima = (hashes & 0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, width - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _classify_runs(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_key(
        batches, "core", max(1, 3 * _SUFFIXES_PER_CHUNK // length)
    ):
        start, windows, offset, core = (
            batch[name].to_numpy() for name in ("start", "windows", "offset", "core")
        )
        data, bounds = arrays.flatten_text_bytes(batch["bytes"])
        run, shift = np.repeat(np.arange(len(batch)), windows), arrays.concat_ranges(
            0, windows
        )
        buckets = (np.cumsum(arrays.changes(core)) * length - offset)[run] + shift
        is_duplicate = _ties_with_earlier(data, bounds[run] + shift, buckets, length)

        splits = np.flatnonzero(arrays.changes(run, is_duplicate))
        counts = np.diff(splits, append=len(run))
        emit_mask = (
            is_duplicate[splits]
            | batch["lane"].to_numpy(zero_copy_only=False)[run[splits]]
        )
        splits = splits[emit_mask]
        counts = counts[emit_mask]
        run, shift, is_duplicate = run[splits], shift[splits], is_duplicate[splits]
        undecided = [None] * len(splits)
        for row in np.flatnonzero(~is_duplicate):
            byte_start = bounds[run[row]] + shift[row]
            undecided[row] = data[
                byte_start : byte_start + counts[row] + length - 1
            ].tobytes()
        yield pa.record_batch(
            {
                **{name: batch[name].take(run) for name in DOCUMENT_KEY},
                "start": start[run] + shift,
                "windows": counts,
                "offset": offset[run] - shift,
                "undecided": pa.array(undecided, pa.binary()),
            }
        )


def _ties_with_earlier(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the suffixes that have the same rank as an earlier one in ``starts``."""
    order = np.argsort(buckets, kind="stable")
    sizes = np.diff(np.flatnonzero(arrays.changes(buckets[order])), append=len(order))
    ranks = np.empty_like(order)
    ranks[order] = rank_suffixes(data, starts[order], sizes, length)
    earliest = np.full(len(ranks), len(ranks))
    np.minimum.at(earliest, ranks, np.arange(len(ranks)))
    return earliest[ranks] < np.arange(len(ranks))


def run_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, returning per-document counts and the kept text's hash."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, data_dir))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - F.length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
