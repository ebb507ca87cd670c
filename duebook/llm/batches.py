"""Split Arrow batches into size-bounded chunks and view them as NumPy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def chunk_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized text gets its own slice."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(ends):
        limit = (ends[start - 1] if start else 0) + max_bytes
        stop = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
        yield slice(start, stop)
        start = stop


def text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch[chunk] for chunk in chunk_slices(batch["text"], max_bytes))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch a stream sorted by ``key`` to about ``target_rows`` rows without splitting groups."""
    buffer, buffered_key = [], None
    for batch in batches:
        for start in range(0, batch.num_rows, target_rows):
            chunk = batch.slice(start, target_rows)
            keys = chunk[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (buffer and buffered_key != keys[0]):
                yield pa.concat_batches([*buffer, chunk[:last_group_start]])
                buffer = []
            buffer.append(chunk[last_group_start:])
            buffered_key = keys[-1]
    if buffer:
        yield pa.concat_batches(buffer)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_int_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view whose element ``i`` is the ``dtype`` integer at byte offset ``i``."""
    count = len(data) - np.dtype(dtype).itemsize + 1
    return np.ndarray((count,), dtype, data, strides=(1,))


def start_offsets(counts: np.ndarray) -> np.ndarray:
    """Return each segment's start offset: the exclusive prefix sum of ``counts``."""
    return np.cumsum(counts) - counts


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - start_offsets(counts), counts) + np.arange(counts.sum())


def changes(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
