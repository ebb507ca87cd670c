"""Deep-shallow suffix sorting, vectorized over many small buckets.

The method is from Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction
Algorithm" (2004). Multikey quicksort orders the suffixes of a bucket by their first few bytes, and
each group that still ties goes into a blind trie. Here every step is one array operation over all
buckets or all tries.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from duebook.llm.batches import sliding_int_view, start_offsets

SHALLOW_DEPTH = 16
_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


def rank_suffixes(
    data: np.ndarray, starts: np.ndarray, bucket_sizes: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's rank in the suffix array, comparing the first ``depth`` bytes.

    ``starts`` must be grouped by bucket, and each suffix must have at least ``depth`` bytes. Tied
    suffixes share their minimum rank, so ``starts[argsort(ranks)]`` is the suffix array.
    """
    ranks = np.repeat(start_offsets(bucket_sizes), bucket_sizes)
    tied = _multikey_quicksort(data, starts, ranks, min(SHALLOW_DEPTH, depth // 8 * 8))
    if len(tied):
        tries = _BlindTries(sliding_window_view(data, depth), starts[tied], ranks[tied])
        ranks[tied] += tries.places()
    return ranks


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, ranks: np.ndarray, depth: int
) -> np.ndarray:
    """Refine ``ranks`` in place to ``depth`` bytes and return the indices of suffixes still tied.

    Each pass does a three-way partition of every unsorted range around a random pivot's next eight
    bytes. Only the partition equal to the pivot advances to the following bytes.
    """
    count = len(starts)
    depths = np.zeros(count, np.int64)
    active = np.arange(count if depth else 0)
    rng = np.random.default_rng(0)
    pivots = np.empty(count, np.uint64)
    sizes = np.bincount(ranks, minlength=count + 1)
    while len(active := active[(sizes[ranks[active]] > 1) & (depths[active] < depth)]):
        keys = sliding_int_view(data, "<u8")[starts[active] + depths[active]].byteswap()
        range_starts = ranks[active]
        pivots[range_starts] = keys
        sampled = rng.integers(len(active), size=len(active) // 8)
        pivots[range_starts[sampled]] = keys[sampled]
        is_less = keys < pivots[range_starts]
        is_equal = keys == pivots[range_starts]

        sizes[range_starts] = 0
        np.add.at(sizes, range_starts[is_less], 1)
        n_less = sizes[range_starts]
        np.add.at(sizes, range_starts[is_equal], 1)
        range_starts += np.where(is_equal, n_less, sizes[range_starts]) * ~is_less
        sizes[range_starts] = 0
        np.add.at(sizes, range_starts, 1)
        ranks[active] = range_starts
        depths[active[is_equal]] += 8
    return np.flatnonzero(sizes[ranks] > 1)


class _BlindTries:
    """One binary blind (Patricia) trie per group. Nodes store only their branching bit position.

    Insertion follows a suffix's bits to a leaf, then compares the two to find the first mismatch.
    Inserting suffix ``i`` creates node ``i``, with children at ``2 * i`` and ``2 * i + 1`` in
    ``links``. Roots are stored after all child links, and leaf ``i`` is encoded as ``~i``.
    """

    def __init__(self, windows: np.ndarray, starts: np.ndarray, groups: np.ndarray):
        self.windows, self.starts = windows, starts
        suffixes = np.arange(len(starts))
        self.root_of = 2 * len(starts) + groups
        self.links = np.empty(self.root_of.max() + 1, np.int64)
        self.links[self.root_of] = ~suffixes
        self.branch_bits = np.empty(len(starts), np.int64)
        self.leaf_of = suffixes.copy()

        is_root = self.links[self.root_of] == ~suffixes
        self.roots = self.root_of[is_root]
        pending = suffixes[~is_root]
        rng = np.random.default_rng(0)
        while len(pending):
            pending = rng.permutation(self._insert(pending))

    def places(self) -> np.ndarray:
        """Return each suffix's rank within its group: the number of suffixes sorting before it."""
        count = len(self.starts)
        levels, frontier = [], self.links[self.roots]
        while len(nodes := frontier[frontier >= 0]):
            levels.append((nodes, self.links[2 * nodes], self.links[2 * nodes + 1]))
            frontier = np.concatenate(levels[-1][1:])
        # Internal nodes index these arrays from the front; leaves have negative indices.
        sizes, ranks = np.zeros((2, 2 * count), np.int64)
        np.add.at(sizes, ~self.leaf_of, 1)
        for nodes, left, right in reversed(levels):
            sizes[nodes] = sizes[left] + sizes[right]
        for nodes, left, right in levels:
            ranks[left], ranks[right] = ranks[nodes], ranks[nodes] + sizes[left]
        return ranks[~self.leaf_of]

    def _insert(self, suffixes: np.ndarray) -> np.ndarray:
        """Map duplicates to existing leaves, insert one new suffix per link and return the rest."""
        leaves = ~self.links[self._walk(suffixes, np.full(len(suffixes), np.inf))]
        differences = self.windows[self.starts[suffixes]]
        differences ^= self.windows[self.starts[leaves]]
        byte_idx = (differences != 0).argmax(axis=1)
        difference = differences[np.arange(len(suffixes)), byte_idx]
        is_new = difference != 0
        self.leaf_of[suffixes[~is_new]] = leaves[~is_new]

        suffixes = suffixes[is_new]
        bits = (8 * byte_idx + _LEADING_ZEROS[difference])[is_new]
        links, selected = np.unique(self._walk(suffixes, bits), return_index=True)
        nodes = suffixes[selected]
        side = self._bit(nodes, bits[selected])
        self.branch_bits[nodes] = bits[selected]
        self.links[2 * nodes + side] = ~nodes
        self.links[2 * nodes + 1 - side] = self.links[links]
        self.links[links] = nodes
        return np.delete(suffixes, selected)

    def _walk(self, suffixes: np.ndarray, stop_bits: np.ndarray) -> np.ndarray:
        """Return each suffix's link to the first leaf or node branching at or past its stop bit."""
        links = self.root_of[suffixes]
        active = np.arange(len(suffixes))
        while len(active := active[self.links[links[active]] >= 0]):
            active = active[
                self.branch_bits[self.links[links[active]]] < stop_bits[active]
            ]
            nodes = self.links[links[active]]
            links[active] = 2 * nodes + self._bit(
                suffixes[active], self.branch_bits[nodes]
            )
        return links

    def _bit(self, suffixes: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return (self.windows[self.starts[suffixes], bits >> 3] >> (7 - (bits & 7))) & 1
