"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) of the buckets in one batch.

Both phases are vectorised across all unsorted groups, so each iteration takes a few array
operations rather than one call per group.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WORD_BYTES = 8
_COMPARISON_CHUNK_SIZE = 4096


def sliding_uint64_view(data: np.ndarray | bytes) -> np.ndarray:
    """View the eight bytes at each offset as a big-endian uint64, preserving their sort order."""
    return np.ndarray(len(data) - WORD_BYTES + 1, ">u8", data, strides=1)


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    shallow_depth: int = 16,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by bucket, then by their first ``depth`` bytes.

    Every suffix must have at least ``depth`` bytes. The sort is stable. Returns the suffix array
    and a mask of the entries that differ from their predecessor.
    """
    shallow_depth = min(shallow_depth, depth - 1) // WORD_BYTES * WORD_BYTES
    groups = _SuffixGroups(starts, buckets)
    _multikey_quicksort(groups, data, shallow_depth)
    _blind_trie_sort(groups, data, shallow_depth, depth)
    return groups.suffixes, groups.is_head


class _SuffixGroups:
    """A partially sorted suffix array. ``is_head`` marks the start of each group of ties."""

    def __init__(self, starts: np.ndarray, buckets: np.ndarray):
        order = np.argsort(buckets, kind="stable")
        self.suffixes = starts[order]
        self.is_head = _change_mask(buckets[order])
        self._random = np.random.default_rng(0)

    def tied(self, indices: np.ndarray) -> np.ndarray:
        """Filter singleton groups out of ``indices``, which must cover whole groups."""
        is_head = self.is_head[indices]
        return indices[~(is_head & np.append(is_head[1:], True))]

    def pivots(self, indices: np.ndarray) -> np.ndarray:
        """Return, for each entry, the position within ``indices`` of its group's random pivot."""
        heads = np.flatnonzero(self.is_head[indices])
        sizes = np.diff(heads, append=len(indices))
        return np.repeat(
            heads + (self._random.random(len(heads)) * sizes).astype(np.int64), sizes
        )

    def split(self, indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Stably partition each group by small, non-negative ``keys``; return them reordered."""
        composite_keys = np.cumsum(self.is_head[indices]) * (int(keys.max()) + 1) + keys
        order = np.argsort(composite_keys, kind="stable")
        self.suffixes[indices] = self.suffixes[indices[order]]
        self.is_head[indices] = _change_mask(composite_keys[order])
        return keys[order]


def _multikey_quicksort(
    groups: _SuffixGroups, data: np.ndarray, max_depth: int
) -> None:
    """Partition three ways on the pivot's next word, advancing the equal partition by one word."""
    if not max_depth:
        return
    words = sliding_uint64_view(data)
    depths = np.zeros(len(groups.suffixes), np.int32)
    indices = groups.tied(np.arange(len(depths)))
    while len(indices):
        keys = words[groups.suffixes[indices] + depths[indices]].astype(np.uint64)
        pivots = keys[groups.pivots(indices)]
        partitions = groups.split(
            indices, (keys >= pivots).view(np.int8) + (keys > pivots)
        )
        depths[indices[partitions == 1]] += WORD_BYTES
        indices = groups.tied(indices[depths[indices] < max_depth])


def _blind_trie_sort(
    groups: _SuffixGroups, data: np.ndarray, prefix_len: int, depth: int
) -> None:
    """Sort groups with a common prefix of ``prefix_len`` bytes into blind trie leaf order.

    A blind trie stores only the depth of each branching node and the byte on each branch. It is
    built here one path at a time: comparing a group with a pivot leaf gives each member's first
    mismatch offset and byte, regardless of the common prefix length. Members with the same mismatch
    form a subtrie. Branches below the pivot's byte sort first by increasing depth, then the pivot,
    then branches above its byte by decreasing depth.
    """
    width = depth - prefix_len
    tails = sliding_window_view(data[prefix_len:], width)
    pivot_key = width * 256
    indices = groups.tied(np.arange(len(groups.suffixes)))
    while len(indices):
        suffixes = groups.suffixes[indices]
        pivots = suffixes[groups.pivots(indices)]
        mismatch = np.zeros(len(indices), np.int64)
        non_pivots = np.flatnonzero(suffixes != pivots)
        for offset in range(0, len(non_pivots), _COMPARISON_CHUNK_SIZE):
            chunk = non_pivots[offset : offset + _COMPARISON_CHUNK_SIZE]
            mismatch[chunk] = (tails[suffixes[chunk]] != tails[pivots[chunk]]).argmax(
                axis=1
            )
        suffix_byte = data[suffixes + prefix_len + mismatch]
        pivot_byte = data[pivots + prefix_len + mismatch]
        keys = (
            np.where(suffix_byte < pivot_byte, mismatch, 2 * width - mismatch) * 256
            + suffix_byte
        )
        keys = groups.split(
            indices, np.where(suffix_byte == pivot_byte, pivot_key, keys)
        )
        indices = groups.tied(indices[keys != pivot_key])


def _change_mask(values: np.ndarray) -> np.ndarray:
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed
