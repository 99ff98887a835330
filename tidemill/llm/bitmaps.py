"""Parity bitmaps that lower-bound the symmetric difference of two sets (Sandes et al., 2020).

Each element toggles the bit indexed by its hash, so every bit that differs between two bitmaps
implies an element in only one of the sets. Widths are powers of two, and XOR-folding a bitmap gives
the same set's bitmap at a smaller width. This lets larger sets use wider bitmaps.
"""

from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa

from tidemill.llm.words import distinct

_MIN_BYTES = 32


def build_bitmap(hashes: np.ndarray, min_bytes: int) -> bytes:
    """Build the smallest valid bitmap of at least ``min_bytes`` from distinct 64-bit ``hashes``."""
    n_bits = 8 << (max(min_bytes, _MIN_BYTES) - 1).bit_length()
    counts = np.bincount(hashes.view(np.int64) & n_bits - 1, minlength=n_bits)
    return np.packbits(counts.astype(np.uint8) & 1).tobytes()


def majority_bitmap(bitmaps: pa.Array) -> bytes:
    """Return the bitwise majority at the median width, ignoring narrower bitmaps."""
    by_width = sorted(bitmaps.to_pylist(), key=len)
    width = len(by_width[len(by_width) // 2])
    folded = np.stack(
        [_xor_fold(bitmap, width) for bitmap in by_width if len(bitmap) >= width]
    )
    votes = np.unpackbits(folded.view(np.uint8), axis=1).sum(axis=0)
    return np.packbits(2 * votes > len(folded)).tobytes()


def make_hamming_distance(
    bitmaps: pa.Array,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that computes bitmap Hamming distances for pairs of row indices.

    Each distance is a lower bound on the size of the two sets' symmetric difference.
    """
    values = bitmaps.to_pylist()
    widths = np.array([len(bitmap) for bitmap in values])

    @cache
    def fold_to_width(width: int) -> tuple[np.ndarray, np.ndarray]:
        folded = np.stack(
            [_xor_fold(bitmap, width) for bitmap in values if len(bitmap) >= width]
        )
        return folded, np.cumsum(widths >= width) - 1

    def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        min_widths = np.minimum(widths[left], widths[right])
        dists = np.zeros(len(left), np.int64)
        for width in distinct(min_widths).tolist():
            (folded, indices), mask = fold_to_width(width), min_widths == width
            diff_bits = folded[indices[left[mask]]] ^ folded[indices[right[mask]]]
            dists[mask] = np.bitwise_count(diff_bits).sum(axis=1)
        return dists

    return hamming_distance


def _xor_fold(bitmap: bytes, width: int) -> np.ndarray:
    return np.bitwise_xor.reduce(
        np.frombuffer(bitmap, np.uint64).reshape(-1, width // 8)
    )
