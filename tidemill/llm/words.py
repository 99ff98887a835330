"""Vectorised word splitting and shingling for batches of texts."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tidemill.llm.batches import lengths_to_offsets, concat_ranges

# Fibonacci hashing constant for bit mixing: an odd number near 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The dictionary-encoded words of a batch, in order.

    ``codes`` indexes into ``vocabulary``, and ``counts`` holds the number of words per text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split on ASCII whitespace and dictionary-encode, so each word is processed once per batch."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.not_equal(words, "")
    text_indices = pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy()
    encoded = words.filter(is_nonempty).dictionary_encode()
    counts = np.bincount(text_indices, minlength=len(texts))
    return Words(encoded.dictionary, encoded.indices.to_numpy(), counts)


def shingles(words: Words, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the 64-bit hashes and byte sizes of each text's shingles of ``width`` words.

    A text shorter than ``width`` words has one shingle, and a text without words has none.
    """
    word_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    word_sizes = pc.binary_length(words.vocabulary).to_numpy()

    # Pad the end of each text so that shingles never cross into the next one.
    offsets = lengths_to_offsets(words.counts + width)
    indices = concat_ranges(offsets[:-1], words.counts)
    total = offsets[-1]
    padded_hashes = np.zeros(total + width, np.uint64)
    padded_sizes = np.zeros(total + width, np.int32)
    padded_hashes[indices], padded_sizes[indices] = (
        word_hashes[words.codes],
        word_sizes[words.codes],
    )

    hashes = np.zeros(total, np.uint64)
    sizes = np.zeros(total, np.int32)
    for shift in range(width):
        hashes += padded_hashes[shift : total + shift]
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
        sizes += padded_sizes[shift : total + shift]
    for start, count in zip(offsets.tolist(), words.counts.tolist()):
        stop = start + max(count - width + 1, min(count, 1))
        yield hashes[start:stop], sizes[start:stop]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order, several times faster than ``numpy.unique``."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
