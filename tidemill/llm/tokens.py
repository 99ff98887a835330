"""Batch tokenization of texts using a ``tokenizers`` file."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from tidemill.llm.batches import to_byte_buffer, from_byte_buffer, lengths_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_IDS = pa.large_list(pa.uint32())
_SPACE = ord(" ")
# ASCII letters and digits, plus the lead bytes of UTF-8 ranges that contain no whitespace.
_OPENS_WORD = np.array(
    [
        bytes([byte]).isalnum() or 0xC3 <= byte <= 0xE0 or byte >= 0xE4
        for byte in range(256)
    ]
)
_WORDS_PER_CALL = 256
_MAX_CACHE_BYTES = 32 * 2**20


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast the tokenizer file at ``path`` so that executors do not need a local copy.

    Defaults to :data:`DEFAULT_TOKENIZER` in the ``TOKENIZER_DIR`` directory.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR")
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


class Encoder:
    """A per-task tokenizer that never adds special tokens, truncates or pads.

    A byte-level tokenizer never merges across the space before a word, so texts are split there
    and each distinct word is encoded once and cached. This produces the same ids several times
    faster. Other tokenizers encode whole texts.

    Special token strings in a text are encoded as special tokens unless ``plain_text`` is set.
    """

    def __init__(self, tokenizer_json: str, plain_text: bool = False):
        # Spark allocates one core to the task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = plain_text
        self._token_bytes = self._sizes_if_byte_level()
        self._words = pa.array([], pa.large_binary())
        self._word_ids = pa.array([], _IDS)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return a uint32 array of token ids for each text. Texts must not be null."""
        if self._token_bytes is None:
            return [self._encode_whole(text) for text in texts.to_pylist()]
        data, offsets = to_byte_buffer(texts)
        is_boundary = _word_starts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_byte_buffer(data, boundaries).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        text_starts = ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        return np.split(ids.values.to_numpy(), text_starts)[1:-1]

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._word_ids.nbytes > _MAX_CACHE_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be cached first.
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        # Build the hash table on the batch's words (the smaller side) and probe with the cache.
        batch_indices = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[batch_indices] = np.arange(len(batch_indices))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        if len(misses):
            new_words = words.take(misses)
            self._words = pa.concat_arrays([self._words, new_words])
            self._word_ids = pa.concat_arrays(
                [self._word_ids, self._encode_words(new_words)]
            )
        return self._word_ids.take(cache_indices[:-1])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in chunks, then split the ids per word using token byte lengths."""
        data, offsets = to_byte_buffer(words)
        starts_chunk = ~_word_starts(data)[offsets] | np.append(
            np.diff(offsets) < 2, True
        )
        starts_chunk[::_WORDS_PER_CALL] = True
        chunks = (
            from_byte_buffer(data, offsets[starts_chunk])
            .cast(pa.large_string())
            .to_pylist()
        )
        ids = np.concatenate([self._encode_whole(text) for text in chunks])
        word_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.LargeListArray.from_arrays(word_offsets, ids)

    def _encode_whole(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.uint32)

    def _sizes_if_byte_level(self) -> np.ndarray | None:
        """Return each token's byte length, or None if splitting texts before words is unsafe."""
        tokenizer = self._tokenizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder()
        vocabulary = tokenizer.get_vocab()
        if (
            not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            or pre_tokenizer.add_prefix_space
            or not pre_tokenizer.use_regex
            or tokenizer.normalizer
            or not vocabulary.keys() >= set(pre_tokenizer.alphabet())
            or any(
                " " in t.content or t.lstrip or t.rstrip for t in added_tokens.values()
            )
        ):
            return None
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        sizes[list(added_tokens)] = [
            len(token.content.encode()) for token in added_tokens.values()
        ]
        return sizes


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking each space that precedes a word."""
    mask = np.zeros(len(data) + 1, bool)
    space_indices = np.flatnonzero(data[:-1] == _SPACE)
    mask[space_indices] = _OPENS_WORD[data[space_indices + 1]]
    return mask
