"""Test that token IDs match the reference tokenizer and that sequence packing is lossless."""

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import documents, generate_prose
from tests.support import collect_sorted_rows
from tidemill.llm import tokens
from tidemill.llm.packing import HarmonicClasses, explode_pieces, pack_documents

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "　",
    "'s",
    " the",
    "a",
    "7",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)


def read_tokenizer_definition(name=tokens.DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.mark.parametrize(
    ("name", "plain_text"),
    [
        ("byte_bpe_50k.json", False),
        ("byte_bpe_50k.json", True),
        ("word_bpe_49k.json", False),
    ],
)
def test_word_cache_does_not_change_token_ids(monkeypatch, name, plain_text):
    monkeypatch.setattr(tokens, "_MAX_CACHE_BYTES", 3_000)
    encoder = tokens.Encoder(read_tokenizer_definition(name), plain_text)
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    tokenizer.encode_special_tokens = plain_text

    @settings(max_examples=200, deadline=None)
    @given(st.lists(TEXTS, max_size=5))
    def check_token_ids(texts):
        actual = [ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    check_token_ids()


@pytest.mark.parametrize(
    ("classes", "min_fill"),
    [
        (HarmonicClasses(), 0.96),
        (HarmonicClasses(capacity=64, count=5, max_padding=0.5), 0.75),
        (HarmonicClasses(capacity=3, count=9, max_padding=0), 0.9),
    ],
)
def test_each_token_is_packed_exactly_once(spark, classes, min_fill):
    rng = random.Random(0)
    texts = [
        generate_prose(rng, rng.randrange(classes.capacity // 3 + 5))
        for _ in range(150)
    ]
    texts += [None, "", generate_prose(rng, 10 * classes.capacity)]
    rows = [*enumerate(texts), (7, texts[7]), (None, "no id")]
    sequences = pack_documents(documents(spark, rows), classes).collect()

    actual = Counter()
    for sequence in sequences:
        ids, n_packed = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for doc_id, start, length, doc_tokens, offset in sequence.pieces:
            assert offset == n_packed and sequence.size_class in (
                None,
                classes.of(length),
            )
            n_packed += length
            actual.update(
                (doc_id, doc_tokens, *indexed_token)
                for indexed_token in enumerate(ids[offset:n_packed], start)
            )
        assert n_packed == sequence.n_tokens <= classes.capacity and not any(
            ids[n_packed:]
        )
        assert len(ids) == (n_packed if n_packed.bit_count() == 1 else classes.capacity)
        assert sequence.size_class in (None, classes.count, len(sequence.pieces))

    expected = Counter()
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    assert actual == expected
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert expected.total() >= min_fill * classes.capacity * len(sequences)


def test_packing_is_independent_of_row_order_within_partition(spark):
    rng = random.Random(0)
    docs = documents(spark, [(n, generate_prose(rng, n)) for n in range(60)]).coalesce(
        1
    )
    packed_dfs = [
        explode_pieces(pack_documents(docs.sortWithinPartitions(sort_col)))
        for sort_col in docs.columns[:2]
    ]
    assert collect_sorted_rows(packed_dfs[0]) == collect_sorted_rows(packed_dfs[1])


def test_empty_input_produces_no_sequences(spark):
    assert collect_sorted_rows(pack_documents(documents(spark, []))) == []
