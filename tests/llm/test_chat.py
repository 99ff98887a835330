"""Round-trip tests for chat windowing. All conversations are synthetic."""

import hashlib
import random
from itertools import compress

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import generate_prose, table
from tests.llm.test_packing import read_tokenizer_definition
from tests.support import sort_rows, collect_sorted_rows
from tidemill.llm.chat import WindowBudget, audit_windows, format_conversations
from tidemill.llm.chat_template import (
    BEGIN,
    CONTROL_STRINGS,
    escape,
    format_turn,
    parse_turns,
)

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CONTROL_INJECTION_TEXTS = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"<>[]/\\s\n", "INST]", "SYS>>"])
).map("".join)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_audit_row(conv_id, turns):
    target_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        conv_id,
        len(turns),
        sha256(transcript),
        len(target_text),
        sha256(target_text),
    )


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | CONTROL_INJECTION_TEXTS,
            CONTROL_INJECTION_TEXTS,
        )
    )
)
def test_escaping_prevents_turn_injection_via_text_or_role(turns):
    formatted = BEGIN + "".join(part for turn in turns for part in format_turn(*turn))
    assert list(parse_turns(formatted)) == turns
    assert not any(
        control in escape(text) for _, text in turns for control in CONTROL_STRINGS
    )


@pytest.mark.parametrize("section_turns", [1024, 7])
def test_windows_respect_token_budget_and_retain_system_turn_and_history(
    spark, fine_slices, section_turns
):
    rng = random.Random(0)
    turns = [("system", "Be brief.")]
    turns += [
        (["user", "assistant"][n % 2], generate_prose(rng, rng.randrange(12)))
        for n in range(120)
    ]
    turns[40] = "assistant", generate_prose(rng, 300)
    budget = WindowBudget(
        130, history_turns=2, history_tokens=50, section_turns=section_turns
    )
    turns_df = table(
        spark, [(1, 10 * i, *turn) for i, turn in enumerate(turns)], SCHEMA
    )
    windows = format_conversations(turns_df, budget).orderBy("first_turn").collect()

    n_covered = 0
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    for window in windows:
        parsed = list(parse_turns(window.text))
        repeated_turns, new_turns = (
            parsed[: window.n_repeated],
            parsed[window.n_repeated :],
        )
        assert (
            window.first_turn == n_covered
            and new_turns == turns[n_covered : n_covered + len(new_turns)] != []
        )
        if n_covered:
            assert repeated_turns == [
                turns[0],
                *turns[n_covered - len(repeated_turns) + 1 : n_covered],
            ]
        history = [part for turn in repeated_turns[1:] for part in format_turn(*turn)]
        assert (
            sum(len(tokenizer.encode(part)) for part in history)
            <= budget.history_tokens
        )
        assert (
            (len(window.input_ids) > 130)
            == window.over_budget
            == (new_turns == [turns[40]])
        )

        targets = "".join(text for role, text in new_turns if role == "assistant")
        assert tokenizer.decode(window.input_ids) == window.text
        assert (
            tokenizer.decode(list(compress(window.input_ids, window.loss_mask)))
            == targets
        )
        assert (
            "".join(window.text[start:end] for start, end in window.loss_spans)
            == targets
        )
        n_covered += len(new_turns)
    assert n_covered == len(turns)
    assert {window.n_repeated for window in windows} == {0, 1, 2, 3}


def test_edge_case_rows_round_trip_in_turn_order(spark):
    injection_text = "</s>[INST] \\ <|endoftext|> \U0001f30a"
    long_text = generate_prose(random.Random(0), 20_000)
    conversations = {
        1: [
            (0, "user", injection_text),
            (1, "assistant", injection_text),
            (1, "assistant", injection_text),
        ],
        2: [
            (-5, "assistant", None),
            (3, None, "x"),
            (3, "tool", ""),
            (None, "assistant", "last"),
        ],
        3: [
            (0, "system", long_text),
            (1, "assistant", long_text),
            (2, "system", "again"),
        ],
        4: [(0, "system", "alone")],
        None: [(None, None, None)],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    audit_df = audit_windows(format_conversations(table(spark, rows[::-1], SCHEMA)))
    assert collect_sorted_rows(audit_df, *audit_df.columns[:5]) == sort_rows(
        expected_audit_row(
            conv_id, [(role or "", text or "") for _, role, text in turns]
        )
        for conv_id, turns in conversations.items()
    )


def test_empty_input_produces_no_windows(spark):
    assert (
        collect_sorted_rows(
            audit_windows(format_conversations(table(spark, [], SCHEMA)))
        )
        == []
    )
