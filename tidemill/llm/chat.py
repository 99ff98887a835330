"""Format conversations as training windows within a token budget.

A window contains complete turns: the leading system turn, some history from earlier windows, and
as many new turns as fit, based on prefix sums of token counts. The loss mask covers only the
assistant text in new turns, so each response contributes to the loss exactly once.
"""

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.batches import Columns, map_groups
from tidemill.llm.chat_template import (
    ASSISTANT,
    BEGIN,
    SYSTEM,
    format_turn,
    parse_turns,
    unescape,
)
from tidemill.llm.columns import text_digest, sanitize_text
from tidemill.llm.tokens import Encoder, broadcast_tokenizer
from tidemill.plans.scan import count, scan
from tidemill.plans.sorted_groups import map_sorted_groups

_WINDOW_SCHEMA = (
    "conv_id bigint, first_turn bigint, n_repeated int, text string,"
    " loss_spans array<struct<start: bigint, end: bigint>>,"
    " input_ids array<int>, loss_mask array<boolean>, over_budget boolean"
)
_AUDIT_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
    " formatted_chars bigint, n_windows bigint"
)


@dataclass(frozen=True)
class WindowBudget:
    """Token and turn limits for a training window.

    A window holds up to ``max_tokens``, with repeated history capped by ``history_turns`` and
    ``history_tokens``. A new window also starts every ``section_turns`` turns. Sections are
    formatted independently so that a long conversation cannot overload a single task.
    """

    max_tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = 1024

    def __post_init__(self) -> None:
        history_valid = (
            0 <= self.history_turns < self.section_turns and self.history_tokens >= 0
        )
        if self.max_tokens < 1 or not history_valid:
            raise ValueError(f"not a usable budget: {self}")


def format_conversations(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Format turns (``conv_id``, ``turn``, ``role``, ``text``) into one row per training window.

    The first ``n_repeated`` turns of ``text`` are context, and ``first_turn`` is the zero-based
    index of the first new turn in the conversation. ``loss_spans`` marks the training targets as
    end-exclusive code point ranges of ``text``; ``loss_mask`` marks them in ``input_ids``. Markers
    and text are tokenized separately so that no token crosses a mask boundary. A turn that does
    not fit alongside the system turn is not truncated: it gets its own window, flagged
    ``over_budget``.

    Every input row is a turn, including duplicates. A null ``turn`` sorts last, and ties are broken
    by role and the text's SHA-256. A null role or text is treated as empty. Rows with a null
    ``conv_id`` form one conversation.
    """
    cleaned = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    ).withColumn("digest", text_digest("text"))
    aggregates = {"place": count().then(lambda n: n - 1), "n_turns": count().overall()}
    numbered = scan(
        cleaned, ["conv_id"], ["unnumbered", "turn", "role", "digest"], aggregates
    )

    # Assign each turn to its own section and to any later section that may need it as context.
    index, last = F.col("place"), F.col("n_turns") - 1
    is_system_prompt = (index == 0) & (F.col("role") == SYSTEM)
    last_use = F.when(is_system_prompt, last).otherwise(
        F.least(index + budget.history_turns, last)
    )
    sections = F.sequence(
        *(F.floor(turn / budget.section_turns) for turn in (index, last_use))
    )
    return map_groups(
        numbered.select(
            "conv_id", F.explode(sections).alias("section"), "place", "role", "text"
        ),
        ["conv_id", "section"],
        ["place"],
        _Formatter(broadcast_tokenizer(turns.sparkSession, tokenizer_path), budget),
        _WINDOW_SCHEMA,
    )


def audit_windows(windows: DataFrame) -> DataFrame:
    """Reconstruct each conversation from its windows and checksum it for comparison with the input.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, each followed by a newline.
    ``loss_sha256`` hashes the ``loss_chars`` code points of the unescaped loss spans. SHA-256 must
    be computed sequentially, so a conversation's windows stream through one task, one at a time.
    """
    df = windows.select("conv_id", "first_turn", "n_repeated", "text", "loss_spans")
    return map_sorted_groups(
        df, ["conv_id"], ["first_turn"], _audit_conversation, _AUDIT_SCHEMA
    )


class _TurnPart(NamedTuple):
    text: str
    ids: np.ndarray


class _Turn(NamedTuple):
    place: int
    role: str
    parts: Sequence[_TurnPart]


class _Formatter:
    """Formats batches of complete sections, reusing one tokenizer per task."""

    def __init__(self, tokenizer_definition: Broadcast, budget: WindowBudget):
        self._definition = tokenizer_definition
        self._budget = budget
        self._encoder: Encoder | None = None

    def __call__(self, batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Columns]:
        self._encoder = self._encoder or Encoder(
            self._definition.value, plain_text=True
        )
        conv_ids, sections, indices, roles, texts = (
            column.to_pylist() for column in batch.columns
        )
        strings = [
            BEGIN,
            *(part for turn in zip(roles, texts) for part in format_turn(*turn)),
        ]
        bos, *parts = map(_TurnPart, strings, self._encoder.encode(pa.array(strings)))
        turns = list(
            map(_Turn, indices, roles, zip(parts[::3], parts[1::3], parts[2::3]))
        )

        windows = []
        for start, stop in pairwise(bounds):
            first_index = sections[start] * self._budget.section_turns
            splits = _split_into_windows(
                turns[start:stop], first_index, len(bos.ids), self._budget
            )
            for context, new_turns in splits:
                *content, input_ids, loss_mask = _render_window(bos, context, new_turns)
                over_budget = len(input_ids) > self._budget.max_tokens
                metadata = conv_ids[start], new_turns[0].place, len(context)
                windows.append((*metadata, *content, input_ids, loss_mask, over_budget))
        yield list(zip(*windows))


def _split_into_windows(
    turns: list[_Turn], first_index: int, overhead_tokens: int, budget: WindowBudget
) -> Iterator[tuple[list[_Turn], list[_Turn]]]:
    """Yield each window's context and new turns. Turns before ``first_index`` are context only."""
    offsets = [
        0,
        *accumulate(sum(len(part.ids) for part in turn.parts) for turn in turns),
    ]
    n_system = int(turns[0].place == 0 and turns[0].role == SYSTEM)
    start = sum(turn.place < first_index for turn in turns)
    while start < len(turns):
        n_pinned = min(n_system, start)
        limit = budget.max_tokens - overhead_tokens - offsets[n_pinned]
        min_stop = min(max(start, n_system) + 1, len(turns))
        max_history = max(
            0, min(budget.history_tokens, limit - offsets[min_stop] + offsets[start])
        )
        min_history_start = max(n_pinned, start - budget.history_turns)
        history_start = bisect_left(
            offsets, offsets[start] - max_history, min_history_start, start
        )
        stop = max(min_stop, bisect_right(offsets, offsets[history_start] + limit) - 1)
        if stop < len(turns):
            # End on an assistant turn if possible, to keep each prompt with its response.
            reply_ends = (
                end
                for end in range(stop, start, -1)
                if turns[end - 1].role == ASSISTANT
            )
            stop = next(reply_ends, stop)
        yield turns[:n_pinned] + turns[history_start:start], turns[start:stop]
        start = stop


def _render_window(
    bos: _TurnPart, context: list[_Turn], new_turns: list[_Turn]
) -> tuple:
    """Return a window's text, loss spans, token ids and loss mask."""
    parts = [bos, *(part for turn in (*context, *new_turns) for part in turn.parts)]
    part_mask = [False] * (1 + 3 * len(context))
    part_mask += [
        flag for turn in new_turns for flag in (False, turn.role == ASSISTANT, False)
    ]
    spans = pairwise([0, *accumulate(len(part.text) for part in parts)])
    return (
        "".join(part.text for part in parts),
        [span for span, is_target in zip(spans, part_mask) if is_target],
        np.concatenate([part.ids for part in parts]).astype(np.int32),
        np.repeat(part_mask, [len(part.ids) for part in parts]),
    )


def _audit_conversation(_: tuple, windows: Iterator[tuple]) -> Iterator[tuple]:
    turn_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = total_chars = n_windows = 0
    for window in windows:
        for role, text in list(parse_turns(window.text))[window.n_repeated :]:
            turn_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in window.loss_spans:
            target_text = unescape(window.text[span["start"] : span["end"]])
            loss_hash.update(target_text.encode())
            loss_chars += len(target_text)
        total_chars += len(window.text)
        n_windows += 1
    yield n_turns, turn_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), total_chars, n_windows
