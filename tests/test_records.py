"""Test tokenization, token weights, sales and event parsing, and time arithmetic."""

import math
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.feeds import at, sale
from tests.support import collect_sorted_rows
from tidemill.functions.clock import format_utc, window_start
from tidemill.operators import records
from tidemill.sources.captured import SCHEMAS, read_table

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def lines(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "seq bigint, line string")


def text_lists(alphabet):
    return st.lists(st.text(alphabet, max_size=8), min_size=200, max_size=200)


def split_dropping_trailing(pattern, text):
    fields = re.split(pattern, text, flags=re.ASCII)
    while text and fields and not fields[-1]:
        fields.pop()
    return fields


@pytest.mark.parametrize(
    ("line", "plain", "with_empty"),
    [
        ("a b\ta", ["a", "b", "a"], ["a", "b", "a"]),
        (" a b ", ["a", "b"], ["", "a", "b"]),
        ("a\x0b\x0cb\xa0c", ["a", "b\xa0c"], ["a", "b\xa0c"]),
        ("", [], [""]),
        ("   ", [], []),
        (None, [], []),
    ],
)
def test_tokenize(spark, line, plain, with_empty):
    for keep_empty, expected in ((False, plain), (True, with_empty)):
        tokens_df = records.tokenize(lines(spark, line), keep_empty=keep_empty)
        assert collect_sorted_rows(tokens_df, "pos", "token") == list(
            enumerate(expected)
        )


@few_examples
@given(text_lists("ab \t\n\r\x0b\x1c\x85\xa0"))
def test_tokenize_with_keep_empty_matches_reference_split(spark, texts):
    tokens_df = records.tokenize(lines(spark, *texts), keep_empty=True)
    assert collect_sorted_rows(tokens_df) == [
        (seq, pos, token)
        for seq, text in enumerate(texts)
        for pos, token in enumerate(split_dropping_trailing(r"\s+", text))
    ]


def test_weights_are_uniform_and_depend_only_on_seed_and_position(spark, data_dirs):
    lines_df = read_table(spark, data_dirs["typical"], "text_lines").drop("received_at")
    tokens = collect_sorted_rows(records.tokenize_with_weights(lines_df, 42, 10))
    counts = Counter(weight for *_, weight in tokens)
    assert sorted(counts) == list(range(10))
    assert all(
        abs(n - len(tokens) / 10) <= 1.5 * math.sqrt(len(tokens))
        for n in counts.values()
    )
    assert (
        collect_sorted_rows(
            records.tokenize_with_weights(lines_df.repartition(5), 42, 10)
        )
        == tokens
    )
    assert (
        collect_sorted_rows(records.tokenize_with_weights(lines_df, 43, 10)) != tokens
    )


def test_classify_sales_assigns_validation_status(spark):
    # Synthetic records, most of them intentionally malformed.
    expected = {
        "a|x|10": ("ok", 3, "a", 10),
        "a|x|3||": ("ok", 3, "a", 3),
        "||+03": ("ok", 3, "", 3),
        "a|x|-2147483648": ("ok", 3, "a", -(2**31)),
        b"\xff|x|1": ("ok", 3, "\N{REPLACEMENT CHARACTER}", 1),
        None: ("no_value", None, None, None),
        "": ("field_count", 1, None, None),
        "|||": ("field_count", 0, None, None),
        "a|x|": ("field_count", 2, None, None),
        "a|x|3|y": ("field_count", 4, None, None),
        "a|x|5.0": ("bad_amount", 3, None, None),
        "a|x| 5": ("bad_amount", 3, None, None),
        "a|x|5\n": ("bad_amount", 3, None, None),
        "a|x|2147483648": ("bad_amount", 3, None, None),
    }
    messages = [sale(offset, value) for offset, value in enumerate(expected)]
    topic_df = spark.createDataFrame(messages, SCHEMAS["sales_topic"])
    classified_df = records.classify_sales(topic_df)
    actual = collect_sorted_rows(
        classified_df, "msg_offset", "status", "n_fields", "sale_key", "amount"
    )
    assert [row[1:] for row in actual] == list(expected.values())
    assert collect_sorted_rows(
        records.filter_valid_sales(classified_df)
    ) == collect_sorted_rows(records.parse_sales(topic_df))


@few_examples
@given(text_lists("01k_,- .\n\xe9"))
def test_event_parsing_matches_reference_split(spark, texts):
    def classify_line(text):
        fields = split_dropping_trailing(r"\W+", text)
        if len(fields) < 2:
            return "no_time", None, None
        code, time = fields[:2]
        return ("ok", code, int(time)) if time.isdigit() else ("bad_time", None, None)

    classified_df = records.classify_event_lines(lines(spark, *texts))
    expected = [(seq, *classify_line(text)) for seq, text in enumerate(texts)]
    assert (
        collect_sorted_rows(classified_df, "seq", "status", "code", "event_ms")
        == expected
    )
    valid_events = [
        (seq, code, ms) for seq, status, code, ms in expected if status == "ok"
    ]
    assert (
        collect_sorted_rows(records.parse_events(lines(spark, *texts))) == valid_events
    )


def test_strict_parsing_error_identifies_invalid_line(spark):
    with pytest.raises(PySparkException, match="seq 1: bad_time"):
        records.classify_event_lines(lines(spark, "k,1", "k,x"), strict=True).collect()


def test_timestamps_floor_to_window_start_and_format_as_utc(spark):
    dst_gap_ms = 1_741_487_400_000
    timestamps_ms = [-1, 0, 2_999, 1_461_756_862_010, dst_gap_ms, 99_999_999_999_999]
    df = spark.createDataFrame([(ms,) for ms in timestamps_ms], "ms bigint")
    assert collect_sorted_rows(
        df, window_start(F.col("ms"), 3_000), format_utc(F.col("ms"))
    ) == [
        (ms // 3_000 * 3_000, at(ms).isoformat(" ", "milliseconds")[:23])
        for ms in timestamps_ms
    ]
