"""Test user-defined functions in batch and streaming modes."""

from dataclasses import dataclass
from operator import concat

import pytest
from pyspark.errors import PythonException

from tests.feeds import at
from tests.support import collect_sorted_rows
from tidemill.jobs.readings import custom_windows
from tidemill.operators.custom import (
    Aggregate,
    aggregate_windows_with,
    apply_to_windows,
    map_with_state,
    reduce_windows,
    transform_records,
)
from tidemill.queries import custom as examples
from tidemill.sources.captured import read_table
from tidemill.sources.replay import replay_in_time_order
from tidemill.streaming.run import CATCH_UP, start_parquet_sinks


def make_single_window_df(spark, values, value_type="int"):
    rows = [(seq, "a", at(0), value) for seq, value in enumerate(values)]
    return spark.createDataFrame(
        rows[::-1], f"seq int, key string, time timestamp, value {value_type}"
    )


def test_python_round_trip_preserves_record_values(spark):
    schema = "big bigint, text string, ratio double, flag boolean, raw binary, list array<int>"
    df = spark.createDataFrame(
        [(2**63 - 1, "", 0.5, True, b"\xff", [1]), (None,) * 6], schema
    )
    assert transform_records(df.coalesce(1), schema).collect() == df.collect()


def test_streaming_flat_map_matches_batch(feed):
    lines = feed("text_lines").deliver(
        (0, at(0), " a  b\tc"), (1, at(0), "d"), (2, at(0), None)
    )
    outputs = {"pairs": examples.extract_word_pairs(lines.stream())}
    start_parquet_sinks(outputs, lines.output, lines.checkpoint, CATCH_UP).wait()
    expected = [(0, 0, "a b", 3), (0, 1, "b c", 3)]
    assert (
        collect_sorted_rows(lines.read("pairs"))
        == collect_sorted_rows(examples.extract_word_pairs(lines.table()))
        == expected
    )


@pytest.mark.parametrize("associative", [False, True])
def test_reduce_preserves_arrival_order(spark, fine_slices, associative):
    letters = "the quick brown fox jumps over the lazy dog"
    df = make_single_window_df(spark, letters, "string")
    reduced_df = reduce_windows(
        df,
        ["key"],
        "time",
        ["seq"],
        "value",
        10,
        concat,
        "text string",
        associative=associative,
    )
    assert collect_sorted_rows(reduced_df) == [("a", 0, letters)]


@pytest.mark.parametrize("partitions", [1, 7])
def test_aggregate_supports_custom_accumulator_type(spark, partitions):
    class DistinctValues(frozenset):
        def merged(self, values):
            return DistinctValues(self | values)

    def add(acc, value):
        return acc.merged({value})

    count_distinct = Aggregate(
        DistinctValues, add, DistinctValues.merged, lambda acc: (len(acc),), "n int"
    )
    df = make_single_window_df(spark, [i % 13 for i in range(100)]).repartition(
        partitions
    )
    counts = aggregate_windows_with(df, ["key"], "time", "value", 10, count_distinct)
    assert collect_sorted_rows(counts) == [("a", 0, 13)]


@pytest.mark.parametrize("size", [5, 2_048, 140_000])
def test_window_records_support_sequence_protocol_at_any_size(spark, size):
    def check_sequence_access(key, bounds, records):
        values = [record.value for record in records]
        checks = {
            "fields": records[0]._fields == ("key", "window_start_ms", "seq", "value"),
            "again": all(
                [record.value for record in records] == values for _ in range(3)
            ),
            "nested": sum(a == b for a, b in zip(records, records))
            == len(records)
            == size,
            "indexed": [records[i].value for i in (0, size // 2, -1)]
            == [0, size // 2, size - 1],
            "sliced": [record.value for record in records[1::3]] == values[1::3],
            "reversed": [record.value for record in reversed(records)] == values[::-1],
        }
        yield *key, bounds.end_ms, [
            name for name, passed in checks.items() if not passed
        ]

    columns = "id AS seq", "'a' AS key", "timestamp_millis(0) AS time", "id AS value"
    df = spark.range(size).selectExpr(*columns)
    schema = "k string, ms long, failed array<string>"
    result_df = apply_to_windows(
        df, ["key"], "time", ["seq"], 10, check_sequence_access, schema, ["value"]
    )
    assert collect_sorted_rows(result_df, "k", "ms", "failed") == [("a", 10, [])]


def test_restores_state_of_any_type_after_restart(feed):
    @dataclass
    class CountState:
        n: int

    def describe_previous_state(record, previous_state):
        n = record.seq
        states = {
            "tuple": (n, "a"),
            "dict": {(n,): 2**70},
            "list": [n, ()],
            "class": CountState(n),
        }
        return (n, repr(previous_state)), states[record.key]

    def operator(df, state):
        return map_with_state(
            df, ["key"], ["seq"], describe_previous_state, "n int, s string", state
        )

    batches = [
        [(seq, key) for key in ("tuple", "dict", "list", "class")] for seq in range(2)
    ]
    source = feed("seq int, key string")
    streamed_rows = collect_sorted_rows(source.through(operator, *batches))
    assert streamed_rows == collect_sorted_rows(operator(source.table(), None))
    assert ("tuple", 1, "(0, 'a')") in streamed_rows


def test_balance_int64_overflow_fails_job(spark):
    df = spark.createDataFrame(
        [(0, 1, 2**63 - 1), (1, 1, 1)], "seq long, key long, delta long"
    )
    balances = map_with_state(
        df, ["key"], ["seq"], examples.guard_balance, examples.GUARDED_BALANCE
    )
    with pytest.raises(PythonException, match="OverflowError"):
        balances.collect()


@pytest.mark.parametrize(
    "operator",
    [examples.smoothed_readings, examples.reading_variances, examples.median_outliers],
)
def test_streaming_window_functions_match_batch(spark, data_dirs, operator):
    replay = replay_in_time_order(spark, data_dirs["odd"], "readings")
    streamed_df = replay.through(custom_windows, operator=operator).read("windows")
    assert collect_sorted_rows(streamed_df) == collect_sorted_rows(
        operator(read_table(spark, data_dirs["odd"], "readings"))
    )
