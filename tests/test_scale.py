"""Test query plan properties that affect performance at scale."""

import time

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tidemill.operators import counting, expiry, running
from tidemill.operators.sketches import find_heavy_hitters, build_frequency_sketch
from tidemill.operators.watermarks import EventTimeSpec, watermark_trace
from tidemill.plans import expiring_min
from tidemill.plans.reuse import broadcast_if_small
from tidemill.plans.slices import IS_SPLIT, SLICE, HotKeySlices
from tidemill.queries.catalog import REPORTS
from tidemill.session import MAX_BROADCAST_BYTES, MIN_HOT_KEY_ROWS

N_ROWS = 90_000


@pytest.fixture
def skewed(spark, configure):
    """Disable AQE partition coalescing and return a DataFrame whose first third shares one key."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return spark.range(N_ROWS).selectExpr(
        "id AS seq",
        f"IF(id < {N_ROWS // 3}, NULL, id % 5000) AS key",
        "timestamp_millis(id) AS time",
        "hash(id) % 100 AS value",
    )


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_slicing_splits_only_hot_keys_and_preserves_order(skewed):
    sliced_df = HotKeySlices(skewed, ["key"], ["seq"]).assign(skewed)
    assert collect_sorted_rows(sliced_df.filter(IS_SPLIT).select("key").distinct()) == [
        (None,)
    ]
    slice_ids = [
        slice_id
        for _, slice_id in collect_sorted_rows(sliced_df.filter(IS_SPLIT), "seq", SLICE)
    ]
    assert slice_ids == sorted(slice_ids)
    assert len(set(slice_ids)) > 20


DISTRIBUTED_OPERATORS = {
    "running total": lambda df: running.running_total(df, ["key"], ["seq"], "value"),
    "lowest balance": lambda df: running.lowest_balance(df, ["key"], "seq", "value"),
    "moving mean": lambda df: counting.last_n_mean(df, ["key"], ["seq"], "value", 3),
    "expiring min": lambda df: expiry.ttl_running_min(
        df, ["key"], "seq", "time", "value", 99
    ),
    "watermark": lambda df: watermark_trace(df, EventTimeSpec(time_ms="value")),
}


@pytest.mark.parametrize("name", DISTRIBUTED_OPERATORS)
def test_hot_key_is_distributed_across_tasks(skewed, name):
    result = (
        DISTRIBUTED_OPERATORS[name](skewed)
        .withColumn("task", F.spark_partition_id())
        .toArrow()
    )
    partition_sizes = result["task"].value_counts().field("counts").to_pylist()
    assert sum(partition_sizes) == N_ROWS
    assert max(partition_sizes) < N_ROWS / 4


@pytest.mark.parametrize(
    "name", ["tumbling_sum", "sliding_sum", "tumbling_stats", "early_firing_sum"]
)
def test_window_aggregates_prune_columns_and_preaggregate_before_single_shuffle(
    spark, data_dirs, capsys, name
):
    plan = get_query_plan(REPORTS[name](spark, data_dirs["typical"]), capsys)
    assert "ReadSchema: struct<received_at:timestamp,sensor:string,reading:int>" in plan
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan


def test_last_n_applies_window_group_limit_before_shuffle(spark, data_dirs, capsys):
    plan = get_query_plan(
        REPORTS["last_n_product"](spark, data_dirs["typical"]), capsys
    )
    assert "row_number(), 3, Partial" in plan


@pytest.mark.parametrize(
    "name",
    [
        "watermark_trace",
        "ttl_running_total",
        "count_window_sum",
        "join_unmatched_audit",
    ],
)
def test_ordered_reports_stay_distributed_and_in_the_jvm(
    spark, data_dirs, capsys, name
):
    plan = get_query_plan(REPORTS[name](spark, data_dirs["typical"]), capsys)
    for forbidden in ("SinglePartition", "Python", "Arrow", "Cartesian", "NestedLoop"):
        assert forbidden not in plan


@pytest.mark.parametrize("name", ["running_balance_low", "ttl_running_total"])
def test_two_stage_prefix_scan_reads_source_once(
    spark, data_dirs, fine_slices, capsys, name
):
    report_df = REPORTS[name](spark, data_dirs["typical"])
    report_df.collect()
    final_plan = get_query_plan(report_df, capsys).partition("== Initial Plan ==")[0]
    assert "ReusedExchange" in final_plan
    assert final_plan.count("FileScan") == 1


def make_hot_key_burst(spark):
    """Generate increasing values for a single key, all within nine seconds."""
    columns = (
        "id AS seq",
        "1 AS key",
        "timestamp_micros(id * 100) AS time",
        "id AS value",
    )
    return spark.range(N_ROWS).selectExpr(*columns)


@pytest.fixture
def python_groups(monkeypatch):
    """Record the largest group size in each Python step of the ``expiring_min`` plan."""
    max_group_sizes = []
    original = expiring_min.map_sorted_groups

    def record_max_group_size(df, group_cols, *args):
        max_group_sizes.append(
            df.groupBy(*group_cols).count().agg(F.max("count")).first()[0] or 0
        )
        return original(df, group_cols, *args)

    monkeypatch.setattr(expiring_min, "map_sorted_groups", record_max_group_size)
    return max_group_sizes


def test_hot_key_with_increasing_values_keeps_python_groups_small(spark, python_groups):
    min_df = expiry.ttl_running_min(
        make_hot_key_burst(spark), ["key"], "seq", "time", "value", 10_000
    )
    assert collect_sorted_rows(min_df.filter("wrote"), "seq") == [(0,)]
    assert 0 < max(python_groups) < N_ROWS / 20


def test_duplicates_within_ttl_are_dropped_before_python_step(spark, python_groups):
    deduplicated_df = expiry.suppress_repeats(
        make_hot_key_burst(spark), ["key"], "seq", "time", 10_000
    )
    assert collect_sorted_rows(deduplicated_df) == [(1, 0)]
    assert python_groups == [0]


def test_broadcast_depends_on_byte_size_not_row_count(spark, configure, capsys):
    def is_broadcast(text_length):
        df = spark.range(2).withColumn("text", F.repeat(F.lit("x"), text_length))
        return "Broadcast" in get_query_plan(
            spark.range(9).join(broadcast_if_small(df), "id"), capsys
        )

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(MAX_BROADCAST_BYTES, 1_000)
    assert is_broadcast(10)
    assert not is_broadcast(1_000)


def test_report_returns_same_rows_with_broadcast_disabled(spark, data_dirs, configure):
    expected = collect_sorted_rows(
        REPORTS["watermark_jump_blame"](spark, data_dirs["odd"])
    )
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(MAX_BROADCAST_BYTES, 0)
    assert (
        collect_sorted_rows(REPORTS["watermark_jump_blame"](spark, data_dirs["odd"]))
        == expected
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 200 = 0 THEN 'hot' WHEN id % 260 = 1 THEN 'warm' ELSE string(id) END"
    sketch = build_frequency_sketch(
        spark.range(400_000).selectExpr(f"{key_expr} AS key"), "key"
    )
    [(hot_key, estimate, n)] = find_heavy_hitters(sketch, "key", 0.0045).collect()
    assert (hot_key, n) == ("hot", 400_000)
    assert abs(estimate - 2_000) <= 400


def test_planning_stays_fast_with_many_shuffle_partitions(skewed, configure, capsys):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "true")
    configure("spark.sql.shuffle.partitions", 16_384)
    configure(MIN_HOT_KEY_ROWS, 1)
    balances_df = running.lowest_balance(skewed.coalesce(1), [], "seq", "value")
    start_time = time.monotonic()
    get_query_plan(balances_df, capsys)
    assert time.monotonic() - start_time < 15
