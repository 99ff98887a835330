"""Test the window join in batch and streaming modes. All person records are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.feeds import at
from tests.support import assert_same_rows, collect_sorted_rows
from tidemill.jobs import persons as jobs
from tidemill.operators.joins import compute_join_statistics, window_join
from tidemill.session import MIN_TILE_ROWS
from tidemill.sources.captured import read_table
from tidemill.streaming.run import CATCH_UP


def make_fact_rows(*rows, first_seq=0):
    return [
        (seq, at(0), name, value, at(ms))
        for seq, (name, value, ms) in enumerate(rows, first_seq)
    ]


def join(ages, sexes, **options):
    paths = ages.source, sexes.source, ages.output, ages.checkpoint
    jobs.join_persons(ages.spark, *paths, trigger=CATCH_UP, **options).wait()
    return ages.read("persons")


def test_batch_and_streaming_joins_match_only_within_same_window(feed):
    ages = feed("age_records")
    sexes = feed("sex_records")
    ages.deliver(
        *make_fact_rows(
            ("Ada", 22, 0), ("Ada", 23, 1), ("Bo", 31, 2_999), (None, 44, 0)
        )
    )
    sexes.deliver(
        *make_fact_rows(
            ("Ada", "1", 0), ("Ada", "2", 2_999), ("Bo", "1", 3_000), (None, "1", 0)
        )
    )
    batch_df = jobs.person_records(ages.table(), sexes.table(), 3_000)
    expected = [("Ada", sex, age) for sex in "12" for age in (22, 23)]
    assert collect_sorted_rows(batch_df, "person_name", "sex", "age") == expected
    assert collect_sorted_rows(join(ages, sexes)) == collect_sorted_rows(batch_df)


def test_retains_state_across_restart_until_window_closes_on_both_sides(feed):
    ages = feed("age_records")
    sexes = feed("sex_records")

    def get_buffered_left_keys():
        buffered_df = ages.saved_state("keys").filter("left IS NOT NULL")
        return {name for (name,) in collect_sorted_rows(buffered_df, "person_name")}

    join(
        ages.deliver(*make_fact_rows(("Ada", 22, 1_000), ("Bo", 31, 90_000))),
        sexes,
        delay_ms=10_000,
    )
    assert get_buffered_left_keys() == {"Ada", "Bo"}
    sexes.deliver(*make_fact_rows(("Ada", "2", 2_000), ("Cy", "1", 80_000)))
    assert collect_sorted_rows(
        join(ages, sexes, delay_ms=10_000), "person_name", "sex"
    ) == [("Ada", "2")]
    assert get_buffered_left_keys() == {"Bo"}


def test_rejects_input_without_event_time(feed):
    ages = feed("seq bigint, person_name string, age int").deliver((0, "Ada", 22))
    sexes = feed("sex_records")
    with pytest.raises(ValueError, match="event_at"):
        join(ages, sexes)
    with pytest.raises(ValueError, match="left input needs an event-time column"):
        window_join(
            ages.table(), sexes.table(), ["person_name"], "age", "event_at", 3_000
        )


def test_splits_skewed_key_across_tasks_and_emits_each_pair_once(spark, configure):
    configure(MIN_TILE_ROWS, 32 * 32)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(900).selectExpr(
        "id", "greatest(id, 299) AS key", "timestamp_millis(0) AS t"
    )
    joined_df = window_join(df, df, ["key"], "t", "t", 3_000)
    actual = collect_sorted_rows(
        joined_df, "left.id", "right.id", F.spark_partition_id()
    )
    hot_key_pairs = [(left, right) for left in range(300) for right in range(300)]
    assert [row[:2] for row in actual] == hot_key_pairs + [
        (i, i) for i in range(300, 900)
    ]
    partition_ids = [row[2] for row in actual]
    assert max(map(partition_ids.count, set(partition_ids))) < len(actual) / 4


def test_join_statistics_match_aggregates_of_materialized_join(spark, data_dirs):
    ages = read_table(spark, data_dirs["odd"], "age_records")
    sexes = read_table(spark, data_dirs["odd"], "sex_records")
    stats_df = compute_join_statistics(
        ages, sexes, ["person_name"], "event_at", 3_000, "age", "sex", 3_000
    )
    age_aggregates = [
        aggregate("age") for aggregate in (F.count, F.sum, F.min, F.max, F.avg)
    ]
    grouped_pairs = jobs.person_records(ages, sexes, 3_000).groupBy(
        "sex", "window_start_ms"
    )
    assert_same_rows(
        stats_df.collect(), grouped_pairs.agg(F.count("*"), *age_aggregates).collect()
    )


@pytest.mark.parametrize("delay_ms", [None, 10_000])
def test_splits_key_across_tasks_when_skew_appears_mid_stream(
    feed, configure, delay_ms
):
    ages = feed("age_records").deliver()
    sexes = feed("sex_records")
    configure(MIN_TILE_ROWS, 4 * 4)
    configure("spark.sql.shuffle.partitions", 8)
    join(ages, sexes, delay_ms=delay_ms)
    for first_seq, count in [(0, 10), (10, 50)]:
        ages.deliver(
            *make_fact_rows(*[("unknown", 22, 1_000)] * count, first_seq=first_seq)
        )
        sexes.deliver(
            *make_fact_rows(
                *[("unknown", "9", 2_000)] * (count // 2), first_seq=first_seq
            )
        )
        persons = join(ages, sexes, delay_ms=delay_ms)
    sex_seqs = [*range(5), *range(10, 35)]
    assert collect_sorted_rows(persons, "age_seq", "sex_seq") == [
        (a, s) for a in range(60) for s in sex_seqs
    ]
    rows_per_task = collect_sorted_rows(
        persons.groupBy(F.input_file_name()).count(), "count"
    )
    assert max(rows_per_task)[0] < 60 * 30 / 3


def test_treats_timestamp_ntz_as_utc(spark):
    df = spark.sql("SELECT 1 AS key, TIMESTAMP_NTZ '1969-12-31 23:59:59.999' AS time")
    joined_df = window_join(df, df, ["key"], "time", "time", 3_000)
    assert collect_sorted_rows(joined_df, "window_start_ms") == [(-3_000,)]
