"""Test order-dependent operators against sequential Python reference implementations.

Each operator runs on a batch table whose hot keys are split into many slices, and on a stream
that is restarted between micro-batches.
"""

import random
from collections import defaultdict
from fractions import Fraction
from functools import partial
from itertools import accumulate

import pytest
from pyspark.errors import PySparkException

from tests.feeds import Feed, at
from tests.support import assert_same_rows, collect_sorted_rows, run_ahead
from tidemill.operators import counting, custom, expiry, outliers, running
from tidemill.session import MIN_HOT_KEY_ROWS

SCHEMA = "seq bigint, key string, time timestamp, value int"
KEY, ORDER = ["key"], ["seq"]
TTL_MS = 40
SLACK_MS = 100


def make_records(seed: int) -> list[tuple]:
    """Generate records with two hot keys (one null) and tied or out-of-order timestamps."""
    rng = random.Random(seed)
    return [
        (
            seq * 7 - 100,
            rng.choice(["hot", "hot", None, f"key{rng.randrange(12)}"]),
            seq * 2 - rng.choice([0, 0, 0, 0, 2, 30, 60]),
            rng.choice([None, rng.randrange(-99, 99), *rng.sample(range(-5, 9), 6)]),
        )
        for seq in range(600)
    ]


def lowest_balance_loop(records):
    totals = list(accumulate((value or 0 for _, _, value in records), initial=0))
    for i, (seq, _, _) in enumerate(records):
        lowest_total, lowest_seq = min(
            zip(totals[1 : i + 2], (record[0] for record in records))
        )
        yield seq, totals[i], totals[i + 1], lowest_total, lowest_seq


def minimum_and_prior_total_loop(records):
    seen = []
    for seq, _, value in records:
        prior_total = sum(seen)
        seen += [] if value is None else [value]
        yield seq, min(seen, default=None), prior_total


def first_to_reach_loop(records):
    totals = list(accumulate(value or 0 for _, _, value in records))
    for target in (10, 11, 150):
        reached_indices = [i for i, total in enumerate(totals) if total >= target]
        if reached_indices:
            yield records[reached_indices[0]][0], target, reached_indices[0] + 1


def count_window_loop(records):
    for group_no in range(len(records) // 3):
        group = records[group_no * 3 : group_no * 3 + 3]
        values = [value for _, _, value in group if value is not None]
        yield group[-1][0], group[0][0], group_no, sum(values) if values else None


def last_n_loop(records):
    for i, (seq, _, _) in enumerate(records):
        values = [value for _, _, value in records[: i + 1][-9:] if value is not None]
        yield seq, len(values), sum(values) if values else None


def expiring_total_loop(records):
    total = last_write_ms = None
    for seq, ms, value in records:
        has_state = total is not None and ms - last_write_ms < TTL_MS
        result = (total if has_state else 0) + (value or 0)
        if value is not None:
            total, last_write_ms = result, ms
        yield seq, has_state, result


def expiring_minimum_loop(records):
    min_value = last_write_ms = None
    for seq, ms, value in records:
        has_state = min_value is not None and ms - last_write_ms < TTL_MS
        if value is not None and (not has_state or value <= min_value):
            min_value, last_write_ms = value, ms
            yield seq, True, value
        else:
            yield seq, False, min_value if has_state else None


def repeats_loop(records):
    last_emitted_ms = None
    for seq, ms, _ in records:
        if last_emitted_ms is None or ms - last_emitted_ms >= TTL_MS:
            last_emitted_ms = ms
            yield (seq,)


def anomalies_loop(records):
    history = []
    for seq, _, value in records:
        if value is not None and len(history) >= 4:
            mean = Fraction(sum(history), len(history))
            variance = sum((x - mean) ** 2 for x in history) / len(history)
            if (value - mean) ** 2 > 4 * variance > 0:
                yield seq, len(history), float(value - mean) / float(variance) ** 0.5
        history += [] if value is None else [value]


def streak(record, length):
    """Count consecutive non-null values per key. A null clears the state and emits nothing."""
    if record.value is None:
        return None, None
    return (record.seq, (length or 0) + 1), (length or 0) + 1


def streak_loop(records):
    length = 0
    for seq, _, value in records:
        length = 0 if value is None else length + 1
        if length:
            yield seq, length


CASES = {
    "lowest_balance": (
        lambda df, state: running.lowest_balance(df, KEY, "seq", "value", state),
        ["seq", "prior_total", "running_total", "lowest_total", "lowest_seq"],
        lowest_balance_loop,
    ),
    "running_min_and_prior_total": (
        lambda df, state: running.running_min_and_prior_total(
            df, KEY, ORDER, "value", state=state
        ),
        ["seq", "least_so_far", "prior_total"],
        minimum_and_prior_total_loop,
    ),
    "first_to_reach": (
        lambda df, state: running.first_to_reach(
            df, KEY, ORDER, "value", [10, 11, 150], state
        ),
        ["seq", "target", "n"],
        first_to_reach_loop,
    ),
    "count_window_sum": (
        lambda df, state: counting.count_window_sum(df, KEY, ORDER, "value", 3, state),
        ["last_seq", "first_seq", "group_no", "total"],
        count_window_loop,
    ),
    "last_n_mean": (
        lambda df, state: counting.last_n_mean(df, KEY, ORDER, "value", 9, state),
        ["seq", "n_values", "moving_sum"],
        last_n_loop,
    ),
    "ttl_running_total": (
        lambda df, state: expiry.ttl_running_total(
            df, KEY, ORDER, "time", "value", TTL_MS, state, SLACK_MS
        ),
        ["seq", "had_state", "running_total"],
        expiring_total_loop,
    ),
    "ttl_running_min": (
        lambda df, state: expiry.ttl_running_min(
            df, KEY, "seq", "time", "value", TTL_MS, state, SLACK_MS
        ),
        ["seq", "wrote", "least_so_far"],
        expiring_minimum_loop,
    ),
    "suppress_repeats": (
        lambda df, state: expiry.suppress_repeats(
            df, KEY, "seq", "time", TTL_MS, state, SLACK_MS
        ),
        ["seq"],
        repeats_loop,
    ),
    "running_anomalies": (
        lambda df, state: outliers.running_anomalies(
            df, KEY, ORDER, "value", 2, 4, state
        ),
        ["seq", "n_prior", "z_score"],
        anomalies_loop,
    ),
    "map_with_state": (
        lambda df, state: custom.map_with_state(
            df, KEY, ORDER, streak, "seq bigint, length int", state
        ),
        ["seq", "length"],
        streak_loop,
    ),
}


def run_reference_per_key(reference_fn, records):
    by_key = defaultdict(list)
    for seq, key, ms, value in records:
        by_key[key].append((seq, ms, value))
    return [row for key_records in by_key.values() for row in reference_fn(key_records)]


def to_timestamped_rows(records):
    return [(seq, key, at(ms), value) for seq, key, ms, value in records]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("streams")

    def run_case(case, mode, partitions):
        operator, columns, _ = CASES[case]
        session = spark.newSession()
        session.conf.set(MIN_HOT_KEY_ROWS, 8)
        session.conf.set("spark.sql.shuffle.partitions", partitions)
        rows = to_timestamped_rows(make_records(seed=partitions))
        if mode == "table":
            shuffled_rows = random.Random(0).sample(rows, len(rows))
            return collect_sorted_rows(
                operator(session.createDataFrame(shuffled_rows, SCHEMA), None), *columns
            )
        batches = rows[:250], [], rows[250:252], rows[252:]
        return collect_sorted_rows(
            Feed(session, base_dir / case, SCHEMA).through(operator, *batches), *columns
        )

    with run_ahead(request, run_case) as get_result:
        yield get_result


@pytest.mark.parametrize(
    ("mode", "partitions"), [("table", 8), ("table", 64), ("stream", 4)]
)
@pytest.mark.parametrize("case", CASES)
def test_operator_matches_reference(request, results, case, mode, partitions):
    *_, reference_fn = CASES[case]
    assert_same_rows(
        results(request.node),
        run_reference_per_key(reference_fn, make_records(seed=partitions)),
    )


def test_batch_recovers_from_lost_cache_and_shuffle_output(spark, feed, fine_slices):
    operator, columns, reference_fn = CASES["lowest_balance"]

    def compute_then_drop_blocks(df, state):
        result_df = operator(df, state)
        result_df.collect()
        spark_env = spark._jsc.sc().env()
        cached_rdd_ids = list(spark._jsc.getPersistentRDDs())
        assert cached_rdd_ids
        for rdd_id in cached_rdd_ids:
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return result_df

    records = make_records(seed=2)
    rows = to_timestamped_rows(records)
    result_df = feed(SCHEMA).through(compute_then_drop_blocks, rows[:300], rows[300:])
    assert_same_rows(
        collect_sorted_rows(result_df, *columns),
        run_reference_per_key(reference_fn, records),
    )


def test_initial_value_caps_running_min(spark):
    df = spark.createDataFrame(
        [(0, 3, -2), (1, 3, 4), (2, 5, 2)], "seq int, key int, value int"
    )
    for initial, expected in ((0, [-2, -2, 0]), (None, [-2, -2, 2])):
        min_df = running.running_min(df, KEY, ORDER, "value", initial)
        assert collect_sorted_rows(min_df, "seq", "least_so_far") == list(
            enumerate(expected)
        )


def test_totals_before_and_after_each_record(spark):
    pairs = [(2, 21), (2, 1), (5, 4), (2, 7), (2, -10), (2, 0)]
    rows = [(seq, *pair) for seq, pair in enumerate(pairs)]
    df = spark.createDataFrame(rows, "seq int, key int, value bigint")
    prior_df = running.prior_total(df, KEY, ORDER, "value")
    running_df = running.running_total(df, KEY, ORDER, "value")
    assert collect_sorted_rows(prior_df, "seq", "prior_total") == list(
        enumerate([0, 21, 0, 22, 29, 19])
    )
    assert collect_sorted_rows(running_df, "seq", "running_total") == list(
        enumerate([21, 22, 4, 29, 19, 19])
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_running_total_fails_only_on_cumulative_overflow(
    spark, configure, fine_slices, ansi
):
    def compute_totals(values):
        df = spark.createDataFrame(list(enumerate(values)), "seq int, value bigint")
        return collect_sorted_rows(
            running.running_total(df, [], ORDER, "value"), "seq", "running_total"
        )

    configure("spark.sql.ansi.enabled", ansi)
    # The running total spans the bigint range, so a slice's partial sum may not fit in 64 bits.
    extreme_values = [sign * (2**63 - 1) for sign in [-1, 1, 1, 0, -1] * 8]
    assert compute_totals(extreme_values) == list(enumerate(accumulate(extreme_values)))
    with pytest.raises(PySparkException, match="64 bits"):
        compute_totals([2**63 - 1, 1])


@pytest.mark.parametrize("case", ["ttl_running_total", "ttl_running_min"])
def test_expired_keys_are_evicted_from_saved_state(feed, case):
    source = feed(SCHEMA)
    source.through(
        CASES[case][0], [(0, "old", at(0), 1)], [(1, "new", at(TTL_MS + SLACK_MS), 1)]
    )
    assert collect_sorted_rows(source.saved_state("keys"), "key") == [("new",)]


TTL_OPERATORS = {
    "ttl_running_total": partial(expiry.ttl_running_total, order=ORDER, value="value"),
    "ttl_running_min": partial(expiry.ttl_running_min, order="seq", value="value"),
    "suppress_repeats": partial(expiry.suppress_repeats, order="seq"),
}
CLOCK_SKEW_RECORDS = [(1, "a", 10, 5), (2, "b", 200_000, 1), (3, "a", 20, 9)]


def run_with_clock_skew(feed, case, **options):
    def apply_operator(df, state):
        return TTL_OPERATORS[case](
            df, KEY, time="time", ttl_ms=TTL_MS, state=state, **options
        )

    return feed(SCHEMA).through(
        apply_operator,
        to_timestamped_rows(CLOCK_SKEW_RECORDS[:2]),
        to_timestamped_rows(CLOCK_SKEW_RECORDS[2:]),
    )


@pytest.mark.parametrize("case", TTL_OPERATORS)
def test_clock_skew_does_not_expire_other_keys_by_default(feed, case):
    _, columns, reference_fn = CASES[case]
    assert_same_rows(
        collect_sorted_rows(run_with_clock_skew(feed, case), *columns),
        run_reference_per_key(reference_fn, CLOCK_SKEW_RECORDS),
    )


@pytest.mark.parametrize("case", TTL_OPERATORS)
def test_raises_clock_regression_when_state_may_have_been_evicted(feed, case):
    with pytest.raises(expiry.ClockRegressionError):
        run_with_clock_skew(feed, case, clock_slack_ms=SLACK_MS)


@pytest.mark.parametrize("noise", [0, 25])
def test_ttl_min_handles_increasing_values_across_many_slices(
    spark, configure, fine_slices, noise
):
    configure("spark.sql.shuffle.partitions", 40)
    rng = random.Random(noise)
    records = [
        (seq, "hot", seq // 9 - rng.randint(0, noise), seq + rng.randint(0, noise))
        for seq in range(3_000)
    ]
    operator, columns, reference_fn = CASES["ttl_running_min"]
    result_df = operator(
        spark.createDataFrame(to_timestamped_rows(records), SCHEMA), None
    )
    assert_same_rows(
        collect_sorted_rows(result_df, *columns),
        run_reference_per_key(reference_fn, records),
    )


def test_ids_are_strided_by_lane(spark):
    ids_df = counting.assign_strided_ids(spark.range(-1, 7).toDF("seq"), "seq", 2)
    assert [record_id for *_, record_id in collect_sorted_rows(ids_df)] == [
        3,
        2,
        5,
        4,
        7,
        6,
        9,
        8,
    ]
