"""Test every report on typical, edge-case and empty datasets.

Deterministic reports are compared with their DuckDB reference queries. The others are checked
against their error bounds, using exact results computed by brute force in DuckDB or Python.
"""

import importlib
import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from tests.support import assert_same_rows, connect, run_ahead
from tidemill.queries import CUTOVER_MS
from tidemill.queries.catalog import REPORTS
from tidemill.queries.events_sql import EVENTS
from tidemill.queries.persons_sql import PERSON_WINDOW_JOIN_JOB
from tidemill.queries.sales_sql import SALES
from tidemill.queries.shared_sql import floor_to, window_start
from tidemill.queries.words_sql import SPLIT_TOKENS, TOKENS


def build_lateness_sql(table: str) -> str:
    """Build SQL tagging timestamped rows with their 3 s window and whether they arrived late."""
    return f"""(
        SELECT *, {window_start("event_at", 3000)} AS start_ms,
               coalesce(max(epoch_us(event_at))
                        OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                        - 10000000 >= (start_ms + 2999) * 1000, false) AS late
        FROM {table} WHERE event_at IS NOT NULL)"""


def check_lag_quantiles(rows, db):
    exact = db.sql(f"""
        WITH {EVENTS} SELECT feed_id, {floor_to("received_ms", 600_000)},
                             list_sort(list(received_ms - event_ms))
        FROM events GROUP BY 1, 2""").fetchall()
    counts_and_maxima = [(*key, len(lags), lags[-1]) for *key, lags in exact]
    assert_same_rows([row[:4] for row in rows], counts_and_maxima)
    for row, (*_, lags) in zip(sorted(rows), sorted(exact)):
        assert row.p50_ms <= row.p95_ms <= row.p99_ms
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[4:]):
            assert estimate in lags
            assert bisect_left(lags, estimate) <= (quantile + 0.005) * len(lags)
            assert bisect_right(lags, estimate) >= (quantile - 0.005) * len(lags)


def check_hot_keys(rows, db):
    exact = db.sql(f"WITH {SALES} SELECT sale_key, count(*) FROM sales GROUP BY 1")
    counts = dict(exact.fetchall())
    n = sum(counts.values())
    hot_keys = {row.sale_key for row in rows}
    assert len(hot_keys) == len(rows)
    assert hot_keys >= {key for key, count in counts.items() if count >= 0.005 * n}
    for row in rows:
        assert row.all_sales == n
        assert counts[row.sale_key] >= 0.004 * n
        assert abs(row.sales_estimate - counts[row.sale_key]) <= 0.001 * n


def check_vocabulary(rows, db):
    exact = db.sql(
        f"""
        SELECT size_s, {floor_to("ms", "(size_s * 1000)")}, count(*), count(DISTINCT token)
        FROM (SELECT *, unnest([60, 3600]) AS size_s FROM ({TOKENS})) GROUP BY 1, 2"""
    ).fetchall()
    assert_same_rows([row[:3] for row in rows], [row[:3] for row in exact])
    for row, (*_, n_distinct) in zip(sorted(rows), sorted(exact)):
        assert 1 <= row.distinct_estimate <= row.n_tokens
        assert abs(row.distinct_estimate - n_distinct) <= 0.05 * n_distinct + 2


def check_watermarked_stats(rows, db):
    windows = db.sql(f"""
        SELECT sensor, start_ms, coalesce(list(reading) FILTER (NOT late), []), list(reading)
        FROM {build_lateness_sql("readings")} GROUP BY 1, 2""").fetchall()
    rows_by_window = {row[:2]: row for row in rows}
    assert len(rows_by_window) == len(rows)
    for sensor, start_ms, on_time_readings, all_readings in windows:
        row = rows_by_window.pop((sensor, start_ms), None)
        assert len(on_time_readings) <= (row.n if row else 0) <= len(all_readings)
        for readings in (on_time_readings, all_readings):
            if row and row.n == len(readings):
                values = [value for value in readings if value is not None]
                assert row[3:] == tuple(
                    f(values) if values else None for f in (sum, min, max)
                )
    assert not rows_by_window


def check_bounded_join(rows, db):
    pairs = db.sql(f"""
        SELECT p.* EXCLUDE window_end_ms, a.late OR s.late FROM ({PERSON_WINDOW_JOIN_JOB}) p
        JOIN {build_lateness_sql("age_records")} a ON a.seq = age_seq
        JOIN {build_lateness_sql("sex_records")} s ON s.seq = sex_seq""").fetchall()
    actual = set(map(tuple, rows))
    assert len(actual) == len(rows)
    assert (
        {pair[:-1] for pair in pairs if not pair[-1]}
        <= actual
        <= {pair[:-1] for pair in pairs}
    )


def check_forecast(rows, db):
    examples = db.sql(f"""
        WITH counts AS (SELECT sensor, {window_start("received_at", 10_000)} AS ms, count(*) AS n
                        FROM readings GROUP BY 1, 2)
        SELECT c.*, coalesce(following.n, 0) FROM counts c LEFT JOIN counts following
        ON following.sensor IS NOT DISTINCT FROM c.sensor AND following.ms = c.ms + 10000
        """).fetchall()
    assert_same_rows(
        [row[:4] for row in rows], [row for row in examples if row[1] >= CUTOVER_MS]
    )
    assert all(math.isfinite(row.predicted_n) and row.predicted_n >= 0 for row in rows)
    if rows:
        training = [row[2:] for row in examples if row[1] + 10_000 < CUTOVER_MS]
        # A linear fit needs two distinct counts; otherwise use the current count as the baseline.
        can_fit = len({count for count, _ in training}) > 1
        baseline = np.poly1d(np.polyfit(*zip(*training), deg=1) if can_fit else [1, 0])
        n, next_n, predicted = np.array([row[2:] for row in rows]).T
        assert np.mean((predicted - next_n) ** 2) <= 1.05 * np.mean(
            (baseline(n) - next_n) ** 2
        )


def check_wall_clock_totals(rows, db):
    input_rows = db.sql("SELECT seq, key_id, delta FROM keyed_values").fetchall()
    assert_same_rows([(row.seq, row.key_id, row.delta) for row in rows], input_rows)
    state_by_key = {}
    for row in sorted(rows, key=lambda row: row.seq):
        updated_at, total = state_by_key.get(row.key_id, (None, 0))
        has_state = (
            updated_at is not None
            and (row.processed_at - updated_at).total_seconds() < 10
        )
        assert (row.had_state, row.running_total) == (
            has_state,
            total * has_state + (row.delta or 0),
        )
        if row.delta is not None:
            state_by_key[row.key_id] = row.processed_at, row.running_total


def check_wall_clock_windows(rows, db):
    latest_counts = {}
    for row in sorted(rows, key=lambda row: row.fire_ms):
        assert row.window_start_ms <= row.fire_ms < row.window_end_ms
        assert row.window_end_ms - row.window_start_ms == 10_000
        assert row.n > latest_counts.get((row.token, row.window_start_ms), 0)
        latest_counts[row.token, row.window_start_ms] = row.n
    token_counts = defaultdict(int)
    for (token, _), n in latest_counts.items():
        token_counts[token] += n
    assert token_counts == dict(
        db.sql(f"SELECT token, count(*) FROM ({TOKENS}) GROUP BY 1").fetchall()
    )


def check_quiet_stream(rows, db):
    input_rows = db.sql(f"SELECT seq, pos, token FROM ({SPLIT_TOKENS})").fetchall()
    assert_same_rows([row[:3] for row in rows], input_rows)
    windows = defaultdict(list)
    for row in sorted(rows):
        assert row.window_end_ms == row.stamp_ms // 10_000 * 10_000 + 10_000
        windows[row.token, row.window_end_ms].append(row)
    for (_, end_ms), words in windows.items():
        weights = [word.weight for word in words]
        early_weights = [
            word.weight for word in words if word.stamp_ms < end_ms - 5_000
        ]
        n = len(weights)
        total = sum(weights)
        min_weight_row = words[weights.index(min(weights))]
        stats = (
            n,
            total,
            min(weights),
            max(weights),
            total / n,
            total // n,
            *min_weight_row[:2],
        )
        expected = (
            *stats,
            math.prod(weights[-3:]),
            sum(early_weights) if early_weights else None,
        )
        assert {tuple(word)[6:] for word in words} == {expected}


BOUND_CHECKS = {
    "quiet_stream_word_job": check_quiet_stream,
    "approx_feed_lag_quantiles": check_lag_quantiles,
    "approx_hot_sale_keys": check_hot_keys,
    "approx_window_vocabulary": check_vocabulary,
    "stream_watermarked_stats": check_watermarked_stats,
    "stream_window_join": check_bounded_join,
    "window_load_forecast": check_forecast,
    "stream_wall_clock_ttl": check_wall_clock_totals,
    "stream_wall_clock_windows": check_wall_clock_windows,
}


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    def run_report(name, dataset):
        df = REPORTS[name](spark, data_dirs[dataset])
        return df.dtypes, df.collect()

    with run_ahead(request, run_report) as get_result:
        yield get_result


@pytest.mark.parametrize("dataset", ["typical", "odd", "empty"])
@pytest.mark.parametrize("name", REPORTS)
def test_report(request, results, data_dirs, name, dataset):
    dtypes, rows = results(request.node)
    db = connect(data_dirs[dataset])
    assert rows or dataset == "empty"
    if name in BOUND_CHECKS:
        BOUND_CHECKS[name](rows, db)
        return

    sql_module = importlib.import_module(f"{REPORTS[name].__module__}_sql")
    expected = db.sql(getattr(sql_module, name.upper()))
    assert [(column, db.sqltype(dtype)) for column, dtype in dtypes] == list(
        zip(expected.columns, expected.types)
    )
    assert_same_rows(rows, expected.fetchall())
