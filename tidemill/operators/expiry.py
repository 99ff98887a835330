"""Keyed state with a time to live (TTL).

State is live for a row whose timestamp is less than ``ttl_ms`` after the last write; a gap of
exactly ``ttl_ms`` expires it. Reads do not refresh the TTL, and expired state is never used.

Streaming rows can arrive with any timestamp, so by default one state row per key is retained and
results are independent of batch boundaries. ``clock_slack_ms`` bounds how far a row may lag the
maximum timestamp of earlier batches. Keys that have expired even at that bound are then evicted,
and a row that violates the bound fails the job with a :class:`ClockRegressionError`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.clock import get_time_shift_ms, window_end, window_start
from tidemill.functions.numbers import Addend
from tidemill.operators.windows import count_and_total
from tidemill.plans.expiring_min import compute_expiring_min
from tidemill.plans.reuse import join_on_keys, materialize
from tidemill.plans.scan import latest, scan, total
from tidemill.plans.slices import HotKeySlices
from tidemill.streaming.state import State


class ClockRegressionError(ValueError):
    """Raised when a row's timestamp is so old that the state it needs may have been evicted."""


def ttl_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    time: str,
    value: str,
    ttl_ms: int,
    state: State | None = None,
    clock_slack_ms: int | None = None,
    now_ms: int | None = None,
) -> DataFrame:
    """Add ``had_state`` and a ``running_total`` that resets to 0 when the state expires.

    Every non-null value is a write. A null value returns the live total without updating state.
    With a monotonic clock, pass ``now_ms`` to evict expired keys even when the batch is empty.
    """
    timestamp_us = F.unix_micros(time)
    is_write = F.isnotnull(value)
    addend = Addend.of(rows, value)
    amount = F.coalesce(addend.value, F.lit(0))
    had_state = F.coalesce(
        timestamp_us - F.col("_write.at_us") < ttl_ms * 1000, F.lit(False)
    )

    # The live total is the key's cumulative sum minus the cumulative sum at its last reset.
    last_write = latest(is_write, order, timestamp_us.alias("at_us")).before()
    last_reset = latest(
        is_write & ~had_state, order, (F.col("_sum") - amount).alias("_sum")
    )
    stages = {"_sum": total(amount), "_write": last_write}, {"_start": last_reset}
    live_total = F.when(had_state, F.col("_sum") - F.col("_start._sum")).otherwise(
        amount
    )

    horizon_us = (
        _horizon_us(rows, time, state, clock_slack_ms)
        if now_ms is None
        else now_ms * 1000
    )
    retain_condition = (
        None
        if horizon_us is None
        else F.col("_write.at_us") > horizon_us - ttl_ms * 1000
    )
    return scan(
        rows, keys, order, *stages, state=state, retain=retain_condition
    ).select(
        *rows.columns,
        had_state.alias("had_state"),
        addend.narrow(live_total).alias("running_total"),
    )


def ttl_running_min(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    time: str,
    value: str,
    ttl_ms: int,
    state: State | None = None,
    clock_slack_ms: int | None = None,
) -> DataFrame:
    """Return the keys, ``order``, ``wrote`` and ``least_so_far`` for a running minimum with a TTL.

    A non-null value updates the state if it is at most the live minimum, or if no minimum is live.
    """
    entries = rows.select(
        *keys,
        F.col(order).alias("place"),
        F.unix_micros(time).alias("at_us"),
        F.col(value).alias("amount"),
    )
    write_state = _LastWriteState(rows, keys, time, ttl_ms, state, clock_slack_ms)
    slices = HotKeySlices(entries, keys, ["place"])
    running_mins = compute_expiring_min(
        write_state.ahead_of(entries), slices, ttl_ms * 1000, write_state.keep
    )
    if state:
        running_mins = state.keep(running_mins)
        last_write_aggs = (
            F.max_by(name, F.struct("place")).alias(name)
            for name in ("at_us", "amount")
        )
        write_state.save(
            running_mins.filter("wrote").groupBy(*keys).agg(*last_write_aggs)
        )
    return running_mins.filter(F.isnotnull("place")).select(
        *keys,
        F.col("place").alias(order),
        "wrote",
        F.col("amount").alias("least_so_far"),
    )


def suppress_repeats(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    time: str,
    ttl_ms: int,
    state: State | None = None,
    clock_slack_ms: int | None = None,
) -> DataFrame:
    """Deduplicate within ``ttl_ms`` of each key's last emitted row; return the keys and ``order``.

    Dropped duplicates do not refresh the TTL, so a key can be emitted again every ``ttl_ms``. A
    single aggregation resolves keys whose rows all fall within ``ttl_ms`` of their first row or
    saved emission. Only the later rows of the remaining keys are processed sequentially.
    """
    write_state = _LastWriteState(rows, keys, time, ttl_ms, state, clock_slack_ms)
    entries = rows.select(
        *keys, F.col(order).alias("place"), F.unix_micros(time).alias("at_us")
    )
    first_entry = F.min(F.struct("place", "at_us")).alias("_first")
    key_bounds = write_state.keep(
        write_state.ahead_of(entries)
        .groupBy(*keys)
        .agg(first_entry, F.max("at_us").alias("at_us"))
    )
    is_past_ttl = F.col("at_us") - F.col("_first.at_us") >= ttl_ms * 1000
    unresolved = join_on_keys(
        entries, key_bounds.filter(is_past_ttl).drop("at_us"), keys, "inner"
    )
    # The order column is increasing, so its minimum is written exactly when no minimum is live.
    candidates = write_state.keep(
        unresolved.filter(is_past_ttl).select(*entries.columns, F.expr("place amount"))
    )
    running_mins = compute_expiring_min(
        candidates,
        HotKeySlices(candidates, keys, ["place"]),
        ttl_ms * 1000,
        write_state.keep,
    )
    emitted = key_bounds.select(*keys, "_first.*").union(
        running_mins.filter("wrote").select(*entries.columns)
    )
    if state:
        emitted = state.keep(emitted)
        write_state.save(emitted.groupBy(*keys).agg(F.max("at_us").alias("at_us")))
    return emitted.filter(F.isnotnull("place")).select(
        *keys, F.col("place").alias(order)
    )


def compute_state_lifetimes(
    rows: DataFrame, keys: Sequence[str], time: str, value: str, ttl_ms: int
) -> DataFrame:
    """Sessionize each key's writes into one row per lifetime, from ``start_ms`` to ``expires_ms``.

    Returns ``n``, ``total`` and ``lowest`` over the non-null values. On a watermarked stream, a
    lifetime is emitted and its state evicted once the watermark passes its expiry.

    To merge a hot key's rows before the shuffle, as the streaming jobs do, enable
    ``spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition``.
    """
    # Spark merges adjacent sessions, so the gap is one microsecond shorter than the TTL.
    session = F.session_window(time, f"{ttl_ms * 1000 - 1} microseconds")
    start = F.col("session_window.start")
    end = F.col("session_window.end")
    shift_ms = get_time_shift_ms(rows, time)
    one_microsecond = F.expr("INTERVAL 1 MICROSECOND")
    return (
        rows.filter(F.isnotnull(value))
        .groupBy(*keys, session)
        .agg(*count_and_total(rows, value), F.min(value).alias("lowest"))
        .select(
            *keys,
            (F.unix_millis(start) - shift_ms).alias("start_ms"),
            (F.unix_millis(end + one_microsecond) - shift_ms).alias("expires_ms"),
            "n",
            "total",
            "lowest",
        )
    )


def count_live_keys(
    writes: DataFrame, keys: Sequence[str], time: str, interval_ms: int, ttl_ms: int
) -> DataFrame:
    """Count the keys with state at the end (``at_ms``) of each interval that contains a write.

    ``keys_ever`` ignores the TTL, while ``keys_live`` excludes expired keys.
    """
    # Subtract one microsecond because a write that is exactly ttl_ms old has already expired.
    last_live_ms = (
        F.unix_millis(F.max(time) - F.expr("INTERVAL 1 MICROSECOND")) + ttl_ms
    )
    key_activity = materialize(
        writes.groupBy(
            *keys, window_end(F.unix_millis(time), interval_ms).alias("at_ms")
        ).agg(
            F.count("*").alias("n_writes"),
            window_start(last_live_ms, interval_ms).alias("until_ms"),
        )
    )
    live_keys = (
        key_activity.filter("until_ms >= at_ms")
        .select(
            *keys,
            F.explode(F.sequence("at_ms", "until_ms", F.lit(interval_ms))).alias(
                "at_ms"
            ),
        )
        .distinct()
        .select("at_ms", F.lit(1).alias("keys_live"))
    )
    new_keys = key_activity.groupBy(*keys).agg(
        F.min("at_ms").alias("at_ms"), F.lit(1).alias("keys_new")
    )
    interval_counts = materialize(
        key_activity.select("at_ms", "n_writes")
        .unionByName(live_keys, allowMissingColumns=True)
        .unionByName(new_keys.drop(*keys), allowMissingColumns=True)
        .groupBy("at_ms")
        .agg(
            F.sum("n_writes").alias("n_writes"),
            F.count("keys_live").alias("keys_live"),
            F.count("keys_new").alias("keys_new"),
        )
        .filter("n_writes > 0")
    )
    return scan(
        interval_counts, [], ["at_ms"], {"keys_ever": total(F.col("keys_new"))}
    ).drop("keys_new")


class _LastWriteState:
    """Stores each key's last write and its ``at_us`` timestamp across micro-batches."""

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        time: str,
        ttl_ms: int,
        state: State | None,
        clock_slack_ms: int | None,
    ):
        self.keep = state.keep if state else materialize
        self._keys = keys
        self._state = state
        self._ttl_us = ttl_ms * 1000
        self._evicts = clock_slack_ms is not None
        self._horizon_us = _horizon_us(rows, time, state, clock_slack_ms)

    def ahead_of(self, entries: DataFrame) -> DataFrame:
        """Union ``entries`` with the relevant saved writes, which have a null ``place``."""
        saved_writes = None
        if self._state and self._evicts:
            saved_writes = self._state.load(self._keys)
        elif self._state:
            saved_writes = self._state.load_keys_of(entries, self._keys)
        return (
            entries
            if saved_writes is None
            else entries.unionByName(saved_writes, allowMissingColumns=True)
        )

    def save(self, writes: DataFrame) -> None:
        """Save the latest ``writes`` for the keys returned by :meth:`ahead_of`."""
        if self._horizon_us is None:
            self._state.upsert(writes, self._keys)
        else:
            self._state.replace(
                writes.filter(F.col("at_us") > self._horizon_us - self._ttl_us)
            )


def _horizon_us(
    rows: DataFrame, time: str, state: State | None, clock_slack_ms: int | None
) -> int | None:
    """Advance and return the monotonic lower bound on later batches' timestamps, if any."""
    if state is None or clock_slack_ms is None:
        return None
    timestamp_us = F.unix_micros(time)
    previous_horizon, horizon = state.sibling("horizon").raise_mark(
        rows, timestamp_us - clock_slack_ms * 1000
    )
    if (
        previous_horizon is not None
        and not rows.filter(timestamp_us < previous_horizon).isEmpty()
    ):
        raise ClockRegressionError(
            f"{time} fell back to before {previous_horizon // 1000} ms, for which state has been removed;"
            " start over with a greater clock_slack_ms, or resume with none to accept the loss"
        )
    return horizon
