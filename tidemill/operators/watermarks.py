"""Per-record event-time watermarks with bounded out-of-orderness.

Spark's watermark advances once per micro-batch, so which rows it drops depends on batch boundaries.
Here the watermark advances after every event: it is the maximum event time so far minus the delay.
A window closes when the watermark reaches its last millisecond, and an event is late if its window
closed before it arrived. Lateness therefore depends only on the data, which makes it auditable.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.clock import SECOND_MS, window_end, window_start
from tidemill.operators.windows import WINDOW_END
from tidemill.plans.reuse import broadcast_if_small, materialize
from tidemill.plans.scan import max_fold, least, scan
from tidemill.streaming.state import State

_NEVER_CLOSED = 2**63 - 1


@dataclass(frozen=True)
class EventTimeSpec:
    """Window size, watermark delay, and the names of the event-time and arrival-order columns."""

    size_ms: int = 3 * SECOND_MS
    delay_ms: int = 10 * SECOND_MS
    time_ms: str = "event_ms"
    order: str = "seq"

    def __post_init__(self):
        if self.size_ms < 1 or self.delay_ms < 0:
            raise ValueError(
                "the window size must be positive and the delay must not be negative"
            )

    @property
    def window_end(self) -> Column:
        """The end of the window that contains the event."""
        return window_end(F.col(self.time_ms), self.size_ms)

    @property
    def closes_up_to(self) -> Column:
        """The end of the latest window that is closed once this event has arrived."""
        return window_start(F.col(self.time_ms) - self.delay_ms + 1, self.size_ms)


def watermark_trace(
    events: DataFrame, spec: EventTimeSpec, state: State | None = None
) -> DataFrame:
    """Add ``max_event_ms``, the ``watermark_ms`` in effect on arrival, and two lateness flags.

    ``is_behind`` is true if the event time is at or before the watermark, and ``is_late`` only if
    the event's entire window is. The first event has no watermark, so both of its flags are false.
    """
    event_time = F.col(spec.time_ms)
    watermark = F.col("watermark_ms")
    folds = {
        "max_event_ms": max_fold(event_time),
        "watermark_ms": max_fold(event_time)
        .before()
        .then(lambda max_ms: max_ms - spec.delay_ms),
    }
    return scan(events, [], [spec.order], folds, state=state).withColumns(
        {
            "is_behind": F.coalesce(event_time <= watermark, F.lit(False)),
            "is_late": F.coalesce(spec.window_end - 1 <= watermark, F.lit(False)),
        }
    )


def find_window_closers(events: DataFrame, spec: EventTimeSpec) -> DataFrame:
    """Return each non-empty window's ``closer``, the sequence number of the event that closed it.

    ``closer`` is null if the window never closes. Events are only aggregated, never sorted.
    """
    first_arrivals = events.groupBy(
        spec.window_end.alias("own"), spec.closes_up_to.alias("reach")
    ).agg(F.min(spec.order).alias("first"))
    unpivot_expr = (
        f"stack(2, own, true, NULL, reach, false, first) AS ({WINDOW_END}, own, first)"
    )
    boundaries = materialize(
        first_arrivals.selectExpr(unpivot_expr)
        .groupBy(WINDOW_END)
        .agg(F.max("own").alias("has_events"), F.min("first").alias("first"))
        .withColumn("latest_first", -F.col(WINDOW_END))
    )
    closers = scan(boundaries, [], ["latest_first"], {"closer": least(F.col("first"))})
    return materialize(closers.filter("has_events").select(WINDOW_END, "closer"))


def find_multi_feed_window_closers(
    events: DataFrame, spec: EventTimeSpec, feed_col: str
) -> DataFrame:
    """Like :func:`find_window_closers`, but using the minimum of the per-feed watermarks.

    A window closes once every feed has passed it. When an event advances a feed's watermark, all
    windows beyond that feed's previous watermark must have been open until that event. The closer
    is therefore a running maximum over the windows, which avoids cross joining events with feeds.
    """
    order_col = spec.order
    first_arrivals = materialize(
        events.groupBy(
            feed_col,
            spec.window_end.alias(WINDOW_END),
            spec.closes_up_to.alias("reach"),
        ).agg(F.min(order_col).alias(order_col))
    )
    closes_up_to = F.col("reach")
    watermark_advances = (
        scan(
            first_arrivals,
            [feed_col],
            [order_col],
            {"earlier": max_fold(closes_up_to).before()},
        )
        .filter("earlier IS NULL OR reach > earlier")
        .select(
            F.coalesce(F.col("earlier") + 1, F.lit(-_NEVER_CLOSED)).alias(WINDOW_END),
            order_col,
        )
    )
    unclosed_bounds = first_arrivals.groupBy(feed_col).agg(
        (F.max(closes_up_to) + 1).alias(WINDOW_END)
    )
    boundaries = materialize(
        watermark_advances.unionByName(
            unclosed_bounds.select(WINDOW_END, F.lit(_NEVER_CLOSED).alias(order_col))
        )
        .unionByName(
            first_arrivals.select(WINDOW_END, F.lit(True).alias("own")),
            allowMissingColumns=True,
        )
        .groupBy(WINDOW_END)
        .agg(F.max("own").alias("has_events"), F.max(order_col).alias("open_until"))
    )
    closer = max_fold(F.col("open_until")).then(
        lambda seq: F.nullif(seq, F.lit(_NEVER_CLOSED))
    )
    closers = scan(boundaries, [], [WINDOW_END], {"closer": closer})
    return materialize(closers.filter("has_events").select(WINDOW_END, "closer"))


def flag_late_events(
    events: DataFrame, closers: DataFrame, spec: EventTimeSpec
) -> DataFrame:
    """Add each event's window end, that window's ``closer`` and an ``is_late`` flag."""
    is_late = F.col(spec.order) > F.col("closer")
    return (
        events.withColumn(WINDOW_END, spec.window_end)
        .join(broadcast_if_small(closers), WINDOW_END, "left")
        .withColumn("is_late", F.coalesce(is_late, F.lit(False)))
    )
