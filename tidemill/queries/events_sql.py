"""DuckDB SQL equivalents of the reports in :mod:`tidemill.queries.events`."""

from tidemill.queries.shared_sql import CUTOVER_US, epoch_millis, utc_text

_PRECEDING_ROWS = "ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

_LINES = r"""
    SELECT *, regexp_split_to_array(regexp_replace(line, '\W+$', ''), '\W+') AS fields,
           CASE WHEN line IS NULL THEN 'no_line'
                WHEN len(fields) < 2 THEN 'no_time'
                WHEN NOT regexp_full_match(fields[2], '[0-9]{1,14}') THEN 'bad_time'
                ELSE 'ok' END AS status,
           IF(status = 'ok', fields[1], NULL) AS code,
           IF(status = 'ok', fields[2], NULL)::BIGINT AS event_ms
    FROM event_lines"""

EVENTS = f"""events AS MATERIALIZED (
    SELECT seq, feed_id, code, event_ms, epoch_us(received_at) AS received_us,
           {epoch_millis("received_at")} AS received_ms,
           event_ms // 3000 * 3000 AS window_start_ms, window_start_ms + 3000 AS window_end_ms,
           max(event_ms) OVER ({_PRECEDING_ROWS}) AS seen_ms,
           coalesce(seen_ms - 10000 >= window_end_ms - 1, false) AS is_late
    FROM ({_LINES}) WHERE status = 'ok'
)"""

# Only an event that advances the maximum event time can be the first to close a window.
_CLOSERS = """closers AS (
    SELECT w.window_end_ms, min(e.seq) AS closing_seq
    FROM (SELECT DISTINCT window_end_ms FROM events) w
    JOIN (SELECT * FROM events WHERE seen_ms IS NULL OR event_ms > seen_ms) e
      ON e.event_ms - 10000 >= w.window_end_ms - 1
    GROUP BY 1
)"""


def _build_summary_sql(condition: str) -> str:
    return f"""
WITH {EVENTS}
SELECT code, count(*) AS n,
       {utc_text("min(event_ms)")} AS first_time, {utc_text("max(event_ms)")} AS last_time,
       {utc_text("window_start_ms")} AS window_start, {utc_text("window_end_ms")} AS window_end
FROM events WHERE {condition} GROUP BY code, window_start_ms, window_end_ms
"""


EVENT_TIME_SUMMARY_JOB = _build_summary_sql("NOT is_late")

EVENT_SUMMARY_BACKFILL = _build_summary_sql("true")

LATE_EVENT_CORRECTIONS = f"""
WITH {EVENTS}
SELECT code, window_start_ms, IF(bool_and(is_late), 'insert', 'update') AS merge_action,
       count(*) FILTER (NOT is_late) AS n_before, count(*) AS n_after,
       min(event_ms) AS first_ms, max(event_ms) AS last_ms
FROM events GROUP BY 1, 2 HAVING bool_or(is_late)
"""

EVENT_LINE_VALIDATION = f"""
SELECT seq, status, code, event_ms, {utc_text("event_ms")} AS event_time FROM ({_LINES})
"""

STREAM_RESEND_FILTER = f"""
WITH RECURSIVE {EVENTS}, passes AS (
    SELECT min(seq) AS seq, code, event_ms, arg_min(received_us, seq) AS received_us
    FROM events GROUP BY code, event_ms
    UNION ALL
    SELECT min(e.seq), code, event_ms, arg_min(e.received_us, e.seq)
    FROM passes p JOIN events e USING (code, event_ms)
    WHERE e.seq > p.seq AND e.received_us - p.received_us >= 10000000
    GROUP BY code, event_ms
)
SELECT seq, code, event_ms FROM passes
"""

STREAM_STRIDED_IDS = """
SELECT seq, (seq & 63)::INT AS lane,
       lane + 64 * row_number() OVER (PARTITION BY lane ORDER BY seq) AS record_id, line
FROM event_lines
"""

WATERMARK_TRACE = f"""
WITH {EVENTS}
SELECT seq, code, event_ms, greatest(event_ms, seen_ms) AS max_event_ms,
       seen_ms - 10000 AS watermark_ms, coalesce(event_ms <= watermark_ms, false) AS is_behind,
       is_late
FROM events
"""

WATERMARK_DELAY_SWEEP = f"""
WITH {EVENTS}, results AS (
    SELECT delay_ms, count(seq) AS n,
           count(*) FILTER (seen_ms - delay_ms >= window_end_ms - 1) AS late
    FROM (SELECT unnest([0, 1000, 2000, 5000, 10000, 20000, 60000, 300000])::BIGINT AS delay_ms)
    LEFT JOIN events ON true
    GROUP BY delay_ms, code, window_end_ms
)
SELECT delay_ms, sum(n)::BIGINT AS n_events, sum(late)::BIGINT AS n_late,
       n_late / nullif(n_events, 0) AS late_share, count(*) FILTER (late > 0) AS n_results_hit,
       count(*) FILTER (late > 0 AND late = n) AS n_results_lost
FROM results GROUP BY delay_ms
"""

WATERMARK_JUMP_BLAME = f"""
WITH {EVENTS}, {_CLOSERS}
SELECT c.seq, c.feed_id, c.code, c.event_ms, c.event_ms - c.received_ms AS ahead_ms,
       count(*) AS n_dropped, count(DISTINCT dropped.code) AS n_codes
FROM events dropped JOIN closers USING (window_end_ms) JOIN events c ON c.seq = closing_seq
WHERE dropped.seq > closing_seq
GROUP BY ALL
"""

WINDOW_CLOSE_LATENCY = f"""
WITH {EVENTS}, {_CLOSERS}
SELECT e.window_end_ms, closing_seq, c.received_ms - e.window_end_ms AS wait_ms,
       count(*) FILTER (closing_seq IS NULL OR e.seq <= closing_seq) AS n_kept,
       count(*) FILTER (e.seq > closing_seq) AS n_late
FROM events e LEFT JOIN closers USING (window_end_ms) LEFT JOIN events c ON c.seq = closing_seq
GROUP BY ALL
"""

PARALLEL_WATERMARK_COUNTS = f"""
WITH {EVENTS}, per_feed AS (
    SELECT seq, coalesce(max(event_ms) FILTER (feed_id = feed) OVER past, 0) - 10000 AS watermark_ms
    FROM (SELECT *, unnest((SELECT list(DISTINCT feed_id) FROM events)) AS feed FROM events)
    WINDOW past AS (PARTITION BY feed {_PRECEDING_ROWS})
)
SELECT code, window_start_ms, count(*) FILTER (slowest_ms < window_end_ms - 1) AS n_kept,
       count(*) FILTER (slowest_ms >= window_end_ms - 1) AS n_late
FROM events JOIN (SELECT seq, min(watermark_ms) AS slowest_ms FROM per_feed GROUP BY 1) USING (seq)
GROUP BY 1, 2
"""

FEED_STALLS = f"""
SELECT feed_id, first(ms - gap ORDER BY gap DESC, ms) FILTER (gap > 0) AS silent_from_ms,
       max(gap) FILTER (gap > 0) AS silence_ms, avg(gap) AS mean_gap_ms
FROM (SELECT feed_id, {epoch_millis("received_at")} AS ms,
             ms - lag(ms) OVER (PARTITION BY feed_id ORDER BY ms) AS gap
      FROM event_lines)
GROUP BY feed_id
"""

LEARNED_FEED_DELAY = f"""
WITH {EVENTS}, disorders AS (
    SELECT feed_id, received_us < {CUTOVER_US} AS trains,
           max(event_ms) OVER (PARTITION BY feed_id ORDER BY seq) - event_ms AS disorder
    FROM events
), delays AS (
    SELECT feed_id, min(disorder) AS learned
    FROM (SELECT * FROM disorders WHERE trains
          QUALIFY 100 * count(*) OVER (PARTITION BY feed_id ORDER BY disorder)
                  >= 99 * count(*) OVER (PARTITION BY feed_id))
    GROUP BY 1
)
SELECT feed_id, count(*) FILTER (trains) AS n_train, count(*) FILTER (NOT trains) AS n_test,
       coalesce(learned, 10000) AS delay_ms,
       count(*) FILTER (NOT trains AND disorder > coalesce(learned, 10000)) AS n_over_learned,
       count(*) FILTER (NOT trains AND disorder > 10000) AS n_over_default
FROM disorders LEFT JOIN delays USING (feed_id)
GROUP BY feed_id, learned
"""
