"""DuckDB SQL equivalents of the reports in :mod:`tidemill.queries.readings`."""

from tidemill.queries.shared_sql import epoch_millis, window_start

_START_10S = window_start("received_at", 10_000)

TUMBLING_SUM = f"""
SELECT sensor, {window_start("received_at", 3000)} AS window_start_ms,
       window_start_ms + 3000 AS window_end_ms, count(*) AS n, sum(reading)::BIGINT AS total
FROM readings GROUP BY 1, 2
"""

SLIDING_SUM = f"""
SELECT sensor, window_start_ms, window_start_ms + 15000 AS window_end_ms,
       count(*) AS n, sum(reading)::BIGINT AS total
FROM (SELECT *, {window_start("received_at", 5000)} - unnest([0, 5000, 10000]) AS window_start_ms
      FROM readings)
GROUP BY 1, 2
"""

TUMBLING_STATS = f"""
SELECT sensor, {_START_10S} + 10000 AS window_end_ms, count(reading) AS n_values,
       sum(reading)::BIGINT AS total, min(reading) AS lowest, max(reading) AS highest,
       total / n_values AS mean, total // n_values AS mean_int
FROM readings GROUP BY 1, 2
"""

TUMBLING_MIN_RECORD = f"""
SELECT sensor, {_START_10S} + 10000 AS window_end_ms, seq, reading, {epoch_millis("event_at")} AS event_ms
FROM readings WHERE reading IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor, window_end_ms ORDER BY reading, seq) = 1
"""

EARLY_FIRING_SUM = f"""
SELECT sensor, window_start_ms, window_start_ms + after_ms AS fire_ms, after_ms = 10000 AS is_final,
       count(*) AS n, sum(reading)::BIGINT AS total
FROM (SELECT *, {_START_10S} AS window_start_ms, unnest([5000, 10000]) AS after_ms FROM readings)
WHERE {epoch_millis("received_at")} < window_start_ms + after_ms
GROUP BY sensor, window_start_ms, after_ms
"""

LAST_N_PRODUCT = f"""
SELECT sensor, window_start_ms, len(kept)::INT AS n_kept, n - len(kept) AS n_evicted,
       IF(list_count(kept) = 0, NULL,
          coalesce(kept[1], 1) * coalesce(kept[2], 1) * coalesce(kept[3], 1)
       )::DECIMAL(38, 0) AS last_product
FROM (SELECT sensor, {_START_10S} AS window_start_ms, count(*) AS n,
             list(reading::HUGEINT ORDER BY seq DESC)[1:3] AS kept
      FROM readings GROUP BY 1, 2)
"""

COUNT_WINDOW_SUM = """
SELECT sensor, group_no, min(seq) AS first_seq, max(seq) AS last_seq, sum(reading)::BIGINT AS total
FROM (SELECT *, (row_number() OVER (PARTITION BY sensor ORDER BY seq) - 1) // 5 AS group_no
      FROM readings)
GROUP BY 1, 2 HAVING count(*) = 5
"""

STRIDED_IDS = """
SELECT seq, (seq & 63)::INT AS lane,
       lane + 64 * row_number() OVER (PARTITION BY lane ORDER BY seq) AS record_id
FROM readings
"""

CLIPPED_SENSOR_BASELINE = """
WITH RECURSIVE remaining AS (
    SELECT 0 AS pass, sensor, reading::HUGEINT AS x FROM readings WHERE reading IS NOT NULL
    UNION ALL
    SELECT pass + 1, sensor, x
    FROM (SELECT *, count(*) OVER s AS n, sum(x) OVER s AS total, sum(x * x) OVER s AS squares
          FROM remaining WHERE pass < 10 WINDOW s AS (PARTITION BY sensor))
    WHERE (n * x - total) * (n * x - total) <= 9 * (n * squares - total * total)
), passes AS (
    SELECT sensor, pass, count(*) AS n, sum(x) / count(*) AS mean, min(x) AS low, max(x) AS high
    FROM remaining GROUP BY 1, 2
)
SELECT sensor, (count(DISTINCT n) - 1)::INT AS n_rounds, min(n) AS n_kept,
       max(n) - min(n) AS n_removed, arg_max(mean, pass) AS mean,
       max(low)::INT AS lowest, min(high)::INT AS highest
FROM passes GROUP BY sensor
"""

STREAM_EARLY_FIRING_SUM = EARLY_FIRING_SUM

STATE_LIFETIMES = f"""
WITH gaps AS (
    SELECT *, epoch_us(received_at) - lag(epoch_us(received_at)) OVER timeline >= 10000000 AS starts
    FROM readings WHERE reading IS NOT NULL
    WINDOW timeline AS (PARTITION BY sensor ORDER BY received_at, seq)
)
SELECT sensor, min({epoch_millis("received_at")}) AS start_ms,
       max({epoch_millis("received_at")}) + 10000 AS expires_ms,
       count(*) AS n, sum(reading)::BIGINT AS total, min(reading) AS lowest
FROM (SELECT *, count(*) FILTER (starts) OVER timeline AS life
      FROM gaps WINDOW timeline AS (PARTITION BY sensor ORDER BY received_at, seq))
GROUP BY sensor, life
"""

STREAM_LAST_N_MEAN = """
SELECT seq, sensor, (count(reading) OVER recent)::INT AS n_values,
       (sum(reading) OVER recent)::BIGINT AS moving_sum, moving_sum / n_values AS moving_mean
FROM readings WINDOW recent AS (PARTITION BY sensor ORDER BY seq ROWS 2 PRECEDING)
"""

STREAM_READING_ANOMALIES = """
WITH history AS (
    SELECT seq, sensor, reading, count(*) OVER past AS n, sum(reading) OVER past AS total,
           n * sum(reading::HUGEINT * reading) OVER past - total * total AS spread,
           n * reading - total AS distance
    FROM readings WHERE reading IS NOT NULL
    WINDOW past AS (
        PARTITION BY sensor ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT seq, sensor, reading, n AS n_prior, total / n AS prior_mean,
       distance / sqrt(spread) AS z_score
FROM history WHERE n >= 10 AND spread > 0 AND distance * distance > 9 * spread
"""
