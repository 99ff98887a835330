"""DuckDB SQL equivalents of the reports in :mod:`tidemill.queries.custom`."""

from tidemill.queries.shared_sql import window_start
from tidemill.queries.words_sql import TOKENS

_READINGS = f"""(
    SELECT *, {window_start("received_at", 10_000)} + 10000 AS window_end_ms FROM readings)"""

CUSTOM_ROW_FLAT_MAP = f"""
SELECT seq, pos, token || ' ' || lead(token) OVER (PARTITION BY seq ORDER BY pos) AS word_pair,
       length(word_pair)::INT AS n_chars
FROM ({TOKENS}) QUALIFY word_pair IS NOT NULL
"""

CUSTOM_WINDOW_REDUCE = f"""
SELECT sensor, window_end_ms,
       list_reduce(list(reading::BIGINT ORDER BY seq), lambda a, b: (a + b) // 2) AS smoothed
FROM {_READINGS} WHERE reading IS NOT NULL GROUP BY 1, 2
"""

CUSTOM_MERGEABLE_AGGREGATE = f"""
SELECT sensor, window_end_ms, count(reading) AS n_values, sum(reading) / n_values AS mean,
       (n_values * sum(reading::HUGEINT * reading) - sum(reading) * sum(reading))
       / (n_values * n_values) AS pop_variance
FROM {_READINGS} GROUP BY 1, 2
"""

CUSTOM_WINDOW_FUNCTION = f"""
WITH centred AS (
    SELECT seq, sensor, window_end_ms, reading, quantile_disc(reading, 0.5) OVER w AS window_median
    FROM {_READINGS} WHERE reading IS NOT NULL
    WINDOW w AS (PARTITION BY sensor, window_end_ms) QUALIFY count(*) OVER w >= 5
)
SELECT *, quantile_disc(abs(reading::BIGINT - window_median), 0.5)
          OVER (PARTITION BY sensor, window_end_ms) AS median_deviation
FROM centred QUALIFY abs(reading::BIGINT - window_median) > 5 * median_deviation
"""

STREAM_CUSTOM_WINDOW_FUNCTION = CUSTOM_WINDOW_FUNCTION

CUSTOM_KEYED_STATE_MAP = """
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY key_id ORDER BY seq) AS place FROM keyed_values
), walk AS (
    SELECT seq, key_id, place, coalesce(delta >= 0, false) AS accepted,
           IF(accepted, delta, 0) AS balance
    FROM numbered WHERE place = 1
    UNION ALL
    SELECT n.seq, n.key_id, n.place, coalesce(w.balance + n.delta >= 0, false) AS fits,
           IF(fits, w.balance + n.delta, w.balance)
    FROM walk w JOIN numbered n ON n.key_id IS NOT DISTINCT FROM w.key_id AND n.place = w.place + 1
)
SELECT seq, key_id, accepted, balance FROM walk
"""

CUSTOM_JOIN_PROJECTION = f"""
WITH daily AS (SELECT *, {window_start("ts", 86_400_000)} AS window_start_ms FROM events)
SELECT user_id, window_start_ms, c.event_id AS click_id, p.event_id AS purchase_id,
       epoch_us(p.ts) - epoch_us(c.ts) AS gap_us
FROM daily c JOIN daily p USING (user_id, window_start_ms)
WHERE c.event_type = 'click' AND p.event_type = 'purchase'
"""
