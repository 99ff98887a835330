"""DuckDB SQL equivalents of the queries in :mod:`tidemill.queries.values`."""

from tidemill.queries.shared_sql import window_start

_ARRIVAL_WINDOW = "PARTITION BY key_id ORDER BY seq"
_PRECEDING_ROWS = f"{_ARRIVAL_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

RUNNING_MIN = f"""
SELECT seq, key_id, delta, min(delta) OVER ({_ARRIVAL_WINDOW}) AS least_so_far FROM keyed_values
"""

RUNNING_BALANCE_LOW = f"""
WITH balances AS (
    SELECT seq, key_id, coalesce(sum(delta) OVER ({_PRECEDING_ROWS}), 0)::BIGINT AS prior_total,
           prior_total + coalesce(delta, 0) AS running_total
    FROM keyed_values
), lows AS (
    SELECT *, min(running_total) OVER ({_ARRIVAL_WINDOW}) AS lowest_total FROM balances
)
SELECT *, min(seq) OVER (PARTITION BY key_id, lowest_total) AS lowest_seq FROM lows
"""

TTL_RUNNING_TOTAL = f"""
WITH checked AS (
    SELECT *, epoch_us(received_at) AS us,
           coalesce(us - last(IF(delta IS NULL, NULL, us) IGNORE NULLS) OVER ({_PRECEDING_ROWS})
                    < 10000000, false) AS had_state
    FROM keyed_values
)
SELECT seq, key_id, had_state,
       IF(had_state, sum(delta) OVER (PARTITION BY key_id, life ORDER BY seq), coalesce(delta, 0)
       )::BIGINT AS running_total
FROM (SELECT *, count(delta) FILTER (NOT had_state) OVER ({_ARRIVAL_WINDOW}) AS life FROM checked)
"""

LIVE_STATE_SIZE = f"""
WITH writes AS (
    SELECT coalesce(key_id::VARCHAR, '') AS key, epoch_us(received_at) AS us,
           {window_start("received_at", 5000)} + 5000 AS at_ms
    FROM keyed_values WHERE delta IS NOT NULL
), firsts AS (SELECT min(us) AS us FROM writes GROUP BY key)
SELECT at_ms, n_writes,
       (SELECT count(DISTINCT key) FROM writes
        WHERE us < tick.at_ms * 1000 AND us > (tick.at_ms - 10000) * 1000) AS keys_live,
       (SELECT count(*) FROM firsts WHERE us < tick.at_ms * 1000) AS keys_ever
FROM (SELECT at_ms, count(*) AS n_writes FROM writes GROUP BY 1) AS tick
"""

KEYED_STATE_JOB = f"""
SELECT seq, key_id, delta, least(0, min(delta) OVER ({_ARRIVAL_WINDOW})) AS least_so_far,
       coalesce(sum(delta) OVER ({_PRECEDING_ROWS}), 0)::BIGINT AS prior_total
FROM keyed_values
"""

STREAM_TTL_RUNNING_MIN = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, epoch_us(received_at) AS us, row_number() OVER ({_ARRIVAL_WINDOW}) AS place
    FROM keyed_values
), walk AS (
    SELECT seq, key_id, place, delta IS NOT NULL AS wrote, false AS live,
           delta AS held, us AS held_us
    FROM numbered WHERE place = 1
    UNION ALL
    SELECT seq, key_id, place, delta IS NOT NULL AND (NOT live OR delta <= held) AS wrote, live,
           IF(wrote, delta, held), IF(wrote, us, held_us)
    FROM (SELECT n.*, w.held, w.held_us, w.held IS NOT NULL AND n.us - w.held_us < 10000000 AS live
          FROM walk w
          JOIN numbered n ON n.key_id IS NOT DISTINCT FROM w.key_id AND n.place = w.place + 1)
)
SELECT seq, key_id, wrote, IF(wrote OR live, held, NULL) AS least_so_far FROM walk
"""

STREAM_TTL_RUNNING_TOTAL = TTL_RUNNING_TOTAL

STREAM_EARLY_RESULTS_TABLE = f"""
SELECT key_id, {window_start("received_at", 10_000)} AS window_start_ms,
       count(*) AS n, sum(delta)::BIGINT AS total
FROM keyed_values GROUP BY 1, 2
"""
