"""DuckDB SQL equivalents of the queries in :mod:`tidemill.queries.sales`."""

from tidemill.queries.shared_sql import CUTOVER_US, decode_utf8, floor_to, epoch_millis

_STREAM_ORDER = "ORDER BY appended_at, partition_no, msg_offset"

SALES = rf"""records AS MATERIALIZED (
    SELECT *, {epoch_millis("appended_at")} AS appended_ms,
           epoch_us(appended_at) < {CUTOVER_US} AS is_history,
           string_split(regexp_replace(value_text, '\|+$', ''), '|') AS fields,
           IF(regexp_full_match(value_text, '\|+'), 0, len(fields))::INT AS n_fields,
           CASE WHEN value_text IS NULL THEN 'no_value'
                WHEN n_fields <> 3 THEN 'field_count'
                WHEN regexp_full_match(fields[3], '[+-]?[0-9]+')
                     AND try_cast(fields[3] AS INT) IS NOT NULL THEN 'ok'
                ELSE 'bad_amount' END AS status,
           IF(status = 'ok', fields[1], NULL) AS sale_key,
           IF(status = 'ok', fields[3], NULL)::INT AS amount
    FROM (SELECT DISTINCT partition_no, msg_offset, appended_at, msg_key,
                 {decode_utf8("msg_value")} AS value_text
          FROM sales_topic)
), sales AS (
    SELECT *, (sum(amount) OVER by_key)::BIGINT AS running_total,
           row_number() OVER by_key AS n_so_far
    FROM records WHERE status = 'ok' WINDOW by_key AS (PARTITION BY sale_key {_STREAM_ORDER})
)"""

_BUFFERED = """buffered AS (
    SELECT *, row_number() OVER (PARTITION BY partition_no ORDER BY msg_offset) - 1 AS place,
           place // 3 AS batch_no, (place % 3)::INT AS slot,
           batch_no < count(*) OVER (PARTITION BY partition_no) // 3 AS released
    FROM sales
)"""

SALES_RUNNING_TOTAL_JOB = f"""
WITH {SALES} SELECT partition_no, msg_offset, sale_key, amount, running_total FROM sales
"""

SALES_BACKFILL_HANDOVER = f"""
WITH {SALES}
SELECT partition_no, msg_offset, sale_key, amount,
       (sum(IF(is_history, amount, 0)) OVER (PARTITION BY sale_key))::BIGINT AS opening_total,
       running_total
FROM sales QUALIFY NOT is_history
"""

SALES_BUFFERED_SINK_JOB = f"""
WITH {SALES}, {_BUFFERED}
SELECT partition_no, msg_offset, batch_no, slot, sale_key, amount FROM buffered WHERE released
"""

BUFFERED_SINK_PENDING = f"""
WITH {SALES}, {_BUFFERED}
SELECT partition_no, msg_offset, slot, sale_key, amount FROM buffered WHERE NOT released
"""

BUFFERED_SINK_RESCALE = f"""
WITH {SALES}, entering AS (
    SELECT *, partition_no >> 1 AS lane FROM sales
    WINDOW run AS (PARTITION BY partition_no, is_history)
    QUALIFY NOT is_history OR row_number() OVER (run {_STREAM_ORDER}) > count(*) OVER run // 3 * 3
)
SELECT partition_no, msg_offset, amount, lane,
       (row_number() OVER (PARTITION BY lane {_STREAM_ORDER}) - 1) // 3 AS batch_no,
       is_history AS carried
FROM entering QUALIFY batch_no < count(*) OVER (PARTITION BY lane) // 3
"""

BUFFER_WAIT_TIMES = f"""
WITH {SALES}, {_BUFFERED}
SELECT partition_no, count(*) FILTER (released) AS n_released,
       sum(IF(released, amount, 0))::BIGINT AS amount_released,
       count(*) FILTER (NOT released) AS n_pending,
       sum(IF(released, 0, amount))::BIGINT AS amount_pending,
       avg(wait_ms) AS mean_wait_ms, max(wait_ms) AS max_wait_ms
FROM (SELECT *, max(appended_ms) FILTER (slot = 2) OVER (PARTITION BY partition_no, batch_no)
                - appended_ms AS wait_ms
      FROM buffered)
GROUP BY partition_no
"""

STREAM_COUNT_WINDOW_SUM = f"""
WITH {SALES}
SELECT sale_key, (n_so_far - 1) // 5 AS group_no, sum(amount)::BIGINT AS total,
       arg_max(appended_ms, n_so_far) AS closed_ms
FROM sales GROUP BY 1, 2 HAVING count(*) = 5
"""

SALES_TARGET_ALERTS = f"""
WITH {SALES}
SELECT sale_key, target_amount, partition_no, msg_offset, running_total, n_so_far AS n_sales
FROM (SELECT *, unnest([10000, 100000, 1000000])::BIGINT AS target_amount FROM sales)
WHERE running_total >= target_amount
QUALIFY row_number() OVER (PARTITION BY sale_key, target_amount ORDER BY n_so_far) = 1
"""

SALES_TOTALS_UPSERT_SINK = f"""
WITH {SALES}
SELECT sale_key, count(*) AS n_sales, sum(amount)::BIGINT AS total,
       max(appended_ms) AS last_appended_ms
FROM sales GROUP BY sale_key
"""

SALES_WINDOW_ROLLUP = f"""
WITH {SALES}
SELECT sale_key, window_s, {floor_to("appended_ms", "(window_s * 1000)")} AS window_start_ms,
       count(*) AS n_sales, sum(amount)::BIGINT AS total,
       min(amount) AS lowest, max(amount) AS highest, total / n_sales AS mean
FROM (SELECT *, unnest([10, 60, 3600]) AS window_s FROM sales)
GROUP BY 1, 2, 3
"""

SALES_RECORD_VALIDATION = f"""
WITH {SALES} SELECT partition_no, msg_offset, status, n_fields, sale_key, amount FROM records
"""

SALES_STRICT_STOP_POINTS = f"""
WITH {SALES}
SELECT partition_no, stop_offset, count(*) FILTER (status = 'bad_amount') AS n_fatal,
       count(amount) FILTER (NOT blocked) AS n_before,
       coalesce(sum(amount) FILTER (NOT blocked), 0)::BIGINT AS amount_before,
       count(amount) FILTER (blocked) AS n_blocked
FROM (SELECT *, min(msg_offset) FILTER (status = 'bad_amount') OVER whole AS stop_offset,
             coalesce(msg_offset > stop_offset, false) AS blocked
      FROM records WINDOW whole AS (PARTITION BY partition_no))
GROUP BY 1, 2
"""

TOPIC_OFFSET_AUDIT = """
SELECT partition_no, sum(copies)::BIGINT AS n_rows, count(*) AS n_records,
       count(*) FILTER (copies > 1) AS n_redelivered,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (gap > 0) AS n_gaps, last_offset - first_offset + 1 - n_records AS n_missing,
       coalesce(max(gap), 0) AS longest_gap
FROM (SELECT partition_no, msg_offset, count(*) AS copies,
             msg_offset - 1 - lag(msg_offset) OVER (PARTITION BY partition_no ORDER BY msg_offset)
             AS gap
      FROM sales_topic GROUP BY 1, 2)
GROUP BY partition_no
"""

CONSUMER_GROUP_LAG = f"""
WITH {SALES}, fetched AS (
    SELECT *, bool_or(epoch_us(appended_at) >= stop_us)
              OVER (PARTITION BY group_id, partition_no ORDER BY msg_offset) AS unread
    FROM (SELECT *, unnest(['totals', 'buffer']) AS group_id,
                 {CUTOVER_US} + unnest([0, 1800000000]) AS stop_us
          FROM records)
)
SELECT group_id, partition_no, max(msg_offset) FILTER (NOT unread) AS read_offset,
       max(msg_offset) AS last_offset, count(*) FILTER (unread) AS n_unread,
       coalesce(max(appended_ms) FILTER (unread) - min(appended_ms) FILTER (unread), 0) AS behind_ms
FROM fetched GROUP BY 1, 2
"""

TOPIC_TAIL_INGEST = f"""
WITH {SALES}
SELECT partition_no, msg_offset, appended_ms, {decode_utf8("msg_key")} AS key_text, value_text
FROM records
QUALIFY coalesce(
    msg_offset > max(msg_offset) FILTER (is_history) OVER (PARTITION BY partition_no), true)
"""
