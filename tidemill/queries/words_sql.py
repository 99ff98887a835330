"""DuckDB SQL equivalents of the queries in :mod:`tidemill.queries.words`."""

from tidemill.queries.shared_sql import SPACE, floor_to, epoch_millis

_NON_EMPTY = f"regexp_extract_all(line, '[^{SPACE}]+')"
_TRIMMED = f"regexp_replace(line, '[{SPACE}]+$', '')"
_WITH_LEADING_EMPTY = f"""
    CASE WHEN line = '' THEN [''] WHEN {_TRIMMED} = '' THEN []
         ELSE regexp_split_to_array({_TRIMMED}, '[{SPACE}]+') END"""


def _build_tokens_sql(split_expr: str, bound: int = 10) -> str:
    return f"""
    SELECT *, (('0x' || md5('42:' || seq || ':' || pos)[1:8])::BIGINT % {bound})::INT AS weight
    FROM (SELECT seq, ms, (generate_subscripts(tokens, 1) - 1)::INT AS pos, unnest(tokens) AS token
          FROM (SELECT seq, {epoch_millis("received_at")} AS ms, {split_expr} AS tokens FROM text_lines))"""


TOKENS = _build_tokens_sql(_NON_EMPTY)
SPLIT_TOKENS = _build_tokens_sql(_WITH_LEADING_EMPTY)

DOCUMENT_TOKEN_COUNTS = f"""
SELECT token, count(*) AS n
FROM (SELECT unnest({_NON_EMPTY}) AS token FROM (SELECT text AS line FROM documents))
GROUP BY token
"""

TOKEN_RANDOM_WEIGHTS = f"SELECT seq, pos, token, weight FROM ({TOKENS})"

TRENDING_WORDS = f"""
WITH counts AS (
    SELECT token, {floor_to("ms", 60_000)} AS window_start_ms, count(*) AS n
    FROM ({TOKENS}) GROUP BY 1, 2
)
SELECT c.token, c.window_start_ms, c.n, coalesce(b.n, 0) AS n_before,
       c.n / sum(c.n) OVER (PARTITION BY c.window_start_ms) AS window_share
FROM counts c
LEFT JOIN counts b ON b.token = c.token AND b.window_start_ms = c.window_start_ms - 60000
QUALIFY c.n >= 5 AND c.n >= 3 * n_before
"""

WORD_WINDOW_AGGREGATES_JOB = f"""
SELECT token, {floor_to("ms", 10_000)} + 10000 AS window_end_ms, count(*) AS n,
       sum(weight)::BIGINT AS weight_sum, min(weight) AS weight_min, max(weight) AS weight_max,
       weight_sum / n AS weight_mean, weight_sum // n AS weight_mean_int,
       first(seq ORDER BY weight, seq, pos) AS min_seq,
       first(pos ORDER BY weight, seq, pos) AS min_pos
FROM ({_build_tokens_sql(_WITH_LEADING_EMPTY)}) GROUP BY 1, 2
"""

WORD_TRIGGER_EVICTOR_JOB = f"""
SELECT token, window_start_ms, window_start_ms + after_ms AS fire_ms,
       sum(weight)::BIGINT AS weight_sum,
       IF(after_ms = 10000, list_product(list(weight ORDER BY seq DESC, pos DESC)[1:3]), NULL
       )::BIGINT AS last_product
FROM (SELECT *, {floor_to("ms", 10_000)} AS window_start_ms, unnest([5000, 10000]) AS after_ms
      FROM ({_build_tokens_sql(_WITH_LEADING_EMPTY, bound=50)}))
WHERE ms < window_start_ms + after_ms
GROUP BY token, window_start_ms, after_ms
"""

STREAM_SLIDING_WORD_COUNT = f"""
SELECT token, window_start_ms, window_start_ms + 15000 AS window_end_ms, count(*) AS n
FROM (SELECT token, {floor_to("ms", 5000)} - unnest([0, 5000, 10000]) AS window_start_ms
      FROM ({TOKENS}))
GROUP BY 1, 2
"""

WINDOW_TOP_WORDS = f"""
SELECT window_start_ms,
       (row_number() OVER (PARTITION BY window_start_ms ORDER BY n DESC, token))::INT AS place,
       token, n
FROM (SELECT {floor_to("ms", 10_000)} AS window_start_ms, token, count(*) AS n
      FROM ({TOKENS}) GROUP BY 1, 2)
QUALIFY place <= 5
"""
