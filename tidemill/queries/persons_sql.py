"""DuckDB SQL equivalents of the reports in :mod:`tidemill.queries.persons`."""

from tidemill.queries.shared_sql import floor_to, epoch_millis, window_start

PERSON_WINDOW_JOIN_JOB = f"""
SELECT a.seq AS age_seq, s.seq AS sex_seq, person_name, sex, age,
       window_start_ms, window_start_ms + 3000 AS window_end_ms
FROM (SELECT *, {window_start("event_at", 3000)} AS window_start_ms FROM age_records) a
JOIN (SELECT *, {window_start("event_at", 3000)} AS window_start_ms FROM sex_records) s
USING (person_name, window_start_ms)
"""

PERSON_WINDOW_BACKFILL = PERSON_WINDOW_JOIN_JOB

JOIN_AGE_STATS_BY_SEX = f"""
SELECT sex, {floor_to("window_start_ms", 60_000)} AS minute_start_ms,
       count(*) AS n_pairs, count(age) AS n_ages,
       min(age) AS youngest, max(age) AS oldest, avg(age) AS mean_age
FROM ({PERSON_WINDOW_JOIN_JOB}) GROUP BY 1, 2
"""

JOIN_UNMATCHED_AUDIT = f"""
WITH records AS (
    SELECT side, seq, person_name, {epoch_millis("event_at")} AS ms, {floor_to("ms", 3000)} AS start_ms
    FROM (SELECT 'age' AS side, * FROM age_records
          UNION ALL BY NAME SELECT 'sex' AS side, * FROM sex_records)
), unmatched AS (
    SELECT r.side, r.seq, r.person_name, r.ms, min(abs(r.ms - other.ms)) AS nearest_ms
    FROM records r
    LEFT JOIN records other ON other.person_name = r.person_name AND other.side <> r.side
    GROUP BY ALL HAVING count(*) FILTER (other.start_ms = r.start_ms) = 0
)
SELECT side, seq, person_name,
       CASE WHEN person_name IS NULL THEN 'no_name' WHEN ms IS NULL THEN 'no_time'
            WHEN nearest_ms IS NULL THEN 'no_partner' WHEN nearest_ms < 3000 THEN 'window_edge'
            ELSE 'too_far' END AS reason,
       nearest_ms
FROM unmatched
"""
