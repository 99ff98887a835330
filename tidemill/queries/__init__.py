"""Predefined reports over a directory of captured streams.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Streaming reports replay
the captured table through a job, stopping and restarting it partway through, and return the job's
output. Each ``*_sql`` module defines the equivalent queries in DuckDB SQL.
"""

# 2025-04-01 00:00:00 UTC: default cutover for reports that split data into training and test periods.
CUTOVER_MS = 1_743_465_600_000
