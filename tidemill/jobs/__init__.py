"""Deployable jobs that connect a source, operators and output folders.

A streaming job takes ``(spark, source, output, checkpoint)`` and a ``trigger``, starts immediately
and returns a handle. Each result is written to a named folder under ``output``. When restarted
with the same ``checkpoint``, the job resumes without losing or duplicating rows.
"""
