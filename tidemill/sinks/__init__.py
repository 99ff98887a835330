"""Idempotent sinks that write micro-batches to folders and keyed tables."""
