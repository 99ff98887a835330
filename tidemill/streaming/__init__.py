"""Streaming execution of operators: triggers, watermarks and state across micro-batches."""
