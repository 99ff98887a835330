"""DataFrame-to-DataFrame operators: windows, running aggregates, watermarks and joins."""
