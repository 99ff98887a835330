"""Column expressions for time arithmetic, checked arithmetic, tokenization and record parsing."""
