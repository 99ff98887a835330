"""Operators that prepare text corpora for training language models.

All operators take DataFrames and column names, and follow these conventions:

* IDs are integers. They may be null or duplicated; each operator documents how it handles that.
* Null text is treated as an empty string, and text of any length is processed without truncation.
* Empty input produces an empty result with the normal output schema.
* Other input columns never affect the result. Columns added by an operator overwrite any input
  columns with the same name.

Nothing else in the library imports this package.
"""
