"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitize_text(column: str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def text_digest(text: Column | str) -> Column:
    """Return the first 128 bits of the text's SHA-256 as a shuffle key, treating null as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256).substr(1, 32))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` reads it in a loop."""
    return F.transform(F.array(value), func)[0]


def positions(array: Column) -> Column:
    """Return the zero-based indices of an array."""
    return F.transform(array, lambda _, index: index)


def remove_at_indices(array: Column, indices: Column) -> Column:
    """Remove the elements at ``indices`` from ``array`` in linear time."""

    def select_remaining(items: Column) -> Column:
        return F.transform(
            F.array_except(positions(items), indices), lambda index: items[index]
        )

    return bind(array, select_remaining)
