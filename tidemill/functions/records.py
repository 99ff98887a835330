"""Parsers for ``key|note|amount`` sale records and ``code,epoch milliseconds`` event lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SALE_FIELD_COUNT = 3

# Matches key, note and amount (optionally signed ASCII digits). Allows trailing empty fields.
_SALE_AMOUNT_PATTERN = r"\A[^|]*+\|[^|]*+\|([+-]?[0-9]++)\|*+\z"

# Event fields are delimited by one or more characters outside A-Za-z0-9_.
_EVENT_CODE_PATTERN = r"\A\w*"
_EVENT_SECOND_FIELD_PATTERN = r"\A\w*+\W++\w"
_EVENT_TIME_PATTERN = r"\A\w*+\W++([0-9]{1,14}+)(?!\w)"


def field_count(value: Column) -> Column:
    """Count pipe-delimited fields, ignoring trailing empty fields.

    An empty string counts as one field, while a string containing only pipes counts as zero.
    """
    trimmed = F.rtrim(value, F.lit("|"))
    delimiter_count = F.octet_length(trimmed) - F.octet_length(
        F.replace(trimmed, F.lit("|"))
    )
    return F.when((trimmed == "") & (value != ""), 0).otherwise(delimiter_count + 1)


def sale_key(value: Column) -> Column:
    """Extract the key (first field) of a sale record verbatim."""
    return F.substring_index(value, "|", 1)


def sale_amount(value: Column) -> Column:
    """Parse the sale amount; null unless there are three fields and the last is a 32-bit int."""
    return F.regexp_extract(value, _SALE_AMOUNT_PATTERN, 1).try_cast("int")


def has_second_field(line: Column) -> Column:
    """Check whether an event line has a second (timestamp) field, valid or not."""
    return line.rlike(_EVENT_SECOND_FIELD_PATTERN)


def is_event(line: Column) -> Column:
    """Check whether the second field of an event line is a valid timestamp (1 to 14 digits)."""
    return line.rlike(_EVENT_TIME_PATTERN)


def event_code(line: Column) -> Column:
    """Extract the event code (first field), which is empty if the line starts with a delimiter."""
    return F.regexp_extract(line, _EVENT_CODE_PATTERN, 0)


def event_ms(line: Column) -> Column:
    """Parse the event time as epoch milliseconds, returning null if it is missing or invalid."""
    return F.regexp_extract(line, _EVENT_TIME_PATTERN, 1).try_cast("bigint")
