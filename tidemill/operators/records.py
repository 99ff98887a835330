"""Parse raw lines and topic records into typed rows. All operators support batch and streaming."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions import records as formats
from tidemill.functions.text import decode_utf8, seeded_weight, split_tokens
from tidemill.sources.topic import POSITION

OK = "ok"
BAD_AMOUNT = "bad_amount"


def tokenize(
    lines: DataFrame, text_col: str = "line", keep_empty: bool = False
) -> DataFrame:
    """Explode ``text_col`` into one row per ``token``, with its zero-based position ``pos``."""
    exploded_tokens = F.posexplode(split_tokens(F.col(text_col), keep_empty)).alias(
        "pos", "token"
    )
    return lines.select("*", exploded_tokens).drop(text_col)


def tokenize_with_weights(
    lines: DataFrame, seed: int, bound: int, keep_empty: bool = False
) -> DataFrame:
    """Tokenize ``line`` and assign each occurrence a seeded random ``weight`` below ``bound``."""
    weight = seeded_weight(seed, bound, F.col("seq"), F.col("pos"))
    return tokenize(lines, keep_empty=keep_empty).withColumn("weight", weight)


def decode_records(records: DataFrame) -> DataFrame:
    """Decode each topic record's key and value as UTF-8, keeping its position and timestamp."""
    return records.select(
        *POSITION,
        "appended_at",
        decode_utf8(F.col("msg_key")).alias("key_text"),
        decode_utf8(F.col("msg_value")).alias("value_text"),
    )


def parse_sales(records: DataFrame) -> DataFrame:
    """Parse valid sales from topic records into position, timestamp, ``sale_key`` and ``amount``."""
    value = F.col("value_text")
    sales = decode_records(records).select(
        *POSITION,
        "appended_at",
        formats.sale_key(value).alias("sale_key"),
        formats.sale_amount(value).alias("amount"),
    )
    return sales.filter(F.isnotnull("amount"))


def classify_sales(records: DataFrame) -> DataFrame:
    """Label each topic record with a ``status``: ok, no_value, field_count or bad_amount.

    Valid sales have ``sale_key`` and ``amount``. Only rejected records retain ``msg_value``, which
    keeps most rows small.
    """
    value = decode_utf8(F.col("msg_value"))
    is_valid = F.isnotnull("amount")
    status = (
        F.when(is_valid, OK)
        .when(F.isnull("msg_value"), "no_value")
        .when(F.col("n_fields") != formats.SALE_FIELD_COUNT, "field_count")
        .otherwise(BAD_AMOUNT)
    )
    parsed_cols = {
        "n_fields": formats.field_count(value),
        "amount": formats.sale_amount(value),
    }
    return records.withColumns(parsed_cols).select(
        *POSITION,
        "appended_at",
        status.alias("status"),
        "n_fields",
        F.when(is_valid, formats.sale_key(value)).alias("sale_key"),
        "amount",
        F.when(~is_valid, F.col("msg_value")).alias("msg_value"),
    )


def filter_valid_sales(classified: DataFrame) -> DataFrame:
    """Return the valid sales from classified records, with the columns of :func:`parse_sales`."""
    return classified.filter(F.col("status") == OK).drop(
        "status", "n_fields", "msg_value"
    )


def filter_rejected_records(classified: DataFrame) -> DataFrame:
    """Return the rejected records with their rejection reason and raw value."""
    return classified.filter(F.col("status") != OK).drop("sale_key", "amount")


def parse_events(lines: DataFrame) -> DataFrame:
    """Return the valid events, replacing ``line`` with the parsed ``code`` and ``event_ms``."""
    line = F.col("line")
    # The filter guarantees a timestamp. Making it non-nullable stops joins from re-parsing it.
    event_ms = F.coalesce(formats.event_ms(line), F.lit(0))
    parsed_cols = {"code": formats.event_code(line), "event_ms": event_ms}
    return lines.filter(formats.is_event(line)).withColumns(parsed_cols).drop("line")


def classify_event_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Label each line with a ``status`` (ok, no_line, no_time or bad_time) and parse valid lines.

    With ``strict``, an invalid line fails the query, reporting its ``seq`` and the reason.
    """
    line = F.col("line")
    is_valid = F.isnotnull("event_ms")
    reason = (
        F.when(line.isNull(), "no_line")
        .when(formats.has_second_field(line), "bad_time")
        .otherwise("no_time")
    )
    event_ms = formats.event_ms(line)
    if strict:
        error_message = F.format_string(
            "unusable event line at seq %d: %s", "seq", reason
        )
        event_ms = F.coalesce(event_ms, F.raise_error(error_message))
    return lines.withColumn("event_ms", event_ms).withColumns(
        {
            "status": F.when(is_valid, OK).otherwise(reason),
            "code": F.when(is_valid, formats.event_code(line)),
        }
    )


def filter_valid_events(classified: DataFrame) -> DataFrame:
    """Return the valid events from classified lines, with the columns of :func:`parse_events`."""
    return classified.filter(F.isnotnull("event_ms")).drop("status", "line")


def filter_rejected_lines(classified: DataFrame) -> DataFrame:
    """Return the rejected lines with their rejection reason and raw text."""
    return classified.filter(F.isnull("event_ms")).drop("code", "event_ms")
