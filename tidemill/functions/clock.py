"""Time arithmetic on epoch milliseconds, independent of the session's time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_SHIFT_METADATA_KEY = "tidemill.shiftMs"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def format_interval(duration_ms: int) -> str:
    """Format a duration as an interval string for ``window`` and ``withWatermark``."""
    return f"{duration_ms} milliseconds"


def window_start(epoch_ms: Column, size_ms: int) -> Column:
    """Return the start of the epoch-aligned, half-open window containing ``epoch_ms``."""
    if size_ms < 1:
        raise ValueError(f"a window must be at least 1 ms long, got {size_ms}")
    return epoch_ms - F.pmod(epoch_ms, F.lit(size_ms))


def window_end(epoch_ms: Column, size_ms: int) -> Column:
    """Return the exclusive end of the window containing ``epoch_ms``."""
    return window_start(epoch_ms, size_ms) + size_ms


def as_utc(timestamp_ntz: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` column to a timestamp, interpreting its values as UTC."""
    return F.timestamp_micros(
        F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), timestamp_ntz)
    )


def shift_time(df: DataFrame, time_col: str, shift_ms: int) -> DataFrame:
    """Shift a timestamp column past the epoch and record the offset in the column metadata."""
    shifted_micros = F.unix_micros(time_col) + shift_ms * 1000
    range_error = F.raise_error(
        F.lit(f"{time_col} lies outside the times that a watermark can follow")
    )
    shifted_ts = F.timestamp_micros(
        F.when(shifted_micros <= 0, range_error).otherwise(shifted_micros)
    )
    return df.withColumn(time_col, shifted_ts).withMetadata(
        time_col, {_SHIFT_METADATA_KEY: shift_ms}
    )


def get_time_shift_ms(df: DataFrame, time_col: str) -> int:
    """Return the offset in milliseconds applied by :func:`shift_time`, or 0 if unshifted."""
    return df.select(time_col).schema[0].metadata.get(_SHIFT_METADATA_KEY, 0)


def format_utc(epoch_ms: Column) -> Column:
    """Format epoch milliseconds as a ``yyyy-MM-dd HH:mm:ss.SSS`` string in UTC.

    Avoids ``date_format``, which depends on the session time zone and its daylight-saving gaps.
    """
    millis = F.pmod(epoch_ms, F.lit(SECOND_MS))
    seconds = F.call_function("div", epoch_ms - millis, F.lit(SECOND_MS))
    truncated_ts = F.timestamp_add("SECOND", seconds, F.expr(_EPOCH))
    return F.concat(
        truncated_ts.cast("string"), F.lit("."), F.lpad(millis.cast("string"), 3, "0")
    )
