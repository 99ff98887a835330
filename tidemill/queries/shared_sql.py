"""DuckDB SQL fragments shared across query modules."""

from tidemill.queries import CUTOVER_MS

CUTOVER_US = CUTOVER_MS * 1000

# ASCII whitespace: code points 9 to 13 and 32.
SPACE = r"\t\n\x0B\f\r "

# Regexes over hex-encoded bytes that match a valid UTF-8 sequence or the longest prefix of a
# truncated one.
_CONTINUATION_BYTE = "[89AB]."
_THREE_BYTE_START = f"E0[AB].|E[1-9ABCEF]{_CONTINUATION_BYTE}|ED[89]."
_FOUR_BYTE_START = f"F0[9AB].|F[1-3]{_CONTINUATION_BYTE}|F48."
_VALID_UTF8 = f"[0-7].|(?:C[2-9A-F]|D.|{_THREE_BYTE_START}|(?:{_FOUR_BYTE_START}){_CONTINUATION_BYTE}){_CONTINUATION_BYTE}"
_INVALID_UTF8 = (
    f"{_THREE_BYTE_START}|(?:{_FOUR_BYTE_START})(?:{_CONTINUATION_BYTE})?|.."
)


def floor_to(number: str, step: int | str) -> str:
    """Build SQL that rounds ``number`` down to a multiple of ``step``."""
    return f"({number} - ((({number}) % {step}) + {step}) % {step})"


def epoch_millis(timestamp: str) -> str:
    """Build SQL that converts a timestamp to epoch milliseconds, rounding down."""
    return f"({floor_to(f'epoch_us({timestamp})', 1000)} // 1000)"


def window_start(timestamp: str, size_ms: int | str) -> str:
    """Build SQL for the start of a timestamp's tumbling window, in epoch milliseconds."""
    return floor_to(epoch_millis(timestamp), size_ms)


def utc_text(epoch_ms: str) -> str:
    """Build SQL that formats epoch milliseconds as a UTC timestamp string."""
    return f"strftime(make_timestamp(({epoch_ms}) * 1000), '%Y-%m-%d %H:%M:%S.%g')"


def decode_utf8(blob: str) -> str:
    """Build SQL that decodes UTF-8 bytes, replacing each invalid sequence with U+FFFD."""
    sequences = f"regexp_extract_all(hex({blob}), '{_VALID_UTF8}|{_INVALID_UTF8}')"
    sanitized = (
        f"[IF(regexp_full_match(h, '{_VALID_UTF8}'), h, 'EFBFBD') FOR h IN {sequences}]"
    )
    return f"coalesce(try(decode({blob})), decode(unhex(array_to_string({sanitized}, ''))))"
