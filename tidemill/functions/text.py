"""Text tokenization and deterministic token weights."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.functions.numbers import require_positive

# In Java regexes, \s matches only ASCII whitespace (code points 9 to 13 and 32).
_TOKEN_PATTERN = r"\S+"
_TOKEN_OR_LEADING_EMPTY_PATTERN = r"\S+|\A(?=\s++\S|\z)"


def split_tokens(line: Column, keep_empty: bool = False) -> Column:
    """Split ``line`` on ASCII whitespace into an array of tokens.

    With ``keep_empty``, follow Java's ``String.split`` semantics: an indented line starts with an
    empty token, an empty line yields one empty token, and a whitespace-only line yields none.
    """
    pattern = _TOKEN_OR_LEADING_EMPTY_PATTERN if keep_empty else _TOKEN_PATTERN
    return F.regexp_extract_all(line, F.lit(pattern), 0)


def seeded_weight(seed: int, bound: int, *id_cols: Column) -> Column:
    """Return a uniform pseudo-random integer in ``[0, bound)`` for the record key ``id_cols``.

    The value is derived from the first eight hex digits of the MD5 of ``seed:id_cols...``. Unlike
    ``rand``, it is independent of partitioning, so task retries and batch replays reproduce it.
    """
    require_positive(bound=bound)
    hash_input = F.concat_ws(
        ":", F.lit(str(seed)), *(col.cast("string") for col in id_cols)
    )
    hash_value = F.conv(F.substring(F.md5(hash_input), 1, 8), 16, 10).cast("bigint")
    return (hash_value % bound).cast("int")


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))
