"""Finding and removing benchmark passages in training texts, with DataFrame functions only.

The hashes of the benchmark's word n-grams are broadcast, and every window of every text probes
them within the scan. Only the hits go on, to be compared word for word.
"""

import re
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.columns import text_digest, remove_at_indices
from tidemill.llm.steps import Steps, enrich_from_lookup, keep, temp_column_name
from tidemill.plans.reuse import broadcast_if_small

# All of ASCII but its letters and digits. Any other character belongs to a word.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_SEPARATOR_CHARS = "".join(re.findall(f"[{_SEPARATORS}]", bytes(range(128)).decode()))
_WORD = f"[^{_SEPARATORS}]+"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, n: int = 10, text_column: str = "text"
) -> DataFrame:
    """Add ``n_words``, and what each text shares with a ``benchmark`` of ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared with A-Z in lower
    case. An item's windows are its runs of ``n`` words; a shorter item is one window.
    ``hit_words`` lists the indices of the words inside any occurrence of a window, and ``items``
    the ids of the items that have such a window, both in rising order.

    Null and empty texts have no words, on either side. Repeated rows get the same result each.
    Items that share an id are listed once; one without an id hits words but is not listed. A
    benchmark too large to broadcast is joined by shuffle, with the same result.
    """
    hits = _find_ngram_matches(docs, benchmark, n, text_column)
    return enrich_from_lookup(
        docs.withColumn(
            "n_words", F.size(_normalised_words(text_column)).cast("bigint")
        ),
        text_digest(text_column),
        hits,
        lambda found: {
            name: F.coalesce(found[name], F.array()) for name in ("hit_words", "items")
        },
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, n: int = 10, text_column: str = "text"
) -> DataFrame:
    """The rows of ``docs`` in which :func:`find_contamination` hits no word, unchanged."""
    key = temp_column_name()
    hits = _find_ngram_matches(docs, benchmark, n, text_column).select(
        F.col("digest").alias(key)
    )
    keyed = docs.withColumn(key, text_digest(text_column))
    return keyed.join(hits.hint("merge"), key, "left_anti").drop(key)


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, n: int = 10, text_column: str = "text"
) -> DataFrame:
    """All rows, less each word that :func:`find_contamination` hits and the separators after it.

    A text without hits, a null one included, stays as it is.
    """

    def cut(found: Column) -> dict[str, Column]:
        opening = F.regexp_extract(text_column, f"^[{_SEPARATORS}]*", 0)
        pieces = F.regexp_extract_all(text_column, F.lit(f"{_WORD}[{_SEPARATORS}]*"), 0)
        rest = F.concat_ws("", opening, remove_at_indices(pieces, found["hit_words"]))
        return {text_column: F.when(found.isNull(), F.col(text_column)).otherwise(rest)}

    return enrich_from_lookup(
        docs,
        text_digest(text_column),
        _find_ngram_matches(docs, benchmark, n, text_column),
        cut,
    )


def _find_ngram_matches(
    docs: DataFrame, benchmark: DataFrame, n: int, text_column: str
) -> DataFrame:
    """``hit_words`` and ``items`` for the ``digest`` of each text that has any."""
    if n < 1:
        raise ValueError("n must be at least 1")
    with Steps() as steps:
        items = benchmark.select("item_id", _normalised_words("text").alias("words"))
        widths = F.array(F.greatest(F.least(F.size("words"), F.lit(n)), F.lit(1)))
        known = steps.store(_explode_ngrams(items, widths).drop("start").distinct())
        used_widths = [row.width for row in known.select("width").distinct().collect()]

        texts = docs.select(
            text_digest(text_column).alias("digest"),
            _normalised_words(text_column).alias("words"),
        )
        verified = (
            _explode_ngrams(texts, F.lit(used_widths).cast("array<int>"))
            .join(broadcast_if_small(known.select("hash")), "hash", "left_semi")
            .join(broadcast_if_small(known.select("window", "item_id")), "window")
        )
        covered = F.sequence("start", F.col("start") + F.col("width") - 1)
        return keep(
            verified.select("digest", "item_id", F.explode(covered).alias("word"))
            .groupBy("digest")
            .agg(
                F.sort_array(F.collect_set("word")).alias("hit_words"),
                F.sort_array(F.collect_set("item_id")).alias("items"),
            )
        )


def _normalised_words(text: str) -> Column:
    """The lower-cased words. Splitting at one character is far cheaper than matching each word."""
    spaces = " " * len(_SEPARATOR_CHARS)
    spaced = F.translate(
        text, string.ascii_uppercase + _SEPARATOR_CHARS, string.ascii_lowercase + spaces
    )
    return F.array_remove(F.split(F.coalesce(spaced, F.lit("")), " "), "")


def _explode_ngrams(rows: DataFrame, widths: Column) -> DataFrame:
    """In place of ``words``, one row for each of their runs that has one of the ``widths``."""
    last = F.size("words") - F.col("width")
    run = F.slice("words", F.col("start") + 1, F.col("width"))
    # A join key that could be null would be spelled out for every window, just to test for that.
    window = F.concat_ws(" ", run)
    return (
        rows.withColumn("width", F.explode(widths))
        .withColumn("start", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))))
        .withColumns({"hash": F.xxhash64(run), "window": window})
        .drop("words")
    )
