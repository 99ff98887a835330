"""Secret detection in text using only built-in DataFrame functions.

Regex rules match well-known credential formats. Other long tokens are scored by two first-order
character Markov chains, one for random strings and one for ordinary words and identifiers. Spark
counts the transitions, and the log-likelihood ratios are embedded in the plan as a constant array,
so a scan is a single pass without a shuffle.
"""

import json
import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.columns import bind
from tidemill.llm.sampling import bounded_sample

# Finding kinds, in tie-break order for findings with the same start offset.
KINDS = ("assign", "access", "hex", "random")

# Match an assignment to a name like "password", a cloud access key id, and a long hex string.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = "[0-9a-f]{24,}"
_MIN_ASSIGNED_CHARS = 6

_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_ALPHABET = "".join(_CHAR_CLASSES)
_CLASS_BY_CHAR = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
# Interpolation weight of the character-class transition probability. This smoothing keeps words
# in languages missing from the training samples from scoring as random.
_CLASS_WEIGHT = 0.4


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios of random versus ordinary text for each character bigram."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio per transition. Requires two or more characters."""
        table = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")
        log_ratio = F.aggregate(
            _transition_indices(token), F.lit(0.0), lambda acc, idx: acc + table[idx]
        )
        return log_ratio / (F.length(token) - 1)


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains from rows with a string ``sample`` and a boolean ``is_random``.

    Rows containing a null are skipped, and duplicate rows count each time. A chain without samples
    has a uniform distribution. Only the aggregated transition counts are collected to the driver.
    """
    tokens = F.regexp_extract_all("sample", F.lit(f"{_TOKEN_CHAR_PATTERN}{{2,}}"), 0)
    transition_counts = (
        samples.filter(F.isnotnull("is_random"))
        .select("is_random", F.explode(tokens).alias("run"))
        .select("is_random", F.explode(_transition_indices(F.col("run"))).alias("pair"))
        .groupBy("is_random", "pair")
        .count()
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, bigram_index, count in transition_counts.collect():
        prev_index, next_index = divmod(bigram_index, len(_ALPHABET))
        counts[is_random][_ALPHABET[prev_index], _ALPHABET[next_index]] = count
    probs = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
    )
    return RandomnessModel(
        tuple(round(math.log(p_random / p_text), 4) for p_random, p_text in probs)
    )


def build_labelled_samples(
    docs: DataFrame, text_column: str = "text", max_documents: int = 500
) -> DataFrame:
    """Build training samples for :func:`fit_randomness_model` from an unlabelled corpus.

    Samples up to ``max_documents`` whole texts. Keys matched by the regex rules are labelled
    random. Other words are labelled non-random, either alone or joined in pairs in common
    identifier styles. Digests of those pairs, in common key encodings, are also labelled random.
    """
    texts = bounded_sample(
        docs.select(F.col(text_column).alias("text")), "text", max_documents
    )
    keys = F.regexp_extract_all(
        "text", F.lit(f"{_ACCESS_KEY_PATTERN}|{_HEX_PATTERN}"), 0
    )
    prose = F.regexp_replace(
        "text", f"{_ACCESS_KEY_PATTERN}|{_HEX_PATTERN}|{_ASSIGNMENT_PATTERN}", " "
    )
    phrases = F.regexp_extract_all(prose, F.lit(r"\b[A-Za-z]{2,} [A-Za-z]{2,}"), 0)

    def choose_by_hash(phrase: Column, *variants: Column) -> Column:
        return F.elt(F.pmod(F.hash(phrase), F.lit(len(variants))) + 1, *variants)

    def make_identifier(phrase: Column) -> Column:
        flat, snake, kebab, path = (
            F.translate(phrase, " ", sep) for sep in ("", "_", "-", "/")
        )
        camel = F.translate(F.initcap(phrase), " ", "")
        numbered = F.concat(
            kebab, F.lit("-"), (F.crc32(phrase) % 10_000).cast("string")
        )
        return choose_by_hash(
            phrase, phrase, flat, snake, F.upper(snake), kebab, numbered, path, camel
        )

    def make_synthetic_key(phrase: Column) -> Column:
        digest = F.sha2(phrase, 256).substr(1, 24)
        base64 = F.base64(F.unhex(digest))
        return choose_by_hash(
            phrase, digest, base64, F.translate(base64, "+/", "-_"), F.upper(base64)
        )

    def add_label(samples: Column, is_random: bool) -> Column:
        return F.struct(samples.alias("samples"), F.lit(is_random).alias("is_random"))

    def build_samples(word_pairs: Column) -> Column:
        positives = F.concat(keys, F.transform(word_pairs, make_synthetic_key))
        return F.array(
            add_label(positives, True),
            add_label(F.transform(word_pairs, make_identifier), False),
        )

    sample_arrays = texts.select(
        F.inline(bind(F.array_distinct(phrases), build_samples))
    )
    return sample_arrays.select(F.explode("samples").alias("sample"), "is_random")


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    text_column: str = "text",
    min_chars: int = 16,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``secrets``: each finding's ``kind``, ``start`` and ``end``, sorted by start and kind.

    Offsets are in code points, with exclusive ends. Each kind reports its leftmost non-overlapping
    matches; different kinds may overlap. An ``assign`` finding spans from the name to the end of
    the value. A ``random`` finding is a token of at least ``min_chars`` letters, digits and
    ``+/_-`` that contains a letter and scores at least ``min_score``, unless a regex rule reports
    exactly the same span.

    Rows are scanned independently, regardless of ids or duplicates. A null text has no findings.
    """
    if min_chars < 2:
        raise ValueError("min_chars must be at least 2")
    text = F.coalesce(text_column, F.lit(""))

    def has_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_CHARS
        )

    def is_random(token: Column) -> Column:
        matches_rule = token.rlike(f"^(?:{_ACCESS_KEY_PATTERN}|{_HEX_PATTERN})$")
        return (
            token.rlike("[A-Za-z]") & ~matches_rule & (model.score(token) >= min_score)
        )

    def decode_kind(finding: Column) -> Column:
        kind = F.lit(list(KINDS))[finding["kind"]].alias("kind")
        return F.struct(
            kind, finding["start"].alias("start"), finding["end"].alias("end")
        )

    findings = F.concat(
        _find_match_spans(text, "assign", _ASSIGNMENT_PATTERN, has_long_value),
        _find_match_spans(text, "access", _ACCESS_KEY_PATTERN, lambda _: F.lit(True)),
        _find_match_spans(text, "hex", _HEX_PATTERN, lambda _: F.lit(True)),
        _find_match_spans(
            text, "random", f"{_TOKEN_CHAR_PATTERN}{{{min_chars},}}", is_random
        ),
    )
    return docs.withColumn("secrets", F.transform(F.sort_array(findings), decode_kind))


def _find_match_spans(
    text: Column, kind: str, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the spans of matches that satisfy ``predicate``.

    Spark does not report match offsets, so they are computed from cumulative lengths.
    """

    def build_finding(match: Column, end: Column) -> Column:
        start = end - F.length(match)
        kind_index = F.lit(KINDS.index(kind))
        span = F.struct(
            start.alias("start"), kind_index.alias("kind"), end.alias("end")
        )
        return F.when(predicate(match), span)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        strides = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        findings = F.array_compact(
            F.zip_with(matches, bind(strides, _prefix_sums), build_finding)
        )
        return F.when(F.exists(matches, predicate), findings).otherwise(F.array())

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums of a non-empty array, in blocks because each append copies the array."""
    block_size = F.ceil(F.sqrt(F.size(numbers))).cast("int")

    def scan_block(offset: Column) -> Column:
        initial_sum = F.aggregate(
            F.slice(numbers, 1, offset), F.lit(0), lambda acc, x: acc + x
        )
        totals = F.aggregate(
            F.slice(numbers, offset + 1, block_size),
            F.array(initial_sum),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )
        return F.slice(totals, 2, block_size)

    return F.flatten(
        F.transform(F.sequence(F.lit(0), F.size(numbers) - 1, block_size), scan_block)
    )


def _transition_indices(token: Column) -> Column:
    """Return the index of each character bigram in the flattened transition matrix."""

    def encode_bigrams(codes: Column) -> Column:
        next_codes = F.slice(codes, 2, F.size(codes))
        return F.transform(
            next_codes, lambda code, index: codes[index] * len(_ALPHABET) + code
        )

    chars = F.split(token, "")
    return bind(
        F.transform(chars, lambda char: F.instr(F.lit(_ALPHABET), char) - 1),
        encode_bigrams,
    )


def _transition_probabilities(counts: Counter[tuple[str, str]]) -> list[float]:
    """Return character transition probabilities, smoothed with character-class probabilities."""
    class_counts = {
        src: Counter({dst: len(dst) for dst in _CHAR_CLASSES}) for src in _CHAR_CLASSES
    }
    src_totals = Counter()
    for (src, dst), count in counts.items():
        class_counts[_CLASS_BY_CHAR[src]][_CLASS_BY_CHAR[dst]] += count
        src_totals[src] += count

    def estimate_probability(src: str, dst: str) -> float:
        dst_counts = class_counts[_CLASS_BY_CHAR[src]]
        dst_class = _CLASS_BY_CHAR[dst]
        class_prob = dst_counts[dst_class] / dst_counts.total() / len(dst_class)
        char_prob = (counts[src, dst] + class_prob) / (src_totals[src] + 1)
        return _CLASS_WEIGHT * class_prob + (1 - _CLASS_WEIGHT) * char_prob

    return [estimate_probability(src, dst) for src in _ALPHABET for dst in _ALPHABET]
