"""A toxicity classifier trained to avoid bias against texts that mention identity groups.

The model is a sparse logistic regression on word and stem frequencies. Weights are non-negative,
so abuse cannot be diluted by a long non-toxic text. Training adds counterfactual logit pairing
(Garg et al., 2019): each labelled sentence that mentions an identity group is rewritten to mention
other groups, and any change in the score is penalised.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.batches import (
    Columns,
    make_arrow_udf,
    map_batches,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from tidemill.llm.columns import sanitize_text
from tidemill.llm.fitting import minimise_with_adam, sigmoid
from tidemill.llm.sampling import bounded_sample
from tidemill.llm.steps import Steps
from tidemill.llm.words import Words, split_words
from tidemill.plans.reuse import broadcast_if_small

TOXICITY_THRESHOLD = 0.5

# Neutral identity terms, in lowercase. Terms in the same tuple are substituted for each other.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "transgender",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indian",
        "white",
    ),
    ("female", "male", "nonbinary"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "immigrants", "men", "refugees", "women"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)

_WORD_CHARS = r"\p{L}\p{M}\p{N}"
_STEM_LENGTHS = range(3, 11)
_TERM_COUNTS_TYPE = "array<struct<term: int, count: bigint>>"
# A candidate term must be at least twice as frequent in toxic texts, and significantly so.
_MIN_LIFT = 2.0
_MIN_EVIDENCE = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model whose logit is ``bias`` plus ``weight * log2(1 + count)`` for each term.

    A term is a lowercase word, or a word prefix followed by ``*``.
    """

    weights: dict[str, float]
    bias: float

    def score(self, text_column: str) -> Column:
        """Return a toxicity score from 0 to 1, computed without a shuffle.

        The score depends only on the full text. Null and empty texts get the minimum score.
        """
        terms = list(self.weights)
        weights = np.array([*self.weights.values()])
        bias = self.bias

        def score_batch(texts: pa.Array) -> np.ndarray:
            return sigmoid(
                bias + _Features.of(_vectorise_texts(texts, terms)).times(weights)
            )

        return make_arrow_udf(score_batch, "double")(sanitize_text(text_column))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_examples: int = 20_000,
    max_terms: int = 2048,
    sparsity: float = 4.0,
    fairness: float = 5.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train on the full texts of at most ``max_examples`` labelled ids; label 1 means toxic.

    Spark counts all terms, selects up to ``max_terms`` and generates the counterfactuals. Only the
    counts of the selected terms are collected to the driver. The objective is the total log loss
    plus two penalties: ``fairness`` times the mean squared logit difference for each identity term
    in a sentence, and ``sparsity`` times ``weight / sqrt(evidence)`` for each selected term.

    Labels with a null id or value are dropped, and conflicting labels resolve to toxic. Examples
    are deduplicated by id and by text. Without toxic examples, no text is classified as toxic.
    """
    deduped_labels = (
        labels.select(
            F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
        )
        .dropna()
        .groupBy("id")
        .agg((F.max("label") == 1).alias("toxic"))
    )
    texts = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    with Steps() as steps:
        sampled_labels = steps.store(bounded_sample(deduped_labels, "id", max_examples))
        examples = steps.store(
            texts.join(broadcast_if_small(sampled_labels), "id")
            .groupBy("id", "toxic")
            .agg(F.max("text").alias("text"))
            .groupBy("text")
            .agg(F.max("toxic").alias("toxic"))
        )
        evidence = _select_informative_terms(examples, max_terms)
        vectorise = make_arrow_udf(
            partial(_vectorise_texts, terms=list(evidence)), _TERM_COUNTS_TYPE
        )
        features = examples.select("toxic", vectorise("text").alias("terms"))
        example_counts = features.groupBy("toxic", "terms").count().toArrow()
        term_diffs = (
            _generate_counterfactuals(examples, identity_terms)
            .withColumns({"old": vectorise("sentence"), "new": vectorise("swapped")})
            .groupBy(
                F.array_except("old", "new").alias("lost"),
                F.array_except("new", "old").alias("gained"),
            )
            .agg(F.sum("share").alias("count"))
            .toArrow()
        )
    l1_penalties = sparsity / np.sqrt([*evidence.values()])
    *weights, bias = (
        _fit_weights(example_counts, term_diffs, l1_penalties, fairness)
        .round(6)
        .tolist()
    )
    return ToxicityModel(
        {term: weight for term, weight in zip(evidence, weights) if weight}, bias
    )


class _Features(NamedTuple):
    """A sparse document-term matrix in coordinate (COO) format."""

    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    n_rows: int

    @classmethod
    def of(cls, term_counts: pa.Array | pa.ChunkedArray) -> "_Features":
        rows = lengths_to_parent_indices(pc.list_value_length(term_counts).to_numpy())
        terms, counts = (
            column.to_numpy() for column in pc.list_flatten(term_counts).flatten()
        )
        return cls(rows, terms, np.log2(1 + counts), len(term_counts))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.terms], self.n_rows)

    def transposed_times(self, vector: np.ndarray, n_terms: int) -> np.ndarray:
        return np.bincount(self.terms, self.values * vector[self.rows], n_terms)


def _extract_words_and_terms(texts: pa.Array) -> tuple[Words, pa.Array]:
    """Return words and terms: the vocabulary, then its stems of each length (null if too short)."""
    words = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), f"[^{_WORD_CHARS} ]+", " ")
    )
    vocabulary = words.vocabulary.cast(pa.string())
    lengths = pc.utf8_length(vocabulary)
    terms = [vocabulary]
    for length in _STEM_LENGTHS:
        eligible_words = pc.if_else(pc.greater_equal(lengths, length), vocabulary, None)
        stems = pc.utf8_slice_codeunits(eligible_words, 0, length)
        terms.append(pc.binary_join_element_wise(stems, "*", ""))
    return words, pa.concat_arrays(terms)


def _compute_term_frequencies(
    words: Words, term_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of text indices, term ids and counts.

    ``term_ids`` holds an id or null for each term from :func:`_extract_words_and_terms`.
    """
    ids_by_word = (
        term_ids.fill_null(-1).to_numpy().reshape(1 + len(_STEM_LENGTHS), -1).T
    )
    has_term = (ids_by_word >= 0).any(axis=1)[words.codes]
    matched_ids = ids_by_word[words.codes[has_term]]
    packed_keys = (
        lengths_to_parent_indices(words.counts)[has_term, None] << 32 | matched_ids
    )
    packed_keys, counts = np.unique(packed_keys[matched_ids >= 0], return_counts=True)
    return packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts


def _vectorise_texts(texts: pa.Array, terms: Sequence[str]) -> pa.Array:
    """Return the (term index, count) pairs of the ``terms`` found in each text."""
    words, batch_terms = _extract_words_and_terms(texts)
    rows, *entries = _compute_term_frequencies(
        words, pc.index_in(batch_terms, pa.array(terms, pa.string()))
    )
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(entries, ["term", "count"])
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        words, batch_terms = _extract_words_and_terms(batch["text"])
        encoded = batch_terms.dictionary_encode()
        rows, terms, _ = _compute_term_frequencies(words, encoded.indices)
        toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
        counts = (
            np.bincount(terms, mask, len(encoded.dictionary))
            for mask in (toxic, ~toxic)
        )
        yield encoded.dictionary, *counts


def _select_informative_terms(examples: DataFrame, max_terms: int) -> dict[str, float]:
    """Select the terms with the strongest evidence, in nats, of higher frequency in toxic texts."""
    n_toxic, n_clean = examples.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    lift = F.col("toxic") / max(n_toxic, 1) / ((F.col("clean") + 1) / (n_clean + 1))
    top_terms = (
        map_batches(examples, _count_terms, "term string, toxic double, clean double")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumn("evidence", F.col("toxic") * F.log(lift))
        .filter((lift >= _MIN_LIFT) & (F.col("evidence") >= _MIN_EVIDENCE))
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
    )
    return {row.term: row.evidence for row in top_terms.collect()}


def _generate_counterfactuals(
    examples: DataFrame, identity_terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Generate ``swapped`` variants of each ``sentence`` that contains an identity term.

    Each variant replaces the term with another from its group, or removes it. The ``share`` values
    of the variants for one mention sum to 1.
    """
    term_groups = F.array(
        *(F.split(F.lit(" ".join(group)), " ") for group in identity_terms)
    )
    term_groups = term_groups.cast("array<array<string>>")
    words = F.regexp_extract_all("sentence", F.lit(f"[{_WORD_CHARS}]+"), 0)

    def get_replacements(term: Column) -> Column:
        candidates = F.flatten(
            F.filter(term_groups, lambda group: F.array_contains(group, term))
        )
        return F.array_append(F.array_except(candidates, F.array(term)), "")

    term_pattern = F.concat(
        F.lit(f"(?<![{_WORD_CHARS}])"), "term", F.lit(f"(?![{_WORD_CHARS}])")
    )
    mentions = F.filter(
        words, lambda word: word.isin([t for group in identity_terms for t in group])
    )
    return (
        examples.select(
            F.explode(F.split(F.lower("text"), r"[.!?\n]+")).alias("sentence")
        )
        .withColumn("term", F.explode(F.array_distinct(mentions)))
        .withColumn("stand_ins", get_replacements(F.col("term")))
        .withColumn("stand_in", F.explode("stand_ins"))
        .select(
            "sentence",
            F.regexp_replace("sentence", term_pattern, F.col("stand_in")).alias(
                "swapped"
            ),
            (1 / F.size("stand_ins")).alias("share"),
        )
    )


def _fit_weights(
    example_counts: pa.Table,
    term_diffs: pa.Table,
    l1_penalties: np.ndarray,
    fairness: float,
) -> np.ndarray:
    """Fit the model and return the term weights followed by the bias."""
    features = _Features.of(example_counts["terms"])
    toxic = example_counts["toxic"].to_numpy()
    n_examples = example_counts["count"].to_numpy()
    removed = _Features.of(term_diffs["lost"])
    added = _Features.of(term_diffs["gained"])
    pair_weights = term_diffs["count"].to_numpy()
    n_terms = len(l1_penalties)

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        weights, bias = parameters[:-1], parameters[-1]
        errors = n_examples * (sigmoid(bias + features.times(weights)) - toxic)
        pair_grad = (
            2
            * fairness
            * pair_weights
            * (removed.times(weights) - added.times(weights))
        )
        fairness_grad = removed.transposed_times(
            pair_grad, n_terms
        ) - added.transposed_times(pair_grad, n_terms)
        weight_grad = (
            features.transposed_times(errors, n_terms) + fairness_grad + l1_penalties
        )
        # Treat the empty text as one additional non-toxic example.
        return np.append(weight_grad, errors.sum() + sigmoid(bias))

    lower_bounds = np.append(np.zeros(n_terms), -np.inf)
    return minimise_with_adam(
        compute_gradient,
        np.zeros(n_terms + 1),
        steps=1000,
        rate=0.2,
        floor=lower_bounds,
    )
