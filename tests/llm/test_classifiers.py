"""Test the toxicity and quality classifiers on held-out texts. All examples are synthetic."""

import random

import pytest

from tests.llm.corpora import documents, generate_prose, table
from tests.support import collect_sorted_rows
from tidemill.llm.quality import fit_quality_model, extract_style_features
from tidemill.llm.sampling import bounded_sample
from tidemill.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity_model

INSULTS = ["blockhead", "nitwit", "dunce"]
EDGE_CASE_TEXTS = [None, "", " \n", "!!!", "x" * 200_000]


def labels(spark, rows):
    return table(spark, rows, "doc_id bigint, toxic int")


def toxicity(spark, model, texts):
    scored_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", model.score("text")
    )
    return [score for _, score in sorted(scored_df.collect())]


def test_fairness_penalty_allows_neutral_identity_mentions_and_flags_abuse(spark):
    rng = random.Random(0)

    def make_text(is_toxic, mention):
        noun = rng.choice(INSULTS) if is_toxic else "neighbour"
        return f"{generate_prose(rng, 8)}. That {mention} {noun} was there. {generate_prose(rng, 8)}"

    # Biased labels: the identity term appears only in texts labelled toxic, some with no insult.
    texts = [
        make_text(n % 16 > 0, "gay") if n % 4 == 0 else make_text(False, "tall")
        for n in range(400)
    ]
    docs = documents(spark, list(enumerate(texts)))
    labels_df = labels(spark, [(n, int(n % 4 == 0)) for n in range(400)])
    neutral = [make_text(False, "Gay") for _ in range(20)]
    abusive = [make_text(True, "tall") for _ in range(20)] + [
        f"{generate_prose(rng, 30_000)} “DUNCES”"
    ]

    baseline_model, fair_model = (
        fit_toxicity_model(docs, labels_df, **kwargs)
        for kwargs in ({"fairness": 0}, {})
    )
    assert min(toxicity(spark, baseline_model, neutral)) >= TOXICITY_THRESHOLD
    assert (
        max(toxicity(spark, fair_model, neutral + EDGE_CASE_TEXTS)) < TOXICITY_THRESHOLD
    )
    assert min(toxicity(spark, fair_model, abusive)) >= TOXICITY_THRESHOLD


@pytest.mark.parametrize(
    "known",
    [[], [(0, 0), (0, 0), (1, None), (None, 1), (99, 1)]],
    ids=["none", "none toxic"],
)
def test_toxicity_model_flags_nothing_without_positive_examples(spark, known):
    docs = documents(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (0, "twice"), (None, "no id")] * bool(known),
    )
    model = fit_toxicity_model(docs, labels(spark, known))
    [score] = set(toxicity(spark, model, [*EDGE_CASE_TEXTS, "dunce"]))
    assert 0 <= score < TOXICITY_THRESHOLD


def generate_low_quality_text(rng):
    words = generate_prose(rng, rng.randrange(30, 120)).split()
    variants = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:5] * 20)),
    ]
    return rng.choice(variants)


@pytest.mark.parametrize("good_share", [0.5, 0.85])
def test_quality_model_classifies_and_estimates_prior_without_negative_labels(
    spark, good_share
):
    rng = random.Random(0)
    is_good = [rng.random() < good_share for _ in range(1_500)]
    texts = [
        (
            generate_prose(rng, rng.randrange(30, 200))
            if good
            else generate_low_quality_text(rng)
        )
        for good in is_good
    ]
    trusted = [(n,) for n in range(600) if is_good[n]]
    features_df = extract_style_features(documents(spark, list(enumerate(texts))))
    model = fit_quality_model(
        features_df, table(spark, trusted, "doc_id bigint"), max_examples=1_000
    )
    held_out = (
        features_df.filter("doc_id >= 600").select("doc_id", model.score()).collect()
    )
    assert sum((score >= 0.3) == is_good[n] for n, score in held_out) >= 0.99 * len(
        held_out
    )
    assert model.prior == pytest.approx(good_share, abs=0.05)


@pytest.mark.parametrize(
    "trusted", [[], [(0,), (0,), (None,), (4,), (99,)]], ids=["none", "odd"]
)
def test_edge_case_rows_get_valid_quality_scores(spark, trusted):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "!!!"), (None, "!!!")]
    features_df = extract_style_features(documents(spark, rows))
    model = fit_quality_model(features_df, table(spark, trusted, "doc_id bigint"))
    scores = [score for (score,) in features_df.select(model.score()).collect()]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    assert len(set(scores)) <= 3 if trusted else set(scores) == {0.5}


def test_empty_input_produces_no_scores(spark):
    features_df = extract_style_features(documents(spark, []))
    assert (
        features_df.select(
            fit_quality_model(features_df, features_df).score()
        ).collect()
        == []
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        collect_sorted_rows(bounded_sample(spark.range(0, 5_000, 1, n), "id", 50))
        for n in (1, 7)
    )
    assert single_partition == multi_partition and len(single_partition) == 50
