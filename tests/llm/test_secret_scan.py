"""Test secret scanning against Python regular expressions and on unseen tokens.

All keys and passwords here are fake test data.
"""

import random
import re
import string

import pytest

from tests.llm.corpora import documents, generate_prose, table
from tests.support import sort_rows, collect_sorted_rows
from tidemill.llm.secret_scan import (
    KINDS,
    fit_randomness_model,
    build_labelled_samples,
    scan_secrets,
)

RULES = [
    (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        6,
    ),
    (r"AKIA[A-Z0-9]+", 0, 20),
    (r"[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    *("token", "PassWord", "api_key", "apikey", "ſecret", "toKen", "=", ": ", "'", '"'),
    *("AKIA", "X7" * 4, "0af" * 4, "abc", "12345", " ", "\n", "\U0001f511", "\xe9"),
]


def brute_force_scan(text):
    findings = sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, group, min_chars) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_chars
    )
    return [(KINDS[kind], start, end) for start, kind, end in findings]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        *(generate_prose(rng, 300) for _ in range(20)),
        None,
        f"secret={'9f' * 20}",
    ]
    return fit_randomness_model(
        build_labelled_samples(documents(spark, list(enumerate(texts))))
    )


def test_rule_spans_match_python_regex(spark, model):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=120)) for _ in range(150)]
    texts += [
        None,
        "",
        "token=token:abcdefgh",
        "AKIA" + "A" * 16,
        f"\xe9 {'c0' * 12} " * 5_000,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    scanned = collect_sorted_rows(
        scan_secrets(documents(spark, rows), model), "doc_id", "secrets"
    )
    rule_findings = [
        (doc_id, [tuple(s) for s in secrets if s.kind != "random"])
        for doc_id, secrets in scanned
    ]
    assert sort_rows(rule_findings) == sort_rows(
        (doc_id, brute_force_scan(text)) for doc_id, text in rows
    )
    assert {kind for _, secrets in rule_findings for kind, *_ in secrets} == set(
        KINDS[:3]
    )


def test_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
    ]
    keys = [
        "".join(rng.choices(alphabets[n % 2], k=rng.randrange(20, 44)))
        for n in range(200)
    ]
    words = (
        "read user account table from remote server index value builder factory".split()
    )
    styles = ["_".join, "-".join, "".join, lambda parts: "".join(map(str.title, parts))]
    identifiers = [styles[n % 4](rng.sample(words, 4)) for n in range(200)]
    rows = [(int(token in keys), f"\xe9 {token} .") for token in keys + identifiers]
    scanned = collect_sorted_rows(
        scan_secrets(documents(spark, rows), model), "doc_id", "text", "secrets"
    )
    flagged_labels = [
        is_key
        for is_key, text, findings in scanned
        if findings == [("random", 2, len(text) - 2)]
    ]
    assert flagged_labels.count(1) >= 190
    assert flagged_labels.count(0) <= 2


def test_scan_plan_has_no_shuffle_or_python_udf(spark, model, capsys):
    scan_secrets(spark.range(3).selectExpr("string(id) AS text"), model).explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)


def test_empty_input_yields_neutral_model_and_no_findings(spark):
    invalid_samples = table(
        spark, [(None, True), ("abc", None)], "sample string, is_random boolean"
    )
    model = fit_randomness_model(build_labelled_samples(documents(spark, [])))
    assert model == fit_randomness_model(invalid_samples)
    assert set(model.log_ratios) == {0.0}
    assert collect_sorted_rows(scan_secrets(documents(spark, []), model)) == []
