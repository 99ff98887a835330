"""Test line templates on known examples and against a brute-force reference, using synthetic pages."""

import math
import random
import re
from collections import Counter, defaultdict
from functools import cache

import pytest

from tests.llm.corpora import documents, generate_prose
from tests.support import sort_rows, collect_sorted_rows
from tidemill.llm.line_templates import (
    TemplateTreeConfig,
    drop_recurring_lines,
    recurring_templates,
)


def brute_force_drop_recurring_lines(rows, config):
    def mask_variables(line):
        return tuple("<*>" if re.search(r"\d|.@.|://", t) else t for t in line.split())

    def parse_line(line):
        tokens = mask_variables(line)
        pattern = (
            tokens if 2 * tokens.count("<*>") <= len(tokens) else tuple(line.split())
        )
        return (len(tokens), tokens[: config.leading_tokens]), pattern

    support = Counter(
        (leaf, *indexed_token)
        for text in {text for _, text in rows if text}
        for leaf, pattern in set(map(parse_line, text.split("\n")))
        for indexed_token in enumerate(pattern)
    )

    def extract_template(line):
        leaf, pattern = parse_line(line)
        counts = [
            support[leaf, *indexed_token] for indexed_token in enumerate(pattern)
        ][config.leading_tokens :]
        if not counts:
            return pattern or None
        support_cutoff = sorted(counts, reverse=True)[
            math.ceil(len(counts) * config.similarity) - 1
        ]
        literal_mask = [True] * config.leading_tokens
        literal_mask += [
            2 * count > support_cutoff and count >= config.min_documents
            for count in counts
        ]
        template = tuple(
            token if is_literal else "<*>"
            for token, is_literal in zip(pattern, literal_mask)
        )
        return template if support_cutoff >= config.min_documents else None

    docs_by_template = defaultdict(list)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            docs_by_template[extract_template(line)].append((doc_id, text))

    @cache
    def get_template_stats(template):
        ids, texts = zip(*docs_by_template[template])
        return min(
            (candidate_id for candidate_id in ids if candidate_id is not None),
            default=None,
        ), len(set(texts))

    def should_keep_line(doc_id, line):
        min_doc_id, n_texts = get_template_stats(template := extract_template(line))
        return (
            template is None or n_texts < config.min_documents or doc_id == min_doc_id
        )

    return sort_rows(
        (
            doc_id,
            text
            and "\n".join(
                line for line in text.split("\n") if should_keep_line(doc_id, line)
            ),
        )
        for doc_id, text in rows
    )


def test_masks_variable_fields_and_preserves_prose(spark):
    rng = random.Random(0)
    bodies = [
        f"Posted by {generate_prose(rng, 5)}\n\n{n} {n + 1} {n * 7}" for n in range(30)
    ]
    pages = [
        f"Page {n} of 31\n{body}\nPosted by {'x' * (n % 20 + 1)} in the  main forum"
        for n, body in enumerate(bodies)
    ]
    docs = documents(spark, list(enumerate(pages)))
    assert collect_sorted_rows(recurring_templates(docs)) == [
        ("Page <*> of <*>", 30, 0),
        ("Posted by <*> in the main forum", 30, 0),
    ]
    cleaned_df = drop_recurring_lines(docs, spare_first=False)
    assert cleaned_df.columns == [*docs.columns, "n_dropped_lines"]
    expected = [(n, body, 2) for n, body in enumerate(bodies)]
    assert (
        collect_sorted_rows(cleaned_df, "doc_id", "text", "n_dropped_lines") == expected
    )


@pytest.mark.parametrize(
    "tree", [TemplateTreeConfig(2, 0.5, 3), TemplateTreeConfig(0, 1.0, 2)]
)
def test_edge_case_rows_match_brute_force(spark, tree):
    rng = random.Random(1)

    def generate_line():
        words = ["a", "a", "a", "b", "7", "x@y.z", f"w{'w' * rng.randrange(30)}"]
        return rng.choice(["", " "]) + " ".join(rng.choices(words, k=rng.randrange(8)))

    duplicate_text = generate_prose(rng, 20)
    texts = [
        "\n".join(generate_line() for _ in range(rng.randrange(9))) for _ in range(80)
    ]
    texts += [
        None,
        "",
        "\n\n",
        *[duplicate_text] * 12,
        "a b\n" * 20_000 + generate_prose(rng, 20_000),
    ]
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (3, texts[4]),
        (None, texts[5]),
        (None, "a a a"),
    ]
    cleaned_rows = collect_sorted_rows(
        drop_recurring_lines(documents(spark, rows), tree), "doc_id", "text"
    )
    assert (
        cleaned_rows == brute_force_drop_recurring_lines(rows, tree) != sort_rows(rows)
    )
    assert [text for _, text in cleaned_rows].count(duplicate_text) == 12


def test_empty_input_produces_no_rows(spark):
    assert collect_sorted_rows(drop_recurring_lines(documents(spark, []))) == []
