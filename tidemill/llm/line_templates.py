"""Remove lines whose template recurs across documents, using a fixed-depth parse tree.

As in the Drain log parser (He et al., 2017), tokens containing digits are masked, and each line is
routed to a *leaf* by its token count and leading tokens. Within a leaf, fields that vary between
similar lines are replaced with ``<*>``.

Drain merges lines sequentially, which is order-dependent and confines each leaf to a single task.
This implementation instead counts the *support* of every token at every position in a leaf, then
keeps each line's highest-support tokens and masks the rest. Every step is an aggregation or a join,
so there is no limit on leaf size.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.columns import bind, text_digest, remove_at_indices
from tidemill.llm.steps import Steps, enrich_from_lookup, keep

WILDCARD = "<*>"
# Matches numbers, dates, versions, IDs, email addresses and URLs.
_VARIABLE_TOKEN_PATTERN = r"[0-9]|.@.|://"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for line parsing and recurring template detection.

    The first ``leading_tokens`` tokens of a line determine its leaf and are always retained.
    ``similarity`` is the minimum fraction of the remaining tokens to retain. A template is
    recurring if it appears in at least ``min_documents`` distinct texts.
    """

    leading_tokens: int = 2
    similarity: float = 0.5
    min_documents: int = 10

    def __post_init__(self) -> None:
        if (
            self.leading_tokens < 0
            or not 0 < self.similarity <= 1
            or self.min_documents < 2
        ):
            raise ValueError(f"not a usable tree: {self}")


def recurring_templates(
    docs: DataFrame,
    config: TemplateTreeConfig = TemplateTreeConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each recurring ``template`` with ``n_documents`` and its minimum ID, ``first_id``.

    Duplicate texts count as one document. See :func:`drop_recurring_lines` for edge cases.
    """
    with Steps() as steps:
        return keep(
            _aggregate_recurring_templates(
                _parse_line_templates(docs, config, id_column, text_column, steps),
                config,
            )
        )


def drop_recurring_lines(
    docs: DataFrame,
    config: TemplateTreeConfig = TemplateTreeConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    count_column: str = "n_dropped_lines",
    spare_first: bool = True,
) -> DataFrame:
    """Remove lines matching recurring templates and add the number removed as ``count_column``.

    With ``spare_first``, the document with the lowest ID for each template keeps those lines, so no
    template is removed from the corpus entirely. A null ID is first only if all those IDs are null.

    Texts are split on line feeds. Blank lines and null texts are preserved. Duplicate texts,
    including duplicate rows, count as one document, so duplication alone does not mark boilerplate.
    """
    with Steps() as steps:
        lines = _parse_line_templates(docs, config, id_column, text_column, steps)
        templates_by_digest = keep(
            steps.join_back(
                lines, _aggregate_recurring_templates(lines, config), "template"
            )
            .groupBy("digest")
            .agg(F.collect_list(F.struct("first_id", "numbers")).alias("templates"))
        )

    def build_output_columns(lookup_row: Column) -> dict[str, Column]:
        templates = lookup_row["templates"]
        if spare_first:
            templates = F.filter(
                templates, lambda t: ~t["first_id"].eqNullSafe(F.col(id_column))
            )
        line_indices = F.flatten(templates["numbers"])
        cleaned_text = F.array_join(
            remove_at_indices(F.split(text_column, "\n"), line_indices), "\n"
        )
        return {
            text_column: F.when(lookup_row.isNull(), F.col(text_column)).otherwise(
                cleaned_text
            ),
            count_column: F.coalesce(F.array_size(line_indices), F.lit(0)).cast(
                "bigint"
            ),
        }

    return enrich_from_lookup(
        docs, text_digest(text_column), templates_by_digest, build_output_columns
    )


def _aggregate_recurring_templates(
    lines: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    return (
        lines.groupBy("template")
        .agg(
            F.count_distinct("digest").alias("n_documents"),
            F.min("id").alias("first_id"),
        )
        .filter(F.col("n_documents") >= config.min_documents)
    )


def _parse_line_templates(
    docs: DataFrame,
    config: TemplateTreeConfig,
    id_column: str,
    text_column: str,
    steps: Steps,
) -> DataFrame:
    """Return each candidate ``template`` with its line ``numbers`` in each distinct text."""
    texts = docs.select(
        text_digest(text_column).alias("digest"),
        F.col(id_column).cast("bigint").alias("id"),
        F.col(text_column).alias("text"),
    )
    leaf_hashes = F.transform(
        F.split("text", "\n"), lambda line: _leaf_hash(line, config)
    )
    deduplicated_docs = steps.store(
        texts.select("digest", "id", leaf_hashes.alias("leaves"))
        .groupBy("digest")
        .agg(F.min("id").alias("id"), F.first("leaves").alias("leaves"))
    )
    # Most leaves have too few documents for a template to recur, so skip re-reading their lines.
    frequent_leaves = (
        deduplicated_docs.select(
            F.explode(F.array_distinct(F.array_compact("leaves"))).alias("leaf")
        )
        .groupBy("leaf")
        .count()
        .filter(F.col("count") >= config.min_documents)
    )
    line_leaves = deduplicated_docs.select(
        "digest", "id", F.posexplode("leaves").alias("number", "leaf")
    )
    candidate_lines = steps.store(
        steps.join_back(
            line_leaves.filter(F.isnotnull("leaf")),
            frequent_leaves,
            "leaf",
            "left_semi",
        )
        .groupBy(F.struct("digest", "id").alias("document"))
        .agg(F.collect_list(F.struct("number", "leaf")).alias("wanted"))
    )

    def mask_candidates(lines: Column) -> Column:
        return F.transform(
            "wanted", lambda c: c.withField("shape", _mask_line(lines[c["number"]]))
        )

    masked_lines = steps.store(
        texts.select(F.struct("digest", "id").alias("document"), "text")
        .join(candidate_lines.hint("merge"), "document")
        .select("document.*", F.inline(bind(F.split("text", "\n"), mask_candidates)))
        .groupBy("digest", "id", "leaf", "shape")
        .agg(F.collect_set("number").alias("numbers"))
        .withColumn("shape_key", F.xxhash64("leaf", "shape"))
    )
    lines_with_support = steps.join_back(
        masked_lines,
        _count_token_support(masked_lines, config, steps),
        "shape_key",
        "left",
    )
    lines = steps.store(
        lines_with_support.select("digest", "id", "numbers", _build_template(config))
    )
    return lines.filter(F.isnotnull("template"))


def _with_tokens(line: Column, func: Callable[[Column], Column]) -> Column:
    return bind(F.regexp_extract_all(line, F.lit(r"\S+"), 0), func)


def _mask_variable_tokens(tokens: Column) -> Column:
    return F.transform(
        tokens,
        lambda t: F.when(t.rlike(_VARIABLE_TOKEN_PATTERN), WILDCARD).otherwise(t),
    )


def _leaf_hash(line: Column, config: TemplateTreeConfig) -> Column:
    """Hash the line's path through the parse tree, returning null for a blank line."""

    def hash_path(tokens: Column) -> Column:
        prefix = _mask_variable_tokens(F.slice(tokens, 1, config.leading_tokens))
        return F.when(F.size(tokens) > 0, F.xxhash64(F.size(tokens), prefix))

    return _with_tokens(line, hash_path)


def _mask_line(line: Column) -> Column:
    """Mask variable tokens, unless they make up most of the line (e.g. a row of numbers)."""

    def render_line(tokens: Column, masked: Column) -> Column:
        is_mostly_words = 2 * F.size(F.array_remove(masked, WILDCARD)) >= F.size(tokens)
        return F.array_join(F.when(is_mostly_words, masked).otherwise(tokens), " ")

    return _with_tokens(
        line,
        lambda t: bind(_mask_variable_tokens(t), lambda masked: render_line(t, masked)),
    )


def _count_token_support(
    masked_lines: DataFrame, config: TemplateTreeConfig, steps: Steps
) -> DataFrame:
    """For each masked line, return the position and support of tokens frequent within its leaf."""
    token_positions = (
        masked_lines.groupBy("leaf", "shape_key", "shape")
        .count()
        .select("leaf", "shape_key", "count", F.posexplode(F.split("shape", " ")))
        .filter(F.col("pos") >= config.leading_tokens)
        .select(
            "shape_key", "count", "pos", F.xxhash64("leaf", "pos", "col").alias("cell")
        )
    )
    frequent_tokens = (
        token_positions.groupBy("cell")
        .agg(F.sum("count").alias("support"))
        .filter(F.col("support") >= config.min_documents)
    )
    return (
        steps.join_back(token_positions, frequent_tokens, "cell")
        .groupBy("shape_key")
        .agg(
            F.sort_array(F.collect_list(F.struct("support", "pos")), False).alias(
                "supports"
            )
        )
    )


def _build_template(config: TemplateTreeConfig) -> Column:
    """Replace variable fields in ``shape`` with ``<*>``; return null if too few tokens are frequent.

    The cutoff is the lowest support among the top tokens needed to satisfy ``similarity``. Every
    token with more than half that support is retained.
    """

    def make_field(index: Column, token: Column) -> Column:
        return F.struct(index.alias("pos"), token.alias("token"))

    def render_template(tokens: Column) -> Column:
        n_required = F.ceil(
            (F.size(tokens) - config.leading_tokens) * config.similarity
        ).cast("int")
        support_cutoff = F.get("supports", n_required - 1)["support"]
        constant_positions = F.filter(
            "supports", lambda entry: 2 * entry["support"] > support_cutoff
        )["pos"]
        suffix_positions = F.sequence(F.lit(config.leading_tokens), F.size(tokens) - 1)
        fields = F.concat(
            F.transform(
                constant_positions,
                lambda index: make_field(index, F.get(tokens, index)),
            ),
            F.transform(
                F.array_except(suffix_positions, constant_positions),
                lambda i: make_field(i, F.lit(WILDCARD)),
            ),
        )
        prefix = F.slice(tokens, 1, config.leading_tokens)
        template = F.concat_ws(" ", prefix, F.sort_array(fields)["token"])
        return F.when(n_required <= 0, F.col("shape")).when(
            support_cutoff.isNotNull(), template
        )

    return bind(F.split("shape", " "), render_template).alias("template")
