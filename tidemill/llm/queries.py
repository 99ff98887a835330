"""Predefined queries that run each corpus operator on a full stored table.

Each query takes ``(spark, data_dir)``. Where an operator returns texts or IDs, the query reports
their digests, which are sufficient to compare two runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.columns import positions
from tidemill.llm.decontamination import find_contamination
from tidemill.llm.jaccard import link_near_duplicates
from tidemill.llm.line_templates import drop_recurring_lines
from tidemill.llm.packing import explode_pieces, pack_documents
from tidemill.llm.prefix_filter import SimilarityConfig
from tidemill.llm.quality import fit_quality_model, extract_style_features
from tidemill.llm.repeats import remove_repeats
from tidemill.llm.search import top_matches
from tidemill.llm.secret_scan import (
    fit_randomness_model,
    build_labelled_samples,
    scan_secrets,
)
from tidemill.llm.tables import is_held_out, read_corpus_table, training_labels
from tidemill.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity_model

_GOOD_FROM = 0.3


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding, excluding itself.

    Components are quantised to ``floor(256 * x)``, and shorter vectors are zero-padded.
    Null vectors and vectors with a null or non-finite component are excluded.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * 256)
    # Spark orders NaN above infinity, so this check also rejects NaN.
    is_finite = F.forall(scaled, lambda x: F.abs(x) < float("inf"))
    quantised = F.transform(scaled, lambda x: F.floor(x))
    weights = F.map_from_arrays(positions(F.col("embedding")), quantised)
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), F.when(is_finite, weights).alias("weights")
    )
    matches = top_matches(vectors.filter("id % 50 = 0"), vectors, k=5, skip_own_id=True)
    return matches.withColumnRenamed("match_id", "vec_id")


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents, removing lines whose template appears in ten or more distinct texts."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return drop_recurring_lines(docs).select("doc_id", "text", "n_dropped_lines")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing 100-byte substrings that duplicate earlier text."""
    zero = F.lit(0).cast("bigint")
    n_removed = F.aggregate(
        "removed", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        (F.octet_length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        _size("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, training_labels(spark, data_dir))
    return _add_predictions(docs, model.score("text"), TOXICITY_THRESHOLD)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and report the matching items."""
    docs = read_corpus_table(spark, data_dir, "documents")
    items = F.sort_array(F.col("items").cast("array<string>"))
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        _size("hit_words").alias("n_hit"),
        _size("items").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in the packed 2048-token sequences and its token IDs' CRC-32."""
    pieces = explode_pieces(
        pack_documents(read_corpus_table(spark, data_dir, "documents"))
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and links at Jaccard >= 0.9 on 3-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return link_near_duplicates(docs, SimilarityConfig(width=3, threshold=0.9))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of rule matches."""
    docs = read_corpus_table(spark, data_dir, "documents")
    rule_kinds = ("assign", "access", "hex")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return scan_secrets(
        docs, fit_randomness_model(build_labelled_samples(docs))
    ).select(
        "doc_id",
        *(_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in rule_kinds),
        F.sha2(format_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using only the training split's positive labels."""
    features = extract_style_features(read_corpus_table(spark, data_dir, "documents"))
    model = fit_quality_model(
        features, training_labels(spark, data_dir).filter("quality = 1")
    )
    return _add_predictions(features, model.score(), _GOOD_FROM)


def _add_predictions(df: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = df.select(
        "doc_id", is_held_out("doc_id").alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _size(array: Column | str) -> Column:
    return F.size(array).cast("bigint")
