"""Named queries that run each corpus operator on a directory of tables and summarise its output.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Long outputs are returned
as SHA-256 digests, so that two runs can be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat_ws,
    sha2,
    size,
    transform,
    when,
)

from meterlake.llm import (
    bpe,
    decontamination,
    extraction,
    jaccard,
    licenses,
    quality_model,
    quality_rules,
    secrets,
    substrings,
    toxicity,
)
from meterlake.llm.tasks import spaced_words
from meterlake.llm.training import is_held_out
from meterlake.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
POOR, READABLE_BUT_TOXIC, GOOD = range(3)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    return bpe.round_trip(
        _read_documents(spark, data_dir), bpe.vocabulary_path(VOCABULARY)
    ).select(
        "doc_id",
        "n_tokens",
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the positions of its first and last base phrase matches."""
    base_detections = F.filter("detections", lambda detection: detection["base"])
    return licenses.scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections["start"]).alias("first_word"),
        array_max(base_detections["start"]).alias("last_word"),
        array_join(array_sort(array_distinct(base_detections["label"])), ",").alias(
            "base_labels"
        ),
        array_join("licenses", ",").alias("labels"),
        col("license_score").alias("score"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's findings as ``kind:start:end``, with counts and a digest for the base kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end)), ","
        )

    return secrets.scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secrets.BASE_KINDS
        ),
        sha2(format_spans(filter_by_kind(*secrets.BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
        "n_credentials",
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade and whether it is more likely readable than poor.

    The ``quality`` and ``toxic`` labels map to three ordinal grades: poor, readable but toxic, and good.
    """
    docs = _read_documents(spark, data_dir)
    quality = col("quality")
    readable_grade = when(col("toxic") == 1, READABLE_BUT_TOXIC).otherwise(GOOD)
    grade = when(quality == 0, POOR).when(quality == 1, readable_grade)
    model = quality_model.fit_quality(
        docs, training_labels(spark, data_dir).select("doc_id", grade.alias("grade"))
    )
    return model.score(docs, min_grade=READABLE_BUT_TOXIC).select(
        "doc_id",
        "expected_grade",
        "tail_probability",
        (col("tail_probability") >= 0.5).alias("kept"),
        is_held_out().alias("held_out"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extraction.extract_articles(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and a digest of the remaining words."""
    kept_digest = sha2(concat_ws(" ", spaced_words(col("kept_text"))), 256).alias(
        "kept_sha256"
    )
    return substrings.remove_repeats(_read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", kept_digest
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document, with match evidence. Uncontaminated documents are omitted."""
    return decontamination.find_benchmark_items(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree in the near-duplicate graph."""
    return jaccard.jaccard_components(_read_documents(spark, data_dir))


def adaptive_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the quality rules for its language and source."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    checked = quality_rules.apply_quality_rules(_read_documents(spark, data_dir))
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return checked.select("doc_id", *metric_cols, "base_failed", "kept", failed_rules)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated toxicity probability."""
    docs = _read_documents(spark, data_dir)
    scored = toxicity.fit_toxicity(docs, training_labels(spark, data_dir)).score(docs)
    predicted = (col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        predicted,
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the classifier training labels, excluding the held-out set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
