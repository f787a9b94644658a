"""Preprocess raw documents into token IDs for LLM training.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py TABLES OUTPUT

``TABLES`` is a directory with the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each stage's
output is materialized to shared storage, so losing an executor recomputes only part of one stage.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from meterlake import build_session
from meterlake.llm import bpe, decontamination, jaccard, secrets, toxicity
from meterlake.llm.queries import VOCABULARY, training_labels
from meterlake.llm.tasks import scratch_tables
from meterlake.sources.tables import read_table
from meterlake.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. All are kept if there are no toxic labels."""
    return toxicity.fit_toxicity(docs, training_labels(spark, sf_dir)).keep_harmless(
        docs
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, the first in sort order. Null and empty texts are not duplicates."""
    return jaccard.deduplicate_by_component(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` for the modified texts. No rows are dropped."""
    return secrets.redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs and their decoded text. Null text produces no tokens."""
    encoded_df = bpe.round_trip(docs, bpe.vocabulary_path(VOCABULARY))
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", "decoded"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Only the final stage's input is retained in shared storage."""
    *early_stages, (penultimate_name, penultimate_stage), (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_tables() as materialize_temp:
        for _, stage in early_stages:
            docs = materialize_temp(stage(spark, docs, sf_dir))
        docs = materialize(penultimate_stage(spark, docs, sf_dir), penultimate_name)
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    run(build_session(), tables).write.parquet(output)
