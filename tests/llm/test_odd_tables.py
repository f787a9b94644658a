"""Test every operator and pipeline stage with nulls, duplicate rows, conflicting column names and empty tables."""

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from meterlake.llm import (
    decontamination,
    jaccard,
    licenses,
    quality_model,
    quality_rules,
    secrets,
    substrings,
)
from meterlake.operators import joins
from meterlake.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    requires_tokenizer_dir,
    generate_text,
)

pytestmark = requires_tokenizer_dir

CONFLICTING_COLUMN_NAMES = "label features prediction count digest tokens row value rule n_words kept findings text_hash stays".split()


def graded(spark, docs, folder):
    labels_df = read_table(spark, folder, "labels").withColumnRenamed(
        "quality", "grade"
    )
    return quality_model.fit_quality(docs, labels_df, iterations=3).select(
        docs, min_grade=0
    )


def leaks(spark, docs, folder):
    return decontamination.find_benchmark_items(
        docs, read_table(spark, folder, "benchmark")
    )


def wrap_as_step(operator):
    return lambda _spark, docs, _folder: operator(docs)


# Step name -> (function, expected row count for the 57 edge-case rows, whether input columns must be preserved).
STEPS = {
    "licenses": (wrap_as_step(licenses.scan_licenses), 57, False),
    "secrets": (wrap_as_step(secrets.scan_secrets), 57, False),
    "grades": (graded, 57, True),
    "repeats": (wrap_as_step(substrings.remove_repeats), 57, False),
    "leaks": (leaks, 1, False),
    "components": (wrap_as_step(jaccard.jaccard_components), 53, False),
    "rules": (wrap_as_step(quality_rules.apply_quality_rules), 57, False),
    "kept_by_rules": (wrap_as_step(quality_rules.keep_by_quality_rules), 46, True),
    "drop_toxic": (corpus_pipeline.drop_toxic, 37, True),
    "drop_near_copies": (corpus_pipeline.drop_near_copies, 55, True),
    "drop_contaminated": (corpus_pipeline.drop_contaminated, 56, True),
    "mask_secrets": (corpus_pipeline.mask_secrets, 57, True),
    "tokenize": (corpus_pipeline.tokenize, 57, False),
}


@pytest.fixture(scope="module")
def odd_documents(spark, corpus, tmp_path_factory):
    rng = random.Random(13)
    sample_ids = [*corpus.clean[10:30], *corpus.toxic[:20], corpus.poor[0]]
    doc_ids = [*sample_ids, *corpus.odd, 5, 5, 5, None, None, 900]
    texts = (
        [corpus.texts[doc_id] for doc_id in sample_ids]
        + EDGE_CASE_TEXTS
        + [corpus.texts[5]] * 3
    )
    texts += [
        generate_text(rng, 50),
        corpus.texts[corpus.leaks[0]],
        generate_text(rng, 250_000),
    ]
    docs = make_documents_df(
        spark,
        texts,
        doc_id=doc_ids,
        lang=[None, "en", "en"] * 19,
        source=["web", None, "web"] * 19,
    )
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    docs.withColumns(
        {column: lit("mine") for column in [*CONFLICTING_COLUMN_NAMES, "a.b"]}
    ).coalesce(2).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("name", STEPS)
def test_odd_rows(spark, corpus, odd_documents, name):
    step, expected_row_count, preserves_columns = STEPS[name]
    result_df = step(spark, odd_documents, corpus.folder)
    arrow_table = result_df.toArrow()
    assert (
        len(arrow_table) == expected_row_count
        and len(set(arrow_table.column_names)) == arrow_table.num_columns
    )
    if preserves_columns:
        assert result_df.dtypes == odd_documents.dtypes
        assert {
            value
            for column in CONFLICTING_COLUMN_NAMES
            for value in arrow_table[column].to_pylist()
        } == {"mine"}


@pytest.mark.parametrize("name", ["drop_near_copies", "drop_contaminated"])
def test_handles_edge_case_rows_without_broadcast(
    spark, corpus, odd_documents, monkeypatch, name
):
    monkeypatch.setattr(joins, "broadcast_if_small", lambda df, _max_bytes: df)
    test_odd_rows(spark, corpus, odd_documents, name)


@pytest.mark.parametrize("name", STEPS)
def test_empty_input_returns_no_rows(spark, corpus, name):
    assert (
        STEPS[name][0](spark, make_documents_df(spark, []), corpus.folder).collect()
        == []
    )


def test_pipeline_drops_only_expected_documents_and_redacts_secrets(spark, corpus):
    decoded = collect_by_doc_id(corpus_pipeline.run(spark, corpus.folder), "decoded")
    assert sorted(decoded) == [
        *corpus.clean,
        *corpus.poor,
        *corpus.secrets,
        *corpus.odd,
    ]
    assert all(
        "[</w> red acted</w> ]</w>" in decoded[doc_id] for doc_id in corpus.secrets
    )
