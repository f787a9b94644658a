"""Tests for the quality rules and the quality and toxicity classifiers. All insults are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from meterlake.llm import quality_model, quality_rules, queries
from meterlake.llm.toxic_features import FEATURES, Lexicon, text_features
from meterlake.llm.toxicity import ToxicityModel, fit_toxicity
from meterlake.llm.training import labelled_sample
from tests.llm import brute_force
from tests.llm.corpora import collect_by_doc_id, make_documents_df, generate_text

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_quality_metrics_match_brute_force_without_python_udfs(spark, capsys):
    rng = random.Random(8)
    fragments = ["a ", "a ", "b ", "\n", "a b a b ", " \n", "\r\n", "#| ", "😀\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 70))) for _ in range(300)]
    metrics_df = quality_rules.measure(make_documents_df(spark, texts).repartition(2))
    assert collect_by_doc_id(metrics_df, *METRIC_COLUMNS) == dict(
        enumerate(map(brute_force.quality_measures, texts))
    )
    metrics_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_quality_rules_keep_clean_and_drop_low_quality_documents(spark, corpus):
    results = collect_by_doc_id(
        queries.adaptive_quality_rules(spark, corpus.folder), *METRIC_COLUMNS, "kept"
    )
    assert {doc_id: row[:-1] for doc_id, row in results.items()} == {
        doc_id: brute_force.quality_measures(text)
        for doc_id, text in corpus.texts.items()
    }
    assert all(results[doc_id][-1] for doc_id in corpus.clean)
    assert not any(results[doc_id][-1] for doc_id in [*corpus.poor, *corpus.odd])


def test_outlier_fences_are_per_source_with_language_fallback_for_small_sources(spark):
    rng = random.Random(9)

    def generate_code_like_text():
        return " ".join(
            word + "&" * (rng.random() < 0.5) for word in generate_text(rng, 80).split()
        )

    texts = [
        generate_code_like_text(),
        generate_code_like_text(),
        generate_code_like_text(),
        *(generate_text(rng, 80) for _ in range(900)),
        *(generate_code_like_text() for _ in range(220)),
    ]
    docs = make_documents_df(
        spark, texts, source=[None, "web", "tiny"] + ["web"] * 900 + [None] * 220
    )
    failed_rules = collect_by_doc_id(
        quality_rules.apply_quality_rules(docs), "failed_rules"
    )
    assert {
        doc_id: rules for doc_id, rules in failed_rules.items() if rules
    } == dict.fromkeys([1, 2], ["symbols_per_word"])


def test_merged_partial_sketches_match_full_sketch(spark, corpus):
    metrics_df = quality_rules.measure(
        make_documents_df(spark, corpus.texts).repartition(2)
    )
    partial_sketches = [
        quality_rules.build_sketch(metrics_df.filter(f"doc_id % 2 = {parity}"))
        for parity in (0, 1)
    ]
    expected_fences = quality_rules.compute_fences(
        quality_rules.build_sketch(metrics_df)
    )
    assert (
        quality_rules.compute_fences(
            partial_sketches[0].union(partial_sketches[1])
        ).collect()
        == expected_fences.collect()
    )


def test_ordinal_loss_gradient_matches_finite_differences():
    rng = random.Random(10)
    features = quality_model.hashed_features(
        pa.array([generate_text(rng, 12) for _ in range(20)] + [""])
    )
    levels = np.arange(21) % 4
    np_rng = np.random.default_rng(0)
    params = np_rng.normal(size=(1 << quality_model.FEATURE_BITS) + 3) / 3
    loss, gradient = quality_model.ordinal_loss(params, features, levels, 0.01)
    for index in [*features.columns[:3], -3, -2, -1]:
        perturbed = params.copy()
        perturbed[index] += 1e-6
        numerical_gradient = (
            quality_model.ordinal_loss(perturbed, features, levels, 0.01)[0] - loss
        ) / 1e-6
        assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-3)


def test_quality_model_predicts_ordinal_grades_for_held_out_documents(spark, tmp_path):
    rng = random.Random(12)
    grades = [rng.choice([1, 2, 3, 5]) for _ in range(500)]
    noise_rates = {1: 0.8, 2: 0.4, 3: 0.15, 5: 0.0}
    texts = [
        " ".join(
            word + "$$" * (rng.random() < noise_rates[g])
            for word in generate_text(rng, 150).split()
        )
        for g in grades
    ]
    docs = make_documents_df(spark, texts)
    labels = spark.createDataFrame(
        list(enumerate(grades[:400])), "doc_id long, grade int"
    )
    quality_model.fit_quality(docs, labels).save(spark, str(tmp_path / "model.json"))
    model = quality_model.QualityModel.load(spark, str(tmp_path / "model.json"))
    assert (
        model.grades.tolist() == [1, 2, 3, 5] and (np.diff(model.thresholds) > 0).all()
    )
    scores = collect_by_doc_id(
        model.score(docs.filter("doc_id >= 400"), min_grade=3),
        "expected_grade",
        "tail_probability",
    )
    assert (
        np.mean(
            [
                abs(predicted - grades[doc_id])
                for doc_id, (predicted, _) in scores.items()
            ]
        )
        < 0.2
    )
    assert (
        np.mean(
            [
                (tail_prob >= 0.5) == (grades[doc_id] >= 3)
                for doc_id, (_, tail_prob) in scores.items()
            ]
        )
        >= 0.95
    )


def test_quality_classifier_drops_only_low_quality_held_out_documents(spark, corpus):
    graded_df = queries.quality_grades(spark, corpus.folder)
    keep_flags = collect_by_doc_id(
        graded_df.filter(f"held_out AND doc_id < {corpus.odd.start}"), "kept"
    )
    assert keep_flags == {doc_id: doc_id not in corpus.poor for doc_id in keep_flags}


def test_detects_held_out_toxic_documents_across_languages(spark, corpus):
    results = collect_by_doc_id(
        queries.toxicity_scores(spark, corpus.folder), "held_out", "score", "predicted"
    )
    assert results.keys() == corpus.texts.keys() and all(
        0 <= score <= 1 for _, score, _ in results.values()
    )
    squared_errors = [
        (score - (doc_id in corpus.toxic)) ** 2
        for doc_id, (held_out, score, _) in results.items()
        if held_out
    ]
    assert len(squared_errors) > 70 and np.mean(squared_errors) < 0.01


def test_toxicity_model_scores_match_after_save_and_load(spark, corpus, tmp_path):
    docs = make_documents_df(spark, corpus.texts)
    model = fit_toxicity(docs, queries.training_labels(spark, corpus.folder), n_trees=2)
    model.save(spark, str(tmp_path / "model"))
    loaded = ToxicityModel.load(spark, str(tmp_path / "model"))
    assert collect_by_doc_id(loaded.score(docs), "toxicity") == collect_by_doc_id(
        model.score(docs), "toxicity"
    )


def test_extracts_dense_features_from_sentence():
    empty_lexicon = Lexicon(np.empty(0, np.uint64), np.empty(0, np.int8))
    word_features, sentence_features = text_features(
        pa.array(["idiot", "YOU are an id1ot!"]), empty_lexicon
    )["features"].to_pylist()
    assert word_features[FEATURES.index("second_person_proximity")] == 0
    assert {
        name: value for name, value in zip(FEATURES, sentence_features) if value
    } == {
        **dict.fromkeys(
            ["offensive_density", "insult_density", "second_person_density"], 0.25
        ),
        **dict.fromkeys(
            ["exclamation_rate", "punctuation_rate", "obfuscation_rate"], 0.25
        ),
        **{"offensive_words": 1, "second_person_proximity": 1, "capital_rate": 0.75},
    }


def test_training_sample_is_bounded_and_deduplicated(spark):
    docs = make_documents_df(
        spark, ["b", "a", None, "c", "d"], doc_id=[1, 1, 2, 3, None]
    )
    labels = spark.createDataFrame(
        [(1, 0), (1, 1), (2, 0), (3, None), (None, 1), (9, 1)], "doc_id long, toxic int"
    )
    assert sorted(map(tuple, labelled_sample(docs, labels, "toxic", 10).collect())) == [
        (0, ""),
        (1, "a"),
    ]
    assert labelled_sample(docs, labels, "toxic", 1).count() == 1


@pytest.mark.parametrize("label, expected", [(None, 0), (0, 0), (1, 1)])
def test_single_class_labels_produce_constant_score(spark, label, expected):
    docs = make_documents_df(spark, ["some text", None])
    labels = spark.createDataFrame(
        [(0, label, label)], "doc_id long, toxic int, grade int"
    )
    assert collect_by_doc_id(fit_toxicity(docs, labels).score(docs), "toxicity") == {
        0: expected,
        1: expected,
    }
    graded_df = quality_model.fit_quality(docs, labels).score(docs, min_grade=1)
    assert set(
        collect_by_doc_id(graded_df, "expected_grade", "tail_probability").values()
    ) == {(expected, expected)}
