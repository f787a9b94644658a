"""Tests for the Jaccard join, substring deduplication and their helpers against brute-force references."""

import random

import pytest

from meterlake.llm import jaccard, queries
from meterlake.llm.components import connected_components
from meterlake.llm.jaccard import jaccard_components
from meterlake.llm.substrings import remove_repeats
from meterlake.llm.tasks import scratch_tables
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    replace_random_words,
    generate_text,
)

LINK_COLUMNS = ("n_shingles", "component_id", "n_links")


def generate_duplicate_texts(seed: int) -> dict:
    """Generate exact duplicates, a large near-duplicate cluster, a chain of edits, shared passages and short texts."""
    rng = random.Random(seed)
    base_text = generate_text(rng, 120)
    passage = generate_text(rng, 70)
    line = generate_text(rng, 26)
    texts = (
        [generate_text(rng, rng.randint(1, 150)) for _ in range(60)]
        + EDGE_CASE_TEXTS
        + ["ONE", "two words", "ab " * 50]
    )
    texts += [base_text] * 40 + [
        replace_random_words(rng, base_text, rng.randint(1, 5)) for _ in range(90)
    ]
    for shared_text in [passage] * 40 + [line] * 60:
        texts.append(
            f"{generate_text(rng, rng.randint(0, 14))}\n{shared_text}\t {generate_text(rng, rng.randint(0, 14))}"
        )
    edit_chain = [generate_text(rng, 100)]
    for _ in range(30):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    texts += edit_chain + [
        " ".join(rng.choices("ab", k=rng.randint(5, 90))) for _ in range(50)
    ]
    return dict(
        zip(rng.sample(range(-500, 10**6), len(texts)), rng.sample(texts, len(texts)))
    )


@pytest.mark.parametrize("size, percent, group_members", [(5, 75, 16), (2, 50, 512)])
def test_jaccard_components_match_brute_force(spark, size, percent, group_members):
    texts = generate_duplicate_texts(percent)
    components_df = jaccard_components(
        make_documents_df(spark, texts), size, percent, group_members
    )
    assert collect_by_doc_id(
        components_df, *LINK_COLUMNS
    ) == brute_force.find_jaccard_components(texts, size, percent)


def test_disabling_link_counts_does_not_change_components(spark):
    texts = generate_duplicate_texts(3)
    components_df = jaccard_components(
        make_documents_df(spark, texts), group_members=4, count_links=False
    )
    assert components_df.columns == ["doc_id", "n_shingles", "component_id"]
    expected = brute_force.find_jaccard_components(texts)
    assert collect_by_doc_id(components_df, "n_shingles", "component_id") == {
        doc_id: row[:2] for doc_id, row in expected.items()
    }


def test_connects_large_cluster_without_comparing_all_group_pairs(spark, monkeypatch):
    rng = random.Random(8)
    original_compare = jaccard._compare
    pair_counts = []

    def compare_spy(groups, pairs, min_percent):
        pair_counts.append(pairs.count())
        return original_compare(groups, pairs, min_percent)

    monkeypatch.setattr(jaccard, "_compare", compare_spy)
    base_text, n_groups = generate_text(rng, 150), 100
    texts = [replace_random_words(rng, base_text, 1) for _ in range(10 * n_groups)]
    components_df = jaccard_components(
        make_documents_df(spark, texts), group_members=10, count_links=False
    )
    assert set(collect_by_doc_id(components_df, "component_id").values()) == {0}
    assert sum(pair_counts) < n_groups**2 / 10


def test_jaccard_links_at_threshold_and_handles_null_and_duplicate_ids(spark):
    words = [f"w{i}" for i in range(12)]
    texts = [
        " ".join(doc_words)
        for doc_words in (
            words,
            words[:10],
            words[3:],
            words,
            words,
            ["other"],
            ["other"],
        )
    ]
    components_df = jaccard_components(
        make_documents_df(spark, texts, doc_id=[1, 2, 3, 1, None, 4, 4])
    )
    assert collect_by_doc_id(components_df, *LINK_COLUMNS) == {
        1: (8, 1, 1),
        2: (6, 1, 1),
        3: (5, 3, 0),
        4: (1, 4, 0),
    }


@pytest.mark.parametrize(
    "window, group_suffixes", [(35, 40_000), (35, 30), (6, 200), (1, 40_000)]
)
def test_remove_repeats_matches_brute_force(spark, window, group_suffixes):
    texts = generate_duplicate_texts(group_suffixes)
    actual = collect_by_doc_id(
        remove_repeats(make_documents_df(spark, texts), window, group_suffixes),
        "n_words",
        "n_removed",
        "kept_text",
    )
    actual = {
        doc_id: (n_words, n_removed, brute_force.words_of(text))
        for doc_id, (n_words, n_removed, text) in actual.items()
    }
    assert actual == brute_force.remove_repeated_spans(texts, window)


def test_repeated_spans_are_maximal_and_rows_are_keyed_by_id_and_text(spark):
    texts = ["x\n\ny a b c d z", "a b c", "b c d", "p q r", "p q r", "s a b c"]
    rows = remove_repeats(
        make_documents_df(spark, texts, doc_id=[1, 1, None, 2, 2, None]), window_words=3
    ).collect()
    actual = sorted(
        (row.doc_id or 0, row.kept_text, [tuple(span) for span in row.repeats])
        for row in rows
    )
    assert actual == [
        (0, "", [(0, 3)]),
        (0, "s ", [(1, 4)]),
        (1, "", [(0, 3)]),
        (1, "x\n\ny z", [(2, 6)]),
        *[(2, "p q r", [])] * 2,
    ]


def test_deduplication_queries_match_brute_force(spark, corpus):
    components = collect_by_doc_id(
        queries.near_copy_components(spark, corpus.folder), *LINK_COLUMNS
    )
    assert components == brute_force.find_jaccard_components(corpus.texts)
    expected = brute_force.remove_repeated_spans(corpus.texts, 35)
    assert collect_by_doc_id(
        queries.repeated_passage_removal(spark, corpus.folder),
        "n_words",
        "n_removed",
        "kept_sha256",
    ) == {
        doc_id: (n_words, n_removed, brute_force.sha256(" ".join(kept_words)))
        for doc_id, (n_words, n_removed, kept_words) in expected.items()
    }


def test_connected_components_handles_path_and_star_graphs(spark):
    path = random.Random(5).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (2000, leaf) for leaf in range(1000, 2000)
    ]
    with scratch_tables() as store:
        roots = dict(
            connected_components(
                spark.createDataFrame(edges, "node long, parent long"), store
            ).collect()
        )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        range(1001, 2001), 1000
    )
