import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm import latent_space, queries
from meterlake.llm.decontamination import (
    SearchConfig,
    lcs_length,
    classify_match,
    find_benchmark_items,
)
from meterlake.llm.latent_space import NUM_TERMS, fit_latent_space, split_into_passages
from meterlake.llm.words import ALPHANUMERIC, Words
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents_df,
    replace_random_words,
    generate_text,
)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(list(enumerate(items)), "item_id long, text string")


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 4), max_size=80)
)
def test_bit_parallel_lcs_matches_brute_force(left, right):
    assert lcs_length(left, right) == brute_force.longest_common_subsequence_length(
        left, right
    )


def test_randomized_svd_approximates_exact_svd(spark):
    rng = random.Random(4)
    items = [generate_text(rng, 30) for _ in range(120)]
    space = fit_latent_space(
        make_documents_df(spark, items), make_benchmark_df(spark, items), rank=40
    )
    terms = split_into_passages(Words(pa.array(items), ALPHANUMERIC)).terms
    tfidf = (
        np.stack([np.bincount(row, minlength=NUM_TERMS + 1) for row in terms])
        * space.idf
    )
    norms = np.linalg.norm(tfidf, axis=1, keepdims=True)
    exact_energy = np.linalg.eigvalsh((tfidf / norms) @ (tfidf / norms).T)[-40:].sum()
    assert (
        0.9 * exact_energy
        <= np.square(space.project(terms) / norms).sum()
        <= 1.001 * exact_energy
    )


@pytest.mark.parametrize(
    "passages_per_task", [400_000, 1_000], ids=["summed at once", "summed in two steps"]
)
def test_latent_space_fit_uses_all_passages_of_large_corpus(
    spark, monkeypatch, passages_per_task
):
    monkeypatch.setattr(latent_space, "_PASSAGES_PER_TASK", passages_per_task)
    # Ten synthetic topics, each with all of its passages in one long document.
    topics = [" ".join(f"t{topic}w{pos}" for pos in range(32)) for topic in range(10)]
    texts = [" ".join([topic] * 4000) for topic in topics]
    space = fit_latent_space(
        make_documents_df(spark, texts).repartition(40),
        make_benchmark_df(spark, topics[:1]),
        16,
    )
    terms = split_into_passages(Words(pa.array(topics), ALPHANUMERIC)).terms
    norms = np.linalg.norm(
        np.stack([np.bincount(row, minlength=NUM_TERMS + 1) for row in terms])
        * space.idf,
        axis=1,
    )
    assert np.linalg.norm(space.project(terms), axis=1) / norms == pytest.approx(
        np.ones(10), abs=0.01
    )


@pytest.mark.parametrize(
    "search",
    [SearchConfig(), SearchConfig(block_bytes=30_000)],
    ids=["one block", "several blocks"],
)
def test_detects_copies_and_paraphrases_without_flagging_clean_documents(spark, search):
    rng = random.Random(6)
    items = [
        generate_text(rng, rng.choice([12, 15, 20, 33, 50, 200])) for _ in range(200)
    ]

    def pad_with_random_text(passage):
        return f"{generate_text(rng, rng.randint(0, 300))} {passage} {generate_text(rng, rng.randint(0, 300))}"

    copies = [pad_with_random_text(item.upper().replace(",", " ;")) for item in items]
    paraphrases = [
        pad_with_random_text(replace_random_words(rng, item, len(item.split()) // 4))
        for item in items
    ]
    clean_texts = [pad_with_random_text(" ".join(item.split()[:5])) for item in items]
    matches_df = find_benchmark_items(
        make_documents_df(spark, copies + paraphrases + clean_texts),
        make_benchmark_df(spark, items),
        search,
    )
    matches = collect_by_doc_id(matches_df, "item_id", "kind")
    assert all(matches.get(item_id) == (item_id, "copy") for item_id in range(200))
    assert (
        sum(
            matches.get(200 + item_id) == (item_id, "paraphrase")
            for item_id in range(200)
        )
        >= 190
    )
    assert max(matches) < 400


def test_detects_rare_word_items_in_large_benchmark(spark):
    rng = random.Random(14)
    # Synthetic identifiers serve as rare words.
    rare_items = [
        " ".join(f"n{rng.randrange(10**9)}" for _ in range(rng.randint(16, 50)))
        for _ in range(200)
    ]
    items = rare_items + [generate_text(rng, rng.randint(16, 50)) for _ in range(2800)]
    leaked_passages = items + [
        replace_random_words(rng, item, len(item.split()) // 4) for item in items
    ]
    texts = [
        f"{generate_text(rng, rng.randint(0, 90))} {passage} {generate_text(rng, 60)}"
        for passage in leaked_passages + [""] * 500
    ]
    matches = collect_by_doc_id(
        find_benchmark_items(
            make_documents_df(spark, texts), make_benchmark_df(spark, items)
        ),
        "item_id",
        "kind",
    )
    copy_hits = [matches.get(item_id) == (item_id, "copy") for item_id in range(3000)]
    paraphrase_hits = [
        matches.get(3000 + item_id) == (item_id, "paraphrase")
        for item_id in range(3000)
    ]
    hit_counts = [
        sum(copy_hits[:200]),
        sum(copy_hits[200:]),
        sum(paraphrase_hits[:200]),
        sum(paraphrase_hits[200:]),
    ]
    assert (
        hit_counts[:2] == [200, 2800] and hit_counts[2] >= 190 and hit_counts[3] >= 2660
    ), hit_counts
    assert max(matches) < 6000


def test_detects_copies_regardless_of_similarity_thresholds(spark):
    rng = random.Random(15)
    items = [
        " ".join(f"w{size}x{pos}" for pos in range(size))
        for size in [*range(5, 70), 500]
    ]
    texts = [
        f"{generate_text(rng, rng.randint(0, 99))} {item} {generate_text(rng, rng.choice([0, 99]))}"
        for item in items
    ]
    config = SearchConfig(min_cosine=9.0, min_shared_weight=9.0)
    matches_df = find_benchmark_items(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, [*items, *items]),
        config,
    )
    expected = [
        (item_id % len(items), item_id, "copy") for item_id in range(2 * len(items))
    ]
    assert sorted(
        map(tuple, matches_df.select("doc_id", "item_id", "kind").collect())
    ) == sorted(expected)


def test_detects_13_gram_overlap_as_excerpt_at_any_position(spark):
    rng = random.Random(16)
    items = [generate_text(rng, rng.choice([50, 59, 200])) for _ in range(240)]
    lengths = [12 + i % 12 for i in range(240)]
    texts = []
    for item, length in zip(items, lengths):
        start = rng.randint(0, len(item.split()) - length)
        excerpt = " ".join(item.split()[start : start + length])
        texts.append(
            f"{'before ' * rng.randint(0, 70)}{excerpt}{' after' * rng.choice([0, 70])}"
        )
    matches = collect_by_doc_id(
        find_benchmark_items(
            make_documents_df(spark, texts), make_benchmark_df(spark, items)
        ),
        "item_id",
        "kind",
    )
    assert matches == {
        i: (i, "excerpt") for i, length in enumerate(lengths) if length >= 13
    }, len(matches)


def test_classify_match_uses_answer_to_confirm_partial_overlap():
    item = list(range(20))
    partial_match = [word if word % 5 < 3 else -1 for word in item]
    assert classify_match(item, [77, 78], partial_match, SearchConfig()) is None
    assert classify_match(item, [77, 78], [*partial_match, 77, 78], SearchConfig()) == (
        "answer",
        0.6,
    )
    assert classify_match(item, [77, 78], [0, 1, 77, 78], SearchConfig()) is None
    assert classify_match(
        list(range(100)), [], list(range(40, 70)), SearchConfig()
    ) == ("excerpt", 0.3)


def test_uses_answer_column_and_handles_edge_case_items(spark):
    question = "which river flows through the old capital before it reaches the cold northern sea each spring"
    rows = [
        (1, question, "the Velm"),
        (1, question, "the Velm"),
        (None, None, None),
        (2, "", "x"),
        (3, "yes", None),
    ]
    benchmark_df = spark.createDataFrame(
        rows, "item_id long, text string, answer string"
    )
    paraphrase = "yes, what river flows through our old capital until it meets a cold northern sea? "
    matches_df = find_benchmark_items(
        make_documents_df(
            spark, [paraphrase + "The Velm.", paraphrase + "Nobody knows."]
        ),
        benchmark_df,
    )
    assert collect_by_doc_id(matches_df, "item_id", "kind") == {0: (1, "answer")}
    for short_item_filter in ("text = ''", "text = 'yes'"):
        assert find_benchmark_items(
            make_documents_df(spark, [question, "yes"]),
            benchmark_df.filter(short_item_filter),
        ).isEmpty()


def test_benchmark_leaks_query_returns_exactly_the_injected_leaks(spark, corpus):
    assert collect_by_doc_id(
        queries.benchmark_leaks(spark, corpus.folder), "item_id"
    ) == {doc_id: doc_id % 30 for doc_id in corpus.leaks}
