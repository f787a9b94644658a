"""Detect benchmark contamination in a corpus, including paraphrased items.

Each document is split into overlapping passages, which are projected into a latent semantic space and
compared with benchmark passages by cosine similarity. The projection represents rare words poorly, so
word n-grams are also matched exactly. The region around each candidate is then verified using the
word-level longest common subsequence and the item's answer. The corpus text is never shuffled: the
benchmark is broadcast in blocks of bounded size.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, struct, xxhash64

from meterlake.llm.latent_space import (
    PAD_TERM,
    PASSAGE_WORDS,
    LatentSpace,
    split_into_blocks,
    fit_latent_space,
    split_into_passages,
    tokenize_normalized,
)
from meterlake.llm.tasks import Columns, map_batches, text_slices, whole_text
from meterlake.llm.words import (
    HashIndex,
    Words,
    ngram_hashes,
    counts_to_offsets,
    segment_positions,
    run_starts,
)
from meterlake.operators.frames import fresh_name
from meterlake.operators.joins import KeySet
from meterlake.workspace import materialize

_ANSWER_MARKER = re.compile(r"(?i)\banswer(?: is\b|\s*:)|####|\nA:")
_CLOZE_WORDS = 4
_PHRASE_WORDS = 3
_SCORES_PER_STEP = 1 << 18
_MATCH_SCHEMA = "doc_id long, text_hash long, item_id long, kind string, similarity double, cosine double, start int, end int"


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the benchmark contamination search.

    An SVD of the given ``rank`` is fitted on all benchmark and corpus passages, and every corpus passage
    is searched. A passage is a candidate if it reaches ``min_cosine`` (lowered for short items) or shares
    a word trigram with a benchmark passage, provided it also covers ``min_shared_weight`` of that
    passage's TF-IDF weight. Copies and excerpts are always candidates, regardless of cosine and weight.

    An item matches if ``min_similarity`` of its words appear in order in a window 1.5 times its length;
    if ``min_similarity_with_answer`` do and its answer appears nearby; or if ``excerpt_words`` of its
    words appear consecutively. Overlaps shorter than ``min_common_words`` count only as exact copies of
    the whole item. Items shorter than ``min_item_words`` are ignored as too common to be meaningful.
    """

    rank: int = 128
    block_bytes: int = 2 << 20
    min_cosine: float = 0.45
    min_shared_weight: float = 0.3
    min_similarity: float = 0.7
    min_similarity_with_answer: float = 0.5
    excerpt_words: int = 13
    min_common_words: int = 8
    min_item_words: int = 5


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return one row per document row and benchmark item found in it.

    ``benchmark`` has an integer ``item_id``, a ``text`` and an optional ``answer``. The answer defaults
    to the text after a marker such as "Answer:", or else the item's last words. Case and ASCII
    punctuation are ignored. The output has ``doc_id``, ``item_id``, the ``kind`` of match (copy,
    paraphrase, answer or excerpt), the ``similarity`` as a fraction of the item's words, the ``cosine``,
    and the ``start`` and ``end`` word offsets of the region checked. Ties go to the first match. Null or
    empty text on either side never matches, null ids are preserved, and items are deduplicated.
    """
    return _find_matches(docs, benchmark, search).drop("text_hash")


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark item, unchanged.

    Rows with a null or duplicate id are each evaluated on their own text. Null and empty texts are kept.
    """
    key_col = fresh_name("row")
    match_keys = _find_matches(docs, benchmark, search).select(
        struct("doc_id", "text_hash").alias(key_col)
    )
    contaminated_keys = KeySet(
        materialize(match_keys.distinct(), "contaminated"), key_col
    )
    return contaminated_keys.others(
        docs.withColumn(key_col, struct(*_doc_key_columns()))
    ).drop(key_col)


def lcs_length(item: Sequence, text: Iterable) -> int:
    """Return the longest common subsequence length, using one bit per word of the item (Hyyrö 2004)."""
    word_masks = {}
    for position, word in enumerate(item):
        word_masks[word] = word_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(item)) - 1
    for word in text:
        if word in word_masks:
            matched = unmatched & word_masks[word]
            unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(item) - unmatched.bit_count()


def classify_match(
    item: list, answer: list, region: list, search: SearchConfig
) -> tuple[str, float] | None:
    """Return the match kind and similarity for an item in a region of words, or None if it does not match."""
    min_lcs = min(
        math.ceil(search.min_similarity_with_answer * len(item)), search.excerpt_words
    )
    if len(item) < search.min_item_words or lcs_length(item, region) < min_lcs:
        return None
    if _contains_ngram(region, item, len(item)):
        return "copy", 1.0
    window_size = len(item) * 3 // 2
    stride = max(1, len(item) // 8)
    starts = range(0, max(len(region) - window_size, 0) + stride, stride)
    best_lcs = max(
        lcs_length(item, region[start : start + window_size]) for start in starts
    )
    similarity = best_lcs / len(item)
    if best_lcs < search.min_common_words:
        return None
    if similarity >= search.min_similarity:
        return "paraphrase", similarity
    if (
        similarity >= search.min_similarity_with_answer
        and answer
        and _contains_ngram(region, answer, len(answer))
    ):
        return "answer", similarity
    return (
        ("excerpt", similarity)
        if _contains_ngram(region, item, search.excerpt_words)
        else None
    )


def _contains_ngram(region: list, words: list, n: int) -> bool:
    ngrams = {tuple(words[start : start + n]) for start in range(len(words) - n + 1)}
    first_words = {ngram[0] for ngram in ngrams}
    return any(
        tuple(region[start : start + n]) in ngrams
        for start, word in enumerate(region)
        if word in first_words
    )


def _doc_key_columns() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(whole_text()).alias("text_hash"),
    ]


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig
) -> DataFrame:
    texts = docs.select(*_doc_key_columns(), whole_text())
    answer = (
        whole_text("answer")
        if "answer" in benchmark.columns
        else lit("").alias("answer")
    )
    items = (
        benchmark.select(col("item_id").cast("long"), whole_text(), answer)
        .filter("text != ''")
        .distinct()
    )
    total_bytes = items.agg(
        F.sum(octet_length("text") + octet_length("answer"))
    ).first()[0]
    if not total_bytes:
        return docs.sparkSession.createDataFrame([], _MATCH_SCHEMA)
    space = fit_latent_space(texts, items, search.rank)
    sc = docs.sparkSession.sparkContext
    n_blocks = math.ceil(total_bytes / search.block_bytes)
    broadcast_space = sc.broadcast(space)
    block_matches = []
    for block_id in range(n_blocks):
        block = _Block.of(
            items.filter(pmod(xxhash64("*"), n_blocks) == block_id).toArrow(),
            space,
            search,
        )
        match_batches = partial(
            seek_items, space=broadcast_space, block=sc.broadcast(block), search=search
        )
        block_matches.append(map_batches(texts, match_batches, _MATCH_SCHEMA))
    return reduce(DataFrame.union, block_matches)


class _PassageIndex:
    """Inverted index from hashes to the benchmark passages that contain them."""

    def __init__(self, hashes: np.ndarray, item_passages: np.ndarray):
        order = np.lexsort((item_passages, hashes))
        order = order[run_starts(hashes[order], item_passages[order])]
        keys, self._counts = np.unique(hashes[order], return_counts=True)
        self._hashes, self._offsets, self._pieces = (
            HashIndex(keys),
            counts_to_offsets(self._counts),
            item_passages[order],
        )

    def pairs(
        self, hashes: np.ndarray, doc_passages: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each hash's document passage with every benchmark passage that shares the hash."""
        positions, key_indices = self._hashes.find(hashes)
        counts = self._counts[key_indices]
        entries = np.repeat(self._offsets[key_indices], counts) + segment_positions(
            counts
        )
        return np.repeat(doc_passages[positions], counts), self._pieces[entries]

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """Return the positions of the hashes that occur in any benchmark passage."""
        return self._hashes.find(hashes)[0]


class _Block(NamedTuple):
    """A block of benchmark items, with their passages as unit vectors in the latent space.

    ``retained`` is the fraction of each passage's norm preserved by the projection, capped at the median.
    ``thresholds`` is the minimum cosine similarity for each passage. ``runs`` holds one index per n-gram
    size, mapping the n-grams that indicate a copy or an excerpt to the passages in which they start.
    """

    ids: list
    words: list[np.ndarray]
    answers: list[np.ndarray]
    terms: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    directions: np.ndarray
    thresholds: np.ndarray
    retained: np.ndarray
    phrases: _PassageIndex
    runs: dict[int, _PassageIndex]

    @classmethod
    def of(cls, items: pa.Table, space: LatentSpace, search: SearchConfig) -> "_Block":
        texts = items["text"].to_pylist()
        answer_texts = [
            answer or _extract_answer(text)
            for text, answer in zip(texts, items["answer"].to_pylist())
        ]
        words, answers = (
            tokenize_normalized(pa.array(column, pa.string()))
            for column in (texts, answer_texts)
        )
        item_words, answer_words = (
            np.split(tokens.hashes, tokens.bounds[1:-1]) for tokens in (words, answers)
        )
        answer_words = [
            answer if len(answer) else item[-_CLOZE_WORDS:]
            for item, answer in zip(item_words, answer_words)
        ]

        passages = split_into_passages(words)
        is_eligible = words.counts[passages.rows] >= search.min_item_words
        terms, rows, starts = (column[is_eligible] for column in passages)
        vectors = space.project(terms)
        norms = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
        norm_ratios = norms / np.sqrt(space.energy(terms))
        retained = (
            np.minimum(norm_ratios, np.median(norm_ratios))
            if len(terms)
            else norm_ratios
        )
        thresholds = (
            search.min_cosine * np.sqrt((terms != PAD_TERM).mean(axis=1))
        ).astype(np.float32)
        unit_vectors = vectors / norms[:, None]
        ids = items["item_id"].to_pylist()
        phrases = _PassageIndex(*_hash_phrases(terms))
        ngrams = _build_ngram_indexes(words, words.bounds[rows] + starts, search)
        return cls(
            ids,
            item_words,
            answer_words,
            terms,
            rows,
            starts,
            unit_vectors,
            thresholds,
            retained,
            phrases,
            ngrams,
        )


def _hash_phrases(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and passage index of every n-gram of ``_PHRASE_WORDS`` terms."""
    hashes = ngram_hashes(terms.ravel().view(np.uint64), _PHRASE_WORDS).reshape(
        terms.shape
    )
    is_complete = terms[:, _PHRASE_WORDS - 1 :] != PAD_TERM
    return hashes[:, : is_complete.shape[1]][is_complete], np.repeat(
        np.arange(len(terms)), is_complete.sum(axis=1)
    )


def _build_ngram_indexes(
    words: Words, passage_starts: np.ndarray, search: SearchConfig
) -> dict[int, _PassageIndex]:
    """Index each item's n-grams of size ``excerpt_words``, treating shorter items as a single n-gram."""
    ngram_sizes = np.minimum(words.counts, search.excerpt_words)
    indexes = {}
    is_eligible = words.counts >= search.min_item_words
    for n in np.unique(ngram_sizes[is_eligible]).tolist():
        rows = np.flatnonzero(is_eligible & (ngram_sizes == n))
        counts = words.counts[rows] - n + 1
        starts = np.repeat(words.bounds[rows], counts) + segment_positions(counts)
        indexes[n] = _PassageIndex(
            ngram_hashes(words.hashes, n)[starts],
            _find_segment_indices(passage_starts, starts),
        )
    return indexes


def _find_segment_indices(starts: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(starts, positions, side="right") - 1


def _extract_answer(text: str) -> str:
    *leading_parts, answer = _ANSWER_MARKER.split(text)
    return answer if leading_parts else ""


def seek_items(
    batches: Iterable[pa.RecordBatch],
    space: Broadcast,
    block: Broadcast,
    search: SearchConfig,
):
    item_block = block.value
    latent_space = space.value.widened()
    for batch in text_slices(batches):
        words = tokenize_normalized(batch["text"])
        best_matches = {}
        seen_regions = set()
        for row, start, item_passage, cosine in _find_candidates(
            words, latent_space, item_block, search
        ):
            item = item_block.items[item_passage]
            item_start = start - item_block.starts[item_passage]
            length = len(item_block.words[item])
            region_key = (row, item, item_start // (PASSAGE_WORDS + length // 8))
            if (
                region_key in seen_regions
                or best_matches.get((row, item), (None,))[0] == "copy"
            ):
                continue
            seen_regions.add(region_key)
            margin = 2 * PASSAGE_WORDS + length // 2
            region_start = max(item_start - margin, 0)
            region_end = min(item_start + length + margin, words.counts[row])
            region = words.hashes[
                words.bounds[row] + region_start : words.bounds[row] + region_end
            ].tolist()
            match = classify_match(
                item_block.words[item].tolist(),
                item_block.answers[item].tolist(),
                region,
                search,
            )
            if match and (
                match[0] == "copy"
                or match[1] > best_matches.get((row, item), (None, 0))[1]
            ):
                best_matches[row, item] = (*match, cosine, region_start, region_end)
        if best_matches:
            yield _match_columns(batch, item_block, best_matches)


def _match_columns(batch: pa.RecordBatch, block: _Block, best_matches: dict) -> Columns:
    rows, items = zip(*best_matches)
    match_columns = dict(
        zip(
            ("kind", "similarity", "cosine", "start", "end"),
            zip(*best_matches.values()),
        )
    )
    doc_columns = {
        name: batch[name].take(list(rows)) for name in ("doc_id", "text_hash")
    }
    return {
        **doc_columns,
        "item_id": [block.ids[item] for item in items],
        **match_columns,
    }


def _find_ngram_matches(
    words: Words, passage_starts: np.ndarray, block: _Block
) -> Iterator[tuple]:
    """Yield each n-gram index with its matching hashes and the passages where they start, in text order."""
    for n, index in block.runs.items():
        hashes = ngram_hashes(words.hashes, n)
        positions = index.known(hashes)
        positions = positions[
            positions + n
            <= words.bounds[_find_segment_indices(words.bounds, positions) + 1]
        ]
        if len(positions):
            yield index, hashes[positions], _find_segment_indices(
                passage_starts, positions
            )


def _find_candidates(
    words: Words, space: LatentSpace, block: _Block, search: SearchConfig
) -> Iterator[tuple]:
    """Yield the row, start word offset, benchmark passage and cosine similarity of each candidate.

    A passage that lies mostly outside the latent space has a small projection, which one shared word can
    dominate. Its projected norm is therefore floored at its full norm times the benchmark passage's ``retained``.
    """
    doc_blocks, first_blocks = split_into_blocks(words)
    rows = doc_blocks.rows[first_blocks]
    starts = doc_blocks.starts[first_blocks]
    block_vectors = space.project(doc_blocks.terms)
    energies = space.energy(doc_blocks.terms)
    ngram_matches = list(_find_ngram_matches(words, words.bounds[rows] + starts, block))
    min_shared_energy = search.min_shared_weight * space.energy(block.terms)
    batch_size = max(16, _SCORES_PER_STEP // max(len(block.terms), 1))
    for offset in range(0, len(first_blocks), batch_size):
        left = first_blocks[offset : offset + batch_size]
        terms = np.hstack([doc_blocks.terms[left], doc_blocks.terms[left + 1]])
        vectors = block_vectors[left] + block_vectors[left + 1]
        min_norms = np.outer(
            np.sqrt(energies[left] + energies[left + 1]), block.retained
        )
        cosines = vectors @ block.directions.T
        cosines /= np.maximum(
            min_norms, np.linalg.norm(vectors, axis=1, keepdims=True), out=min_norms
        )

        is_similar = cosines >= block.thresholds
        is_exact = np.zeros(cosines.shape, bool)
        is_similar[block.phrases.pairs(*_hash_phrases(terms))] = True
        for index, hashes, matched_passages in ngram_matches:
            batch_slice = slice(
                *np.searchsorted(matched_passages, [offset, offset + batch_size])
            )
            is_exact[
                index.pairs(hashes[batch_slice], matched_passages[batch_slice] - offset)
            ] = True
        doc_passages, item_passages = np.divmod(
            np.flatnonzero(is_similar | is_exact), max(len(block.terms), 1)
        )

        doc_terms = terms[doc_passages].astype(np.uint16)
        item_terms = block.terms[item_passages].astype(np.uint16)
        is_shared = (doc_terms[:, :, None] == item_terms[:, None, :]).any(axis=1)
        is_candidate = is_exact[doc_passages, item_passages] | (
            space.energy(np.where(is_shared, item_terms, PAD_TERM))
            >= min_shared_energy[item_passages]
        )
        doc_passages = doc_passages[is_candidate]
        item_passages = item_passages[is_candidate]
        candidates = (
            rows[offset + doc_passages],
            starts[offset + doc_passages],
            item_passages,
            cosines[doc_passages, item_passages],
        )
        yield from zip(*(column.tolist() for column in candidates))
