"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_word_ngrams(words: list[str], size: int) -> list[str]:
    return [
        " ".join(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def find_repeated_word_positions(
    words: list[str], size: int, ngram_counts: Counter
) -> set[int]:
    repeat_starts = (
        start
        for start, ngram in enumerate(get_word_ngrams(words, size))
        if ngram_counts[ngram] > 1
    )
    return {pos for start in repeat_starts for pos in range(start, start + size)}


def remove_repeated_spans(texts: dict, size: int) -> dict:
    """Remove repeated n-grams and return (word count, removed word count, remaining words) by document ID."""
    words_by_id = {doc_id: words_of(text) for doc_id, text in texts.items()}
    ngram_counts = Counter(
        ngram
        for words in words_by_id.values()
        for ngram in get_word_ngrams(words, size)
    )
    result = {}
    for doc_id, words in words_by_id.items():
        removed = find_repeated_word_positions(words, size, ngram_counts)
        result[doc_id] = (
            len(words),
            len(removed),
            [word for pos, word in enumerate(words) if pos not in removed],
        )
    return result


def find_jaccard_components(
    texts: dict, shingle_size: int = 5, min_percent: int = 75
) -> dict:
    """Cluster documents by Jaccard similarity and return (shingle count, component ID, link count) by document ID."""
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        words = words_of(lower_ascii(text))
        shingles[doc_id] = set(
            get_word_ngrams(words, min(shingle_size, len(words))) if words else []
        )
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    neighbors = defaultdict(set)
    for left, right in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        n_shared = len(shingles[left] & shingles[right])
        if 100 * n_shared >= min_percent * (
            len(shingles[left]) + len(shingles[right]) - n_shared
        ):
            neighbors[left].add(right)
            neighbors[right].add(left)
    component_ids = {}
    for doc_id in shingles:
        stack = [doc_id]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = doc_id
                stack += neighbors[node]
    return {
        doc_id: (len(shingles[doc_id]), component_ids[doc_id], len(neighbors[doc_id]))
        for doc_id in shingles
    }


def quality_measures(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and words in repeated spans; flag base rule failure."""
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    n_repeated = len(
        find_repeated_word_positions(words, 8, Counter(get_word_ngrams(words, 8)))
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def find_base_secrets(text: str | None) -> list[str]:
    assignment_pattern = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    findings = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(findings)]


def find_base_licenses(text: str | None) -> tuple:
    """Match the base license phrases and return (word count, match count, first position, last position, labels)."""
    phrases = {
        "gnu general public license": "gpl",
        "apache license": "apache",
        "cc by": "cc-by",
        "mit license": "mit",
    }
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    matches = [
        (start, phrases[ngram])
        for size in (2, 4)
        for start, ngram in enumerate(get_word_ngrams(words, size))
        if ngram in phrases
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def longest_common_subsequence_length(left: list, right: list) -> int:
    lengths = [0] * (len(right) + 1)
    for left_item in left:
        prev_lengths = lengths[:]
        for j, right_item in enumerate(right):
            lengths[j + 1] = (
                prev_lengths[j] + 1
                if left_item == right_item
                else max(prev_lengths[j + 1], lengths[j])
            )
    return lengths[-1]
