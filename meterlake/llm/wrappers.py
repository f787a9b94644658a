"""Union-free regular expressions over HTML tokens, generalised by pairwise alignment.

An expression is a sequence of terms. A term is a text node, an element (a start tag, a sequence and an end
tag) or a group, and may be optional or repeated. A page is an expression with no optional or repeated terms.
Aligning two expressions resolves their mismatches (Crescenzi, Mecca and Merialdo 2001): differing text becomes
a slot, differing repeat counts become a repeated group, and terms found on only one side become optional.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import xxhash

TEXT, GROUP = "#text", "#group"

_MAX_PATTERN_LENGTH = 4
_MAX_ALIGNMENT_CELLS = 20_000


class Term(NamedTuple):
    """A node of the expression tree, with statistics from the pages it matched.

    ``count`` is the number of matches and ``size`` the number of terms in the subtree. For a text node,
    ``constant`` is the hash of its content, or None once it becomes a slot. ``blocks`` holds the text
    block indices of the page being extracted, as nested pairs.
    """

    key: str
    children: tuple["Term", ...] = ()
    count: int = 1
    chars: int = 0
    link_chars: int = 0
    size: int = 1
    constant: int | None = None
    optional: bool = False
    repeated: bool = False
    blocks: int | tuple | None = None

    def __str__(self) -> str:
        inner = "".join(map(str, self.children))
        if self.key == TEXT:
            inner = "#slot" if self.constant is None else "#constant"
        elif not self.key.startswith(GROUP):
            inner = f"<{self.key}>{inner}</>"
        quantifier = ("", "+", "?", "*")[self.repeated + 2 * self.optional]
        return f"({inner}){quantifier}" if quantifier else inner


def element(key: str, children: list[Term] | tuple[Term, ...]) -> Term:
    chars = link_chars = size = 0
    for child in children:
        chars = chars + child.chars
        link_chars = link_chars + child.link_chars
        size = size + child.size
    return Term(key, tuple(children), 1, chars, link_chars, size + 1)


def generalise(one: Term, other: Term) -> Term:
    """Merge two terms with the same key into a term that matches everything either of them matches."""
    children = (
        _align(one.children, other.children) if one.children or other.children else ()
    )
    return Term(
        one.key,
        children,
        one.count + other.count,
        one.chars + other.chars,
        one.link_chars + other.link_chars,
        1 + sum([child.size for child in children]),
        one.constant if one.constant == other.constant else None,
        one.optional or other.optional,
        one.repeated or other.repeated,
        (
            other.blocks
            if one.blocks is None
            else one.blocks if other.blocks is None else (one.blocks, other.blocks)
        ),
    )


def block_numbers(slot: Term) -> Iterator[int]:
    stack = [slot.blocks]
    while stack:
        if isinstance(blocks := stack.pop(), tuple):
            stack += blocks
        elif blocks is not None:
            yield blocks


def tag_paths(wrapper: Term) -> set[int]:
    """Return a hash of each tag path from the root, ignoring groups, repetition and sibling order."""
    path_hashes, stack = {}, [(wrapper, 0)]
    while stack:
        term, path_hash = stack.pop()
        if not term.key.startswith(GROUP):
            if (cache_key := (term.key, path_hash)) not in path_hashes:
                path_hashes[cache_key] = xxhash.xxh3_64_intdigest(
                    term.key.encode(), path_hash
                )
            path_hash = path_hashes[cache_key]
        stack += [(child, path_hash) for child in term.children if child.key != TEXT]
    return set(path_hashes.values())


def to_json(wrapper: Term, layouts: Sequence[int] = ()) -> str:
    """Serialise a wrapper as nested lists, or as an object with ``layouts`` and ``term`` if it is layout-specific."""

    def encode_term(term):
        return [term.key, list(map(encode_term, term.children)), *term[2:-1]]

    payload = (
        {"layouts": sorted(layouts), "term": encode_term(wrapper)}
        if layouts
        else encode_term(wrapper)
    )
    return json.dumps(payload, separators=(",", ":"))


def from_json(text: str) -> Term:
    def decode_term(fields):
        return Term(fields[0], tuple(map(decode_term, fields[1])), *fields[2:])

    payload = json.loads(text)
    return decode_term(payload["term"] if isinstance(payload, dict) else payload)


def _keys(terms: tuple[Term, ...]) -> list[str]:
    return [term.key for term in terms]


def _is_similar(one: Term, other: Term) -> bool:
    """Return whether two terms have the same key and their child keys have a Jaccard similarity above 0.5."""
    if one.key != other.key:
        return False
    left_keys = {child.key for child in one.children}
    right_keys = {child.key for child in other.children}
    return left_keys == right_keys or 2 * len(left_keys & right_keys) > len(
        left_keys | right_keys
    )


def _align(left: tuple[Term, ...], right: tuple[Term, ...]) -> tuple[Term, ...]:
    if _keys(left) != _keys(right):
        for pattern in [*_known_patterns(left), *_known_patterns(right)]:
            left, right = _collapse_repeats(left, pattern), _collapse_repeats(
                right, pattern
            )
    if _keys(left) != _keys(right):
        for pattern in _find_new_patterns(left, right):
            left, right = _collapse_repeats(left, pattern), _collapse_repeats(
                right, pattern
            )
    if _keys(left) == _keys(right):
        return tuple(map(generalise, left, right))
    aligned, left_start, right_start = [], 0, 0
    for left_idx, right_idx in [
        *_lcs_index_pairs(left, right),
        (len(left), len(right)),
    ]:
        aligned += [
            term._replace(optional=True)
            for term in left[left_start:left_idx] + right[right_start:right_idx]
        ]
        aligned += map(
            generalise, left[left_idx : left_idx + 1], right[right_idx : right_idx + 1]
        )
        left_start, right_start = left_idx + 1, right_idx + 1
    return tuple(aligned)


def _known_patterns(terms: tuple[Term, ...]) -> list[tuple[Term, ...]]:
    return [
        term.children if term.key.startswith(GROUP) else (term,)
        for term in terms
        if term.repeated
    ]


def _find_new_patterns(
    left: tuple[Term, ...], right: tuple[Term, ...]
) -> list[tuple[Term, ...]]:
    """Find patterns that repeat consecutively on either side and whose first key's count differs between sides."""
    left_counts = Counter(_keys(left))
    right_counts = Counter(_keys(right))
    patterns = {}
    for length in range(1, _MAX_PATTERN_LENGTH + 1):
        for terms in (left, right):
            for start in range(len(terms) - 2 * length + 1):
                key = terms[start].key
                if (
                    left_counts[key] != right_counts[key]
                    and key == terms[start + length].key
                ):
                    pattern = terms[start : start + length]
                    key_set = frozenset(_keys(pattern))
                    if key_set not in patterns and all(
                        map(
                            _is_similar,
                            pattern,
                            terms[start + length : start + 2 * length],
                        )
                    ):
                        patterns[key_set] = pattern
    return list(patterns.values())


def _collapse_repeats(
    terms: tuple[Term, ...], pattern: tuple[Term, ...]
) -> tuple[Term, ...]:
    """Replace each run of the pattern with a single repeated term."""
    collapsed, pos, length = [], 0, len(pattern)
    while pos < len(terms):
        run = []
        while len(window := terms[pos : pos + length]) == length and all(
            map(_is_similar, pattern, window)
        ):
            run.append(
                window[0]
                if length == 1
                else element(" ".join([GROUP, *_keys(pattern)]), window)
            )
            pos += length
        collapsed.append(
            reduce(generalise, run)._replace(repeated=True) if run else terms[pos]
        )
        pos += not run
    return tuple(collapsed)


def _match_score(one: Term, other: Term) -> int:
    return 1 + 2 * _is_similar(one, other) if one.key == other.key else 0


def _alignment_scores(left: tuple[Term, ...], right: tuple[Term, ...]) -> np.ndarray:
    """Return the best alignment score of ``left`` against each prefix of ``right``, keeping one DP row at a time."""
    signatures = [(term.key, frozenset(_keys(term.children))) for term in left + right]
    term_by_signature = dict(zip(signatures, left + right))
    positions_by_key = defaultdict(lambda: defaultdict(list))
    for pos, signature in enumerate(signatures[len(left) :]):
        positions_by_key[signature[0]][signature].append(pos)

    @lru_cache(maxsize=64)
    def score_matches(signature):
        row = np.zeros(len(right), np.int32)
        for other, positions in positions_by_key[signature[0]].items():
            row[positions] = _match_score(
                term_by_signature[signature], term_by_signature[other]
            )
        return row

    scores = np.zeros(len(right) + 1, np.int32)
    for signature in signatures[: len(left)]:
        if signature[0] in positions_by_key:
            np.maximum.accumulate(
                np.maximum(scores[1:], scores[:-1] + score_matches(signature)),
                out=scores[1:],
            )
    return scores


def _lcs_index_pairs(
    left: tuple[Term, ...], right: tuple[Term, ...]
) -> Iterator[tuple[int, int]]:
    """Yield the index pairs of a weighted longest common subsequence of keys, in ascending order.

    To run in linear memory, long sequences are split where an optimal alignment crosses the midpoint (Hirschberg 1975).
    """
    if len(left) > 1 and len(left) * len(right) > _MAX_ALIGNMENT_CELLS:
        mid = len(left) // 2
        split_scores = (
            _alignment_scores(left[:mid], right)
            + _alignment_scores(left[mid:][::-1], right[::-1])[::-1]
        )
        split_idx = int(split_scores.argmax())
        yield from _lcs_index_pairs(left[:mid], right[:split_idx])
        yield from (
            (mid + i, split_idx + j)
            for i, j in _lcs_index_pairs(left[mid:], right[split_idx:])
        )
        return
    dp = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in reversed(range(len(left))):
        for j in reversed(range(len(right))):
            dp[i][j] = max(
                dp[i + 1][j],
                dp[i][j + 1],
                dp[i + 1][j + 1] + _match_score(left[i], right[j]),
            )
    i = j = 0
    while dp[i][j]:
        if dp[i][j] == dp[i + 1][j]:
            i += 1
        elif dp[i][j] == dp[i][j + 1]:
            j += 1
        else:
            yield i, j
            i, j = i + 1, j + 1
