"""Detect license statements using prioritised regex rules.

A vectorised keyword prefilter runs once over all words, so each text is matched only against rules
whose keyword it contains. When detections overlap, the higher-priority one is kept. At equal
priority, a detection contained in another is suppressed.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_max, array_sort, coalesce, lit

from meterlake.llm.license_rules import RULES, Rule
from meterlake.llm.tasks import Columns, annotate
from meterlake.llm.words import ALPHANUMERIC, HashIndex, Words, hash_words

_DETECTION_SCHEMA = (
    "struct<label: string, start: long, end: long, confidence: double, base: boolean>"
)


class _Match(NamedTuple):
    start: int
    end: int
    rule: int


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``n_words``, ``detections``, ``licenses`` (sorted distinct labels) and ``license_score`` columns.

    Words are runs of letters, digits and non-ASCII characters. Each detection has a ``label``,
    ``start`` and ``end`` word offsets (zero-based, end exclusive), a ``confidence`` and a ``base``
    flag. Base phrases are never suppressed. Ties between detections go to the earlier rule. The
    score is the maximum confidence, or 0 if there are no detections, as for null or empty text.
    """
    scanned = annotate(
        docs,
        partial(_scan, rules=tuple(rules)),
        f"n_words long, detections array<{_DETECTION_SCHEMA}>",
    )
    return scanned.withColumns(
        {
            "licenses": array_sort(array_distinct("detections.label")),
            "license_score": coalesce(array_max("detections.confidence"), lit(0.0)),
        }
    )


class _Scanner:
    def __init__(self, rules: tuple[Rule, ...]):
        self._rules = rules
        self._patterns = [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in rules
        ]
        rules_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            rules_by_keyword[rule.keyword].append(rule_id)
        self._keywords = HashIndex(hash_words(rules_by_keyword))
        self._gated = list(rules_by_keyword.values())

    def open_rules(self, words: Words) -> dict[int, list[int]]:
        """Return the candidate rule ids for each text that contains a keyword, keyed by row index."""
        positions, keyword_ids = self._keywords.find(words.hashes)
        candidates = defaultdict(list)
        for row, keyword_id in set(
            zip(words.owners[positions].tolist(), keyword_ids.tolist())
        ):
            candidates[row] += self._gated[keyword_id]
        return candidates

    def matches(self, joined_words: bytes, rule_ids: Iterable[int]) -> Iterator[_Match]:
        text = b" " + joined_words + b" "
        space_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" "))
        for rule_id in rule_ids:
            for match in self._patterns[rule_id].finditer(text):
                yield _Match(
                    *np.searchsorted(space_offsets, match.span()).tolist(), rule_id
                )

    def resolve(self, matches: Iterable[_Match], n_words: int) -> list[_Match]:
        """Resolve overlaps and return the unsuppressed matches, sorted by position."""
        by_priority = defaultdict(list)
        for match in matches:
            by_priority[self._rules[match.rule].priority].append(match)
        covered, resolved = np.zeros(n_words, bool), []
        for priority in sorted(by_priority, reverse=True):
            accepted, max_end = [], 0
            for match in sorted(
                by_priority[priority],
                key=lambda match: (match.start, -match.end, match.rule),
            ):
                if self._rules[match.rule].base or (
                    match.end > max_end and not covered[match.start : match.end].any()
                ):
                    accepted.append(match)
                    max_end = max(max_end, match.end)
            for match in accepted:
                covered[match.start : match.end] = True
            resolved += accepted
        return sorted(resolved)


@lru_cache(maxsize=1)
def _get_scanner(rules: tuple[Rule, ...]) -> _Scanner:
    return _Scanner(rules)


def _scan(texts: pa.Array, rules: tuple[Rule, ...]) -> Columns:
    scanner = _get_scanner(rules)
    words = Words(texts, ALPHANUMERIC)
    detections = [[]] * len(texts)
    for row, rule_ids in scanner.open_rules(words).items():
        matches = scanner.matches(
            words.joined(words.bounds[row], words.bounds[row + 1]), rule_ids
        )
        detections[row] = [
            (
                rules[rule_id].label,
                start,
                end,
                rules[rule_id].confidence,
                rules[rule_id].base,
            )
            for start, end, rule_id in scanner.resolve(matches, words.counts[row])
            if rules[rule_id].label
        ]
    return {"n_words": words.counts, "detections": detections}
