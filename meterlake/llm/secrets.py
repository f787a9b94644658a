"""Credential detection, including multi-part credentials that are only recognisable in combination.

Each candidate has one of three roles: access identifier, secret or endpoint. Strong candidates are
always reported. A weak candidate, such as a username or a random 40-character string, is reported
only if an interval join finds a complementary part nearby in the same scope. Scopes are delimited by
blank lines, section headings, document separators and code fences.
"""

import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length

from meterlake.llm.tasks import Columns, annotate
from meterlake.operators.frames import fresh_name

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_LINK_DISTANCE = 300
MASK = "[REDACTED]"


@dataclass(frozen=True)
class PartRule:
    """A detection rule for one kind of credential part.

    The span to redact is the pattern's ``value`` group, or the whole match if there is no such group.
    For secrets, ``completed_by`` lists the kinds that can pair with the secret to form a credential.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    accepts: Callable[[str], bool] = bool
    completed_by: tuple[str, ...] = ()


def _looks_random(value: str) -> bool:
    entropy = -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    ) / len(value)
    return (
        entropy >= 4
        and value not in (value.lower(), value.upper())
        and not value.isalpha()
    )


def _is_literal(value: str) -> bool:
    return not re.fullmatch(r"(?i)[$<{%\[].*|[x*.]+|none|null|true|false", value)


def _assignment_pattern(key_pattern: str, value: str) -> str:
    return rf"""(?i)(?<![a-z0-9])(?:{key_pattern})["']? {{0,20}}[:=] {{0,20}}["']?(?P<value>{value})"""


_ACCESS_KEY_KINDS = ("access", "session_access")
_ACCOUNT_KINDS = (*_ACCESS_KEY_KINDS, "account_sid", "client_id")
_LOGIN_KINDS = (*_ACCOUNT_KINDS, "user", "service_url", "host")
_ALL_COMPLEMENT_KINDS = (*_LOGIN_KINDS, "web_url")

BASE_RULES = (
    PartRule(
        "assign",
        SECRET,
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        strong=True,
        accepts=lambda value: len(value) >= 6,
        completed_by=_ALL_COMPLEMENT_KINDS,
    ),
    PartRule("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}", strong=True),
    PartRule(
        "hex", SECRET, r"[0-9a-f]{24,}", strong=True, completed_by=_ALL_COMPLEMENT_KINDS
    ),
)
BASE_KINDS = tuple(rule.kind for rule in BASE_RULES)

# Secrets with a recognisable, issuer-defined format.
_ISSUED_SECRETS = {
    "private_key": r"-{5}BEGIN [A-Z ]{0,20}PRIVATE KEY-{5}(?:[A-Za-z0-9+/=\s]*+-{5}END [A-Z ]{0,20}PRIVATE KEY-{5})?",
    "github_token": r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{40,})",
    "gitlab_token": r"\bglpat-[\w-]{20,}",
    "slack_token": r"\bxox[abprs]-[A-Za-z0-9-]{20,}",
    "google_key": r"\bAIza[\w-]{35}",
    "stripe_key": r"\b[sr]k_live_[A-Za-z0-9]{20,}",
    "web_token": r"(?<![\w-])eyJ[\w-]{17,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}",
    "url_password": r"://[^\s:/@]{1,64}:(?P<value>[^\s:/@]{3,128})@",
}

RULES = (
    *BASE_RULES,
    *(
        PartRule(kind, SECRET, pattern, True, _is_literal, _ALL_COMPLEMENT_KINDS)
        for kind, pattern in _ISSUED_SECRETS.items()
    ),
    PartRule(
        "secret_key",
        SECRET,
        r"(?<![\w+/])[A-Za-z0-9+/]{40}(?![\w+/=])",
        False,
        _looks_random,
        _ACCESS_KEY_KINDS,
    ),
    PartRule(
        "random_key",
        SECRET,
        r"[A-Za-z0-9+/_-]{24,}={0,2}",
        False,
        _looks_random,
        ("account_sid", "client_id"),
    ),
    PartRule(
        "passphrase",
        SECRET,
        _assignment_pattern(
            "pwd|pass(?:word|wd|phrase|code)?|account_?key", r"""[^\s"';,]{3,}"""
        ),
        accepts=_is_literal,
        completed_by=_LOGIN_KINDS,
    ),
    PartRule("session_access", IDENTIFIER, r"\bASIA[A-Z0-9]{16}\b"),
    PartRule("account_sid", IDENTIFIER, r"\b(?:AC|SK)[0-9a-f]{32}\b"),
    PartRule(
        "client_id",
        IDENTIFIER,
        _assignment_pattern(
            "(?:client|app|tenant|key)[_-]?id|account_?name", r"[\w.-]{4,}"
        ),
    ),
    PartRule(
        "user",
        IDENTIFIER,
        _assignment_pattern("user(?:[_ ]?(?:name|id))?|login|uid", r"[\w.@-]{2,}"),
    ),
    PartRule(
        "service_url",
        ENDPOINT,
        r"""\b(?:jdbc:\w{2,12}|postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?|s?ftp|ssh|ldaps?)://[^\s"'<>]+""",
    ),
    PartRule("web_url", ENDPOINT, r"""\bhttps?://[^\s"'<>]+"""),
    PartRule(
        "host",
        ENDPOINT,
        _assignment_pattern(
            "host(?:name)?|server|endpoint|data source", r"\w[\w.:/-]{2,}"
        ),
    ),
)

# Every secret and strong candidate matches one of these patterns, so texts with no match can be skipped.
_PREFILTER_PATTERNS = (
    r"""(?i)(pwd|pass(word|wd|phrase|code)?|secret|token|key)["']? *[:=]|PRIVATE KEY|://[^ /]*@""",
    r"[A-Za-z0-9+/_-]{20}",
)
_PATTERNS = [re.compile(rule.pattern, re.ASCII) for rule in RULES]
_FINDING_SCHEMA = "struct<kind: string, role: string, start: long, end: long, strong: boolean, credential: int>"


class Part(NamedTuple):
    """A candidate match. Offsets are in code points, ends are exclusive, and ``rule`` is an index into ``RULES``."""

    start: int
    rule: int
    end: int
    value_start: int
    value_end: int


def scan_secrets(docs: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Add ``findings``, ordered by start offset and then by rule, and ``n_credentials``.

    Each finding has a ``kind``, ``role``, ``start``, ``end`` and ``strong`` flag. Its ``credential``
    is the ID of the credential it forms with parts at most ``reach`` characters away, or null if it
    is unlinked. Null or empty text has no findings. Findings do not include the secret values.
    """
    return annotate(
        docs,
        partial(_scan, reach=reach),
        f"findings array<{_FINDING_SCHEMA}>, n_credentials long",
    )


def redact_secrets(
    docs: DataFrame, mask: str = MASK, reach: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Replace every reported secret and identifier in ``text`` with ``mask``, keeping the same columns.

    Overlapping values are merged into one mask. Endpoints, setting names and null texts are left
    unchanged. If an ``n_chars`` column exists, it is recomputed for redacted rows.
    """
    redacted_col = fresh_name("redacted")
    masked = annotate(
        docs,
        lambda texts: {redacted_col: _redact(texts, mask, reach)},
        f"{redacted_col} string",
    )
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", coalesce(length(redacted_col), "n_chars"))
    return masked.withColumn("text", coalesce(redacted_col, "text")).drop(redacted_col)


def link_parts(text: str, reach: int = MAX_LINK_DISTANCE) -> dict[Part, int | None]:
    """Map each reported part, in text order, to its credential ID, or to None if it is unlinked."""
    parts = sorted(_find_candidates(text))
    parent = {}

    def find_root(part):
        while parent.setdefault(part, part) != part:
            parent[part] = part = parent[parent[part]]
        return part

    for secret, complement in _interval_join(parts, _scope_starts(text), reach):
        parent[find_root(complement)] = find_root(secret)
    credential_ids = {}
    return {
        part: (
            credential_ids.setdefault(find_root(part), len(credential_ids))
            if part in parent
            else None
        )
        for part in parts
        if part in parent or RULES[part.rule].strong
    }


def _find_candidates(text: str) -> Iterator[Part]:
    strong_spans = set()
    for rule_index, (rule, pattern) in enumerate(zip(RULES, _PATTERNS)):
        group = pattern.groupindex.get("value", 0)
        for match in pattern.finditer(text):
            if rule.accepts(match[group]) and (
                rule.strong or match.span(group) not in strong_spans
            ):
                if rule.strong:
                    strong_spans.add(match.span(group))
                yield Part(match.start(), rule_index, match.end(), *match.span(group))


def _scope_starts(text: str) -> list[int]:
    return [
        match.end()
        for match in re.finditer(
            r"\n(?=[ \t\r]*+\n|\[[\w .-]{1,80}\]\r?\n|---\r?\n|```)", text
        )
    ]


def _interval_join(
    parts: list[Part], scope_starts: list[int], reach: int
) -> Iterator[tuple[Part, Part]]:
    """Yield (secret, complement) pairs that share a scope and are at most ``reach`` characters apart.

    Each part is paired only with its nearest neighbours of the other kind. This covers the same parts
    as an all-pairs comparison, but avoids quadratic time on dense lists of credentials.
    """
    by_scope_and_kind = defaultdict(list)
    for part in parts:
        by_scope_and_kind[
            bisect_right(scope_starts, part.start), RULES[part.rule].kind
        ].append(part)
    for (scope, _), secrets in by_scope_and_kind.items():
        for kind in RULES[secrets[0].rule].completed_by:
            complements = by_scope_and_kind.get((scope, kind), [])
            yield from _pair_neighbours(secrets, complements, reach)
            yield from (
                (secret, complement)
                for complement, secret in _pair_neighbours(complements, secrets, reach)
            )


def _pair_neighbours(
    parts: list[Part], candidates: list[Part], reach: int
) -> Iterator[tuple[Part, Part]]:
    for part in parts:
        next_index = bisect_right(candidates, part)
        for other in candidates[max(next_index - 1, 0) : next_index + 1]:
            if (
                max(part.start, other.start) - min(part.end, other.end) <= reach
                and part.value_end != other.value_end
            ):
                yield part, other


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    row_indices = pc.indices_nonzero(
        pc.or_(
            *(
                pc.match_substring_regex(texts, pattern)
                for pattern in _PREFILTER_PATTERNS
            )
        )
    )
    return zip(row_indices.to_pylist(), texts.take(row_indices).to_pylist())


def _scan(texts: pa.Array, reach: int) -> Columns:
    findings = [[]] * len(texts)
    credential_counts = [0] * len(texts)
    for row_index, text in _prefilter_texts(texts):
        credential_by_part = link_parts(text, reach)
        findings[row_index] = [
            (
                RULES[part.rule].kind,
                RULES[part.rule].role,
                part.start,
                part.end,
                RULES[part.rule].strong,
                credential_id,
            )
            for part, credential_id in credential_by_part.items()
        ]
        credential_counts[row_index] = len(set(credential_by_part.values()) - {None})
    return {"findings": findings, "n_credentials": credential_counts}


def _redact(texts: pa.Array, mask: str, reach: int) -> list[str | None]:
    redacted = [None] * len(texts)
    for row_index, text in _prefilter_texts(texts):
        parts_to_redact = (
            part
            for part in link_parts(text, reach)
            if RULES[part.rule].role != ENDPOINT
        )
        unmasked_segments, cursor = [], 0
        for start, end in sorted(
            (part.value_start, part.value_end) for part in parts_to_redact
        ):
            if start >= cursor:
                unmasked_segments.append(text[cursor:start])
            cursor = max(cursor, end)
        if unmasked_segments:
            redacted[row_index] = mask.join([*unmasked_segments, text[cursor:]])
    return redacted
