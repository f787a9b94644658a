"""Quality rules with adaptive thresholds per language and source, implemented entirely in Spark SQL.

Metrics are computed for every text and counted in logarithmic buckets per language and source. This
gives a quantile sketch with bounded relative error (DDSketch, Masson et al. 2019) that merges by adding
counts and is independent of partitioning. Outlier fences are derived from each group's quartiles, then
joined back to check every document against its group's fences.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    log,
    map_from_entries,
    max_by,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from meterlake.llm.tasks import spaced_words, whole_text
from meterlake.operators.frames import with_pushdown_barrier, fresh_name
from meterlake.operators.joins import LookupTable
from meterlake.workspace import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
MIN_GROUP_DOCS = 200
FENCE_FACTOR = 3.0

_BUCKET_RATIO = 1.01
_SMALLEST_VALUE = 1e-4


@dataclass(frozen=True)
class AdaptiveRule:
    """A rule that rejects documents whose metric is an outlier within their group.

    Each fence lies ``factor`` times the interquartile range (IQR) beyond its quartile, which by default
    is Tukey's "far out" fence. The distance is at least ``margin``, since many metrics are mostly 0.
    """

    name: str
    measure: str
    margin: float
    has_lower_fence: bool = False


RULES = (
    AdaptiveRule(
        "word_length",
        "try_divide(word_chars, n_words)",
        margin=1.8,
        has_lower_fence=True,
    ),
    AdaptiveRule("symbols_per_word", "try_divide(n_symbols, n_words)", margin=0.1),
    AdaptiveRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", margin=0.4),
    AdaptiveRule("repeated_words", "try_divide(n_repeat_words, n_words)", margin=0.28),
    AdaptiveRule("doubled_words", "try_divide(n_doubled_words, n_words)", margin=0.2),
)


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[AdaptiveRule] = RULES
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang`` and ``source`` with its metrics and ``kept`` flag.

    Texts are read once. Null or empty text has no words and fails the base rules. A null language
    or source forms its own group. Duplicate rows each count towards their group's sketch.
    """
    metrics = materialize(
        measure(docs.select("doc_id", "lang", "source", "text")).drop("text"),
        "measures",
    )
    return apply_fences(
        metrics, compute_fences(build_sketch(metrics, rules), rules), rules
    )


def keep_by_quality_rules(
    docs: DataFrame, rules: Sequence[AdaptiveRule] = RULES
) -> DataFrame:
    """Return the passing rows unchanged. Metrics are computed twice, which is cheaper than shuffling the texts."""
    input_cols = ["lang", "source", "text"]
    group_fences = compute_fences(
        build_sketch(measure(docs.select(*input_cols)), rules), rules
    )
    metrics = with_pushdown_barrier(
        measure(docs.select(*input_cols, struct("*").alias("row"))).drop("text")
    )
    return apply_fences(metrics, group_fences, rules).filter("kept").select("row.*")


def measure(docs: DataFrame) -> DataFrame:
    """Add the counts used by the rules, and a ``base_failed`` flag for too few words or too much repetition.

    Words are split on ASCII whitespace. ``n_lines`` counts non-blank lines, ``n_dup_lines`` those
    that duplicate an earlier line, ``n_repeat_words`` the words covered by n-grams that occur more
    than once in the text, and ``n_doubled_words`` the words equal to the previous word.
    """
    words_col, lines_col, hashes_col, windows_col = map(
        fresh_name, ("words", "lines", "hashes", "windows")
    )
    text = whole_text()
    tokenized = (
        docs.withColumn(words_col, spaced_words(text))
        .withColumn(
            lines_col, F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
        )
        .withColumn(hashes_col, transform(words_col, lambda word: xxhash64(word)))
    )
    tokenized = _with_window_hashes(tokenized, hashes_col, windows_col)
    counts = {
        "n_words": size(words_col),
        "word_chars": F.length(concat_ws("", words_col)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_lines": size(lines_col),
        "n_dup_lines": size(lines_col) - size(array_distinct(lines_col)),
        "n_repeat_words": _count_repeated_words(col(windows_col)),
        "n_doubled_words": size(
            array_remove(
                _combine_with_offset(col(hashes_col), 1, lambda a, b: a == b), False
            )
        ),
    }
    metrics = tokenized.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return metrics.drop(words_col, lines_col, hashes_col, windows_col).withColumn(
        "base_failed", base_failed
    )


def build_sketch(
    metrics: DataFrame, rules: Sequence[AdaptiveRule] = RULES
) -> DataFrame:
    """Count the documents that pass the base rules by ``lang``, ``source``, ``rule`` and ``bucket``.

    Sketches from separate batches can be merged with a union. Counts are partially aggregated before
    the shuffle, so a dominant source does not cause skew.
    """
    values = array(
        *(
            struct(lit(rule.name).alias("rule"), expr(rule.measure).alias("value"))
            for rule in rules
        )
    )
    bucket = ceil(
        log(greatest("value", lit(_SMALLEST_VALUE))) / math.log(_BUCKET_RATIO)
    )
    return (
        metrics.select("lang", "source", "base_failed", inline(values))
        .groupBy("lang", "source", "rule", bucket.alias("bucket"))
        .agg(count_if(~col("base_failed")).alias("docs"))
    )


def compute_fences(
    sketches: DataFrame,
    rules: Sequence[AdaptiveRule] = RULES,
    min_group_docs: int = MIN_GROUP_DOCS,
    factor: float = FENCE_FACTOR,
) -> DataFrame:
    """Compute outlier fences as a materialized table of ``lang``, ``source`` and ``fences``.

    ``fences`` maps each rule to its ``lower`` and ``upper`` fence. A group with fewer than
    ``min_group_docs`` documents falls back to its language's merged sketches, or to those of the
    whole corpus if the language is also too small.
    """
    sketches = materialize(sketches, "sketches")
    levels = [(2, ["lang", "source"]), (1, ["lang"]), (0, [])]
    scopes = inline(
        array(
            *(
                struct(lit(depth).alias("depth"), _group_key(*keys).alias("scope"))
                for depth, keys in levels
            )
        )
    )
    grouped = sketches.select(scopes, "rule", "bucket", "docs").groupBy(
        "depth", "scope", "rule", "bucket"
    )
    scope_fences = (
        _quartiles(grouped.agg(F.sum("docs").alias("docs")), ["depth", "scope", "rule"])
        .filter((col("total") >= min_group_docs) | (col("depth") == 0))
        .groupBy("scope")
        .agg(
            map_from_entries(collect_list(struct("rule", _fence(rules, factor)))).alias(
                "fences"
            )
        )
    )
    groups = (
        sketches.select("lang", "source").distinct().select("lang", "source", scopes)
    )
    candidates = LookupTable(materialize(scope_fences, "scopes"), "scope").join(
        groups, _group_key("lang", "source")
    )
    most_specific = max_by("fences", "depth").alias("fences")
    return materialize(
        candidates.filter("fences IS NOT NULL")
        .groupBy("lang", "source")
        .agg(most_specific),
        "fences",
    )


def apply_fences(
    metrics: DataFrame, group_fences: DataFrame, rules: Sequence[AdaptiveRule] = RULES
) -> DataFrame:
    """Add ``failed_rules`` and ``kept``. Fences are inclusive, and groups without fences pass all adaptive rules."""
    scope_col, fences_col = map(fresh_name, ("scope", "fences"))
    lookup = group_fences.select(
        _group_key("lang", "source").alias(scope_col), col("fences").alias(fences_col)
    )
    salt = xxhash64(*{"doc_id"} & set(metrics.columns), "n_words", "word_chars")
    joined = LookupTable(lookup, scope_col).join(
        metrics.withColumn(scope_col, _group_key("lang", "source")), salt
    )

    def check_rule(rule):
        fence = try_element_at(fences_col, lit(rule.name))
        return when(
            ~expr(rule.measure).between(fence["lower"], fence["upper"]), rule.name
        )

    checked = joined.withColumn(
        "failed_rules", array_compact(array(*map(check_rule, rules)))
    ).drop(scope_col, fences_col)
    return checked.withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))


def _combine_with_offset(values: Column, offset: int, combine) -> Column:
    """Combine each array element with the element ``offset`` positions after it."""
    length = greatest(size(values) - offset, lit(0))
    return zip_with(
        F.slice(values, 1, length), F.slice(values, offset + 1, length), combine
    )


def _with_window_hashes(df: DataFrame, hashes_col: str, windows_col: str) -> DataFrame:
    """Hash sliding windows by doubling their width. Each step is a separate column so it is evaluated only once."""
    df = df.withColumn(windows_col, col(hashes_col))
    width = 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        df = df.withColumn(
            windows_col,
            _combine_with_offset(col(windows_col), step, lambda a, b: xxhash64(a, b)),
        )
        width += step
    return df


def _count_repeated_words(window_hashes: Column) -> Column:
    """Count the words covered by duplicate windows. The sort is skipped for texts without duplicates."""

    def bind(value, func):
        return transform(array(value), func)[0]

    def find_duplicate_starts(sorted_windows):
        pairs = _combine_with_offset(
            sorted_windows,
            1,
            lambda a, b: when(a["hash"] == b["hash"], array(a["start"], b["start"])),
        )
        return sort_array(flatten(array_compact(pairs)))

    def count_covered_words(starts):
        increments = _combine_with_offset(
            starts, 1, lambda a, b: least(b - a, lit(REPEAT_WINDOW))
        )
        return aggregate(increments, lit(REPEAT_WINDOW), lambda acc, x: acc + x)

    indexed = transform(
        window_hashes,
        lambda window, start: struct(window.alias("hash"), start.alias("start")),
    )
    has_repeat = size(array_distinct(window_hashes)) < size(window_hashes)
    return when(
        has_repeat,
        bind(bind(sort_array(indexed), find_duplicate_starts), count_covered_words),
    ).otherwise(0)


def _group_key(*keys: str) -> Column:
    """Build a string key for a group, keeping null distinct from every non-null value."""
    return to_json(array(lit(""), *(col(key).cast("string") for key in keys)))


def _quartiles(buckets: DataFrame, keys: list[str]) -> DataFrame:
    """Estimate Q1 and Q3 per sketch. Each window partition holds one sketch, at most a few thousand buckets."""
    sketch_window = Window.partitionBy(*keys)
    total, rank = (
        F.sum("docs").over(window)
        for window in (sketch_window, sketch_window.orderBy("bucket"))
    )
    ranked = buckets.withColumns({"total": total, "rank": rank})

    def estimate_quantile(fraction):
        bucket = F.min(when(col("rank") >= fraction * col("total"), col("bucket")))
        return F.pow(lit(_BUCKET_RATIO), bucket - 0.5)

    return ranked.groupBy(*keys, "total").agg(
        *(estimate_quantile(quartile / 4).alias(f"q{quartile}") for quartile in (1, 3))
    )


def _fence(rules: Sequence[AdaptiveRule], factor: float) -> Column:
    q1, q3 = col("q1"), col("q3")
    margin = coalesce(*(when(col("rule") == rule.name, rule.margin) for rule in rules))
    two_sided = col("rule").isin([rule.name for rule in rules if rule.has_lower_fence])
    distance = greatest(factor * (q3 - q1), margin)
    return struct(
        when(two_sided, q1 - distance).otherwise(-math.inf).alias("lower"),
        (q3 + distance).alias("upper"),
    )
