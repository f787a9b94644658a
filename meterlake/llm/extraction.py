"""Extract article text from web pages using per-host wrapper induction.

The pages of a host are aligned incrementally into a union-free regular expression (the wrapper). Two
wrappers can be aligned just like two pages, so each task pre-aggregates its own pages and only wrappers
are shuffled. A wrapper separates template text from content slots and tracks the amount of text and
link text in each slot across the host. An article is extracted by matching its page against the wrapper.
If a host's layouts do not fit in one wrapper, it gets several, and each page contributes to exactly one.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial, reduce
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    get_json_object,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from meterlake.llm.html_tokens import MarkupFlags, marks_of, parse_page
from meterlake.llm.layouts import Family, merge_similar_families, layout_hash
from meterlake.llm.tasks import Columns, annotate, map_batches, text_slices, whole_text
from meterlake.llm.wrappers import (
    TEXT,
    Term,
    block_numbers,
    from_json,
    generalise,
    to_json,
)
from meterlake.operators.frames import fresh_name
from meterlake.operators.joins import LookupTable
from meterlake.workspace import materialize

MAX_WRAPPER_TERMS = 1500
MIN_TEMPLATE_PAGES = 4

_WRAPPERS_PER_BATCH = 500
_MERGE_BUCKETS = 256
_MIN_LAYOUT_SIMILARITY = 0.75
_MAX_LINK_DENSITY = 0.6
_DOMINANT_TEXT_RATIO = 0.6
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_WRAPPER_SCHEMA = "host string, wrapper string"
_PARTIAL_WRAPPER_SCHEMA = "host string, layouts array<long>, wrapper string"


def extract_articles(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add ``text`` (each page's article blocks, joined by newlines) and its length, ``n_chars``.

    ``pages`` must have ``url`` and ``html`` columns. ``wrappers`` may be the saved output of
    ``infer_wrappers`` from an earlier crawl; by default, wrappers are inferred from ``pages``. A page that
    does not match its wrapper is aligned with it on the fly, and a page without a host is used as its own
    wrapper. Null or empty HTML yields empty text. Ties between equally large articles go to the first.
    """
    wrappers = (
        materialize(infer_wrappers(pages), "wrappers") if wrappers is None else wrappers
    )
    wrapper_col = fresh_name("wrapper")
    joined = _with_wrappers(pages, wrappers, wrapper_col)
    input_struct = struct(whole_text("html"), col(wrapper_col).alias("wrapper"))
    extracted = annotate(joined, _extract, "text string", input_struct).drop(
        wrapper_col
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return ``host`` and ``wrapper`` rows, usually one per host. Parse wrappers with ``wrappers.from_json``.

    Pages with the same layout share a wrapper regardless of its size. A layout that would push a wrapper
    past ``MAX_WRAPPER_TERMS`` starts a new one. The wrapper with the most pages is the host's default, and
    secondary wrappers list the layouts they cover. Layouts are first merged in hash buckets to reduce host skew.
    """
    host_pages = pages.select(_host().alias("host"), whole_text("html")).filter(
        "host != ''"
    )
    wrappers = map_batches(host_pages, align_pages, _PARTIAL_WRAPPER_SCHEMA)
    bucket = pmod(xxhash64("layouts"), _MERGE_BUCKETS)
    for partition_keys, merge_fn, schema in (
        (["host", bucket], align_layouts, _PARTIAL_WRAPPER_SCHEMA),
        (["host"], align_wrappers, _WRAPPER_SCHEMA),
    ):
        sorted_wrappers = wrappers.repartition(*partition_keys).sortWithinPartitions(
            "host", "layouts", "wrapper"
        )
        wrappers = map_batches(sorted_wrappers, merge_fn, schema)
    return wrappers


def extract_article(source: str, wrapper: Term | None = None) -> str:
    """Extract the article text from a single page."""
    page, blocks = parse_page(source, numbered=True)
    matched = page if wrapper is None else generalise(wrapper, page)
    region = _find_article_region(matched, _min_template_count(matched.count))
    # A container used by only some layouts has template text that other pages lack, so it needs a lower threshold.
    if region and _min_template_count(region[-1].term.count) < _min_template_count(
        matched.count
    ):
        region = _remove_template_text(
            region, _min_template_count(region[-1].term.count)
        )
    # If all of a host's pages are duplicates, the article looks like template text, so retry without template detection.
    slots = [
        slot
        for part in region or _find_article_region(matched, None)
        for slot in _slots(part)
        if slot.weight
    ]
    block_indices = chain.from_iterable(block_numbers(slot.term) for slot in slots)
    return "\n".join(blocks[index] for index in sorted(block_indices))


def align_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    wrappers = {}

    def flush():
        yield from _to_column_batches(
            _PARTIAL_WRAPPER_SCHEMA,
            (
                (host, [layout], to_json(term))
                for (host, layout), term in wrappers.items()
            ),
        )
        wrappers.clear()

    for batch in text_slices(batches, "html"):
        for host, source in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            if (page := parse_page(source)[0]).children:
                key = host, layout_hash(page)
                wrappers[key] = (
                    generalise(wrappers[key], page) if key in wrappers else page
                )
        if len(wrappers) > _WRAPPERS_PER_BATCH:
            yield from flush()
    yield from flush()


def align_layouts(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    """Merge wrappers within each layout, then across similar layouts."""
    families = (
        (host, family)
        for host, host_families in _group_families_by_host(batches)
        for family in host_families
    )
    return _to_column_batches(
        _PARTIAL_WRAPPER_SCHEMA,
        ((host, family.layouts, to_json(family.wrapper)) for host, family in families),
    )


def align_wrappers(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    """Merge each host's wrappers up to the size limit, starting with similar ones."""

    def merge_host_wrappers(host_families):
        families = merge_similar_families(host_families, MAX_WRAPPER_TERMS)
        default_family = next(families)
        for family in families:
            if family.wrapper.count > default_family.wrapper.count:
                default_family, family = family, default_family
            yield to_json(family.wrapper, family.layouts)
        yield to_json(default_family.wrapper)

    return _to_column_batches(
        _WRAPPER_SCHEMA,
        (
            (host, wrapper_json)
            for host, host_families in _group_families_by_host(batches)
            for wrapper_json in merge_host_wrappers(host_families)
        ),
    )


def _group_families_by_host(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[Family]]]:
    """Yield each host with its families of similar layouts. Input must be sorted by host and layouts."""

    def merge_by_layouts(rows):
        for layouts, layout_rows in groupby(rows, itemgetter(1)):
            yield Family(
                reduce(
                    generalise,
                    (from_json(wrapper_json) for *_, wrapper_json in layout_rows),
                ),
                list(layouts),
            )

    rows = (
        row
        for batch in text_slices(batches, "wrapper")
        for row in zip(*batch.to_pydict().values())
    )
    for host, host_rows in groupby(rows, itemgetter(0)):
        yield host, merge_similar_families(
            merge_by_layouts(host_rows), MAX_WRAPPER_TERMS, _MIN_LAYOUT_SIMILARITY
        )


def _to_column_batches(schema: str, rows: Iterable[tuple]) -> Iterator[Columns]:
    column_names = [field.split()[0] for field in schema.split(",")]
    for batch in batched(rows, _WRAPPERS_PER_BATCH):
        yield dict(zip(column_names, zip(*batch)))


def _host() -> Column:
    return lower(
        regexp_extract(
            whole_text("url"),
            r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)",
            1,
        )
    )


def _with_wrappers(
    pages: DataFrame, wrappers: DataFrame, wrapper_col: str
) -> DataFrame:
    """Join each page to the wrapper for its layout. Pages are parsed only if their host has multiple wrappers."""
    host_col, layout_col, wrapper_id_col, multi_wrapper_col = map(
        fresh_name, ("host", "layout", "name", "divided")
    )
    is_secondary = col("wrapper").startswith("{")
    salt = xxhash64("url", "html")
    wrapper_lookup = wrappers.filter(~is_secondary).select(
        col("host").alias(host_col), col("wrapper").alias(wrapper_col)
    )
    pages = pages.withColumn(host_col, _host())
    secondary_wrappers = wrappers.filter(is_secondary)
    if not secondary_wrappers.isEmpty():
        layouts = F.from_json(get_json_object("wrapper", "$.layouts"), "array<long>")
        secondary_wrappers = secondary_wrappers.withColumn(
            wrapper_id_col, concat_ws(" ", "host", layouts[0])
        )
        routes = secondary_wrappers.select(
            col("host").alias(host_col),
            explode(layouts).alias(layout_col),
            wrapper_id_col,
        )
        routes = materialize(routes, "routes")
        pages = LookupTable(
            routes.select(host_col, lit(True).alias(multi_wrapper_col)).distinct(),
            host_col,
        ).join(pages, salt)
        source = when(col(multi_wrapper_col), whole_text("html"))
        pages = annotate(
            pages,
            partial(_compute_layout_hashes, name=layout_col),
            f"{layout_col} long",
            source,
        )
        pages = (
            LookupTable(routes, [host_col, layout_col])
            .join(pages, salt)
            .withColumn(host_col, coalesce(wrapper_id_col, host_col))
        )
        wrapper_lookup = wrapper_lookup.union(
            secondary_wrappers.select(
                wrapper_id_col, get_json_object("wrapper", "$.term")
            )
        )
    return (
        LookupTable(wrapper_lookup, host_col)
        .join(pages, salt)
        .drop(host_col, layout_col, wrapper_id_col, multi_wrapper_col)
    )


def _compute_layout_hashes(sources: pa.Array, name: str) -> Columns:
    return {
        name: [
            layout_hash(parse_page(source)[0]) if source else None
            for source in sources.to_pylist()
        ]
    }


_parse_wrapper = lru_cache(maxsize=256)(from_json)


def _extract(rows: pa.StructArray) -> Columns:
    sources, wrappers = (column.to_pylist() for column in rows.flatten())
    return {
        "text": [
            extract_article(source, wrapper and _parse_wrapper(wrapper))
            for source, wrapper in zip(sources, wrappers)
        ]
    }


class _Content(NamedTuple):
    """A term present on the current page. ``weight`` counts the non-link characters in its slots across the host."""

    term: Term
    marks: MarkupFlags
    weight: int
    parts: list["_Content"]
    has_title: bool


def _min_template_count(n_pages: int) -> int:
    return max(MIN_TEMPLATE_PAGES, n_pages // 2)


def _is_template(text_term: Term, min_template_count: int | None) -> bool:
    return (
        min_template_count is not None
        and text_term.constant is not None
        and text_term.count >= min_template_count
    )


def _find_article_region(
    matched: Term, min_template_count: int | None
) -> list[_Content]:
    """Return the article region, or an empty list if all of its text has zero weight."""
    content = _extract_content(matched, matched, min_template_count, in_article=False)
    region = _select_main_region(content) if content else []
    return region if any(part.weight for part in region) else []


def _remove_template_text(
    region: list[_Content], min_template_count: int
) -> list[_Content]:
    """Return the non-template slots. A mostly constant region indicates a duplicated article and is returned unchanged."""
    slots = [
        slot
        for part in region
        for slot in _slots(part)
        if not _is_template(slot.term, min_template_count)
    ]
    return (
        slots
        if 2 * sum(slot.weight for slot in slots) > sum(part.weight for part in region)
        else region
    )


def _extract_content(
    term: Term,
    root: Term,
    min_template_count: int | None,
    in_article: bool,
    in_heading: bool = False,
):
    """Build a term's content tree without boilerplate elements. Template text and link menus are kept with zero weight."""
    flags = marks_of(term.key)
    if term.key == TEXT:
        is_template = _is_template(term, min_template_count)
        is_menu = term.link_chars > _MAX_LINK_DENSITY * term.chars and not in_heading
        weight = 0 if is_template or is_menu else max(1, term.chars - term.link_chars)
        return None if term.blocks is None else _Content(term, flags, weight, [], False)

    # Boilerplate exceptions: an article's header contains its title, and some sites wrap the whole page in a form.
    is_article_header = in_article and "header" in term.key.split(".")
    may_wrap_page = 2 * term.chars > root.chars and flags.tag not in (
        "nav",
        "aside",
        "footer",
    )
    if (
        flags.is_furniture
        and not (is_article_header or may_wrap_page)
        or in_article
        and flags.tag == "article"
    ):
        return None
    in_article |= flags.tag == "article"
    in_heading = in_article and flags.tag in _HEADINGS
    parts = [
        part
        for child in term.children
        if (
            part := _extract_content(
                child, root, min_template_count, in_article, in_heading
            )
        )
    ]
    if is_article_header:
        parts = [
            part for part in parts if part.has_title or part.marks.tag in _HEADINGS
        ]
    has_title = flags.tag == "h1" or any(part.has_title for part in parts)
    if not parts or flags.is_furniture and not (is_article_header or has_title):
        return None
    return _Content(term, flags, sum(part.weight for part in parts), parts, has_title)


def _select_main_region(content: _Content) -> list[_Content]:
    """Return the title and the top-ranked article element, falling back to the innermost container with most of the text."""
    best_article = max(
        _find_marked_articles(content),
        key=lambda article: (article.has_title, article.weight),
        default=None,
    )
    if best_article and (
        best_article.has_title or 4 * best_article.term.chars >= content.weight
    ):
        region = best_article
    else:
        region = content
        while not any(
            part.marks.tag in ("p", "h1") and part.weight for part in region.parts
        ):
            largest_part = max(region.parts, key=lambda part: part.weight)
            if (
                largest_part.weight < _DOMINANT_TEXT_RATIO * region.weight
                or largest_part.term.repeated
                or not largest_part.parts
            ):
                break
            region = largest_part
    return [region] if region.has_title else [*_find_title(content), region]


def _find_marked_articles(content: _Content) -> Iterator[_Content]:
    for part in content.parts:
        yield from [part] if part.marks.is_article else _find_marked_articles(part)


def _find_title(content: _Content) -> list[_Content]:
    if content.marks.tag == "h1":
        return [content] if content.weight else []
    return [
        title for part in content.parts if part.has_title for title in _find_title(part)
    ][-1:]


def _slots(content: _Content) -> list[_Content]:
    return (
        [content]
        if content.term.key == TEXT
        else [slot for part in content.parts for slot in _slots(part)]
    )
