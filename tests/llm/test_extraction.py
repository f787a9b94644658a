"""Tests for wrapper inference and article extraction. All pages are synthetic, and some are deliberately malformed."""

import random
from collections import Counter
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm import extraction, queries
from meterlake.llm.extraction import extract_article, extract_articles, infer_wrappers
from meterlake.llm.html_tokens import parse_page
from meterlake.llm.wrappers import (
    TEXT,
    _lcs_index_pairs,
    block_numbers,
    from_json,
    generalise,
    to_json,
)
from meterlake.workspace import materialize
from tests.llm.corpora import generate_text

SEMANTIC_HTML_TEMPLATE = """<!DOCTYPE html><html><head><title>{title}</title><script>var p = "</p>";</script></head>
<body class="with sidebar"><div class="cookie-notice">We use cookies.</div><header><h1>The Site</h1></header>
<nav><ul>{links}</ul></nav><main><article><header><h1>{title}</h1><div>By {aside}</div></header>{body}
<div class="ad-slot">{aside}</div><form><p>Sign up</p></form><section id="comments-7"><p>{aside}</p></section>
</article><aside><article><p>{aside}</p></article></aside></main><footer>&copy; {aside}"""

NON_SEMANTIC_HTML_TEMPLATE = """<div><div>{links}</div><div class="k1"><h1>{title}</h1><div class="k2">Read more of us every day</div>
{body}<div class="k3">{links}</div></div>{optional}<div>All rights belong to this site and its owners.</div></div>"""


def generate_site_pages(template, n_pages, seed=1):
    """Yield (HTML, expected article text) pairs rendered from ``template``."""
    rng = random.Random(seed)
    for _ in range(n_pages):
        title, aside, *paragraphs = (
            " ".join(generate_text(rng, n).split())
            for n in [5, 12, *[40] * rng.randint(1, 6)]
        )
        fields = {
            "title": title,
            "aside": aside,
            "body": "".join(
                f"<p>{text}" + rng.choice(["</p>", "</p>\n", "<br>"])
                for text in paragraphs
            ),
            "links": "".join(
                f"<li><a href='/{n}'>{generate_text(rng, 2)}</a>"
                for n in range(rng.randint(2, 6))
            ),
            "optional": rng.choice(["", f"<div class='k4'>{aside}</div>"]),
        }
        yield template.format(**fields), "\n".join([title, *paragraphs])


def induce_wrapper(*pages):
    return reduce(generalise, (parse_page(page)[0] for page in pages))


def test_mismatches_generalise_to_slots_optionals_and_repeated_groups():
    wrapper = induce_wrapper(
        "<h1>Books</h1><h2>Ann</h2><dl><dt>Title<dd>A</dl>",
        "<h1>Books</h1><h2>Bo</h2><div>New</div><dl><dt>Title<dd>B<dt>Title<dd>C</dl>",
    )
    expected_body = "<h1>#constant</><h2>#slot</>(<div>#constant</>)?<dl>(<dt>#constant</><dd>#slot</>)+</>"
    assert str(wrapper) == f"<#page>{expected_body}</>"
    assert from_json(to_json(wrapper)) == wrapper


def test_aligns_hundreds_of_non_collapsible_siblings():
    siblings = "".join(
        f"<div class='k{'abcdefg'[i % 7]}'>line {i}</div>" for i in range(300)
    )
    wrapper = induce_wrapper(f"<h2>first</h2>{siblings}", f"{siblings}<h3>last</h3>")
    assert (
        sum(
            term.count == 2 and term.children[0].constant is not None
            for term in wrapper.children
        )
        == 300
    )


@pytest.mark.parametrize(
    "sizes", [(150, 150), (400, 230), (3, 9000), (9000, 3), (1, 21_000)]
)
def test_long_alignment_score_matches_full_dp_table(sizes):
    rng = random.Random(5)
    root = parse_page(
        "".join(
            f"<div class={name}><{tag}>x</div>"
            for name in "abcde"
            for tag in ("p", "h2")
        )
    )[0]
    left, right = (tuple(rng.choices(root.children, k=size)) for size in sizes)

    def score_pair(left_term, right_term):
        return (left_term.key == right_term.key) + 2 * (left_term == right_term)

    scores = [0] * (len(right) + 1)
    for left_term in left:
        prev_scores, scores = scores, [0]
        for pos, right_term in enumerate(right):
            scores.append(
                max(
                    scores[-1],
                    prev_scores[pos + 1],
                    prev_scores[pos] + score_pair(left_term, right_term),
                )
            )
    pairs = list(_lcs_index_pairs(left, right))
    assert all(list(indices) == sorted(set(indices)) for indices in zip(*pairs))
    assert sum(score_pair(left[i], right[j]) for i, j in pairs) == scores[-1]


TAG_SOUP_STRATEGY = st.lists(
    st.sampled_from(
        "<div> </div> <p> </p> <li> <ul> <h1> <b> <br> <dt> <dd> <nav> x y < &".split()
    )
)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TAG_SOUP_STRATEGY.map("".join), min_size=2, max_size=5))
def test_wrapper_matching_assigns_each_text_block_exactly_once(pages):
    def collect_block_numbers(term):
        return (
            list(block_numbers(term))
            if term.key == TEXT
            else [n for child in term.children for n in collect_block_numbers(child)]
        )

    wrapper, (page, blocks) = induce_wrapper(*pages[1:]), parse_page(
        pages[0], numbered=True
    )
    assert sorted(collect_block_numbers(generalise(wrapper, page))) == list(
        range(len(blocks))
    )
    assert set(extract_article(pages[0], wrapper).splitlines()) <= set(blocks)


@pytest.mark.parametrize(
    "page, article",
    [
        ("", ""),
        ("just\n  text", "just text"),
        ("<p>a &amp;amp; b&#33; &lt;i&gt; 1 < 2", "a &amp; b! <i> 1 < 2"),
        ("<p title='x > y'>c<b>d</b> <!-- <p>no --> e", "cd e"),
        (
            "<ARTICLE><P>kept <span hidden>not <span>this</span></span>too</ARTICLE><p>outside",
            "kept too",
        ),
        ("<article><p>first</article><article><p>other</article>", "first"),
        (
            "<form><div class=menu>Home</div><h1>Title</h1><p>All of the page</p></form>",
            "Title\nAll of the page",
        ),
        ("<nav>only a menu</nav><script>never closed <p>x", ""),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>x</p>" * 20_000, "\n".join("x" * 20_000)),
    ],
    ids=range(10),
)
def test_extracts_article_without_wrapper(page, article):
    assert extract_article(page) == article


def test_extracts_full_articles_without_boilerplate_for_each_host(spark, tmp_path):
    duplicate_pages = [next(generate_site_pages(SEMANTIC_HTML_TEMPLATE, 1, seed=3))] * 9
    pages_by_host = {
        "https://a.example": generate_site_pages(SEMANTIC_HTML_TEMPLATE, 300),
        "HTTP://B.example:80": generate_site_pages(NON_SEMANTIC_HTML_TEMPLATE, 30),
    }
    pages_by_host["//c.example"] = duplicate_pages
    rows = [
        (f"{host}/page", *page)
        for host, pages in pages_by_host.items()
        for page in pages
    ]
    rows += [
        (None, *duplicate_pages[0]),
        ("https://a.example/", None, ""),
        ("https://a.example/", "", ""),
    ]
    pages_df = spark.createDataFrame(
        [(n, url, html) for n, (url, html, _) in enumerate(rows)],
        ["page_id", "url", "html"],
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    actual = queries.page_articles(spark, str(tmp_path)).sort("page_id").collect()
    assert [(row.url, row.text, row.n_chars) for row in actual] == [
        (url, text, len(text)) for url, _, text in rows
    ]

    wrappers = {
        host: from_json(wrapper_json)
        for host, wrapper_json in infer_wrappers(pages_df).collect()
    }
    aligned_counts = {host: wrapper.count for host, wrapper in wrappers.items()}
    assert aligned_counts == {"a.example": 300, "b.example": 30, "c.example": 9}
    assert max(wrapper.size for wrapper in wrappers.values()) < 50


def test_removing_unmarked_boilerplate_requires_wrapper():
    (page, article), *training_pages = generate_site_pages(
        NON_SEMANTIC_HTML_TEMPLATE, 10
    )
    assert "Read more of us" in extract_article(page)
    assert (
        extract_article(page, induce_wrapper(*(html for html, _ in training_pages)))
        == article
    )


def test_handles_oversized_pages_duplicate_rows_and_conflicting_columns(spark):
    lines = [f"line {i}" for i in range(extraction.MAX_WRAPPER_TERMS)]
    row = ("https://a.example/", "<p>".join(lines), "old", "mine", "mine too")
    pages_df = spark.createDataFrame(
        [row, row], ["url", "html", "text", "host", "wrapper"]
    )
    actual = extract_articles(pages_df).select("text", "host", "wrapper").collect()
    assert list(map(tuple, actual)) == [("\n".join(lines), "mine", "mine too")] * 2
    assert extract_articles(pages_df.filter("false")).count() == 0


def generate_stress_test_pages():
    """Yield (URL, HTML, article) for hosts with many layouts, per-page layouts, very long articles or a huge menu."""
    for i in range(30):
        class_name = "k" + "x" * i
        menu = "".join(
            f"<div class='{class_name} {'y' * (entry + 1)}'>entry</div>"
            for entry in range(60)
        )
        template = f"<div class='{class_name}'><nav>{menu}</nav>{NON_SEMANTIC_HTML_TEMPLATE}</div>"
        for page_index, (page, article) in enumerate(
            generate_site_pages(template, 6, seed=i)
        ):
            yield "//many.example", page, article
            yield "//unique.example", f"{page}<nav class='{class_name} {'z' * (page_index + 1)}'>top</nav>", article
    for i in range(6):
        lines = [f"line {line} of story {i}" for line in range(800 + i % 2)]
        body = "".join(f"<p>{line}</p>" for line in lines[1:])
        yield "//long.example", NON_SEMANTIC_HTML_TEMPLATE.format(
            title=lines[0], body=body, links="", optional=""
        ), "\n".join(lines)
    for i, (page, article) in enumerate(
        generate_site_pages(
            f"<nav>{'<li>entry' * 900}</nav>{NON_SEMANTIC_HTML_TEMPLATE}", 6
        )
    ):
        yield "//menu.example", f"{page}<nav class='{'z' * (i + 1)}'>top</nav>", article


@pytest.mark.parametrize("n_tasks", [1, 7])
def test_aligns_all_pages_when_host_exceeds_wrapper_size_limit(spark, n_tasks):
    rows = list(generate_stress_test_pages())
    pages_df = spark.createDataFrame(rows, ["url", "html", "article"]).repartition(
        n_tasks
    )
    wrappers_df = materialize(infer_wrappers(pages_df), "wrappers")
    aligned_counts = Counter()
    for host, wrapper_json in wrappers_df.collect():
        aligned_counts[f"//{host}"] += from_json(wrapper_json).count
        assert from_json(wrapper_json).size < 2 * extraction.MAX_WRAPPER_TERMS
    mismatches = Counter(
        row.url
        for row in extract_articles(pages_df, wrappers_df).collect()
        if row.text != row.article
    )
    assert (aligned_counts, mismatches) == (Counter(url for url, *_ in rows), {}), (
        aligned_counts.total(),
        mismatches.total(),
    )


def test_duplicate_article_in_rare_layout_is_not_treated_as_boilerplate():
    body = " ".join(generate_text(random.Random(2), 80).split())
    duplicate_pages = [
        f"<div class='kz'><h1>Edition {i}</h1><p>{body}</p></div>" for i in range(5)
    ]
    wrapper = induce_wrapper(
        *duplicate_pages,
        *(page for page, _ in generate_site_pages(NON_SEMANTIC_HTML_TEMPLATE, 40)),
    )
    assert extract_article(duplicate_pages[0], wrapper) == f"Edition 0\n{body}"
