"""Parse HTML, including malformed markup, into a well-nested stream of block tags and text."""

import html
import re
import zlib
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

from meterlake.llm.wrappers import TEXT, Term, element

PAGE = "#page"
MAX_DEPTH = 80

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|noscript|template|textarea|select|svg|iframe)(?=[\s/>])(?:[^>]*/>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# HTML tag categories: inline elements, void elements and line breaks.
_INLINE = set(
    "a abbr b bdi bdo big body cite code data del dfn em font head html i ins kbd label mark nobr q s samp small "
    "span strike strong sub sup time tt u var".split()
)
_VOID = set("area base col embed img input link meta param source track wbr".split())
_BREAKS = {"br", "hr"}

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that identify the boilerplate around an article.
_BOILERPLATE_TAGS = set("aside button dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright disqus footer gdpr header hidden login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies "
    "reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_WORDS = {"article", "articlebody"}


class MarkupFlags(NamedTuple):
    """An element's tag and whether its markup identifies it as boilerplate or an article."""

    tag: str
    is_furniture: bool
    is_article: bool


@lru_cache(maxsize=20_000)
def marks_of(key: str) -> MarkupFlags:
    tag, *words = key.split(" ")[0].split(".")
    return MarkupFlags(
        tag,
        tag in _BOILERPLATE_TAGS or not _BOILERPLATE_WORDS.isdisjoint(words),
        tag == "article" or bool(words) and _ARTICLE_WORDS.issuperset(words),
    )


def parse_page(source: str, numbered: bool = False) -> tuple[Term, list[str]]:
    """Parse a page into a term and its ordered text blocks. If ``numbered``, text terms store their block index.

    Comments, scripts and similar content are dropped, and inline tags are unwrapped. Missing end tags
    are inferred and unmatched ones are ignored. Elements without text are removed, and those nested
    deeper than ``MAX_DEPTH`` are flattened into their parents.
    """
    builder = _PageBuilder(numbered)
    parts = _TOKEN.split(source)
    builder.add_text(parts[0])
    for tag, attributes, text in zip(parts[2::4], parts[3::4], parts[4::4]):
        if tag and tag[0] == "/":
            builder.end_tag(tag[1:].lower())
        elif tag:
            builder.start_tag(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish(), builder.blocks


def _key(tag: str, attributes: str) -> str:
    """Build an element key from its tag and attribute keywords. Digits are dropped because they vary between pages."""
    words = set()
    for name, *values in _ATTRIBUTE.findall(attributes.lower()):
        value = "".join(values)
        if name in ("class", "id", "role", "itemprop"):
            labels = (
                label
                for label in value.split()
                if not label.startswith(("tag-", "category-", "has-", "no-"))
            )
            words.update(re.findall("[a-z]+", " ".join(labels)))
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "")
        ):
            words.add("hidden")
    return ".".join([tag, *sorted(words)])


class _PageBuilder:
    def __init__(self, numbered: bool):
        self.blocks = []
        self._numbered = numbered
        self._open = [(PAGE, PAGE, [])]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        self._muted_by = []

    def add_text(self, text: str) -> None:
        if not self._muted_by:
            self._pieces.append(html.unescape(text))
            self._link_chars += len(text) if self._in_link else 0

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = True
        elif tag in _INLINE:
            is_boilerplate = (
                attributes
                and tag not in ("html", "body")
                and marks_of(_key(tag, attributes)).is_furniture
            )
            if is_boilerplate or self._muted_by[-1:] == [tag]:
                self._muted_by.append(tag)
        elif tag in _BREAKS:
            self._end_block()
        elif tag not in _VOID:
            self._end_inline()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self._close()
            self._open.append((tag, _key(tag, attributes) if attributes else tag, []))
            self._open_tags[tag] += 1

    def end_tag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._muted_by[-1:] == [tag]:
            self._muted_by.pop()
        elif self._open_tags[tag]:
            self._end_inline()
            while self._close() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def finish(self) -> Term:
        self._end_inline()
        while len(self._open) > 1:
            self._close()
        return element(PAGE, self._open[0][2])

    def _end_inline(self) -> None:
        self._end_block()
        self._in_link, self._muted_by = False, []

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            link_chars = min(self._link_chars, len(text))
            block_index = len(self.blocks) if self._numbered else None
            self._open[-1][2].append(
                Term(
                    TEXT,
                    (),
                    1,
                    len(text),
                    link_chars,
                    1,
                    zlib.crc32(text.encode()),
                    blocks=block_index,
                )
            )
            self.blocks.append(text)
        self._pieces, self._link_chars = [], 0

    def _close(self) -> str:
        tag, key, children = self._open.pop()
        self._open_tags[tag] -= 1
        if len(self._open) > MAX_DEPTH:
            self._open[-1][2].extend([] if marks_of(key).is_furniture else children)
        elif children:
            self._open[-1][2].append(element(key, children))
        return tag
