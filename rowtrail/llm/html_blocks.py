"""Parses an HTML page into a tree of block-level elements and their text blocks. Tolerates malformed markup."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

from rowtrail.session import register_pickle_by_value

register_pickle_by_value(__name__)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PAGE_ROOTS = ("html", "body")
CONTAINERS = frozenset("html body main article section div center td form".split())
BLOCK_TAGS = (
    HEADINGS
    | CONTAINERS
    | frozenset(
        "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer header hgroup li "
        "menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
    )
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_ENDS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "p": HEADINGS,
}
# Markup that identifies an element as boilerplate: its tag, its ARIA role, or a word in its class or id.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form iframe menu nav noscript object script select style svg template "
    "textarea title video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle adslot advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies foot footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply share sharing side sidebar social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
# Words in a class or id that distinguish an article header from a site header.
ARTICLE_WORDS = frozenset("article entry post story".split())
# Class names such as "has-sidebar" or "tag-cookies" describe the page, not the element.
DESCRIPTIVE_NAME_PATTERN = re.compile(r"(?:^|[-_])(?:has|with|no|tag|category)[-_]")
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python's int() rejects very long digit strings, which are not valid code points anyway.
OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    """A block-level element. ``name`` contains its classes and id words; ``holder`` is its enclosing container."""

    parent: "Element | None"
    tag: str
    name: tuple[str, ...] = ()
    declared_furniture: bool = False
    is_header: bool = False
    in_story: bool = False
    holder: "Element | None" = None
    article: "Element | None" = None


class Block(NamedTuple):
    element: Element
    text: str
    link_chars: int


class Page(NamedTuple):
    """A parsed page: elements in pre-order and non-empty blocks in document order, with whitespace collapsed."""

    title: str
    elements: list[Element]
    blocks: list[Block]


class _OpenTag(NamedTuple):
    tag: str
    element: Element
    block_depth: int
    in_link: bool = False
    muted: bool = False


def parse_page(html: str) -> Page:
    parser = _BlockParser()
    parser.feed(OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    parser.end_block()
    return Page(parser.title, parser.elements, parser.blocks)


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.title = ""
        self.elements = [Element(None, "html")]
        self.blocks: list[Block] = []
        self._open = [_OpenTag("", self.elements[0], 0)]
        self._depths_of: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr") and not self._open[-1].muted:
                self.end_block()
            return
        attributes = {name: value or "" for name, value in attrs}
        if tag in BLOCK_TAGS:
            self.end_block()
            self._close_implied(tag)
            parent = self._open[-1]
            self.elements.append(_build_element(parent.element, tag, attributes))
            open_tag = parent._replace(
                tag=tag, element=self.elements[-1], block_depth=len(self._open)
            )
        else:
            parent = self._open[-1]
            skip_text = parent.muted or _is_boilerplate(
                tag, attributes, _extract_name_words(tag, attributes, parent.element)
            )
            open_tag = parent._replace(
                tag=tag, in_link=parent.in_link or "href" in attributes, muted=skip_text
            )
        self._depths_of[tag].append(len(self._open))
        self._open.append(open_tag)

    def handle_endtag(self, tag: str) -> None:
        if not (depths := self._depths_of[tag]):
            return
        if tag in BLOCK_TAGS or (
            tag in BOILERPLATE_TAGS and depths[-1] < self._open[-1].block_depth
        ):
            self.end_block()
        elif depths[-1] < self._open[-1].block_depth:
            return
        self._close_from(depths[-1])

    def handle_data(self, data: str) -> None:
        if not self._open[-1].muted:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._open[-1].in_link else 0
        elif self._open[-1].tag == "title":
            self.title = self.title or " ".join(data.split())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(self._open[-1].element, text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0

    def _close_implied(self, tag: str) -> None:
        while (
            innermost := self._open[self._open[-1].block_depth]
        ).tag == "p" or innermost.tag in IMPLIED_ENDS.get(tag, ()):
            self._close_from(innermost.block_depth)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths_of[self._open.pop().tag].pop()


def _build_element(parent: Element, tag: str, attributes: dict[str, str]) -> Element:
    if attributes.get("role") in ("main", "article"):
        tag = attributes["role"]
    name_words = _extract_name_words(tag, attributes, parent)
    in_content = (
        parent.in_story
        or tag in ("main", "article")
        or not ARTICLE_WORDS.isdisjoint(name_words)
    )
    is_header = tag == "header" or "header" in name_words
    # Keep an article's own header because it contains the title. Treat nested articles as user comments.
    is_site_header_or_comment = (is_header and not in_content) or (
        tag == "article" and parent.article is not None
    )
    name = (
        *attributes.get("class", "").split(),
        *NAME_WORD_PATTERN.findall(attributes.get("id", "")),
    )
    container = (
        parent
        if parent.tag in CONTAINERS and parent.tag != "section"
        else parent.holder
    )
    is_boilerplate = is_site_header_or_comment or _is_boilerplate(
        tag, attributes, name_words
    )
    element = Element(
        parent,
        tag,
        name,
        is_boilerplate,
        is_header,
        in_content,
        container,
        parent.article,
    )
    if tag == "article" and not parent.article:
        element.article = element
    return element


def _extract_name_words(
    tag: str, attributes: dict[str, str], parent: Element
) -> list[str]:
    # Heading ids repeat the heading text, body classes describe the page, and classes in <pre> are syntax highlighting.
    if not attributes or tag in HEADINGS or tag in PAGE_ROOTS or parent.tag == "pre":
        return []
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    return [
        word.lower()
        for name in names
        if not DESCRIPTIVE_NAME_PATTERN.search(name)
        for word in NAME_WORD_PATTERN.findall(name)
    ]


def _is_boilerplate(
    tag: str, attributes: dict[str, str], name_words: list[str]
) -> bool:
    if tag in BOILERPLATE_TAGS:
        return True
    if not attributes or tag in PAGE_ROOTS:
        return False
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
        or attributes.get("role") in BOILERPLATE_ROLES
        or not BOILERPLATE_WORDS.isdisjoint(name_words)
    )
