"""Gives the elements of a page their root-to-leaf tag paths, leaving out declared furniture and lists of links."""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from rowtrail.llm.html_blocks import CONTAINERS, HEADINGS, PAGE_ROOTS, Element, Page
from rowtrail.session import register_pickle_by_value

register_pickle_by_value(__name__)

LIST_TAGS = ("dl", "ol", "ul")
SUBHEADINGS = HEADINGS - {"h1"}


@dataclass(eq=False)
class TagPath:
    """A path of block-level elements from the root to a text node.

    ``story`` is the nearest container on the path that has a headline. ``heads_story`` is true for the headline and
    any wrappers between it and that container.
    """

    parent: "TagPath | None"
    tag: str
    heads_story: bool = False
    in_main: bool = False
    article: "TagPath | None" = None
    story: "TagPath | None" = None


def build_tag_paths(page: Page, max_link_density: float) -> dict[Element, TagPath]:
    """Map each candidate content element to its tag path, in pre-order.

    Siblings with the same tag and name share a path. Unnamed containers must also have the same set of child tags,
    since nothing else distinguishes a page's unnamed regions.
    """
    page = _remove_subtrees(page, _find_boilerplate(page))
    page = _remove_subtrees(page, _find_link_lists(page, max_link_density))
    article_containers, headline_elements = _find_articles(page)
    child_tags = defaultdict(set)
    for element in page.elements:
        child_tags[element.parent].add(element.tag)
    path_by_element = {}
    path_by_key = {}
    empty_path = TagPath(None, "")
    for element in page.elements:
        parent = path_by_element.get(element.parent)
        tag = element.tag
        name = element.name if tag in CONTAINERS else ()
        child_signature = (
            frozenset(child_tags[element])
            if tag in CONTAINERS and tag != "section"
            else ()
        )
        key = (
            parent,
            tag,
            name or child_signature,
            element in article_containers,
            element in headline_elements,
        )
        if key not in path_by_key:
            base_path = parent or empty_path
            path = path_by_key[key] = TagPath(
                parent,
                tag,
                element in headline_elements,
                base_path.in_main or tag == "main",
            )
            path.article = path if element.article is element else base_path.article
            path.story = path if element in article_containers else base_path.story
        path_by_element[element] = path_by_key[key]
    return path_by_element


def _remove_subtrees(page: Page, roots: set[Element]) -> Page:
    """Return the page without the given elements, their descendants and their text blocks."""
    removed = set(roots)
    for element in page.elements:
        if element.parent in removed:
            removed.add(element)
    elements = [element for element in page.elements if element not in removed]
    return Page(
        page.title,
        elements,
        [block for block in page.blocks if block.element not in removed],
    )


def _sum_subtrees(
    page: Page, element_values: Iterable[tuple[Element, int]]
) -> dict[Element, int]:
    """Sum the values over each element's subtree, including the element itself."""
    totals = defaultdict(int)
    for element, value in element_values:
        totals[element] += value
    for element in reversed(page.elements):
        totals[element.parent] += totals[element]
    return totals


def _find_boilerplate(page: Page) -> set[Element]:
    """Find marked boilerplate and, if a titled article exists, untitled articles such as comments and teasers.

    Ancestors of the main element or of a titled article are kept as layout wrappers, even forms and "sidebars".
    """
    marked = {element for element in page.elements if element.declared_furniture}
    unmarked = [element for element in page.elements if element not in marked]
    titled_articles = {
        element.article
        for element in unmarked
        if element.tag == "h1" and element.article
    }
    layout_elements = set()
    for element in titled_articles | {
        element for element in unmarked if element.tag == "main"
    }:
        while element and element not in layout_elements and element.tag != "aside":
            layout_elements.add(element)
            element = element.parent
    boilerplate = marked - layout_elements
    remaining = _remove_subtrees(page, boilerplate).elements
    if not titled_articles.isdisjoint(remaining):
        return boilerplate | {
            element
            for element in remaining
            if element.tag == "article" and element not in layout_elements
        }
    if not any(element.tag in ("h1", "main", "article") for element in remaining):
        return boilerplate - _find_page_wrappers(page)
    return boilerplate


def _find_page_wrappers(page: Page) -> set[Element]:
    """Find containers that wrap an ``h1`` and most of the page's non-link text."""
    n_chars = _sum_subtrees(
        page,
        ((block.element, len(block.text) - block.link_chars) for block in page.blocks),
    )
    n_headlines = _sum_subtrees(
        page, ((block.element, block.element.tag == "h1") for block in page.blocks)
    )
    containers = (
        element
        for element in page.elements
        if element.tag in CONTAINERS and not element.is_header
    )
    return {
        element
        for element in containers
        if n_headlines[element] and 2 * n_chars[element] > n_chars[page.elements[0]]
    }


def _find_link_lists(page: Page, max_link_density: float) -> set[Element]:
    """Find lists with high link density, plus parent containers whose only other text is subheadings."""
    n_chars = _sum_subtrees(
        page, ((block.element, len(block.text)) for block in page.blocks)
    )
    n_link_chars = _sum_subtrees(
        page, ((block.element, block.link_chars) for block in page.blocks)
    )
    link_lists = {
        element
        for element in page.elements
        if element.tag in LIST_TAGS
        and n_link_chars[element] > max_link_density * n_chars[element]
    }
    pruned_page = _remove_subtrees(page, link_lists)
    n_content_blocks = _sum_subtrees(
        pruned_page,
        (
            (block.element, block.element.tag not in SUBHEADINGS)
            for block in pruned_page.blocks
        ),
    )
    return link_lists | {
        element.parent
        for element in link_lists
        if element.parent.tag in ("div", "section")
        and not n_content_blocks[element.parent]
    }


def _find_headlines(page: Page) -> set[Element]:
    """Find ``h1`` headings, falling back to headings whose text appears in the page title.

    Linked headings outside the article content are skipped because they are usually the site name.
    """
    headings = [block for block in page.blocks if block.element.tag in HEADINGS]
    candidates = [
        block for block in headings if block.element.in_story or not block.link_chars
    ]
    h1_elements = {block.element for block in candidates if block.element.tag == "h1"}
    return h1_elements or {
        block.element for block in candidates if block.text in page.title
    }


def _find_articles(page: Page) -> tuple[set[Element], set[Element]]:
    """Return each headline's nearest container with body text, and the headlines plus their wrappers inside it."""
    n_body_blocks = _sum_subtrees(
        page,
        ((block.element, block.element.tag not in HEADINGS) for block in page.blocks),
    )
    container_by_element = {}
    for element in page.elements:
        is_candidate = (
            element.tag in CONTAINERS
            and n_body_blocks[element]
            and not element.is_header
        )
        container_by_element[element] = (
            element
            if is_candidate
            else container_by_element.get(element.parent, element)
        )
    headlines = _find_headlines(page)
    n_articles = _sum_subtrees(
        page,
        (
            (container, 1)
            for container in {container_by_element[headline] for headline in headlines}
        ),
    )

    def is_site_name(headline: Element) -> bool:
        container = container_by_element[headline]
        return n_articles[container] > 1 and (
            container is not headline.parent or container.tag in PAGE_ROOTS
        )

    article_containers = set()
    headline_elements = set()
    for element in (headline for headline in headlines if not is_site_name(headline)):
        article_containers.add(container_by_element[element])
        while (
            element is not container_by_element[element]
            and element not in headline_elements
        ):
            headline_elements.add(element)
            element = element.parent
    return article_containers, headline_elements
