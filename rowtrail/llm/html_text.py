"""Extracts the main text of web pages using tag-path ratios, in a single pass with no shuffle.

Based on Wu, Li, Hu and Wu (2013): an article's paragraphs share a root-to-leaf tag path that has much more text and
punctuation per node than the paths of menus and teasers. Whole paths are kept or dropped, so a one-word paragraph is
retained with the rest of its article.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from math import sqrt

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtrail.llm.html_blocks import (
    CONTAINERS,
    HEADINGS,
    PAGE_ROOTS,
    Block,
    Element,
    parse_page,
)
from rowtrail.llm.html_paths import TagPath, build_tag_paths
from rowtrail.llm.text import iter_decoded_texts
from rowtrail.session import register_pickle_by_value

register_pickle_by_value(__name__)

PUNCTUATION_PATTERN = re.compile("[.,;:!?。，、；：！？]")


@dataclass(frozen=True)
class ExtractionConfig:
    """Extraction settings. A path is kept if its smoothed score is at least ``threshold`` times the page's top score.

    Scores are multiplied by ``article_weight`` inside an article, or otherwise by ``main_weight`` inside a main
    element, and additionally by ``headline_weight`` in a container with a headline. Smoothing propagates a container's
    score to its descendants, applying ``nested_decay`` at each nested container.
    """

    threshold: float = 0.5
    article_weight: float = 32.0
    main_weight: float = 4.0
    headline_weight: float = 4.0
    nested_decay: float = 0.8
    max_link_share: float = 0.7


@dataclass
class PathStats:
    """Aggregates over a path's blocks: totals, ``first`` and ``last`` block indices, and distinct containers."""

    first: int
    last: int = 0
    nodes: int = 0
    chars: int = 0
    link_chars: int = 0
    punctuation: int = 0
    holders: set[Element | None] = field(default_factory=set)

    def add(self, block_index: int, block: Block) -> None:
        self.last = block_index
        self.nodes += 1
        self.chars += len(block.text)
        self.link_chars += block.link_chars
        self.punctuation += len(PUNCTUATION_PATTERN.findall(block.text))
        self.holders.add(block.element.holder)

    def fused_ratio(self) -> float:
        """Return the geometric mean of text length and punctuation count per node, weighted by node count.

        Nodes in separate containers, as is typical of comments and teasers, add little weight.
        """
        text_ratio = (self.chars - self.link_chars + 1) / self.nodes
        punctuation_ratio = (self.punctuation + 1) / self.nodes
        return (
            sqrt(text_ratio * punctuation_ratio)
            * self.nodes**0.75
            / sqrt(len(self.holders))
        )


def main_text(
    html: Column | str, config: ExtractionConfig = ExtractionConfig()
) -> Column:
    """Extract each page's content blocks in order, one per line, with entities decoded and whitespace collapsed.

    A line break element ends a block. Null, empty and boilerplate-only pages return an empty string. Paths with equal
    scores are kept or dropped together, and blocks are not deduplicated. Only the ``html`` column is read, so duplicate
    rows produce identical text and other columns have no effect. Empty input produces empty output.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(page, config) for page in iter_decoded_texts(pages)),
            pa.string(),
        )

    return F.arrow_udf(extract_batch, "string")(html)


def extract_page_text(html: str, config: ExtractionConfig = ExtractionConfig()) -> str:
    """Extract the main text of a single page. See ``main_text``."""
    page = parse_page(html)
    path_by_element = build_tag_paths(page, config.max_link_share)
    path_blocks = [
        (path_by_element[block.element], block)
        for block in page.blocks
        if block.element in path_by_element
    ]
    path_stats = {}
    for block_index, (path, block) in enumerate(path_blocks):
        if path not in path_stats:
            path_stats[path] = PathStats(first=block_index)
        path_stats[path].add(block_index, block)
    if not (scores := _score_paths(path_stats, config)):
        return ""
    best_path = max(scores, key=scores.get)
    smoothed = _smooth_scores(
        list(dict.fromkeys(path_by_element.values())), scores, config
    )
    # Smooth in document order: paths located entirely between blocks of the best path inherit its score.
    enclosed_paths = (
        path
        for path in scores
        if path_stats[best_path].first
        < path_stats[path].first
        <= path_stats[path].last
        < path_stats[best_path].last
    )
    smoothed.update(dict.fromkeys(enclosed_paths, scores[best_path]))
    min_score = config.threshold * scores[best_path]
    return "\n".join(
        block.text
        for path, block in path_blocks
        if path in scores and smoothed[path] >= min_score
    )


def _score_paths(
    path_stats: dict[TagPath, PathStats], config: ExtractionConfig
) -> dict[TagPath, float]:
    """Score paths by weighted fused ratio, skipping those with high link density except paragraphs and headings."""
    scores = {}
    for path, stats in path_stats.items():
        if (
            path.tag == "p"
            or path.tag in HEADINGS
            or stats.link_chars <= config.max_link_share * stats.chars
        ):
            weight = (
                config.article_weight
                if path.article
                else config.main_weight if path.in_main else 1
            )
            scores[path] = (
                weight
                * (config.headline_weight if path.story else 1)
                * stats.fused_ratio()
            )
    if scores and max(scores, key=scores.get).article:
        # If the best path is in an article, however short, exclude all non-article text except headlines.
        headline_scores = {path: 0.0 for path in scores if path.heads_story}
        return headline_scores | {
            path: score for path, score in scores.items() if path.article
        }
    return scores


def _smooth_scores(
    paths: list[TagPath], scores: dict[TagPath, float], config: ExtractionConfig
) -> dict[TagPath, float]:
    """Raise each path to its container's top score so that headings, lists and quotes are kept with the body text."""
    container_by_path = {}
    for path in paths:
        container_by_path[path] = path.article or (
            path if path.tag in CONTAINERS else container_by_path[path.parent]
        )
    smoothed = defaultdict(float)
    subtree_max = defaultdict(float, scores)
    for path, score in scores.items():
        smoothed[container_by_path[path]] = max(
            smoothed[container_by_path[path]], score
        )
    for path in reversed(paths):
        subtree_max[path.parent] = max(subtree_max[path.parent], subtree_max[path])
    for path in paths[1:]:
        # Top-level page regions are unrelated, so they do not inherit the root's score.
        is_nested = path.parent.tag not in PAGE_ROOTS
        if path.tag not in CONTAINERS or path.parent.article:
            decay = 1.0
        else:
            decay = config.nested_decay if is_nested else 0.0
        smoothed[path] = max(smoothed[path], decay * smoothed[path.parent])
        # An article's headline, lead paragraph and extra sections are often siblings of its body container.
        if path.heads_story or (
            is_nested and path.parent is path.story and path.tag in ("p", "section")
        ):
            smoothed[path] = max(smoothed[path], subtree_max[path.story])
    return smoothed
