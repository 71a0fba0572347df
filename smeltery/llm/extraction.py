"""Extract the article from a web page using the text and punctuation ratios of its tag paths.

Based on Wu, Li, Hu and Wu, "Web news extraction via path ratios" (2013): an article's paragraphs share a
tag path, and that path contains more and longer text, with more punctuation, than any other.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import accumulate

from pyspark.sql import DataFrame

from smeltery.llm.rows import map_rows, utf8
from smeltery.llm.tag_paths import HEADINGS, Block, Page, TagPath

THRESHOLD = 0.5
MAX_LINK_DENSITY = 0.5

# Score multiplier for paths inside <article> or <main>, applied again for paths under a headline's container.
_PRIOR = 3.0
_PUNCTUATION = re.compile("[.,;:!?。，、；：！？،؛؟।]")


def extract_main_text(pages_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Append the article extracted from ``html`` as ``text``, and its length as ``n_chars``.

    Text length and punctuation counts are summed per tag path and combined into one score. Scores are smoothed
    so that headings, lists and tables inherit the score of surrounding paragraphs. Blocks scoring at least
    ``threshold`` times the top score are kept. Link-heavy and boilerplate paths are always dropped.

    HTML entities are decoded, whitespace in a block is collapsed, and blocks are joined by a blank line.
    One ``<br>`` becomes a space, and two end a block. Null, empty and boilerplate-only pages yield empty
    text. Pages are processed independently without a shuffle, in time linear in length and depth. Duplicate
    rows are retained, empty input yields no rows, and existing ``text`` and ``n_chars`` columns are replaced.
    """

    def extract(markup: bytes) -> tuple[str, int]:
        text = extract_article(markup.decode(errors="replace"), threshold)
        return text, len(text)

    return map_rows(pages_df, extract, "text string, n_chars long", utf8("html"))


def extract_article(markup: str, threshold: float = THRESHOLD) -> str:
    """Extract the article text from a single HTML page."""
    page = Page(markup.removeprefix("\ufeff"))
    path_scores = _score_tag_paths(page)
    blocks = [block for block in page.blocks if block.path in path_scores]
    scores = _smooth_block_scores(blocks, path_scores)
    min_score = threshold * max(scores, default=0)
    return "\n\n".join(
        block.text for block, score in zip(blocks, scores) if score >= min_score
    )


def _find_boilerplate_paths(page: Page) -> set[TagPath]:
    """Return the paths within boilerplate such as menus, footers, ads and comments.

    A suspected boilerplate element is exempt if it is an article wrapper: it contains a headline, ``<main>``
    or the page's first ``<article>``, as well as most of the page's body text.
    """
    prose_lengths = Counter()
    for block in page.blocks:
        if block.path.tag not in HEADINGS:
            prose_lengths[block.path] += len(block.text) - block.linked
    landmarks = {path for path in page.paths if path.tag in ("h1", "main")}
    landmarks.update([path for path in page.paths if path.tag == "article"][:1])
    for path in reversed(page.paths):
        if not path.is_furniture and (path in landmarks or not path.is_suspect):
            prose_lengths[path.parent] += prose_lengths[path]
        if path in landmarks:
            landmarks.add(path.parent)

    boilerplate = set()
    for path in page.paths:
        is_wrapper = (
            path in landmarks and 2 * prose_lengths[path] > prose_lengths[page.paths[0]]
        )
        if (
            path.parent in boilerplate
            or path.is_furniture
            or (path.is_suspect and not is_wrapper)
        ):
            boilerplate.add(path)
    return boilerplate


def _score_tag_paths(page: Page) -> dict[TagPath, float]:
    """Score candidate paths by the geometric mean of their total and per-block text length and punctuation count."""
    boilerplate = _find_boilerplate_paths(page)
    blocks_by_path = defaultdict(list)
    for block in page.blocks:
        if block.path not in boilerplate:
            blocks_by_path[block.path].append(block)
    headline_paths = {path.region for path in blocks_by_path if path.tag == "h1"}
    for path in page.paths:
        if path.parent in headline_paths:
            headline_paths.add(path)

    scores = {}
    for path, blocks in blocks_by_path.items():
        text = "".join(block.text for block in blocks)
        link_length = sum(block.linked for block in blocks)
        if link_length <= MAX_LINK_DENSITY * len(text) or path.tag in ("h1", "h2"):
            length = len(text) - link_length + 1
            n_punctuation = len(_PUNCTUATION.findall(text)) + 1
            base_score = (
                length
                * (length / len(blocks))
                * n_punctuation
                * (n_punctuation / len(blocks))
            ) ** 0.25
            scores[path] = base_score * _PRIOR ** (
                path.is_declared + (path in headline_paths)
            )
    return scores


def _smooth_block_scores(
    blocks: list[Block], path_scores: dict[TagPath, float]
) -> list[float]:
    """Return block scores smoothed over the tag path tree and then in document order."""
    region_scores = defaultdict(float)
    for path, score in path_scores.items():
        region_scores[path.region] = max(region_scores[path.region], score)
    # The container of the headline and lead is often an ancestor of the paragraphs' container.
    headline_regions = {path.region for path in path_scores if path.tag == "h1"}
    ancestor = best_region = max(region_scores, key=region_scores.get, default=None)
    while ancestor and ancestor not in headline_regions:
        ancestor = ancestor.parent
    length_ratios = {}
    if ancestor and ancestor.parent:
        region_scores[ancestor] = region_scores[best_region]
    elif best_region and best_region.is_nameless:
        length_ratios = _container_length_ratios(
            [block for block in blocks if block.path.region is best_region]
        )

    # A block between two higher scores gets the lower of the two, and a heading gets at least the next block's score.
    base_scores = [
        region_scores[block.path.region] * length_ratios.get(block.box, 1)
        for block in blocks
    ]
    scores = list(
        map(
            min,
            accumulate(base_scores, max),
            reversed(list(accumulate(reversed(base_scores), max))),
        )
    )
    for position in reversed(range(len(blocks) - 1)):
        if (
            blocks[position].path.tag in HEADINGS
            and blocks[position + 1].path.tag != "h1"
        ):
            scores[position] = max(scores[position : position + 2])
    return scores


def _container_length_ratios(blocks: list[Block]) -> dict[int, float]:
    """Return each container's text length relative to the longest, or ``{}`` if they are just paragraph wrappers.

    Unnamed containers share a path, even if one contains the article and the next contains a notice.
    """
    lengths = Counter()
    block_counts = Counter(block.box for block in blocks)
    for block in blocks:
        lengths[block.box] += len(block.text)
    ((longest, max_length),) = lengths.most_common(1)
    return (
        {container: length / max_length for container, length in lengths.items()}
        if block_counts[longest] > 2
        else {}
    )
