"""Extract the main text of web pages by tag-path ratios.

Text blocks are grouped by their path of tags from the root. Each path is rated by
the length of its text per block, raised by its punctuation and lowered by links:
article text is long and punctuated, menus are short and linked. Elements that are
marked as an article raise the rating, and each element around a path that is named like
page furniture lowers it. The ratings are smoothed over neighbouring paths, and the paths
above a threshold are main text. So is all else in the container that holds most of
them, such as short headings, closing lines and table cells, but no lists of links and
nothing that lies deeper in furniture.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import read_table

THRESHOLD = 0.25  # of the best path's smoothed rating

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(script|style|template|noscript|iframe|svg|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_NO_DISPLAY = re.compile(r"display\s*:\s*none", re.IGNORECASE)
# Elements and names (in class, id or role) that mark page furniture. A header belongs to
# the article that it stands in, and a form can hold a whole page.
_ASIDE = {"nav", "footer", "aside", "button", "menu", "dialog", "head"}
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|banner|promo|sidebar|menu|nav|navbar"
    r"|navigation|breadcrumbs?|footer|header|comments?|disqus|cookies?|consent|notice|popup|modal"
    r"|newsletter|subscribe|share|sharing|social|related|search|complementary|contentinfo)(?:$|[\s_-])",
    re.IGNORECASE,
)
_INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr br img".split()
)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_MAIN = {"article", "main"}
_NEVER_NAMED = {"html", "body", *_MAIN}  # their names tell of the whole page
_ARTICLE, _FURNITURE = 8.0, 0.04  # factors of the rating
_ROOT = ("", 0, 0, 0, 0, True)
_PUNCTUATION = re.compile(r"[.,;:!?]")


@dataclass
class _Path:
    """What one tag path holds, and how many elements around it are named as furniture."""

    container: int
    named: int
    blocks: int = 0
    length: int = 0
    marks: int = 0
    linked: int = 0

    def rating(self) -> float:
        ratio = self.length / self.blocks * _FURNITURE**self.named
        return ratio * (1 + 10 * self.marks / self.length) * (1 - self.linked / self.length)


@dataclass
class _Page:
    blocks: list[tuple[int, str]] = field(default_factory=list)  # (path, text) in page order
    paths: dict[int, _Path] = field(default_factory=dict)
    main: set[int] = field(default_factory=set)
    around: list[int] = field(default_factory=lambda: [0])  # the container around each one
    cells: set[int] = field(default_factory=set)


def _attributes(text: str) -> dict[str, str]:
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(text)}


def _is_hidden(attributes: dict[str, str]) -> bool:
    aria = attributes.get("aria-hidden", "").lower() == "true"
    return "hidden" in attributes or aria or bool(_NO_DISPLAY.search(attributes.get("style", "")))


def _read(html: str) -> _Page:
    """Cut a page into text blocks, without menus, footers and hidden elements.

    A tag path is known by a number, given to its parent's number, tag, container and named
    furniture, so that deeply nested pages take no more memory than others.
    """
    page = _Page()
    # tag, its path, the path of the block around it, container, furniture, whether it is shown
    stack: list[tuple[str, int, int, int, int, bool]] = []
    opened: Counter[str] = Counter()
    numbers: dict[tuple[int, str, int, int], int] = {}
    text: list[str] = []
    linked = 0

    def flush() -> None:
        nonlocal linked
        joined = " ".join(unescape("".join(text)).split())
        text.clear()
        if joined:
            _, _, block, container, named, _ = stack[-1] if stack else _ROOT
            path = page.paths.setdefault(block, _Path(container, named))
            path.blocks += 1
            path.length += len(joined)
            path.marks += len(_PUNCTUATION.findall(joined))
            path.linked += min(linked, len(joined))
            page.blocks.append((block, joined))
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece and (not stack or stack[-1][5]):
            text.append(piece)
            if opened["a"]:
                linked += len(piece)

    def close() -> str:
        tag = stack.pop()[0]
        opened[tag] -= 1
        return tag

    at = 0
    for token in _TOKEN.finditer(html):
        add(html[at : token.start()])
        at = token.end()
        if not token[3]:
            continue
        tag = token[3].lower()
        if tag == "br":
            add(" ")
            continue
        if tag not in _INLINE:
            flush()
        if token[2]:
            if opened[tag]:
                while close() != tag:
                    pass
            continue
        if tag in _VOID or token[4].endswith("/"):
            continue
        if tag not in _INLINE:  # a new block ends an open paragraph
            if opened["p"]:
                while opened["p"]:
                    close()
            elif tag == "li" and stack and stack[-1][0] == "li":
                close()
        _, path, block, container, named, shown = stack[-1] if stack else _ROOT
        inside = container in page.main
        attributes = _attributes(token[4]) if token[4] else {}
        if tag in _ASIDE or (tag == "header" and not inside) or _is_hidden(attributes):
            shown = False
        elif tag == "form":
            named += 1
        elif attributes and tag not in _NEVER_NAMED:
            names = " ".join(attributes.get(a, "") for a in ("class", "id", "role"))
            named += bool(_ASIDE_NAMES.search(names))
        if (tag in _MAIN and not inside) or (tag in ("div", "section", "td", "body") and not inside):
            page.around.append(container)
            container = len(page.around) - 1
            if tag == "td":
                page.cells.add(container)
            if tag in _MAIN:
                page.main.add(container)
        path = numbers.setdefault((path, tag, container, named), len(numbers) + 1)
        stack.append((tag, path, block if tag in _INLINE else path, container, named, shown))
        opened[tag] += 1
    add(html[at:])
    flush()
    return page


def main_text(html: str | None, threshold: float = THRESHOLD) -> str:
    """The article of a page, one line per block; empty if the page has none.

    Character references are decoded and white space inside a block becomes one
    space. Unclosed tags, comments and scripts are tolerated.
    """
    page = _read(html) if html else _Page()
    if not page.blocks:
        return ""
    chosen = _main_paths(page, threshold)
    return "\n".join(t for path, t in page.blocks if path in chosen)


def _mostly_links(length: int, linked: int) -> bool:
    return 2 * linked > length


def _main_paths(page: _Page, threshold: float) -> set[int]:
    """Paths rated above the threshold, and those that belong to the same story."""
    paths = list(page.paths.values())
    ratings = [p.rating() * (_ARTICLE if p.container in page.main else 1) for p in paths]
    near = [ratings[max(0, i - 1) : i + 2] for i in range(len(ratings))]
    smooth = [(sum(n) + r) / (len(n) + 1) for n, r in zip(near, ratings)]
    # A path next to the story gains from it; no furniture is to come in that way.
    depth = paths[ratings.index(max(ratings))].named
    good = {
        number
        for (number, path), rating in zip(page.paths.items(), smooth)
        if rating >= threshold * max(smooth)
        and path.named <= depth
        and not _mostly_links(path.length, path.linked)
    }
    if not good:
        return {number for number, path in page.paths.items() if path.named <= depth}
    inside = _story_containers(page, good)
    return good | {n for n, path in page.paths.items() if path.container in inside and path.named <= depth}


def _story_containers(page: _Page, good: set[int]) -> set[int]:
    """The containers of the story that most of the good paths belong to.

    If most of their text is in article elements, these are all such elements but lists of
    links. Else it is the smallest container of most of it, with what stands around.
    """
    # Text lengths, at first of each container alone and later with all that is nested.
    around = page.around
    length, linked, best = [0] * len(around), [0] * len(around), [0] * len(around)
    for number, path in page.paths.items():
        length[path.container] += path.length
        linked[path.container] += path.linked
        best[path.container] += path.length * (number in good)
    if 2 * sum(best[c] for c in page.main) > sum(best):
        return {c for c in page.main if not _mostly_links(length[c], linked[c])}
    # A container has a greater number than those around it.
    for inner in range(len(around) - 1, 0, -1):
        for lengths in (length, linked, best):
            lengths[around[inner]] += lengths[inner]
    core = max(c for c in range(len(around)) if 2 * best[c] > best[0])
    # Take in what stands around it, such as a headline, up to where lists of links begin.
    while core:
        outer = around[core]
        if _mostly_links(length[outer] - length[core], linked[outer] - linked[core]):
            break
        core = outer
    inside = {core}
    for inner in range(core + 1, len(around)):
        if around[inner] in inside and (inner in page.cells or not _mostly_links(length[inner], linked[inner])):
            inside.add(inner)
    return inside


def extract_pages(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """``id_column``, ``url_column``, ``text`` and ``n_chars`` per row.

    A null page has an empty text. Each page is read on its own, so repeated rows give
    the same text and no row depends on another.
    """

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [main_text(h) for h in frame["html"]]
            yield pd.DataFrame(
                {
                    "id": frame["id"],
                    "url": frame["url"],
                    "text": texts,
                    "n_chars": [len(t) for t in texts],
                }
            )

    kind = pages.schema[id_column].dataType.simpleString()
    rows = pages.select(
        F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html")
    )
    found = rows.mapInPandas(extract, f"id {kind}, url string, text string, n_chars long")
    return found.toDF(id_column, url_column, "text", "n_chars")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_pages(read_table(spark, data_dir, "pages"))
