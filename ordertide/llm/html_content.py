"""Main text of web pages: parser events, text-to-tag ratios and the region where text is dense.

The standard library's parser streams a page's tags and text.  They form lines, one for
each block element, with a ratio of text to tags; ratios are smoothed with a Gaussian
and split into two clusters.  The dense cluster shows which element holds the article;
all of that element's lines are the result, short ones too.  Forms and elements named
like boilerplate are left out, unless the article is in them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Elements without content of their own, elements that break lines, and those that can hold an article.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCK = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 "
    "h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
CONTAINER = frozenset("article body div main section td".split())
ARTICLE = ("article", "main")
# Elements that never hold main text, and names (a class, id or role) of elements that seldom do.
OTHER = frozenset(
    "aside button datalist dialog footer head iframe menu nav noscript object script select style svg template "
    "textarea title".split())
OTHER_NAMES = re.compile(
    r"(?<!\S)(?:ads?|advert\w*|banner|breadcrumbs?|(?:[\w-]*[-_])?comments?(?:[-_][\w-]*)?|complementary|contentinfo|cookies?|consent|dialog|disqus|"
    r"footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|replies|search|share|"
    r"sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?!\S)", re.I)
# A start tag ends an open element of these kinds, as browsers do.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


class _Lines(HTMLParser):
    """Lines of a page: pieces of text, number of tags, and the element that holds each.

    Containers, forms and elements named like boilerplate are numbered; ``parent`` has the one around each.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = []  # name, numbered element, whether it never holds main text
        self.parent = [0]
        self.articles: set[int] = set()
        self.suspects: set[int] = set()  # forms, and elements named like boilerplate
        self.lines: list[tuple[list[tuple[str, int]], int, int]] = []
        self.words: list[tuple[str, int]] = []
        self.tags = 0

    def _end_line(self) -> None:
        if any(not text.isspace() for text, _ in self.words):
            self.lines.append((self.words, self.tags, self.open[-1][1] if self.open else 0))
        self.words, self.tags = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCK:
            self._end_line()
            if any(x[0] == "p" for x in self.open[-8:]):
                self._close({"p"})
        elif tag == "br":
            self.handle_data(" ")
        if tag in _CLOSES:
            self._close(_CLOSES[tag], {"ul", "ol", "dl", "table"})
        if tag in VOID:
            return
        _, inside, other = self.open[-1] if self.open else ("", 0, False)
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        other = (other or tag in OTHER or any(k == "hidden" for k, _ in attrs)
                 or (tag == "header" and not any(x[0] in ARTICLE for x in self.open)))
        suspect = tag == "form" or (tag not in ("html", "body", *ARTICLE) and bool(OTHER_NAMES.search(names)))
        if tag in CONTAINER or suspect:
            self.parent.append(inside)
            inside = len(self.parent) - 1
            if suspect:
                self.suspects.add(inside)
            elif tag in ARTICLE and not other:
                self.articles.add(inside)
        self.open.append((tag, inside, other))

    def _close(self, tags: set[str], within: set[str] | frozenset[str] = CONTAINER) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                self._end_line()
                del self.open[i:]
                return
            if self.open[i][0] in within:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK:
            self._end_line()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break
            if self.open[i][0] in CONTAINER and tag not in BLOCK:
                break  # a stray inline end tag doesn't close a block

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.words.append((data, self.open[-1][1] if self.open else 0))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` of any kind, as browsers do."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else len(self.rawdata)


def dense_lines(ratios: np.ndarray, width: float = 1.0) -> np.ndarray:
    """Which lines lie in dense regions: Gaussian-smoothed ratios, split into two clusters by their means.

    Smoothing lowers the first and last lines of a region; they belong to it if their own ratio is high.
    """
    reach = int(3 * width)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / width) ** 2)
    smooth = np.convolve(ratios, kernel / kernel.sum(), "full")[reach:reach + len(ratios)]
    edge = smooth.mean()
    for _ in range(20):
        high, low = smooth[smooth >= edge], smooth[smooth < edge]
        if not len(low) or edge == (moved := (high.mean() + low.mean()) / 2):
            break
        edge = moved
    dense = np.pad(smooth >= edge, 1)
    return dense[1:-1] | ((dense[:-2] | dense[2:]) & (ratios >= edge))


def _within(parent: list[int], tops: set[int]) -> list[bool]:
    """For each element, whether it is one of ``tops`` or lies in one; outer elements come first."""
    inside = [0 in tops] + [False] * (len(parent) - 1)
    for i in range(1, len(parent)):
        inside[i] = i in tops or inside[parent[i]]
    return inside


def _held(parent: list[int], lines: list[tuple[str, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Characters that each element holds, with all elements in it: in dense lines, and in all lines."""
    sizes = np.array([len(text) for text, _, _ in lines], float)
    dense = dense_lines(sizes / np.array([max(tags, 1) for _, tags, _ in lines]))
    held = np.zeros((2, len(parent)))
    for row, values in zip(held, (np.where(dense, sizes, 0), sizes)):
        np.add.at(row, [at for _, _, at in lines], values)
    for i in range(len(parent) - 1, 0, -1):
        held[:, parent[i]] += held[:, i]
    return held[0], held[1]


def main_text(html: str) -> str:
    """The lines of the article, one per row; empty if there is none.

    These are all lines in ``article`` and ``main`` elements if nearly all dense text
    lies there, else those of the smallest element with all dense text.
    An element named like boilerplate is kept if it holds more text of articles than
    there is outside such elements or, on a page without articles, most dense text.
    """
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser._end_line()
    parent, articles, suspects = parser.parent, parser.articles, parser.suspects

    def lines(dropped: set[int]) -> list[tuple[str, int, int]]:
        out = _within(parent, dropped)
        found = [(" ".join("".join(text for text, at in words if not out[at]).split()), tags, at) for words, tags, at in parser.lines]
        return [line for line in found if line[0]]

    def around(element: int) -> list[int]:
        found = [element]
        while found[-1]:
            found.append(parent[found[-1]])
        return found

    of_article = _within(parent, articles)
    if suspects and (found := lines(set())):
        named = _within(parent, suspects)
        free = sum(len(text) for text, _, at in found if of_article[at] and not named[at])
        holders = {x for article in articles for x in around(article)}
        if not free or suspects & holders:
            dense, size = _held(parent, found)
            suspects = {x for x in suspects if (size[x] <= free if x in holders else free or dense[x] <= dense[0] / 2)}
    if not (found := lines(suspects)):
        return ""
    dense, _ = _held(parent, found)
    if sum(dense[x] for x in articles if not of_article[parent[x]]) >= 0.8 * dense[0]:
        inside = of_article
    else:
        inside = _within(parent, {max(np.flatnonzero(dense >= dense[0]).tolist())})  # inner elements come later
    return "\n".join(text for text, _, at in found if inside[at])


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``html`` replaced by ``text``, the main text, and ``n_chars``, its code points.

    A null page counts as empty; a page without main text gives an empty text.  Other
    columns stay, except any of these two names.
    """
    rest = pages.drop("text", "n_chars") if html not in ("text", "n_chars") else pages
    others = [c for c in rest.columns if c != html]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "") for page in batch.column(len(others))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                [*others, "text", "n_chars"])

    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rest.select(*others).schema)
    return rest.select(*others, html).mapInArrow(extract, f"{kinds}text string, n_chars long")
