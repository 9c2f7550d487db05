"""The main text of web pages, found by the tag paths that hold running text.

A page's text blocks are grouped by their path of tags from the root. Articles put much text
and punctuation on few paths; menus and notices put little on many. Both ratios are taken per
path, smoothed over neighbouring paths, multiplied, and compared with the page's best path.
Blocks on the paths that pass mark the article's container, and all of the container's text is
kept, short paragraphs included. Parts that say what they are (menus, forms, adverts, reader
comments …) are left out beforehand, unless they wrap the page: such a part holds most of the
running text and, besides, an article's mark, a top heading or other named parts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: A path counts as content from this share of the best path's score.
THRESHOLD = 0.2

_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q ruby rb rt rp s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_LEFT_OUT = frozenset(
    "head title script style noscript template nav footer aside button label legend select textarea iframe object canvas svg math audio video dialog menu".split()
)
_FORM = frozenset(("form", "fieldset"))
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")
# names in class, id or role of parts around an article ...
_AROUND = frozenset("nav navbar navigation menu sidebar header masthead footer banner toolbar breadcrumb breadcrumbs widget topbar complementary contentinfo".split())
# ... and of parts that are no article text wherever they stand
_NEVER = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion cookie cookies consent notice alert popup modal overlay newsletter subscribe signup login "
    "share sharing social related recommended pagination pager hidden".split()
)
# readers' comments may well be longer than the article
_COMMENTS = frozenset("comment comments respond reply replies disqus".split())
# words that tell as much when they are part of a name, as in "site-footer" ...
_TELLING = frozenset("ad ads advert adverts advertisement breadcrumb breadcrumbs comment comments cookie cookies disqus footer newsletter pagination popup related share sidebar sponsored".split())
# ... unless the name is about a part that has or holds such a thing
_HOLDING = frozenset("no has with without hide wrap wrapper container layout content main article entry body page".split())
#: What a part that wraps the whole page has inside.
_PAGE_PARTS = frozenset("article main nav header footer h1".split())


def _names(attrs: list[tuple[str, str | None]]) -> set[str]:
    """What an element calls itself in class, id or role: whole names, and telling words in them."""
    names = {n for k, v in attrs if k in ("class", "id", "role") and v for n in v.lower().split()}
    for name in [n for n in names if "-" in n or "_" in n]:
        words = set(re.split("[-_]+", name))
        if not words & _HOLDING:
            names |= words & _TELLING
    return names


def _hidden(attrs: list[tuple[str, str | None]]) -> bool:
    return any(k == "hidden" or (k == "style" and v and re.search(r"display\s*:\s*none", v.lower())) for k, v in attrs)


class _Blocks(HTMLParser):
    """Collects a page's text blocks with their element and tag path, without the parts left out."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.paths: dict[tuple[int, str], int] = {}
        # an open element: tag, its number, path, whether left out for good
        self.open: list[tuple[str, int, int, bool]] = []
        self.parents: list[int] = [-1]
        self.tags: list[str] = [""]
        # elements that say they are no article text, or stand around it
        self.never: set[int] = set()
        self.around: set[int] = set()
        self.count: dict[str, int] = {}
        self.text: list[str] = []
        # an inline element that is left out: its tag, and how many of that tag are open in it
        self.skipped: tuple[str, int] | None = None
        self.blocks: list[tuple[int, int, str]] = []

    def flush(self) -> None:
        self.skipped = None  # at a block's border at the latest
        if self.text:
            text = " ".join("".join(self.text).split())
            self.text = []
            if text:
                self.blocks.append((self.open[-1][1], self.open[-1][2], text) if self.open else (0, -1, text))

    def _close(self, tag: str) -> None:
        while self.open:
            name = self.open.pop()[0]
            self.count[name] -= 1
            if name == tag:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data("\n")
        if tag in _INLINE or (tag in _VOID and tag != "hr"):
            if self.skipped:
                self.skipped = (self.skipped[0], self.skipped[1] + (tag == self.skipped[0]))
            elif attrs and tag not in _VOID and tag != "wbr" and (_hidden(attrs) or _names(attrs) & _NEVER):
                self.skipped = (tag, 1)
            return
        self.flush()
        if tag == "hr":
            return
        if self.count.get("p"):
            self._close("p")
        if self.open and self.open[-1][0] == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
            self._close(tag)
        _, parent, path, out = self.open[-1] if self.open else ("", 0, -1, False)
        names = _names(attrs) if attrs else set()
        element = len(self.tags)
        if tag not in ("html", "body"):
            in_article = self.count.get("article") or self.count.get("main")
            if tag not in ("article", "main") and (names & _AROUND or (tag == "header" and not in_article)):
                self.around.add(element)
            if tag in _FORM or names & _NEVER:
                self.never.add(element)
            out = out or tag in _LEFT_OUT or bool(names & _COMMENTS) or (bool(attrs) and _hidden(attrs))
        self.parents.append(parent)
        self.tags.append(tag)
        path = self.paths.setdefault((path, tag), len(self.paths))
        self.open.append((tag, element, path, out))
        self.count[tag] = self.count.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _INLINE or tag in _VOID:
            if self.skipped and tag == self.skipped[0]:
                self.skipped = (tag, self.skipped[1] - 1) if self.skipped[1] > 1 else None
            return
        self.flush()
        if self.count.get(tag):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.skipped and not (self.open and self.open[-1][3]):
            self.text.append(data)

    def article_blocks(self) -> list[tuple[int, int, str]]:
        """The blocks without named parts, but with those that wrap the page's running text.

        Where the page marks articles, only their text counts for that.
        """
        if not self.never and not self.around:
            return self.blocks
        marked = [False] * len(self.tags)
        for element in range(1, len(self.tags)):
            marked[element] = self.tags[element] in ("article", "main") or marked[self.parents[element]]
        running, articles = [0] * len(self.tags), any(marked[element] for element, _, _ in self.blocks)
        wraps = [tag in ("article", "main") for tag in self.tags]
        for element, _, text in self.blocks:
            if marked[element] == articles and _PUNCTUATION.search(text):
                running[element] += len(text)
        for element in range(len(self.tags) - 1, 0, -1):  # children come after their parents
            running[self.parents[element]] += running[element]
            inner = self.tags[element] in _PAGE_PARTS or element in self.never or element in self.around
            wraps[self.parents[element]] |= inner or wraps[element]
        never, around = [False] * len(self.tags), [False] * len(self.tags)
        for element in range(1, len(self.tags)):
            parent, apart = self.parents[element], not wraps[element] or 2 * running[element] <= running[0]
            never[element] = never[parent] or (apart and element in self.never)
            around[element] = self.tags[element] not in ("article", "main") and (around[parent] or (apart and element in self.around))
        return [b for b in self.blocks if not (never[b[0]] or around[b[0]])]


def _content_paths(blocks: list[tuple[int, int, str]], threshold: float) -> set[int]:
    """The tag paths whose smoothed text and punctuation ratios reach ``threshold`` of the best."""
    sums: dict[int, list[int]] = {}
    for _, path, text in blocks:
        s = sums.setdefault(path, [0, 0, 0])
        s[0] += 1
        s[1] += len(text)
        s[2] += len(_PUNCTUATION.findall(text))
    nodes, chars, marks = np.array(list(sums.values()), float).T
    smooth = lambda x: np.convolve(np.pad(x, 1, mode="edge"), [0.1, 0.8, 0.1], "valid")
    score = smooth(chars / nodes) * smooth((marks + 1) / nodes)
    return {path for path, s in zip(sums, score) if s >= threshold * score.max()}


def main_text(html: str | None, threshold: float = THRESHOLD) -> str:
    """The article of one page: its blocks in page order, joined by one space."""
    page = _Blocks()
    page.feed(html or "")
    if page.rawdata.startswith("<!--"):
        page.rawdata = ""  # a comment that never ends
    page.close()
    page.flush()
    blocks = page.article_blocks()
    if not blocks:
        return ""
    paths = _content_paths(blocks, threshold)
    containers: set[int] = set()
    for element, path, _ in blocks:
        if path in paths:
            own = holder = page.parents[element] if element else 0
            while own > 0:
                if page.tags[own] in ("article", "main"):
                    holder = own
                own = page.parents[own]
            if page.tags[holder] not in ("", "html", "body"):
                containers.add(holder)
    inside = [False] * len(page.tags)
    for element in range(1, len(page.tags)):  # parents come before their children
        inside[element] = element in containers or inside[page.parents[element]]
    return " ".join(text for element, path, text in blocks if path in paths or inside[element])


def extract(pages: DataFrame, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each page as ``out_col`` in place of ``html_col``.

    A null or empty page has an empty text. Every row stays; an existing ``out_col`` is replaced.
    """
    kept = [c for c in pages.columns if c not in (html_col, out_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(map(main_text, batch.column(len(kept)).to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], texts], [*kept, out_col])

    source = pages.select(*kept, pages[html_col].alias("_html"))
    return source.mapInArrow(run, T.StructType([*(pages.schema[c] for c in kept), T.StructField(out_col, T.StringType())]))
