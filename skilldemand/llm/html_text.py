"""Extract the main text of web pages by the ratios of their tag paths.

A page is read once, as a sequence of text blocks, each with its path of tags from the
root. Text length and punctuation are averaged per path, smoothed over
neighbouring blocks and fused into one score. The paths that score well beside
the one with most of the text are content, and their common ancestor holds the article. Where the
path with most of the text lies in an ``article`` or ``main`` element, the article ends there. Short blocks
inside belong to it too, unless their path consists mostly of links. Of the article's own header, headings stay
and what scores well. A title that stands before the article's other text belongs to it.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from math import log
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from skilldemand.llm.stages import widened
from skilldemand.llm.texts import slices

# Elements whose content is not text of the page.
_HIDDEN = r"script|style|noscript|template|textarea|iframe|svg|title"
# The rest of a tag; a > inside a quoted value doesn't end it. Where the > is missing, the next tag ends
# it, so that no part of a page is read again for each tag before it.
_ATTRIBUTES = r"""(?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_HIDDEN})\b(?:{_ATTRIBUTES}(?<=/)>|{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z))|<(/?)([a-z][a-z0-9:-]*)({_ATTRIBUTES})(?:>|(?=<)|\Z)|<[!?][^<>]*>",
    re.IGNORECASE | re.DOTALL,
)
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {
    *("a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img"),
    *("ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"),
}
# Opening one of these ends an open one of the same group, unless an element of the second set lies between.
_ENDS = {
    "p": ({"p"}, {"table"}),
    "a": ({"a"}, {"table"}),
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
}
_CLOSES_P = {
    *("address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figure", "footer", "form"),
    *("h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "pre", "section", "table", "ul"),
}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_ARTICLE = {"article", "main"}
# Elements beside the article, by tag or by what a class, id or role calls them.
_ASIDE_TAGS = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "head"}
_ASIDE_NAMES = {
    *("ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment"),
    *("comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "menu", "modal"),
    *("nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "search", "share", "sharing"),
    *("sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar"),
}
# Words behind such a name that leave its meaning as it is: a "comment-list" holds comments, a "related-work" nothing of the kind.
_PARTS = {
    *("area", "articles", "bar", "block", "body", "bottom", "box", "buttons", "container", "content", "form", "inner"),
    *("item", "items", "left", "links", "list", "message", "panel", "posts", "right", "section", "slot", "stories"),
    *("text", "thread", "top", "unit", "widget", "wrap", "wrapper"),
}
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_PUNCTUATION = re.compile(r"[.,;:!?。，、；：！？…]")
_GOOD_SHARE = 0.3
_LINK_SHARE = 0.6  # a path with a larger part of its text in links is a menu


class Block(NamedTuple):
    """A block of text; ``path`` is an index into the paths of its page."""

    path: int
    text: str
    linked: int  # characters inside links


class Path(NamedTuple):
    """A path of tags without inline ones: the index of the path above it, and its last tag."""

    parent: int
    tag: str


def _called(attributes: str) -> set[str]:
    """What class, id and role call an element: the last telling word of each name."""
    called = set()
    for name in " ".join("".join(found) for found in _NAMES.findall(attributes)).split():
        words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())
        while len(words) > 1 and words[-1] in _PARTS:
            words.pop()
        called.update(words[-1:])
    return called


def _beside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element lies beside the article; the header of the article itself doesn't."""
    if tag in _ASIDE_TAGS or tag == "header" and not in_article:
        return True
    if not attributes or tag in _HEADINGS or tag in ("html", "body", "main"):
        return False
    called = _called(attributes)
    return not _ASIDE_NAMES.isdisjoint(called) or "header" in called and not in_article and tag != "article"


class _OpenElements:
    """The open elements of a page. Each step costs the same however deep they are nested."""

    def __init__(self) -> None:
        self.paths = [Path(0, "")]
        self._known: dict[Path, int] = {}
        self._stack: list[tuple[str, bool, int]] = [("", False, 0)]  # tag, beside the article, path
        self._places: defaultdict[str, list[int]] = defaultdict(list)

    @property
    def hidden(self) -> bool:
        return self._stack[-1][1]

    @property
    def path(self) -> int:
        return self._stack[-1][2]

    def last(self, tags: set[str]) -> int:
        """The place of the innermost open element of ``tags``; 0 if there is none."""
        return max((self._places[tag][-1] for tag in tags if self._places[tag]), default=0)

    def open(self, tag: str, attributes: str) -> None:
        path = self.path
        if tag not in _INLINE:
            step = Path(path, tag)
            path = self._known.setdefault(step, len(self.paths))
            if path == len(self.paths):
                self.paths.append(step)
        hidden = self.hidden or _beside(tag, attributes, self.last(_ARTICLE) > 0)
        self._places[tag].append(len(self._stack))
        self._stack.append((tag, hidden, path))

    def close(self, place: int) -> None:
        """Close the element at ``place`` and all inside it; 0 closes none."""
        while 0 < place < len(self._stack):
            self._places[self._stack.pop()[0]].pop()


def text_blocks(page: str) -> tuple[list[Block], list[Path]]:
    """The blocks of text in page order, without elements beside the article, and the paths they refer to."""
    blocks, parts, at, linked = [], [], 0, 0
    elements = _OpenElements()

    def take(text: str) -> int:
        if elements.hidden:
            return 0
        parts.append(text)
        return len(text.strip()) if elements.last({"a"}) else 0

    def finish() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append(Block(elements.path, text, linked))

    for token in _TOKEN.finditer(page):
        linked += take(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "br":
            parts.append(" ")
        if not tag or tag in _VOID and tag in _INLINE or page[at - 1] != ">":
            continue  # a tag without its end opens nothing
        if tag not in _INLINE:
            finish()
            linked = 0
        if token[2]:
            elements.close(elements.last({tag}))
            continue
        group, limits = _ENDS["p" if tag in _CLOSES_P else tag] if tag in _CLOSES_P or tag in _ENDS else (set(), set())
        if elements.last(group) > elements.last(limits):
            elements.close(elements.last(group))
        if tag not in _VOID and not token[4].endswith("/"):
            elements.open(tag, token[4])
    linked += take(page[at:])
    finish()
    return blocks, elements.paths


def _content(blocks: list[Block]) -> tuple[int, set[int]]:
    """The path with most of the text, and all paths whose ratios are good beside its own."""
    lengths, marks, counts, weights = defaultdict(int), defaultdict(int), defaultdict(int), defaultdict(float)
    for path, text, linked in blocks:
        n = len(_PUNCTUATION.findall(text))
        lengths[path] += max(len(text) - linked, 0)
        marks[path] += n
        counts[path] += 1
        # By its logarithm, so that one long block elsewhere can't drive out the path with most of the text.
        weights[path] += max(len(text) - linked, 1) * log(2 + n)
    ratios = [lengths[b.path] / counts[b.path] * (1 + marks[b.path] / counts[b.path]) for b in blocks]
    around = [ratios[0], *ratios, ratios[-1]]
    fused = defaultdict(float)
    for i, (block, own) in enumerate(zip(blocks, ratios, strict=True)):
        near = (around[i] + 2 * own + around[i + 2]) / 4
        fused[block.path] += (own * near) ** 0.5 / counts[block.path]
    top = max(weights, key=weights.get)
    return top, {path for path, score in fused.items() if score >= _GOOD_SHARE * fused[top]} | {top}


def _inside(paths: list[Path], top: int, content: set[int]) -> list[bool]:
    """For each path, whether it lies in the article.

    A path comes behind the one above it in ``paths``, so one walk in either direction is enough.
    """
    root, path = 0, top
    while path:  # the outermost article or main element around most of the text
        if paths[path].tag in _ARTICLE and (paths[path].tag == "article" or paths[root].tag != "article"):
            root = path
        path = paths[path].parent
    if not root:
        below = [0] * len(paths)
        for path in content:
            below[paths[path].parent] += 1
        for path in range(len(paths) - 1, 0, -1):
            below[paths[path].parent] += below[path]
        root = max(path for path, n in enumerate(below) if n == len(content))
    inside = [path == root for path in range(len(paths))]
    for path in range(1, len(paths)):
        inside[path] |= inside[paths[path].parent]
    return inside


def main_text(page: str | None) -> str:
    r"""The article of a page: its blocks joined by ``\n``, white space inside a block as one blank."""
    blocks, paths = text_blocks(page or "")
    if not blocks:
        return ""
    top, content = _content(blocks)
    inside = _inside(paths, top, content)
    lengths, linked = defaultdict(int), defaultdict(int)
    for block in blocks:
        lengths[block.path] += len(block.text)
        linked[block.path] += block.linked
    in_header = [path.tag == "header" for path in paths]
    for i in range(1, len(paths)):
        in_header[i] |= in_header[paths[i].parent]

    def belongs(path: int) -> bool:
        stays = path in content or paths[path].tag in _HEADINGS
        return inside[path] and (stays or not in_header[path] and linked[path] <= _LINK_SHARE * lengths[path])

    kept = [i for i, block in enumerate(blocks) if belongs(block.path)]
    if all(paths[blocks[i].path].tag != "h1" for i in kept):
        kept = [i for i in range(kept[0]) if paths[blocks[i].path].tag == "h1"][-1:] + kept
    return "\n".join(blocks[i].text for i in kept)


def extract(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of ``html``, to ``pages`` (any columns). It is empty for a null or empty page.

    An input column named ``text`` is replaced.
    """
    pages = pages.select([c for c in pages.columns if c != "text"])
    schema = widened(pages, {"text": "string"})

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = pa.array([main_text(page) for page in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=schema.names)

    return pages.mapInArrow(extracted, schema)
