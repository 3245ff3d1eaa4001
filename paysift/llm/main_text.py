"""The main text of web pages, found by scoring the page's tree.

Every paragraph passes points for its length and commas to the elements around it,
fewer the farther up and the more of its text is links. The best container is kept,
with the rest of its article and with siblings that read like text.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Quantifiers with a plus never give back what they took, so that a tag without an end is read once.
_TAG = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>"
                  r"|<[!?/][^>]*+(?:>|$)|<[a-zA-Z][^>]*+$", re.DOTALL)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.IGNORECASE)

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
PARAGRAPHS = {"p", "pre", "blockquote", "li", "dt", "dd", "td", "th", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6"}
#: What a start tag ends when it is still open, and how far up that is looked for.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"})}
#: Elements that are no part of an article.
ASIDE = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "svg", "canvas", "object", "menu", "audio", "video"}
#: Elements that are part of it whatever their names.
ARTICLE = {"article", "main", "body", "html"}
#: Words in a class, id or role that make an element unlikely to be part of an article, and what its text counts then.
ASIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "adsense", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "discussion", "disqus", "footer", "gdpr",
    "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "popup", "promo",
    "promotion", "recommended", "related", "replies", "respond", "search", "share", "sharing", "sidebar", "social",
    "sponsor", "sponsored", "subscribe", "toolbar", "widget"}


DOUBT = 0.2


class Element:
    """An element of the tree with its points and amount of text."""

    __slots__ = ("tag", "parent", "depth", "holder", "in_link", "aside", "doubtful", "points", "text", "linked")

    def __init__(self, tag: str, parent: Element | None, aside: bool = False, doubtful: bool = False):
        self.tag, self.parent, self.aside, self.doubtful = tag, parent, aside, doubtful
        self.depth = parent.depth + 1 if parent else 0
        self.holder = parent.holder if parent and tag in INLINE else self
        self.in_link = tag == "a" or parent is not None and parent.in_link
        self.points, self.text, self.linked = 0.0, 0, 0

    def ancestors(self):
        node = self
        while node:
            yield node
            node = node.parent

    def link_density(self) -> float:
        return self.linked / self.text if self.text else 0.0


class Tree:
    """A page's elements in order, parents first, and its blocks of text outside asides."""

    def __init__(self, page: str):
        self.node = Element("", None)
        self.elements, self.blocks = [self.node], []
        self._open: dict[str, list[Element]] = {}
        self._parts, self._linked = [], 0
        self._read(page)
        for element in reversed(self.elements[1:]):
            element.parent.text += element.text
            element.parent.linked += element.linked

    def _close_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            holder = self.node.holder
            self.blocks.append((holder, text))
            holder.text += len(text)
            holder.linked += min(self._linked, len(text))
        self._parts, self._linked = [], 0

    def _nearest(self, tags) -> Element | None:
        return max((self._open[t][-1] for t in tags if self._open.get(t)), key=lambda e: e.depth, default=None)

    def _close(self, tags, within) -> None:
        """Leave the nearest open element of ``tags``, unless one of ``within`` is nearer."""
        element, limit = self._nearest(tags), self._nearest(within)
        if element and not (limit and limit.depth > element.depth):
            while self.node is not element.parent:
                self._open[self.node.tag].pop()
                self.node = self.node.parent

    def _enter(self, tag: str, attributes: str) -> None:
        names = " ".join("".join(found) for found in _NAMES.findall(attributes)).lower() if attributes else ""
        aside = tag in ASIDE or tag == "header" and not self._nearest(("article", "main")) or bool(
            attributes and tag not in ARTICLE and _HIDDEN.search(attributes))
        doubtful = tag not in ARTICLE and bool(ASIDE_NAMES.intersection(re.split(r"[\s_-]+", names)))
        self.node = Element(tag, self.node, self.node.aside or aside, doubtful)
        self.elements.append(self.node)
        self._open.setdefault(tag, []).append(self.node)
        if tag in ("article", "main"):  # what surrounds an article is no aside either
            above = self.node.parent
            while above and above.doubtful is not None:
                above.doubtful, above = None, above.parent

    def _read(self, page: str) -> None:
        at = 0
        while at < len(page):
            tag = _TAG.search(page, at)
            text = page[at:tag.start() if tag else len(page)]
            if text and not self.node.aside:
                text = html.unescape(text)
                self._parts.append(text)
                if self.node.in_link:
                    self._linked += len(text.strip())
            if not tag:
                break
            at, name = tag.end(), (tag[2] or tag[5] or "").lower()
            ends, attributes = tag[1] or tag[4], tag[3] or tag[6] or ""
            if not name:
                continue
            if name == "br":
                self._parts.append(" ")
            elif ends:
                if name not in INLINE:
                    self._close_block()
                self._close({name}, {"table"} if name in ("p", "li", *INLINE) else ())
            elif name in RAW:
                end = re.compile(f"</{name}[^>]*+>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            elif name in INLINE:
                self._enter(name, attributes)
            else:
                self._close_block()
                self._close({"p"}, {"table", "button", "object"})
                if name in ENDS:
                    self._close(*ENDS[name])
                if name not in VOID and not attributes.endswith("/") or name in ("div", "p"):
                    self._enter(name, attributes)
        self._close_block()


def main_text(page: str | None) -> str:
    """The article's blocks in page order, joined by one space; empty if there is none."""
    tree = Tree(page or "")
    if not tree.blocks:
        return ""
    trust: dict[Element | None, float] = {None: 1.0}
    for element in tree.elements:
        trust[element] = trust[element.parent] * (DOUBT if element.doubtful else 1)
    for holder, text in tree.blocks:
        points = (1 + text.count(",") + min(3.0, len(text) / 100)) * (1 - min(1.0, holder.link_density())) * trust[holder]
        start = holder.parent if holder.tag in PARAGRAPHS and holder.parent else holder
        for share, element in zip((1, 2, 6), start.ancestors()):
            element.points += points / share
    best = max((e for e in tree.elements if e.text), key=lambda e: e.points * (1 - e.link_density()))
    around = set(best.ancestors())
    article = next((e for kind in ("article", "main") for e in best.ancestors() if e.tag == kind), None)
    kept = {article or best}
    if not article:
        kept |= {e for e in tree.elements if e.parent is best.parent and not e.doubtful and e.link_density() < 0.5
                 and (e.tag in PARAGRAPHS or e.points >= best.points / 5)}
    inside: dict[Element | None, bool] = {None: False}
    for element in tree.elements:
        inside[element] = element in kept or inside[element.parent] and (not element.doubtful or element in around)
    return " ".join(text for holder, text in tree.blocks if inside[holder])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the column ``text``: the main text of ``html``; other columns stay.

    Menus, headers and footers of the page, sidebars, notices, adverts, forms, scripts,
    styles and reader comments are left out, and character references are decoded. A name
    like "sidebar" only makes an element's text count less; it is left out unless it holds
    the best text of the page or an ``article``. A null
    or empty page, or one without an article, gives an empty text. Unclosed and misplaced
    tags are tolerated. Each row is read by itself. An older ``text`` column is replaced.
    """
    table = pages.withColumn("text", F.lit(""))
    html_at, text_at = table.columns.index("html"), table.columns.index("text")

    def run(batches):
        for batch in batches:
            columns = list(batch.columns)
            columns[text_at] = pa.array([main_text(page.as_py()) for page in batch.column(html_at)], pa.string())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return table.mapInArrow(run, table.schema)
