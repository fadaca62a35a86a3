"""Main text of web pages by composite text density.

Every element gets a density: its characters per tag, adjusted for how much of
its text and how many of its tags are links. The densities of an element's
children are summed; the element with the largest sum holds the content. The
threshold is the lowest density on the path from that element up to the body:
branches of the element that fall below it and hold mostly links are left out, but
not within an article element, where they are linked sources or references.
Where no article or main element marks the content, siblings that reach the threshold
and headings belong to it too. Elements that state another purpose (menus, footers,
forms, scripts, adverts, ...) never count as text, unless only their name says so and
they hold the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from math import e, log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that never hold an article's text.
_SKIPPED = frozenset(
    "head title script style noscript template iframe object svg canvas nav header footer aside form button select option "
    "textarea input dialog menu".split()
)
#: Elements without an end tag.
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run on within a line of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that may stand in a page's head; any other one ends it.
_IN_HEAD = frozenset("title meta link base basefont bgsound script style noscript template".split())
#: Elements that end an open paragraph.
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
)
#: An element of the key's kind ends an open one of these kinds, up to the nearest of the bounds.
_SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
#: Words in class, id or role that name another purpose than the article's text.
_PURPOSES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "header masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted promotion related "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Those that can also be what an article is about, as in "social-history".
_TOPICS = frozenset("advertising banner comment comments consent notice notices promotion related share sharing social sponsor".split())
#: Words that say nothing of what a part holds, so the word before them does, as in "social-links".
_CARRIERS = frozenset(
    "area bar block body bottom box button buttons container content count feed form group icon icons inner item items left link links "
    "list panel post posts right row section slot stories thread top unit wrap wrapper".split()
)
_NAMES = re.compile(r"[A-Za-z][a-z]*")


class _Node:
    __slots__ = ("tag", "parent", "children", "in_article", "skipped", "named", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: _Node | None):
        self.tag, self.parent, self.children = tag, parent, []
        self.in_article = parent is not None and (parent.in_article or parent.tag == "article")
        #: Whether it never counts as text, and whether its name states another purpose.
        self.skipped = self.named = False
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


class _Tree(HTMLParser):
    """Elements and text of a page; the parts that serve another purpose are marked."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = _Node("body", None)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.at.tag == "head" and tag not in _IN_HEAD:
            self.at = self.at.parent
        if tag in ("html", "body"):
            return
        if tag in _ENDS_PARAGRAPH:
            self._close({"p"}, {"td", "th", "li", "article", "section", "div", "blockquote", "main", "button", "object", "template"})
        if tag in _SIBLINGS:
            self._close(*_SIBLINGS[tag])
        if tag in _EMPTY:
            if tag not in _INLINE:
                self.at.children.append(_Node(tag, self.at))
            return
        node = _Node(tag, self.at)
        marked = tag not in ("article", "main")
        # An article's own header holds its heading.
        own_header = tag == "header" and node.in_article
        node.skipped = (tag in _SKIPPED and not own_header) or (marked and any(n == "hidden" or (n == "aria-hidden" and v == "true") for n, v in attrs))
        node.named = self._other_purpose(attrs, node.in_article)
        self.at.children.append(node)
        self.at = node

    @staticmethod
    def _other_purpose(attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
        """Whether a class, id or role names another purpose.

        Within an article a header is its own, and a word that can be a topic
        counts only if it says what the part is, not what it is about.
        """
        for label in (part for name, value in attrs if name in ("class", "id", "role") and value for part in value.split()):
            words = [w.lower() for w in _NAMES.findall(label)]
            purposes = _PURPOSES.intersection(words)
            if in_article and purposes:
                purposes -= {"header"}
                if words[-1] not in _PURPOSES and words[-1] not in _CARRIERS:
                    purposes -= _TOPICS
            if purposes:
                return True
        return False

    def _close(self, tags: set[str], bounds: set[str]) -> None:
        """End the outermost open element of ``tags`` above the nearest of ``bounds``."""
        node, found = self.at, None
        while node.parent is not None and node.tag not in bounds:
            if node.tag in tags:
                found = node
            node = node.parent
        if found is not None:
            self.at = found.parent

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        node = self.at
        while node.parent is not None and node.tag != tag:
            node = node.parent
        if node.parent is not None:
            self.at = node.parent

    def handle_data(self, data: str) -> None:
        self.at.children.append(data)


def _in_order(root: _Node) -> list[_Node]:
    """All elements that may count as text, parents before children."""
    found = [root]
    for node in found:
        found += [c for c in node.children if isinstance(c, _Node) and not c.skipped]
    return found


def _skip_named(root: _Node) -> None:
    """Skip the elements whose name states another purpose, but not those around the article.

    These hold an article or main element with much of the text of the largest
    one, or most of the page's text outside links. The latter counts only within
    an article or main element if the page has any.
    """
    nodes = _in_order(root)
    if not any(n.named for n in nodes):
        return
    plain: dict[_Node, int] = {}
    for node in reversed(nodes):
        texts = (len(c.strip()) if isinstance(c, str) else plain.get(c, 0) for c in node.children)
        plain[node] = 0 if node.tag == "a" else sum(texts)
    articles = [n for n in nodes if n.tag in ("article", "main") and not n.named]
    largest = max((plain[n] for n in articles), default=0)
    around: set[_Node] = set()
    for node in articles:
        while 2 * plain[node] >= largest and node.parent is not None and node.parent not in around:
            node = node.parent
            around.add(node)
    within = set(articles or [root])
    for node in nodes:
        if node.parent in within:
            within.add(node)
        if node.named and node.tag not in ("article", "main") and node not in around:
            node.skipped = node not in within or 2 * plain[node] <= plain[root]


def _measure(root: _Node) -> list[_Node]:
    """Fill in the counts, densities and sums; deep pages need no recursion."""
    nodes = _in_order(root)
    for node in reversed(nodes):
        for child in node.children:
            if isinstance(child, str):
                node.chars += len(child.strip())
            elif child.skipped:
                node.tags += child.tag not in _INLINE
            else:
                node.chars += child.chars
                node.tags += child.tags + 1
                node.link_chars += child.link_chars
                node.link_tags += child.link_tags + (child.tag == "a")
        if node.tag == "a":
            node.link_chars = node.chars
    share = root.link_chars / max(root.chars, 1)
    for node in nodes:
        if node.chars:
            plain = max(node.chars - node.link_chars, 1)
            base = log(node.chars / plain * node.link_chars + share * node.chars + e)
            ratio = node.chars / max(node.link_chars, 1) * max(node.tags, 1) / max(node.link_tags, 1)
            node.density = node.chars / max(node.tags, 1) * log(max(ratio, 1.0)) / log(max(base, 2.0))
    for node in nodes:
        node.total = sum(c.density for c in node.children if isinstance(c, _Node))
    return nodes


def _blocks(root: _Node, threshold: float) -> list[str]:
    """Text of each block below ``root`` in page order, leaving out sparse branches of links."""
    blocks, line = [], []
    # Elements still to visit, the next one last; None marks a block's end.
    waiting: list[_Node | str | None] = [None, root]
    while waiting:
        item = waiting.pop()
        if isinstance(item, str):
            line.append(item)
            continue
        block = item is None or item.tag not in _INLINE
        if block:
            if text := " ".join("".join(line).split()):
                blocks.append(text)
            line = []
        if item is None or item.skipped:
            continue
        if block and item is not root and not item.in_article and item.density < threshold and 2 * item.link_chars > item.chars:
            continue
        if block:
            waiting.append(None)
        waiting.extend(reversed(item.children))
    return blocks


def _widened(best: _Node, threshold: float) -> _Node:
    """The outermost element around ``best`` where dense siblings or headings join it; the other siblings are skipped."""
    node = best
    while node.parent is not None:
        for other in node.parent.children:
            if isinstance(other, str) or other is node or other.skipped or other.tag in _INLINE or not other.chars:
                continue
            if other.density >= threshold or other.tag in _HEADINGS:
                best = node.parent
            else:
                other.skipped = True
        node = node.parent
    return best


def main_text(html: str) -> str:
    """The article's text: blocks in page order, joined by one space; empty if there is none."""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    _skip_named(tree.root)
    nodes = _measure(tree.root)
    best = max(nodes, key=lambda n: n.total)
    # An article or main element that holds the densest part is taken whole, heading and all.
    node, threshold, marked = best, best.density, False
    while node is not None:
        if node.tag in ("article", "main"):
            best, marked = node, True
        threshold = min(threshold, node.density)
        node = node.parent
    return " ".join(_blocks(best if marked else _widened(best, threshold), threshold))


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, the page's main text, and ``n_chars``, its code points, in place of the html.

    A missing or empty page has an empty text. Input columns named as the
    results are replaced; all others are kept.
    """

    @F.pandas_udf("string")
    def extract(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in parts:
            yield pd.Series([main_text(h or "") for h in html], dtype=object)

    kept = [F.col(f"`{c}`") for c in pages.columns if c not in (html_col, "text", "n_chars")]
    found = pages.select(*kept, extract(F.col(html_col)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
