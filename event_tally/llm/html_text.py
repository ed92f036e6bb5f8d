"""Main text of web pages by tree scoring.

Each paragraph earns points for its length and commas and passes them to its
ancestors, fewer with each step; a container's points shrink with the share of
its text that lies in links.  The best container leads to the article: the
article or main element around it, or else the widest parent that adds mostly
unlinked text.  All blocks in there are kept, along with siblings that score well.
Menus, forms, adverts, comments and the like are left out by element and by name,
wherever they stand.  A name doesn't count for an element around the article, such
as a layout's "with-sidebar" or a page-wide form, and the ids of an article's
headings and sections only mark places in it.

Null and empty pages, and pages without text, give an empty text.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_LEFT_OUT = {"script", "style", "noscript", "template", "head", "title", "nav", "footer", "aside", "button", "select", "textarea", "iframe", "svg", "canvas", "object", "dialog", "menu"}
_NAMED_OUT = re.compile(
    r"(^|[\s_-])(ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|social|comments?|disqus|replies|respond"
    r"|sidebar|side-?bar|widget|related|recommend\w*|menu|nav\w*|breadcrumbs?|footer|masthead|site-header|page-header|pagination|pager|login|search)($|[\s_-])", re.I)
_ROLES_OUT = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu"}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_BLOCKS = {"address", "article", "aside", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
_CONTAINERS = {"article", "main", "section", "div", "body", "html", "td", "blockquote"}
_SPACE = re.compile(r"\s+")
#: Elements that are part of an article beside them, unless they are mostly links.
_PARTS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "pre", "table", "blockquote", "figure", "section"}
#: An element that has more than this share of the unlinked paragraphs is no side matter, whatever its name.
WRAPPER_SHARE = 0.5
#: The same for discussions, often longer than what they discuss, and for elements beside an article element.
BESIDE_SHARE = 0.9
_DISCUSSIONS = ("comment", "disqus", "replies", "respond")
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: A block's points reach so many containers around it; the next ones would get under 3 %.
REACH = 12
#: A sibling joins the article from this share of the best score on.
SIBLING_SHARE = 0.2


class _Tree(HTMLParser):
    """Elements as parallel lists, and the text blocks with the element that each lies in."""

    def __init__(self, wrappers: frozenset[int] = frozenset()) -> None:
        """``wrappers`` are the elements whose names don't count."""
        super().__init__(convert_charrefs=True)
        self.wrappers = wrappers
        self.tags, self.parents, self.out = ["root"], [0], [False]
        self.barred = [False]  # left out for another reason than a name
        self.plain = [0]  # characters outside links, in paragraphs that aren't barred
        self.named: dict[int, str] = {}  # elements left out by their names, and the word that did it
        self.open = [0]
        self.opened: Counter[str] = Counter()  # how many of each tag are open
        self.block_of = [0]  # the nearest block element, itself included
        self.pieces: list[str] = []
        self.links = 0
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self.owner = 0

    def end_block(self) -> None:
        if text := _SPACE.sub(" ", "".join(self.pieces)).strip():
            self.blocks.append((self.owner, text, min(self.links, len(text))))
        self.pieces, self.links, self.owner = [], 0, 0

    def _close(self, tag: str) -> None:
        while self.opened[tag]:
            closed = self.tags[self.open.pop()]
            self.opened[closed] -= 1
            if closed == tag:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self.end_block()
            self._close("p")
            if tag == "li" and self.tags[self.open[-1]] == "li":
                self._close("li")
        if tag in _EMPTY:
            self.pieces.append(" " if tag in ("br", "hr") else "")
            return
        given, parent = dict(attrs), self.open[-1]
        in_article = self.opened["article"] + self.opened["main"] > 0
        names = self._names(tag, given.get("class") or "", given.get("id") or "", in_article)
        hidden = "hidden" in given or given.get("aria-hidden") == "true" or "display:none" in (given.get("style") or "").replace(" ", "").lower()
        out = tag in _LEFT_OUT or (tag == "header" and not in_article) or given.get("role") in _ROLES_OUT or hidden
        element = len(self.tags)
        if tag not in ("html", "body", "article", "main") and element not in self.wrappers:
            if word := _NAMED_OUT.search(names):
                self.named[element] = word[2].lower()
            elif tag == "form":
                self.named[element] = tag
        self.tags.append(tag)
        self.parents.append(parent)
        self.plain.append(0)
        self.barred.append(self.barred[parent] or out)
        self.out.append(self.out[parent] or out or element in self.named)
        self.block_of.append(element if tag in _BLOCKS else self.block_of[parent])
        self.open.append(element)
        self.opened[tag] += 1

    @staticmethod
    def _names(tag: str, classes: str, anchor: str, in_article: bool) -> str:
        """The names that tell what an element is for."""
        if in_article and (tag in _HEADINGS or (tag == "section" and not anchor.lower().startswith(_DISCUSSIONS))):
            return "" if tag in _HEADINGS else classes
        return f"{classes} {anchor}"

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        at = self.open[-1]
        if self.barred[at]:
            return
        in_link = self.opened["a"] > 0
        if not in_link and self.opened["p"]:
            self.plain[at] += len(data.strip())
        if self.out[at]:
            return
        if not self.pieces or not self.owner:
            self.owner = self.block_of[at]
        self.pieces.append(data)
        if in_link:
            self.links += len(data.strip())

    def totals(self, values: list[int]) -> list[int]:
        """For each element, the sum over it and all in it.  An element's contents follow it in number."""
        sums = values[:]
        for i in range(len(sums) - 1, 0, -1):
            sums[self.parents[i]] += sums[i]
        return sums

    def above(self, element: int) -> list[int]:
        """The element and all around it, the root last."""
        chain = [element]
        while chain[-1]:
            chain.append(self.parents[chain[-1]])
        return chain


def _wrappers(tree: _Tree) -> frozenset[int]:
    """Elements left out by name that hold the page's largest article, or most of its or the page's unlinked paragraphs."""
    if not tree.named:
        return frozenset()
    plain, ends = tree.totals(tree.plain), tree.totals([1] * len(tree.tags))
    article = max((i for i, tag in enumerate(tree.tags) if tag in ("article", "main") and plain[i]), key=lambda i: plain[i], default=0)
    around = set(tree.above(article))
    scope = article if plain[article] > plain[0] / 2 else 0

    def wraps(element: int, word: str) -> bool:
        share = BESIDE_SHARE if word.startswith(_DISCUSSIONS) or (article and not scope) else WRAPPER_SHARE
        return element in around or (plain[element] > share * plain[scope] and scope <= element < scope + ends[scope])

    return frozenset(i for i, word in tree.named.items() if wraps(i, word))


def _parsed(html: str, wrappers: frozenset[int] = frozenset()) -> _Tree:
    tree = _Tree(wrappers)
    tree.feed(html)
    tree.close()
    tree.end_block()
    return tree


def _whole(tree: _Tree, best: int, length: list[int], linked: list[int]) -> int:
    """The element that holds the whole article of which ``best`` is the best container."""
    chain = tree.above(best)
    for tag in ("article", "main"):
        if around := next((i for i in chain if tree.tags[i] == tag), 0):
            return around
    for parent in chain[1:]:
        if tree.tags[parent] in ("root", "html", "body") or linked[parent] - linked[best] > 0.25 * (length[parent] - length[best]):
            break
        best = parent
    return best


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by an empty line."""
    tree = _parsed(html or "")
    if wrappers := _wrappers(tree):
        tree = _parsed(html or "", wrappers)
    points: dict[int, float] = defaultdict(float)
    length, linked, container = [0] * len(tree.tags), [0] * len(tree.tags), [0] * len(tree.tags)
    for i in range(1, len(tree.tags)):
        container[i] = i if tree.tags[i] in _CONTAINERS else container[tree.parents[i]]
    for element, text, links in tree.blocks:
        earned = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - links / len(text))
        length[element] += len(text)
        linked[element] += links
        at, step = container[element], 0
        while at and step < REACH:
            points[at] += earned / (1, 2)[step] if step < 2 else earned / (3 * step)
            at, step = container[tree.parents[at]], step + 1
    length, linked = tree.totals(length), tree.totals(linked)
    if not points:
        return "\n\n".join(text for _, text, _ in tree.blocks)
    score = {i: p * (1 - linked[i] / length[i]) for i, p in points.items()}
    best = max(score, key=lambda i: (score[i], -i))
    most = score[best]
    best = _whole(tree, best, length, linked)
    chosen = {best} | {i for i in score if tree.parents[i] == tree.parents[best] and score[i] >= SIBLING_SHARE * most}

    kept, beside = [0 in chosen], tree.parents[best]
    for i in range(1, len(tree.tags)):
        part = tree.parents[i] == beside and tree.tags[i] in _PARTS and linked[i] < 0.25 * length[i]
        kept.append(i in chosen or part or kept[tree.parents[i]])
    return "\n\n".join(text for element, text, _ in tree.blocks if kept[element])


def _main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extracted(html: str | Column) -> Column:
    """The main text of a column of whole pages."""
    return F.pandas_udf(_main_texts, "string")(html)
