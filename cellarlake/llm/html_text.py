"""Main text of web pages by scoring the tree of page elements.

Every paragraph earns points for its length and commas and passes them to the
elements round it: all to its parent, half to the next one up. An element's
points shrink by the share of its text that stands in links. The best element
holds the article; siblings that score well beside it belong to it, and so do
headings, paragraphs and short sections round it that are not mostly links.
Elements that never hold article text (menus, forms, adverts, reader comments)
are left out before, by tag, role and the words of their class and id. Some pages
stand in one form or in an element named after its layout as a whole; these are
told by what they hold. All steps take time in proportion to the page.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import per_batch, with_fields

# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that start and end a block of text and may hold other blocks.
CONTAINERS = set("html body main article section div td th table tbody thead tfoot tr ul ol dl "
                 "blockquote figure details center fieldset".split())
# Those that are parts of a text: their points go to the element that holds them.
PARTS = set("ul ol dl blockquote figure details".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# Elements that are one block of text themselves.
BLOCKS = set("p h1 h2 h3 h4 h5 h6 li dt dd pre figcaption caption summary address hr".split())
# Elements that a new one of the same group closes if they were left open.
CLOSED_BY_NEXT = [set("p h1 h2 h3 h4 h5 h6".split()), {"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}]
# Elements whose text is never read, and parts of a page beside the article.
NO_TEXT = set("script style noscript template title button select option textarea label svg math "
              "iframe object canvas audio video".split())
PAGE_PARTS = set("nav header footer aside dialog menu".split())
PART_ROLES = set("navigation banner contentinfo complementary search dialog alert form "
                 "menu menubar".split())
# Words in a class or id that mark the same, if the name has no others than these
# and LAYOUT_WORDS. With others it may come from a title ("related-work"), so
# the element is then left out only if it is mostly links.
HIDDEN_WORDS = set(
    "ad ads adv advert adverts advertisement advertising adsense banner sponsor sponsored promo "
    "promotion nav navbar navigation menu breadcrumb breadcrumbs sidebar aside footer header "
    "masthead notice notices cookie cookies consent gdpr popup modal overlay newsletter subscribe "
    "subscription signup login search share sharing social related recommended comment comments "
    "commentlist disqus reply replies respond pagination pager widget toolbar skip".split())
LAYOUT_WORDS = set(
    "a all area bar block body bottom box btn button buttons center column container content "
    "desktop entry fixed float form group holder icon icons id inner item items js layout left "
    "link links list main media mobile module outer page panel placeholder post posts primary "
    "right row secondary section site slot small sticky template text thread top unit wide wp "
    "wrap wrapper".split())
COMMENT_WORDS = set("comment comments commentlist disqus reply replies respond".split())
# Elements that say themselves that they hold the article, and what it earns them.
ARTICLE, ARTICLE_POINTS = {"article", "main"}, 25.0

# What a tag says about its element: its text is none, beside the article, beside
# it unless the element frames the whole page, or beside it if it is mostly links.
NONE, BESIDE, FRAME, LINKS, TEXT = range(5)

_WORD = re.compile(r"[a-z]+")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")


class Element:
    """An open or closed element that can hold blocks."""

    __slots__ = ("tag", "parent", "kind", "holder", "points", "chars", "linked", "heads")

    def __init__(self, tag: str, parent: "Element | None", kind: int = TEXT):
        self.tag, self.parent = tag, parent
        self.kind = NONE if parent is not None and parent.kind == NONE else kind
        # The element that its blocks count for.
        self.holder = parent.holder if tag in BLOCKS or tag in PARTS else self
        self.points = ARTICLE_POINTS if tag in ARTICLE else 0.0
        self.chars = self.linked = self.heads = 0

    @property
    def score(self) -> float:
        return self.points * (1 - self.linked / self.chars) if self.chars else 0.0

    @property
    def mostly_links(self) -> bool:
        return 2 * self.linked > self.chars

    def frames(self, page: "Element") -> bool:
        """Whether it has all of the page's titles and nearly all of its text."""
        return self.heads == page.heads and \
            5 * (self.chars - self.linked) >= 4 * (page.chars - page.linked)


def _kind(tag: str, attrs: list[tuple[str, str | None]]) -> int:
    """What tag, role, class and id say about an element."""
    if tag in NO_TEXT:
        return NONE
    if tag in PAGE_PARTS:
        return BESIDE
    if tag in ("html", "body", "article", "main"):
        return TEXT
    kind = FRAME if tag == "form" else TEXT
    for name, value in attrs:
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return NONE
        if name == "role" and value and value.lower() in PART_ROLES:
            kind = min(kind, FRAME if value.lower() == "form" else BESIDE)
        # Ids of headings and paragraphs are made from their text.
        if value and (name == "class" or name == "id" and tag != "p" and tag not in HEADINGS):
            for label in value.split():
                words = set(_WORD.findall(_CAMEL.sub(" ", label).lower()))
                if HIDDEN_WORDS.isdisjoint(words):
                    continue
                if not words <= HIDDEN_WORDS | LAYOUT_WORDS:
                    kind = min(kind, LINKS)
                elif words.isdisjoint(LAYOUT_WORDS) or words & COMMENT_WORDS:
                    kind = min(kind, BESIDE)
                else:  # such as "right-sidebar" for a page that has one
                    kind = min(kind, FRAME)
    return kind


class PageTree(HTMLParser):
    """Reads a page into blocks of text, each with the innermost element round it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("", None)
        self.open, self.blocks = [self.root], []
        self.elements, self.open_tags = [self.root], Counter()
        self.parts: list[str] = []
        self.linked, self.links = 0, 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, self.open[-1], min(self.linked, len(text))))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.parts.append(" ")
            return
        if tag == "a":
            self.links = 1
        kind = _kind(tag, attrs)
        if tag not in CONTAINERS and tag not in BLOCKS and kind > FRAME:
            return
        self.end_block()
        self.links = 0
        for group in CLOSED_BY_NEXT:
            if tag in group and self.open[-1].tag in group:
                self._close(len(self.open) - 1)
        if self.open[-1].tag == "p" and tag in CONTAINERS:
            self._close(len(self.open) - 1)
        if tag not in VOID:
            self.open.append(Element(tag, self.open[-1], kind))
            self.elements.append(self.open[-1])
            self.open_tags[tag] += 1

    def _close(self, depth: int) -> None:
        self.open_tags.subtract(e.tag for e in self.open[depth:])
        del self.open[depth:]

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in ("script", "style"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag == "a":
            self.links = 0
        if not self.open_tags[tag]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                self.end_block()
                self._close(depth)
                return
            if self.open[depth].tag in ("article", "body", "td", "table") and tag in BLOCKS:
                return

    def handle_data(self, data):
        if self.open[-1].kind != NONE:
            self.parts.append(data)
            self.linked += len(data) * self.links


    def measure(self) -> None:
        """Count the text, linked text and titles of every element. Elements stand
        behind those that hold them, so each passes on a finished sum."""
        for element in self.elements:
            element.chars = element.linked = 0
            element.heads = int(element.tag in ("article", "main", "h1", "h2"))
        for text, element, linked in self.blocks:
            element.chars += len(text)
            element.linked += linked
        for element in reversed(self.elements[1:]):
            held_by = element.parent
            held_by.chars += element.chars
            held_by.linked += element.linked
            held_by.heads += element.heads if element.chars else 0

    def inside(self, chosen: set[Element]) -> set[Element]:
        """The chosen elements and all that they hold."""
        found = set()
        for element in self.elements:
            if element in chosen or element.parent in found:
                found.add(element)
        return found

    def leave_out(self, elements: set[Element]) -> None:
        if elements:
            gone = self.inside(elements)
            self.blocks = [b for b in self.blocks if b[1] not in gone]
            self.measure()


def _surroundings(best: Element) -> Element | None:
    """What else may hold text of the same article: the article element round
    ``best``, or else the parent."""
    while best.parent is not None and best.parent.chars == best.chars:
        best = best.parent
    at: Element | None = best
    while at is not None and at.tag != "article":
        at = at.parent
    return at or best.parent


def _belonging(page: PageTree, around: Element, whole: bool) -> set[Element]:
    """The elements outside the best one whose blocks are text of the article
    ``around`` it. Link lists and further articles are not, and headings only if
    what holds them is; other sections are if ``around`` is a ``whole`` article."""
    open_to, found = {around}, set()
    for element in page.elements:
        within = element is around or element.parent in open_to
        if within and element is not around and not element.mostly_links \
                and element.tag != "article":
            open_to.add(element)
        if element in open_to or within and element.tag in HEADINGS:
            if (whole or element.holder is around) and (
                    element.tag in HEADINGS or not element.mostly_links):
                found.add(element)
    return found


def main_text(html: str) -> str:
    """The article's text: its blocks in page order, one line each."""
    page = PageTree()
    page.feed(html)
    page.close()
    page.end_block()
    page.measure()
    page.leave_out({e for e in page.elements if e.kind == BESIDE})
    page.leave_out({e for e in page.elements if e.kind == FRAME and not e.frames(page.root)})
    page.leave_out({e for e in page.elements if e.kind == LINKS and e.mostly_links})
    headed = set()
    for text, element, linked in page.blocks:
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        points *= 1 - linked / len(text)
        holder = element.holder
        holder.points += points
        if holder.parent is not None:
            holder.parent.points += points / 2
        if element.tag in HEADINGS:
            headed.add(holder)
    if not page.blocks:
        return ""
    best = max(page.elements, key=lambda e: e.score)
    if best.score <= 0:
        return ""
    enough = max(best.score / 5, 2)
    chosen = {best} | {e for e in page.elements if e.parent is best.parent is not None
                       and e.score >= enough}
    around = _surroundings(best)
    # An element with a heading of its own is one article, unless it is the page.
    whole = around is not None and (around.tag in ARTICLE or (
        around in headed and around.tag not in ("", "html", "body")))
    kept = page.inside(chosen)
    if around is not None:
        kept |= _belonging(page, around, whole)
    return "\n".join(text for text, element, _ in page.blocks if element in kept)


def with_main_text(df: DataFrame, html: str = "html") -> DataFrame:
    """``df`` with ``text`` (string), the article in the page of column ``html``,
    and ``n_chars`` (long), its code points.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    reader comments are left out. White space inside a block becomes one space
    and blocks are joined by a line feed. Null and empty pages and pages
    without an article have the empty text. Rows are kept as they are, repeats
    included; columns ``text`` and ``n_chars`` of ``df`` are replaced.
    """
    def make():
        return lambda pages: [(t, len(t)) for t in map(main_text, pages)]
    return with_fields(df, per_batch(make, "text string, n_chars long")(F.col(html)),
                       ["text", "n_chars"])


def page_main_text(pages: DataFrame) -> DataFrame:
    """Article text of every page, with its address."""
    return with_main_text(pages.select("page_id", "url", "html")).select(
        "page_id", "url", "text", "n_chars")
