"""The main text of web pages, by scoring the tree of their blocks.

Every block of text gives points for its length and its commas to the element that
holds it, and half as many to the one above. The share of text inside links is taken
off again, so menus and link lists score low. The best element is the article, with
those siblings that look like more of it.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.columns import with_text_columns

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)

# Elements whose content is no markup, and that are no text of the page either.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "annotation", "object", "canvas", "audio", "video", "select"}
# Elements that surround the article or serve the page.
AROUND = {"head", "nav", "header", "footer", "aside", "dialog", "menu", "button"}
# Elements without an end.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements within a line: they neither end a block nor hold one.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr"
             " math mfrac mi mn mo mover mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext munder munderover semantics".split())
# Elements that end an open paragraph or one of their own kind, and those at which the search for it stops.
ENDS_ITSELF = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": set()}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Blocks that belong to the article beside them whatever their length.
TEXTUAL = HEADINGS | {"p", "blockquote", "pre"}
# Words in names of classes, ids and roles that mark what is not the article.
SURROUNDINGS = set(
    "nav navbar navigation menu header masthead footer sidebar ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices alert"
    " share sharing social related recommended newsletter subscribe subscription signup login breadcrumb breadcrumbs pagination pager popup modal overlay"
    " toolbar widget skip contentinfo complementary search".split()
)


COMMENTS = {"comment", "comments", "disqus", "reply", "replies", "respond"}
# A form, or an element named like SURROUNDINGS, with this share of the page's text is the page itself.
WHOLE = 0.8


def _aside(tag: str, attributes: str) -> str:
    """Whether an element is ``out`` of the article, ``named`` like something around it, or neither (empty)."""
    if tag in AROUND:
        return "out"
    found = "named" if tag == "form" else ""
    if tag in ("html", "body", "main") or not attributes:
        return found
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value):
            return "out"
        # Ids of headings and sections are often made from their titles.
        if name in ("class", "role") or name == "id" and tag != "section" and tag not in HEADINGS:
            for label in value.split():
                parts = re.split(r"[-_]+", label)
                if {"has", "with", "no", "without"} & set(parts):
                    continue
                if {parts[0], parts[-1]} & COMMENTS:
                    return "out"
                if {parts[0], parts[-1]} & SURROUNDINGS:
                    found = "named"
    return found


class _Page:
    """The blocks of a page in order: tag, parent, whether it is left out, and pieces of text with their block."""

    def __init__(self, page: str):
        self.tag, self.parent, self.out, self.named = ["html"], [0], [False], [False]
        self.pieces: list[tuple[int, str, bool]] = []  # block, text, within a link
        self.links = [0]
        self.opened: dict[str, list[int]] = defaultdict(list)  # open elements by tag, the innermost last
        at, node, link = 0, 0, False
        length, last = len(page), page.rfind(">") + 1  # past the last end of a tag, "<" is text
        while at < length:
            match = TAG.search(page, at, last)
            end = match.start() if match else length
            if end > at and not self.out[node]:
                text = page[at:end]
                self.pieces.append((node, html.unescape(text) if "&" in text else text, link))
            if not match:
                break
            at = match.end()
            closing, tag, attributes = (match[1], match[2], match[3]) if match[2] else (match[4], match[5], match[6])
            if not tag:
                continue
            tag = tag.lower()
            if tag in INLINE and not (not closing and _aside(tag, attributes)):
                if tag == "a":
                    link = not closing
                    self.links[node] += link
                continue
            if tag in VOID:
                self.pieces.append((node, " ", False))
            elif closing:
                node = self._close(node, {tag}, set())
                link = False
            elif tag in RAW:
                finish = re.compile(rf"</{re.escape(tag)}[\s/>]", re.I).search(page, at)
                at = finish.start() if finish else length
                node = self._open(node, tag, True)
            else:
                if tag not in INLINE:
                    node = self._close(node, {"p"}, {"div", "article", "section", "td", "li", "body", "blockquote", "button"})
                if tag in ENDS_ITSELF:
                    node = self._close(node, {"td", "th"} if tag in ("td", "th") else {"dt", "dd"} if tag in ("dt", "dd") else {tag}, ENDS_ITSELF[tag])
                aside = _aside(tag, attributes)
                node, link = self._open(node, tag, self.out[node] or aside == "out", aside == "named"), False
        self._leave_out()
        self._measure()

    def _leave_out(self) -> None:
        """Leave out what is named like something around the article, unless it holds the page's text."""
        chars = [0] * len(self.tag)
        for node, text, _ in self.pieces:
            chars[node] += len(text.strip())
        for node in range(len(self.tag) - 1, 0, -1):
            chars[self.parent[node]] += chars[node]
        for node in range(1, len(self.tag)):
            self.out[node] = self.out[node] or self.out[self.parent[node]] or self.named[node] and chars[node] < WHOLE * chars[0]
        self.pieces = [piece for piece in self.pieces if not self.out[piece[0]]]

    def _open(self, parent: int, tag: str, out: bool, named: bool = False) -> int:
        self.tag.append(tag)
        self.parent.append(parent)
        self.out.append(out)
        self.named.append(named)
        self.links.append(0)
        self.opened[tag].append(len(self.tag) - 1)
        return len(self.tag) - 1

    def _close(self, node: int, tags: set[str], within: set[str]) -> int:
        """The parent of the nearest open element with one of ``tags``; ``node`` if there is none before ``within``."""
        # Elements are numbered in page order, so the nearest open one has the highest number.
        nearest, boundary = (max((self.opened[tag][-1] for tag in names if self.opened[tag]), default=0) for names in (tags, within))
        if not nearest or boundary > nearest:
            return node
        while node >= nearest:
            self.opened[self.tag[node]].pop()
            node = self.parent[node]
        return node

    def _measure(self) -> None:
        """Points of every block, and the characters and linked characters below it."""
        count = len(self.tag)
        own, commas = [0] * count, [0] * count
        self.chars, self.linked = [0] * count, [0] * count
        for node, text, link in self.pieces:
            size = len(text.strip())
            own[node] += size
            commas[node] += text.count(",") + text.count("、") + text.count("，")
            self.linked[node] += size * link
        points = [0.0] * count
        for node in range(count):
            if own[node] and not self.out[node]:
                worth = 1 + commas[node] + own[node] / 100
                holder = self.parent[node]
                points[holder] += worth
                points[self.parent[holder]] += worth / 2 * (holder != 0)
        for node in range(count - 1, -1, -1):  # children come after their parents
            self.chars[node] += own[node]
            if node:
                holder = self.parent[node]
                self.chars[holder] += self.chars[node]
                self.linked[holder] += self.linked[node]
                self.links[holder] += self.links[node]
        self.points = [p * (1 - self.density(node)) for node, p in enumerate(points)]

    def density(self, node: int) -> float:
        return self.linked[node] / self.chars[node] if self.chars[node] else 0.0


def main_text(page: str | None) -> str:
    """The article's text: references decoded, blocks in page order, each run of white space one space.

    Empty for a null or empty page and for one without text outside menus and the like.
    """
    if not page:
        return ""
    tree = _Page(page)
    best = max((node for node in range(len(tree.tag)) if not tree.out[node]), key=lambda node: (tree.points[node], -node))
    around = [best]
    while around[-1]:
        around.append(tree.parent[around[-1]])
    # The whole article, if the best block is part of one.
    whole = [node for tag in ("article", "main") for node in reversed(around) if tree.tag[node] == tag]
    best = whole[0] if whole else best
    kept = {best}
    if best and not whole and tree.tag[best] != "body":
        for node in range(1, len(tree.tag)):
            if tree.parent[node] == tree.parent[best] and not tree.out[node] and tree.density(node) < 0.25:
                if tree.tag[node] in TEXTUAL or tree.points[node] >= 0.2 * tree.points[best]:
                    kept.add(node)
    inside = [False] * len(tree.tag)
    for node in range(len(tree.tag)):
        menu = not whole and tree.links[node] >= 3 and tree.density(node) > 0.5 and tree.tag[node] in ("ul", "ol", "div", "section", "table")
        inside[node] = node in kept or (bool(node) and inside[tree.parent[node]] and not tree.out[node] and not menu)
    parts, last = [], -1
    for node, text, _ in tree.pieces:
        if inside[node]:
            parts += [" ", text] if node != last else [text]
            last = node
        elif node != last:
            last = -1
    return " ".join("".join(parts).split())


def extract_main_text(pages: DataFrame, page: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of the whole page, and ``n_chars``, its length, in place of the markup."""

    def start():
        def extract(rows):
            return [(text, len(text)) for text in map(main_text, rows)]

        return extract

    return with_text_columns(pages, page, "text string, n_chars bigint", start, keep_text=False).withColumn("n_chars", F.col("n_chars").cast("long"))
