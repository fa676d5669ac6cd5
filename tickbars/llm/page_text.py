"""Main text of web pages by tag-path ratios.

Text blocks that share a path of tags from the root play the same part in a
page.  Per path, the length of text outside links and the punctuation are
added up and divided by the number of blocks: paragraphs score high, menus and
labels low.  The ratios are smoothed along the page and both are fused.  The paths
that reach a share of the best score hold prose, and the element around them
is the content: the article or main elements that prose lies in, else the
smallest plain element that holds all of it.  All blocks of the content are
kept, however short.  Elements that never hold an article, by tag or by a name
that says so, are left out first.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame

from tickbars.llm.common import map_rows

INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br img".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
APART = set("aside button dialog fieldset footer head header iframe menu nav noscript object script select style svg template textarea".split())
# A name (class, id or role) tells what an element is if all its words are listed here: "cookie-notice", not "notice-board-history".
APART_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disclaimer footer "
    "form header menu modal nav navbar navigation newsletter notice notices pagination popup promo related replies share sharing sidebar signup social "
    "sponsored subscribe toolbar widget widgets".split()
)
OTHER_TEXTS = set("comment comments related replies".split())  # whose articles are not the page's own
PLAIN_WORDS = set("area articles bar block body bottom box buttons container inner left links list main page posts right section site stories top wrapper".split())
TEASERS = re.compile(r"(latest|more|other|popular|recent|recommended|top|trending)[-_](articles|news|posts|reads|stories)")
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that can hold a whole text; smaller ones are parts of it.
HOLDERS = {"html", "body", "div", "section", "td", "center"}
PUNCTUATION = re.compile(r"[.,;:!?。、！？،]")
PROSE_SHARE = 0.05
LONGEST, MOST_MARKS = 500, 5  # of a block that count, so that a very long one does not hide the others


def named(names: str, words: set[str]) -> bool:
    """Whether one of the space-separated ``names`` consists of ``words`` and plain words, or announces other articles."""
    parts = [(name, set(re.split(r"[-_\d]+", name)) - {""}) for name in names.split()]
    return any(p & words and p <= words | PLAIN_WORDS or TEASERS.fullmatch(name) for name, p in parts)


@dataclass(eq=False)
class Element:
    tag: str
    name: str  # the tag with its classes
    apart: bool  # by a tag
    named_apart: bool  # by a class; an article or main element below is not
    others: bool  # within comments or related articles
    content: Element | None = None  # the outermost article or main element around it, or itself


@dataclass(eq=False)
class Block:
    path: tuple[str, ...]
    text: str
    link_length: int
    elements: tuple[Element, ...] = ()


class BlockReader(HTMLParser):
    """Collects a page's text blocks with their paths, but for what stands apart from any article."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[Element] = []
        self.parts: list[str] = []
        self.links = self.link_length = 0

    def flush(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.blocks.append(Block(tuple(e.name for e in self.open), text, self.link_length, tuple(self.open)))
        self.parts, self.link_length = [], 0

    def close_through(self, tag: str) -> None:
        self.flush()
        while self.open and self.open.pop().tag != tag:
            pass

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.parts.append(" ")
            return
        self.flush()
        self.links = 0
        if self.open and self.open[-1].tag in ("p", "li", "dt", "dd", "td", "th", "tr", "option") and (tag == self.open[-1].tag or self.open[-1].tag == "p"):
            self.open.pop()  # these end where the next one begins
        if tag in VOID:
            return
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
        above = self.open[-1] if self.open else Element("", "", False, False, False)
        nameless = tag in HEADINGS or tag in ("html", "body", "main", "article")
        own_header = {"header"} if above.content else set()  # an article's header holds its title
        element = Element(
            tag, f"{tag}.{names}", above.apart or tag in APART - own_header,
            tag not in ("main", "article") and (tag == "form" or above.named_apart or not nameless and named(names, APART_WORDS - own_header)),
            above.others or tag not in HEADINGS | {"html", "body", "main"} and named(names, OTHER_TEXTS), above.content,
        )
        if tag in ("main", "article") and not element.content:
            element.content = element
        self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
        elif any(tag == e.tag for e in self.open):
            self.close_through(tag)

    def handle_data(self, data: str) -> None:
        if not (self.open and (self.open[-1].apart or self.open[-1].named_apart)):
            self.parts.append(data)
            if self.links:
                self.link_length += len(data.strip())


def path_scores(blocks: list[Block]) -> np.ndarray:
    """Each block's fused ratio: text length and punctuation per block of its path, smoothed along the page."""
    number = {path: i for i, path in enumerate(dict.fromkeys(b.path for b in blocks))}
    at = np.array([number[b.path] for b in blocks])
    lengths = np.array([min(max(len(b.text) - b.link_length, 0), LONGEST) for b in blocks], float)
    marks = np.array([min(len(PUNCTUATION.findall(b.text)), MOST_MARKS) for b in blocks], float)
    fused = np.ones(len(blocks))
    for amounts in (lengths, marks + 1):
        ratios = (np.bincount(at, amounts) / np.bincount(at))[at]
        padded = np.pad(ratios, 1, mode="edge")
        smooth = (padded[:-2] + 2 * padded[1:-1] + padded[2:]) / 4
        fused *= smooth
    return (np.bincount(at, fused) / np.bincount(at))[at]


def content_blocks(blocks: list[Block]) -> list[Block]:
    """All blocks of the article or main elements that hold prose, else of the smallest element that holds all prose."""
    scores = path_scores(blocks)
    found = [b for b, score in zip(blocks, scores) if score >= PROSE_SHARE * scores.max() and score > 0]
    if not found:
        return []
    inside = [b for b in found if b.elements and b.elements[-1].content]
    length = lambda some: sum(len(b.text) - b.link_length for b in some)
    if inside and length(inside) >= PROSE_SHARE * length(found):  # else the page's articles are mere teasers
        marked = [b.elements[-1].content for b in inside]
        chosen = [e for e in marked if e.tag == "main"] or marked
        return [b for b in blocks if b.elements and b.elements[-1].content in chosen]
    prose = [b.elements for b in found if b not in inside]
    shared = [level[0] for level in zip(*prose) if all(e is level[0] for e in level)]
    while shared and shared[-1].tag not in HOLDERS:
        shared.pop()
    if shared and shared[-1].tag not in ("html", "body"):
        return [b for b in blocks if len(b.elements) >= len(shared) and b.elements[len(shared) - 1] is shared[-1]]
    linked = {b.path: True for b in blocks}  # in a page without such an element, paths of mere links are menus
    for b in blocks:
        linked[b.path] &= b.link_length >= len(b.text.replace(" ", ""))
    return [b for b in blocks if not linked[b.path]]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, joined by newlines; empty if there is none."""
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    reader.flush()
    if not reader.blocks:
        return ""
    blocks = [b for b in reader.blocks if not b.elements or not b.elements[-1].others] or reader.blocks
    return "\n".join(b.text for b in content_blocks(blocks))


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars (code points).

    Null, empty and text-less pages give an empty text; repeated rows are
    extracted each.
    """

    def rows(source: Iterable[tuple]) -> Iterator[tuple]:
        for page_id, url, html in source:
            text = main_text(html)
            yield page_id, url, text, len(text)

    return map_rows(pages, ["page_id", "url", "html"], rows, "page_id long, url string, text string, n_chars long", 500)
