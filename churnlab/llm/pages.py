"""The main text of web pages, by two passes over their text blocks.

The first pass decides blocks from what they are made of: link-dense blocks
and those in menus, footers, adverts and the like are boilerplate, long blocks
with many function words are content.  Short or unclear blocks then take the
label of their nearest decided neighbours.  Inside an article element one
content neighbour is enough, and so it is for long blocks; other short blocks need
two.  On a page without any long block in a known language, function words can't
tell, and long blocks with few links are content.

A class or id such as "related" only hints at boilerplate: an element that holds
running text is judged like any other.  Sidebars, footers, menus and reader comments
are never the page's own text, also where they hold articles, unless their element was
left open.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.tables import read_table

LONG_BLOCK = 70  # characters from which a block's words decide
CONTENT_STOPWORDS = 0.30
BOILERPLATE_LINKS = 0.4

# Characters of scripts that write a word in one or two of them; each counts as three.
DENSE = re.compile(r"[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af]")

# Frequent function words of English, French, German and Spanish.
STOPWORDS = frozenset("""
a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they this
to was we were which with you
au aux avec ce dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas plus pour que qui se
son sur un une
aber als auch auf aus bei das dem den der des die ein eine einen er es für hat ich im in ist mit nach nicht oder sich
sie sind so und von war wie wird zu zum zur
al como con de del el en es esta este la las lo los más no o para pero por que se si sin su sus un una y ya
""".split())

# Elements that start a new block.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol option p pre section summary table tbody
td tfoot th thead tr ul""".split())
# Elements whose text is never page text.
HIDDEN = frozenset("""button head iframe noscript object script select style svg template textarea title""".split())
# Elements and names (class, id, role) of what surrounds an article.
AROUND = frozenset("aside footer form header menu nav dialog".split())
FRAME_TAGS = frozenset("aside footer menu nav dialog".split())
AROUND_ROLES = frozenset("banner complementary contentinfo menu navigation toolbar".split())


def _names(words: str) -> re.Pattern:
    return re.compile(rf"(?:^|[_-])(?:{words})(?=$|[_-])")


# Text that isn't the page's own, however well it reads.  An id can come from a
# heading ("cookies-and-sessions"), so there all its words must be of this kind.
_COMMENTS = r"comments?|comment-?(?:list|section|area|thread|form|body|text)s?"
_FOREIGN = rf"ads?|advert\w*|{_COMMENTS}|cookies?|consent|newsletter|notices?|popup|promo\w*|sponsor\w*|subscribe"
FOREIGN_CLASS, FOREIGN_ID = _names(_FOREIGN), re.compile(rf"(?:(?:{_FOREIGN})(?:[_-]|$))+")
# Parts of a page's frame, named as such, perhaps with their place.
_PLACE = r"(?:site|global|main|top|bottom|left|right|primary|secondary|blog)"
_FRAME = r"side-?bar|footer|masthead|nav|navbar|navigation|menu|breadcrumbs?|toolbar"
FRAME = re.compile(rf"(?:{_PLACE}[_-])*(?:{_FRAME})(?:[_-]{_PLACE})*")
PAGE_HEADER = re.compile(rf"(?:{_PLACE}[_-])*header")
COMMENTS = re.compile(_COMMENTS)
# Hints that running text outweighs.
HINTS = _names(r"breadcrumbs?|complementary|contentinfo|footer|header|masthead|banner|menu|nav\w*|related|share|sharing|sidebar|"
               rf"social|toolbar|widget|{_FOREIGN}")
# Names that tell how a page is laid out, or that head an article.
LAYOUT = re.compile(r"(?:has|no|with|without)[_-].*|.*[_-](?:open|closed)|(?:entry|post|article|page|content|section)[_-]header")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Opening the first ends an open element of the second kind.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}


class Element(NamedTuple):
    """An open element; what it says holds for all that it contains."""

    tag: str
    hidden: bool
    around: bool
    article: int
    hinted: int
    frame: int  # number of the innermost part of the page's frame that it lies in, 0 for none
    own_frame: bool = False  # it is that part itself


@dataclass
class Block:
    text: str
    link_chars: int
    around: bool  # lies in a menu, footer, advert, ...
    article: int  # number of the article element it lies in, 0 for none
    hinted: int = 0  # number of the innermost element around it whose name hints at boilerplate, 0 for none


class _BlockReader(HTMLParser):
    """Splits a page into blocks; unclosed and stray tags are tolerated."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[Element] = []
        self.names: Counter = Counter()  # open elements by tag
        self.article_frames = [0]  # by number of an article: the part of the frame that it lies in
        self.frames = [0]  # by number of a part: the next one around it
        self.closed = {0}  # parts that had an end tag
        self.hints = [0]  # by number of a hinted element: the next one around it
        self.pieces: list[str] = []
        self.link_chars = 0

    def _state(self) -> Element:
        return self.open[-1] if self.open else Element("", False, False, 0, 0, 0)

    def _pop(self) -> Element:
        element = self.open.pop()
        self.names[element.tag] -= 1
        return element

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append(Block(text, self.link_chars, *self._state()[2:5]))
        self.pieces, self.link_chars = [], 0

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.pieces.append(" ")
        if tag in BLOCKS:
            self.end_block()
            if tag in ENDS or tag == "p":
                while self.open and self.open[-1].tag in ENDS.get(tag, ()):
                    self._pop()
            elif self.open and self.open[-1].tag == "p":
                self._pop()
        if tag in VOID:
            return
        _, hidden, around, article, hinted, frame, _ = self._state()
        values, classes, ids = {}, [], []
        if attrs and tag not in ("html", "body"):
            values = {k: v.lower() for k, v in attrs if v and k in ("class", "id", "role")}
            classes, ids = ([n for n in values.get(k, "").split() if not LAYOUT.fullmatch(n)] for k in ("class", "id"))
        names = classes + ids
        in_frame = tag in FRAME_TAGS or any(map(FRAME.fullmatch, names)) or any(map(COMMENTS.fullmatch, names))
        if in_frame:
            self.frames.append(frame)
            frame = len(self.frames) - 1
        if tag in ("article", "main"):
            # An article is content even if something before it was left open.
            if not article:
                self.article_frames.append(frame)
                hidden, around, article, hinted = False, in_frame, len(self.article_frames) - 1, 0
            around = around or in_frame
        elif in_frame or tag in AROUND and not (tag == "header" and article):
            around = True
        elif values and not around and tag != "header":
            around = (values.get("role") in AROUND_ROLES or any(map(FOREIGN_CLASS.search, classes))
                      or any(map(FOREIGN_ID.fullmatch, ids)) or not article and any(map(PAGE_HEADER.fullmatch, names)))
            if not around and any(map(HINTS.search, names)):
                self.hints.append(hinted)
                hinted = len(self.hints) - 1
        self.open.append(Element(tag, hidden or tag in HIDDEN, around, article, hinted, frame, in_frame))
        self.names[tag] += 1

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_block()
        if self.names[tag]:
            element = self._pop()
            while element.tag != tag:
                element = self._pop()
            if element.own_frame:
                self.closed.add(element.frame)

    def leave_frames(self) -> None:
        """Mark the blocks of articles that lie in a closed part of the frame."""
        foreign = [False] * len(self.frames)
        for i, outer in enumerate(self.frames[1:], 1):
            foreign[i] = foreign[outer] or i in self.closed
        for block in self.blocks:
            block.around = block.around or foreign[self.article_frames[block.article]]

    def handle_data(self, data):
        if not self._state().hidden:
            self.pieces.append(data)
            if self.names["a"]:
                self.link_chars += len(data.strip())


def blocks_of(html: str) -> list[Block]:
    reader = _BlockReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    reader.leave_frames()
    weigh_hints(reader.blocks, reader.hints)
    return reader.blocks


def weigh_hints(blocks: list[Block], hints: list[int]) -> None:
    """Mark the blocks of hinted elements without running text as boilerplate.

    On a page with an article, running text outside it doesn't outweigh a hint."""
    has_article = any(b.article for b in blocks)
    first = first_pass(blocks)
    cleared = {0}
    for block, content in zip(blocks, first):
        number = block.hinted
        if content and (block.article or not has_article):
            while number not in cleared:
                cleared.add(number)
                number = hints[number]
    for block in blocks:
        block.around = block.around or block.hinted not in cleared


def is_long(block: Block) -> bool:
    return len(block.text) >= LONG_BLOCK or len(block.text) + 2 * len(DENSE.findall(block.text)) >= LONG_BLOCK


def decide(block: Block) -> bool | None:
    """First pass: content, boilerplate, or ``None`` for not clear."""
    if block.around:
        return False
    if block.link_chars > BOILERPLATE_LINKS * len(block.text):
        return None if block.article else False  # an article may link whole sentences
    if not is_long(block):
        return None
    words = re.findall(r"\w+", block.text.lower())
    share = sum(w in STOPWORDS for w in words) / max(1, len(words))
    return True if share >= CONTENT_STOPWORDS else None


def first_pass(blocks: list[Block]) -> list[bool | None]:
    """:func:`decide` for all blocks of a page; without any content, its undecided long blocks are content.

    Where an article holds such blocks, only those count."""
    labels = [decide(b) for b in blocks]
    if True not in labels:
        unclear = [i for i, b in enumerate(blocks) if labels[i] is None and is_long(b)]
        for i in [i for i in unclear if blocks[i].article] or unclear:
            labels[i] = True
    return labels


def inherit(blocks: list[Block], labels: list[bool | None]) -> list[bool]:
    """Second pass: unclear blocks follow the nearest decided ones before and after them."""
    def nearest(order) -> dict[int, bool | None]:
        found, last, article = {}, None, None
        for i in order:
            if blocks[i].article != article:  # an article's blocks only look at each other
                last, article = None, blocks[i].article
            if labels[i] is not None:
                last = labels[i]
            found[i] = last
        return found

    before, after = nearest(range(len(blocks))), nearest(range(len(blocks) - 1, -1, -1))
    result = []
    for i, block in enumerate(blocks):
        around = [x for x in (before[i], after[i]) if x is not None]
        if labels[i] is not None:
            result.append(labels[i])
        elif block.article:
            result.append(any(around) or len(around) < 2)
        elif is_long(block):
            result.append(any(around))
        else:
            result.append(len(around) == 2 and all(around))
    return result


def main_text(html: str | None) -> str:
    """A page's content blocks in page order, joined by an empty line; empty if there are none."""
    blocks = blocks_of(html) if html else []
    kept = inherit(blocks, first_pass(blocks))
    return "\n\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def page_text(html: Column) -> Column:
    """:func:`main_text` of a column; null pages give an empty text."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(html)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages(page_id, url, html)``; ``n_chars`` counts code points."""
    return pages.select("page_id", "url", page_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def corpus_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_pages(read_table(spark, data_dir, "pages"))
