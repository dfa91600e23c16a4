"""Main text of web pages by two-pass rules on text blocks.

The first pass decides on blocks that tell by themselves: navigation, adverts and
the like by the element they stand in, lists of links by their link density, prose
by its length and, in languages with a list, its share of stop words.  Short blocks stay open; the second pass
gives each the label of the nearest decided block around it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studiobook.llm.tables import read

#: Words from which a block counts as long, and the share of stop words in prose.
LONG_BLOCK, STOP_SHARE = 15, 0.2
#: A block with more than this share of its characters in links is a list of links.
LINK_SHARE = 0.5
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a and are as at be by for from has he in is it not of on or that the this to was were with you
auf das dem den der des die ein eine für im ist mit nicht sich und von zu
au avec ce dans de du elle en est et il la le les par pas pour que qui sur un une
con del el es la las lo los no para por se su un una y
""".split())

#: Letters of scripts that put no spaces between words; two count as a word.
_UNSPACED = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")

_BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt
fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre
section summary table tbody td tfoot th thead title tr ul""".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is never page text.
_HIDDEN = frozenset("head script style noscript template svg math iframe object canvas audio video".split())
#: Elements that hold what surrounds an article.
_AROUND = frozenset("nav footer header aside form menu dialog button select textarea".split())
_CONTENT = frozenset(("article", "main"))
_KNOWN = _BLOCKS | _HIDDEN | _AROUND | {"span"}
#: What an element ends when its end tag was left out, and what keeps it from doing so.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
         "tr": ({"tr"}, {"table"})}
#: Elements that may stand in a head; any other one ends it.
_IN_HEAD = frozenset("base link meta title noscript script style template".split())
#: Words in class, id or role that mark such surroundings.
_AROUND_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|"
    r"consent|disqus|footer|masthead|menu|nav\w*|newsletter|notice|popup|promo\w*|related|respond|"
    r"share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
#: Names that never belong to a wrapper of the main text, however much they hold.
_NEVER_WRAPS = re.compile(
    r"(?:^|\s)(?:ads?|advert\w*|comments?|cookies?|consent|disqus|newsletter|popup|related|respond)(?:$|[\s_-])", re.I)


@dataclass
class Block:
    """A run of text between block borders."""

    parts: list[str] = field(default_factory=list)
    linked: int = 0
    around: bool = False
    content: int = 0  # number of the article it stands in, 0 for none
    wrap: int = 0  # the innermost form or named element around it that may wrap the main text

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class _Reader(HTMLParser):
    """Cuts a page into blocks and notes what each one stands in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool, bool, int, int]] = []  # tag, hidden, around, article, wrap
        self.count: Counter[str] = Counter()  # open elements by tag
        self.links = self.articles = 0
        self.parents = [0]  # the wrapper around each wrapper
        self.cut()

    def state(self) -> tuple[bool, bool, int, int]:
        return self.open[-1][1:] if self.open else (False, False, 0, 0)

    def end_from(self, place: int) -> None:
        """End the open element at ``place`` and all inside of it."""
        self.count.subtract(o[0] for o in self.open[place:])
        del self.open[place:]

    def end_siblings(self, tag: str) -> None:
        """End a paragraph, list item or cell whose end tag was left out before ``tag``."""
        if self.count["p"]:
            at = len(self.open) - 1
            while self.open[at][0] == "span":
                at -= 1
            if self.open[at][0] == "p":
                self.end_from(at)
        ended, kept = _ENDS.get(tag, ((), ()))
        if any(self.count[t] for t in ended):
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] in ended:
                    self.end_from(at)
                    return
                if self.open[at][0] in kept:
                    return

    def end_head(self) -> None:
        """End a head whose end tag was left out."""
        if self.open and self.open[-1][0] == "head":
            self.end_from(len(self.open) - 1)
            self.cut()

    def cut(self) -> None:
        _, around, content, wrap = self.state()
        self.blocks.append(Block(around=around, content=content, wrap=wrap))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" and self.count["head"]:
            self.handle_endtag("head")
        if tag not in _IN_HEAD:
            self.end_head()
        if tag == "br":
            self.blocks[-1].parts.append(" ")
        if tag == "a":
            self.links += 1
        if tag in _BLOCKS:
            self.end_siblings(tag)
        if tag in _VOID or tag not in _KNOWN:
            if tag == "hr":
                self.cut()
            return
        hidden, around, content, wrap = self.state()
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        if tag in _CONTENT and not content and not around:
            self.articles += 1
            content = self.articles
        if tag in ("body", "html"):
            named = ""
        if tag != "header" or not content:  # not the heading of an article
            around = around or tag in _AROUND - {"form"} or bool(_NEVER_WRAPS.search(named))
            if not around and (tag == "form" or _AROUND_NAMES.search(named)):
                self.parents.append(wrap)
                wrap = len(self.parents) - 1
        hidden = hidden or tag in _HIDDEN or any(k == "hidden" for k, _ in attrs)
        self.open.append((tag, hidden, around, content, wrap))
        self.count[tag] += 1
        if tag != "span" or (around, wrap) != (self.blocks[-1].around, self.blocks[-1].wrap):
            self.cut()

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        for i in range(len(self.open) - 1 if self.count[tag] else -1, -1, -1):
            if self.open[i][0] == tag:
                before = self.state()
                self.end_from(i)
                if tag != "span" or before != self.state():
                    self.cut()
                return
        if tag == "p":
            self.cut()

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not self.state()[0]:
            self.blocks[-1].parts.append(data)
            if self.links:
                self.blocks[-1].linked += len(data)


def _settle_wrappers(blocks: list[tuple[Block, str]], parents: list[int]) -> None:
    """Mark what stands in forms and named elements as surroundings, unless such an
    element wraps the main text: it holds more unlinked text than all that is free
    of marks outside of it, and no article is outside.  Outer elements come first."""
    own, has_article = [0] * len(parents), [False] * len(parents)
    for block, text in blocks:
        if not block.around:
            has_article[block.wrap] = has_article[block.wrap] or bool(block.content)
            own[block.wrap] += len(text) if block.linked <= LINK_SHARE * len(text) else 0
    inside = own.copy()
    for w in range(len(parents) - 1, 0, -1):
        inside[parents[w]] += inside[w] if parents[w] else 0
    ignored, outside, article = {0}, own[0], has_article[0]
    for w in range(1, len(parents)):
        if not article and inside[w] > outside and parents[w] in ignored:
            ignored.add(w)
            outside, article = outside + own[w], has_article[w]
    for block, _ in blocks:
        block.around = block.around or block.wrap not in ignored


def _size(text: str) -> int:
    """Number of words, also in scripts without spaces."""
    return len(text.split()) + (0 if text.isascii() else len(_UNSPACED.findall(text)) // 2)


def _stops(text: str) -> int:
    return sum(w.strip(".,;:!?") in STOP_WORDS for w in text.lower().split())


def _has_known_language(blocks: list[tuple[Block, str]]) -> bool:
    """Whether the stop words tell prose on this page: some long block has its share
    of them, and all long blocks together have at least half of it."""
    long = [(n, _stops(t)) for b, t in blocks if not b.around and b.linked <= LINK_SHARE * len(t)
            and (n := _size(t)) >= LONG_BLOCK]
    return any(s >= STOP_SHARE * n for n, s in long) and \
        2 * sum(s for _, s in long) >= STOP_SHARE * sum(n for n, _ in long)


def _decide(block: Block, text: str, known: bool) -> bool | None:
    """True for main text, False for surroundings, None for a short open block.

    Stop words only count on pages in a ``known`` language.
    """
    if block.around:
        return False
    size = _size(text)
    if block.linked > LINK_SHARE * len(text) and not (block.content and size >= LONG_BLOCK):
        return False if not block.content else None
    if size < LONG_BLOCK:
        return None
    return bool(block.content) or not known or _stops(text) >= STOP_SHARE * size


def main_text(html: str | None) -> str:
    """The main text of a page: its blocks in page order, joined by one space.

    When a page marks its article, only blocks inside of it can be main text, and
    open blocks look for decided ones there; an article of nothing but short blocks
    is taken whole.  A null or empty page has no text.
    """
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    blocks = [(b, t) for b in reader.blocks if (t := b.text())]
    _settle_wrappers(blocks, reader.parents)
    if any(b.content and not b.around for b, _ in blocks):
        blocks = [(b, t) for b, t in blocks if b.content and not b.around]
    known = not any(b.content for b, _ in blocks) and _has_known_language(blocks)
    labels = [_decide(b, t, known) for b, t in blocks]
    decided = [i for i, x in enumerate(labels) if x is not None]
    out, after = [], 0
    for i, (block, text) in enumerate(blocks):
        label = labels[i]
        if label is None:
            while after < len(decided) and decided[after] < i:
                after += 1
            near = decided[max(0, after - 1):after + 1]
            if near:
                closest = min(abs(j - i) for j in near)
                label = any(labels[j] for j in near if abs(j - i) == closest)
            else:
                label = bool(block.content)
        if label:
            out.append(text)
    return " ".join(out)


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text.

    Whole pages are read; a null page gives an empty text.  Each row stands for
    itself; other columns are ignored.
    """
    def read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"),
                        F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html")) \
        .mapInArrow(read_pages, "page_id long, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every page with its main text and the text's length in code points."""
    return extract(read(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
