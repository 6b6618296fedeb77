"""The main text of web pages, by classifying flat blocks of text.

A page is cut into blocks at its block-level tags.  Each block is described
by its number of words, its share of link text, both of its neighbours, and
by whether it stands in an element made for articles or for page furniture, or
named like furniture, with the length and link share of what is so named.  A
decision tree trained on a small labelled table tells main text from the rest.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.tables import read_corpus_table

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never shown as text, or never part of an article.
HIDDEN = frozenset("head title script style noscript template iframe object svg canvas".split())
#: What may stand in a page's head; anything else ends it, with or without an end tag.
HEAD = frozenset("base basefont bgsound link meta noscript script style template title".split())
FURNITURE = frozenset("nav footer aside button select textarea dialog menu".split())
ARTICLE = frozenset(("article", "main"))
#: Roles that say the same as a furniture element.
FURNITURE_ROLES = frozenset("banner complementary contentinfo menu menubar navigation search".split())
#: Words in a class or id that name a place on the page, but may also belong to a layout or a topic.
PLACE_WORDS = frozenset("banner breadcrumb breadcrumbs footer menu nav navbar navigation notice related search share sharing "
                        "sidebar social widget".split())
#: Words that name short texts by others than the author; a form is such a text too.
NOTICE_WORDS = frozenset("ad ads advert adverts advertisement cookie cookies consent newsletter popup promo sponsored subscribe".split())
#: Words that name readers' texts, which may be as long as an article.
READER_WORDS = frozenset("comment comments reply respond".split())
PLACE, NOTICE, READERS = 1, 2, 3
#: Names that tell what else a page has or allows, such as "with-sidebar" or "comments-open".
MENTIONS = re.compile(r"\b(?:with|without|has|no)[-_]\w+|\w+[-_](?:open|closed|on|off|enabled|disabled|allowed|free)\b")
NAME_PARTS = re.compile(r"[a-z]+")

#: Blocks labelled by hand to learn from: words and link share of the block,
#: of the one before and of the one after; whether it stands in an article and
#: in page furniture; and whether it is main text.
LABELLED_BLOCKS = (
    (1, 1.0, 0, 0.0, 1, 1.0, 0, 0, 0), (2, 1.0, 1, 1.0, 3, 1.0, 0, 0, 0), (3, 1.0, 2, 1.0, 40, 0.0, 0, 0, 0),
    (12, 0.8, 3, 1.0, 15, 0.9, 0, 0, 0), (30, 0.7, 12, 0.8, 4, 1.0, 0, 0, 0), (4, 0.0, 2, 1.0, 2, 1.0, 0, 0, 0),
    (5, 0.0, 3, 1.0, 0, 0.0, 0, 0, 0), (7, 0.2, 0, 0.0, 2, 1.0, 0, 0, 0),
    (60, 0.0, 8, 0.0, 45, 0.0, 0, 0, 1), (25, 0.1, 60, 0.0, 80, 0.0, 0, 0, 1), (8, 0.0, 3, 1.0, 60, 0.0, 0, 0, 1),
    (6, 0.0, 70, 0.0, 55, 0.1, 0, 0, 1), (90, 0.2, 30, 0.0, 4, 1.0, 0, 0, 1), (18, 0.0, 40, 0.0, 3, 1.0, 0, 0, 1),
    (1, 0.0, 30, 0.0, 12, 0.0, 1, 0, 1), (1, 0.0, 2, 0.0, 0, 0.0, 1, 0, 1), (9, 0.0, 0, 0.0, 50, 0.0, 1, 0, 1),
    (70, 0.1, 9, 0.0, 20, 0.0, 1, 0, 1), (3, 1.0, 40, 0.0, 35, 0.0, 1, 0, 1), (14, 0.5, 3, 0.0, 1, 0.0, 1, 0, 1),
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 1, 0), (12, 0.0, 1, 1.0, 9, 0.0, 0, 1, 0), (45, 0.0, 30, 0.0, 60, 0.0, 0, 1, 0),
    (90, 0.1, 4, 0.0, 5, 0.0, 0, 1, 0), (20, 0.0, 50, 0.0, 70, 0.0, 1, 1, 0), (55, 0.0, 80, 0.0, 0, 0.0, 1, 1, 0),
    (2, 0.0, 9, 0.0, 30, 0.0, 1, 1, 0), (7, 0.6, 60, 0.0, 2, 1.0, 1, 1, 0),
    # Articles right after menus, and around lists of links.
    (900, 0.0, 1, 1.0, 0, 0.0, 1, 0, 1), (6, 0.0, 1, 1.0, 12, 0.0, 1, 0, 1), (15, 0.0, 4, 1.0, 3, 1.0, 1, 0, 1),
    (2, 0.0, 1, 1.0, 2, 1.0, 1, 0, 1), (4, 1.0, 5, 1.0, 4, 1.0, 1, 0, 1), (40, 0.0, 6, 1.0, 2, 1.0, 1, 0, 1),
    (3, 0.0, 2, 1.0, 8, 0.0, 1, 0, 1), (12, 0.9, 3, 1.0, 15, 0.9, 1, 0, 1),
    # The same on pages that do not mark their article.
    (900, 0.0, 1, 1.0, 0, 0.0, 0, 0, 1), (35, 0.0, 2, 1.0, 2, 1.0, 0, 0, 1), (60, 0.1, 5, 1.0, 3, 1.0, 0, 0, 1),
    (25, 0.0, 4, 1.0, 0, 0.0, 0, 0, 1), (8, 0.0, 3, 1.0, 22, 0.0, 0, 0, 1), (45, 0.9, 3, 1.0, 60, 0.0, 0, 0, 0),
    (2, 0.0, 3, 1.0, 20, 0.0, 0, 0, 1), (12, 0.0, 2, 1.0, 0, 0.0, 0, 0, 0), (14, 0.1, 1, 1.0, 2, 1.0, 0, 0, 0),
    (10, 0.0, 3, 1.0, 4, 1.0, 0, 0, 0),
    # Short articles on pages with nothing else.
    (1, 0.0, 0, 0.0, 3, 0.0, 0, 0, 1), (3, 0.0, 1, 0.0, 0, 0.0, 0, 0, 1), (9, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1), (1, 0.0, 0, 0.0, 0, 0.0, 0, 0, 0),
    (4, 0.0, 2, 0.0, 12, 0.0, 0, 0, 1), (12, 0.1, 4, 0.0, 5, 0.0, 0, 0, 1),
)

#: Blocks in elements named like furniture: words and link share of the block,
#: whether it stands in an article, PLACE, NOTICE or READERS, words and link
#: share of the whole element, and whether it is main text.
NAMED_BLOCKS = (
    (21, 0.0, 1, READERS, 21, 0.0, 0), (60, 0.0, 1, READERS, 900, 0.1, 0), (40, 0.0, 0, READERS, 40, 0.0, 0),
    (8, 0.0, 0, READERS, 8, 0.0, 0), (100, 0.0, 0, READERS, 600, 0.0, 0), (3, 1.0, 1, READERS, 300, 0.1, 0),
    (2, 0.0, 1, READERS, 120, 0.0, 0), (6, 0.0, 0, READERS, 900, 0.1, 0), (2, 0.0, 0, READERS, 60, 0.0, 0),
    (21, 0.0, 1, NOTICE, 21, 0.0, 0), (40, 0.0, 1, NOTICE, 45, 0.0, 0), (2, 0.0, 1, NOTICE, 30, 0.1, 0), (5, 0.5, 1, NOTICE, 60, 0.6, 0),
    (40, 0.0, 0, NOTICE, 40, 0.0, 0), (8, 0.0, 0, NOTICE, 8, 0.0, 0), (60, 0.0, 0, NOTICE, 75, 0.1, 0), (2, 0.0, 0, NOTICE, 70, 0.0, 0),
    (80, 0.0, 1, NOTICE, 80, 0.0, 1), (1, 0.0, 1, NOTICE, 70, 0.0, 1), (2, 0.0, 1, NOTICE, 120, 0.0, 1), (70, 0.1, 1, NOTICE, 400, 0.1, 1),
    (70, 0.0, 0, NOTICE, 300, 0.0, 1), (2, 0.0, 0, NOTICE, 300, 0.1, 1), (50, 0.1, 0, NOTICE, 900, 0.1, 1), (40, 0.0, 0, NOTICE, 300, 0.6, 0),
    (2, 0.0, 1, PLACE, 120, 0.0, 1), (50, 0.0, 1, PLACE, 120, 0.1, 1), (25, 0.0, 1, PLACE, 27, 0.0, 1), (2, 0.0, 1, PLACE, 20, 0.0, 1),
    (18, 0.0, 1, PLACE, 20, 0.0, 1), (3, 1.0, 1, PLACE, 300, 0.1, 1),
    (2, 0.0, 1, PLACE, 30, 0.9, 0), (8, 1.0, 1, PLACE, 30, 0.9, 0), (3, 0.0, 1, PLACE, 3, 0.0, 0), (1, 1.0, 1, PLACE, 5, 1.0, 0),
    (9, 0.7, 1, PLACE, 200, 0.7, 0), (6, 0.0, 1, PLACE, 6, 0.0, 0), (25, 0.0, 1, PLACE, 300, 0.6, 0),
    (60, 0.0, 0, PLACE, 900, 0.1, 1), (6, 0.0, 0, PLACE, 900, 0.1, 1), (40, 0.0, 0, PLACE, 300, 0.0, 1), (1, 0.0, 0, PLACE, 300, 0.0, 1),
    (3, 1.0, 0, PLACE, 900, 0.1, 0), (20, 0.0, 0, PLACE, 60, 0.4, 0), (30, 0.0, 0, PLACE, 45, 0.1, 0), (40, 0.0, 0, PLACE, 80, 0.0, 0),
    (25, 0.0, 0, PLACE, 300, 0.6, 0), (21, 0.0, 0, PLACE, 21, 0.0, 0), (35, 0.0, 0, PLACE, 75, 0.0, 0), (2, 0.0, 0, PLACE, 80, 0.0, 0),
    (1, 0.0, 1, PLACE, 1, 0.0, 0), (1, 0.0, 0, PLACE, 1, 0.0, 0),
)
#: Their labels hold whatever stands before and after them; in page furniture, none is main text.
SURROUNDINGS = ((0, 0.0, 0, 0.0), (3, 1.0, 2, 1.0), (60, 0.0, 50, 0.0), (2, 0.0, 60, 0.0), (60, 0.0, 3, 1.0))


def grow(features: np.ndarray, labels: np.ndarray) -> tuple | bool:
    """A decision tree: ``(feature, bound, tree up to it, tree above)`` or a label.
    Splits lower the Gini impurity most; of equal ones, the first is taken."""
    if labels.min() == labels.max():
        return bool(labels[0])
    best = None
    for feature in reversed(range(features.shape[1])):  # where a block stands comes first
        values = np.unique(features[:, feature])
        for bound in (values[1:] + values[:-1]) / 2:
            low = features[:, feature] <= bound
            impurity = sum(part.size * part.mean() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-9:
                best = impurity, feature, float(bound), low
    if best is None:
        return bool(labels.mean() >= 0.5)
    _, feature, bound, low = best
    return feature, bound, grow(features[low], labels[low]), grow(features[~low], labels[~low])


@lru_cache(maxsize=1)
def block_classifier() -> tuple | bool:
    plain = [(*block, 0, 0, 0.0, label) for *block, label in LABELLED_BLOCKS]
    named = [(words, links, *around, article, furniture, *name, label and not furniture)
             for words, links, article, *name, label in NAMED_BLOCKS for around in SURROUNDINGS for furniture in (0, 1)]
    table = np.array(plain + named, float)
    return grow(table[:, :-1], table[:, -1])


def is_main(block: tuple, tree: tuple | bool) -> bool:
    while not isinstance(tree, bool):
        feature, bound, low, high = tree
        tree = low if block[feature] <= bound else high
    return tree


class Blocks(HTMLParser):
    """Collects a page's blocks as text, words, words in links, and where they stand."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, list | None]] = []
        self.times_open: Counter[str] = Counter()
        #: Of the innermost element named like furniture: its kind as in the labelled blocks, words, and words in links.
        self.named: list[int] | None = None
        self.depth = {"hidden": 0, "furniture": 0, "article": 0, "link": 0, "": 0}
        self.blocks: list[tuple[str, int, int, bool, bool, list | None]] = []
        self.parts: list[str] = []
        self.link_words = 0

    def kind(self, tag: str, attributes: list) -> str:
        if tag in HIDDEN:
            return "hidden"
        roles = (dict(attributes).get("role") or "").lower().split()
        if tag in FURNITURE or tag == "header" and not self.depth["article"] or not FURNITURE_ROLES.isdisjoint(roles):
            return "furniture"
        return "article" if tag in ARTICLE else "link" if tag == "a" else ""

    def name(self, tag: str, attributes: list) -> list[int] | None:
        """What ``named`` is inside an element."""
        names = " ".join(v for k, v in attributes if v and k in ("class", "id")).lower()
        parts = NAME_PARTS.findall(MENTIONS.sub(" ", names))
        level = max((kind for kind, words in ((PLACE, PLACE_WORDS), (NOTICE, NOTICE_WORDS), (READERS, READER_WORDS))
                     if not words.isdisjoint(parts)), default=0)
        if tag == "form":
            level = max(level, NOTICE)
        if tag in ARTICLE:  # some pages have an article for each comment
            return self.named if level == READERS else None
        if tag in ("html", "body") or not level:
            return self.named
        return [max(level, self.named[0] if self.named else 0), 0, 0]

    def finish_block(self) -> None:
        words = "".join(self.parts).split()
        if words:
            self.blocks.append((" ".join(words), len(words), min(self.link_words, len(words)),
                                self.depth["article"] > 0, self.depth["furniture"] > 0, self.named))
            if self.named:
                self.named[1] += len(words)
                self.named[2] += min(self.link_words, len(words))
        self.parts, self.link_words = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in HEAD:
            self.leave_head()
        kind = self.kind(tag, attrs)
        named = self.named if tag in VOID else self.name(tag, attrs)
        if tag not in INLINE or kind == "furniture" or named is not self.named:
            self.finish_block()
        if tag not in VOID:
            self.open.append((tag, kind, self.named))
            self.times_open[tag] += 1
            self.named = named
            self.depth[kind] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # a slash closes only elements that are always empty

    def handle_endtag(self, tag: str) -> None:
        at = len(self.open)
        while self.times_open[tag]:
            at -= 1
            if self.open[at][0] == tag:
                break
            if tag in INLINE and self.open[at][0] not in INLINE:
                return  # an inline element does not close the blocks inside it
        closed = self.open[at:]
        named = closed[0][2] if closed else self.named
        if tag not in INLINE or named is not self.named or any(kind == "furniture" for _, kind, _ in closed):
            self.finish_block()
        self.named = named
        for name, kind, _ in closed:
            self.depth[kind] -= 1
            self.times_open[name] -= 1
        del self.open[len(self.open) - len(closed):]

    def leave_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.handle_endtag("head")

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.leave_head()
        if not self.depth["hidden"]:
            self.parts.append(data)
            if self.depth["link"]:
                self.link_words += len(data.split())


def main_text(html: str | None) -> str:
    """The main text of a page; empty if it has none."""
    page = Blocks()
    page.feed(html or "")
    page.close()
    page.finish_block()
    sizes = [(0, 0.0), *((words, links / words) for _, words, links, *_ in page.blocks), (0, 0.0)]
    tree = block_classifier()
    kept = []
    for i, (text, _, _, article, furniture, named) in enumerate(page.blocks):
        name = (named[0], named[1], named[2] / named[1]) if named else (0, 0, 0.0)
        if is_main((*sizes[i + 1], *sizes[i], *sizes[i + 2], article, furniture, *name), tree):
            kept.append(text)
    return " ".join(kept)


def extract_text(html: Column | str) -> Column:
    """Main text of an HTML column; NULL counts as an empty page."""
    return F.arrow_udf(lambda pages: pa.array([main_text(p.as_py()) for p in pages], pa.string()), "string")(html)


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text``, ``n_chars``."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return (pages.select("page_id", "url", extract_text("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
