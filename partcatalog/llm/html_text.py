"""Main text of web pages from shallow features of their text blocks.

A page is flattened into blocks of text.  A decision tree judges each block by
its own and its neighbours' word counts and link densities, and by whether it
stands in the article or in the page's frame.  The tree is trained on the small
labelled table below.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partcatalog.llm.texts import ddl, record_batch

DROPPED = {"script", "style", "noscript", "template", "svg", "math", "iframe", "object", "head", "title"}
DROPPED |= {"button", "select", "textarea", "canvas", "audio", "video"}
FORM_PARTS = {"label", "legend", "datalist", "output"}  # dropped inside a form
HEAD_TAGS = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark"}
INLINE |= {"q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
FRAME_TAGS = {"nav", "footer", "aside", "menu", "dialog"}
ARTICLE_TAGS = {"article", "main"}
FRAME_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert"}
# Words in class and id attributes that mark the frame of a page.
FRAME_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus"
    " footer header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo"
    " related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# First words of names that tell how a page is laid out, such as has-sidebar.
LAYOUT_WORDS = {"has", "with", "no", "without"}

# Blocks labelled by hand.  Columns: words of the block before, of the block and
# of the block after; share of linked words of the same three; whether the block
# stands in the frame and in the article of the page; whether it is main text.
# A long block without links is main text beside any neighbour, and a block of
# links is none; short blocks take after the text that follows them.
LABELLED = """
0 1 1 0.0 1.0 1.0 1 0 0
1 2 12 1.0 1.0 0.0 1 0 0
2 9 8 1.0 0.0 0.0 1 0 0
120 14 0 0.0 0.0 0.0 1 0 0
40 35 20 0.0 0.0 0.0 1 0 0
30 80 45 0.0 0.0 0.0 1 0 0
45 60 70 0.0 0.0 0.0 1 1 0
80 12 30 0.0 0.0 0.0 1 1 0
90 30 5 0.0 0.1 1.0 1 1 0
1 120 60 1.0 0.2 0.0 1 0 0
0 1 1 0.0 1.0 1.0 0 0 0
3 2 3 1.0 1.0 1.0 0 0 0
0 12 80 0.0 1.0 0.0 0 0 0
90 6 0 0.0 1.0 0.0 0 0 0
60 9 70 0.0 0.8 0.0 0 0 0
80 35 60 0.0 0.9 0.1 0 0 0
2 50 40 1.0 0.7 0.0 0 0 0
0 120 0 0.0 1.0 0.0 0 0 0
6 5 6 1.0 1.0 1.0 0 1 0
90 8 7 0.0 0.9 1.0 0 1 0
70 4 80 0.0 1.0 0.0 0 1 0
80 30 60 0.0 0.8 0.0 0 1 0
0 15 90 0.0 1.0 0.0 0 1 0
60 90 0 0.1 0.7 0.0 0 1 0
0 3 40 0.0 0.0 0.0 0 1 1
10 1 80 0.0 0.0 0.0 0 1 1
60 5 90 1.0 0.0 0.0 0 1 1
90 7 13 0.0 0.0 1.0 0 1 1
0 2 2 0.0 0.0 1.0 0 1 1
12 8 0 1.0 0.0 0.0 0 1 1
80 6 3 0.0 0.2 1.0 0 1 1
9 25 2 0.0 0.4 1.0 0 1 1
50 120 12 0.0 0.1 0.9 0 1 1
2 60 15 1.0 0.3 0.0 0 1 1
0 90 0 0.0 0.0 0.0 0 1 1
70 40 60 0.0 0.4 0.0 0 1 1
0 70 2 0.0 0.0 1.0 0 0 1
2 25 3 1.0 0.0 1.0 0 0 1
3 40 65 1.0 0.0 0.0 0 0 1
70 65 80 0.0 0.0 0.0 0 0 1
65 80 5 0.0 0.2 1.0 0 0 1
90 22 0 0.0 0.1 0.0 0 0 1
0 60 0 0.0 0.3 0.0 0 0 1
60 30 3 0.2 0.4 1.0 0 0 1
1 120 1 1.0 0.0 1.0 0 0 1
0 4 60 0.0 0.0 0.0 0 0 1
3 7 80 1.0 0.0 0.0 0 0 1
80 5 45 0.0 0.0 0.1 0 0 1
70 9 90 0.1 0.0 0.0 0 0 1
4 5 0 1.0 0.0 0.0 0 0 0
5 4 3 0.0 0.0 1.0 0 0 0
3 6 2 0.0 0.0 0.0 0 0 0
90 6 0 0.0 0.0 0.0 0 0 0
80 8 5 0.0 0.0 0.0 0 0 0
0 3 4 0.0 0.0 0.0 0 0 0
2 7 4 1.0 0.3 1.0 0 0 0
60 9 12 0.0 0.0 1.0 0 0 0
"""
FEATURES = 8


@dataclass
class Node:
    """A test ``feature <= limit`` with its branches, or a leaf's answer."""

    feature: int = -1
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None
    answer: bool = False

    def judge(self, row: list[float]) -> bool:
        node = self
        while node.low is not None:
            node = node.low if row[node.feature] <= node.limit else node.high
        return node.answer


def train_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> Node:
    """A decision tree of Gini splits; ties go to the later feature, so that the
    place in the page is asked before exact counts."""
    share = labels.mean() if len(labels) else 0.0
    if depth == 0 or share in (0.0, 1.0):
        return Node(answer=bool(share > 0.5))
    best = (np.inf, -1, 0.0)
    for feature in reversed(range(rows.shape[1])):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            impurity = sum(part.sum() * labels[part].mean() * (1 - labels[part].mean()) for part in (low, ~low))
            if impurity < best[0] - 1e-9:
                best = (impurity, feature, float(limit))
    if best[1] < 0:
        return Node(answer=bool(share > 0.5))
    low = rows[:, best[1]] <= best[2]
    return Node(best[1], best[2], train_tree(rows[low], labels[low], depth - 1), train_tree(rows[~low], labels[~low], depth - 1))


def trained_tree(table: str = LABELLED) -> Node:
    data = np.array([line.split() for line in table.split("\n") if line], float)
    return train_tree(data[:, :FEATURES], data[:, FEATURES])


def names_frame(names: str) -> bool:
    """Whether one of the class names or ids marks the frame of a page."""
    for name in names.lower().split():
        parts = [part for part in re.split(r"[^a-z]+", name) if part]
        layout = parts and parts[0] in LAYOUT_WORDS or parts[:2] == ["content", "sidebar"]
        if not layout and not FRAME_WORDS.isdisjoint(parts):
            return True
    return False


@dataclass
class Block:
    text: str
    words: int
    linked: float
    frame: bool
    article: bool


class BlockReader(HTMLParser):
    """Flattens a page into text blocks; inline tags do not end a block.

    ``<main>`` stands in no frame, whatever is around it.  Nor does an
    ``<article>``, unless the frame began in or after another article, as
    comments and teasers do.  A form inside an article is left out whole; one that
    holds the article, as some sites wrap their pages, loses its controls only.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        # Tag, dropped, frame, article, frame that began in or after an article.
        self.open: list[tuple[str, bool, bool, bool, bool]] = [("", False, False, False, False)]
        self.articles = False
        self.pieces: list[str] = []
        self.words = self.linked = self.links = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            _, _, frame, article, _ = self.open[-1]
            words = text.count(" ") + 1
            self.blocks.append(Block(text, words, min(1.0, self.linked / words), frame, article))
        self.pieces, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.open[-1][0] == "head" and tag not in HEAD_TAGS:
            self.handle_endtag("head")  # its end tag may be left out
        if tag in INLINE:
            self.links += tag == "a"
            return
        self.end_block()
        self.links = 0
        if tag in VOID:
            return
        if tag == "p" and self.open[-1][0] == "p":
            self.open.pop()  # a paragraph ends where the next one begins
        _, dropped, frame, article, late = self.open[-1]
        if tag in ARTICLE_TAGS and (tag == "main" or not frame or not late):
            frame, article, late = False, True, False
            self.articles = self.articles or not dropped
        named = " ".join(v for k, v in attrs if k in ("class", "id") and v)
        role = next((v for k, v in attrs if k == "role"), None)
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        if tag not in ("html", "body", *ARTICLE_TAGS) and not frame:
            frame = tag in FRAME_TAGS or role in FRAME_ROLES or tag == "header" and not article or names_frame(named)
            late = frame and self.articles
        control = tag in FORM_PARTS and any(outer[0] == "form" for outer in self.open) or tag == "form" and article
        self.open.append((tag, dropped or hidden or control or tag in DROPPED, frame, article, late))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        self.end_block()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self.handle_endtag("head")
        if not self.open[-1][1]:
            self.pieces.append(data)
            if self.links:
                self.linked += len(data.split())


def page_blocks(html: str) -> list[Block]:
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks


def main_text(html: str, tree: Node) -> str:
    """The blocks that the tree takes for main text, in page order, joined by a
    space.  Markup that is not closed ends with the page."""
    blocks = page_blocks(html)
    edge = Block("", 0, 0.0, False, False)
    kept = []
    for before, own, after in zip([edge, *blocks], blocks, [*blocks[1:], edge], strict=False):
        row = [before.words, own.words, after.words, before.linked, own.linked, after.linked, own.frame, own.article]
        if tree.judge(row):
            kept.append(own.text)
    return " ".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` of every page; a null or empty page, and one
    without main text, gets an empty text."""
    columns = {"page_id": "long", "url": "string", "text": "string"}

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = trained_tree()
        for batch in batches:
            texts = [main_text(html.as_py(), tree) for html in batch.column(2)]
            yield record_batch(columns, [batch.column(0), batch.column(1), texts])

    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    return rows.mapInArrow(work, ddl(columns))
