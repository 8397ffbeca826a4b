"""The main text of web pages, by boosted trees over the elements of a page.

Every block element is described by the density of its text and links, its
place among its siblings, its tag and the words of its class and id. Trees
judge whether an element holds article text if its parent does. Going down
from the root, an element can only be kept inside a kept one, so choices never
contradict each other.

The trees are trained on made-up pages whose article is known.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm import boosting, dom
from flightmart.llm.sample_pages import Maker
from flightmart.llm.tables import text_of

TRAINING_PAGES = 400
MEASURES = 11
TAGS = {tag: MEASURES + i for i, tags in enumerate((
    "article", "main", "section", "div", "p", "nav", "aside", "header", "footer", "form", "ul ol dl menu", "li dt dd",
    "h1", "h2 h3 h4 h5 h6", "table tbody thead tfoot tr", "td th", "blockquote pre figure figcaption",
    "button label input select option textarea fieldset legend", "dialog details summary", "a span")) for tag in tags.split()}
FIRST_NAME = max(TAGS.values()) + 1
TOP = 15


def features(page: dom.Page, columns: dict[str, int], width: int) -> np.ndarray:
    """A row of whole numbers from 0 to TOP for each element of a page."""
    nodes = page.nodes
    n = len(nodes)
    parent = [node.parent for node in nodes]
    text, linked, own, inside, children = [0] * n, [0] * n, [0] * n, [1] * n, [0] * n
    for _, node, link, piece in page.pieces:
        size = len(piece)
        own[node] += size
        text[node] += size
        linked[node] += size * link
    place, alike = [0] * n, Counter()
    for i in range(1, n):
        place[i] = children[parent[i]]
        children[parent[i]] += 1
        alike[parent[i], nodes[i].tag] += 1
    for i in range(n - 1, 0, -1):
        up = parent[i]
        text[up] += text[i]
        linked[up] += linked[i]
        inside[up] += inside[i]
    out, whole = np.zeros((n, width), np.uint8), text[0] + 1
    for i, node in enumerate(nodes):
        up = max(parent[i], 0)
        size, row = text[i], out[i]
        row[:MEASURES] = (
            min(TOP, size.bit_length()), TOP * linked[i] // (size + 1), min(TOP, own[i].bit_length()), min(TOP, node.depth),
            min(TOP, inside[i].bit_length()), min(TOP, (size // inside[i]).bit_length()), TOP * size // whole,
            TOP * size // (text[up] + 1), TOP * place[i] // (children[up] + 1),
            TOP * alike[parent[i], node.tag] // (children[up] + 1), TOP * linked[up] // (text[up] + 1))
        if (tag := TAGS.get(node.tag)) is not None:
            row[tag] = 1
        if node.attributes:
            for name in dom.names(node.attributes):
                if (column := columns.get(name)) is not None:
                    row[column] = 1
    return out


@dataclass
class Extractor:
    """Trained trees, and the columns of the names that they know."""

    trees: boosting.Trees
    columns: dict[str, int]

    @property
    def width(self) -> int:
        return FIRST_NAME + len(self.columns)

    @classmethod
    def train(cls, n_pages: int = TRAINING_PAGES, seed: int = 5, least_seen: int = 5) -> Extractor:
        maker = Maker(seed)
        pages = [dom.read(maker.page()) for _ in range(n_pages)]
        seen = Counter(name for page in pages for node in page.nodes for name in dom.names(node.attributes))
        columns = {name: FIRST_NAME + i for i, name in enumerate(sorted(w for w, n in seen.items() if n >= least_seen))}
        model = cls(None, columns)
        rows, labels = [], []
        for page in pages:
            known = article_marks(page)
            judged = [i for i, node in enumerate(page.nodes) if i and known[node.parent]]
            rows.append(features(page, columns, model.width)[judged])
            labels += [known[i] for i in judged]
        model.trees = boosting.fit(np.concatenate(rows), np.array(labels, float))
        return model

    def texts(self, pages: list[str]) -> list[str]:
        """The main text of each page: its blocks, a line each."""
        read = [dom.read(page) for page in pages]
        if not read:
            return []
        odds = self.trees.log_odds(np.concatenate([features(page, self.columns, self.width) for page in read])).tolist()
        out, at = [], 0
        for page in read:
            kept = [True] * len(page.nodes)
            for i, node in enumerate(page.nodes):
                kept[i] = not i or kept[node.parent] and odds[at + i] > 0
            at += len(kept)
            blocks: dict[int, list[str]] = {}
            for block, node, _, piece in page.pieces:
                if kept[node]:
                    blocks.setdefault(block, []).append(piece)
            lines = (" ".join("".join(pieces).split()) for pieces in blocks.values())
            out.append("\n".join(filter(None, lines)))
        return out


def article_marks(page: dom.Page) -> list[bool]:
    """Whether the elements of a training page hold article text."""
    known = [True] * len(page.nodes)
    for i, node in enumerate(page.nodes):
        mark = re.search(r"data-is=(\w+)", node.attributes)
        if i:
            known[i] = known[node.parent] if mark is None else mark[1] != "no"
    return known


def extract_main_text(pages: DataFrame, extractor: Extractor, at_once: int = 100) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars, a row per row of ``pages`` (page_id, url, html).

    White space within a block becomes one space and blocks are lines. Pages
    that are null, empty or without an article have an empty text. Other
    columns are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(extractor)

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                part = batch.slice(start, at_once)
                texts = shared.value.texts(part.column(2).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select("page_id", "url", text_of("html")).mapInArrow(
        extracted, "page_id bigint, url string, text string"
    ).withColumn("n_chars", F.length("text").cast("long"))
