"""Main text of web pages by a linear-chain conditional random field.

A page is cut into its leaf blocks: runs of text that no block-level tag
interrupts.  Each block is described by the tags, classes and ids above it and
by its text; the field weighs these features together with the labels of
neighbouring blocks, and the Viterbi path decides which blocks are article.
The field is trained by maximum likelihood on composed, labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from salesmart.llm.labelled_pages import in_article, make_pages
from salesmart.llm.tables import read_table

TRAINING_PAGES = 400
ROUNDS = 60
INLINE = frozenset("a abbr b bdi bdo br cite code data dfn em font i img input kbd label mark q s samp small span strong "
                   "sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset(["script", "style", "template"])
# An element of these kinds ends where the next one of its kind starts.
SELF_ENDING = frozenset("p li td th tr dt dd option".split())
# Elements that divide a page; what an element holds depends most on the nearest of them.
PARTS = frozenset("article aside body footer form header main nav section".split())
NAME_PART = re.compile(r"[a-z]+")


@dataclass(frozen=True, eq=False)
class Element:
    """An open element and what it passes on to all text below it."""

    tag: str
    parent: Element | None
    # Features of the element and of all above it; shared where an element adds nothing.
    described: frozenset[str]
    # The nearest tags that are not inline, and that divide a page into parts.
    leaf: str
    part: str
    in_link: bool


ROOT = Element("", None, frozenset(), "none", "none", False)


def _inside(parent: Element, tag: str, names: str) -> Element:
    own = {f"in {tag}"} if tag not in ("html", "body") else set()
    own |= {f"named {part}" for part in NAME_PART.findall(names.lower())}
    return Element(tag, parent, parent.described if own <= parent.described else parent.described | own,
                   parent.leaf if tag in INLINE else tag, tag if tag in PARTS else parent.part,
                   parent.in_link or tag == "a")


@dataclass
class Block:
    """Text without tags, the element that holds its start, and how much of it is links."""

    text: str
    within: Element
    linked: int


class _Blocks(HTMLParser):
    """Every tag and every piece of text takes constant time, however long a block or deep a page is."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.top = ROOT
        self.open: Counter[str] = Counter()
        self.found: list[Block] = []
        self.parts: list[str] = []
        self.has_text = False
        self.within = ROOT
        self.linked = 0

    def flush(self) -> None:
        if self.has_text:
            self.found.append(Block(" ".join("".join(self.parts).split()), self.within, self.linked))
        self.parts, self.linked, self.has_text = [], 0, False

    def close_through(self, element: Element) -> None:
        while self.top is not element.parent:
            self.open[self.top.tag] -= 1
            self.top = self.top.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.flush()
        if tag == "br":
            self.parts.append(" ")
        if tag in SELF_ENDING and self.open[tag]:
            element = self.top
            while element.tag in INLINE:
                element = element.parent
            if element.tag == tag:
                self.close_through(element)
        if tag not in VOID:
            self.top = _inside(self.top, tag, " ".join(
                value for key, value in attrs if key in ("class", "id", "role") and value))
            self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        if self.open[tag]:
            element = self.top
            while element.tag != tag:
                element = element.parent
            self.close_through(element)

    def handle_data(self, data: str) -> None:
        if self.top.tag in HIDDEN:
            return
        if not self.has_text and data.strip():
            self.has_text, self.within = True, self.top
        self.parts.append(data)
        if self.top.in_link:
            self.linked += len(data)


def leaf_blocks(html: str) -> list[Block]:
    """The blocks of a page in page order, scripts and styles left out."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.found


def features(block: Block) -> list[str]:
    """Names of the features that hold for a block."""
    words = len(block.text.split())
    within = block.within
    return [*within.described, f"leaf {within.leaf}", f"part {within.part}", f"{within.leaf} of {within.part}",
            f"words {min(words.bit_length(), 7)}", f"links {round(4 * block.linked / len(block.text))}",
            f"ends {block.text[-1] in '.!?:'}", "copyright" if "©" in block.text else "plain", "bias"]


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(values - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class BlockField:
    """Two-label linear-chain field: label 1 marks blocks of the article."""

    def __init__(self, pages: list[tuple[list[list[str]], list[int]]]):
        self.index = {name: i for i, name in enumerate(sorted({n for page, _ in pages for b in page for n in b}))}
        self.weights = np.zeros((len(self.index), 2))
        self.moves = np.zeros((2, 2))
        self._train(pages)

    def _train(self, pages: list[tuple[list[list[str]], list[int]]]) -> None:
        """Gradient ascent with per-weight step sizes on the likelihood of all pages, padded to one length."""
        longest = max(len(labels) for _, labels in pages)
        on = np.zeros((len(pages), longest, len(self.index)), np.float32)
        labels = np.zeros((len(pages), longest), int)
        real = np.zeros((len(pages), longest), bool)
        for p, (blocks, truth) in enumerate(pages):
            real[p, :len(truth)], labels[p, :len(truth)] = True, truth
            for b, names in enumerate(blocks):
                on[p, b, [self.index[n] for n in names]] = 1
        wanted = np.eye(2)[labels] * real[..., None]
        wanted_moves = np.einsum("pbi,pbj->ij", wanted[:, :-1], wanted[:, 1:])
        squares = [np.full_like(self.weights, 1e-6), np.full_like(self.moves, 1e-6)]
        for _ in range(ROUNDS):
            scores = on @ self.weights * real[..., None]
            forward, backward = scores.copy(), np.zeros_like(scores)
            for b in range(1, longest):
                step = _log_sum(forward[:, b - 1, :, None] + self.moves, 1) + scores[:, b]
                forward[:, b] = np.where(real[:, b, None], step, forward[:, b - 1])
            for b in range(longest - 2, -1, -1):
                step = _log_sum(self.moves + (scores[:, b + 1] + backward[:, b + 1])[:, None], 2)
                backward[:, b] = np.where(real[:, b + 1, None], step, 0)
            total = _log_sum(forward[:, -1], 1)[:, None, None]
            expected = np.exp(forward + backward - total) * real[..., None]
            pairs = np.exp(forward[:, :-1, :, None] + self.moves + (scores + backward)[:, 1:, None] - total[..., None])
            gradients = [np.einsum("pbf,pbl->fl", on, wanted - expected) - 0.1 * self.weights,
                         wanted_moves - (pairs * real[:, 1:, None, None]).sum((0, 1)) - 0.1 * self.moves]
            for weight, gradient, square in zip((self.weights, self.moves), gradients, squares):
                square += gradient ** 2
                weight += 0.5 * gradient / np.sqrt(square)

    def label(self, blocks: list[list[str]]) -> list[int]:
        """The most likely labels of a page's blocks."""
        best, back = [0.0, 0.0], []
        (aa, ab), (ba, bb) = self.moves.tolist()
        for names in blocks:
            a, b = self.weights[[self.index[n] for n in names if n in self.index]].sum(0).tolist()
            if back or blocks[0] is not names:
                from_a, from_b = best[0] + aa >= best[1] + ba, best[0] + ab >= best[1] + bb
                back.append((0 if from_a else 1, 0 if from_b else 1))
                best = [max(best[0] + aa, best[1] + ba) + a, max(best[0] + ab, best[1] + bb) + b]
            else:
                best = [a, b]
        path = [int(best[1] > best[0])] if blocks else []
        for step in reversed(back):
            path.append(step[path[-1]])
        return path[::-1]


@lru_cache(maxsize=1)
def trained_field() -> BlockField:
    """The field fitted to the composed pages; the same in every process."""
    pages = []
    for html, marks in make_pages(TRAINING_PAGES):
        blocks = leaf_blocks(html)
        pages.append(([features(b) for b in blocks], [int(in_article(b.text, marks)) for b in blocks]))
    return BlockField(pages)


def main_text(html: str, field: BlockField) -> str:
    """The article's blocks, one per line."""
    blocks = leaf_blocks(html)
    return "\n".join(b.text for b, keep in zip(blocks, field.label([features(b) for b in blocks])) if keep)


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``pages`` with ``text`` and ``n_chars`` in place of the page source.

    NULL, empty and text-free pages give an empty text; repeated rows are each
    extracted; an empty table gives an empty result.  Columns already named
    ``text`` or ``n_chars`` are replaced.
    """
    kept = [c for c in pages.columns if c not in (html_column, "text", "n_chars")]
    field = trained_field()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html, field) if html else "" for html in batch.column(len(kept)).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                [*kept, "text", "n_chars"])

    schema = pages.select(*kept).schema.add("text", "string").add("n_chars", "long")
    return pages.select(*kept, pages[html_column].cast("string")).mapInArrow(run, schema)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of ``pages``."""
    return extract_main_text(read_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")
