"""Main text of web pages by a linear-chain conditional random field.

A page is the sequence of its leaf blocks (text between block tags). Each
block is described by its ancestors' tags and class words and by a few traits of its text; the
field scores labels of single blocks and of neighbours together, and Viterbi decoding picks the best
labelling of the whole page. It is trained on the labelled page layouts beside this module,
filled with random text, so it learns layout and not vocabulary.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tags that do not end a block of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q "
                   "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Tags without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose content is never text of the page.
SILENT = frozenset("script style template noscript svg iframe object".split())
#: An open tag of the key is ended by the start of one of the values.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}, "option": {"option"}}
OTHER, MAIN = 0, 1
_NAMES = re.compile("[a-z]+")


class BlockReader(HTMLParser):
    """Leaf blocks of a page as ``(text, ancestors, share of linked characters, label)``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, tuple[str, ...], float, int]] = []
        self.open: list[tuple[str, tuple[str, ...], int]] = []
        self.text: list[str] = []
        self.silent = self.links = self.linked = 0

    def _end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                above = tuple(dict.fromkeys(x for _, names, _ in self.open for x in names))
                self.blocks.append((text, above, self.linked / len(text), self.open[-1][2] if self.open else OTHER))
            self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs) -> None:
        if tag in INLINE:
            if tag == "br":
                self.text.append("\n")
            self.links += tag == "a"
            return
        self._end_block()
        while self.open and (tag in ENDED_BY.get(self.open[-1][0], ()) or self.open[-1][0] == "p"):
            self.open.pop()
        if tag in VOID:
            return
        label, names = self.open[-1][2] if self.open else OTHER, [tag]
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                names += ["." + x for x in _NAMES.findall(value.lower())]
            elif name in ("data-main", "data-other"):
                label = MAIN if name == "data-main" else OTHER
        self.open.append((tag, tuple(names), label))
        self.silent += tag in SILENT

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Anything in ``<![`` is a comment up to the next ``>``, or to the end of the page, as in browsers."""
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        self._end_block()
        if any(tag == name for name, _, _ in self.open):
            while self.open:
                name = self.open.pop()[0]
                self.silent -= name in SILENT
                if name == tag:
                    break

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.text.append(data)
            if self.links:
                self.linked += len(data)


def blocks_of(html: str) -> list[tuple[str, tuple[str, ...], float, int]]:
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader._end_block()
    return reader.blocks


def _traits(text: str, linked: float) -> tuple[str, ...]:
    """Length in powers of two, links and the marks that close sentences or claim rights."""
    return (f"length {min(7, len(text).bit_length() // 2)}", f"linked {round(2 * min(1.0, linked))}",
            "sentence" if text[-1] in ".!?…:\"”" else "no sentence", "rights" if "©" in text[:40] else "no rights")


class LayoutField:
    """The trained field: one pair of label weights for each feature, and weights of neighbouring labels."""

    def __init__(self):
        self.weights: dict[str, np.ndarray] = {}
        self.steps = np.zeros((2, 2))
        self.seen: dict[tuple, np.ndarray] = {}

    def _emissions(self, blocks) -> np.ndarray:
        out = np.empty((len(blocks), 2))
        for i, (text, above, linked, _) in enumerate(blocks):
            key = (above, _traits(text, linked))
            if (found := self.seen.get(key)) is None:
                if len(self.seen) > 100_000:
                    self.seen.clear()
                found = self.seen[key] = sum((self.weights[f] for f in (*above, *key[1]) if f in self.weights),
                                             np.zeros(2))
            out[i] = found
        return out

    def decode(self, blocks) -> list[int]:
        """Viterbi: the labelling of the whole page with the highest score."""
        (s00, s01), (s10, s11) = self.steps.tolist()
        back, a, b = [], 0.0, 0.0
        for i, (e0, e1) in enumerate(self._emissions(blocks).tolist()):
            if not i:
                a, b = e0, e1
                continue
            from0, from1 = a + s00 < b + s10, a + s01 < b + s11
            back.append((from0, from1))
            a, b = max(a + s00, b + s10) + e0, max(a + s01, b + s11) + e1
        labels = [int(b > a)] if blocks else []
        for step in reversed(back):
            labels.append(int(step[labels[-1]]))
        return labels[::-1]

    def learn(self, blocks, rate: float) -> None:
        """One gradient step on a page's log likelihood, by the forward-backward sums."""
        emissions, y = self._emissions(blocks), np.array([x[3] for x in blocks])
        n = len(blocks)
        ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
        ahead[0] = emissions[0]
        for i in range(1, n):
            ahead[i] = emissions[i] + np.logaddexp.reduce(ahead[i - 1][:, None] + self.steps, axis=0)
        for i in range(n - 2, -1, -1):
            behind[i] = np.logaddexp.reduce(self.steps + (emissions[i + 1] + behind[i + 1])[None], axis=1)
        total = np.logaddexp.reduce(ahead[-1])
        wrong = np.eye(2)[y] - np.exp(ahead + behind - total)
        pairs = np.zeros((2, 2))
        for i in range(1, n):
            pairs[y[i - 1], y[i]] += 1
            pairs -= np.exp(ahead[i - 1][:, None] + self.steps + (emissions[i] + behind[i])[None] - total)
        self.steps = self.steps * (1 - 0.01 * rate) + rate * pairs / n
        for (text, above, linked, _), change in zip(blocks, wrong):
            for feature in (*above, *_traits(text, linked)):
                self.weights[feature] = self.weights.get(feature, np.zeros(2)) * (1 - 0.01 * rate) + rate * change
        self.seen.clear()


def labelled_pages(copies: int = 8, seed: int = 5) -> list[str]:
    """The labelled layouts, each filled ``copies`` times with random text of the marked lengths."""
    rng = np.random.default_rng(seed)
    lengths = {"w": (1, 4), "s": (4, 16), "p": (15, 90)}

    def fill(found: re.Match) -> str:
        kind = found[1]
        words = ["x" * int(n) for n in rng.integers(2, 10, rng.integers(*lengths[kind]))]
        return " ".join(words) + ("" if kind == "w" or rng.random() < 0.2 else ".")

    layouts = Path(__file__).with_name("labelled_pages.html").read_text("utf-8").splitlines()
    return [re.sub(r"\{([wsp])\}", fill, page) for _ in range(copies) for page in layouts if page]


@lru_cache(maxsize=1)
def trained_field(epochs: int = 8) -> LayoutField:
    """The field fitted to :func:`labelled_pages`; always the same one."""
    field, pages = LayoutField(), [blocks_of(page) for page in labelled_pages()]
    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(len(pages)):
            field.learn(pages[i], 0.2 / (1 + epoch))
    return field


def extract(html: str, field: LayoutField) -> str:
    """Blocks of the main text in page order, one to a line."""
    blocks = blocks_of(html)
    return "\n".join(block[0] for block, label in zip(blocks, field.decode(blocks)) if label == MAIN)


def main_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for each whole page of ``pages(page_id, url, html)``.

    The text is empty where a page has no main text, is empty or null; broken markup is read as far
    as it goes; repeated rows are treated alike; an empty table gives no rows; further columns are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trained_field())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            html = batch.pop("html")
            yield batch.assign(text=[extract(x, shared.value) for x in html])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).mapInPandas(
        run, f"page_id {kind}, url string, text string")
