"""Extract the main text of web pages: a recurrent network labels each block of a page as article or not."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.sample_pages import Writer

#: Hash buckets of the tag-path words, and as many again of the text's words.
BUCKETS = 1024
EMBEDDED, HIDDEN = 32, 24
TRAINING_PAGES, ROUNDS, BATCH = 2000, 8, 24
#: Share of blocks whose words are hidden while learning, and weight decay: both keep single words from outweighing structure.
HIDE, DECAY = 0.9, 0.3
#: Least log odds of an article block: a lost paragraph is worse than a stray line.
LEAST_ODDS = -1.5
#: Blocks that the network reads at once.
BLOCKS = 20_000

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
SILENT = frozenset("script style template title noscript textarea select button svg iframe object".split())
#: An element of the first kind ends an open one of the second kind, unless one of the third kind lies between.
ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"), "td": ("td th", "table tr"), "th": ("td th", "table tr")}
WORD = re.compile(r"[a-z]+[1-6]?")


@dataclass
class Block:
    """A run of text between the borders of block elements, white space reduced to single blanks."""

    text: str
    path: frozenset[int]
    innermost: int
    linked: float


class Blocks(HTMLParser):
    """Cuts a page into its blocks, tolerating elements that are never closed."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[Block] = []
        #: Tag, hashes of the tags and names of the whole path, and hash of the innermost block element.
        self.open: list[tuple[str, frozenset[int], int]] = [("", frozenset(), 0)]
        self.count: Counter[str] = Counter()
        self.said: list[str] = []
        self.linked = 0

    def read(self, page: str) -> list[Block]:
        self.feed(page)
        self.close()
        self.end_block()
        return self.found

    def end_block(self) -> None:
        text = " ".join("".join(self.said).split())
        if text:
            self.found.append(Block(text, *self.open[-1][1:], min(1.0, self.linked / len(text))))
        self.said, self.linked = [], 0

    def leave(self, kinds: str, within: str | None) -> None:
        """Close the innermost open element of ``kinds`` and all inside it; ``within`` shields those outside."""
        kinds = kinds.split()
        if not any(self.count[k] for k in kinds):
            return
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.open[i][0]
            if tag in kinds:
                self.count.subtract(x[0] for x in self.open[i:])
                del self.open[i:]
                return
            if within is None and tag not in INLINE or within and tag in within.split():
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.said.append(" ")
        if tag not in INLINE:
            self.end_block()
            self.leave("p", "table td th li")
            if tag in ENDS:
                self.leave(*ENDS[tag])
        if tag in VOID:
            return
        _, path, innermost = self.open[-1]
        if tag not in INLINE:
            names = [tag, *(v.lower() for k, v in attrs if v and k in ("class", "id", "role"))]
            own = {crc32(w.encode()) % BUCKETS for w in WORD.findall(" ".join(names))}
            path, innermost = path if own <= path else path | own, crc32(tag.encode()) % BUCKETS
        self.open.append((tag, path, innermost))
        self.count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.leave(tag, None if tag in INLINE else "")

    def handle_data(self, data: str) -> None:
        if not any(self.count[t] for t in SILENT):
            self.said.append(data)
            if self.count["a"]:
                self.linked += len(data)


def features(blocks: list[Block]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, column, value)`` of the blocks' vectors: path, innermost element, words, length and share of links."""
    rows, columns, values = [], [], []
    for i, b in enumerate(blocks):
        words = Counter(crc32(w.encode()) % BUCKETS for w in b.text.lower().split())
        total = words.total()
        columns += [*b.path, BUCKETS + b.innermost, *(2 * BUCKETS + w for w in words), *range(3 * BUCKETS, 3 * BUCKETS + 3)]
        values += [*[0.5] * len(b.path), 1.0, *(3 * n / (total + 5) for n in words.values()), np.log(total) / 3, b.linked, float(b.text[-1] in ".!?")]
        rows += [i] * (len(columns) - len(rows))
    return np.array(rows, np.int64), np.array(columns, np.int64), np.array(values, np.float32)


COLUMNS = 3 * BUCKETS + 3


def _read(x: np.ndarray, w: dict, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One direction of the network over ``x`` (step, page, value): gates, cells and outputs, the last two from step -1 on."""
    steps, pages, _ = x.shape
    gates = x @ w[f"{side}_in"] + w[f"{side}_bias"]
    cell, out = np.zeros((2, steps + 1, pages, HIDDEN), np.float32)
    for t in range(steps):
        gates[t] += out[t] @ w[f"{side}_back"]
        gates[t, :, : 3 * HIDDEN] = 1 / (1 + np.exp(-gates[t, :, : 3 * HIDDEN]))
        gates[t, :, 3 * HIDDEN :] = np.tanh(gates[t, :, 3 * HIDDEN :])
        enter, keep, show, new = np.split(gates[t], 4, axis=1)
        cell[t + 1] = keep * cell[t] + enter * new
        out[t + 1] = show * np.tanh(cell[t + 1])
    return gates, cell, out


def _learn(x: np.ndarray, w: dict, side: str, state: tuple, error: np.ndarray, slope: dict) -> np.ndarray:
    """Slopes of one direction's weights, given those of its outputs; returns the slopes of ``x``."""
    gates, cell, out = state
    change = np.empty_like(gates)
    from_out = from_cell = 0.0
    for t in reversed(range(len(x))):
        enter, keep, show, new = np.split(gates[t], 4, axis=1)
        shown = np.tanh(cell[t + 1])
        d_out = error[t] + from_out
        d_cell = from_cell + d_out * show * (1 - shown**2)
        change[t] = np.concatenate([d_cell * new * enter * (1 - enter), d_cell * cell[t] * keep * (1 - keep), d_out * shown * show * (1 - show), d_cell * enter * (1 - new**2)], axis=1)
        from_out, from_cell = change[t] @ w[f"{side}_back"].T, d_cell * keep
    slope[f"{side}_in"] = np.tensordot(x, change, ((0, 1), (0, 1)))
    slope[f"{side}_back"] = np.tensordot(out[:-1], change, ((0, 1), (0, 1)))
    slope[f"{side}_bias"] = change.sum(axis=(0, 1))
    return change @ w[f"{side}_in"].T


def _layout(lengths: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For blocks of several pages in a row: their steps read forwards and backwards, and their page."""
    n = np.array(lengths)
    page = np.repeat(np.arange(len(n)), n)
    forward = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return forward, n[page] - 1 - forward, page


def _scores(w: dict, cells: tuple, lengths: list[int]):
    """The log odds of being article text for each block, and what learning needs."""
    rows, columns, values = cells
    forward, backward, page = _layout(lengths)
    starts = np.searchsorted(rows, np.arange(len(page)))
    vectors = np.add.reduceat(w["embed"][columns] * values[:, None], starts)
    logit, kept = vectors @ w["direct"] + w["bias"], []
    for side, step in (("first", forward), ("last", backward)):
        x = np.zeros((max(lengths), len(lengths), EMBEDDED), np.float32)
        x[step, page] = vectors
        state = _read(x, w, side)
        logit = logit + state[2][step + 1, page] @ w[f"{side}_out"]
        kept.append((side, step, x, state))
    return logit, (vectors, page, kept)


@cache
def train(seed: int = 1) -> dict[str, np.ndarray]:
    """Weights of the network, learned from ``TRAINING_PAGES`` made-up pages by Adam; always the same for a seed."""
    rng, writer = np.random.default_rng(seed), Writer(seed)
    normal = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
    w = {"embed": 0.3 * rng.normal(size=(COLUMNS, EMBEDDED)).astype(np.float32), "direct": normal(EMBEDDED), "bias": np.zeros(1, np.float32)}
    for side in ("first", "last"):
        w |= {f"{side}_in": normal(EMBEDDED, 4 * HIDDEN), f"{side}_back": normal(HIDDEN, 4 * HIDDEN), f"{side}_bias": np.zeros(4 * HIDDEN, np.float32), f"{side}_out": normal(HIDDEN)}
    pages = []
    for _ in range(TRAINING_PAGES):
        html, kept = writer.page()
        if blocks := Blocks().read(html):
            pages.append((features(blocks), np.array([b.text in kept for b in blocks], np.float32)))
    pages.sort(key=lambda p: len(p[1]))
    runs = [pages[i : i + BATCH] for i in range(0, len(pages), BATCH)]
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    step = 0
    for epoch in range(ROUNDS):
        for i in rng.permutation(len(runs)):
            lengths = [len(truth) for _, truth in runs[i]]
            first = np.cumsum(lengths) - lengths
            cells = tuple(np.concatenate([c[k] + (f if k == 0 else 0) for (c, _), f in zip(runs[i], first)]) for k in range(3))
            truth = np.concatenate([t for _, t in runs[i]])
            wordless = (rng.random(len(truth)) < HIDE)[cells[0]] & (cells[1] >= 2 * BUCKETS) & (cells[1] < 3 * BUCKETS)
            cells = (*cells[:2], np.where(wordless, np.float32(0), cells[2]))
            logit, (vectors, page, kept) = _scores(w, cells, lengths)
            error = ((1 / (1 + np.exp(-logit)) - truth) / len(truth)).astype(np.float32)
            slope = {"direct": vectors.T @ error, "bias": error.sum(keepdims=True)}
            d_vectors = error[:, None] * w["direct"]
            for side, at, x, state in kept:
                slope[f"{side}_out"] = state[2][at + 1, page].T @ error
                d_out = np.zeros((*x.shape[:2], HIDDEN), np.float32)
                d_out[at, page] = error[:, None] * w[f"{side}_out"]
                d_vectors = d_vectors + _learn(x, w, side, state, d_out, slope)[at, page]
            slope["embed"] = np.zeros_like(w["embed"])
            np.add.at(slope["embed"], cells[1], d_vectors[cells[0]] * cells[2][:, None])
            step += 1
            rate = 0.01 * (1 - epoch / ROUNDS)
            for k, g in slope.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                w[k] = w[k] * (1 - rate * DECAY) - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)
    return {k: v.astype(np.float32) for k, v in w.items()}


def main_texts(pages: list[str | None], w: dict[str, np.ndarray]) -> Iterator[str]:
    """The main text of each page: its article blocks in order, with line feeds between them."""
    cut = [Blocks().read(p or "") for p in pages]
    texts = [""] * len(pages)
    order = sorted((i for i in range(len(pages)) if cut[i]), key=lambda i: len(cut[i]))
    while order:
        run = [order.pop()]
        while order and (len(run) + 1) * len(cut[run[0]]) <= BLOCKS:
            run.append(order.pop())
        blocks = [b for i in run for b in cut[i]]
        article = _scores(w, features(blocks), [len(cut[i]) for i in run])[0] > LEAST_ODDS
        first = 0
        for i in run:
            texts[i] = "\n".join(b.text for b, keep in zip(cut[i], article[first : first + len(cut[i])]) if keep)
            first += len(cut[i])
    yield from texts


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages``, which has ``page_id, url, html``.

    The text is the article without menus, headers, footers, sidebars, notices,
    adverts, forms and comments; it is empty if there is none or ``html`` is
    null.  The network reads a whole page in both directions before it labels
    any block.  It is trained on the driver first, which takes some seconds, and sent to the
    tasks with the function; its size is fixed.
    """
    w = train()

    def run(batches):
        for batch in batches:
            html = batch["html"]
            for first in range(0, len(html), 500):
                texts = [*main_texts(html[first : first + 500].to_pylist(), w)]
                part = batch.slice(first, 500)
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    found = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(run, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract(spark.read.parquet(f"{root}/pages.parquet"))
