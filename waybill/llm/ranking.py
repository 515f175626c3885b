"""Rank all documents for each of a set of short texts by the words they share, with dense matrix products."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.llm.common import stored

BEST = 10
#: A pass over the documents serves items with at most this many bytes of text (or a single longer item).
PASS_BYTES = 4_000_000
#: Cells of one dense tile: 32 MB of float64.
TILE_CELLS = 4_000_000
#: Long texts are split into terms by pieces of about this many bytes.
PIECE_BYTES = 1_000_000
#: No impact is larger, however often a document repeats a term.
MOST_IMPACT = 1_000_000
#: ASCII letters (as small letters), digits and all bytes above ASCII belong to terms; the rest becomes a blank.
TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def term_counts(text: bytes | None) -> Counter[bytes]:
    """How often each term occurs in a whole text."""
    plain, counts, first = (text or b"").translate(TERMS), Counter(), 0
    while first < len(plain):
        last = plain.find(b" ", first + PIECE_BYTES)
        last = len(plain) if last < 0 else last
        counts.update(plain[first:last].split())
        first = last
    return counts


def passes(items: DataFrame) -> Iterator[list[tuple[int, Counter[bytes]]]]:
    """The terms of the items in runs of bounded size; a repeated row counts once, several texts of one item together."""
    run: dict[int, Counter[bytes]] = {}
    size = 0
    rows = items.select(F.col("item_id").cast("long"), F.col("text").cast("binary")).filter("item_id is not null").distinct().orderBy("item_id")
    for item, text in rows.toLocalIterator():
        if size >= PASS_BYTES and item not in run:
            yield [*run.items()]
            run, size = {}, 0
        run.setdefault(item, Counter()).update(term_counts(text))
        size += len(text or b"")
    if run:
        yield [*run.items()]


def tiles(items: list[Counter[bytes]], number: dict[bytes, int]) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Runs of items with the numbers of their own terms and a matrix of how often each item says each of them."""
    first, terms = 0, set()
    for last, item in enumerate([*items, None]):
        wider = terms | item.keys() if item is not None else terms
        if item is None or last > first and (last - first + 1) * len(wider) > TILE_CELLS:
            columns = {t: i for i, t in enumerate(sorted(terms))}
            says = np.zeros((last - first, len(columns)), np.int64)
            for row, counts in zip(says, items[first:last]):
                row[[columns[t] for t in counts]] = [*counts.values()]
            if columns:
                yield slice(first, last), np.array([number[t] for t in columns]), says
            first, wider = last, set(item or ())
        terms = wider


def exact_parts(weights: np.ndarray) -> Iterator[np.ndarray]:
    """Split non-negative weights into matrices whose products with impacts stay below 2**53 in every row, so that float64 is exact."""
    room = 2**53 // MOST_IMPACT - 1
    while weights.any():
        before = np.cumsum(weights, axis=1) - weights
        part = np.clip(room - before, 0, weights)
        yield part.astype(float)
        weights = weights - part


class Best:
    """The best documents of each item so far; equal scores keep the smaller ids."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.least = np.ones(items, np.int64)
        self.rows = np.empty((3, 0), np.int64)  # item, score, document

    def add(self, first: int, scores: np.ndarray, docs: np.ndarray) -> None:
        """Scores of ``docs`` (rows) for the items from ``first`` on (columns)."""
        least = self.least[first : first + scores.shape[1]]
        if len(docs) > self.k:
            least = np.maximum(least, np.partition(scores, len(docs) - self.k, axis=0)[len(docs) - self.k])
        row, item = np.nonzero(scores >= least)
        rows = np.concatenate([self.rows, [item + first, scores[row, item], docs[row]]], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        starts = np.searchsorted(rows[0], rows[0])
        place = np.arange(rows.shape[1]) - starts
        self.rows = rows[:, place < self.k]
        full = rows[:, place == self.k - 1]
        self.least[full[0]] = full[1]


def _rank_pass(docs: DataFrame, items: list[tuple[int, Counter[bytes]]], k: int) -> DataFrame:
    number = {term: i for i, term in enumerate(sorted(set().union(*(counts for _, counts in items))))}

    def count(batches):
        for batch in batches:
            sizes, terms, times = [], [], []
            for text in batch["text"].to_pylist():
                counts = term_counts(text)
                sizes.append(counts.total())
                found = [(number[t], n) for t, n in counts.items() if t in number]
                terms.append([t for t, _ in found])
                times.append([n for _, n in found])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))], ["doc_id", "size", "terms", "times"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).filter("doc_id is not null")
    counted = stored(texts.mapInArrow(count, "doc_id long, size long, terms array<int>, times array<long>").filter("size > 0"), "terms")
    total, length = counted.agg(F.count("*"), F.sum("size")).first()
    held = np.zeros(len(number))
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in held], np.int64)

    def score(batches):
        best = Best(len(items), k)
        parts = [(run, terms, [*exact_parts(says * weight[terms])]) for run, terms, says in tiles([c for _, c in items], number)]
        for batch in batches:
            docs = batch["doc_id"].to_numpy()
            norms = np.array([25 + 75 * n * total // length for n in batch["size"].to_pylist()], np.int64)
            terms, times = (batch[c].flatten().to_numpy() for c in ("terms", "times"))
            rows = np.repeat(np.arange(len(docs)), batch["terms"].value_lengths().to_numpy())
            impacts = 1_000_000_000 * times // (1000 * times + 8 * norms[rows])
            for run, own, matrices in parts:
                column = np.full(len(number), -1)
                column[own] = np.arange(len(own))
                step = max(1, TILE_CELLS // len(own))
                for a in range(0, len(docs), step):
                    here = slice(*np.searchsorted(rows, (a, a + step)))
                    at, known = column[terms[here]], column[terms[here]] >= 0
                    tile = np.zeros((min(step, len(docs) - a), len(own)))
                    tile[rows[here][known] - a, at[known]] = impacts[here][known]
                    scores = sum((tile @ m.T).astype(np.int64) for m in matrices) if matrices else np.zeros((len(tile), run.stop - run.start), np.int64)
                    best.add(run.start, scores, docs[a : a + step])
        item, scores, docs = best.rows
        ids = np.array([i for i, _ in items], np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(ids[item]), pa.array(docs), pa.array(scores)], ["item_id", "doc_id", "score"])

    return counted.select("doc_id", "size", "terms", "times").mapInArrow(score, "item_id long, doc_id long, score long")


def rank(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents with the highest scores above 0 for each item.

    ``docs`` has ``doc_id, text``, ``items`` has ``item_id, text``.  A score
    adds up the weights of the item's terms times their impacts in the
    document: rare terms weigh more, and repeats within a document add less and
    less, the less the longer it is.  Equal scores go to the smaller ``doc_id``.
    Texts that are null or have no term match nothing; rows without an id take no
    part; repeated documents count as often as they occur, repeated items once.

    The items are read in runs of bounded size; each run takes one pass over all
    documents.  A task holds one tile of impacts and the best of its documents,
    so memory does not grow with the table.
    """
    found = None
    for run in passes(items):
        rows = _rank_pass(docs, run, k)
        found = rows if found is None else found.unionByName(rows)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def matching_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return rank(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
