"""Keep documents that resemble a target text: importance resampling with hashed n-gram models."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.common import stored
from waybill.llm.words import hashes, mix, slices, word_spans

BUCKETS = 10_000
TARGET_DOCUMENTS = 50_000
#: A document is rejected if the chance that it is good is below this.
LEAST_CHANCE = 0.1
#: Tokens of the raw model that the target model is smoothed with, for each bucket.
SMOOTHING = 20.0
# Kinds of characters in the shape of a word; other ASCII characters stand for themselves.
_KINDS = np.arange(256, dtype=np.uint8)
_KINDS[48:58] = ord("0")
_KINDS[65:91] = ord("A")
_KINDS[97:123] = ord("a")
_KINDS[128:] = ord("a")


def _shapes(joined: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash of each word's character kinds without repeats, such as ``Aa,`` for ``Hello,``."""
    kinds = _KINDS[joined]
    change = np.r_[True, kinds[1:] != kinds[:-1]]
    before = np.cumsum(change) - change
    return hashes(kinds[change], before[starts], before[stops - 1] + 1, lower=False)


def features(texts: list[bytes | None]):
    """For each text the buckets of its n-grams: single words, and pairs and triples of word shapes.

    A word equal to the one before it has a shape of its own, so that
    repetition shows in the n-grams.
    """
    for _, run in slices(texts):
        joined, starts, stops, bounds = word_spans(run)
        words = hashes(joined, starts, stops)
        if not len(words):
            yield from (np.empty(0, np.int64) for _ in run)
            continue
        shapes = _shapes(joined, starts, stops)
        again = np.r_[False, words[1:] == words[:-1]]
        shapes[again] = 1
        first = np.zeros(len(words), bool)
        first[bounds[:-1][bounds[:-1] < len(words)]] = True
        last = np.where(first, np.uint64(2), np.r_[np.uint64(2), shapes[:-1]])
        last_but_one = np.where(first, np.uint64(2), np.r_[np.uint64(2), last[:-1]])
        pairs = mix(shapes * np.uint64(3) + last)
        triples = mix(pairs + last_but_one * np.uint64(5))
        grams = (np.stack([words, pairs, triples], axis=1) % np.uint64(BUCKETS)).astype(np.int64)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield grams[a:b].ravel()


def fit(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """Log ratio of the target model to the raw model for each bucket.

    The raw model counts all of ``docs``, the target model the documents whose
    ids are in ``target``, which must be small enough to broadcast.
    """

    def count(batches):
        raw, wanted = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for good, grams in zip(batch["good"].to_pylist(), features(batch["text"].cast(pa.binary()).to_pylist())):
                counts = np.bincount(grams, minlength=BUCKETS) if len(grams) else 0
                raw += counts
                if good:
                    wanted += counts
        yield pa.RecordBatch.from_arrays([pa.array(range(BUCKETS), pa.int32()), pa.array(raw), pa.array(wanted)], ["bucket", "raw", "target"])

    marked = docs.select("doc_id", "text").join(F.broadcast(target.select("doc_id", F.lit(True).alias("good")).distinct()), "doc_id", "left").select("text", "good")
    counts = marked.mapInArrow(count, "bucket int, raw long, target long").groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect()
    raw, wanted = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for bucket, r, t in counts:
        raw[bucket], wanted[bucket] = r, t
    if not wanted.sum():
        return np.zeros(BUCKETS)
    raw = (raw + 0.5) / (raw + 0.5).sum()
    wanted = wanted + SMOOTHING * BUCKETS * raw
    return np.log(wanted / wanted.sum() / raw)


def weigh(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``doc_id, log_weight``: how much likelier each text is under the target model than under the raw one; 0 without text."""

    def score(batches):
        for batch in batches:
            found = [float(ratios[g].sum()) for g in features(batch["text"].cast(pa.binary()).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.float64())], ["doc_id", "log_weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, log_weight double")


def largest(rows: DataFrame, column: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest values (more only if the last ones tie), without sorting all rows.

    Counts values in a thousand ranges and looks again inside the range where
    the k-th one lies, until it holds a single value.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    if k <= 0 or low is None:
        return rows.limit(0)
    above = 0
    while low < high:
        width = (high - low) / 1000
        inside = rows.filter(F.col(column).between(low, high)).groupBy(F.least(F.floor((F.col(column) - low) / width), F.lit(999)).alias("r"))
        for r, n, least, most in sorted(inside.agg(F.count("*"), F.min(column), F.max(column)).collect(), reverse=True):
            if above + n >= k:
                break
            above += n
        if (least, most) == (low, high):
            break
        low, high = least, most
    return rows.filter(F.col(column) >= low)


def resample(docs: DataFrame, labels: DataFrame, seed: int = 17) -> DataFrame:
    """``doc_id, log_weight, key`` of the documents kept, drawn without replacement by importance weight.

    The target is text labelled as good (``quality = 1``, at most
    ``TARGET_DOCUMENTS`` of them); the raw model and the weights cover every
    document.  With a share p of good labels, the chance that a document is good is
    p times its weight; as many documents are drawn as have a chance of at
    least ``LEAST_CHANCE``.  Adding Gumbel noise to the log weights and taking the largest
    sums draws them in proportion to their weights, so clear cases always stay
    or go and only doubtful ones are left to chance.  The noise depends only on
    ``doc_id``.  Null or empty texts have weight 1 and count as good.  Without
    good labels all documents are kept, without bad ones too.
    """
    known = labels.filter("doc_id is not null and quality is not null")
    good = known.filter("quality = 1").select("doc_id").distinct().orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(TARGET_DOCUMENTS)
    share = known.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0] or 1.0
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighed = stored(weigh(docs, fit(docs, good)).withColumn("key", F.col("log_weight") - F.log(-F.log(uniform))), "weights")
    if share == 1.0:
        return weighed
    return largest(weighed, "key", weighed.filter(F.col("log_weight") >= math.log(LEAST_CHANCE / share)).count())


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that resampling keeps, and those without ``doc_id``, with all their columns."""
    kept = resample(docs, labels).select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns).unionByName(docs.filter("doc_id is null"))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents that resemble text labelled as good, with their importance weights."""
    return resample(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
