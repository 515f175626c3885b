"""Label the languages of a text: scripts narrow the choice, Viterbi finds spans of mixed text."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.words import mix, slices, word_spans

BUCKETS = 1 << 15
TRAINING_DOCUMENTS = 5_000
#: What a change of language costs between two words, in nats.
SWITCH = 12.0
#: The score of a word in a script that a language does not use.
WRONG_SCRIPT = -40.0
#: A language uses a script if at least this share of its words do.
SCRIPT_SHARE = 0.02
UNKNOWN = "und"
RESULT = "doc_id long, lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>"

_BREAKS = np.ones(256, bool)
_BREAKS[65:91] = _BREAKS[97:123] = _BREAKS[128:] = False
# Scripts by the first byte of a character in UTF-8, from one first byte to before the next.
_SCRIPTS = np.zeros(256, np.int8)
for _number, (_first, _end) in enumerate(
    [
        (0xCE, 0xD0),  # Greek
        (0xD0, 0xD5),  # Cyrillic, Armenian
        (0xD6, 0xD8),  # Hebrew
        (0xD8, 0xDC),  # Arabic
        (0xE0, 0xE1),  # Indic scripts, Thai, Lao
        (0xE1, 0xE2),  # Georgian, Ethiopic, Khmer
        (0xE3, 0xE4),  # Kana
        (0xE4, 0xEA),  # Han
        (0xEA, 0xEE),  # Hangul
    ],
    start=1,
):
    _SCRIPTS[_first:_end] = _number
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_LOWER[_BREAKS] = 0


def _grams(joined: np.ndarray) -> np.ndarray:
    """For each byte the bucket of it with its neighbours; the ends of a word count as a character."""
    b = _LOWER[joined]
    left, right = np.r_[np.uint64(0), b[:-1]], np.r_[b[1:], np.uint64(0)]
    before = np.where(left > 0, np.r_[np.uint64(0), left[:-1]], np.uint64(0))
    return (mix(((before << np.uint64(8) | left) << np.uint64(8) | b) << np.uint64(8) | right) % np.uint64(BUCKETS)).astype(np.int64)


def fit(labelled: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """``(languages, table, scripts)`` learned from ``labelled (text, lang)``: the log chance of each letter group, and which scripts each language uses."""

    def count(batches):
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch["lang"].to_pylist()
            for first, run in slices(batch["text"].cast(pa.binary()).to_pylist()):
                for lang, text in zip(langs[first:], run):
                    joined, starts, stops, _ = word_spans([text], _BREAKS)
                    counts = total.setdefault(lang, np.zeros(BUCKETS + 16, np.int64))
                    if len(starts):
                        counts[:BUCKETS] += np.bincount(_grams(joined)[~_BREAKS[joined]], minlength=BUCKETS)
                        counts[BUCKETS:] += np.bincount(np.maximum.reduceat(_SCRIPTS[joined], starts), minlength=16)
        for lang, counts in total.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(counts[used])], ["lang", "bucket", "n"])

    rows = labelled.select("text", "lang").mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(rows["lang"].unique())
    counts = np.zeros((BUCKETS + 16, len(langs)))
    counts[rows["bucket"].astype(int), np.searchsorted(langs, rows["lang"])] = rows["n"]
    grams, scripts = counts[:BUCKETS] + 0.2, counts[BUCKETS:]
    uses = scripts >= SCRIPT_SHARE * scripts.sum(axis=0)
    return langs, np.log(grams / grams.sum(axis=0)), np.where(uses | ~uses.any(axis=1, keepdims=True), 0.0, WRONG_SCRIPT)


def _paths(score: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The best language of every word of many texts, stepping through all texts together."""
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = bounds[:-1][order], sizes[order]
    longest = int(sizes[0]) if len(sizes) else 0
    running = np.searchsorted(-sizes, -np.arange(longest), side="left")
    came_from = np.zeros(score.shape, np.int16)
    own = np.arange(score.shape[1])
    best = np.zeros((len(starts), score.shape[1]))
    for t in range(longest):
        n = running[t]
        now, words = best[:n], starts[:n] + t
        top = now.argmax(axis=1)
        change = now[np.arange(n), top] - SWITCH
        stay = now >= change[:, None]
        came_from[words] = np.where(stay, own, top[:, None])
        best[:n] = np.where(stay, now, change[:, None]) + score[words]
    out = np.zeros(len(score), np.int16)
    lang = best.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        n = running[t]
        words = starts[:n] + t
        out[words] = lang[:n]
        lang[:n] = came_from[words, lang[:n]]
    return out


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray]) -> DataFrame:
    """``doc_id, lang_pred, score, spans`` for each row of ``docs (doc_id, text)``.

    Each word is scored in every language that uses its script, and the best
    sequence of languages is found with a penalty for each change.  ``spans``
    are its parts in code points, from the first to the last character.
    ``lang_pred`` is the language with the most letters, ``score`` its share of
    them; ties go to the first by name.  Null texts and those without letters
    are ``und`` with score 0 and have no spans.
    """
    langs, table, scripts = model

    def label(batches):
        for batch in batches:
            found = []
            for _, run in slices(batch["text"].cast(pa.binary()).to_pylist()):
                joined, starts, stops, bounds = word_spans(run, _BREAKS)
                if not len(starts) or not langs:
                    found += [(UNKNOWN, 0.0, [])] * len(run)
                    continue
                edges = np.c_[starts, stops].ravel()
                score = np.add.reduceat(table[_grams(joined)], edges, axis=0)[::2] + scripts[np.maximum.reduceat(_SCRIPTS[joined], starts)]
                path, begin = _paths(score, bounds), np.cumsum([1, *(len(t) + 1 for t in run)])
                change = np.flatnonzero(np.diff(path)) + 1
                for i, text in enumerate(run):
                    a, b = bounds[i], bounds[i + 1]
                    if a == b or not re.search(r"[^\W\d_]", text.decode()):
                        found.append((UNKNOWN, 0.0, []))
                        continue
                    letters = np.bincount(path[a:b], weights=(stops - starts)[a:b], minlength=len(langs))
                    cuts = change[np.searchsorted(change, a, side="right") : np.searchsorted(change, b)]
                    places = [0, *(len(text[: starts[c] - begin[i]].decode()) for c in cuts), len(text.decode())]
                    parts = [{"start": x, "end": y, "lang": langs[path[w]]} for x, y, w in zip(places, places[1:], [a, *cuts])]
                    top = int(letters.argmax())
                    found.append((langs[top], float(letters[top] / letters.sum()), parts))
            columns = [*zip(*found)] or [(), (), ()]
            spans = pa.array(columns[2], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(columns[0], pa.string()), pa.array(columns[1], pa.float64()), spans], ["doc_id", "lang_pred", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(label, RESULT)


def held_out() -> Column:
    """Whether a document is kept from training: a third of all, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def languages(docs: DataFrame) -> DataFrame:
    """Predictions for all ``docs (doc_id, text, lang)``, learned from labelled rows that are not held out.

    Training reads about ``TRAINING_DOCUMENTS`` documents of each language (all, if fewer), chosen by a hash
    of their id, so that rare languages are learned from large tables too.
    Without labelled rows every prediction is ``und``; an empty table gives an empty result.
    """
    labelled = docs.filter(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 31)) / float(1 << 31)
    model = fit(labelled.join(F.broadcast(sizes), "lang").filter(share * F.col("n") < TRAINING_DOCUMENTS))
    return predict(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, and its spans where a text mixes several."""
    return languages(spark.read.parquet(f"{root}/documents.parquet"))
