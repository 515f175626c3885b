"""Group spelling variants: words that differ by one character, each pointing to its most common form."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.common import stored

LEAST_LENGTH = 7
LEAST_COUNT = 2
#: A form is at least this many times as frequent as its variant.
MORE_FREQUENT = 10
#: Distinct words that a task gathers before it hands them on.
GATHERED = 300_000
PIECE_BYTES = 1_000_000
SMALL = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# In UTF-8, U+00C0 to U+00FF are the byte C3 and one of 80 to BF.
LETTER = rb"(?:[a-z]|\xc3[\x80-\xbf])"
WORDS = re.compile(LETTER + rb"{%d,}" % LEAST_LENGTH)
APART = re.compile(rb"[^a-z\x80-\xff]")


def long_words(text: bytes) -> Counter[bytes]:
    """The words of at least ``LEAST_LENGTH`` letters of a whole text, A-Z as a-z, with their counts."""
    text, counts, first = text.translate(SMALL), Counter(), 0
    while first < len(text):
        gap = APART.search(text, first + PIECE_BYTES)
        last = gap.start() + 1 if gap else len(text)
        counts.update(WORDS.findall(text, first, last))
        first = last
    return counts


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: the words of at least ``LEAST_LENGTH`` letters that occur ``LEAST_COUNT`` times or more in all texts.

    Letters are A-Z, a-z and U+00C0 to U+00FF; A-Z count as a-z.  Null texts have
    no words, repeated rows count as often as they occur.
    """

    def count(batches):
        def flushed():
            return pa.RecordBatch.from_arrays([pa.array([w.decode() for w in total], pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])

        total: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                total.update(long_words(text or b""))
                if len(total) > GATHERED:
                    yield flushed()
                    total.clear()
        yield flushed()

    counts = docs.select(F.col("text").cast("binary")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_COUNT)


def _chunk_keys(length: Column, longer: int) -> Column:
    """Keys under which a word of ``length + longer`` characters meets words of ``length`` characters.

    The shorter word is cut into two chunks, and each chunk into two again.  One
    edit changes one of the four pieces only; the pieces before it stay where
    they are and those after it move by ``longer``.  So the other word's
    characters at these places give the same key for the changed piece.
    """
    half = F.floor(length / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length]
    word = F.col("word")
    keys = []
    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
        a, b = a.cast("int"), b.cast("int")
        kept = F.xxhash64(length, F.lit(piece), F.substr(word, F.lit(1), a), F.substr(word, b + longer + 1))
        keys.append(F.struct(kept.alias("key"), F.lit(piece).alias("piece"), a.alias("a"), b.alias("b")))
    return F.array(*keys)


def near_words(words: DataFrame) -> DataFrame:
    """``word, other, n, other_n``: each pair of words one inserted, deleted or replaced character apart, once.

    ``words`` has distinct ``word`` with ``n``.  Of a pair, the shorter word (or the
    smaller, if both are as long) gives the chunks and the other one its
    characters at the same places, moved by at most one.  A pair counts at
    the piece that holds its first difference, so it is found once.
    """
    length = F.char_length("word")
    short = words.select("word", "n", F.inline(_chunk_keys(length, 0)))
    same = words.select("word", "n", F.lit(0).alias("longer"), F.inline(_chunk_keys(length, 0)))
    long = words.filter(length > 1).select("word", "n", F.lit(1).alias("longer"), F.inline(_chunk_keys(length - 1, 1)))
    other = same.unionByName(long).select("key", F.col("word").alias("other"), F.col("n").alias("other_n"), "longer")
    part = lambda w, first, last: F.substr(F.col(w), first + 1, last - first)
    before = part("word", F.lit(0), F.col("a")) == part("other", F.lit(0), F.col("a"))
    here = (F.col("piece") == 3) | (part("word", F.col("a"), F.col("b")) != part("other", F.col("a"), F.col("b")))
    once = (F.col("longer") == 1) | (F.col("word") < F.col("other"))
    pairs = short.join(other, "key").filter(once & before & here & (F.levenshtein("word", "other", 1) == 1))
    return pairs.select("word", "other", "n", "other_n")


def variants(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each distinct ``word`` with its count ``n``.

    A word's form is the most frequent word one character away (the smallest of equals),
    if it is ``MORE_FREQUENT`` times as frequent; the root is where following
    forms ends, the word itself if it has none.
    """
    words = stored(words.select("word", "n"), "words")
    pairs = near_words(words)
    ends = F.array(F.struct("word", F.col("other").alias("near"), F.col("other_n").alias("near_n")), F.struct(F.col("other").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    near = pairs.select(F.inline(ends)).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    found = words.join(near, "word", "left")
    chosen = -F.col("best.rank") >= MORE_FREQUENT * F.col("n")
    found = stored(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(chosen, F.col("best.near")).alias("form"), F.when(chosen, -F.col("best.rank")).alias("form_n")), "forms")

    # Counts grow tenfold with each step, so no path is long and each round doubles the steps taken.
    roots = found.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
