"""Tokenise documents and pack them into training sequences with best-two-fit."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2
VOCABULARY = "byte_bpe_50k.tiktoken"
BLOCK_TOKENS = 8_000_000
PIECES = "doc_id long, piece int, start long, length long, sequence_id long, offset long, tokens binary"


class Encoder:
    """Token ids of texts as little-endian 32-bit integers.

    Byte-level BPE always begins a new token at a blank before a visible
    character.  The words between such blanks are encoded once and
    remembered, which is faster on text whose words recur.
    """

    REMEMBERED = 1_000_000
    #: This text is a single token, the first id after the vocabulary.
    MARK = "<|endoftext|>"
    #: Splits a text before the merges of the vocabulary apply.
    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.vocabulary = tiktoken.Encoding("packing", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={self.MARK: len(ranks)})
        self.line_feed = ranks[b"\n"]
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        return self.vocabulary.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        """Encode words after a blank, all at once with line feeds between them."""
        split = {word for word in words if re.search(r"\s", word)}
        for word in split:
            self.known[word] = self.encode(" " + word)
        whole = sorted(words - split)
        ids = self.vocabulary.encode_to_numpy(" " + "\n ".join(whole) + "\n", allowed_special="all").astype("<u4")
        data, first = ids.tobytes(), 0
        for word, last in zip(whole, (4 * np.flatnonzero(ids == self.line_feed)).tolist()):
            self.known[word] = data[first:last]
            first = last + 4

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        for i in range(0, len(texts), 500):
            cut = [None if re.search(r" (?:\s|\Z)", text) else text.split(" ") for text in texts[i : i + 500]]
            words = {word for c in cut if c for word in c[1:]}
            if not words <= self.known.keys():
                if len(self.known) + len(words) > self.REMEMBERED:
                    self.known.clear()
                self._learn(words - self.known.keys())
            for text, c in zip(texts[i : i + 500], cut):
                yield self.encode(text) if c is None else self.encode(c[0]) + b"".join(map(self.known.__getitem__, c[1:]))


def best_two_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """``(sequence, offset)`` for pieces of the given lengths, none above ``room``.

    A sequence is filled greedily with the longest piece that fits.  Then its
    smallest piece gives way to two waiting pieces if they fill the gap it
    leaves more tightly.  Pieces of one length are alike, so the search runs on
    counts by length, and a filling is repeated while its pieces last.
    """
    order = np.argsort(lengths, kind="stable")
    count = np.bincount(lengths, minlength=room + 1)
    taken = np.cumsum(count) - count
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    sizes, made = np.arange(room + 1), 0
    while count.any():
        left = count.copy()
        gap, filling = room, []
        while gap and (fits := np.flatnonzero(left[: gap + 1])).size:
            size = int(fits[-1])
            n = min(int(left[size]), gap // size)
            filling += [size] * n
            left[size] -= n
            gap -= n * size
        while gap:
            space = gap + filling[-1]
            longest = np.maximum.accumulate(np.where(left > 0, sizes, 0))
            first = np.flatnonzero(left[: space + 1])
            if not first.size:
                break
            second = longest[space - first]
            alone = (second == first) & (left[first] < 2)
            second = np.where(alone, longest[first - 1], second)
            both = np.where(second > 0, first + second, 0)
            best = int(both.argmax())
            if both[best] <= filling[-1]:
                break
            left[filling.pop()] += 1
            filling = sorted([*filling, int(first[best]), int(second[best])], reverse=True)
            left[first[best]] -= 1
            left[second[best]] -= 1
            gap = space - int(both[best])
        used = np.bincount(filling, minlength=room + 1)
        times = int((count[used > 0] // used[used > 0]).min())
        at = 0
        for size in filling:
            chosen = order[taken[size] : taken[size] + times]
            sequence[chosen] = made + np.arange(times)
            offset[chosen] = at
            taken[size] += times
            at += size
        count -= used * times
        made += times
    return sequence, offset


def pack(docs: DataFrame, tokenizer: str | None = None, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: its document, place there, sequence, place in the sequence, and tokens.

    A document is its token ids and an end mark; a null text is empty, so it is
    just the mark.  Only documents longer than ``room`` are cut, and then only
    their first piece is shorter.  Repeated rows are packed as often as they
    occur.  ``tokens`` holds little-endian unsigned 32-bit ids.

    Each task packs its own documents in blocks of eight million tokens, so no
    text is shuffled, memory is bounded, and a lost task gives the same result
    again; a block wastes about one sequence at its end.  ``tokenizer`` is a
    file that every executor can open; by default it comes from the folder
    named by the environment variable ``TOKENIZER_DIR``.
    """

    def packed(first: int, rows: list[tuple]) -> pa.RecordBatch:
        sequence, offset = best_two_fit(np.array([r[3] for r in rows]), room)
        columns = [*zip(*rows)]
        made = [pa.array(c, t) for c, t in zip(columns[:4], (pa.int64(), pa.int32(), pa.int64(), pa.int64()))]
        return pa.RecordBatch.from_arrays([*made, pa.array(sequence + first), pa.array(offset), pa.array(columns[4], pa.binary())], [c.split()[0] for c in PIECES.split(", ")])

    def run(batches):
        encode = Encoder(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        first, rows, size = TaskContext.get().partitionId() << 40, [], 0
        for batch in batches:
            for doc, ids in zip(batch["doc_id"].to_pylist(), encode([t or "" for t in batch["text"].to_pylist()])):
                ids += end
                total = len(ids) // 4
                start = 0
                for piece, stop in enumerate(range((total - 1) % room + 1, total + 1, room)):
                    rows.append((doc, piece, start, stop - start, ids[4 * start : 4 * stop]))
                    start = stop
                size += total
                if size >= BLOCK_TOKENS:
                    yield packed(first, rows)
                    first, rows, size = first + len(rows), [], 0
        if rows:
            yield packed(first, rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its tokens."""
    pieces = pack(spark.read.parquet(f"{root}/documents.parquet"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")
