"""Hashes of the words and word shingles of many texts at once, in numpy.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
STEP = np.uint64(0x9E3779B97F4A7C15)
BATCH_BYTES = 1_500_000


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: list[bytes | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a list into runs of about ``BATCH_BYTES``, so that temporary arrays stay small; nulls become empty."""
    first, run, size = 0, [], 0
    for i, text in enumerate(texts):
        run.append(text or b"")
        size += len(run[-1])
        if size >= BATCH_BYTES:
            yield first, run
            first, run, size = i + 1, [], 0
    if run:
        yield first, run


def word_spans(texts: list[bytes], breaks: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(bytes, starts, stops, bounds)``: all texts joined by line feeds, each word's place there, and text i's words as ``bounds[i]:bounds[i + 1]``.

    ``breaks`` says for each byte value whether it separates words.
    """
    joined = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    white = breaks[joined]
    edges = np.flatnonzero(white[1:] != white[:-1]) + 1
    starts, stops = edges[::2], edges[1::2]
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    return joined, starts, stops, np.searchsorted(starts, np.r_[0, ends] + 1)


def hashes(joined: np.ndarray, starts: np.ndarray, stops: np.ndarray, lower: bool = True) -> np.ndarray:
    """One 64-bit hash a word."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = stops - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    letters = joined[place + np.repeat(starts, lengths)]
    powers = np.full(lengths.max(), STEP, np.uint64).cumprod(dtype=np.uint64)
    values = (LOWER[letters] if lower else letters).astype(np.uint64) + np.uint64(1)
    return mix(np.add.reduceat(values * powers[place], first) + lengths.astype(np.uint64))


def shingle_sets(texts: list[bytes | None], size: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``size``-word shingles; a shorter text is one shingle, an empty one has none."""
    factors = mix(np.arange(1, size + 1, dtype=np.uint64) * STEP) | np.uint64(1)
    for _, run in slices(texts):
        joined, starts, stops, bounds = word_spans(run)
        words = hashes(joined, starts, stops)
        rolled = np.zeros(len(words), np.uint64)
        for k in range(size):
            rolled[: len(words) - k] += words[k:] * factors[k]
        rolled = mix(rolled)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= size:
                yield np.unique(rolled[a : b - size + 1])
            elif b > a:
                yield mix(np.array([(words[a:b] * factors[: b - a]).sum() + np.uint64(b - a)], np.uint64))
            else:
                yield np.empty(0, np.uint64)
