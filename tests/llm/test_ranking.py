"""Ranking by shared words against the plain formula, on rows that the test makes up."""

import math
import random
import re
from collections import Counter

import numpy as np

from waybill.llm import ranking

DOCS, ITEMS = "doc_id long, text string, n long, score long", "item_id long, text string, rank long"


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, k):
    counts = {i: Counter(terms(t)) for i, t in docs if i is not None and terms(t)}
    length = sum(c.total() for c in counts.values())
    out = {}
    for item, text in items:
        scores = []
        for doc, c in counts.items():
            norm = 25 + 75 * c.total() * len(counts) // length
            score = 0
            for t in terms(text):
                held = sum(t in other for other in counts.values())
                score += math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm))
            if score > 0:
                scores.append((-score, doc))
        out[item] = [(i + 1, doc, -s) for i, (s, doc) in enumerate(sorted(scores)[:k])]
    return {item: rows for item, rows in out.items() if rows}


def ranked(spark, docs, items, k=10):
    docs = spark.createDataFrame([(*d, 1, 2) for d in docs], DOCS).repartition(3)
    found = {}
    for r in ranking.rank(docs, spark.createDataFrame([(*i, 3) for i in items], ITEMS), k).orderBy("item_id", "rank").collect():
        found.setdefault(r.item_id, []).append((r["rank"], r.doc_id, r.score))
    return found


def test_ranking_equals_plain_formula(spark, monkeypatch):
    rng = random.Random(3)
    words = ["Aal", "ärger", "Ärger", "b2", "café", "дом", "house", "House", "x", "漢字", "zoo", "rare"]
    docs = [(i, " ".join(rng.choices(words[:11], k=rng.randint(1, 30)))) for i in range(120)]
    docs += [(200 + i, docs[7][1]) for i in range(15)] + [(300, None), (301, ""), (302, "... !"), (303, "rare;" * 40), (None, "rare")]
    items = [(i, "-".join(rng.choices(words, k=6))) for i in range(9)] + [(20, None), (21, "unknown"), (22, "zoo zoo zoo rare"), (22, "zoo zoo zoo rare")]
    expected = plain_ranking(docs, items, 10)
    assert ranked(spark, docs, items) == expected
    # Many small tiles, pieces and passes give the same.
    for name, value in (("TILE_CELLS", 20), ("PIECE_BYTES", 7), ("PASS_BYTES", 40)):
        monkeypatch.setattr(ranking, name, value)
    assert ranked(spark, docs, items) == expected


def test_empty_tables_rank_nothing(spark):
    assert ranked(spark, [], [(1, "a")]) == ranked(spark, [(1, "a")], []) == ranked(spark, [(1, None)], [(1, "a")]) == {}


def test_large_weights_are_split_exactly():
    weights = np.array([[3, 2**40, 5], [0, 7, 2**34]])
    parts = [*ranking.exact_parts(weights)]
    assert len(parts) > 1 and all(p.sum(axis=1).max() * ranking.MOST_IMPACT < 2**53 for p in parts)
    assert (sum(p.astype(np.int64) for p in parts) == weights).all()


def test_tiles_hold_every_item_once(monkeypatch):
    monkeypatch.setattr(ranking, "TILE_CELLS", 6)
    items = [Counter("aab"), Counter("bcd"), Counter(), Counter("defghij"), Counter("a")]
    number = {t: i for i, t in enumerate("abcdefghij")}
    found = [Counter() for _ in items]
    for run, terms, says in ranking.tiles(items, number):
        for item, row in zip(found[run], says):
            item.update({"abcdefghij"[t]: int(n) for t, n in zip(terms, row) if n})
    assert found == items
