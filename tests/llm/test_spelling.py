"""Spelling variants against comparing all words with all, on words that the test makes up."""

import random
import re
from collections import Counter

from waybill.llm import spelling


def apart_by_one(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts):
    near = {w: [o for o in counts if apart_by_one(w, o)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        if best and counts[best] >= 10 * counts[word]:
            form[word] = best
    out = {}
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        out[word] = (form.get(word), root, counts[word], len(near[word]), counts.get(form.get(word)))
    return out


def found(frame):
    rows = frame.collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def test_variants_equal_brute_force(spark):
    rng = random.Random(8)
    counts = {}
    for length in (1, 2, 7, 7, 8, 9, 13, 40):
        stem = "".join(rng.choices("abéÿ", k=length))
        for step in range(40):
            at = rng.randrange(len(stem) + 1)
            kind = rng.randrange(3)
            word = stem[:at] + ("" if kind == 0 else rng.choice("abéÿ")) + stem[at + (kind < 2) :]
            counts.setdefault(word or "a", 10 ** rng.randrange(5) + rng.randrange(3))
            stem = word if word and step % 4 == 0 else stem
    counts |= {"repeated": 5, "repeatedd": 50, "repeateddd": 500, "repeatedddd": 5000}
    expected = plain_variants(counts)
    assert expected["repeated"][1] == "repeatedddd"
    assert found(spelling.variants(spark.createDataFrame([*counts.items()], "word string, n long"))) == expected


def test_words_of_documents(spark, monkeypatch):
    rng = random.Random(2)
    words = ["Straßenbahn", "éléphant", "ÉLÉPHANT", "elephant", "short", "abc×def", "Überraschung", "дом", "seventy"]
    texts = [rng.choice([" ", "1", "-", "漢"]).join(rng.choices(words, k=40)) for _ in range(60)] + [None, "", "onlyonce"]
    counts = Counter()
    for text in texts:
        counts.update(re.sub("[A-Z]", lambda m: m[0].lower(), run) for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""))
    expected = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    frame = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)], "doc_id long, text string, word string, n long")
    assert {r.word: r.n for r in spelling.word_counts(frame).collect()} == expected
    monkeypatch.setattr(spelling, "PIECE_BYTES", 5)
    monkeypatch.setattr(spelling, "GATHERED", 3)
    assert {r.word: r.n for r in spelling.word_counts(frame).collect()} == expected


def test_no_documents_no_words(spark):
    assert found(spelling.variants(spelling.word_counts(spark.createDataFrame([], "doc_id long, text string")))) == {}
