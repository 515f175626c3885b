"""Operators on documents, on small rows that the tests make up."""

import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from waybill.llm import importance, jaccard_join, language, licenses, mixing, packing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def docs(spark, texts, **more):
    """Documents numbered from 0 in source ``a``."""
    return spark.createDataFrame([(i, t, None, "a", None if t is None else len(t)) for i, t in enumerate(texts)], SCHEMA)


def sentence(seed, n, words="river stone lamp green over quiet table wind paper slow north bread open seven cloud rope"):
    return " ".join(random.Random(seed).choices(words.split(), k=n))


def test_jaccard_groups_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "ONE", "two words", "two  Words", "three words here"]
    for i in range(12):
        base = sentence(i, 60).split()
        texts.append(" ".join(base))
        for edits in (1, 2, 3, 4, 6):
            copy = base[:]
            for _ in range(edits):
                copy[rng.randrange(60)] = "changed"
            texts.append(" ".join(copy))
    texts.append(sentence(99, 20_000))
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = jaccard_join.groups(docs(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in found] == [(len(s), g) for s, g in zip(sets, group)]
    frame = docs(spark, texts).withColumnRenamed("source", "region")
    kept = jaccard_join.distinct_documents(frame)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


@pytest.mark.parametrize("own", [14, 60])
def test_large_regions_are_compared_whole(spark, monkeypatch, own):
    # All texts share a passage but are too different to link, except for each third one and a near copy of it.
    monkeypatch.setattr(jaccard_join, "REGION_ROWS", 40)
    passage, texts, group = sentence(1, 60), [], []
    for i in range(150):
        words = [f"w{i}x{k}" for k in range(own)]
        group.append(len(texts))
        texts.append(f"{passage} {' '.join(words)}")
        if i % 3 == 0:
            group.append(group[-1])
            texts.append(f"{passage} {' '.join(words[:-3])}")
    found = jaccard_join.groups(docs(spark, texts)).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == group


def test_packing_round_trip(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", " ", "a  b \n c", "don't <|endoftext|> stop<|endoftext|>", "<|endoftext|>\n<|endoftext|",  "x  y　z ", "tab\tand\x1cmore  ", "w" * 5000, sentence(1, 9000)]
    texts += [sentence(i, 10 + 37 * i % 900) for i in range(150)]
    rows = packing.pack(docs(spark, texts).coalesce(1)).collect()
    ids = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids.setdefault(r.doc_id, [])) and r.length == len(r.tokens) // 4 <= 1024
        assert r.piece == 0 or r.length == 1024
        ids[r.doc_id] += np.frombuffer(r.tokens, "<u4").tolist()
    assert ids == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 1024
    assert len(sequences) <= -(-sum(sequences.values()) // 1024) + 1


def test_best_two_fit_replaces_the_smallest():
    # 6 + 3 leaves a gap of 1; 2 + 2 instead of 3 fills it.
    sequence, offset = packing.best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert sequence.tolist() == [0, 1, 0, 0] and sorted(offset[[0, 2, 3]]) == [0, 6, 8]


def test_resampling_keeps_good_text(spark):
    good = [sentence(i, 80).capitalize() + "." for i in range(120)]
    bad = [" ".join(w + "###" for w in sentence(i, 80).split()) for i in range(40)]
    frame = docs(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(i, int(i < 120), 0) for i in range(0, 160, 2)] + [(None, 1, 0), (3, None, 0)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in importance.good_documents(frame, labels).collect()}
    assert kept == {*range(120), 160, 161}
    assert importance.good_documents(frame, labels.limit(0)).count() == 162
    assert importance.good_documents(frame.limit(0), labels).count() == 0


@pytest.mark.parametrize("k", [0, 1, 37, 500, 900])
def test_largest(spark, k):
    rows = spark.range(900).selectExpr("id", "cast(pmod(id * 7919, 900) as double) / 3 as x")
    found = sorted(r.x * 3 for r in importance.largest(rows, "x", k).collect())
    assert np.allclose(found, range(900 - min(k, 900), 900))


def test_language_spans(spark):
    english = "the house and the tree of that town with this old wall"
    german = "das Haus und der Baum in dieser Stadt mit einer alten Mauer"
    greek = "το σπίτι και το δέντρο της πόλης"
    frame = docs(spark, [english, german, greek]).selectExpr("text", "array('en', 'de', 'el')[doc_id] as lang")
    model = language.fit(frame)
    mixed = f"{english}. {german}."
    found = language.predict(docs(spark, [mixed, greek, None, "", "12 + 7 = 19", "…"]), model).orderBy("doc_id").collect()
    assert [s.lang for s in found[0].spans] == ["en", "de"]
    cut = found[0].spans[1].start
    assert mixed[cut:].strip() == f"{german}." and found[0].spans[1].end == len(mixed)
    assert [r.lang_pred for r in found[1:]] == ["el", "und", "und", "und", "und"]
    assert found[1].score == 1 and found[2].score == 0
    assert {r.lang_pred for r in language.languages(docs(spark, [english, None])).collect()} == {"und"}


def test_mixture_meets_its_limits(spark):
    rows = [(i, "word " * 9 + "end", None, "big" if i % 10 else ("small" if i % 20 else None), 1) for i in range(2000)]
    frame = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("lang", "key")
    mixed = mixing.mix(frame, most_epochs=2.0)
    assert mixed.columns == [*frame.columns, "pass", "block", "place"]
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert 195 <= counts["small"] <= 200 and 195 <= counts[None] <= 200 and abs(sum(counts.values()) - 2000) <= 10
    assert mixed.groupBy("doc_id", "pass").count().filter("count > 1").count() == 0
    assert mixing.mix(frame.limit(0)).count() == 0
    clashing = frame.withColumnRenamed("n_chars", "pass")
    assert mixing.mix(clashing).columns == [*clashing.columns, "block", "place"]


def test_licences(spark):
    text = "Some words here.\nLicensed under the Apache License, Version 2.0.\nHer driving licence was renewed.\r\nReleased under the MIT License. Enjoy."
    found = licenses.scan(docs(spark, [text, None, "", "plain"])).orderBy("paragraph").collect()
    assert [(r.doc_id, r.paragraph, r.family) for r in found] == [(0, 1, "apache-2.0"), (0, 2, "unknown"), (0, 3, "mit")]
    assert all(re.search(licenses.MENTIONS, text) for _, text in licenses.notices()[: -len(licenses.OTHER)])


def test_licences_named_without_the_word(spark):
    texts = ["CC BY 4.0", "GPL-3.0-or-later", "Text available under CC BY-SA 4.0.", "The shop opens at nine or later."]
    found = licenses.scan(docs(spark, texts)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.family) for r in found] == [(0, "cc-by"), (1, "gpl"), (2, "cc-by-sa")]


def test_wrapped_licences(spark):
    mozilla = "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/."
    lesser = "# This library is free software; you can redistribute it and/or\n# modify it under the terms of the GNU Lesser General Public\n# License as published by the Free Software Foundation; either\n# version 2.1 of the License, or (at your option) any later version."
    texts = [mozilla, f"def first():\n    return 1\n{lesser}\ndef second():\n    return 2", f"A title\n\n{mozilla}\n\n{lesser}", "This Source Code Form is subject\n\nto the terms\n\nof the house"]
    found = licenses.scan(docs(spark, texts)).filter("family <> 'unknown'").orderBy("doc_id", "paragraph").collect()
    assert [(r.doc_id, r.paragraph, r.family) for r in found] == [(0, 0, "mpl-2.0"), (1, 2, "lgpl"), (2, 2, "mpl-2.0"), (2, 6, "lgpl")]
    assert licenses.scan(docs(spark, texts).limit(0)).count() == 0


def test_many_and_rare_languages_are_learned(spark, monkeypatch):
    """Made-up languages, each with a word of its own; most rows are in the first one."""
    monkeypatch.setattr(language, "TRAINING_DOCUMENTS", 20)
    words = ["".join(chr(97 + (i * k + k * k) % 26) for k in range(3, 12)) for i in range(26)] + [chr(0x4E00 + 7 * i) * 4 for i in range(124)]
    rows = [(i, " ".join([words[i % 150 if i < 1200 else 0]] * 6), f"l{i % 150 if i < 1200 else 0:03}") for i in range(4000)]
    found = language.languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert len({r.lang_pred for r in found}) == 150
    assert sum(r.lang_pred == rows[r.doc_id][2] for r in found) > 3950
