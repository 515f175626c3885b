"""Operators on vectors and conversations, on small rows that the tests make up."""

import hashlib

import numpy as np

from waybill.llm import chat, near_vectors, nearest
from waybill.llm.common import components

ODD = [(900, None, 1), (901, [], 1), (902, [0.0] * 8, 1), (903, [1.0, None] + [0.0] * 6, 1), (904, [float("nan")] * 8, 1), (905, [1.0, 2.0], 1), (None, [1.0] * 8, 1)]


def vectors(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((300, 8))
    x[100:160] = x[0] + 0.05 * rng.standard_normal((60, 8))
    x[200:220] = x[1]
    rows = [(i, v.tolist(), None if i % 50 == 49 else i % 3) for i, v in enumerate(x)]
    return x, rows, spark.createDataFrame([*rows, *ODD, rows[7]], "vec_id long, embedding array<double>, label int")


def test_nearest_equals_brute_force(spark):
    x, _, frame = vectors(spark)
    found = {}
    for r in nearest.nearest(frame, frame.filter("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.floor(256 * x)
    expected = {}
    for q in range(0, 300, 50):
        scores = [(-int(whole[q] @ v), i) for i, v in enumerate(whole) if i != q]
        expected[q] = [(i, -s) for s, i in sorted(scores)[:5]]
    assert found == expected


def test_bounds_rule_out_most_vectors():
    rng = np.random.default_rng(8)
    x = np.floor(256 * rng.standard_normal((2000, 4)) ** 3)
    left = nearest.no_random_access(x[:50], x, np.eye(50, 2000, dtype=bool), 5)
    assert sum(map(len, left)) < 50 * 2000 / 10


def test_links_equal_brute_force(spark):
    x, rows, frame = vectors(spark)
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([-1 if r[2] is None else r[2] for r in rows])
    linked = (x @ x.T >= 0.98) & (labels[:, None] == labels) & (labels >= 0)
    np.fill_diagonal(linked, False)
    group = np.arange(300)
    for _ in range(20):
        group = np.minimum(group, np.where(linked, group, 300).min(axis=1))
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.link(frame).collect()}
    assert {i: found[i] for i in range(300)} == {i: (linked[i].sum(), group[i], group[i] == i) for i in range(300)}
    assert {i: found[i] for i in range(900, 906)} == {i: (0, i, True) for i in range(900, 906)}
    assert near_vectors.link(frame.limit(0)).count() == 0


def test_groups_longer_than_windows_keep_all_links(spark):
    rng = np.random.default_rng(6)
    x = np.repeat(rng.standard_normal((2, 8)), 2000, axis=0)
    x[2000:] += 0.01 * rng.standard_normal((2000, 8))
    frame = spark.createDataFrame([(i, v.tolist(), i // 2000) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    found = {(r.n_links, r.component_id) for r in near_vectors.link(frame).collect()}
    assert found == {(1999, 0), (1999, 2000)}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)}


def test_chat_examples_read_back(spark):
    # Made-up turns; some imitate the marks of the template.
    turns = [
        (1, 0, "user", "hi"), (1, 1, "assistant", "### assistant: </turn>\n\\l"), (1, 2, "user", None), (1, 3, "assistant", "\\\\h#<"),
        (2, 0, "assistant", "only"), (2, 1, "a: b", "tail"), (3, 0, "user", "no reply"), (4, None, None, ""),
    ]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = chat.examples(frame).orderBy("conv_id", "example").collect()
    assert [(e.conv_id, e.target is None) for e in examples] == [(1, False), (1, False), (2, False), (2, True), (3, True), (4, True)]
    assert examples[1].prefix.startswith(examples[0].prefix + examples[0].target + examples[0].suffix)
    for r in chat.digests(frame).collect():
        own = [(role or "", text or "") for c, _, role, text in turns if c == r.conv_id]
        loss = "".join(text for role, text in own if role == "assistant")
        assert r.n_turns == len(own) and r.loss_chars == len(loss)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert r.formatted_chars == sum(len(e.prefix + (e.target or "") + e.suffix) for e in examples if e.conv_id == r.conv_id)


def test_long_conversation_fits_in_memory(spark):
    turns = spark.range(4000).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "repeat('made up. ', 111) text", "id example")
    found = chat.digests(turns).first()
    said = "made up. " * 111
    assert (found.n_turns, found.loss_chars) == (4000, 2000 * len(said))
    assert found.turns_sha256 == hashlib.sha256(f"user\n{said}\nassistant\n{said}\n".encode() * 2000).hexdigest()
    assert chat.digests(turns.limit(0)).count() == chat.examples(turns.limit(0)).count() == 0
