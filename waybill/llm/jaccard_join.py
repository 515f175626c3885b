"""Exact self-join of documents on the Jaccard similarity of their word shingles.

The join works in the metric space of shingle sets under the Jaccard distance.

1. Equal sets are joined first, by their fingerprint; one document stands for them.
2. Every other set is dealt into Voronoi cells.  A layer of cells ranks all
   shingles in random order as pivots, and a set belongs to its first pivot;
   two sets fall into different cells with a probability equal to their
   distance.  Four such layers crossed make a region, and each document is
   replicated to 56 regions: sets within the distance limit miss each other in
   all of them with a probability below one in a billion, and documents that
   merely share a passage rarely meet.
3. A region has a central document.  Members within the limit of it are one
   group and need no comparison among themselves.  For the rest, the triangle
   inequality says which members can be near: those whose distance to the
   centre differs by no more than the limit.  Only these windows are compared.
   Regions that are still large are split once more where that saves work, and
   compared in blocks of members against blocks.

Every reported link is verified on the whole sets.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.common import components, stored
from waybill.llm.words import mix, shingle_sets

SHINGLE_WORDS = 5
SIMILARITY = 75  # per cent
LAYERS, CROSSED = 56, 4
REGION_ROWS = 2000
#: Two sets agree in each of their 224 cells with a chance equal to their
#: similarity.  Pairs that agree in fewer than this are below the limit, but
#: for a chance of one in ten million.
LEAST_CELLS = 133
#: Rows of the bit map that picks documents before their texts are shuffled, 64 bits each.
MAP_ROWS = 1 << 19
_MEMBER = ["region", "layer", "second", "block", "id", "component", "far", "cells"]
_FACTORS = (mix(np.arange(1, LAYERS * CROSSED + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (mix(np.arange(1, LAYERS * CROSSED + 1, dtype=np.uint64) << np.uint64(20)) >> np.uint64(32)).astype(np.uint32)


def _cells(shingles: np.ndarray) -> bytes:
    """The first pivot of a set in each ranking, as 16 bits each."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    first = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 512):
        np.minimum(first, (low[i : i + 512, None] * _FACTORS + _SHIFTS).min(axis=0), out=first)
    return (first ^ (first >> np.uint32(16))).astype("<u2").tobytes()


def _describe(batches):
    for batch in batches:
        sizes, prints, cells = [], [], []
        for s in shingle_sets(batch["text"].cast(pa.binary()).to_pylist(), SHINGLE_WORDS):
            sizes.append(len(s))
            prints.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
            cells.append(_cells(s) if len(s) else b"")
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(cells, pa.binary())], ["doc_id", "n_shingles", "print", "cells"])


def _measure(batches):
    """Shared and united shingles of each pair of texts; a text is cut into shingles once a batch."""
    for batch in batches:
        sides = [(batch[i].to_pylist(), batch[t].cast(pa.binary())) for i, t in (("a", "text_a"), ("b", "text_b"))]
        place = {}
        for ids, texts in sides:
            for k, i in enumerate(ids):
                place.setdefault(i, (texts, k))
        sets = dict(zip(place, shingle_sets([texts[k].as_py() for texts, k in place.values()], SHINGLE_WORDS)))
        common = [len(np.intersect1d(sets[a], sets[b], assume_unique=True)) for a, b in zip(sides[0][0], sides[1][0])]
        union = [len(sets[a]) + len(sets[b]) - c for a, b, c in zip(sides[0][0], sides[1][0], common)]
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(common, pa.int64()), pa.array(union, pa.int64())], ["a", "b", "common", "total"])


def _marked(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` with a column ``marked``: true for every ``doc_id`` of ``wanted`` and for few others.

    An id's hash value is one bit of a map.  However many ids it holds, the map
    has at most ``MAP_ROWS`` rows, so it can be broadcast; with very many ids it
    only marks more of the other rows.
    """
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(64 * MAP_ROWS))
    bit = "shiftleft(1L, cast(map_place % 64 as int))"
    bits = wanted.withColumn("map_place", place).groupBy(F.expr("map_place div 64").alias("map_row")).agg(F.expr(f"bit_or({bit})").alias("map_bits"))
    placed = docs.withColumn("map_place", place).withColumn("map_row", F.expr("map_place div 64"))
    marked = F.coalesce(F.expr(f"(map_bits & {bit}) <> 0"), F.lit(False))
    return placed.join(F.broadcast(bits), "map_row", "left").withColumn("marked", marked).drop("map_row", "map_place", "map_bits")


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """One text of each wanted ``doc_id``; other texts are hardly shuffled."""
    wanted = stored(wanted.distinct(), "join-wanted")
    some = _marked(docs, wanted).filter("marked").drop("marked")
    return stored(some.join(wanted, "doc_id", "left_semi").groupBy("doc_id").agg(F.min("text").alias("text")), "join-texts")


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` with their exact distance ``far`` and whether they are ``linked``."""
    texts = _texts(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    rows = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")
    out = rows.mapInArrow(_measure, "a long, b long, common long, total long")
    return stored(out.select("a", "b", (1 - F.col("common") / F.col("total")).alias("far"), (100 * F.col("common") >= SIMILARITY * F.col("total")).alias("linked")), "join-links")


def _window_pairs(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs of a region that may link: in different groups so far, near enough in distance to the centre, and alike in their cells.

    ``rows`` are in order of distance.  A pair that shares several regions is
    returned for the one of its first layer only, and below a region that was
    split for its second layer.  If the rows are of two blocks, only pairs
    across them are returned.
    """
    far, group = rows["far"].to_numpy(), rows["component"].to_numpy()
    cells, block = np.frombuffer(b"".join(rows["cells"]), "<u2").reshape(len(rows), -1), rows["block"].to_numpy()
    layer, second, whole = rows["layer"].iloc[0], rows["second"].iloc[0], (block == block[0]).all()
    last = np.searchsorted(far, far + (1 - SIMILARITY / 100) + 1e-9, side="right")
    found = []
    for i in range(len(rows) - 1):
        near = slice(i + 1, last[i])
        same = cells[near] == cells[i]
        hit = np.flatnonzero((group[near] != group[i]) & (whole | (block[near] != block[i])) & (same.sum(axis=1) >= LEAST_CELLS))
        shared = same[hit].reshape(len(hit), LAYERS, CROSSED).all(axis=2)
        here = shared.argmax(axis=1) == layer
        if second >= 0:
            shared[:, layer] = False
            here &= shared.argmax(axis=1) == second
        hit = hit[here] + i + 1
        found.append(np.c_[np.full(len(hit), i), hit])
    return tuple(np.concatenate(found or [np.empty((0, 2), np.int64)]).T)


def _with_partners(rows: pd.DataFrame) -> pd.DataFrame:
    """The members of a region that may link with another one."""
    rows = rows.sort_values("far", ignore_index=True)
    return rows.loc[np.unique(np.concatenate(_window_pairs(rows))), _MEMBER]


def _window_links(rows: pd.DataFrame) -> pd.DataFrame:
    """The links of a region, measured on the whole sets."""
    rows = rows.sort_values("far", ignore_index=True)
    sets = [*shingle_sets([t.encode() for t in rows["text"]], SHINGLE_WORDS)]
    found = []
    for i, j in zip(*_window_pairs(rows)):
        common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
        if 100 * common >= SIMILARITY * (len(sets[i]) + len(sets[j]) - common):
            found.append((rows["id"][i], rows["id"][j]))
    return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)


def _subregions(rows: DataFrame, name: str, seed) -> DataFrame:
    """Replicate rows to one region a layer, below the region ``seed`` that they share already."""
    layers = F.expr(f"transform(sequence(0, {LAYERS - 1}), i -> xxhash64({seed}, i, substring(cells, i * {2 * CROSSED} + 1, {2 * CROSSED})))")
    return rows.select("*", F.posexplode(layers).alias("next_layer", name))


def _dealt(members: DataFrame) -> DataFrame:
    """Deal the ``members`` of each region into parts of about ``REGION_ROWS`` at most; any two that may link meet in one.

    A pair is looked for in the region of its first common layer, so a large
    region can be split by the later layers.  Pairs within the limit have no
    second common layer with a chance below two in a hundred million.  A region
    is split if that leaves less than half of its pairs to compare; members that
    are much alike would only meet more often.  What is still large is cut into
    blocks, and every two blocks make a part.
    """
    size = [F.count("*").alias("n"), F.min("component").alias("x"), F.max("component").alias("y")]
    sizes = stored(members.groupBy("region").agg(*size).filter("x <> y").select("region", "n"), "join-sizes")
    sized = members.withColumn("second", F.lit(-1)).join(sizes, "region")
    small = sized.filter(F.col("n") <= REGION_ROWS).withColumn("block", F.lit(0).cast("long")).select(_MEMBER)
    if sizes.filter(F.col("n") > REGION_ROWS).isEmpty():
        return small
    large = stored(sized.filter(F.col("n") > REGION_ROWS), "join-large")
    parts = _subregions(large.drop("n", "second"), "part", "region").filter("next_layer > layer").withColumnRenamed("next_layer", "second")
    part_sizes = stored(parts.groupBy("region", "part").agg(*size).filter("x <> y").select("region", "part", "n"), "join-sizes")
    pairs = part_sizes.groupBy("region").agg(F.sum(F.col("n").cast("double") * F.col("n")).alias("pairs"))
    split = sizes.filter(F.col("n") > REGION_ROWS).join(pairs, "region", "left").filter("coalesce(pairs, 0) < 0.5 * n * n").select("region")
    split = stored(split, "join-split")
    divided = parts.join(split, "region", "left_semi").join(part_sizes, ["region", "part"]).drop("region").withColumnRenamed("part", "region")
    rest = large.join(split, "region", "left_anti").unionByName(divided)
    blocks = F.when(F.col("n") > REGION_ROWS, F.ceil(2 * F.col("n") / REGION_ROWS)).otherwise(F.lit(1).cast("long"))
    rest = rest.withColumn("blocks", blocks).withColumn("block", F.expr("pmod(xxhash64(id), blocks)")).withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    return small.union(rest.withColumn("region", F.xxhash64("region", F.least("block", "other"), F.greatest("block", "other"))).select(_MEMBER))


def groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id``: one row per row of ``docs (doc_id, text)``.

    Documents whose shingle sets have a Jaccard similarity of at least 0.75
    link; ``component_id`` is the smallest ``doc_id`` reachable by links.  Null
    and empty texts have no shingles and link with nothing; texts under five
    words are one shingle.  Rows without ``doc_id`` link with nothing and get no
    component.  Rows that repeat a ``doc_id`` count as one document.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    described = stored(docs.mapInArrow(_describe, "doc_id long, n_shingles long, print binary, cells binary"), "join-sets")
    sets = described.filter("n_shingles > 0 and doc_id is not null").groupBy("print").agg(F.min(F.struct("doc_id", "cells")).alias("s"))
    sets = stored(sets.select("print", F.col("s.doc_id").alias("id"), "s.cells"), "join-distinct")

    members = _subregions(sets.select("id", "cells"), "region", "0L").select("region", "id", F.col("next_layer").alias("layer"))
    centres = members.groupBy("region").agg(F.min("id").alias("centre"), F.count("*").alias("n")).filter("n > 1").drop("n")
    members = stored(members.join(centres, "region"), "join-regions")
    from_centre = _verified(stored(members.filter("id <> centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct(), "join-centres"), docs)
    links = from_centre.filter("linked").select("a", "b")
    found = components(links).withColumnRenamed("node", "id")

    # Members outside the centre's group, and those of the group within the triangle window of one of them.
    inside = members.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    inside = inside.join(from_centre.select(F.col("a").alias("centre"), F.col("b").alias("id"), "far"), ["centre", "id"], "left").withColumn("far", F.coalesce("far", F.lit(0.0)))
    home = F.max(F.when(F.col("id") == F.col("centre"), F.col("component")))
    open_ = inside.groupBy("region").agg(home.alias("home"), F.min("component").alias("x"), F.max("component").alias("y")).filter("x <> y").select("region", "home")
    inside = stored(inside.join(open_, "region"), "join-open")
    nearest = inside.filter("component <> home").groupBy("region").agg(F.min("far").alias("nearest"))
    left = inside.join(nearest, "region").filter(f"component <> home or far >= nearest - {1 - SIMILARITY / 100} - 1e-9")
    left = left.select("region", "layer", "id", "component", "far").join(sets.select("id", "cells"), "id")
    near = _dealt(stored(left, "join-windows")).groupBy("region").applyInPandas(_with_partners, "region long, layer int, second int, block long, id long, component long, far double, cells binary")
    open_members = stored(near, "join-partners")
    texts = _texts(docs, open_members.select(F.col("id").alias("doc_id"))).withColumnRenamed("doc_id", "id")
    more = stored(open_members.join(texts, "id").groupBy("region").applyInPandas(_window_links, "a long, b long"), "join-links")
    found = components(links.union(more)).withColumnRenamed("node", "id")

    named = sets.select("print", "id").join(found, "id", "left").select("print", F.coalesce("component", "id").alias("component"))
    single = F.when(F.col("n_shingles") > 0, F.col("print"))
    out = described.select("doc_id", "n_shingles", single.alias("print")).join(named, "print", "left")
    return out.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one document left of each group of near copies: the one with the smallest ``doc_id``.

    Rows without ``doc_id`` stay.  Only rows that the bit map of the copies
    marks are joined with their list; the others pass without a shuffle.
    """
    copies = stored(groups(docs).filter("doc_id <> component_id").select("doc_id").distinct(), "copies")
    names = [f"c{i}" for i in range(len(docs.columns))]
    at = names[[c.lower() for c in docs.columns].index("doc_id")]
    rows = _marked(docs.toDF(*names).withColumn("doc_id", F.col(at)), copies)
    kept = rows.filter("not marked").union(rows.filter("marked").join(copies, "doc_id", "left_anti").select(*rows.columns))
    return kept.select(*names).toDF(*docs.columns)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return groups(spark.read.parquet(f"{root}/documents.parquet"))
