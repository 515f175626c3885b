"""Near-duplicate vectors by sorted projection passes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.common import components, stored
from waybill.llm.nearest import finite
from waybill.operators.sequence import dense_number

COSINE = 0.98
PASSES = 8
BITS = 32
WINDOW = 512
#: Vectors on the same sides of at least so many planes make a run.
LEAST_PLANES = 8


def _orders(batches):
    """For each pass the sides of ``BITS`` random planes that a vector lies on, as one number."""
    planes: dict[int, np.ndarray] = {}
    for rows in batches:
        for size, part in rows.groupby("size"):
            if size not in planes:
                planes[size] = np.random.default_rng(11).standard_normal((size, PASSES * BITS))
            sides = (np.stack(part["embedding"].to_numpy()).astype(float) @ planes[size] > 0).reshape(len(part), PASSES, BITS)
            keys = sides @ (1 << np.arange(BITS, dtype=np.int64)[::-1])
            yield pd.DataFrame({"vec_id": part["vec_id"], "keys": list(keys)})


def _links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links of a window's own vectors with each other and with the window before, leaving out pairs that an earlier pass compared.

    For two windows further apart, which hold parts of one run, only links
    across them are returned.  Returns for each linked vector its number of
    links, copies included, and the smallest vector that it reaches by them.
    """
    rows = rows.sort_values("own", ascending=False, ignore_index=True)
    own, turn = int(rows["own"].sum()), int(rows["turn"].iloc[0])
    ids, kind = rows["vec_id"].to_numpy(), pd.factorize(rows["label"].astype(str) + "/" + rows["size"].astype(str))[0]
    x = np.zeros((len(rows), rows["size"].max()))
    for i, vector in enumerate(rows["embedding"]):
        x[i, : len(vector)] = vector
    x /= np.abs(x).max(axis=1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    windows, runs, copies = np.stack(rows["windows"].to_numpy()), np.stack(rows["runs"].to_numpy()), rows["copies"].to_numpy()
    a, b = np.nonzero(x[:own] @ x.T >= COSINE)
    new = (a < b) & (kind[a] == kind[b]) & ((b >= own) | (rows["at"].iloc[0] - rows["before"].iloc[0] == 1))
    a, b = a[new], b[new]
    new = ~((np.abs(windows[a, :turn] - windows[b, :turn]) <= 1) | (runs[a, :turn] == runs[b, :turn])).any(axis=1)
    a, b = a[new], b[new]
    least, before = ids.copy(), None
    while before is None or (least != before).any():
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, before[a])
    n = (np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))).astype(np.int64)
    return pd.DataFrame({"vec_id": ids, "n": n, "least": least})[n > 0]


def link(vectors: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors (vec_id, embedding, label)``.

    Vectors of equal label and length link when their cosine is at least 0.98.
    Equal vectors are joined first, and one stands for them.  Each pass orders
    these by which sides of random planes they lie on, so that similar ones come
    close, and compares each with its window of 512 and the window before.  Those
    on the same sides of the first planes are a run; a run over more windows is
    compared whole, each window with each.  Eight passes with different planes
    together find nearly all links; tests measure the recall.  Links are counted where they are found,
    once each, and only one link per vector and window is passed on, so a large
    group of copies costs no more rows than others.

    Vectors without label, and those that are null, empty, zero or hold null or
    non-finite components, link with nothing.  Rows that repeat a ``vec_id``
    count as one vector; without ``vec_id`` a row has no links and no component.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding", "label")
    able = finite(vectors).filter("label is not null and exists(embedding, x -> x <> 0)").dropDuplicates(["vec_id"])
    same = ["label", "size", "print_a", "print_b"]
    prints = {f"print_{c}": F.xxhash64(F.lit(c), "embedding") for c in "ab"}
    able = stored(able.withColumns({"size": F.size("embedding"), **prints}), "vectors")
    copies = stored(able.groupBy(same).agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vector-copies")
    single = stored(able.select("vec_id", "size", "label", "embedding").join(copies.select("vec_id", "copies"), "vec_id"), "vectors")
    # So many planes that unrelated vectors make no run longer than a window.
    planes = min(BITS, max(LEAST_PLANES, (single.count() // WINDOW).bit_length()))
    keys = single.select("vec_id", "size", "embedding").mapInPandas(_orders, "vec_id long, keys array<long>")
    keys = keys.join(single.select("vec_id", "size", "label"), "vec_id").select("vec_id", "size", "label", F.posexplode("keys").alias("turn", "key"))
    placed = dense_number(keys, [F.col(c) for c in ("turn", "label", "size", "key", "vec_id")])
    placed = placed.withColumns({"w": F.floor(F.col("seq") / WINDOW), "run": F.shiftright("key", BITS - planes)})
    run = ["turn", "label", "size", "run"]
    long_runs = placed.groupBy(run).agg(F.min("w").alias("first"), F.max("w").alias("last")).filter("last - first > 1")
    placed = placed.join(long_runs, run, "left")
    windows = placed.groupBy("vec_id").agg(F.sort_array(F.collect_list(F.struct("turn", "w", "run", "first", "last"))).alias("placed"))
    rows = single.join(windows.select("vec_id", "placed", F.col("placed.w").alias("windows"), F.col("placed.run").alias("runs")), "vec_id")
    rows = rows.select("*", F.explode("placed").alias("p")).drop("placed").select("*", "p.*").drop("p", "run")
    beside = "array(named_struct('at', w, 'before', w - 1, 'own', true), named_struct('at', w + 1, 'before', w, 'own', false))"
    apart = "transform(filter(sequence(first, last), u -> abs(u - w) > 1), u -> named_struct('at', greatest(u, w), 'before', least(u, w), 'own', u < w))"
    rows = rows.withColumn("task", F.explode(F.expr(f"if(first is null, {beside}, concat({beside}, {apart}))"))).select("*", "task.*").drop("task", "w", "first", "last")
    found = stored(rows.groupBy("turn", "at", "before").applyInPandas(_links, "vec_id long, n long, least long"), "vector-links")
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("least").alias("b"))).toDF("vec_id", "component")
    known = copies.join(counts, "vec_id", "left").join(groups, "vec_id", "left")
    known = known.select(*same, (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "vec_id").alias("component"))
    known = able.select("vec_id", *same).join(known, same).select("vec_id", "n", "component")
    out = vectors.select("vec_id").join(known, "vec_id", "left")
    out = out.select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def linked_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return link(spark.read.parquet(f"{root}/embeddings.parquet"))
