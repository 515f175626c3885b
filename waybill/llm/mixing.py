"""Mix sources by temperature: choose weights from their shares, then draw a token budget in block permutations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.common import stored

MOST_EPOCHS = 1.25
BLOCK_DOCUMENTS = 10_000


def _tokens(text: str) -> F.Column:
    """Words of a text, the measure of size for the mixture; at least one, so that empty texts count too."""
    return F.length(text) - F.length(F.translate(text, " \n\t", "")) + 1


def exponent(totals: DataFrame, budget: float, most_epochs: float | None = None, entropy: float | None = None) -> float:
    """The smallest exponent in 0..1 that meets the limits, for sources of ``tokens`` each.

    A source's weight is its share of all tokens to the power of the exponent:
    1 keeps the shares, 0 makes all sources equal.  ``most_epochs`` limits how
    often any source repeats within ``budget``; ``entropy`` limits the entropy
    of the weights in nats.  Both grow as the exponent falls, so their limit is
    found by bisection, 32 parts at a time.  A limit that even 1 breaks gives 1.
    """
    low, high = 0.0, 1.0
    all_tokens = F.lit(totals.agg(F.sum("tokens")).first()[0] or 1)
    for _ in range(4):
        steps = F.explode(F.array(*(F.lit(low + (high - low) * i / 32) for i in range(33)))).alias("x")
        powers = totals.select("tokens", (F.col("tokens") / all_tokens).alias("share"), steps).withColumn("power", F.pow("share", "x"))
        size = F.sum("power")
        tried = powers.groupBy("x").agg(
            (F.max(F.col("power") / F.col("tokens")) * budget / size).alias("epochs"),
            (F.log(size) - F.col("x") * F.sum(F.col("power") * F.log("share")) / size).alias("entropy"),
        )
        fits = [x for x, e, h in tried.collect() if (most_epochs is None or e <= most_epochs + 1e-9) and (entropy is None or h <= entropy + 1e-9)]
        best = min(fits, default=1.0)
        low, high = max(low, best - (high - low) / 32), best
        if low >= high:
            break
    return high


def mix(docs: DataFrame, budget: int | None = None, most_epochs: float | None = MOST_EPOCHS, entropy: float | None = None, seed: int = 5) -> DataFrame:
    """Rows of ``docs`` drawn so that each ``source`` fills its weight of ``budget`` tokens (by default all there are).

    A source that needs more than it has is repeated: whole passes over it, then
    part of one.  Each pass is a new random permutation of the source, dealt
    into blocks of about ten thousand documents; the part is its first whole
    blocks and the beginning of the next, up to the budget.  Added columns:
    ``pass``, ``block`` and ``place``, which order a source's rows; a column
    of ``docs`` with one of these names stays instead.  Rows
    without a source form a source of their own, null texts count as one token,
    and equal rows are drawn together.
    """
    # The row travels as one column, so that its own columns can have any names.
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    size = F.coalesce(_tokens("text"), F.lit(1)).cast("long")
    sized = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), key.alias("of"), size.alias("size"))
    totals = stored(sized.groupBy(F.col("of").alias("key")).agg(F.sum("size").alias("tokens"), F.count("*").alias("n")), "sources")
    all_tokens = totals.agg(F.sum("tokens")).first()[0] or 1
    budget = budget or all_tokens
    power = exponent(totals, budget, most_epochs, entropy)
    weights = totals.withColumn("weight", F.pow(F.col("tokens") / F.lit(all_tokens), F.lit(power)))
    all_weights = weights.agg(F.sum("weight")).first()[0] or 1.0
    epochs = F.col("weight") / F.lit(all_weights) * F.lit(float(budget)) / F.col("tokens")
    plan = weights.select(
        "key",
        F.floor(epochs + 1e-9).cast("int").alias("whole"),
        (F.greatest(epochs - F.floor(epochs + 1e-9), F.lit(0.0)) * F.col("tokens")).alias("part"),
        F.ceil(F.col("n") / BLOCK_DOCUMENTS).alias("blocks"),
    )

    def dealt(rows: DataFrame, passes: F.Column) -> DataFrame:
        rows = rows.withColumn("pass", passes)
        order = F.xxhash64("row.doc_id", "row.text", "pass", F.lit(seed))
        return rows.withColumn("block", F.pmod(order, F.col("blocks"))).withColumn("place", F.xxhash64(order))

    # The last pass of each source: which block the budget ends in, and where in that block.
    last = stored(dealt(sized.join(plan, F.col("of") == F.col("key")).filter("part > 0"), F.col("whole")).select("key", "block", "place", "part", "size"), "last-pass")
    by_block = last.groupBy("key", "block", "part").agg(F.sum("size").alias("size"))
    running = by_block.selectExpr("key", "block", "part - sum(size) over (partition by key order by block) + size as room", "size")
    cut = running.filter("room > 0 and room < size").select("key", "block", "room")
    places = last.join(cut, ["key", "block"]).selectExpr("key", "block", "place", "room - sum(size) over (partition by key, block order by place range unbounded preceding) as room_left")
    ends = places.filter("room_left >= 0").groupBy("key", "block").agg(F.max("place").alias("end"))
    cut = cut.join(ends, ["key", "block"], "left").select("key", F.col("block").alias("end_block"), F.coalesce("end", F.lit(-(1 << 63))).alias("end_place"))
    plan = stored(plan.join(cut, "key", "left"), "mixture")

    own = {c.lower() for c in docs.columns}
    added = [c for c in ("pass", "block", "place") if c not in own]
    passes = F.explode(F.sequence(F.lit(0), F.when(F.col("part") > 0, F.col("whole")).otherwise(F.greatest(F.col("whole") - 1, F.lit(0)))))
    rows = dealt(sized.join(plan, F.col("of") == F.col("key")), passes)
    begun = F.col("end_block").isNull() | (F.col("block") < F.col("end_block")) | ((F.col("block") == F.col("end_block")) & (F.col("place") <= F.col("end_place")))
    return rows.filter((F.col("pass") < F.col("whole")) | ((F.col("part") > 0) & begun)).select("row.*", *added)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents of the mixture in training order within each source: which pass, block and place each row has."""
    return mix(spark.read.parquet(f"{root}/documents.parquet")).select("doc_id", "source", "pass", "block", "place")

