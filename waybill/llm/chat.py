"""Format conversations for training: one example for each assistant reply, with all earlier turns before it.

A turn is written ``### role: text</turn>`` and a line feed.  Inside roles and
texts the characters ``\\``, ``#``, ``<`` and ``:`` (the last only in roles) are
written ``\\b``, ``\\h``, ``\\l`` and ``\\c``, so no text can imitate a mark, and
reading turns them back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, COLON, END = "### ", ": ", "</turn>\n"
ESCAPES = (("\\", "\\b"), ("#", "\\h"), ("<", "\\l"))
ROLE_ESCAPES = (*ESCAPES, (":", "\\c"))


def escape(text: Column, escapes=ESCAPES) -> Column:
    for plain, written in escapes:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column, escapes=ESCAPES) -> Column:
    for plain, written in reversed(escapes):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def _formatted(turns: DataFrame) -> DataFrame:
    """``examples`` with a column ``last`` that marks each conversation's last example.

    Turns are dealt out before their text is put together, so a row holds one
    conversation and one example of it, never all its examples.
    """
    said = F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    grouped = turns.select("conv_id", "turn", "role", "text").groupBy("conv_id").agg(said.alias("said"))
    last = F.size("said") - 1
    written = F.transform("said", lambda t, i: F.struct(i.alias("before"), (t.role == "assistant").alias("reply"), (i == last).alias("last"), F.concat(F.lit(TURN), escape(t.role, ROLE_ESCAPES), F.lit(COLON)).alias("head"), escape(t.text).alias("text")))
    grouped = grouped.select("conv_id", written.alias("turns"))
    whole = F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(END)))
    ends = F.filter("turns", lambda t: t["reply"] | t["last"])
    rows = grouped.select("conv_id", whole.alias("whole"), F.posexplode(ends).alias("example", "t"))
    prefix = F.concat(F.array_join(F.slice("whole", F.lit(1), F.col("t.before")), ""), F.when(F.col("t.reply"), F.col("t.head")).otherwise(F.element_at("whole", -1)))
    target, suffix = F.when(F.col("t.reply"), F.col("t.text")), F.when(F.col("t.reply"), END).otherwise("")
    return rows.select("conv_id", "example", prefix.alias("prefix"), target.alias("target"), suffix.alias("suffix"), F.col("t.last").alias("last"))


def examples(turns: DataFrame) -> DataFrame:
    """``conv_id, example, prefix, target, suffix``: one row for each training example, numbered from 0.

    The text of an example is the three put together.  Only ``target``, the
    reply of one assistant turn, is under the loss mask.  Turns after the last
    reply form one more example without a target, so that no turn is lost.
    Turns are ordered by number, then role and text, nulls first; null roles
    and texts are empty; repeated rows are repeated turns.  An empty table has no examples.
    """
    return _formatted(turns).drop("last")


def digests(turns: DataFrame) -> DataFrame:
    """What reading the formatted examples back gives for each conversation.

    ``turns_sha256`` covers role and text of every turn, each with a line feed
    after it, and ``loss_sha256`` all text under the loss mask.
    """
    target = F.coalesce("target", F.lit(""))
    text = F.when(F.col("last"), F.concat("prefix", target, "suffix"))
    size = (F.length("prefix") + F.length(target) + F.length("suffix")).cast("long")
    rows = _formatted(turns).select("conv_id", text.alias("text"), size.alias("size"), F.struct("example", unescape(target).alias("target")).alias("loss"))
    found = rows.groupBy("conv_id").agg(F.max("text").alias("text"), F.sum("size").alias("formatted_chars"), F.sort_array(F.collect_list("loss")).alias("loss"))
    parts = F.filter(F.split("text", END), lambda p: p != "")
    head = lambda p: F.substring_index(p, COLON, 1)
    read = lambda p: F.concat(unescape(F.substr(head(p), F.lit(len(TURN) + 1)), ROLE_ESCAPES), F.lit("\n"), unescape(F.substr(p, F.length(head(p)) + len(COLON) + 1)), F.lit("\n"))
    found = found.select("conv_id", parts.alias("parts"), F.array_join("loss.target", "").alias("loss"), "formatted_chars")
    return found.select(
        "conv_id",
        F.size("parts").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("parts", read), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
