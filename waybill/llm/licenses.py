"""Find licence notices in documents: a trained paragraph classifier, confirmed by templates."""

from __future__ import annotations

import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNKNOWN = "unknown"
FEATURES = 1 << 11
#: The share of a template's word pairs that a paragraph must hold.
OVERLAP = 0.5
#: A notice can go on in the lines after the one where it begins: so many of them, and so many characters (the longest template has 140).
MORE_LINES, MORE_TEXT = 3, 200
#: Lines with any of these words are reported even if they state no known licence.
MENTIONS = r"(?i)licen[cs]|copyright|public domain|warrant|permission|redistribut|creative commons|spdx"

#: Usual notices of each family; a blank line separates notices.
TEMPLATES = {
    "apache-2.0": """
Licensed under the Apache License, Version 2.0

SPDX-License-Identifier: Apache-2.0

You may not use this file except in compliance with the Apache License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
    "mit": """
Released under the MIT License

Licensed under the MIT license

SPDX-License-Identifier: MIT

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files""",
    "gpl": """
This work is licensed under the GNU General Public License, version 3

SPDX-License-Identifier: GPL-3.0-or-later

This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License""",
    "lgpl": """
Licensed under the GNU Lesser General Public License

SPDX-License-Identifier: LGPL-2.1-only

This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License""",
    "bsd": """
Licensed under the BSD 3-Clause License

SPDX-License-Identifier: BSD-3-Clause

Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met""",
    "mpl-2.0": """
Licensed under the Mozilla Public License, version 2.0

This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0""",
    "cc-by": """
Licensed under CC BY 4.0

This work is licensed under a Creative Commons Attribution 4.0 International License""",
    "cc-by-sa": """
Licensed under CC BY-SA 4.0

This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License""",
    "cc-by-nc": """
Licensed under CC BY-NC 4.0

This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License""",
    "cc0": """
Licensed under CC0 1.0, dedicated to the public domain

To the extent possible under law, the author has waived all copyright and related rights to this work""",
}
#: Paragraphs that mention licences or rights without stating a known licence.
OTHER = (
    "All rights reserved",
    "Copyright 2020 by the authors, all rights reserved",
    "This product is licensed under a commercial agreement with the vendor",
    "She renewed her driving licence at the office last week",
    "The city issued a license to sell food in the park",
    "No part of this book may be copied without permission of the publisher",
    "The warranty covers repairs for two years from the day of purchase",
    "The restaurant lost its licence after an inspection",
    "Users must accept the license before they install the program",
    "He asked for permission to leave the room early",
    "The fishing license costs ten dollars for each person and year",
    "Copyright law protects songs, pictures and films",
    "Use of this site is subject to the terms of service",
    "The library lends books to any person free of charge",
    "This version of the report is for the public",
    "Licensed dealers only, see the list at the counter",
)
#: Sentences set before and after the texts above, since notices stand among others.
AROUND = ("{}", "{}.", "See the file for details. {}.", "{}. The authors thank all readers for their help.", "{} and the notes in the appendix of this work")


def notices() -> list[tuple[str, str]]:
    """``(family, text)`` of every template and of the paragraphs without a known licence."""
    known = [(family, text.strip()) for family, texts in TEMPLATES.items() for text in texts.split("\n\n")]
    return known + [(UNKNOWN, text) for text in OTHER]


def candidates() -> str:
    """A pattern found in every lower-case text that mentions a licence or can match a template.

    It holds the longest word pairs of each template, just more than half of
    them, so a paragraph with half of a template's pairs has one of these.
    """
    chosen = set()
    for family, text in notices():
        if family != UNKNOWN:
            words = re.findall(r"[^\W_]+", text.lower())
            pairs = sorted({*zip(words, words[1:])}, key=lambda pair: (-len("".join(pair)), pair))
            chosen.update(pairs[: len(pairs) // 2 + 1])
    return rf"{MENTIONS.removeprefix('(?i)')}|\b(?:{'|'.join(rf'{a}[\W_]+{b}' for a, b in sorted(chosen))})"


def _grams() -> list:
    return [
        RegexTokenizer(inputCol="paragraph_text", outputCol="paragraph_words", pattern=r"[^\p{L}\p{N}]+"),
        NGram(n=2, inputCol="paragraph_words", outputCol="paragraph_pairs"),
    ]


def train(spark: SparkSession) -> tuple[PipelineModel, float]:
    """The classifier, and the chance from which a family counts as known.

    Sparse counts of words and word pairs feed a multinomial logistic
    regression.  Every text is used in several surroundings; one of them is
    held out, and the chance is set between the held-out notices and the
    held-out paragraphs without a known licence.
    """
    rows = spark.createDataFrame([(family, around.format(text), i == 2) for family, text in notices() for i, around in enumerate(AROUND)], "family string, paragraph_text string, held boolean")
    stages = [
        StringIndexer(inputCol="family", outputCol="family_number", handleInvalid="keep", stringOrderType="alphabetAsc"),
        *_grams(),
        HashingTF(inputCol="paragraph_words", outputCol="word_counts", numFeatures=FEATURES, binary=True),
        HashingTF(inputCol="paragraph_pairs", outputCol="pair_counts", numFeatures=FEATURES, binary=True),
        VectorAssembler(inputCols=["word_counts", "pair_counts"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="family_number", regParam=0.002, maxIter=40, probabilityCol="chances"),
    ]
    model = Pipeline(stages=stages).fit(rows.filter("not held").coalesce(1))
    held = _chosen(model, model.transform(rows.filter("held"))).groupBy((F.col("family") == UNKNOWN).alias("other"))
    by = {other: (low, high) for other, low, high in held.agg(F.percentile("chance", F.lit(0.05)), F.max("chance")).collect()}
    return model, min(by[False][0], (by[False][0] + by[True][1]) / 2)


def _chosen(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``guess``, the likeliest known family, and its ``chance``."""
    names = model.stages[0].labels
    chances = vector_to_array("chances")
    pairs = F.array(*(F.struct(chances[i].alias("chance"), F.lit(name).alias("guess")) for i, name in enumerate(names) if name != UNKNOWN))
    return rows.withColumn("top", F.array_max(pairs)).withColumns({"guess": F.col("top.guess"), "chance": F.col("top.chance")}).drop("top")


def _template_pairs(spark: SparkSession) -> Column:
    """A map from family to the word pairs of each of its templates."""
    rows = spark.createDataFrame([(f, t) for f, t in notices() if f != UNKNOWN], "family string, paragraph_text string")
    found: dict[str, list] = {}
    for row in Pipeline(stages=_grams()).fit(rows).transform(rows).collect():
        found.setdefault(row["family"], []).append(row["paragraph_pairs"])
    return F.create_map(*(x for f, lists in found.items() for x in (F.lit(f), F.array(*(F.array(*map(F.lit, pairs)) for pairs in lists)))))


def _passages(lines: Column) -> Column:
    """Every line twice: by itself, and with the lines after it up to the next blank one, if there are any."""

    def passage(line: Column, i: Column) -> Column:
        block = F.split_part(F.array_join(F.slice(lines, i + 1, MORE_LINES + 1), "\n"), F.lit("\n\n"), F.lit(1))
        return F.struct(i.alias("paragraph"), line.alias("line"), F.substring(block, F.lit(1), F.length(line) + MORE_TEXT).alias("block"))

    return F.transform(lines, passage)


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id, paragraph, family, chance, overlap, text``: every line of ``docs`` that begins a known licence notice or mentions a licence or rights.

    ``paragraph`` counts lines from 0.  ``family`` is the predicted licence
    if its ``chance`` is high enough and the text holds at least half of
    the word pairs of one of the family's templates (``overlap``); else it is
    ``unknown``.  A notice wrapped over several lines is reported once, at the line
    where it begins, with the lines after it in ``text``; lines of the same family
    within the next three count as part of it, unless one of them alone holds as many
    of a template's word pairs.  Null and empty texts have no lines; repeated rows give
    repeated results.
    """
    spark = docs.sparkSession
    model, least = train(spark)
    pattern = F.lit(candidates())
    near = F.filter(_passages(F.split("text", r"\r?\n|\r")), lambda p: F.rlike(F.lower(p["block"]), pattern))
    rows = docs.select("doc_id", "text").filter(F.rlike(F.lower("text"), pattern))
    rows = rows.select("doc_id", F.xxhash64("text").alias("document"), F.explode(near).alias("p"))
    texts = F.array_distinct(F.array("p.line", "p.block"))
    rows = rows.select("doc_id", "document", "p.paragraph", F.posexplode(texts).alias("wrapped", "paragraph_text"), F.lit(UNKNOWN).alias("family"))
    guessed = _chosen(model, model.transform(rows))
    shared = F.transform(F.element_at(_template_pairs(spark), F.col("guess")), lambda t: F.size(F.array_intersect(t, "paragraph_pairs")) / F.size(F.array_distinct(t)))
    guessed = guessed.withColumn("overlap", F.array_max(shared))
    known = (F.col("chance") >= least) & (F.col("overlap") >= OVERLAP)
    guessed = guessed.select("doc_id", "document", "paragraph", (F.col("wrapped") == 1).alias("wrapped"), "guess", "chance", "overlap", F.col("paragraph_text").alias("text"), known.alias("known"))
    guessed = guessed.filter(F.col("known") | (~F.col("wrapped") & F.rlike("text", F.lit(MENTIONS))))

    # A wrapped notice begins at the line from which most of it can be read, the last such line.
    place = Window.partitionBy("doc_id", "document").orderBy("paragraph")
    family = Window.partitionBy("doc_id", "document", "guess").orderBy("paragraph")
    most = F.max(F.when(F.col("known") & F.col("wrapped"), F.col("overlap")))
    begins = F.coalesce(most.over(family.rangeBetween(-1, -1)) <= F.col("overlap"), F.lit(True)) & F.coalesce(most.over(family.rangeBetween(1, 1)) < F.col("overlap"), F.lit(True))
    alone = F.max(F.when(F.col("known") & ~F.col("wrapped"), F.col("overlap"))).over(family.rangeBetween(0, MORE_LINES))
    found = guessed.repartition("doc_id", "document").withColumn("whole", begins & (F.coalesce(alone, F.lit(0.0)) < F.col("overlap"))).filter(~F.col("wrapped") | F.col("whole"))
    inside = [F.max("wrapped").over(lines.rangeBetween(-MORE_LINES, 0)) for lines in (family, place)]
    found = found.withColumn("inside", F.when(F.col("known"), inside[0]).otherwise(inside[1])).filter(F.col("wrapped") | ~F.col("inside"))
    return found.select("doc_id", "paragraph", F.when(F.col("known"), F.col("guess")).otherwise(F.lit(UNKNOWN)).alias("family"), "chance", "overlap", "text")


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan(spark.read.parquet(f"{root}/documents.parquet"))
