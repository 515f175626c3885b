"""Turn raw documents into packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.llm import importance, jaccard_join, mixing, packing, personal_data
from waybill.llm.common import stored


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that do not resemble text labelled as good."""
    return importance.good_documents(docs, spark.read.parquet(f"{root}/labels.parquet"))


def keep_distinct(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave one document of each group of near copies."""
    return jaccard_join.distinct_documents(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.mask(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Draw documents so that no source dominates; some may repeat."""
    return mixing.mix(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_distinct),
    ("personal data", mask_personal_data),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``; each stage's result is stored before the next one reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), f"pipeline-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, root)
