"""Data-quality queries over the curated arrival tables, the raw logs and the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.feeds import LEDGER_STATUSES, PRODUCTS, SHIPMENT_STATUSES, SHIPMENT_TYPES, STATUS
from waybill.operators import arrival as A
from waybill.operators import ledger as LG
from waybill.operators import quality as Q
from waybill.plans.common import arrival_tables, ledger, raw


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of every required column of the curated arrival tables."""
    header, status, product = arrival_tables(spark, root)
    return Q.union_all(
        [
            Q.not_null(header, "shipment", A.HEADER_COLUMNS),
            Q.not_null(status, "shipment_status", A.STATUS_COLUMNS),
            Q.not_null(product, "shipment_product", A.PRODUCT_COLUMNS),
        ]
    )


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Key values occurring more than once in curated tables, raw logs and the ledger."""
    header, status, product = arrival_tables(spark, root)
    return Q.union_all(
        [
            Q.unique(header, "shipment", "shipment_uuid"),
            Q.unique(status, "shipment_status", "shipment_status_uuid"),
            Q.unique(product, "shipment_product", "shipment_product_uuid"),
            Q.unique(raw(spark, root, STATUS), "status_raw", "offset_id"),
            Q.unique(raw(spark, root, PRODUCTS), "products_raw", "offset_id"),
            Q.unique(ledger(spark, root), "run_history", "history_id"),
        ]
    )


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Children without parents: curated children without a header, ledger offsets unknown to raw."""
    header, status, product = arrival_tables(spark, root)
    jobs = LG.job_parts(ledger(spark, root)).filter(F.col("to_id_inclusive").isNotNull())
    offsets = raw(spark, root, STATUS).select(F.lit(STATUS.name).alias("feed"), "offset_id").unionByName(
        raw(spark, root, PRODUCTS).select(F.lit(PRODUCTS.name).alias("feed"), "offset_id")
    )
    unknown = jobs.join(offsets, (jobs.feed == offsets.feed) & (jobs.to_id_inclusive == offsets.offset_id), "left_anti")
    ledger_check = unknown.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit("run_history.to_id_inclusive").alias("child"), F.lit("raw.offset_id").alias("parent"), "failures"
    )
    return Q.union_all(
        [
            Q.relationship(status, "shipment_uuid", header, "shipment_uuid", "shipment_status.shipment_uuid", "shipment.shipment_uuid"),
            Q.relationship(product, "shipment_uuid", header, "shipment_uuid", "shipment_product.shipment_uuid", "shipment.shipment_uuid"),
            ledger_check,
        ]
    )


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Values outside their allowed sets in the ledger, the raw logs and the curated tables."""
    header, status, _ = arrival_tables(spark, root)
    return Q.union_all(
        [
            Q.accepted_values(ledger(spark, root), "run_history", "status", list(LEDGER_STATUSES)),
            Q.accepted_values(raw(spark, root, STATUS), "status_raw", "event_type", [STATUS.name]),
            Q.accepted_values(raw(spark, root, PRODUCTS), "products_raw", "event_type", [PRODUCTS.name]),
            Q.accepted_values(header, "shipment", "shipment_type", list(SHIPMENT_TYPES)),
            Q.accepted_values(status, "shipment_status", "shipment_status", list(SHIPMENT_STATUSES)),
        ]
    )
