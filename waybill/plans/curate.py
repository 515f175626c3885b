"""Arrival-policy curate queries: latest events, projections, upserts, orphans and whole jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.feeds import PRODUCTS, STATUS
from waybill.functions import json as J
from waybill.functions import lists as L
from waybill.functions.keys import uuid5
from waybill.operators import arrival as A
from waybill.operators import event_time as ET
from waybill.operators.cleanse import product_lines, with_products_fields
from waybill.plans.common import arrival_products, arrival_status, arrival_tables, build_time, cleansed, curated, ledger, raw
from waybill.plans.jobs import run_curate
from waybill.plans.store import Ledger, TableStore
from waybill.session import fresh_workdir


def latest_products_event(spark: SparkSession, root: str) -> DataFrame:
    """Per business id: the latest-arrived raw products event and every file that carried one."""
    doc = F.try_parse_json("payload")
    rows = raw(spark, root, PRODUCTS).select(
        J.get_string(doc, "event_data", "shipment_business_id").alias("shipment_business_id"),
        "event_id", "offset_id", "event_tmst", F.size(product_lines(doc)).alias("_n"), "meta_source_file_path",
    )
    return rows.groupBy("shipment_business_id").agg(
        F.max_by(F.struct("event_id", "offset_id", "event_tmst", "_n"), F.col("offset_id")).alias("w"),
        F.collect_set("meta_source_file_path").alias("_paths"),
    ).select(
        "shipment_business_id",
        uuid5(F.col("shipment_business_id")).alias("shipment_uuid"),
        "w.event_id", "w.offset_id", "w.event_tmst",
        F.greatest(F.coalesce(F.col("w._n"), F.lit(0)), F.lit(0)).cast("int").alias("products_count"),
        L.distinct_asc(F.col("_paths")).alias("file_paths"),
    )


def latest_status_event(spark: SparkSession, root: str) -> DataFrame:
    """Per business id and event name: the latest-arrived raw status event and its files."""
    doc = F.try_parse_json("payload")
    rows = raw(spark, root, STATUS).select(
        J.get_string(doc, "event_data", "shipment_business_id").alias("shipment_business_id"),
        "event_name", "event_id", "offset_id",
        J.get_string(doc, "event_data", "status").alias("status"),
        J.get_string(doc, "event_data", "status_timestamp").alias("status_timestamp"),
        "meta_source_file_path",
    )
    return rows.groupBy("shipment_business_id", "event_name").agg(
        F.max_by(F.struct("event_id", "offset_id", "status", "status_timestamp"), F.col("offset_id")).alias("w"),
        F.collect_set("meta_source_file_path").alias("_paths"),
    ).select(
        "shipment_business_id", "event_name", uuid5(F.col("shipment_business_id")).alias("shipment_uuid"),
        "w.event_id", "w.offset_id", "w.status", "w.status_timestamp", L.distinct_asc(F.col("_paths")).alias("file_paths"),
    )


def _cln_both(spark, root) -> DataFrame:
    return cleansed(spark, root, STATUS).unionByName(cleansed(spark, root, PRODUCTS))


def lineage_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per shipment: the distinct feeds and files that fed it across both cleansed feeds."""
    rows = _cln_both(spark, root).select("shipment_uuid", "event_type", "event_id", F.explode_outer("meta_source_file_path_lst").alias("_path"))
    return rows.groupBy("shipment_uuid").agg(
        L.distinct_asc(F.collect_set("event_type")).alias("meta_source_event_type_lst"),
        L.distinct_asc(F.collect_set("_path")).alias("meta_source_file_path_lst"),
        F.count_distinct("event_type", "event_id").alias("records"),
    )


def project_header(spark: SparkSession, root: str) -> DataFrame:
    """Every cleansed event of both feeds as a candidate shipment header row."""
    return A.header_candidates(_cln_both(spark, root)).select(
        "event_type", "event_id", "raw_offset_id", "shipment_uuid", "shipment_business_id",
        "shipment_technical_id", "shipment_type", "meta_source_tmst", "meta_source_latest_file_path",
    )


def union_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Candidate header rows of both feeds stacked, each with only its own feed's offset."""
    c = project_header(spark, root)
    is_status = F.col("event_type") == STATUS.name
    return c.select(
        "event_type", "event_id", "shipment_uuid", "shipment_technical_id", "shipment_type", "meta_source_tmst",
        F.when(is_status, F.col("raw_offset_id")).alias("ss_offset_id"),
        F.when(~is_status, F.col("raw_offset_id")).alias("sp_offset_id"),
    )


def project_status(spark: SparkSession, root: str) -> DataFrame:
    """Every cleansed status event as a shipment status row with a typed status time."""
    return A.status_rows(cleansed(spark, root, STATUS)).select(
        "event_id", "raw_offset_id", "shipment_status_uuid", "shipment_uuid", "shipment_status", "shipment_status_tmst"
    )


def explode_products(spark: SparkSession, root: str) -> DataFrame:
    """Every cleansed products event as one row per listed product with an integer quantity."""
    f = with_products_fields(cleansed(spark, root, PRODUCTS))
    return f.select("event_id", "raw_offset_id", "shipment_uuid", "shipment_business_id", F.inline("products")).select(
        "event_id", "raw_offset_id", "position", "shipment_uuid",
        uuid5(F.col("shipment_business_id"), F.col("product_id")).alias("shipment_product_uuid"),
        "product_id", "product_qty",
    )


def shipment_header_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Current shipment header under the arrival policy."""
    return arrival_tables(spark, root)[0].select(*A.HEADER_COLUMNS)


def shipment_status_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Curated shipment status rows under the arrival policy."""
    return arrival_status(spark, root).select(*A.STATUS_COLUMNS)


def shipment_product_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Curated shipment product rows under the arrival policy, with trailing-run lineage."""
    return arrival_products(spark, root).select(*A.PRODUCT_COLUMNS)


def prune_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Product rows to delete: products a shipment's latest products event no longer lists."""
    return A.orphans(cleansed(spark, root, PRODUCTS))


def shipments_without_products(spark: SparkSession, root: str) -> DataFrame:
    """Shipments whose latest products event lists no products, with what earlier events listed."""
    f = with_products_fields(cleansed(spark, root, PRODUCTS))
    per_ship = f.select(
        "shipment_uuid", "shipment_business_id", "event_id", "event_tmst", "raw_offset_id",
        F.transform("products", lambda p: p["product_id"]).alias("_ids"),
    )
    latest = per_ship.groupBy("shipment_uuid").agg(
        F.max_by(F.struct("shipment_business_id", "event_id", "event_tmst", "raw_offset_id", "_ids"), F.col("raw_offset_id")).alias("L")
    ).filter(F.size(F.coalesce(F.col("L._ids"), F.array())) == 0)
    earlier = (
        per_ship.join(latest.select("shipment_uuid", F.col("L.raw_offset_id").alias("_lo")), "shipment_uuid")
        .filter(F.col("raw_offset_id") != F.col("_lo"))
        .select("shipment_uuid", F.explode("_ids").alias("_p"))
        .groupBy("shipment_uuid")
        .agg(F.collect_set("_p").alias("_ps"))
    )
    return latest.join(earlier, "shipment_uuid", "left").select(
        "shipment_uuid", F.col("L.shipment_business_id").alias("shipment_business_id"),
        F.col("L.event_id").alias("event_id"), F.col("L.event_tmst").alias("event_tmst"),
        L.distinct_asc(F.coalesce(F.filter("_ps", lambda x: x.isNotNull()), F.array().cast("array<string>"))).alias("earlier_products"),
    )


def curate_run(spark: SparkSession, root: str, batch_size: int | None = None, with_history: bool = True):
    """One arrival curate run from empty targets: the status job, then the products job.

    Returns the store holding the three curated tables and the ledger.
    """
    work = fresh_workdir(spark, "curate")
    store = TableStore(spark, work)
    log = Ledger(spark, work, ledger(spark, root) if with_history else None)
    cln_s, cln_p = cleansed(spark, root, STATUS), cleansed(spark, root, PRODUCTS)
    if with_history:
        # The targets start empty, so every cleansed row is pending: marks are reset.
        log = Ledger(spark, work, ledger(spark, root).filter(~F.col("job_name").startswith("curate_")))
    run_curate(STATUS, cln_s, store, log, batch_size=batch_size, as_of=build_time())
    run_curate(PRODUCTS, cln_p, store, log, batch_size=batch_size, as_of=build_time())
    return store, log


def curate_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Whole arrival curate job; row counts of the three tables it leaves."""
    store, _ = curate_run(spark, root)
    counts = [store.read(t).select(F.lit(t).alias("table_name"), F.lit(1).alias("_one")) for t in ("shipment", "shipment_status", "shipment_product")]
    stacked = counts[0].unionByName(counts[1]).unionByName(counts[2])
    return stacked.groupBy("table_name").agg(F.count("_one").cast("bigint").alias("rows"))


def curate_in_batches(spark: SparkSession, root: str, batch_size: int = 200) -> DataFrame:
    """Arrival curate in batches of 200 cleansed rows per job; the header table after the last batch."""
    store, _ = curate_run(spark, root, batch_size=batch_size, with_history=False)
    return store.read("shipment").select(*A.HEADER_COLUMNS)


def curate_status(spark: SparkSession, root: str) -> DataFrame:
    """The status curate job from empty targets; the header table it leaves."""
    work = fresh_workdir(spark, "curate-status")
    store = TableStore(spark, work)
    log = Ledger(spark, work, ledger(spark, root).filter(~F.col("job_name").startswith("curate_")))
    run_curate(STATUS, cleansed(spark, root, STATUS), store, log, as_of=build_time())
    return store.read("shipment").select(*A.HEADER_COLUMNS)


def curate_products(spark: SparkSession, root: str) -> DataFrame:
    """The products curate job after the status job; the product table it leaves."""
    store, _ = curate_run(spark, root)
    return store.read("shipment_product").select(*A.PRODUCT_COLUMNS)


def policy_diff(spark: SparkSession, root: str) -> DataFrame:
    """Shipments whose header winner differs between the arrival and event-time policies."""
    cln_s, cln_p = cleansed(spark, root, STATUS), cleansed(spark, root, PRODUCTS)
    arrival_header = curated(cln_s, cln_p)[0]
    et = ET.header(ET.stage_status(cln_s), ET.stage_products(cln_p))
    a = arrival_header.select(
        "shipment_uuid", F.col("winner_event_type").alias("arrival_event_type"),
        F.col("winner_event_id").alias("arrival_event_id"), F.col("meta_source_tmst").alias("arrival_tmst"),
    )
    e = et.select(
        "shipment_uuid", F.col("winner_event_type").alias("event_time_event_type"),
        F.col("winner_event_id").alias("event_time_event_id"), F.col("meta_source_tmst").alias("event_time_tmst"),
    )
    same = (F.col("arrival_event_type") == F.col("event_time_event_type")) & (F.col("arrival_event_id") == F.col("event_time_event_id"))
    return a.join(e, "shipment_uuid").filter(~F.coalesce(same, F.lit(False))).select(
        "shipment_uuid", "arrival_event_type", "arrival_event_id", "event_time_event_type", "event_time_event_id", "arrival_tmst", "event_time_tmst"
    )


def shipment_header_history(spark: SparkSession, root: str) -> DataFrame:
    """Which technical id and type each shipment had from when to when."""
    return A.header_history(cleansed(spark, root, STATUS).unionByName(cleansed(spark, root, PRODUCTS)))
