"""Curated tables under the arrival policy: the last event processed wins.

Header (one row per shipment), status (one row per shipment and status)
and product (one row per shipment and product) tables are upserted from a
batch of cleansed rows.  Within a batch every key is first reduced to one
row, so a batch of any size gives the same result as applying its events one
at a time in offset order; status batches run before products batches, so a
products event overrides a status event of the same run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.feeds import PRODUCTS, STATUS
from waybill.functions import json as J
from waybill.functions import lists as L
from waybill.functions.keys import uuid5
from waybill.functions.timestamps import rfc3339_to_timestamp
from waybill.operators.cleanse import last_lines, with_products_fields, with_status_fields
from waybill.operators.sequence import max_before

HEADER_COLUMNS = [
    "shipment_uuid",
    "meta_root_business_key",
    "shipment_business_id",
    "shipment_technical_id",
    "shipment_type",
    "meta_source_tmst",
    "meta_source_latest_file_path",
    "meta_source_event_type_lst",
    "meta_source_file_path_lst",
]
HEADER_STORED = HEADER_COLUMNS + ["winner_event_type", "winner_event_id", "winner_offset_id", "meta_insert_tmst", "meta_update_tmst"]
STATUS_COLUMNS = [
    "shipment_status_uuid",
    "shipment_uuid",
    "shipment_status",
    "shipment_status_tmst",
    "meta_source_tmst",
    "meta_source_latest_file_path",
    "meta_source_event_type_lst",
    "meta_source_file_path_lst",
]
STATUS_STORED = STATUS_COLUMNS + ["meta_raw_offset_id", "meta_insert_tmst", "meta_update_tmst"]
PRODUCT_COLUMNS = [
    "shipment_product_uuid",
    "shipment_uuid",
    "product_id",
    "product_qty",
    "meta_source_tmst",
    "meta_source_latest_file_path",
    "meta_source_file_path_lst",
]
PRODUCT_STORED = PRODUCT_COLUMNS + ["meta_source_event_type_lst", "meta_raw_offset_id", "meta_insert_tmst", "meta_update_tmst"]

_FEED_RANK = {STATUS.name: 1, PRODUCTS.name: 2}


def header_candidates(cln: DataFrame) -> DataFrame:
    """One candidate header row per cleansed row of either feed (``event_type`` tells which)."""
    doc = F.col("_doc")
    return J.parsed(cln, "payload_cln").select(
        "event_type",
        "event_id",
        "raw_offset_id",
        F.coalesce("shipment_uuid", uuid5(J.get_string(doc, "event_data", "shipment_business_id"))).alias("shipment_uuid"),
        J.get_string(doc, "event_data", "shipment_business_id").alias("shipment_business_id"),
        J.get_string(doc, "event_data", "shipment_id").alias("shipment_technical_id"),
        J.get_string(doc, "event_data", "shipment_type").alias("shipment_type"),
        F.col("event_tmst").alias("meta_source_tmst"),
        F.col("meta_source_file_path").alias("meta_source_latest_file_path"),
        "meta_source_file_path_lst",
    )


def _merge_keyed(stored: DataFrame | None, batch: DataFrame, key: str, columns: list[str], list_cols: list[str], as_of: Column) -> DataFrame:
    """Upsert reduced batch rows into ``stored`` on ``key``.

    Batch rows replace stored values; lists in ``list_cols`` become the
    distinct union of both sides, newest-first order; insert time is kept
    and update time set on every written row.
    """
    if stored is None:
        return batch.select(*columns, as_of.alias("meta_insert_tmst"), as_of.alias("meta_update_tmst"))
    s = stored.alias("s")
    b = batch.select(*[F.col(c).alias(f"b_{c}") if c != key else F.col(c) for c in columns], F.lit(True).alias("_b"))
    joined = s.join(b, key, "full_outer")
    has_new = F.col("_b").isNotNull()
    out = []
    for c in columns:
        if c == key:
            out.append(F.col(key))
        elif c in list_cols:
            out.append(F.when(has_new, L.union_desc(F.col(f"s.{c}"), F.col(f"b_{c}"))).otherwise(F.col(f"s.{c}")).alias(c))
        else:
            out.append(F.when(has_new, F.col(f"b_{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    out.append(F.coalesce(F.col("s.meta_insert_tmst"), as_of).alias("meta_insert_tmst"))
    out.append(F.when(has_new, as_of).otherwise(F.col("s.meta_update_tmst")).alias("meta_update_tmst"))
    return joined.select(*out)


def merge_header(stored: DataFrame | None, cln_batch: DataFrame, as_of: Column) -> DataFrame:
    """Upsert headers from a batch of cleansed rows (either or both feeds).

    The batch winner per shipment is its products row with the highest
    offset, else its status row with the highest offset: the order the
    status job and then the products job would apply them.  File lists are
    exploded before aggregating, so a shipment with very many files is
    de-duplicated map-side.
    """
    cand = header_candidates(cln_batch).withColumn(
        "_rank", F.when(F.col("event_type") == PRODUCTS.name, 2).otherwise(1)
    )
    exploded = cand.select("*", F.explode_outer("meta_source_file_path_lst").alias("_path"))
    winner = F.max_by(
        F.struct(
            "shipment_business_id",
            "shipment_technical_id",
            "shipment_type",
            "meta_source_tmst",
            "meta_source_latest_file_path",
            "event_type",
            "event_id",
            "raw_offset_id",
        ),
        F.struct("_rank", "raw_offset_id"),
    )
    reduced = exploded.groupBy("shipment_uuid").agg(
        winner.alias("w"), F.collect_set("event_type").alias("_types"), F.collect_set("_path").alias("_paths")
    )
    batch = reduced.select(
        "shipment_uuid",
        F.col("w.shipment_business_id").alias("meta_root_business_key"),
        F.col("w.shipment_business_id").alias("shipment_business_id"),
        F.col("w.shipment_technical_id").alias("shipment_technical_id"),
        F.col("w.shipment_type").alias("shipment_type"),
        F.col("w.meta_source_tmst").alias("meta_source_tmst"),
        F.col("w.meta_source_latest_file_path").alias("meta_source_latest_file_path"),
        L.distinct_desc(F.col("_types")).alias("meta_source_event_type_lst"),
        L.distinct_desc(F.col("_paths")).alias("meta_source_file_path_lst"),
        F.col("w.event_type").alias("winner_event_type"),
        F.col("w.event_id").alias("winner_event_id"),
        F.col("w.raw_offset_id").alias("winner_offset_id"),
    )
    cols = HEADER_COLUMNS + ["winner_event_type", "winner_event_id", "winner_offset_id"]
    return _merge_keyed(stored, batch, "shipment_uuid", cols, ["meta_source_event_type_lst", "meta_source_file_path_lst"], as_of)


def status_rows(cln_status: DataFrame) -> DataFrame:
    """One shipment-status row per cleansed status event, with a typed status time."""
    f = with_status_fields(cln_status)
    return f.select(
        "event_id",
        "raw_offset_id",
        "shipment_status_uuid",
        "shipment_uuid",
        F.col("status").alias("shipment_status"),
        rfc3339_to_timestamp(F.col("status_timestamp")).alias("shipment_status_tmst"),
        F.col("event_tmst").alias("meta_source_tmst"),
        F.col("meta_source_file_path").alias("meta_source_latest_file_path"),
        "meta_source_file_path_lst",
    )


def merge_status(stored: DataFrame | None, cln_status_batch: DataFrame, as_of: Column) -> DataFrame:
    """Upsert shipment-status rows: one per key, the highest offset supplying the time."""
    rows = status_rows(cln_status_batch)
    exploded = rows.select("*", F.explode_outer("meta_source_file_path_lst").alias("_path"))
    winner = F.max_by(
        F.struct("shipment_uuid", "shipment_status", "shipment_status_tmst", "meta_source_tmst", "meta_source_latest_file_path", "raw_offset_id"),
        F.col("raw_offset_id"),
    )
    reduced = exploded.groupBy("shipment_status_uuid").agg(winner.alias("w"), F.collect_set("_path").alias("_paths"))
    batch = reduced.select(
        "shipment_status_uuid",
        "w.shipment_uuid",
        "w.shipment_status",
        "w.shipment_status_tmst",
        "w.meta_source_tmst",
        "w.meta_source_latest_file_path",
        F.array(F.lit(STATUS.name)).alias("meta_source_event_type_lst"),
        L.distinct_desc(F.col("_paths")).alias("meta_source_file_path_lst"),
        F.col("w.raw_offset_id").alias("meta_raw_offset_id"),
    )
    cols = STATUS_COLUMNS + ["meta_raw_offset_id"]
    return _merge_keyed(stored, batch, "shipment_status_uuid", cols, ["meta_source_file_path_lst"], as_of)


def latest_products(cln_products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per shipment its latest products event L, and L's product lines.

    Lines: one per product id of L, a repeated product keeping its later
    element.  Returns ``(latest, lines)``.
    """
    f = with_products_fields(cln_products)
    latest = f.groupBy("shipment_uuid").agg(
        F.max_by(
            F.struct("raw_offset_id", "event_id", "event_tmst", "meta_source_file_path", "products", "shipment_business_id"),
            F.col("raw_offset_id"),
        ).alias("L")
    )
    events = latest.select(
        "shipment_uuid", F.col("L.shipment_business_id").alias("shipment_business_id"), F.col("L.raw_offset_id").alias("l_offset"),
        F.col("L.event_tmst").alias("l_tmst"), F.col("L.meta_source_file_path").alias("l_path"), F.col("L.products").alias("_lines"),
    )
    lines = last_lines(events, "_lines").drop("position")
    return latest, lines


def product_rows(cln_products_batch: DataFrame) -> DataFrame:
    """Product rows a batch defines for its shipments, with trailing-run lineage; one row per key.

    Should products of two shipments have the same key, the later event wins it.

    For each product of a shipment's latest event L, the lineage is the
    union of the file lists of L and of each directly preceding event that
    also lists the product, up to the first that does not.  That earlier
    event is the ``gap``: the highest offset among the shipment's batch
    events that do not list the product.  Events are joined to L's products, and
    one aggregate finds the gap and the files of the events that list the
    product, so no task has to sort a hot shipment's events.  ``covers_batch``
    tells whether no batch event lacked the product, i.e. whether the run
    may continue into stored lineage.
    """
    f = with_products_fields(cln_products_batch)
    _, lines = latest_products(cln_products_batch)
    # Keys are settled before lineage is gathered, so file lists are not moved for it, and
    # Spark leaves the lineage out for readers that do not ask for it.  What all lines of L
    # have in common is taken from L in the join below; only without a shipment key, where
    # nothing is joined, do the lines carry it.
    unkeyed = F.when(F.col("shipment_uuid").isNull(), F.struct(F.col("l_tmst").alias("event_tmst"), F.col("l_path").alias("meta_source_file_path")))
    line = F.struct("shipment_uuid", "product_id", "product_qty", "l_offset", unkeyed.alias("_source"))
    winner = F.max_by(line, F.struct("l_offset", "product_id")).alias("w")
    lines = lines.groupBy(uuid5(F.col("shipment_business_id"), F.col("product_id")).alias("shipment_product_uuid")).agg(winner).select("shipment_product_uuid", "w.*")
    events = f.select(
        "shipment_uuid",
        "raw_offset_id",
        F.transform("products", lambda p: p["product_id"]).alias("_ids"),
        "meta_source_file_path_lst",
        F.struct("event_tmst", "meta_source_file_path").alias("_origin"),
    )
    listed = F.coalesce(F.array_contains("_ids", F.col("product_id")), F.lit(False))
    pairs = lines.join(events, "shipment_uuid", "left").select(
        *lines.columns,
        F.when(~listed & F.col("product_id").isNotNull(), F.col("raw_offset_id")).alias("_lacking"),
        F.when(listed, F.struct("raw_offset_id", "meta_source_file_path_lst")).alias("_event"),
        F.when(F.col("raw_offset_id") == F.col("l_offset"), F.col("_origin")).alias("_latest"),
    )
    # Rows stay where the join has put them, as they are grouped by the shipment too.
    found = pairs.groupBy(*lines.columns).agg(
        F.max("_lacking").alias("_gap"), F.collect_list("_event").alias("_listed"), F.coalesce(F.max("_latest"), F.col("_source")).alias("_from")
    )
    run = F.filter("_listed", lambda e: F.col("_gap").isNull() | (e["raw_offset_id"] > F.col("_gap")))
    paths = F.flatten(F.transform(run, lambda e: e["meta_source_file_path_lst"]))
    return found.select(
        "shipment_product_uuid",
        "shipment_uuid",
        "product_id",
        "product_qty",
        F.col("_from.event_tmst").alias("meta_source_tmst"),
        F.col("_from.meta_source_file_path").alias("meta_source_latest_file_path"),
        L.distinct_desc(paths).alias("meta_source_file_path_lst"),
        F.array(F.lit(PRODUCTS.name)).alias("meta_source_event_type_lst"),
        F.col("l_offset").alias("meta_raw_offset_id"),
        F.col("_gap").isNull().alias("covers_batch"),
    )


def merge_products(stored: DataFrame | None, cln_products_batch: DataFrame, as_of: Column) -> DataFrame:
    """Upsert product rows and drop orphans of the shipments the batch touched."""
    return replace_products(stored, product_rows(cln_products_batch), cln_products_batch.select("shipment_uuid").distinct(), as_of)


def replace_products(stored: DataFrame | None, new: DataFrame, touched: DataFrame, as_of: Column) -> DataFrame:
    """Put ``new`` rows (see ``product_rows``) in place of all stored rows of the ``touched`` shipments and of the same keys.

    A touched shipment's rows become exactly the products of its latest
    event; stored lineage and insert time carry over only for a product
    whose trailing run covers every batch event of its shipment.  Rows of
    untouched shipments are unchanged, unless a new row takes over their key.
    """
    if stored is None:
        return new.withColumns({"meta_insert_tmst": as_of, "meta_update_tmst": as_of}).select(*PRODUCT_STORED)
    s = stored.select("shipment_product_uuid", F.col("meta_source_file_path_lst").alias("s_lst"), F.col("meta_insert_tmst").alias("s_ins"))
    carried = new.join(s, "shipment_product_uuid", "left")
    keep = F.col("covers_batch") & F.col("s_ins").isNotNull()
    upserted = carried.withColumns(
        {
            "meta_source_file_path_lst": F.when(keep, L.union_desc(F.col("s_lst"), F.col("meta_source_file_path_lst"))).otherwise(
                F.col("meta_source_file_path_lst")
            ),
            "meta_insert_tmst": F.when(keep, F.col("s_ins")).otherwise(as_of),
            "meta_update_tmst": as_of,
        }
    )
    untouched = stored.join(touched, "shipment_uuid", "left_anti").join(new.select("shipment_product_uuid"), "shipment_product_uuid", "left_anti")
    return untouched.select(*PRODUCT_STORED).unionByName(upserted.select(*PRODUCT_STORED))


def orphans(cln_products: DataFrame) -> DataFrame:
    """Products any event of a shipment listed that its latest event no longer lists."""
    f = with_products_fields(cln_products)
    _, lines = latest_products(cln_products)
    candidates = (
        f.select("shipment_uuid", "shipment_business_id", F.inline("products"))
        .select("shipment_uuid", "shipment_business_id", "product_id")
        .filter(F.col("product_id").isNotNull())
        .distinct()
    )
    gone = candidates.join(lines.select("shipment_uuid", "product_id"), ["shipment_uuid", "product_id"], "left_anti")
    return gone.select("shipment_uuid", "product_id", uuid5(F.col("shipment_business_id"), F.col("product_id")).alias("shipment_product_uuid"))


def header_history(cln: DataFrame) -> DataFrame:
    """Versions of each shipment's technical id and type in event-time order, from cleansed rows of both feeds.

    Of rows with the same time only the one processed last counts.  The row
    before and the version after are found as prefix maxima over ranges of
    time, so a shipment with very many events is spread over many tasks.
    """
    rows = header_candidates(cln).select(
        "shipment_uuid",
        F.col("meta_source_tmst").alias("valid_from"),
        F.struct("shipment_business_id", "shipment_technical_id", "shipment_type").alias("state"),
        F.struct((F.col("event_type") == PRODUCTS.name).alias("products"), "raw_offset_id").alias("processed"),
    )
    moments = rows.groupBy("shipment_uuid", "valid_from").agg(F.max_by("state", "processed").alias("state"))
    moments = moments.withColumn("moment", F.struct("valid_from", "state.shipment_technical_id", "state.shipment_type"))
    moments = max_before(moments, ["shipment_uuid"], "valid_from", "moment", out="before")
    same = F.col("before").isNotNull()
    for name in ("shipment_technical_id", "shipment_type"):
        same = same & F.col(f"before.{name}").eqNullSafe(F.col(f"state.{name}"))
    versions = moments.filter(~same).withColumn("backwards", -F.unix_micros("valid_from"))
    versions = max_before(versions.select("shipment_uuid", "valid_from", "state", "backwards"), ["shipment_uuid"], "backwards", "backwards", out="next")
    return versions.select("shipment_uuid", "valid_from", F.timestamp_micros(-F.col("next")).alias("valid_to"), "state.*")
