"""Cleanse: one row per event id, keyed payload, offset and file lineage.

A batch of raw rows is reduced to one row per ``event_id`` (the highest
offset wins) while every offset and path of the batch is collected, then
merged into the stored cleansed table: the winner's values replace the
stored ones, lineage lists are distinct unions (newest first) and the insert
time is kept.  Because the reduction collects lineage before it keeps the
winner, and the merge is a union, the result does not depend on how the raw
rows were cut into batches or runs, and replaying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.feeds import PRODUCTS, STATUS, Feed
from waybill.functions import json as J
from waybill.functions import lists as L
from waybill.functions.keys import uuid5

CLN_COLUMNS = [
    "event_id",
    "event_tmst",
    "event_name",
    "event_type",
    "payload_cln",
    "raw_offset_id",
    "raw_offset_id_lst",
    "meta_source_file_path",
    "meta_source_file_path_lst",
]
CLN_STORED = CLN_COLUMNS + ["shipment_business_id", "shipment_uuid", "meta_insert_tmst", "meta_update_tmst"]


def dedupe_events(raw: DataFrame) -> DataFrame:
    """Per event id: the highest offset and the number of deliveries."""
    return raw.groupBy("event_id").agg(
        F.max("offset_id").alias("offset_id"), F.count(F.lit(1)).alias("deliveries")
    )


def business_id(payload_doc: Column) -> Column:
    return J.get_string(payload_doc, "event_data", "shipment_business_id")


def status_keys(payload_doc: Column) -> tuple[Column, Column]:
    """(shipment_uuid, shipment_status_uuid) of a parsed status payload."""
    bid = business_id(payload_doc)
    status = J.get_string(payload_doc, "event_data", "status")
    return uuid5(bid), uuid5(bid, status)


def product_lines(payload_doc: Column) -> Column:
    """Products of a parsed payload as ``array<struct<position, product_id, product_qty>>``.

    ``product_qty`` is the quantity as a 32-bit integer (``5.0`` is 5);
    NULL when it is not a whole number in range.
    """
    elements = F.try_variant_get(payload_doc, "$['event_data']['products']", "array<variant>")
    return F.transform(
        elements,
        lambda x, i: F.struct(
            (i + 1).cast("int").alias("position"),
            J.get_string(x, "product_id").alias("product_id"),
            F.try_variant_get(x, "$['product_quantity']", "int").alias("product_qty"),
        ),
    )


def last_lines(events: DataFrame, column: str) -> DataFrame:
    """One row per event and product id: the last of the event's lines in ``column`` that name it, beside the other columns.

    Sorted by product id and position, a product's last line is the one that
    another product follows, so lines are compared where they lie.
    """
    fields = ("product_id", "position", "product_qty")
    ordered = events.withColumn(column, F.sort_array(F.transform(column, lambda p: F.struct(*[p[f].alias(f) for f in fields]))))
    last = lambda p, i: (i + 1 == F.size(column)) | ~F.get(F.col(column), i + 1)["product_id"].eqNullSafe(p["product_id"])
    others = [c for c in events.columns if c != column]
    # The outer form keeps Spark from working out the lists once more to find events without lines.
    lines = ordered.withColumn(column, F.filter(column, last)).select(*others, F.inline_outer(column))
    return lines.filter("position is not null")


def _as_variant(text: Column) -> Column:
    return text.cast("variant")


def with_enriched_payload(df: DataFrame, payload_col: str, feed: Feed, out: str = "payload_cln") -> DataFrame:
    """Add ``out``: the payload with its derived keys added inside ``event_data``.

    Status events get ``shipment_uuid`` and ``shipment_status_uuid``;
    products events get ``shipment_uuid`` and, in each product,
    ``shipment_product_uuid``.  Every other property, unknown ones
    included, is carried over.  A payload that is not a JSON object with an
    object ``event_data`` is kept unchanged.  Also adds
    ``shipment_business_id`` and ``shipment_uuid``.

    The document is parsed once and the business id and keys are projected
    as columns before the payload is rebuilt, so nothing is parsed or
    hashed twice.
    """
    staged = df.withColumn("_doc", F.try_parse_json(F.col(payload_col)))
    staged = staged.withColumns(
        {
            "shipment_business_id": business_id(F.col("_doc")),
            "_top": F.try_variant_get("_doc", "$", "map<string,variant>"),
            "_data": F.try_variant_get("_doc", "$['event_data']", "map<string,variant>"),
            "_status": J.get_string(F.col("_doc"), "event_data", "status"),
            "_products": F.try_variant_get("_doc", "$['event_data']['products']", "array<map<string,variant>>"),
        }
    )
    staged = staged.withColumn("shipment_uuid", uuid5(F.col("shipment_business_id")))
    bid = F.col("shipment_business_id")
    if feed.name == STATUS.name:
        staged = staged.withColumn("_status_key", uuid5(bid, F.col("_status")))
        added = F.create_map(
            F.lit("shipment_uuid"), _as_variant(F.col("shipment_uuid")),
            F.lit("shipment_status_uuid"), _as_variant(F.col("_status_key")),
        )
        new_data = F.map_concat(F.map_filter("_data", lambda k, v: ~k.isin("shipment_uuid", "shipment_status_uuid")), added)
    else:
        keyed = F.transform(
            "_products",
            lambda p: F.map_concat(
                F.map_filter(p, lambda k, v: k != "shipment_product_uuid"),
                F.create_map(F.lit("shipment_product_uuid"), _as_variant(uuid5(bid, J.string_value(p["product_id"])))),
            ),
        )
        new_products = F.coalesce(F.to_variant_object(keyed), F.col("_data")["products"])
        added = F.create_map(F.lit("shipment_uuid"), _as_variant(F.col("shipment_uuid")), F.lit("products"), new_products)
        new_data = F.map_concat(F.map_filter("_data", lambda k, v: ~k.isin("shipment_uuid", "products")), added)
    rebuilt = F.map_concat(
        F.map_filter("_top", lambda k, v: k != "event_data"),
        F.create_map(F.lit("event_data"), F.to_variant_object(new_data)),
    )
    enriched = F.when(F.col("_top").isNotNull() & F.col("_data").isNotNull(), F.to_json(rebuilt)).otherwise(F.col(payload_col))
    return staged.withColumn(out, enriched).drop("_doc", "_top", "_data", "_status", "_products", "_status_key")


def reduce_deliveries(raw_batch: DataFrame) -> DataFrame:
    """One row per event id of a raw batch: winner's values plus all offsets and paths.

    ``max_by`` and ``collect_set`` aggregate partially on the map side, so a
    hot event id is combined before the shuffle.
    """
    winner = F.max_by(
        F.struct("offset_id", "event_tmst", "event_name", "event_type", "payload", "meta_source_file_path"),
        F.col("offset_id"),
    )
    return raw_batch.groupBy("event_id").agg(
        winner.alias("w"),
        F.collect_set("offset_id").alias("offsets"),
        F.collect_set("meta_source_file_path").alias("paths"),
    )


def merge_cleansed(stored: DataFrame | None, raw_batch: DataFrame, feed: Feed, as_of: Column) -> DataFrame:
    """Upsert a raw batch into the cleansed table on ``event_id``."""
    incoming = reduce_deliveries(raw_batch)
    flat = incoming.select(
        "event_id",
        F.col("w.offset_id").alias("i_offset"),
        F.col("w.event_tmst").alias("i_event_tmst"),
        F.col("w.event_name").alias("i_event_name"),
        F.col("w.event_type").alias("i_event_type"),
        F.col("w.payload").alias("i_payload"),
        F.col("w.meta_source_file_path").alias("i_path"),
        "offsets",
        "paths",
    )
    enriched = with_enriched_payload(flat, "i_payload", feed, out="i_payload_cln").withColumnsRenamed(
        {"shipment_business_id": "i_bid", "shipment_uuid": "i_su"}
    )
    if stored is None:
        merged = enriched.select(
            "event_id",
            F.col("i_event_tmst").alias("event_tmst"),
            F.col("i_event_name").alias("event_name"),
            F.col("i_event_type").alias("event_type"),
            F.col("i_payload_cln").alias("payload_cln"),
            F.col("i_offset").alias("raw_offset_id"),
            L.distinct_desc(F.col("offsets")).alias("raw_offset_id_lst"),
            F.col("i_path").alias("meta_source_file_path"),
            L.distinct_desc(F.col("paths")).alias("meta_source_file_path_lst"),
            F.col("i_bid").alias("shipment_business_id"),
            F.col("i_su").alias("shipment_uuid"),
            as_of.alias("meta_insert_tmst"),
            as_of.alias("meta_update_tmst"),
        )
    else:
        s = stored.alias("s")
        joined = s.join(enriched.alias("i"), "event_id", "full_outer")
        has_new = F.col("i_offset").isNotNull()
        new_wins = has_new & (F.col("s.raw_offset_id").isNull() | (F.col("i_offset") >= F.col("s.raw_offset_id")))

        def pick(new: str, old: str) -> Column:
            return F.when(new_wins, F.col(new)).otherwise(F.col(f"s.{old}"))

        merged = joined.select(
            "event_id",
            pick("i_event_tmst", "event_tmst").alias("event_tmst"),
            pick("i_event_name", "event_name").alias("event_name"),
            pick("i_event_type", "event_type").alias("event_type"),
            pick("i_payload_cln", "payload_cln").alias("payload_cln"),
            pick("i_offset", "raw_offset_id").alias("raw_offset_id"),
            L.union_desc_long(F.col("s.raw_offset_id_lst"), F.col("offsets")).alias("raw_offset_id_lst"),
            pick("i_path", "meta_source_file_path").alias("meta_source_file_path"),
            L.union_desc(F.col("s.meta_source_file_path_lst"), F.col("paths")).alias("meta_source_file_path_lst"),
            pick("i_bid", "shipment_business_id").alias("shipment_business_id"),
            pick("i_su", "shipment_uuid").alias("shipment_uuid"),
            F.coalesce(F.col("s.meta_insert_tmst"), as_of).alias("meta_insert_tmst"),
            F.when(has_new, as_of).otherwise(F.col("s.meta_update_tmst")).alias("meta_update_tmst"),
        )
    return merged.select(*CLN_STORED)


def cleanse(raw: DataFrame, feed: Feed, as_of: Column | None = None) -> DataFrame:
    """Full build of the cleansed table from a whole raw log."""
    return merge_cleansed(None, raw, feed, as_of if as_of is not None else F.current_timestamp())


def cleanse_since(raw: DataFrame, feed: Feed, after: int, as_of: Column | None = None) -> DataFrame:
    """Those rows of the full build whose latest delivery lies above offset ``after``.

    Earlier deliveries of these events only add to the lineage, so their
    payloads are neither read nor moved.
    """
    new = raw.filter(F.col("offset_id") > F.lit(after))
    lineage = ("event_id", "offset_id", "meta_source_file_path")
    earlier = raw.filter(F.col("offset_id") <= F.lit(after)).select(*lineage).join(new.select("event_id"), "event_id", "left_semi")
    return cleanse(new.unionByName(earlier, allowMissingColumns=True), feed, as_of)


def with_status_fields(cln: DataFrame) -> DataFrame:
    """Add typed fields of a cleansed status payload."""
    doc = F.col("_doc")
    _, status_key = status_keys(doc)
    return J.parsed(cln, "payload_cln").withColumns(
        {
            "shipment_technical_id": J.get_string(doc, "event_data", "shipment_id"),
            "shipment_type": J.get_string(doc, "event_data", "shipment_type"),
            "status": J.get_string(doc, "event_data", "status"),
            "status_timestamp": J.get_string(doc, "event_data", "status_timestamp"),
            "shipment_status_uuid": status_key,
        }
    ).drop("_doc")


def with_products_fields(cln: DataFrame) -> DataFrame:
    """Add typed fields of a cleansed products payload, including its product lines."""
    doc = F.col("_doc")
    return J.parsed(cln, "payload_cln").withColumns(
        {
            "shipment_technical_id": J.get_string(doc, "event_data", "shipment_id"),
            "shipment_type": J.get_string(doc, "event_data", "shipment_type"),
            "products": product_lines(doc),
        }
    ).drop("_doc")


def with_fields(cln: DataFrame, feed: Feed) -> DataFrame:
    return with_status_fields(cln) if feed.name == STATUS.name else with_products_fields(cln)


__all__ = ["PRODUCTS", "STATUS", "cleanse", "merge_cleansed", "dedupe_events", "with_enriched_payload"]
