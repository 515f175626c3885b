"""Operational reports over the raw logs and the curated tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.feeds import FEEDS, PRODUCTS, STATUS
from waybill.functions import json as J
from waybill.functions import lists as L
from waybill.operators import arrival as A
from waybill.operators.sequence import max_before
from waybill.plans.common import arrival_status, arrival_tables, cleansed, raw


def _raw_both(spark, root) -> DataFrame:
    frames = []
    for feed in FEEDS:
        doc = F.try_parse_json("payload")
        frames.append(
            raw(spark, root, feed).select(
                F.lit(feed.name).alias("feed"),
                "offset_id",
                "event_id",
                "event_tmst",
                "payload",
                "meta_source_file_path",
                J.get_string(doc, "event_data", "shipment_business_id").alias("shipment_business_id"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def shipment_lineage_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per shipment, feed and file that fed it, with the events that carried the file."""
    cln = cleansed(spark, root, STATUS).unionByName(cleansed(spark, root, PRODUCTS))
    return (
        cln.select("shipment_uuid", "event_type", "event_id", F.explode("meta_source_file_path_lst").alias("file_path"))
        .groupBy("shipment_uuid", "event_type", "file_path")
        .agg(L.distinct_asc(F.collect_set("event_id")).alias("event_ids"))
    )


def redelivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Event ids delivered more than once: deliveries, distinct contents, shipments, offsets, files."""
    rows = _raw_both(spark, root).withColumn("_canon", J.canonical(F.try_parse_json("payload")))
    return (
        rows.groupBy("feed", "event_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct(F.coalesce("_canon", "payload")).alias("distinct_payloads"),
            F.count_distinct("shipment_business_id").alias("shipments"),
            F.min("offset_id").alias("first_offset"),
            F.max("offset_id").alias("last_offset"),
            F.count_distinct("meta_source_file_path").alias("files"),
        )
        .filter(F.col("deliveries") > 1)
    )


def cross_shipment_event_ids(spark: SparkSession, root: str) -> DataFrame:
    """Event ids whose deliveries name two or more shipments, and the files that lost."""
    rows = _raw_both(spark, root)
    per_event = rows.groupBy("feed", "event_id").agg(
        F.collect_set("shipment_business_id").alias("_ids"),
        F.max_by("shipment_business_id", "offset_id").alias("winning_business_id"),
    ).filter(F.size("_ids") > 1)
    losers = (
        rows.join(per_event.select("feed", "event_id", "winning_business_id"), ["feed", "event_id"])
        .filter(~F.col("shipment_business_id").eqNullSafe(F.col("winning_business_id")))
        .groupBy("feed", "event_id")
        .agg(F.collect_set("meta_source_file_path").alias("_lost"))
    )
    return per_event.join(losers, ["feed", "event_id"], "left").select(
        "feed", "event_id", L.distinct_asc(F.col("_ids")).alias("business_ids"), "winning_business_id",
        L.distinct_asc(F.coalesce("_lost", F.array().cast("array<string>"))).alias("losing_files"),
    )


def late_events(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows that arrived after a newer event of the same shipment and feed had arrived."""
    rows = _raw_both(spark, root).select("feed", "offset_id", "event_id", "shipment_business_id", "event_tmst")
    ranked = max_before(rows, ["feed", "shipment_business_id"], "offset_id", "event_tmst", out="newest_before")
    return ranked.filter(F.col("event_tmst") < F.col("newest_before")).select(
        "feed", "offset_id", "event_id", "shipment_business_id", "event_tmst", "newest_before",
        ((F.unix_micros("newest_before") - F.unix_micros("event_tmst")) / F.lit(1e6)).cast("double").alias("lag_seconds"),
    )


def ingest_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and UTC load day: how long events took from their event time to the raw log.

    Lag is ``meta_insert_tmst - event_tmst`` in seconds.  Rows, minimum,
    maximum, mean and the count of rows loaded before their own event time
    (a sender clock ahead of ours) are exact; the median and 95th percentile
    are approximate, from a bounded sketch that aggregates partially on the
    map side, so a day holding most of the rows never gathers them in one task.
    """
    frames = []
    for feed in FEEDS:
        lag = (F.unix_micros("meta_insert_tmst") - F.unix_micros("event_tmst")) / F.lit(1e6)
        frames.append(
            raw(spark, root, feed).select(
                F.lit(feed.name).alias("feed"),
                F.to_date("meta_insert_tmst").alias("load_date"),
                lag.cast("double").alias("lag"),
            )
        )
    rows = reduce(lambda a, b: a.unionByName(b), frames)
    q = F.percentile_approx("lag", [0.5, 0.95], 10000)
    return rows.groupBy("feed", "load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("lag").alias("min_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"),
        F.avg("lag").alias("avg_lag_seconds"),
        F.count_if(F.col("lag") < 0).alias("loaded_before_event"),
        q.alias("_q"),
    ).select(
        "feed", "load_date", "rows", "min_lag_seconds", "max_lag_seconds", "avg_lag_seconds", "loaded_before_event",
        F.col("_q")[0].alias("p50_lag_seconds"), F.col("_q")[1].alias("p95_lag_seconds"),
    )


def lineage_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per curated arrival table: rows, longest lineage list and approximate length quantiles."""
    header, status, product = arrival_tables(spark, root)
    frames = []
    for name, df in (("shipment", header), ("shipment_status", status), ("shipment_product", product)):
        n = F.size("meta_source_file_path_lst")
        q = F.percentile_approx(n, [0.5, 0.9, 0.99], 10000)
        frames.append(
            df.agg(F.count(F.lit(1)).alias("rows"), F.max(n).alias("max_len"), q.alias("q")).select(
                F.lit(name).alias("table_name"),
                F.col("rows").cast("bigint"),
                F.col("max_len").cast("int"),
                F.col("q")[0].cast("int").alias("p50"),
                F.col("q")[1].cast("int").alias("p90"),
                F.col("q")[2].cast("int").alias("p99"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def shipment_status_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per shipment: its curated statuses in time order and the status it reached last."""
    status = arrival_status(spark, root)
    per_ship = status.groupBy("shipment_uuid").agg(
        F.array_sort(
            F.collect_list(F.struct(F.col("shipment_status_tmst").isNull().alias("nt"), "shipment_status_tmst", "shipment_status"))
        ).alias("_t")
    )
    # A status without a time is the latest only if no status has one.
    latest = F.coalesce(F.try_element_at(F.filter("_t", lambda x: ~x["nt"]), F.lit(-1)), F.element_at("_t", -1))
    return per_ship.select(
        "shipment_uuid",
        F.transform("_t", lambda x: x["shipment_status"]).alias("statuses"),
        latest["shipment_status"].alias("latest_status"),
        latest["shipment_status_tmst"].alias("latest_status_tmst"),
    )


def _hours(start: str, end: str):
    return (F.unix_micros(end) - F.unix_micros(start)) / 3.6e9


def _status_times(status: DataFrame) -> DataFrame:
    """One row per shipment: which statuses it has, and the times of its start and completion."""
    time_of = lambda name: F.max(F.when(F.col("shipment_status") == name, F.col("shipment_status_tmst")))
    return status.groupBy("shipment_uuid").agg(
        F.collect_set("shipment_status").alias("statuses"), time_of("start").alias("started_tmst"), time_of("complete").alias("completed_tmst")
    )


def open_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Shipments that started but neither completed nor were cancelled, how long they are open and what they carry."""
    header, status, products = arrival_tables(spark, root)
    has = lambda name: F.array_contains("statuses", name)
    waiting = _status_times(status).filter(has("start") & ~has("complete") & ~has("cancel"))
    lines = products.groupBy("shipment_uuid").agg(F.count("*").alias("product_lines"), F.sum("product_qty").cast("long").alias("total_qty"))
    newest = reduce(lambda a, b: a.unionByName(b), (raw(spark, root, f).select("event_tmst") for f in FEEDS)).agg(F.max("event_tmst")).scalar()
    rows = waiting.join(header.select("shipment_uuid", "shipment_business_id", "shipment_type"), "shipment_uuid").join(lines, "shipment_uuid", "left")
    return rows.withColumn("now", newest).select(
        "shipment_uuid",
        "shipment_business_id",
        "shipment_type",
        "started_tmst",
        _hours("started_tmst", "now").alias("open_hours"),
        F.coalesce("product_lines", F.lit(0).cast("long")).alias("product_lines"),
        F.coalesce("total_qty", F.lit(0).cast("long")).alias("total_qty"),
    )


def shipment_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """How long shipments take from start to completion, per type and month of completion."""
    header, status, _ = arrival_tables(spark, root)
    done = _status_times(status).filter("started_tmst is not null and completed_tmst is not null")
    rows = done.join(header.select("shipment_uuid", "shipment_type"), "shipment_uuid").withColumn("hours", _hours("started_tmst", "completed_tmst"))
    return rows.groupBy("shipment_type", F.trunc("completed_tmst", "month").alias("month")).agg(
        F.count("*").alias("shipments"),
        F.count_if(F.col("hours") < 0).alias("before_start"),
        F.avg("hours").alias("mean_hours"),
        F.percentile_approx("hours", 0.5, 10_000).alias("median_hours"),
        F.percentile_approx("hours", 0.95, 10_000).alias("p95_hours"),
    )


def product_return_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per product, what completed shipments delivered, what completed returns brought back, and the share returned."""
    header, status, products = arrival_tables(spark, root)
    done = status.filter("shipment_status = 'complete'").select("shipment_uuid").distinct()
    rows = products.join(done, "shipment_uuid", "left_semi").join(header.select("shipment_uuid", "shipment_type"), "shipment_uuid")
    back, out = F.col("shipment_type") == "return", F.col("shipment_type").isin("ecommerce", "wholesale")
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("product_qty"))), F.lit(0)).cast("long")
    # A shipment has one row per product, so rows are shipments.
    found = rows.groupBy("product_id").agg(
        F.count_if(out).alias("delivered_shipments"), F.count_if(back).alias("returned_shipments"), total(out).alias("delivered_qty"), total(back).alias("returned_qty")
    )
    return found.withColumn("return_rate", F.try_divide(F.col("returned_qty").cast("double"), F.col("delivered_qty").cast("double")))


def top_shipments_by_events(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` shipments with the most raw deliveries across both feeds."""
    rows = _raw_both(spark, root)
    counts = rows.groupBy("shipment_business_id").agg(
        F.count_if(F.col("feed") == STATUS.name).alias("status_rows"),
        F.count_if(F.col("feed") == PRODUCTS.name).alias("products_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    )
    top = counts.orderBy(F.desc("total_rows"), F.asc("shipment_business_id")).limit(k)
    order = Window.orderBy(F.desc("total_rows"), F.asc("shipment_business_id"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "shipment_business_id", "status_rows", "products_rows", "total_rows")


def business_id_variants(spark: SparkSession, root: str) -> DataFrame:
    """Business ids that differ only in case or surrounding blanks, splitting one shipment."""
    rows = _raw_both(spark, root).filter(F.col("shipment_business_id").isNotNull())
    normalized = F.lower(F.regexp_replace("shipment_business_id", r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    return (
        rows.groupBy(normalized.alias("normalized_id"))
        .agg(F.collect_set("shipment_business_id").alias("_v"), F.count(F.lit(1)).alias("rows"))
        .filter(F.size("_v") > 1)
        .select("normalized_id", L.distinct_asc(F.col("_v")).alias("variants"), "rows")
    )


__all__ = ["A"]


# Reference SQL (DuckDB dialect, tables registered as views under their names).

TOP_SHIPMENTS_BY_EVENTS_SQL = """
WITH rows AS (
  SELECT 'status' AS feed, json_extract_string(payload, '$.event_data.shipment_business_id') AS bid FROM status_raw
  UNION ALL
  SELECT 'products', json_extract_string(payload, '$.event_data.shipment_business_id') FROM products_raw
),
counts AS (
  SELECT bid AS shipment_business_id,
         COUNT(*) FILTER (WHERE feed = 'status') AS status_rows,
         COUNT(*) FILTER (WHERE feed = 'products') AS products_rows,
         COUNT(*) AS total_rows
  FROM rows GROUP BY bid
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_rows DESC, shipment_business_id) AS INTEGER) AS rank, *
FROM counts ORDER BY total_rows DESC, shipment_business_id LIMIT 20
"""

LATE_EVENTS_SQL = """
WITH rows AS (
  SELECT 'shipment_status' AS feed, offset_id, event_id, event_tmst,
         json_extract_string(payload, '$.event_data.shipment_business_id') AS shipment_business_id FROM status_raw
  UNION ALL
  SELECT 'shipment_products', offset_id, event_id, event_tmst,
         json_extract_string(payload, '$.event_data.shipment_business_id') FROM products_raw
),
ranked AS (
  SELECT *, MAX(event_tmst) OVER (PARTITION BY feed, shipment_business_id ORDER BY offset_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM rows
)
SELECT feed, offset_id, event_id, shipment_business_id, event_tmst, newest_before,
       CAST((epoch_us(newest_before) - epoch_us(event_tmst)) / 1e6 AS DOUBLE) AS lag_seconds
FROM ranked WHERE event_tmst < newest_before
"""

# Exact columns of ingest_latency (its percentiles are approximate and checked separately).
INGEST_LATENCY_EXACT_SQL = """
WITH rows AS (
  SELECT 'shipment_status' AS feed, CAST(meta_insert_tmst AS DATE) AS load_date,
         CAST((epoch_us(meta_insert_tmst) - epoch_us(event_tmst)) / 1e6 AS DOUBLE) AS lag FROM status_raw
  UNION ALL
  SELECT 'shipment_products', CAST(meta_insert_tmst AS DATE),
         CAST((epoch_us(meta_insert_tmst) - epoch_us(event_tmst)) / 1e6 AS DOUBLE) FROM products_raw
)
SELECT feed, load_date, COUNT(*) AS rows, MIN(lag) AS min_lag_seconds, MAX(lag) AS max_lag_seconds,
       AVG(lag) AS avg_lag_seconds, COUNT(*) FILTER (WHERE lag < 0) AS loaded_before_event
FROM rows GROUP BY feed, load_date
"""
