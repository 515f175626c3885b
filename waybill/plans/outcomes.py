"""What became of deliveries and shipments: fates of raw rows, follow-up of quarantined files, daily flow."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.feeds import FEEDS, PRODUCTS, STATUS, Feed
from waybill.functions import json as J
from waybill.operators import ingest as I
from waybill.plans.common import arrival_tables, landing, raw


def delivery_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """For each raw row of both feeds: is it still in force in the curated tables, and if not, which later row replaced it?

    A redelivered event supersedes its earlier deliveries.  Of the rest, a status
    is outdated by a later event with the same status of the same shipment, a
    products event by any later products event of its shipment.
    """
    doc = F.try_parse_json("payload")
    frames = []
    for feed in FEEDS:
        shipment = J.get_string(doc, "event_data", "shipment_business_id")
        key = F.concat(shipment, J.get_string(doc, "event_data", "status")) if feed.name == STATUS.name else shipment
        rows = raw(spark, root, feed).select("offset_id", "event_id", shipment.alias("shipment"), key.alias("key"))
        newest = rows.groupBy("event_id").agg(F.max("offset_id").alias("newest"))
        frames.append(rows.join(newest, "event_id").withColumn("feed", F.lit(feed.name)))
    rows = reduce(DataFrame.unionByName, frames)
    events = rows.filter("offset_id = newest")
    winners = events.groupBy("feed", "key").agg(F.max("offset_id").alias("winner"))
    # Products jobs run after status jobs, so a products row supplies the header if there is one.
    order = F.struct((F.col("feed") == PRODUCTS.name).alias("last"), "offset_id")
    headers = events.groupBy("shipment").agg(F.max(order).alias("header"))
    current, superseded = F.col("offset_id") == F.col("winner"), F.col("offset_id") < F.col("newest")
    return rows.join(winners, ["feed", "key"], "left").join(headers, "shipment", "left").select(
        "feed",
        "offset_id",
        "event_id",
        F.when(superseded, "superseded").when(current, "current").otherwise("outdated").alias("outcome"),
        F.when(superseded, F.col("newest")).when(~current, F.col("winner")).alias("replaced_by"),
        F.coalesce(~superseded & (F.col("header") == order), F.lit(False)).alias("supplies_header"),
    )


def quarantine_recovery(spark: SparkSession, root: str) -> DataFrame:
    """For each file refused by an ingest run: has its event arrived intact since, or must the sender deliver it again?

    Rows of the raw log count as earlier than all landing files.
    """

    def followed(feed: Feed) -> DataFrame:
        stored = raw(spark, root, feed)
        fresh = I.classify(landing(spark, root, feed), stored, feed).filter(F.col("disposition") != I.ALREADY_LOADED)
        fresh = fresh.select("file_path", "event_id", "modified_tmst", "is_valid").checkpoint()
        intact = fresh.filter("is_valid").select("event_id", F.struct("modified_tmst", "file_path").alias("arrived"))
        intact = intact.unionByName(stored.select("event_id", F.lit(None).cast(intact.schema["arrived"].dataType).alias("arrived")))
        refused = fresh.filter("not is_valid").select("file_path", "event_id", "modified_tmst")
        later = F.min(F.when(F.col("arrived.modified_tmst") > F.col("modified_tmst"), F.col("arrived"))).alias("later")
        found = refused.join(intact.withColumn("found", F.lit(True)), "event_id", "left").groupBy("file_path", "event_id").agg(later, F.max("found").alias("found"))
        state = F.when(F.col("event_id").isNull(), "unidentified").when(F.col("later").isNotNull(), "recovered").when(F.col("found"), "earlier_only").otherwise("missing")
        return found.select(F.lit(feed.name).alias("feed"), "file_path", "event_id", state.alias("state"), F.col("later.file_path").alias("recovered_by"))

    return reduce(DataFrame.unionByName, [followed(feed) for feed in FEEDS])


def daily_flow(header: DataFrame, status: DataFrame) -> DataFrame:
    """Per day and shipment type: shipments started, completed and cancelled, and how many were open at the day's end.

    A shipment is open from its start until it is completed or cancelled,
    whichever comes first; one that ended before it started never is.
    """
    rows = status.filter("shipment_status_tmst is not null").join(header.select("shipment_uuid", "shipment_type"), "shipment_uuid")
    rows = rows.select("shipment_uuid", "shipment_type", "shipment_status", F.to_date("shipment_status_tmst").alias("day"))
    on = lambda name: F.min(F.when(F.col("shipment_status") == name, F.col("day")))
    spans = rows.groupBy("shipment_uuid", "shipment_type").agg(on("start").alias("start"), F.least(on("complete"), on("cancel")).alias("end"))
    spans = spans.filter("start is not null and (end is null or end > start)")
    moves = spans.select("shipment_type", F.inline(F.array(F.struct(F.col("start").alias("day"), F.lit(1).alias("move")), F.struct(F.col("end").alias("day"), F.lit(-1).alias("move")))))
    count = lambda name: F.count_if(F.col("shipment_status") == name)
    days = rows.groupBy("day", "shipment_type").agg(count("start").alias("started"), count("complete").alias("completed"), count("cancel").alias("cancelled"))
    moved = moves.filter("day is not null").groupBy("day", "shipment_type").agg(F.sum("move").alias("move"))
    # One row for each day and type is left, so a window over a type's days is small.
    so_far = F.sum(F.coalesce("move", F.lit(0))).over(Window.partitionBy("shipment_type").orderBy("day"))
    return days.join(moved, ["day", "shipment_type"], "left").select("day", "shipment_type", "started", "completed", "cancelled", so_far.alias("open_at_end"))


def daily_shipment_flow(spark: SparkSession, root: str) -> DataFrame:
    """How many shipments of each type started, ended and were open, day by day."""
    header, status, _ = arrival_tables(spark, root)
    return daily_flow(header, status)
