"""Landing-zone ingest: scan, load-once filter, arrival offsets, raw and quarantine rows.

Pending landing files become rows of the feed's append-only raw log (valid
documents) or its quarantine (invalid ones).  A file already loaded from the
same path with the same JSON value is skipped; a file at a used path with new
content is flagged for replay (retract, then reload).  Valid new files are
numbered after the raw log's highest offset in directory-walk order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.feeds import Feed
from waybill.functions import json as J
from waybill.functions.timestamps import rfc3339_to_timestamp
from waybill.operators.sequence import dense_number
from waybill.operators.validate import validate
from waybill.session import checkpoint_root

NEW, ALREADY_LOADED, USED_PATH = "new", "already_loaded", "used_path"


def landing_scan(landing: DataFrame, feed: Feed) -> DataFrame:
    """Every landing file with its feed, folder, file name and partition date.

    ``dt`` is the date of the last folder segment written ``dt=YYYY-MM-DD``
    that names a real date; NULL when there is none.
    """
    segments = F.split(F.col("file_path"), "/")
    folder_segments = F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(0)))
    dated = F.filter(
        F.transform(
            folder_segments,
            lambda s: F.when(s.rlike(r"^dt=[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(F.substring(s, 4, 10), "yyyy-MM-dd")),
        ),
        lambda d: d.isNotNull(),
    )
    has_slash = F.instr(F.col("file_path"), "/") > 0
    return landing.select(
        F.lit(feed.name).alias("feed"),
        "file_path",
        F.when(has_slash, F.array_join(folder_segments, "/")).otherwise(F.lit("")).alias("folder"),
        F.when(has_slash, F.substring_index(F.col("file_path"), "/", -1)).otherwise(F.col("file_path")).alias("file_name"),
        F.try_element_at(dated, F.lit(-1)).alias("dt"),
        "content",
        "size_bytes",
    )


def walk_key(file_path: Column) -> Column:
    """Sort key reproducing a directory walk below the feed folder.

    A folder lists its files first, by name in code-point order, then its
    subfolders, by name, each walked the same way.  Each path becomes an
    array of (is_folder, name) pairs; arrays compare element by element.
    """
    segments = F.split(file_path, "/")
    below_feed = F.when(F.size(segments) > 1, F.slice(segments, 2, F.size(segments) - 1)).otherwise(segments)
    last = F.size(below_feed) - 1
    return F.transform(
        below_feed,
        lambda s, i: F.struct(F.when(i < last, 1).otherwise(0).alias("is_folder"), s.alias("name")),
    )


def digest(canonical: Column) -> Column:
    """A short text that is equal for equal JSON values, given their canonical text."""
    return F.sha2(canonical, 256)


def load_digests(raw: DataFrame) -> DataFrame:
    """Raw rows with ``content_digest``, worked out from the payload where the log does not hold it."""
    if "content_digest" in raw.columns:
        return raw
    return raw.withColumn("content_digest", digest(J.canonical(F.try_parse_json("payload"))))


def load_dispositions(landing: DataFrame, raw: DataFrame, feed: Feed | None = None) -> DataFrame:
    """Landing rows plus ``disposition``: new, already_loaded or used_path.

    Only raw rows whose path occurs in the landing batch are compared; if
    their list is small, Spark broadcasts it and the raw log is filtered where
    it is scanned.  Contents are compared by their digests.
    """
    paths = landing.select(F.col("file_path").alias("_path")).distinct()
    prior = (
        load_digests(raw.withColumnRenamed("meta_source_file_path", "_path").join(paths, "_path", "left_semi"))
        .select("_path", F.col("content_digest").alias("_prior"))
    )
    current = landing.select("file_path", digest(J.canonical_text(F.col("content"))).alias("_canon"))
    matched = (
        current.join(prior, current.file_path == prior._path, "left")
        .groupBy("file_path")
        .agg(
            F.count("_path").alias("_loads"),
            F.max(F.coalesce(F.col("_canon") == F.col("_prior"), F.lit(False))).alias("_same"),
        )
        .select(
            "file_path",
            F.when(F.col("_loads") == 0, NEW).when(F.col("_same"), ALREADY_LOADED).otherwise(USED_PATH).alias("disposition"),
        )
    )
    return landing.join(matched, "file_path")


def raw_high_water(raw: DataFrame) -> DataFrame:
    """One row: the raw log's highest offset, 0 when empty."""
    return raw.agg(F.coalesce(F.max("offset_id"), F.lit(0)).cast("bigint").alias("_start"))


def assign_offsets(valid_new: DataFrame, raw: DataFrame) -> DataFrame:
    """Number valid new files after the raw log's highest offset, in walk order."""
    numbered = dense_number(valid_new, [walk_key(F.col("file_path")), F.col("file_path")], out="_seq")
    start = raw_high_water(raw).scalar()
    return numbered.withColumn("offset_id", (start + F.col("_seq")).cast("bigint")).drop("_seq")


def envelope(doc: Column) -> list[Column]:
    """Envelope columns readable from a parsed document (NULL where not readable)."""
    return [
        J.get_string(doc, "event_id").alias("event_id"),
        J.get_string(doc, "event_name").alias("event_name"),
        rfc3339_to_timestamp(J.get_string(doc, "event_timestamp")).alias("event_tmst"),
    ]


def classify(landing: DataFrame, raw: DataFrame, feed: Feed) -> DataFrame:
    """Landing rows with disposition, violations, validity, envelope and canonical payload.

    The parsed document is reduced to the columns later steps need, so the
    frame can be checkpointed and shared by the raw, quarantine and count
    outputs without parsing anything again.
    """
    checked = validate(load_dispositions(landing, raw, feed), feed)
    return checked.select(
        *[c for c in checked.columns if c != "doc"],
        *envelope(F.col("doc")),
        F.when(F.col("is_valid"), J.canonical(F.col("doc"))).alias("payload_json"),
    )


def raw_rows(numbered: DataFrame, feed: Feed, as_of: Column) -> DataFrame:
    """Raw log rows for classified, numbered landing rows."""
    return numbered.select(
        "offset_id",
        "event_id",
        "event_tmst",
        "event_name",
        F.lit(feed.name).alias("event_type"),
        F.col("payload_json").alias("payload"),
        as_of.alias("meta_insert_tmst"),
        F.col("file_path").alias("meta_source_file_path"),
        digest(F.col("payload_json")).alias("content_digest"),
    )


def quarantine_rows(classified: DataFrame, as_of: Column) -> DataFrame:
    """Quarantine rows for invalid landing rows: readable envelope, text and all violations."""
    return classified.filter(~F.col("is_valid")).select(
        "file_path",
        "event_id",
        "event_name",
        "event_tmst",
        F.col("content").alias("payload"),
        F.array_join("errors", "; ").alias("error_message"),
        as_of.alias("meta_insert_tmst"),
    )


def ingest(landing: DataFrame, raw: DataFrame, feed: Feed, as_of: Column | None = None, watch: Callable[[DataFrame], DataFrame] = lambda classified: classified):
    """Validate, filter and number one landing batch.

    Returns ``(raw_rows, quarantine_rows, classified)`` where ``classified``
    has one row per landing file with ``disposition`` and ``is_valid``.
    Raw rows, quarantine rows and counts are complementary filters of one
    classified frame, which is checkpointed once (reliable storage, not
    executor memory), so a lost executor costs a re-read, not a re-parse.
    ``watch`` can attach an observation to that frame before it is computed.
    """
    as_of = as_of if as_of is not None else F.current_timestamp()
    checkpoint_root(landing.sparkSession)
    classified = watch(classify(landing, raw, feed)).checkpoint(eager=True)
    to_load = classified.filter(F.col("is_valid") & (F.col("disposition") != ALREADY_LOADED))
    loaded = raw_rows(assign_offsets(to_load, raw), feed, as_of)
    quarantined = quarantine_rows(classified.filter(F.col("disposition") != ALREADY_LOADED), as_of)
    return loaded, quarantined, classified


def ingest_counts(classified: DataFrame, feed: Feed) -> DataFrame:
    """Processed, loaded, quarantined and skipped file counts of one feed's batch."""
    skipped = F.col("disposition") == ALREADY_LOADED
    return classified.agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(~skipped & F.col("is_valid")).alias("loaded"),
        F.count_if(~skipped & ~F.col("is_valid")).alias("quarantined"),
        F.count_if(skipped).alias("skipped"),
    ).select(F.lit(feed.name).alias("feed"), "processed", "loaded", "quarantined", "skipped")


def retract(raw: DataFrame, paths: DataFrame) -> DataFrame:
    """Raw rows minus every row loaded from one of ``paths`` (column ``file_path``)."""
    gone = paths.select(F.col("file_path").alias("meta_source_file_path")).distinct()
    return raw.join(gone, "meta_source_file_path", "left_anti").select(*raw.columns)
