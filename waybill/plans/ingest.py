"""Ingest queries: landing scan, validation, routing, load-once filter, offsets, raw and quarantine rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.feeds import FEEDS, PRODUCTS, STATUS, Feed
from waybill.operators import ingest as I
from waybill.operators.validate import contract_checks, error_kind, validate
from waybill.plans.common import build_time, landing, raw, session_ready
from waybill.plans.jobs import run_ingest
from waybill.plans.store import TableStore
from waybill.session import checkpoint_root, fresh_workdir
from waybill.sources.tables import INGEST_RUNS, QUARANTINE, RAW, read_table


def _both(fn) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), [fn(feed) for feed in FEEDS])


def landing_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every pending landing file of both feeds with its folder, name, date and text."""
    return _both(lambda f: I.landing_scan(landing(spark, root, f), f))


def _validated(spark, root, feed: Feed) -> DataFrame:
    return validate(landing(spark, root, feed), feed)


def validate_feed(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    return _validated(spark, root, feed).select("file_path", "is_valid", "errors")


def validate_status(spark: SparkSession, root: str) -> DataFrame:
    """Each status landing file checked against the status feed schema."""
    return validate_feed(spark, root, STATUS)


def validate_products(spark: SparkSession, root: str) -> DataFrame:
    """Each products landing file checked against the products feed schema."""
    return validate_feed(spark, root, PRODUCTS)


def validate_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Each published feed schema version accepted or rejected, with the reason."""
    return contract_checks(read_table(session_ready(spark), root, "feed_schemas"))


def route_events(spark: SparkSession, root: str) -> DataFrame:
    """Every landing file routed to exactly one target: raw or quarantine."""
    return _both(
        lambda f: _validated(spark, root, f).select(
            F.lit(f.name).alias("feed"), "file_path", F.when(F.col("is_valid"), "raw").otherwise("quarantine").alias("target")
        )
    )


def quarantine_feed(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    checked = _validated(spark, root, feed)
    readable = checked.select(*[c for c in checked.columns if c != "doc"], *I.envelope(F.col("doc")))
    store = TableStore(spark, fresh_workdir(spark, "quarantine"))
    store.append(f"quarantine_{feed.short}", I.quarantine_rows(readable, build_time()))
    return store.appended(f"quarantine_{feed.short}", QUARANTINE).drop("meta_insert_tmst")


def quarantine_status(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine rows of the invalid status landing files."""
    return quarantine_feed(spark, root, STATUS)


def quarantine_products(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine rows of the invalid products landing files."""
    return quarantine_feed(spark, root, PRODUCTS)


def quarantine_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and kind of violation, how many landing files fail validation."""
    return _both(
        lambda f: _validated(spark, root, f)
        .select("file_path", F.explode("errors").alias("e"))
        .select("file_path", error_kind(F.col("e")).alias("kind"))
        .distinct()
        .groupBy("kind")
        .agg(F.count(F.lit(1)).alias("files"))
        .select(F.lit(f.name).alias("feed"), "kind", "files")
    )


def new_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Load-once filter: each landing file is new, already loaded, or landed again at a used path."""
    return _both(
        lambda f: I.load_dispositions(landing(spark, root, f), raw(spark, root, f), f).select(
            F.lit(f.name).alias("feed"), "file_path", "disposition"
        )
    )


def ingested(spark: SparkSession, root: str, *feeds: Feed) -> TableStore:
    """A new store that holds what one ingest run over the feeds' landing zones appends."""
    store = TableStore(spark, fresh_workdir(spark, "ingest"))
    for feed in feeds:
        run_ingest(feed, landing(spark, root, feed), store, raw(spark, root, feed), build_time())
    return store


def arrival_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Raw offsets for the valid new landing files of each feed, in walk order after the raw log."""
    store = ingested(spark, root, *FEEDS)
    return _both(lambda f: store.appended(f"raw_{f.short}", RAW).select(F.lit(f.name).alias("feed"), F.col("meta_source_file_path").alias("file_path"), "offset_id"))


RAW_OUT = ["offset_id", "event_id", "event_tmst", "event_name", "event_type", "payload", "meta_source_file_path"]


def ingest_status_files(spark: SparkSession, root: str) -> DataFrame:
    """Rows appended to the status raw log by one ingest run over the status landing zone."""
    return ingested(spark, root, STATUS).appended(f"raw_{STATUS.short}", RAW).select(*RAW_OUT)


def ingest_products_files(spark: SparkSession, root: str) -> DataFrame:
    """Rows appended to the products raw log by one ingest run over the products landing zone."""
    return ingested(spark, root, PRODUCTS).appended(f"raw_{PRODUCTS.short}", RAW).select(*RAW_OUT)


def ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: files processed, loaded, quarantined and skipped as already loaded."""
    return ingested(spark, root, *FEEDS).appended("ingest_runs", INGEST_RUNS).drop("meta_insert_tmst")


def ingest_quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine rows of one ingest run over both feeds: invalid files that were not loaded before."""
    store = ingested(spark, root, *FEEDS)
    return _both(lambda f: store.appended(f"quarantine_{f.short}", QUARANTINE).drop("meta_insert_tmst").select(F.lit(f.name).alias("feed"), "*"))


def ingest_landing_zone(spark: SparkSession, root: str) -> DataFrame:
    """What the stored raw logs and quarantines gain when both landing zones are ingested, then offered once more."""
    store = ingested(spark, root, *FEEDS)
    for feed in FEEDS:
        run_ingest(feed, landing(spark, root, feed), store, raw(spark, root, feed), build_time())

    def gained(feed: Feed) -> DataFrame:
        loaded = store.appended(f"raw_{feed.short}", RAW).withColumnRenamed("meta_source_file_path", "file_path")
        refused = store.appended(f"quarantine_{feed.short}", QUARANTINE).withColumn("offset_id", F.lit(None).cast("bigint"))
        sides = [df.select(F.lit(feed.name).alias("feed"), "file_path", F.lit(target).alias("target"), "offset_id", "event_id", "event_tmst") for target, df in (("raw", loaded), ("quarantine", refused))]
        return sides[0].unionByName(sides[1])

    return _both(gained)


def _replaced(spark, root, feed: Feed) -> DataFrame:
    return I.load_dispositions(landing(spark, root, feed), raw(spark, root, feed), feed).filter(
        F.col("disposition") == I.USED_PATH
    )


def retract_source_files(spark: SparkSession, root: str) -> DataFrame:
    """Both raw logs after removing every row of a path that landed again with new content."""
    store = TableStore(spark, fresh_workdir(spark, "retract"))
    return _both(
        lambda f: store.write(f"raw_{f.short}", I.retract(raw(spark, root, f), _replaced(spark, root, f).select("file_path"))).select(
            F.lit(f.name).alias("feed"), "offset_id", "event_id", "event_tmst", "event_name", "payload", "meta_source_file_path"
        )
    )


def corrected_raw(spark: SparkSession, root: str, feed: Feed) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Replay a feed's replaced files: the raw rows kept, the rows reloaded, and quarantine rows of files now invalid."""
    original = raw(spark, root, feed)
    checkpoint_root(spark)
    # Both frames are small beside the raw log and read several times.
    replaced = _replaced(spark, root, feed).checkpoint()
    kept = I.retract(original, replaced.select("file_path"))
    checked = I.classify(replaced.drop("disposition"), original.limit(0), feed).drop("disposition").checkpoint()
    reloaded = I.raw_rows(I.assign_offsets(checked.filter("is_valid"), original), feed, build_time())
    return kept, reloaded, I.quarantine_rows(checked, build_time())


def reload_replaced_files(spark: SparkSession, root: str) -> DataFrame:
    """Status raw log after replaying replaced files: old rows retracted, new content loaded."""
    kept, reloaded, refused = corrected_raw(spark, root, STATUS)
    store = TableStore(spark, fresh_workdir(spark, "reload"))
    store.append(f"quarantine_{STATUS.short}", refused)
    return store.write(f"raw_{STATUS.short}", kept.unionByName(reloaded.select(*kept.columns))).select(*RAW_OUT)
