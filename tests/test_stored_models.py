"""Stored ingest, incremental event-time models and header history, on made-up deliveries with results worked out by hand."""

import json

from pyspark.sql import functions as F

from tests.scenario import  STATUS_ROWS, products, raw_frame, status
from waybill.feeds import PRODUCTS, STATUS
from waybill.operators import arrival
from waybill.operators.cleanse import cleanse
from waybill.plans.jobs import run_ingest
from waybill.plans.store import TableStore
from waybill.sources.landing import landing_files
from waybill.sources.tables import INGEST_RUNS, LANDING, QUARANTINE, RAW


def stamp():
    return F.lit("2026-02-07 00:00:00").cast("timestamp")


def test_landing_folder_is_loaded_once(spark, tmp_path):
    folder = tmp_path / "shipment_status"
    (folder / "dt=2026-02-03").mkdir(parents=True)
    good = json.dumps(status("u10", "2026-02-03T08:15:00Z", "desk", "start"))
    texts = {"dt=2026-02-03/a+b c.json": good, "dt=2026-02-03/empty.json": "", "dt=2026-02-03/_x.json": good.replace("u10", "u12"), "dt=2026-02-03/.x.json": "?", "50%25.JSON": good.replace("u10", "u11"), "broken, half.tmp": good[:40]}
    for name, text in texts.items():
        (folder / name).write_text(text)
    files = landing_files(spark, str(folder))
    assert {r.file_path: r.content for r in files.collect()} == {f"shipment_status/{n}": t for n, t in texts.items()}

    store, earlier = TableStore(spark, str(tmp_path / "store")), raw_frame(spark, STATUS_ROWS, STATUS.name)
    for _ in range(2):
        run_ingest(STATUS, files, store, earlier, stamp())
        loaded = store.appended("raw_status", RAW).orderBy("offset_id").collect()
        assert [(r.offset_id, r.meta_source_file_path) for r in loaded] == [
            (18, "shipment_status/50%25.JSON"),
            (19, "shipment_status/dt=2026-02-03/_x.json"),
            (20, "shipment_status/dt=2026-02-03/a+b c.json"),
        ]
        refused = store.appended("quarantine_status", QUARANTINE).collect()
        assert sorted((r.file_path, r.error_message) for r in refused) == [(f"shipment_status/{n}", "$:not_json") for n in ("broken, half.tmp", "dt=2026-02-03/.x.json", "dt=2026-02-03/empty.json")]
    counts = store.appended("ingest_runs", INGEST_RUNS).select("processed", "loaded", "quarantined", "skipped").collect()
    assert sorted(map(tuple, counts)) == [(6, 0, 0, 6), (6, 3, 3, 0)]


def test_raw_log_keeps_digests_and_ranges_of_offsets(spark, tmp_path):
    store, earlier = TableStore(spark, str(tmp_path)), raw_frame(spark, STATUS_ROWS, STATUS.name)
    text = json.dumps(STATUS_ROWS[0][2])

    def land(day, count):
        files = [(f"shipment_status/{day}-{i:03}", None, 1, text.replace("u10", f"{day}{i}")) for i in range(count)]
        run_ingest(STATUS, spark.createDataFrame(files, LANDING), store, earlier, stamp())

    land("a", 60)
    # From here on the payloads of loaded rows are not needed to tell which files are loaded.
    earlier = earlier.withColumn("payload", F.raise_error(F.lit("payload read")))
    land("a", 80)
    log = spark.read.parquet(f"{tmp_path}/raw_status/log")
    assert log.agg(F.min("offset_id"), F.max("offset_id"), F.count("content_digest")).first() == (18, 97, 80)
    ranges = sorted(log.groupBy(F.input_file_name()).agg(F.min("offset_id").alias("low"), F.max("offset_id").alias("high")).select("low", "high").collect())
    assert len(ranges) > 2 and all(a.high < b.low for a, b in zip(ranges, ranges[1:]))


def test_header_history_follows_event_time(spark):
    def typed(event, kind):
        event["event_data"]["shipment_type"] = kind
        return event

    states = [
        (1, "a", typed(status("h1", "2026-02-01T00:00:00Z", "desk", "start"), "return")),
        (2, "b", typed(status("h2", "2026-02-04T00:00:00Z", "desk", "complete"), "return")),
        (3, "late", typed(status("h3", "2026-02-02T00:00:00Z", "desk", "start"), "ecommerce")),
        (9, "tied", typed(status("h4", "2026-02-03T00:00:00Z", "desk", "start"), "wholesale")),
    ]
    lists = [(4, "c", typed(products("h5", "2026-02-03T00:00:00Z", "desk", nut=1), "ecommerce"))]
    both = cleanse(raw_frame(spark, states, STATUS.name), STATUS, stamp()).unionByName(cleanse(raw_frame(spark, lists, PRODUCTS.name), PRODUCTS, stamp()))
    day = F.date_format("valid_from", "d"), F.date_format("valid_to", "d")
    found = arrival.header_history(both).select(*day, "shipment_type").collect()
    assert sorted(map(tuple, found)) == [("1", "2", "return"), ("2", "4", "ecommerce"), ("4", None, "return")]
