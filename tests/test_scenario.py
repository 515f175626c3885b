"""The made-up deliveries through cleanse and both curating policies, with results worked out by hand."""

import pytest
from pyspark.sql import functions as F

from tests.scenario import PRODUCTS_WAVE_1, PRODUCTS_WAVE_2, STATUS_ROWS, raw_frame
from waybill.feeds import PRODUCTS, STATUS
from waybill.plans.jobs import run_cleanse, run_curate
from waybill.plans.store import Ledger, TableStore


def stamp():
    return F.lit("2026-02-07 00:00:00").cast("timestamp")


def cleanse_both(spark, store, log, products, batch_size=None):
    for feed, rows in ((STATUS, STATUS_ROWS), (PRODUCTS, products)):
        run_cleanse(feed, raw_frame(spark, rows, feed.name), store, log, batch_size=batch_size, as_of=stamp())


def headers(frame):
    return {r.shipment_business_id: r.meta_source_latest_file_path for r in frame.collect()}


def lines(products, header):
    named = products.join(header.select("shipment_uuid", "shipment_business_id"), "shipment_uuid")
    return {(r.shipment_business_id, r.product_id): (r.product_qty, sorted(r.meta_source_file_path_lst)) for r in named.collect()}


@pytest.mark.parametrize("batch_size", [None, 1, 2])
def test_last_arrival_wins(spark, tmp_path, batch_size):
    store, log = TableStore(spark, str(tmp_path)), Ledger(spark, str(tmp_path))

    def wave(products):
        cleanse_both(spark, store, log, products, batch_size)
        for feed in (STATUS, PRODUCTS):
            run_curate(feed, None, store, log, batch_size=batch_size, as_of=stamp())
        return lines(store.read("shipment_product"), store.read("shipment"))

    found = wave(PRODUCTS_WAVE_1)
    assert {r.event_id: r.raw_offset_id_lst for r in store.read("cln_status").collect()} == {"u10": [11], "u11": [12], "u12": [15, 14], "u13": [17]}
    assert {r.event_id: r.raw_offset_id_lst for r in store.read("cln_products").collect()} == {"v30": [21], "v31": [23], "v32": [26, 24]}
    assert headers(store.read("shipment")) == {"desk": "desk-list-late", "lamp": "lamp-list-fixed", "sofa": "sofa-stopped"}
    assert found == {
        ("desk", "nut"): (5, ["desk-list", "desk-list-late"]),
        ("desk", "gear"): (2, ["desk-list-late"]),
        ("lamp", "bolt"): (3, ["lamp-list", "lamp-list-fixed"]),
    }

    found = wave(PRODUCTS_WAVE_1 + PRODUCTS_WAVE_2)
    assert headers(store.read("shipment")) == {"desk": "desk-bolt-back", "lamp": "lamp-emptied", "sofa": "sofa-list-old"}
    files = {r.shipment_business_id: sorted(r.meta_source_file_path_lst) for r in store.read("shipment").collect()}
    assert files["lamp"] == ["lamp-begun", "lamp-done", "lamp-done-again", "lamp-emptied", "lamp-list", "lamp-list-fixed"]
    # The bolt was missing from the list in between, so its files start anew.
    assert found == {
        ("desk", "gear"): (4, ["desk-bolt-back", "desk-list-late"]),
        ("desk", "bolt"): (6, ["desk-bolt-back"]),
        ("sofa", "cog"): (8, ["sofa-list-old"]),
    }
    names = store.read("shipment").select("shipment_uuid", "shipment_business_id")
    statuses = store.read("shipment_status").join(names, "shipment_uuid").select("shipment_business_id", "shipment_status").collect()
    assert sorted(map(tuple, statuses)) == [("desk", "start"), ("lamp", "complete"), ("lamp", "start"), ("sofa", "cancel")]


def test_failed_batch_is_logged_whole_and_resumed(spark, tmp_path):
    store, log = TableStore(spark, str(tmp_path)), Ledger(spark, str(tmp_path))
    raw = raw_frame(spark, STATUS_ROWS, STATUS.name)
    reason = "x" * 5000

    def fail(job, batch):
        if batch.batch_id == 2:
            raise RuntimeError(reason)

    with pytest.raises(RuntimeError):
        run_cleanse(STATUS, raw, store, log, batch_size=2, as_of=stamp(), on_batch=fail)
    failed = log.frame().filter("status = 'failed'").first()
    assert (failed.from_id_exclusive, failed.to_id_inclusive, failed.error_message) == (12, 15, reason)
    run_cleanse(STATUS, raw, store, log, batch_size=2, as_of=stamp())
    assert log.resume_offset(failed.job_name) == 17
    assert store.read("cln_status").count() == 4
