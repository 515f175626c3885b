"""Queries over a folder that holds the made-up deliveries, with results worked out by hand."""

import json
from datetime import date, datetime, timezone

import pytest

from tests.scenario import PRODUCTS_WAVE_1, PRODUCTS_WAVE_2, STATUS_ROWS, products, raw_frame, status
from waybill.feeds import PRODUCTS, STATUS
from waybill.functions.keys import uuid5
from waybill.plans import curate, outcomes, reports
from waybill.sources.tables import LANDING

CUT_OFF = json.dumps(status("u30", "2026-02-08T08:00:00Z", "desk", "start")).replace('"status": "start"', '"status": "begun"')
FILES = {
    STATUS: [
        ("desk-done", 8, json.dumps(status("u20", "2026-02-08T08:00:00Z", "desk", "complete"))),
        ("again", 8, json.dumps(STATUS_ROWS[0][2]).replace("wholesale", "shop")),
        ("bad-then-good", 7, CUT_OFF),
        ("good", 9, CUT_OFF.replace("begun", "start")),
        ("bad-for-good", 9, CUT_OFF.replace("u30", "u31")),
        ("noise", 9, "?"),
    ],
    PRODUCTS: [("sofa-emptied", 8, json.dumps(products("v40", "2026-02-08T08:00:00Z", "sofa")))],
}


def landed(spark, feed):
    return spark.createDataFrame([(name, datetime(2026, 2, day, tzinfo=timezone.utc), len(text), text) for name, day, text in FILES[feed]], LANDING)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("shop")
    for feed, rows in ((STATUS, STATUS_ROWS), (PRODUCTS, PRODUCTS_WAVE_1 + PRODUCTS_WAVE_2)):
        raw_frame(spark, rows, feed.name).write.parquet(f"{root}/{feed.raw_table}.parquet")
        landed(spark, feed).write.parquet(f"{root}/{feed.landing_table}.parquet")
    return str(root)


def rows(frame, *columns):
    return sorted((tuple(r) for r in frame.select(*columns).collect()), key=str)


def test_fates_of_deliveries(spark, shop):
    found = {r.offset_id: (r.outcome, r.replaced_by, r.supplies_header) for r in outcomes.delivery_outcomes(spark, shop).collect()}
    current = {11: False, 12: False, 15: False, 17: False, 31: True, 33: True, 34: True}
    assert found == {k: ("current", None, v) for k, v in current.items()} | {
        14: ("superseded", 15, False),
        24: ("superseded", 26, False),
        21: ("outdated", 31, False),
        23: ("outdated", 31, False),
        26: ("outdated", 33, False),
    }


def test_follow_up_of_quarantined_files(spark, shop):
    found = rows(outcomes.quarantine_recovery(spark, shop), "file_path", "event_id", "state", "recovered_by")
    assert found == [
        ("again", "u10", "earlier_only", None),
        ("bad-for-good", "u31", "missing", None),
        ("bad-then-good", "u30", "recovered", "good"),
        ("noise", None, "unidentified", None),
    ]


def test_daily_flow(spark, shop):
    found = rows(outcomes.daily_shipment_flow(spark, shop), "day", "shipment_type", "started", "completed", "cancelled", "open_at_end")
    assert found == [
        (date(2026, 2, 3), "ecommerce", 1, 0, 0, 1),
        (date(2026, 2, 3), "wholesale", 1, 0, 0, 1),
        (date(2026, 2, 4), "return", 0, 0, 1, 0),
        (date(2026, 2, 5), "ecommerce", 0, 1, 0, 0),
    ]


def test_latest_events_and_lineage(spark, shop):
    assert rows(curate.latest_products_event(spark, shop), "shipment_business_id", "offset_id", "products_count", "file_paths") == [
        ("desk", 31, 2, ["desk-bolt-back", "desk-list", "desk-list-late"]),
        ("lamp", 33, 0, ["lamp-emptied", "lamp-list", "lamp-list-fixed"]),
        ("sofa", 34, 1, ["sofa-list-old"]),
    ]
    assert rows(curate.latest_status_event(spark, shop), "shipment_business_id", "event_name", "offset_id") == [("desk", "start", 11), ("lamp", "complete", 15), ("lamp", "start", 12), ("sofa", "cancel", 17)]
    lineage = {r.records: r.meta_source_file_path_lst for r in curate.lineage_rollup(spark, shop).collect()}
    assert lineage[2] == ["sofa-list-old", "sofa-stopped"] and len(lineage[4]) in (4, 6)
    assert rows(curate.shipments_without_products(spark, shop), "shipment_business_id", "event_id", "earlier_products") == [("lamp", "v34", ["bolt"])]


def test_open_and_finished_shipments(spark, shop):
    assert rows(reports.open_shipments(spark, shop), "shipment_business_id", "product_lines", "total_qty") == [("desk", 2, 10)]
    assert rows(reports.shipment_status_timeline(spark, shop), "statuses", "latest_status") == [(["cancel"], "cancel"), (["start", "complete"], "complete"), (["start"], "start")]
    assert rows(reports.redelivery_report(spark, shop), "feed", "event_id", "deliveries") == [("shipment_products", "v32", 2), ("shipment_status", "u12", 2)]
