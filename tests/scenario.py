"""Two waves of deliveries for three shipments of a hardware shop, made up for the tests.

Between them they hold a redelivery, a corrected redelivery, a late event, a
product that is dropped and comes back, an emptied shipment and one whose
products event is older than its status.
"""

import json
from datetime import datetime, timezone

from waybill.sources.tables import RAW


def _event(event_id, at, shipment, **data):
    technical, kind = {"desk": ("T-1", "wholesale"), "lamp": ("T-2", "ecommerce"), "sofa": ("T-3", "return")}[shipment]
    shared = {"shipment_id": technical, "shipment_business_id": shipment, "shipment_type": kind}
    return {"event_name": data.get("status", "contents"), "event_timestamp": at, "event_id": event_id, "event_data": shared | data}


def status(event_id, at, shipment, value):
    return _event(event_id, at, shipment, status=value, status_timestamp=at)


def products(event_id, at, shipment, **lines):
    return _event(event_id, at, shipment, products=[{"product_id": p, "product_quantity": q} for p, q in lines.items()])


STATUS_ROWS = [
    (11, "desk-begun", status("u10", "2026-02-03T08:15:00Z", "desk", "start")),
    (12, "lamp-begun", status("u11", "2026-02-03T09:40:00Z", "lamp", "start")),
    (14, "lamp-done", status("u12", "2026-02-05T17:05:00Z", "lamp", "complete")),
    (15, "lamp-done-again", status("u12", "2026-02-05T17:05:00Z", "lamp", "complete")),
    (17, "sofa-stopped", status("u13", "2026-02-04T10:00:00Z", "sofa", "cancel")),
]
PRODUCTS_WAVE_1 = [
    (21, "desk-list", products("v30", "2026-02-03T08:30:00Z", "desk", bolt=7, nut=9)),
    (23, "desk-list-late", products("v31", "2026-02-03T07:10:00Z", "desk", nut=5, gear=2)),
    (24, "lamp-list", products("v32", "2026-02-03T10:00:00Z", "lamp", bolt=1)),
    (26, "lamp-list-fixed", products("v32", "2026-02-03T10:00:00Z", "lamp", bolt=3)),
]
PRODUCTS_WAVE_2 = [
    (31, "desk-bolt-back", products("v33", "2026-02-06T09:00:00Z", "desk", gear=4, bolt=6)),
    (33, "lamp-emptied", products("v34", "2026-02-06T12:00:00Z", "lamp")),
    (34, "sofa-list-old", products("v35", "2026-02-02T06:00:00Z", "sofa", cog=8)),
]


def raw_frame(spark, rows, feed_name):
    loaded = datetime(2026, 2, 7, tzinfo=timezone.utc)
    times = [datetime.fromisoformat(doc["event_timestamp"]) for _, _, doc in rows]
    data = [(offset, doc["event_id"], at, doc["event_name"], feed_name, json.dumps(doc), loaded, path) for (offset, path, doc), at in zip(rows, times)]
    return spark.createDataFrame(data, RAW)
