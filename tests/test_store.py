"""Tables that change together, part by part, on made-up deliveries."""

import pytest
from pyspark.sql import functions as F

from tests.scenario import PRODUCTS_WAVE_1, PRODUCTS_WAVE_2, STATUS_ROWS, products, raw_frame, status
from waybill.feeds import PRODUCTS, STATUS
from waybill.plans import jobs
from waybill.plans.store import Ledger, TableStore

TABLES = ("shipment", "shipment_status", "shipment_product")


def stamp():
    return F.lit("2026-02-07 00:00:00").cast("timestamp")


def rows(spark, root):
    """All curated rows as a reader sees them who opens the store anew."""
    tables = [TableStore(spark, root).read(name) for name in TABLES]
    return [sorted(map(str, t.collect())) if t else None for t in tables]


def files(root, name):
    return {p: p.stat().st_mtime_ns for p in (root / name).rglob("*.parquet")}


def load(spark, root, deliveries, products_rows):
    store, log = TableStore(spark, root), Ledger(spark, root)
    for feed, given in ((STATUS, deliveries), (PRODUCTS, products_rows)):
        jobs.run_cleanse(feed, raw_frame(spark, given, feed.name), store, log, as_of=stamp())
    for feed in (STATUS, PRODUCTS):
        jobs.run_curate(feed, None, store, log, as_of=stamp())
    return store, log


def test_readers_see_a_batch_whole_or_not_at_all(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    store, log = load(spark, root, STATUS_ROWS, PRODUCTS_WAVE_1)
    before = rows(spark, root)
    jobs.run_cleanse(PRODUCTS, raw_frame(spark, PRODUCTS_WAVE_1 + PRODUCTS_WAVE_2, PRODUCTS.name), store, log, as_of=stamp())
    update, append = TableStore.update, Ledger.append

    def crash_after(writes):
        left = [writes]

        def spend():
            if not left[0]:
                raise SystemExit("crashed")
            left[0] -= 1

        monkeypatch.setattr(TableStore, "update", lambda *a, **k: (spend(), update(*a, **k))[1])
        monkeypatch.setattr(Ledger, "append", lambda *a, **k: (spend(), append(*a, **k))[1])

    for writes in range(3):
        crash_after(writes)
        with pytest.raises(SystemExit):
            jobs.run_curate(PRODUCTS, None, TableStore(spark, root), Ledger(spark, root), as_of=stamp())
        assert rows(spark, root) == before
    monkeypatch.setattr(TableStore, "update", update)
    monkeypatch.setattr(Ledger, "append", append)
    jobs.run_curate(PRODUCTS, None, TableStore(spark, root), Ledger(spark, root), as_of=stamp())
    after = rows(spark, root)
    assert after[0] != before[0] and after[1] == before[1] and after[2] != before[2]


def test_batch_leaves_other_parts_alone(spark, tmp_path):
    many = [(i, f"file-{i}", status(f"e{i}", "2026-02-03T08:15:00Z", "desk", "start")) for i in range(1, 101)]
    for i, _, event in many:
        event["event_data"]["shipment_business_id"] = f"order {i}"
    store, log = load(spark, str(tmp_path), many, [])
    kept = {name: files(tmp_path, name) for name in ("cln_status", "shipment", "shipment_status")}
    seen = log.versions(STATUS.job_name("curate"))
    late = status("e101", "2026-02-04T08:15:00Z", "desk", "complete")
    late["event_data"]["shipment_business_id"] = "order 7"
    jobs.run_cleanse(STATUS, raw_frame(spark, [*many, (101, "late", late)], STATUS.name), store, log, as_of=stamp())
    # The next job reads the one part that changed, not the table.
    changed = jobs.changed_events(STATUS, store, log)
    assert 1 <= changed.count() < 30 and store.changed("cln_status", seen)[0].count() == changed.count() - 1
    jobs.run_curate(STATUS, None, store, log, as_of=stamp())
    for name, old in kept.items():
        now = files(tmp_path, name)
        assert old.items() <= now.items() and len({p.parent for p in now.keys() - old.keys()}) == 1
    _, whole = load(spark, str(tmp_path / "again"), [*many, (101, "late", late)], [])
    assert rows(spark, str(tmp_path)) == rows(spark, str(tmp_path / "again"))
    assert [r.rows_written for r in log.frame().filter("job_name like 'curate%'").orderBy("history_id").collect()] == [200, 0, 0, 2, 0]


def test_shared_product_key_keeps_one_row(spark, tmp_path):
    def listed(offset, order, product):
        event = products(f"x{offset}", "2026-02-03T08:15:00Z", "desk", **{product: offset})
        event["event_data"]["shipment_business_id"] = order
        return (offset, f"file-{offset}", event)

    given = [listed(1, "ab", "c"), listed(2, "a", "bc"), listed(3, "ab", "c"), listed(4, "a", "bc"), listed(5, "a", "other")]
    store, log = TableStore(spark, str(tmp_path)), Ledger(spark, str(tmp_path))
    for n, expected in ((2, [("bc", 2)]), (3, [("c", 3)]), (4, [("bc", 4)]), (5, [("other", 5)])):
        jobs.run_cleanse(PRODUCTS, raw_frame(spark, given[:n], PRODUCTS.name), store, log, as_of=stamp())
        jobs.run_curate(PRODUCTS, None, store, log, as_of=stamp())
        assert [(r.product_id, r.product_qty) for r in store.read("shipment_product").collect()] == expected
