"""Walk order, load-once dispositions, gap-free offsets and ledger marks."""

import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from waybill.feeds import STATUS
from waybill.operators import ingest as I
from waybill.operators import ledger as LG
from waybill.operators.sequence import dense_number, max_before
from waybill.sources.tables import RUN_HISTORY

T = datetime(2026, 6, 1, tzinfo=timezone.utc)


def _doc(event_id):
    # Made-up status document for the tests.
    return json.dumps(
        {
            "event_name": "x",
            "event_timestamp": "2026-06-01T00:00:00Z",
            "event_id": event_id,
            "event_data": {
                "shipment_id": "s",
                "shipment_business_id": "sh",
                "shipment_type": "return",
                "status": "cancel",
                "status_timestamp": "2026-06-01T00:00:00Z",
            },
        }
    )


def test_walk_order_files_before_subfolders(spark):
    paths = [
        "shipment_status/dt=2026-06-02/b.json",
        "shipment_status/top.json",
        "shipment_status/dt=2026-06-01/sub/z.json",
        "shipment_status/dt=2026-06-01/a.json",
        "shipment_status/dt=2026-06-01/B.json",
        "shipment_status/Z.json",
    ]
    df = spark.createDataFrame([(p,) for p in paths], "file_path string")
    got = [r.file_path for r in df.orderBy(I.walk_key(F.col("file_path"))).collect()]
    assert got == [
        "shipment_status/Z.json",
        "shipment_status/top.json",
        "shipment_status/dt=2026-06-01/B.json",
        "shipment_status/dt=2026-06-01/a.json",
        "shipment_status/dt=2026-06-01/sub/z.json",
        "shipment_status/dt=2026-06-02/b.json",
    ]


def test_ingest_skips_loaded_files_and_numbers_after_raw(spark):
    raw = spark.createDataFrame(
        [(10, "e0", T, "x", STATUS.name, _doc("e0"), T, "shipment_status/dt=2026-06-01/old.json"),
         (12, "e9", T, "x", STATUS.name, _doc("e9"), T, "shipment_status/dt=2026-06-01/changed.json")],
        "offset_id long, event_id string, event_tmst timestamp, event_name string, event_type string, payload string, meta_insert_tmst timestamp, meta_source_file_path string",
    )
    landing = spark.createDataFrame(
        [
            ("shipment_status/dt=2026-06-01/old.json", T, 1, json.dumps(json.loads(_doc("e0")), indent=2)),
            ("shipment_status/dt=2026-06-01/changed.json", T, 1, _doc("e10")),
            ("shipment_status/dt=2026-06-02/new.json", T, 1, _doc("e2")),
            ("shipment_status/dt=2026-06-01/new.json", T, 1, _doc("e1")),
            ("shipment_status/dt=2026-06-01/bad.json", T, 1, "{"),
        ],
        "file_path string, modified_tmst timestamp, size_bytes long, content string",
    )
    loaded, quarantined, classified = I.ingest(landing, raw, STATUS)
    disp = {r.file_path.rsplit("/", 1)[1]: r.disposition for r in classified.collect()}
    assert disp["old.json"] == "already_loaded" and disp["changed.json"] == "used_path" and disp["bad.json"] == "new"
    got = [(r.offset_id, r.event_id) for r in loaded.orderBy("offset_id").collect()]
    assert got == [(13, "e10"), (14, "e1"), (15, "e2")]
    assert [r.file_path for r in quarantined.collect()] == ["shipment_status/dt=2026-06-01/bad.json"]
    counts = I.ingest_counts(classified, STATUS).first()
    assert (counts.processed, counts.loaded, counts.quarantined, counts.skipped) == (5, 3, 1, 1)


def test_dense_number_is_gap_free_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k")).repartition(13)
    rows = dense_number(df, [F.col("k")], num_partitions=6).collect()
    assert sorted((r.k, r.seq) for r in rows) == [(k, k + 1) for k in range(5000)]


def test_max_before_matches_a_row_by_row_model(spark):
    data = [("a", i, (i * 37) % 11) for i in range(1, 300)] + [("b", i, i % 5) for i in range(1, 40)]
    df = spark.createDataFrame(data, "g string, o long, v long")
    got = {(r.g, r.o): r.max_before for r in max_before(df, ["g"], "o", "v", num_partitions=7).collect()}
    best = {}
    for g, o, v in sorted(data):
        assert got[(g, o)] == best.get(g)
        best[g] = max(best.get(g, v), v)


def test_max_before_with_many_groups_and_a_hot_group(spark):
    # One group holds most rows and spans many partitions; hundreds of small
    # groups each fit in one partition, and a few straddle a boundary.
    data = [("hot", i, (i * 31) % 97) for i in range(1, 1500)]
    data += [(f"g{j:03d}", i, (i * j) % 13) for j in range(300) for i in range(1, 1 + j % 6)]
    df = spark.createDataFrame(data, "g string, o long, v long")
    got = {(r.g, r.o): r.max_before for r in max_before(df, ["g"], "o", "v", num_partitions=11).collect()}
    assert len(got) == len(data)
    best = {}
    for g, o, v in sorted(data):
        assert got[(g, o)] == best.get(g)
        best[g] = max(best.get(g, v), v)


def test_resume_offsets_ignore_failures(spark):
    rows = [
        (1, 1, 1, "A", "success", T, T, 0, 0, 2, 1, 1, None, None, T),
        (2, 2, 1, "A", "failed", T, T, 2, 2, 3, None, None, "boom", None, T),
        (3, 3, 1, "B", "success", T, T, 0, 0, 5, 1, 1, None, None, T),
        (4, 5, 1, "C", "success", T, T, 0, 0, None, 0, 0, None, None, T),
    ]
    ledger = spark.createDataFrame(rows, RUN_HISTORY)
    marks = {r.job_name: r.resume_offset for r in LG.resume_offsets(ledger).collect()}
    assert marks == {"A": 2, "B": 5, "C": 0}
    assert LG.next_run_id(ledger).first()[0] == 6
    assert LG.next_run_id(ledger.limit(0)).first()[0] == 1
    failures = {r.job_name: (r.failures, r.last_error, r.open) for r in LG.failures(ledger).collect()}
    assert failures["A"] == (1, "boom", True) and failures["B"] == (0, None, False)
