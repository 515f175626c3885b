"""What curated tables cost to build and keep, on made-up deliveries."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.scenario import PRODUCTS_WAVE_1, PRODUCTS_WAVE_2, raw_frame
from waybill import operators
from waybill.feeds import PRODUCTS, STATUS
from waybill.operators.arrival import header_candidates, product_rows
from waybill.operators.cleanse import cleanse
from waybill.plans.curate import policy_diff
from waybill.plans.store import TableStore


def test_product_lineage_takes_one_join(spark):
    rows = product_rows(cleanse(raw_frame(spark, PRODUCTS_WAVE_1 + PRODUCTS_WAVE_2, PRODUCTS.name), PRODUCTS))
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_lineage_is_left_out_when_not_read(spark):
    rows = product_rows(cleanse(raw_frame(spark, PRODUCTS_WAVE_1 + PRODUCTS_WAVE_2, PRODUCTS.name), PRODUCTS))
    assert "Join " not in rows.select("shipment_uuid", "product_qty")._jdf.queryExecution().optimizedPlan().toString()


def test_lines_are_moved_without_what_their_event_tells(spark):
    cln = cleanse(raw_frame(spark, PRODUCTS_WAVE_1 + PRODUCTS_WAVE_2, PRODUCTS.name), PRODUCTS).withColumn("shipment_uuid", F.expr("if(shipment_business_id = 'sofa', null, shipment_uuid)"))
    rows = product_rows(cln)
    settled = next(line for line in rows._jdf.queryExecution().optimizedPlan().toString().splitlines() if "AS shipment_product_uuid" in line and "max_by" in line)
    assert "product_qty" in settled and "shipment_business_id" not in settled
    # The source is that of the latest event, also for lines without a shipment key.
    found = {(r.product_id, r.meta_source_tmst.day, r.meta_source_latest_file_path) for r in rows.collect()}
    assert found == {("gear", 6, "desk-bolt-back"), ("bolt", 6, "desk-bolt-back"), ("cog", 2, "sofa-list-old")}


def test_policies_are_compared_on_one_cleansed_table(spark, sf001, monkeypatch):
    built = []
    monkeypatch.setattr(operators.cleanse, "cleanse", lambda raw, feed, as_of=None: built.append(feed) or cleanse(raw, feed, as_of))
    policy_diff(spark, sf001)
    assert built == [STATUS, PRODUCTS]


def test_stored_tables_are_compressed_well(spark, tmp_path):
    TableStore(spark, str(tmp_path)).write("t", spark.range(9).withColumn("s", F.lit("text")))
    for file in tmp_path.rglob("*.parquet"):
        assert pq.ParquetFile(file).metadata.row_group(0).column(0).compression == "ZSTD"
