"""What runs of the event-time models read, move and write, on made-up deliveries."""

import pytest
from pyspark.sql import functions as F

from tests.scenario import PRODUCTS_WAVE_1, PRODUCTS_WAVE_2, STATUS_ROWS, raw_frame
from waybill.feeds import PRODUCTS, STATUS
from waybill.operators.cleanse import cleanse, cleanse_since
from waybill.plans import common
from waybill.plans.store import TableStore
from waybill.sources.tables import RUN_HISTORY


@pytest.fixture
def folder(spark, tmp_path):
    raw_frame(spark, STATUS_ROWS, STATUS.name).write.parquet(f"{tmp_path}/status_raw.parquet")
    raw_frame(spark, PRODUCTS_WAVE_1 + PRODUCTS_WAVE_2, PRODUCTS.name).write.parquet(f"{tmp_path}/products_raw.parquet")
    spark.createDataFrame([], RUN_HISTORY).write.parquet(f"{tmp_path}/run_history.parquet")
    return str(tmp_path)


@pytest.fixture
def written(monkeypatch):
    names, write = [], TableStore.write
    monkeypatch.setattr(TableStore, "write", lambda self, name, df: names.append(name) or write(self, name, df))
    return names


@pytest.mark.parametrize("after", [0, 24, 31, 34])
def test_events_since_an_offset_are_those_of_the_full_build(spark, after):
    raw = raw_frame(spark, PRODUCTS_WAVE_1 + PRODUCTS_WAVE_2, PRODUCTS.name)
    stamp = common.build_time()
    expected = cleanse(raw, PRODUCTS, stamp).filter(F.col("raw_offset_id") > after)
    assert sorted(cleanse_since(raw, PRODUCTS, after, stamp).collect()) == sorted(expected.collect())


def test_models_build_on_stored_staging(spark, folder, written):
    models = common.event_time_tables(spark, folder)
    assert {"stg_ss", "stg_sp", *models} <= set(written)
