"""Batch boundaries of made-up pending rows."""

from waybill.plans.jobs import Batch, plan_batches


def test_batches_number_offsets_only(spark):
    pending = spark.createDataFrame([(o, "payload") for o in (3, 9, 4, 7, 5)], "offset_id long, payload string")
    assert list(plan_batches(pending, "offset_id", 2, 2)) == [Batch(1, 2, 4, 2), Batch(2, 4, 7, 2), Batch(3, 7, 9, 1)]
    assert list(plan_batches(pending, "offset_id", 2, None)) == [Batch(1, 2, 9, 5)]
