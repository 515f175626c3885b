"""Data-quality checks, retraction of files and ledger rows, on hand-worked rows."""
from waybill.operators import ingest as I


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_retract_removes_every_row_of_the_named_files(spark):
    raw = spark.createDataFrame([(1, "f/a"), (2, "f/a"), (3, "f/b"), (4, None)], "offset_id long, meta_source_file_path string")
    paths = spark.createDataFrame([("f/a",), ("f/a",), ("f/none",)], "file_path string")
    assert sorted(r.offset_id for r in I.retract(raw, paths).collect()) == [3, 4]
