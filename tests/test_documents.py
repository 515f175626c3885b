"""Documents with long strings and unusual times, and files read as a stream."""

import json

from pyspark.sql import functions as F

from waybill.feeds import STATUS
from waybill.functions.json import canonical_text
from waybill.functions.timestamps import rfc3339_to_timestamp
from waybill.sources.landing import landing_stream


def test_long_strings(spark):
    text = 'a"\\' * 40_000
    rows = spark.createDataFrame([(json.dumps({"note": text, "n": 5.0}),)], "doc string")
    assert json.loads(rows.select(canonical_text(F.col("doc"))).first()[0]) == {"note": text, "n": 5}


def test_time_offsets(spark):
    given = {
        "2026-03-01T12:00:00+23:00": "2026-02-28 13:00:00",
        "2026-03-01T12:00:00.25-23:59": "2026-03-02 11:59:00.25",
        "2026-03-01t12:00:00z": "2026-03-01 12:00:00",
        "2026-03-01T12:00:00+24:00": None,
        "2026-02-30T12:00:00Z": None,
        "2026": None,
    }
    rows = spark.createDataFrame([(t,) for t in given], "t string")
    found = {r.t: r.at for r in rows.select("t", rfc3339_to_timestamp(F.col("t")).cast("string").alias("at")).collect()}
    assert found == given


def test_file_stream_keeps_names(spark, tmp_path):
    folder = tmp_path / "in" / STATUS.name / "dt=2026-03-01"
    folder.mkdir(parents=True)
    (folder / "x+y z.json").write_text("{}")
    stream = landing_stream(spark, str(tmp_path / "in" / STATUS.name))
    query = stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start(str(tmp_path / "out"))
    query.awaitTermination()
    found = {(r.file_path, r.size_bytes, r.content) for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert found == {(f"{STATUS.name}/dt=2026-03-01/x+y z.json", 2, "{}")}
