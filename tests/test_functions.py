"""Column helpers: keys, strict JSON, canonical JSON, RFC 3339 timestamps, lineage lists."""

import uuid

from pyspark.sql import functions as F

from waybill.functions import json as J
from waybill.functions import lists as L
from waybill.functions.keys import KEY_NAMESPACE, uuid5
from waybill.functions.timestamps import rfc3339_to_timestamp


def test_key_vectors(spark):
    rows = [("sh_1", None), ("sh_2", None), ("sh_1", "start"), ("sh_1", "complete"), ("sh_1", "p1"), ("sh_1", "p2"), ("ünï", "çödé")]
    df = spark.createDataFrame(rows, "a string, b string")
    got = df.select(uuid5(F.col("a")).alias("one"), uuid5(F.col("a"), F.col("b")).alias("two")).collect()
    ns = uuid.UUID(KEY_NAMESPACE)
    for (a, b), row in zip(rows, got):
        assert row.one == str(uuid.uuid5(ns, a))
        assert row.two == (str(uuid.uuid5(ns, a + b)) if b is not None else None)
    assert got[0].one == "000c5072-3be5-5372-b45d-460c9004b242"
    assert got[2].two == "6263e8a5-7d98-5d3f-8013-b66642b6f722"
    assert got[4].two == "24d6053e-3c3f-539f-befc-579157e1b4ef"


def test_key_parts_are_worked_out_once(spark):
    keys = spark.range(1).select(uuid5(F.reverse(F.col("id").cast("string")), F.lit("x")).alias("key"))
    assert keys._jdf.queryExecution().optimizedPlan().toString().count("reverse(") == 1


def test_strict_parse_rejects_trailing_text_and_repeated_keys(spark):
    texts = ['{"a":1}', ' {"a":1}\r\n', '{"a":1} x', '{"a":1}] x', '{"a":1,"a":2}', "", "   ", "[1]", '{"a":1}{"b":2}', None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(J.strict_parse(F.col("t")).isNotNull()).collect()]
    assert got == [True, True, False, False, False, False, False, True, False, False]


def test_canonical_json_ignores_spacing_order_and_number_spelling(spark):
    pairs = [
        ('{"q":5.0,"r":1e2,"s":"x.0"}', '{ "s": "x.0", "r": 100, "q": 5 }', True),
        ('{"a":[1,2.50]}', '{"a":[1,2.5]}', True),
        ('{"a":"5"}', '{"a":5}', False),
        ('{"a":"\\u00e9"}', '{"a":"é"}', True),
    ]
    df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "a string, b string")
    got = [r[0] for r in df.select(J.canonical_text(F.col("a")) == J.canonical_text(F.col("b"))).collect()]
    assert got == [p[2] for p in pairs]


def test_json_kinds(spark):
    texts = ['{"v":{}}', '{"v":[]}', '{"v":"s"}', '{"v":true}', '{"v":null}', '{"v":5}', '{"v":5.0}', '{"v":1e2}', '{"v":2.5}', "{}"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(J.kind(J.get(J.strict_parse(F.col("t")), "v"))).collect()]
    assert got == ["object", "array", "string", "boolean", "null", "integer", "integer", "integer", "number", None]


def test_rfc3339(spark):
    cases = [
        ("2026-06-16T20:04:35+02:00", "2026-06-16 18:04:35.000000"),
        ("2026-06-14T00:05:01.634390Z", "2026-06-14 00:05:01.634390"),
        ("2026-06-14t10:00:00.1234567z", "2026-06-14 10:00:00.123456"),
        ("2026-02-30T10:00:00Z", None),
        ("2026-06-14T25:00:00Z", None),
        ("2026", None),
        ("2026-06-14 10:00:00Z", None),
        ("2026-06-14T10:00:00", None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(F.date_format(rfc3339_to_timestamp(F.col("s")), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t")).collect()]
    for (text, want), value in zip(cases, got):
        assert value == want, text


def test_lineage_union_is_distinct_and_descending(spark):
    df = spark.createDataFrame([(["1", "2", "3"], ["2", "3", "4", "5"]), (None, ["b", "a"])], "a array<string>, b array<string>")
    got = [r[0] for r in df.select(L.union_desc(F.col("a"), F.col("b"))).collect()]
    assert got == [["5", "4", "3", "2", "1"], ["b", "a"]]
