"""Feed schema checks on hand-written documents, including malformed and borderline ones."""

import json

import pytest
from pyspark.sql import functions as F

from waybill.feeds import PRODUCTS, STATUS
from waybill.operators.validate import SchemaError, check_schema, schema_problems, validate

# Documents below are made up for the tests.
GOOD_STATUS = {
    "event_name": "anything",
    "event_timestamp": "2026-06-16T20:04:35+02:00",
    "event_id": "e1",
    "event_data": {
        "shipment_id": "s1",
        "shipment_business_id": "sh_1",
        "shipment_type": "ecommerce",
        "status": "start",
        "status_timestamp": "2026-06-16T18:04:35.123Z",
        "extra": {"nested": ["ü", 1]},
    },
}


def _with(doc, path, value):
    doc = json.loads(json.dumps(doc))
    node = doc
    for key in path[:-1]:
        node = node[key]
    if value is KeyError:
        del node[path[-1]]
    else:
        node[path[-1]] = value
    return json.dumps(doc)


def _check(spark, feed, texts):
    df = spark.createDataFrame([(f"f{i}", t) for i, t in enumerate(texts)], "file_path string, content string")
    rows = validate(df, feed).orderBy(F.length("file_path"), "file_path").collect()
    return [(r.is_valid, sorted(r.errors)) for r in rows]


def test_status_documents(spark):
    texts = [
        json.dumps(GOOD_STATUS),
        json.dumps(GOOD_STATUS, indent=4).replace("\n", "\r\n"),
        json.dumps(GOOD_STATUS) + " trailing",
        "",
        "   ",
        "[" + json.dumps(GOOD_STATUS) + "]",
        '{"event_id": "a", "event_id": "b"}',
        _with(GOOD_STATUS, ["event_data", "status_timestamp"], KeyError),
        _with(GOOD_STATUS, ["event_data", "status"], "Start"),
        _with(GOOD_STATUS, ["event_data", "status"], "start "),
        _with(GOOD_STATUS, ["event_data", "shipment_type"], "other"),
        _with(GOOD_STATUS, ["event_id"], None),
        _with(GOOD_STATUS, ["event_id"], 7),
        _with(GOOD_STATUS, ["event_timestamp"], "2026-02-30T10:00:00Z"),
        _with(GOOD_STATUS, ["event_timestamp"], "2026"),
        _with(GOOD_STATUS, ["event_data"], ["not", "an", "object"]),
        _with(GOOD_STATUS, ["event_data"], KeyError),
    ]
    got = _check(spark, STATUS, texts)
    assert got[0] == (True, [])
    assert got[1] == (True, [])
    assert got[2] == (False, ["$:not_json"])
    assert got[3] == (False, ["$:not_json"])
    assert got[4] == (False, ["$:not_json"])
    assert got[5] == (False, ["$:not_object"])
    assert got[6] == (False, ["$:not_json"])
    assert got[7] == (False, ["event_data.status_timestamp:missing"])
    assert got[8] == (False, ["event_data.status:enum"])
    assert got[9] == (False, ["event_data.status:enum"])
    assert got[10] == (False, ["event_data.shipment_type:enum"])
    assert got[11] == (False, ["event_id:wrong_type"])
    assert got[12] == (False, ["event_id:wrong_type"])
    assert got[13] == (False, ["event_timestamp:timestamp"])
    assert got[14] == (False, ["event_timestamp:timestamp"])
    assert got[15] == (False, ["event_data:wrong_type"])
    assert got[16] == (False, ["event_data:missing"])


def _products_doc(products):
    return json.dumps(
        {
            "event_name": "shipmentProductsAllocated",
            "event_timestamp": "2026-06-16T20:04:35Z",
            "event_id": "e1",
            "event_data": {"shipment_id": "s1", "shipment_business_id": "sh_1", "shipment_type": "return", "products": products},
        }
    )


def test_products_documents(spark):
    texts = [
        _products_doc([]),
        _products_doc([{"product_id": "p1", "product_quantity": 5}, {"product_id": "p2", "product_quantity": -3}]),
        _products_doc([{"product_id": "p1", "product_quantity": 0}]).replace('"product_quantity": 0', '"product_quantity": 5.0'),
        _products_doc([{"product_id": "p1", "product_quantity": 0}]).replace('"product_quantity": 0', '"product_quantity": 1e2'),
        _products_doc([{"product_id": "p1", "product_quantity": 2.5}]),
        _products_doc([{"product_id": "p1", "product_quantity": "5"}]),
        _products_doc([{"product_id": "p1", "product_quantity": 4294967296}]),
        _products_doc([{"product_id": "p1", "product_quantity": 1}, {"product_id": "p1", "product_quantity": 2}]),
        _products_doc([{"product_id": 17, "product_quantity": 1}]),
        _products_doc([{"product_quantity": 1}]),
        _products_doc(None),
        _products_doc("p1"),
    ]
    got = _check(spark, PRODUCTS, texts)
    assert [v for v, _ in got[:4]] == [True, True, True, True]
    assert got[4] == (False, ["event_data.products[0].product_quantity:wrong_type"])
    assert got[5] == (False, ["event_data.products[0].product_quantity:wrong_type"])
    assert got[6] == (False, ["event_data.products[0].product_quantity:out_of_range"])
    assert got[7] == (False, ["event_data.products[1].product_id:duplicate_product"])
    assert got[8] == (False, ["event_data.products[0].product_id:wrong_type"])
    assert got[9] == (False, ["event_data.products[0].product_id:missing"])
    assert got[10] == (False, ["event_data.products:wrong_type"])
    assert got[11] == (False, ["event_data.products:wrong_type"])


def test_schema_checks():
    good = {"type": "object", "properties": {"a": {"type": "string", "format": "date-time"}}, "required": ["a"]}
    assert schema_problems(json.dumps(good)) == []
    assert schema_problems(json.dumps({"type": 7}))
    assert schema_problems(json.dumps({"type": "string", "minLength": 3}))
    assert schema_problems('{"type": "object"')
    assert schema_problems(json.dumps({"required": "a"}))
    assert schema_problems("[1]")
    with pytest.raises(SchemaError):
        check_schema({"type": "object", "properties": {"a": {"type": "text"}}})
    check_schema(STATUS.schema())
    check_schema(PRODUCTS.schema())


def test_filters_do_not_repeat_the_checks(spark):
    landing = spark.createDataFrame([("f", json.dumps(GOOD_STATUS))], "file_path string, content string")
    refused = validate(landing, STATUS).filter(~F.col("is_valid")).select("file_path", F.explode("errors"))
    # The part of the plan that works out the checks, without what is done with their result.
    assert "Filter " not in refused._jdf.queryExecution().optimizedPlan().toString().split("explode(array(")[-1]
