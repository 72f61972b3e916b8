"""What counts as JSON text."""

from __future__ import annotations

from pyspark.sql import types as T

from lakelens.functions.parsing import is_json, parse_json_array, parse_json_field


def test_json_must_be_one_whole_value(spark):
    texts = ['{"a":1,"a":2}', '[1,{"x":2}]', " 3 ", '{"a":1} trailing', "{'a':1}", "", "[1", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r.ok for r in df.select("i", is_json("t").alias("ok")).orderBy("i").collect()] == [True] * 3 + [False] * 5


def test_an_odd_element_does_not_void_its_array(spark):
    element = T.StructType.fromDDL("id BIGINT, name STRING")
    array = '[7, {"id": 1, "name": "a"}, null, "text", {"id": "2", "name": 3}]'
    df = spark.createDataFrame([(array, f'{{"items": {array}}}')], "cell string, doc string")
    row = df.select(parse_json_array("cell", element).alias("cell"), parse_json_field("doc", "items", element).alias("doc")).first()
    for got in row:
        assert [None if x is None else tuple(x) for x in got] == [None, (1, "a"), None, None, (None, None)]
