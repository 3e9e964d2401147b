"""Number and date rules on extreme values, against exact Python arithmetic."""

import json
import math
import random
from decimal import Decimal

import pyarrow as pa
import pytest

from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwood.functions import bson
from driftwood.operators.shape import shape_frame
from driftwood.streaming.jobs import daily_totals, sessionize


def stored(spark, key, texts):
    rows = spark.createDataFrame([(i, json.dumps({"v": {key: t}})) for i, t in enumerate(texts)], "i int, value string")
    return (rows.withColumn("doc", bson.col(bson.parse_document("value")))
            .withColumn("x", bson.col(bson.get("doc", "v"))).withColumn("t", bson.col(bson.bson_type("x"))))


def low(value: int, bits: int) -> int:
    value &= (1 << bits) - 1
    return value - (1 << bits) if value >> (bits - 1) else value


def test_decimals_keep_their_low_bits(spark):
    draw = random.Random(4)
    texts = ["1E+40", "1.5E+33", "9.9999999E+0", "-9.9", "0", "-0.5", "1E+6111", "1E-6176", "18446744073709551615", "-1E+63", "123.000"]
    texts += [f"{draw.choice(['', '-'])}{draw.randrange(10 ** draw.randrange(1, 33))}E{draw.randrange(-40, 70):+d}" for _ in range(150)]
    df = stored(spark, "$numberDecimal", texts)
    got = df.select("i", bson.col(bson.as_long("x", "t")).alias("l"), bson.col(bson.as_int("x", "t")).alias("n")).collect()
    for i, wide, narrow in got:
        sign, digits, places = Decimal(texts[i]).as_tuple()
        whole = int("".join(map(str, digits)))
        whole = whole * 10 ** places if places >= 0 else whole // 10 ** -places
        whole = -whole if sign else whole
        assert (wide, narrow) == (low(whole, 64), low(whole, 32)), texts[i]


def test_doubles_are_written_in_the_fewest_digits(spark):
    draw = random.Random(5)
    values = [8.41e21, 2e23, 17.73, 21.0, 1e10, 2.0 ** -44, -1.5e-7, 5e-324, 1.7976931348623157e308, 0.0, 0.001]
    values += [draw.choice([1, -1]) * draw.randrange(1, 10 ** draw.randrange(1, 17)) * 10.0 ** draw.randrange(-60, 60) for _ in range(300)]
    rows = spark.createDataFrame([(v,) for v in values], "d double").select("d", bson.col(bson.double_text("d")).alias("text")).collect()
    for value, text in rows:
        assert float(text) == value
        if abs(value) > 1e-300:
            assert len(Decimal(text).normalize().as_tuple().digits) <= len(Decimal(repr(value)).normalize().as_tuple().digits), text
    assert [r.text for r in rows[:5]] == ["8.41E21", "2.0E23", "17.73", "21.0", "1.0E10"]


def test_dates_beyond_timestamps_are_null(spark):
    rows = spark.createDataFrame([(2 ** 63 - 1,), (-2 ** 63,), (0,)], "ms long").select(bson.col(bson.instant("ms")).isNull())
    assert [r[0] for r in rows.collect()] == [True, True, False]


def test_daily_totals_leave_no_value_out(spark):
    rows = spark.sql("""SELECT timestamp '2026-03-01 10:00:00' AS at, kind, value FROM VALUES ('a', 0.1D), ('a', 0.2D),
        ('b', 1e27D), ('b', 1.0D), ('c', CAST(null AS double)), ('d', CAST('NaN' AS double)) AS t(kind, value)""")
    totals = {r["event_type"]: r["total_value"] for r in daily_totals(rows, "at", "kind", "value").collect()}
    assert totals["a"] == 0.3 and totals["b"] == 1e27 and totals["c"] is None and math.isnan(totals["d"])


VALUES = {  # stored value: (type, text as a string column)
    '{"$numberInt":"5"}': ("int32", "5"), '{"$numberInt":"5","u":"kg"}': ("document", '{"$numberInt": "5", "u": "kg"}'),
    '{"$oid":"5f","name":"x"}': ("document", '{"$oid": "5f", "name": "x"}'),
    '{"$date":{"$numberLong":"9223372036854775807"}}': ("date_time", '{"$date": 9223372036854775807}'),
    '{"$code":"f()","$scope":{"b":1,"a":{"$numberLong":"2"}}}':
        ("javascript_with_scope", '{"$code": "f()", "$scope": {"b": {"$numberInt": "1"}, "a": {"$numberLong": "2"}}}'),
    '{"$code":"f()","$scope":{},"z":null}': ("document", '{"$code": "f()", "$scope": {}, "z": null}'),
    '{"b":5,"a":{"$binary":{"base64":"AQ==","subType":"00"}},"c":{"$date":"1970-01-01T00:00:01Z"}}':
        ("document", '{"b": {"$numberInt": "5"}, "a": {"$binary": {"base64": "AQ==", "subType": "00"}}, "c": {"$date": {"$numberLong": "1000"}}}'),
    '[1.5,"x:,\\"y",{"$timestamp":{"t":1,"i":2}},{"$minKey":1},3000000000,true]':
        ("array", '[{"$numberDouble": "1.5"}, "x:,\\"y", {"$timestamp": {"t": 1, "i": 2}}, {"$minKey": 1}, {"$numberLong": "3000000000"}, true]'),
}


def test_extreme_dates_are_violations_or_null(spark):
    rows = spark.createDataFrame([(f'{{"d":{{"$date":{{"$numberLong":"{ms}"}}}}}}',) for ms in (2 ** 63 - 1, -2 ** 63, -1)], "value string")
    docs = rows.withColumn("doc", bson.col(bson.parse_document("value")))
    for kind in (T.DateType(), T.TimestampType()):
        shaped = shape_frame(docs, T.StructType([T.StructField("d", kind)])).select(F.col("d").isNull(), "_converts").collect()
        assert [tuple(r) for r in shaped] == [(True, False), (True, False), (False, True)]
    sessions = sessionize(spark.createDataFrame([(1, 2 ** 63 - 1, "a"), (1, 0, "a")], "user_id long, ms long, type string"), 1000)
    assert sorted(r["session_start"] is None for r in sessions.collect()) == [False, True]


def test_types_describe_a_value_once(spark):
    """Long documents and arrays, typed values and near misses have their types, and each value is described only once."""
    cases = {'{"a":1,"b":2,"c":3}': "document", '[{"a":1}]': "array", "[]": "array", "{}": "document", '{"$oid":"65f0"}': "object_id",
             '{"$oid":"65f0","a":1}': "document", '{"$code":"f","$scope":{"a":1}}': "javascript_with_scope",
             '{"$code":"f","$scope":{"a":1},"b":2}': "document", '{"$numberLong":"5"}': "int64", "5": "int32", "null": "null"}
    rows = spark.createDataFrame([(t,) for t in cases], "text string").withColumn("x", F.parse_json("text"))
    assert {r["text"]: r["t"] for r in rows.select("text", bson.col(bson.bson_type("x")).alias("t")).collect()} == cases
    assert bson.bson_type("x").count("schema_of_variant") == 1


def test_types_are_found_without_copying_what_a_value_holds(spark):
    values = {
        '{"$numberInt":"5"}': "int32", '{"$numberLong":"5"}': "int64", '{"$numberDouble":"5.0"}': "double",
        '{"$date":{"$numberLong":"5"}}': "date_time", '{"$date":[5]}': "document", '{"$numberInt":"5","a":1}': "document",
        '{"$oid":"69a381e30000010000000001"}': "object_id", '{}': "document", '[]': "array", '[[1,"a"],{"b":[2]},null]': "array",
        '{"a":["x"],"b":{"c":[null]},"d":null}': "document", '{"a":{"$numberInt":"5"}}': "document",
    }
    rows = spark.createDataFrame([(v,) for v in values], "v string").selectExpr("v", "parse_json(v) AS x")
    assert {r["v"]: r["t"] for r in rows.selectExpr("v", f"{bson.bson_type('x')} AS t").collect()} == values
    assert "map<string,variant>" not in bson.shape("x") and "array<variant>" not in bson.shape("x")
