"""Conversion rules on small documents built here (values are made up for the test)."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from driftwood.functions import bson
from driftwood.operators.shape import rows_where, shape_frame


def _values(spark, raw_values, dtype, keep_key_order=False):
    """Shape {"f": raw} documents to a one-field schema; returns [(value, converts, problems)]."""
    rows = [(i, '{"f":' + raw + "}" if raw is not None else "{}") for i, raw in enumerate(raw_values)]
    df = spark.createDataFrame(rows, "i int, value string").withColumn("doc", bson.col(bson.parse_document("value")))
    schema = T.StructType([T.StructField("f", dtype)])
    out = shape_frame(df, schema, ["i"], keep_key_order).orderBy("i").collect()
    return [(r["f"], r["_converts"], [p["stored_types"] for p in r["_problems"]]) for r in out]


def test_integer_wrap_and_saturate(spark):
    raws = ['{"$numberLong":"4294967297"}', '{"$numberDouble":"-3.9"}', '{"$numberDouble":"1.0E10"}',
            '{"$numberDouble":"NaN"}', '{"$numberDecimal":"4294967297.9"}', "7", "null", None]
    got = [v for v, ok, _ in _values(spark, raws, T.IntegerType())]
    assert got == [1, -3, 2147483647, 0, 1, 7, None, None]


def test_short_byte_long(spark):
    assert [v for v, _, _ in _values(spark, ['{"$numberInt":"70000"}', '{"$numberDouble":"1.0E10"}'],
                                     T.ShortType())] == [4464, -1]
    assert [v for v, _, _ in _values(spark, ['{"$numberInt":"200"}'], T.ByteType())] == [-56]
    assert [v for v, _, _ in _values(spark, ['{"$numberDouble":"1.0E19"}', '{"$numberLong":"9007199254740993"}'],
                                     T.LongType())] == [9223372036854775807, 9007199254740993]


def test_double_float_decimal(spark):
    assert _values(spark, ['{"$numberLong":"9007199254740993"}'], T.DoubleType())[0][0] == 9007199254740992.0
    assert _values(spark, ['{"$numberInt":"16777217"}'], T.FloatType())[0][0] == 16777216.0
    dec = _values(spark, ['{"$numberDecimal":"1.005"}', '{"$numberDecimal":"123456789012.5"}'], T.DecimalType(10, 2))
    assert dec[0][0] == Decimal("1.01") and dec[0][1]
    assert dec[1][0] is None and not dec[1][1]


def test_dates(spark):
    got = _values(spark, ['{"$date":{"$numberLong":"-1"}}', '{"$date":"2021-11-24T00:00:00.123Z"}'], T.DateType())
    assert [v for v, _, _ in got] == [datetime.date(1969, 12, 31), datetime.date(2021, 11, 24)]
    ts = _values(spark, ['{"$date":{"$numberLong":"1637712000123"}}'], T.TimestampType())[0][0]
    assert ts == datetime.datetime(2021, 11, 24, 0, 0, 0, 123000)


def test_string_rule(spark):
    raws = ['{"$numberDouble":"10000000"}', '{"$numberDecimal":"1.5"}', '{"$date":{"$numberLong":"5"}}',
            '{"z":{"$numberInt":"1"},"a":{"$numberLong":"2"}}',
            '{"$regularExpression":{"pattern":"^a","options":"i"}}',
            '{"$binary":{"base64":"AQID","subType":"8a"}}', '{"$oid":"619D80800000000000000001"}',
            '{"$timestamp":{"t":1637712000,"i":7}}', '"  héllo "', "true"]
    got = [v for v, _, _ in _values(spark, raws, T.StringType(), keep_key_order=True)]
    assert got == ["1.0E7", '{"$numberDecimal": "1.5"}', '{"$date": 5}', '{"z": {"$numberInt": "1"}, "a": {"$numberLong": "2"}}',
                   '{"$regularExpression": {"pattern": "^a", "options": "i"}}',
                   '{"$binary": {"base64": "AQID", "subType": "8a"}}',
                   "619d80800000000000000001", '{"$timestamp": {"t": 1637712000, "i": 7}}', "  héllo ", "true"]


@pytest.mark.parametrize("raw,dtype", [
    ('"12"', T.IntegerType()),
    ('{"$numberInt":"1"}', T.BooleanType()),
    ('{"$numberInt":"1"}', T.TimestampType()),
    ('{"$numberInt":"1"}', T.NullType()),
    ('{"$numberInt":"1"}', T.ArrayType(T.IntegerType())),
    ('{"$timestamp":{"t":1,"i":2}}', T.TimestampType()),
    ('{"$undefined":true}', T.IntegerType()),
    ('{"$oid":"619d80800000000000000001"}', T.MapType(T.StringType(), T.StringType())),
    ('{"$oid":"619d80800000000000000001"}', T.StructType([T.StructField("id", T.StringType())])),
    ('{"$numberDecimal":"NaN"}', T.DoubleType()),
])
def test_illegal_pairs_are_violations(spark, raw, dtype):
    value, converts, problems = _values(spark, [raw], dtype)[0]
    assert not converts and value is None and problems


def test_structs_bind_by_name_and_keep_empty(spark):
    st = T.StructType([T.StructField("inc", T.IntegerType()), T.StructField("time", T.IntegerType())])
    assert _values(spark, ['{"$timestamp":{"t":1637712000,"i":7}}'], st)[0][0].asDict() == {"inc": 7, "time": 1637712000}
    plain = T.StructType([T.StructField("a", T.IntegerType())])
    got = _values(spark, ["null", "{}", None], plain)
    assert got[0][0] is None and got[1][0].asDict() == {"a": None} and got[2][0] is None
    binary = T.StructType([T.StructField("data", T.BinaryType()), T.StructField("subType", T.ByteType())])
    v = _values(spark, ['{"$binary":{"base64":"AQID","subType":"80"}}'], binary)[0][0]
    assert v["subType"] == -128 and bytes(v["data"]) == b"\x01\x02\x03"


def test_arrays_and_maps(spark):
    arr = _values(spark, ['["a",{"$numberInt":"1"},null]', '"x"'], T.ArrayType(T.StringType()))
    assert arr[0][0] == ["a", "1", None] and arr[0][1]
    assert arr[1][0] is None and not arr[1][1]
    m = _values(spark, ['{"k":"v","b":true,"n":null}'], T.MapType(T.StringType(), T.StringType()))[0][0]
    assert m == {"k": "v", "b": "true", "n": None}


def test_unreadable_lines_and_generator_filter(spark):
    from driftwood.sources.lines import unreadable_reason
    # Broken lines made up for the test.
    rows = [(None,), ("   ",), ('{"a":1',), ("[1,2]",), ('{"a":1,"a":2}',), (' {"a":1}\r',)]
    df = spark.createDataFrame(rows, "value string")
    got = [r[0] for r in df.select(unreadable_reason("value")).collect()]
    assert got == ["null", "empty", "not_json", "not_object", "duplicate_key", None]
    flagged = spark.createDataFrame([(1, True), (2, False), (3, None)], "i int, ok boolean")
    assert [r["i"] for r in rows_where(flagged, "ok").collect()] == [1]


def test_strict_reading_names_types_and_value(spark):
    from driftwood.operators.project import read_strict
    schema = T.StructType([T.StructField("a", T.IntegerType())])

    def docs(*values):
        df = spark.createDataFrame([(v,) for v in values], "value string")
        return df.withColumn("doc", bson.col(bson.parse_document("value")))
    # Documents made up for the test.
    assert read_strict(docs('{"a":{"$numberInt":"1"}}'), schema).collect()[0]["a"] == 1
    with pytest.raises(Exception, match=r'Cannot cast string into a int \(field: a, value: "12"\)'):
        read_strict(docs('{"a":{"$numberInt":"1"}}', '{"a":"12"}'), schema).collect()
