"""Encoding typed rows back into Extended JSON documents.

Each declared column becomes a canonical Extended JSON value built with
built-in expressions, and the row becomes one document with ``to_json`` (fields
in schema order, nulls written as null).  Struct columns with a special-type
shape are written as that special type, so ids, timestamps, regexes and code
survive a copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwood.operators.shape import special_shape_of

JSON_OPTIONS = {"ignoreNullFields": "false"}
OID_PATTERN = "^[0-9a-fA-F]{24}$"


def _wrap(key: str, value: Column) -> Column:
    return F.struct(value.alias(key))


def _base64(b: Column) -> Column:
    return F.regexp_replace(F.base64(b), r"[\r\n]", "")


def _millis_text(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts.cast("timestamp")) / F.lit(1000)).cast("bigint").cast("string")


def _special(c: Column, kind: str) -> Column:
    if kind == "binary":
        sub = F.lpad(F.lower(F.hex((c["subType"].cast("int") + 256) % 256)), 2, "0")
        return _wrap("$binary", F.struct(_base64(c["data"]).alias("base64"), sub.alias("subType")))
    if kind == "db_pointer":
        return _wrap("$dbPointer", F.struct(c["ref"].alias("$ref"), _wrap("$oid", F.lower(c["oid"])).alias("$id")))
    if kind == "javascript":
        return _wrap("$code", c["code"])
    if kind == "javascript_with_scope":
        return F.struct(c["code"].alias("$code"), F.try_parse_json(c["scope"]).alias("$scope"))
    if kind == "max_key":
        return _wrap("$maxKey", F.lit(1))
    if kind == "min_key":
        return _wrap("$minKey", F.lit(1))
    if kind == "object_id":
        return _wrap("$oid", F.lower(c["oid"]))
    if kind == "regular_expression":
        return _wrap("$regularExpression", F.struct(c["regex"].alias("pattern"), c["options"].alias("options")))
    if kind == "symbol":
        return _wrap("$symbol", c["symbol"])
    if kind == "timestamp":
        return _wrap("$timestamp", F.struct(c["time"].cast("bigint").alias("t"), c["inc"].cast("bigint").alias("i")))
    if kind == "undefined":
        return _wrap("$undefined", F.lit(True))
    raise ValueError(kind)


def encode_value(c: Column, dtype: T.DataType) -> Column:
    """A column as the value to serialise with ``to_json`` for canonical Extended JSON."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType)):
        v = _wrap("$numberInt", c.cast("string"))
    elif isinstance(dtype, T.LongType):
        v = _wrap("$numberLong", c.cast("string"))
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        v = _wrap("$numberDouble", c.cast("double").cast("string"))
    elif isinstance(dtype, T.DecimalType):
        v = _wrap("$numberDecimal", c.cast("string"))
    elif isinstance(dtype, T.TimestampType):
        v = _wrap("$date", _wrap("$numberLong", _millis_text(c)))
    elif isinstance(dtype, T.DateType):
        midnight_utc = (F.unix_date(c).cast("bigint") * F.lit(86_400_000)).cast("string")
        v = _wrap("$date", _wrap("$numberLong", midnight_utc))
    elif isinstance(dtype, T.BinaryType):
        v = _wrap("$binary", F.struct(_base64(c).alias("base64"), F.lit("00").alias("subType")))
    elif isinstance(dtype, T.ArrayType):
        v = F.transform(c, lambda e: encode_value(e, dtype.elementType))
    elif isinstance(dtype, T.MapType):
        v = F.transform_values(c, lambda k, e: encode_value(e, dtype.valueType))
    elif isinstance(dtype, T.StructType):
        kind = special_shape_of(dtype)
        if kind is not None:
            v = _special(c, kind)
        else:
            v = F.struct(*[encode_value(c[f.name], f.dataType).alias(f.name) for f in dtype.fields])
    else:
        return c
    return F.when(c.isNotNull(), v)


def document(df: DataFrame, schema: T.StructType) -> Column:
    """One Extended JSON document per row: exactly the declared fields, in schema order."""
    fields = [encode_value(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in schema.fields]
    return F.to_json(F.struct(*fields), JSON_OPTIONS)


def invalid_object_ids(schema: T.StructType) -> Column:
    """True when some object-id or pointer struct column holds an id that is not 24 hex digits."""
    bad = F.lit(False)
    for f in schema.fields:
        if isinstance(f.dataType, T.StructType) and special_shape_of(f.dataType) in ("object_id", "db_pointer"):
            oid = F.col(f"`{f.name}`")["oid"]
            bad = bad | (F.col(f"`{f.name}`").isNotNull() & ~F.coalesce(oid.rlike(OID_PATTERN), F.lit(False)))
    return bad
