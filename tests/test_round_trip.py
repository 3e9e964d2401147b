"""Rows encoded as documents and shaped back are unchanged (property-based)."""

import datetime
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwood.functions import bson
from driftwood.operators.encode import document
from driftwood.operators.shape import shape_frame

SCHEMA = T.StructType([
    T.StructField("s", T.StringType()), T.StructField("i", T.IntegerType()), T.StructField("l", T.LongType()),
    T.StructField("d", T.DoubleType()), T.StructField("b", T.BooleanType()), T.StructField("ts", T.TimestampType()),
    T.StructField("bin", T.BinaryType()), T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("attrs", T.MapType(T.StringType(), T.LongType())),
    T.StructField("seq", T.StructType([T.StructField("time", T.IntegerType()), T.StructField("inc", T.IntegerType())])),
    T.StructField("dec", T.DecimalType(12, 2)),
])

texts = st.one_of(st.none(), st.text(max_size=12))
rows = st.tuples(
    texts,
    st.one_of(st.none(), st.integers(-2 ** 31, 2 ** 31 - 1)),
    st.one_of(st.none(), st.integers(-2 ** 63, 2 ** 63 - 1)),
    st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True)),
    st.one_of(st.none(), st.booleans()),
    st.one_of(st.none(), st.datetimes(min_value=datetime.datetime(1900, 1, 1), max_value=datetime.datetime(2200, 1, 1))
              .map(lambda d: d.replace(microsecond=d.microsecond // 1000 * 1000))),
    st.one_of(st.none(), st.binary(max_size=20)),
    st.one_of(st.none(), st.lists(texts, max_size=4)),
    st.one_of(st.none(), st.dictionaries(st.text(max_size=5), st.one_of(st.none(), st.integers(-2 ** 63, 2 ** 63 - 1)),
                                         max_size=3)),
    st.one_of(st.none(), st.tuples(st.integers(0, 2 ** 31 - 1), st.integers(0, 2 ** 31 - 1))),
    st.one_of(st.none(), st.decimals(min_value=-10 ** 9, max_value=10 ** 9, places=2, allow_nan=False)),
)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(rows, min_size=1, max_size=25))
def test_encode_then_shape_returns_the_rows(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    docs = df.select(F.monotonically_increasing_id().alias("k"), "*").select(
        "k", *[F.col(f.name).alias("orig_" + f.name) for f in SCHEMA.fields], document(df, SCHEMA).alias("value"))
    docs = docs.withColumn("doc", bson.col(bson.parse_document("value")))
    keep = ["k"] + ["orig_" + f.name for f in SCHEMA.fields]
    back = shape_frame(docs, SCHEMA, keep, keep_key_order=False).collect()
    assert len(back) == len(data)
    for r in back:
        assert r["_converts"], r["_problems"]
        for f in SCHEMA.fields:
            a, b = r["orig_" + f.name], r[f.name]
            if isinstance(a, dict):
                assert a == b
            elif isinstance(a, list):
                assert a == b
            else:
                assert _same(a, b), (f.name, a, b)
