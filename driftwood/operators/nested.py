"""Reading nested order documents (embedded customer, array of line items) back
by a declared schema and flattening them to one row per line item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwood.operators.shape import explode_converted, rows_where, shape_frame
from driftwood.sources.lines import only_readable, with_document

LINE_ITEM = T.StructType([
    T.StructField("l_linenumber", T.IntegerType()), T.StructField("l_quantity", T.DoubleType()),
    T.StructField("l_extendedprice", T.DoubleType()), T.StructField("l_shipdate", T.TimestampType()),
])

ORDER_DOCUMENT = T.StructType([
    T.StructField("_id", T.LongType()),
    T.StructField("o_orderdate", T.TimestampType()),
    T.StructField("customer", T.StructType([T.StructField("c_name", T.StringType())])),
    T.StructField("lines", T.ArrayType(LINE_ITEM)),
])


def flatten_order_documents(docs: DataFrame) -> DataFrame:
    """Order documents (a ``value`` column of Extended JSON) as one row per line item."""
    shaped = shape_frame(only_readable(with_document(docs)), ORDER_DOCUMENT, keep_key_order=False)
    items = rows_where(shaped, "_converts").select(
        F.col("_id").alias("o_orderkey"), "o_orderdate", F.col("customer.c_name").alias("c_name"),
        explode_converted("lines").alias("item"))
    return items.select("o_orderkey", "o_orderdate", "c_name", "item.l_linenumber", "item.l_quantity",
                        "item.l_extendedprice", "item.l_shipdate")
