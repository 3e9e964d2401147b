"""Arrays whose values are stored in the wrapper of their declared type are read in one go."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwood.operators.nested import flatten_order_documents
from driftwood.operators.shape import plain_elements

ITEMS = T.ArrayType(T.StructType([T.StructField("n", T.IntegerType()), T.StructField("at", T.TimestampType())]))

AT = '"at":{"$date":{"$numberLong":"1500"}}'


def test_only_arrays_in_plain_form_are_read_in_one_go(spark):
    texts = {
        '[{"n":{"$numberInt":"7"},%s,"more":[1]}]' % AT: [(7, 1500)],
        "[]": [],
        '[{"n":{"$numberInt":"7"},%s},{"n":null,%s}]' % (AT, AT): None,
        '[{"n":{"$numberInt":"7","more":1},%s}]' % AT: None,
        '[{"n":{"$numberLong":"7"},%s}]' % AT: None,
        '[{"n":{"$numberInt":"4294967297"},%s}]' % AT: None,
        '[{"n":7,%s}]' % AT: None,
        '[{"n":{"$numberInt":"7"},"at":{"$date":{"$numberLong":"9223372036854775807"}}}]': None,
        "[null]": None,
        "5": None,
    }
    found = (spark.createDataFrame([(t,) for t in texts], "t string").withColumn("x", F.parse_json("t"))
             .withColumn("items", F.expr(plain_elements("x", ITEMS)))
             .select("t", F.expr("transform(items, i -> struct(i.n, unix_millis(i.at)))").alias("items")).collect())
    assert {r["t"]: r["items"] and [tuple(i) for i in r["items"]] for r in found} == texts


def test_other_arrays_are_read_value_by_value(spark):
    line = ('{"l_linenumber":%s,"l_quantity":{"$numberDouble":"2.5"},"l_extendedprice":{"$numberDouble":"10.0"},'
            '"l_shipdate":{"$date":{"$numberLong":"1500"}}}')
    order = ' \t{"_id":{"$numberLong":"%d"},"o_orderdate":null,"customer":{"c_name":"a"},"lines":[%s]}\n '
    lines = [[line % '{"$numberInt":"1"}'], [line % '{"$numberInt":"1"}', line % "null", line % "3"],
             [line % '{"$numberInt":"1"}', line % '"four"'], [], [line % '{"$numberInt":"4294967297"}', "null"]]
    docs = spark.createDataFrame([(order % (i, ",".join(items)),) for i, items in enumerate(lines)], "value string")
    rows = flatten_order_documents(docs).select("o_orderkey", "l_linenumber", "l_quantity",
                                                F.unix_millis("l_shipdate").alias("ms")).collect()
    read = [(0, 1, 2.5, 1500), (1, 1, 2.5, 1500), (1, None, 2.5, 1500), (1, 3, 2.5, 1500), (4, 1, 2.5, 1500),
            (4, None, None, None)]
    assert sorted(map(tuple, rows), key=str) == sorted(read, key=str)
