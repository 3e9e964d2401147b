"""Histories and published documents: expected rows worked out by hand from rows made up for these tests."""

import os
from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwood.operators.publish import customer_profiles, publish, published
from driftwood.streaming.history import export_time, track_customer_history, version_spans
from driftwood.streaming.keyed_table import merge_rows, table_rows

SCHEMA = T.StructType([T.StructField("_id", T.StringType()), T.StructField("name", T.StringType()),
                       T.StructField("prefs", T.MapType(T.StringType(), T.StringType()))])


def test_late_versions_correct_spans(spark, tmp_path):
    at = lambda hour: datetime(2026, 3, 1, hour)
    columns = "_id string, valid_from timestamp, file_name string, line_no long, name string, prefs map<string,string>, valid_to timestamp, opens boolean"
    row = lambda key, hour, line, name, prefs=None: (key, at(hour), f"f{hour}", line, name, prefs, None, True)
    rows = [row("a", 1, 0, "A", {"x": "1", "y": "2"}), row("a", 3, 0, "A", {"y": "2", "x": "1"}), row("a", 5, 0, "C"), row("b", 1, 4, None),
            row("a", 2, 0, "B"), row("a", 5, 7, "D"), row("b", 2, 0, None), row(None, 1, 9, "x")]
    expected = {("a", 1, 2, "A"), ("a", 2, 3, "B"), ("a", 3, 5, "A"), ("a", 5, None, "D"), ("b", 1, None, None)}
    for n, order in enumerate((rows, rows[::-1], rows[3:] + rows[:3])):
        table = os.path.join(tmp_path, str(n))
        for batch_id, part in enumerate((order[:4], order[4:], order[4:])):
            frame = spark.createDataFrame(part, columns)
            for _ in range(1 + batch_id % 2):  # a replayed batch
                merge_rows(spark, table, "_id", frame, batch_id, lambda r: version_spans(r, SCHEMA))
        got = table_rows(spark, table, frame.schema).where("opens").collect()
        assert {(r["_id"], r["valid_from"].hour, r["valid_to"] and r["valid_to"].hour, r["name"]) for r in got} == expected and len(got) == 5


def test_export_times(spark):
    names = {"a/b/20260301T102030-w-1.jsonl": "2026-03-01 10:20:30", "20261399T102030-w": None, "a/20260301T102030/x.jsonl": None}
    rows = spark.createDataFrame([(n,) for n in names], "n string").select("n", export_time(F.col("n")).cast("string"))
    assert dict(map(tuple, rows.collect())) == names


def test_history_has_no_gaps_and_no_landing_order(spark, small):
    first = track_customer_history(spark, small).toPandas()
    again = track_customer_history(spark, small, datetime(2026, 3, 9)).toPandas()
    by = ["_id", "valid_from"]
    assert first.sort_values(by).reset_index(drop=True).equals(again.sort_values(by).reset_index(drop=True)) and len(first)
    for _, spans in first.sort_values(by).groupby("_id"):
        assert spans.valid_to.isna().tolist() == [False] * (len(spans) - 1) + [True]
        assert spans.valid_to.tolist()[:-1] == spans.valid_from.tolist()[1:]


def test_profiles_are_published_once(spark, tmp_path):
    customers = spark.createDataFrame([(1, "Ann", "X"), (2, None, "Y"), (3, "Cy", None)], "c_custkey long, c_name string, c_mktsegment string")
    day = datetime(2026, 3, 1, 12, 0, 0, 123456)
    orders = spark.createDataFrame([(1, "O", 1.5, day), (1, "O", None, None), (1, None, 2.0, None), (3, None, None, None), (9, "F", 1.0, day), (None, "F", 1.0, day)],
                                   "o_custkey long, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz")
    profiles, collection = customer_profiles(customers, orders), os.path.join(tmp_path, "profiles")
    expected = [(1, "Ann", "X", 3, 3.5, day.replace(microsecond=123000), {"O": 2}), (2, None, "Y", 0, None, None, {}), (3, "Cy", None, 1, None, None, {})]
    for batch_id in (0, 1):
        publish(profiles, collection, batch_id)
        rows = published(spark, collection, profiles.schema)
        assert sorted(map(tuple, rows.collect()), key=lambda r: r[0]) == expected
        assert rows.schema.simpleString() == profiles.schema.simpleString()
    publish(profiles.where("_id = 2").withColumn("name", F.lit("Bo")), collection, 2)
    assert sorted(r["name"] or "" for r in published(spark, collection, profiles.schema).collect()) == ["Ann", "Bo", "Cy"]
