"""Lines count as documents only as a whole, and every line of a file arrives once."""

import os
from datetime import datetime

from driftwood.functions import bson
from driftwood.sources.lines import unreadable_reason
from driftwood.streaming.ingest import ingest, read_batches, stage_landing, write_parquet_batch


def test_text_after_the_first_value_makes_a_line_unreadable(spark):
    # Deliberately corrupted lines, made up for this test.
    cases = {'{"a":1}': None, ' {"a":[1,2]} \r': None, '{"a":1}{"b":2}': "not_json", '{"a":1} junk}': "not_json",
             '{"a":1},{"b":2}': "not_json", '[1]': "not_object", '{"a":1,"a":2}': "duplicate_key", '{"a":': "not_json",
             '{"a":1},"end of line"] lost }': "not_json", "{'a':1}": "not_json", '{"a":"\t"}': "not_json", '[{"a":1,"a":2}]': "not_object",
             "": "empty", None: "null"}
    rows = spark.createDataFrame([(v,) for v in cases], "value string").select(
        "value", unreadable_reason("value").alias("reason"), bson.col(bson.parse_document("value")).isNotNull().alias("ok"))
    got = {r["value"]: (r["reason"], r["ok"]) for r in rows.collect()}
    assert got == {v: (reason, reason is None) for v, reason in cases.items()}


def test_long_strings_are_spaced_without_recursion(spark):
    long, escapes = "x:" * 50_000, '\\"' * 100_000
    text = f'{{"a":"{long}","b":"{escapes}"}}'
    got = spark.createDataFrame([(text,)], "t string").select(bson.col(bson.spaced_json("t"))).first()[0]
    assert got == f'{{"a": "{long}", "b": "{escapes}"}}'


def test_a_file_that_lands_in_parts_arrives_whole(spark, tmp_path):
    landing, out, checkpoint = (os.path.join(tmp_path, n) for n in ("landing", "out", "checkpoint"))
    line = lambda n, hour: ("db.c", "db/c/1.jsonl", n, f'{{"_id":{n}}}', datetime(2026, 3, 1, hour))
    columns = "ns string, file_name string, line_no long, value string, landed_at timestamp"
    # Two parts within the first run, a third with repeated lines before the second.
    for landed in ([line(n, 1) for n in range(5)] + [line(n, 2) for n in range(5, 9)], [line(n, 3) for n in range(7, 12)]):
        stage_landing(spark.createDataFrame(landed, columns), landing)
        ingest(spark, landing, checkpoint, write_parquet_batch(out))
    assert sorted(r[0] for r in read_batches(spark, out).select("line_no").collect()) == list(range(12))
