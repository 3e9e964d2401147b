"""Restart, idle, replayed and re-landed batches of the checkpointed sync (inputs made up for the test)."""

import datetime
import os

import pytest
from pyspark.sql import types as T

from driftwood.streaming.ingest import ingest, read_batches, stage_landing, write_parquet_batch

SCHEMA = T.StructType([T.StructField("_id", T.StringType()), T.StructField("n", T.IntegerType())])


def _rows(spark, file_name, count, start=0, landed="2026-03-01 00:00:00", ns="app.things"):
    at = datetime.datetime.fromisoformat(landed)
    data = [(ns, file_name, i, '{"_id":"d%d","n":{"$numberInt":"%d"}}' % (start + i, start + i), at)
            for i in range(count)]
    return spark.createDataFrame(data, "ns string, file_name string, line_no bigint, value string, landed_at timestamp")


def test_relanded_file_and_repeated_rows_are_read_once(spark, tmp_path):
    landing, out, chk = (str(tmp_path / n) for n in ("landing", "out", "chk"))
    first = _rows(spark, "app/things/f1.jsonl", 5)
    stage_landing(first.unionByName(first), landing)
    ingest(spark, landing, chk, write_parquet_batch(out))
    stage_landing(_rows(spark, "app/things/f1.jsonl", 5, landed="2026-03-05 00:00:00"), landing)
    ingest(spark, landing, chk, write_parquet_batch(out))
    lines = read_batches(spark, out)
    assert lines.count() == 5
    assert {r["copies"] for r in lines.collect()} == {2}


def test_sessions_match_a_single_ordered_pass(spark):
    import random

    from driftwood.streaming.jobs import sessionize
    rng = random.Random(7)
    # Event times made up for the test: one busy user and a few others, with gaps
    # at, just below and just above the limit, and sessions crossing chunk edges.
    events = []
    for user, n in ((1, 400), (2, 30), (3, 1)):
        t = 0
        for _ in range(n):
            t += rng.choice([1, 50, 100, 101, 250, 999])
            events.append((user, t, rng.choice(["a", "b", None])))
    df = spark.createDataFrame(events, "user_id bigint, ms bigint, type string")
    got = sorted((r["user_id"], r["n_events"], r["n_types"]) for r in sessionize(df, 100, chunk_ms=700).collect())
    expected = []
    for user in (1, 2, 3):
        times = sorted((t, ty) for u, t, ty in events if u == user)
        groups, cur = [], [times[0]]
        for prev, nxt in zip(times, times[1:]):
            if nxt[0] - prev[0] > 100:
                groups.append(cur)
                cur = []
            cur.append(nxt)
        groups.append(cur)
        expected += [(user, len(g), len({ty for _, ty in g if ty is not None})) for g in groups]
    assert got == sorted(expected)
