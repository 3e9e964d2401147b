"""Live collection source and sink against a stub client (documents made up for the test)."""

import json
import os
import sys

import pytest

from driftwood.sources.live import (
    CollectionStreamReader,
    DocumentCollectionSource,
    ShrinkingCollectionError,
    check_options,
    position_ranges,
)

STUB = "stub_collection:open_collection"


def _write(path, docs):
    with open(path, "a") as f:
        for d in docs:
            f.write(json.dumps(d) + "\n")


def _options(path):
    return {"uri": "stub://local", "database": "app", "path": "things", "client": STUB, "stub_path": str(path)}


@pytest.fixture(scope="module")
def live(spark):
    sys.path.insert(0, os.path.dirname(__file__))
    import stub_collection
    spark.dataSource.register(DocumentCollectionSource)
    spark.dataSource.register(stub_collection.stub_source())
    return spark


def test_missing_options_are_named():
    with pytest.raises(ValueError, match="uri"):
        check_options({"database": "d", "path": "c"})
    with pytest.raises(ValueError, match="database"):
        check_options({"uri": "u", "path": "c"})
    with pytest.raises(ValueError, match="collection"):
        check_options({"uri": "u", "database": "d", "collection": "c"})


def test_ranges_cover_positions_above_32_bits():
    ranges = position_ranges(2 ** 31 - 2, 2 ** 31 + 3, 2)
    assert [(r.start, r.end) for r in ranges] == [(2 ** 31 - 2, 2 ** 31), (2 ** 31, 2 ** 31 + 2),
                                                  (2 ** 31 + 2, 2 ** 31 + 3)]
    assert position_ranges(5, 5, 10) == []


def test_shrinking_collection_fails_with_its_name(tmp_path):
    path = tmp_path / "things.jsonl"
    _write(path, [{"_id": i} for i in range(17)])
    sys.path.insert(0, os.path.dirname(__file__))
    reader = CollectionStreamReader(check_options(_options(path)))
    assert reader.latestOffset() == {"count": 17}
    path.write_text("".join(json.dumps({"_id": i}) + "\n" for i in range(12)))
    with pytest.raises(ShrinkingCollectionError, match="app.things"):
        reader.latestOffset()
    with pytest.raises(ShrinkingCollectionError):
        reader.partitions({"count": 17}, {"count": 12})


def test_stream_reads_everything_then_only_appends(live, tmp_path):
    path = tmp_path / "things.jsonl"
    _write(path, [{"_id": {"$oid": "%024x" % i}, "n": {"$numberInt": str(i)}} for i in range(10)])
    out, chk = str(tmp_path / "out"), str(tmp_path / "chk")

    def run():
        q = (live.readStream.format("stub-collection").options(**_options(path)).load()
             .writeStream.format("parquet").option("path", out).option("checkpointLocation", chk)
             .trigger(availableNow=True).start())
        q.awaitTermination()

    run()
    assert live.read.parquet(out).count() == 10
    _write(path, [{"_id": {"$oid": "%024x" % i}} for i in range(10, 17)])
    run()
    rows = live.read.parquet(out)
    assert rows.count() == 17
    assert sorted(r["position"] for r in rows.collect()) == list(range(17))
    run()
    assert live.read.parquet(out).count() == 17


def test_writer_replaces_by_id_and_inserts_the_rest(live, tmp_path):
    path = tmp_path / "target.jsonl"
    _write(path, [{"_id": "a", "v": 1}])
    docs = live.createDataFrame([('{"_id": "a", "v": 2}',), ('{"_id": "b", "v": 3}',), ('{"v": 4}',)],
                                "value string").coalesce(1)
    for _ in range(2):
        docs.write.format("stub-collection").options(**_options(path)).mode("append").save()
    stored = [json.loads(line) for line in path.read_text().splitlines()]
    assert [d for d in stored if d.get("_id") == "a"] == [{"_id": "a", "v": 2}]
    assert len([d for d in stored if d.get("_id") == "b"]) == 1
    assert len([d for d in stored if "_id" not in d]) == 2


def test_streams_write_into_a_collection(live, tmp_path):
    source, target = tmp_path / "things.jsonl", tmp_path / "target.jsonl"
    _write(source, [{"_id": i % 2000, "n": i} for i in range(2500)])
    _write(target, [{"_id": 7, "n": -1}, {"_id": "other"}])

    def run():
        (live.readStream.format("stub-collection").options(**_options(source)).load().select("value")
         .writeStream.format("stub-collection").options(**_options(target)).option("checkpointLocation", str(tmp_path / "chk"))
         .trigger(availableNow=True).start().awaitTermination())

    for _ in range(2):
        run()
        stored = {d["_id"]: d.get("n") for d in map(json.loads, target.read_text().splitlines())}
        assert stored == {i: i + 2000 if i < 500 else i for i in range(2000)} | {"other": None}


def test_collection_stream_job_reports_batch_ranges(live, tmp_path):
    import stub_collection
    from driftwood.streaming import live_sync
    path = tmp_path / "things.jsonl"
    _write(path, [{"_id": i} for i in range(6)])
    out, chk = str(tmp_path / "out"), str(tmp_path / "chk")
    source = stub_collection.stub_source()
    live_sync.read_collection_stream(live, _options(path), out, chk, source)
    _write(path, [{"_id": i} for i in range(6, 9)])
    live_sync.read_collection_stream(live, _options(path), out, chk, source)
    ranges = sorted(tuple(r) for r in live_sync.batch_ranges(live_sync.documents_read(live, out)).collect())
    assert ranges == [(0, 0, 6, 6), (1, 6, 9, 3)]


def test_collection_writer_keeps_latest_version_per_id(live, tmp_path):
    import stub_collection
    from pyspark.sql import types as T
    from driftwood.streaming import live_sync
    path = tmp_path / "target.jsonl"
    schema = T.StructType([T.StructField("_id", T.StringType()), T.StructField("n", T.LongType())])
    lines = live.createDataFrame(
        [("a.jsonl", 0, '{"_id": "x", "n": 1}'), ("a.jsonl", 1, '{"_id": "y", "n": 2}'),
         ("b.jsonl", 0, '{"_id": "x", "n": 3}'), ("b.jsonl", 1, "{not json"), ("b.jsonl", 2, '{"n": 5}')],
        "file_name string, line_no bigint, value string")
    live_sync.collection_writer(schema, _options(path), stub_collection.stub_source())(lines, 0)
    stored = sorted(((d.get("_id"), d["n"]) for d in map(json.loads, path.read_text().splitlines())),
                    key=lambda p: p[0] or "")
    assert [(i, n if isinstance(n, int) else int(n["$numberLong"])) for i, n in stored] == \
        [(None, 5), ("x", 3), ("y", 2)]


def test_collection_is_copied_as_typed_rows(live, tmp_path):
    import stub_collection
    from pyspark.sql import types as T
    from driftwood.streaming import live_sync
    source, target, stub = tmp_path / "things.jsonl", tmp_path / "target.jsonl", stub_collection.stub_source()
    schema = T.StructType.fromDDL("_id struct<oid:string>, n int, at timestamp, tags array<string>, size struct<w:double>")
    ids = [{"$oid": "%024x" % i} for i in range(5)]
    full = {"at": {"$date": {"$numberLong": "-1"}}, "tags": ["a", None], "size": {"w": {"$numberDouble": "0.5"}}}
    _write(source, [{"_id": ids[0], "extra": 1, "n": {"$numberInt": "7"}, **full}, {"_id": ids[1]}])
    _write(target, [{"_id": ids[1], "old": True}, {"_id": "other"}])

    def copy(**how):
        rows = live_sync.typed_stream(live, _options(source), schema, source=stub, **how)
        assert rows.schema.simpleString() == schema.simpleString()
        live_sync.write_rows(rows, _options(target), str(tmp_path / "chk"), stub)
        return {json.dumps(d["_id"]): d for d in map(json.loads, target.read_text().splitlines())}

    empty = {"n": None, "at": None, "tags": None, "size": None}
    expected = [{"_id": ids[0], "n": {"$numberInt": "7"}, **full}, {"_id": ids[1], **empty}, {"_id": "other"}]
    assert copy() == {json.dumps(d["_id"]): d for d in expected}
    _write(source, [{"_id": ids[2], "n": {"$numberInt": "8"}}, {"_id": ids[3], "n": "not a number"}])
    with pytest.raises(Exception, match="Cannot cast string into a int .field: n, value: .not a number"):
        copy()
    assert set(copy(strict=False)) == {json.dumps(i) for i in [*ids[:3], "other"]}


def test_typed_stream_needs_a_schema(live, tmp_path):
    from driftwood.streaming import live_sync
    with pytest.raises(ValueError, match="schema is not provided"):
        live_sync.typed_stream(live, _options(tmp_path / "none"), None)
