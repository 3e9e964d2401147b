"""Jobs that write a target: what is stored afterwards."""
from driftwood.streaming.jobs import merge_by_id, merge_into_lake_table, preview_collection_to_console
from driftwood.streaming.keyed_table import table_rows


def test_merging_keeps_the_latest_line_of_each_id(spark, tmp_path):
    table, columns = str(tmp_path / "table"), "_id string, file_name string, line_no long, model string"
    frame = lambda rows: spark.createDataFrame(rows, columns)
    first = frame([("a", "f1", 1, "old"), ("a", "f1", 2, "new"), ("b", "f2", 1, "b"), (None, "f1", 3, "x")])
    read = lambda: sorted((r["_id"], r["model"]) for r in table_rows(spark, table, frame([]).schema).collect())
    assert read() == []
    merge_by_id(spark, table, first, 0)
    assert read() == [("a", "new"), ("b", "b")]
    for batch in (1, 1, 2):  # a replay, and the same lines again
        merge_by_id(spark, table, frame([("a", "f0", 9, "late"), ("b", "f3", 1, "b2"), ("c", "f1", 1, None)]), batch)
        assert read() == [("a", "new"), ("b", "b2"), ("c", None)]


def test_lake_table_has_one_row_per_device(spark, small):
    rows = merge_into_lake_table(spark, small)
    assert rows.columns == ["_id", "model", "active", "installed", "site", "floor"]
    assert rows.count() == rows.select("_id").distinct().count() > 0


def test_preview_shows_every_batch(spark, small, capsys):
    rows = preview_collection_to_console(spark, small, 2)
    assert rows.count() > 0 and capsys.readouterr().out.count("Batch: ") == 2
