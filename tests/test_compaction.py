"""Compacted tables keep every row and have few files."""

from pyspark.sql import functions as F
from driftwood.streaming.compaction import compact, compact_lake_table, current_version, stored_bytes


def test_versions_keep_rows_and_pack_files(spark, tmp_path):
    small, table = str(tmp_path / "small"), str(tmp_path / "table")
    # Made-up rows: one partition holds most of them, another is null, and rows repeat.
    rows = spark.range(20_000).select(F.when(F.col("id") % 50 > 0, F.lit("hot")).otherwise(F.when(F.col("id") % 100 > 0, F.lit("cold"))).alias("part"),
                                      F.sha2((F.col("id") % 15_000).cast("string"), 256).alias("text"))
    rows.repartition(40).write.parquet(small)
    stored = spark.read.parquet(small)
    size, want = stored_bytes(stored), sorted(map(str, stored.collect()))
    assert current_version(spark, table) is None
    first = compact(spark, stored, size, table, "part", size // 5)
    assert current_version(spark, table) == first
    again = spark.read.parquet(first).select("part", "text")
    second = compact(spark, again, stored_bytes(again), table, "part", size // 5)
    for version in (first, second):
        read = spark.read.parquet(version)
        assert sorted(map(str, read.select("part", "text").collect())) == want
        files = dict(map(tuple, read.groupBy("part").agg(F.countDistinct("_metadata.file_path")).collect()))
        assert files["cold"] == files[None] == 1 and 2 <= files["hot"] <= 10
    (tmp_path / "table" / "version-9-halfway").mkdir()  # what a run that failed before it was done leaves
    assert current_version(spark, table) == second
