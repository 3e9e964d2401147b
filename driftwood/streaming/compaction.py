"""Rewriting a table of many small files into partitions of few large ones."""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood import workspace
from driftwood.functions import bson
from driftwood.plans.schemas import load_schema
from driftwood.sources.tables import doc_lines
from driftwood.streaming.ingest import stage_landing
from driftwood.streaming.sync import SyncPaths, sync_collection, target_rows

FILE_BYTES = 128 << 20


def stored_bytes(table: DataFrame) -> int:
    """Size of the files that ``table`` reads."""
    files = table.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")).distinct()
    return files.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]


def write_partitions(rows: DataFrame, size: int, path: str, part: str, file_bytes: int = FILE_BYTES) -> None:
    """Writes ``rows``, of ``size`` bytes in all, partitioned by ``part`` into files of about ``file_bytes``.

    A partition gets as many files as its share of the rows calls for, and its rows are dealt to them at random, so a
    large one is written by many tasks.
    """
    counts = rows.groupBy(part).agg(F.count(F.lit(1)).alias("n"))
    total = rows.count()
    files = counts.select(F.col(part).alias("p"), F.greatest(F.lit(1), F.floor(F.col("n") * F.lit(size / max(total, 1) / file_bytes))).alias("files"))
    dealt = (rows.join(files, F.col(part).eqNullSafe(F.col("p"))).withColumn("file", F.floor(F.rand(seed=5) * F.col("files")))
             .repartition(files.agg(F.coalesce(F.sum("files"), F.lit(1))).first()[0], part, "file"))
    dealt.drop("p", "files", "file").write.mode("overwrite").partitionBy(part).parquet(path)


def current_version(spark: SparkSession, table: str) -> str | None:
    """The folder of the version that ``table`` names as complete last, or null if it has none."""
    try:
        done = spark.read.schema("version string, number int").json(os.path.join(table, "versions"))
        last = done.orderBy(F.desc("number")).first()
    except AnalysisException:
        return None
    return last and os.path.join(table, last["version"])


def compact(spark: SparkSession, rows: DataFrame, size: int, table: str, part: str, file_bytes: int = FILE_BYTES) -> str:
    """Writes ``rows`` as the next version of ``table`` and names it as current once all its files are there.

    Until then readers see the version before, and a failure leaves it as it was.  Returns the new version's folder.
    """
    number = 0 if current_version(spark, table) is None else spark.read.json(os.path.join(table, "versions")).count()
    version = f"version-{number}-{uuid.uuid4().hex}"
    write_partitions(rows, size, os.path.join(table, version), part, file_bytes)
    spark.createDataFrame([(version, number)], "version string, number int").coalesce(1).write.mode("append").json(os.path.join(table, "versions"))
    return os.path.join(table, version)


def drop_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder that this run has written, wherever it is stored."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def compact_lake_table(spark: SparkSession, base_dir: str, batches: int = 4, file_bytes: int = FILE_BYTES) -> DataFrame:
    """lake.readings, filled by several micro-batches, rewritten by the day of ts: one row per partition with its figures."""
    schema = load_schema(spark, base_dir, "readings_v1")
    root = workspace.run_dir(spark, "compact_lake_table")
    landing, paths, table = os.path.join(root, "landing"), SyncPaths(os.path.join(root, "sync")), os.path.join(root, "lake.readings")
    lines = doc_lines(spark, base_dir).where(F.col("ns") == "iot.readings")
    for k in range(batches):
        stage_landing(lines.where(F.pmod(F.xxhash64("file_name"), F.lit(batches)) == k), landing)
        sync_collection(spark, landing, paths, schema, "iot.readings")
    stored = target_rows(spark, paths, schema)
    days = stored.drop("batch_id").withColumn("ts_day", bson.col(bson.utc_date("ts")))
    version = compact(spark, days, stored_bytes(stored), table, "ts_day", file_bytes)
    drop_folder(spark, paths.target)
    return spark.read.schema(days.schema).parquet(version).groupBy("ts_day").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("_id").alias("n_ids"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"), F.countDistinct("_metadata.file_path").alias("n_files"))
