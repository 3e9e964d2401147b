"""A stored table with one group of rows per key, of which a micro-batch rewrites only the parts that it touches.

Rows lie in buckets by a hash of their key.  A batch reads the buckets of its own keys, merges its rows into them and
writes those buckets again, under its batch id; the table is every bucket as the last batch left it.  A replayed batch
starts from what earlier batches wrote, so it writes the same again, and a failed one leaves the table as it was.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwood.streaming.ingest import batch_path, read_batches

# Buckets of a table.  Choose more for a large one, so that a bucket is about as large as a file should be.
BUCKETS = 16


def columns_ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def latest_parts(files: DataFrame, part: str) -> DataFrame:
    """Of rows that batches wrote in partitions by ``part``, those of each partition's last batch."""
    current = F.lit(False)
    for row in files.groupBy(part).agg(F.max("batch_id").alias("batch_id")).collect():  # one row per partition
        current = current | (F.col(part).eqNullSafe(F.lit(row[part])) & (F.col("batch_id") == row["batch_id"]))
    return files.where(current)


def table_rows(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None,
               buckets: list[int] | None = None) -> DataFrame:
    """The table's rows, with columns ``schema``: as batch ``before`` finds them, if given, and of ``buckets`` alone, if given."""
    files = read_batches(spark, path, f"{columns_ddl(schema)}, batch_id int, bucket int")
    if before is not None:
        files = files.where(F.col("batch_id") < before)
    if buckets is not None:
        files = files.where(F.col("bucket").isin(buckets))
    return latest_parts(files, "bucket").select(*[f"`{f.name}`" for f in schema.fields])


def merge_rows(spark: SparkSession, path: str, key: str, rows: DataFrame, batch_id: int,
               merge: Callable[[DataFrame], DataFrame], buckets: int = BUCKETS) -> list[int]:
    """Merges a batch into the table: ``merge`` turns stored and new rows of the same keys into those to be stored.

    Returns the buckets that were written.

    Rows without key are left out.  ``merge`` keeps the columns and at least one row of every key.  A table always has the same number of ``buckets``.
    """
    rows = rows.where(F.col(key).isNotNull()).persist()
    try:
        touched = [r[0] for r in rows.select(_bucket(key, buckets)).distinct().collect()]
        stored = table_rows(spark, path, rows.schema, batch_id, touched)
        (merge(stored.unionByName(rows)).withColumn("bucket", _bucket(key, buckets)).repartition("bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(batch_path(path, batch_id)))
        return touched
    finally:
        rows.unpersist()
