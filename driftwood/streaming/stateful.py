"""Stateful streaming over synced lines: latest state per key, windowed counts
and running type counts.

A first stream ingests landing files into a lines table (one row per new line);
stateful queries read that table as a stream.  Aggregation state lives in the
checkpoint, so it survives restarts and lost executors.  Each query runs in
update mode and appends the changed result rows of every micro-batch, tagged
with the batch id, to its output folder; the current result is the row of the
latest batch per key.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.streaming.ingest import batch_path, read_batches

LINES_SCHEMA = ("ns string, file_name string, line_no bigint, value string, first_landed_at timestamp, "
                "last_landed_at timestamp, copies bigint, batch_id int")


def read_lines_stream(spark: SparkSession, lines_root: str) -> DataFrame:
    """The ingested lines table as a stream."""
    return spark.readStream.schema(LINES_SCHEMA).parquet(lines_root)


def run_update_query(result: DataFrame, out_root: str, checkpoint_dir: str) -> None:
    """Run a streaming aggregation once over available input; append changed rows per batch."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(batch_path(out_root, batch_id))

    query = (result.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def current_rows(spark: SparkSession, out_root: str, keys: list[str], schema: str) -> DataFrame:
    """The latest emitted row per key across all batches of an update-mode query."""
    rows = read_batches(spark, out_root, schema + ", batch_id int")
    latest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_r", F.row_number().over(latest)).where("_r = 1").drop("_r", "batch_id")


def latest_by(order: Column, *values: Column) -> Column:
    """Aggregate: the values of the row with the greatest ``order`` (kept as state)."""
    return F.max(F.struct(order.alias("_order"), *values))


def output_dirs(run_root: str, name: str) -> tuple[str, str]:
    return os.path.join(run_root, name, "out"), os.path.join(run_root, name, "checkpoint")
