"""Streaming ingestion of exported lines with exactly-once lines per file.

The landing zone holds rows of (ns, file_name, line_no, value, landed_at), one
per landed copy of an export line, as Parquet files that arrive over time.  The
ingest stream reads new landing files with Spark's file source and, in each
micro-batch:

1. collapses repeated rows to one row per (file_name, line_no), first landing first;
2. drops lines already taken by an earlier batch, using the job's log of line keys;
3. hands the new lines to a writer, and records the lines it took.

A file may land in parts or land again: each of its lines is taken once, whenever it lands.

Writes go to a folder per batch id and overwrite it, so a replayed batch after a
failure rewrites the same output instead of adding to it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from driftwood.sources.lines import distinct_lines
from driftwood.sources.tables import DOC_LINES_SCHEMA

# Files of one micro-batch that are named one by one when the log of taken lines is read.
NAMED_FILES = 1_000


def stage_landing(rows: DataFrame, landing_dir: str) -> None:
    """Append landed rows to a landing folder, as an export writer would."""
    rows.select("ns", "file_name", "line_no", "value", "landed_at").write.mode("append").parquet(landing_dir)


def read_landing(spark: SparkSession, landing_dir: str, namespaces: list[str] | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of landed rows (the schema is declared, never inferred)."""
    reader = spark.readStream.schema(DOC_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.parquet(landing_dir)
    if namespaces is not None:
        rows = rows.where(F.col("ns").isin(namespaces))
    return rows


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def _line_log(spark: SparkSession, log_dir: str) -> DataFrame | None:
    try:
        return spark.read.parquet(log_dir)
    except AnalysisException:
        return None


def of_files(batch: DataFrame) -> Column:
    """A filter on ``file_name`` for the files of ``batch``."""
    names = [r[0] for r in batch.select("file_name").distinct().limit(NAMED_FILES + 1).collect()]
    if len(names) <= NAMED_FILES:
        return F.col("file_name").isin(names)
    first, last = batch.agg(F.min("file_name"), F.max("file_name")).first()
    return F.col("file_name").between(first, last)


def new_lines(batch: DataFrame, log_dir: str, batch_id: int) -> DataFrame:
    """Distinct lines of a micro-batch that no earlier batch has taken.

    The log is sorted by file name and read with the names of the batch's own files, or their range when there are
    many, as a filter that Parquet checks before it reads: how much was taken before doesn't matter.
    """
    spark = batch.sparkSession
    lines = distinct_lines(batch)
    seen = _line_log(spark, log_dir)
    if seen is not None:
        earlier = seen.where((F.col("batch_id") < batch_id) & of_files(batch)).select("file_name", "line_no")
        lines = lines.join(earlier, ["file_name", "line_no"], "left_anti")
    return lines


def ingest(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
           write_batch: Callable[[DataFrame, int], None], namespaces: list[str] | None = None,
           max_files_per_trigger: int | None = None) -> None:
    """Run the ingest stream once over everything available (trigger availableNow).

    ``write_batch(lines, batch_id)`` receives the new distinct lines of each
    micro-batch: ns, file_name, line_no, value, first_landed_at, last_landed_at, copies.
    Progress is kept in ``checkpoint_dir``; a restart resumes after the last
    committed batch.
    """
    log_dir = os.path.join(checkpoint_dir, "lines")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = new_lines(batch, log_dir, batch_id).persist()
        try:
            write_batch(fresh, batch_id)
            (fresh.select("file_name", "line_no").sortWithinPartitions("file_name", "line_no")
             .write.mode("overwrite").parquet(batch_path(log_dir, batch_id)))
        finally:
            fresh.unpersist()

    query = (read_landing(spark, landing_dir, namespaces, max_files_per_trigger)
             .writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", os.path.join(checkpoint_dir, "stream"))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_parquet_batch(root: str) -> Callable[[DataFrame, int], None]:
    """A batch writer that overwrites ``root/batch_id=N`` (idempotent on replay)."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(batch_path(root, batch_id))
    return write


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """All batches written under ``root`` (an empty frame of ``schema`` when none)."""
    try:
        return spark.read.parquet(root)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
