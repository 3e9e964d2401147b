"""Running every registered job once: validate, sync with its own checkpoint,
write its target, quarantine what does not convert, and report per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood import workspace
from driftwood.plans.schemas import load_schema
from driftwood.sources.tables import DOC_LINES_SCHEMA, doc_lines, load_table
from driftwood.streaming.ingest import read_batches, stage_landing

REPORT_SCHEMA = "job_name string, status string, reason string, rows_written bigint, rows_quarantined bigint"


def stage_new(spark: SparkSession, rows: DataFrame, landing_dir: str) -> None:
    """Land the copies of lines that ``landing_dir`` doesn't hold yet."""
    landed = read_batches(spark, landing_dir, DOC_LINES_SCHEMA).select("file_name", "line_no", "landed_at").distinct()
    fresh = rows.join(landed, ["file_name", "line_no", "landed_at"], "left_anti").persist()
    try:
        if not fresh.isEmpty():
            stage_landing(fresh, landing_dir)
    finally:
        fresh.unpersist()
