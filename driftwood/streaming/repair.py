"""Loading quarantined readings whose faults can be repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwood import workspace
from driftwood.functions import bson
from driftwood.operators.shape import rows_where, shape_frame
from driftwood.sources.lines import distinct_lines, only_readable, with_document
from driftwood.sources.tables import doc_lines
from driftwood.streaming.ingest import batch_path
from driftwood.streaming.jobs import synced_table
from driftwood.streaming.sync import LINE_COLUMNS, SyncPaths, quarantine_rows, repaired_rows

LINE_KEYS = ["file_name", "line_no"]


def unwrapped(value: str) -> str:
    """The text inside a JSON array's brackets; other texts as they are."""
    t = bson.trimmed(value)
    return f"CASE WHEN startswith({t}, '[') AND endswith({t}, ']') THEN substring({t}, 2, length({t}) - 2) ELSE {value} END"


def repaired_readings(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Typed rows of the lines that fit ``schema`` after repair.

    An array of one document counts as that document, a number written as text in ``temp`` as that number, and the
    integers 1 and 0 in ``ok`` as true and false.
    """
    docs = only_readable(with_document(lines.withColumn("value", bson.col(unwrapped("value")))))
    temp, ok = bson.get("doc", "temp"), bson.get("doc", "ok")
    text = bson.trimmed(bson.string_value("temp_x"))
    docs = docs.withColumn("temp_x", bson.col(temp)).withColumn("ok_x", bson.col(ok)).withColumns({
        "temp_t": bson.col(bson.bson_type("temp_x")), "ok_t": bson.col(bson.bson_type("ok_x"))})
    docs = docs.withColumns({
        "temp_fixed": bson.col(f"CASE WHEN temp_t = 'string' AND {text} RLIKE '^-?[0-9]+([.][0-9]+)?$' THEN CAST({text} AS double) END"),
        "ok_fixed": bson.col(f"CASE WHEN ok_t IN ('int32', 'int64') THEN CASE {bson.integer_value('ok_x')} WHEN 1 THEN true WHEN 0 THEN false END END")})
    shaped = shape_frame(docs, schema, [*LINE_COLUMNS, "temp_fixed", "ok_fixed"])
    fits = shaped.withColumn("fits", F.forall("_problems", lambda p: ((p["field_name"] == "temp") & F.col("temp_fixed").isNotNull())
                                              | ((p["field_name"] == "ok") & F.col("ok_fixed").isNotNull())))
    return rows_where(fits, "fits").withColumns({"temp": F.coalesce("temp_fixed", "temp"), "ok": F.coalesce("ok_fixed", "ok")}).select(
        *LINE_COLUMNS, *(f"`{f.name}`" for f in schema.fields))


def load_repaired(spark: SparkSession, rows: DataFrame, paths: SyncPaths, schema: T.StructType) -> DataFrame:
    """Appends the quarantined lines that can be repaired to the sync's target; ``rows`` are the landed rows.

    Returns (file_name, line_no, loaded, then the declared fields) of all lines that were in quarantine.  A line leaves
    the quarantine by being in a repaired part of the target, so it is always in one of the two, even after a failure.
    """
    waiting = quarantine_rows(spark, paths).select(*LINE_KEYS)
    lines = distinct_lines(rows.join(waiting, LINE_KEYS, "left_semi"))
    last = repaired_rows(spark, paths).agg(F.min("batch_id")).first()[0] or 0
    part = batch_path(paths.target, last - 1)
    repaired_readings(lines, schema).write.parquet(part)
    loaded = spark.read.parquet(part).withColumn("loaded", F.lit(True))
    return waiting.join(loaded, LINE_KEYS, "left").select(
        *LINE_KEYS, F.coalesce("loaded", F.lit(False)).alias("loaded"), *(f"`{f.name}`" for f in schema.fields))


def repair_quarantined_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The readings that lake.readings had to quarantine, and what could be loaded of them after repair."""
    paths = SyncPaths(workspace.run_dir(spark, "repair_quarantined_readings"))
    _, _, schema = synced_table(spark, base_dir, "iot.readings", "readings_v1", "lake.readings", paths.root)
    rows = doc_lines(spark, base_dir).where(F.col("ns") == "iot.readings")
    return load_repaired(spark, rows, paths, schema).select(*LINE_KEYS, "loaded", "_id", "ts", "temp", "ok")
