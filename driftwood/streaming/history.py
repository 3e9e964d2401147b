"""The history of a collection's documents: every version with the time span in which it was valid."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwood import workspace
from driftwood.operators.replicate import comparable
from driftwood.plans.schemas import load_schema
from driftwood.sources.tables import doc_lines
from driftwood.streaming.ingest import ingest
from driftwood.streaming.jobs import in_waves
from driftwood.streaming.keyed_table import merge_rows, table_rows
from driftwood.streaming.sync import shape_batch


def export_time(file_name: Column) -> Column:
    """The UTC time yyyymmddThhmmss that a file's own name starts with, or null."""
    part = F.regexp_extract(F.substring_index(file_name, "/", -1), "^([0-9]{8}T[0-9]{6})", 1)
    iso = F.regexp_replace(part, "^(....)(..)(..)T(..)(..)(..)$", "$1-$2-$3T$4:$5:$6Z")
    return iso.try_cast("timestamp")


def version_spans(versions: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows of ``versions`` with their spans set anew: (valid_from, file_name, line_no, valid_to, opens, declared fields).

    Of versions with the same ``_id`` and time the last line stays.  ``opens`` tells whether a declared field differs
    from the version before; only such rows have a span, which lasts until the next one.  The others stay in the
    table, because a late version between two equal ones makes the second open a span again.
    """
    columns = versions.columns
    others = [c for c in columns if c not in ("_id", "valid_from", "file_name", "line_no")]
    last = versions.groupBy("_id", "valid_from").agg(F.max_by(F.struct(*others), F.struct("file_name", "line_no")).alias("v"),
                                                     F.max(F.struct("file_name", "line_no")).alias("at")).select("_id", "valid_from", "at.*", "v.*")
    in_time = Window.partitionBy("_id").orderBy("valid_from")
    content = F.struct(*[comparable(F.col(f"`{f.name}`"), f.dataType).alias(f"c{i}") for i, f in enumerate(schema.fields)])
    opens = last.withColumn("before", F.lag(content).over(in_time)).withColumn(
        "opens", F.col("before").isNull() | ~F.col("before").eqNullSafe(content))
    following = in_time.rowsBetween(1, Window.unboundedFollowing)
    return opens.withColumn("valid_to", F.min(F.when(F.col("opens"), F.col("valid_from"))).over(following)).select(*columns)


def track_customer_history(spark: SparkSession, base_dir: str, cut=None) -> DataFrame:
    """lake.customer_history: every exported version of each customer that changed something, with its time span.

    Each micro-batch corrects the spans of its own customers in the stored table, however late its versions are.
    """
    schema = load_schema(spark, base_dir, "customers_v1")
    root = workspace.run_dir(spark, "track_customer_history")
    landing, table, checkpoint = (os.path.join(root, n) for n in ("landing", "lake.customer_history", "checkpoint"))
    stored = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()), *schema.fields,
                           T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType()),
                           T.StructField("opens", T.BooleanType())])

    def merge(lines: DataFrame, batch_id: int) -> None:
        good, _, cached = shape_batch(lines, schema)
        versions = good.drop("ns", "first_landed_at").withColumns({
            "valid_from": export_time(F.col("file_name")), "valid_to": F.lit(None).cast("timestamp"), "opens": F.lit(True)})
        try:
            merge_rows(spark, table, "_id", versions.where(F.col("valid_from").isNotNull()), batch_id, lambda rows: version_spans(rows, schema))
        finally:
            for frame in cached:
                frame.unpersist()

    rows = doc_lines(spark, base_dir).where(F.col("ns") == "shop.customers")
    in_waves(spark, rows, landing, lambda n: ingest(spark, landing, checkpoint, merge, ["shop.customers"]), cut)
    return table_rows(spark, table, stored).where("opens").select("_id", "valid_from", "valid_to", "name", "segment", "balance")
