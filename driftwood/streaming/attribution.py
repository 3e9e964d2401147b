"""Crediting each purchase of an event stream to the user's last click before it."""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood import workspace
from driftwood.functions import bson
from driftwood.sources.tables import as_utc, load_table
from driftwood.streaming.ingest import batch_path, read_batches
from driftwood.streaming.keyed_table import latest_parts

DAY = timedelta(days=1)
EVENTS = "event_id bigint, user_id bigint, ts timestamp, event_type string, day date"
CREDITED = "event_id bigint, user_id bigint, ts timestamp, click_id bigint, click_ts timestamp"


def credit_clicks(events: DataFrame, within: timedelta = DAY, chunk: timedelta = timedelta(hours=1)) -> DataFrame:
    """(event_id, user_id, ts, click_id, click_ts) for each purchase among ``events``.

    The click is the user's latest one up to ``within`` before the purchase.  It is looked for among the user's events
    of the same ``chunk`` of time, and else among the last clicks of earlier chunks, of which there is one row each; so
    a user with much of all events is spread over many tasks.  Purchases without user or time have no click.
    """
    size, known = int(chunk.total_seconds() * 1e6), F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    e = events.select("event_id", "user_id", "ts", (F.col("event_type") == "purchase").alias("buys"), F.unix_micros("ts").alias("at"))
    e = e.withColumns({"chunk": F.floor(F.col("at") / size), "click": F.when(~F.col("buys"), F.struct("at", "event_id", "ts"))})
    in_chunk = Window.partitionBy("user_id", "chunk").orderBy("at", "buys")
    near = e.where(known).withColumn("near", F.max("click").over(in_chunk))
    before = Window.partitionBy("user_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = e.where(known).groupBy("user_id", "chunk").agg(F.max("click").alias("last")).select(
        "user_id", "chunk", F.max("last").over(before).alias("far"))
    found = near.where("buys").join(chunks, ["user_id", "chunk"]).withColumn("found", F.coalesce("near", "far"))
    click = F.when(F.col("at") - F.col("found.at") <= int(within.total_seconds() * 1e6), F.col("found"))
    columns = ["event_id", "user_id", "ts"]
    credited = found.withColumn("found", click).select(*columns, F.col("found.event_id").alias("click_id"), F.col("found.ts").alias("click_ts"))
    unknown = e.where("buys").where(~known).select(*columns, F.lit(None).cast("bigint").alias("click_id"), F.lit(None).cast("timestamp").alias("click_ts"))
    return credited.unionByName(unknown)


def attribute_stream(spark: SparkSession, source: DataFrame, root: str, within: timedelta = DAY) -> DataFrame:
    """Runs over all events that ``source``, a stream, has new, and returns the purchases of all runs under ``root``.

    Clicks and purchases are kept by day.  A micro-batch credits anew the purchases of its own days and of those that its
    clicks can reach, from the events of these days and of the time ``within`` before them; other days stay as they are.
    """
    kept, credited, span = os.path.join(root, "events"), os.path.join(root, "credited"), -(-within // DAY)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("event_type").isin("click", "purchase")).withColumn("day", bson.col(bson.utc_date("ts")))
        new.write.mode("overwrite").partitionBy("day").parquet(batch_path(kept, batch_id))
        days = {r[0] for r in read_batches(spark, batch_path(kept, batch_id), EVENTS).select("day").distinct().collect()}
        reached = {d + k * DAY for d in days - {None} for k in range(span + 1)}
        needed = {d - k * DAY for d in reached for k in range(span + 1)}
        day = F.col("day")
        events = read_batches(spark, kept, EVENTS + ", batch_id int").where(F.col("batch_id") <= batch_id)
        rows = credit_clicks(events.where(day.isin(list(needed)) | day.isNull()), within).withColumn("day", bson.col(bson.utc_date("ts")))
        rows.where(day.isin(list(reached)) | day.isNull()).write.mode("overwrite").partitionBy("day").parquet(batch_path(credited, batch_id))

    query = (source.writeStream.foreachBatch(on_batch).option("checkpointLocation", os.path.join(root, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return latest_parts(read_batches(spark, credited, CREDITED + ", day date, batch_id int"), "day").drop("day", "batch_id")


def attribute_purchases(spark: SparkSession, base_dir: str, within: timedelta = DAY) -> DataFrame:
    """Each purchase of the event stream with the user's last click up to a day before it."""
    root, stored = workspace.run_dir(spark, "attribute_purchases"), load_table(spark, base_dir, "events")
    events = stored.select("event_id", "user_id", as_utc(stored, "ts").alias("ts"), "event_type")
    landing = os.path.join(root, "landing")
    events.write.parquet(landing)
    return attribute_stream(spark, spark.readStream.schema(events.schema).parquet(landing), root, within)
