"""Readings that are far from what the same device reported just before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.sources.lines import distinct_lines
from driftwood.sources.tables import doc_lines
from driftwood.streaming.jobs import reading_fields

# Readings of one device that one task looks at.
BLOCK_ROWS = 20_000
# Readings that a baseline needs, and how many standard deviations, and degrees besides, count as far.
LEAST_BASELINE, DEVIATIONS, MARGIN = 5, 3, 0.01


def numbered(readings: DataFrame, order: list[str], chunk_seconds: int = 3600) -> DataFrame:
    """Adds ``pos``, each reading's place among its device's, counted in chunks of time and then over the chunks."""
    r = readings.withColumn("chunk", F.floor(F.unix_seconds("ts") / chunk_seconds))
    before = Window.partitionBy("device").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = r.groupBy("device", "chunk").agg(F.count(F.lit(1)).alias("n")).select(
        "device", F.col("chunk").alias("c"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    in_chunk = Window.partitionBy("device", "chunk").orderBy(*order)
    placed = r.withColumn("nth", F.row_number().over(in_chunk) - 1).alias("r").join(
        chunks.withColumnRenamed("device", "d"), (F.col("device") == F.col("d")) & F.col("chunk").eqNullSafe(F.col("c")))
    return placed.withColumn("pos", F.col("first") + F.col("nth")).drop("chunk", "c", "d", "first", "nth")


def far_from_baseline(readings: DataFrame, order: list[str], baseline: int = 20, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The readings (device, ts, temp, …) that differ clearly from the ``baseline`` readings before them, with base_mean and base_sd.

    A device's readings are cut into blocks of equal length.  Each block also gets the last readings of the one before
    it, so baselines carry over, and a device with many readings is spread over many tasks.
    """
    rows = numbered(readings, order).withColumn("block", F.floor(F.col("pos") / block_rows))
    ends = rows.where(F.col("pos") % block_rows >= block_rows - baseline).withColumn("block", F.col("block") + 1)
    both = rows.withColumn("own", F.lit(True)).unionByName(ends.withColumn("own", F.lit(False)))
    before = Window.partitionBy("device", "block").orderBy("pos").rowsBetween(-baseline, -1)
    measured = both.withColumns({"n": F.count("temp").over(before), "base_mean": F.avg("temp").over(before),
                                 "base_sd": F.stddev_pop("temp").over(before)})
    far = F.abs(F.col("temp") - F.col("base_mean")) > DEVIATIONS * F.col("base_sd") + MARGIN
    return measured.where(F.col("own") & (F.col("n") >= min(LEAST_BASELINE, baseline)) & far).drop("own", "n", "pos", "block")


def flag_temperature_anomalies(spark: SparkSession, base_dir: str, baseline: int = 20) -> DataFrame:
    """Readings of iot.readings whose temperature is far from the same device's last ones."""
    readings = reading_fields(distinct_lines(doc_lines(spark, base_dir).where(F.col("ns") == "iot.readings")))
    finite = readings.where(F.abs("temp") < float("inf"))
    return far_from_baseline(finite, ["ts", "file_name", "line_no"], baseline).select(
        "file_name", "line_no", "device", "ts", "temp", "base_mean", "base_sd")
