"""Shards ordered along a Hilbert curve, so that filters on any of several columns skip most files."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.ordering import positioned
from driftwood.llm.tables import corpus_table, kept

SHARDS = 24
#: Bits of each quantised dimension; a column gets this many cut points (as a power of two) at most.
BITS = 6


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells``, whose columns are coordinates of ``bits`` bits.

    Goes down the curve's levels from the highest bit: each level's sub-cube is found in the orientation that the
    levels above have left, a reflection and a swap of axes of the curve's basic shape.
    """
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for axis in range(n):
            upper = (x[axis] >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[axis] ^= swap
    for axis in range(1, n):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for bit in range(1, bits):
        flip ^= np.where(x[n - 1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for axis in range(n):
            index = index << 1 | (x[axis] >> bit & 1)
    return index


def string_cell(df: DataFrame, name: str, bits: int) -> Column:
    """How many of the column's quantiles each string lies above; null is lowest.

    Whole strings are sorted and compared, so values that begin alike are told apart.  Equal ones are spread over
    tasks; only the quantiles reach the driver.
    """
    rows = df.count()
    at = {-(-k * rows >> bits) - 1 for k in range(1, 1 << bits)}
    placed = positioned(df.select(F.col(name).alias("value"), F.monotonically_increasing_id().alias("row")),
                        [F.col("value"), F.col("row")], job="quantiles")
    cuts = {r[0] for r in placed.where(F.col("position").isin(at)).select("value").collect()}
    texts = F.array(*map(F.lit, sorted(cuts - {None}))).cast("array<string>")
    above = F.size(F.filter(texts, lambda cut: cut < F.col(name)))
    return F.when(F.col(name).isNull(), 0).otherwise(above + int(None in cuts))


def as_number(df: DataFrame, name: str, bits: int) -> Column:
    """A number that orders as the column does, null lowest; strings count by the quantiles that they lie between."""
    if dict(df.dtypes)[name] == "string":
        return string_cell(df, name, bits).cast("double")
    return F.coalesce(F.col(name).cast("double"), F.lit(float("-inf")))


def curve_index(df: DataFrame, dimensions: list[str], bits: int = BITS) -> Column:
    """Hilbert index of each row over ``dimensions``, each cut at its quantiles over all rows."""
    shares = [k / (1 << bits) for k in range(1, 1 << bits)]
    numbers = [as_number(df, d, bits) for d in dimensions]
    cuts = df.agg(*(F.percentile_approx(x, shares, 10_000).alias(f"d{i}") for i, x in enumerate(numbers))).first()
    edges = [np.unique(np.array(c or [], float)) for c in cuts]

    @F.pandas_udf("long")
    def index(*columns: pd.Series) -> pd.Series:
        cells = np.stack([np.searchsorted(e, c.to_numpy(float)) for e, c in zip(edges, columns)], axis=1)
        return pd.Series(hilbert_index(cells, bits))

    return index(*numbers)


def shard(docs: DataFrame, dimensions: list[str], order: list[str], shards: int = SHARDS) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (from 0 in each shard); row counts are at most one apart.

    Rows are sorted by their place on a Hilbert curve through the quantised ``dimensions``, ties by ``order``, and
    the sorted run is cut into equal parts.  Rows that are near in all dimensions thus share a shard, and each
    shard covers a small range of every dimension.  Nulls count as the lowest value; repeated rows lie side by side.
    ``docs`` should hold ids and metadata, not texts: it is written once.
    """
    rows = docs.count()
    placed = positioned(docs.withColumn("curve_", curve_index(docs, dimensions)),
                        [F.col("curve_"), *map(F.col, order)], "position_", "sharding")
    part = F.expr(f"cast(position_ * {shards} div {max(rows, 1)} as int)")
    first = F.expr(f"(shard * {max(rows, 1)}L + {shards - 1}) div {shards}")
    return (placed.withColumn("shard", part).withColumn("slot", F.col("position_") - first)
            .drop("curve_", "position_"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards with equal row counts, near in source, language and size."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = kept(corpus_table(spark, folder, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32")), "document_shards")
    return shard(rows, ["source", "lang", "size"], ["text_crc32", "doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
