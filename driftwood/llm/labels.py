"""Labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.llm.tables import kept

#: Labelled rows of each class that a model is learned from, at most.
SAMPLE_ROWS = 12_000


def bucket_of(doc_id: Column, buckets: int) -> Column:
    """A fixed part of all documents, by the checksum of the id's digits; null ids are in part 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % buckets, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, label, weight) of up to SAMPLE_ROWS documents of each class, picked by a hash of their ids.

    By weight, each class has the share of rows that it has in ``labels``, however few of them were picked, so that
    what is learned doesn't depend on the number of labels.  Weights are 1 on average.
    """
    picked = [labels.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS) for k in (0, 1)]
    ids = kept(picked[0].unionByName(picked[1]), "labels")
    total, taken = (dict(rows.where("label in (0, 1)").groupBy("label").count().collect()) for rows in (labels, ids))
    each = {k: total[k] / taken[k] * sum(taken.values()) / sum(total.values()) for k in taken}
    weight = F.when(F.col("label") == 1, F.lit(each.get(1, 1.0))).otherwise(F.lit(each.get(0, 1.0)))
    return docs.select("doc_id", "text").join(ids, "doc_id").select("text", "label", weight.alias("weight"))


def weighted(rows: DataFrame) -> DataFrame:
    """``rows`` with a column ``weight``, which is 1 where none is given."""
    return rows if "weight" in rows.columns else rows.withColumn("weight", F.lit(1.0))
