"""Publishing computed tables as documents of a collection."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwood import workspace
from driftwood.operators import encode
from driftwood.operators.project import shape_documents
from driftwood.sources.lines import with_document
from driftwood.sources.tables import as_utc, load_table
from driftwood.streaming.keyed_table import merge_rows, table_rows

STORED = T.StructType([T.StructField("id", T.StringType()), T.StructField("value", T.StringType()), T.StructField("written", T.IntegerType())])


def publish(rows: DataFrame, collection: str, batch_id: int = 0) -> None:
    """Writes typed rows as one document each, encoded by the rows' own types.

    A document replaces the one with the same ``_id`` that ``collection`` already holds; the others stay.
    Of rows with the same ``_id`` one is kept.  A row without ``_id`` is left out.
    """
    key = encode.encode_value(F.col("_id"), rows.schema["_id"].dataType)
    docs = rows.where(F.col("_id").isNotNull()).select(
        F.to_json(F.struct(key.alias("_id"))).alias("id"), encode.document(rows, rows.schema).alias("value"), F.lit(batch_id).alias("written"))

    def replace(both: DataFrame) -> DataFrame:
        return both.groupBy("id").agg(F.max(F.struct("written", "value")).alias("d")).select("id", "d.value", "d.written")

    merge_rows(rows.sparkSession, collection, "id", docs, batch_id, replace)


def published(spark: SparkSession, collection: str, schema: T.StructType) -> DataFrame:
    """The collection's documents read back as rows of ``schema``."""
    return shape_documents(with_document(table_rows(spark, collection, STORED)), schema)


def customer_profiles(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per customer with the figures of their orders, which are summed up by status before anything is joined."""
    by_status = orders.groupBy("o_custkey", "o_orderstatus").agg(
        F.count(F.lit(1)).alias("n"), F.sum("o_totalprice").cast("double").alias("spent"), F.max("o_orderdate").alias("last"))
    entries = F.collect_list(F.when(F.col("o_orderstatus").isNotNull(), F.struct("o_orderstatus", "n")))
    figures = by_status.groupBy("o_custkey").agg(F.sum("n").alias("n"), F.sum("spent").alias("spent"), F.max("last").alias("last"),
                                                 F.map_from_entries(entries).alias("by_status"))
    return customers.join(figures, customers["c_custkey"] == figures["o_custkey"], "left").select(
        F.col("c_custkey").cast("long").alias("_id"), F.col("c_name").alias("name"), F.col("c_mktsegment").alias("segment"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n_orders"), "spent", as_utc(figures, "last").alias("last_order"),
        F.coalesce("by_status", F.create_map().cast("map<string,bigint>")).alias("by_status"))


def publish_customer_profiles(spark: SparkSession, base_dir: str, times: int = 1) -> DataFrame:
    """Customers with their order figures, written as documents to collection crm.profiles and read back."""
    profiles = customer_profiles(load_table(spark, base_dir, "customer"), load_table(spark, base_dir, "orders"))
    collection = os.path.join(workspace.run_dir(spark, "publish_customer_profiles"), "crm.profiles")
    for batch_id in range(times):
        publish(profiles, collection, batch_id)
    return published(spark, collection, profiles.schema)
