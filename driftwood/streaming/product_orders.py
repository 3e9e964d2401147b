"""Daily order figures per product, kept current while orders arrive and change."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwood import workspace
from driftwood.functions import bson
from driftwood.operators.coerce import LINE_ITEMS
from driftwood.operators.encode import invalid_object_ids
from driftwood.plans.schemas import load_schema
from driftwood.sources.tables import doc_lines
from driftwood.streaming.ingest import ingest
from driftwood.streaming.jobs import in_waves, merge_by_id
from driftwood.streaming.keyed_table import merge_rows, table_rows
from driftwood.streaming.sync import shape_batch

ORDERS = (T.StructType().add("_id", "string").add("file_name", "string").add("line_no", "long").add("order_day", "date")
          .add("items", LINE_ITEMS))
FIGURES = (T.StructType().add("product_day", "string").add("order_day", "date").add("sku", "string").add("n_orders", "long")
           .add("quantity", "long").add("revenue", "decimal(38,2)"))
MEASURES = ("n_orders", "quantity", "revenue")


def summed(rows: DataFrame, *keys: str) -> DataFrame:
    types = {f.name: f.dataType for f in FIGURES}
    return rows.groupBy(*keys).agg(*(F.sum(m).cast(types[m]).alias(m) for m in MEASURES))


def figures_of(orders: DataFrame, sign: int) -> DataFrame:
    """What each order adds to the figures of its day and products, or takes from them with ``sign`` -1.

    Items without sku, quantity or price don't count.
    """
    items = orders.select("_id", "order_day", F.explode("items").alias("i")).select("_id", "order_day", "i.*").dropna(subset=["sku", "qty", "price"])
    priced = items.select("_id", "order_day", "sku", F.lit(0).alias("n_orders"), F.col("qty").cast("long").alias("quantity"),
                          (F.col("qty").cast("decimal(10,0)") * F.col("price")).alias("revenue"))
    per_order = summed(priced, "_id", "order_day", "sku").withColumn("n_orders", F.lit(1).cast("long"))
    return per_order.withColumns({m: (F.col(m) * sign).cast(per_order.schema[m].dataType) for m in MEASURES})


def merge_orders(spark: SparkSession, orders: str, figures: str, rows: DataFrame, batch_id: int) -> None:
    """Merges order versions into table ``orders`` and corrects table ``figures`` by what that changed.

    Of the versions of an order the last line counts.  Only the buckets of the batch's own orders are compared, as
    they were and as they are now, so what unchanged orders add and take cancels out.
    """
    touched = merge_by_id(spark, orders, rows, batch_id)
    now, before = (table_rows(spark, orders, ORDERS, batch_id + k, touched) for k in (1, 0))
    changes = summed(figures_of(now, 1).unionByName(figures_of(before, -1)), "order_day", "sku")
    changes = changes.where(" OR ".join(f"{m} <> 0" for m in MEASURES)).withColumn("product_day", F.to_json(F.struct("order_day", "sku")))
    merge_rows(spark, figures, "product_day", changes.select(*FIGURES.names), batch_id,
               lambda both: summed(both, "product_day", "order_day", "sku").select(*FIGURES.names))


def current_figures(spark: SparkSession, figures: str) -> DataFrame:
    """(order_day, sku, n_orders, quantity, revenue) of all products that a current order holds."""
    return table_rows(spark, figures, FIGURES).where("n_orders > 0").drop("product_day")


def maintain_product_orders(spark: SparkSession, base_dir: str, cut=None) -> DataFrame:
    """lake.product_orders: orders, quantity and revenue per day and product.

    The orders export is read as a stream.  An order that is exported again replaces its old figures.
    """
    schema = load_schema(spark, base_dir, "orders_v1")
    root = workspace.run_dir(spark, "maintain_product_orders")
    landing, orders, figures, checkpoint = (os.path.join(root, n) for n in ("landing", "orders", "lake.product_orders", "checkpoint"))

    def merge(lines: DataFrame, batch_id: int) -> None:
        good, _, cached = shape_batch(lines, schema)
        try:
            merge_orders(spark, orders, figures, good.where(~invalid_object_ids(schema)).select(
                F.lower("_id.oid").alias("_id"), "file_name", "line_no", bson.col(bson.utc_date("placed")).alias("order_day"),
                F.col("lines").cast(LINE_ITEMS).alias("items")), batch_id)
        finally:
            for frame in cached:
                frame.unpersist()

    rows = doc_lines(spark, base_dir).where(F.col("ns") == "shop.orders")
    in_waves(spark, rows, landing, lambda n: ingest(spark, landing, checkpoint, merge, ["shop.orders"]), cut)
    return current_figures(spark, figures)
