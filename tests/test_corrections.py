"""Jobs that correct or slim down what was stored before, on documents made up for these tests."""

import hashlib
import os
import random
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal
from pyspark.sql import types as T
from driftwood.streaming import product_orders
from driftwood.streaming.repair import repaired_readings

LINES = "ns string, file_name string, line_no bigint, value string, landed_at timestamp"


def figures(orders):
    """(day, sku) -> [orders, quantity, revenue] in plain Python, from (day, [(sku, qty, price)]) of each order."""
    out = defaultdict(lambda: [0, 0, Decimal(0)])
    for day, items in orders:
        items = [i for i in items or [] if i and None not in i]
        for sku in {i[0] for i in items}:
            out[day, sku][0] += 1
        for sku, qty, price in items:
            out[day, sku][1] += qty
            out[day, sku][2] += qty * price
    return dict(out)


def stored(rows):
    return {(r["order_day"], r["sku"]): [r["n_orders"], r["quantity"], r["revenue"]] for r in rows.collect()}


def test_changed_orders_replace_their_figures(spark, tmp_path):
    rng, latest = random.Random(1), {}
    orders, table = (os.path.join(tmp_path, n) for n in ("orders", "figures"))
    lines = [(rng.choice("abcdef"), "f", n, rng.choice([date(2026, 3, 1), date(2026, 3, 2), None]), rng.choice([None, [], [None]] + 5 * [
        [(rng.choice(["x", "y", "X", None]), rng.choice([1, -2, 2 ** 31 - 1, None]), Decimal("99999999.99")) for _ in range(3)]])) for n in range(40)]
    rng.shuffle(lines)
    for batch_id in range(3):
        part = lines[batch_id::3]
        for _ in range(1 + batch_id % 2):  # a replayed batch
            product_orders.merge_orders(spark, orders, table, spark.createDataFrame(part, product_orders.ORDERS), batch_id)
        for line in part:
            latest[line[0]] = max(latest.get(line[0], line), line, key=lambda x: x[2])
        assert stored(product_orders.current_figures(spark, table)) == figures(v[3:] for v in latest.values())


def test_repair_converts_each_line_once(spark):
    """Lines that don't fit are dropped after their conversion, not by a filter that converts them again."""
    lines = spark.createDataFrame([("iot.readings", "f", 1, '[{"temp":"1.5"}]', None)],
                                  "ns string, file_name string, line_no bigint, value string, first_landed_at timestamp")
    repaired = repaired_readings(lines, T.StructType([T.StructField("temp", T.DoubleType()), T.StructField("ok", T.BooleanType())]))
    assert [(r["temp"], r["ok"]) for r in repaired.collect()] == [(1.5, None)]
    plan = repaired._jdf.queryExecution().optimizedPlan().toString()
    assert not [step for step in plan.splitlines() if "Filter" in step and "forall" in step]
