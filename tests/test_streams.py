"""Attribution, baselines and recovery against plain Python, on rows made up for these tests; one user and one device have a third of them."""

import random
from datetime import datetime, timedelta
from statistics import fmean, pstdev

from driftwood.operators.anomalies import far_from_baseline
from driftwood.streaming.attribution import attribute_stream, credit_clicks

START = datetime(2026, 3, 1)


def test_purchases_get_the_last_click(spark, tmp_path):
    pick = random.Random(7)
    user = lambda: pick.choice([1, 1, 1, *range(2, 8), None])
    rows = [(k, user(), START + timedelta(minutes=15 * pick.randrange(400)), pick.choice(["click", "purchase", "view"])) for k in range(900)]
    rows += [(901, 1, None, "purchase"), (902, 1, None, "click"), rows[0][:3] + ("purchase",), rows[0][:3] + ("purchase",)]
    columns, within = "event_id long, user_id long, ts timestamp, event_type string", timedelta(hours=5)
    expected = []
    for key, who, at, kind in rows:
        if kind == "purchase":
            clicks = [(t, k) for k, w, t, what in rows if what == "click" and who is not None and w == who and at and t and at - within <= t <= at]
            expected.append((key, who, at, *(max(clicks)[::-1] if clicks else (None, None))))
    order = lambda found: sorted(map(tuple, found), key=str)
    assert order(credit_clicks(spark.createDataFrame(rows, columns).where("event_type != 'view'"), within).collect()) == order(expected)
    pick.shuffle(rows)
    landing, root = str(tmp_path / "landing"), str(tmp_path / "run")
    for part in (rows[:300], rows[300:310], rows[310:]):  # late clicks change purchases that were credited before
        spark.createDataFrame(part, columns).coalesce(1).write.mode("append").parquet(landing)
        found = attribute_stream(spark, spark.readStream.schema(columns).parquet(landing), root, within)
    assert order(found.collect()) == order(expected)


def test_baselines_carry_over_blocks(spark):
    pick = random.Random(3)
    rows = [(pick.choice(["hot", "a", "b"]), START + timedelta(minutes=pick.randrange(3000)), k, pick.choice([20.0, 20.5, 21.0, 21.5, 35.0 if k % 9 == 0 else 20.0]))
            for k in range(900)]
    expected = {}
    for device in ("hot", "a", "b"):
        mine = sorted(r for r in rows if r[0] == device)
        for i, r in enumerate(mine):
            base = [x[3] for x in mine[max(0, i - 20):i]]
            if len(base) >= 5 and abs(r[3] - fmean(base)) > 3 * pstdev(base) + 0.01:
                expected[r[2]] = (fmean(base), pstdev(base))
    frame = spark.createDataFrame(rows, "device string, ts timestamp, k long, temp double")
    for block_rows in (30, 20_000):
        got = {r["k"]: (r["base_mean"], r["base_sd"]) for r in far_from_baseline(frame, ["ts", "k"], 20, block_rows).collect()}
        assert got.keys() == expected.keys() and len(got) > 5
        assert all(abs(a - b) < 1e-9 for k in got for a, b in zip(got[k], expected[k]))
