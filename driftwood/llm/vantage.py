"""Vantage-point trees over 64-bit fingerprints, and the links between near ones that they find."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fingerprints that the trees' shape is taken from.  All fingerprints are routed through the trees.
SHAPE_SAMPLE = 65_536
#: Fingerprints that a leaf should hold, and the number above which a leaf is compared in blocks.
LEAF_ROWS = 500
BLOCK_ROWS = 8_000


@dataclass
class VantageForest:
    """Trees that bring any two fingerprints within ``max_distance`` bits together in a leaf of one tree.

    Every tree measures distances on its own share of the bits (``masks``).  With two shares, fingerprints
    within 3 bits differ in at most 1 bit of one share, its ``radius``.  A node splits by the distance to
    its vantage point: up to ``border`` goes inside, beyond it outside.  By the triangle inequality a near
    pair's distances differ by at most the radius, so rows within the radius below the border go to both
    sides, and no other branch need be searched.
    """

    masks: np.ndarray
    radius: int
    max_distance: int
    point: np.ndarray
    border: np.ndarray
    tree: np.ndarray
    inside: np.ndarray
    outside: np.ndarray

    @classmethod
    def grow(cls, sample: np.ndarray, rows: int, max_distance: int, trees: int = 2) -> VantageForest:
        """Trees whose leaves hold about LEAF_ROWS of ``rows`` fingerprints, judged by a sample of them."""
        width = 64 // trees
        masks = np.array([((1 << width) - 1) << width * t for t in range(trees)], np.uint64)
        masks[-1] |= np.uint64((1 << 64) - (1 << width * trees))
        radius, small = max_distance // trees, max(8, LEAF_ROWS * len(sample) // max(rows, 1))
        nodes: list[list[int]] = [[0, 0, t, -1, -1] for t in range(trees)]
        todo = [(t, sample) for t in range(trees)]
        while todo:
            at, values = todo.pop()
            if len(values) <= small:
                continue
            tree = nodes[at][2]
            best = (0.9 * len(values), 0, 0)
            for point in values[:: max(1, len(values) // 5)][:5]:
                far = np.bincount(np.bitwise_count((values ^ point) & masks[tree]), minlength=65).cumsum()
                larger = np.maximum(far, len(values) - np.concatenate([np.zeros(radius, int), far])[:65])
                best = min(best, (float(larger.min()), int(larger.argmin()), int(point)))
            if best[0] >= 0.9 * len(values):
                continue  # all alike on these bits
            _, border, point = best
            distance = np.bitwise_count((values ^ np.uint64(point)) & masks[tree]).astype(int)
            nodes[at] = [point, border, tree, len(nodes), len(nodes) + 1]
            nodes += [[0, 0, tree, -1, -1], [0, 0, tree, -1, -1]]
            todo += [(len(nodes) - 2, values[distance <= border]), (len(nodes) - 1, values[distance > border - radius])]
        columns = [np.array([n[k] for n in nodes], np.uint64 if k == 0 else np.int32) for k in range(5)]
        return cls(masks, radius, max_distance, *columns)

    def leaves(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for each leaf that each of ``values`` belongs to."""
        row = np.tile(np.arange(len(values)), len(self.masks))
        node = np.repeat(np.arange(len(self.masks)), len(values))
        rows, leaves = [], []
        while len(row):
            done = self.inside[node] < 0
            rows.append(row[done])
            leaves.append(node[done])
            row, node = row[~done], node[~done]
            distance = np.bitwise_count((values[row] ^ self.point[node]) & self.masks[self.tree[node]]).astype(int)
            within, beyond = distance <= self.border[node], distance > self.border[node] - self.radius
            row, node = (np.concatenate([row[within], row[beyond]]),
                         np.concatenate([self.inside[node[within]], self.outside[node[beyond]]]))
        return np.concatenate(rows), np.concatenate(leaves)


def spanning_links(values: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within ``max_distance`` bits that join all of ``values`` that any chain of such links joins.

    Searches outwards from one value at a time; a value that is reached leaves the search, so there are fewer
    links than values however many pairs are near.
    """
    near, step = np.zeros(len(values), bool), max(1, 2_000_000 // max(len(values), 1))
    for at in range(0, len(values), step):
        near[at:at + step] = (np.bitwise_count(values[at:at + step, None] ^ values) <= max_distance).sum(1) > 1
    left, a, b = values[near], [values[:0]], [values[:0]]
    while len(left):
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            some, reached = reached[:64], reached[64:]
            close = np.bitwise_count(some[:, None] ^ left) <= max_distance
            hit = close.any(0)
            a.append(some[close[:, hit].argmax(0)])
            b.append(left[hit])
            reached, left = np.concatenate([reached, left[hit]]), left[~hit]
    return np.concatenate(a), np.concatenate(b)


def near_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) between the distinct values of column ``fingerprint`` that differ in few bits.

    Joins the same values as all pairs within ``max_distance`` bits would, without listing all of them.  A leaf
    with many more rows than others is dealt out in blocks, each pair of blocks being a group of its own; no task
    holds more than two blocks, and no row is left out.
    """
    rows = fingerprints.count()
    sample = fingerprints.orderBy(F.xxhash64("fingerprint")).limit(SHAPE_SAMPLE).toPandas()["fingerprint"]
    forest = VantageForest.grow(sample.to_numpy(np.int64).view(np.uint64), rows, max_distance)

    def route(batches):
        for batch in batches:
            values = batch["fingerprint"].to_numpy(np.int64)
            row, leaf = forest.leaves(values.view(np.uint64))
            yield pd.DataFrame({"leaf": leaf, "fingerprint": values[row]})

    def link(group: pd.DataFrame) -> pd.DataFrame:
        a, b = spanning_links(group["fingerprint"].to_numpy(np.int64).view(np.uint64), max_distance)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    routed = fingerprints.select("fingerprint").mapInPandas(route, "leaf int, fingerprint long")
    blocks = F.ceil(F.col("rows") / BLOCK_ROWS).cast("int")
    large = routed.groupBy("leaf").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > BLOCK_ROWS).select(
        "leaf", blocks.alias("blocks"))
    own = F.expr("cast(pmod(xxhash64(fingerprint), coalesce(blocks, 1)) as int)")
    return (routed.join(large, "leaf", "left").withColumn("own", own)
            .withColumn("other", F.explode(F.expr("sequence(0, coalesce(blocks, 1) - 1)")))
            .groupBy("leaf", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
            .applyInPandas(link, "a long, b long"))
