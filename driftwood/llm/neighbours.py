"""Approximate nearest neighbours by a hash-prefix forest."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.llm.tables import corpus_table, kept

NEAREST = 20
#: Sorted arrays of hashes, and bits of a hash.
TREES, BITS, SEED = 24, 24, 11
#: Matches that the search goes up for, over all trees, as a multiple of the rows in a shard.
MATCHES = 1.2
#: Rows that one forest indexes, and queries that it answers at a time.
SHARD_ROWS, QUERY_ROWS = 30_000, 1_000


class PrefixForest:
    """For each tree, the rows' hash strings in sorted order; rows with a common prefix lie side by side.

    A bit of a hash tells on which side of a random plane a vector lies.  Vectors are lengthened by one
    component that makes them equally long, so that a small angle means a large inner product.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        norms = (vectors ** 2).sum(1)
        rest = np.sqrt(np.maximum(norms.max(initial=0) - norms, 0))
        self.planes = np.random.default_rng(SEED).normal(size=(vectors.shape[1] + 1, TREES * BITS))
        codes = self.hashes(np.hstack([vectors, rest[:, None]]))
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.codes = np.take_along_axis(codes, self.order, axis=1)

    def hashes(self, vectors: np.ndarray) -> np.ndarray:
        sides = (vectors @ self.planes > 0).reshape(len(vectors), TREES, BITS)
        return (sides @ (1 << np.arange(BITS)[::-1])).T

    def candidates(self, queries: np.ndarray, least: int):
        """For each query, the rows that share its longest prefixes: ``least`` different ones, or all if there are fewer.

        Starts at the longest match and goes up all trees at once, a bit at a time, until they hold enough rows in
        sum and one of them holds ``least``.
        """
        codes = self.hashes(np.hstack([queries, np.zeros((len(queries), 1))]))
        wanted = MATCHES * len(self.vectors)
        low, high = np.zeros((2, TREES, len(queries)), int)
        open_ = np.ones(len(queries), bool)
        for depth in range(BITS, -1, -1):
            if not open_.any():
                break
            span = (1 << BITS - depth) - 1
            for t in range(TREES):
                prefix = codes[t, open_] & ~span
                low[t, open_] = np.searchsorted(self.codes[t], prefix)
                high[t, open_] = np.searchsorted(self.codes[t], prefix | span, side="right")
            held = high - low
            open_ &= (held.sum(0) < wanted) | (held.max(0) < min(least, len(self.vectors)))
        for q in range(len(queries)):
            found = np.zeros(len(self.vectors), bool)
            for t in range(TREES):
                found[self.order[t, low[t, q]:high[t, q]]] = True
            yield np.flatnonzero(found)


def nearest_in_shard(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """(query_id, vec_id, score) of the ``k`` nearest rows that a forest of the shard's rows finds for each query.

    Equal vectors are indexed once, with their smallest ids: no more than ``k`` of them, and the query, can matter.
    """
    query = rows["is_query"].to_numpy()
    ids, asking = rows["id"].to_numpy()[~query], rows["id"].to_numpy()[query]
    if len(ids) and len(asking):
        vectors, queries = (np.stack(rows["vector"].to_numpy()[x]).astype(float) for x in (~query, query))
        by_id = np.argsort(ids, kind="stable")
        ids, vectors = ids[by_id], vectors[by_id]
        distinct, which = np.unique(vectors + 0.0, axis=0, return_inverse=True)
        same = np.argsort(which.ravel(), kind="stable")
        ends = np.cumsum(np.bincount(which.ravel()))
        forest = PrefixForest(distinct)
        found = []
        for asked, vector, near in zip(asking, queries, forest.candidates(queries, k + 1)):
            rough = distinct[near] @ vector
            least = np.partition(rough, -k - 1)[-k - 1] if len(rough) > k + 1 else -np.inf
            for at in near[rough >= least - 1e-9 * (1 + abs(least) if np.isfinite(least) else 1)]:
                score = float((distinct[at] * vector).sum())
                found += [(asked, i, score) for i in ids[same[ends[at - 1] if at else 0:ends[at]][:k + 1]] if i != asked]
        out = pd.DataFrame(found, columns=["query_id", "vec_id", "score"])
        out = out.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True], kind="stable")
        return out.groupby("query_id", sort=False).head(k)
    return pd.DataFrame({"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"),
                         "score": pd.Series(dtype="float64")})


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and all its components are finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, asked: Column, k: int = NEAREST, *, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each row where ``asked`` is true, the ``k`` others of largest inner product.

    Rows are dealt out at random to shards of bounded size, each with its own forest; blocks of queries visit every
    shard, and their finds are merged.  No row is hot, however many vectors are equal.  Ties go to the smaller id.
    Vectors that are null, zero or not finite take no part; the others are compared with those of their own length.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.coalesce(asked, F.lit(False)).alias("asked"))
    rows = kept(rows.where(usable(F.col("vector")) & F.col("id").isNotNull()), "vectors")
    n, questions = rows.agg(F.count(F.lit(1)), F.count_if("asked")).first()
    shards, blocks = max(1, -(-n // SHARD_ROWS)), max(1, -(-questions // QUERY_ROWS))

    def dealt(seed: int, parts: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    index = rows.select("id", "vector", F.lit(False).alias("is_query"), dealt(1, shards).alias("shard"), every(blocks).alias("block"))
    queries = rows.where("asked").select("id", "vector", F.lit(True).alias("is_query"), every(shards).alias("shard"), dealt(2, blocks).alias("block"))
    found = index.unionByName(queries).groupBy("shard", "block", F.size("vector")).applyInPandas(
        lambda group: nearest_in_shard(group, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, searched among all."""
    return nearest(corpus_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
