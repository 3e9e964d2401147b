"""Whitening of embedding vectors: uncorrelated components of equal variance, leading ones first."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.llm.feast import leading

COMPONENTS = 16


def finite(vector: Column) -> Column:
    """Whether a vector is there and none of its components is null, infinite or not a number."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))), F.lit(False))


def as_matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


def column_sums(vectors: DataFrame, column: str) -> tuple[int, list]:
    """(rows, sum of each component), exact for vectors of integers."""
    sums = (vectors.select(F.posexplode(column).alias("at", "value")).groupBy("at")
            .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("rows")).orderBy("at").collect())
    return (sums[0]["rows"], [r["total"] for r in sums]) if sums else (0, [])


class Whitening:
    """Centres vectors, projects them on the eigenvectors of their covariance and divides by the deviations.

    ``sums`` and ``rows`` give the mean, ``eigenvalues`` the components' variances, ``explained`` their shares of
    the total variance.
    """

    def __init__(self, rows: int, sums: list) -> None:
        self.rows, self.sums = rows, sums
        self.mean = np.array([float(s) / rows for s in sums])
        self.axes = np.eye(len(sums))
        self.eigenvalues = self.explained = np.zeros(0)

    def covariance(self, vectors: DataFrame, column: str) -> np.ndarray:
        """Covariance of what ``vectors`` become.  Partitions add up products of centred vectors, rows of equal number are added up in Spark."""
        mean, axes, size = self.mean, self.axes, self.axes.shape[1]

        def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size, size))
            for batch in batches:
                x = (as_matrix(batch.column(0), len(mean)) - mean) @ axes
                total += x.T @ x
            yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))],
                                             ["at", "products"])

        def added(part: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"at": part["at"][:1], "products": [np.sum(part["products"].tolist(), axis=0)]})

        rows = (vectors.select(column).mapInArrow(products, "at int, products array<double>")
                .groupBy("at").applyInPandas(added, "at int, products array<double>").orderBy("at").collect())
        return np.array([r["products"] for r in rows]).reshape(size, size) / self.rows

    @classmethod
    def fit(cls, vectors: DataFrame, column: str, components: int = COMPONENTS) -> Whitening:
        """Learns from all ``vectors``, which are finite and equally long.

        There are fewer components where the vectors differ in fewer directions, and none for fewer than two
        different vectors.
        """
        model = cls(*column_sums(vectors, column))
        if model.rows:
            covariance = model.covariance(vectors, column)
            model.eigenvalues, axes = leading((covariance + covariance.T) / 2, components)
            model.axes = axes / np.sqrt(model.eigenvalues)
            model.explained = model.eigenvalues / (np.trace(covariance) or 1.0)
        return model

    def identity_error(self, vectors: DataFrame, column: str) -> float:
        """How far the whitened vectors' covariance is from the identity: the largest difference of an entry."""
        size = len(self.eigenvalues)
        return float(np.abs(self.covariance(vectors, column) - np.eye(size)).max()) if size else 0.0

    def whitened(self, vector: Column) -> Column:
        """The components of each vector, as an array of doubles."""
        mean, axes = self.mean, self.axes

        def project(vectors: pa.Array) -> pa.Array:
            return pa.array(list((as_matrix(vectors, len(mean)) - mean) @ axes), pa.list_(pa.float64()))

        return F.arrow_udf(project, "array<double>")(vector)
