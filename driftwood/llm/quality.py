"""Quality scores of texts: random Fourier features of document statistics, ridge regression, calibration."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.calibration import isotonic
from driftwood.llm.labels import bucket_of, weighted
from driftwood.llm.tables import corpus_table, kept

#: Random features, the kernel's width in standard deviations of the statistics, ridge penalty per row.
FEATURES, WIDTH, PENALTY, SEED = 192, 4.0, 1e-4, 7
#: Documents are rejected below this score.
ACCEPTED = 0.3

#: Kinds of bytes in UTF-8 text, by number: A-Z, a-z, digits, white space, sentence marks, other signs, beyond ASCII.
KINDS = np.full(256, 6)
KINDS[:128] = 5
for _kind, _bytes in enumerate((range(65, 91), range(97, 123), range(48, 58), b" \t\n\r\v\f", b".,;:?'\"-()")):
    KINDS[list(_bytes)] = _kind


def statistics(text: str | None) -> list[float]:
    """Numbers that describe a whole text's characters, words and lines."""
    data = (text or "").encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    n, words, lines = max(len(data), 1), (text or "").split(), (text or "").split("\n")
    kinds = np.bincount(KINDS, counts, 7) / n
    share = counts[counts > 0] / n
    times = Counter(words)
    w = max(len(words), 1)
    return [np.log1p(len(data)), *np.sqrt(kinds), float(-(share * np.log2(share)).sum()), len(data) / w if w > 1 else 8.0,
            np.log1p(len(times)) / np.log1p(w), max(times.values(), default=0) / w,
            len(set(lines)) / len(lines), np.log1p(w / len(lines)),
            np.sqrt(sum(not x[-1].isalnum() for x in words) / w)]


def with_statistics(docs: DataFrame, text_col: str = "text") -> Column:
    """``statistics`` of each text as an array column."""
    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([np.array(statistics(t), float) for t in texts])

    return measured(docs[text_col])


class QualityModel:
    """Scores statistics from 0 to 1 by a Gaussian kernel that random cosines approximate.

    ``fit`` reads (statistics, label) rows.  Every partition adds up its own share of the normal equations, so the
    driver gets sums whose size depends on the number of features alone.
    """

    def __init__(self, width: int) -> None:
        draw = np.random.default_rng(SEED)
        self.mean, self.scale = np.zeros(width), np.ones(width)
        self.waves = draw.normal(size=(width, FEATURES)) / WIDTH
        self.phases = draw.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.steps = np.zeros(1), np.full(1, 0.5)

    def features(self, rows: np.ndarray) -> np.ndarray:
        z = np.clip((rows - self.mean) / self.scale, -8, 8)
        return np.hstack([np.cos(z @ self.waves + self.phases) * np.sqrt(2 / FEATURES), np.ones((len(z), 1))])

    def raw(self, column: Column) -> Column:
        @F.pandas_udf("double")
        def score(rows: pd.Series) -> pd.Series:
            return pd.Series(self.features(np.stack(rows)) @ self.weights if len(rows) else [], dtype=float)

        return score(column)

    def score(self, column: Column) -> Column:
        """Calibrated score of each row of statistics."""
        @F.pandas_udf("double")
        def calibrated(rows: pd.Series) -> pd.Series:
            raw = self.features(np.stack(rows)) @ self.weights if len(rows) else []
            return pd.Series(np.interp(raw, *self.steps), dtype=float)

        return calibrated(column)

    @classmethod
    def fit(cls, rows: DataFrame) -> QualityModel:
        """Learns from ``rows`` of (statistics, label), by ``weight`` if they have one.  Without rows, every text scores 0.5."""
        rows = weighted(rows)
        first = rows.first()
        model = cls(len(first["statistics"]) if first else len(statistics("")))
        if not first:
            return model
        each = [F.col("statistics")[k] for k in range(len(model.mean))]
        n, *spread = rows.agg(F.sum("weight"), *(F.sum(x * F.col("weight")) for x in each),
                              *(F.sum(x * x * F.col("weight")) for x in each)).first()
        model.mean, squares = np.array(spread, float).reshape(2, -1) / n
        model.scale = np.maximum(np.sqrt(np.maximum(squares - model.mean ** 2, 0)), 1e-6)
        upper = np.triu_indices(FEATURES + 2)

        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((FEATURES + 2, FEATURES + 2))
            for batch in batches:
                if len(batch):
                    z = np.hstack([model.features(np.stack(batch["statistics"])), batch[["label"]].to_numpy(float)])
                    total += (z.T * batch["weight"].to_numpy(float)) @ z
            yield pd.DataFrame({"i": upper[0], "j": upper[1], "v": total[upper]})

        both = np.zeros((FEATURES + 2, FEATURES + 2))
        summed = rows.select("statistics", "label", "weight").mapInPandas(sums, "i int, j int, v double")
        found = summed.groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
        both[found["i"], found["j"]] = both[found["j"], found["i"]] = found["v"]
        model.weights = np.linalg.solve(both[:-1, :-1] + PENALTY * n * np.eye(FEATURES + 1) / FEATURES, both[:-1, -1])
        model.steps = isotonic(rows.select(model.raw(F.col("statistics")).alias("score"), "label", "weight"))
        return model


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out to measure the scores on."""
    docs = corpus_table(spark, folder, "documents")
    rows = kept(docs.select("doc_id", with_statistics(docs).alias("statistics")), "statistics")
    held_out = bucket_of(F.col("doc_id"), 5) == 0
    labels = corpus_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = QualityModel.fit(rows.where(~held_out).join(labels.where("label is not null"), "doc_id"))
    return (rows.select("doc_id", held_out.alias("held_out"), model.score(F.col("statistics")).alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int")))


def good_documents(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score as acceptable, by a model of ``labelled`` (text, label) rows, weighted or not.

    Null and empty texts are scored like any other; repeated rows share their fate.
    """
    labelled = weighted(labelled)
    rows = kept(labelled.where("label is not null").select(
        with_statistics(labelled).alias("statistics"), "label", "weight"), "statistics")
    model = QualityModel.fit(rows)
    return docs.where(model.score(with_statistics(docs)) >= ACCEPTED)
