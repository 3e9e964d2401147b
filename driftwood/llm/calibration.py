"""Isotonic calibration: scores turned into the share of positive rows, which never falls as the score rises."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Scores are counted in steps of this width between these bounds; the driver gets one count for each step.
STEP, LOWEST, HIGHEST = 0.005, -3.0, 4.0


def isotonic(scored: DataFrame, score: str = "score", label: str = "label",
             weight: str = "weight") -> tuple[np.ndarray, np.ndarray]:
    """(scores, probabilities) to interpolate between, from all rows of ``scored``, each counted by its weight.

    Neighbouring steps are pooled until the share of positive rows rises throughout.  Without rows there is one
    point, of probability 0.5.
    """
    place = F.round(F.greatest(F.lit(LOWEST), F.least(F.lit(HIGHEST), F.col(score))) / STEP)
    counts = scored.groupBy(place.alias("at")).agg(F.sum(weight), F.sum(F.col(label) * F.col(weight))).orderBy("at")
    pools: list[list[float]] = []  # rows, positive rows, sum of scores
    for at, rows, positive in counts.collect():
        pools.append([rows, positive, at * STEP * rows])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    if not pools:
        return np.zeros(1), np.full(1, 0.5)
    n, positive, total = np.array(pools).T
    prior = positive.sum() / n.sum()
    return total / n, np.maximum.accumulate((positive + prior) / (n + 1))
