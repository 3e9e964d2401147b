"""Runs of repeating words against a version that tries every period at every place; rows are made up for these tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftwood.llm.runs import find_runs, word_runs


def every_period(words):
    """(start, period, end) of all runs, smallest period first."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((start, q, end) for (start, end), q in found.items())


@pytest.mark.parametrize("seed", range(8))
def test_runs_match_every_period(seed):
    pick = random.Random(seed)
    texts = []
    for _ in range(60):
        vocabulary, text = pick.choice([1, 2, 3, 30]), []
        while len(text) < pick.choice([0, 1, 5, 60, 150]):
            period = [pick.randrange(vocabulary) for _ in range(pick.randint(1, 9))]
            text += (period * pick.randint(1, 9))[:pick.randint(1, 60)] if pick.random() < 0.4 else period[:1]
        texts.append(text)
    ends, expected = np.cumsum([len(t) for t in texts]), []
    for text, end in zip(texts, ends):
        expected += [(a + end - len(text), q, b + end - len(text)) for a, q, b in every_period(text)]
    start, stop, period = find_runs(np.array(sum(texts, []), np.int64), ends)
    assert list(zip(start, period, stop)) == expected


def test_odd_texts(spark):
    texts = ["x a b\ta b \n a b a b y", None, "", " \n", "a a a a a", "é " * 70_000, "a b c d e f g"]
    rows = spark.createDataFrame(list(enumerate(texts)), "at int, text string")
    found = [r["r"] for r in rows.select("at", word_runs(F.col("text")).alias("r")).orderBy("at").collect()]
    assert [[tuple(x) for x in r["runs"]] for r in found] == [[(1, 8, 2)], [], [], [], [], [(0, 70_000, 1)], []]
    assert [r["collapsed"] for r in found] == ["x a b y", "", "", "", "a a a a a", "é", "a b c d e f g"]
    assert rows.limit(0).select(word_runs(F.col("text"))).count() == 0
