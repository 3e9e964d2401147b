"""Toxicity scores of texts by compression distance to a toxic and an ordinary dictionary."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.calibration import isotonic
from driftwood.llm.components import components
from driftwood.llm.labels import bucket_of, labelled_sample, weighted
from driftwood.llm.simhash import MAX_DISTANCE, simhash
from driftwood.llm.tables import corpus_table, kept
from driftwood.llm.vantage import near_links
from driftwood.llm.workers import held

#: Ordinary texts, and characters of each, that the common part of both dictionaries is trained on.
BASE_TEXTS, BASE_CHARS, BASE_BYTES = 1_500, 3_000, 12_000
#: Pieces that these characters are taken in from a longer text.
BASE_PIECES = 10
#: Words that one dictionary gets for itself, and how clearly (log-likelihood ratio, texts) they must lean to a class.
OWN_WORDS, CLEAR, LEAST_TEXTS = 400, 15.0, 4
#: A window is a word, or its first letters, which all forms of an inflected word share.
HEADS = (4, 5)
#: Each window is compressed so often: repeats cost next to nothing, and lift short words above a block's fixed cost.
REPEATS, LEVEL = 3, 3
#: Documents are rejected from this score on.
TOXIC = 0.7
#: Words whose measures a worker remembers before it starts afresh.
REMEMBERED = 400_000
#: Parts that the labelled texts are split into: few rows, but each is costly to take apart.
LEARNING_TASKS = 32
WINDOW = re.compile(r"[^\W_]+")
#: How a text's evidence is scaled and held against its number of words before calibration.
SPREAD, LENGTH_COST = 4.0, 0.2


class CompressionDistance:
    """Compressed lengths of windows under an ordinary and a toxic dictionary."""

    def __init__(self, ordinary: bytes, toxic: bytes) -> None:
        settings = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, write_content_size=0, write_checksum=0, write_dict_id=0, min_match=3)
        self.by = []
        for content in (ordinary, toxic):
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(compression_params=settings)
            self.by.append(zstandard.ZstdCompressor(dict_data=words, compression_params=settings).compress)
        self.heads: dict[str, int] = {}
        self.known: dict[str, tuple[int, ...]] = {}

    def measure(self, window: str) -> int:
        """A window's length, plain (with a mark for whole words) and under each dictionary, as one number."""
        data = window.encode("utf-8", "surrogatepass")
        one, other = (min(len(compress(data * REPEATS)), 99) for compress in self.by)
        return ((min(len(data), 14) + 20 * (window[-1] == " ")) * 100 + one) * 100 + other

    def lengths(self, text: str | None) -> list[tuple[int, ...]]:
        """For each different word of the text, the measures of its windows."""
        words = set(WINDOW.findall((text or "").lower()))
        if len(self.known) > REMEMBERED:
            self.known.clear()
            self.heads.clear()
        known, heads = self.known, self.heads
        for word in [w for w in words if w not in known]:
            parts = [f" {word[:n]}" for n in HEADS if len(word) > n]
            for part in parts:
                if part not in heads:
                    heads[part] = self.measure(part)
            known[word] = (self.measure(f" {word} "), *(heads[part] for part in parts))
        return [known[word] for word in words]


def compression_distance(ordinary: bytes, toxic: bytes) -> CompressionDistance:
    """This Python worker's measure for a pair of dictionaries."""
    return held(("distance", ordinary, toxic), lambda: CompressionDistance(ordinary, toxic))


class ToxicityModel:
    """Scores texts from 0 to 1 by the windows that the toxic dictionary compresses better.

    Both dictionaries share what zstandard's trainer takes from ordinary texts; each adds the words that lean most
    clearly to its class.  How much a pair of compressed lengths speaks for a toxic text is learned from other
    labelled texts than the words, and a text's strongest three words count (their cubes are summed, so that
    weak ones don't add up to a strong one), against its length.
    """

    def __init__(self, ordinary: bytes, toxic: bytes) -> None:
        self.dictionaries = ordinary, toxic
        self.evidence: dict[int, float] = {}
        self.steps = np.zeros(1), np.full(1, 0.5)

    def windows(self, text: Column) -> Column:
        dictionaries = self.dictionaries

        @F.pandas_udf("array<int>")
        def measured(texts: pd.Series) -> pd.Series:
            lengths = compression_distance(*dictionaries).lengths
            return pd.Series([np.array(sorted({x for word in lengths(t) for x in word}), np.int32) for t in texts])

        return measured(text)

    def score(self, text: Column, calibrated: bool = True) -> Column:
        """Score of each text; a null or empty one has no window that speaks for toxicity."""
        dictionaries, evidence, steps = self.dictionaries, self.evidence, self.steps

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            lengths, out = compression_distance(*dictionaries).lengths, []
            for text in texts:
                found = lengths(text)
                best = sorted((max(evidence.get(x, 0.0) for x in word) for word in found), reverse=True)[:3]
                out.append((np.cbrt(sum(max(x, 0.0) ** 3 for x in best)) - LENGTH_COST * np.log(len(found) or 1)) / SPREAD)
            return pd.Series(np.interp(out, *steps) if calibrated else out, dtype=float)

        return scored(text)

    @classmethod
    def fit(cls, labelled: DataFrame) -> ToxicityModel:
        """Learns from rows of (text, label), by ``weight`` if they have one.

        Words are learned from one text of each family of near copies; scores are calibrated to the share of all rows.
        """
        rows = kept(families(weighted(labelled).where("text is not null"))
                    .withColumn("half", F.pmod(F.xxhash64("family"), F.lit(2))).repartition(LEARNING_TASKS, "family"), "labelled")
        learn, check = rows.where("half = 0"), rows.where("half = 1")
        ordinary = [r[0].lower().encode("utf-8", "surrogatepass") for r in learn.where("label = 0").orderBy(
            "family").limit(BASE_TEXTS).select(spread_pieces(F.col("text"), F.col("family"))).collect()]
        try:
            base = zstandard.train_dictionary(BASE_BYTES, ordinary, level=LEVEL).as_bytes()
        except zstandard.ZstdError:  # too few texts to train on
            base = b" ".join(ordinary)[-BASE_BYTES:]
        toxic, plain = leaning_words(learn)
        model = cls(base + words_as_text(plain), base + words_as_text(toxic))
        seen = check.select("label", F.explode(model.windows(F.col("text"))).alias("window")).groupBy("window").agg(
            F.sum(F.col("label")).alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary")).toPandas()
        size = check.agg(F.coalesce(F.sum("label"), F.lit(0)), F.coalesce(F.sum(1 - F.col("label")), F.lit(0))).first()
        odds = np.log((seen["toxic"] + 0.1) / (size[0] + 1)) - np.log((seen["ordinary"] + 1) / (size[1] + 1))
        model.evidence = dict(zip(seen["window"].tolist(), odds.astype(float)))
        model.steps = isotonic(check.select(model.score(F.col("text"), calibrated=False).alias("score"), "label", "weight"))
        return model


def spread_pieces(text: Column, seed: Column) -> Column:
    """BASE_CHARS characters of each text: one piece from every tenth of it, at a place picked by a hash of ``seed``."""
    part, size = F.floor(F.length(text) / BASE_PIECES).cast("int"), BASE_CHARS // BASE_PIECES

    def piece(k: Column) -> Column:
        return F.substring(text, (k * part + F.pmod(F.xxhash64(seed, k), part - size + 1) + 1).cast("int"), F.lit(size))

    return F.when(F.length(text) <= BASE_CHARS, text).otherwise(
        F.array_join(F.transform(F.sequence(F.lit(0), F.lit(BASE_PIECES - 1)), piece), ""))


def families(labelled: DataFrame) -> DataFrame:
    """(family, label, text, weight): one text of each label and group of near copies, with the weight of all of them."""
    texts = kept(labelled.select("text", "label", "weight", simhash(F.col("text")).alias("fingerprint")), "labelled_texts")
    roots = components(near_links(texts.select("fingerprint").distinct(), MAX_DISTANCE), "labelled_families")
    return (texts.join(roots, texts["fingerprint"] == roots["node"], "left")
            .groupBy(F.coalesce("root", "fingerprint").alias("family"), "label")
            .agg(F.min("text").alias("text"), F.sum("weight").alias("weight")))


def leaning_words(rows: DataFrame) -> tuple[list[str], list[str]]:
    """The windows that speak most clearly for a toxic text, and as many that are frequent in the others."""
    words = F.filter(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+")), lambda w: w != "")
    heads = [F.transform(F.filter(words, lambda w: F.length(w) > n), lambda w: F.concat(F.lit(" "), F.substring(w, 1, n)))
             for n in HEADS]
    windows = F.array_distinct(F.concat(F.transform(words, lambda w: F.concat(F.lit(" "), w, F.lit(" "))), *heads))
    size = rows.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count(F.lit(1))).first()
    toxic_texts, texts = max(size[0], 1), max(size[1], 2)
    counts = rows.select("label", F.explode(windows).alias("word")).groupBy("word").agg(
        F.sum("label").cast("double").alias("a"), F.sum(1 - F.col("label")).cast("double").alias("b"))
    other = max(texts - toxic_texts, 1)

    def fit(hits: Column, n: float, rate: Column) -> Column:
        safe = F.least(F.lit(1 - 1e-12), F.greatest(F.lit(1e-12), rate))
        return hits * F.log(safe) + (n - hits) * F.log(1 - safe)

    a, b = F.col("a"), F.col("b")
    both = (a + b) / float(toxic_texts + other)
    gain = 2 * (fit(a, toxic_texts, a / toxic_texts) + fit(b, other, b / other) - fit(a, toxic_texts, both) - fit(b, other, both))
    counts = kept(counts.where(a + b >= LEAST_TEXTS).select("word", "a", "b", gain.alias("gain")), "words")
    toxic = [r[0] for r in counts.where((a / toxic_texts > b / other) & (F.col("gain") > CLEAR) & (a >= LEAST_TEXTS))
             .orderBy(F.desc("gain"), "word").limit(OWN_WORDS).collect()]
    plain = [r[0] for r in counts.where(a / toxic_texts <= b / other).orderBy(F.desc("b"), "word")
             .limit(max(len(toxic), 1)).collect()]
    return toxic, plain


def words_as_text(words: list[str]) -> bytes:
    """Windows as they are compressed, so that one match covers a known window; the first come last, where it costs least."""
    return "".join(w * REPEATS for w in reversed(words)).encode("utf-8", "surrogatepass")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a third of the labels is held out to measure the scores on."""
    docs, held_out = corpus_table(spark, folder, "documents"), bucket_of(F.col("doc_id"), 3) == 1
    labels = corpus_table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = ToxicityModel.fit(labelled_sample(docs, labels.where(~held_out)))
    return (docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC).cast("int")))


def civil_documents(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The rows of ``docs`` that don't score as toxic, by a model of ``labelled`` (text, label) rows, weighted or not."""
    return docs.where(ToxicityModel.fit(labelled).score(F.col("text")) < TOXIC)
