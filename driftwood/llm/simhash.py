"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.components import components
from driftwood.llm.tables import corpus_table, kept
from driftwood.llm.vantage import near_links

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
#: Shingles whose bits are counted at once.
COUNTED = 65_536


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in more than half the hashes of the text's word shingles.

    Case of A-Z doesn't count.  A text with fewer words than a shingle has one, the whole; without words it is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    ends = np.fromiter(map(len, words), np.int64, len(words))
    starts, ends = np.cumsum(ends + 1) - ends - 1, np.cumsum(ends + 1) - 1
    of, spans = xxhash.xxh64_intdigest, zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    hashes = np.array([of(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
    counts = sum(np.unpackbits(hashes[k:k + COUNTED].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                 .sum(0, dtype=np.int64) for k in range(0, len(hashes), COUNTED))
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint`` of each text as a (signed) long."""
    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return bits(text)


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, row_hash, fingerprint, group, component_id) for each row of ``docs``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked, and chains of links form a
    group.  ``component_id`` is a group's smallest doc_id, null if none has one; ``group`` tells groups apart all
    the same.  ``row_hash`` covers all columns, to find the row in ``docs`` again.  Null and empty texts have
    fingerprint 0 and are linked like any other; repeated rows come as often as they are given.
    Equal fingerprints are compared once, so thousands of copies cost no more than one document.
    """
    rows = kept(docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(*docs.columns).alias("row_hash"),
                            simhash(F.col(text_col), shingle_words).alias("fingerprint")), "fingerprints")
    distinct = kept(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct_fingerprints")
    roots = components(near_links(distinct, max_distance), "near_duplicates")
    grouped = kept(distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("group")), "fingerprint_groups")
    least = grouped.groupBy("group").agg(F.min("least_id").alias("component_id"))
    return rows.join(grouped.join(least, "group").drop("least_id"), "fingerprint").select(
        "doc_id", "row_hash", "fingerprint", "group", "component_id")


def one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest doc_id.

    Rows without doc_id stay only where their group has no other; of equal rows one stays.
    """
    found = near_duplicates(docs, **options)
    best = found.groupBy("group", "doc_id", "row_hash").agg(F.count(F.lit(1)).alias("copies")).groupBy("group").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_hash", "copies")).alias("first"))
    stay = kept(best.select(F.col("first.row_hash").alias("row_hash_"), F.col("first.copies").alias("copies_")), "stay")
    left = docs.join(stay, F.xxhash64(*(docs[c] for c in docs.columns)) == F.col("row_hash_"))
    once, again = left.where("copies_ = 1"), left.where("copies_ > 1").dropDuplicates(["row_hash_"])
    return once.unionByName(again).select(*docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the near-duplicate group that it belongs to."""
    found = near_duplicates(corpus_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
