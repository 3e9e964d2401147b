"""From raw documents to training sequences: filter, deduplicate, mix and pack.

``run(spark, folder)`` applies STAGES in order to the table ``documents`` in ``folder``.  Every stage takes
(spark, docs, folder), is written to the cluster's shared folder and read back as the next one's ``docs``; all but
the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm import mixing, packing, quality, simhash, toxicity
from driftwood.llm.labels import bucket_of, labelled_sample
from driftwood.llm.tables import corpus_table, kept
from driftwood.llm.tokens import tokenizer_file


def learned_from(spark: SparkSession, folder: str, label: str, parts: int, held_out: int) -> DataFrame:
    """(text, label) of labelled documents, without the part that is held out to measure scores on."""
    labels = corpus_table(spark, folder, "labels").select("doc_id", F.col(label).alias("label"))
    return labelled_sample(corpus_table(spark, folder, "documents"),
                           labels.where(bucket_of(F.col("doc_id"), parts) != held_out))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents of low quality."""
    return quality.good_documents(docs, learned_from(spark, folder, "quality", 5, 0))


def keep_civil(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops toxic documents."""
    return toxicity.civil_documents(docs, learned_from(spark, folder, "toxic", 3, 1))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes of every source its share of all words, repeating small sources up to three times."""
    return mixing.mixed_documents(docs, mixing.turn_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts the documents into training sequences of power-of-two lengths, each with its token ids."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_civil),
    ("near_duplicates", keep_one_of_each),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequences made from all documents in ``folder``."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, folder), f"pipeline_{name}")
    return docs
