"""Packing documents into training sequences by power-of-two decomposition."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood import workspace
from driftwood.llm.tables import corpus_table
from driftwood.llm.tokens import encoder, tokenizer_file

END_ID = 1
MAX_LENGTH = 2_048
#: Bytes of token ids in one batch that a task returns.
BATCH_BYTES = 8 << 20


def piece_lengths(n: int, max_length: int = MAX_LENGTH) -> list[int]:
    """Powers of two that add up to ``n``: ``max_length`` as often as it fits, then the bits of the rest."""
    return [max_length] * (n // max_length) + [
        1 << bit for bit in reversed(range(max_length.bit_length() - 1)) if n % max_length >> bit & 1]


def pack(docs: DataFrame, tokenizer: str, *, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID,
         max_length: int = MAX_LENGTH) -> DataFrame:
    """Training sequences: (doc_id, start, length, ids, doc_tokens, sequence_id).

    Each document's ids, with ``end_id`` after them, are cut into pieces whose lengths are powers of two up to
    ``max_length``.  A piece is a sequence by itself, so no sequence crosses documents and none is padded.
    Batches are made of sequences of equal length, which ``in_buckets`` puts together.  ``ids`` holds little-endian unsigned 32-bit integers, ``start`` the document's ids before
    the piece.  Documents are cut where they are read, without a shuffle.

    A null or empty text gives one piece with the end id alone; repeated rows are packed as often as they come.
    """
    if max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    id_type = docs.schema[id_col].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            held, rows = 0, []
            id_arrow = batch.schema.field(0).type
            names = ["doc_id", "start", "length", "ids", "doc_tokens"]
            types = [id_arrow, pa.int64(), pa.int64(), pa.binary(), pa.int64()]

            def out() -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

            texts = (text.as_py() for text in batch.column(1))
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(texts)):
                ids, start = ids + end, 0
                for length in piece_lengths(len(ids) // 4, max_length):
                    rows.append((doc_id, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4))
                    start += length
                held += len(ids)
                if held >= BATCH_BYTES:
                    yield out()
                    held, rows = 0, []
            if rows:
                yield out()

    return (docs.select(id_col, text_col)
            .mapInArrow(pieces, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long")
            .withColumn("sequence_id", F.monotonically_increasing_id()))


def in_buckets(packed: DataFrame, path: str) -> DataFrame:
    """Writes sequences to ``path``, one folder for each length, and returns them as stored there.

    A batch of equal sequences is read from one folder alone.  Tasks write to all buckets themselves, without a shuffle.
    """
    packed.write.partitionBy("length").parquet(path)
    return packed.sparkSession.read.schema(packed.schema).parquet(path).select(packed.columns)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed with the lower-case word tokenizer: where each piece lies and what it holds."""
    packed = pack(corpus_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return sequence_places(in_buckets(packed, workspace.run_dir(spark, "llm/packed")))


def sequence_places(packed: DataFrame) -> DataFrame:
    """One row for each piece, with a checksum in place of its ids."""
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         F.lit(0).cast("long").alias("offset"))
