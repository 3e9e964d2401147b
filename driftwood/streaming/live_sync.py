"""Streaming jobs over live collections.

A live collection is read with count offsets (see ``driftwood.sources.live``):
the first micro-batch is the whole collection, later ones the documents
appended since, and a collection whose count falls stops the job with an error
naming it.  Writes replace documents by ``_id``, so each micro-batch is first
reduced to the latest version of every id it holds; documents without an id are
inserted.

``typed_stream`` and ``write_rows`` read and write rows of any schema, so that a
collection can be copied, or fed from any stream, without handling documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwood.operators import encode
from driftwood.operators.project import read_strict, shape_documents
from driftwood.sources.lines import only_readable, with_document
from driftwood.sources.live import DocumentCollectionSource, check_options
from driftwood.streaming.ingest import batch_path, read_batches

LINE_KEYS = ["file_name", "line_no"]


def read_collection_stream(spark: SparkSession, options: dict, out_dir: str, checkpoint_dir: str,
                           source: type[DocumentCollectionSource] = DocumentCollectionSource) -> None:
    """Run the collection stream once over what is there (trigger availableNow).

    Each micro-batch's documents (position, value) are written to
    ``out_dir/batch_id=N``, overwritten on replay.  A restart on the same
    checkpoint reads only the documents appended since the last committed count.
    """
    spark.dataSource.register(source)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(out_dir, batch_id))

    query = (spark.readStream.format(source.name()).options(**options).load()
             .writeStream.foreachBatch(write)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def typed_stream(spark: SparkSession, options: dict, schema: T.StructType, strict: bool = True,
                 source: type[DocumentCollectionSource] = DocumentCollectionSource) -> DataFrame:
    """A live collection as a stream of rows with the columns of ``schema``.

    A document that doesn't fit stops the stream with an error that names the field, its types and the value, so
    that none is lost unnoticed.  With ``strict`` off, such documents are left out.
    """
    check_options(options, needs_schema=True, schema=schema)
    spark.dataSource.register(source)
    docs = with_document(spark.readStream.format(source.name()).options(**options).load())
    if not strict:
        return shape_documents(only_readable(docs), schema)
    unreadable = F.raise_error(F.concat(F.lit("Not a readable document at position "), F.col("position"))).cast("variant")
    return read_strict(docs.withColumn("doc", F.coalesce("doc", unreadable)), schema)


def write_rows(rows: DataFrame, options: dict, checkpoint_dir: str,
               source: type[DocumentCollectionSource] = DocumentCollectionSource) -> None:
    """Writes a stream of rows of any schema into a collection, once over what is there (trigger availableNow).

    Each row becomes a document by the rows' own types.  It replaces the one with its ``_id``; rows without are
    inserted.  Of rows of one micro-batch with the same ``_id``, any one may stay.
    """
    check_options(options)
    rows.sparkSession.dataSource.register(source)
    (rows.select(encode.document(rows, rows.schema).alias("value"))
     .writeStream.format(source.name()).options(**options)
     .option("checkpointLocation", checkpoint_dir)
     .trigger(availableNow=True)
     .start().awaitTermination())


def documents_read(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every document the collection stream has written: batch_id, position, value."""
    rows = read_batches(spark, out_dir, "position bigint, value string, batch_id int")
    return rows.select("batch_id", "position", "value")


def batch_ranges(read: DataFrame) -> DataFrame:
    """Per micro-batch: the position range [start, end) it read and its document count."""
    return (read.groupBy("batch_id")
            .agg(F.min("position").alias("start"), (F.max("position") + 1).alias("end"),
                 F.count(F.lit(1)).alias("documents")))


def latest_per_id(docs: DataFrame, key: str = "_id") -> DataFrame:
    """One document per ``key``: the one from the greatest (file_name, line_no).

    Rows without a key are all kept.  Only the keys are aggregated (map-side, so a
    hot id is collapsed in each task before the shuffle); the documents are then
    picked by their line, which is unique, so no task receives all versions of an id.
    """
    keys = docs.select(key, *LINE_KEYS)
    latest = (keys.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.max(F.struct(*LINE_KEYS)).alias("latest")).select("latest.*"))
    unkeyed = keys.where(F.col(key).isNull()).select(*LINE_KEYS)
    return docs.join(latest.unionByName(unkeyed), LINE_KEYS, "left_semi").select("value")


def collection_writer(schema: T.StructType, options: dict,
                      source: type[DocumentCollectionSource] = DocumentCollectionSource
                      ) -> Callable[[DataFrame, int], None]:
    """A micro-batch writer: lines shaped under ``schema``, encoded, written into a collection.

    Replacing by ``_id`` makes a replayed batch rewrite the same documents;
    documents without an ``_id`` are delivered at least once.
    """
    def write(lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        spark.dataSource.register(source)
        typed = shape_documents(only_readable(with_document(lines)), schema, LINE_KEYS)
        docs = typed.select(*LINE_KEYS, F.col("_id"), encode.document(typed, schema).alias("value")).persist()
        try:
            (latest_per_id(docs).write.format(source.name()).options(**options)
             .mode("append").save())
        finally:
            docs.unpersist()
    return write
