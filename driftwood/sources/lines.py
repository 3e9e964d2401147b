"""One row per exported line, and the readable documents among them.

Export rows repeat: whole rows are copied, and a file can land again later.  A
line is identified by (file_name, line_no); its content is that of its first
landing.  Deduplication is a single hash aggregation on the line key with
map-side partial aggregation, so repeated rows are collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.functions import bson


def distinct_lines(rows: DataFrame) -> DataFrame:
    """(ns, file_name, line_no, value, first_landed_at, last_landed_at, copies), one row per line.

    When copies of a line disagree, the copy with the least landed_at, then the
    least value, wins.
    """
    first = F.min(F.struct(F.col("landed_at"), F.col("value"), F.col("ns"))).alias("first")
    return (
        rows.groupBy("file_name", "line_no")
        .agg(first,
             F.min("landed_at").alias("first_landed_at"),
             F.max("landed_at").alias("last_landed_at"),
             F.count(F.lit(1)).alias("copies"))
        .select(F.col("first.ns").alias("ns"), "file_name", "line_no",
                F.col("first.value").alias("value"), "first_landed_at", "last_landed_at", "copies")
    )



def with_document(lines: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``doc``: the parsed VARIANT of readable lines, null for the others."""
    return lines.withColumn("doc", bson.col(bson.parse_document(value)))


def readable_documents(rows: DataFrame, namespaces: list[str] | None = None) -> DataFrame:
    """Readable documents, one per line: a trimmed value that is one JSON object
    without repeated keys.  Namespace filters are applied before the shuffle and
    reach the Parquet scan."""
    if namespaces is not None:
        rows = rows.where(F.col("ns").isin(namespaces))
    return only_readable(with_document(distinct_lines(rows)))


def only_readable(docs: DataFrame) -> DataFrame:
    """Rows whose ``doc`` parsed.

    The rows are kept by a generator rather than a filter: a filter on ``doc``
    would be pushed below its projection, and every line would be parsed twice.
    """
    flagged = docs.withColumn("_readable", F.col("doc").isNotNull())
    return (flagged.select("*", F.expr("explode(CASE WHEN _readable THEN array(true) END)").alias("_kept"))
            .drop("_kept", "_readable"))


def unreadable_reason(value: str = "value") -> Column:
    """Why a line is not a readable document, or null when it is readable.

    Text that a strict parser rejects is 'not_json'.  An array or a plain value is 'not_object', whatever it
    holds; an object that is JSON and still can't be read repeats a key.
    """
    t = bson.trimmed(value)
    return bson.col(
        f"CASE WHEN {value} IS NULL THEN 'null' WHEN {t} = '' THEN 'empty' "
        f"WHEN {bson.parse_document(value)} IS NOT NULL THEN CAST(NULL AS string) "
        f"WHEN NOT {bson.is_json(t)} THEN 'not_json' WHEN startswith({t}, '{{') THEN 'duplicate_key' ELSE 'not_object' END")
