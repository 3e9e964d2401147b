"""Mixing sources to target weights: how much of every document a training mix takes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.llm.tables import corpus_table, kept, unused, word_count

#: Weights that sources take in turn, in the order of their names.
TURN_WEIGHTS = (5.0, 2.0, 1.0)
#: Rows of one source that are sorted together.
RUN_ROWS = 2_000
SEED = 20_240_501


def turn_weights(docs: DataFrame, source: str = "source") -> DataFrame:
    """(source, weight): the sources of ``docs`` by code point, null last, weighted 5, 2, 1, 5, 2, ..."""
    turn = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    weights = F.array(*map(F.lit, TURN_WEIGHTS))
    return docs.select(source).distinct().select(
        source, F.element_at(weights, (turn % len(TURN_WEIGHTS) + 1).cast("int")).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, max_epochs: int = 3) -> DataFrame:
    """(source, source_no, source_rows, source_size, target) from rows of (source, size).

    The targets share the total size by weight, but none exceeds ``max_epochs`` times its source's size;
    what a source can't take goes to the others by their weights.  With the sources in ascending order of
    ceiling per weight, the ones at their ceiling come first, and the level that all others share per
    weight is the highest of (what is left) / (weight left).  Windows here run over one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("source_rows"), F.sum("size").alias("source_size"))
    named = weights.select(F.col("source").alias("of"), "weight")
    rows = per_source.join(named, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    ceiling = F.lit(float(max_epochs)) * F.col("source_size")
    by_room = Window.orderBy(ceiling / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(every) - F.coalesce(
        F.sum(ceiling).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    return (rows.withColumn("source_no", F.row_number().over(by_room)).withColumn("level", left / weight_left)
            .withColumn("level", F.max("level").over(every))
            .select("source", "source_no", "source_rows", "source_size",
                    F.least(ceiling, F.col("weight") * F.col("level")).alias("target")))


def mix(docs: DataFrame, weights: DataFrame, size: Column, *, id_col: str = "doc_id", source_col: str = "source",
        max_epochs: int = 3, seed: int = SEED) -> DataFrame:
    """``docs`` with size, source_size, target and taken: the units of ``size`` that the mix takes of each row.

    Every row gets a random key, hashed from its id.  Within a source, rows are sorted by that key and their
    sizes summed up; the mix takes the rows up to the exact budget, cutting the one that crosses it.  A target
    above the source's size repeats the whole source first.  Keys being uniform, equal key ranges split a
    source into runs of about ``RUN_ROWS`` rows: each run is sorted by itself and starts at the sum of those
    before, so no task holds a whole source.

    A null source is a source of its own.  Rows of size 0 take 0.  Rows with the same id (or none) are
    told apart by their size.  Columns of ``docs`` that have the names of added ones are replaced.
    """
    added = ("size", "source_size", "target", "taken")
    docs = docs.withColumn("size", size).drop(*added[1:])
    draw, run, before, number, rows = unused(docs, "draw", "run", "before", "source_no", "source_rows")
    sizes = docs.select(F.col(source_col).alias("source"), "size")
    targets = kept(source_targets(sizes, weights, max_epochs), "mix_targets").select(
        F.col("source").alias("mixed_source_"), F.col("source_no").alias(number), F.col("source_rows").alias(rows),
        "source_size", "target")
    key = F.xxhash64(F.lit(seed), F.col(id_col))
    drawn = (docs.join(targets, F.col(source_col).eqNullSafe(F.col("mixed_source_"))).drop("mixed_source_")
             .withColumn(draw, F.shiftrightunsigned(key, 11) / F.lit(float(1 << 53)))
             .withColumn(run, F.floor(F.col(draw) * F.ceil(F.col(rows) / RUN_ROWS))))
    earlier = Window.partitionBy(number).orderBy(run).rowsBetween(Window.unboundedPreceding, -1)
    starts = (drawn.groupBy(number, run).agg(F.sum("size").alias(before))
              .withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0))))
    in_run = (Window.partitionBy(number, run).orderBy(draw, F.col(id_col), "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    start = F.col(before) + F.coalesce(F.sum("size").over(in_run), F.lit(0))
    budget, whole = F.round("target").cast("long"), F.greatest(F.col("source_size"), F.lit(1))
    epochs = F.floor(budget / whole)
    rest = F.greatest(F.lit(0), F.least(F.col("size"), budget - epochs * F.col("source_size") - start))
    return (drawn.join(starts, [number, run]).withColumn("taken", (epochs * F.col("size") + rest).cast("long"))
            .drop(draw, run, before, number, rows))


def first_words(text: Column, n: Column) -> Column:
    """``text`` up to the end of its ``n``-th word, as it stands."""
    pieces = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(pieces, 1, n.cast("int")), "")


def mixed_documents(docs: DataFrame, weights: DataFrame, *, max_epochs: int = 3, seed: int = SEED) -> DataFrame:
    """The mix itself, with the columns of ``docs`` (doc_id, text, source, n_chars, ...).

    A document comes once for each time it is taken whole; the one that crosses its source's budget comes cut
    after its last word within.  Documents without words belong to no budget and come once.
    """
    rows = docs.select(F.struct("*").alias("given"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix(rows, weights, F.col("size"), max_epochs=max_epochs, seed=seed)
    copies = F.when(F.col("size") == 0, 1).otherwise(F.ceil(F.col("taken") / F.greatest(F.col("size"), F.lit(1))))
    rest = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    cut = (F.col("size") > 0) & (rest < F.col("size"))
    text = F.when(cut, first_words(F.col("given.text"), rest)).otherwise(F.col("given.text"))
    changed = {"text": text, "n_chars": F.when(cut, F.length(text)).otherwise(F.col("given.n_chars"))
               if "n_chars" in docs.columns else None}
    return (mixed.where(copies > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), copies.cast("int"))))
            .select(*(changed[c].alias(c) if c in changed else F.col(f"given.`{c}`") for c in docs.columns)))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of all sources takes, sources weighted 5, 2, 1 in turn."""
    docs = corpus_table(spark, folder, "documents")
    sizes = kept(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix_sizes")
    return mix(sizes, turn_weights(sizes), F.col("size")).select(
        "doc_id", "source", "size", "source_size", "target", "taken")
