"""Global positions of rows in a sorted order, found without moving all rows to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwood.llm.tables import kept, unused

#: monotonically_increasing_id() holds the partition above this many bits and the row below.
ROW_BITS = 33


def positioned(df: DataFrame, order: list[Column], name: str = "position", job: str = "ordering") -> DataFrame:
    """``df`` with each row's 0-based rank in ``order``, as column ``name``.

    Rows are range-partitioned and sorted; a row's rank is its place in its partition plus the rows of
    all partitions before.  Only one count per partition is ever brought together.  Rows that tie in
    ``order`` get ranks in any order.  ``df`` should hold just the columns needed: it is written once.
    """
    place, part, before = unused(df, "place", "part", "before")
    ranged = kept(df.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn(place, F.monotonically_increasing_id()), job)
    ranged = ranged.withColumn(part, F.shiftright(place, ROW_BITS))
    counts = ranged.groupBy(part).agg(F.count(F.lit(1)).alias(before))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(part, F.coalesce(F.sum(before).over(earlier), F.lit(0)).alias(before))
    in_part = F.col(place).bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return (ranged.join(starts, part)
            .withColumn(name, F.col(before) + in_part).drop(place, part, before))
