"""Reading corpus tables, and tables that a job keeps between its steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood import workspace

#: White space that separates words: blank, tab, line feed, vertical tab, form feed, return.
WORD = r"[^\x20\x09-\x0D]+"


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of the corpus in ``folder``, which may be in any store that Spark reads."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def kept(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to the cluster's shared folder and read back.

    Cuts the lineage: later steps read the files, so a lost executor never makes an earlier step run
    again, and Spark knows the table's true size when it chooses joins.
    """
    path = workspace.run_dir(df.sparkSession, f"llm/{job}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def unused(df: DataFrame, *names: str) -> list[str]:
    """``names`` with underscores added until none clashes with a column of ``df``, whatever its case."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out
