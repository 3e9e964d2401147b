"""Loading the export tables and the sync metadata tables.

Every job takes the folder holding the tables as an argument; a table named
``name`` is the Parquet data at ``<base_dir>/<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DOC_LINES_SCHEMA = "ns string, file_name string, line_no bigint, value string, landed_at timestamp"


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def doc_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the exported collection files: one row per landed copy of a line."""
    return load_table(spark, base_dir, "doc_lines")


def as_utc(df: DataFrame, column: str) -> Column:
    """A timestamp column as an instant; times that are stored without a zone are UTC."""
    c = F.col(column)
    return F.concat(c.cast("string"), F.lit("Z")).cast("timestamp") if isinstance(df.schema[column].dataType, T.TimestampNTZType) else c
