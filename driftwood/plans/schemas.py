"""Declared schemas: checking type declarations and loading them as Spark schemas.

Users declare the schema of a collection as rows of (schema_name, field_no,
field_name, type_ddl, nullable).  A declaration is checked before any job uses
it: the type must be one that documents can be read into.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwood.sources.tables import load_table

# Types without parts that documents can be read into, besides decimals.
READABLE = (T.StringType(), T.BooleanType(), T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType(), T.FloatType(),
            T.DoubleType(), T.DateType(), T.TimestampType(), T.BinaryType(), T.NullType())

# Spark's error conditions for text that is no type at all.
NOT_A_TYPE = ("PARSE_SYNTAX_ERROR", "PARSE_EMPTY_STATEMENT", "INCOMPLETE_TYPE_DEFINITION")


class TypeProblem(Exception):
    def __init__(self, reason: str):
        super().__init__(reason)
        self.reason = reason


def unreadable_parts(dtype: T.DataType) -> set[str]:
    """Why documents can't be read into a type, from all its parts; empty if they can."""
    if isinstance(dtype, T.ArrayType):
        return unreadable_parts(dtype.elementType)
    if isinstance(dtype, T.MapType):
        return unreadable_parts(dtype.valueType) | (set() if dtype.keyType == T.StringType() else {"map_key_not_string"})
    if isinstance(dtype, T.StructType):
        repeated = {"unsupported_type"} if len(set(dtype.names)) < len(dtype.names) else set()
        return repeated.union(*(unreadable_parts(f.dataType) for f in dtype.fields))
    return set() if isinstance(dtype, T.DecimalType) or dtype in READABLE else {"unsupported_type"}


def parse_declared_type(text: str | None) -> T.DataType:
    """The Spark type of a declaration, or :class:`TypeProblem` with its reason."""
    if text is None:
        raise TypeProblem("unparsable")
    try:
        F.lit(None).cast(text)
        dtype = T.DataType.fromDDL(f"array<{text}>").elementType  # as a part, so that it can't be a list of columns
    except PySparkException as e:
        raise TypeProblem("unparsable" if (e.getCondition() or "").startswith(NOT_A_TYPE) else "unsupported_type") from None
    reasons = unreadable_parts(dtype)
    if reasons:
        raise TypeProblem(min(reasons))  # a wrong map key goes first
    return dtype


def type_problem(text: str | None) -> str | None:
    try:
        parse_declared_type(text)
    except TypeProblem as e:
        return e.reason
    return None


def check_declared_schemas(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per declared field: whether its type can be read from documents.

    reason: 'unparsable', 'map_key_not_string', 'unsupported_type', or
    'duplicate_field' when the exact name already occurs at a smaller field_no.
    """
    fields = load_table(spark, base_dir, "declared_fields")
    declarations = [r[0] for r in fields.select("type_ddl").distinct().collect()]  # one for each type in use
    types = spark.createDataFrame([(ddl, type_problem(ddl)) for ddl in declarations], "ddl string, type_reason string")
    earlier = Window.partitionBy("schema_name", "field_name").orderBy("field_no")
    checked = (
        fields.join(types, F.col("type_ddl").eqNullSafe(F.col("ddl")), "left")
        .withColumn("rank", F.row_number().over(earlier))
        .withColumn("reason", F.coalesce(F.col("type_reason"),
                                         F.when(F.col("rank") > 1, F.lit("duplicate_field"))))
    )
    return checked.select("schema_name", "field_no", "field_name",
                          F.col("reason").isNull().alias("ok"), "reason")


def load_schema(spark: SparkSession, base_dir: str, schema_name: str) -> T.StructType:
    """The declared schema as a StructType, fields in field_no order.

    Fails with the first problem found, so that a job never starts on a schema
    that cannot be read.
    """
    rows = (load_table(spark, base_dir, "declared_fields")
            .where(F.col("schema_name") == schema_name)
            .select("field_no", "field_name", "type_ddl", "nullable")
            .orderBy("field_no")
            .collect())
    if not rows:
        raise ValueError(f"Table schema is not provided: unknown schema {schema_name!r}")
    fields, seen = [], set()
    for r in rows:
        try:
            dtype = parse_declared_type(r["type_ddl"])
        except TypeProblem as e:
            raise ValueError(f"schema {schema_name!r}, field {r['field_name']!r}: {e.reason} "
                             f"({r['type_ddl']!r})") from None
        if r["field_name"] in seen:
            raise ValueError(f"schema {schema_name!r}: duplicate field {r['field_name']!r}")
        seen.add(r["field_name"])
        fields.append(T.StructField(r["field_name"], dtype, bool(r["nullable"]), {"type_ddl": r["type_ddl"]}))
    return T.StructType(fields)
