"""Projections of raw documents into declared columns: whole schemas, nested
structs, maps, arrays, null handling, strict validation and special types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwood.functions import bson
from driftwood.operators import shape
from driftwood.operators.coerce import order_line_items
from driftwood.plans.schemas import load_schema
from driftwood.sources import lines as L
from driftwood.sources.tables import doc_lines


def _docs(spark: SparkSession, base_dir: str, ns: str) -> DataFrame:
    return L.readable_documents(doc_lines(spark, base_dir), [ns])


def shape_documents(docs: DataFrame, schema: T.StructType, keep: list[str] | None = None,
                    keep_key_order: bool = True) -> DataFrame:
    """Typed rows of the documents that convert under ``schema``, columns in schema order.

    ``keep`` lists input columns carried in front (such as file_name, line_no).
    """
    keep = keep or []
    shaped = shape.shape_frame(docs, schema, keep, keep_key_order)
    return shape.rows_where(shaped, "_converts").select(*keep, *[F.col(f"`{f.name}`") for f in schema.fields])


def project_documents(spark: SparkSession, base_dir: str, ns: str = "shop.customers",
                      schema_name: str = "customers_v1") -> DataFrame:
    """Raw documents as the declared columns, in schema order; undeclared fields dropped."""
    schema = load_schema(spark, base_dir, schema_name)
    return shape_documents(_docs(spark, base_dir, ns), schema)


CTX = T.StructType([
    T.StructField("ua", T.StringType()),
    T.StructField("geo", T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])),
    T.StructField("ip", T.StringType()),
])


def project_nested_structs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nested ctx sub-document of app.events as a struct, returned flat."""
    docs = _docs(spark, base_dir, "app.events")
    docs = docs.withColumn("oid", bson.col(bson.oid_hex(bson.get("doc", "_id")))).withColumn(
        "ctx_state", bson.col(f"CASE WHEN {bson.is_present(bson.get('doc', 'ctx'))} THEN 'present' ELSE 'null' END"))
    shaped = shape.shape_frame(docs, T.StructType([T.StructField("ctx", CTX)]),
                               ["file_name", "line_no", "oid", "ctx_state"], keep_key_order=False)
    return (shape.rows_where(shaped, "_converts")
            .select("file_name", "line_no", "oid", "ctx_state", F.col("ctx.ua").alias("ua"),
                    F.col("ctx.geo.lat").alias("lat"), F.col("ctx.geo.lon").alias("lon"), F.col("ctx.ip").alias("ip")))


def project_maps(spark: SparkSession, base_dir: str) -> DataFrame:
    """The free-key props document of app.events as map<string,bigint>, one row per entry."""
    docs = _docs(spark, base_dir, "app.events")
    schema = T.StructType([T.StructField("props", T.MapType(T.StringType(), T.LongType()))])
    shaped = shape.shape_frame(docs, schema, ["file_name", "line_no"], keep_key_order=False)
    return shape.rows_where(shaped, "_converts").select("file_name", "line_no", shape.explode_converted("props").alias("key", "value"))


def project_arrays(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lines array of shop.orders as array<struct<sku,qty,price>>, one row per element."""
    docs = order_line_items(_docs(spark, base_dir, "shop.orders"))
    return (shape.rows_where(docs, "items_ok")
            .select("file_name", "line_no", shape.explode_converted("items", position=True).alias("idx", "item"))
            .select("file_name", "line_no", F.col("idx").cast("int").alias("idx"),
                    F.col("item.sku").alias("sku"), F.col("item.qty").alias("qty"),
                    F.col("item.price").alias("price")))


def normalize_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Absent fields and stored nulls as SQL null in every declared type, with the difference kept."""
    docs = _docs(spark, base_dir, "app.events")
    docs = docs.select("file_name", "line_no", "doc", "value", bson.col(bson.get("doc", "value")).alias("value_x"),
                       bson.col(f"NOT {bson.is_present(bson.get('doc', 'ctx'))}").alias("ctx_null"),
                       bson.col(f"NOT {bson.is_present(bson.get('doc', 'props'))}").alias("props_null"))
    docs = docs.withColumn("value_source", bson.col(bson.bson_type("value_x")))
    docs = docs.withColumn("value_num", bson.col(bson.double_value("value_x", "value_source")))
    shaped = shape.shape_frame(docs, T.StructType([T.StructField("note", T.StringType())]),
                               ["file_name", "line_no", "value_source", "value_num", "ctx_null", "props_null"])
    return shaped.select("file_name", "line_no", "value_source", F.col("value_num").alias("value"), "note",
                         "ctx_null", "props_null")


def violations(docs: DataFrame, schema: T.StructType, keep: list[str]) -> DataFrame:
    """One row per (line, failing field): field_name and the stored types of its illegal values.

    Every declared field is checked, elements of arrays and map values included.
    """
    shaped = shape.shape_frame(docs, schema, keep, keep_key_order=False)
    return (shaped.select(*keep, F.explode(F.filter("_problems", lambda p: F.size(p["stored_types"]) > 0))
                          .alias("p"))
            .select(*keep, F.col("p.field_name").alias("field_name"), F.col("p.stored_types").alias("bad")))


def declared_type_lookup(schema: T.StructType):
    """Column function: the declared type text of a field name, as the user wrote it."""
    declared = {f.name: (f.metadata or {}).get("type_ddl", f.dataType.simpleString()) for f in schema.fields}
    ddl = F.create_map(*[F.lit(x) for kv in declared.items() for x in kv])
    return lambda name_col: ddl[name_col]


def validate_types(spark: SparkSession, base_dir: str, ns: str = "iot.readings",
                   schema_name: str = "readings_v1") -> DataFrame:
    """Every (line, field) whose value does not fit its declared type."""
    schema = load_schema(spark, base_dir, schema_name)
    declared = declared_type_lookup(schema)
    v = violations(_docs(spark, base_dir, ns), schema, ["file_name", "line_no"])
    return v.select("file_name", "line_no", "field_name", F.col("bad")[0].alias("stored_type"),
                    declared(F.col("field_name")).alias("declared_type"))


def read_strict(docs: DataFrame, schema: T.StructType, keep: list[str] | None = None) -> DataFrame:
    """Strict reading: fails on the first value that does not fit, with a message
    naming its stored type, the declared type and the value."""
    keep = keep or []
    shaped = shape.shape_frame(docs, schema, keep + ["doc"], keep_key_order=False)
    first = "_problems[0]"
    declared = " ".join(f"WHEN {bson.lit(f.name)} THEN {bson.lit((f.metadata or {}).get('type_ddl', f.dataType.simpleString()))}"
                        for f in schema.fields)
    value = " ".join(f"WHEN {bson.lit(f.name)} THEN to_json({bson.get('doc', f.name)})" for f in schema.fields)
    message = (f"concat('Cannot cast ', coalesce({first}.stored_types[0], 'number'), ' into a ', "
               f"CASE {first}.field_name {declared} END, ' (field: ', {first}.field_name, ', value: ', "
               f"coalesce(CASE {first}.field_name {value} END, 'null'), ')')")
    checked = bson.col(f"CASE WHEN _converts THEN true ELSE raise_error({message}) END")
    return shape.rows_where(shaped.withColumn("_checked", checked), "_checked").select(
        *keep, *[F.col(f"`{f.name}`") for f in schema.fields])


def special_types_to_structs(spark: SparkSession, base_dir: str, schema_name: str = "audit_v1") -> DataFrame:
    """The special BSON values of app.audit as struct fields, bound by field name."""
    schema = load_schema(spark, base_dir, schema_name)
    typed = shape_documents(_docs(spark, base_dir, "app.audit"), schema, ["file_name", "line_no"])
    return typed.select(
        "file_name", "line_no", F.col("op.time").alias("op_time"), F.col("op.inc").alias("op_inc"),
        F.col("rule.regex").alias("rule_regex"), F.col("rule.options").alias("rule_options"),
        F.col("hook.code").alias("hook_code"), F.col("hook.scope").alias("hook_scope"),
        F.col("sym.symbol").alias("sym"), F.col("lo.minKey").alias("lo"), F.col("hi.maxKey").alias("hi"),
        F.col("gone.undefined").alias("gone"), F.col("ptr.ref").alias("ptr_ref"), F.col("ptr.oid").alias("ptr_oid"),
        F.col("target.oid").alias("target_oid"))


def render_extended_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """rule, hook, ptr and op of app.audit as JSON text, special values in their string rendering.

    Containers (code with scope) are rendered from the raw text in stored key
    order; every other value by a built-in expression.
    """
    fields = ("rule", "hook", "ptr", "op")
    docs = _docs(spark, base_dir, "app.audit")
    typed = docs.select("file_name", "line_no", "value",
                        *[bson.col(bson.get("doc", f)).alias(f"{f}_x") for f in fields])
    typed = typed.select("*", *[bson.col(bson.bson_type(f"{f}_x")).alias(f"{f}_t") for f in fields])
    rendered = typed.select("*", *[shape.top_level_container_text(
        F.when(bson.col(bson.in_list(f"{f}_t", bson.CONTAINER_TYPES)), F.col("value")), f).alias(f"{f}_c")
        for f in fields])
    return rendered.select("file_name", "line_no", *[bson.col(
        f"CASE WHEN {f}_t IN ('absent', 'null') THEN CAST(NULL AS string) "
        f"WHEN {bson.in_list(f + '_t', bson.CONTAINER_TYPES)} THEN {f}_c "
        f"ELSE {bson.render_scalar_json(f + '_x', f + '_t')} END").alias(f"{f}_json") for f in fields])
