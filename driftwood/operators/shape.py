"""Shaping schemaless documents to a declared Spark schema.

The declared schema is walked once on the driver and turned into SQL expressions,
one per declared field; the same expressions serve batch and streaming input.
Each field yields a converted value plus two checks:

* ``bad``: the stored types of values whose type is not legal for the declared
  type (elements of arrays and map values included), as an array of names;
* ``overflow``: a legal number or date beyond what its declared type holds.

A line converts when every declared field has no bad value and no overflow.

Legal pairs: string from any type; boolean from Boolean; tinyint, smallint, int,
bigint, float, double and decimal from Int32, Int64, Double or a finite
Decimal128; timestamp and date from DateTime; binary from Binary; struct from a
document or the matching special type; map from a document; array from an array;
void from null.  Null and absent are always legal.

The work is laid out in projections so that each piece is computed once per
value: first the VARIANT at every struct path and its shape, then the
stored type, then element-wise conversions of arrays and maps, then the typed
values and checks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwood.functions import bson
from driftwood.functions.bson import lit

# Struct shapes that hold the special BSON types, as sets of (field, type).
SPECIAL_SHAPES = {
    "binary": {("subType", "tinyint"), ("data", "binary")},
    "db_pointer": {("ref", "string"), ("oid", "string")},
    "javascript": {("code", "string")},
    "javascript_with_scope": {("code", "string"), ("scope", "string")},
    "max_key": {("maxKey", "int")},
    "min_key": {("minKey", "int")},
    "object_id": {("oid", "string")},
    "regular_expression": {("regex", "string"), ("options", "string")},
    "symbol": {("symbol", "string")},
    "timestamp": {("time", "int"), ("inc", "int")},
    "undefined": {("undefined", "boolean")},
}

# Declared number types -> the wrapper in which their values are stored as a rule.
PLAIN_NUMBERS = {T.IntegerType: "$numberInt", T.LongType: "$numberLong", T.DoubleType: "$numberDouble"}

EMPTY = "CAST(array() AS array<string>)"


@dataclass
class Converted:
    value: str     # SQL of the typed value
    bad: str       # SQL of array<string>: stored types that are illegal here
    overflow: str  # SQL of boolean


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_type(dtype: T.DataType) -> str:
    """DDL of a type with quoted struct field names."""
    if isinstance(dtype, T.StructType):
        return "struct<" + ",".join(f"{quote(f.name)}:{sql_type(f.dataType)}" for f in dtype.fields) + ">"
    if isinstance(dtype, T.ArrayType):
        return f"array<{sql_type(dtype.elementType)}>"
    if isinstance(dtype, T.MapType):
        return f"map<{sql_type(dtype.keyType)},{sql_type(dtype.valueType)}>"
    return dtype.simpleString()


def special_shape_of(st: T.StructType) -> str | None:
    pairs = {(f.name, f.dataType.simpleString()) for f in st.fields}
    for name, shape in SPECIAL_SHAPES.items():
        if pairs == shape:
            return name
    return None


def _special_values(x: str, kind: str) -> dict[str, str]:
    """Field values of a special BSON value, by struct field name."""
    if kind == "binary":
        return {"subType": bson.binary_subtype_byte(x), "data": bson.binary_bytes(x)}
    if kind == "db_pointer":
        return {"ref": f"""try_variant_get({x}, '$["$dbPointer"]["$ref"]', 'string')""",
                "oid": f"""lower(try_variant_get({x}, '$["$dbPointer"]["$id"]["$oid"]', 'string'))"""}
    if kind == "javascript":
        return {"code": bson.wrapped_text(x, "$code")}
    if kind == "javascript_with_scope":
        return {"code": bson.wrapped_text(x, "$code"), "scope": relaxed_scope_text(x)}
    if kind == "max_key":
        return {"maxKey": "1"}
    if kind == "min_key":
        return {"minKey": "1"}
    if kind == "object_id":
        return {"oid": bson.oid_hex(x)}
    if kind == "regular_expression":
        return {"regex": f"""try_variant_get({x}, '$["$regularExpression"]["pattern"]', 'string')""",
                "options": f"""try_variant_get({x}, '$["$regularExpression"]["options"]', 'string')"""}
    if kind == "symbol":
        return {"symbol": bson.wrapped_text(x, "$symbol")}
    if kind == "timestamp":
        t, i = bson.timestamp_parts(x)
        return {"time": f"CAST({t} AS int)", "inc": f"CAST({i} AS int)"}
    if kind == "undefined":
        return {"undefined": "true"}
    raise ValueError(kind)


def relaxed_scope_text(x: str) -> str:
    """The scope of code-with-scope as relaxed JSON (Int32 and Int64 as bare numbers)."""
    scope_json = f"to_json({bson.get(x, '$scope')})"
    bare = f"regexp_replace({scope_json}, {lit(r'[{]\"[$]number(?:Int|Long)\":\"(-?[0-9]+)\"[}]')}, '$1')"
    bare = f"regexp_replace({bare}, {lit(r'[{]\"[$]numberDouble\":\"(-?[0-9][0-9.eE+-]*)\"[}]')}, '$1')"
    return bson.spaced_json(bare)


def struct_paths(dtype: T.DataType, prefix: tuple = ()) -> list[tuple[tuple, T.DataType]]:
    """A value's path and those of all its struct descendants (not through arrays or maps)."""
    out = [(prefix, dtype)]
    if isinstance(dtype, T.StructType):
        for f in dtype.fields:
            out += struct_paths(f.dataType, prefix + (f.name,))
    return out


def layer_values(base: str, paths, plain: dict | None = None) -> list[tuple[str, str]]:
    """First layer: (name, SQL) of the VARIANT at every path and of its shape.

    Arrays whose ``plain`` elements have been read are left out: taking a VARIANT copies all it holds.
    """
    cols = []
    for i, (p, _) in enumerate(paths):
        source = f"CASE WHEN {plain[p]} IS NULL THEN {base} END" if plain and p in plain else base
        x = source if not p else bson.get(source, *p)
        cols += [(f"_dw_x{i}", x), (f"_dw_s{i}", bson.shape(x))]
    return cols


def layer_types(ref, paths, plain: dict | None = None) -> list[tuple[str, str]]:
    """Second layer: the stored type at every path, from references to the first layer."""
    cols = []
    for i, (p, _) in enumerate(paths):
        stored = bson.bson_type(ref(f"_dw_x{i}"), ref(f"_dw_s{i}"))
        if plain and p in plain:
            stored = f"CASE WHEN {plain[p]} IS NOT NULL THEN 'array' ELSE {stored} END"
        cols += [(f"_dw_x{i}", ref(f"_dw_x{i}")), (f"_dw_t{i}", stored)]
    return cols


def _refs(ref, paths) -> dict:
    return {p: (ref(f"_dw_x{i}"), ref(f"_dw_t{i}")) for i, (p, _) in enumerate(paths)}


def _struct(pairs) -> str:
    return "named_struct(" + ", ".join(f"{lit(n)}, {v}" for n, v in pairs) + ")"


def _cast(value: str, dtype: T.DataType) -> str:
    return "NULL" if isinstance(dtype, T.NullType) else f"CAST({value} AS {sql_type(dtype)})"


def _packed(c: Converted, dtype: T.DataType) -> str:
    return _struct([("v", _cast(c.value, dtype)), ("b", c.bad), ("o", c.overflow)])


def _plain_value(r: str, dtype: T.DataType) -> tuple[str, str] | None:
    """How to read a value at once that is stored in the wrapper of its declared type.

    Returns the type to read it as, and the SQL of its typed value from a reference ``r`` to what was read.  That value
    is null unless the wrapper is exactly the expected one.  None for types that have no such short way.
    """
    if type(dtype) in PLAIN_NUMBERS:
        text = f"CASE WHEN size({r}) = 1 THEN {r}[{lit(PLAIN_NUMBERS[type(dtype)])}] END"
        return "map<string,string>", f"try_cast({text} AS {sql_type(dtype)})"
    if isinstance(dtype, T.TimestampType):
        text = f"CASE WHEN size({r}) = 1 AND size({r}['$date']) = 1 THEN {r}['$date']['$numberLong'] END"
        return "map<string,map<string,string>>", bson.instant(f"try_cast({text} AS bigint)")
    return None


def plain_elements(x: str, dtype: T.DataType, *keys: str) -> str | None:
    """The typed elements of the array at a key path of ``x``, or null unless all are in plain form.

    In plain form, every element is a document that holds each declared field in the wrapper of its type.
    Most stored arrays are like that, and are read in one go here; the others need ``container_elements``, which looks
    at the type of each value.  None when the declared type has no such short way.
    """
    if not isinstance(dtype, T.ArrayType) or not isinstance(dtype.elementType, T.StructType):
        return None
    fields = dtype.elementType.fields
    plain = [_plain_value(f"_dw_e.{quote(f.name)}", f.dataType) for f in fields]
    if not fields or None in plain or any(f.name.startswith("$") for f in fields):
        return None
    stored = ",".join(f"{quote(f.name)}:{read_as}" for f, (read_as, _) in zip(fields, plain))
    typed = _struct([(f.name, value) for f, (_, value) in zip(fields, plain)])
    complete = " AND ".join(f"_dw_e.{quote(f.name)} IS NOT NULL" for f in fields)
    read = f"try_variant_get({x}, {lit(bson.path(*keys))}, {lit(f'array<struct<{stored}>>')})"
    elements = f"transform({read}, _dw_e -> {typed})"
    return f"get(filter(array({elements}), _dw_a -> forall(_dw_a, _dw_e -> {complete})), 0)"


def container_elements(x: str, dtype: T.DataType, depth: int = 0) -> str:
    """Element-wise conversion of an array (or map) value: array (or map) of struct(v, b, o)."""
    is_map = isinstance(dtype, T.MapType)
    inner = dtype.valueType if is_map else dtype.elementType
    paths = struct_paths(inner)
    e, r, k = f"_dw_e{depth}", f"_dw_r{depth}", f"_dw_k{depth}"

    def field(name: str) -> str:
        return f"{r}.{name}"

    values = _struct(layer_values(e, paths))
    types = _struct(layer_types(field, paths))
    packed = _packed(_convert((), inner, _refs(field, paths), depth=depth + 1), inner)
    if is_map:
        src = f"try_variant_get({x}, '$', 'map<string,variant>')"
        a = f"transform_values({src}, ({k}, {e}) -> {values})"
        b = f"transform_values({a}, ({k}, {r}) -> {types})"
        return f"transform_values({b}, ({k}, {r}) -> {packed})"
    src = f"try_variant_get({x}, '$', 'array<variant>')"
    a = f"transform({src}, {e} -> {values})"
    b = f"transform({a}, {r} -> {types})"
    return f"transform({b}, {r} -> {packed})"


def _convert(path: tuple, dtype: T.DataType, refs: dict, raw: str | None = None,
             containers: dict | None = None, depth: int = 0, plain: dict | None = None) -> Converted:
    """Convert the value at ``path``; ``refs`` maps paths to (VARIANT, stored type) references.

    ``containers`` maps array and map paths to references of their already
    converted elements, so each element conversion is built once.  ``plain`` maps
    array paths to references of their ``plain_elements``.
    """
    x, t = refs[path]
    missing = f"{t} IN ('absent', 'null')"

    def result(value: str, legal: str, overflow: str = "false") -> Converted:
        return Converted(f"CASE WHEN NOT {missing} AND ({legal}) THEN {value} END",
                         f"CASE WHEN {missing} OR ({legal}) THEN {EMPTY} ELSE array({t}) END",
                         f"coalesce(NOT {missing} AND ({legal}) AND ({overflow}), false)")

    numeric_legal = f"({t} IN ('int32', 'int64', 'double') OR ({t} = 'decimal128' AND {bson.decimal_is_finite(x)}))"

    if isinstance(dtype, T.StringType):
        return result(bson.string_rule(x, t, raw), "true")
    if isinstance(dtype, T.BooleanType):
        return result(f"try_variant_get({x}, '$', 'boolean')", f"{t} = 'boolean'")
    if isinstance(dtype, T.ByteType):
        return result(bson.as_byte(x, t), numeric_legal)
    if isinstance(dtype, T.ShortType):
        return result(bson.as_short(x, t), numeric_legal)
    if isinstance(dtype, T.IntegerType):
        return result(bson.as_int(x, t), numeric_legal)
    if isinstance(dtype, T.LongType):
        return result(bson.as_long(x, t), numeric_legal)
    if isinstance(dtype, T.DoubleType):
        return result(bson.double_value(x, t), numeric_legal)
    if isinstance(dtype, T.FloatType):
        return result(f"CAST({bson.double_value(x, t)} AS float)", numeric_legal)
    if isinstance(dtype, T.DecimalType):
        v = bson.exact_decimal(x, t, dtype.precision, dtype.scale)
        return result(v, numeric_legal, f"({v}) IS NULL")
    if isinstance(dtype, T.TimestampType):
        v = bson.instant(bson.date_millis(x))
        return result(v, f"{t} = 'date_time'", f"({v}) IS NULL")
    if isinstance(dtype, T.DateType):
        v = bson.utc_day(bson.date_millis(x))
        return result(v, f"{t} = 'date_time'", f"({v}) IS NULL")
    if isinstance(dtype, T.BinaryType):
        return result(bson.binary_bytes(x), f"{t} = 'binary'")
    if isinstance(dtype, T.NullType):
        return result("NULL", "false")
    if isinstance(dtype, (T.ArrayType, T.MapType)):
        is_map = isinstance(dtype, T.MapType)
        legal = f"{t} = {lit('document' if is_map else 'array')}"
        inner = containers[path] if containers and path in containers else container_elements(x, dtype, depth)
        if is_map:
            value = f"transform_values({inner}, (_dw_k, _dw_p) -> _dw_p.v)"
            packed = f"map_values({inner})"
        else:
            value = f"transform({inner}, _dw_p -> _dw_p.v)"
            packed = inner
        bad = f"flatten(transform({packed}, _dw_p -> _dw_p.b))"
        over = f"exists({packed}, _dw_p -> _dw_p.o)"
        if plain and path in plain:
            value = f"coalesce({plain[path]}, {value})"
            bad = f"CASE WHEN {plain[path]} IS NOT NULL THEN {EMPTY} ELSE {bad} END"
        return Converted(f"CASE WHEN NOT {missing} AND {legal} THEN {value} END",
                         f"CASE WHEN {missing} THEN {EMPTY} WHEN {legal} THEN {bad} ELSE array({t}) END",
                         f"coalesce(CASE WHEN {legal} THEN {over} END, false)")
    if isinstance(dtype, T.StructType):
        children = [(f, _convert(path + (f.name,), f.dataType, refs, None, containers, depth, plain)) for f in dtype.fields]
        doc_value = _struct([(f.name, _cast(c.value, f.dataType)) for f, c in children])
        doc_bad = f"concat({EMPTY}, {', '.join(c.bad for _, c in children)})" if children else EMPTY
        doc_over = " OR ".join(f"({c.overflow})" for _, c in children) or "false"
        kind = special_shape_of(dtype)
        branches = f"WHEN {t} = 'document' THEN {doc_value} "
        legal = f"{t} = 'document'"
        if kind is not None:
            vals = _special_values(x, kind)
            special = _struct([(f.name, _cast(vals[f.name], f.dataType)) for f in dtype.fields])
            branches += f"WHEN {t} = {lit(kind)} THEN {special} "
            legal = f"({legal} OR {t} = {lit(kind)})"
        return Converted(f"CASE WHEN NOT {missing} THEN CASE {branches}END END",
                         f"CASE WHEN {missing} THEN {EMPTY} WHEN {t} = 'document' THEN {doc_bad} "
                         f"WHEN {legal} THEN {EMPTY} ELSE array({t}) END",
                         f"coalesce(CASE WHEN {t} = 'document' THEN {doc_over} END, false)")
    raise ValueError(f"no conversion to {dtype.simpleString()}")


def top_level_container_text(raw_value: Column, name: str) -> Column:
    """A top-level container field rendered from raw text, in stored key order."""
    from driftwood.functions.render import render_json
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return render_json(F.get_json_object(raw_value, f"$['{escaped}']"))


def _select(df: DataFrame, carry: list[str], pairs) -> DataFrame:
    return df.select(*[F.col(quote(c)) for c in carry], *[F.expr(sql).alias(name) for name, sql in pairs])


def shape_frame(docs: DataFrame, schema: T.StructType, keep: list[str] | None = None,
                keep_key_order: bool = True) -> DataFrame:
    """Shape the ``doc`` column of ``docs`` to ``schema``.

    Returns ``keep`` columns, one typed column per declared field (schema order),
    ``_converts`` (every field converts) and ``_problems`` (array of
    struct(field_name, stored_types, overflow) for the fields that fail).  String
    fields holding documents or arrays are rendered from the raw ``value`` in
    stored key order when ``keep_key_order``.
    """
    keep = list(keep or [])
    carry = list(dict.fromkeys(keep + (["value"] if keep_key_order else [])))
    paths = []
    for f in schema.fields:
        paths += struct_paths(f.dataType, (f.name,))
    direct = {f"_dw_d{i}": (p, plain_elements("doc", dt, *p)) for i, (p, dt) in enumerate(paths)}
    direct = {name: (p, sql) for name, (p, sql) in direct.items() if sql is not None}
    plain = {p: name for name, (p, _) in direct.items()}
    if direct:
        docs = docs.select("*", *[F.expr(sql).alias(name) for name, (_, sql) in direct.items()])
    first = _select(docs, carry + list(direct), layer_values("doc", paths, plain))
    second = _select(first, carry + list(direct), layer_types(quote, paths, plain))
    refs = _refs(quote, paths)

    extra, containers = [], {}
    for i, (p, dt) in enumerate(paths):
        if isinstance(dt, (T.ArrayType, T.MapType)):
            elements = container_elements(refs[p][0], dt)
            if p in plain:
                elements = f"CASE WHEN {plain[p]} IS NULL THEN {elements} END"
            extra.append((f"_dw_c{i}", elements))
            containers[p] = f"_dw_c{i}"
    third = second.select("*", *[F.expr(sql).alias(n) for n, sql in extra])

    values, problems = [], []
    for f in schema.fields:
        raw = bson.raw_field("value", f.name) if keep_key_order else None
        c = _convert((f.name,), f.dataType, refs, raw, containers, plain=plain)
        values.append(F.expr(_cast(c.value, f.dataType)).alias(f.name))
        problems.append(_struct([("field_name", lit(f.name)), ("stored_types", c.bad), ("overflow", c.overflow)]))
    failing = f"filter(array({', '.join(problems)}), _dw_q -> size(_dw_q.stored_types) > 0 OR _dw_q.overflow)"
    out = third.select(*[F.col(quote(c)) for c in keep], *values, F.expr(failing).alias("_problems"))
    return out.withColumn("_converts", F.expr("size(_problems) = 0"))


def rows_where(df: DataFrame, flag: str) -> DataFrame:
    """The rows whose boolean column ``flag`` is true.

    The rows are kept by a generator rather than a filter: a filter would be
    pushed below the projections that compute the flag, with the whole
    conversion copied into its condition.
    """
    return df.select("*", F.expr(f"explode(CASE WHEN {quote(flag)} THEN array(true) END)").alias("_kept")).drop(
        "_kept")


def explode_converted(array_or_map: str, position: bool = False) -> Column:
    """Explode a converted array or map column.

    The input is wrapped in an expression: on a bare column Spark infers a
    non-empty filter and pushes it below the conversion, copying it there.
    """
    c = quote(array_or_map)
    return F.expr(f"{'posexplode' if position else 'explode'}(CASE WHEN {c} IS NOT NULL THEN {c} END)")
