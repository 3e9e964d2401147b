"""SQL expressions over Extended JSON values held as Spark VARIANT.

A raw document line is parsed once with ``try_parse_json`` into a VARIANT.  Each
function here takes SQL expressions as text (a column name, a lambda variable or
any expression over a VARIANT) and returns the SQL text of a built-in Spark
expression; ``col`` turns the result into a Column.  Building text and parsing it
once per column keeps plan construction cheap even for wide schemas, and the work
stays in the JVM under whole-stage code generation.

Canonical Extended JSON wraps typed values in a one-key object
(``{"$numberLong": "5"}``); relaxed input uses bare JSON numbers.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space trimmed from a line before it is parsed.
LINE_WHITESPACE = " \t\r\n"

# Wrapper key of canonical Extended JSON -> lower snake-case BSON type name.
WRAPPER_TYPES = {
    "$oid": "object_id",
    "$numberInt": "int32",
    "$numberLong": "int64",
    "$numberDouble": "double",
    "$numberDecimal": "decimal128",
    "$date": "date_time",
    "$binary": "binary",
    "$timestamp": "timestamp",
    "$regularExpression": "regular_expression",
    "$code": "javascript",
    "$symbol": "symbol",
    "$minKey": "min_key",
    "$maxKey": "max_key",
    "$undefined": "undefined",
    "$dbPointer": "db_pointer",
}

# BSON types that plain JSON cannot spell without a wrapper.
SPECIAL_TYPES = [
    "object_id", "date_time", "decimal128", "int64", "binary", "timestamp",
    "regular_expression", "db_pointer", "javascript", "javascript_with_scope",
    "symbol", "min_key", "max_key", "undefined",
]

NUMBER_TYPES = ("int32", "int64", "double", "decimal128")
CONTAINER_TYPES = ("document", "array", "javascript_with_scope")

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1


def col(sql: str) -> Column:
    """The Column of a SQL expression built by this module."""
    return F.expr(sql)


def lit(text: str) -> str:
    """A Python string as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("\x01", "\\u0001")
    return f"'{escaped}'"


def in_list(t: str, names) -> str:
    return f"{t} IN ({', '.join(lit(n) for n in names)})"


def path(*keys: str) -> str:
    """A VARIANT path that looks up each key exactly (dots, '$' and case kept)."""
    parts = []
    for k in keys:
        escaped = k.replace("\\", "\\\\").replace('"', '\\"')
        parts.append(f'["{escaped}"]')
    return "$" + "".join(parts)


def trimmed(value: str) -> str:
    return f"btrim({value}, {lit(LINE_WHITESPACE)})"


# Stands after a line's text while it is parsed, to show that the whole text was read.  It is drawn anew in every
# process, so no text can hold it.
END_OF_LINE = f"end of line {secrets.token_hex(16)}"


def parse_value(text: str) -> str:
    """VARIANT of a text that as a whole is one JSON value without repeated keys, else null.

    ``try_parse_json`` stops after the first value and ignores what follows.  The
    text is therefore parsed as the first of two elements, whose second must be reached.
    """
    pair = f"""try_variant_get(try_parse_json(concat('[', {text}, ',"{END_OF_LINE}"]')), '$', 'array<variant>')"""
    whole = f"p -> size(p) = 2 AND try_variant_get(p[1], '$', 'string') = '{END_OF_LINE}'"
    return f"get(get(filter(array({pair}), {whole}), 0), 0)"


def is_json(text: str) -> str:
    """Whether a text as a whole is one JSON value by the strict rules, repeated keys allowed."""
    strict = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    parts = f"""from_json(concat('[', {text}, ',"{END_OF_LINE}"]'), 'array<string>', {strict})"""
    return f"coalesce(exists(array({parts}), p -> size(p) = 2 AND p[1] = '{END_OF_LINE}'), false)"


def parse_document(value: str) -> str:
    """VARIANT of a line when it is one JSON object without repeated keys, else null.

    The parser skips outer white space itself; only the start is trimmed here, as trimming the end of a long line is slow.
    """
    start = f"trim(LEADING {lit(LINE_WHITESPACE)} FROM {value})"
    return f"CASE WHEN startswith({start}, '{{') THEN {parse_value(value)} END"


# Schema text of an object with one key that starts with '$'; its value is a scalar or a document of up to two levels.
_ONE_KEY = "^OBJECT<`{key}`: (?:[A-Z]++(?:[(][0-9,]++[)])?|OBJECT<(?:[^<>]|<[^<>]*+>)*+>)>$"


def get(doc: str, *keys: str) -> str:
    """The value at an exact key path, as VARIANT; null when absent."""
    return f"try_variant_get({doc}, {lit(path(*keys))}, 'variant')"



# Counts the entries of an object or array without copying them: a VARIANT entry is copied with all it holds.
_ENTRY = "array<boolean>"

# Schema text of the commonest typed values -> their type, found without a pattern.
_COMMON_SHAPES = {
    "OBJECT<`$numberInt`: STRING>": "int32",
    "OBJECT<`$numberLong`: STRING>": "int64",
    "OBJECT<`$numberDouble`: STRING>": "double",
    "OBJECT<`$date`: OBJECT<`$numberLong`: STRING>>": "date_time",
    "OBJECT<`$oid`: STRING>": "object_id",
    "OBJECT<>": "document",
}


def shape(x: str) -> str:
    """Schema text of a value, as far as its type depends on it.

    Describing a whole document or array takes far longer than reading it.  Only values with at most two keys, which
    may be typed values, are described in full.  No path is looked up: Spark is slow at paths that a value lacks.
    """
    return (f"CASE WHEN size(try_variant_get({x}, '$', 'map<string,{_ENTRY}>')) > 2 THEN 'OBJECT<>' "
            f"WHEN size(try_variant_get({x}, '$', 'array<{_ENTRY}>')) > 0 THEN 'ARRAY<>' ELSE schema_of_variant({x}) END")


def bson_type(x: str, shape_of_x: str | None = None) -> str:
    """Lower snake-case BSON type name of a value; 'absent' when missing, 'null' for null.

    A document is a typed value only when it has exactly that wrapper's keys.

    ``shape_of_x`` is ``shape(x)`` when the caller has it already as a column; otherwise it is computed here, once.
    Relaxed input: a bare integer is int32 when it fits, else int64; any other bare number is a double.
    """
    if shape_of_x is None:
        return f"get(transform(array({shape(x)}), _dw_shape -> {bson_type(x, '_dw_shape')}), 0)"
    s = shape_of_x
    wrappers = "map(" + ", ".join(f"{lit(k)}, {lit(v)}" for k, v in WRAPPER_TYPES.items()) + ")"
    only_key = f"regexp_extract({s}, {lit(_ONE_KEY.format(key='([$][A-Za-z]+)'))}, 1)"
    with_scope = (f"CASE WHEN startswith({s}, {lit('OBJECT<`$code`: STRING, `$scope`: OBJECT<')}) "
                  f"AND size(try_variant_get({x}, '$', 'map<string,variant>')) = 2 THEN 'javascript_with_scope' END")
    common = "map(" + ", ".join(f"{lit(k)}, {lit(v)}" for k, v in _COMMON_SHAPES.items()) + ")"
    return (f"CASE WHEN {x} IS NULL THEN 'absent' "
            f"WHEN {s} = 'VOID' THEN 'null' "
            f"WHEN {s} = 'STRING' THEN 'string' "
            f"WHEN {s} = 'BOOLEAN' THEN 'boolean' "
            f"WHEN {s} = 'BIGINT' THEN CASE WHEN try_variant_get({x}, '$', 'bigint') "
            f"BETWEEN {INT_MIN} AND {INT_MAX} THEN 'int32' ELSE 'int64' END "
            f"WHEN startswith({s}, 'DECIMAL') OR {s} IN ('DOUBLE', 'FLOAT') THEN 'double' "
            f"WHEN startswith({s}, 'ARRAY') THEN 'array' "
            f"WHEN startswith({s}, 'OBJECT') THEN coalesce({common}[{s}], {wrappers}[{only_key}], {with_scope}, 'document') "
            f"ELSE lower({s}) END")


def is_type(x: str, name: str) -> str:
    """Cheap test that a value has one given stored type (false when absent)."""
    s = f"schema_of_variant({x})"
    if name == "string":
        return f"coalesce({s} = 'STRING', false)"
    if name == "boolean":
        return f"coalesce({s} = 'BOOLEAN', false)"
    if name == "array":
        return f"coalesce(startswith({s}, 'ARRAY'), false)"
    key = {v: k for k, v in WRAPPER_TYPES.items()}.get(name)
    if key is None:
        return f"coalesce({bson_type(x)} = {lit(name)}, false)"
    return f"coalesce({s} RLIKE {lit(_ONE_KEY.format(key=key.replace('$', '[$]')))}, false)"


def is_present(x: str) -> str:
    """True when a value is stored and not null."""
    return f"({x} IS NOT NULL AND NOT is_variant_null({x}))"


# --- scalar readers -------------------------------------------------------

def string_value(x: str) -> str:
    return f"try_variant_get({x}, '$', 'string')"


def wrapped_text(x: str, key: str) -> str:
    return f"try_variant_get({x}, {lit(path(key))}, 'string')"


def number_text(x: str) -> str:
    """The text inside a number's wrapper, whichever it is; null for a bare number."""
    return f"get(map_values(try_variant_get({x}, '$', 'map<string,string>')), 0)"


def integer_value(x: str) -> str:
    """Exact bigint of an int32 or int64 value (canonical or relaxed)."""
    return f"coalesce(try_cast({number_text(x)} AS bigint), try_variant_get({x}, '$', 'bigint'))"


def decimal_text(x: str) -> str:
    return wrapped_text(x, "$numberDecimal")


def double_value(x: str, t: str) -> str:
    """Nearest double of any stored number; null for other types.

    A Decimal128 NaN or infinity reads as that double value.
    """
    return (f"CASE WHEN {t} IN ('int32', 'int64') THEN CAST({integer_value(x)} AS double) "
            f"WHEN {t} = 'double' THEN coalesce(try_cast({number_text(x)} AS double), "
            f"try_variant_get({x}, '$', 'double')) "
            f"WHEN {t} = 'decimal128' THEN try_cast({decimal_text(x)} AS double) END")


def decimal_is_finite(x: str) -> str:
    txt = f"lower(trim({decimal_text(x)}))"
    return f"coalesce(NOT (contains({txt}, 'nan') OR contains({txt}, 'inf')), false)"


def exact_decimal(x: str, t: str, precision: int, scale: int) -> str:
    """A number rounded half-up to decimal(precision, scale); null when it does not fit.

    Integers and Decimal128 are exact; a Double goes through its shortest decimal text.
    """
    dt = f"decimal({precision},{scale})"
    return (f"CASE WHEN {t} IN ('int32', 'int64') THEN try_cast({integer_value(x)} AS {dt}) "
            f"WHEN {t} = 'decimal128' THEN try_cast({decimal_text(x)} AS {dt}) "
            f"WHEN {t} = 'double' THEN try_cast(CAST({double_value(x, t)} AS string) AS {dt}) END")


def _wrap(v: str, bits: int, width: int) -> str:
    """Keep the low ``bits`` bits of an integer of ``width`` bits, two's complement."""
    shift = width - bits
    return f"shiftright(shiftleft({v}, {shift}), {shift})"


def _saturate(d: str, lo: int, hi: int) -> str:
    return (f"CAST(CASE WHEN isnan({d}) THEN 0 WHEN {d} >= CAST('{float(hi)!r}' AS double) THEN {hi} "
            f"WHEN {d} <= CAST('{float(lo)!r}' AS double) THEN {lo} ELSE CAST({d} AS bigint) END AS bigint)")


_TWO64 = "CAST('18446744073709551616' AS decimal(38,0))"
_TWO63 = "CAST('9223372036854775808' AS decimal(38,0))"


def _decimal_low64(txt: str) -> str:
    """Truncate a decimal text toward zero and keep its low 64 bits, whatever its exponent.

    The digits are shifted by the exponent in steps of up to 18 places, each reduced to 64 bits, so that
    no step exceeds 38 digits.  From 64 places on the low 64 bits are all zero.
    """
    number = lit("^([+-]?)([0-9]*)[.]?([0-9]*)(?:[eE]([+-]?[0-9]+))?$")
    part = lambda k: f"regexp_extract(trim({txt}), {number}, {k})"
    places = f"(coalesce(try_cast({part(4)} AS int), 0) - length({part(3)}))"
    digits = f"concat({part(2)}, {part(3)})"
    whole = f"CASE WHEN n.places < 0 THEN left(n.digits, greatest(length(n.digits) + n.places, 0)) ELSE n.digits END"
    m = f"pmod(CAST(CASE WHEN n.digits = '' THEN NULL ELSE concat('0', {whole}) END AS decimal(38,0)), {_TWO64})"
    for done in (0, 18, 36, 54):
        step = f"CAST(rpad('1', 1 + least(greatest(n.places - {done}, 0), 18), '0') AS decimal(19,0))"
        m = f"pmod(CAST({m} AS decimal(20,0)) * {step}, {_TWO64})"
    signed = f"pmod(CASE WHEN n.sign = '-' THEN -({m}) ELSE {m} END, {_TWO64})"
    low = f"CASE WHEN n.places >= 64 THEN CAST(0 AS decimal(38,0)) ELSE CAST({signed} AS decimal(38,0)) END"
    return (f"get(transform(transform(array(named_struct('sign', {part(1)}, 'digits', {digits}, 'places', {places})), "
            f"n -> {low}), m -> CAST(CASE WHEN m >= {_TWO63} THEN m - {_TWO64} ELSE m END AS bigint)), 0)")


def as_long(x: str, t: str) -> str:
    """bigint: integers exact; Double truncated and saturated, NaN 0; Decimal128 truncated, low 64 bits."""
    return (f"CASE WHEN {t} IN ('int32', 'int64') THEN {integer_value(x)} "
            f"WHEN {t} = 'double' THEN {_saturate(double_value(x, t), LONG_MIN, LONG_MAX)} "
            f"WHEN {t} = 'decimal128' THEN {_decimal_low64(decimal_text(x))} END")


def as_int(x: str, t: str) -> str:
    """int: integers keep their low 32 bits; Double truncated and saturated, NaN 0;
    Decimal128 truncated, then low 32 bits."""
    return (f"CAST(CASE WHEN {t} IN ('int32', 'int64') THEN {_wrap(integer_value(x), 32, 64)} "
            f"WHEN {t} = 'double' THEN {_saturate(double_value(x, t), INT_MIN, INT_MAX)} "
            f"WHEN {t} = 'decimal128' THEN {_wrap(_decimal_low64(decimal_text(x)), 32, 64)} END AS int)")


def as_short(x: str, t: str) -> str:
    return f"CAST({_wrap(as_int(x, t), 16, 32)} AS smallint)"


def as_byte(x: str, t: str) -> str:
    return f"CAST({_wrap(as_int(x, t), 8, 32)} AS tinyint)"


# --- dates, binaries and special values -------------------------------------

def date_millis(x: str) -> str:
    """Milliseconds since 1970 of a DateTime: {"$date":{"$numberLong":…}}, ISO text or a bare number."""
    inner = get(x, "$date")
    iso = f"try_variant_get({inner}, '$', 'string')"
    return (f"coalesce(try_cast({wrapped_text(inner, '$numberLong')} AS bigint), "
            f"CASE WHEN schema_of_variant({inner}) != 'STRING' THEN try_variant_get({inner}, '$', 'bigint') END, "
            f"unix_millis(try_to_timestamp({iso})))")


def instant(ms: str) -> str:
    """Timestamp of an epoch-millisecond value; null beyond what a timestamp can hold."""
    return f"timestamp_micros(try_multiply({ms}, 1000L))"


def utc_day(ms: str) -> str:
    """UTC calendar day of an epoch-millisecond instant, independent of the session zone; null beyond what a date can hold."""
    return f"date_from_unix_date(try_cast(try_subtract({ms}, pmod({ms}, 86400000)) DIV 86400000 AS int))"


def utc_date(ts: str) -> str:
    """UTC calendar day of a timestamp instant, independent of the session zone."""
    return f"to_date(to_utc_timestamp({ts}, current_timezone()))"


def binary_base64(x: str) -> str:
    return f"""try_variant_get({x}, '$["$binary"]["base64"]', 'string')"""


def binary_subtype_hex(x: str) -> str:
    """Subtype as two upper-case hex digits."""
    return f"""lpad(upper(try_variant_get({x}, '$["$binary"]["subType"]', 'string')), 2, '0')"""


def binary_subtype_byte(x: str) -> str:
    """Subtype as a signed byte (0x80 is -128)."""
    v = f"CAST(conv({binary_subtype_hex(x)}, 16, 10) AS int)"
    return f"CAST(CASE WHEN {v} >= 128 THEN {v} - 256 ELSE {v} END AS tinyint)"


def binary_bytes(x: str) -> str:
    return f"unbase64({binary_base64(x)})"


def oid_hex(x: str) -> str:
    return f"lower({wrapped_text(x, '$oid')})"


def timestamp_parts(x: str) -> tuple[str, str]:
    return (f"""try_variant_get({x}, '$["$timestamp"]["t"]', 'bigint')""",
            f"""try_variant_get({x}, '$["$timestamp"]["i"]', 'bigint')""")


def id_text(x: str, t: str, value: str) -> str:
    """Identity text of the _id of the document text ``value``: ObjectId hex, string text, else canonical Extended JSON.

    Null when there is no _id; a stored null is an id of its own.
    """
    raw = f"get_json_object({value}, '$._id')"
    return (f"CASE WHEN {t} = 'object_id' THEN {oid_hex(x)} WHEN {t} = 'string' THEN {string_value(x)} "
            f"WHEN {t} = 'null' THEN 'null' WHEN {t} != 'absent' THEN {canonical_json(raw, blank='')} END")


# --- text rendering -------------------------------------------------------

def double_text(d: str) -> str:
    """Java spelling of a double, in the fewest digits that read back: 17.73, 21.0, 1.0E10, NaN, Infinity.

    Older Java versions write some numbers with an exponent longer than needed (1.9999999999999998E23), so for
    those 15 and 16 digits are tried first.
    """
    short = "CAST(d AS string)"
    for places in (15, 14):
        rounded = f"format_string('%.{places}e', d)"
        respelled = (f"concat(regexp_replace(regexp_extract({rounded}, '^(.*)e', 1), '(?<=[.][0-9]{{1,20}})0+$', ''), "
                     f"'E', CAST(regexp_extract({rounded}, 'e(.*)$', 1) AS int))")
        short = f"CASE WHEN try_cast({rounded} AS double) = d THEN {respelled} ELSE {short} END"
    return (f"CASE WHEN contains(CAST({d} AS string), 'E') THEN get(transform(array({d}), d -> {short}), 0) "
            f"ELSE CAST({d} AS string) END")


def _json_at(x: str, path: str) -> str:
    """Compact JSON text of the value at ``path`` (a string comes out quoted and escaped)."""
    return f"to_json(try_variant_get({x}, {lit(path)}, 'variant'))"


# A JSON string literal, or a ':' or ',' outside one.  The possessive repeats keep long strings off the stack.
_STRING_OR_PUNCTUATION = '("[^"\\\\]*+(?:\\\\.[^"\\\\]*+)*+")|([:,])'


def spaced_json(text: str) -> str:
    """Insert a space after every ':' and ',' that lies outside a JSON string."""
    marked = f"regexp_replace({text}, {lit(_STRING_OR_PUNCTUATION)}, {lit('$1$2' + chr(1))})"
    unmarked = f"regexp_replace({marked}, {lit(chr(34) + chr(1))}, {lit(chr(34))})"
    return f"regexp_replace({unmarked}, {lit(chr(1))}, ' ')"


# A string, a punctuation mark, or a number or word of JSON text.
_TOKEN = '"[^"\\\\]*+(?:\\\\.[^"\\\\]*+)*+"|[:,{}\\[\\]]|[^":,{}\\[\\]\\s]+'


def canonical_json(text: str, blank: str = " ") -> str:
    """JSON text of one value as canonical Extended JSON in its own key order, ``blank`` after every ':' and ','.

    Plain numbers and dates of relaxed input get their wrappers.  The numbers that canonical form leaves plain follow
    "$minKey" or "$maxKey", or stand five or nine tokens after "$timestamp".
    """
    key = "CASE WHEN get(ts, i - 1) = ':' THEN get(ts, i - 2) END"
    wrapped = lambda name, value: f"""concat('{{"{name}":{blank}"', {value}, '"}}')"""
    millis = f"unix_millis(try_to_timestamp(btrim(t, '\"')))"
    return (
        f"get(transform(array(regexp_extract_all({text}, {lit(_TOKEN)}, 0)), ts -> array_join(transform(ts, (t, i) -> "
        f"CASE WHEN t IN (':', ',') THEN concat(t, '{blank}') "
        f"""WHEN startswith(t, '"') THEN CASE WHEN {key} = '"$date"' THEN coalesce({wrapped('$numberLong', millis)}, t) ELSE t END """
        f"WHEN NOT t RLIKE '^-?[0-9]' THEN t "
        f"""WHEN {key} IN ('"$minKey"', '"$maxKey"') OR '"$timestamp"' IN (get(ts, i - 5), get(ts, i - 9)) THEN t """
        f"""WHEN {key} = '"$date"' THEN {wrapped('$numberLong', 't')} """
        f"WHEN t RLIKE '^-?[0-9]+$' AND try_cast(t AS int) IS NOT NULL THEN {wrapped('$numberInt', 't')} "
        f"WHEN t RLIKE '^-?[0-9]+$' AND try_cast(t AS bigint) IS NOT NULL THEN {wrapped('$numberLong', 't')} "
        f"ELSE {wrapped('$numberDouble', double_text('CAST(t AS double)'))} END), '')), 0)")


def render_scalar_json(x: str, t: str) -> str:
    """Render a non-container value as it appears inside rendered JSON.

    Int32 bare, Int64 {"$numberLong": "n"}, DateTime {"$date": ms}, Binary
    {"$binary": "…", "$type": "XX"}, regular expressions as {"$regex": …, "$options": …},
    other values in canonical Extended JSON with a space after ':' and ','.
    Wrappers whose canonical form has one key or sorted keys come straight from
    the VARIANT; the five others are spelled out.
    """
    ts_t, ts_i = '$["$timestamp"]["t"]', '$["$timestamp"]["i"]'
    return (
        f"CASE WHEN {t} = 'int32' THEN CAST({integer_value(x)} AS string) "
        f"WHEN {t} = 'date_time' THEN concat({lit('{\"$date\": ')}, CAST({date_millis(x)} AS string), '}}') "
        f"WHEN {t} = 'binary' THEN concat({lit('{\"$binary\": ')}, {_json_at(x, '$[\"$binary\"][\"base64\"]')}, "
        f"{lit(', \"$type\": \"')}, {binary_subtype_hex(x)}, {lit('\"}')}) "
        f"WHEN {t} = 'regular_expression' THEN concat({lit('{\"$regex\": ')}, "
        f"{_json_at(x, '$[\"$regularExpression\"][\"pattern\"]')}, {lit(', \"$options\": ')}, "
        f"{_json_at(x, '$[\"$regularExpression\"][\"options\"]')}, '}}') "
        f"WHEN {t} = 'timestamp' THEN concat({lit('{\"$timestamp\": {\"t\": ')}, {_json_at(x, ts_t)}, "
        f"{lit(', \"i\": ')}, {_json_at(x, ts_i)}, '}}}}') "
        f"WHEN {t} = 'db_pointer' THEN concat({lit('{\"$dbPointer\": {\"$ref\": ')}, "
        f"{_json_at(x, '$[\"$dbPointer\"][\"$ref\"]')}, {lit(', \"$id\": ')}, "
        f"{spaced_json(_json_at(x, '$[\"$dbPointer\"][\"$id\"]'))}, '}}}}') "
        f"WHEN {t} = 'int64' THEN concat({lit('{\"$numberLong\": \"')}, CAST({integer_value(x)} AS string), "
        f"{lit('\"}')}) "
        f"WHEN {t} = 'double' THEN concat({lit('{\"$numberDouble\": \"')}, {double_text(double_value(x, t))}, "
        f"{lit('\"}')}) "
        f"WHEN NOT {in_list(t, CONTAINER_TYPES)} THEN {spaced_json(f'to_json({x})')} END"
    )


def string_rule(x: str, t: str, raw: str | None = None) -> str:
    """Render any stored value as the text of a string column; never fails.

    String as is; Int32 and Int64 as digits; Double in Java spelling; ObjectId as
    hex; DateTime as {"$date": ms}; Decimal128 as {"$numberDecimal": "…"};
    anything else as canonical Extended JSON with a space after ':' and ','.
    ``raw``, the value's own JSON text, keeps the stored key order; without it keys come out sorted.
    """
    pattern, options = (_json_at(x, f'$["$regularExpression"]["{key}"]') for key in ("pattern", "options"))
    return (f"CASE WHEN {t} IN ('absent', 'null') THEN CAST(NULL AS string) "
            f"WHEN {t} = 'string' THEN {string_value(x)} "
            f"WHEN {t} IN ('int32', 'int64') THEN CAST({integer_value(x)} AS string) "
            f"WHEN {t} = 'double' THEN {double_text(double_value(x, t))} "
            f"WHEN {t} = 'object_id' THEN {oid_hex(x)} "
            f"WHEN {in_list(t, CONTAINER_TYPES)} THEN {canonical_json(raw or f'to_json({x})')} "
            f"WHEN {t} = 'binary' THEN {spaced_json(f'to_json({x})')} "
            f"WHEN {t} = 'regular_expression' THEN concat({lit('{\"$regularExpression\": {\"pattern\": ')}, {pattern}, "
            f"{lit(', \"options\": ')}, {options}, '}}}}') "
            f"ELSE {render_scalar_json(x, t)} END")


def raw_field(value: str, name: str) -> str:
    """The JSON text of a top-level field of the document text ``value``, keys in stored order."""
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"get_json_object({value}, {lit(f"$['{escaped}']")})"
