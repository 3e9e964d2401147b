from driftwood.plans.schemas import check_declared_schemas, parse_declared_type, type_problem


def test_type_problems(spark):
    assert type_problem("string") is None
    assert type_problem(" Decimal(12, 2) ") is None
    assert type_problem("array<struct<sku:string,qty:int,price:decimal(10,2)>>") is None
    assert type_problem("struct<time:int,inc:int,extra:int>") is None
    assert type_problem("interval day") == "unsupported_type"
    assert type_problem("jsonb") == "unsupported_type"
    assert type_problem("decimal(40,2)") == "unsupported_type"
    assert type_problem("struct<a:int,a:int>") == "unsupported_type"
    assert type_problem("map<int,string>") == "map_key_not_string"
    assert type_problem("array<map<string,map<bigint,int>>>") == "map_key_not_string"
    assert type_problem("array<string") == "unparsable"
    assert type_problem("map<int,array<interval day>>") == "map_key_not_string"
    assert type_problem("struct<a:char(3)>") == type_problem("decimal(5,9)") == "unsupported_type"
    for text in ("", None, "array", "a int", "int not null", "int, b int", "int>"):
        assert type_problem(text) == "unparsable"


def test_parsed_type_is_spark_type(spark):
    assert parse_declared_type("map<string, array<double>>").simpleString() == "map<string,array<double>>"


def test_check_declared_schemas_flags_broken_schema(spark, small):
    rows = {(r["schema_name"], r["field_no"]): r for r in check_declared_schemas(spark, small).collect()}
    broken = {k[1]: r["reason"] for k, r in rows.items() if k[0] == "broken_v1" and not r["ok"]}
    assert broken.get(2) == "map_key_not_string"
    assert broken.get(9) == "unparsable"
    assert broken.get(10) == "duplicate_field"
    assert all(r["ok"] for k, r in rows.items() if k[0] == "readings_v1")
