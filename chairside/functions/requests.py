"""Reading the API request log: route matching and typed access to JSON bodies.

Bodies are parsed once into Spark's VARIANT type, which keeps the JSON type of
every value, so rules such as "a string of digits or a JSON integer" are
checked exactly and without Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.functions.columns import col_or

# White space as JavaScript's String.prototype.trim removes it.
JS_SPACE = r"[\s\p{Zs}\x{FEFF}\x{2028}\x{2029}]"

ID_DIGITS = r"^[0-9]+\z"


def js_trim(c) -> Column:
    return F.regexp_replace(col_or(c), rf"^{JS_SPACE}+|{JS_SPACE}+\z", "")


def route(t, method: str, pattern: str) -> DataFrame:
    """Logged requests of one method whose path matches ``pattern`` in full, without copies.

    The filter comes first, so only matching requests are shuffled to find copies.
    """
    return t.where("api_requests", (F.col("method") == method) & F.col("path").rlike(pattern))


def path_part(pattern: str, group: int = 1) -> Column:
    return F.regexp_extract(F.col("path"), pattern, group)


def digits_to_long(c) -> Column:
    """A string of ASCII digits as bigint; anything else (or overflow) is null."""
    c = col_or(c)
    return F.when(c.rlike(ID_DIGITS), c.try_cast("bigint"))


def query_param(name: str, query="query") -> Column:
    """Value of ``name`` in a raw query string; null when the key is absent."""
    q = col_or(query)
    pattern = rf"(?:^|&){name}=([^&]*)"
    return F.when(q.rlike(rf"(?:^|&){name}="), F.regexp_extract(q, pattern, 1))


def body_variant(body="body") -> Column:
    """The body as a variant if its whole text is one JSON value, else null.

    The parser stops after the first value. Text behind it cannot close both a
    list and an object, so the body is read inside each.
    """
    body = col_or(body)
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}")))
    return F.when(named.isNotNull(), F.try_variant_get(listed, "$[0]", "variant"))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, key: str) -> Column:
    return F.try_variant_get(v, f"$.{key}", "variant")


def field_type(v: Column, key: str) -> Column:
    """JSON type of a body field: STRING, BIGINT, DECIMAL(..), DOUBLE, BOOLEAN,
    ARRAY<..>, OBJECT<..>, VOID for JSON null, or null when absent."""
    return F.schema_of_variant(field(v, key))


def has_key(v: Column, key: str) -> Column:
    return field_type(v, key).isNotNull()


def is_string(v: Column, key: str) -> Column:
    return F.coalesce(field_type(v, key) == "STRING", F.lit(False))


def string_field(v: Column, key: str) -> Column:
    """The field when it is a JSON string, else null."""
    return F.when(is_string(v, key), F.try_variant_get(v, f"$.{key}", "string"))


def is_json_integer(v: Column, key: str) -> Column:
    t = field_type(v, key)
    return F.coalesce(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | (t == "DECIMAL(38,0)"),
                      F.lit(False))


def int_or_digits(v: Column, key: str) -> Column:
    """A JSON integer, or a JSON string of ASCII digits, as bigint; else null."""
    as_int = F.when(is_json_integer(v, key), F.try_variant_get(v, f"$.{key}", "bigint"))
    as_str = digits_to_long(string_field(v, key))
    return F.coalesce(as_int, as_str)


def is_number(v: Column, key: str) -> Column:
    t = field_type(v, key)
    return F.coalesce(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
                      | t.startswith("DECIMAL"), F.lit(False))


NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def number_or_numeric(v: Column, key: str, dtype: str = "decimal(20,2)") -> Column:
    """A JSON number, or a string holding one, cast to ``dtype``; else null."""
    num = F.when(is_number(v, key), F.try_variant_get(v, f"$.{key}", "double"))
    s = string_field(v, key)
    text = F.when(s.rlike(NUMERIC_TEXT), s.try_cast("double"))
    return F.coalesce(num, text).try_cast(dtype) if dtype != "double" else F.coalesce(num, text)


def array_items(v: Column, key: str) -> Column:
    """Items of a JSON array field as array<variant>; null when not an array."""
    return F.when(F.coalesce(field_type(v, key).startswith("ARRAY"), F.lit(False)),
                  F.try_variant_get(v, f"$.{key}", "array<variant>"))


def item_id(item: Column) -> Column:
    """An array item read as an id: JSON integer or string of digits; else null."""
    t = F.schema_of_variant(item)
    as_int = F.when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | (t == "DECIMAL(38,0)"),
                    F.try_variant_get(item, "$", "bigint"))
    as_str = digits_to_long(F.when(t == "STRING", F.try_variant_get(item, "$", "string")))
    return F.coalesce(as_int, as_str)


def arrival_order() -> list[Column]:
    return [F.col("ts").asc(), F.col("request_id").asc()]
