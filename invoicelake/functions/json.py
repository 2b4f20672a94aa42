"""JSON helpers over Spark's VARIANT type.

Spark's ``try_parse_json`` reads one value and ignores anything after it, so
``{"a":1} junk`` would parse.  ``strict_json`` reads the text as the first element of
an array that ends in a marker.  The marker comes second only if the text is exactly one value: a second
value takes its place, and text that closes the array early with ``]`` leaves it outside.  Only text that holds the
marker itself could pretend otherwise; it is parsed once more inside ``{"k": ...}``, where
such text fails.  All parses stay in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WS = " \t\r\n"
_END = "end-of-the-one-value"


def strict_json(text: Column) -> tuple[Column, Column]:
    """Parse ``text`` as exactly one JSON value (RFC 8259, white space allowed
    around it).  Returns ``(ok, value)``: ``ok`` is false and ``value`` null
    when the text is not one complete JSON document.  Prefer
    :func:`with_strict_json` when the value is used, so the text is
    parsed once."""
    before_end = _before_end(text)
    ok = _one_value(before_end, text)
    return ok, F.when(ok, F.try_variant_get(before_end, "$[0]", "variant"))


def _before_end(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))


def _one_value(before_end: Column, text: Column) -> Column:
    as_object = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}")))
    return F.coalesce((F.try_variant_get(before_end, "$[1]", "string") == _END)
                      & (~text.contains(_END) | as_object.isNotNull()), F.lit(False))


def with_strict_json(df: DataFrame, text: Column, ok_col: str, value_col: str) -> DataFrame:
    """Adds ``ok_col`` and ``value_col`` as :func:`strict_json` does, parsing
    the text once."""
    parsed = f"_{value_col}_before_end"
    return (df.withColumn(parsed, _before_end(text)).withColumn(ok_col, _one_value(F.col(parsed), text))
            .withColumn(value_col, F.when(F.col(ok_col), F.try_variant_get(F.col(parsed), "$[0]", "variant")))
            .drop(parsed))


def leading_char(text: Column) -> Column:
    """First character after leading JSON white space."""
    return F.regexp_extract(text, r"^[ \t\r\n]*(.)", 1)


def kind_from_char(c: Column) -> Column:
    """JSON type of a valid document from its first character (see
    :func:`leading_char`)."""
    return F.coalesce(F.element_at(F.create_map(
        F.lit("{"), F.lit("object"), F.lit("["), F.lit("array"), F.lit('"'), F.lit("string"),
        F.lit("t"), F.lit("boolean"), F.lit("f"), F.lit("boolean"), F.lit("n"), F.lit("null")), c),
        F.lit("number"))


def variant_kind(v: Column) -> Column:
    """JSON type of a variant value: object, array, string, number, boolean,
    null; SQL null when the value is absent."""
    s = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(s.startswith("OBJECT"), "object")
            .when(s.startswith("ARRAY"), "array")
            .when(s == "STRING", "string")
            .when(s == "BOOLEAN", "boolean")
            .when(s == "VOID", "null")
            .otherwise("number"))


def field(v: Column, path: str) -> Column:
    """The variant at ``path``; SQL null when the key is absent, a variant
    null when it holds JSON null."""
    return F.try_variant_get(v, path, "variant")


def json_text(v: Column) -> Column:
    """Text of a JSON value as the enrichment service reads it: a string as
    is, JSON null as ``'null'``, numbers and booleans as their literal, an
    object or array as ``''``; SQL null when absent."""
    s = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(F.is_variant_null(v), F.lit("null"))
            .when(s.startswith("OBJECT") | s.startswith("ARRAY"), F.lit(""))
            .otherwise(F.try_variant_get(v, "$", "string")))


def json_text_or_null(v: Column) -> Column:
    """As :func:`json_text`, but JSON null reads as SQL null (the results
    loader's rule)."""
    return F.when(F.is_variant_null(v), F.lit(None).cast("string")).otherwise(json_text(v))


def json_double(v: Column) -> Column:
    """A JSON value read as a double: numbers as is, numeric text parsed,
    true 1 and false 0; JSON null, other text (``NaN`` and infinities too),
    objects and arrays give 0.  SQL null only when the value is absent."""
    return F.when(v.isNull(), F.lit(None).cast("double")).otherwise(
        finite_or_zero(F.try_variant_get(v, "$", "double")))


def finite_or_zero(number: Column) -> Column:
    """A double column with 0 for null, NaN and infinities."""
    return F.when(F.abs(number) < F.lit(float("inf")), number).otherwise(F.lit(0.0))


def json_long_or_zero(v: Column) -> Column:
    """A JSON value read as a long, 0 when absent or not numeric."""
    return F.coalesce(F.try_variant_get(v, "$", "bigint"), F.lit(0).cast("bigint"))


def json_integral(v: Column) -> Column:
    """A JSON number with no fractional part as BIGINT, else null."""
    as_long = F.try_variant_get(v, "$", "bigint")
    as_double = F.try_variant_get(v, "$", "double")
    return F.when((variant_kind(v) == "number") & (as_long.cast("double") == as_double), as_long)


def json_number(v: Column) -> Column:
    """A JSON number as a double, else null."""
    return F.when(variant_kind(v) == "number", F.try_variant_get(v, "$", "double"))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def as_map(v: Column) -> Column:
    """A JSON object as ``map<string, variant>``, null for anything else."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_array(v: Column) -> Column:
    """A JSON array as ``array<variant>``, null for anything else."""
    return F.try_variant_get(v, "$", "array<variant>")


def set_fields(obj: Column, updates: Column) -> Column:
    """Object ``obj`` with the entries of the ``map<string, variant>``
    ``updates`` added or overwritten; no other key is removed."""
    return F.to_variant_object(F.map_zip_with(as_map(obj), updates, lambda _k, old, new: F.coalesce(new, old)))


def string_entries(*pairs: tuple[str, Column]) -> Column:
    """A ``map<string, variant>`` of the pairs whose value is not null."""
    args = []
    for key, value in pairs:
        args += [F.lit(key), value.cast("variant")]
    return F.map_filter(F.create_map(*args), lambda _k, v: v.isNotNull())
