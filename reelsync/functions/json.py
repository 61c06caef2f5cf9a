"""JSON field access on Spark's binary ``VARIANT`` type.

Post-images and messages are loosely typed: a title may be a string or a
number, a year a number, a numeric string or ``{"$numberLong": ...}``.
Parsing once into a VARIANT keeps each value's exact JSON type, so every
check below is a built-in JVM expression rather than a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written as text: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
WHOLE_TEXT = r"^[+-]?[0-9]+\z"

_NUMBER_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_json(text) -> Column:
    """JSON text -> VARIANT; NULL for malformed text, never an error.

    The parser stops after the first complete value, so the text is parsed as
    the first of two array elements: anything behind its value either breaks
    the array or shifts the second element.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit("\n,true]")))
    alone = F.try_variant_get(pair, "$[1]", "boolean") & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(pair, "$[0]", "variant"))


def _get(v, path: str, dtype: str) -> Column:
    return F.try_variant_get(_col(v), path, dtype)


def json_kind(v, path: str = "$") -> Column:
    """JSON type at ``path``: OBJECT<...>, ARRAY<...>, STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, VOID for an explicit null, or NULL when the path is absent."""
    return F.schema_of_variant(_get(v, path, "variant"))


def is_json_object(v) -> Column:
    """True when the parsed text is a JSON object (false for arrays, scalars and malformed text)."""
    return F.coalesce(json_kind(v).startswith("OBJECT"), F.lit(False))


def _is_number(kind: Column) -> Column:
    return kind.rlike(_NUMBER_KIND)


def json_string(v, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else NULL."""
    return F.when(json_kind(v, path) == "STRING", _get(v, path, "string"))


def json_number_text(v, path: str) -> Column:
    """A JSON number as decimal text, without a fractional part when whole; else NULL."""
    kind = json_kind(v, path)
    text = _get(v, path, "string")
    is_whole = (F.when(kind.startswith("DECIMAL"), text.rlike(r"^-?[0-9]+(\.0*)?\z"))
                .otherwise(_get(v, path, "double") % 1 == 0))
    whole = _get(v, path, "decimal(38,0)").cast("string")
    return F.when(_is_number(kind), F.when(is_whole, F.coalesce(whole, text)).otherwise(text))


def json_string_or_number_text(v, path: str) -> Column:
    """A JSON string as is, or a JSON number as decimal text; NULL for other types."""
    return F.coalesce(json_string(v, path), json_number_text(v, path))


def _decimal_text_to_double(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def json_number(v, path: str) -> Column:
    """A JSON number, or a string holding a decimal number, as a double; else NULL."""
    kind = json_kind(v, path)
    return (F.when(_is_number(kind), _get(v, path, "double"))
            .when(kind == "STRING", _decimal_text_to_double(_get(v, path, "string"))))


def truncate_to_int(v, path: str) -> Column:
    """Loosely typed whole number: a JSON number or decimal text truncated toward zero,
    or the text of ``{"$numberLong": text}``. NULL for anything else."""
    kind = json_kind(v, path)
    long_text = json_string(v, path + ".$numberLong")
    as_double = (F.when(_is_number(kind), _get(v, path, "double"))
                 .when(kind == "STRING", _decimal_text_to_double(_get(v, path, "string")))
                 .when(kind.startswith("OBJECT"), _decimal_text_to_double(long_text)))
    exact_long = (F.when(kind.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT)$"), _get(v, path, "bigint"))
                  .when(kind == "STRING", F.when(_get(v, path, "string").rlike(WHOLE_TEXT),
                                                 _get(v, path, "string").try_cast("bigint")))
                  .when(kind.startswith("OBJECT") & long_text.rlike(WHOLE_TEXT), long_text.try_cast("bigint")))
    return F.coalesce(exact_long, as_double.try_cast("bigint"))


def json_string_array(v, path: str) -> Column:
    """The array at ``path`` as array<string>; empty stays empty; NULL when absent or not an array."""
    return F.when(json_kind(v, path).startswith("ARRAY"), _get(v, path, "array<string>"))


def as_string_array(v) -> Column:
    """A VARIANT value as array<string>, unwinding-style: an array as is, a scalar as a
    one-element array; NULL for an absent field or a JSON null."""
    kind = F.schema_of_variant(_col(v))
    return (F.when(kind.startswith("ARRAY"), _get(v, "$", "array<string>"))
            .when(kind.isNotNull() & (kind != "VOID"), F.array(_get(v, "$", "string"))))
