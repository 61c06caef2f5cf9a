"""Scalar column functions used by the row mappings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsync.functions.json import json_kind, json_number, json_string_or_number_text, parse_json

# An ObjectId written as text: 24 hexadecimal digits.
OBJECT_ID = r"^[0-9a-fA-F]{24}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def object_id_hex(v, path: str = "$._id.$oid") -> Column:
    """The ObjectId at ``path`` of a parsed document, lower-cased; NULL unless it is a JSON
    string of exactly 24 hex digits inside an ``_id`` object."""
    oid = F.try_variant_get(_col(v), path, "string")
    return F.when((json_kind(v, path) == "STRING") & oid.rlike(OBJECT_ID), F.lower(oid))


def first_element(arr) -> Column:
    """First element of an array; NULL for a NULL or empty array. Never an error."""
    return F.get(_col(arr), 0)


def fill_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace NULL in the named columns by the given defaults; other values stay as they are."""
    return df.select(*[
        F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c)
        for c in df.columns
    ])


def coerce_types(text) -> tuple[Column, Column, Column]:
    """Write-back message fields as (title text, numLoc double, numLoc whole number).

    The title is a JSON string as is or a JSON number as decimal text; numLoc
    is a JSON number or decimal text; the whole-number form is NULL unless the
    double is whole.
    """
    v = parse_json(text)
    title = F.when(json_kind(v).startswith("OBJECT"), json_string_or_number_text(v, "$.title"))
    num = F.when(json_kind(v).startswith("OBJECT"), json_number(v, "$.numLoc"))
    whole = F.when(num == F.floor(num), num.try_cast("bigint"))
    return title, num, whole


def to_json_message(*cols) -> Column:
    """Serialize columns as one JSON object, in the given order, writing NULL as JSON null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def utf8_encode(text) -> Column:
    """Message text -> UTF-8 bytes."""
    return F.encode(_col(text), "UTF-8")


def utf8_decode(payload) -> Column:
    """UTF-8 bytes -> message text."""
    return F.decode(_col(payload), "UTF-8")
