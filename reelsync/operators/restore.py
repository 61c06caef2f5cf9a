"""Rebuild whole documents, nested fields included, from a snapshot and its change events.

A document is decided by its last whole write (insert, replace or delete) and,
per path, by the last update after it. Both are ``max`` aggregates led by
``seq``, so order of delivery does not matter and a document with very many
events is reduced before it is shuffled. Only the winners are parsed in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelsync import schemas
from reelsync.functions.json import (
    is_json_object, json_kind, json_string, json_string_or_number_text, parse_json, truncate_to_int,
)
from reelsync.operators.changes import UPSERT_OPS

FIELDS = [field for field in schemas.MOVIE_DOCS.fields if field.name != "_id"]
NUMBER = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def known_paths(fields: list[T.StructField], prefix: str = "") -> list[str]:
    """Dotted paths of all fields, those of nested ones included."""
    paths = []
    for field in fields:
        paths.append(prefix + field.name)
        if isinstance(field.dataType, T.StructType):
            paths += known_paths(field.dataType.fields, f"{prefix}{field.name}.")
    return paths


def typed_value(value: Column, at: str, dtype: T.DataType, name: str) -> Column:
    """The JSON value at a path as a document field; null if it does not fit the field's type.

    A title may be a number and a year any loosely typed number, as elsewhere.
    """
    kind = json_kind(value, at)
    if name == "title":
        return json_string_or_number_text(value, at)
    if name == "year":
        return truncate_to_int(value, at).try_cast("int")
    if isinstance(dtype, T.StructType):
        inner = [typed_value(value, f"{at}.{f.name}", f.dataType, "").alias(f.name) for f in dtype.fields]
        return F.when(kind.startswith("OBJECT"), F.struct(*inner))
    if isinstance(dtype, T.StringType):
        return json_string(value, at)
    if isinstance(dtype, T.ArrayType):
        return F.when(kind.isin("ARRAY<STRING>", "ARRAY<VOID>"), F.try_variant_get(value, at, "array<string>"))
    number = F.when(kind.rlike(NUMBER), F.try_variant_get(value, at, "double"))
    return number if isinstance(dtype, T.DoubleType) else F.when(number % 1 == 0, number.try_cast("int"))


def last_writes(events: DataFrame) -> DataFrame:
    """Per document, its last insert, replace or delete: doc_key and write (seq, full_document or null).

    Post-images that are no JSON objects write nothing.
    """
    whole = F.col("op").isin(*UPSERT_OPS) & is_json_object(parse_json("full_document"))
    text = F.when(F.col("op") != "delete", F.col("full_document"))
    return (events.where(whole | (F.col("op") == "delete"))
            .groupBy("doc_key").agg(F.max(F.struct("seq", text.alias("full_document"))).alias("write")))


def last_updates(events: DataFrame) -> DataFrame:
    """Per document, the last update of each path: doc_key and patch, a map from path to (seq, JSON text or null)."""
    update = events.where("op = 'update'").select("doc_key", "seq", parse_json("update_description").alias("u"))
    fields = F.try_variant_get("u", "$.updatedFields", "map<string,variant>")
    removed = F.try_variant_get("u", "$.removedFields", "array<string>")
    none = F.lit(None).cast("string")
    settings = F.transform(F.map_entries(fields), lambda e: F.struct(e["key"].alias("path"), F.to_json(e["value"]).alias("text")))
    removals = F.transform(removed, lambda path: F.struct(path.alias("path"), none.alias("text")))
    empty = F.array().cast("array<struct<path:string,text:string>>")
    return (update.select("doc_key", "seq", F.inline(F.concat(F.coalesce(settings, empty), F.coalesce(removals, empty))))
            .where(F.col("path").isin(known_paths(FIELDS)))
            .groupBy("doc_key", "path").agg(F.max(F.struct("seq", "text")).alias("last"))
            .groupBy("doc_key").agg(F.map_from_entries(F.collect_list(F.struct("path", "last"))).alias("patch")))


def _fields_by_depth() -> list[list[tuple[str, T.StructField]]]:
    """(path of the parent, field) of all fields, the outermost first."""
    levels, level = [], [("", field) for field in FIELDS]
    while level:
        levels.append(level)
        level = [(f"{parent}{field.name}.", inner) for parent, field in level
                 if isinstance(field.dataType, T.StructType) for inner in field.dataType.fields]
    return levels


def apply_updates(documents: DataFrame) -> DataFrame:
    """Documents with the columns written (seq of the last whole write, null for none) and patch, brought up to date.

    Works from the outer fields to the inner ones, each in columns of its own:
    the value, for structs the seq that wrote it, for inner fields whether an update set it. Then structs
    are put together again. Setting a field creates a missing struct, removing
    one does not.
    """
    levels = _fields_by_depth()
    for depth, level in enumerate(levels):
        new = {}
        for parent, field in level:
            path, above = parent + field.name, parent.rstrip(".")
            last, since = F.col("patch")[path], F.col(f"`{above} written`" if depth else "written")
            newer = F.coalesce((last["seq"] > since) | (last["seq"].isNotNull() & since.isNull()), F.lit(False))
            given = F.col(f"`{above}`")[field.name] if depth else F.col(field.name)
            new[path] = F.when(newer, typed_value(parse_json(last["text"]), "$", field.dataType, path)).otherwise(given)
            if isinstance(field.dataType, T.StructType):
                new[f"{path} written"] = F.when(newer, last["seq"]).otherwise(since)
            if depth:
                new[f"{path} set"] = newer & last["text"].isNotNull()
        documents = documents.withColumns(new)
    for depth, level in reversed(list(enumerate(levels[:-1]))):
        new = {}
        for parent, field in level:
            if isinstance(field.dataType, T.StructType):
                path = parent + field.name
                inner = [f"{path}.{f.name}" for f in field.dataType.fields]
                is_set = F.greatest(*[F.col(f"`{name} set`") for name in inner])
                whole = F.struct(*[F.col(f"`{name}`").alias(name.rsplit(".", 1)[1]) for name in inner])
                new[path] = F.when(F.col(f"`{path}`").isNotNull() | is_set, whole)
                if depth:
                    new[f"{path} set"] = F.col(f"`{path} set`") | is_set
        documents = documents.withColumns(new)
    return documents.select("_id", *[field.name for field in FIELDS])


def restore_documents(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """All documents as they stand after the events, of which there is one row per ``seq``.

    Documents without events stay as they are; updates and deletes of absent
    documents do nothing; unknown fields are ignored.
    """
    names = [field.name for field in FIELDS]
    effects = last_writes(events).join(last_updates(events), "doc_key", "full_outer")
    old = snapshot.join(effects.hint("rebalance"), F.expr("_id = doc_key"), "left").where("write is null")
    untouched = old.where("patch is null").select("_id", *names)
    updated = old.where("patch is not null").select("_id", *names, F.lit(None).cast("bigint").alias("written"), "patch")
    parsed = effects.where("write.full_document is not null").select(
        F.col("doc_key").alias("_id"), parse_json("write.full_document").alias("v"), F.col("write.seq").alias("written"), "patch")
    written = parsed.select("_id", *[typed_value(F.col("v"), f"$.{f.name}", f.dataType, f.name).alias(f.name) for f in FIELDS],
                            "written", "patch")
    return untouched.unionByName(apply_updates(updated.unionByName(written)))
