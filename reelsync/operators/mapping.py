"""Row mappings between documents, change post-images, warehouse rows and messages.

Each mapping returns its rows with a ``reason`` column: NULL on accepted rows,
a short explanation on rejects, whose mapped columns are NULL. ``accepted`` and
``rejected`` split the two sides so that a bad record is set aside, never lost
and never fatal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsync.functions.columns import OBJECT_ID, first_element, object_id_hex, to_json_message
from reelsync.functions.json import (
    is_json_object, json_kind, json_number, json_string, json_string_or_number_text, parse_json,
    truncate_to_int,
)

MOVIE_COLUMNS = ["movie_id", "title", "lead_actor", "year", "plot"]


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The message of the first failed check, or NULL when all pass."""
    expr = None
    for ok, message in checks:
        failed = ~F.coalesce(ok, F.lit(False))
        expr = F.when(failed, F.lit(message)) if expr is None else expr.when(failed, F.lit(message))
    return expr


def accepted(df: DataFrame) -> DataFrame:
    """Rows that passed their mapping, without the ``reason`` column."""
    return df.where(F.col("reason").isNull()).drop("reason")


def rejected(df: DataFrame) -> DataFrame:
    """Rows that failed their mapping, with the reason."""
    return df.where(F.col("reason").isNotNull())


def key_failure() -> Column:
    """Why a document's ``_id`` cannot be a movie key, or NULL if it can."""
    return _first_failure([(F.col("_id").rlike(OBJECT_ID), "_id is not 24 hex digits")])


def documents_to_rows(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Collection documents -> warehouse movie rows (the snapshot mapping).

    ``movie_id`` is ``_id`` and must be 24 hex digits; ``title``, ``year`` (as a
    64-bit integer) and ``plot`` are copied unchanged; ``lead_actor`` is the first
    cast member. Missing fields and an empty cast give NULL. Only the key can
    fail, and a rejected document is identified by its ``_id``, so the other
    columns stay plain column references that Parquet filters and pruning see.
    """
    return docs.select(*keep, F.col("_id").alias("movie_id"), "title",
                       first_element("cast").alias("lead_actor"),
                       F.col("year").cast("bigint").alias("year"), "plot", key_failure().alias("reason"))


def _valid_cast(v: Column) -> Column:
    return json_kind(v, "$.cast").startswith("ARRAY") & (json_kind(v, "$.cast[0]") == "STRING")


def map_post_images(df: DataFrame, text: str, keep: tuple[str, ...]) -> DataFrame:
    """``keep`` columns, the mapped movie columns and the rejection ``reason`` of each row.

    The text is parsed once; every field is extracted once in one projection,
    and the reason is derived from those columns in the next, so no field is
    computed twice. Mapped values are not yet cleared on rejected rows.
    """
    parsed = df.select(*keep, parse_json(text).alias("_v"))
    v = F.col("_v")
    fields = parsed.select(
        *keep, is_json_object(v).alias("_object"), object_id_hex(v).alias("movie_id"),
        json_string_or_number_text(v, "$.title").alias("title"),
        F.when(_valid_cast(v), json_string(v, "$.cast[0]")).alias("lead_actor"),
        truncate_to_int(v, "$.year").alias("year"), json_string(v, "$.plot").alias("plot"))
    reason = _first_failure([
        (F.col("_object"), "not a JSON object"),
        (F.col("movie_id").isNotNull(), "_id.$oid is not 24 hex digits"),
        (F.col("title").isNotNull(), "title is missing or not a string or number"),
        (F.col("lead_actor").isNotNull(), "cast is not a non-empty array starting with a string"),
        (F.col("year").isNotNull(), "year is missing or not a number"),
        (F.col("plot").isNotNull(), "plot is missing or not a string"),
    ])
    return fields.select(*keep, *MOVIE_COLUMNS, reason.alias("reason"))


def _clear_rejected(df: DataFrame, keep: tuple[str, ...], columns: list[str]) -> DataFrame:
    reason = F.col("reason")
    return df.select(*keep, *[F.when(reason.isNull(), F.col(c)).alias(c) for c in columns], reason)


def messages_to_rows(changes: DataFrame, text: str = "full_document",
                     keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Change post-images (JSON text) -> movie rows under the strict replication rules.

    Every field is required: ``_id.$oid`` of 24 hex digits, a string or numeric
    ``title``, a non-empty ``cast`` starting with a string, a loosely typed
    ``year`` truncated toward zero, and a string ``plot``. Unknown keys are
    ignored. Only rows with a post-image are mapped.
    """
    mapped = map_post_images(changes.where(F.col(text).isNotNull()), text, keep)
    return _clear_rejected(mapped, keep, MOVIE_COLUMNS)


def messages_to_updates(messages: DataFrame, text: str = "value",
                        keep: tuple[str, ...] = ("message_id", "publish_time")) -> DataFrame:
    """Write-back messages -> (title, numLoc as double) updates.

    ``title`` must be a JSON string (empty allowed) and ``numLoc`` a JSON number
    or decimal text; ``movie_id`` and ``plot`` are ignored.
    """
    parsed = messages.select(*keep, parse_json(text).alias("_v"))
    v = F.col("_v")
    fields = parsed.select(*keep, is_json_object(v).alias("_object"),
                           json_string(v, "$.title").alias("title"),
                           json_number(v, "$.numLoc").alias("numLoc"))
    reason = _first_failure([
        (F.col("_object"), "not a JSON object"),
        (F.col("title").isNotNull(), "title is missing or not a string"),
        (F.col("numLoc").isNotNull(), "numLoc is missing or not a number"),
    ])
    mapped = fields.select(*keep, "title", "numLoc", reason.alias("reason"))
    return _clear_rejected(mapped, keep, ["title", "numLoc"])


INSIGHT_DEFAULTS = {"title": "", "numLoc": 0, "plot": ""}


def rows_to_messages(insights: DataFrame) -> DataFrame:
    """Insight rows -> JSON messages ``{movie_id, title, numLoc, plot}`` in that order.

    ``movie_id`` is required: a NULL one fails the job. NULL ``title`` and ``plot``
    become ``""`` and a NULL ``numLoc`` 0, as in the message defaults.
    """
    movie_id = F.when(F.col("movie_id").isNull(),
                      F.raise_error(F.lit("insight row without movie_id"))).otherwise(F.col("movie_id"))
    return insights.select(to_json_message(
        movie_id.cast("string").alias("movie_id"),
        F.coalesce(F.col("title").cast("string"), F.lit("")).alias("title"),
        F.coalesce(F.col("numLoc").cast("bigint"), F.lit(0).cast("bigint")).alias("numLoc"),
        F.coalesce(F.col("plot").cast("string"), F.lit("")).alias("plot"),
    ).alias("value"))
