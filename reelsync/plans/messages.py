"""Write-back message jobs: coercion, byte payloads, parsing into updates and reduction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.columns import coerce_types, utf8_decode, utf8_encode
from reelsync.functions.json import is_json_object, parse_json
from reelsync.operators.changes import utc_day
from reelsync.operators.mapping import accepted, messages_to_rows, messages_to_updates
from reelsync.operators.writeback import reduce_updates
from reelsync.plans.feed import MAPPED_POST_IMAGES_CTE
from reelsync.sinks import keep_mapped
from reelsync.sources import read_table


def coerce_types_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message fields coerced to title text, numLoc double and numLoc whole number."""
    msgs = read_table(spark, data_dir, "insight_messages")
    title, num, whole = coerce_types("value")
    return (msgs.where(is_json_object(parse_json("value")))
            .select("message_id", title.alias("title_text"), num.alias("numloc_double"),
                    whole.alias("numloc_long")))


_DEC = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"
_MSG_J = "CASE WHEN json_valid(value) THEN CAST(value AS JSON) END"
_NUM = (f"CASE WHEN json_type(j, '$.numLoc') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
        f"THEN CAST(j->>'$.numLoc' AS DOUBLE) "
        f"WHEN json_type(j, '$.numLoc') = 'VARCHAR' AND regexp_full_match(j->>'$.numLoc', {_DEC}) "
        f"THEN CAST(j->>'$.numLoc' AS DOUBLE) END")

COERCE_TYPES_SQL = f"""
WITH p AS (SELECT message_id, {_MSG_J} AS j FROM insight_messages),
o AS (SELECT * FROM p WHERE json_type(j) = 'OBJECT'),
f AS (SELECT message_id,
             CASE WHEN json_type(j, '$.title') IN ('VARCHAR', 'UBIGINT', 'BIGINT') THEN j->>'$.title'
                  WHEN json_type(j, '$.title') = 'DOUBLE' THEN
                    CASE WHEN CAST(j->>'$.title' AS DOUBLE) = trunc(CAST(j->>'$.title' AS DOUBLE))
                         THEN CAST(TRY_CAST(CAST(j->>'$.title' AS DOUBLE) AS HUGEINT) AS VARCHAR)
                         ELSE j->>'$.title' END END AS title_text,
             {_NUM} AS numloc_double FROM o)
SELECT message_id, title_text, numloc_double,
       CASE WHEN numloc_double = trunc(numloc_double) THEN TRY_CAST(numloc_double AS BIGINT) END AS numloc_long
FROM f
"""


def utf8_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message text encoded to UTF-8 bytes and decoded back."""
    msgs = read_table(spark, data_dir, "insight_messages")
    payload = utf8_encode("value")
    return msgs.select("message_id", payload.alias("payload"), utf8_decode(payload).alias("decoded"))


UTF8_PAYLOAD_SQL = """
SELECT message_id, encode(value) AS payload, decode(encode(value)) AS decoded FROM insight_messages
"""


def messages_to_updates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write-back messages parsed into (title, numLoc) updates, rejects carrying a reason.

    The result is stored with the payloads of the rejects, for inspection.
    """
    mapped = messages_to_updates(read_table(spark, data_dir, "insight_messages"),
                                 keep=("message_id", "publish_time", "value"))
    return keep_mapped(mapped, "value", "messages_to_updates")


PARSED_UPDATES_CTE = f"""
p AS (SELECT message_id, publish_time, {_MSG_J} AS j FROM insight_messages),
f AS (SELECT message_id, publish_time, coalesce(json_type(j) = 'OBJECT', false) AS is_obj,
             CASE WHEN json_type(j, '$.title') = 'VARCHAR' THEN j->>'$.title' END AS t,
             {_NUM} AS n FROM p),
u AS (SELECT message_id, publish_time, t, n,
             CASE WHEN NOT is_obj THEN 'not a JSON object' WHEN t IS NULL THEN 'title is missing or not a string'
                  WHEN n IS NULL THEN 'numLoc is missing or not a number' END AS reason FROM f)
"""

MESSAGES_TO_UPDATES_SQL = f"""
WITH {PARSED_UPDATES_CTE.strip()}
SELECT message_id, publish_time, CASE WHEN reason IS NULL THEN t END AS title,
       CASE WHEN reason IS NULL THEN n END AS numLoc, reason
FROM u
"""


def accepted_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted(messages_to_updates(read_table(spark, data_dir, "insight_messages")))


def reduce_updates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One winning numLoc per title: the latest message, ties to the largest numLoc."""
    return reduce_updates(accepted_updates(spark, data_dir))


REDUCE_UPDATES_SQL = f"""
WITH {PARSED_UPDATES_CTE.strip()},
a AS (SELECT * FROM u WHERE reason IS NULL)
SELECT t AS title, arg_max(n, (publish_time, n)) AS numLoc, max(publish_time) AS publish_time,
       count(DISTINCT message_id) AS messages
FROM a GROUP BY t
"""


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected inputs per UTC day, source and reason, copies included.

    Post-images of the change feed are counted by the day of their change
    time, write-back messages by the day of their publish time, so a spike of
    one kind of bad input shows up on the day it was produced.
    """
    post_images = (messages_to_rows(read_table(spark, data_dir, "movie_changes"), keep=("ts",))
                   .where(F.col("reason").isNotNull())
                   .select(utc_day(F.col("ts")).alias("day"), F.lit("post_image").alias("source"), "reason"))
    msgs = (messages_to_updates(read_table(spark, data_dir, "insight_messages"), keep=("publish_time",))
            .where(F.col("reason").isNotNull())
            .select(utc_day(F.col("publish_time")).alias("day"), F.lit("message").alias("source"), "reason"))
    return (post_images.unionByName(msgs).groupBy("day", "source", "reason")
            .agg(F.count(F.lit(1)).alias("rejects")))


REJECT_REASONS_SQL = f"""
WITH {MAPPED_POST_IMAGES_CTE.strip()},
{PARSED_UPDATES_CTE.strip()}
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, 'post_image' AS source, reason, count(*) AS rejects
FROM mapped WHERE reason IS NOT NULL GROUP BY 1, 2, 3
UNION ALL
SELECT CAST(timezone('UTC', publish_time) AS DATE), 'message', reason, count(*)
FROM u WHERE reason IS NOT NULL GROUP BY 1, 2, 3
"""
