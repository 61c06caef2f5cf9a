"""Change-feed jobs: post-image parsing, replication mapping, redelivery and feed monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.columns import object_id_hex
from reelsync.functions.json import (
    is_json_object, json_string, json_string_array, json_string_or_number_text, parse_json,
    truncate_to_int,
)
from reelsync.operators.changes import (
    arrival_lag_seconds, change_history, current_state, dedupe_events, diff_states,
    event_arrivals, utc_day,
)
from reelsync.operators.mapping import messages_to_rows
from reelsync.operators.relational import top_k
from reelsync.plans.insights import snapshot_movies
from reelsync.sinks import keep_mapped
from reelsync.sources import read_table


def _post_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_changes").where(F.col("full_document").isNotNull())


# Portable SQL pieces for the post-image rules: parsed JSON (NULL when malformed), a number
# as decimal text, a loosely typed whole number, and the key check.
_J = "CASE WHEN json_valid(full_document) THEN CAST(full_document AS JSON) END"
_DEC = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"


def _sql_text(p: str) -> str:
    return (f"CASE WHEN json_type(j, '{p}') = 'VARCHAR' THEN j->>'{p}' "
            f"WHEN json_type(j, '{p}') IN ('UBIGINT', 'BIGINT') THEN j->>'{p}' "
            f"WHEN json_type(j, '{p}') = 'DOUBLE' THEN CASE WHEN CAST(j->>'{p}' AS DOUBLE) = "
            f"trunc(CAST(j->>'{p}' AS DOUBLE)) THEN CAST(TRY_CAST(CAST(j->>'{p}' AS DOUBLE) AS HUGEINT) "
            f"AS VARCHAR) ELSE j->>'{p}' END END")


def _sql_int(p: str) -> str:
    nl = p + '."$numberLong"'
    return (f"CASE WHEN json_type(j, '{p}') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'{p}' AS BIGINT) "
            f"WHEN json_type(j, '{p}') = 'DOUBLE' THEN TRY_CAST(trunc(CAST(j->>'{p}' AS DOUBLE)) AS BIGINT) "
            f"WHEN json_type(j, '{p}') = 'VARCHAR' AND regexp_full_match(j->>'{p}', {_DEC}) "
            f"THEN TRY_CAST(trunc(CAST(j->>'{p}' AS DOUBLE)) AS BIGINT) "
            f"WHEN json_type(j, '{p}') = 'OBJECT' AND json_type(j, '{nl}') = 'VARCHAR' "
            f"AND regexp_full_match(j->>'{nl}', {_DEC}) "
            f"THEN coalesce(TRY_CAST(j->>'{nl}' AS BIGINT), TRY_CAST(trunc(CAST(j->>'{nl}' AS DOUBLE)) AS BIGINT)) END")


_OID = ("CASE WHEN json_type(j, '$._id.\"$oid\"') = 'VARCHAR' AND "
        "regexp_full_match(j->>'$._id.\"$oid\"', '[0-9a-fA-F]{24}') THEN lower(j->>'$._id.\"$oid\"') END")
_IS_OBJ = "coalesce(json_type(j) = 'OBJECT', false)"
_LEAD = ("CASE WHEN json_type(j, '$.cast') = 'ARRAY' AND json_type(j, '$.cast[0]') = 'VARCHAR' "
         "THEN j->>'$.cast[0]' END")
_PLOT = "CASE WHEN json_type(j, '$.plot') = 'VARCHAR' THEN j->>'$.plot' END"

# One row per event: the earliest-ingested copy of each seq.
EVENTS_CTE = """
ev AS (SELECT * FROM movie_changes
       QUALIFY row_number() OVER (PARTITION BY seq ORDER BY ingested_at, ts, op, doc_key,
               full_document NULLS FIRST, update_description NULLS FIRST) = 1)
"""

# Post-images mapped by the strict replication rules, with a reject reason.
MAPPED_POST_IMAGES_CTE = f"""
parsed AS (SELECT *, {_J} AS j FROM movie_changes WHERE full_document IS NOT NULL),
fields AS (SELECT *, {_IS_OBJ} AS is_obj, {_OID} AS f_id, {_sql_text('$.title')} AS f_title,
                  {_LEAD} AS f_lead, {_sql_int('$.year')} AS f_year, {_PLOT} AS f_plot FROM parsed),
mapped AS (SELECT *, CASE WHEN NOT is_obj THEN 'not a JSON object'
                          WHEN f_id IS NULL THEN '_id.$oid is not 24 hex digits'
                          WHEN f_title IS NULL THEN 'title is missing or not a string or number'
                          WHEN f_lead IS NULL THEN 'cast is not a non-empty array starting with a string'
                          WHEN f_year IS NULL THEN 'year is missing or not a number'
                          WHEN f_plot IS NULL THEN 'plot is missing or not a string' END AS reason FROM fields)
"""


def object_id_hex_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24-hex-digit document key of every post-image, lower-cased; NULL when invalid."""
    return _post_images(spark, data_dir).select(
        "seq", "doc_key", object_id_hex(parse_json("full_document")).alias("oid"))


OBJECT_ID_HEX_SQL = f"""
WITH parsed AS (SELECT seq, doc_key, {_J} AS j FROM movie_changes WHERE full_document IS NOT NULL)
SELECT seq, doc_key, {_OID} AS oid FROM parsed
"""


def truncate_to_int_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post-image years normalized to whole numbers (truncated toward zero)."""
    return _post_images(spark, data_dir).select(
        "seq", truncate_to_int(parse_json("full_document"), "$.year").alias("year"))


TRUNCATE_TO_INT_SQL = f"""
WITH parsed AS (SELECT seq, {_J} AS j FROM movie_changes WHERE full_document IS NOT NULL)
SELECT seq, CASE WHEN {_IS_OBJ} THEN {_sql_int('$.year')} END AS year FROM parsed
"""


def parse_json_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post-images parsed into typed fields, with a validity flag for malformed text."""
    parsed = _post_images(spark, data_dir).select("seq", parse_json("full_document").alias("v"))
    v = F.col("v")
    valid = is_json_object(v)
    return parsed.select(
        "seq", valid.alias("valid"),
        F.when(valid, json_string_or_number_text(v, "$.title")).alias("title"),
        F.when(valid, json_string_array(v, "$.cast")).alias("cast"),
        F.when(valid, json_string(v, "$.plot")).alias("plot"))


PARSE_JSON_SQL = f"""
WITH parsed AS (SELECT seq, {_J} AS j FROM movie_changes WHERE full_document IS NOT NULL)
SELECT seq, {_IS_OBJ} AS valid,
       CASE WHEN {_IS_OBJ} THEN {_sql_text('$.title')} END AS title,
       CASE WHEN {_IS_OBJ} AND json_type(j, '$.cast') = 'ARRAY' THEN CAST(j->'$.cast' AS VARCHAR[]) END AS "cast",
       CASE WHEN {_IS_OBJ} THEN {_PLOT} END AS plot
FROM parsed
"""


def messages_to_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post-images mapped to movie rows under the strict rules, rejects carrying a reason.

    The result is stored with the payloads of the rejects, for inspection.
    """
    mapped = messages_to_rows(read_table(spark, data_dir, "movie_changes"), keep=("seq", "full_document"))
    return keep_mapped(mapped, "full_document", "messages_to_rows")


MESSAGES_TO_ROWS_SQL = f"""
WITH {MAPPED_POST_IMAGES_CTE}
SELECT seq,
       CASE WHEN reason IS NULL THEN f_id END AS movie_id,
       CASE WHEN reason IS NULL THEN f_title END AS title,
       CASE WHEN reason IS NULL THEN f_lead END AS lead_actor,
       CASE WHEN reason IS NULL THEN f_year END AS year,
       CASE WHEN reason IS NULL THEN f_plot END AS plot,
       reason
FROM mapped
"""


def reject_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of change time: post-images delivered and those the strict mapping rejects."""
    mapped = messages_to_rows(read_table(spark, data_dir, "movie_changes"), keep=("ts",))
    return (mapped.groupBy(utc_day(F.col("ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("post_images"),
                 F.count(F.col("reason")).alias("rejected")))


REJECT_RATE_BY_DAY_SQL = f"""
WITH {MAPPED_POST_IMAGES_CTE}
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS post_images, count(reason) AS rejected
FROM mapped GROUP BY 1
"""


def dedupe_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event (seq): the earliest-ingested copy."""
    return dedupe_events(read_table(spark, data_dir, "movie_changes"))


DEDUPE_CHANGES_SQL = f"""
WITH {EVENTS_CTE.strip()}
SELECT seq, ts, op, doc_key, full_document, update_description, ingested_at FROM ev
"""


def change_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: event counts by operation, last operation, its time, and whether deleted."""
    changes = read_table(spark, data_dir, "movie_changes").select("seq", "ts", "op", "doc_key", "ingested_at")
    return change_history(dedupe_events(changes))


CHANGE_HISTORY_SQL = f"""
WITH {EVENTS_CTE.strip()}, e AS (SELECT seq, ts, op, doc_key FROM ev)
SELECT doc_key,
       count(*) FILTER (WHERE op = 'insert') AS inserts,
       count(*) FILTER (WHERE op = 'replace') AS replaces,
       count(*) FILTER (WHERE op = 'update') AS updates,
       count(*) FILTER (WHERE op = 'delete') AS deletes,
       arg_max(op, seq) AS last_op, arg_max(ts, seq) AS last_ts,
       arg_max(op, seq) = 'delete' AS deleted
FROM e GROUP BY doc_key
"""


def hot_documents(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k documents with the most change events (each seq once), with first and last time."""
    ev = event_arrivals(read_table(spark, data_dir, "movie_changes"))
    per_doc = ev.groupBy("doc_key").agg(
        F.count(F.lit(1)).alias("events"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"))
    out = top_k(per_doc, k, [F.col("events").desc(), F.col("doc_key").asc()])
    return out.select("rank", "doc_key", "events", "first_ts", "last_ts")


HOT_DOCUMENTS_SQL = f"""
WITH {EVENTS_CTE.strip()},
d AS (SELECT doc_key, count(*) AS events, min(ts) AS first_ts, max(ts) AS last_ts
      FROM ev GROUP BY doc_key)
SELECT CAST(row_number() OVER (ORDER BY events DESC, doc_key) AS INTEGER) AS rank,
       doc_key, events, first_ts, last_ts
FROM d ORDER BY rank LIMIT 10
"""


def late_arrivals(spark: SparkSession, data_dir: str, late_after_s: float = 3600.0) -> DataFrame:
    """Per UTC day and operation: events, those arriving over an hour late, and the largest lag."""
    ev = event_arrivals(read_table(spark, data_dir, "movie_changes"))
    lag = arrival_lag_seconds(F.col("ts"), F.col("arrived_at"))
    return (ev.select(utc_day(F.col("ts")).alias("day"), "op", lag.alias("lag"))
            .groupBy("day", "op")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(F.col("lag") > late_after_s, 1)).alias("late"),
                 F.max("lag").alias("max_lag_s")))


LATE_ARRIVALS_SQL = f"""
WITH {EVENTS_CTE.strip()},
e AS (SELECT seq, ts, op, ingested_at AS arrived FROM ev),
l AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, op,
             (epoch_us(arrived) - epoch_us(ts)) / 1000000.0 AS lag FROM e)
SELECT day, op, count(*) AS events, count(*) FILTER (WHERE lag > 3600) AS late,
       max(lag) AS max_lag_s
FROM l GROUP BY day, op
"""


def replication_lag_by_hour(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per UTC hour of change time: events and approximate p50/p95 arrival lag in seconds.

    ``percentile_approx`` keeps a mergeable quantile summary per hour, so a busy
    hour is summarized in every partition before the shuffle; each answer is a
    lag value whose rank is within ``1/accuracy`` of the exact rank.
    """
    ev = event_arrivals(read_table(spark, data_dir, "movie_changes"))
    lag = arrival_lag_seconds(F.col("ts"), F.col("arrived_at"))
    return (ev.select(F.window("ts", "1 hour").start.alias("window_start"), lag.alias("lag"))
            .groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.percentile_approx("lag", 0.5, accuracy).alias("p50_lag_s"),
                 F.percentile_approx("lag", 0.95, accuracy).alias("p95_lag_s")))


def current_movie_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movies table after the snapshot and every change event, deletes removed."""
    return current_state(snapshot_movies(spark, data_dir), read_table(spark, data_dir, "movie_changes"))


CURRENT_STATE_CTE = f"""
{EVENTS_CTE.strip()},
{MAPPED_POST_IMAGES_CTE.replace("FROM movie_changes", "FROM ev").strip()},
snap AS (SELECT _id AS movie_id, title, "cast"[1] AS lead_actor, CAST(year AS BIGINT) AS year, plot
         FROM movie_docs WHERE regexp_full_match(_id, '[0-9a-fA-F]{{24}}')),
writes AS (SELECT doc_key, seq, 'upsert' AS kind, f_id AS movie_id, f_title AS title,
                  f_lead AS lead_actor, f_year AS year, f_plot AS plot
           FROM mapped WHERE op IN ('insert', 'replace') AND reason IS NULL
           UNION ALL
           SELECT doc_key, seq, 'delete', NULL, NULL, NULL, NULL, NULL FROM ev WHERE op = 'delete'),
last_write AS (SELECT doc_key, arg_max(kind, seq) AS kind, max(seq) AS wseq,
                      arg_max(movie_id, seq) AS movie_id, arg_max(title, seq) AS title,
                      arg_max(lead_actor, seq) AS lead_actor, arg_max(year, seq) AS year,
                      arg_max(plot, seq) AS plot
               FROM writes GROUP BY doc_key),
plots AS (SELECT doc_key, seq, CAST(update_description AS JSON)->>'$.updatedFields.plot' AS plot
          FROM ev
          WHERE op = 'update' AND json_valid(update_description)
            AND json_type(CAST(update_description AS JSON), '$.updatedFields.plot') = 'VARCHAR'),
last_plot AS (SELECT doc_key, max(seq) AS pseq, arg_max(plot, seq) AS plot FROM plots GROUP BY doc_key),
cur AS (
  SELECT CASE WHEN w.doc_key IS NOT NULL THEN w.movie_id ELSE s.movie_id END AS movie_id,
         CASE WHEN w.doc_key IS NOT NULL THEN w.title ELSE s.title END AS title,
         CASE WHEN w.doc_key IS NOT NULL THEN w.lead_actor ELSE s.lead_actor END AS lead_actor,
         CASE WHEN w.doc_key IS NOT NULL THEN w.year ELSE s.year END AS year,
         CASE WHEN p.doc_key IS NOT NULL AND (w.doc_key IS NULL OR p.pseq > w.wseq) THEN p.plot
              WHEN w.doc_key IS NOT NULL THEN w.plot ELSE s.plot END AS plot
  FROM snap s
  FULL OUTER JOIN last_write w ON s.movie_id = w.doc_key
  LEFT JOIN last_plot p ON p.doc_key = coalesce(w.doc_key, s.movie_id)
  WHERE CASE WHEN w.doc_key IS NOT NULL THEN w.kind = 'upsert' ELSE s.movie_id IS NOT NULL END)
"""

CURRENT_MOVIE_STATE_SQL = f"""
WITH {CURRENT_STATE_CTE.strip()}
SELECT movie_id, title, lead_actor, year, plot FROM cur
"""


def state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies added, removed or changed between the snapshot and the current state."""
    diff = diff_states(snapshot_movies(spark, data_dir), current_movie_state(spark, data_dir))
    return diff.select("movie_id", "change", "old_title", "new_title", "old_year", "new_year",
                       "old_plot", "new_plot")


STATE_CHANGES_SQL = f"""
WITH {CURRENT_STATE_CTE.strip()}
SELECT coalesce(s.movie_id, c.movie_id) AS movie_id,
       CASE WHEN s.movie_id IS NULL THEN 'added' WHEN c.movie_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       s.title AS old_title, c.title AS new_title, s.year AS old_year, c.year AS new_year,
       s.plot AS old_plot, c.plot AS new_plot
FROM snap s FULL OUTER JOIN cur c ON s.movie_id = c.movie_id
WHERE s.movie_id IS NULL OR c.movie_id IS NULL
   OR s.title IS DISTINCT FROM c.title OR s.lead_actor IS DISTINCT FROM c.lead_actor
   OR s.year IS DISTINCT FROM c.year OR s.plot IS DISTINCT FROM c.plot
"""


def orphan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates and deletes of documents that neither the snapshot holds nor an earlier accepted
    insert or replace created: the events the replicated table can only ignore.

    Snapshot and accepted upserts give one row per document, the event number
    from which it exists. Rebalanced, it lets AQE split a document with a large
    share of the events.
    """
    events = dedupe_events(read_table(spark, data_dir, "movie_changes"))
    upserts = messages_to_rows(events.where(F.col("op").isin("insert", "replace")), keep=("seq", "doc_key"))
    before_all = F.lit(-(1 << 63)).cast("bigint")
    exists = (upserts.where(F.col("reason").isNull()).select("doc_key", "seq")
              .union(snapshot_movies(spark, data_dir).select("movie_id", before_all))
              .groupBy("doc_key").agg(F.min("seq").alias("exists_from")))
    targets = events.where(F.col("op").isin("update", "delete")).select("seq", "ts", "op", "doc_key")
    joined = targets.join(exists.hint("rebalance"), "doc_key", "left")
    return joined.where("exists_from is null or seq < exists_from").select("seq", "ts", "op", "doc_key")


ORPHAN_CHANGES_SQL = f"""
WITH {EVENTS_CTE.strip()},
{MAPPED_POST_IMAGES_CTE.replace("FROM movie_changes", "FROM ev").strip()},
first_upsert AS (SELECT doc_key, min(seq) AS first_upsert FROM mapped
                 WHERE op IN ('insert', 'replace') AND reason IS NULL GROUP BY doc_key),
snap AS (SELECT _id AS doc_key FROM movie_docs WHERE regexp_full_match(_id, '[0-9a-fA-F]{{24}}'))
SELECT e.seq, e.ts, e.op, e.doc_key
FROM ev e LEFT JOIN first_upsert f ON e.doc_key = f.doc_key
WHERE e.op IN ('update', 'delete')
  AND e.doc_key NOT IN (SELECT doc_key FROM snap)
  AND (f.first_upsert IS NULL OR e.seq < f.first_upsert)
"""
