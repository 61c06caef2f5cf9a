"""Location insights: rank movies by the number of shooting-location rows listed for their title."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelsync import schemas
from reelsync.functions.columns import fill_defaults
from reelsync.operators.mapping import INSIGHT_DEFAULTS, accepted, documents_to_rows, rows_to_messages
from reelsync.operators.ranking import number_rows
from reelsync.operators.relational import count_by_key, join_counts, order_by_count, top_k
from reelsync.sinks import create_table_as, overwrite_table, publish_table
from reelsync.sources import read_table
from reelsync.workspace import Workspace

INSIGHTS_COMMENT = "Movie insights: number of shooting-location rows per movie title"


def snapshot_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse movie rows mapped from the collection (documents with a valid key)."""
    return accepted(documents_to_rows(read_table(spark, data_dir, "movie_docs")))


def location_counts(locations: DataFrame) -> DataFrame:
    """Film-location rows per exact title."""
    return count_by_key(locations.select("title"), "title", "numLoc")


def counted_movies(movies: DataFrame, locations: DataFrame) -> DataFrame:
    """Movies joined with their title's location count, in no order.

    The count is aggregated before the join, so the join sees one row per title
    on the locations side; a title shared by many movies is a skewed key that
    AQE splits at run time.
    """
    return with_counts(movies, location_counts(locations))


def with_counts(movies: DataFrame, counts: DataFrame) -> DataFrame:
    """:func:`counted_movies` from location counts taken before."""
    m = movies.select("movie_id", "title", "plot")
    return join_counts(m, counts, "title").select("movie_id", "title", "numLoc", "plot")


def insights_of(movies: DataFrame, locations: DataFrame) -> DataFrame:
    """:func:`counted_movies` ranked by count, then movie_id."""
    return order_by_count(counted_movies(movies, locations), "numLoc", "movie_id")


def current_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location insights without their order, for results that are stored or published."""
    return counted_movies(snapshot_movies(spark, data_dir), read_table(spark, data_dir, "film_locations"))


def count_by_key_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shooting-location rows per film title."""
    return location_counts(read_table(spark, data_dir, "film_locations"))


COUNT_BY_KEY_SQL = """
SELECT title, count(*) AS numLoc FROM film_locations GROUP BY title
"""


def location_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies ranked by the number of shooting-location rows listed under their exact title."""
    return insights_of(snapshot_movies(spark, data_dir), read_table(spark, data_dir, "film_locations"))


LOCATION_INSIGHTS_SQL = """
WITH movies AS (
  SELECT _id AS movie_id, title, plot FROM movie_docs
  WHERE regexp_full_match(_id, '[0-9a-fA-F]{24}')),
counts AS (SELECT title, count(*) AS numLoc FROM film_locations GROUP BY title)
SELECT m.movie_id, m.title, c.numLoc, m.plot
FROM movies m JOIN counts c ON m.title = c.title
ORDER BY c.numLoc DESC, m.movie_id
"""


def fill_insight_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location insights with NULL title and plot as "" and NULL numLoc as 0."""
    return fill_defaults(location_insights(spark, data_dir), INSIGHT_DEFAULTS)


FILL_DEFAULTS_SQL = """
WITH movies AS (
  SELECT _id AS movie_id, title, plot FROM movie_docs
  WHERE regexp_full_match(_id, '[0-9a-fA-F]{24}')),
counts AS (SELECT title, count(*) AS numLoc FROM film_locations GROUP BY title)
SELECT m.movie_id, coalesce(m.title, '') AS title, coalesce(c.numLoc, 0) AS numLoc,
       coalesce(m.plot, '') AS plot
FROM movies m JOIN counts c ON m.title = c.title
"""


def top_location_titles(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k collection titles with the most shooting-location rows, with their document count."""
    docs = read_table(spark, data_dir, "movie_docs").where(F.col("title").isNotNull())
    per_title = count_by_key(docs.select("title"), "title", "docs")
    ranked = per_title.join(location_counts(read_table(spark, data_dir, "film_locations")), "title")
    out = top_k(ranked, k, [F.col("numLoc").desc(), F.col("title").asc()])
    return out.select("rank", "title", "numLoc", "docs")


TOP_LOCATION_TITLES_SQL = """
WITH d AS (SELECT title, count(*) AS docs FROM movie_docs WHERE title IS NOT NULL GROUP BY title),
c AS (SELECT title, count(*) AS numLoc FROM film_locations GROUP BY title)
SELECT CAST(row_number() OVER (ORDER BY c.numLoc DESC, d.title) AS INTEGER) AS rank,
       d.title, c.numLoc, d.docs
FROM d JOIN c ON d.title = c.title
ORDER BY rank LIMIT 3
"""


def approx_distinct_locations(spark: SparkSession, data_dir: str, precision: int = 14) -> DataFrame:
    """Rows and approximate distinct non-null locations per title (HyperLogLog sketches).

    The sketches merge partially before the shuffle, so a title with a huge
    number of rows never needs all its locations in one place, and they stay
    small for titles with few places. A precision of 14 means a relative
    standard error below 1%.
    """
    fl = read_table(spark, data_dir, "film_locations")
    return fl.groupBy("title").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("locations", precision)), F.lit(0)).alias("distinct_locations"))


def duplicate_location_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows repeated verbatim (all columns equal, NULL equal to NULL), with their copies."""
    fl = read_table(spark, data_dir, "film_locations")
    return (fl.groupBy(*fl.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2).select("title", "locations", "copies"))


DUPLICATE_LOCATION_ROWS_SQL = """
SELECT title, locations, count(*) AS copies FROM film_locations
GROUP BY title, release_year, locations, fun_facts, production_company, distributor, director,
         writer, actor_1, actor_2, actor_3
HAVING count(*) >= 2
"""


def title_normalizer():
    """Column function: title for loose matching, trimmed, inner white space collapsed,
    Unicode NFC and lower case.

    Spark has no Unicode normalization built in, so this one step runs in Python
    on Arrow batches. The function is built here, as a closure, so that it
    travels to the workers by value and needs nothing installed there. It is
    marked nondeterministic so that the optimizer keeps it after the distinct
    that feeds it and evaluates it once per distinct title.
    """
    def normalize(titles: pd.Series) -> pd.Series:
        import unicodedata as ud
        return titles.map(lambda t: None if t is None else ud.normalize("NFC", " ".join(t.split())).lower())

    return F.pandas_udf(normalize, T.StringType()).asNondeterministic()


def unmatched_location_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing titles that match no document exactly, flagged when they match after normalizing."""
    normalized_title = title_normalizer()
    fl = read_table(spark, data_dir, "film_locations")
    doc_titles = (read_table(spark, data_dir, "movie_docs").select("title")
                  .where(F.col("title").isNotNull()).distinct())
    unmatched = location_counts(fl).withColumnRenamed("numLoc", "rows").join(doc_titles, "title", "left_anti")
    norm_docs = doc_titles.select(normalized_title("title").alias("norm")).distinct()
    flagged = (unmatched.withColumn("norm", normalized_title("title"))
               .join(norm_docs.withColumn("near_match", F.lit(True)), "norm", "left"))
    return flagged.select("title", "rows", F.coalesce("near_match", F.lit(False)).alias("near_match"))


UNMATCHED_LOCATION_TITLES_SQL = """
WITH c AS (SELECT title, count(*) AS rows FROM film_locations GROUP BY title),
d AS (SELECT DISTINCT title FROM movie_docs WHERE title IS NOT NULL),
n AS (SELECT DISTINCT lower(nfc_normalize(regexp_replace(trim(title, E' \\t\\n\\r'), '\\s+', ' ', 'g'))) AS norm
      FROM d)
SELECT c.title, c.rows,
       lower(nfc_normalize(regexp_replace(trim(c.title, E' \\t\\n\\r'), '\\s+', ' ', 'g'))) IN (SELECT norm FROM n)
         AS near_match
FROM c WHERE c.title NOT IN (SELECT title FROM d)
"""


def stale_numloc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose stored numLoc is NULL or differs from their title's current location count."""
    docs = read_table(spark, data_dir, "movie_docs").select("_id", "title", "numLoc")
    counts = location_counts(read_table(spark, data_dir, "film_locations"))
    joined = join_counts(docs, counts.withColumnRenamed("numLoc", "count"), "title")
    expected = F.col("count").cast("double")
    return (joined.where(F.col("numLoc").isNull() | (F.col("numLoc") != expected))
            .select("_id", "title", F.col("numLoc").alias("stored"), expected.alias("expected")))


STALE_NUMLOC_SQL = """
WITH c AS (SELECT title, count(*) AS n FROM film_locations GROUP BY title)
SELECT d._id, d.title, d.numLoc AS stored, CAST(c.n AS DOUBLE) AS expected
FROM movie_docs d JOIN c ON d.title = c.title
WHERE d.numLoc IS NULL OR d.numLoc <> CAST(c.n AS DOUBLE)
"""


def shared_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null titles held by two or more documents."""
    docs = read_table(spark, data_dir, "movie_docs").select("title").where(F.col("title").isNotNull())
    return count_by_key(docs, "title", "docs").where(F.col("docs") >= 2)


SHARED_TITLES_SQL = """
SELECT title, count(*) AS docs FROM movie_docs WHERE title IS NOT NULL
GROUP BY title HAVING count(*) >= 2
"""


STORE_INSIGHTS_SQL = """
WITH movies AS (
  SELECT _id AS movie_id, title, plot FROM movie_docs
  WHERE regexp_full_match(_id, '[0-9a-fA-F]{24}')),
counts AS (SELECT title, count(*) AS numLoc FROM film_locations GROUP BY title)
SELECT m.movie_id, m.title, c.numLoc, m.plot
FROM movies m JOIN counts c ON m.title = c.title
"""


def store_insights_into(insights: DataFrame, table: str) -> DataFrame:
    """Create the described insights table from ``insights`` unless it exists; return its rows."""
    create_table_as(insights.select(*schemas.MOVIE_INSIGHTS.fieldNames()), table, INSIGHTS_COMMENT)
    return insights.sparkSession.table(table)


def store_insights(spark: SparkSession, data_dir: str, warehouse: Workspace | None = None) -> DataFrame:
    """Store the location insights as the described table movie_insights, only if absent.

    In a lasting ``warehouse`` (see :meth:`Workspace.open`) a second run keeps the old rows.
    """
    ws = warehouse or Workspace.create(spark, "store_insights")
    return store_insights_into(current_insights(spark, data_dir), ws.table("movie_insights"))


def refresh_insights_into(insights: DataFrame, table: str) -> DataFrame:
    """Replace every row of the insights table (created if missing) with ``insights``."""
    overwrite_table(insights, table, schemas.MOVIE_INSIGHTS)
    return insights.sparkSession.table(table)


def refresh_insights(spark: SparkSession, data_dir: str, warehouse: Workspace | None = None) -> DataFrame:
    """Recompute the location insights and replace the rows of table movie_insights."""
    ws = warehouse or Workspace.create(spark, "refresh_insights")
    return refresh_insights_into(current_insights(spark, data_dir), ws.table("movie_insights"))


def publish_insights_to(insights: DataFrame, topic: str) -> None:
    """Publish one JSON message per insights row to ``topic``."""
    publish_table(rows_to_messages(insights), topic)


def read_insight_messages(spark: SparkSession, topic: str) -> DataFrame:
    """A topic of insight messages with the four fields parsed back from each message."""
    fields = F.from_json("value", schemas.MOVIE_INSIGHTS)
    return (spark.read.schema(schemas.TOPIC).parquet(topic)
            .select("value", fields.alias("m")).select("value", "m.*"))


def publish_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every location-insights row as a JSON message; return the messages read back."""
    ws = Workspace.create(spark, "publish_insights")
    topic = ws.topic("insights")
    publish_insights_to(current_insights(spark, data_dir), topic)
    return read_insight_messages(spark, topic)


PUBLISH_INSIGHTS_SQL = """
WITH movies AS (
  SELECT _id AS movie_id, title, plot FROM movie_docs
  WHERE regexp_full_match(_id, '[0-9a-fA-F]{24}')),
counts AS (SELECT title, count(*) AS numLoc FROM film_locations GROUP BY title)
SELECT to_json({'movie_id': m.movie_id, 'title': coalesce(m.title, ''), 'numLoc': c.numLoc,
                'plot': coalesce(m.plot, '')}) AS value,
       m.movie_id, coalesce(m.title, '') AS title, c.numLoc, coalesce(m.plot, '') AS plot
FROM movies m JOIN counts c ON m.title = c.title
"""


def rank_all_movies(spark: SparkSession, data_dir: str, warehouse: Workspace | None = None) -> DataFrame:
    """Every movie's exact place in the location ranking, stored as table ``movie_ranking``.

    Movies without listed locations come last with a count of 0. The table's
    files hold successive places, so a page of the ranking is read from few of them.
    """
    ws = warehouse or Workspace.create(spark, "movie_ranking")
    counts = location_counts(read_table(spark, data_dir, "film_locations")).hint("rebalance")
    movies = snapshot_movies(spark, data_dir).select("movie_id", "title").join(counts, "title", "left").select(
        "movie_id", "title", F.coalesce("numLoc", F.lit(0)).alias("numLoc"))
    overwrite_table(number_rows(movies, [F.desc("numLoc"), F.asc("movie_id")]), ws.table("movie_ranking"))
    return spark.table(ws.table("movie_ranking"))


RANK_ALL_MOVIES_SQL = """
WITH counts AS (SELECT title, count(*) AS numLoc FROM film_locations GROUP BY title),
movies AS (SELECT d._id AS movie_id, d.title, coalesce(c.numLoc, 0) AS numLoc
           FROM movie_docs d LEFT JOIN counts c ON d.title = c.title WHERE regexp_full_match(d._id, '[0-9a-fA-F]{24}'))
SELECT row_number() OVER (ORDER BY numLoc DESC, movie_id) AS place, movie_id, title, numLoc FROM movies
"""
