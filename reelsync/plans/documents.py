"""Collection jobs: declared scans, the snapshot load, row serialization and reshaping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync import schemas
from reelsync.functions.columns import first_element, to_json_message
from reelsync.operators.mapping import accepted, documents_to_rows, key_failure, rejected
from reelsync.operators.relational import field_exists
from reelsync.operators.reshape import FLAT_COLUMNS, flatten_documents, project_paths, unwind
from reelsync.plans.insights import snapshot_movies
from reelsync.sinks import ensure_partitioned_table, export_csv, overwrite_table, replace_view
from reelsync.streaming.replication import LOAD_ID, SNAPSHOT_LOAD, movies_rows
from reelsync.sources import import_csv, read_table, scan_documents
from reelsync.session import table_path
from reelsync.workspace import Workspace


def scan_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection read with every column, array and nested struct declared."""
    return scan_documents(spark, table_path(data_dir, "movie_docs"))


SCAN_DOCUMENTS_SQL = """
SELECT _id, title, year, plot, rated, runtime, "cast", directors, genres, languages, countries,
       imdb, awards, tomatoes, numLoc
FROM movie_docs
"""


def first_element_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead actor of each document: the first element of its cast."""
    docs = read_table(spark, data_dir, "movie_docs")
    return docs.select("_id", first_element("cast").alias("lead_actor"))


FIRST_ELEMENT_SQL = """
SELECT _id, "cast"[1] AS lead_actor FROM movie_docs
"""


def field_exists_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents carrying a numLoc value."""
    docs = read_table(spark, data_dir, "movie_docs").select("_id", "numLoc")
    return field_exists(docs, "numLoc")


FIELD_EXISTS_SQL = """
SELECT _id, numLoc FROM movie_docs WHERE numLoc IS NOT NULL
"""


def load_snapshot(docs: DataFrame, table: str, rejects: str | None = None) -> DataFrame:
    """Replace every row of the warehouse movies table with the mapped collection.

    The table is created when missing, partitioned by the load that wrote each
    row (``snapshot`` here, one partition per replicated micro-batch), and the
    snapshot replaces all partitions. Documents whose ``_id`` is not 24 hex
    digits are set aside whole in table ``rejects`` with their reason, also
    replacing its rows. Returns the rows.
    """
    spark = docs.sparkSession
    ensure_partitioned_table(spark, table, schemas.MOVIES, LOAD_ID)
    overwrite_table(accepted(documents_to_rows(docs)).withColumn(LOAD_ID, F.lit(SNAPSHOT_LOAD)), table)
    if rejects:
        overwrite_table(rejected(docs.withColumn("reason", key_failure())), rejects)
    return movies_rows(spark, table)


def snapshot_load(spark: SparkSession, data_dir: str, warehouse: Workspace | None = None) -> DataFrame:
    """Full reload of the warehouse movies table from the document collection."""
    ws = warehouse or Workspace.create(spark, "snapshot_load")
    docs = scan_documents(spark, table_path(data_dir, "movie_docs"))
    return load_snapshot(docs, ws.table("movies"), ws.table("rejected_docs"))


SNAPSHOT_LOAD_SQL = """
SELECT _id AS movie_id, title, "cast"[1] AS lead_actor, CAST(year AS BIGINT) AS year, plot
FROM movie_docs WHERE regexp_full_match(_id, '[0-9a-fA-F]{24}')
"""


def to_json_message_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movies row serialized as a JSON message that keeps NULL fields."""
    rows = snapshot_movies(spark, data_dir)
    return rows.select("movie_id", to_json_message("movie_id", "title", "lead_actor", "year",
                                                   "plot").alias("value"))


TO_JSON_MESSAGE_SQL = """
SELECT _id AS movie_id,
       to_json({'movie_id': _id, 'title': title, 'lead_actor': "cast"[1], 'year': CAST(year AS BIGINT),
                'plot': plot}) AS value
FROM movie_docs WHERE regexp_full_match(_id, '[0-9a-fA-F]{24}')
"""


def unwind_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per combination of a document's cast, directors, genres, languages and countries."""
    docs = read_table(spark, data_dir, "movie_docs").select(
        "_id", "cast", "directors", "genres", "languages", "countries")
    return unwind(docs)


UNWIND_SQL = """
SELECT _id, c AS "cast", d AS director, g AS genre, l AS language, n AS country
FROM movie_docs, unnest("cast") t1(c), unnest(directors) t2(d), unnest(genres) t3(g),
     unnest(languages) t4(l), unnest(countries) t5(n)
"""


def project_paths_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's nested rating, award and review fields lifted into flat columns."""
    return project_paths(read_table(spark, data_dir, "movie_docs"))


PROJECT_PATHS_SQL = """
SELECT _id, title, rated, year, runtime, imdb.rating AS imdb_rating, imdb.votes AS imdb_votes,
       awards.wins AS awards_wins, awards.nominations AS awards_nominations,
       tomatoes.fresh AS tomatoes_fresh, tomatoes.rotten AS tomatoes_rotten,
       tomatoes.viewer.rating AS tomatoes_viewer_rating,
       tomatoes.viewer.numReviews AS tomatoes_viewer_numReviews,
       tomatoes.viewer.meter AS tomatoes_viewer_meter,
       tomatoes.critic.rating AS tomatoes_critic_rating,
       tomatoes.critic.numReviews AS tomatoes_critic_numReviews,
       tomatoes.critic.meter AS tomatoes_critic_meter
FROM movie_docs
"""

FLAT_VIEW = "movies_flat"


def flat_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_documents(read_table(spark, data_dir, "movie_docs"))


def flatten_movies(spark: SparkSession, data_dir: str, view: str = FLAT_VIEW) -> DataFrame:
    """The flat 21-column training extract, stored as a replaceable view."""
    return replace_view(flat_extract(spark, data_dir), view)


FLATTEN_MOVIES_SQL = """
SELECT title, c AS "cast", d AS director, g AS genre, l AS language, n AS country, rated, year,
       runtime, imdb.rating AS imdb_rating, imdb.votes AS imdb_votes, awards.wins AS awards_wins,
       awards.nominations AS awards_nominations, tomatoes.fresh AS tomatoes_fresh,
       tomatoes.rotten AS tomatoes_rotten, tomatoes.viewer.rating AS tomatoes_viewer_rating,
       tomatoes.viewer.numReviews AS tomatoes_viewer_numReviews,
       tomatoes.viewer.meter AS tomatoes_viewer_meter,
       tomatoes.critic.rating AS tomatoes_critic_rating,
       tomatoes.critic.numReviews AS tomatoes_critic_numReviews,
       tomatoes.critic.meter AS tomatoes_critic_meter
FROM movie_docs, unnest("cast") t1(c), unnest(directors) t2(d), unnest(genres) t3(g),
     unnest(languages) t4(l), unnest(countries) t5(n)
"""


def export_extract(flat: DataFrame, path: str) -> None:
    """Write the extract as CSV with a header, the 21 fields in their fixed order."""
    export_csv(flat, FLAT_COLUMNS, path)


def export_movies_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the flat extract as CSV and return the files read back with the declared schema."""
    ws = Workspace.create(spark, "export_movies_full")
    path = ws.path("exports", "movies_full")
    export_extract(flatten_movies(spark, data_dir), path)
    return import_csv(spark, path, schemas.MOVIES_FULL)


def import_extract(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Load an exported extract into ``table`` (created or replaced) with the declared schema."""
    overwrite_table(import_csv(spark, path, schemas.MOVIES_FULL), table, schemas.MOVIES_FULL)
    return spark.table(table)


def import_movies_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the extract, then load the CSV into the warehouse table movies_full."""
    ws = Workspace.create(spark, "import_movies_full")
    path = ws.path("exports", "movies_full")
    export_extract(flatten_movies(spark, data_dir), path)
    return import_extract(spark, path, ws.table("movies_full"))
