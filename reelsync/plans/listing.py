"""The location listing against the collection: which document a listed film is, and how counts drift."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsync.operators.changes import utc_day
from reelsync.operators.relational import count_by_key
from reelsync.operators.similar import nearest_texts
from reelsync.plans.insights import location_counts, title_normalizer, unmatched_location_titles
from reelsync.plans.messages import PARSED_UPDATES_CTE, accepted_updates
from reelsync.sinks import overwrite_table
from reelsync.sources import read_table
from reelsync.workspace import Workspace

# What listed film and document have in common besides the normalized title, best first.
MATCHES = [("director", "year", "exact"), ("director", "year"), ("director", "exact"), ("director",),
           ("year", "exact"), ("year",), ("exact",), ()]
KEYS = {"director": "''", "year": "0", "exact": "''"}


def _match_keys(rows: DataFrame, *kept: str) -> DataFrame:
    """One row per way of matching for which no needed value is null; values that do not count are blank."""
    ways = []
    for level, needed in enumerate(MATCHES):
        fields = ", ".join(f"{key if key in needed else blank} as {key}" for key, blank in KEYS.items())
        known = " and ".join(["true", *(f"{key} is not null" for key in needed)])
        ways.append(f"case when {known} then struct({level} as level, {fields}) end")
    return rows.select(*kept, "norm", F.explode(F.expr(f"array({', '.join(ways)})")).alias("k")).where(
        "k is not null").select(*kept, "norm", "k.*")


def match_films(listed: DataFrame, docs: DataFrame) -> DataFrame:
    """The best document for each listed film (title, release_year, director, rows).

    Documents are reduced to the smallest ``_id`` per key for each way of
    matching, and films look their keys up: no pairs of films and documents
    that merely share a title are ever formed.
    """
    normalized = title_normalizer()
    titled = docs.where("title is not null").select(
        "_id", F.col("title").alias("exact"), "year", F.posexplode_outer("directors").alias("at", "name"))
    keyed = _match_keys(titled.select("_id", "at", "exact", "year", normalized("exact").alias("norm"),
                                      normalized("name").alias("director")), "_id", "at")
    columns = ["norm", "level", *KEYS]
    best = keyed.groupBy(*columns).agg(F.min("_id").alias("best_id"), F.count_if(F.expr("coalesce(at, 0) = 0")).alias("n"))
    films = listed.select(F.struct(*listed.columns).alias("film"), F.col("title").alias("exact"),
                          F.col("release_year").alias("year"), normalized("title").alias("norm"),
                          normalized("director").alias("director"))
    found = _match_keys(films, "film").join(best.hint("rebalance"), columns, "left")
    return (found.groupBy("film").agg(
        F.min(F.when(F.col("best_id").isNotNull(), F.struct("level", "best_id"))).alias("match"),
        F.coalesce(F.max(F.when(F.col("level") == len(MATCHES) - 1, F.col("n"))), F.lit(0)).alias("candidates"))
        .select("film.*", "candidates", F.col("match.best_id").alias("movie_id")))


def match_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed film with the one document it is about, despite untidy titles and remakes."""
    listed = (read_table(spark, data_dir, "film_locations").groupBy("title", "release_year", "director")
              .agg(F.count(F.lit(1)).alias("rows")))
    return match_films(listed, read_table(spark, data_dir, "movie_docs").select("_id", "title", "year", "directors"))


MATCH_LOCATIONS_SQL = r"""
WITH l AS (SELECT title, release_year, director, count(*) AS rows FROM film_locations GROUP BY ALL),
ln AS (SELECT *, lower(nfc_normalize(trim(regexp_replace(title, '\s+', ' ', 'g')))) AS norm,
              lower(nfc_normalize(trim(regexp_replace(director, '\s+', ' ', 'g')))) AS dir FROM l),
d AS (SELECT _id, title, year, lower(nfc_normalize(trim(regexp_replace(title, '\s+', ' ', 'g')))) AS norm,
             list_transform(directors, lambda x: lower(nfc_normalize(trim(regexp_replace(x, '\s+', ' ', 'g'))))) AS dirs
      FROM movie_docs)
SELECT l.title, l.release_year, l.director, any_value(l.rows) AS rows, count(d._id) AS candidates,
       arg_min(d._id, (NOT coalesce(list_contains(d.dirs, l.dir), false), NOT coalesce(l.release_year = d.year, false),
                       l.title <> d.title, d._id)) AS movie_id
FROM ln l LEFT JOIN d ON l.norm = d.norm GROUP BY l.title, l.release_year, l.director
"""


def drift(writes: DataFrame, edits: DataFrame, counts: DataFrame) -> DataFrame:
    """The listed count at each write-back (title, publish_time, documents, stored) and at the title's next one.

    Counts are running sums of the edits, taken per title and day and then
    over the days, so a title with very many edits is spread over many tasks.
    """
    moved = edits.select("title", F.col("edited_at").alias("at"),
                         F.expr("case action when 'add' then 1 when 'remove' then -1 else 0 end").alias("step"),
                         F.lit(None).cast("struct<documents:bigint,stored:double>").alias("write"))
    written = writes.select("title", F.col("publish_time").alias("at"), F.lit(0).alias("step"),
                            F.struct("documents", "stored").alias("write"))
    steps = moved.union(written).withColumn("day", F.expr("unix_micros(at) div 86400000000"))
    days = Window.partitionBy("title").orderBy("day")
    earlier = days.rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("title", "day").orderBy("at")
    sums = (steps.groupBy("title", "day").agg(F.sum("step").alias("n"))
            .select("title", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                    F.sum("n").over(Window.partitionBy("title")).alias("all_steps"))
            .join(counts, "title", "left").withColumn("listed_first", F.coalesce("numLoc", F.lit(0))).drop("numLoc"))
    # equal times belong together: the frame of an ordered window ends with the last of them
    listed = (steps.withColumn("so_far", F.sum("step").over(within)).where("write is not null")
              .join(sums, ["title", "day"])
              .select("title", "day", "at", "write.*", (F.col("listed_first") + F.col("before") + F.col("so_far")).alias("listed"),
                      (F.col("listed_first") + F.col("all_steps")).alias("listed_last")))
    following = (listed.groupBy("title", "day").agg(F.min(F.struct("at", "listed")).alias("first"))
                 .select("title", "day", F.lead("first.listed").over(days).alias("next_day")))
    listed_end = F.coalesce(F.lead("listed").over(within), "next_day", "listed_last")
    return (listed.join(following, ["title", "day"]).withColumn("listed_end", listed_end)
            .select("title", F.col("at").alias("publish_time"), "documents", "stored", "listed", "listed_end",
                    (F.col("stored") - F.col("listed")).alias("drift"), (F.col("stored") - F.col("listed_end")).alias("drift_end")))


def numloc_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the count stored on documents is from the listing's, at each write-back and until the next."""
    documents = count_by_key(read_table(spark, data_dir, "movie_docs").select("title"), "title", "documents")
    writes = (accepted_updates(spark, data_dir).groupBy("title", "publish_time").agg(F.max("numLoc").alias("stored"))
              .join(documents.hint("rebalance"), "title"))
    return drift(writes, read_table(spark, data_dir, "listing_edits"),
                 location_counts(read_table(spark, data_dir, "film_locations")))


NUMLOC_DRIFT_SQL = f"""
WITH {PARSED_UPDATES_CTE.strip()},
w AS (SELECT t AS title, publish_time, max(n) AS stored FROM u WHERE reason IS NULL GROUP BY ALL),
d AS (SELECT title, count(*) AS documents FROM movie_docs GROUP BY title),
x AS (SELECT w.*, d.documents, lead(publish_time) OVER (PARTITION BY title ORDER BY publish_time) AS until
      FROM w JOIN d USING (title)),
base AS (SELECT title, count(*) AS n FROM film_locations GROUP BY title),
e AS (SELECT title, edited_at, CASE action WHEN 'add' THEN 1 ELSE -1 END AS step FROM listing_edits),
r AS (SELECT x.title, x.publish_time, any_value(x.documents) AS documents, any_value(x.stored) AS stored,
             coalesce(any_value(base.n), 0) + coalesce(sum(step) FILTER (WHERE edited_at <= publish_time), 0) AS listed,
             coalesce(any_value(base.n), 0) + coalesce(sum(step) FILTER (WHERE until IS NULL OR edited_at <= until), 0) AS listed_end
      FROM x LEFT JOIN base USING (title) LEFT JOIN e USING (title) GROUP BY x.title, x.publish_time)
SELECT title, publish_time, documents, stored, CAST(listed AS BIGINT) AS listed, CAST(listed_end AS BIGINT) AS listed_end,
       stored - listed AS drift, stored - listed_end AS drift_end FROM r
"""


def nearest_titles(spark: SparkSession, data_dir: str, edits: int = 2) -> DataFrame:
    """For each listing title that no document has, the document title it most likely means.

    Titles are compared normalized; a title more than ``edits`` edits away from
    every document title stays without a match.
    """
    normalized = title_normalizer()
    listed = unmatched_location_titles(spark, data_dir).select("title", "rows", normalized("title").alias("text"))
    docs = (read_table(spark, data_dir, "movie_docs").select("title").where("title is not null").distinct()
            .select("title", normalized("title").alias("text")).groupBy("text").agg(F.min("title").alias("name")))
    nearest = nearest_texts(listed.select("text").distinct(), docs, edits)
    return listed.join(nearest, "text", "left").select("title", "rows", F.col("nearest").alias("nearest_title"), "edits")


def store_place_sketches(edits: DataFrame, table: str, precision: int = 12) -> None:
    """Per title and UTC day: the rows added to the listing, and a sketch of their distinct places.

    Sketches of several days merge into that of the whole span, so the edits need
    not be read again. A precision of 12 means a relative standard error of 1.6%.
    """
    daily = edits.where("action = 'add'").groupBy("title", utc_day(F.col("edited_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("adds"), F.hll_sketch_agg("locations", precision).alias("places"))
    overwrite_table(daily, table)


def merged_places(days: DataFrame, *keys: str) -> DataFrame:
    """Rows and approximate distinct places added per key, over the stored days given."""
    return days.groupBy(*keys).agg(
        F.sum("adds").alias("adds"), F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("places")), F.lit(0)).alias("places"))


def places_between(sketches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rows and approximate distinct places added per title from ``first`` to ``last``, both included."""
    return merged_places(sketches.where(F.col("day").between(first, last)), "title")


def places_by_period(spark: SparkSession, data_dir: str, warehouse: Workspace | None = None) -> DataFrame:
    """Places newly listed per title for every day, week (from Monday) and month, from the stored daily sketches."""
    table = (warehouse or Workspace.create(spark, "places_by_period")).table("place_sketches")
    store_place_sketches(read_table(spark, data_dir, "listing_edits"), table)
    periods = F.expr("""explode(array(struct('day' as period, day as start),
        struct('week' as period, trunc(day, 'WEEK') as start), struct('month' as period, trunc(day, 'MONTH') as start)))""")
    return merged_places(spark.table(table).select("*", periods.alias("p")).select("*", "p.*"), "title", "period", "start")
