"""Declared schemas of the collection, the feeds, the topics and the warehouse tables.

Nothing is inferred at read time: every job reads with one of these.
"""

from pyspark.sql import types as T

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
_TS = T.TimestampType()


def _f(name, dtype):
    return T.StructField(name, dtype, True)


REVIEW = T.StructType([_f("rating", _D), _f("numReviews", _I), _f("meter", _I)])

# The document collection: one row per stored movie document.
MOVIE_DOCS = T.StructType([
    _f("_id", _S), _f("title", _S), _f("year", _I), _f("plot", _S), _f("rated", _S),
    _f("runtime", _I),
    _f("cast", T.ArrayType(_S)), _f("directors", T.ArrayType(_S)), _f("genres", T.ArrayType(_S)),
    _f("languages", T.ArrayType(_S)), _f("countries", T.ArrayType(_S)),
    _f("imdb", T.StructType([_f("rating", _D), _f("votes", _I)])),
    _f("awards", T.StructType([_f("wins", _I), _f("nominations", _I)])),
    _f("tomatoes", T.StructType([_f("fresh", _I), _f("rotten", _I),
                                 _f("viewer", REVIEW), _f("critic", REVIEW)])),
    _f("numLoc", _D),
])

# Public film-locations listing: one row per film and place.
FILM_LOCATIONS = T.StructType([
    _f("title", _S), _f("release_year", _I), _f("locations", _S), _f("fun_facts", _S),
    _f("production_company", _S), _f("distributor", _S), _f("director", _S), _f("writer", _S),
    _f("actor_1", _S), _f("actor_2", _S), _f("actor_3", _S),
])

# Change-feed envelope: one row per delivered change event.
MOVIE_CHANGES = T.StructType([
    _f("seq", _L), _f("ts", _TS), _f("op", _S), _f("doc_key", _S), _f("full_document", _S),
    _f("update_description", _S), _f("ingested_at", _TS),
])

# Write-back topic: one row per delivered message.
INSIGHT_MESSAGES = T.StructType([_f("message_id", _S), _f("publish_time", _TS), _f("value", _S)])

# Rows to score with the rating model.
RATING_REQUESTS = T.StructType([
    _f("request_id", _L), _f("cast", _S), _f("director", _S), _f("location", _S),
    _f("requested_at", _TS),
])

# Edits of the film-locations listing: one row per listed row added or removed.
LISTING_EDITS = T.StructType([
    _f("edit_id", _L), _f("edited_at", _TS), _f("action", _S), _f("title", _S), _f("locations", _S),
])

# Warehouse table of movies.
MOVIES = T.StructType([
    _f("movie_id", _S), _f("title", _S), _f("lead_actor", _S), _f("year", _L), _f("plot", _S),
])

# Warehouse table of location insights, and the shape of a write-back message.
MOVIE_INSIGHTS = T.StructType([_f("movie_id", _S), _f("title", _S), _f("numLoc", _L), _f("plot", _S)])

# A topic as stored by the library: one message text per row.
TOPIC = T.StructType([_f("value", _S)])

# The flat 21-column training extract, in its fixed export order.
MOVIES_FULL = T.StructType([
    _f("title", _S), _f("cast", _S), _f("director", _S), _f("genre", _S), _f("language", _S),
    _f("country", _S), _f("rated", _S), _f("year", _I), _f("runtime", _I),
    _f("imdb_rating", _D), _f("imdb_votes", _I), _f("awards_wins", _I),
    _f("awards_nominations", _I), _f("tomatoes_fresh", _I), _f("tomatoes_rotten", _I),
    _f("tomatoes_viewer_rating", _D), _f("tomatoes_viewer_numReviews", _I),
    _f("tomatoes_viewer_meter", _I), _f("tomatoes_critic_rating", _D),
    _f("tomatoes_critic_numReviews", _I), _f("tomatoes_critic_meter", _I),
])

TABLE_SCHEMAS = {
    "movie_docs": MOVIE_DOCS,
    "film_locations": FILM_LOCATIONS,
    "movie_changes": MOVIE_CHANGES,
    "insight_messages": INSIGHT_MESSAGES,
    "rating_requests": RATING_REQUESTS,
    "listing_edits": LISTING_EDITS,
}
