"""Texts within a few edits of each other, found without comparing all pairs.

Of a text cut into two parts more than there are edits, at least two parts
survive every way of making the edits, moved by no more than their number. So
the texts to search are filed under each two of their parts, and a text looks up
the stretches of its own that two such parts could be. Two parts say much more
than one where many texts share a word or two.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _key(edits: int, moved: str = "0", then_moved: str = "0") -> str:
    """The hash of parts ``one`` and ``two`` of a text of ``length``, read from ``text`` where they have moved to."""
    parts = edits + 2
    stretch = "substring(text, cast({0} * length div {1} + 1 + {2} as int), cast(({0} + 1) * length div {1} - {0} * length div {1} as int))"
    return f"xxhash64(length, one, two, {stretch.format('one', parts, moved)}, {stretch.format('two', parts, then_moved)})"


def _filed(texts: DataFrame, edits: int) -> DataFrame:
    """The key of each two parts of each text."""
    pairs = ", ".join(f"struct({one} as one, {two} as two)" for one, two in combinations(range(edits + 2), 2))
    return (texts.withColumn("length", F.char_length("text")).select("*", F.expr(f"inline(array({pairs}))"))
            .withColumn("key", F.expr(_key(edits))).drop("length", "one", "two"))


def _looked_up(texts: DataFrame, edits: int) -> DataFrame:
    """The keys under which texts within the edits can be filed."""
    moves = range(-edits, edits + 1)
    # every move and every difference in length takes edits of its own
    ways = [way for way in product(moves, repeat=3) if abs(way[0]) + abs(way[1] - way[0]) + abs(way[2] - way[1]) <= edits]
    rows = ", ".join(f"struct({one} as one, {two} as two, {moved} as moved, {then} as then_moved, {longer} as longer)"
                     for one, two in combinations(range(edits + 2), 2) for moved, then, longer in ways)
    return (texts.select("text", F.expr(f"inline(array({rows}))")).withColumn("length", F.char_length("text") - F.col("longer"))
            .where("length >= 0").select("text", F.expr(_key(edits, "moved", "then_moved")).alias("key")))


def nearest_texts(texts: DataFrame, others: DataFrame, edits: int = 2) -> DataFrame:
    """For each text the other text with the fewest edits: columns text, nearest and edits.

    Both inputs have a distinct column ``text``, ``others`` also ``name``, which is
    returned as ``nearest`` and decides between equals. An edit inserts, deletes
    or replaces one Unicode code point. Texts without a match in reach have no row.
    """
    # a small file says little about so many keys: they never fit in one place, so neither side is broadcast
    found = _looked_up(texts, edits).alias("one").join(_filed(others, edits).hint("merge").alias("other"), "key")
    distance = F.levenshtein("one.text", "other.text", edits).alias("edits")
    return (found.select("one.text", distance, F.col("other.name").alias("nearest")).where("edits >= 0")
            .groupBy("text").agg(F.min(F.struct("edits", "nearest")).alias("best"))
            .select("text", "best.nearest", "best.edits"))
