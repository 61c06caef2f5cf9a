"""Jobs about the people behind the films: who keeps working together, and who is central."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsync.operators import people
from reelsync.sources import read_table


def frequent_companions(spark: SparkSession, data_dir: str, one_in: int = 100_000) -> DataFrame:
    """Groups of people who share at least two documents, and at least one in ``one_in`` of all documents."""
    docs = read_table(spark, data_dir, "movie_docs")
    return people.frequent_groups(people.people_of(docs), max(2, -(-docs.count() // one_in)))


def people_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """How central each actor and director is in the network of people who work on the same films."""
    return people.centrality(people.people_of(read_table(spark, data_dir, "movie_docs")))
