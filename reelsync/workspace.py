"""A run's private corner of the shared work folder: a catalog database, topics and checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from reelsync.session import new_run_dir


class Workspace:
    """Folders and a catalog database that belong to one run of a job.

    ``root`` lies under ``spark.checkpoint.dir``; tables of ``database`` are
    stored in ``root/warehouse``. Names from :meth:`create` are unique to the run,
    so concurrent or repeated runs never see each other's tables or checkpoints;
    :meth:`open` names a workspace that later runs go on with.
    """

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root
        self.database = database

    @classmethod
    def create(cls, spark: SparkSession, label: str) -> "Workspace":
        return cls.open(spark, new_run_dir(spark, label), f"reelsync_{label}_{uuid.uuid4().hex[:10]}")

    @classmethod
    def open(cls, spark: SparkSession, root: str, database: str) -> "Workspace":
        """A lasting workspace: the same shared folder and database again in every run."""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/warehouse'")
        return cls(spark, root, database)

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def checkpoint(self, name: str) -> str:
        return self.path("checkpoints", name)

    def topic(self, name: str) -> str:
        return self.path("topics", name)
