"""Session helpers and the shared work folder used for tables, topics and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "reelsync",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    AQE re-plans joins and coalesces shuffle partitions at run time and splits
    skewed join partitions; the session clock is UTC so that hour and day
    buckets mean UTC hours and days; a JSON object may repeat a key; checkpoint files that are no longer
    referenced are removed, since keyed streams checkpoint every micro-batch.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, topics and warehouse files.

    It is read from ``spark.checkpoint.dir``, which on a cluster must name a
    folder every executor can reach. Only a local session with the setting
    unset gets a fresh private folder, which is then recorded in the session
    so that later jobs of the same session share it.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        root = root.rstrip("/")
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
        return root
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; set it to a shared folder (for example on HDFS or "
            "an object store) before running jobs that keep state")
    root = tempfile.mkdtemp(prefix="reelsync-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder under the work root that no other run uses."""
    path = f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any storage that Spark can reach."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
