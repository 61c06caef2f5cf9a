"""Turn raw documents into token ids for training, stage by stage.

Run it on a session with ``run(spark, data_dir)``. Every stage reads what its
predecessor wrote to the shared work folder, so a restart or a lost executor
never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsync.llm import mixing, quality, secrets, simhash, tokens
from reelsync.llm.frames import stored
from reelsync.llm.queries import ranks_file, table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality.keep_good(docs, table(spark, data_dir, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every near-duplicate group."""
    return simhash.keep_first(docs, shingle=4, max_distance=4)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask passwords, tokens and keys in the texts."""
    return secrets.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or sample documents so that the sources meet their target weights."""
    return mixing.apply_mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace texts by token ids."""
    return tokens.encode_documents(docs, ranks_file())


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the encoded corpus."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
