"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.llm import (clustering, fingerprints, mixing, packing, pages, personal_data, quality, secrets,
                          simhash, tokens, warc)
from reelsync.llm.frames import stored
from reelsync.session import table_path

RANKS_FILE = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def ranks_file(folder: str | None = None) -> str:
    """The token ranks in a folder of vocabularies, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    texts = pages.extract_main_text(table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and digest of the known shapes, and all spans."""
    return secrets.scan_documents(table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the plain forms, and all spans."""
    return personal_data.scan_documents(table(spark, data_dir, "documents"))


def edited_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike each document is to an edited version of itself and to the next document."""
    compared = fingerprints.compare_edited(table(spark, data_dir, "documents"))
    return compared.withColumn("edited_sha256", F.sha2("edited", 256)).drop("edited")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, and digests of its ids and of the text they decode to."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = tokens.encode_documents(documents, ranks_file(), decoded=True)
    return encoded.select("doc_id", F.expr("cast(length(ids) div 4 as bigint)").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records and read every record back through the index."""
    return warc.read_records(warc.write_archives(table(spark, data_dir, "pages"))).drop("payload", "url")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality measures of every document and whether the rules keep it."""
    verdicts = quality.judge(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return verdicts.drop("lang")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources at weights 1, 2, 3 in turn takes."""
    mixed = mixing.mix(table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences; one row per piece with a checksum of its ids."""
    pieces = packing.cut_documents(table(spark, data_dir, "documents"), ranks_file())
    return packing.store_sequences(pieces).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("bigint").alias("offset"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, its squared distance to the centroid, and the sums of these distances."""
    assigned, centroids = clustering.cluster_vectors(table(spark, data_dir, "embeddings"))
    assigned = stored(assigned, "clusters")
    inertia = {row.cluster: int(row.inertia) for row in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest() for centroid in centroids]
    clusters = spark.createDataFrame(
        [(number, own, sum(inertia.values()), digests[number]) for number, own in inertia.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
