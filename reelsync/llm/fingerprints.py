"""Document fingerprints by consistent weighted sampling.

Every word of a text, weighted by how often it occurs, draws one sample per
fingerprint position from gamma and uniform variates that depend on the word
and the position alone; the smallest sample wins (Ioffe's scheme). Two texts
agree in a position with a probability equal to their generalised Jaccard
similarity: shared word weight over joint word weight.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsync.llm.frames import ddl, in_slices

POSITIONS = 64
TABLE_BITS = 12


class Sampler:
    """Fingerprints of texts; equal settings give equal fingerprints everywhere.

    A word picks its variates by three parts of its hash from three tables, so
    memory is fixed and no variate is drawn twice.
    """

    def __init__(self, positions: int = POSITIONS, seed: int = 1):
        uniform = np.random.Generator(np.random.PCG64(seed)).random((5, 1 << TABLE_BITS, positions))
        uniform = 1 - uniform  # in (0, 1]
        self.rate = (-np.log(uniform[0] * uniform[1])).astype(np.float32)
        self.scale = np.log(-np.log(uniform[2] * uniform[3])).astype(np.float32)
        self.offset = uniform[4].astype(np.float32)
        self.positions = positions

    def fingerprint(self, text: str) -> np.ndarray:
        """One 16-bit value per position; all zero for a text without words."""
        counts = Counter(text.encode("utf-8", "surrogatepass").split())
        if not counts:
            return np.zeros(self.positions, np.uint16)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, counts), np.uint64, len(counts))
        weights = np.fromiter(counts.values(), np.float32, len(counts))
        mask = np.uint64((1 << TABLE_BITS) - 1)
        rows = [(hashes >> np.uint64(shift) & mask).astype(np.intp) for shift in (0, 20, 40)]
        smallest = None
        for part in (weights == 1, weights > 1):
            if not part.any():
                continue
            rate, offset, scale = (table[row[part]] for table, row in
                                   zip((self.rate, self.offset, self.scale), rows))
            steps = 1 - offset
            if weights[part][0] > 1:  # a single occurrence has logarithm 0 and step 0
                steps += np.floor(np.log(weights[part])[:, None] / rate + offset)
            sample = (scale - rate * steps).min(axis=0)
            smallest = sample if smallest is None else np.minimum(smallest, sample)
        bits = smallest.view(np.uint32) * np.uint32(0x9E3779B1)
        return (bits >> np.uint32(16)).astype(np.uint16) | np.uint16(1)


def written(fingerprint: np.ndarray) -> str:
    return fingerprint.astype(">u2").tobytes().hex()


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    return float(np.mean(one == other))


def with_successors(documents: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal documents into ranges of doc_id, one per partition and in order.

    The first document of each range is delivered to the range before it too,
    marked ``beyond``, and that of the first range to the last one: so each
    partition can see every document beside its successor. Only the bounds of
    the ranges reach the driver, two numbers a partition. Documents without an
    id come last; repeated ids stand in order of their texts' hashes.
    """
    spark = documents.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select("doc_id", "text")
    bounds = rows.select("doc_id").approxQuantile("doc_id", [k / partitions for k in range(1, partitions)], 0.1 / partitions)
    splits = [-math.inf, *sorted(set(bounds)), math.inf]
    if len(splits) == 2:
        splits.insert(1, 0.0)
    place = Bucketizer(splits=splits, inputCol="doc_id", outputCol="place", handleInvalid="keep")
    rows = place.transform(rows).withColumn("place", F.col("place").cast("int"))
    ranges = [tuple(row) for row in rows.groupBy("place").agg(F.min("doc_id")).orderBy("place").collect()]
    firsts = spark.createDataFrame(
        [(first, ranges[at - 1][0]) for at, (_, first) in enumerate(ranges)], "first_id bigint, before int")
    places = F.when(F.col("before").isNull(), F.array(F.struct("place", F.lit(False).alias("beyond")))).otherwise(
        F.array(F.struct("place", F.lit(False).alias("beyond")),
                F.struct(F.col("before").alias("place"), F.lit(True).alias("beyond"))))
    dealt = (rows.join(F.broadcast(firsts), F.expr("doc_id <=> first_id"), "left")
             .select("doc_id", "text", F.inline(places)))
    return (dealt.repartitionById(len(splits), F.col("place"))
            .sortWithinPartitions("beyond", F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
            .select("doc_id", "text", "beyond"))


FINGERPRINTED = {"doc_id": "bigint", "n_chars": "bigint", "fingerprint": "string", "near_next": "double",
                 "edited": "string", "edited_fingerprint": "string", "near_edited": "double"}


def compare_edited(documents: DataFrame, positions: int = POSITIONS) -> DataFrame:
    """Fingerprints of every text and of an edited version, and their likeness.

    The edited text has its last quarter replaced by the beginning of the next
    document, the first one following the last. Null texts count as empty; two
    empty texts are alike. Columns other than doc_id and text are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(positions)

        def rows():
            before = None
            for batch in batches:
                for doc_id, text, beyond in zip(*(column.to_pylist() for column in batch.columns)):
                    text = text or ""
                    drawn = sampler.fingerprint(text)
                    if before:
                        own_id, own, own_print = before
                        quarter = len(own) // 4
                        edited = own[:len(own) - quarter] + text[:quarter]
                        edited_print = sampler.fingerprint(edited)
                        yield (own_id, len(own), written(own_print), likeness(own_print, drawn),
                               edited, written(edited_print), likeness(own_print, edited_print))
                    if beyond:
                        before = None
                        break
                    before = doc_id, text, drawn

        yield from in_slices(rows(), FINGERPRINTED, 1000)

    return with_successors(documents).mapInArrow(run, ddl(FINGERPRINTED))
