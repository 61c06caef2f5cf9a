"""Near-duplicate documents by SimHash fingerprints at a small bit distance.

Fingerprints are embedded as bit counts of two-bit segments. The Manhattan
distance of two such vectors never exceeds the bit distance, so only vectors
that lie close together need an exact look. If the whole vectors are within the
distance, one of their parts is within two; two parts within two have a common
grid point at most one step from either. Each fingerprint is therefore entered
at the grid points within one step of each of its parts, and fingerprints that
meet at a point are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsync.llm.components import connected_components
from reelsync.llm.frames import batch_of, map_values, stored

SEGMENTS = 32
LOW_BITS = np.uint64(0x5555555555555555)
SLICE = 1 << 16


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """A 64-bit SimHash of word shingles, as a signed integer; 0 for a text without words.

    Words are split at ASCII white space and A-Z are lower-cased. A bit is set
    if it is set in over half of the shingles' XXH64 hashes, repeats included.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths).tolist(), ends[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for at in range(0, len(ends), SLICE):
        hashes = [digest(joined[start:end], seed) for start, end in zip(starts[at:at + SLICE], ends[at:at + SLICE])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(ends), bitorder="little").view("<i8")[0])


def grid_points(prints: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of arrays (grid point, fingerprint) with every point at most one step from a part."""
    counts = (prints & LOW_BITS) + (prints >> np.uint64(1) & LOW_BITS)
    parts = max(2, -(-(max_distance + 1) // 3))
    bounds = [round(SEGMENTS * part / parts) for part in range(parts + 1)]
    for part, (first, last) in enumerate(zip(bounds, bounds[1:])):
        own = counts >> np.uint64(2 * first) & np.uint64((1 << 2 * (last - first)) - 1)
        own |= np.uint64(part << 40)
        yield own, prints
        for segment in range(last - first):
            shift = np.uint64(2 * segment)
            value = own >> shift & np.uint64(3)
            step = np.uint64(1) << shift
            yield own[value > 0] - step, prints[value > 0]
            yield own[value < 2] + step, prints[value < 2]


def spanning_links(prints: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links within the distance that connect whatever is connected, at most one per fingerprint."""
    if len(prints) <= 256:
        near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= max_distance
        if near.sum() == len(prints):
            return []
    links, rest = [], prints
    while len(rest) > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            one = frontier.pop()
            near = np.bitwise_count(rest ^ one) <= max_distance
            if near.any():
                found = rest[near]
                links += [(one, other) for other in found]
                frontier += list(found)
                rest = rest[~near]
    return links


def link_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (one, other) that connect all distinct fingerprints within the bit distance.

    ``prints`` has one bigint column without repeats. Of the links inside one
    grid point only a spanning set is returned, so dense groups stay small.
    """

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for point, drawn in grid_points(batch.column(0).to_numpy().view(np.uint64), max_distance):
                yield pa.RecordBatch.from_arrays([pa.array(point.view(np.int64)), pa.array(drawn.view(np.int64))],
                                                 names=["point", "print"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in _with_end(batches):
            if batch is not None:
                points = np.concatenate([points, batch.column(0).to_numpy()])
                prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
            if not len(points):
                continue
            starts = np.flatnonzero(np.concatenate([[True], points[1:] != points[:-1]]))
            whole = len(starts) if batch is None else len(starts) - 1  # the last point may go on in the next batch
            ends = np.append(starts[1:], len(points))
            links = []
            for start, end in zip(starts[:whole], ends[:whole]):
                if end - start > 1:
                    links += spanning_links(prints[start:end], max_distance)
            if links:
                pairs = np.array(links, np.uint64).view(np.int64)
                yield batch_of(list(zip(pairs[:, 0].tolist(), pairs[:, 1].tolist())), {"one": "bigint", "other": "bigint"})
            keep = starts[whole] if whole < len(starts) else len(points)
            points, prints = points[keep:], prints[keep:]

    return (prints.mapInArrow(enter, "point bigint, print bigint")
            .repartition("point").sortWithinPartitions("point")
            .mapInArrow(meet, "one bigint, other bigint"))


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def first_of_components(prints: DataFrame, first: Column, max_distance: int) -> tuple[DataFrame, DataFrame]:
    """Columns (print, component) of all fingerprints, and (component, first) with the smallest value of ``first``."""
    groups = stored(prints.groupBy("print").agg(F.min(first).alias("first")), "groups")
    linked = connected_components(link_fingerprints(groups.select("print"), max_distance))
    members = groups.join(linked.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print"))
    return members.select("print", "component"), members.groupBy("component").agg(F.min("first").alias("first"))


def near_duplicates(documents: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """One row per document: doc_id, print (signed 64-bit fingerprint) and component_id.

    Documents are linked if their fingerprints differ in at most
    ``max_distance`` bits; component_id is the smallest doc_id reachable over
    links. Null, empty and blank texts share the fingerprint 0. Repeated rows
    each have a row. Columns other than doc_id and text are ignored.
    """
    prints = stored(map_values(documents.select("doc_id", "text"), "text",
                               lambda: lambda text: (fingerprint(text, shingle),), {"print": "bigint"}), "prints")
    members, smallest = first_of_components(prints, F.col("doc_id"), max_distance)
    return prints.join(members.join(smallest, "component").select("print", F.col("first").alias("component_id")), "print").select(
        "doc_id", "print", "component_id")


def keep_first(documents: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, with all its columns.

    Rows are told apart by id and text, so unlike texts all stay, also if they
    share an id or have none; rows with an id go before those without. Texts
    are dealt out once for both steps; the row keys are not broadcast, as their
    small file says little about their size in memory.
    """
    keys = [F.coalesce("doc_id", F.lit(0)).alias("id_key"), F.xxhash64(F.col("doc_id").isNull(), "text").alias("text_key")]
    prints = stored(map_values(documents.select(F.col("doc_id").isNull().alias("unnamed"), *keys, "text"), "text",
                               lambda: lambda text: (fingerprint(text, shingle),), {"print": "bigint"}), "prints")
    _, first = first_of_components(prints, F.struct("unnamed", "id_key", "text_key"), max_distance)
    first = stored(first.select(F.col("first.id_key").alias("first_id"), F.col("first.text_key").alias("first_key")), "first")
    return (documents.select(F.struct("*").alias("document"), *keys)
            .join(first.hint("merge"), F.expr("id_key = first_id and text_key = first_key"), "left_semi")
            .dropDuplicates(["id_key", "text_key"]).select("document.*"))
