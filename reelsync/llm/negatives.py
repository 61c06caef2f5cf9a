"""Mine hard negatives: rows of other labels that score almost as high as an anchor's positives.

Pairs are dealt out by anchor and sorted by descending score and id, so one pass
over the sorted pairs is enough: a positive opens a window, and each negative
that follows goes to the windows that still reach it. No anchor's pairs are ever
held together.

Only pairs that can matter are shuffled. Each task keeps, per anchor, the few
best positives among its rows, and once these are settled over all tasks, the
few best negatives inside each positive's window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsync.llm.frames import ddl, in_slices
from reelsync.llm.vectors import matrix, products, whole_vectors
from reelsync.session import new_run_dir

PAIR = {"anchor_id": "bigint", "score": "bigint", "negative": "boolean", "other_id": "bigint"}
MINED = {"anchor_id": "bigint", "positive_id": "bigint", "rank": "int", "negative_id": "bigint",
         "positive_score": "bigint", "negative_score": "bigint"}
#: No score; every real score is above half of it.
NONE = -(1 << 62)
SLICE = 512


class Best:
    """The first few partners of each place by descending score, then ascending id; repeats count once."""

    def __init__(self, places: int, few: int):
        self.scores = np.full((places, few), NONE)
        self.ids = np.full((places, few), np.iinfo(np.int64).max)

    def add(self, places: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        last = self.scores[places, -1]
        better = (scores > last) | (scores == last) & (ids < self.ids[places, -1])
        if not better.any():
            return
        places, scores, ids = places[better], scores[better], ids[better]
        old, few = np.unique(places), self.scores.shape[1]
        places = np.concatenate([places, np.repeat(old, few)])
        scores = np.concatenate([scores, self.scores[old].ravel()])
        ids = np.concatenate([ids, self.ids[old].ravel()])
        order = np.lexsort((ids, -scores, places))
        places, scores, ids = places[order], scores[order], ids[order]
        fresh = np.append(True, (np.diff(places) != 0) | (np.diff(scores) != 0) | (np.diff(ids) != 0))
        places, scores, ids = places[fresh], scores[fresh], ids[fresh]
        starts = np.flatnonzero(np.append(True, np.diff(places) != 0))
        rank = np.arange(len(places)) - np.repeat(starts, np.diff(np.append(starts, len(places))))
        kept = rank < few
        self.scores[old], self.ids[old] = NONE, np.iinfo(np.int64).max
        self.scores[places[kept], rank[kept]], self.ids[places[kept], rank[kept]] = scores[kept], ids[kept]


def anchor_arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors (shorter ones filled up with zeros) of a bounded number of anchors."""
    vectors = rows["embedding"].combine_chunks()
    width = max((len(vector) for vector in vectors), default=0)
    return rows["vec_id"].to_numpy(), rows["label"].to_numpy(), matrix(vectors, width)


def meet(anchors: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice of rows: their ids, whether each has each anchor's label, and all scores; no anchor meets itself."""
    anchor_ids, anchor_labels, vectors = anchors
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            part = batch.slice(at, SLICE)
            ids, labels = (part.column(name).to_numpy() for name in ("vec_id", "label"))
            scores = products(vectors, matrix(part.column("embedding"), vectors.shape[1]))
            scores[anchor_ids[:, None] == ids] = NONE
            yield ids, anchor_labels[:, None] == labels, scores


def pairs_of(anchor_ids: np.ndarray, scores: np.ndarray, negative: bool, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Distinct pairs in batches of the columns of PAIR."""
    columns = np.unique(np.stack([anchor_ids, scores, ids]), axis=1).tolist()
    return in_slices(zip(columns[0], columns[1], [negative] * len(columns[0]), columns[2]), PAIR)


def best_positives(rows: DataFrame, anchors, few: int) -> DataFrame:
    """Pairs of each anchor with the ``few`` best rows of its label in each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(anchors.value[0]), few)
        for ids, alike, scores in meet(anchors.value, batches):
            least = np.maximum(best.scores[:, -1:], NONE // 2).astype(scores.dtype)
            places, columns = np.nonzero(alike & (scores >= least))
            best.add(places, scores[places, columns].astype(np.int64), ids[columns])
        places, ranks = np.nonzero(best.scores > NONE)
        yield from pairs_of(anchors.value[0][places], best.scores[places, ranks], False, best.ids[places, ranks])

    return rows.mapInArrow(run, ddl(PAIR))


def best_negatives(rows: DataFrame, anchors, windows, few: int, percent: int) -> DataFrame:
    """Pairs of each anchor with the ``few`` best rows of other labels below each positive, in each task.

    ``windows`` has the scores of each anchor's positives in descending order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops = windows.value
        count = tops.shape[1]
        floors = (-(-percent * tops.astype(object) // 100)).astype(np.int64)
        best = Best(tops.size, few)
        for ids, alike, scores in meet(anchors.value, batches):
            # below the last place of every window, nothing can enter any of them
            least = np.where(tops > NONE, np.maximum(floors, best.scores[:, -1].reshape(tops.shape)), -NONE).min(axis=1)
            places, columns = np.nonzero(~alike & (scores >= least[:, None].astype(scores.dtype))
                                         & (scores <= tops[:, :1].astype(scores.dtype)))
            found = scores[places, columns].astype(np.int64)
            for at in range(count):
                inside = (found <= tops[places, at]) & (found >= floors[places, at])
                best.add(places[inside] * count + at, found[inside], ids[columns[inside]])
        places, ranks = np.nonzero(best.scores > NONE)
        yield from pairs_of(anchors.value[0][places // count], best.scores[places, ranks], True, best.ids[places, ranks])

    return rows.mapInArrow(run, ddl(PAIR))


def in_order(pairs: DataFrame) -> DataFrame:
    """Pairs by anchor, descending score (positives first) and id: the secondary sort happens in the shuffle."""
    return pairs.repartition("anchor_id").sortWithinPartitions(
        "anchor_id", F.desc("score"), "negative", "other_id")


def sorted_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, bool, int]]:
    """The rows of sorted batches one by one, repeats once."""
    last = None
    for batch in batches:
        for pair in zip(*(batch.column(name).to_pylist() for name in PAIR)):
            if pair != last:
                yield pair
            last = pair


def first_positives(pairs: DataFrame, few: int) -> DataFrame:
    """The ``few`` best positives of each anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def first() -> Iterator[tuple]:
            anchor, taken = None, 0
            for pair in sorted_pairs(batches):
                anchor, taken = pair[0], taken + 1 if pair[0] == anchor else 1
                if taken <= few:
                    yield pair

        yield from in_slices(first(), PAIR)

    return in_order(pairs).mapInArrow(run, ddl(PAIR))


def open_windows(pairs: DataFrame, few: int, percent: int) -> DataFrame:
    """The first ``few`` negatives of each positive that score at least ``percent`` % of it, in one pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def mined() -> Iterator[tuple]:
            anchor, windows = None, []
            for anchor_id, score, negative, other_id in sorted_pairs(batches):
                if anchor_id != anchor:
                    anchor, windows = anchor_id, []
                if not negative:
                    windows.append([other_id, score, 0])
                    continue
                windows = [window for window in windows if window[2] < few and 100 * score >= percent * window[1]]
                for window in windows:
                    window[2] += 1
                    yield anchor, window[0], window[2], other_id, window[1], score

        yield from in_slices(mined(), MINED)

    return in_order(pairs).mapInArrow(run, ddl(MINED))


def window_tops(anchor_ids: np.ndarray, best: pa.Table, few: int) -> np.ndarray:
    """The scores of each anchor's positives in descending order, NONE where there are fewer."""
    tops, filled = np.full((len(anchor_ids), few), NONE), np.zeros(len(anchor_ids), int)
    places = {anchor_id: at for at, anchor_id in enumerate(anchor_ids.tolist())}
    for anchor_id, score in zip(best["anchor_id"].to_pylist(), best["score"].to_pylist()):
        at = places[anchor_id]
        tops[at, filled[at]] = score
        filled[at] += 1
    return tops


def mine_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 5,
                   percent: int = 80, anchors_at_once: int = 8192) -> DataFrame:
    """One row per anchor, positive and negative, with their scores and the negative's rank.

    Takes the columns vec_id, embedding and label. The score of a row is its
    inner product with the anchor, on components scaled and rounded down. An
    anchor's positives are the ``positives`` best other rows of its label; a
    positive's negatives are the ``negatives`` best rows of other labels that
    score no more than it and at least ``percent`` % of it. Ties go to the
    smaller vec_id.

    All rows are read twice for every ``anchors_at_once`` anchors, which is what
    bounds the data sent to the tasks. Rows without vec_id, label or vector, or
    with a null or non-finite component take no part. A shorter vector counts as
    filled up with zeros. Repeated rows count once; of anchors that share a
    vec_id, the one with the smallest label and vector is used. An empty table
    gives an empty result.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors.select("vec_id", "label", "embedding").where("vec_id is not null and label is not null"), scale)
    anchors = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select(
        "vec_id", "row.*")
    parts = -(-anchors.count() // anchors_at_once) or 1
    path = new_run_dir(spark, "negatives") + "/table"
    for part in range(parts):
        chunk = anchor_arrays(anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).toArrow())
        held = spark.sparkContext.broadcast(chunk)
        best = first_positives(best_positives(rows, held, positives), positives).toArrow()
        windows = spark.sparkContext.broadcast(window_tops(chunk[0], best, positives))
        pairs = best_negatives(rows, held, windows, negatives, percent).union(spark.createDataFrame(best))
        open_windows(pairs, negatives, percent).write.mode("append").parquet(path)
        held.destroy()
        windows.destroy()
    return spark.read.schema(ddl(MINED)).parquet(path)
