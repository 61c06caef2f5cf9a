"""Hard negatives, centroid clusters and packed sequences against brute force. All rows are made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelsync.llm import clustering, negatives, packing, queries

ROW = "vec_id bigint, embedding array<float>, label int, score string"


def vector_rows(draw, count, width=8):
    centers = [[draw.gauss(0, 1) for _ in range(width)] for _ in range(5)]
    rows = [(at, [x + draw.gauss(0, 0.4) for x in centers[at % 5]], at % 5 if draw.random() < 0.8 else draw.randrange(5), "clash")
            for at in range(count)]
    rows += [(count + at, rows[0][1], at % 2, "clash") for at in range(60)]  # one vector many times
    bad = [None, [None] * width, [float("nan")] * width, [float("inf")] + [0.0] * (width - 1)]
    return rows + [(2 * count + at, vector, 1, "clash") for at, vector in enumerate(bad)]


def whole(vector, scale):
    return [int(np.floor(scale * np.float64(np.float32(x)))) for x in vector]


def usable(rows):
    return [row for row in rows if row[1] and all(x is not None and np.isfinite(x) for x in row[1])]


@pytest.mark.parametrize("at_once", [1000, 7])
def test_hard_negatives_by_brute_force(spark, at_once):
    rows = vector_rows(random.Random(11), 400)
    frame = spark.createDataFrame([*rows, (3000, rows[5][1], None, ""), (None, rows[5][1], 1, ""), *rows[:30]], ROW).repartition(5)
    found = negatives.mine_negatives(frame, F.col("vec_id") % 10 == 0, anchors_at_once=at_once).collect()
    vectors = {row[0]: (np.array(whole(row[1], 256)), row[2]) for row in usable(rows)}
    expected = set()
    for anchor in (key for key in vectors if key % 10 == 0):
        own, label = vectors[anchor]
        scored = sorted((-int(own @ vector), key, other) for key, (vector, other) in vectors.items() if key != anchor)
        for positive, positive_id, _ in [row for row in scored if row[2] == label][:5]:
            inside = [row for row in scored if row[2] != label and 80 * -positive <= 100 * -row[0] <= 100 * -positive]
            expected |= {(anchor, positive_id, rank, row[1], -positive, -row[0]) for rank, row in enumerate(inside[:5], 1)}
    assert len(found) == len(expected) > 500
    assert set(map(tuple, found)) == expected


def test_vectors_of_uneven_length_and_large_components(spark):
    rows = [(0, [3e4, 1.0], 1), (1, [3e4], 1), (2, [2.9e4, 5.0, 9.0], 0), (3, [], 0)]
    found = negatives.mine_negatives(spark.createDataFrame(rows, "vec_id int, embedding array<double>, label int")
                                     .withColumn("vec_id", F.col("vec_id").cast("bigint")), F.col("vec_id") == 0).collect()
    assert [tuple(row) for row in found] == [(0, 1, 1, 2, 7_680_000 ** 2, 7_680_000 * 7_424_000 + 256 * 1280)]


def test_clusters_by_brute_force(spark):
    rows = vector_rows(random.Random(12), 500)
    rows.append((5000, [1.0] * 7, 0, ""))  # too short
    frame = spark.createDataFrame([*rows, *rows[:20]], ROW).repartition(4)
    assigned, centroids = clustering.cluster_vectors(frame, count=16, rounds=3, length=8, pivot_count=3, pivot_sample=40)
    kept = [(row[0], np.array(whole(row[1], 64))) for row in usable([*rows, *rows[:20]]) if len(row[1]) == 8]
    ordered = sorted(kept, key=lambda row: hashlib.sha256(f"1:{row[0]}".encode()).hexdigest())
    centers = [vector for _, vector in ordered[:16]]

    def nearest(vector):
        return min((int(((vector - center) ** 2).sum()), number) for number, center in enumerate(centers))

    for _ in range(3):
        groups = {}
        for _, vector in kept:
            groups.setdefault(nearest(vector)[1], []).append(vector)
        centers = [np.array([sum(map(int, column)) // len(groups[number]) for column in zip(*groups[number])])
                   if number in groups else center for number, center in enumerate(centers)]
    assert np.array_equal(centroids, centers)
    assert sorted(map(tuple, assigned.collect())) == sorted((key, *nearest(vector)[::-1]) for key, vector in kept)


def test_no_vectors(spark):
    for frame in (spark.createDataFrame([], ROW), spark.createDataFrame([(1, None, 1, "")], ROW)):
        assert clustering.cluster_vectors(frame)[0].collect() == []
        assert negatives.mine_negatives(frame, F.lit(True)).collect() == []


def test_registered_columns(spark, odd):
    clusters = queries.vector_clusters(spark, odd)
    assert clusters.dtypes == [("vec_id", "bigint"), ("cluster", "int"), ("distance", "bigint"), ("cluster_inertia", "bigint"),
                               ("inertia", "bigint"), ("centroid_sha256", "string")]
    row = clusters.agg(F.sum("distance"), F.max("inertia"), F.count("*")).first()
    assert row[0] == row[1] and row[2] == queries.table(spark, odd, "embeddings").where("embedding is not null").count()


def test_sequences_hold_every_id_once(spark, tmp_path):
    draw = random.Random(13)
    texts = [" ".join(f"w{draw.randrange(300)}" for _ in range(draw.randrange(400))) for _ in range(80)]
    texts += [None, "", " " * 3000, "<|endoftext|> ä 漢字", "word " * 30_000, texts[3]]
    frame = spark.createDataFrame([(at, text, "clash", 1) for at, text in enumerate(texts)],
                                  "doc_id bigint, text string, ids string, start int").repartition(4)
    frame = frame.union(frame.where("doc_id = 5"))
    pieces = packing.cut_documents(frame, queries.ranks_file(), longest=256)
    rows = packing.store_sequences(pieces, str(tmp_path / "packed")).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert len({row.sequence_id for row in rows}) == len(rows)
    for at, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted((row for row in rows if row.doc_id == at), key=lambda row: row.start)
        if at == 5:
            assert own[::2] != own[1::2] and [row.ids for row in own[::2]] == [row.ids for row in own[1::2]]
            own = own[::2]
        assert np.frombuffer(b"".join(row.ids for row in own), "<u4").tolist() == ids
        assert all(row.length == len(row.ids) // 4 and row.length & (row.length - 1) == 0 and row.length <= 256 for row in own)
        assert all(row.doc_tokens == len(ids) for row in own)
        assert sum(row.length < 256 for row in own) <= 8
    assert {path.name for path in (tmp_path / "packed").glob("length=*")} == {f"length={row.length}" for row in rows}
    assert packing.store_sequences(packing.cut_documents(frame.limit(0), queries.ranks_file())).collect() == []
