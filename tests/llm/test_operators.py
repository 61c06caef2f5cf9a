"""Operators on whole tables: brute-force results, odd rows, empty tables. All rows are made up for the tests."""

import hashlib
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelsync.llm import components, fingerprints, mixing, pages, quality, simhash, warc
from reelsync.llm.queries import table

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, print string, kept string"


def documents(spark, texts, **columns):
    rows = [(at, text, columns.get("lang", "en"), columns.get("source", f"s{at % 3}"), len(text or ""), "clash", None)
            for at, text in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def prose(draw, n):
    return " ".join(f"w{draw.randrange(5000)}" for _ in range(n))


def test_near_duplicate_groups_by_brute_force(spark):
    draw = random.Random(5)
    texts = [prose(draw, 120) for _ in range(60)]
    for at in range(0, 60, 3):
        for _ in range(3):  # copies of copies with single words changed
            words = texts[-1 if draw.random() < 0.5 else at].split()
            words[draw.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [None, "", "  ", "one word", texts[0]]
    prints = [simhash.fingerprint(text) % (1 << 64) for text in texts]
    group = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a in range(len(texts)):
            for b in range(a):
                if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    found = {row.doc_id: row.component_id for row in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert found == dict(enumerate(group))


def test_unlike_texts_stay_whatever_their_ids(spark):
    draw = random.Random(6)
    a, b, c, d, e = (prose(draw, 60) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (7, d), (8, d), (None, e), (9, e)]
    kept = simhash.keep_first(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, a), (None, b), (7, c), (7, d), (9, e)], key=str)


@pytest.mark.parametrize("distance", [0, 3, 4, 7])
def test_fingerprint_links_connect_all_within_the_distance(spark, distance):
    draw = random.Random(distance)
    prints = {draw.getrandbits(64) for _ in range(30)}
    for _ in range(300):
        value = draw.choice(sorted(prints))
        for _ in range(draw.randrange(distance + 3)):
            value ^= 1 << draw.randrange(64)
        prints.add(value)
    prints = sorted(prints)
    signed = lambda value: value - (1 << 64) if value >> 63 else value
    links = simhash.link_fingerprints(spark.createDataFrame([(signed(p),) for p in prints], "print bigint"), distance).collect()
    parent = {p: p for p in prints}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for one, other in links:
        assert ((one ^ other) % (1 << 64)).bit_count() <= distance
        parent[root(one % (1 << 64))] = root(other % (1 << 64))
    for a in prints:
        for b in prints:
            assert (a ^ b).bit_count() > distance or root(a) == root(b)


def test_connected_components(spark):
    links = [(at, at + 1) for at in range(1, 40)] + [(100, 50), (100, 60), (60, 70), (7, 7), (None, 3)]
    found = dict(components.connected_components(spark.createDataFrame(links, "a int, b int")).collect())
    assert found == {at: 1 for at in range(1, 41)} | {at: 50 for at in (50, 60, 70, 100)}
    assert components.connected_components(spark.createDataFrame([], "a int, b int")).count() == 0


def test_fingerprints_see_the_next_document(spark):
    texts = ["aaaa bbbb cccc dddd", None, "x", "öüä€ 漢字 zz yy", "last one here"] * 9
    rows = documents(spark, texts).withColumn("doc_id", F.col("doc_id") * 7)
    found = {row.doc_id // 7: row for row in fingerprints.compare_edited(rows).collect()}
    assert len(found) == len(texts)
    for at, text in enumerate(texts):
        text, other = text or "", texts[(at + 1) % len(texts)] or ""
        quarter = len(text) // 4
        assert found[at].edited == text[:len(text) - quarter] + other[:quarter]
        assert found[at].n_chars == len(text)
        assert (found[at].near_edited == 1) == (found[at].fingerprint == found[at].edited_fingerprint)
    alone = fingerprints.compare_edited(documents(spark, ["only one text"])).first()
    assert alone.near_next == 1 and alone.edited == "only one t" + "onl"


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>ä</p>", None, "", "<p>ä</p>", "x" * 100_000, "", "\r\n\r\nWARC/1.1\r\n"]
    rows = spark.createDataFrame([(at, f"http://h/{at}\n?ä" if at else None, page, 1) for at, page in enumerate(html)],
                                 "page_id bigint, url string, html string, offset int").repartition(3)
    index = warc.write_archives(rows, str(tmp_path / "archives"))
    found = {row.page_id: row for row in warc.read_records(index).collect()}
    for at, page in enumerate(html):
        payload, first = (page or "").encode(), html.index(page) if page else 1
        row = found[at]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), warc.digest_of(payload))
        assert (row.record_type, row.refers_to) == (("response", None) if first == at else ("revisit", first))
        assert bytes(row.payload) == (payload if first == at else b"")
    assert [row.page_id for row in warc.read_records(index.where("page_id = 4")).collect()] == [4]


def test_sources_meet_their_targets(spark):
    draw = random.Random(2)
    sources = ["a", "b", "Z", "é", None, "tiny"]
    rows = [(at, prose(draw, draw.randrange(60)) if at % 50 else None, sources[min(at % 7, 5)] if at > 2 else "tiny") for at in range(3000)]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    sizes = {source: sum(row.size for row in found if row.source == source) for source in sources}
    order = sorted((source for source in sources if source), key=lambda source: source.encode()) + [None]
    weights, total = {source: at % 3 + 1 for at, source in enumerate(order)}, sum(sizes.values())
    targets, free = {}, set(order)
    while True:  # share, cap, and share the excess anew
        left = total - sum(targets[source] for source in order if source not in free)
        level = left / max(1, sum(weights[source] for source in free))
        over = {source for source in free if level * weights[source] > 3 * sizes[source]}
        if not over:
            break
        free -= over
        targets |= {source: 3 * sizes[source] for source in over}
    targets |= {source: level * weights[source] for source in free}
    for source in sources:
        own = [row for row in found if row.source == source]
        assert own[0].target == pytest.approx(targets[source])
        assert sum(row.size * row.copies for row in own) == pytest.approx(targets[source], abs=31)
        assert max(row.copies for row in own) - min(row.copies for row in own) <= 1


def test_quality_cutoffs_reject_junk_and_keep_clean_documents(spark):
    draw = random.Random(4)
    texts = [prose(draw, 80) if at % 3 else " ".join(word + "%%%" for word in prose(draw, 80).split()) for at in range(6000)]
    rows = documents(spark, [*texts, None, "short", "a b c " * 100])
    labels = spark.createDataFrame([(at, int(at % 3 > 0), None) for at in range(5000)] + [(5001, None, 1)], "doc_id bigint, quality int, toxic int")
    kept = {row.doc_id: row.kept for row in quality.judge(rows, labels).collect()}
    assert all(kept[at] == (at % 3 > 0) for at in range(6000))
    assert not any(kept[at] for at in (6000, 6001, 6002))
    few = {row.doc_id: row.kept for row in quality.judge(rows, labels.limit(30)).collect()}
    assert all(few[at] for at in range(6000))  # thirty labels prove nothing
    assert quality.keep_good(rows, labels).columns == rows.columns


def test_quality_cutoffs_need_few_labels_and_ignore_unlabelled_strata(spark):
    draw = random.Random(8)
    texts = [" ".join(word + "%" * (at % 4 == 0) for word in prose(draw, 80).split()) for at in range(400)]
    rows = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") < 380, "de").otherwise(F.concat(F.lit("x"), "doc_id")))
    labels = spark.createDataFrame([(at, int(at % 4 > 0)) for at in range(380)], "doc_id bigint, quality int")
    kept = {row.doc_id: row.kept for row in quality.judge(rows, labels).collect()}
    assert all(kept[at] == (at % 4 > 0 or at >= 380) for at in range(400))


def test_page_texts_on_odd_tables(spark, odd):
    source = table(spark, odd, "pages")
    found = pages.extract_main_text(source)
    assert found.count() == source.count() and found.where("text is null").count() == 0
    assert found.join(source, "page_id").where("html is null and text <> ''").count() == 0


def test_pipeline_on_odd_and_empty_tables(spark, odd, tmp_path):
    source = table(spark, odd, "documents").withColumn("print", F.lit("clash")).withColumn("copies", F.lit(1))
    for docs in (source, source.union(source), source.limit(0)):
        read, last = docs, len(corpus_pipeline.STAGES) - 1
        for at, (name, stage) in enumerate(corpus_pipeline.STAGES):
            path = f"{tmp_path}/{hashlib.md5(str(docs).encode()).hexdigest()}-{id(docs)}-{at}"
            stage(spark, read, odd).write.parquet(path)
            read = spark.read.parquet(path)
            if at < last:
                assert read.columns == docs.columns, name
            if name == "near_duplicates":
                assert read.count() == read.select("doc_id").distinct().count()
        assert (read.count() > 0) == (docs is not docs.limit(0) and docs.count() > 0)


def test_key_ranges_of_a_source_stay_small_whatever_its_weights(spark):
    text = "word $$$$ word"  # more symbols than words: the smallest weight
    rows = spark.range(50_000).selectExpr("id as doc_id", f"'{text}' as text", "'one' as source")
    keys = rows.select(mixing.key_range(mixing.sampling_key(F.col("doc_id"), mixing.quality_weight(), 7)).alias("key_range"))
    assert keys.groupBy("key_range").count().agg(F.max("count")).first()[0] < 500


def test_archive_paths_are_resolved_as_spark_does(spark, tmp_path, monkeypatch):
    assert warc.full_path(spark, str(tmp_path)) == f"file:{tmp_path}"
    assert warc.opened(f"file://{tmp_path}/a b%20c")[1] == f"{tmp_path}/a b%20c"
    # only the address is checked: opening it would look the bucket up
    monkeypatch.setattr(warc, "fs", SimpleNamespace(FileSystem=SimpleNamespace(from_uri=lambda uri: uri)))
    assert warc.opened("s3a://bucket/archives/one.warc.gz") == "s3://bucket/archives/one.warc.gz"
    assert warc.opened("hdfs://host:8020/archives/one.warc.gz") == "hdfs://host:8020/archives/one.warc.gz"
