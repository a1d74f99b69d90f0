"""Similarity join, mixing, vector search and web archive against brute force on small tables."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from runledger.llm import archive, mixing, similarity_join, vector_index
from runledger.llm.shingles import shingle_sets


@pytest.mark.parametrize("width, numerator, denominator", [(3, 90, 100), (5, 8, 10), (2, 6, 10)])
def test_similarity_join(spark, monkeypatch, width, numerator, denominator):
    # Small limits send these few texts through the paths for common shingles and large groups.
    monkeypatch.setattr(similarity_join, "SMALL_REGION", 5)
    monkeypatch.setattr(similarity_join, "BLOCK", 20)
    monkeypatch.setattr(similarity_join, "COMMON", 4)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    bases, texts = [rng.choices(words, k=60) for _ in range(3)], [None, "", " \n", "one", "One"]
    for _ in range(200):
        text = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 5])):
            text[rng.randrange(60)] = rng.choice(words)
        texts.append(" ".join(text))
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 6))) for _ in range(60)]
    sets = [set(s.tolist()) for s in shingle_sets(pa.array(texts), width)]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and denominator * both >= numerator * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, component_id int").repartition(4)
    got = similarity_join.similar_groups(docs, width, numerator, denominator).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == group
    assert [r.n_shingles for r in got] == [len(s) for s in sets]


def test_similarity_join_of_nothing(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, None)], "doc_id long, text string")
    assert similarity_join.similar_groups(docs).count() == 2
    assert similarity_join.similar_groups(docs.where("false")).count() == 0


def test_near_copies_without_own_ids(spark):
    a, b = (" ".join(f"{x}{i}" for i in range(60)) for x in "ab")
    rows = [(1, a), (1, b), (2, a + " more"), (None, b + " more"), (None, "c d e f g h"), (None, "c d e f g h"), (3, None)]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (1, b), (None, "c d e f g h"), (3, None)], key=str)


def test_mix(spark):
    rng = random.Random(1)
    rows = [(i, "x " * rng.randint(0, 30), rng.choice(["a", "b", "c", None]), 1) for i in range(3000)] + [(None, None, "empty", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    mix = mixing.mix_sources(docs).select("doc.*", F.col("copies"), F.col("target"), F.col("source_size"))
    got = mix.groupBy("source").agg(F.first("target").alias("target"), F.first("source_size").alias("size"), F.sum(F.col("copies") * mixing.word_count(F.col("text"))).alias("taken"))
    got = {r.source: r for r in got.collect()}
    total = 1.5 * sum(r.size for r in got.values())
    weights = {"a": 3, "b": 1, "c": 2, "empty": 3, None: 1}
    level = {s: r.target / weights[s] for s, r in got.items() if r.target < 2 * r.size - 1e-6}
    assert abs(sum(r.target for r in got.values()) - total) < 1e-6 * total
    assert max(level.values()) - min(level.values()) < 1e-6 * total
    assert all(abs(r.taken - r.target) <= 0.02 * r.target for r in got.values())
    assert mix.agg(F.max("copies")).first()[0] <= 2
    mixed = mixing.mixed_documents(mixing.mix_sources(docs))
    assert mixed.columns == docs.columns and mixed.count() == mix.agg(F.sum("copies")).first()[0]
    assert mixing.mix_sources(docs.where("false")).count() == 0


def test_nearest(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, size=(3000, 1))
    x[100:130] = x[0]  # equal vectors
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (9005, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    got = vector_index.nearest(table, F.col("id") % 100 == 0, k=10).toPandas()
    found = 0
    for query, rows in got.groupby("query_id"):
        score = (x * x[query]).sum(axis=1)
        score[query] = -np.inf
        best = np.lexsort((np.arange(len(x)), -score))[:10]
        rows = rows.sort_values("rank")
        assert rows["rank"].tolist() == list(range(1, 11)) and np.allclose(rows["score"], score[rows["vec_id"]])
        found += len(set(best) & set(rows["vec_id"]))
    assert got["query_id"].nunique() == 30 and found >= 0.9 * 300
    assert vector_index.nearest(table.where("false"), F.lit(True)).count() == 0
    assert vector_index.nearest(table.where("vec_id < 3"), F.lit(True)).count() == 6


def test_nearest_beyond_small_lists(spark):
    """Lists of a single vector don't leave a query with too few neighbours."""
    x = np.vstack([np.eye(10), np.tile(np.full(10, 0.3), (2990, 1))])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = vector_index.nearest(table, F.col("id") < 10, k=20)
    assert {r["count"] for r in got.groupBy("query_id").count().collect()} == {20}


def test_nearest_counts_repeated_rows_once(spark):
    x = np.random.default_rng(2).normal(size=(100, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    table = spark.createDataFrame(rows * 2 + rows[:1] * 30, "vec_id long, embedding array<double>")
    got = vector_index.nearest(table, F.col("id") < 5).groupBy("query_id").agg(F.count_distinct("vec_id").alias("n"), F.count("*").alias("rows"))
    assert {(r.query_id, r.n, r.rows) for r in got.collect()} == {(i, 20, 20) for i in range(5)}


def test_nearest_among_many_lists(spark, monkeypatch):
    """Vectors of few latent dimensions lie near the borders of many lists."""
    monkeypatch.setattr(vector_index, "LIST_ROWS", 60)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(12000, 12)) @ rng.normal(size=(12, 64)) + 0.05 * rng.normal(size=(12000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = vector_index.nearest(table, F.col("id") % 40 == 0).toPandas()
    found = 0
    for query, rows in got.groupby("query_id"):
        score = x @ x[query]
        score[query] = -np.inf
        found += len(set(np.argsort(-score)[:20]) & set(rows["vec_id"]))
    assert found >= 0.92 * 300 * 20


def test_lists_return_few_rows(spark, monkeypatch):
    """What lists return doesn't grow with the number of lists that a query reads."""
    monkeypatch.setattr(vector_index, "LIST_ROWS", 100)
    returned = []

    def counted(*args, lists=vector_index.rows_from_lists):
        found = lists(*args)
        returned.append(found.count())
        return found

    monkeypatch.setattr(vector_index, "rows_from_lists", counted)
    x = np.random.default_rng(7).normal(size=(4000, 24))  # without clusters, so queries read most lists
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    assert vector_index.nearest(table, F.col("id") % 40 == 0).count() == 100 * 20
    assert len(returned) == 1 and returned[0] <= 100 * 20 * 5


def test_nearest_searches_again_for_what_is_missing(spark, monkeypatch):
    """A score that too few rows reach costs a second search, but no neighbours."""
    x = np.random.default_rng(8).normal(size=(3000, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    search = lambda: vector_index.nearest(table, F.col("id") % 100 == 0).orderBy("query_id", "rank").collect()
    expected = search()
    monkeypatch.setattr(vector_index, "SPARE", 0)
    assert len(expected) == 30 * 20 and search() == expected


def test_archive(spark, scratch):
    long = "é" * 600
    pages = [(1, "http://a/\r\nX: y", long), (2, None, long), (3, "http://b/", "short"), (4, "http://c/", "short"), (5, "u", None), (6, "u", ""), (7, "v", long)]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, payload string")
    archive.write_archive(table, f"{scratch}/a")
    header = F.col("header")
    rows = archive.read_archive(spark, f"{scratch}/a").withColumns(
        {"kind": archive.header_field(header, "WARC-Type"), "of": archive.referred_page(header), "record": archive.record_bytes(header, F.col("payload"))}
    )
    got = {r.page_id: r for r in rows.collect()}
    assert {i: bytes(r.payload) for i, r in got.items()} == {p[0]: (p[2] or "").encode() for p in pages}
    assert {i: r.of for i, r in got.items()} == {1: 7, 2: 7, 3: None, 4: None, 5: None, 6: None, 7: None}
    for r in got.values():
        head, _, body = bytes(r.record).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        assert int(fields["Content-Length"]) == len(body) - 4
        assert fields["WARC-Payload-Digest"] == "sha1:" + hashlib.sha1(bytes(r.payload)).hexdigest()
    assert spark.read.parquet(f"{scratch}/a/payloads").count() == 3
    archive.write_archive(table.where("false"), f"{scratch}/b")
    assert archive.read_archive(spark, f"{scratch}/b").count() == 0


def test_mix_moves_no_texts(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, "c", None)], "doc_id long, text string, source string")
    plan = mixing.mix_sources(docs)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
