"""Mixing, sharding, embeddings, components and web captures."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sparkvault.llm import mixing
from sparkvault.llm.components import connected_components
from sparkvault.llm.mixing import cycle_weights, mix_sources, target_sizes
from sparkvault.llm.revisits import canonical_url, resolve_revisits
from sparkvault.llm.ring import place_loads, ring_points, shard_rows
from sparkvault.llm.vectors import near_vectors


def test_targets_stop_at_three_times_the_source():
    sizes = {"a": 10, "b": 1000, "c": 90, None: 0}
    got = target_sizes(sizes, cycle_weights(sizes))
    assert cycle_weights(sizes) == {"a": 5, "b": 2, "c": 1, None: 5}
    assert got["a"] == 30 and got[None] == 0
    assert got["b"] / got["c"] == pytest.approx(2) or got["c"] == 270
    assert sum(got.values()) == pytest.approx(1100)


def test_mix_meets_targets(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 11 + (900 if i == 7 else 0)), f"s{i % 4}" if i % 5 else None, "x") for i in range(3000)]
                                 + [(5000, None, "s1", "x"), (None, "one two", "empty", "x")], "doc_id long, text string, source string, size string")
    got = mix_sources(docs).select("source", "doc_id", "mix.*")
    longest = {}
    for source in got.select("source").distinct().collect():
        own = [r for r in got.collect() if r.source == source[0]]
        taken = sum(r["size"] * r.copies for r in own)
        assert abs(taken - own[0].target) <= max(r["size"] for r in own) / 2 + 1
        assert all(0 <= r.copies <= 3 for r in own)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, mix_sources(docs.repartition(7)).select("source", "doc_id", "mix.*").collect()))
    assert mix_sources(docs.limit(0)).count() == 0


def test_ranges_of_the_mix_follow_the_documents(spark, monkeypatch):
    for documents in (10 ** 3, 10 ** 6, 10 ** 9, 10 ** 12):
        ranges = 2 ** mixing.range_bits(documents)
        assert max(ranges, documents / ranges) <= 2 * math.sqrt(documents)
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 11 + 1).cast("int")).alias("text"),
                                    F.concat(F.lit("s"), F.col("id") % 3).alias("source"))
    taken = []
    for bits in (0, 5, 20):
        monkeypatch.setattr(mixing, "range_bits", lambda documents: bits)
        taken.append({r.doc_id: r.copies for r in mix_sources(docs).select("doc_id", "mix.copies").collect()})
    assert taken[0] == taken[1] == taken[2] and len(set(taken[0].values())) > 1


def test_shards_are_balanced_and_gapless(odd_docs):
    placed = shard_rows(odd_docs, 7, points=16)
    slots = defaultdict(list)
    for r in placed.collect():
        slots[r.shard].append(r.slot)
    assert len(slots) == 7 and sum(map(len, slots.values())) == odd_docs.count()
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_rows(odd_docs.limit(0), 7).count() == 0


def test_copies_of_a_row_are_kept_apart(spark):
    """Every row is there three times, with columns named like those of the computation."""
    docs = spark.range(3000).select(F.floor(F.col("id") / 3).alias("doc_id"), F.lit("t").alias("text"), *[F.lit(0).alias(c) for c in ("first", "_slot", "arc", "row")])
    placed = shard_rows(docs, 5)
    assert placed.columns == [*docs.columns, "shard", "slot"]
    rows = {(r.shard, r.slot): r.doc_id for r in placed.collect()}
    assert len(rows) == 3000 and {slot for _, slot in rows} == set(range(600))
    assert not any(rows[shard, slot] == rows.get((shard, slot + 1)) for shard, slot in rows)
    assert rows == {(r.shard, r.slot): r.doc_id for r in shard_rows(docs.repartition(7), 5).collect()}


def test_overflow_moves_clockwise():
    _, owners = ring_points(3, 4)
    placed = place_loads({5: 9}, owners, 3)
    ring = list(dict.fromkeys(int(owners[(5 + i) % 12]) for i in range(12)))
    assert placed == [(5, 0, 3, ring[0], 0), (5, 3, 6, ring[1], 0), (5, 6, 9, ring[2], 0)]


def test_another_shard_moves_few_rows(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    before, after = ({r.doc_id: r.shard for r in shard_rows(docs, n).collect()} for n in (10, 11))
    assert sum(before[i] != after[i] for i in before) < 0.4 * len(before)


def test_components_match_a_search(spark):
    rng = np.random.default_rng(1)
    pairs = rng.integers(0, 400, (300, 2)).tolist() + [[i, i + 1] for i in range(1000, 1100)] + [[2000, i] for i in range(2001, 2100)]
    edges = spark.createDataFrame(pairs + [[None, 3], [4, None]], "a long, b long")
    near = defaultdict(set)
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    want = {}
    for node in sorted(near):
        queue = [node]
        while queue:
            x = queue.pop()
            if x not in want:
                want[x] = node
                queue += near[x]
    alone = {x for x in near if near[x] == {x}}
    assert {r.node: r.root for r in connected_components(edges).collect()} == {k: v for k, v in want.items() if k not in alone}
    assert connected_components(edges.limit(0)).count() == 0


@pytest.mark.parametrize("tile_rows", [5000, 9])
def test_near_vectors(spark, tile_rows):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 24))
    vectors = [(centres[i % 12] + rng.standard_normal(24) * 0.15 * (i % 3)).astype(np.float32).tolist() for i in range(150)]
    vectors += vectors[:20] + [None, [0.0] * 24, [float("nan")] * 24, [float("inf")] * 24, [None] * 24, [], [1.0, 2.0], [2.0, 4.0]]
    df = spark.createDataFrame(list(enumerate(vectors)) + [(None, vectors[0])], "vec_id int, embedding array<float>")
    got = {r.vec_id: r for r in near_vectors(df, tile_rows=tile_rows).collect()}
    good = {i: np.array(v, float) for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and any(v)}
    links = {i: {j for j in good if i != j and len(good[i]) == len(good[j]) and good[i] @ good[j] / math.sqrt(good[i] @ good[i] * (good[j] @ good[j])) >= 0.95}
             if i in good else set() for i in range(len(vectors))}
    assert {i: got[i].n_links for i in links} == {i: len(x) for i, x in links.items()}
    root = {i: i for i in links}
    for _ in links:
        root = {i: min([root[i], *(root[j] for j in links[i])]) for i in links}
    assert {i: (got[i].component_id, got[i].kept) for i in links} == {i: (r, r == i) for i, r in root.items()}
    assert near_vectors(df.limit(0)).count() == 0


def test_canonical_urls(spark):
    urls = ["https://www.Example.org:443/A/?b=2&a=1#top", "http://example.org/A?a=1&b=2", "example.org", "http://u@www2.example.org:80/", None]
    got = [r[0] for r in spark.createDataFrame([(u,) for u in urls], "u string").select(canonical_url(F.col("u"))).collect()]
    assert got == ["example.org/A?a=1&b=2"] * 2 + ["example.org"] * 2 + [None]


def test_revisits_take_the_latest_earlier_response(spark):
    """The captures are made up for this test."""
    at = lambda minute: dt.datetime(2024, 1, 1, 0, minute)
    rows = [("r1", "http://a.org/", at(1), 200, {"ETag": '"1"', "Content-Type": "text/html", "Date": "d1"}, "one"),
            ("r2", "https://www.a.org", at(5), 200, {"ETag": '"2"', "Date": "d2"}, "two"),
            ("early", "http://a.org", at(0), 304, {"etag": '"1"'}, None),
            ("n1", "http://a.org", at(3), 304, {"etag": 'W/"1"', "date": "d3", "Content-Length": "0"}, None),
            ("same", "http://a.org", at(5), 304, {"etag": '"2"'}, None),
            ("n2", "http://a.org", at(7), 304, {"etag": '"2"'}, None),
            ("n3", "http://a.org", at(8), 304, {"date": "x"}, None),
            ("n4", "http://a.org", at(9), 304, None, None),
            ("lost", None, at(9), 304, {"etag": '"2"'}, None),
            ("untimed", "http://a.org", None, None, {"etag": '"2"'}, "three")]
    df = spark.createDataFrame(rows, "record_id string, url string, time timestamp, status int, headers map<string,string>, body string")
    got = {r.record_id: r for r in resolve_revisits(df).collect()}
    assert len(got) == len(rows)
    assert {k: (r.outcome, r.response_id, r.body) for k, r in got.items()} == {
        "r1": ("response", None, "one"), "r2": ("response", None, "two"), "early": ("no_response", None, None),
        "n1": ("resolved", "r1", "one"), "same": ("changed", "r1", None), "n2": ("resolved", "r2", "two"),
        "n3": ("no_validator", "r2", None), "n4": ("no_validator", "r2", None), "lost": ("no_response", None, None),
        "untimed": ("response", None, "three")}
    assert got["n1"].headers == {"etag": 'W/"1"', "content-type": "text/html", "date": "d3"}
    assert resolve_revisits(df.limit(0)).count() == 0


def test_revisits_pass_over_errors_and_redirects(spark):
    """The captures are made up for this test."""
    at = lambda minute: dt.datetime(2024, 1, 1, 0, minute)
    rows = [("gone", "a.org", at(0), 404, {"etag": "1"}, "not found"), ("early", "a.org", at(1), 304, {"etag": "1"}, None),
            ("page", "a.org", at(2), 200, {"etag": "1"}, "one"), ("error", "a.org", at(3), 503, {}, "busy"),
            ("moved", "a.org", at(4), 301, {"etag": "2"}, None), ("late", "a.org", at(5), 304, {"etag": "1"}, None)]
    df = spark.createDataFrame(rows, "record_id string, url string, time timestamp, status int, headers map<string,string>, body string")
    got = {r.record_id: (r.status, r.body, r.response_id, r.outcome) for r in resolve_revisits(df).collect()}
    assert got == {"gone": (404, "not found", None, "response"), "early": (304, None, None, "no_response"),
                   "page": (200, "one", None, "response"), "error": (503, "busy", None, "response"),
                   "moved": (301, None, None, "response"), "late": (200, "one", "page", "resolved")}


def test_revisits_match_a_plain_search(spark):
    """Random captures, made up for this test; some rows are repeated."""
    rng = random.Random(4)
    rows = []
    for i in range(400):
        status = rng.choice([200, 304, 304, 503])
        rows.append((f"r{i}", f"http://{rng.choice('abc')}.org/", dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i), status,
                     {"etag": rng.choice("xy")} if rng.random() < 0.9 else {}, None if status == 304 else f"body {i}"))
    rows += rng.sample(rows, 60)
    expected = []
    for name, url, time, status, headers, body in rows:
        if status == 304:
            old = max((r for r in rows if r[3] == 200 and r[1] == url and r[2] < time), key=lambda r: r[2], default=None)
            tags = (headers.get("etag"), old and old[4].get("etag"))
            outcome = "no_response" if old is None else "no_validator" if None in tags else "resolved" if tags[0] == tags[1] else "changed"
            expected.append((name, old and old[0], outcome, old[5] if outcome == "resolved" else None))
        else:
            expected.append((name, None, "response", body))
    df = spark.createDataFrame(rows, "record_id string, url string, time timestamp, status int, headers map<string,string>, body string")
    got = resolve_revisits(df.repartition(5)).select("record_id", "response_id", "outcome", "body").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))


def test_revisits_across_partitions(spark):
    """One URL holds all captures, dealt to many ranges."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        n = 3000
        df = spark.range(n).select(F.col("id").cast("string").alias("record_id"), F.lit("a.org").alias("url"), F.timestamp_seconds("id").alias("time"),
                                   F.when(F.col("id") % 1000 == 0, 200).otherwise(304).alias("status"),
                                   F.create_map(F.lit("etag"), F.lit("1")).alias("headers"), F.col("id").cast("string").alias("body"))
        got = resolve_revisits(df).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == n and all(int(r.body) == int(r.record_id) // 1000 * 1000 for r in got)


def test_pipeline_stages(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, small_root).columns == docs.columns, name
        assert stage(spark, docs.limit(0), small_root).count() == 0, name
    assert corpus_pipeline.sharded(spark, docs.limit(0), small_root).count() == 0
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1234")
    out = corpus_pipeline.run(spark, small_root)
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == "1234"
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert out.columns == [*docs.columns, "shard", "slot"]
    assert 0 < out.select("doc_id").distinct().count() <= docs.count()
    assert max(Counter(r.doc_id for r in out.collect()).values()) <= 3
