"""Generic operators against brute-force answers on small built rows."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkvault.operators import profile as P
from sparkvault.operators import quality as Q
from sparkvault.operators.consolidate import drop_columns, null_safe_merge
from sparkvault.operators.history import latest_version, validity_intervals
from sparkvault.plans import declarations as D
from sparkvault.session import materialize
from tests.compare import rows_of

T0 = dt.datetime(2021, 1, 1)


def test_null_safe_merge_many_to_many(spark):
    left = spark.createDataFrame([(1, None, "a"), (1, None, "b"), (2, "x", "c")],
                                 "k1 int, k2 string, l string")
    right = spark.createDataFrame([(1, None, "p"), (1, None, "q"), (3, "y", "r")],
                                  "k1 int, k2 string, r string")
    got = sorted(tuple(r) for r in null_safe_merge(left, right, ["k1", "k2"]).collect())
    assert got == sorted([(1, None, "a", "p"), (1, None, "a", "q"), (1, None, "b", "p"),
                          (1, None, "b", "q"), (2, "x", "c", None), (3, "y", None, "r")])


def test_drop_columns_rejects_missing(spark):
    df = spark.createDataFrame([(1,)], "a int")
    try:
        drop_columns(df, ["b"])
    except ValueError:
        return
    raise AssertionError("missing column was not reported")


def test_latest_version_keeps_ties_and_skips_null(spark):
    rows = [("k1", T0, 1), ("k1", T0 + dt.timedelta(days=1), 2),
            ("k1", T0 + dt.timedelta(days=1), 3), ("k2", None, 4), (None, T0, 5),
            (None, T0 + dt.timedelta(hours=1), 6)]
    df = spark.createDataFrame(rows, "k string, load_date timestamp_ntz, v int")
    got = sorted(r["v"] for r in latest_version(df, "k").collect())
    assert got == [2, 3, 6]


def test_validity_intervals_half_open(spark):
    rows = [(1, "a", T0), (2, "a", T0 + dt.timedelta(days=2)),
            (3, "a", T0 + dt.timedelta(days=2)), (4, "a", T0 + dt.timedelta(days=5)),
            (5, None, T0), (6, "b", None)]
    df = spark.createDataFrame(rows, "id int, k string, ts timestamp_ntz")
    got = {r["id"]: (r["valid_to"], r["is_current"])
           for r in validity_intervals(df, ["k"], "ts").collect()}
    assert got == {1: (T0 + dt.timedelta(days=2), False),
                   2: (T0 + dt.timedelta(days=5), False),
                   3: (T0 + dt.timedelta(days=5), False),
                   4: (None, True), 5: (None, True)}


def _hot_rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if i % 3 == 0 else rnd.choice(["a", "b", "c", None])
        v = None if rnd.random() < 0.05 else round(rnd.uniform(0, 1000), 2)
        rows.append((g, v))
    rows += [("empty", None), ("empty", None), ("one", 5.0)]
    return rows


def test_exact_quantiles_match_numpy(spark):
    rows = _hot_rows()
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r["g"]: (r["n"], r["q1"], r["q2"], r["q3"]) for r in
           P.exact_quantiles(df, "v", [0.25, 0.5, 0.75], ["g"], ["q1", "q2", "q3"]).collect()}
    groups = {g for g, _ in rows}
    assert set(got) == groups
    for g in groups:
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        if len(vals) == 0:
            assert got[g] == (0, None, None, None)
            continue
        exp = np.quantile(vals, [0.25, 0.5, 0.75], method="linear")
        assert got[g][0] == len(vals)
        assert np.allclose(got[g][1:], exp, rtol=1e-12, atol=1e-9)


def test_exact_quantiles_global_small(spark):
    df = spark.createDataFrame([(10.0,), (20.0,), (30.0,), (100.0,), (None,)], "v double")
    r = P.exact_quantiles(df, "v", [0.25, 0.5, 0.75], names=["q1", "q2", "q3"]).first()
    assert (r["q1"], r["q2"], r["q3"]) == (17.5, 25.0, 47.5)


def test_group_rank_is_dense_per_group(spark):
    rows = [(g, float(i)) for i, g in enumerate(["x"] * 50 + ["y"] * 7 + [None] * 3)]
    ranked = P.group_rank(spark.createDataFrame(rows, "g string, v double").repartition(5),
                          ["g"], [F.col("v").desc()], "rank")
    by_group = {}
    for r in ranked.collect():
        by_group.setdefault(r["g"], []).append((r["rank"], r["v"]))
    for g, pairs in by_group.items():
        pairs.sort()
        assert [p[0] for p in pairs] == list(range(1, len(pairs) + 1))
        assert [p[1] for p in pairs] == sorted((p[1] for p in pairs), reverse=True)


def test_value_counts_ranks(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (3,), (3,), (None,)], "x int")
    got = [tuple(r) for r in P.value_counts(df, "x").orderBy("rank").collect()]
    assert got == [(1, 2, 1), (3, 2, 2), (2, 1, 3)]


def test_sample_rows_reproducible_across_partitionings(spark):
    df = spark.range(500).select(F.col("id").alias("k"), (F.col("id") * 3).alias("v"))
    a = sorted(r["k"] for r in P.sample_rows(df.repartition(3), 20, 11, ["k"]).collect())
    b = sorted(r["k"] for r in P.sample_rows(df.repartition(9), 20, 11, ["k"]).collect())
    c = sorted(r["k"] for r in P.sample_rows(df, 20, 12, ["k"]).collect())
    assert a == b and len(set(a)) == 20 and a != c
    assert P.sample_rows(df.limit(5), 20, 1, ["k"]).count() == 5


def test_quality_checks_find_damage(spark):
    # A made-up, deliberately damaged vault: a repeated link, a satellite and a
    # link pointing at missing hub keys, and NULL keys.
    hub = spark.createDataFrame([("p1", "k1"), ("p2", "k2")], "person_hash string, x string")
    sat = spark.createDataFrame([("p1",), ("p3",), (None,)], "person_hash string")
    link = spark.createDataFrame([("l1", "p1", "d1"), ("l1", "p1", "d1"), (None, "p9", None)],
                                 "l_person_declaration_hash string, person_hash string,"
                                 " declaration_hash string")
    dhub = spark.createDataFrame([("d1",)], "declaration_hash string")
    vault = {"h_person": hub, "h_declaration": dhub, "s_person": sat,
             "l_person_declaration": link}
    pk = [tuple(r) for r in Q.check_primary_keys(vault).collect()]
    assert pk == [("l_person_declaration", "l_person_declaration_hash", "l1", 2)]
    fk = sorted(tuple(r) for r in Q.check_foreign_keys(vault).collect())
    assert fk == [("l_person_declaration", "person_hash", "p9", 1),
                  ("s_person", "person_hash", "p3", 1)]
    nn = {(r[0], r[1]): r[2] for r in Q.check_not_null(vault).collect()}
    assert nn[("s_person", "person_hash")] == 1
    assert nn[("l_person_declaration", "declaration_hash")] == 1
    assert nn[("h_person", "person_hash")] == 0


def test_feed_without_a_declared_column_is_refused(spark, small_root, tmp_path):
    from sparkvault.sources.feeds import read_feed
    read_feed(spark, small_root, "cars").drop("family").write.parquet(str(tmp_path / "cars.parquet"))
    with pytest.raises(ValueError, match="family"):
        read_feed(spark, str(tmp_path), "cars")


def test_csv_columns_follow_the_header(spark, tmp_path):
    from pyspark.sql.types import _parse_datatype_string as schema

    from sparkvault.sources.csv import scan_csv_tokens, scan_feed, sink_csv
    sink_csv(spark.createDataFrame([("x", 1)], "b string, a int"), str(tmp_path / "f"), sep=";")
    for scan in (scan_feed, scan_csv_tokens):
        assert scan(spark, str(tmp_path / "f"), schema("a int, b string"), sep=";").first() == (1, "x")
        with pytest.raises(ValueError, match="c"):
            scan(spark, str(tmp_path / "f"), schema("a int, c string"), sep=";")


def test_previous_in_group_matches_window_on_hot_group(spark):
    from pyspark.sql import Window

    from sparkvault.operators.history import previous_in_group
    rnd = random.Random(3)
    # One group holds most rows; NULL is a group of its own.
    rows = [(("hot" if i % 4 else rnd.choice(["a", "b", None])), i, rnd.randint(0, 5))
            for i in range(4000)]
    df = spark.createDataFrame(rows, "g string, t int, v int").repartition(6)
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    got = previous_in_group(df, ["g"], ["t"], ["v", "t"])
    w = Window.partitionBy("g").orderBy("t")
    exp = df.select("*", F.lag("v").over(w).alias("prev_v"), F.lag("t").over(w).alias("prev_t"))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    def norm(r):
        return tuple("<null>" if x is None else str(x) for x in r)
    assert sorted(map(norm, got.collect())) == sorted(map(norm, exp.collect()))




def test_a_frequent_value_does_not_gather_in_one_task(spark):
    """Half of all rows have one value; weights stand for repeated rows."""
    rnd = random.Random(5)
    rows = [("a" if i % 3 else None, 7.0 if i % 2 else float(rnd.randint(0, 300)), rnd.randint(1, 4)) for i in range(6000)]
    df = spark.createDataFrame(rows + [("empty", None, 3)], "g string, v double, n int").repartition(4)
    found = {r["g"]: tuple(r)[1:] for r in P.exact_quantiles(df, "v", [0.25, 0.5, 0.9], ["g"], weight="n").collect()}
    for group in ("a", None):
        values = np.repeat([v for g, v, _ in rows if g == group], [n for g, _, n in rows if g == group])
        assert found[group][0] == len(values)
        np.testing.assert_allclose(found[group][1:], np.quantile(values, [0.25, 0.5, 0.9]))
    assert found["empty"] == (0, None, None, None)
    counts = {r["value"]: r["count"] for r in P.value_counts(df, "v", weight="n").collect()}
    assert counts[7.0] == sum(n for _, v, n in rows if v == 7.0)


def test_a_household_with_a_third_of_all_records_is_split(spark):
    """Many records lack name and year; they match each other in every feed."""
    from sparkvault.operators.consolidate import heavy_keys, merge_heavy
    rnd = random.Random(11)

    def records(n, column):
        keys = [(None, "x") if i % 3 == 0 else (None, None) if i % 50 == 1 and column == "l" else (rnd.randint(0, 900), "x") for i in range(n)]
        return spark.createDataFrame([(*k, i) for i, k in enumerate(keys)], f"k1 int, k2 string, {column} int").repartition(3)

    left, right = records(3000, "l"), records(2400, "r")
    found, share = heavy_keys({"l": left, "r": right}, ["k1", "k2"])
    assert share == 3000 // 8 and all(max(n.values()) > 700 for n in found.values())
    parts = {key: (1 + n // share, 1 + found["r"].get(key, 0) // share) for key, n in found["l"].items()}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        merged = materialize(merge_heavy(left, right, ["k1", "k2"], ["k1", "k2"], parts).withColumn("task", F.spark_partition_id()))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert rows_of(merged.drop("task")) == rows_of(null_safe_merge(left, right, ["k1", "k2"]))
    heavy = sorted(n for _, n in merged.where("k1 is null and l is not null and r is not null").groupBy("task").count().collect())
    assert len(heavy) > 3 and heavy[-1] <= 4 * heavy[len(heavy) // 2]


def test_rows_of_heavy_keys_that_match_nothing_are_kept(spark):
    from sparkvault.operators.consolidate import merge_heavy
    left = spark.createDataFrame([(1, "a", i) for i in range(5)] + [(2, "b", 9)], "k int, m string, l int")
    right = spark.createDataFrame([(1, "c", i) for i in range(4)] + [(1, "a", 7)], "k int, m string, r int")
    heavy = left.select(F.xxhash64("k")).first()[0]
    merged = merge_heavy(left, right, ["k", "m"], ["k"], {heavy: (3, 2)})
    assert rows_of(merged) == rows_of(null_safe_merge(left, right, ["k", "m"]))


def test_tables_gathered_by_household_merge_as_one_after_the_other(spark):
    """NULL keys and members match each other; the last table matches all members."""
    from sparkvault.operators.consolidate import merge_gathered
    rnd = random.Random(17)

    def records(column, n, member=True):
        rows = [(rnd.choice([None, 1, 2, 3, 4]), rnd.choice([None, "a", "b"]), i) for i in range(n)]
        df = spark.createDataFrame(rows, f"k int, m string, {column} int")
        return df if member else df.drop("m")

    tables = {"x": records("x", 9), "y": records("y", 7), "z": records("z", 4, False).unionByName(spark.createDataFrame([(9, 9)], "k int, z int"))}
    merged = merge_gathered(tables, ["k"], "m")
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    expected = null_safe_merge(null_safe_merge(tables["x"], tables["y"], ["k", "m"]), tables["z"], ["k"])
    assert rows_of(merged) == rows_of(expected.select(*merged.columns))


def test_the_number_of_gathering_tasks_follows_the_rows(spark, small_root, monkeypatch):
    from sparkvault.operators import consolidate
    from sparkvault.sources.feeds import read_feeds
    monkeypatch.setattr(consolidate, "GATHERED_ROWS", 100)
    rows = sum(df.count() for df in read_feeds(spark, small_root).values())
    assert D.wide_table(spark, small_root).rdd.getNumPartitions() == 1 + rows // 100


def test_hashes_are_staged_as_bytes_and_returned_as_text(spark, small_root):
    from sparkvault.operators import vault as V
    wide = D.wide_table(spark, small_root, columns=D.VAULT_COLUMNS)
    staged = D.stage_for_vault(wide)
    assert {t for c, t in staged.dtypes if c.endswith("_hash")} == {"binary"}
    assert "person_business_key" not in staged.columns
    compact, plain = D.build_vault(None, staged=materialize(staged)), V.build_tables(D.stage_wide(wide), D.MODEL)
    for name in ("h_declaration", "l_person_declaration"):
        assert rows_of(compact[name]) == rows_of(plain[name])


def test_key_checks_report_byte_hashes_as_text(spark, small_root):
    from sparkvault.operators import quality as Q
    from sparkvault.plans import warehouse as W
    for check in (Q.check_primary_keys, Q.check_foreign_keys):
        found = []
        for as_bytes in (False, True):
            vault = W.vault_tables(spark, small_root, distinct_links=False, as_bytes=as_bytes)
            found.append(rows_of(check(vault | {"h_person": vault["h_person"].limit(0)})))
        assert found[0] and found[0] == found[1]
