"""Streaming jobs on deliveries that arrive out of order."""

import datetime as dt
import os
import pathlib
import tempfile

from pyspark.sql import functions as F

from sparkvault.sources.feeds import FEED_SCHEMAS, read_feed
from sparkvault.streaming.feeds import run_publication_counts
from sparkvault.streaming.history import run_declaration_history


def _deliver(spark, df, folder, name):
    df.write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def _files(folder):
    return {str(p): p.stat().st_mtime_ns for p in pathlib.Path(folder, "data").rglob("part-*")}


def _brute_force_history(rows):
    """Versions by walking each key's records in publication order."""
    by_key = {}
    for r in rows:
        if r["published_at"] is None:
            continue
        by_key.setdefault((r["name"], r["state_agency"], r["year"]), []).append(r)
    payload_cols = [c for c in FEED_SCHEMAS["incomes"].names
                    if c.endswith(("_official", "_spouse", "_child"))
                    and not c.startswith("diff_")] + ["extra", "coef", "state_agency_short",
                                                       "year"]
    out = set()
    for recs in by_key.values():
        recs.sort(key=lambda r: (r["published_at"], r["income_id"]))
        prev = object()
        for r in recs:
            p = tuple(r[c] for c in payload_cols)
            if p != prev:
                out.add(r["income_id"])
            prev = p
    return out


def test_history_is_independent_of_arrival_order(spark, small_root):
    incomes = read_feed(spark, small_root, "incomes")
    # Deliver the later half of each key first, then the earlier half.
    cut = dt.datetime(2021, 1, 1)
    late_first = incomes.where(F.col("published_at") >= cut)
    early = incomes.where((F.col("published_at") < cut) | F.col("published_at").isNull())
    root = tempfile.mkdtemp(prefix="deliveries-")
    work = tempfile.mkdtemp(prefix="history-")
    _deliver(spark, late_first, root, "incomes")
    run_declaration_history(spark, root, f"{work}/data", f"{work}/state", buckets=8)
    before = _files(work)
    _deliver(spark, early, root, "incomes")
    hist = run_declaration_history(spark, root, f"{work}/data", f"{work}/state", buckets=8)
    got = {r["income_id"] for r in hist.collect()}
    assert got == _brute_force_history(incomes.collect())
    assert hist.count() == len(got)
    after = _files(work)
    assert before and all(after.get(path) == changed for path, changed in before.items())


def test_publication_counts_match_batch(spark, small_root):
    root = tempfile.mkdtemp(prefix="deliveries-")
    work = tempfile.mkdtemp(prefix="counts-")
    feeds = ("cars", "incomes")
    for f in feeds:
        df = read_feed(spark, small_root, f)
        _deliver(spark, df.where(F.col("year") >= 2020), root, f)
    run_publication_counts(spark, root, f"{work}/out", f"{work}/state", feeds)
    for f in feeds:
        df = read_feed(spark, small_root, f)
        _deliver(spark, df.where(~(F.col("year") >= 2020) | F.col("year").isNull()), root, f)
    got = run_publication_counts(spark, root, f"{work}/out", f"{work}/state", feeds)
    expected = {}
    for f in feeds:
        for r in read_feed(spark, small_root, f).collect():
            if r["published_at"] is not None:
                k = (f, r["state_agency"], r["published_at"].date().replace(day=1))
                expected[k] = expected.get(k, 0) + 1
    assert {(r[0], r[1], r[2]): r[3] for r in got.collect()} == expected
