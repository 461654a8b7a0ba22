"""Timelines, posts, running statistics and lookups against plain Python answers."""

import datetime as dt
import re
from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkvault.plans import positions, timeline
from sparkvault.plans.running_profile import running_income_profile
from sparkvault.sources.feeds import FEED_IDS, read_feeds
from sparkvault.sources.lookup import lookup, store_for_lookup


@pytest.fixture(scope="module")
def records(spark, small_root):
    return {feed: [r.asDict() for r in df.collect()] for feed, df in read_feeds(spark, small_root).items()}


def test_timeline_shows_what_was_known_at_each_moment(spark, small_root, records):
    known = defaultdict(list)
    for feed in ("incomes", "own_realty", "cars"):
        for r in records[feed]:
            if None not in (r["year"], r["state_agency"], r["name"], r["published_at"]):
                known[r["year"], r["state_agency"], r["name"]].append((r["published_at"], feed, r))
    expected = []
    for key, found in known.items():
        periods = []
        for moment in sorted({t for t, _, _ in found}):
            sofar = [(t, feed, r) for t, feed, r in found if t <= moment]
            incomes = [(t, r["income_id"], r["monthly_income_official"]) for t, feed, r in sofar if feed == "incomes"]
            state = (max(incomes, key=lambda x: x[:2])[2] if incomes else None,
                     len({tuple(r[c] for c in ("family", "type", "own_type", "meters", "country")) for _, f, r in sofar if f == "own_realty"}),
                     len({(r["family"], r["car"]) for _, f, r in sofar if f == "cars"}))
            if not periods or periods[-1][1] != state:
                periods.append((moment, state))
        ends = [start for start, _ in periods[1:]] + [None]
        expected += [(*key, start, end, *state) for (start, state), end in zip(periods, ends)]
    found = timeline.declaration_timeline(spark, small_root)
    assert found.columns == ["year", "state_agency", "name", "valid_from", "valid_to", "monthly_official", "properties", "cars"]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))


def test_missing_positions_and_pay_by_post(spark, small_root, records):
    clean = lambda text: re.sub("[ \t\r\n\xa0]+", " ", text.lower()).strip()
    counts = defaultdict(Counter)
    for rows in records.values():
        for r in rows:
            if r["position"] is not None and r["position_standard"] is not None:
                counts[clean(r["position"])][r["position_standard"]] += 1
    usual = {p: min(c, key=lambda s: (-c[s], s)) for p, c in counts.items()}

    def standard(r):
        return r["position_standard"] or (usual.get(clean(r["position"])) if r["position"] is not None else None)

    found = {(r["feed"], r["record_id"]): (r["standard_position"], r["origin"]) for r in positions.fill_standard_positions(spark, small_root).collect()}
    for feed, rows in records.items():
        for r in rows:
            origin = "given" if r["position_standard"] is not None else "inferred" if standard(r) else "missing"
            assert found[feed, r[FEED_IDS[feed]]] == (standard(r), origin)
    assert {"given", "inferred"} <= {origin for _, origin in found.values()}
    # Positions made up for the test.
    other = spark.createDataFrame([(None, None), ("no such post", None)], "position string, position_standard string")
    filled = positions.with_standard_position(other, positions.usual_positions(read_feeds(spark, small_root)))
    assert {(r["standard_position"], r["origin"]) for r in filled.collect()} == {(None, "missing")}

    latest, pay = {}, defaultdict(lambda: {"ж": [], "м": []})
    for r in sorted((r for r in records["incomes"] if r["published_at"]), key=lambda r: (r["published_at"], r["income_id"])):
        if None not in (r["name"], r["state_agency"], r["year"]):
            latest[r["name"], r["state_agency"], r["year"]] = r
    for r in latest.values():
        if standard(r) and r["monthly_income_official"] is not None and (r["gender"] or "").strip().lower() in ("ж", "м"):
            pay[r["year"], standard(r)][r["gender"].strip().lower()].append(float(r["monthly_income_official"]))
    rows = positions.pay_gap_by_post(spark, small_root).collect()
    assert len(rows) == len(pay)
    for year, post, women, men, of_women, of_men, ratio in rows:
        sides = pay[year, post]
        assert (women, men) == (len(sides["ж"]), len(sides["м"]))
        for value, side in ((of_women, sides["ж"]), (of_men, sides["м"])):
            assert value == (pytest.approx(median(side)) if side else None)
        assert ratio == (pytest.approx(of_women / of_men) if of_women is not None and of_men and of_men > 0 else None)


def test_running_statistics_read_each_month_once(spark, small_root, records, tmp_path):
    incomes = [r for r in records["incomes"] if r["published_at"]]
    feed = spark.createDataFrame([tuple(r.values()) for r in records["incomes"]], read_feeds(spark, small_root)["incomes"].schema)
    early = feed.where(F.col("published_at") < dt.datetime(2020, 5, 1))
    for name, part in (("early", early), ("all", feed.where("published_at >= '2020-05-01'")), ("whole", feed)):
        part.coalesce(1).write.parquet(f"{tmp_path}/{name}/incomes.parquet")
    running_income_profile(spark, f"{tmp_path}/early", f"{tmp_path}/summaries").collect()
    # Earlier months are no longer there.
    steps = running_income_profile(spark, f"{tmp_path}/all", f"{tmp_path}/summaries").collect()
    assert sorted(map(repr, steps)) == sorted(map(repr, running_income_profile(spark, f"{tmp_path}/whole", f"{tmp_path}/once").collect()))
    assert {r["month"] for r in steps} == {r["published_at"].date().replace(day=1) for r in incomes}
    for month, n, officials, *quartiles in steps:
        sofar = [r for r in incomes if r["published_at"].date().replace(day=1) <= month]
        people = {(r["state_agency"], r["name"]) for r in sofar if r["state_agency"] is not None and r["name"] is not None}
        values = np.sort([float(r["monthly_income_official"]) for r in sofar if r["monthly_income_official"] is not None])
        assert n == len(sofar) and abs(officials - len(people)) <= 0.05 * len(people)
        for p, value in zip((0.25, 0.5, 0.75), quartiles):
            low, high = int(max(1, np.floor((p - 0.02) * len(values)))), int(min(len(values), np.ceil((p + 0.02) * len(values)) + 1))
            assert values[low - 1] <= value <= values[high - 1]


def test_lookups_skip_row_groups(spark, tmp_path):
    path = str(tmp_path / "stored")
    df = spark.range(200_000).select(F.sha2(F.col("id").cast("string"), 256).alias("first"), F.sha2(F.concat(F.lit("x"), "id"), 256).alias("second"))
    store_for_lookup(df.coalesce(1), path, ["first", "second"], group=1 << 20)
    wanted = df.orderBy("first").limit(3).collect()
    for key in ("first", "second"):
        hits = lookup(spark, path, key, [r[key] for r in wanted] + [wanted[0][key], "nobody"])
        rows = hits._jdf.queryExecution()
        assert sorted(r["first"] for r in hits.collect()) == sorted(r["first"] for r in wanted)
        rows.executedPlan().executeCollect()
        scan = rows.executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() < 100_000


def test_stored_hashes_are_text(spark, tmp_path):
    text = spark.range(100).select(F.sha2(F.col("id").cast("string"), 256).alias("a_hash"))
    store_for_lookup(text.select(F.unhex("a_hash").alias("a_hash")), str(tmp_path / "stored"), ["a_hash"])
    wanted = text.first()[0]
    assert lookup(spark, str(tmp_path / "stored"), "a_hash", [wanted]).collect() == [(wanted,)]


def test_malformed_records_are_set_aside(spark, tmp_path):
    """Each made-up record is either loaded or set aside with its text."""
    from pyspark.sql.types import _parse_datatype_string as schema

    from sparkvault.sources.quarantine import load_with_quarantine
    good = [f'{i};"line\none; two";{i}.5' for i in range(20)]
    bad = {"20;a": "fields", "21;a;1.5;x": "fields", "22;a;much": "price", "x;a;1.5": "id"}
    file = tmp_path / "things.csv"
    file.write_text("\n".join(["id;text;price", *good[:9], *bad, *good[9:]]) + "\n")
    load = lambda most: load_with_quarantine(spark, {"things": str(file)}, {"things": schema("id long, text string, price decimal(9,1)")},
                                             {"things": "id"}, str(tmp_path / "loaded"), "set_", most)
    with pytest.raises(ValueError, match="4 of 24"):
        load(0.1)
    assert not spark.catalog.tableExists("set_things")
    assert {r["record_text"]: r["reason"] for r in load(0.2).collect()} == bad
    assert sorted((r["id"], r["text"], float(r["price"])) for r in spark.table("set_things").collect()) == [(i, "line\none; two", i + 0.5) for i in range(20)]
