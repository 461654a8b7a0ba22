"""Approximate queries against exact answers computed by brute force."""

import math

import numpy as np

from sparkvault.plans import declarations as D
from sparkvault.plans import reports as R
from sparkvault.sources.feeds import read_feed


def test_approx_quartiles_within_rank_bounds(spark, small_root):
    got = R.approx_income_quartiles(spark, small_root).first()
    values = np.sort(np.array([float(r[0]) for r in D.wide_table(spark, small_root)
                               .select("monthly_income_official").collect()
                               if r[0] is not None]))
    n = len(values)
    for p, est in ((0.25, got["q1"]), (0.5, got["median"]), (0.75, got["q3"])):
        lo = values[max(1, math.floor((p - 0.01) * n)) - 1]
        hi = values[min(n, math.ceil((p + 0.01) * n)) - 1]
        assert lo <= est <= hi
    assert got["q1"] <= got["median"] <= got["q3"]


def test_approx_distinct_officials_within_five_percent(spark, odd_root):
    got = {(r[0], r[1]): r[2] for r in R.approx_distinct_officials(spark, odd_root).collect()}
    exact = {}
    for r in read_feed(spark, odd_root, "incomes").select("state_agency", "year",
                                                          "name").collect():
        exact.setdefault((r[0], r[1]), set())
        if r[2] is not None:
            exact[(r[0], r[1])].add(r[2])
    assert set(got) == set(exact)
    for key, names in exact.items():
        if not names:
            assert got[key] == 0
        else:
            assert abs(got[key] - len(names)) <= 0.05 * len(names)


def test_car_brand_counts_by_brute_force(spark, small_root):
    import json
    expected = {}
    for r in read_feed(spark, small_root, "cars").select("car_brands").collect():
        text = r[0]
        if text is None:
            continue
        try:
            brands = json.loads(text.replace("'", '"'))
        except ValueError:
            continue
        if isinstance(brands, list) and all(isinstance(b, str) for b in brands):
            for b in set(brands):
                expected[b] = expected.get(b, 0) + 1
    got = {r[0]: r[1] for r in R.car_brand_counts(spark, small_root).collect()}
    assert got == expected
