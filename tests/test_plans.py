"""Plan shapes: no Python on data paths, no cross products, pruned scans."""

import datetime as dt
import os
import re

import pytest

from sparkvault.operators import mart as M
from sparkvault.operators.mart import declaration_asset_totals
from sparkvault.plans import declarations as D
from sparkvault.plans import reports as R
from sparkvault.plans import warehouse as W
from tests.compare import assert_same_rows, duck
from tests.test_oracle import CASES

BANNED = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
          "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _wide(spark, root):
    return D.wide_table(spark, root)


@pytest.mark.parametrize("job", [W.dashboard_mart, _wide,
                                 R.income_quartiles_by_ministry_year, W.asset_key_skew,
                                 R.top_earners_per_ministry])
def test_no_python_or_cross_products(spark, small_root, job):
    plan = _plan(job(spark, small_root))
    for word in BANNED:
        assert word not in plan, word


def test_scan_prunes_columns_and_pushes_filters(spark, small_root):
    plan = _plan(R.foreign_property_flags(spark, small_root))
    assert "ReadSchema: struct<own_id:bigint,country:string>" in plan
    wide = D.wide_table(spark, small_root, dt.datetime(2022, 1, 1))
    assert _plan(wide).count("LessThanOrEqual(published_at") >= 4


ODD_CASES = ["consolidate_feeds", "dashboard_mart", "vault_s_person", "vault_s_declaration",
             "vault_l_declaration_asset", "duplicate_feed_records", "income_corrections",
             "validity_intervals", "latest_satellite_rows", "declaration_asset_totals",
             "income_quartiles_by_ministry_year", "year_over_year_income_change",
             "monthly_income_value_counts", "late_record_counts", "person_key_fragmentation",
             "resolve_officials", "household_asset_changes", "reconcile_vault_with_feeds"]


@pytest.fixture(scope="module")
def odd_con(odd_root):
    return duck(odd_root)


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd_tables_match_reference_sql(spark, odd_root, odd_con, name):
    # The odd copy has NULL keys, repeated rows and repeated keys.
    assert os.path.isdir(odd_root)
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_root), odd_con, sql)


def test_bucketed_vault_removes_most_mart_shuffles(spark, small_root):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled",
                                            "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        bucketed = _plan(W.write_bucketed_vault(spark, small_root))
        plain = _plan(W.dashboard_mart(spark, small_root, publish=False))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    n_bucketed = len(re.findall(r"Exchange hashpartitioning", bucketed))
    n_plain = len(re.findall(r"Exchange hashpartitioning", plain))
    assert n_bucketed * 2 <= n_plain, (n_bucketed, n_plain)


def test_links_of_one_asset_are_spread_over_tasks(spark, small_root):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    for k, v in zip(saved, ("false", "-1")):
        spark.conf.set(k, v)
    try:
        plan = _plan(declaration_asset_totals(W.vault_tables(spark, small_root)))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    joined = [line for line in plan.splitlines() if "SortMergeJoin [asset_hash" in line]
    assert len(joined) == 1 and "_copy" in joined[0]
    assert re.search(r"Exchange hashpartitioning\(asset_hash#\d+, _copy#\d+", plan)


def test_few_assets_reach_links_without_a_shuffle(spark, small_root, monkeypatch):
    vault = W.vault_tables(spark, small_root, as_bytes=True)
    by_asset = r"hashpartitioning\(asset_hash#\d+, _copy#\d+"
    few = declaration_asset_totals(vault)
    assert not re.search(by_asset, _plan(few))
    monkeypatch.setattr(M, "FEW_ASSETS", 0)
    many = declaration_asset_totals(vault)
    assert "_copy" in _plan(many)
    assert sorted(map(repr, few.collect())) == sorted(map(repr, many.collect()))
