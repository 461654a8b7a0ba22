"""Scalar expressions on small hand-made rows, including odd values."""

import hashlib

from pyspark.sql import functions as F

from sparkvault.functions import expressions as X
from sparkvault.functions import keys as K


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_business_key_writes_missing_parts(spark):
    got = one(spark, K.business_key(["a", "b", "c"], "_"), [("a", None, "b")],
              "a string, b string, c string")
    assert got == ["a_nan_b"]


def test_business_key_number_formats(spark):
    rows = [(2019, "1234.50", "1.1050")]
    df = spark.createDataFrame(rows, "y int, m string, c string").select(
        "y", F.col("m").cast("decimal(18,2)").alias("m"),
        F.col("c").cast("decimal(8,4)").alias("c"))
    assert df.select(K.business_key(["m", "c", "y"], "_")).first()[0] == "1234.50_1.1050_2019"


def test_hash_matches_hashlib_and_keeps_null(spark):
    text = "Россия_2019"
    got = one(spark, K.hash_key("t"), [(text,), (None,)], "t string")
    assert got == [hashlib.sha256(text.encode("utf-8")).hexdigest(), None]


def test_link_hash_order_and_null(spark):
    got = one(spark, K.link_hash("a", "b"), [("x", "y"), ("y", "x"), ("x", None)],
              "a string, b string")
    assert got[0] == hashlib.sha256(b"xy").hexdigest()
    assert got[0] != got[1]
    assert got[2] is None


def test_parse_area_readable_texts(spark):
    texts = ["45", "45.5", ".5", "5.", "00012.34567"]
    got = one(spark, X.parse_area("t"), [(t,) for t in texts], "t string")
    assert [float(g) for g in got] == [45.0, 45.5, 0.5, 5.0, 12.3457]


def test_parse_area_unreadable_texts_are_zero(spark):
    texts = ["45,5", "-3", "1e3", "1.2.3", ".", "", " 12", "12\n", "нет данных", None]
    got = one(spark, X.parse_area("t"), [(t,) for t in texts], "t string")
    assert all(float(g) == 0.0 for g in got)


def test_is_foreign_exact_comparison(spark):
    texts = ["Россия", "Российская Федерация", None, "россия", "Испания", "Россия "]
    got = one(spark, X.is_foreign("c"), [(t,) for t in texts], "c string")
    assert [bool(g) for g in got] == [False, False, False, True, True, True]


def test_income_band_cuts_are_strict(spark):
    values = [600000, 543101, 156731, 156730, 1000, None]
    got = one(spark, X.income_band("v"), [(v,) for v in values], "v int")
    assert got == ["high", "medium", "medium", "low", "low", "low"]


def test_parse_json_list(spark):
    texts = ['["A","B"]', "['A', 'B']", "[]", ' [ "x" ] ', "A", None, "[1, 2]",
             '["a", 1]', '{"a": 1}', '["a"] trailing']
    got = one(spark, X.parse_json_list("t"), [(t,) for t in texts], "t string")
    assert got[0] == ["A", "B"]
    assert got[1] == ["A", "B"]
    assert got[2] == []
    assert got[3] == ["x"]
    assert got[4:] == [None] * 6


def test_safe_ratio_and_flag(spark):
    df = spark.createDataFrame([(150.5, 2), (0.0, 0), (None, None)], "n double, d bigint")
    got = df.select(X.safe_ratio("n", "d"), X.positive_flag("d")).collect()
    assert [tuple(r) for r in got] == [(75.25, 1), (0.0, 0), (None, None)]


def test_family_roles(spark):
    texts = ["чиновник", " Супруг(a) ", "супруг(а)", "супруга", "ребенок",
             "несовершеннолетний ребенок", "супруг", None, "несовершеннолетний  ребенок"]
    got = one(spark, X.family_role("f"), [(t,) for t in texts], "f string")
    assert got == ["official", "spouse", "spouse", "spouse", "child", "child", None, None,
                   None]


def test_split_key_parts_keep_descriptor_whole(spark):
    keys = ["CAR|Lada|2019", "OWN_REALTY|a|b|nan", None]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = df.select(*[X.split_key_part("k", p) for p in ("tag", "descriptor", "year")]).collect()
    assert [tuple(r) for r in got] == [("CAR", "Lada", "2019"),
                                       ("OWN_REALTY", "a|b", "nan"), (None, None, None)]


def test_source_headers_are_normalised(spark):
    from sparkvault.plans.declarations import normalise_source_headers
    # Made-up header set as the source system spells it (Latin 'a' for spouse).
    cols = ["income_чиновник", "income_супруг(a)", "source_sum_ребенок",
            "income_month_const_супруг(a)", "income_diff_month_const_чиновник", "year"]
    df = spark.createDataFrame([tuple(range(len(cols)))], cols)
    assert normalise_source_headers(df).columns == [
        "total_income_official", "total_income_spouse", "other_income_child",
        "monthly_income_spouse", "diff_monthly_income_official", "year"]
    both = spark.createDataFrame([(1, 2)], ["income_супруг(a)", "income_супруга"])
    try:
        normalise_source_headers(both)
    except ValueError:
        return
    raise AssertionError("ambiguous spouse headers were accepted")


def test_command_line_lists_the_main_jobs():
    from sparkvault.__main__ import jobs
    names = set(jobs())
    assert {"dashboard_mart", "build_vault", "consolidate_feeds", "vault_etl_run",
            "serving_mart", "income_band_counts"} <= names
    assert "vault_tables" not in names
