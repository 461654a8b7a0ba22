"""Sinks and sources: CSV round trips, catalog refresh and merge."""

import datetime as dt
import os
import tempfile

import pytest

from sparkvault.plans import warehouse as W
from sparkvault.sources.csv import scan_csv_tokens, scan_feed, sink_csv
from sparkvault.sources.feeds import FEED_SCHEMAS, read_feed, read_feeds

TS = dt.datetime(2020, 5, 10, 9, 54, 12, 762786)

# Made-up records with separators, quotes, line breaks, blanks and tokens.
ODD_RECORDS = [
    (1, 2019, "Agency; one", 'Name "quoted"', "pos\nline", None, "чиновник", "flat",
     "sole", "54,3", "Россия", TS),
    (2, None, " lead", "trail ", "", "std", None, "NA", "N/A", "нет данных", " NA", None),
    (3, 2020, "a,b", "null", "None", "-", "nan", "1.2.3", "#N/A", ".", "-", TS),
]


def _own(spark):
    return spark.createDataFrame(ODD_RECORDS, FEED_SCHEMAS["own_realty"])


def test_scan_feed_round_trip_keeps_text(spark):
    path = tempfile.mkdtemp(prefix="feedcsv-")
    src = _own(spark)
    sink_csv(src, path, sep=";")
    got = {r["own_id"]: tuple(r) for r in scan_feed(spark, path, src.schema, ";").collect()}
    for row in ODD_RECORDS:
        expected = tuple(None if v == "" else v for v in row)
        assert got[row[0]] == expected


def test_scan_csv_tokens_turns_tokens_into_null(spark):
    path = tempfile.mkdtemp(prefix="tokcsv-")
    sink_csv(_own(spark), path, sep=",")
    got = {r["own_id"]: r for r in scan_csv_tokens(spark, path, FEED_SCHEMAS["own_realty"],
                                                   ",").collect()}
    assert got[2]["type"] is None and got[2]["own_type"] is None
    assert got[2]["country"] == " NA" and got[2]["position"] is None
    assert got[3]["name"] is None and got[3]["position"] is None
    assert got[3]["family"] is None and got[3]["own_type"] is None
    assert got[3]["position_standard"] == "-" and got[3]["type"] == "1.2.3"
    assert got[1]["published_at"] == TS


def test_sink_overwrites(spark, small_root):
    path = os.path.join(tempfile.mkdtemp(prefix="twice-"), "out")
    cars = read_feed(spark, small_root, "cars")
    sink_csv(cars, path)
    sink_csv(cars, path)
    assert scan_feed(spark, path, cars.schema).count() == cars.count()


def test_exported_wide_table_is_compressed(spark, small_root, tmp_path):
    target = tmp_path / "wide"
    assert W.sink_csv_roundtrip(spark, small_root, str(target)).count() == W.consolidate_feeds(spark, small_root).count()
    files = list(target.glob("part-*"))
    assert files and all(file.name.endswith(".csv.gz") for file in files)


def test_mart_hashes_are_sorted_as_bytes_and_stored_as_text(spark, small_root):
    mart = W.D.dashboard_mart(W.vault_tables(spark, small_root, as_bytes=True), as_bytes=True)
    assert dict(mart.dtypes)["person_hash"] == "binary"
    stored = dict(W.publish_serving(mart, "serving_of_bytes").dtypes)
    assert stored["declaration_hash"] == stored["person_hash"] == "string"


def _text_feeds(spark, root, folder, change=None):
    """The feeds as ``;``-separated files; ``change`` alters one before it is written."""
    files = {}
    for name, df in read_feeds(spark, root).items():
        files[name] = os.path.join(folder, name)
        sink_csv(change(name, df) if change else df, files[name])
    return files


def test_ingest_fails_on_a_missing_column_before_writing(spark, small_root, tmp_path):
    files = _text_feeds(spark, small_root, str(tmp_path),
                        lambda name, df: df.drop("diff_monthly_income_child") if name == "incomes" else df)
    with pytest.raises(ValueError, match="diff_monthly_income_child"):
        W.ingest_feed_files(spark, files, str(tmp_path / "wide"))
    assert not (tmp_path / "wide").exists()


def test_yearly_refresh_leaves_other_years_files(spark, small_root):
    feeds, table = read_feeds(spark, small_root), "serving_by_year_test"
    W.refresh_serving_years(feeds, feeds, table, dt.datetime(2022, 1, 1))
    before = {f for f in spark.table(table).inputFiles()}
    rows = spark.table(table).count()
    W.refresh_serving_years(feeds, {"cars": feeds["cars"].where("year = 2020")}, table)
    after = spark.table(table)
    assert after.count() == rows
    kept = {f for f in before if "year=2020" not in f}
    assert kept and kept <= set(after.inputFiles())
    assert {r[0] for r in after.where("declaration_load_date > '2022-01-01'").select("year").distinct().collect()} == {2020}
    W.refresh_serving_years(feeds, {"cars": feeds["cars"].limit(0)}, table)
    assert set(spark.table(table).inputFiles()) == set(after.inputFiles())
