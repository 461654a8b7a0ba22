"""Declared schemas of the raw declaration feeds and their readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns every feed shares; they identify whose declaration a record is.
JOIN_KEYS = ("year", "state_agency", "name", "position", "position_standard")
# The asset feeds add the household member.
MEMBER_KEYS = JOIN_KEYS + ("family",)

ROLES = ("official", "spouse", "child")
MEASURES = ("total", "other", "base", "monthly")
# The twelve income measures, measure-major and role-minor.
INCOME_MEASURES = tuple(f"{m}_income_{r}" for m in MEASURES for r in ROLES)
# Obsolete comparison columns the cleaned data drops.
OBSOLETE_INCOME_COLUMNS = tuple(f"diff_monthly_income_{r}" for r in ROLES)

_S, _I, _L = T.StringType(), T.IntegerType(), T.LongType()
_TS = T.TimestampNTZType()
_MONEY, _COEF = T.DecimalType(18, 2), T.DecimalType(8, 4)


def _fields(*pairs) -> list[T.StructField]:
    return [T.StructField(n, t, True) for n, t in pairs]


_KEY_FIELDS = _fields(("year", _I), ("state_agency", _S), ("name", _S),
                      ("position", _S), ("position_standard", _S))
_MEMBER_FIELDS = _KEY_FIELDS + _fields(("family", _S))

FEED_SCHEMAS: dict[str, T.StructType] = {
    "own_realty": T.StructType(
        _fields(("own_id", _L)) + _MEMBER_FIELDS
        + _fields(("type", _S), ("own_type", _S), ("meters", _S), ("country", _S),
                  ("published_at", _TS))),
    "use_realty": T.StructType(
        _fields(("use_id", _L)) + _MEMBER_FIELDS
        + _fields(("use_type", _S), ("use_meters", _S), ("use_country", _S),
                  ("published_at", _TS))),
    "cars": T.StructType(
        _fields(("car_id", _L)) + _MEMBER_FIELDS
        + _fields(("car", _S), ("car_brands", _S), ("published_at", _TS))),
    "incomes": T.StructType(
        _fields(("income_id", _L)) + _KEY_FIELDS
        + _fields(("state_agency_short", _S), ("state_agency_full", _S),
                  ("position_category", _S), ("position_group", _S),
                  ("gender", _S), ("married", _S), ("children", _I), ("extra", _S),
                  ("coef", _COEF))
        + _fields(*[(m, _MONEY) for m in INCOME_MEASURES + OBSOLETE_INCOME_COLUMNS])
        + _fields(("published_at", _TS))),
}

LABELS_SCHEMA = T.StructType([T.StructField("column_name", _S, False),
                              T.StructField("label", _S, False)])

# Record id column of each feed.
FEED_IDS = {"own_realty": "own_id", "use_realty": "use_id", "cars": "car_id",
            "incomes": "income_id"}
# Prefix of each feed's publication time in the wide table.
FEED_PREFIX = {"own_realty": "own", "use_realty": "use", "cars": "car",
               "incomes": "income"}
ASSET_FEEDS = ("own_realty", "use_realty", "cars")
FEEDS = ASSET_FEEDS + ("incomes",)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one feed from ``root`` with its declared schema.

    Reading with the declared schema (not inferring) keeps types stable
    across deliveries; only the declared columns are scanned and Catalyst
    prunes further to what a query uses.  A declared column that the file
    lacks is an error: it would otherwise read as NULL.
    """
    path = table_path(root, name)
    missing = set(FEED_SCHEMAS[name].names) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{name} lacks the columns {sorted(missing)}")
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(path)


def read_feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_feed(spark, root, name) for name in FEEDS}


def read_labels(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(LABELS_SCHEMA).parquet(table_path(root, "field_labels"))
