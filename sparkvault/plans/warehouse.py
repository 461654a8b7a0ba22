"""Warehouse jobs over a folder of feed tables.

Each public function takes a ``SparkSession`` and ``root``, the folder that
holds the feed tables (``own_realty``, ``use_realty``, ``cars``, ``incomes``
and ``field_labels`` as Parquet), and returns a DataFrame.  Jobs that store
tables write to the session catalog or below the shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkvault.functions.expressions import split_key_part
from sparkvault.functions.keys import business_key, link_hash
from sparkvault.operators import mart as M
from sparkvault.operators.quality import check_not_null as _check_not_null
from sparkvault.operators.vault import hash_text, hash_texts, order_key
from sparkvault.plans import declarations as D
from sparkvault.session import CODEC, checkpoint_dir, materialize, work_tables_removed
from sparkvault.sources import catalog as C
from sparkvault.sources.csv import scan_csv_tokens, scan_feed, sink_csv
from sparkvault.sources.feeds import ASSET_FEEDS, FEED_IDS, FEED_SCHEMAS, FEEDS, read_feeds
from sparkvault.sources.versions import publish_together
from sparkvault.spec import DEFAULT_LOAD_DATE

SERVING_TABLE = "dm_dashboard_serving"
SERVING_ORDER = ("year", "ministry", "position")
MART_KEY = ("declaration_hash", "person_hash")
SERVING_COLUMNS = M.MART_COLUMNS + ("avg_property_size", "has_foreign_property")

_STAGE_PERSON_COLS = ("income_id", "own_id", "use_id", "car_id", "name", "gender",
                      "married", "children", "position", "state_agency_short",
                      "person_business_key", "person_hash", "load_date", "source")
_STAGE_DECL_COLS = (("income_id", "own_id", "use_id", "car_id") + D.DECLARATION_COLS
                    + ("declaration_business_key", "declaration_hash", "load_date",
                       "source"))
_STAGE_ASSET_COLS = ("income_id", "own_id", "use_id", "car_id", "asset_type",
                     "asset_business_key", "asset_hash", "type", "own_type", "meters",
                     "country", "use_type", "use_meters", "use_country", "car",
                     "car_brands", "year", "load_date", "source")


# --- consolidation -------------------------------------------------------

def wide_folder(spark: SparkSession) -> str:
    """Default folder of the written wide table, below the checkpoint folder."""
    return f"{checkpoint_dir(spark)}/sparkvault/wide"


def consolidate_feeds(spark: SparkSession, root: str, target: str | None = None
                      ) -> DataFrame:
    """Write the wide table (every member's assets with the household's income).

    The feeds are read with their declared schemas and merged in one plan;
    the result replaces ``target`` (Parquet) and is returned as read back.
    """
    return _write_wide(D.wide_table(spark, root), target)


def _write_wide(wide: DataFrame, target: str | None) -> DataFrame:
    spark = wide.sparkSession
    target = target or wide_folder(spark)
    wide.write.mode("overwrite").option("compression", CODEC).parquet(target)
    return spark.read.parquet(target)


def ingest_feed_files(spark: SparkSession, files: Mapping[str, str], target: str | None = None) -> DataFrame:
    """Write the wide table from the source system's own ``;``-separated feed files.

    ``files`` maps each feed to its file or folder.  Columns are found by
    their headers, cleaned or as the source system names them; the usual
    missing-value texts become NULL.  All four headers are checked before
    anything is written: a missing or unknown column is an error.
    """
    feeds = {name: scan_csv_tokens(spark, files[name], FEED_SCHEMAS[name], sep=";", renamed=D.source_header_names())
             for name in FEEDS}
    return _write_wide(D.consolidate_feeds(feeds), target)


def merge_asset_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Owned x used x cars per household member, without income."""
    return D.merge_asset_feeds(read_feeds(spark, root))


# --- staging -------------------------------------------------------------

def stage_person(spark: SparkSession, root: str,
                 load_date: dt.datetime = DEFAULT_LOAD_DATE) -> DataFrame:
    """Every wide row with its payload-based person key and hash."""
    return D.stage_person(D.wide_table(spark, root), load_date).select(*_STAGE_PERSON_COLS)


def stage_declaration(spark: SparkSession, root: str,
                      load_date: dt.datetime = DEFAULT_LOAD_DATE) -> DataFrame:
    """Every wide row with its income-based declaration key and hash."""
    return (D.stage_declaration(D.wide_table(spark, root), load_date)
            .select(*_STAGE_DECL_COLS))


def stage_assets(spark: SparkSession, root: str,
                 load_date: dt.datetime = DEFAULT_LOAD_DATE) -> DataFrame:
    """Tagged wide rows with asset type, key and hash."""
    return D.stage_assets(D.wide_table(spark, root), load_date).select(*_STAGE_ASSET_COLS)


def stage_person_natural(spark: SparkSession, root: str,
                         load_date: dt.datetime = DEFAULT_LOAD_DATE) -> DataFrame:
    """Every wide row keyed by the natural person key (name, agency, gender)."""
    return (D.stage_person(D.wide_table(spark, root), load_date, natural=True)
            .select("income_id", "own_id", "use_id", "car_id", "name", "state_agency",
                    "gender", "person_business_key", "person_hash", "load_date", "source"))


def stage_declaration_natural(spark: SparkSession, root: str,
                              load_date: dt.datetime = DEFAULT_LOAD_DATE) -> DataFrame:
    """Every wide row keyed per household member and year."""
    return (D.stage_declaration(D.wide_table(spark, root), load_date, natural=True)
            .select("income_id", "own_id", "use_id", "car_id", "name", "state_agency",
                    "year", "family", "declaration_business_key", "declaration_hash",
                    "load_date", "source"))


# --- the vault -----------------------------------------------------------

def vault_tables(spark: SparkSession, root: str,
                 load_date: dt.datetime = DEFAULT_LOAD_DATE,
                 published_by: dt.datetime | None = None,
                 distinct_links: bool | None = None,
                 reuse: bool = True, inclusive: bool = True, as_bytes: bool = False) -> dict[str, DataFrame]:
    """The ten vault tables of one load.

    With ``as_bytes`` hub hashes are bytes, for marts and other jobs that only join on them.

    With ``reuse`` the staged rows are computed once and kept (written to
    the checkpoint folder when one is configured) for all ten tables.
    """
    staged = D.stage_for_vault(D.wide_table(spark, root, published_by, inclusive, D.VAULT_COLUMNS),
                               load_date)
    if reuse:
        staged = materialize(staged, "staged")
    return D.build_vault(None, staged=staged, distinct_links=distinct_links, as_bytes=as_bytes)


def _vault_table(name: str):
    def job(spark: SparkSession, root: str,
            load_date: dt.datetime = DEFAULT_LOAD_DATE) -> DataFrame:
        staged = D.stage_for_vault(D.wide_table(spark, root, columns=D.VAULT_COLUMNS), load_date)
        path = f"{vault_folder(spark)}/{name}"
        D.build_vault(None, staged=staged)[name].write.mode("overwrite").option("compression", CODEC).parquet(path)
        return spark.read.parquet(path)
    job.__name__ = f"vault_{name}"
    job.__doc__ = f"Replace vault table ``{name}`` from the feeds under ``root`` and return it."
    return job


vault_h_person = _vault_table("h_person")
vault_h_declaration = _vault_table("h_declaration")
vault_h_asset = _vault_table("h_asset")
vault_s_person = _vault_table("s_person")
vault_s_declaration = _vault_table("s_declaration")
vault_s_asset_own_realty = _vault_table("s_asset_own_realty")
vault_s_asset_use_realty = _vault_table("s_asset_use_realty")
vault_s_asset_car = _vault_table("s_asset_car")
vault_l_person_declaration = _vault_table("l_person_declaration")
vault_l_declaration_asset = _vault_table("l_declaration_asset")


def vault_folder(spark: SparkSession) -> str:
    """Default folder of the vault's Parquet tables, below the checkpoint folder."""
    return f"{checkpoint_dir(spark)}/sparkvault/vault"


@work_tables_removed()
def build_vault(spark: SparkSession, root: str, target: str | None = None,
                load_date: dt.datetime = DEFAULT_LOAD_DATE,
                source: str = D.SOURCE) -> DataFrame:
    """Write the ten vault tables as Parquet folders and report their row counts.

    Each table replaces ``<target>/<table>``; rerunning with the same inputs
    gives identical contents.  The ten independent writes run as concurrent
    jobs over the one materialised staging table.  Returns (table_name,
    row_count), counted from the written files.
    """
    target = (target or vault_folder(spark)).rstrip("/")
    staged = materialize(D.stage_for_vault(D.wide_table(spark, root, columns=D.VAULT_COLUMNS), load_date, source),
                         "staged")
    tables = D.build_vault_once(staged)

    def write(name):
        def run():
            tables[name].write.mode("overwrite").option("compression", CODEC).parquet(f"{target}/{name}")
            return spark.read.parquet(f"{target}/{name}").count()
        return run

    counts = C.run_concurrently([write(n) for n in D.VAULT_TABLES])
    return spark.createDataFrame(list(zip(D.VAULT_TABLES, counts)),
                                 "table_name string, row_count bigint")


# --- the mart ------------------------------------------------------------

def dashboard_mart(spark: SparkSession, root: str,
                   load_date: dt.datetime = DEFAULT_LOAD_DATE,
                   publish: bool = True) -> DataFrame:
    """Flagship: the dashboard mart of one vault load of the feeds.

    With ``publish`` the result is also registered as the session view
    ``dm_dashboard_main`` for dashboards and SQL users.
    """
    mart = D.dashboard_mart(vault_tables(spark, root, load_date, as_bytes=True))
    if publish:
        mart.createOrReplaceTempView(D.MART_VIEW)
    return mart


def official_declarations(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard mart without its asset columns, for reports on officials' incomes."""
    return hash_texts(M.official_declarations(D.people_vault(read_feeds(spark, root))).drop("_copies"))


def point_in_time_mart(spark: SparkSession, root: str,
                       as_of: dt.datetime = dt.datetime(2022, 1, 1),
                       load_date: dt.datetime = DEFAULT_LOAD_DATE) -> DataFrame:
    """The mart from the feed records published at or before ``as_of``."""
    return D.dashboard_mart(vault_tables(spark, root, load_date, published_by=as_of, as_bytes=True))


def declaration_asset_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per declaration hub row: areas and asset counts over its linked assets."""
    vault = vault_tables(spark, root, as_bytes=True)
    totals = M.declaration_asset_totals(vault).withColumnRenamed("declaration_hash", "_d")
    zero = F.lit(0).cast(M.AREA_SUM)
    hub = vault["h_declaration"].select("declaration_hash")
    return (hub.join(totals, F.col("declaration_hash") == F.col("_d"), "left")
            .select(hash_text(hub, "declaration_hash"),
                    F.coalesce("total_own_m2", zero).cast("double").alias("total_own_m2"),
                    F.coalesce("own_properties_count", F.lit(0)).cast("bigint")
                    .alias("own_properties_count"),
                    F.coalesce("foreign_properties", F.lit(0)).cast("bigint")
                    .alias("foreign_properties"),
                    F.coalesce("total_use_m2", zero).cast("double").alias("total_use_m2"),
                    F.coalesce("car_count", F.lit(0)).cast("bigint").alias("car_count")))


def to_serving(mart: DataFrame) -> DataFrame:
    """Typed serving rows: narrow types plus average owned size and foreign flag."""
    from sparkvault.functions.expressions import positive_flag, safe_ratio
    return mart.select(
        "declaration_hash", "person_hash", F.col("year").cast("smallint").alias("year"),
        "name", "ministry", "position", "gender", "married",
        F.col("children").cast("string").alias("children"),
        *[F.col(c).cast("double").alias(c)
          for c in ("income_official", "income_spouse", "income_child", "total_own_m2")],
        F.col("own_properties_count").cast("int").alias("own_properties_count"),
        F.col("foreign_properties").cast("int").alias("foreign_properties"),
        F.col("total_use_m2").cast("double").alias("total_use_m2"),
        F.col("car_count").cast("int").alias("car_count"),
        "extra", F.col("coef").cast("double").alias("coef"), "income_category",
        F.date_trunc("second", F.col("declaration_load_date")).cast("timestamp_ntz")
        .alias("declaration_load_date"),
        safe_ratio("total_own_m2", "own_properties_count").alias("avg_property_size"),
        positive_flag("foreign_properties").alias("has_foreign_property"),
    )


def publish_serving(mart: DataFrame, table: str = SERVING_TABLE) -> DataFrame:
    """Refresh the serving table from ``mart`` unless it is empty; return its rows.

    Hashes that ``mart`` has as bytes become text after sorting.
    """
    C.refresh_if_nonempty(hash_texts(C.write_sorted(to_serving(mart), SERVING_ORDER)), table)
    return mart.sparkSession.table(table)


@work_tables_removed()
def serving_mart(spark: SparkSession, root: str, table: str = SERVING_TABLE) -> DataFrame:
    """Publish the mart to the serving table (kept when the mart is empty)."""
    return publish_serving(D.dashboard_mart(vault_tables(spark, root, as_bytes=True), as_bytes=True), table)


@work_tables_removed()
def refresh_serving_years(feeds: dict[str, DataFrame], arrived: dict[str, DataFrame], table: str,
                          load_date: dt.datetime = DEFAULT_LOAD_DATE) -> DataFrame:
    """Publish the years that newly ``arrived`` records concern; return the serving table.

    ``feeds`` holds all records, the new ones included.  Declaration and asset
    keys contain the year, and a person key is the person's attributes, so a year's mart rows depend on that
    year's records alone: only those are read and consolidated, and only
    their partitions of the table are replaced.  A NULL year is a year.
    """
    years = reduce(DataFrame.unionByName, [df.select(F.col("year").alias("_year")) for df in arrived.values()]).distinct()
    # One row per declaration year.
    affected = [r[0] for r in years.collect()]
    if affected:
        concerned = F.col("year").isin([y for y in affected if y is not None])
        if None in affected:
            concerned = concerned | F.col("year").isNull()
        wide = D.consolidate_feeds({name: df.where(concerned) for name, df in feeds.items()}, D.VAULT_COLUMNS)
        staged = materialize(D.stage_for_vault(wide, load_date), "staged")
        C.replace_partitions(to_serving(D.dashboard_mart(D.build_vault(None, staged=staged, as_bytes=True))), table, "year", SERVING_ORDER[1:])
    return feeds["incomes"].sparkSession.table(table).select(*SERVING_COLUMNS)


@work_tables_removed()
def publish_warehouse(feeds: dict[str, DataFrame], folder: str, prefix: str = "", load_date: dt.datetime = DEFAULT_LOAD_DATE) -> str:
    """Publish the vault and the mart over ``feeds`` together as one version; see ``sources.versions``."""
    staged = materialize(D.stage_for_vault(D.consolidate_feeds(feeds, D.VAULT_COLUMNS), load_date), "staged")
    vault = D.build_vault_once(staged, as_bytes=True)
    return publish_together({name: hash_texts(df) for name, df in vault.items()} | {D.MART_VIEW: D.dashboard_mart(vault)}, folder, prefix)


# --- catalog load and the mart view -------------------------------------

def _latest_sql(table: str, key: str) -> str:
    return (f"(SELECT * FROM (SELECT *, rank() OVER (PARTITION BY {key} "
            f"ORDER BY load_date DESC) AS _rk FROM {table} WHERE load_date IS NOT NULL) "
            f"WHERE _rk = 1)")


def _area_sql(c: str) -> str:
    return (f"coalesce(CASE WHEN {c} RLIKE '\\\\A(?:[0-9]+\\\\.?[0-9]*|\\\\.[0-9]+)\\\\z' "
            f"THEN try_cast({c} AS decimal(18,4)) END, CAST(0 AS decimal(18,4)))")


def _bytes_sql(table: str, prefix: str) -> str:
    """Rows of a saved vault table with hub hashes as bytes, which take half the space in a shuffle."""
    hubs = [hub.hash_col for hub in D.MODEL.hubs if hub.name in table.split("_")]
    return f"(SELECT * EXCEPT ({', '.join(hubs)}), {', '.join(f'unhex({c}) AS {c}' for c in hubs)} FROM {prefix}{table})"


def mart_view_sql(prefix: str = "") -> str:
    """Spark SQL of the dashboard mart over saved vault tables.

    Same plan shape as the DataFrame mart: links of one asset spread over
    several tasks and aggregated per declaration, latest versions by rank windows, multiplicity applied after
    the person join.
    """
    t = {n: _bytes_sql(n, prefix) for n in D.VAULT_TABLES}
    return f"""
WITH own AS {_latest_sql(t['s_asset_own_realty'], 'asset_hash')},
use AS {_latest_sql(t['s_asset_use_realty'], 'asset_hash')},
car AS {_latest_sql(t['s_asset_car'], 'asset_hash')},
assets AS (
  SELECT ha.asset_hash AS ha_hash, own.asset_hash AS own_hash, own.meters, own.country,
         use.asset_hash AS use_hash, use.use_meters, car.asset_hash AS car_hash
  FROM {t['h_asset']} ha
  LEFT JOIN own ON ha.asset_hash = own.asset_hash
  LEFT JOIN use ON ha.asset_hash = use.asset_hash
  LEFT JOIN car ON ha.asset_hash = car.asset_hash),
per_asset AS (
  SELECT ha_hash,
         sum(CASE WHEN own_hash IS NOT NULL THEN {_area_sql('meters')}
             ELSE CAST(0 AS decimal(18,4)) END) AS own_m2,
         count(own_hash) AS own_n,
         max(CAST(own_hash IS NOT NULL AND country IS NOT NULL
             AND country NOT IN ('Россия', 'Российская Федерация') AS int)) AS foreign_n,
         sum(CASE WHEN use_hash IS NOT NULL THEN {_area_sql('use_meters')}
             ELSE CAST(0 AS decimal(18,4)) END) AS use_m2,
         max(CAST(car_hash IS NOT NULL AS int)) AS car_n
  FROM assets GROUP BY ha_hash),
spread AS (SELECT *, explode(sequence(0, {M.SPREAD - 1})) AS part FROM per_asset),
links AS (
  SELECT declaration_hash, asset_hash, count(*) AS copies,
         CAST(pmod(xxhash64(declaration_hash), {M.SPREAD}) AS int) AS part
  FROM {t['l_declaration_asset']} GROUP BY declaration_hash, asset_hash),
totals AS (
  SELECT declaration_hash AS t_hash, sum(own_m2 * copies) AS own_m2, sum(own_n * copies) AS own_n,
         sum(foreign_n) AS foreign_n, sum(use_m2 * copies) AS use_m2, sum(car_n) AS car_n
  FROM links LEFT JOIN spread ON asset_hash = ha_hash AND links.part = spread.part
  GROUP BY declaration_hash),
sd AS {_latest_sql(t['s_declaration'], 'declaration_hash')},
sp AS {_latest_sql(t['s_person'], 'person_hash')},
grouped AS (
  SELECT d.declaration_hash, p.person_hash, sd.year, sp.name,
         sp.state_agency_short AS ministry, sp.position, sp.gender, sp.married,
         sp.children, sd.monthly_income_official AS income_official,
         sd.monthly_income_spouse AS income_spouse,
         sd.monthly_income_child AS income_child, sd.extra, sd.coef,
         d.load_date AS declaration_load_date,
         tt.own_m2, tt.own_n, tt.foreign_n, tt.use_m2, tt.car_n, count(*) AS copies
  FROM {t['l_person_declaration']} lpd
  JOIN {t['h_declaration']} d ON lpd.declaration_hash = d.declaration_hash
  JOIN sd ON d.declaration_hash = sd.declaration_hash
  LEFT JOIN totals tt ON d.declaration_hash = tt.t_hash
  JOIN {t['h_person']} p ON lpd.person_hash = p.person_hash
  JOIN sp ON p.person_hash = sp.person_hash
  GROUP BY d.declaration_hash, p.person_hash, sd.year, sp.name, sp.state_agency_short,
           sp.position, sp.gender, sp.married, sp.children, sd.monthly_income_official,
           sd.monthly_income_spouse, sd.monthly_income_child, sd.extra, sd.coef,
           d.load_date, tt.own_m2, tt.own_n, tt.foreign_n, tt.use_m2, tt.car_n)
SELECT lower(hex(declaration_hash)) AS declaration_hash, lower(hex(person_hash)) AS person_hash,
       year, name, ministry, position, gender, married, children, income_official, income_spouse, income_child,
       CAST(coalesce(own_m2, 0) AS double) * copies AS total_own_m2,
       CAST(coalesce(own_n, 0) * copies AS bigint) AS own_properties_count,
       CAST(coalesce(foreign_n, 0) AS bigint) AS foreign_properties,
       CAST(coalesce(use_m2, 0) AS double) * copies AS total_use_m2,
       CAST(coalesce(car_n, 0) AS bigint) AS car_count,
       extra, coef,
       CASE WHEN income_official > 543101 THEN 'high'
            WHEN income_official > 156730 THEN 'medium' ELSE 'low' END
         AS income_category,
       declaration_load_date
FROM grouped"""


@work_tables_removed()
def vault_etl_run(spark: SparkSession, root: str,
                  load_date: dt.datetime = DEFAULT_LOAD_DATE,
                  source: str = D.SOURCE) -> DataFrame:
    """Warehouse load: save the ten vault tables, then (re)create the mart view.

    Tables are saved hubs first, then links, then satellites, each replacing
    its earlier version; the view is replaced last and only stores its
    query, so reruns (also after a stop) reach the same end state.
    Returns (layer, table_name, row_count) read back from the saved tables.
    """
    staged = materialize(D.stage_for_vault(D.wide_table(spark, root, columns=D.VAULT_COLUMNS), load_date, source),
                         "staged")
    tables = D.build_vault_once(staged)
    report = C.load_layers(tables, D.VAULT_TABLES)
    C.publish_view(spark, D.MART_VIEW, mart_view_sql())
    return report


def publish_mart_view(spark: SparkSession, root: str) -> DataFrame:
    """Load the vault into the catalog and return the rows of the mart view."""
    vault_etl_run(spark, root)
    return spark.table(D.MART_VIEW)


def write_bucketed_vault(spark: SparkSession, root: str, buckets: int = 16,
                         prefix: str = "bk_") -> DataFrame:
    """Save the vault bucketed by hash key and sorted by key and load time, then
    compute the mart from the saved tables.

    Hubs and satellites are bucketed by their own hash, links by
    ``declaration_hash``; with equal bucket counts the latest-version
    windows and the declaration-keyed joins read co-partitioned files.
    """
    with work_tables_removed():
        tables = D.build_vault_once(materialize(D.stage_for_vault(D.wide_table(spark, root, columns=D.VAULT_COLUMNS)), "staged"))
        for name in D.VAULT_TABLES:
            df = tables[name]
            key = ("declaration_hash" if name.startswith("l_")
                   else next(c for c in df.columns if c.endswith("_hash")))
            C.save_bucketed(df, f"{prefix}{name}", key, buckets, (key, "load_date"))
    saved = {name: spark.table(f"{prefix}{name}") for name in D.VAULT_TABLES}
    return D.dashboard_mart(saved)


# --- dictionaries and keys ------------------------------------------------

def position_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct position combinations with a readable, unhashed id."""
    cols = ["position", "position_standard", "position_category", "position_group"]
    return (D.household_combinations(read_feeds(spark, root), cols[2:]).select(*cols).distinct()
            .withColumn("position_id", business_key(cols, "|")))


def agency_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct agency combinations; the id joins short, plain and full name."""
    cols = ["state_agency", "state_agency_short", "state_agency_full"]
    return (D.household_combinations(read_feeds(spark, root), cols[1:]).select(*cols).distinct()
            .withColumn("agency_id", business_key(
                ["state_agency_short", "state_agency", "state_agency_full"], "|")))


def split_asset_key(spark: SparkSession, root: str) -> DataFrame:
    """Each asset hub key split back into tag, descriptor and year text."""
    hub = vault_h_asset(spark, root)
    k = F.col("asset_business_key")
    return hub.select("asset_hash",
                      split_key_part(k, "tag").alias("asset_type"),
                      split_key_part(k, "descriptor").alias("descriptor"),
                      split_key_part(k, "year").alias("year_text"))


def legacy_positional_links(spark: SparkSession, root: str,
                            load_date: dt.datetime = DEFAULT_LOAD_DATE) -> DataFrame:
    """The source system's declaration-asset link, pairing rows by position.

    The k-th wide row's declaration pairs with the k-th tagged row's asset.
    Positions are global ranks in wide order, numbered from per-partition
    offsets after a range-partitioned sort.
    """
    staged = materialize(D.stage_for_vault(D.wide_table(spark, root, columns=D.VAULT_COLUMNS), load_date), "staged")
    decl = _positions(staged.select("declaration_hash", *D.WIDE_ORDER), "position")
    assets = _positions(staged.where(F.col("asset_hash").isNotNull())
                        .select(F.col("asset_hash"), *D.WIDE_ORDER), "position")
    paired = decl.join(assets.withColumnRenamed("position", "_apos"),
                       F.col("position") == F.col("_apos"), "left")
    return paired.select(
        F.col("position").cast("bigint").alias("position"),
        link_hash(hash_text(paired, "declaration_hash"), hash_text(paired, "asset_hash")).alias("l_declaration_asset_hash"),
        hash_text(paired, "declaration_hash"), hash_text(paired, "asset_hash"),
        F.lit(load_date).cast("timestamp_ntz").alias("load_date"),
        F.lit(D.SOURCE).alias("source"))


def _positions(df: DataFrame, name: str) -> DataFrame:
    """1-based rank of each row in wide order, without a single-partition step.

    Rows are range-partitioned by the order key and sorted within
    partitions; a row's rank is the number of rows in earlier partitions (a
    tiny per-partition count) plus its place in its own partition, read off
    ``monotonically_increasing_id`` (partition index in the upper bits).
    """
    ordered = (df.withColumn("_k", order_key(D.WIDE_ORDER)).repartitionByRange("_k")
               .sortWithinPartitions("_k")
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = materialize(ordered)
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so this unpartitioned window is tiny.
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_off"))
    within = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_off") + within + 1)
            .drop("_k", "_part", "_mid", "_off", *D.WIDE_ORDER))


# --- checks and diagnostics -----------------------------------------------

def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of every vault table's hash key and each link's hub keys."""
    return _check_not_null(vault_tables(spark, root))


def asset_key_skew(spark: SparkSession, root: str) -> DataFrame:
    """Linked declarations per asset key and its share of all declaration links."""
    vault = vault_tables(spark, root)
    lda = vault["l_declaration_asset"]
    per = lda.groupBy(F.col("asset_hash").alias("_a")).agg(F.count(F.lit(1)).alias("_n"))
    total = lda.select(F.count(F.lit(1))).scalar()
    return (vault["h_asset"].join(per, F.col("asset_hash") == F.col("_a"), "left")
            .withColumn("_total", total)
            .select("asset_hash", "asset_business_key",
                    F.coalesce("_n", F.lit(0)).cast("bigint").alias("declarations"),
                    F.when(F.col("_total") > 0,
                           F.coalesce("_n", F.lit(0)) / F.col("_total"))
                    .otherwise(F.lit(0.0)).alias("share")))


def person_key_fragmentation(spark: SparkSession, root: str) -> DataFrame:
    """Natural persons (name, agency, gender) split over several person keys."""
    described = D.household_combinations(read_feeds(spark, root), ("gender", "married", "children", "state_agency_short"))
    return (D.stage_person(described).select("name", "state_agency", "gender", "person_hash", "year").distinct()
            .groupBy("name", "state_agency", "gender")
            .agg(F.count_distinct("person_hash").alias("person_keys"),
                 F.count_distinct("year").alias("years"))
            .where(F.col("person_keys") > 1))


def reconcile_vault_with_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Per asset feed and year: records that reach the vault, and why others don't.

    A record is loaded when a wide row that holds it is tagged as its kind of
    asset, incomplete when it lacks what that tag needs, and hidden when all its
    wide rows are tagged as another kind.
    """
    feeds = read_feeds(spark, root)
    rules = {rule.tag: rule for rule in D.ASSET.rules}
    tags = {"own_realty": "OWN_REALTY", "use_realty": "USE_REALTY", "cars": "CAR"}
    held = [F.when(F.col(D.ASSET.type_col) == tag, F.struct(F.lit(feed).alias("_feed"), F.col(FEED_IDS[feed]).alias("_id")))
            for feed, tag in tags.items()]
    loaded = (D.stage_assets(D.consolidate_feeds(feeds)).select(F.coalesce(*held).alias("_held"))
              .select("_held.*").distinct())
    records = reduce(DataFrame.unionByName, [
        feeds[feed].select(F.lit(feed).alias("feed"), "year", F.col(FEED_IDS[feed]).alias("id"),
                           reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in rules[tags[feed]].required]).alias("complete"))
        for feed in ASSET_FEEDS])
    found = F.col("_id").isNotNull()
    return (records.join(loaded, (F.col("feed") == F.col("_feed")) & (F.col("id") == F.col("_id")), "left")
            .groupBy("feed", "year").agg(
                F.count(F.lit(1)).alias("records"), F.count_if(found).alias("loaded"),
                F.count_if(~found & ~F.col("complete")).alias("incomplete"),
                F.count_if(~found & F.col("complete")).alias("hidden")))


# --- delimited export -----------------------------------------------------

def sink_csv_roundtrip(spark: SparkSession, root: str, target: str | None = None,
                       sep: str = ";") -> DataFrame:
    """Export the wide table as headed delimited files and read them back.

    ``target`` (default: a fixed folder below the checkpoint folder) is
    replaced on every run, so writing twice leaves one copy.
    """
    target = target or f"{checkpoint_dir(spark)}/sparkvault/wide_csv"
    wide = D.wide_table(spark, root)
    sink_csv(wide, target, sep=sep, compression="gzip")
    return scan_feed(spark, target, wide.schema, sep=sep)
