"""The officials' declarations model: feeds -> wide table -> vault -> mart.

Four feeds (owned realty, used realty, cars, household incomes) are merged
into one wide table, which is decomposed into a Data Vault of three hubs
(person, declaration, asset), five satellites and two links.  The dashboard
mart aggregates the vault per (declaration, person).

Keys follow the source system's conventions, lossy as they are:

* A person key is the person's whole payload (name, gender, married,
  children, position, agency abbreviation); a changed attribute makes a new
  person, and colleagues with identical figures share a declaration key.
* An asset key is only ``tag|kind|year`` - no owner, area or country - so
  all flats of one year are one asset carrying the first row's attributes.
* A wide row carries at most one asset: a car hides realty on the same row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.operators import vault as V
from sparkvault.operators.consolidate import count_keys, drop_columns, merge_gathered, merge_heavy, null_safe_merge, rename_columns
from sparkvault.operators.mart import dashboard_mart as _dashboard_mart
from sparkvault.session import materialize
from sparkvault.sources.catalog import run_concurrently
from sparkvault.sources.feeds import (
    ASSET_FEEDS, FEEDS, FEED_IDS, FEED_PREFIX, INCOME_MEASURES, JOIN_KEYS, MEMBER_KEYS,
    OBSOLETE_INCOME_COLUMNS, read_feeds,
)
from sparkvault.spec import (
    DEFAULT_LOAD_DATE, HubSpec, LinkSpec, SatelliteSpec, SubtypeRule, VaultModel,
)

SOURCE = "DECLARATIONS"

PERSON_COLS = ("name", "gender", "married", "children", "position", "state_agency_short")
DECLARATION_COLS = INCOME_MEASURES + ("extra", "coef", "state_agency_short", "year")

PERSON = HubSpec("person", key_cols=PERSON_COLS, sep="_")
DECLARATION = HubSpec("declaration", key_cols=DECLARATION_COLS, sep="_")
# Rules in priority order: a car wins over used realty, which wins over owned.
ASSET = HubSpec("asset", sep="|", year_col="year", rules=(
    SubtypeRule("CAR", "car", ("car",)),
    SubtypeRule("USE_REALTY", "use_type", ("use_type",)),
    SubtypeRule("OWN_REALTY", "type", ("type", "own_type")),
))
# Natural keys: a person by name, agency and gender; a declaration per
# household member and year.
PERSON_NATURAL = HubSpec("person", key_cols=("name", "state_agency", "gender"), sep="_")
DECLARATION_NATURAL = HubSpec(
    "declaration", key_cols=("name", "state_agency", "year", "family"), sep="_")

# Wide rows are ordered by the record ids, NULL counting as -1.
WIDE_ORDER = ("income_id", "own_id", "use_id", "car_id")

MODEL = VaultModel(
    hubs=(PERSON, DECLARATION, ASSET),
    satellites=(
        SatelliteSpec("person", PERSON_COLS),
        SatelliteSpec("declaration", DECLARATION_COLS),
        SatelliteSpec("asset", ("meters", "country", "own_type", "year"), "OWN_REALTY"),
        SatelliteSpec("asset", ("use_meters", "use_country", "use_type", "year"), "USE_REALTY"),
        SatelliteSpec("asset", ("car", "car_brands", "year"), "CAR"),
    ),
    links=(LinkSpec("person", "declaration"), LinkSpec("declaration", "asset")),
    order_cols=WIDE_ORDER,
    source=SOURCE,
)

#: Wide columns that the vault reads.
VAULT_COLUMNS = tuple(dict.fromkeys([*WIDE_ORDER, *[c for sat in MODEL.satellites for c in sat.cols],
                                     *[c for rule in ASSET.rules for c in (rule.descriptor, *rule.required)]]))

#: Officials and their declarations alone.
PEOPLE_MODEL = VaultModel(hubs=(PERSON, DECLARATION), satellites=MODEL.satellites[:2], links=MODEL.links[:1],
                          order_cols=("income_id",), source=SOURCE)

VAULT_TABLES = ("h_person", "h_declaration", "h_asset",
                "l_person_declaration", "l_declaration_asset",
                "s_person", "s_declaration", "s_asset_own_realty",
                "s_asset_use_realty", "s_asset_car")

MART_VIEW = "dm_dashboard_main"

# Role suffixes of the source system's income headers and the role each
# means.  The first spouse spelling has a Latin 'a', the second is Cyrillic.
SOURCE_ROLE_SUFFIXES = {
    "чиновник": "official",
    "супруг(a)": "spouse",
    "супруга": "spouse",
    "ребенок": "child",
}
# Source header prefixes and the measure names they become.
SOURCE_MEASURE_PREFIXES = {
    "income_": "total_income_",
    "source_sum_": "other_income_",
    "income_diff_": "base_income_",
    "income_month_const_": "monthly_income_",
    "income_diff_month_const_": "diff_monthly_income_",
}


def source_header_names() -> dict[str, str]:
    """Source system header -> cleaned column name, for every prefix and role."""
    return {f"{prefix}{suffix}": f"{measure}{role}"
            for prefix, measure in SOURCE_MEASURE_PREFIXES.items()
            for suffix, role in SOURCE_ROLE_SUFFIXES.items()}


def normalise_source_headers(df: DataFrame) -> DataFrame:
    """Rename the source system's income headers to the cleaned names.

    Both spouse spellings map to the same column; a feed carrying both for
    one measure is ambiguous and rejected.
    """
    mapping = {src: dst for src, dst in source_header_names().items() if src in df.columns}
    targets = list(mapping.values())
    clashes = sorted({t for t in targets if targets.count(t) > 1})
    if clashes:
        raise ValueError(f"several source headers map to {clashes}")
    return rename_columns(df, mapping)


def _feed_payload(df: DataFrame, feed: str, keys, columns: Sequence[str] | None = None) -> DataFrame:
    """Feed columns for the merge: keys, id, own columns, ``<prefix>_published_at``; only ``columns``, if given."""
    ident = FEED_IDS[feed]
    rest = [c for c in df.columns if c not in keys and c not in (ident, "published_at")]
    payload = df.select(*keys, ident, *rest,
                        F.col("published_at").alias(f"{FEED_PREFIX[feed]}_published_at"))
    return payload if columns is None else payload.select(*[c for c in payload.columns if c in keys or c in columns])


def _merge_feeds(feeds: dict[str, DataFrame], order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Merge feeds: a household's records meet in one task, but those of households with very many in several."""
    heavy, share, rows = count_keys({feed: feeds[feed] for feed in order}, JOIN_KEYS)
    keys = {feed: MEMBER_KEYS if feed in ASSET_FEEDS else JOIN_KEYS for feed in order}
    parts = {feed: _feed_payload(feeds[feed], feed, keys[feed], columns) for feed in order}
    found = sorted(set().union(*heavy.values()))
    if not found:
        return merge_gathered(parts, JOIN_KEYS, "family", rows)
    is_heavy = F.xxhash64(*JOIN_KEYS).isin(found)
    usual = merge_gathered({feed: df.where(~is_heavy) for feed, df in parts.items()}, JOIN_KEYS, "family", rows)
    return usual.unionByName(_merge_heavy_feeds({feed: df.where(is_heavy) for feed, df in parts.items()}, keys, heavy, share))


def _merge_heavy_feeds(feeds: dict[str, DataFrame], keys: dict[str, Sequence[str]], heavy: dict[str, dict[int, int]], share: int) -> DataFrame:
    """Merge feeds one after the other, each household split over several tasks."""
    merged, rows = None, {}
    for feed, part in feeds.items():
        own = heavy[feed]
        if merged is None:
            merged, rows = part, own
            continue
        both = rows.keys() | own.keys()
        parts = {key: (1 + rows.get(key, 0) // share, 1 + own.get(key, 0) // share) for key in both}
        merged = merge_heavy(merged, part, keys[feed], JOIN_KEYS, parts)
        # At most: all records of a household may be one member's.
        rows = {key: max(rows.get(key, 0), 1) * max(own.get(key, 0), 1) for key in both}
    return merged


def merge_asset_feeds(feeds: dict[str, DataFrame], with_times: bool = False
                      ) -> DataFrame:
    """Owned x used x cars per household member (null-safe, many-to-many).

    Without ``with_times`` the publication times are left out.
    """
    merged = _merge_feeds(feeds, ASSET_FEEDS)
    return merged if with_times else merged.drop(*[f"{FEED_PREFIX[f]}_published_at" for f in ASSET_FEEDS])


def consolidate_feeds(feeds: dict[str, DataFrame], columns: Sequence[str] | None = None) -> DataFrame:
    """The cleaned wide table: assets per member, then household income.

    Income joins on the five declaration keys (no ``family``), so it repeats
    on every member's rows.  Repeated records are kept.  The obsolete
    ``diff_monthly_income_*`` columns are dropped (missing ones are an
    error).  One plan with one shuffle, without materialisation.  ``columns``
    leaves out all others but the keys, before anything is shuffled.
    """
    incomes = drop_columns(feeds["incomes"], OBSOLETE_INCOME_COLUMNS)
    return _merge_feeds(feeds | {"incomes": incomes}, FEEDS, columns)


def household_combinations(feeds: dict[str, DataFrame], income_cols: Sequence[str]) -> DataFrame:
    """Distinct declaration keys and ``income_cols`` of the wide table.

    Feeds are reduced to distinct values before they are joined, so nothing
    is multiplied by the number of a household's assets.
    """
    assets = reduce(DataFrame.unionByName, [feeds[f].select(*JOIN_KEYS) for f in ASSET_FEEDS]).distinct()
    incomes = feeds["incomes"].select(*JOIN_KEYS, *income_cols).distinct()
    return null_safe_merge(assets, incomes, JOIN_KEYS)


def income_weights(feeds: dict[str, DataFrame], column: str) -> DataFrame:
    """(``column``, weight): the wide table's income records, and in how many wide rows each group of them appears.

    A household member has as many asset rows as its records in the three
    feeds multiply to, and an income record repeats on all of its household's
    asset rows.  So counts per key are enough, and the feeds are never joined row by row.
    """
    one_hot = [feeds[feed].select(*MEMBER_KEYS, *[F.lit(int(f == feed)).alias(f"_{f}") for f in ASSET_FEEDS]) for feed in ASSET_FEEDS]
    records = [F.greatest(F.sum(f"_{f}"), F.lit(1)) for f in ASSET_FEEDS]
    members = reduce(DataFrame.unionByName, one_hot).groupBy(*MEMBER_KEYS).agg(reduce(lambda a, b: a * b, records).alias("_rows"))
    assets = members.groupBy(*[F.col(k).alias(f"_{k}") for k in JOIN_KEYS]).agg(F.sum("_rows").alias("_rows"))
    incomes = feeds["incomes"].groupBy(*JOIN_KEYS, column).agg(F.count(F.lit(1)).alias("_n"))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in JOIN_KEYS])
    return incomes.join(assets, same, "left").select(column, (F.col("_n") * F.coalesce("_rows", F.lit(1))).alias("weight"))


def published_by(feeds: dict[str, DataFrame], moment: dt.datetime,
                 inclusive: bool = True) -> dict[str, DataFrame]:
    """Only records published at (or, if not ``inclusive``, strictly before)
    ``moment``; records without a publication time are left out.  The filter
    is pushed into the Parquet scans."""
    cutoff = F.lit(moment).cast("timestamp_ntz")
    ts = F.col("published_at")
    cond = (ts <= cutoff) if inclusive else (ts < cutoff)
    return {k: v.where(ts.isNotNull() & cond) for k, v in feeds.items()}


def wide_table(spark: SparkSession, root: str, published_by_moment: dt.datetime | None = None,
               inclusive: bool = True, columns: Sequence[str] | None = None) -> DataFrame:
    """Consolidated wide table of the feeds stored under ``root``, optionally
    as of a moment of publication, or with some ``columns`` only."""
    feeds = read_feeds(spark, root)
    if published_by_moment is not None:
        feeds = published_by(feeds, published_by_moment, inclusive)
    return consolidate_feeds(feeds, columns)


def stage_wide(wide: DataFrame, load_date: dt.datetime = DEFAULT_LOAD_DATE,
               source: str = SOURCE) -> DataFrame:
    """Wide rows with person, declaration and asset keys, hashes and audit."""
    return V.stage(wide, MODEL, load_date, source)


def stage_for_vault(wide: DataFrame, load_date: dt.datetime = DEFAULT_LOAD_DATE,
                    source: str = SOURCE) -> DataFrame:
    """Staged rows narrowed to what the vault tables read, with hashes as bytes."""
    return V.compact(stage_wide(wide, load_date, source), MODEL)


def build_vault(wide: DataFrame, load_date: dt.datetime = DEFAULT_LOAD_DATE,
                source: str = SOURCE, distinct_links: bool | None = None,
                staged: DataFrame | None = None, as_bytes: bool = False) -> dict[str, DataFrame]:
    """The ten vault tables of one load as DataFrames, keyed by table name.

    With ``as_bytes``, hub hashes stay bytes, for marts and other jobs that only join on them.
    """
    staged = stage_wide(wide, load_date, source) if staged is None else staged
    return V.build_tables(staged, MODEL, distinct_links, as_bytes=as_bytes)


def people_vault(feeds: dict[str, DataFrame], load_date: dt.datetime = DEFAULT_LOAD_DATE) -> dict[str, DataFrame]:
    """The vault's person and declaration tables, with hub hashes as bytes.

    They depend on a household's keys and income records only, so the asset
    feeds give just their distinct keys.
    """
    columns = dict.fromkeys(c for c in PERSON_COLS + DECLARATION_COLS if c not in JOIN_KEYS)
    rows = household_combinations(feeds, [*columns, "income_id"])
    staged = V.compact(V.stage(rows, PEOPLE_MODEL, load_date), PEOPLE_MODEL)
    return V.build_tables(materialize(staged, "people"), PEOPLE_MODEL, as_bytes=True)


def build_vault_once(staged: DataFrame, as_bytes: bool = False) -> dict[str, DataFrame]:
    """The ten vault tables for a job that writes them all; ``as_bytes`` as in ``build_vault``.

    Each entity's rows are stored first, and its hub and satellites read them.
    """
    entities = V.entity_tables(staged, MODEL)
    stored = run_concurrently([partial(materialize, rows, name) for name, rows in entities.items()])
    return V.build_tables(staged, MODEL, entities=dict(zip(entities, stored)), as_bytes=as_bytes)


def dashboard_mart(vault: dict[str, DataFrame], as_bytes: bool = False) -> DataFrame:
    """The dashboard mart of a declarations vault."""
    return _dashboard_mart(vault, as_bytes)


def stage_person(wide: DataFrame, load_date: dt.datetime = DEFAULT_LOAD_DATE,
                 source: str = SOURCE, natural: bool = False) -> DataFrame:
    hub = PERSON_NATURAL if natural else PERSON
    return V.stage_entity(wide, hub, load_date, source)


def stage_declaration(wide: DataFrame, load_date: dt.datetime = DEFAULT_LOAD_DATE,
                      source: str = SOURCE, natural: bool = False) -> DataFrame:
    hub = DECLARATION_NATURAL if natural else DECLARATION
    return V.stage_entity(wide, hub, load_date, source)


def stage_assets(wide: DataFrame, load_date: dt.datetime = DEFAULT_LOAD_DATE,
                 source: str = SOURCE) -> DataFrame:
    """Tagged wide rows with ``asset_type``, ``asset_business_key``, ``asset_hash``."""
    staged = V.stage_entity(wide, ASSET, load_date, source)
    return staged.where(F.col(ASSET.type_col).isNotNull())
