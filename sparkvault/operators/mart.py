"""The dashboard mart over a declarations vault.

The mart has one row per (declaration, person) link with the latest
satellite attributes and totals over the declaration's assets.  Instead of
joining every asset to every person and grouping afterwards, assets are
aggregated per declaration first (a much smaller input), and the per-group
multiplicity of the person side is applied afterwards, which keeps the
results of the join-then-group formulation also when links or satellite
versions repeat.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkvault.functions.expressions import income_band, is_foreign, parse_area
from sparkvault.operators.history import latest_version
from sparkvault.operators.vault import hash_texts
from sparkvault.session import materialize

# Decimal type used to sum parsed areas before the final cast to double, so
# sums do not depend on partitioning.
AREA_SUM = "decimal(38,4)"
# Tasks that share the links of one asset.
SPREAD = 16
# Assets whose totals every task can hold: about 20 MB.
FEW_ASSETS = 100_000

MART_COLUMNS = (
    "declaration_hash", "person_hash", "year", "name", "ministry", "position", "gender",
    "married", "children", "income_official", "income_spouse", "income_child",
    "total_own_m2", "own_properties_count", "foreign_properties", "total_use_m2",
    "car_count", "extra", "coef", "income_category", "declaration_load_date",
)


def asset_side(vault: Mapping[str, DataFrame]) -> DataFrame:
    """Asset hub rows with their latest owned, used and car satellite rows.

    Small (one row per asset key and version); joined on the asset hash.
    """
    ha = vault["h_asset"].select(F.col("asset_hash").alias("_ha_hash"))
    own = latest_version(vault["s_asset_own_realty"], "asset_hash").select(
        F.col("asset_hash").alias("_own_hash"), "meters", "country")
    use = latest_version(vault["s_asset_use_realty"], "asset_hash").select(
        F.col("asset_hash").alias("_use_hash"), "use_meters")
    car = latest_version(vault["s_asset_car"], "asset_hash").select(
        F.col("asset_hash").alias("_car_hash"))
    return (ha.join(own, F.col("_ha_hash") == F.col("_own_hash"), "left")
            .join(use, F.col("_ha_hash") == F.col("_use_hash"), "left")
            .join(car, F.col("_ha_hash") == F.col("_car_hash"), "left"))


def asset_totals(vault: Mapping[str, DataFrame]) -> DataFrame:
    """What one link to each asset adds to a declaration; one row per asset."""
    own, no_area = F.col("_own_hash").isNotNull(), F.lit(0).cast("decimal(18,4)")
    return asset_side(vault).groupBy("_ha_hash").agg(
        F.sum(F.when(own, parse_area("meters")).otherwise(no_area)).alias("own_m2"),
        F.count("_own_hash").alias("own_n"),
        F.max((own & is_foreign("country")).cast("int")).alias("foreign_n"),
        F.sum(F.when(F.col("_use_hash").isNotNull(), parse_area("use_meters")).otherwise(no_area)).alias("use_m2"),
        F.max(F.col("_car_hash").isNotNull().cast("int")).alias("car_n"))


def declaration_asset_totals(vault: Mapping[str, DataFrame]) -> DataFrame:
    """Per linked declaration: areas and asset counts over its asset links.

    Owned area and owned count add up over link rows; foreign and car
    counts are distinct assets.  All flats of a year are one asset, so a few
    assets hold a large share of the links.  Up to ``FEW_ASSETS`` are sent to every
    task, and links stay where they are, unless the session allows no broadcasts.  Otherwise each asset's row is
    repeated ``SPREAD`` times, and its links are dealt to the copies by
    declaration, so no task gets all links of an asset.
    """
    links = vault["l_declaration_asset"].groupBy("declaration_hash", "asset_hash").agg(F.count(F.lit(1)).alias("_links"))
    assets, same, few = asset_totals(vault), F.col("asset_hash") == F.col("_ha_hash"), False
    if assets.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1":
        assets = materialize(assets, "asset_totals")
        few = assets.count() <= FEW_ASSETS
    if few:
        joined = links.join(F.broadcast(assets), same, "left")
    else:
        links = links.withColumn("_copy", F.pmod(F.xxhash64("declaration_hash"), F.lit(SPREAD)).cast("int"))
        assets = assets.withColumn("_of", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
        joined = links.join(assets, same & (F.col("_copy") == F.col("_of")), "left")

    def total(column: str) -> Column:
        return F.sum(F.coalesce(column, F.lit(0)) * F.col("_links"))

    return joined.groupBy("declaration_hash").agg(
        total("own_m2").cast(AREA_SUM).alias("total_own_m2"),
        total("own_n").alias("own_properties_count"),
        F.sum(F.coalesce("foreign_n", F.lit(0))).cast("bigint").alias("foreign_properties"),
        total("use_m2").cast(AREA_SUM).alias("total_use_m2"),
        F.sum(F.coalesce("car_n", F.lit(0))).cast("bigint").alias("car_count"),
    )


def official_declarations(vault: Mapping[str, DataFrame]) -> DataFrame:
    """The mart's rows without asset columns, and ``_copies``, how often each (declaration, person) link occurs.

    Links take their persons' attributes on the person hash; then everything is
    keyed by declaration hash, so the declaration side and the grouping share
    one partitioning.
    """
    sd = latest_version(vault["s_declaration"], "declaration_hash").select(
        F.col("declaration_hash").alias("_sd_hash"), "year",
        F.col("monthly_income_official").alias("income_official"),
        F.col("monthly_income_spouse").alias("income_spouse"),
        F.col("monthly_income_child").alias("income_child"),
        "extra", "coef")
    decl = (vault["h_declaration"]
            .select("declaration_hash", F.col("load_date").alias("declaration_load_date"))
            .join(sd, F.col("declaration_hash") == F.col("_sd_hash"), "inner")
            .drop("_sd_hash"))
    sp = latest_version(vault["s_person"], "person_hash").select(
        F.col("person_hash").alias("_sp_hash"), "name",
        F.col("state_agency_short").alias("ministry"), "position", "gender",
        "married", "children")
    person = (vault["h_person"].select("person_hash")
              .join(sp, F.col("person_hash") == F.col("_sp_hash"), "inner")
              .drop("_sp_hash"))
    lpd = vault["l_person_declaration"].select(
        F.col("declaration_hash").alias("_l_decl"), F.col("person_hash").alias("_l_person"))
    rows = (lpd.join(person, F.col("_l_person") == F.col("person_hash"), "inner")
            .join(decl, F.col("_l_decl") == F.col("declaration_hash"), "inner"))
    return (rows.groupBy("declaration_hash", "person_hash", "year", "name", "ministry", "position", "gender", "married", "children",
                         "income_official", "income_spouse", "income_child", "extra", "coef", "declaration_load_date")
            .agg(F.count(F.lit(1)).alias("_copies"))
            .withColumn("income_category", income_band("income_official")))


def dashboard_mart(vault: Mapping[str, DataFrame], as_bytes: bool = False) -> DataFrame:
    """One row per (declaration, person) link; see ``MART_COLUMNS``.

    Asset totals come last, as a left join by the partitioning that the rows have.
    With ``as_bytes``, hashes stay as the vault has them, for jobs that shuffle the rows again.
    """
    zero, m = F.lit(0).cast(AREA_SUM), F.col("_copies")
    totals = declaration_asset_totals(vault).withColumnRenamed("declaration_hash", "_t_hash")
    mart = (official_declarations(vault).join(totals, F.col("declaration_hash") == F.col("_t_hash"), "left")
            .withColumns({
                "total_own_m2": F.coalesce("total_own_m2", zero).cast("double") * m,
                "own_properties_count": (F.coalesce("own_properties_count", F.lit(0)) * m).cast("bigint"),
                "foreign_properties": F.coalesce("foreign_properties", F.lit(0)).cast("bigint"),
                "total_use_m2": F.coalesce("total_use_m2", zero).cast("double") * m,
                "car_count": F.coalesce("car_count", F.lit(0)).cast("bigint")})
            .select(*MART_COLUMNS))
    return mart if as_bytes else hash_texts(mart)
