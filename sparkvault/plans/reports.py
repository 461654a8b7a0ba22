"""Reports over the feeds, the wide table and the mart.

Each public function takes a ``SparkSession`` and ``root`` (the folder of
feed tables) and returns a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkvault.functions.expressions import (
    family_role, is_foreign, is_readable_area, parse_area, parse_json_list,
)
from sparkvault.operators import profile as P
from sparkvault.operators.consolidate import apply_labels, column_labels
from sparkvault.operators.history import latest_version, validity_intervals as _intervals
from sparkvault.plans import declarations as D
from sparkvault.plans.warehouse import dashboard_mart, official_declarations
from sparkvault.sources.feeds import (
    ASSET_FEEDS, FEED_IDS, FEEDS, INCOME_MEASURES, JOIN_KEYS, read_feed, read_feeds, read_labels,
)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


# --- the wide table ---------------------------------------------------------

def feed_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Type and non-NULL count of every column of each feed and of the wide table."""
    parts = [P.profile_columns(read_feed(spark, root, f), f) for f in FEEDS]
    parts.append(P.profile_columns(D.wide_table(spark, root), "wide"))
    return _union(parts)


def monthly_income_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each monthly official income in the wide table, ranked."""
    return P.value_counts(D.income_weights(read_feeds(spark, root), "monthly_income_official"), "monthly_income_official", weight="weight")


def wide_coverage_counts(spark: SparkSession, root: str) -> DataFrame:
    """How well the feeds matched: rows lacking assets, income or a join key."""
    w = D.wide_table(spark, root)
    c = F.col
    untagged = (c("car").isNull() & c("use_type").isNull()
                & (c("type").isNull() | c("own_type").isNull()))
    null_key = reduce(lambda a, b: a | b, [c(k).isNull() for k in JOIN_KEYS])
    return w.agg(
        F.count(F.lit(1)).alias("wide_rows"),
        F.count_if(untagged).alias("untagged_rows"),
        F.count_if(c("income_id").isNull()).alias("no_income_rows"),
        F.count_if(c("own_id").isNull() & c("use_id").isNull() & c("car_id").isNull())
        .alias("no_asset_record_rows"),
        F.count_if(null_key).alias("null_key_rows"))


def income_quartile_report(spark: SparkSession, root: str) -> DataFrame:
    """Low / medium / high monthly official income ranges at the quartiles."""
    q = P.exact_quantiles(D.income_weights(read_feeds(spark, root), "monthly_income_official"), "monthly_income_official",
                          [0.25, 0.5, 0.75], names=["q1", "q2", "q3"], weight="weight")
    return P.quartile_bands(q)


def approx_income_quartiles(spark: SparkSession, root: str,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of monthly official income (rank error ~1/accuracy).

    A mergeable sketch per task; memory does not grow with the data.
    """
    w = D.wide_table(spark, root)
    q = F.percentile_approx(F.col("monthly_income_official").cast("double"),
                            [0.25, 0.5, 0.75], accuracy)
    return w.agg(q.alias("_q")).select(F.col("_q")[0].alias("q1"),
                                       F.col("_q")[1].alias("median"),
                                       F.col("_q")[2].alias("q3"))


def display_labels(spark: SparkSession, root: str) -> DataFrame:
    """Display label of every wide-table column (the column name when unlabelled).

    The wide table with these labels as column names becomes the session view
    ``wide_labelled``.
    """
    labelled_wide_table(spark, root).createOrReplaceTempView("wide_labelled")
    return column_labels(D.wide_table(spark, root), read_labels(spark, root))


def labelled_wide_table(spark: SparkSession, root: str) -> DataFrame:
    """The wide table with its columns renamed to their display labels."""
    return apply_labels(D.wide_table(spark, root), read_labels(spark, root))


def feed_heads(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """First ``n`` records of each feed in record-id order."""
    parts = []
    for feed in FEEDS:
        ident = FEED_IDS[feed]
        top = P.head_rows(read_feed(spark, root, feed), ident, n)
        parts.append(top.select(F.lit(feed).alias("feed"),
                                F.col("rank").cast("int").alias("rank"),
                                F.col(ident).alias("record_id"),
                                "year", "state_agency", "name"))
    return _union(parts)


def wide_sample(spark: SparkSession, root: str, n: int = 20, seed: int = 42) -> DataFrame:
    """``n`` random wide rows without replacement, reproducible from ``seed``."""
    return P.sample_rows(D.wide_table(spark, root), n, seed, D.WIDE_ORDER)


# --- feed records ------------------------------------------------------------

def family_roles(spark: SparkSession, root: str) -> DataFrame:
    """Household role (official, spouse, child) of every asset record."""
    return _union([
        read_feed(spark, root, feed).select(
            F.lit(feed).alias("feed"), F.col(FEED_IDS[feed]).alias("record_id"),
            "family", family_role("family").alias("role"))
        for feed in ASSET_FEEDS])


def parsed_areas(spark: SparkSession, root: str) -> DataFrame:
    """Numeric area of every owned and used property record (unreadable = 0)."""
    return _union([
        read_feed(spark, root, feed).select(
            F.lit(feed).alias("feed"), F.col(FEED_IDS[feed]).alias("record_id"),
            F.col(col).alias("area_text"), parse_area(col).alias("area"))
        for feed, col in (("own_realty", "meters"), ("use_realty", "use_meters"))])


def foreign_property_flags(spark: SparkSession, root: str) -> DataFrame:
    """Whether each owned property lies abroad (exact home-name comparison)."""
    return read_feed(spark, root, "own_realty").select(
        "own_id", "country", is_foreign("country").alias("is_foreign"))


def car_brand_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each car record's make list as ``array<string>`` (NULL when malformed)."""
    return read_feed(spark, root, "cars").select(
        "car_id", "car_brands", parse_json_list("car_brands").alias("brands"))


def car_brand_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of car records naming each make (a record counts once per make)."""
    cars = read_feed(spark, root, "cars").select(
        "car_id", F.array_distinct(parse_json_list("car_brands")).alias("_b"))
    return (cars.select(F.explode("_b").alias("brand"))
            .groupBy("brand").agg(F.count(F.lit(1)).alias("records")))


def property_kind_area_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per property kind: records, readable areas, their total and mean."""
    own = read_feed(spark, root, "own_realty")
    readable = is_readable_area("meters")
    stats = own.groupBy("type").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(readable).alias("readable"),
        F.sum(F.when(readable, parse_area("meters"))).alias("_total"))
    total = F.coalesce(F.col("_total"), F.lit(0)).cast("decimal(28,4)")
    return stats.select(
        "type", "records", "readable", total.alias("total_area"),
        F.when(F.col("readable") > 0, total.cast("double") / F.col("readable"))
        .alias("mean_area"))


def duplicate_feed_records(spark: SparkSession, root: str) -> DataFrame:
    """Groups of records equal in everything but id and publication time."""
    parts = []
    for feed in FEEDS:
        df = read_feed(spark, root, feed)
        ident = FEED_IDS[feed]
        content = [c for c in df.columns if c not in (ident, "published_at")]
        # groupBy keeps NULL equal to NULL; partial aggregation before the
        # shuffle collapses a heavily repeated record to one row per task.
        parts.append(df.groupBy(*content).agg(
            F.min(ident).alias("first_id"), F.count(F.lit(1)).alias("copies"),
            F.min("published_at").alias("first_published"),
            F.max("published_at").alias("last_published"))
            .where(F.col("copies") > 1)
            .select(F.lit(feed).alias("feed"), "first_id", "copies",
                    "first_published", "last_published"))
    return _union(parts)


def late_record_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and year: records, unpublished ones and ones after the campaign.

    The campaign for year y ends on July 1 of year y + 1.
    """
    parts = []
    for feed in FEEDS:
        df = read_feed(spark, root, feed)
        end = F.make_timestamp_ntz(F.col("year") + 1, F.lit(7), F.lit(1), F.lit(0),
                                   F.lit(0), F.lit(0))
        parts.append(df.groupBy("year").agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("published_at").isNull()).alias("unpublished"),
            F.count_if(F.col("year").isNotNull() & (F.col("published_at") >= end))
            .alias("late"))
            .select(F.lit(feed).alias("feed"), "year", "records", "unpublished", "late"))
    return _union(parts)


def latest_satellite_rows(spark: SparkSession, root: str) -> DataFrame:
    """Income records with their key's greatest publication time (ties kept)."""
    inc = read_feed(spark, root, "incomes").select("income_id", *JOIN_KEYS, "published_at")
    return latest_version(inc, list(JOIN_KEYS), "published_at")


def validity_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Half-open validity of each income record per (name, agency, year)."""
    inc = read_feed(spark, root, "incomes").select(
        "income_id", "name", "state_agency", "year", "published_at")
    return _intervals(inc, ["name", "state_agency", "year"], "published_at").select(
        "income_id", "valid_from", "valid_to", "is_current")


_PAYLOAD = INCOME_MEASURES + ("extra", "coef")


def income_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Officials whose yearly income record was corrected (payload changed).

    Two aggregations, both combining on the map side: per (key, payload) and
    then per key, so distinct payloads are counted without a row expansion.
    First record: least published_at (NULL last), then smallest id.  Last:
    greatest non-NULL published_at, then largest id.
    """
    inc = read_feed(spark, root, "incomes")
    first_key = F.struct(F.col("published_at").isNull().alias("a"),
                         F.col("published_at").alias("b"), F.col("income_id").alias("c"))
    last_key = F.when(F.col("published_at").isNotNull(),
                      F.struct(F.col("published_at").alias("b"),
                               F.col("income_id").alias("c")))
    rec = F.struct("income_id", "monthly_income_official")
    per_payload = inc.groupBy(*JOIN_KEYS, *_PAYLOAD).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(F.struct(rec.alias("r"), first_key.alias("k")), first_key).alias("_f"),
        F.max_by(F.struct(rec.alias("r"), last_key.alias("k")), last_key).alias("_l"))
    per_key = per_payload.groupBy(*JOIN_KEYS).agg(
        F.sum("_n").alias("records"), F.count(F.lit(1)).alias("versions"),
        F.min_by("_f.r", "_f.k").alias("_first"),
        F.max_by("_l.r", "_l.k").alias("_last"))
    return per_key.where(F.col("versions") > 1).select(
        *JOIN_KEYS, "records", "versions",
        F.col("_first.income_id").alias("first_income_id"),
        F.col("_last.income_id").alias("last_income_id"),
        F.col("_first.monthly_income_official").alias("first_monthly_official"),
        F.col("_last.monthly_income_official").alias("last_monthly_official"))


def approx_distinct_officials(spark: SparkSession, root: str,
                              rsd: float = 0.01) -> DataFrame:
    """Approximate distinct official names per agency and year (HyperLogLog++)."""
    inc = read_feed(spark, root, "incomes")
    return inc.groupBy("state_agency", "year").agg(
        F.approx_count_distinct("name", rsd).alias("officials"))


def agency_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Agencies with several spellings of their abbreviation or full name."""
    inc = read_feed(spark, root, "incomes").where(F.col("state_agency").isNotNull())
    pairs = inc.select("state_agency", "state_agency_short", "state_agency_full").distinct()
    return (pairs.groupBy("state_agency")
            .agg(F.count_distinct("state_agency_short").alias("short_names"),
                 F.count_distinct("state_agency_full").alias("full_names"))
            .where((F.col("short_names") > 1) | (F.col("full_names") > 1)))


def year_over_year_income_change(spark: SparkSession, root: str) -> DataFrame:
    """Change of monthly official income from one declaration year to the next."""
    keys = ["name", "state_agency", "year"]
    inc = read_feed(spark, root, "incomes").where(
        F.col("name").isNotNull() & F.col("state_agency").isNotNull()
        & F.col("year").isNotNull() & F.col("published_at").isNotNull())
    current = inc.groupBy(*keys).agg(
        F.max_by(F.struct("income_id", "monthly_income_official"),
                 F.struct("published_at", "income_id")).alias("_c"))
    cur = current.select(*keys, F.col("_c.income_id").alias("income_id"),
                         F.col("_c.monthly_income_official").alias("monthly_official"))
    prev = cur.select(F.col("name").alias("_pn"), F.col("state_agency").alias("_pa"),
                      (F.col("year") + 1).alias("_py"),
                      F.col("income_id").alias("prev_income_id"),
                      F.col("monthly_official").alias("prev_monthly_official"))
    joined = cur.join(prev, (F.col("name") == F.col("_pn"))
                      & (F.col("state_agency") == F.col("_pa"))
                      & (F.col("year") == F.col("_py")), "inner")
    change = (F.col("monthly_official") - F.col("prev_monthly_official")).cast("decimal(19,2)")
    return joined.select(
        "name", "state_agency", "year", "income_id", "prev_income_id",
        "monthly_official", "prev_monthly_official", change.alias("change"),
        F.when(F.col("prev_monthly_official") > 0,
               change.cast("double") / F.col("prev_monthly_official").cast("double"))
        .alias("pct_change"))


# --- the mart ------------------------------------------------------------------

def income_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Officials per income band, ministry and year."""
    mart = official_declarations(spark, root)
    return mart.groupBy("year", "ministry", "income_category").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("person_hash").alias("persons"))


def agency_asset_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per ministry and year: areas, asset counts and mean monthly income."""
    mart = dashboard_mart(spark, root, publish=False)
    return mart.groupBy("ministry", "year").agg(
        F.count(F.lit(1)).alias("declarations"),
        F.sum("total_own_m2").alias("total_own_m2"),
        F.sum("own_properties_count").alias("own_properties"),
        F.sum("foreign_properties").alias("foreign_properties"),
        F.sum("total_use_m2").alias("total_use_m2"),
        F.sum("car_count").alias("cars"),
        F.avg(F.col("income_official").cast("double")).alias("mean_income_official"))


def foreign_property_share(spark: SparkSession, root: str) -> DataFrame:
    """Per ministry, the share of declarations reporting property abroad."""
    mart = dashboard_mart(spark, root, publish=False)
    return (mart.groupBy("ministry").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("foreign_properties") > 0).alias("with_foreign"))
        .withColumn("share", F.col("with_foreign") / F.col("rows")))


def income_quartiles_by_ministry_year(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartiles of monthly official income per ministry and year."""
    mart = official_declarations(spark, root)
    q = P.exact_quantiles(mart, "income_official", [0.25, 0.5, 0.75],
                          ["ministry", "year"], ["q1", "median", "q3"])
    return q.select("ministry", "year", F.col("n").alias("incomes"), "q1", "median", "q3")


def top_earners_per_ministry(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` highest monthly official incomes per ministry and year.

    The rank filter lets Spark keep at most ``k`` rows per group in each
    task before the shuffle, so a large ministry never moves whole.
    """
    mart = official_declarations(spark, root).where(F.col("income_official").isNotNull())
    w = Window.partitionBy("ministry", "year").orderBy(
        F.col("income_official").desc(), "declaration_hash", "person_hash")
    return (mart.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("ministry", "year", F.col("rank").cast("int").alias("rank"),
                    "declaration_hash", "person_hash", "name", "income_official"))


def income_bands_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Income band of each mart row cut at its own ministry and year's quartiles.

    The dashboard's fixed cuts suit the whole population; within one
    ministry and year, 'high' means above that group's upper quartile,
    'medium' above its lower quartile, otherwise (NULL income too) 'low'.
    Quartiles are exact (linear interpolation) and computed distributed.
    """
    from sparkvault.functions.expressions import income_band
    mart = official_declarations(spark, root)
    groups = ["ministry", "year"]
    q = P.exact_quantiles(mart, "income_official", [0.25, 0.75], groups, ["q1", "q3"])
    cuts = q.select(*[F.col(c).alias(f"_q_{c}") for c in groups], "q1", "q3")
    cond = reduce(lambda a, b: a & b,
                  [F.col(c).eqNullSafe(F.col(f"_q_{c}")) for c in groups])
    rows = mart.join(cuts, cond, "left")
    band = F.when(F.col("q3").isNull(), F.lit("low")).otherwise(
        income_band("income_official", F.col("q3"), F.col("q1")))
    return rows.select("declaration_hash", "person_hash", "ministry", "year",
                       "income_official", "q1", "q3", band.alias("group_band"))
