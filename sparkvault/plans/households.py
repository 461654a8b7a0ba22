"""Officials and their households followed across feeds, spellings and years.

Officials are written with full names or initials, in any case and spacing.
``resolve_officials`` gives each spelling the official it stands for, so that
records of one household can be joined; ``household_asset_changes`` does so
to tell what a household acquired and gave up between declarations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkvault.functions.expressions import family_role, parse_area
from sparkvault.sources.feeds import ROLES, read_feeds

HOUSEHOLD = ("state_agency", "official")

_BLANKS = "[ \\t\\r\\n\\u00A0]+"
_FULL_NAME = r"\A[^ .]+ [^ .]+ [^ .]+\z"
_SHORT_NAME = r"\A([^ ]+) (\p{L})\. ?(\p{L})\.\z"


def clean_name(name: Column) -> Column:
    """The name in lower case with single spaces inside and none at its ends."""
    return F.btrim(F.regexp_replace(F.lower(name), _BLANKS, " "))


def _initials(clean: Column) -> Column:
    """``surname a.b.`` of a full or short clean name; NULL for any other text."""
    words = F.split(clean, " ")
    return (F.when(clean.rlike(_FULL_NAME),
                   F.concat(words[0], F.lit(" "), F.left(F.get(words, 1), F.lit(1)), F.lit("."),
                            F.left(F.get(words, 2), F.lit(1)), F.lit(".")))
            .when(clean.rlike(_SHORT_NAME), F.regexp_replace(clean, _SHORT_NAME, "$1 $2.$3.")))


def officials(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per (state_agency, name) as written: official, records, first_year, last_year.

    ``official`` is the clean name.  A surname with initials becomes the full
    name it fits, if the agency has exactly one such name.  Records are
    counted per spelling before anything is joined, so the joins handle
    names, not records.
    """
    records = reduce(DataFrame.unionByName, [df.select("state_agency", "name", "year") for df in feeds.values()])
    clean = clean_name(F.col("name"))
    names = (records.where("name is not null").groupBy("state_agency", "name")
             .agg(F.count(F.lit(1)).alias("records"), F.min("year").alias("first_year"), F.max("year").alias("last_year"))
             .withColumn("_clean", clean).withColumn("_initials", _initials(F.col("_clean"))))
    full = (names.where(F.col("_clean").rlike(_FULL_NAME))
            .groupBy(F.col("state_agency").alias("_agency"), F.col("_initials").alias("_fits"))
            .agg(F.min("_clean").alias("_full"), F.max("_clean").alias("_other"))
            .where(F.col("_full") == F.col("_other")))
    is_short = F.col("_clean").rlike(_SHORT_NAME)
    return (names.join(full, F.col("state_agency").eqNullSafe(F.col("_agency")) & (F.col("_initials") == F.col("_fits")), "left")
            .select("state_agency", "name", F.coalesce(F.when(is_short, F.col("_full")), "_clean").alias("official"),
                    "records", "first_year", "last_year"))


def resolve_officials(spark: SparkSession, root: str) -> DataFrame:
    """The official that each spelling of a name in an agency stands for."""
    return officials(read_feeds(spark, root))


def asset_changes(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per household and declaration year: property and cars held, acquired and given up.

    A household declares in every year in which any feed has a record of it.
    Each property or car is compared with the household's neighbouring
    declaration years; repeated records count once.
    """
    spelled = officials(feeds).select(F.col("state_agency").alias("_agency"), F.col("name").alias("_name"), "official")
    known = {feed: df.where("year is not null and state_agency is not null and name is not null")
             .join(spelled, (F.col("state_agency") == F.col("_agency")) & (F.col("name") == F.col("_name")))
             for feed, df in feeds.items()}
    in_order = Window.partitionBy(*HOUSEHOLD).orderBy("year")
    years = (reduce(DataFrame.unionByName, [df.select(*HOUSEHOLD, "year") for df in known.values()]).distinct()
             .select("*", F.lag("year").over(in_order).alias("prev_year"), F.lead("year").over(in_order).alias("next_year")))

    role = family_role("family").alias("role")
    properties = known["own_realty"].select(*HOUSEHOLD, "year", F.struct(role, "type", "own_type", "meters", "country").alias("property"),
                                            F.lit(None).cast("struct<role: string, car: string>").alias("car"))
    cars = known["cars"].select(*HOUSEHOLD, "year", F.lit(None).cast(properties.schema["property"].dataType).alias("property"),
                                F.struct(role, "car").alias("car"))
    same_item = Window.partitionBy(*HOUSEHOLD, "property", "car").orderBy("year")
    items = (properties.unionByName(cars).distinct()
             .select("*", F.lag("year").over(same_item).alias("_before"), F.lead("year").over(same_item).alias("_after"))
             .join(years, [*HOUSEHOLD, "year"]))
    is_property = F.col("property").isNotNull()
    none = F.lit(None).cast("int")
    # Each item counts in its own year and, if it is gone by then, in the next.
    events = items.select(*HOUSEHOLD, is_property.alias("_realty"), F.explode(F.array(
        F.struct(F.col("year"), F.lit(1).alias("held"), (~F.col("_before").eqNullSafe(F.col("prev_year"))).cast("int").alias("new"),
                 F.lit(0).alias("gone"), F.when(is_property, parse_area("property.meters")).alias("area")),
        F.struct(F.when(~F.col("_after").eqNullSafe(F.col("next_year")), F.col("next_year")).otherwise(none).alias("year"),
                 F.lit(0).alias("held"), F.lit(0).alias("new"), F.lit(1).alias("gone"), F.lit(None).cast("decimal(18,4)").alias("area")),
    )).alias("event")).select(*HOUSEHOLD, "_realty", "event.*").where("year is not null")

    def total(column: str, realty: bool) -> Column:
        return F.sum(F.when(F.col("_realty") == realty, F.col(column)).otherwise(0))

    held = events.groupBy(*HOUSEHOLD, "year").agg(
        total("held", True).alias("properties"), F.sum("area").alias("owned_m2"),
        total("new", True).alias("properties_acquired"), total("gone", True).alias("properties_given_up"),
        total("held", False).alias("cars"), total("new", False).alias("cars_acquired"), total("gone", False).alias("cars_given_up"))
    sums = [F.col(f"total_income_{r}") for r in ROLES]
    income = F.when(F.coalesce(*sums).isNotNull(), reduce(lambda a, b: a + b, [F.coalesce(s, F.lit(0).cast("decimal(18,2)")) for s in sums]))
    incomes = known["incomes"].groupBy(*HOUSEHOLD, "year").agg(
        F.max_by(F.struct(income.cast("decimal(20,2)").alias("income")), F.struct("published_at", "income_id")).alias("_latest"))

    def changed(column: str) -> Column:
        return F.when(F.col("prev_year").isNotNull(), F.coalesce(column, F.lit(0))).cast("bigint").alias(column)

    return (years.join(held, [*HOUSEHOLD, "year"], "left").join(incomes, [*HOUSEHOLD, "year"], "left")
            .select(*HOUSEHOLD, "year", "prev_year", F.coalesce("properties", F.lit(0)).cast("bigint").alias("properties"),
                    F.coalesce("owned_m2", F.lit(0)).cast("decimal(28,4)").alias("owned_m2"),
                    changed("properties_acquired"), changed("properties_given_up"),
                    F.coalesce("cars", F.lit(0)).cast("bigint").alias("cars"), changed("cars_acquired"), changed("cars_given_up"),
                    F.col("_latest.income").alias("household_income")))


def household_asset_changes(spark: SparkSession, root: str) -> DataFrame:
    """Property, cars and income of every official's household from one declaration to the next."""
    return asset_changes(read_feeds(spark, root))
