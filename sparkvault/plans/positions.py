"""Posts of officials: missing standard positions, and pay of women and men in the same post."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.operators.profile import exact_quantiles
from sparkvault.plans.households import clean_name
from sparkvault.sources.feeds import FEED_IDS, read_feeds


def usual_positions(feeds: dict[str, DataFrame]) -> DataFrame:
    """The standard position most often given with each position, ignoring its case and spacing."""
    records = reduce(DataFrame.unionByName, [df.select("position", "position_standard") for df in feeds.values()])
    counts = (records.where("position is not null and position_standard is not null")
              .groupBy(clean_name(F.col("position")).alias("_position"), "position_standard").agg(F.count(F.lit(1)).alias("n")))
    return counts.groupBy("_position").agg(F.min(F.struct(-F.col("n"), "position_standard"))["position_standard"].alias("_usual"))


def with_standard_position(df: DataFrame, usual: DataFrame) -> DataFrame:
    """``df`` with standard_position and its origin: given, inferred or missing."""
    joined = df.join(usual, clean_name(F.col("position")) == F.col("_position"), "left")
    origin = F.when(F.col("position_standard").isNotNull(), "given").when(F.col("_usual").isNotNull(), "inferred").otherwise("missing")
    return joined.withColumns({"standard_position": F.coalesce("position_standard", "_usual"), "origin": origin}).drop("_position", "_usual")


def fill_standard_positions(spark: SparkSession, root: str) -> DataFrame:
    """Every feed record's standard position, taken from like positions where it is missing."""
    feeds = read_feeds(spark, root)
    records = reduce(DataFrame.unionByName, [
        df.select(F.lit(feed).alias("feed"), F.col(FEED_IDS[feed]).alias("record_id"), "position", "position_standard")
        for feed, df in feeds.items()])
    return with_standard_position(records, usual_positions(feeds)).drop("position_standard")


def pay_gap_by_post(spark: SparkSession, root: str) -> DataFrame:
    """Median monthly incomes of women and men in the same post and year, in constant prices.

    Each official counts once a year, with the record published last.
    """
    feeds, official = read_feeds(spark, root), ["name", "state_agency", "year"]
    known = feeds["incomes"].where(F.concat(*official, "published_at").isNotNull())
    columns = ["gender", "monthly_income_official", "position", "position_standard"]
    latest = known.groupBy(*official).agg(F.max_by(F.struct(*columns), F.struct("published_at", "income_id")).alias("_r")).select("year", "_r.*")
    gender = F.regexp_replace(F.lower("gender"), r"\A\s+|\s+\z", "")
    people = (with_standard_position(latest, usual_positions(feeds)).withColumn("gender", gender)
              .where(F.col("gender").isin("ж", "м") & F.col("standard_position").isNotNull() & F.col("monthly_income_official").isNotNull()))
    medians = exact_quantiles(people.withColumnRenamed("standard_position", "post"), "monthly_income_official", [0.5],
                              ["year", "post", "gender"], ["median"])
    of = lambda column, gender: F.max(F.when(F.col("gender") == gender, F.col(column)))
    return medians.groupBy("year", "post").agg(
        F.coalesce(of("n", "ж"), F.lit(0)).alias("women"), F.coalesce(of("n", "м"), F.lit(0)).alias("men"),
        of("median", "ж").alias("median_women"), of("median", "м").alias("median_men"),
    ).withColumn("pay_ratio", F.when(F.col("median_men") > 0, F.col("median_women") / F.col("median_men")))
