"""What was publicly known of each declaration at any time."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkvault.operators.history import unchanged_periods
from sparkvault.sources.feeds import read_feeds

DECLARATION = ["year", "state_agency", "name"]


def declaration_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a declaration's income, owned property and cars on record stayed the same.

    A record counts from its publication on; one without a publication time
    or declaration key is left out.  The income is that of the latest record so far;
    property and cars are numbers of different ones.  An asset published again adds
    nothing, so only its first publication is an event, and events are
    summed per moment before they are put in order.
    """
    feeds = {name: df.where(F.concat(*DECLARATION, "published_at").isNotNull()) for name, df in read_feeds(spark, root).items()}

    def first_published(feed: str, content: Sequence[str], count: str) -> DataFrame:
        firsts = feeds[feed].groupBy(*DECLARATION, *content).agg(F.min("published_at").alias("time"))
        return firsts.groupBy(*DECLARATION, "time").agg(F.count(F.lit(1)).alias(count))

    incomes = feeds["incomes"].groupBy(*DECLARATION, F.col("published_at").alias("time")).agg(
        F.max_by(F.struct("monthly_income_official"), "income_id").alias("income"))
    events = [incomes, first_published("own_realty", ["family", "type", "own_type", "meters", "country"], "properties"),
              first_published("cars", ["family", "car"], "cars")]
    moments = (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), events).groupBy(*DECLARATION, "time")
               .agg(F.first("income", ignorenulls=True).alias("income"), F.sum("properties").alias("properties"), F.sum("cars").alias("cars")))
    # A declaration has few moments: those at which one official's records of a year were published.
    sofar = Window.partitionBy(*DECLARATION).orderBy("time")
    states = moments.select(
        *DECLARATION, "time", F.last("income", ignorenulls=True).over(sofar)["monthly_income_official"].alias("monthly_official"),
        *[F.coalesce(F.sum(c).over(sofar), F.lit(0)).alias(c) for c in ("properties", "cars")])
    return unchanged_periods(states, DECLARATION, "time", ["monthly_official", "properties", "cars"])
