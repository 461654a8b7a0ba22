"""Running statistics of the income feed from stored summaries of its months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkvault.session import job_folder, path_exists
from sparkvault.sources.feeds import read_feed

#: Sizes of the sketches: numbers of officials are within 3 %, ranks of quantiles within 1 % of all values.
OFFICIALS, INCOMES = 14, 800


def summarise(incomes: DataFrame) -> DataFrame:
    """One row per month of publication: records, and sketches of officials and incomes that can be merged."""
    official = F.when(F.col("state_agency").isNotNull() & F.col("name").isNotNull(), F.to_json(F.array("state_agency", "name")))
    return incomes.where("published_at is not null").groupBy(F.trunc("published_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("records"), F.hll_sketch_agg(official, OFFICIALS).alias("officials"),
        F.kll_sketch_agg_double(F.col("monthly_income_official").cast("double"), INCOMES).alias("incomes"))


def running_income_profile(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Records, officials and quartiles of monthly income up to the end of each month.

    Months arrive complete.  Those without a stored summary under ``target`` are
    summarised; earlier ones are not read again.  Officials and quartiles are
    estimates with the errors stated above.
    """
    target = (target or job_folder(spark, "income_profile", root)).rstrip("/")
    incomes = read_feed(spark, root, "incomes")
    if path_exists(spark, target):
        # One row a month.
        last = spark.read.parquet(target).agg(F.max("month")).first()[0]
        incomes = incomes.where(F.col("published_at") >= F.add_months(F.lit(last), 1).cast("timestamp_ntz"))
    # One file, so a stopped run leaves either all new months or none.
    summarise(incomes).repartition(1).write.mode("append").parquet(target)
    sofar = Window.orderBy("month")
    merged = spark.read.parquet(target).select(
        "month", F.sum("records").over(sofar).alias("records"),
        F.hll_sketch_estimate(F.hll_union_agg("officials").over(sofar)).alias("officials"),
        F.kll_merge_agg_double("incomes").over(sofar).alias("_incomes"))
    quantile = lambda p: F.when(F.kll_sketch_get_n_double("_incomes") > 0, F.kll_sketch_get_quantile_double("_incomes", F.lit(p)))
    return merged.select("month", "records", "officials", quantile(0.25).alias("q1"), quantile(0.5).alias("median"), quantile(0.75).alias("q3"))
