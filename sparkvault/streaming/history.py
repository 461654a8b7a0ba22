"""Versioned declaration history from a stream of income records.

A record becomes a version when it is the first of its natural key (name,
agency, year) in publication order, or when its payload differs from the
previous version's.  Records may arrive late and out of order, and a late
record can turn a later record into a repeat, so the history notes for each
record whether it is a version, and the latest note counts.

Storage, below a folder the caller names:

* ``records/batch=<n>/bucket=<k>`` - the records of each micro-batch (key,
  time, id, payload) by hash bucket of the key;
* ``history/changed=<n>`` - what the micro-batch changed: its own records and
  those that now follow one of them, each with whether it is a version.

A micro-batch only adds folders of its own, and a replayed one replaces them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkvault.functions.keys import business_key, hash_key
from sparkvault.operators.history import previous_in_group
from sparkvault.plans.declarations import DECLARATION_COLS
from sparkvault.session import path_exists, work_tables_removed
from sparkvault.sources.feeds import FEED_SCHEMAS
from sparkvault.streaming.feeds import read_feed_stream

NATURAL_KEY = ("name", "state_agency", "year")
HISTORY_COLUMNS = ("income_id", "name", "state_agency", "year", "load_date",
                   "declaration_hash")


def _bucket(buckets: int):
    return F.pmod(F.xxhash64(*[F.col(k) for k in NATURAL_KEY]), F.lit(buckets))


def changes(records: DataFrame, batch_id: int) -> DataFrame:
    """Which records a micro-batch makes versions or repeats.

    ``records`` are all records of the keys it concerns, in order of
    (published_at, income_id).  A record is a version when it is its key's
    first or the previous record's payload differs (NULL equal to NULL), so
    only new records and their successors can change.  The previous record is
    found without gathering a key into one task.
    """
    chained = previous_in_group(records, NATURAL_KEY, ["published_at", "income_id", "batch"],
                                ["_payload", "batch"], prefix="_p_")
    is_version = F.col("_p_batch").isNull() | ~F.col("_p__payload").eqNullSafe(F.col("_payload"))
    return (chained.where((F.col("batch") == batch_id) | (F.col("_p_batch") == batch_id))
            .select("income_id", "name", "state_agency", "year", F.col("published_at").alias("load_date"),
                    "declaration_hash", "batch", is_version.alias("is_version")))


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """The versions as of the latest micro-batch."""
    path = f"{folder}/history"
    if not path_exists(spark, path):
        incomes = FEED_SCHEMAS["incomes"]
        kinds = {"load_date": incomes["published_at"].dataType, "declaration_hash": T.StringType()}
        return spark.createDataFrame([], T.StructType([
            T.StructField(c, kinds.get(c) or incomes[c].dataType) for c in HISTORY_COLUMNS]))
    latest = F.max(F.struct("changed", "is_version", *HISTORY_COLUMNS)).alias("latest")
    return (spark.read.parquet(path).groupBy("income_id", "batch").agg(latest)
            .where("latest.is_version").select(*[f"latest.{c}" for c in HISTORY_COLUMNS]))


def _prepare(batch: DataFrame, buckets: int) -> DataFrame:
    return (batch.where(F.col("published_at").isNotNull())
            .select("income_id", *[c for c in NATURAL_KEY if c != "year"], "year",
                    "published_at",
                    F.struct(*[F.col(c) for c in DECLARATION_COLS]).alias("_payload"),
                    hash_key(business_key(DECLARATION_COLS, "_")).alias("declaration_hash"),
                    _bucket(buckets).alias("bucket")))


def run_declaration_history(spark: SparkSession, root: str, folder: str,
                            checkpoint: str, buckets: int = 64,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the available income deliveries and return the version history."""
    folder = folder.rstrip("/")
    records_path = f"{folder}/records"
    stream = read_feed_stream(spark, root, "incomes", max_files_per_trigger)

    @work_tables_removed()
    def write(batch: DataFrame, batch_id: int) -> None:
        prepared = _prepare(batch, buckets)
        # Only bucket ids reach the driver.
        touched = [r[0] for r in prepared.select("bucket").distinct().collect()]
        if not touched:
            return
        prepared.write.mode("overwrite").partitionBy("bucket").parquet(f"{records_path}/batch={batch_id}")
        records = spark.read.parquet(records_path).where(F.col("bucket").isin(touched))
        keys = (records.where(F.col("batch") == batch_id)
                .select(*[F.col(k).alias(f"_k_{k}") for k in NATURAL_KEY]).distinct())
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in NATURAL_KEY])
        (changes(records.join(keys, same, "left_semi"), batch_id)
         .write.mode("overwrite").parquet(f"{folder}/history/changed={batch_id}"))

    query = (stream.writeStream.foreachBatch(write)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_history(spark, folder)
