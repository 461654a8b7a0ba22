"""Structured Streaming over feed deliveries.

Feeds are read with the file source, so every new file dropped into a
feed's location is picked up once.  Progress (which files were read, and
aggregation state) lives in a checkpoint folder: a restarted query neither
loses nor repeats a delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.sources.feeds import FEED_SCHEMAS, FEEDS


def feed_location(root: str, name: str) -> str:
    """Path pattern of a feed's delivered files below ``root``.

    Matches a single ``<name>.parquet`` file as well as a folder of that
    name holding part files.
    """
    return f"{root.rstrip('/')}/{name}.parquet*"


def read_feed_stream(spark: SparkSession, root: str, name: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed as an unbounded stream of records, typed by its declared schema."""
    reader = spark.readStream.schema(FEED_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(feed_location(root, name))


def publication_counts(streams: dict[str, DataFrame]) -> DataFrame:
    """Running record counts per feed, agency and month of publication.

    No watermark: late records still count, and the state stays small (one
    row per feed, agency and month).  Records without a publication time are
    left out.
    """
    parts = [df.where(F.col("published_at").isNotNull())
             .select(F.lit(feed).alias("feed"), "state_agency",
                     F.trunc(F.col("published_at").cast("date"), "month").alias("month"))
             for feed, df in streams.items()]
    unioned = parts[0]
    for p in parts[1:]:
        unioned = unioned.unionByName(p)
    return unioned.groupBy("feed", "state_agency", "month").agg(
        F.count(F.lit(1)).alias("records"))


def run_publication_counts(spark: SparkSession, root: str, target: str,
                           checkpoint: str, feeds=FEEDS) -> DataFrame:
    """Count published records as deliveries arrive and keep a counts table.

    Each micro-batch replaces ``target`` with the full, current counts
    (complete mode; the table is small).  Runs until the available files
    are processed; rerunning continues from ``checkpoint``.
    """
    counts = publication_counts({f: read_feed_stream(spark, root, f) for f in feeds})

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    query = (counts.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(target)
