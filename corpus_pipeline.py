"""From raw documents to balanced training shards.

Each stage takes the documents that the stage before it kept, and its
result is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.llm.decontamination import find_passages, is_contaminated
from sparkvault.llm.jobs import GOOD, read
from sparkvault.llm.mixing import mix_sources
from sparkvault.llm.quality import quality, train_on_labels
from sparkvault.llm.ring import shard_rows
from sparkvault.llm.simhash import keep_one_of_each
from sparkvault.session import materialize


def text_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of 500: whole texts are far longer than the rows Spark's default is for.

    A stage's rows are computed after it returns, so the setting stays; ``run`` restores it at the end.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 500)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    text_batches(spark)
    model = train_on_labels(docs, read(spark, sf_dir, "labels"))
    return docs.where(quality(F.col("text"), model) >= GOOD)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    text_batches(spark)
    return keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    text_batches(spark)
    found = find_passages(docs, read(spark, sf_dir, "benchmark"), name="_found")
    return found.where(~is_contaminated(F.col("_found"))).drop("_found")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    taken = mix_sources(docs, name="_mix").where("_mix.copies > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_mix.copies"))).drop("_mix", "_copy")


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their training shard and slot."""
    text_batches(spark)
    return shard_rows(docs)


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, setting = read(spark, sf_dir, "documents"), "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    try:
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    finally:
        spark.conf.set(setting, before)
    return docs
