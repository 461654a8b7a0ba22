"""Loads of delimited feed files that set malformed records aside."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkvault.session import materialize, work_tables_removed
from sparkvault.sources.catalog import run_concurrently
from sparkvault.sources.csv import _by_header, _csv_options
from sparkvault.sources.versions import publish_together, published_tables


def scan_feed_records(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";") -> DataFrame:
    """All records of a headed feed file, with ``_reason`` and ``_record`` (its text) for malformed ones.

    The reason is 'fields' for a wrong number of fields, else the first column
    of ``schema`` whose text doesn't read as its type.  Other records are as ``scan_feed`` reads them.
    """
    options = _csv_options(sep, True) | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_record", "nullValue": "", "emptyValue": ""}
    header = _by_header(spark, path, schema.names, _csv_options(sep, True))
    text = T.StructField("_record", T.StringType())
    rows = spark.read.options(**options).schema(T.StructType([*[schema[name] for name in header], text])).csv(path)
    fields = F.from_csv("_record", ", ".join(f"`{name}` string" for name in [*header, "_record"]),
                        {k: v for k, v in options.items() if k != "header"})
    unreadable = [F.when(F.col(f"_fields.{name}").isNotNull() & F.col(name).isNull(), name) for name in schema.names]
    reason = F.when(F.col("_fields._record").isNotNull(), "fields").otherwise(F.coalesce(*unreadable))
    return (rows.withColumn("_fields", F.when(F.col("_record").isNotNull(), fields))
            .select(*schema.names, F.when(F.col("_record").isNotNull(), reason).alias("_reason"), F.rtrim("_record", F.lit("\r\n")).alias("_record")))


@work_tables_removed()
def load_with_quarantine(spark: SparkSession, files: Mapping[str, str], schemas: Mapping[str, T.StructType],
                         ids: Mapping[str, str], folder: str, prefix: str = "", most: float = 0.2) -> DataFrame:
    """Save each feed's good records as a table and the bad ones as table ``quarantine``; return the latter.

    If more than ``most`` of a feed's records are bad, nothing is loaded and
    the load fails.  All tables are published together.
    """
    scans = [partial(materialize, scan_feed_records(spark, files[feed], schemas[feed]), feed) for feed in files]
    records = dict(zip(files, run_concurrently(scans)))
    for feed, rows in records.items():
        bad, total = rows.agg(F.count("_record"), F.count(F.lit(1))).first()
        if bad > most * total:
            raise ValueError(f"{bad} of {total} records of {feed} are malformed")
    tables = {feed: rows.where("_record is null").drop("_reason", "_record") for feed, rows in records.items()}
    tables["quarantine"] = reduce(DataFrame.unionByName, [
        rows.where("_record is not null").select(F.lit(feed).alias("feed"), F.col(ids[feed]).alias("record_id"),
                                                 F.col("_reason").alias("reason"), F.col("_record").alias("record_text"))
        for feed, rows in records.items()])
    publish_together(tables, folder, prefix)
    return published_tables(spark, folder, ["quarantine"])["quarantine"]
