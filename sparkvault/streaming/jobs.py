"""Streaming jobs over a folder of feed deliveries.

State and output folders live below the shared checkpoint folder, named
after the feed folder, so rerunning a job on the same feeds resumes where it
stopped instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkvault.session import job_folder
from sparkvault.streaming.feeds import run_publication_counts
from sparkvault.streaming.history import run_declaration_history


def declaration_satellite_history(spark: SparkSession, root: str) -> DataFrame:
    """Stream income deliveries into a versioned declaration history table."""
    folder = job_folder(spark, "streams/declaration_history", root)
    return run_declaration_history(spark, root, f"{folder}/data", f"{folder}/state")


def publication_stream_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stream all four feeds and keep record counts per agency and month."""
    folder = job_folder(spark, "streams/publication_counts", root)
    return run_publication_counts(spark, root, f"{folder}/counts", f"{folder}/state")
