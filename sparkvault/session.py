"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for.  AQE re-plans joins at runtime: it turns
# a shuffle join into a broadcast only when the measured side is small, and
# splits skewed partitions of hot keys.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


#: Codec of the tables that the library writes; hashes in hex take half the space that the default codec needs.
CODEC = "zstd"


def build_session(master: str | None = None, app_name: str = "sparkvault",
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and scratch data.

    This is ``spark.checkpoint.dir`` when the cluster names one (or the
    context's checkpoint folder).  Otherwise it is a folder below the
    session's warehouse; on a cluster, a warehouse on a machine's own disk is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        one_machine = re.match(r"local(\[|$)", spark.sparkContext.master)
        if warehouse.startswith(("file:", "/")) and not one_machine:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = f"{warehouse.rstrip('/')}/_sparkvault_checkpoints"
    return path.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/sparkvault-work/{name}-{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, job: str, root: str) -> str:
    """The folder below the shared checkpoint folder in which ``job`` keeps what it did with the feeds in ``root``."""
    tag = hashlib.sha256(root.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_dir(spark)}/sparkvault/{job}-{tag}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark reads."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Compute ``df`` once for several consumers and cut its lineage.

    The rows are written as a Parquet table to a new folder below the shared
    checkpoint folder and read back.  A lost executor then never forces the
    upstream joins to run again, values derived from row or partition
    positions stay fixed, and every consumer reads only the columns it uses
    (column pruning and vectorised scans, unlike a row-serialised RDD
    checkpoint).
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    if (made := _made.get()) is not None:
        made.append((spark, path))
    df.write.mode("overwrite").option("compression", CODEC).parquet(path)
    return spark.read.parquet(path)


_made: ContextVar[list | None] = ContextVar("made", default=None)


#: Setting with which Spark removes a query's shuffle files when the query ends.
SHUFFLES_REMOVED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def work_tables_removed() -> Iterator[None]:
    """Remove what ``materialize`` writes in this block when the block ends.

    For jobs, also as a decorator, whose results no longer read those tables.
    Shuffle files go as soon as each of the block's queries ends; they would
    otherwise stay until the driver collects garbage, and fill the disks of jobs with many steps.
    """
    made: list = []
    token = _made.set(made)
    session = SparkSession.getActiveSession()
    before = session and session.conf.get(SHUFFLES_REMOVED, "false")
    if session:
        session.conf.set(SHUFFLES_REMOVED, "true")
    try:
        yield
    finally:
        _made.reset(token)
        if session:
            session.conf.set(SHUFFLES_REMOVED, before)
        for spark, path in made:
            hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
