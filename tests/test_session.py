"""Work folders: where they are and when they go."""

import os
from types import SimpleNamespace

import pytest

from sparkvault.plans import warehouse as W
from sparkvault.session import SHUFFLES_REMOVED, checkpoint_dir, materialize, work_tables_removed


def _session(master, warehouse):
    """A stand-in for a session that names no checkpoint folder."""
    settings = {"spark.sql.warehouse.dir": warehouse}
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)),
                           sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None))


def test_cluster_needs_a_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(_session("spark://host:7077", "file:/tmp/warehouse"))
    assert checkpoint_dir(_session("spark://host:7077", "hdfs://name/warehouse")).startswith("hdfs://name/warehouse/")
    assert checkpoint_dir(_session("local[4]", "file:/tmp/warehouse")).startswith("file:/tmp/warehouse/")


def test_saved_vault_leaves_no_work_tables(spark, small_root):
    folder = os.path.join(checkpoint_dir(spark), "sparkvault-work")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    assert W.build_vault(spark, small_root).count() == 10
    assert set(os.listdir(folder)) <= before


def test_shuffle_files_go_when_a_query_of_a_job_ends(spark):
    """Otherwise those of all steps fill the disks until the driver collects garbage."""
    def shuffles():
        return spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().shuffleStatuses().size()

    before, setting = shuffles(), spark.conf.get(SHUFFLES_REMOVED)
    with work_tables_removed():
        assert materialize(spark.range(100).repartition(3, "id")).count() == 100
        assert shuffles() <= before
    assert spark.conf.get(SHUFFLES_REMOVED) == setting
