"""Session helpers: work folders and temporary settings."""

from __future__ import annotations

from feedlens.session import checkpoint_root, new_work_dir, path_exists, shuffle_partitions


def test_work_folders_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert first.startswith(root + "/feedlens/job-") and first != second
    assert not path_exists(spark, first)
    assert spark.sparkContext.getCheckpointDir()


def test_shuffle_partitions_is_restored(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with shuffle_partitions(spark, 3):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    with shuffle_partitions(spark, None):
        assert spark.conf.get("spark.sql.shuffle.partitions") == before
