from __future__ import annotations

from tessera.session import checkpoint_root, is_inside, scratch_path


def test_scratch_folders_live_under_the_configured_checkpoint_root(spark):
    root = checkpoint_root(spark)
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir")
    assert root == configured.rstrip("/")
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b
    assert is_inside(spark, a, root) and not is_inside(spark, root, a)
