"""Run folders live under the session's checkpoint folder."""

from __future__ import annotations

from tillroll.session import checkpoint_dir, run_dir


def test_run_folders_use_the_checkpoint_folder(spark):
    base = checkpoint_dir(spark)
    assert base == spark.sparkContext.getCheckpointDir()
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first.startswith(base.rstrip("/") + "/runs/job-") and first != second
