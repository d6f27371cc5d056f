"""Jobs write under the session's shared checkpoint folder, a fresh folder per run."""

from __future__ import annotations

from viewscope.session import new_run_dir, work_root


def test_work_root_is_the_checkpoint_folder(spark):
    assert work_root(spark) == spark.sparkContext.getCheckpointDir().rstrip("/")


def test_run_folders_are_fresh_and_under_the_root(spark):
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first != second
    assert first.startswith(work_root(spark) + "/job-") and second.startswith(work_root(spark) + "/job-")


def test_default_session_settings(spark):
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.ui.enabled") == "false"
