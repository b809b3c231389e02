"""The working root comes from the session's checkpoint setting."""

from matchflow.session import new_work_folder, work_root


def test_work_folders_live_under_the_checkpoint_folder(spark):
    root = work_root(spark)
    assert root and spark.sparkContext.getCheckpointDir()
    first, second = new_work_folder(spark, "job"), new_work_folder(spark, "job")
    assert first.startswith(root + "/job-") and first != second
