"""The shared work folder comes from the session, and each run gets its own."""

from tessella.session import checkpoint_root, work_dir


def test_checkpoint_root_is_the_session_setting(spark):
    root = checkpoint_root(spark)
    assert root and root == spark.sparkContext.getCheckpointDir()


def test_each_run_gets_a_new_folder(spark):
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(checkpoint_root(spark)) and b.startswith(checkpoint_root(spark))
