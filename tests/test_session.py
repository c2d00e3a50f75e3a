from cinder.session import checkpoint_root, work_path


def test_working_folder_follows_checkpoint_dir(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = work_path(spark, "job"), work_path(spark, "job")
    assert a != b and a.startswith(f"{root}/cinder/job-") and b.startswith(f"{root}/cinder/job-")
