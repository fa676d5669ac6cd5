"""Where jobs keep checkpoints and the tables they own."""

from tickbars.session import new_folder, shared_dir


def test_job_folders_live_under_the_named_checkpoint_dir(spark):
    named = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == named.rstrip("/")
    a, b = new_folder(spark, "tiers"), new_folder(spark, "tiers")
    assert a != b and a.startswith(named.rstrip("/") + "/tiers-")
    assert spark.sparkContext.getCheckpointDir() is not None
