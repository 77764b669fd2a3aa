"""Scratch folders come from the session's checkpoint folder and are never reused."""

from lakeferry.session import RECOMMENDED_CONF, checkpoint_dir, recommended_conf, scratch_path


def test_scratch_paths_live_under_the_checkpoint_folder(spark):
    root = checkpoint_dir(spark)
    assert root and spark.sparkContext.getCheckpointDir() == root
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(root.rstrip("/") + "/lakeferry/x-")


def test_recommended_conf_is_a_copy():
    conf = recommended_conf()
    conf["spark.sql.adaptive.enabled"] = "false"
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
