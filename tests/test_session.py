"""Session helpers: the shared folder comes from the session and fresh paths never collide."""

from salesweek.session import CLUSTER_CONF, RECOMMENDED_CONF, new_work_path, shared_dir


def test_shared_dir_is_the_checkpoint_folder(spark):
    folder = shared_dir(spark)
    assert folder == spark.sparkContext.getCheckpointDir()
    a, b = new_work_path(spark, "x"), new_work_path(spark, "x")
    assert a != b and a.startswith(folder.rstrip("/")) and b.startswith(folder.rstrip("/"))


def test_recommended_settings_are_applied(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert RECOMMENDED_CONF["spark.ui.enabled"] == "false"
    assert int(CLUSTER_CONF["spark.sql.shuffle.partitions"]) > 1000
