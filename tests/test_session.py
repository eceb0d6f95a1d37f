"""Session settings and the shared work folder."""

import os

from stormwatch.session import configure, new_work_dir, path_is_dir, shared_root


def test_configure_sets_utc_and_legacy_charsets(spark):
    configure(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.legacy.javaCharsets") == "true"


def test_work_dirs_live_under_the_checkpoint_folder(spark, work_dir):
    root = shared_root(spark)
    assert root.rstrip("/") == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert path_is_dir(spark, work_dir) and not path_is_dir(spark, os.path.join(work_dir, "missing"))
