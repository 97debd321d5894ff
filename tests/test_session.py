import threading
from pathlib import Path
from unittest import mock

import pytest

from shoptrail.session import map_concurrently, object_store_options, overriding
from shoptrail.sources import files, scratch

CONFIG_KEY = "spark.sql.files.maxRecordsPerFile"


def test_object_store_options_have_no_defaults():
    assert object_store_options(None) == {}
    # The endpoint and credentials are dummy test values.
    assert object_store_options(
        "http://store.example:9000", "made-up-key", "made-up-secret"
    ) == {
        "spark.hadoop.fs.s3a.endpoint": "http://store.example:9000",
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": "false",
        "spark.hadoop.fs.s3a.access.key": "made-up-key",
        "spark.hadoop.fs.s3a.secret.key": "made-up-secret",
    }
    with pytest.raises(ValueError, match="together"):
        object_store_options(None, "made-up-key")


def test_concurrent_overrides_restore_original_config(spark):
    barrier = threading.Barrier(3)

    def read_config(_) -> str:
        with overriding(spark, {CONFIG_KEY: "7"}):
            barrier.wait(timeout=30)
            return spark.conf.get(CONFIG_KEY)

    assert map_concurrently(spark, read_config, range(3)) == ["7"] * 3
    assert spark.conf.get(CONFIG_KEY, None) is None


def test_map_concurrently_finishes_all_actions_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: completed.append(1 / n), range(20))
    assert len(completed) == 19


def test_scratch_folders_are_created_under_scratch_root(spark):
    assert scratch.create_scratch_folder(spark, "test").startswith(
        scratch.get_scratch_root(spark)
    )


def test_checkpoint_dir_is_optional_only_in_local_mode():
    spark = mock.Mock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = "local[2]"
    assert Path(scratch.get_scratch_root(spark)).is_dir()
    spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(spark)


def test_create_temporary_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.Folder(spark, str(tmp_path)).create_temporary()
