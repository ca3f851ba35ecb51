from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from spokelake.concurrency import run_concurrently
from spokelake.scratch import materialize, new_scratch_location, scratch_scope


def get_storage_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5))
    assert get_storage_dir(materialized_df).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert materialized_df.count() == 5


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_dir = get_storage_dir(materialize(spark.range(1)))
    with pytest.raises(KeyError), scratch_scope():
        scoped_dirs = run_concurrently(
            spark, [lambda: get_storage_dir(materialize(spark.range(1)))] * 2
        )
        assert all(path.exists() for path in scoped_dirs)
        raise KeyError
    assert unscoped_dir.exists()
    assert not any(path.exists() for path in scoped_dirs)


def test_scratch_location_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_location(
            SimpleNamespace(conf={}, sparkContext=spark_context), "table"
        )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
