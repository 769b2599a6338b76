from unittest.mock import Mock

import pytest

from loyalens import runtime
from loyalens.sources import files


def mock_session_without_shared_dir(master):
    return Mock(
        conf={}, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_shared_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(mock_session_without_shared_dir(master))


def test_local_session_falls_back_to_default_shared_dir():
    session = mock_session_without_shared_dir("local[2]")
    shared_dir = runtime.get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


def test_staged_table_is_deleted_after_use(spark):
    with runtime.staged(spark.range(5)) as df:
        paths = df.inputFiles()
        assert df.count() == 5
    assert paths and not any(files.exists(spark, path) for path in paths)


def test_workspace_paths_are_unique_and_under_shared_dir(spark):
    first = runtime.new_workspace_path(spark, "job")
    second = runtime.new_workspace_path(spark, "job")
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(3), 3, "ids")) == 3
    with pytest.raises(ValueError, match="Too many ids"):
        runtime.collect_bounded(spark.range(4), 3, "ids")


def test_partition_count_scales_with_input_and_size_is_capped_by_session_config(spark):
    advisory_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    split_key = "spark.sql.files.maxPartitionBytes"
    partitions_key = "spark.sql.shuffle.partitions"
    assert runtime.task_size_settings(spark, 500_001, 5000) == {
        advisory_key: 5000,
        split_key: 20_000,
        partitions_key: 101,
    }
    with runtime.session_settings(
        spark, {advisory_key: "1k", split_key: "2k", partitions_key: 300}
    ):
        assert runtime.task_size_settings(spark, 500_001, 5000) == {
            advisory_key: 1024,
            split_key: 2048,
            partitions_key: 300,
        }


def test_concurrent_actions_finish_before_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
