from pathlib import Path
from threading import Event
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from starforge.runtime import (
    broadcast_if_small,
    broadcast_limit,
    checkpoint_with_metrics,
    run_concurrently,
    get_shared_dir,
    new_work_dir_path,
)
from starforge.storage.scratch import ScratchFolder
from tests.support import final_plan


def test_work_dirs_are_unique_and_under_configured_shared_dir(spark):
    assert new_work_dir_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/job-"
    )
    assert new_work_dir_path(spark, "job") != new_work_dir_path(spark, "job")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_dir(master):
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)


@pytest.mark.parametrize(
    "size, expected", [(10, {"rows": 10, "top": 9}), (0, {"rows": 0, "top": None})]
)
def test_metrics_are_collected_while_checkpointing(spark, size, expected):
    checkpointed_df, metrics = checkpoint_with_metrics(
        spark.range(size).distinct(), rows=F.count("*"), top=F.max("id")
    )
    assert (checkpointed_df.count(), metrics) == (size, expected)


@pytest.mark.parametrize("size, is_broadcast", [(10, True), (1000, False)])
def test_aggregate_is_broadcast_only_if_measured_size_is_below_threshold(
    spark, configure, size, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1000"})
    joined_df = spark.range(5000).join(
        broadcast_if_small(spark.range(size).distinct()), "id"
    )
    assert ("BroadcastHashJoin" in final_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize(
    "setting, size", [("-1", -1), ("100b", 100), ("2k", 2048), ("10MB", 10 * 2**20)]
)
def test_broadcast_limit_parses_size_units(spark, configure, setting, size):
    configure({"spark.sql.autoBroadcastJoinThreshold": setting})
    assert broadcast_limit(spark) == size


def test_job_failure_is_raised_after_other_jobs_finish(spark):
    failure_event, finished = Event(), []

    def job(item):
        if item == "bad":
            failure_event.set()
            raise OSError(item)
        failure_event.wait()
        finished.append(item)

    with pytest.raises(OSError, match="bad"):
        run_concurrently(spark, job, ["bad", "slow"])
    assert finished == ["slow"]


def test_scratch_folder_cleanup_preserves_sibling_dirs(spark):
    sibling_dir = Path(new_work_dir_path(spark, "neighbour"))
    sibling_dir.mkdir()
    with ScratchFolder(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
    assert not list(sibling_dir.parent.glob("scratch-*"))
    assert sibling_dir.exists()
