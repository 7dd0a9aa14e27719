import time
from pathlib import Path

from pyspark.sql import functions as F

from starforge.llm.groups import releasing_shuffles, with_group_aggregates
from tests.support import to_multiset


def test_skewed_group_is_spread_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(8000).withColumn("group", F.least("id", F.lit(100)))
    result_df = with_group_aggregates(skewed_df, ["group"], "id", size=F.count("*"))
    assert to_multiset(result_df.groupBy("size").count()) == to_multiset(
        [(1, 100), (7900, 7900)]
    )
    assert (
        max(
            count
            for _, count in result_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 4000
    )


def test_shuffle_files_are_cleaned_up_after_write(spark, tmp_path):
    local_dirs = [
        Path(str(java_dir))
        for java_dir in spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    ]

    def list_shuffle_files():
        return {
            file for local_dir in local_dirs for file in local_dir.glob("*/shuffle_*")
        }

    existing_files = list_shuffle_files()
    deadline = time.monotonic() + 30
    with releasing_shuffles(spark):
        spark.range(100).repartition(3).write.parquet(str(tmp_path / "step"))
    while list_shuffle_files() - existing_files:
        assert time.monotonic() < deadline
        time.sleep(0.1)
