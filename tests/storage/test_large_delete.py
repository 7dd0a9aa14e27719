"""Tests for deletes that rewrite too much data for a single task per core."""

from collections import Counter

from starforge.storage import sliced
from tests.support import to_multiset


def test_delete_scales_task_count_with_rewritten_partitions(
    spark, tmp_path, monkeypatch
):
    day_expr = (
        "date_add(add_months(DATE '2021-01-01', int(id DIV 2)), int(id % 2)) AS day"
    )
    df = spark.range(48).selectExpr("id", day_expr)
    table = sliced.SlicedTable(spark, str(tmp_path), "day")
    table.replace(df)
    monkeypatch.setattr(sliced, "COPIED_BYTES_PER_TASK", 1, raising=False)
    table.delete(df.filter("id % 2 = 0"))
    assert to_multiset(table.read()) == to_multiset(df.filter("id % 2 = 1"))
    partitions_per_task = Counter(
        path.rpartition("/")[2] for path in table.read().inputFiles()
    )
    assert set(partitions_per_task.values()) == {1}
