from itertools import count

import pytest

from starforge.errors import KeyConflictError
from starforge.storage import dimension_table as dimension_module
from starforge.storage.dimension_table import DimensionTable
from starforge.storage.paths import Folder
from starforge.storage.sliced import SlicedTable
from starforge.storage.table import PARTITION_COLUMN, StoredTable, save_table
from starforge.storage.upsert import BucketSpec, upsert
from tests.shop import CUSTOMER_SCHEMA, CUSTOMERS, FEB_1, JAN_1, JAN_2, MAR_1
from tests.support import to_multiset, get_file_mtimes

DATED_SCHEMA = "day date, n bigint"
HISTORY = [(JAN_1, 1), (JAN_1, 1), (JAN_2, 1), (FEB_1, 1), (MAR_1, 1), (None, 1)]


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "a table [1]"))


def sliced(frame, folder, period="month"):
    history_df = frame(DATED_SCHEMA, *HISTORY)
    table = SlicedTable(history_df.sparkSession, str(folder), "day", period)
    table.replace(history_df)
    return table


def test_reading_missing_table_raises_unless_schema_is_given(table):
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.read_or_empty({"id": "bigint"}).dtypes == [("id", "bigint")]


def test_overwrite_can_read_from_target_table(spark, table):
    table.append(spark.range(2))
    table.overwrite(table.read().selectExpr("id + 10 AS id"))
    assert to_multiset(table.read()) == to_multiset([(10,), (11,)])


def test_plain_parquet_reader_returns_only_current_rows(spark, frame, tmp_path):
    sliced(frame, tmp_path / "fact").replace(frame(DATED_SCHEMA, (JAN_1, 2), (None, 2)))
    expected = to_multiset([(JAN_1, 2), (JAN_2, 1), (FEB_1, 1), (MAR_1, 1), (None, 2)])
    for reader in (spark.read, spark.read.option("recursiveFileLookup", True)):
        assert (
            to_multiset(reader.parquet(str(tmp_path / "fact")).drop(PARTITION_COLUMN))
            == expected
        )
    save_table(spark.range(2), str(tmp_path / "report"))
    assert spark.read.parquet(str(tmp_path / "report")).count() == 2


@pytest.mark.parametrize("renames_before_failure", range(9))
def test_replace_is_atomic_on_crash_between_renames(
    spark, frame, tmp_path, monkeypatch, renames_before_failure
):
    table = sliced(frame, tmp_path)
    original_publish = Folder.publish
    rename_counter = count()

    def fail_on_nth_publish(*args):
        if next(rename_counter) == renames_before_failure:
            raise OSError("power cut")
        original_publish(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Folder, "publish", fail_on_nth_publish)
        table.replace(frame(DATED_SCHEMA, (JAN_1, 2), (FEB_1, 2)))
    updated_rows = [(JAN_1, 2), (JAN_2, 1), (FEB_1, 2), (MAR_1, 1), (None, 1)]
    assert to_multiset(StoredTable(spark, str(tmp_path)).read()) == to_multiset(
        HISTORY if renames_before_failure < 2 else updated_rows
    )


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        table.overwrite(
            spark.range(9).selectExpr("if(id = 8, raise_error('disk full'), id) AS id")
        )
    assert to_multiset(table.read()) == to_multiset([(0,), (1,)])


def test_append_rejects_schema_mismatch(spark, table):
    table.append(spark.range(2))
    with pytest.raises(ValueError, match="holds"):
        table.append(spark.range(2).selectExpr("CAST(id AS string) AS id"))


def test_writes_are_visible_to_other_table_instances(spark, tmp_path):
    reader = StoredTable(spark, str(tmp_path))
    writer = StoredTable(spark, str(tmp_path))
    assert not reader.exists()
    for _ in range(2):
        writer.append(spark.range(1))
    assert (reader.last_write(), reader.read().count()) == (writer.last_write(), 2)


def test_write_fails_if_concurrent_writer_commits_first(spark, table, monkeypatch):
    writer_class = type(spark.range(0).write)
    original_write = writer_class.parquet

    def write_with_concurrent_commit(*args, **kwargs):
        monkeypatch.undo()
        original_write(*args, **kwargs)
        assert not table.exists()
        table.append(spark.range(1))

    monkeypatch.setattr(writer_class, "parquet", write_with_concurrent_commit)
    with pytest.raises(RuntimeError, match="another job"):
        table.append(spark.range(5))
    assert table.read().count() == 1


def test_upsert_rewrites_only_affected_buckets(frame, table):
    bucket_spec = BucketSpec("id", width=10)
    expected = {}
    for batch in [
        {1: "a", 2: "a", None: "a", 15: "a"},
        {1: None, 3: "b"},
        {None: "c", 3: "c"},
        {},
    ]:
        upsert(table, frame("id int, value string", *batch.items()), bucket_spec)
        expected |= batch
        assert to_multiset(table.read()) == to_multiset(list(expected.items()))
    assert table.folder.glob(
        f"_replaced/*/{PARTITION_COLUMN}=0"
    ) and not table.folder.glob(f"_replaced/*/{PARTITION_COLUMN}=1")


def test_unused_folders_contain_only_replaced_files(spark, frame, tmp_path):
    table = sliced(frame, tmp_path)
    table.replace(frame(DATED_SCHEMA, (JAN_1, 2)))
    unused_df = spark.read.option("recursiveFileLookup", True).parquet(
        *table.table.unused_folders()
    )
    assert to_multiset(unused_df) == to_multiset(HISTORY[:3])


@pytest.mark.parametrize(
    "period, untouched_files", [("day", 3), ("month", 2), ("year", 0)]
)
def test_replace_rewrites_only_affected_partitions(
    frame, tmp_path, period, untouched_files
):
    table = sliced(frame, tmp_path, period)
    files_before = set(table.read().inputFiles())
    incoming_rows = [(JAN_1, 2), (None, 2), (None, 2)]
    retained_rows = [(JAN_2, 1), (FEB_1, 1), (MAR_1, 1)]
    for _ in range(2):
        table.replace(frame(DATED_SCHEMA, *incoming_rows))
        assert to_multiset(table.read()) == to_multiset(incoming_rows + retained_rows)
    assert len(files_before.intersection(table.read().inputFiles())) == untouched_files


@pytest.mark.parametrize("period", ["day", "month"])
def test_table_keeps_original_partition_granularity(spark, frame, tmp_path, period):
    sliced(frame, tmp_path, period)
    reopened_table = SlicedTable(spark, str(tmp_path), "day", period="year")
    reopened_table.replace(frame(DATED_SCHEMA, (JAN_1, 2)))
    assert reopened_table.period == period
    assert to_multiset(reopened_table.read()) == to_multiset([(JAN_1, 2), *HISTORY[2:]])


def test_failed_replace_leaves_table_unchanged(spark, frame, tmp_path):
    table = sliced(frame, tmp_path)
    failing_df = spark.range(1).selectExpr(
        "DATE'2024-01-01' AS day", "if(id = 0, raise_error('lost'), id) AS n"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert to_multiset(table.read()) == to_multiset(HISTORY)


def test_delete_drops_empty_partitions(frame, tmp_path):
    table = sliced(frame, tmp_path)
    table.delete(frame("day date", (JAN_1,), (FEB_1,), (None,)))
    assert to_multiset(table.read()) == to_multiset([(JAN_2, 1), (MAR_1, 1)])
    assert table.table.partitions() == ["2024-01", "2024-03"]
    table.delete(table.read())
    assert (
        table.read().dtypes == [("day", "date"), ("n", "bigint")]
        and table.read().isEmpty()
    )


def test_read_ends_returns_only_first_and_last_partitions(frame, tmp_path):
    assert set(to_multiset(sliced(frame, tmp_path).read_ends(), "day")) == {
        (JAN_1,),
        (JAN_2,),
        (MAR_1,),
    }


def test_dimension_upsert_writes_only_changes(spark, frame, tmp_path):
    customers = DimensionTable(spark, str(tmp_path), CUSTOMERS, CUSTOMER_SCHEMA)
    customers.upsert(frame(CUSTOMER_SCHEMA))
    assert (
        not get_file_mtimes(tmp_path) and customers.read().columns == CUSTOMERS.columns
    )

    customers.upsert(frame(CUSTOMER_SCHEMA, ("bob", "1", None)))
    files_before = set(customers.read().inputFiles())
    mtimes_before = get_file_mtimes(tmp_path)
    customers.upsert(frame(CUSTOMER_SCHEMA, ("bob", "1", "untracked")))
    with pytest.raises(KeyConflictError):
        customers.upsert(frame(CUSTOMER_SCHEMA, ("eve", "1", None), ("eve", "2", None)))
    assert get_file_mtimes(tmp_path) == mtimes_before

    customers.upsert(frame(CUSTOMER_SCHEMA, ("ann", "2", None)))
    assert files_before < set(customers.read().inputFiles())
    assert to_multiset(customers.read()) == to_multiset(
        [("bob", "1", None, 1), ("ann", "2", None, 2)]
    )


def test_dimension_update_rewrites_only_affected_surrogate_key_range(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(dimension_module, "MEMBERS_PER_RANGE", 2)
    customers = DimensionTable(spark, str(tmp_path), CUSTOMERS, CUSTOMER_SCHEMA)
    customers.upsert(frame(CUSTOMER_SCHEMA, *((code, "old", None) for code in "abcd")))
    files_before = set(customers.read().inputFiles())
    customers.upsert(frame(CUSTOMER_SCHEMA, ("b", "new", None), ("e", "new", None)))
    (rewritten_file,) = files_before.difference(customers.read().inputFiles())
    assert "=1/" in rewritten_file
    expected = [
        ("a", "old", 1),
        ("b", "new", 2),
        ("c", "old", 3),
        ("d", "old", 4),
        ("e", "new", 5),
    ]
    assert to_multiset(customers.read().drop("note")) == to_multiset(expected)
