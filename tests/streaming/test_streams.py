from datetime import timedelta
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from starforge import LATIN1, Warehouse
from starforge.schemas import schema_of
from starforge.sources.pages import RESPONSE_SCHEMA
from starforge.sources.recorded_runs import stack_runs
from starforge.storage.sliced import SlicedTable
from starforge.storage.table import StoredTable
from starforge.storage.upsert import BucketSpec
from starforge.streaming.dimensions import UnorderedDimension
from starforge.streaming.ingest import append_files, keep_latest_records
from starforge.streaming.parent_child import ParentChildJoin
from starforge.streaming.runner import StreamRun, file_stream, parquet_stream
from starforge.streaming.slices import (
    LatestSliceTable,
    maintain_slices,
    maintain_totals,
)
from starforge.streaming.star import refresh_star, publish_runs
from tests.shop import (
    CUSTOMER_SCHEMA,
    CUSTOMERS,
    JAN_1,
    JAN_2,
    JAN_3,
    MONDAY,
    SALE_SCHEMA,
    SALES,
    SHOP,
    TUESDAY,
)
from tests.support import (
    to_multiset,
    track_row_counts,
    track_shuffle_metrics,
    write_file,
)


class CrashingRun(StreamRun):
    """Fails after the sink writes but before Spark commits the micro-batch, forcing a replay."""

    def start(self, stream, sink, output_mode="append"):
        def write_then_fail(batch_df, batch_id):
            sink(batch_df, batch_id)
            raise OSError("power cut")

        return super().start(stream, write_then_fail, output_mode)


def run_with_replay(job, base_dir):
    with pytest.raises(StreamingQueryException, match="power cut"):
        job(run=CrashingRun(str(base_dir / "checkpoint"))).awaitTermination()
    job(run=StreamRun(str(base_dir / "checkpoint"))).awaitTermination()


@pytest.fixture
def feed(spark, tmp_path):
    """Send one micro-batch to a job and replay it after a simulated crash."""

    def send_batch(job, batch_df):
        batch_df.write.mode("append").parquet(str(tmp_path / "inbox"))
        stream = parquet_stream(spark, str(tmp_path / "inbox"), schema_of(batch_df))
        run_with_replay(partial(job, stream), tmp_path)

    return send_batch


def test_slices_overwrite_on_newer_run_append_on_same_run_and_ignore_older_runs(
    spark, frame, feed, tmp_path
):
    slices = LatestSliceTable(spark, str(tmp_path / "table"), "day", "run")
    job = partial(maintain_slices, slices=slices)
    table = slices.table
    feed(job, frame("day date, run int", (JAN_1, 2), (JAN_2, 2), (None, 2), (JAN_3, 2)))
    feed(job, frame("day date, run int", (JAN_1, 1), (JAN_2, 2), (None, 3)))
    assert to_multiset(table.read()) == to_multiset(
        [(JAN_1, 2), (JAN_2, 2), (JAN_2, 2), (None, 3), (JAN_3, 2)]
    )


def test_totals_count_distinct_values_across_micro_batches(
    spark, frame, feed, tmp_path
):
    totals = SlicedTable(spark, str(tmp_path / "totals"), "day")
    group_cols = ["day", "run", "kind"]
    job = partial(
        maintain_totals,
        partials=LatestSliceTable(spark, str(tmp_path / "partials"), "day", "run"),
        totals=totals,
        condense=lambda df: df.groupBy(*group_cols, "id").count(),
        finish=lambda df: df.groupBy(group_cols).agg(
            F.sum("count").alias("n"), F.count_distinct("id").alias("ids")
        ),
    )
    feed(
        job,
        frame(
            "day date, run int, kind string, id int",
            (JAN_1, 1, "a", 7),
            (None, 1, "gone", 8),
        ),
    )
    feed(
        job,
        frame(
            "day date, run int, kind string, id int",
            (JAN_1, 1, "a", 7),
            (None, 2, None, 9),
        ),
    )
    assert to_multiset(totals.read()) == to_multiset(
        [(JAN_1, 1, "a", 2, 1), (None, 2, None, 1, 1)]
    )


def test_late_dimension_rows_update_only_first_value_attributes(
    spark, frame, feed, tmp_path
):
    schema = CUSTOMER_SCHEMA | {"at": "int", "row_id": "bigint"}
    customers = UnorderedDimension(
        spark, str(tmp_path / "table"), CUSTOMERS, schema, "at", "row_id"
    )
    feed(
        customers.maintain,
        frame(schema, ("bob", "middle", "middle", 2, 5), (None, "old", "first", 1, 1)),
    )
    late_rows = [("bob", "old", "overruled", 1, 2), ("bob", "old", "first", 1, 3)]
    feed(
        customers.maintain,
        frame(
            schema, *late_rows, (None, None, "later", 3, 6), ("ann", "1", None, 1, 4)
        ),
    )
    expected = [
        ("bob", "middle", "first", 1),
        (None, None, "first", 2),
        ("ann", "1", None, 3),
    ]
    assert to_multiset(customers.read()) == to_multiset(expected)


def test_late_response_is_counted_but_does_not_overwrite_latest_record(
    spark, frame, feed, tmp_path
):
    table = StoredTable(spark, str(tmp_path / "table"))
    job = partial(
        keep_latest_records,
        schema={"id": "string", "v": "string"},
        table=table,
        buckets=BucketSpec("id"),
    )
    # Synthetic responses; the last one is deliberately truncated.
    first_response = (
        1,
        1,
        1,
        TUESDAY,
        200,
        '{"data": [{"id": "a"}, {"id": "b"}, {"v": "x"}]}',
    )
    feed(job, frame(RESPONSE_SCHEMA, first_response))
    late_response = (2, 2, 1, MONDAY, 200, '{"data": [{"id": "a", "v": "old"}]}')
    feed(
        job,
        frame(
            RESPONSE_SCHEMA,
            late_response,
            (3, 2, 2, MONDAY, 200, '{"data": [{"id": "c"}'),
        ),
    )
    assert to_multiset(table.read()) == to_multiset(
        [("a", None, MONDAY, TUESDAY, 2), ("b", None, TUESDAY, TUESDAY, 1)]
    )


def test_incoming_files_are_appended_exactly_once(spark, tmp_path):
    table_path, quarantine_path = (
        str(tmp_path / name) for name in ("table", "quarantine")
    )
    # Synthetic files, each with one malformed record.
    input_files = {"a.csv": b"id;n\n1;2\n1;2\nx;2\n", "b.csv": b"n;id\n4;3\n5\n"}
    for batch_id, (name, content) in enumerate(input_files.items()):
        write_file(tmp_path / "inbox" / name, content)
        stream = file_stream(spark, str(tmp_path / "inbox"))
        run = StreamRun(str(tmp_path / "checkpoint"))
        for is_replay in (False, True):
            for query in append_files(
                stream,
                {"id": "int", "n": "int"},
                LATIN1,
                table_path,
                quarantine_path,
                run,
            ):
                query.awaitTermination()
            # Deleting the last micro-batch's commit log entry makes Spark replay it.
            for commit_file in (
                [] if is_replay else tmp_path.glob(f"checkpoint/*/commits/*{batch_id}*")
            ):
                commit_file.unlink()
    assert to_multiset(spark.read.parquet(table_path)) == to_multiset(
        [("a.csv", 1, 2), ("a.csv", 1, 2), ("b.csv", 3, 4)]
    )
    quarantined_rows = to_multiset(
        spark.read.parquet(quarantine_path), "file_path", "reason"
    )
    assert quarantined_rows == to_multiset(
        [("a.csv", "bad_value"), ("b.csv", "field_count")]
    )


@pytest.mark.parametrize("writes_before_failure", [0, 1, 2])
def test_parent_child_join_recovers_from_failure_at_any_write(
    spark, frame, tmp_path, monkeypatch, writes_before_failure
):
    joined = ParentChildJoin(
        spark,
        str(tmp_path),
        BucketSpec("id", width=2),
        lambda df: df.select("id", "p", "c"),
    )

    def add_batch(batch_id, parents, children):
        input_dfs = frame("id int, p string", *parents), frame(
            "id int, c string", *children
        )
        joined.add(*input_dfs, str(batch_id))

    add_batch(
        0,
        [(1, "early"), (2, "alone")],
        [(3, "waits"), (3, "waits"), (4, "waits longer"), (9, "orphan")],
    )
    second_batch = (1, [(3, "late")], [(1, "late"), (3, "together")])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        original_replace = StoredTable.replace
        write_counter = count()

        def fail_on_nth_write(*args):
            if next(write_counter) == writes_before_failure:
                raise OSError("power cut")
            original_replace(*args)

        patch.setattr(StoredTable, "replace", fail_on_nth_write)
        add_batch(*second_batch)
    add_batch(*second_batch)
    add_batch(*second_batch)
    add_batch(2, [(4, "last")], [])
    parent_3_rows = [
        (3, "late", "waits"),
        (3, "late", "waits"),
        (3, "late", "together"),
    ]
    other_rows = [(1, "early", "late"), (2, "alone", None), (4, "last", "waits longer")]
    assert to_multiset(joined.read()) == to_multiset(parent_3_rows + other_rows)


def test_replaying_two_runs_still_rejects_fact_with_late_arriving_dimension(
    spark, frame, tmp_path
):
    def publish_run(run_at, customers, sales):
        def create_versioned_df(schema, rows, path):
            version_schema = {
                "run_at": "timestamp_ntz",
                "modified_at": "timestamp_ntz",
                "file_path": "string",
            }
            return frame(
                schema | version_schema, *((*row, run_at, run_at, path) for row in rows)
            )

        members_df = create_versioned_df(CUSTOMER_SCHEMA, customers, "c.csv")
        members_df = members_df.selectExpr(
            "*", "'customer' AS dim_name", "1L AS row_id"
        )
        publish_runs(
            stack_runs(
                members_df, {"sale": create_versioned_df(SALE_SCHEMA, sales, "s.csv")}
            ),
            input_dir,
        )

    input_dir = str(tmp_path / "inbox")
    warehouse = Warehouse(spark, SHOP, str(tmp_path / "gold"))
    publish_run(
        MONDAY, [("bob", "1", None)], [(1, JAN_1, "bob", 1), (2, JAN_2, "ann", 1)]
    )
    publish_run(
        TUESDAY, [("ann", "2", None), ("bob", "3", None)], [(3, JAN_3, "ann", 1)]
    )
    run_with_replay(partial(refresh_star, input_dir, warehouse), tmp_path)
    flat_rows = to_multiset(
        warehouse.read_flat(SALES), "order_id", "customer_key", "phone", "loaded_at"
    )
    assert flat_rows == to_multiset([(1, 1, "3", MONDAY), (3, 2, "2", TUESDAY)])
    assert spark.table("shop_days").count() == 3


def test_stream_with_trigger_interval_keeps_running(spark, frame, tmp_path):
    input_dir = str(tmp_path / "inbox")
    slices = LatestSliceTable(spark, str(tmp_path / "table"), "day", "run")
    frame("day date, run int", (JAN_1, 1)).write.parquet(input_dir)
    stream = parquet_stream(spark, input_dir, {"day": "date", "run": "int"})
    query = maintain_slices(
        stream, slices, StreamRun(str(tmp_path / "checkpoint"), "100 milliseconds")
    )
    try:
        query.processAllAvailable()
        frame("day date, run int", (JAN_1, 2)).write.mode("append").parquet(input_dir)
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(slices.table.read()) == to_multiset([(JAN_1, 2)])


def test_date_overwrite_io_is_independent_of_table_size(spark, frame, tmp_path):
    def measure_io(num_history_rows):
        slices = LatestSliceTable(
            spark, str(tmp_path / str(num_history_rows)), "day", "run"
        )
        day = F.date_add(F.lit(JAN_1), (F.col("id") % 10).cast("int"))
        slices.merge(
            spark.range(num_history_rows).select(
                day.alias("day"), F.lit(1).alias("run")
            ),
            "history",
        )
        with track_row_counts(spark) as counts:
            slices.merge(
                frame(
                    "day date, run int",
                    (JAN_1, 2),
                    (JAN_2, 1),
                    (JAN_1 + timedelta(20), 1),
                ),
                "next",
            )
        return counts

    assert measure_io(100) == measure_io(100_000)


def test_late_child_io_is_independent_of_stored_parent_and_orphan_counts(
    spark, frame, tmp_path
):
    def measure_io(num_history_rows):
        joined = ParentChildJoin(
            spark,
            str(tmp_path / str(num_history_rows)),
            BucketSpec("id", 64, 100),
            lambda df: df,
        )
        history_df = spark.range(num_history_rows).select("id")
        joined.add(
            history_df.filter("id % 2 = 0"),
            history_df.filter("id % 2 = 1").withColumn("c", F.lit("orphan")),
            "history",
        )
        with track_row_counts(spark) as counts:
            joined.add(
                frame("id bigint", (6000,)),
                frame("id bigint, c string", (0, "late"), (6000, "new")),
                "next",
            )
        return counts

    baseline_io = measure_io(200)
    assert baseline_io == measure_io(2000) and baseline_io["written"] > 0


def test_matched_children_are_shuffled_once(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined = ParentChildJoin(spark, str(tmp_path), BucketSpec("id", 2), lambda df: df)
    with track_shuffle_metrics(spark) as shuffle_metrics:
        joined.add(
            spark.range(100).select("id"),
            spark.range(10_000).selectExpr("id % 100 AS id", "id AS n"),
            "first",
        )
    assert joined.read().count() == 10_000
    assert shuffle_metrics["rows"] < 15_000
