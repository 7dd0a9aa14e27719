"""Shared test helpers."""

import math
import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError


def to_multiset(rows, *columns):
    """Return the rows of a DataFrame or list as a multiset of tuples."""
    if not isinstance(rows, list):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(map(tuple, rows))


def connect(tables_dir):
    """Open a DuckDB connection with one view per Parquet table (file or directory) in `tables_dir`."""
    connection = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return connection


def assert_matches_sql(result, sql, tables_dir):
    """Assert that an Arrow table matches the query's columns, types and rows, within floating-point tolerance."""
    with connect(tables_dir) as connection:
        connection.sql(f"CREATE TEMP TABLE expected AS {sql}")
        expected, actual = connection.table("expected"), connection.from_arrow(result)
        assert list(zip(actual.columns, actual.types)) == list(
            zip(expected.columns, expected.types)
        )
        sort_cols = sorted(
            actual.columns, key=lambda name: result.schema.field(name).type == "double"
        )
        order_by = ", ".join(f'"{name}"' for name in sort_cols)
        expected, actual = (
            expected.order(order_by).fetchall(),
            actual.order(order_by).fetchall(),
        )
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def _values_match(value, wanted):
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return value == wanted


def write_file(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    return path


def write_tables(tables, template_dir, output_dir):
    """Write Parquet tables from column names and rows, using the schemas in `template_dir`. Omitted columns are null."""
    for name, (columns, *rows) in tables.items():
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        schema = pa.schema(
            field.with_nullable(True)
            for field in pq.read_schema(f"{template_dir}/{name}.parquet")
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def get_file_mtimes(root_dir):
    """Map every file under `root_dir` to its modification time, for checking that nothing was written."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root_dir).rglob("*")
        if path.is_file()
    }


def final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def plans_since(spark, first_id):
    """Return the physical plan of each SQL execution from `first_id` onward, including writes and checkpoints."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    store = spark._jsparkSession.sharedState().statusStore()
    last_id = store.executionsList().last().executionId()
    executions = {
        exec_id: store.execution(exec_id) for exec_id in range(first_id, last_id + 1)
    }
    return {
        exec_id: execution.get().physicalPlanDescription()
        for exec_id, execution in executions.items()
        if execution.isDefined()
    }


def track_row_counts(spark):
    """Yield a counter that is populated on exit with the number of rows `read` and `written` by the block's jobs."""
    return _track_stage_metrics(
        spark,
        lambda stage: {"read": stage.inputRecords(), "written": stage.outputRecords()},
    )


def track_shuffle_metrics(spark):
    """Like `track_row_counts`, but track shuffle write `rows` and `bytes`."""
    return _track_stage_metrics(
        spark,
        lambda stage: {
            "rows": stage.shuffleWriteRecords(),
            "bytes": stage.shuffleWriteBytes(),
        },
    )


def track_rows_per_task(spark):
    """Like `track_row_counts`, but track the average shuffle rows read per task, keyed by stage ID."""
    return _track_stage_metrics(
        spark,
        lambda stage: {
            stage.stageId(): stage.shuffleReadRecords() / max(stage.numTasks(), 1)
        },
    )


def track_reshuffled_rows(spark):
    """Like `track_rows_per_task`, but track rows read from one shuffle and written to the next."""

    def get_reshuffled_rows_per_task(stage):
        num_rows = min(stage.shuffleReadRecords(), stage.shuffleWriteRecords())
        return {stage.stageId(): num_rows / max(stage.numTasks(), 1)}

    return _track_stage_metrics(spark, get_reshuffled_rows_per_task)


@contextmanager
def _track_stage_metrics(spark, figures):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    counts = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        try:
            counts.update(
                figures(sc._jsc.sc().statusStore().lastStageAttempt(stage_id))
            )
        except Py4JJavaError as error:
            # A full status store evicts skipped stages first, regardless of age. They did no work, so ignore them.
            if (
                error.java_exception.getClass().getName()
                != "java.util.NoSuchElementException"
            ):
                raise
