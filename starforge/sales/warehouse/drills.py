"""Recovery drills: inject a failure into a stage, restart it and report the persisted state."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import timestamp_ntz_literal
from starforge.functions.numbers import total
from starforge.operators.rows import union_all
from starforge.plans.gold import GoldResult, build_gold
from starforge.plans.progress import (
    ProgressListener,
    ProgressEvent,
    fixed_clock,
    log_step,
)
from starforge.plans.silver import build_silver, silver_ledger
from starforge.runtime import run_concurrently, new_work_dir_path
from starforge.sales.model import ORDER_LINES, SALES
from starforge.sales.tables import SalesTables
from starforge.schemas import report_frame
from starforge.sources.layers import Layer
from starforge.sources.recorded_runs import RecordedRun
from starforge.storage.warehouse import Warehouse

SILVER_REPORT_SCHEMA = {
    "attempt": "int",
    "target": "string",
    "outcome": "string",
    "committed_runs": "bigint",
    "stored_rows": "bigint",
}
GOLD_METRICS = ("members", "fact_rows", "loaded_rows", "key_sum", "ledger_files")


class InjectedFailure(Exception):
    """Raised by a recovery drill to simulate a stage failure."""


def fail_after(failure_event: ProgressEvent) -> ProgressListener:
    """Return a listener that fails the stage immediately after `failure_event`."""

    def on_event(event: ProgressEvent) -> None:
        if event is failure_event:
            raise InjectedFailure(event)

    return on_event


def silver_restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Run the silver stage three times, injecting a failure between writes on the first attempt.

    The first attempt commits nothing, the second overwrites its partial output, and the third is skipped.
    """
    raw = SalesTables(spark, folder).raw_layer()
    silver = Layer(spark, new_work_dir_path(spark, "silver"))

    def count_rows(target: str) -> int:
        return silver.read(target, SALES.silver_schema(target)).count()

    report = []
    listeners = [
        fail_after(ProgressEvent.SILVER_DIMENSIONS_WRITTEN),
        log_step,
        log_step,
    ]
    for attempt, listener in enumerate(listeners, start=1):
        try:
            built = build_silver(SALES, raw, silver, on_step=listener).built
        except InjectedFailure:
            outcome, row_counts = "failed", dict.fromkeys(SALES.targets)
        else:
            outcome = "built" if built else "skipped"
            row_counts = run_concurrently(spark, count_rows, SALES.targets)
        run_count = silver_ledger(silver).entries().select("run_id").distinct().count()
        report += [
            (attempt, name, outcome, run_count, row_count)
            for name, row_count in row_counts.items()
        ]
    return report_frame(spark, report, SILVER_REPORT_SCHEMA)


def gold_restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Load the recorded runs with two injected failures and report warehouse metrics after each run.

    The first run fails after writing its dimensions, and the last between its fact write and ledger
    commit. The metrics match those of an uninterrupted load.
    """
    path = new_work_dir_path(spark, "warehouse")
    runs = SalesTables(spark, folder).runs()
    report = []
    for run in runs:
        load = partial(_reopen_and_load, path, run)
        if run is runs[0]:
            _expect_injected_failure(load, ProgressEvent.GOLD_DIMENSIONS_WRITTEN)
        if run is runs[-1]:
            _expect_injected_failure(load, ProgressEvent.GOLD_FACTS_WRITTEN)
        load(log_step)
        if run is runs[-1] and load(log_step).loaded:
            raise RuntimeError("a finished run was loaded again")
        report.append(
            (
                run.run_at,
                *_collect_warehouse_metrics(Warehouse(spark, SALES, path), run.run_at),
            )
        )
    schema = {"run_at": "timestamp_ntz"} | dict.fromkeys(GOLD_METRICS, "bigint")
    return report_frame(spark, report, schema)


def _reopen_and_load(
    path: str, run: RecordedRun, listener: ProgressListener
) -> GoldResult:
    """Reopen the warehouse before loading `run` so that only persisted state carries over."""
    warehouse = Warehouse(run.rows.sparkSession, SALES, path)
    return build_gold(
        run, warehouse, fixed_clock(run.run_at), export=False, on_step=listener
    )


def _expect_injected_failure(
    load: Callable[[ProgressListener], GoldResult], event: ProgressEvent
) -> None:
    try:
        load(fail_after(event))
    except InjectedFailure:
        return
    raise RuntimeError(f"the stage never reported {event}")


def _collect_warehouse_metrics(
    warehouse: Warehouse, run_at: datetime
) -> tuple[int, ...]:
    one = F.lit(1)
    dimensions = warehouse.read_dimensions(ORDER_LINES).values()
    is_current_run = F.col(ORDER_LINES.load_time_column) == timestamp_ntz_literal(
        run_at
    )
    fact_metrics = warehouse.read_fact(ORDER_LINES).select(
        one.alias("fact_rows"),
        is_current_run.cast("int").alias("loaded_rows"),
        sum(map(F.col, ORDER_LINES.surrogate_keys)).alias("key_sum"),
    )
    ledger_metrics = warehouse.ledger.entries().select(one.alias("ledger_files"))
    metric_dfs = [
        *(members.select(one.alias("members")) for members in dimensions),
        fact_metrics,
        ledger_metrics,
    ]
    return tuple(union_all(metric_dfs).agg(*map(total, GOLD_METRICS)).first())
