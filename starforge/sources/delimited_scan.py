"""Read delimited files from storage in parallel, with consistent behavior at any file size.

Quoted values may contain line breaks, so a task starting mid-file cannot tell whether it is inside one.
Each block of lines is therefore evaluated for both start states. One summary row per block then resolves
the actual state and record offset. No file has to be held as a single value or read by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from starforge.operators.joins import null_safe_join
from starforge.runtime import broadcast_if_small, checkpoint
from starforge.sources.delimited import Dialect
from starforge.sources.files import relative_file_path
from starforge.storage.paths import literal_glob

_BLOCK_KEY = ["file_path", "block"]
# 0 = outside a quoted value, 1 = inside. Two-element arrays hold one result per block start state.
_QUOTE_STATES = (0, 1)


def scan_records(
    spark: SparkSession, paths: Sequence[str], dialect: Dialect, base: str
) -> DataFrame:
    """Read `.csv` files at or below `paths` into one row per record, matching `delimited.split_records`.

    `file_path` is relative to `base`. From an unterminated quote onward, each line becomes a single-field
    record, which is quarantined when the schema is applied.
    """
    lines = checkpoint(_scan_lines(spark, paths, dialect, base))
    state = F.col("state")
    numbered = lines.join(
        broadcast_if_small(_compute_block_start_states(lines)), _BLOCK_KEY
    ).select(
        *_BLOCK_KEY,
        "line_no",
        "text",
        (F.col("records_before") + F.col("ended")[state] - F.col("ends")[state]).alias(
            "record_no"
        ),
        (F.col("open")[state] + F.col("was_open")[state] > 0).alias("is_part"),
        "whole_records",
    )
    record_key = ["file_path", "record_no"]
    is_complete = F.col("record_no") < F.col("whole_records")
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line_no", "text")))
    fragments = numbered.filter(F.col("is_part") & is_complete)
    multiline = fragments.groupBy(record_key).agg(
        F.array_join(sorted_lines.text, "\n").alias("text")
    )
    single_line = numbered.filter(
        ~(F.col("is_part") & is_complete) & ~_is_blank()
    ).select(*record_key, "text", "is_part")
    records = single_line.unionByName(multiline, allowMissingColumns=True)
    records = records.withColumn("text", F.regexp_replace("text", r"\r\z", ""))

    headers = (
        records.filter("record_no = 0")
        .groupBy("file_path")
        .agg(F.min("text").alias("header"))
    )
    fields = F.when(F.col("is_part"), F.array("text")).otherwise(
        dialect.split(F.col("text"))
    )
    headers = broadcast_if_small(headers).withColumn(
        "header", dialect.split(F.col("header"))
    )
    return null_safe_join(
        records.filter("record_no > 0 OR is_part"), headers, ["file_path"]
    ).select(
        "file_path", "header", "record_no", F.explode(F.array(fields)).alias("fields")
    )


def _is_blank() -> Column:
    return F.col("text").isin("", "\r")


def _scan_lines(
    spark: SparkSession, paths: Sequence[str], dialect: Dialect, base: str
) -> DataFrame:
    """Read lines and compute their parser state for both block start states.

    `open` flags an open quote after the line, `ends` flags the last line of a record, and `ended` is
    the running count of records completed in the block.
    """
    reader = spark.read.options(
        lineSep="\n", recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    lines = reader.text([literal_glob(path) for path in paths]).select(
        relative_file_path(base).alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        # One task reads each block sequentially, so generated IDs preserve line order within it.
        F.monotonically_increasing_id().alias("line_no"),
        dialect.text_of(F.col("value").cast("binary")).alias("text"),
    )
    text = F.col("text")
    window = Window.partitionBy(_BLOCK_KEY).orderBy("line_no")
    quote_open = F.array(
        dialect.leaves_quote_open(text),
        dialect.leaves_quote_open(F.concat(F.lit('"'), text)),
    )
    quote_open = F.when(text.contains('"'), quote_open.cast("array<int>")).otherwise(
        F.lit(list(_QUOTE_STATES))
    )
    lines = _accumulate_quote_state(lines.withColumn("open", quote_open), window)
    ends_record = F.array(
        *(
            ((F.col("open")[state] == 0) & ~_is_blank()).cast("int")
            for state in _QUOTE_STATES
        )
    )
    record_counts = F.array(
        *(
            F.sum(F.col("ends")[state]).over(_cumulative_window(window))
            for state in _QUOTE_STATES
        )
    )
    return lines.withColumn("ends", ends_record).withColumn("ended", record_counts)


def _compute_block_start_states(lines: DataFrame) -> DataFrame:
    """Return each block's start `state`, offset (`records_before`) and file record count (`whole_records`)."""
    blocks = lines.groupBy(_BLOCK_KEY).agg(
        *(F.max_by(name, "line_no").alias(name) for name in ("open", "ended"))
    )
    file_window = Window.partitionBy("file_path")
    state = F.col("was_open")[0]
    ordered_window = file_window.orderBy("block")
    record_count = F.col("ended")[state]
    return _accumulate_quote_state(blocks, ordered_window).select(
        *_BLOCK_KEY,
        state.alias("state"),
        (
            F.sum(record_count).over(_cumulative_window(ordered_window)) - record_count
        ).alias("records_before"),
        F.sum(record_count).over(file_window).alias("whole_records"),
    )


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose the per-row transitions in `open` into a running state. `was_open` is the state before each row.

    A transition preserves the state, toggles it or resets it to a fixed value, so the running state is
    the parity of the flips since the last reset.
    """
    flip, flips = F.col("open")[0], F.col("flips")
    last_reset = F.last(
        F.when(flip == F.col("open")[1], flips - flip), ignorenulls=True
    )
    return (
        transitions.withColumn("flips", F.sum(flip).over(_cumulative_window(window)))
        .withColumn("set_at", last_reset.over(_cumulative_window(window)))
        .withColumn(
            "open",
            F.array(
                *(
                    F.coalesce(flips - F.col("set_at"), flips + state) % 2
                    for state in _QUOTE_STATES
                )
            ),
        )
        .withColumn("open", F.col("open").cast("array<int>"))
        .withColumn(
            "was_open",
            F.coalesce(F.lag("open").over(window), F.lit(list(_QUOTE_STATES))),
        )
        .drop("flips", "set_at")
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
