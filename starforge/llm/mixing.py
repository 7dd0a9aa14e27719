"""Mix sources according to target weights, with exact word budgets.

Documents get hash-based random keys and are range-partitioned and sorted by source and key. Prefix sums
of word counts, computed per partition, locate each source's budget cutoff. A budget larger than its
source is first filled with full epochs. No source has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.numbers import null_to_zero
from starforge.llm.columns import draw, word_count
from starforge.llm.groups import document_key, join_documents
from starforge.operators.joins import null_safe_join
from starforge.operators.ordering import assign_sequential_keys, compute_running_sums
from starforge.runtime import broadcast_if_small, checkpoint, measure


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order with nulls last."""
    sources = assign_sequential_keys(
        checkpoint(docs.select("source").distinct()), ["source"], "turn", after=-1
    )
    weights = F.lit([float(weight) for weight in cycle])
    return sources.select("source", weights[F.col("turn") % len(cycle)].alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target`, `taken` (words sampled), `source` and `key` per input row.

    The total budget is `share` times the corpus word count, allocated according to `weights` (one row per
    `source` with its `weight`). Each source is capped at `max_epochs` epochs, and any shortfall is
    redistributed to the others. Each source contributes exactly its rounded target, so at most one of its
    documents is truncated.

    Null is treated as a regular source, and sources without a positive weight contribute nothing. Null and
    empty texts have size 0, duplicate rows are counted separately, and empty input returns no rows. The
    plan is deterministic for a given `seed`, regardless of input partitioning.
    """
    doc_sizes = docs.select(
        document_key("text", "source"), "source", word_count("text").alias("size")
    )
    doc_sizes = checkpoint(
        doc_sizes.withColumns(
            {"turn": draw("key", seed=seed), "row_no": F.monotonically_increasing_id()}
        )
    )
    sort_cols = ["turn", "key", "row_no"]
    partitioned = checkpoint(
        doc_sizes.repartitionByRange("source", *sort_cols).withColumn(
            "range", F.spark_partition_id()
        )
    )

    ranges = checkpoint(
        partitioned.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    )
    sources = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    range_end = F.sum("range_size").over(Window.partitionBy("source").orderBy("range"))
    ranges = ranges.select(
        "source", "range", (range_end - F.col("range_size")).alias("range_start")
    )
    ranges = null_safe_join(
        ranges, _with_source_targets(sources, weights, share, max_epochs), ["source"]
    )

    window = (
        Window.partitionBy("source", "range")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    size = F.col("size")
    source_size = F.greatest("source_size", F.lit(1))
    word_offset = F.col("range_start") + F.sum(size).over(window) - size
    budget = F.round("target").cast("bigint")
    partial_epoch_words = F.greatest(
        F.lit(0), F.least(size, budget % source_size - word_offset)
    )
    sampled_words = (
        F.call_function("div", budget, source_size) * size + partial_epoch_words
    )
    return null_safe_join(
        partitioned, broadcast_if_small(ranges), ["source", "range"]
    ).select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "key",
    )


def apply_mix(
    docs: DataFrame, plan: DataFrame, length_column: str = "n_chars"
) -> DataFrame:
    """Return the documents selected by `plan` with all their columns, once per epoch that includes them.

    The document at a budget cutoff is truncated after its last sampled word, and its `length_column` is
    updated if present. Documents with no words are dropped, since the plan samples nothing from them.
    """
    allocations = (
        plan.filter("taken > 0")
        .groupBy("key", "size")
        .agg(F.sum("taken").alias("taken"))
    )
    size = F.col("size")
    sampled_words = F.col("taken")
    copies = join_documents(
        docs, document_key("text", "source"), allocations
    ).withColumn("left", F.explode(F.sequence(sampled_words, F.lit(1), -size)))
    text_prefix = F.regexp_substr(
        "document.text", F.format_string(r"^(?:\s*+\S++){%d}+", "left")
    )
    truncated = F.col("document").withField("text", text_prefix)
    if length_column in docs.columns:
        truncated = truncated.withField(
            length_column,
            F.length(text_prefix).cast(docs.schema[length_column].dataType),
        )
    document = F.when(F.col("left") < size, truncated).otherwise(F.col("document"))
    return copies.select(F.inline(F.array(document)))


def _with_source_targets(
    sources: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Add each source's `target` by water-filling: `min(weight * level, cap)`, with one level for all sources.

    Sources saturate in ascending order of `cap / weight`. Assuming that only a given prefix of that order
    is saturated never overestimates the level, so the maximum over all prefixes is the true level.
    """
    weight = F.greatest(null_to_zero("weight"), F.lit(0)).cast("double")
    cap = F.col("source_size") * float(max_epochs)
    sources = checkpoint(
        null_safe_join(sources, weights.select("source", "weight"), ["source"], "left")
    )
    budget = share * (measure(sources, words=F.sum("source_size"))["words"] or 0)
    running_sums, totals = compute_running_sums(
        sources.filter(weight > 0),
        [cap / weight, F.col("source")],
        {"ceilings": cap, "weights": weight},
    )
    candidate_levels = (budget - F.col("ceilings") + cap) / (
        totals["weights"] - F.col("weights") + weight
    )
    level = measure(running_sums, level=F.max(candidate_levels))["level"] or 0.0
    return sources.select(
        "source", "source_size", F.least(weight * level, cap).alias("target")
    )
