"""Exact item co-occurrence counts, robust to skew where a few baskets contain most items.

The input has one row per distinct `basket` and `item`. It is read several times, so checkpoint it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.rows import union_all
from starforge.runtime import broadcast_if_small, checkpoint
from starforge.storage.scratch import ScratchFolder

# Baskets are split into blocks of about this many items to bound the work per row.
BLOCK_ITEMS = 256
# Maximum number of large baskets per item to probe instead of expand. Results are exact for any value.
PROBE_BASKET_COUNT = 4

PAIR_COLUMNS = ["item_a", "item_b"]


def find_frequent_pairs(
    items_df: DataFrame, min_count: int, block_size: int = BLOCK_ITEMS
) -> DataFrame:
    """Return the pairs `item_a < item_b` that co-occur in at least `min_count` baskets.

    `together` is the pair's support count; `baskets_a` and `baskets_b` are those of the individual items.

    Infrequent items are pruned first. Large baskets then use prefix filtering: a frequent pair still
    co-occurs at least once after each item's `min_count - 1` largest baskets are excluded. Excluded
    baskets are never expanded into pairs, only probed for the candidate pairs found elsewhere.
    """
    counts_df = items_df.groupBy("item").agg(F.count("*").alias("baskets"))
    counts_df = broadcast_if_small(counts_df.filter(F.col("baskets") >= min_count))
    frequent_df = items_df.join(counts_df, "item", "left_semi")
    sizes_df = frequent_df.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets_df = broadcast_if_small(sizes_df.filter(F.col("size") > block_size))
    if large_baskets_df.isEmpty():
        baskets_df = frequent_df.groupBy("basket").agg(_collect_sorted_items())
        pairs_df = _count(_intra_block_pairs(baskets_df))
    else:
        pairs_df = _count_with_probes(
            frequent_df.join(large_baskets_df, "basket", "left"), min_count, block_size
        )
    pairs_df = pairs_df.filter(F.col("together") >= min_count)
    for side in "ab":
        pairs_df = pairs_df.join(
            counts_df.toDF(f"item_{side}", f"baskets_{side}"), f"item_{side}"
        )
    return pairs_df.select(*PAIR_COLUMNS, "together", "baskets_a", "baskets_b")


def find_frequent_itemsets(items_df: DataFrame, min_count: int) -> DataFrame:
    """Return all itemsets of two or more items that occur in at least `min_count` baskets.

    `items` is the sorted itemset and `baskets` is its support count.

    Itemsets are extended one item at a time, from least to most frequent, and only along frequent
    pairs. A popular item therefore comes last instead of fanning out to every item it co-occurs with.
    """
    a_is_rarer = F.col("baskets_a") <= F.col("baskets_b")
    ordered_pair = F.when(a_is_rarer, F.array(*PAIR_COLUMNS)).otherwise(
        F.array(*reversed(PAIR_COLUMNS))
    )
    pairs_df = find_frequent_pairs(items_df, min_count)
    level_df = checkpoint(
        pairs_df.select(ordered_pair.alias("items"), F.col("together").alias("baskets"))
    )
    extensions_df = broadcast_if_small(
        level_df.selectExpr("items[0] AS last", "items[1] AS next")
    )

    # The support threshold bounds the number of frequent items, and therefore the size of these arrays.
    paired_items_df = broadcast_if_small(
        level_df.select(F.explode("items").alias("item")).distinct()
    )
    baskets_df = (
        items_df.join(paired_items_df, "item", "left_semi")
        .groupBy("basket")
        .agg(_collect_sorted_items())
    )
    weighted_df = baskets_df.filter(F.size("content") > 2).groupBy("content").count()
    # Identical baskets are deduplicated and weighted by their `count`.
    candidates_df = checkpoint(weighted_df).withColumn("last", F.explode("content"))
    candidates_df = _extend_itemsets(
        candidates_df.withColumn("items", F.array("last")), extensions_df
    )

    level_dfs = [level_df]
    with ScratchFolder(items_df.sparkSession) as scratch:
        while not level_df.isEmpty():
            candidates_df = scratch.keep(_extend_itemsets(candidates_df, extensions_df))
            counts_df = candidates_df.groupBy("items").agg(
                F.sum("count").alias("baskets")
            )
            level_df = checkpoint(counts_df.filter(F.col("baskets") >= min_count))
            candidates_df = candidates_df.join(level_df, "items", "left_semi")
            level_dfs.append(level_df)
    return union_all(level_dfs).withColumn("items", F.sort_array("items"))


def _extend_itemsets(itemsets_df: DataFrame, extensions_df: DataFrame) -> DataFrame:
    """Extend each itemset by one item, emitting a row for every `next` item in the basket's `content`."""
    extended_df = itemsets_df.join(extensions_df, "last").filter(
        F.array_contains("content", F.col("next"))
    )
    items = F.array_append("items", F.col("next")).alias("items")
    return extended_df.select("content", "count", items, F.col("next").alias("last"))


def _collect_sorted_items() -> Column:
    return F.sort_array(F.collect_list("item")).alias("content")


def _count(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.groupBy(PAIR_COLUMNS).agg(F.count("*").alias("together"))


def _intra_block_pairs(blocks_df: DataFrame) -> DataFrame:
    """Generate the item pairs within each block. Their counts are partially aggregated before any shuffle."""
    exploded_df = blocks_df.select(
        "content", F.posexplode("content").alias("position", "item_a")
    )
    later_items = F.slice("content", F.col("position") + 2, F.size("content"))
    return exploded_df.select("item_a", F.explode(later_items).alias("item_b"))


def _cross_block_pairs(blocks_df: DataFrame) -> DataFrame:
    """Generate the item pairs that span two blocks of a basket, using one intermediate row per block pair."""
    earlier_block = F.explode(F.sequence(F.lit(0), F.col("block") - 1)).alias("block")
    later_blocks_df = blocks_df.filter("block > 0").select(
        "basket", earlier_block, F.col("content").alias("others")
    )
    block_pairs_df = later_blocks_df.join(blocks_df, ["basket", "block"])
    pairs_df = block_pairs_df.select(
        "others", F.explode("content").alias("x")
    ).withColumn("y", F.explode("others"))
    return pairs_df.select(
        F.least("x", "y").alias("item_a"), F.greatest("x", "y").alias("item_b")
    )


def _count_with_probes(
    items_df: DataFrame, min_count: int, block_size: int
) -> DataFrame:
    """Count item pairs using prefix filtering. `size` is the basket size for large baskets, otherwise null."""
    large_baskets_df = checkpoint(items_df.filter("size IS NOT NULL"))
    size_window = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    ranked_df = large_baskets_df.withColumn("rank", F.row_number().over(size_window))
    excluded_df = ranked_df.filter(
        F.col("rank") <= min(min_count - 1, PROBE_BASKET_COUNT)
    )
    excluded_df = broadcast_if_small(excluded_df.select("basket", "item"))

    block_count = F.coalesce(F.ceil(F.col("size") / block_size), F.lit(1))
    block = F.pmod(F.xxhash64("item"), block_count).alias("block")
    remaining_df = items_df.join(excluded_df, ["basket", "item"], "left_anti")
    blocks_df = remaining_df.groupBy("basket", block).agg(_collect_sorted_items())
    candidates_df = checkpoint(
        _count(_intra_block_pairs(blocks_df).unionByName(_cross_block_pairs(blocks_df)))
    )

    # A candidate pair's count is missing exactly those baskets that were excluded for either of its items.
    probe_matches_df = union_all(
        candidates_df.select(PAIR_COLUMNS)
        .join(excluded_df.toDF("basket", item_col), item_col)
        .join(
            large_baskets_df.select("basket", F.col("item").alias(other_col)),
            ["basket", other_col],
            "left_semi",
        )
        for item_col, other_col in (PAIR_COLUMNS, PAIR_COLUMNS[::-1])
    )
    partial_counts_df = candidates_df.unionByName(_count(probe_matches_df.distinct()))
    return partial_counts_df.groupBy(PAIR_COLUMNS).agg(
        F.sum("together").alias("together")
    )
