"""Recommend products that a customer is likely to buy for the first time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.numbers import total
from starforge.operators.baskets import find_frequent_pairs
from starforge.operators.joins import null_safe_join
from starforge.operators.ordering import assign_sequential_keys
from starforge.operators.pieces import PARTITION_COLUMN, Partitioner, join_copartitioned
from starforge.operators.rows import union_all
from starforge.runtime import (
    broadcast_if_small,
    checkpoint,
    checkpoint_with_metrics,
    measure,
)
from starforge.sales.amounts import last_order_date, ordered_products
from starforge.sales.tables import SalesTables

HOLDOUT_DAYS = 180
TOP_K = 5

# Minimum support (in baskets), confidence and lift for an association rule A -> B.
# Weaker rules are noise and are already covered by B's popularity.
MIN_BASKETS = 3
MIN_CONFIDENCE = 0.02
MIN_LIFT = 2
# Smoothing term added to A's basket count, so small samples (e.g. 3 of 4) don't inflate confidence.
PRIOR_BASKETS = 10
POPULARITY_WEIGHT = 0.5

PURCHASE_KEY = ["customer_id", "item"]


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five new products per customer, holding out the last 180 days for evaluation.

    Recommendations target first-time purchases and are based on products frequently bought together
    with the customer's past purchases.
    """
    tables = SalesTables(spark, folder)
    is_training = F.col("order_date") <= last_order_date(tables) - HOLDOUT_DAYS
    return recommend(
        ordered_products(tables).filter(is_training & F.isnotnull("customer_id"))
    )


def recommend(purchases: DataFrame) -> DataFrame:
    """Return each customer's top five unpurchased products, given one row per order and product.

    A product's score is its weighted share of buyers plus its affinity: how many more baskets containing
    it the customer's purchases predict than chance would. The top five are exact without scoring every
    pair, since a product with no affinity can only qualify as one of the five most popular unpurchased.
    """
    items = checkpoint(
        purchases.selectExpr("customer_id", "order_id AS basket", "product_id AS item")
    )
    purchase_counts = checkpoint(items.groupBy(PURCHASE_KEY).count())
    customers, metrics = checkpoint_with_metrics(
        purchase_counts.groupBy("customer_id").agg(F.count("*").alias("products")),
        customers=F.count("*"),
    )
    ranked_items = _rank_by_popularity(purchase_counts)
    popularity = F.col("buyers") * (POPULARITY_WEIGHT / max(metrics["customers"], 1))

    related = _related_candidates(
        purchase_counts,
        _mine_association_rules(items.drop("customer_id")),
        ranked_items,
    )
    top_related = _top_k_per_group(
        related.withColumn("score", F.col("affinity") + popularity),
        PARTITION_COLUMN,
        "customer_id",
    )
    popular = _popular_candidates(purchase_counts, customers, ranked_items).join(
        purchase_counts, PURCHASE_KEY, "left_anti"
    )
    # A popular item pruned from top_related loses its affinity, but five others outrank it either way.
    candidates = union_all(
        [top_related, popular.withColumn("score", popularity)]
    ).select(*PURCHASE_KEY, "score")
    scores = (
        candidates.repartition("customer_id")
        .groupBy(PURCHASE_KEY)
        .agg(F.max("score").alias("score"))
    )
    return _top_k_per_group(scores, "customer_id").select(
        "customer_id", "place", F.col("item").alias("product_id")
    )


def _top_k_per_group(scores: DataFrame, *group_columns: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*group_columns).orderBy(F.desc("score"), "item")
    )
    return scores.withColumn("place", rank).filter(F.col("place") <= TOP_K)


def _related_candidates(
    purchase_counts: DataFrame, rules: DataFrame, ranked_items: DataFrame
) -> DataFrame:
    """Return `affinity` and `buyers` for each unpurchased item that a rule suggests for a customer.

    Each purchase fans out to several rows, so the join and aggregation stay in the customer's partition.
    """
    size_estimate = measure(
        rules.join(ranked_items, "item")
        .select("buyers")
        .union(ranked_items.select("buyers")),
        rows=total("buyers"),
    )
    partitioner = Partitioner.holding(
        purchase_counts.sparkSession, size_estimate["rows"]
    )
    purchases = purchase_counts.withColumn(
        PARTITION_COLUMN, partitioner.by_hash(["customer_id"])
    )
    rules_with_buyers = rules.withColumnRenamed("item", "cause").join(
        ranked_items.selectExpr("item AS partner", "buyers"), "partner"
    )
    joined = join_copartitioned(
        partitioner.gather(purchases),
        partitioner.share(rules_with_buyers, purchases, ["item"], ["cause"]),
        ["item"],
        ["cause"],
    )
    contributions = joined.selectExpr(
        PARTITION_COLUMN,
        "customer_id",
        "stack(2, item, NULL, NULL, true, partner, count * gain, buyers, false) AS (item, affinity, buyers, owned)",
    )
    affinities = contributions.filter("item IS NOT NULL").groupBy(
        PARTITION_COLUMN, *PURCHASE_KEY
    )
    affinities = affinities.agg(
        total("affinity").alias("affinity"),
        F.max("buyers").alias("buyers"),
        F.max("owned").alias("owned"),
    )
    return affinities.filter("NOT owned")


def _rank_by_popularity(purchase_counts: DataFrame) -> DataFrame:
    """Count each item's `buyers` and assign a `rank` in descending order of that count."""
    buyer_counts = purchase_counts.groupBy("item").agg(F.count("*").alias("buyers"))
    buyer_counts, metrics = checkpoint_with_metrics(
        buyer_counts.withColumn("rank", -F.col("buyers")), rows=F.count("*")
    )
    return broadcast_if_small(
        assign_sequential_keys(
            buyer_counts, ["rank", "item"], "rank", row_count=metrics["rows"]
        )
    )


def _mine_association_rules(items: DataFrame) -> DataFrame:
    """Mine `item` -> `partner` rules, where `gain` is smoothed confidence minus the partner's support."""
    basket_count = items.select("basket").distinct().count()
    rule_directions = [
        F.struct(
            F.col(f"item_{a}").alias("item"),
            F.col(f"item_{b}").alias("partner"),
            F.col(f"baskets_{a}").alias("baskets"),
            (F.col(f"baskets_{b}") / basket_count).alias("chance"),
        )
        for a, b in ("ab", "ba")
    ]
    pairs = find_frequent_pairs(items, MIN_BASKETS).select(
        "together", F.inline(F.array(*rule_directions))
    )
    confidence = F.col("together") / (F.col("baskets") + PRIOR_BASKETS)
    lift = F.col("together") / F.col("baskets") / F.col("chance")
    strong_rules = pairs.filter((confidence >= MIN_CONFIDENCE) & (lift >= MIN_LIFT))
    gain = (confidence - F.col("chance")).alias("gain")
    return broadcast_if_small(
        strong_rules.select("item", "partner", gain).filter("gain > 0")
    )


def _popular_candidates(
    purchase_counts: DataFrame, customers: DataFrame, ranked_items: DataFrame
) -> DataFrame:
    """Return a small superset of each customer's five most popular unpurchased items.

    Each of those five is in the overall top five or at most five ranks below a purchased item, and its
    rank is at most the customer's product count plus five.
    """
    ranked_purchases = null_safe_join(
        purchase_counts.join(ranked_items, "item"), customers, ["customer_id"]
    )
    top_purchases = ranked_purchases.filter(
        F.col("rank") < F.col("products") + TOP_K
    ).select("customer_id", "rank")
    start_ranks = top_purchases.unionByName(
        customers.select("customer_id", F.lit(0).alias("rank"))
    )
    next_ranks = F.explode(F.sequence(F.col("rank") + 1, F.col("rank") + TOP_K))
    return (
        start_ranks.withColumn("rank", next_ranks)
        .join(ranked_items, "rank")
        .select(*PURCHASE_KEY, "buyers")
    )
