from starforge.sales.learning.recommendations import recommend
from tests.support import to_multiset, track_shuffle_metrics


def test_only_top_candidates_per_customer_are_shuffled(spark):
    """Each of 300 customers buys only item 0, which co-occurs in large baskets with four sets of 50 other items."""
    single_item_baskets_df = spark.range(300).selectExpr(
        "string(id) AS customer_id", "id AS order_id", "0L AS product_id"
    )
    product_expr = "if(id % 51 = 0, 0, id DIV 510 * 50 + id % 51)"
    large_baskets_df = spark.range(4 * 10 * 51).selectExpr(
        "'dealer'", "1000 + id DIV 51", product_expr
    )
    unrelated_baskets_df = spark.range(1_000).selectExpr(
        "'dealer'", "2000 + id", "999L"
    )
    recommendations_df = recommend(
        single_item_baskets_df.union(large_baskets_df).union(unrelated_baskets_df)
    )
    with track_shuffle_metrics(spark) as shuffle_metrics:
        assert to_multiset(recommendations_df) == to_multiset(
            [
                (str(customer), rank, rank)
                for customer in range(300)
                for rank in range(1, 6)
            ]
        )
    assert shuffle_metrics["rows"] < 300 * 200 / 2
