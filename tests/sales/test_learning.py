"""Check that the models outperform simple baselines on held-out data without data leakage."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from starforge.definitions import load_sql_definition
from starforge.sales.learning import recommendations
from starforge.sales.learning.demand import category_demand_forecast
from starforge.sales.learning.lateness import late_shipment_risk
from starforge.sales.learning.recommendations import product_recommendations, recommend
from starforge.sales.learning.segments import MEASURES, customer_segments
from tests.awkward_tables import write_damaged_copy, write_empty_copy
from tests.support import to_multiset, connect


def copy_with_overrides(source_dir, target_dir, **overrides):
    """Copy the order tables, replacing each table named in `overrides` with the result of its SQL query."""
    with connect(source_dir) as connection:
        for table in ("oltp_orders", "oltp_order_details", "oltp_products"):
            connection.sql(
                f"COPY ({overrides.get(table, f'FROM {table}')}) TO '{target_dir / table}.parquet'"
            )
    return str(target_dir)


def test_late_orders_get_higher_risk_scores(spark, medium_tables):
    scored_pdf = late_shipment_risk(spark, medium_tables).toPandas()
    assert scored_pdf.risk.between(0, 1).all()
    labeled_pdf = scored_pdf.dropna()
    is_late = labeled_pdf.was_late.astype(bool)
    num_late = is_late.sum()
    num_on_time = (~is_late).sum()
    roc_auc = (
        labeled_pdf.risk.rank()[is_late].sum() - num_late * (num_late + 1) / 2
    ) / (num_late * num_on_time)
    assert roc_auc >= 0.8


def test_risk_scores_ignore_ship_dates_of_scored_orders(spark, small_tables, tmp_path):
    unshipped_sql = """SELECT * REPLACE (if(order_date > max(order_date) OVER () - 365, NULL, shipped_date)
                                     AS shipped_date) FROM oltp_orders"""
    input_dirs = small_tables, copy_with_overrides(
        small_tables, tmp_path, oltp_orders=unshipped_sql
    )
    risks, masked_risks = (
        dict(late_shipment_risk(spark, input_dir).drop("was_late").collect())
        for input_dir in input_dirs
    )
    assert masked_risks == pytest.approx(risks, abs=1e-6)


def test_forecast_has_lower_error_than_training_mean(spark, medium_tables):
    forecast_pdf = category_demand_forecast(spark, medium_tables).toPandas()
    assert (forecast_pdf.groupby("category_id").size() == 6).all() and (
        forecast_pdf.forecast >= 0
    ).all()
    assert (forecast_pdf.forecast - forecast_pdf.actual).abs().sum() < 0.7 * (
        forecast_pdf.baseline - forecast_pdf.actual
    ).abs().sum()


def test_forecast_ignores_held_out_months(spark, small_tables, tmp_path):
    inflated_sql = """SELECT d.* REPLACE (if(order_date >= '2024-07-01', 999, quantity) AS quantity)
                  FROM oltp_order_details d JOIN oltp_orders USING (order_id)"""
    input_dirs = small_tables, copy_with_overrides(
        small_tables, tmp_path, oltp_order_details=inflated_sql
    )
    original_df, inflated_df = (
        category_demand_forecast(spark, input_dir) for input_dir in input_dirs
    )
    assert to_multiset(original_df.drop("actual")) == to_multiset(
        inflated_df.drop("actual")
    )
    assert to_multiset(original_df, "actual") != to_multiset(inflated_df, "actual")


def test_five_segments_explain_most_of_the_variance(spark, medium_tables):
    customers_pdf = customer_segments(spark, medium_tables).toPandas()
    log_features = np.log1p(customers_pdf[list(MEASURES)].clip(lower=0))
    z_scores = (log_features - log_features.mean()) / log_features.std(ddof=0)
    inertia = (
        ((z_scores - z_scores.groupby(customers_pdf.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert inertia <= 0.4 * (z_scores**2).to_numpy().sum()
    revenue_by_segment = (
        z_scores.revenue.groupby(customers_pdf.segment)
        .mean()
        .sort_values(ascending=False)
    )
    assert list(revenue_by_segment.index) == [1, 2, 3, 4, 5]


def test_recommendations_get_more_hits_than_best_sellers(spark, large_tables):
    purchases = connect(large_tables).sql(
        f"""
        SELECT DISTINCT order_date > (SELECT max(order_date) - 180 FROM oltp_orders), customer_id, product_id
        FROM ({load_sql_definition("sold_lines")})
        WHERE order_date IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL"""
    )
    train = defaultdict(set)
    holdout = defaultdict(set)
    for is_held_out, customer, product in purchases.fetchall():
        (holdout if is_held_out else train)[customer].add(product)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            holdout[customer].intersection(
                [p for p in best_sellers[: len(purchased) + 5] if p not in purchased][
                    :5
                ]
            )
        )
        for customer, purchased in train.items()
    )
    rows = product_recommendations(spark, large_tables).collect()
    assert (
        len({(row.customer_id, row.product_id) for row in rows})
        == len(rows)
        == 5 * len(train)
    )
    assert not any(row.product_id in train[row.customer_id] for row in rows)
    assert (
        sum(row.product_id in holdout[row.customer_id] for row in rows)
        >= 1.2 * baseline_hits
    )


def test_recommendations_match_brute_force_scoring(frame):
    rng = random.Random(2)
    # Each basket contains the best seller, a pair of associated products, and one random product.
    baskets = [
        (f"c{rng.randrange(40)}", {0, product, product ^ 1, rng.randrange(30)})
        for product in rng.choices(range(30), k=90)
    ]
    baskets += [
        ("nearly all", set(range(28))),
        ("all", set(range(30))),
        ("only the hit", {0}),
    ]
    item_counts = Counter(item for _, items in baskets for item in items)
    pair_counts = Counter(
        pair for _, items in baskets for pair in permutations(items, 2)
    )
    purchase_counts = defaultdict(Counter)
    for customer, items in baskets:
        purchase_counts[customer].update(items)

    def compute_gain(antecedent, consequent):
        pair_count = pair_counts[antecedent, consequent]
        base_rate = item_counts[consequent] / len(baskets)
        confidence = pair_count / (
            item_counts[antecedent] + recommendations.PRIOR_BASKETS
        )
        is_strong_rule = (
            pair_count >= recommendations.MIN_BASKETS
            and confidence >= recommendations.MIN_CONFIDENCE
        )
        meets_min_lift = (
            pair_count / item_counts[antecedent] / base_rate >= recommendations.MIN_LIFT
        )
        return (
            max(confidence - base_rate, 0) if is_strong_rule and meets_min_lift else 0
        )

    def compute_score(customer, product):
        popularity = sum(
            product in purchased for purchased in purchase_counts.values()
        ) / len(purchase_counts)
        affinity = sum(
            count * compute_gain(item, product)
            for item, count in purchase_counts[customer].items()
        )
        return affinity + recommendations.POPULARITY_WEIGHT * popularity

    lines = (
        (customer, order_id, item)
        for order_id, (customer, items) in enumerate(baskets)
        for item in items
    )
    actual = recommend(
        frame("customer_id string, order_id bigint, product_id bigint", *lines)
    ).collect()
    for customer, purchased in purchase_counts.items():
        expected_scores = sorted(
            (
                compute_score(customer, product)
                for product in item_counts
                if product not in purchased
            ),
            reverse=True,
        )
        actual_scores = [
            compute_score(customer, row.product_id)
            for row in sorted(actual)
            if row.customer_id == customer
        ]
        assert actual_scores == pytest.approx(expected_scores[:5])


@pytest.mark.parametrize("write_copy", [write_damaged_copy, write_empty_copy])
@pytest.mark.parametrize(
    "job",
    [
        late_shipment_risk,
        category_demand_forecast,
        customer_segments,
        product_recommendations,
    ],
)
def test_models_handle_dirty_and_empty_tables(
    spark, small_tables, tmp_path, job, write_copy
):
    write_copy(small_tables, tmp_path)
    predictions = [row[-1] for row in job(spark, str(tmp_path)).collect()]
    assert bool(predictions) == (write_copy is write_damaged_copy)
    assert all(prediction is not None and prediction >= 0 for prediction in predictions)
