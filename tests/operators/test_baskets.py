import random
from collections import Counter
from itertools import combinations

import pytest

from starforge.operators.baskets import find_frequent_pairs, find_frequent_itemsets
from tests.support import to_multiset

SIZES = [1, 2, 2, 3, 3, 3, 4, 4, 5, 5, 6, 9, 11, 12, 14, 14]


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(5)
    return [sorted(rng.sample(range(16), size)) for size in SIZES]


@pytest.fixture
def items(frame, baskets):
    return frame(
        "basket int, item int",
        *(
            (basket_id, item)
            for basket_id, basket in enumerate(baskets)
            for item in basket
        ),
    )


def count_subsets(baskets, sizes):
    return Counter(
        subset
        for basket in baskets
        for size in sizes
        for subset in combinations(basket, size)
    )


@pytest.mark.parametrize(
    "min_count, block_items", [(3, 256), (1, 4), (3, 4), (3, 10), (6, 2)]
)
def test_pair_counts_are_exact_regardless_of_block_size(
    items, baskets, min_count, block_items
):
    item_counts = count_subsets(baskets, [1])
    pair_counts = count_subsets(baskets, [2])
    expected = [
        (a, b, n, item_counts[a,], item_counts[b,])
        for (a, b), n in pair_counts.items()
        if n >= min_count
    ]
    assert expected
    assert to_multiset(
        find_frequent_pairs(items, min_count, block_items)
    ) == to_multiset(expected)


def test_oversized_baskets_are_not_exploded_into_pairs(spark):
    # Two baskets contain every item, so exploding them would produce ten billion pairs.
    items = spark.range(100_000).selectExpr(
        "explode(array(-1, -2, id div 2)) AS basket", "id AS item"
    )
    pairs = find_frequent_pairs(items, 3)
    assert to_multiset(pairs.selectExpr("item_b - item_a", "together")) == {
        (1, 3): 50_000
    }


def test_finds_frequent_itemsets_of_all_sizes(items, baskets):
    expected = {
        subset: n
        for subset, n in count_subsets(baskets, range(2, 15)).items()
        if n >= 5
    }
    assert max(map(len, expected)) >= 4
    assert {
        tuple(itemset): n for itemset, n in find_frequent_itemsets(items, 5).collect()
    } == expected
