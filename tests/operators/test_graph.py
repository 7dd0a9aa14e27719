import random
from itertools import pairwise

import pytest

from starforge.operators.graph import connected_components, roll_up_hierarchy
from tests.support import to_multiset


def test_connected_components_of_long_chain_star_and_self_loop(frame):
    chain = random.Random(1).sample(range(100, 400), 300)
    star = [(999, leaf) for leaf in range(500, 700)]
    edges = frame(
        "a int, b int", *pairwise(chain), *star, *star, (7, 7), (1, 2), (2, 1)
    )
    expected = [(node, 100, 300) for node in chain] + [
        (node, 500, 201) for node in (*range(500, 700), 999)
    ]
    assert to_multiset(connected_components(edges)) == to_multiset(
        [*expected, (7, 7, 1), (1, 1, 2), (2, 1, 2)]
    )


def find_ancestors(parents, node):
    """Return the path from the node through its ancestors, and whether it ends at a root rather than a cycle."""
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path, parents[path[-1]] not in parents


@pytest.mark.parametrize(
    "parents",
    [
        pytest.param(
            {node: node - 1 if node else None for node in range(70)}, id="deep chain"
        ),
        pytest.param(
            {0: None, 1: 404, 2: 1, **dict.fromkeys(range(3, 40), 0)},
            id="wide, unknown parent",
        ),
        pytest.param(
            {0: 0, 1: 0, 2: 3, 3: 4, 4: 2, 5: 4, 6: 5, 7: 6, 8: 2, 9: None, 10: 9},
            id="cycles",
        ),
        pytest.param(
            dict(enumerate(random.Random(3).choices(range(62), k=60))), id="random"
        ),
    ],
)
def test_roll_up_matches_brute_force_traversal(frame, parents):
    nodes = frame(
        "id int, boss int, value bigint",
        *((n, parent, n * n + 1) for n, parent in parents.items()),
    )
    ancestor_paths = {node: find_ancestors(parents, node) for node in parents}
    expected = [
        (
            node,
            *((len(path) - 1, path[-1]) if has_root else (None, None)),
            sum(
                other * other + 1
                for other in parents
                if node in ancestor_paths[other][0]
            ),
        )
        for node, (path, has_root) in ancestor_paths.items()
    ]
    assert to_multiset(
        roll_up_hierarchy(nodes, "id", "boss", ["value"])
    ) == to_multiset(expected)


def test_many_iterations_do_not_slow_query_planning(spark):
    size = 2**16
    chain = spark.range(size).selectExpr("id", "id - 1 AS boss", "1L AS team")
    result = roll_up_hierarchy(chain, "id", "boss", ["team"])
    assert (
        result.filter(f"depth = id AND root = 0 AND team = {size} - id").count() == size
    )
