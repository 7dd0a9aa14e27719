"""Traverse graphs of any depth with a logarithmic number of joins.

Each iteration is written to the shared scratch folder, so query plans stay short and a lost executor
costs at most one iteration. A checkpoint is not enough: it retains Spark's size estimate, which each
join multiplies, until arithmetic on that estimate takes longer than the job itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.numbers import null_to_zero
from starforge.operators.joins import null_safe_join
from starforge.runtime import checkpoint
from starforge.storage.scratch import ScratchFolder


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of a two-column edge list with its component's minimum node and `size`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the minimum of
    itself and its neighbours in a pseudo-random order. This shrinks every component by a constant
    factor per iteration, whether it is a long chain or a star.
    """
    with ScratchFolder(edges.sparkSession) as scratch:
        edges, mappings = scratch.keep(edges.toDF("a", "b")), []
        while not mappings or not edges.isEmpty():
            min_neighbours = _find_min_neighbours(edges, step=len(mappings))
            # Jumping to the neighbour's own minimum neighbour saves almost half of the iterations.
            mapping = scratch.keep(_relabel(min_neighbours, "new", min_neighbours))
            contracted = _relabel(_relabel(edges, "a", mapping), "b", mapping).filter(
                "a <> b"
            )
            edges = scratch.keep(
                contracted.selectExpr(
                    "least(a, b) AS a", "greatest(a, b) AS b"
                ).distinct()
            )
            mappings.append(mapping)

        # Compose the mappings in reverse, smallest first, so the full node table is joined only once.
        labels = mappings.pop()
        for mapping in reversed(mappings):
            labels = _relabel(mapping, "new", labels)
        labels = checkpoint(labels.selectExpr("old AS node", "new AS label"))
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return null_safe_join(labels, components, ["label"]).drop("label")


def _find_min_neighbours(edges: DataFrame, step: int) -> DataFrame:
    """Map each node (`old`) to the minimum of itself and its neighbours (`new`) in this step's order."""

    def sort_key(node_col: str) -> Column:
        # Step 0 uses the natural node order, which immediately collapses stars centred on a minimum node.
        priority = F.xxhash64(node_col, F.lit(step)) if step else F.lit(0)
        return F.struct(priority.alias("draw"), F.col(node_col).alias("node"))

    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("old"),
        F.least(sort_key("a"), sort_key("b")).alias("first"),
    )
    return endpoints.groupBy("old").agg(F.min("first")["node"].alias("new"))


def _relabel(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    """Relabel the nodes in `node_col` using `mapping`, leaving unmapped nodes unchanged."""
    joined = null_safe_join(
        df, mapping.selectExpr("old", "new AS merged"), [node_col], "left", ["old"]
    )
    return joined.withColumn(node_col, F.coalesce("merged", node_col)).drop("merged")


def roll_up_hierarchy(
    nodes: DataFrame, key_col: str, parent_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return each node's `depth`, `root`, and the sums of `value_cols` over it and its descendants.

    A node whose parent is null or unknown is a root. Nodes whose ancestor chain reaches a cycle have
    a null depth and root, and the nodes of a cycle all count as descendants of one another.
    """
    parent_keys = nodes.select(F.col(key_col).alias("up"))
    hierarchy = nodes.join(parent_keys, F.col(parent_col) == F.col("up"), "left")
    hierarchy = checkpoint(
        hierarchy.select(F.col(key_col).alias("node"), "up", *value_cols)
    )
    rollup, has_cycles = _run_pointer_doubling(hierarchy, value_cols)
    if has_cycles:
        sums = _roll_up_cycles(
            hierarchy, rollup.select(F.col("up").alias("node")), value_cols
        )
        rollup = rollup.drop(*value_cols).join(sums, "node")
    reaches_root = F.isnull("up")
    return rollup.select(
        F.col("node").alias(key_col),
        F.when(reaches_root, F.col("depth")).alias("depth"),
        F.when(reaches_root, F.col("top")).alias("root"),
        *value_cols,
    )


def _run_pointer_doubling(
    hierarchy: DataFrame, value_cols: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Run pointer doubling with one row per node, not per ancestor. Return the state and whether cycles exist.

    After k iterations, `up` is the ancestor 2^k steps away or null, `top` the furthest ancestor within
    that distance, `depth` the distance to it, and `value_cols` sum the nodes less than 2^k steps below.
    """
    state = hierarchy.withColumns(
        {"top": F.coalesce("up", "node"), "depth": F.isnotnull("up").cast("int")}
    )
    prev_target_count = None
    with ScratchFolder(hierarchy.sparkSession) as scratch:
        while True:
            # The set of pointer targets shrinks with each iteration until only cycle nodes remain.
            target_count = state.agg(F.count_distinct("up")).first()[0]
            if target_count in (0, prev_target_count):
                return checkpoint(state), target_count > 0
            state, prev_target_count = (
                scratch.keep(_double_pointers(state, value_cols)),
                target_count,
            )


def _double_pointers(state: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    ancestors = state.selectExpr(
        "node AS up", "up AS next_up", "top AS next_top", "depth AS more"
    )
    descendant_sums = state.groupBy(F.col("up").alias("node")).agg(
        *(F.sum(name).alias(f"below_{name}") for name in value_cols)
    )
    return (
        state.join(descendant_sums, "node", "left")
        .join(ancestors, "up", "left")
        .select(
            "node",
            F.col("next_up").alias("up"),
            F.coalesce("next_top", "top").alias("top"),
            (F.col("depth") + null_to_zero("more")).alias("depth"),
            *(
                (F.col(name) + null_to_zero(f"below_{name}")).alias(name)
                for name in value_cols
            ),
        )
    )


def _roll_up_cycles(
    hierarchy: DataFrame, cycle_nodes: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Sum the subtree rooted at each cycle node, then assign each cycle's total to all of its nodes."""
    cycle_nodes = cycle_nodes.distinct()
    cycle_rows = hierarchy.join(cycle_nodes, "node", "left_semi")
    forest = hierarchy.join(cycle_nodes, "node", "left_anti").unionByName(
        cycle_rows.drop("up"), allowMissingColumns=True
    )
    sums = _run_pointer_doubling(checkpoint(forest), value_cols)[0].select(
        "node", *value_cols
    )
    cycles = connected_components(cycle_rows.select("node", "up")).select(
        "node", "component"
    )
    totals = (
        sums.join(cycles, "node")
        .groupBy("component")
        .agg(*(F.sum(name).alias(name) for name in value_cols))
    )
    cycle_node_totals = null_safe_join(cycles, totals, ["component"]).drop("component")
    return sums.join(cycle_nodes, "node", "left_anti").unionByName(cycle_node_totals)
