from collections import Counter
from fractions import Fraction

import pytest

from starforge.llm.jobs import plan_production_mix, read_table, source_mix
from starforge.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from tests.llm.corpus import edge_case_rows, generate_text, with_conflicting_columns
from tests.support import to_multiset

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
WEIGHT_SCHEMA = "source string, weight double"


def size(text):
    return len((text or "").encode().split())


def brute_force_targets(source_sizes):
    """Allocate 1.5x the total word count by weight, capping each source at 2x its size and redistributing the excess."""
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[position % 3]
        for position, source in enumerate(sorted_sources)
    }
    targets, budget = {}, Fraction(3, 2) * sum(source_sizes.values())
    while True:
        allocations = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source in allocations
            if allocations[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            budget -= targets[source]
            del weights[source]


def assert_follows_targets(plan, docs):
    source_sizes = Counter()
    for _, text, source in docs:
        source_sizes[source] += size(text)
    assert to_multiset([(row.doc_id, row.size) for row in plan]) == to_multiset(
        [(doc_id, size(text)) for doc_id, text, _ in docs]
    )
    for source, target in brute_force_targets(source_sizes).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            row.source_size == source_sizes[source]
            and row.target == pytest.approx(float(target))
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        assert all(0 <= row.taken <= 2 * row.size for row in source_rows)
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 1


def test_cyclic_weights_are_assigned_in_code_point_order_with_nulls_last(frame):
    docs = frame(
        SOURCE_DOCUMENT_SCHEMA,
        *((1, "a", source) for source in ("b", None, "😀", "\uffff", "B", "b")),
    )
    expected = [("B", 5), ("b", 2), ("\uffff", 1), ("😀", 5), (None, 2)]
    assert to_multiset(assign_cyclic_weights(docs, (5, 2, 1))) == to_multiset(expected)


def test_skewed_source_meets_target_regardless_of_partitioning(frame, configure):
    rows = [
        (n, generate_text(n, n % 40), "hot" if n % 3 else f"s{n % 21}")
        for n in range(900)
    ]
    plan = plan_production_mix(frame(SOURCE_DOCUMENT_SCHEMA, *rows)).collect()
    assert_follows_targets(plan, rows)
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "13"}
    )
    assert to_multiset(
        plan_production_mix(
            frame(SOURCE_DOCUMENT_SCHEMA, *reversed(rows)).repartition(5)
        )
    ) == to_multiset(plan)


def test_sampling_depends_on_seed_and_excludes_unweighted_sources(frame):
    docs = frame(
        SOURCE_DOCUMENT_SCHEMA, *((n, "one two", "abc"[n % 3]) for n in range(300))
    )
    weights = frame(WEIGHT_SCHEMA, ("a", 1.0), ("b", 0.0), ("absent", 9.0))
    first_plan, second_plan = (
        plan_mix(docs, weights, share=0.1, seed=seed).filter("taken > 0")
        for seed in (1, 2)
    )
    assert to_multiset(first_plan, "source", "taken") == to_multiset([("a", 2)] * 30)
    assert to_multiset(first_plan, "doc_id") != to_multiset(second_plan, "doc_id")


def test_mix_repeats_full_texts_and_truncates_last_copy_at_word_boundary(frame):
    docs = frame(SOURCE_DOCUMENT_SCHEMA, (1, " a\tb\n\nc  d ", None))
    mixed_df = apply_mix(
        docs,
        plan_mix(docs, frame(WEIGHT_SCHEMA, (None, 1.0)), share=2.75, max_epochs=3),
    )
    assert to_multiset(mixed_df, "text") == to_multiset(
        [(" a\tb\n\nc  d ",), (" a\tb\n\nc  d ",), (" a\tb\n\nc",)]
    )


def test_edge_case_rows_are_planned_and_mixed(frame):
    rows = [
        (doc_id, text, {1: "blank", 2: "blank", 4: None}.get(doc_id, "a"))
        for doc_id, text in edge_case_rows()
    ]
    docs = with_conflicting_columns(frame(SOURCE_DOCUMENT_SCHEMA, *rows))
    plan = plan_production_mix(docs)
    assert_follows_targets(plan.collect(), rows)
    mixed_df = apply_mix(docs, plan)
    assert mixed_df.dtypes == docs.dtypes
    assert sum(size(row.text) for row in mixed_df.collect()) == sum(
        row.taken for row in plan.collect()
    )
    assert apply_mix(docs.limit(0), plan_production_mix(docs.limit(0))).count() == 0


def test_job_meets_every_source_target(spark, medium_tables):
    docs = (
        read_table(spark, medium_tables, "documents")
        .select("doc_id", "text", "source")
        .collect()
    )
    assert_follows_targets(source_mix(spark, medium_tables).collect(), docs)
