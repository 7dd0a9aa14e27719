"""Quality rule tests. The low-quality texts are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starforge.llm.jobs import quality_rule_verdicts, read_table
from starforge.llm.quality_rules import (
    METRIC_NAMES,
    QualityRule,
    apply_rule_cascade,
    profile_rules,
    first_rejecting_rule,
    build_default_rules,
    build_text_metrics,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    edge_case_rows,
    generate_text,
    uses_python_workers,
    with_conflicting_columns,
)
from tests.support import to_multiset

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_metrics(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_brute_force(frame):
    rng = random.Random(1)
    parts = ["a", "b", "ab", "é😀", "#", "<|", " ", " ", " ", "\n", "\r\n", "\u00a0"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 120))) for _ in range(300)]
    rows = [
        *enumerate([*texts, "a a a", "a a a a", "a bc d ab c d", "same " * 30_000]),
        *edge_case_rows(),
    ]
    metrics = frame(DOCUMENT_SCHEMA, *rows).withColumns(
        build_text_metrics(F.col("text"))
    )
    assert to_multiset(metrics, "doc_id", *METRIC_NAMES) == to_multiset(
        [(doc_id, *brute_force_metrics(text)) for doc_id, text in rows]
    )


def test_default_rules_reject_low_quality_text_and_accept_prose(frame):
    words = generate_text(1, 200).split()
    text_by_rule = {
        None: " ".join(words),
        "few_words": " ".join(words[:49]),
        "repeated_words": " ".join(words[:30] * 3),
        "repeated_lines": " ".join(words) + "\nHome\nHome\nHome\nHome",
        "symbols": " ".join(f"{word}#" for word in words),
        "word_length": " ".join(word * 9 for word in words),
        "shouting": " ".join(words).upper(),
        "few_letters": " ".join(f"{word} {i}" for i, word in enumerate(words)),
        "placeholder": " ".join(words) + " Lorem ipsum",
    }
    docs = frame(
        "doc_id bigint, wanted string, text string",
        *((doc_id, *case) for doc_id, case in enumerate(text_by_rule.items())),
    )
    result = apply_rule_cascade(docs, build_default_rules(F.col("text")))
    assert to_multiset(result, "wanted", "rejected_by", "kept") == to_multiset(
        [(name, name, name is None) for name in text_by_rule]
    )
    assert not uses_python_workers(result)


def test_rules_are_ranked_by_rejections_per_cost(spark):
    docs = spark.range(1000).toDF("doc_id")
    expensive_predicate = (
        F.length(F.sha2(F.repeat(F.col("doc_id").cast("string"), 50_000), 256)) > 0
    )
    rules = [
        QualityRule("never", F.col("doc_id") < 0),
        QualityRule("slow", expensive_predicate & (F.col("doc_id") < 600)),
        QualityRule("quick", F.col("doc_id") < 500),
    ]
    ranked = [
        (profile.rule.name, profile.rejected_share)
        for profile in profile_rules(docs, rules)
    ]
    assert ranked == [("quick", 0.5), ("slow", 0.6), ("never", 0)]


def test_rules_short_circuit_after_first_rejection(spark):
    raising_rule = QualityRule("trap", F.raise_error("evaluated").cast("boolean"))
    rejected_by = first_rejecting_rule(
        [QualityRule("all", F.col("id") >= 0), raising_rule]
    )
    assert to_multiset(spark.range(3).select(rejected_by)) == to_multiset(
        [("all",)] * 3
    )
    with pytest.raises(Exception, match="evaluated"):
        spark.range(-1, 0).select(rejected_by).collect()


def test_rule_cascade_handles_edge_cases_and_empty_input(frame):
    docs = with_conflicting_columns(frame(DOCUMENT_SCHEMA, *edge_case_rows()))
    rules = build_default_rules(F.col("text"))
    result = apply_rule_cascade(docs, rules)
    assert result.count() == len(edge_case_rows())
    assert to_multiset(result.filter("kept"), "doc_id") == to_multiset(
        [(4,), (4,), (4,), (None,), (7,)]
    )
    assert apply_rule_cascade(docs.limit(0), rules).count() == 0


def test_job_computes_metrics_for_all_documents_and_matches_labels(
    spark, medium_tables
):
    rows_by_id = {
        row.doc_id: row for row in quality_rule_verdicts(spark, medium_tables).collect()
    }
    for doc in read_table(spark, medium_tables, "documents").collect():
        metrics = n_words, *_, n_repeated = brute_force_metrics(doc.text)
        row = rows_by_id[doc.doc_id]
        assert row[1:7] == (*metrics, n_words < 50 or 100 * n_repeated > 50 * n_words)
        assert not (row.base_failed and row.kept)
    labels = [
        label
        for label in read_table(spark, medium_tables, "labels").collect()
        if rows_by_id[label.doc_id].n_words >= 50
    ]
    assert sum(
        rows_by_id[label.doc_id].kept == label.quality for label in labels
    ) >= 0.98 * len(labels)
