"""Filter documents with a cascade of quality rules, ordered to reduce evaluation cost.

Each rule's cost and rejection rate are measured on a sample. The rules then run in descending order
of rejections per cost, short-circuiting at the first rule that rejects a document. The order affects
only the runtime, never which documents are kept. Implemented entirely in Spark SQL.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.columns import WORD_PATTERN, bind, draw, null_to_empty, words
from starforge.operators.rows import union_all
from starforge.runtime import checkpoint

METRIC_NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW_WORDS = 3


@dataclass(frozen=True, eq=False)
class QualityRule:
    """A condition that rejects a document. Null counts as false."""

    name: str
    rejects: Column


@dataclass(frozen=True)
class RuleEstimate:
    rule: QualityRule
    rejected_share: float
    nanoseconds_per_row: float

    @property
    def rejections_per_cost(self) -> float:
        return self.rejected_share / max(self.nanoseconds_per_row, 1.0)


def build_text_metrics(text: Column, tokens: Column | None = None) -> dict[str, Column]:
    """Build expressions for `METRIC_NAMES`, all zero for a null text. Pass `tokens` if already tokenized.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts the words
    covered by any trigram that occurs more than once.
    """
    text, tokens = null_to_empty(text), words(text) if tokens is None else tokens
    values = (
        F.size(tokens),
        F.length(F.array_join(tokens, "")),
        F.octet_length(text)
        - F.octet_length(F.regexp_replace(text, "[#*$%&|<>]+", "")),
        bind(
            _non_blank_lines(text),
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        bind(tokens, _count_repeated_words),
    )
    return {
        name: value.cast("bigint")
        for name, value in zip(METRIC_NAMES, values, strict=True)
    }


def build_default_rules(
    text: Column, metrics: Mapping[str, Column] | None = None
) -> list[QualityRule]:
    """Build rules that reject short, repetitive and non-prose texts in any whitespace-delimited language.

    Pass `metrics` to reuse precomputed columns; otherwise each is computed only if its rule is evaluated.
    """
    metrics = build_text_metrics(text) if metrics is None else metrics
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = (
        metrics[name] for name in METRIC_NAMES
    )

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    return [
        QualityRule("few_words", n_words < 50),
        QualityRule("repeated_words", 2 * n_repeat_words > n_words),
        QualityRule(
            "repeated_lines",
            (n_dup_lines > 1) & (n_dup_lines > 0.3 * F.size(_non_blank_lines(text))),
        ),
        QualityRule("symbols", n_symbols > 0.1 * n_words),
        QualityRule("word_length", ~word_chars.between(2 * n_words, 15 * n_words)),
        QualityRule("shouting", count_matches(r"\p{Lu}{2,}") > 0.5 * n_words),
        QualityRule(
            "few_letters", count_matches(r"\s[^\s\p{L}]++(?!\S)") > 0.3 * n_words
        ),
        QualityRule(
            "placeholder", text.contains("Lorem ipsum") | text.contains("lorem ipsum")
        ),
    ]


def profile_rules(
    docs: DataFrame, rules: Sequence[QualityRule], sample_rows: int = 2000
) -> list[RuleEstimate]:
    """Run each rule in isolation on at most `sample_rows` documents, and rank them by rejections per cost.

    Timing is measured inside the task to exclude scheduling overhead. Ties keep the order of `rules`.
    """
    fraction = sample_rows / max(docs.count(), 1)
    sample = checkpoint(docs.filter(draw("doc_id") < fraction).limit(sample_rows))
    nano_time = F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("bigint")

    def profile_rule(position: int, rule: QualityRule) -> DataFrame:
        return sample.select(
            rule.rejects.alias("rejected"), nano_time.alias("clock")
        ).agg(
            F.lit(position).alias("position"),
            F.try_divide(F.count_if("rejected"), F.count("*")).alias("share"),
            F.try_divide(F.max("clock") - F.min("clock"), F.count("*")).alias("cost"),
        )

    profiles = sorted(
        union_all(
            [profile_rule(position, rule) for position, rule in enumerate(rules)]
        ).collect()
    )
    estimates = [
        RuleEstimate(rules[row.position], row.share or 0.0, row.cost or 0.0)
        for row in profiles
    ]
    return sorted(estimates, key=lambda estimate: -estimate.rejections_per_cost)


def first_rejecting_rule(rules: Sequence[QualityRule]) -> Column:
    """Return the name of the first rule that rejects a row, or null. Later rules aren't evaluated for that row."""
    return F.coalesce(*(F.when(rule.rejects, rule.name) for rule in rules))


def apply_rule_cascade(
    docs: DataFrame, rules: Sequence[QualityRule], sample_rows: int = 2000
) -> DataFrame:
    """Add `kept` and `rejected_by`, the first rejecting rule in profiled order.

    Rows are evaluated independently without a shuffle, so duplicates are preserved and empty input
    returns no rows. The default rules reject null or empty texts for too few words, and never truncate
    a text. Existing `kept` and `rejected_by` columns are replaced.
    """
    ordered = [estimate.rule for estimate in profile_rules(docs, rules, sample_rows)]
    return docs.withColumn("rejected_by", first_rejecting_rule(ordered)).withColumn(
        "kept", F.isnull("rejected_by")
    )


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_repeated_words(tokens: Column) -> Column:
    """Count words in repeated n-grams. Sorts by a truncated hash and compares words only where hashes match."""

    def ngram_at(start: Column) -> list[Column]:
        return [F.get(tokens, start + offset) for offset in range(WINDOW_WORDS)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(tokens) - WINDOW_WORDS)
    hashed = F.transform(
        starts,
        lambda start: F.shiftleft(F.xxhash64(*ngram_at(start)), 31).bitwiseOR(start),
    )
    candidates = _items_with_duplicate_keys(
        hashed, lambda packed: F.shiftright(packed, 31)
    )
    repeated = _items_with_duplicate_keys(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )
    covered = F.transform(
        repeated, lambda ngram: F.sequence(ngram.start, ngram.start + WINDOW_WORDS - 1)
    )
    return F.when(
        F.size(tokens) > WINDOW_WORDS, F.size(F.array_distinct(F.flatten(covered)))
    ).otherwise(0)


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose `key` occurs more than once. `key` must be their leading sort key."""

    def find_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: (key(item) == key(F.get(ordered, i - 1)))
            | (key(item) == key(F.get(ordered, i + 1))),
        )

    return bind(F.sort_array(items), find_adjacent_duplicates)
