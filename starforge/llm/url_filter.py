"""Allow or block URLs using explicit rules, falling back to the labels of similar paths.

The paths of each host form a tree. Variable segments become wildcards, branches with similar labels
are merged, and a resulting template is blocked if enough of its labelled URLs are bad. Everything runs
in Spark SQL, and the tree is built from counts per distinct path shape rather than from individual URLs.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.columns import null_to_empty
from starforge.llm.groups import with_group_aggregates
from starforge.operators.joins import null_safe_join
from starforge.runtime import checkpoint, measure
from starforge.storage.scratch import ScratchFolder

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_COUNT_COLUMNS = ("urls", "labelled", "bad")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, matching paths that start with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for grouping paths into templates and deciding which templates to block.

    - `depth`: maximum tree depth; deeper segments collapse into a single `**`.
    - `min_support`, `min_variety`: siblings with fewer than `min_support` URLs each become `*` if there are
      at least `min_variety` of them.
    - `min_labels`, `max_deviation`: siblings with at least `min_labels` labels merge if their bad-URL rate is
      within `max_deviation` standard errors of their pooled rate.
    - `smoothing`: the pseudo-count of labels added to each template, half of which count as bad.
    - `min_purity`: the smoothed bad-URL rate at or above which a template is blocked.
    """

    depth: int = 6
    min_support: int = 5
    min_variety: int = 8
    min_labels: int = 3
    max_deviation: float = 1.96
    smoothing: float = 2.0
    min_purity: float = 0.8

    def shape(self, path: Column) -> Column:
        """Split a path into segments, replacing identifiers with `{id}` and other numbers with `{n}`."""
        normalized = F.regexp_replace(
            F.regexp_replace(path, "[0-9a-fA-F-]{16,}", "{id}"), "[0-9]+", "{n}"
        )
        truncated = F.regexp_replace(
            normalized, f"(?s)^((?:/++[^/]++){{{self.depth}}})/++.+", "$1/**"
        )
        return F.regexp_extract_all(truncated, F.lit("[^/]+"), 0)

    def grow(self, urls_df: DataFrame) -> DataFrame:
        """Compute the `template` and `purity` per `host` and `shape` from the `is_bad` labels in `urls_df`."""
        counts_df = urls_df.groupBy("host", "shape").agg(
            F.count("*").alias("urls"),
            F.count("is_bad").alias("labelled"),
            F.count_if("is_bad").alias("bad"),
        )
        with ScratchFolder(urls_df.sparkSession) as scratch:
            shapes_df = scratch.keep(counts_df.withColumn("template", F.lit("")))
            for level in range(
                measure(shapes_df, levels=F.max(F.size("shape")))["levels"] or 0
            ):
                shapes_df = scratch.keep(self._descend(shapes_df, level))
            purity = (F.sum("bad") + self.smoothing / 2) / (
                F.sum("labelled") + self.smoothing
            )
            scored_df = with_group_aggregates(
                shapes_df, ["host", "template"], "shape", purity=purity
            )
            return checkpoint(scored_df.select("host", "shape", "template", "purity"))

    def _descend(self, shapes_df: DataFrame, level: int) -> DataFrame:
        """Extend each template by one level. Children of previously merged branches are aggregated together."""
        branch_keys = ["host", "template", "segment"]
        shapes_df = shapes_df.withColumn("segment", F.get("shape", level))
        grouped = shapes_df.filter("segment IS NOT NULL").groupBy(*branch_keys)
        steps_df = self._steps(
            grouped.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        )
        joined_df = null_safe_join(
            shapes_df, steps_df.select(*branch_keys, "step"), branch_keys, "left"
        )
        return joined_df.withColumn(
            "template", F.concat_ws("/", "template", "step")
        ).drop("segment", "step")

    def _steps(self, branches_df: DataFrame) -> DataFrame:
        """Add each branch's template segment as `step`: `*`, a merged branch's name, or the original segment."""
        url_count, label_count, bad_count = map(F.col, _COUNT_COLUMNS)
        category = (
            F.when(
                (label_count >= self.min_labels) & (2 * bad_count > label_count), "bad"
            )
            .when(label_count >= self.min_labels, "good")
            .when(url_count < self.min_support, "rare")
            .otherwise("unknown")
        )
        sibling_stats_df = with_group_aggregates(
            branches_df.withColumn("kin", category),
            ["host", "template", "kin"],
            "segment",
            siblings=F.count("*"),
            largest=F.min(F.struct(-label_count, "segment"))["segment"],
            share=F.try_divide(F.sum(bad_count), F.sum(label_count)),
        )
        rate, siblings = F.col("share"), F.col("siblings")
        is_inlier = F.abs(
            bad_count - label_count * rate
        ) <= self.max_deviation * F.sqrt(label_count * rate * (1 - rate))
        template_segment = (
            F.when((F.col("kin") == "rare") & (siblings >= self.min_variety), "*")
            .when(
                (label_count >= self.min_labels) & (siblings > 1) & is_inlier,
                F.format_string("{%s,...}", "largest"),
            )
            .otherwise(F.col("segment"))
        )
        return sibling_stats_df.withColumn("step", template_segment)


def parse_host_and_path(url: Column) -> dict[str, Column]:
    """Extract a URL's host and path.

    Both are empty for a null URL or one without `://`. Only ASCII letters in the host are lowercased.
    """
    host, path = (
        F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}


def match_longest_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> dict[str, Column]:
    """Return the name and verdict of the longest matching rule, or nulls. Ties go to the first rule listed."""
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    null_string = F.lit(None).cast("string")
    return {
        "rule": F.coalesce(
            *(F.when(rule.fits(host, path), rule.name) for rule in sorted_rules),
            null_string,
        ),
        "verdict": F.coalesce(
            *(F.when(rule.fits(host, path), rule.verdict) for rule in sorted_rules),
            null_string,
        ),
    }


def label_by_keywords(url: Column, keywords: Sequence[str]) -> Column:
    """Build an `is_bad` label for `filter_urls`: true if the URL contains a keyword as a whole word, else null."""
    return F.when(
        url.rlike(f"(?i)(?<![a-z])(?:{'|'.join(map(re.escape, keywords))})(?![a-z])"),
        True,
    )


def filter_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    is_bad: Column | None = None,
    tree_config: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Classify each `url`, adding `host`, `path`, `rule`, `verdict`, `template` and `purity`.

    A matching rule takes precedence and also labels its URL for the tree. `is_bad` labels the other URLs,
    with null for unknown. A template without labels has a purity of 0.5, so it is allowed.

    All rows are returned, and duplicates are counted separately. A null or malformed URL has an empty host,
    path and template. Added columns overwrite input columns of the same name. Empty input gives empty output.
    """
    label = F.lit(None).cast("boolean") if is_bad is None else is_bad
    urls_df = (
        pages_df.select(F.struct("*").alias("page"), label.alias("is_bad"))
        .withColumns(parse_host_and_path(F.col("page.url")))
        .withColumns(match_longest_rule(F.col("host"), F.col("path"), rules))
        .withColumn("shape", tree_config.shape(F.col("path")))
        .withColumn("is_bad", F.coalesce(F.col("verdict") == "block", "is_bad"))
    )
    purity_verdict = F.when(
        F.col("purity") >= tree_config.min_purity, "block"
    ).otherwise("allow")
    scored_df = null_safe_join(
        urls_df, tree_config.grow(urls_df), ["host", "shape"], "left"
    )
    added_cols = ["host", "path", "rule", "verdict", "template", "purity"]
    input_cols = [
        F.col("page")[name].alias(name) for name in pages_df.drop(*added_cols).columns
    ]
    return scored_df.withColumn(
        "verdict", F.coalesce("verdict", purity_verdict)
    ).select(*input_cols, *added_cols)
