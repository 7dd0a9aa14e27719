"""Five-stage pipeline from raw documents to packed training sequences, with Parquet between stages.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve the input columns, regardless of their names. Empty input produces
empty output at every stage, and no stage truncates a text to evaluate it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.llm.exact_dedup import drop_exact_duplicates
from starforge.llm.jobs import (
    CLEAN,
    build_packing_manifest,
    plan_production_mix,
    quality_model,
    read_table,
)
from starforge.llm.mixing import apply_mix
from starforge.llm.near_dedup import drop_near_duplicates
from starforge.llm.quality_classifier import filter_by_grade
from starforge.runtime import checkpoint
from starforge.storage.scratch import ScratchFolder


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as junk or toxic by the model trained on the labels in `sf_dir`.

    Null and empty texts count as junk. Duplicate rows get the same grade, and nulls in other columns are ignored.
    """
    return filter_by_grade(docs, quality_model(spark, sf_dir), CLEAN)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the lowest ID (nulls last).

    Null and empty texts are treated as equal, and identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID (nulls last) in each near-duplicate cluster.

    Null and empty texts form one cluster, and identical rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target, truncating at most one text per source.

    Null is a separate source, duplicate rows count individually, and texts without words are dropped.
    """
    return apply_mix(docs, plan_production_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each segment of every row, including duplicate rows, a position in a sequence.

    A null or empty text yields only the end-of-document token.
    """
    return build_packing_manifest(docs)


STAGES = [
    ("quality_classifier", keep_clean),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packing manifest."""
    docs = read_table(spark, sf_dir, "documents")
    with ScratchFolder(spark) as scratch:
        for _, stage in STAGES:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return checkpoint(docs)
