"""Bounded, deterministic training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.columns import draw
from starforge.llm.groups import with_group_aggregates


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, balanced: bool = False
) -> DataFrame:
    """Return the `label`, `text` and a random `position` for at most `max_rows` documents.

    `labels` has a `doc_id` and a `label`; rows where either is null are ignored. If an id has several
    labels or texts, the minimum is used. Ids are sampled first, so only the sampled texts are shuffled.
    A `balanced` sample has roughly equal row counts per label, and includes all rows of a rare label.
    """
    labelled = (
        labels.filter("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    labelled = labelled.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    sort_key = draw("doc_id")
    if balanced:
        labelled = with_group_aggregates(
            labelled, ["label"], "doc_id", rivals=F.count("*")
        )
        sort_key *= F.col("rivals")
    sampled = (
        labelled.orderBy(sort_key, "doc_id").limit(max_rows).select("doc_id", "label")
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    return (
        texts.groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("label", "text", draw("doc_id", seed=1).alias("position"))
    )
