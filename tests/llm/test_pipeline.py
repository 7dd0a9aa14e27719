"""Corpus pipeline tests. The injected duplicates and low-quality documents are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starforge.llm.jobs import read_table
from tests.llm.corpus import (
    replace_random_words,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset

CORPUS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
STAGES = dict(corpus_pipeline.STAGES)


def test_drops_injected_docs_at_expected_stage_and_packs_remainder(
    spark, frame, medium_tables, tmp_path
):
    docs = read_table(spark, medium_tables, "documents")
    clean_docs = docs.join(
        read_table(spark, medium_tables, "labels").filter("quality = 1 AND toxic = 0"),
        "doc_id",
    )
    original = (
        clean_docs.filter("n_chars BETWEEN 3000 AND 6000").orderBy("doc_id").first()
    )
    injected = {
        "quality_classifier": (10_001, original.text.upper().replace(" ", "!! ")),
        "exact_dedup": (10_002, original.text),
        "near_dedup": (10_003, replace_random_words(original.text, 1, 2)),
    }
    docs = docs.union(
        frame(
            CORPUS_SCHEMA,
            *((*case, "en", "src1", len(case[1])) for case in injected.values()),
        )
    )
    schema = docs.dtypes
    remaining_ids = {doc_id for doc_id, _ in injected.values()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, medium_tables).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        remaining_ids -= {injected[name][0]} if name in injected else set()
        assert docs.dtypes == schema
        assert {
            row.doc_id for row in docs.filter("doc_id > 10000").collect()
        } == remaining_ids
    assert docs.filter(F.length("text") != F.col("n_chars")).isEmpty()
    packed = STAGES["sequence_packing"](spark, docs, medium_tables)
    assert to_multiset(packed.filter("piece = 0"), "doc_id") == to_multiset(
        docs, "doc_id"
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, frame, small_tables, name):
    rows = [
        (doc_id, text, None, None if doc_id == 4 else "a", None)
        for doc_id, text in edge_case_rows()
    ]
    docs = with_conflicting_columns(frame(CORPUS_SCHEMA, *rows))
    result = STAGES[name](spark, docs, small_tables)
    assert len(result.collect()) > 0
    assert result.dtypes == docs.dtypes or name == "sequence_packing"
    assert STAGES[name](spark, docs.limit(0), small_tables).count() == 0


def test_pipeline_is_deterministic(spark, small_tables):
    first, second = (
        to_multiset(corpus_pipeline.run(spark, small_tables)) for _ in range(2)
    )
    assert first == second and first.total() > 100
