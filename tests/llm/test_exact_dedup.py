import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starforge.definitions import load_sql_definition
from starforge.llm.exact_dedup import (
    Chunker,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from starforge.llm.jobs import exact_copies
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, to_multiset

SMALL_CHUNKER = Chunker(spacing=16, shortest=8, longest=40)


@settings(max_examples=200)
@given(st.binary(max_size=400))
def test_chunking_is_lossless_and_respects_max_size(content):
    chunks = SMALL_CHUNKER.cut(content)
    assert b"".join(chunks) == content
    assert max(map(len, chunks)) <= SMALL_CHUNKER.longest


def test_insertion_changes_only_nearby_chunks():
    content = random.Random(1).randbytes(200_000)
    before = Chunker().cut(content)
    after = Chunker().cut(b"inserted" + content)
    assert len(before) > 100 and len(set(before) - set(after)) <= 2


def test_keeps_longest_duplicate_and_breaks_ties_by_lowest_id(frame):
    rows = [
        (5, "a b"),
        (3, "ab"),
        (9, "a \tb"),
        (7, "a\n\nb"),
        (1, "a\u00a0b"),
        (2, "A b"),
        (4, "ba"),
    ]
    actual = to_multiset(
        find_exact_duplicates(frame(DOCUMENT_SCHEMA, *rows)),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    )
    duplicate_rows = [(doc_id, 7, 4, doc_id == 7) for doc_id in (5, 3, 9, 7)]
    assert actual == to_multiset(
        duplicate_rows + [(doc_id, doc_id, 1, True) for doc_id in (1, 2, 4)]
    )


def test_fingerprint_collisions_do_not_merge_distinct_texts(frame):
    texts = [generate_text(seed % 400, 3 + seed % 400 % 9) for seed in range(600)]
    chunker = Chunker(spacing=16, shortest=8, longest=40, fingerprint_bytes=1)
    result_df = find_exact_duplicates(
        frame(DOCUMENT_SCHEMA, *enumerate(texts)), chunker
    )
    assert result_df.select("recipe.fingerprints").distinct().count() < len(set(texts))
    assert to_multiset(result_df, "doc_id", "keep_id") == to_multiset(
        [(doc_id, texts.index(text)) for doc_id, text in enumerate(texts)]
    )


def test_edge_case_rows_are_all_reported_and_deduplicated(frame):
    docs = with_conflicting_columns(frame(DOCUMENT_SCHEMA, *edge_case_rows()))
    actual = to_multiset(
        find_exact_duplicates(docs), "doc_id", "keep_id", "group_size", "kept"
    )
    blank_rows = [(doc_id, 3, 4, doc_id == 3) for doc_id in (1, 2, 3, None)]
    unique_rows = [(doc_id, doc_id, 1, True) for doc_id in (4, None, 7, 8, 9)]
    assert actual == to_multiset(
        [*blank_rows, (4, 4, 2, True), (4, 4, 2, False), *unique_rows]
    )

    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert to_multiset(deduplicated_df, "doc_id") == to_multiset(
        [(doc_id,) for doc_id in (3, 4, 4, None, 7, 8, 9)]
    )
    assert drop_exact_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["small_tables", "medium_tables"])
def test_job_matches_sql_definition(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        exact_copies(spark, data_dir).toArrow(),
        load_sql_definition("exact_copies"),
        data_dir,
    )
