import math
import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starforge.llm import tokens as tokens_module
from starforge.llm.jobs import (
    TOKENIZER_FILE,
    packed_pieces,
    build_packing_manifest,
    read_table,
)
from starforge.llm.packing import assemble_sequences, pack_pieces
from starforge.llm.packing_plan import pack_best_fit_decreasing, plan_sequences
from starforge.llm.tokens import Encoder, tokenize_pieces
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"


def tokenizer_path(name=TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"]) / name


def packed_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def expected_pieces(docs):
    tokenizer = Tokenizer.from_file(str(tokenizer_path()))
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            chunk = ids[start : start + 2048]
            yield doc_id, piece, start, len(chunk), zlib.crc32(packed_ids(chunk))


def validate_and_count_sequences(rows, capacity):
    """Assert that every sequence is contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def reference_best_fit(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        best_gap = min((gap for gap in gaps if gap >= length), default=None)
        if best_gap is not None:
            gaps.remove(best_gap)
        gaps.append((capacity if best_gap is None else best_gap) - length)
    return gaps


@settings(max_examples=300)
@given(st.lists(st.integers(1, 40), max_size=80))
def test_plan_assigns_each_piece_once_within_capacity(lengths):
    assigned_counts = Counter()
    for pattern in plan_sequences(Counter(lengths), 40):
        assert 0 < pattern.tokens <= 40 and pattern.sequences > 0
        assigned_counts.update(
            {
                length: count * pattern.sequences
                for length, count in pattern.pieces.items()
            }
        )
    assert assigned_counts == Counter(lengths)


@settings(max_examples=300)
@given(st.lists(st.integers(1, 40), max_size=80))
def test_histogram_best_fit_matches_reference(lengths):
    gaps = [
        40 - pattern.tokens
        for pattern in pack_best_fit_decreasing(Counter(lengths), 40)
        for _ in range(pattern.sequences)
    ]
    assert sorted(gaps) == sorted(reference_best_fit(lengths, 40))


def test_exact_fit_outperforms_best_fit_with_bounded_pattern_count():
    lengths = [5, 4, 3, 3, 3, 2]
    assert len(reference_best_fit(lengths, 10)) == 3
    for scale in (1, 10**12):
        patterns = plan_sequences(
            {length: count * scale for length, count in Counter(lengths).items()}, 10
        )
        assert (
            sum(pattern.sequences for pattern in patterns) <= 2.05 * scale
            and len(patterns) < 10
        )


@pytest.mark.parametrize("count", [300, 3000, 100_000])
def test_packing_is_near_optimal_for_realistic_lengths(count):
    rng = random.Random(count)
    lengths = [int(rng.lognormvariate(6.4, 0.9)) % 2048 + 1 for _ in range(count)]
    sequence_count = sum(
        pattern.sequences for pattern in plan_sequences(Counter(lengths), 2048)
    )
    assert sequence_count <= math.ceil(1.002 * sum(lengths) / 2048) + 1


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(tokens_module, "CACHED_WORDS", 50)
    parts = [
        "It",
        "'s",
        "ΟΔΟΣ",
        "İ",
        "e\u0301",
        "\u0301",
        "42",
        "<|endoftext|>",
        "!?",
        "😀",
        "long" * 12,
    ]
    parts += [" ", " ", "\n", "\x0b", "\u00a0", "\x1c", "\x85"]
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    encoder = Encoder(tokenizer_path(name).read_text("utf-8"))
    for _ in range(5):
        texts = ["".join(rng.choices(parts, k=30)) for _ in range(100)]
        expected = [
            packed_ids(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]
        assert encoder.encode([text.encode() for text in texts]) == expected


def test_documents_round_trip_through_assembled_sequences(frame):
    docs = [(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(60)]
    packed = pack_pieces(
        tokenize_pieces(
            frame(DOCUMENT_SCHEMA, *docs), str(tokenizer_path()), 64, end_id=7
        ),
        64,
    )
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    restored = defaultdict(bytes)
    for row in packed.orderBy("piece").collect():
        assert row.offset in sequences[row.sequence_id].offsets
        restored[row.doc_id] += sequences[row.sequence_id].ids[
            4 * row.offset : 4 * (row.offset + row.length)
        ]
    tokenizer = Tokenizer.from_file(str(tokenizer_path()))
    assert restored == {
        doc_id: packed_ids([*tokenizer.encode(text).ids, 7]) for doc_id, text in docs
    }


def test_manifest_handles_edge_cases_and_empty_input(frame):
    docs = with_conflicting_columns(frame(DOCUMENT_SCHEMA, *edge_case_rows()))
    rows = build_packing_manifest(docs).collect()
    assert to_multiset([row[:5] for row in rows]) == to_multiset(
        list(expected_pieces(edge_case_rows()))
    )
    assert validate_and_count_sequences(rows, 2048) == math.ceil(
        sum(row.length for row in rows) / 2048
    )
    assert build_packing_manifest(docs.limit(0)).count() == 0


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(frame, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(frame(PIECE_SCHEMA, (1, 0, 5), (2, 0, length)), 10)


def test_job_sequence_count_is_near_lower_bound(spark, medium_tables):
    docs = (
        read_table(spark, medium_tables, "documents").select("doc_id", "text").collect()
    )
    rows = packed_pieces(spark, medium_tables).collect()
    assert to_multiset([row[:5] for row in rows]) == to_multiset(
        list(expected_pieces(docs))
    )
    assert (
        validate_and_count_sequences(rows, 2048)
        <= math.ceil(sum(row.length for row in rows) / 2048) + 1
    )
