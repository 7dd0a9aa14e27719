"""Secret scanning tests. All credentials are fake."""

import hashlib
import random
import re
from dataclasses import replace

import pytest

from starforge.llm.jobs import read_table, secret_findings
from tests.support import to_multiset

FILE_VERSION_SCHEMA = "path string, commit int, text string"
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP00" * 2
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def brute_force_spans(text):
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_job_span_counts_and_digests_match_brute_force(spark, medium_tables):
    def build_expected_row(doc):
        spans = brute_force_spans(doc.text)
        counts = (
            sum(kind == target_kind for kind, _, _ in spans)
            for target_kind in ("assign", "access", "hex")
        )
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        return (
            doc.doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )

    docs = read_table(spark, medium_tables, "documents").collect()
    assert to_multiset(
        secret_findings(spark, medium_tables).drop("spans")
    ) == to_multiset(list(map(build_expected_row, docs)))
