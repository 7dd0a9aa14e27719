from datetime import datetime, timedelta

import pytest

from starforge.operators.file_versions import (
    build_trigger_metrics,
    is_watched,
    filter_unseen_files,
    with_file_state,
    with_seen_flag,
)
from starforge.sales.ledgers.takeover import ingest_unseen_rows
from starforge.sources.text_ledger import read_text_ledger
from starforge.storage import ledger as ledger_module
from starforge.storage.ledger import Ledger
from tests.shop import MONDAY, TUESDAY
from tests.support import to_multiset

LISTING_SCHEMA = "file_path string, modified_at timestamp_ntz"
SAME_SECOND = MONDAY + timedelta(milliseconds=5)


@pytest.fixture
def ledger(spark, tmp_path):
    return Ledger(spark, str(tmp_path / "ledger"))


@pytest.fixture
def text_entries(frame):
    # Synthetic ledger files; one has a mis-encoded header and a line that is not a valid file ID.
    files = [
        (
            "ledger/one/a.csv",
            TUESDAY,
            "﻿arquivo\r\na b.csv_20240401231000\r\n\r\n".encode(),
        ),
        (
            "ledger/one/b.csv",
            MONDAY,
            "ï»¿arquivo\na b.csv_20240401231000\n junk".encode(),
        ),
        ("ledger/one/c.tmp", MONDAY, b"arquivo\nignored"),
    ]
    return read_text_ledger(frame(f"{LISTING_SCHEMA}, content binary", *files))


def test_file_versions_are_tracked_per_stage(frame, ledger):
    ledger.commit(
        frame(LISTING_SCHEMA, ("a", MONDAY), ("a", MONDAY), ("b", MONDAY)),
        "one",
        TUESDAY,
    )
    files_df = frame(LISTING_SCHEMA, ("a", MONDAY), ("b", SAME_SECOND), ("c", MONDAY))
    entries_df = ledger.entries("one")
    expected_entries = [(f"{path}_20240401231000", "20240402 231000") for path in "ab"]
    assert to_multiset(entries_df, "file_id", "run_id") == to_multiset(expected_entries)
    pending_df = with_file_state(filter_unseen_files(files_df, entries_df), entries_df)
    assert to_multiset(pending_df, "file_path", "state") == to_multiset(
        [("b", "rewritten"), ("c", "new")]
    )
    seen_flags = to_multiset(with_seen_flag(files_df, entries_df), "file_path", "seen")
    assert seen_flags == to_multiset([("a", True), ("b", False), ("c", False)])
    assert filter_unseen_files(files_df, ledger.entries("two")).count() == 3


def test_text_ledgers_are_merged_by_file_id(text_entries):
    assert to_multiset(text_entries.drop("exact_time")) == to_multiset(
        [
            (
                "one",
                "a b.csv_20240401231000",
                "a b.csv",
                MONDAY,
                2,
                MONDAY,
                "20240401 231000",
            ),
            ("one", " junk", None, None, 1, MONDAY, "20240401 231000"),
        ]
    )


def test_adopt_is_idempotent_and_entries_match_at_second_precision(
    frame, ledger, text_entries
):
    assert [ledger.adopt(text_entries), ledger.adopt(text_entries)] == [2, 0]
    assert filter_unseen_files(
        frame(LISTING_SCHEMA, ("a b.csv", SAME_SECOND)), ledger.entries()
    ).isEmpty()


def test_reading_corrupt_ledger_raises(frame, ledger, tmp_path):
    ledger.commit(frame(LISTING_SCHEMA, ("a", MONDAY)), "one", TUESDAY)
    for part_file in tmp_path.rglob("*.parquet"):
        part_file.write_bytes(b"deliberately corrupted for this test")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        ledger.entries().collect()


def test_recommitted_file_version_is_deduplicated(frame, ledger):
    ledger.commit(frame(LISTING_SCHEMA, ("a", MONDAY)), "one", MONDAY)
    ledger.commit(
        frame(LISTING_SCHEMA, ("a", MONDAY), ("a", SAME_SECOND)), "one", TUESDAY
    )
    entries = to_multiset(ledger.entries(), "source_modified_at", "first_recorded_at")
    assert entries == to_multiset([(MONDAY, MONDAY), (SAME_SECOND, TUESDAY)])


def test_compaction_preserves_all_entries(frame, ledger, monkeypatch):
    monkeypatch.setattr(ledger_module, "COMMITS_PER_MERGE", 2)
    for i in range(4):
        ledger.commit(
            frame(LISTING_SCHEMA, (str(i), MONDAY)), "one", datetime(2025, 1, 1)
        )
    assert (ledger.entries().count(), len(ledger.entries().inputFiles())) == (4, 2)


def test_committed_files_are_not_reingested(frame, ledger, tmp_path):
    df = frame(
        f"{LISTING_SCHEMA}, n int", ("a", MONDAY, 1), ("a", MONDAY, 1), ("b", MONDAY, 2)
    )
    assert [
        ingest_unseen_rows(df, ledger, str(tmp_path / "batch")).count()
        for _ in range(2)
    ] == [3, 0]


@pytest.mark.parametrize(
    "seen, all_new, any_new",
    [
        ([], True, True),
        (["orders"], False, True),
        (["orders", "lines"], False, False),
        (["other"], True, True),
    ],
)
def test_trigger_policies(frame, seen, all_new, any_new):
    files_df = frame(
        "file_path string, seen boolean",
        *((path, path in seen) for path in ("orders", "lines", "other")),
    )
    metrics = build_trigger_metrics(is_watched(["orders", "lines"]))
    assert files_df.agg(metrics["run_all_new"], metrics["run_any_new"]).first() == (
        all_new,
        any_new,
    )
