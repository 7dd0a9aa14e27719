from starforge.operators.profiling import (
    audit_foreign_key,
    compare_tables,
    find_hot_keys,
    find_latin1_violations,
    profile_columns,
)
from tests.support import to_multiset


def test_profiles_columns_of_populated_and_empty_tables(frame):
    df = frame(
        "t string, n double",
        ("", 0.0),
        (" a;", -0.0),
        (" a;", None),
        ("😀\n", 1.5),
        (None, 1.5),
    )
    assert to_multiset(
        profile_columns({"full": df, "empty": df.select("t").limit(0)})
    ) == to_multiset(
        [
            ("full", "t", 5, 1, 3, 1, 2, 3, 3),
            ("full", "n", 5, 1, 2, None, None, None, None),
            ("empty", "t", 0, 0, 0, 0, 0, 0, None),
        ]
    )


def test_reports_every_non_latin1_value(frame):
    df = frame(
        "id string, name string", ("ok", "Müller"), ("a€", "é😀"), ("none", None)
    )
    expected = [("a€", "id", 1, 2, 0x20AC), ("a€", "name", 2, 2, 0x301)]
    assert to_multiset(find_latin1_violations(df, ["id"])) == to_multiset(expected)


def test_foreign_key_audit_counts_nulls_orphans_and_unreferenced_parents(frame):
    child_df = frame("ref string", *zip(["a", "a", "A", "A", "b ", None]))
    parent_df = frame("id string", ("a",), ("b",), ("c",))
    assert audit_foreign_key(child_df, "ref", parent_df, "id").first() == (
        6,
        1,
        3,
        2,
        2,
    )


def test_hot_key_detection_is_exact_for_high_cardinality_columns(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 100 = 1 AND id > 1 THEN -2 WHEN id % 10 > 2 THEN id END"
    df = spark.range(0, 100_000, numPartitions=6).selectExpr(f"{key_expr} AS key", "id")
    expected = [("key", "-1", 1000, 100_000), ("key", None, 28_001, 100_000)]
    assert to_multiset(find_hot_keys(df, ["key", "id"], 0.01)) == to_multiset(expected)


def test_compare_tables_distinguishes_null_from_empty_string(frame):
    left_df = frame(
        "id int, a string, b string", (1, None, None), (2, None, "x"), (3, None, None)
    )
    right_df = frame(
        "id int, a string, b string", (1, None, None), (2, "", "X"), (4, None, None)
    )
    assert to_multiset(
        compare_tables({"ours": left_df, "theirs": right_df}, ["id"], ["a", "b"])
    ) == to_multiset(
        [
            (1, "same", None),
            (2, "different", "a,b"),
            (3, "ours_only", None),
            (4, "theirs_only", None),
        ]
    )
