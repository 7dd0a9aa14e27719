"""JDBC source tests against Spark's bundled Derby database, embedded in the driver process."""

import duckdb
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starforge import JdbcDatabase
from starforge.sources.databases import DERBY_CATALOG
from tests.support import to_multiset

URL = "jdbc:derby:memory:shop;create=true"
LINES = [(7, item) for item in range(1000)] + [
    (order, None) for order in range(-1000, 1000)
]
LINES += [(None, 1), (None, 1), (None, None)]
EXTREMES = [(-(2**63), 1), (2**63 - 1, -(2**63)), (0, 0)]
NOTES = [
    (f"{prefix}{number}",)
    for prefix in ("O'", "a\\", "é", "Z ", "")
    for number in range(200)
]
NOTES += [
    ("5 €",),
    ("",),
    (" ",),
    (None,),
    ("same",),
    ("same",),
    ("same ",),
    ("long" * 500,),
]


@pytest.fixture(scope="module")
def database(spark, frame):
    lines_df = frame("order_id bigint, item bigint", *LINES)
    tables = {
        ("SHOP", "lines"): lines_df,
        ("SHOP", "extremes"): frame("order_id bigint, item bigint", *EXTREMES),
        ("SHOP", "nothing"): lines_df.limit(0),
        ("SHOP", "notes"): frame("note string", *NOTES),
        ("OTHER", "theirs"): lines_df.limit(1),
    }
    for (owner, name), df in tables.items():
        df.coalesce(1).write.jdbc(URL, f'{owner}."{name}"', properties={"user": owner})
    # Dummy password; embedded Derby doesn't check it.
    properties = {"user": "SHOP", "password": "made-up-password"}
    return JdbcDatabase(spark, URL, "SHOP", properties, DERBY_CATALOG, connections=6)


def test_skewed_table_is_read_in_balanced_partitions(database):
    df = database.read("lines")
    assert to_multiset(df) == to_multiset(LINES)
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) >= 5 and max(partition_sizes) < len(LINES) / 4


def test_string_only_table_is_read_in_multiple_partitions(database):
    df = database.read("notes")
    assert to_multiset(df) == to_multiset(NOTES)
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) >= 4 and max(partition_sizes) < len(NOTES) / 2


def test_reads_min_and_max_bigint_keys(database):
    assert (
        to_multiset(database.read("extremes"))
        == to_multiset(database.read("extremes", split_by="item"))
        == to_multiset(EXTREMES)
    )


def test_password_is_not_exposed_in_repr_or_query_plan(database, capsys):
    database.scan("lines").explain("extended")
    assert "made-up-password" not in repr(database) + capsys.readouterr().out


KEY_STRATEGY = st.none() | st.integers(-20, 20)
