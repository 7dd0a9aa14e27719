"""Persistent views in the Spark catalog, so that any session or SQL client can query a warehouse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from starforge.runtime import run_concurrently
from starforge.schemas import quoted


def create_views(
    spark: SparkSession, namespace: str, queries: Mapping[str, str]
) -> None:
    """Create or replace a persistent view for each query, creating the namespace if needed."""
    quoted_namespace = ".".join(map(quoted, namespace.split(".")))
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quoted_namespace}")

    def create_view(name: str) -> None:
        spark.sql(
            f"CREATE OR REPLACE VIEW {quoted_namespace}.{quoted(name)} AS {queries[name]}"
        )

    run_concurrently(spark, create_view, queries)
