"""Fetch paginated listings from an API in parallel and report failures."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import null_safe_join
from starforge.runtime import checkpoint
from starforge.schemas import Schema, to_ddl
from starforge.sources.paged_service import (
    PageClient,
    SignIn,
    is_usable,
    response_batch,
)
from starforge.sources.pages import (
    RESPONSE_SCHEMA,
    explode_page_records,
    parse_responses,
)

RESPONSES_PER_BATCH = 64


def fetch_listings(
    listings: DataFrame,
    client: PageClient,
    sign_in: SignIn | None,
    schema: Schema,
    connections: int = 8,
) -> DataFrame:
    """Return the records of each complete listing and the lowest `failed_page` of each incomplete one.

    `listings` has one `pull_id` per listing, substituted for `{listing}` in the client URL. The first page
    gives the page count, and no page beyond it is requested. Failed authentication raises an error. Executors
    receive the token, never the credentials, and responses are checkpointed to avoid refetching.
    """
    with client.connect() as session:
        headers = client.headers_for(session, sign_in)

    def iter_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        with client.connect() as session:
            for page_range in (row for batch in batches for row in batch.to_pylist()):
                listing_client = replace(
                    client,
                    url=client.url.replace("{listing}", str(page_range["pull_id"])),
                )
                for page in range(
                    page_range["first"], page_range["last"] + 1, connections
                ):
                    responses = list(
                        listing_client.fetch(
                            session, headers, page_range["pull_id"], page
                        )
                    )
                    yield responses[-1]
                    # One failed page fails the listing. Stop early so an inflated page count costs only a few requests.
                    if not is_usable(*responses[-1][-2:]):
                        break

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        responses = iter_responses(batches)
        while chunk := list(islice(responses, RESPONSES_PER_BATCH)):
            yield response_batch(chunk)

    def fetch_pages(page_ranges: DataFrame) -> DataFrame:
        partitioned_ranges = page_ranges.repartition(
            connections, "pull_id", "first"
        ).sortWithinPartitions("pull_id", "first")
        return checkpoint(
            parse_responses(
                partitioned_ranges.mapInArrow(fetch_partition, to_ddl(RESPONSE_SCHEMA)),
                schema,
            )
        )

    first_pages = fetch_pages(listings.selectExpr("pull_id", "1 AS first", "1 AS last"))
    start_page = F.explode(
        F.sequence(F.lit(2), F.least("total_pages", F.lit(connections + 1)))
    ).alias("first")
    multi_page_listings = first_pages.filter("records IS NOT NULL AND total_pages > 1")
    pages = first_pages.unionByName(
        fetch_pages(
            multi_page_listings.select(
                "pull_id", start_page, F.col("total_pages").alias("last")
            )
        )
    )

    failed_pages = pages.filter(
        "records IS NULL OR page_no = 1 AND coalesce(total_pages, 0) < 1"
    )
    failed_listings = failed_pages.groupBy("pull_id").agg(
        F.min("page_no").alias("failed_page")
    )
    complete_listing_pages = null_safe_join(
        pages.select("pull_id", "page_no", "records"),
        failed_listings,
        ["pull_id"],
        "left_anti",
    )
    return explode_page_records(complete_listing_pages).unionByName(
        failed_listings, allowMissingColumns=True
    )
