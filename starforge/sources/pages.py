"""Parse the responses of a paginated JSON API into records.

A response has `response_id`, `pull_id`, `page_no`, `fetched_at`, `http_status` and `body`. A pull
is one pass over all pages. A valid body looks like `{"data": [...], "admpages": {"total_pages": 7}}`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.numbers import null_to_zero
from starforge.operators.joins import null_safe_join
from starforge.operators.rows import get_latest_per_key
from starforge.schemas import Schema, to_ddl

RESPONSE_SCHEMA = {
    "response_id": "bigint",
    "pull_id": "bigint",
    "page_no": "int",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "body": "string",
}

# JSON fields that hold the records and the page count in a response body.
RECORDS_FIELD = "data"
PAGE_COUNT_FIELDS = ("admpages", "total_pages")

# Sorts records from oldest to newest.
RECORD_ORDER = ("fetched_at", "response_id", "record_no")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Matches an unpaired surrogate escape. Group 1 captures the valid text and escapes since the previous match.
_LONE_SURROGATE = (
    r"\G((?:[^\\]++|\\[^u]|\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}|\\u(?![dD][89a-fA-F]))*+)"
    r"\\u[dD][89a-fA-F]\p{XDigit}{2}"
)


def parse_responses(responses: DataFrame, schema: Schema) -> DataFrame:
    """Replace `body` with typed `records` and `total_pages` columns.

    `records` is null unless the response has status 200 and a valid JSON object whose `data` is an
    array. The page count may be an integer or a string of digits. Unpaired surrogates are replaced with
    U+FFFD, because Spark would silently convert them to question marks.
    """
    sanitized_body = F.regexp_replace(
        F.btrim("body", F.lit(" \t\r\n")), _LONE_SURROGATE, r"$1\\ufffd"
    )
    # Exploding a one-element array blocks predicate pushdown, which would evaluate the expression repeatedly.
    cleaned = responses.withColumn(
        "body", F.explode(F.array(F.when(F.col("http_status") == 200, sanitized_body)))
    )
    body = F.col("body")
    # The parser ignores anything after the first object, so check that it ends at the last character.
    is_single_object = _starts_with_object(body) & ~_starts_with_object(
        F.left(body, F.length(body) - 1)
    )

    parent_field, count_field = PAGE_COUNT_FIELDS
    payload = F.struct(
        F.from_json(
            body,
            f"{RECORDS_FIELD} array<struct<{to_ddl(schema)}>>",
            _STRICT_JSON_OPTIONS,
        )[RECORDS_FIELD].alias("records"),
        F.from_json(
            body, f"{parent_field} struct<{count_field}: variant>", _STRICT_JSON_OPTIONS
        )[parent_field][count_field].alias("count"),
    )
    parsed = cleaned.withColumn(
        "body", F.explode(F.array(F.when(is_single_object, payload)))
    )
    count_type = F.schema_of_variant("body.count")
    count_text = F.col("body.count").try_cast("string")
    is_valid_count = (count_type == "BIGINT") | (
        (count_type == "STRING") & count_text.rlike(r"^\d+\z")
    )
    total_pages = F.when(is_valid_count, count_text.try_cast("int"))
    return parsed.withColumns(
        {"records": F.col("body.records"), "total_pages": total_pages}
    ).drop("body")


def _starts_with_object(text: Column) -> Column:
    """Check whether `text` starts with a JSON object. No fields are converted, so only syntax errors fail."""
    parsed = F.from_json(
        text,
        "_fault string",
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "_fault"},
    )
    return F.equal_null(parsed, F.struct(F.lit(None).cast("string").alias("_fault")))


def explode_page_records(pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per record, with the page's columns and a 1-based `record_no`."""
    page_columns = pages.drop("records").columns
    exploded = pages.select(
        *page_columns, F.posexplode("records").alias("position", "record")
    )
    return exploded.select(
        *page_columns, (F.col("position") + 1).alias("record_no"), "record.*"
    )


def get_latest_records(
    responses: DataFrame, schema: Schema, key: str, *aggregates: Column
) -> DataFrame:
    """Return the latest record per key across valid responses, with `aggregates` over all of the key's records."""
    records = explode_page_records(parse_responses(responses, schema)).filter(
        F.isnotnull(key)
    )
    value_columns = [name for name in schema if name != key]
    return get_latest_per_key(records, [key], value_columns, RECORD_ORDER, *aggregates)


def get_complete_pull_records(pages: DataFrame) -> DataFrame:
    """Return the records of pulls that have a valid response for every expected page."""
    valid_pages = _latest_valid_pages(pages, _expected_pages_per_pull(pages))
    page_counts = valid_pages.groupBy("pull_id", "total_pages").count()
    complete_pulls = page_counts.filter("count = total_pages").select("pull_id")
    complete_pull_pages = null_safe_join(
        valid_pages, complete_pulls, ["pull_id"], "left_semi"
    )
    return explode_page_records(complete_pull_pages.drop("total_pages"))


def audit_pulls(pages: DataFrame, key: str) -> DataFrame:
    """Report each pull's response, missing page, record and distinct key counts, and whether it is complete."""
    response_stats = pages.groupBy("pull_id").agg(
        F.count("*").alias("responses"),
        F.count_if(F.isnull("records")).alias("failed_responses"),
        _expected_page_count().alias("total_pages"),
    )
    valid_pages = _latest_valid_pages(pages, _expected_pages_per_pull(pages))
    record_stats = (
        valid_pages.select(
            "pull_id", F.posexplode_outer(F.col("records")[key]).alias("position", key)
        )
        .groupBy("pull_id")
        .agg(
            F.count_if(null_to_zero("position") == 0).alias("pages"),
            F.count("position").alias("records"),
            F.count_distinct(key).alias("distinct_keys"),
        )
    )
    has_page_count = F.isnotnull("total_pages")
    missing_pages = F.col("total_pages") - null_to_zero("pages")
    return response_stats.join(record_stats, "pull_id", "left").select(
        *response_stats.columns,
        missing_pages.alias("missing_pages"),
        F.when(has_page_count, null_to_zero("records")).alias("records"),
        F.when(has_page_count, null_to_zero("distinct_keys")).alias("distinct_keys"),
        missing_pages.eqNullSafe(0).alias("complete"),
    )


def _expected_page_count() -> Column:
    """Aggregate a pull's responses to the page count on its latest valid first page, or null if not positive."""
    is_valid_first_page = (F.col("page_no") == 1) & F.isnotnull("records")
    page_count = F.max_by(
        "total_pages", F.when(is_valid_first_page, F.col("response_id"))
    )
    return F.when(page_count > 0, page_count)


def _expected_pages_per_pull(pages: DataFrame) -> DataFrame:
    return (
        pages.filter("page_no = 1")
        .groupBy("pull_id")
        .agg(_expected_page_count().alias("total_pages"))
    )


def _latest_valid_pages(pages: DataFrame, expected_counts: DataFrame) -> DataFrame:
    """Return the latest valid response for each page within its pull's expected page count."""
    valid_pages = pages.filter("records IS NOT NULL")
    latest_pages = get_latest_per_key(
        valid_pages, ["pull_id", "page_no"], ["records"], ["response_id"]
    )
    return null_safe_join(latest_pages, expected_counts, ["pull_id"]).filter(
        "page_no BETWEEN 1 AND total_pages"
    )
