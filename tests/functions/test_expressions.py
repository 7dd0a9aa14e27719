from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starforge.functions import dates, file_ids, text
from starforge.functions.conditions import changed
from starforge.functions.numbers import exact_net_amount
from starforge.functions.parsing import parse_value


@pytest.fixture
def evaluate(frame):
    def evaluate_expression(expression, data_type, values):
        rows = (
            frame({"v": data_type}, *zip(values))
            .select(expression(F.col("v")))
            .collect()
        )
        return [value for (value,) in rows]

    return evaluate_expression


@pytest.mark.parametrize(
    "kind, good, bad",
    [
        (
            "bigint",
            {"11": 11, "-3.0": -3, "007": 7},
            ["1.5", " 1", "+1", "1\n", "n/a", "9" * 19],
        ),
        (
            "double",
            {"12.5": 12.5, "-3": -3.0, "1.0E7": 1e7},
            ["12,50", "NaN", "1d", ".5", "5."],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024", "0000-01-01"],
        ),
    ],
)
def test_values_are_parsed_strictly(evaluate, kind, good, bad):
    parsed = evaluate(lambda v: parse_value(v, kind), "string", [*good, *bad, None])
    assert parsed == [*good.values(), *[None] * (len(bad) + 1)]


def test_changed_detects_null_transitions_only_when_null_safe(frame):
    df = frame("old int, new int", (1, 1), (1, 2), (1, None), (None, 1), (None, None))
    column_pairs = [(F.col("old"), F.col("new"))]
    default, null_safe = zip(
        *df.select(
            changed(column_pairs), changed(column_pairs, null_safe=True)
        ).collect()
    )
    assert default == (False, True, False, False, False)
    assert null_safe == (False, True, True, True, False)


def test_non_latin1_characters_are_counted_in_code_points(evaluate):
    assert evaluate(text.beyond_latin1, "string", ["ÿß", "é", "", None]) == [
        False,
        True,
        False,
        False,
    ]
    assert evaluate(text.count_beyond_latin1, "string", ["é\n😀x€"]) == [2]
    assert evaluate(text.first_position_beyond_latin1, "string", ["é\n😀x€"]) == [3]
    assert evaluate(text.first_code_point_beyond_latin1, "string", ["é\n😀x€"]) == [
        ord("😀")
    ]


def test_file_ids_ignore_the_session_time_zone(frame, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30, 59, 999_999)
    files_df = frame(
        "file_path string, modified_at timestamp_ntz",
        ("raw/a b_1.csv", dst_gap_timestamp),
    )
    file_id = file_ids.file_id()
    run_id = file_ids.run_id(F.col("modified_at"))
    actual = files_df.select(
        file_id, file_ids.extract_file_path(file_id), file_ids.time_in(file_id), run_id
    ).first()
    truncated_timestamp = dst_gap_timestamp.replace(microsecond=0)
    assert actual == (
        "raw/a b_1.csv_20250309023059",
        "raw/a b_1.csv",
        truncated_timestamp,
        "20250309 023059",
    )


def test_invalid_timestamps_in_file_ids_parse_as_null(evaluate):
    ids = [
        "a_20250230101010",
        "a_20250101240000",
        "a_20250101000060",
        "a_2025010100000",
        "a20250101000000",
    ]
    assert evaluate(file_ids.time_in, "string", ids) == [None] * len(ids)


def test_timezone_aware_timestamps_are_converted_to_utc(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    noon = datetime(2024, 1, 1, 12, tzinfo=timezone(timedelta(hours=-3)))
    actual = (
        spark.range(1)
        .select(
            dates.timestamp_ntz_literal(noon), dates.to_utc_timestamp_ntz(F.lit(noon))
        )
        .first()
    )
    assert list(actual) == [noon.astimezone(UTC).replace(tzinfo=None)] * 2


def test_date_series_is_null_for_reversed_or_null_bounds(evaluate):
    end_date = F.lit(date(2024, 1, 2))
    start_date = date(2024, 1, 3)
    assert evaluate(
        lambda v: dates.date_series(v, end_date), "date", [start_date, None]
    ) == [None, None]


def test_exact_net_amount_rounds_cents_half_up_and_treats_nulls_as_zero(frame):
    df = frame(
        "p double, q bigint, d double", (1.005, 3, 0.1), (None, 3, 0.1), (2.0, 1, None)
    )
    amounts = [
        amount for (amount,) in df.select(exact_net_amount("p", "q", "d")).collect()
    ]
    assert amounts == [Decimal("2.727"), 0, 2]
