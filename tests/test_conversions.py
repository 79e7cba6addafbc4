"""Tests for parsing timestamps, dates and amounts from strings. The malformed inputs are synthetic."""

import re
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from tallyhouse.functions.parsing import parse_utc_offset
from tallyhouse.operators import conversions
from tallyhouse.session import changed_settings
from tests.support import assert_transforms_values, collect_sorted_rows, table

SESSION_CONFIGS = [
    {"spark.sql.session.timeZone": "UTC"},
    {"spark.sql.session.timeZone": "America/New_York"},
    {
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.ansi.enabled": "false",
    },
]


@pytest.fixture(params=SESSION_CONFIGS, ids=lambda config: "-".join(config.values()))
def any_session(request, spark):
    with changed_settings(spark, request.param):
        yield spark


def test_converts_offset_timestamps_to_utc(any_session):
    invalid_inputs = [
        "2019-02-30T00:00:00+00:00",
        "2019-01-01T24:00:00+00:00",
        "2019-01-01T00:00:00+14:01",
        "2019-01-01T00:00:00+19:00",
        "2019-01-01T00:00:00.5+00:00",
        "2019-01-01T00:00:00+00:00\n",
        "2019-01-01T00:00:00Z",
        "0000-01-01T00:00:00+00:00",
        "",
        None,
    ]
    expected = {
        "2019-03-10T02:30:00-05:00": datetime(2019, 3, 10, 7, 30),
        "2019-12-31T20:00:00-08:00": datetime(2020, 1, 1, 4),
        "2019-01-01T03:00:00+05:30": datetime(2018, 12, 31, 21, 30),
        "2019-01-01T00:00:00-00:30": datetime(2019, 1, 1, 0, 30),
        "2019-01-01T14:00:00+14:00": datetime(2019, 1, 1),
        "2019-06-30T23:59:59.999+05:30": datetime(2019, 6, 30, 18, 29, 59),
        **dict.fromkeys(invalid_inputs),
    }
    assert_transforms_values(
        any_session, lambda df: conversions.offset_to_utc(df, ["x"], "null"), expected
    )


def test_zulu_timestamps_round_half_up(any_session):
    expected = {
        "2019-03-10T02:30:00Z": datetime(2019, 3, 10, 2, 30),
        "2019-03-10T01:59:59.5Z": datetime(2019, 3, 10, 2),
        "2019-12-31T23:59:59.499999Z": datetime(2019, 12, 31, 23, 59, 59),
        "2019-12-31T23:59:59.600Z": datetime(2020, 1, 1),
        **dict.fromkeys(
            [
                "2019-03-10T02:30:00",
                "2019-03-10T02:30:00.1234567Z",
                "2019-03-10T25:00:00Z",
                "",
            ]
        ),
    }
    assert_transforms_values(
        any_session,
        lambda df: conversions.zulu_to_timestamp(df, ["x"], "null"),
        expected,
    )


def test_converts_epoch_seconds_to_timestamps(any_session):
    expected = {
        "1546300800": datetime(2019, 1, 1),
        "01546300800.9": datetime(2019, 1, 1),
        "4102444800": datetime(2100, 1, 1),
        "32536771199.9": datetime(3001, 1, 18, 23, 59, 59),
        "61200": datetime(1970, 1, 1, 17),
        **dict.fromkeys(
            ["32536771200", "1546300800000", "9" * 40, "-5", "1e9", "5.", "-", ""]
        ),
    }
    assert_transforms_values(
        any_session,
        lambda df: conversions.epoch_to_timestamp(df, "x", ["-"], "null"),
        expected,
    )


def test_money_rounds_to_whole_units_half_away_from_zero(any_session):
    amounts = {
        "5": 5,
        "2.5": 3,
        "-2.5": -3,
        "2.49999999999999999999": 2,
        "2E3": 2000,
        "1e-999999999": 0,
    }
    expected = {
        **{text: Decimal(amount) for text, amount in amounts.items()},
        "99999999.4": Decimal(99_999_999),
        **dict.fromkeys(["99999999.5", "1e999999999", "+5", "$5", "NaN", " 5"]),
    }
    assert_transforms_values(
        any_session, lambda df: conversions.to_money(df, "x", on_error="null"), expected
    )


def test_parses_numbers(any_session):
    expected = {
        "-1.5": -1.5,
        "1.5e-05": 0.000015,
        **dict.fromkeys(["NaN", "Infinity", "1e999", "1,5", ".5", "5d"]),
    }
    assert_transforms_values(
        any_session,
        lambda df: conversions.parse_numbers(df, ["x"], on_error="null"),
        expected,
    )


def _generate_single_edit_variants(text: str) -> set[str]:
    splits = [(text[:index], text[index:]) for index in range(len(text) + 1)]
    return {
        prefix + char + suffix[num_deleted:]
        for prefix, suffix in splits
        for char in ["", *"0369-+:.TZ \t٣"]
        for num_deleted in (0, 1)
    }


def _parse_timestamp(text: str, pattern: str) -> datetime | None:
    try:
        parsed = (
            datetime.fromisoformat(text)
            if re.fullmatch(pattern, text, re.ASCII)
            else None
        )
    except ValueError:
        return None
    if parsed is None or parsed.tzinfo is None:
        return parsed
    return (
        parsed.astimezone(UTC).replace(tzinfo=None)
        if abs(parsed.utcoffset()) <= timedelta(hours=14)
        else None
    )


def test_single_character_edits_match_reference_parser(spark):
    date_pattern = r"\d{4}-\d\d-\d\d"
    timestamp_pattern = date_pattern + r"T\d\d:\d\d:\d\d"

    timestamps = {
        text: _parse_timestamp(text, timestamp_pattern + r"[+-]\d\d:[0-5]\d")
        for text in _generate_single_edit_variants("2019-02-28T13:30:50-11:30")
    }
    assert_transforms_values(
        spark, lambda df: conversions.offset_to_utc(df, ["x"], "null"), timestamps
    )
    timestamps = {
        text: _parse_timestamp(text, timestamp_pattern + "Z")
        for text in _generate_single_edit_variants("2020-02-28T20:30:50Z")
    }
    assert_transforms_values(
        spark, lambda df: conversions.zulu_to_timestamp(df, ["x"], "null"), timestamps
    )
    dates = {
        text: (parsed := _parse_timestamp(text, date_pattern)) and parsed.date()
        for text in _generate_single_edit_variants("2019-12-31")
    }
    assert_transforms_values(
        spark, lambda df: conversions.parse_date(df, ["x"], "null"), dates
    )


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 2**33), st.integers(-840, 840)),
        min_size=30,
        max_size=60,
    )
)
def test_timestamps_round_trip_with_any_utc_offset(spark, cases):
    instants, offsets = {}, {}
    for epoch_seconds, offset_minutes in cases:
        instant = datetime(1970, 1, 1) + timedelta(seconds=epoch_seconds)
        offset = timedelta(minutes=offset_minutes)
        offset_suffix = "{}{:02}:{:02}".format(
            "-" if offset_minutes < 0 else "+", *divmod(abs(offset_minutes), 60)
        )
        text = (instant + offset).isoformat() + offset_suffix
        instants[text], offsets[text] = instant, offset
    assert_transforms_values(
        spark, lambda df: conversions.offset_to_utc(df, ["x"]), instants
    )
    assert_transforms_values(
        spark, lambda df: df.withColumn("x", parse_utc_offset("x")), offsets
    )


def test_parse_error_includes_column_and_value(spark):
    with pytest.raises(
        SparkRuntimeException, match="unreadable value in x: 10/03/2019"
    ):
        conversions.parse_date(
            table(spark, "x string", [("10/03/2019",)]), ["x"]
        ).collect()


def test_placeholders_and_nulls_do_not_raise(spark):
    assert_transforms_values(
        spark,
        lambda df: conversions.fractional_offset_to_utc(df, ["x"]),
        {"": None, None: None},
    )
    assert_transforms_values(
        spark,
        lambda df: conversions.epoch_to_timestamp(df, "x", ["-", "61200"]),
        {"-": None, "61200": None},
    )


def test_empty_creation_timestamp_raises(spark):
    with pytest.raises(SparkRuntimeException, match="unreadable value in x"):
        conversions.offset_to_utc(table(spark, "x string", [("",)]), ["x"]).collect()


def test_flag_mode_preserves_unparseable_values(spark):
    flagged_df = conversions.parse_date(
        table(spark, "x string", [("2019-03-10",), ("",), ("soon",)]), ["x"], "flag"
    )
    result_df = flagged_df.select("x", conversions.get_error_columns(flagged_df)["x"])
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        [(date(2019, 3, 10), None), (None, None), (None, "soon")]
    )


def test_cast_columns_respects_error_mode(any_session):
    assert_transforms_values(
        any_session,
        lambda df: conversions.cast_columns(df, {"x": "int"}, "null"),
        {"7": 7, "seven": None},
    )
    with pytest.raises(SparkRuntimeException, match="unreadable value in x: seven"):
        conversions.cast_columns(
            table(any_session, "x string", [("seven",)]), {"x": "int"}
        ).collect()


def test_rejects_unknown_error_mode(spark):
    with pytest.raises(ValueError, match="on_error"):
        conversions.parse_date(table(spark, "x string", []), ["x"], "skip")
