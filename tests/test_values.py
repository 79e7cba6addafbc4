"""Tests for boolean flag parsing, label mapping and sentinel value handling."""

from tallyhouse.operators import values
from tallyhouse.plans.cleaning import END_STATE_CODES, RENAMED_METRICS
from tallyhouse.schema.lookups import ACTIVITIES_BY_GROUP
from tests.support import assert_transforms_values


def test_parse_flags_maps_only_true_literal_to_true(spark):
    expected = {
        "TRUE": True,
        "true": True,
        **dict.fromkeys(["FALSE", "TRUE ", "yes", "1", "", None], False),
    }
    assert_transforms_values(spark, lambda df: values.parse_flags(df, ["x"]), expected)


def test_encode_enum_uses_default_for_unmapped_labels(spark):
    expected = {"lost": 0, "WON": 1, "paused": 2, "": 2, None: 2}
    assert_transforms_values(
        spark,
        lambda df: values.encode_enum(df, "x", END_STATE_CODES, default=2),
        expected,
    )


def test_shift_code_converts_codes_to_ids(spark):
    def encode(df):
        return values.shift_code(
            values.encode_enum(df, "x", END_STATE_CODES, default=2), "x", by=1
        )

    assert_transforms_values(spark, encode, {"lost": 1, "won": 2, "": 3})


def test_blank_to_null_preserves_whitespace(spark):
    assert_transforms_values(
        spark,
        lambda df: values.blank_to_null(df, ["x"]),
        {"": None, " ": " ", "NULL": "NULL", None: None},
    )


def test_sentinel_to_null_requires_exact_match(spark):
    expected = {
        "-": None,
        "61200": None,
        "61200.0": "61200.0",
        "-1.5": "-1.5",
        "P--": "P--",
        "": "",
    }
    assert_transforms_values(
        spark, lambda df: values.sentinel_to_null(df, {"x": ["-", "61200"]}), expected
    )


def test_recode_values_preserves_unmapped_labels(spark):
    expected = {"Weighted_Duration2": "weighted_duration", "MILES": "MILES", None: None}
    assert_transforms_values(
        spark, lambda df: values.recode_values(df, "x", RENAMED_METRICS), expected
    )


def test_unmapped_activities_have_null_group(spark):
    expected = {
        "yoga": "fitness_training",
        "rock_climbing": "other",
        "wheelchair": None,
        None: None,
    }
    assert_transforms_values(
        spark,
        lambda df: values.classify_values(df, "x", ACTIVITIES_BY_GROUP, "x"),
        expected,
    )


def test_snake_case_splits_only_after_ascii_lower_case(spark):
    expected = {
        "StandUpPaddling": "stand_up_paddling",
        "EBikeRide": "ebike_ride",
        "aBcD": "a_bc_d",
        "éA": "éa",
        "": "",
    }
    assert_transforms_values(
        spark, lambda df: values.camel_to_snake(df, ["x"]), expected
    )
