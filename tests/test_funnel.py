"""Tests for the conversion funnel against hand-computed results."""

from datetime import date

from tallyhouse.reports.funnel import user_conversion_funnel
from tests.exports import epoch, write_exports
from tests.support import assert_same_rows

JANUARY = date(2019, 1, 1)
FEBRUARY = date(2019, 2, 1)


def entries(user_id: str, *seconds: int) -> list[dict]:
    return [
        {
            "user_id": user_id,
            "goal_id": None,
            "logged_at": f"2019-01-01T00:00:{second:02d}Z",
        }
        for second in seconds
    ]


def derailments(user_id: str, *seconds: int) -> list[dict]:
    """Build derailment events. Each sets the pledge to 5, so all but the first incur a payment."""
    timestamps = (epoch(f"2019-01-01T00:00:{second:02d}") for second in seconds)
    return [
        {"user_id": user_id, "event": "RCM", "new_amount": "5", "logged_at": timestamp}
        for timestamp in timestamps
    ]


def test_only_last_funnel_step_requires_strictly_later_timestamp(
    spark, tmp_path, either_scale
):
    pre_signup_datapoint = {"user_id": "cy", "logged_at": "2018-12-31T23:59:59Z"}
    february_cohort_goal = {"user_id": "eli", "created_at": "2019-01-31T23:00:00-01:00"}
    source = write_exports(
        tmp_path,
        main_goals=[
            *({"user_id": user_id} for user_id in ("ann", "ann", "bo", "cy", "dee")),
            february_cohort_goal,
        ],
        main_datapoints=[
            *entries("ann", 0, 0, 10, 13),
            *entries("bo", 5, 30),
            *entries("dee", 9),
            pre_signup_datapoint,
        ],
        raw_pledges=[
            *derailments("ann", 0, 10),
            *derailments("bo", 4, 30),
            *derailments("cy", 1, 2),
        ],
    )
    assert_same_rows(
        user_conversion_funnel(spark, source),
        [
            (JANUARY, 1, "created_goal", 4, None, None),
            (JANUARY, 2, "logged_entry", 3, 0.75, 5.0),
            (JANUARY, 3, "derailed", 2, 2 / 3, 12.5),
            (JANUARY, 4, "paid", 2, 1.0, 5.0),
            (JANUARY, 5, "logged_again", 1, 0.5, 3.0),
            (FEBRUARY, 1, "created_goal", 1, None, None),
            (FEBRUARY, 2, "logged_entry", 0, 0.0, None),
            (FEBRUARY, 3, "derailed", 0, None, None),
            (FEBRUARY, 4, "paid", 0, None, None),
            (FEBRUARY, 5, "logged_again", 0, None, None),
        ],
    )
