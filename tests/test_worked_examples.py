"""Small hand-computed cases for business rules that a job and its reference SQL could both get wrong."""

from datetime import date

import pytest

from tallyhouse.plans import audits, builds, ledger, repairs, validation
from tallyhouse.reports import engagement, outcomes, paths, retention, revenue
from tests.exports import DEFAULT_CREATED_AT, DEFAULT_GOAL_KEY, epoch, write_exports
from tests.support import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_exports(tmp_path, **tables))


def _format_utc_midnight(day: str) -> str:
    return f"{day}T00:00:00+00:00"


def test_same_instant_with_different_utc_offsets_passes_audit_but_violates_primary_key(
    run,
):
    goals = [
        {"created_at": DEFAULT_CREATED_AT},
        {"created_at": "2018-12-31T19:00:00-05:00"},
    ]
    assert run(audits.audit_goal_duplicates, main_goals=goals).isEmpty()
    assert_same_rows(
        run(validation.check_goal_primary_key, main_goals=goals),
        [(*DEFAULT_GOAL_KEY, "repeated_key", 2, 2)],
    )


def test_cross_feed_duplicate_passes_audit_but_is_deduplicated(run):
    feeds = {
        "fitbit_datapoints": [{"value": 1.0}],
        "strava_datapoints": [{"value": 1.0}],
    }
    assert run(audits.audit_datapoint_duplicates, **feeds).isEmpty()
    assert_same_rows(
        run(repairs.dedupe_datapoints, **feeds),
        [(*DEFAULT_GOAL_KEY, None, 1.0, None, "strava", 2)],
    )


def test_main_feed_takes_precedence_over_older_goal_for_user_attributes(run):
    older_goal = {
        "created_at": _format_utc_midnight("2015-01-01"),
        "has_credit_card": "TRUE",
        "premium_plan": "beemium",
    }
    users_df = run(
        builds.build_users,
        main_goals=[{"premium_plan": "gold"}],
        fitbit_goals=[older_goal],
    )
    assert_same_rows(users_df, [("ann", False, None)])


def test_derailment_charges_previous_pledge_amount(run):
    events = [
        ("01", "CRD", "5"),
        ("02", "SDN", "-"),
        ("03", "RCM", "10"),
        ("03", "rcm", "10.0"),
        ("04", "RCM", "-"),
    ]
    pledges = [
        {"logged_at": epoch(f"2019-01-{day}"), "event": code, "new_amount": amount}
        for day, code, amount in events
    ]
    ledger_df = run(ledger.pledge_ledger, raw_pledges=pledges).select(
        "seq", "amount_before", "amount_after", "charge"
    )
    assert_same_rows(
        ledger_df, [(1, 0, 5, 0), (2, 5, 5, 0), (3, 5, 10, 5), (4, 10, 10, 10)]
    )


def test_daily_money_at_stake_excludes_goal_end_date(run):
    pledges = [{"logged_at": epoch("2019-01-02T23:59:59"), "new_amount": "30"}]
    daily_stakes_df = run(
        revenue.daily_money_at_stake,
        main_goals=[{"end_date": _format_utc_midnight("2019-01-04")}],
        raw_pledges=pledges,
    )
    expected = [
        (date(2019, 1, 1), 1, 0, 0),
        (date(2019, 1, 2), 1, 1, 30),
        (date(2019, 1, 3), 1, 1, 30),
    ]
    assert_same_rows(
        daily_stakes_df.filter("open_goals + amount_at_stake != 0"), expected
    )


def test_streak_spans_month_and_year_boundaries(run):
    dates = [
        "2018-12-30",
        "2018-12-31",
        *(f"2019-01-{day:02}" for day in range(1, 32)),
        "2019-02-01",
        "2019-02-05",
    ]
    streaks_df = run(
        engagement.goal_logging_streaks,
        main_datapoints=[{"entry_date": day} for day in dates * 2],
    )
    assert_same_rows(
        streaks_df, [(*DEFAULT_GOAL_KEY, 35, 2, 34, date(2018, 12, 30), 3)]
    )


def test_user_is_new_then_retained_then_churned_then_returned(run):
    entries = [
        {"logged_at": f"2019-{month}-15T00:00:00Z"} for month in ("09", "10", "12")
    ]
    flows = (
        run(retention.monthly_user_flows, main_datapoints=entries)
        .orderBy("month")
        .drop("month")
        .tail(4)
    )
    assert flows == [(1, 1, 0, 0, 0), (1, 0, 1, 0, 0), (0, 0, 0, 0, 1), (1, 0, 0, 1, 0)]


def test_target_path_derives_missing_values_and_rates(run):
    points = [
        ("01", "-", "9"),
        ("02", "10", "-"),
        ("04", "-", "2"),
        ("05", "-", "-1"),
        ("15", "43", "-"),
    ]
    history = [
        {"end_date": epoch(f"2019-01-{day}"), "value": value, "rate": rate}
        for day, value, rate in points
    ]
    path_df = (
        run(paths.goal_target_path, raw_slope_history=history)
        .orderBy("end_date")
        .select("end_value", "daily_rate")
    )
    assert path_df.collect() == [(None, 9), (10, None), (14, 2), (13, -1), (43, 3)]


def test_survival_curve_right_censors_active_goals(run):
    goals = [
        {
            "goal_id": "short",
            "end_state": "lost",
            "end_date": _format_utc_midnight("2019-01-03"),
        },
        {"goal_id": "young", "created_at": _format_utc_midnight("2019-12-27")},
        {
            "goal_id": "long",
            "end_state": "won",
            "end_date": _format_utc_midnight("2019-01-11"),
        },
        {"goal_id": "running"},
    ]
    curve_df = run(outcomes.goal_survival_curve, main_goals=goals)
    assert_same_rows(
        curve_df, [("unknown", 2, 4, 1, 0.75), ("unknown", 10, 2, 1, 0.375)]
    )
