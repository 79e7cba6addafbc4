"""Tests for time window boundaries and ties in reports, using small exports and hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallyhouse.plans import audits, quality
from tallyhouse.reports import engagement, outcomes, paths, pledges, retention, revenue
from tests.exports import DEFAULT_GOAL_KEY, epoch, write_exports
from tests.support import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_exports(tmp_path, **tables))


def _format_utc_timestamp(time: str) -> str:
    return f"{datetime.fromisoformat(time).isoformat()}+00:00"


def _make_entry(time: str, **columns) -> dict:
    return {"logged_at": f"{datetime.fromisoformat(time).isoformat()}Z", **columns}


def _make_event(time: str, event_code: str, amount: object = "-", **columns) -> dict:
    return {
        "logged_at": epoch(time),
        "event": event_code,
        "new_amount": str(amount),
        **columns,
    }


def test_rolling_active_windows_include_prior_year_and_end_after_7_and_28_days(run):
    entries = [
        _make_entry("2018-12-26T23:59:59"),
        _make_entry("2018-12-05", user_id="bo"),
        *[_make_entry("2019-01-03")] * 2,
    ]
    daily_rows = (
        run(engagement.rolling_active_users, main_datapoints=entries)
        .orderBy("day")
        .drop("day")
        .collect()
    )
    assert daily_rows[:3] == [(0, 0, 1, 2), (0, 0, 0, 1), (2, 1, 1, 1)]
    assert daily_rows[8:10] == [(0, 0, 1, 1), (0, 0, 0, 1)] and daily_rows[29:] == [
        (0, 0, 0, 1),
        *[(0, 0, 0, 0)] * 335,
    ]


def test_monthly_revenue_bills_user_once_for_any_goal_overlap_with_month(run):
    premium_goal = {
        "premium_plan": "beeplus",
        "created_at": _format_utc_timestamp("2019-02-28T23:59:59"),
        "end_date": _format_utc_timestamp("2019-04-01"),
    }
    events = [
        _make_event("2018-01-01", "CRD", 5),
        _make_event("2018-12-31T23:59:59", "RCM"),
        _make_event("2019-05-01", "RCM"),
    ]
    revenue_df = run(
        revenue.monthly_revenue,
        main_goals=[premium_goal, premium_goal | {"goal_id": "run"}],
        raw_pledges=events,
    )
    expected = [
        (0, 0, 0, 0, 0),
        (1, 16, 0, 16, 16),
        (1, 16, 0, 16, 32),
        (1, 16, 0, 16, 48),
        (0, 0, 5, 5, 53),
    ]
    assert revenue_df.orderBy("month").drop("month").collect() == [
        *expected,
        *[(0, 0, 0, 0, 53)] * 7,
    ]


def test_cohort_retention_uses_utc_months_and_excludes_earlier_activity(run):
    goals = [
        {"created_at": "2019-10-31T20:00:00-04:00"},
        {"user_id": "bo", "created_at": _format_utc_timestamp("2019-11-30T23:59:59")},
    ]
    entries = [
        _make_entry("2019-10-31T23:59:59"),
        _make_entry("2019-12-01"),
        _make_entry("2020-01-01", user_id="bo"),
    ]
    november = date(2019, 11, 1)
    december = date(2019, 12, 1)
    cohorts_df = run(
        retention.cohort_retention, main_goals=goals, main_datapoints=entries
    )
    assert_same_rows(
        cohorts_df,
        [(november, november, 0, 2, 0, 0.0), (november, december, 1, 2, 1, 0.5)],
    )


def test_early_behavior_window_ends_on_day_29_and_retention_covers_days_60_to_89(run):
    def format_date(offset):
        return str(date(2019, 1, 1) + timedelta(days=offset))

    created_dates = {
        "ann": format_date(0),
        "bo": format_date(0),
        "cy": "2019-10-03",
        "di": "2019-10-04",
    }
    goals = [
        {"user_id": user, "created_at": _format_utc_timestamp(created_date)}
        for user, created_date in created_dates.items()
    ]
    entry_offsets = {"ann": [*range(9), 29, 89], "bo": [-1, *range(9), 30, 59, 90]}
    entries = [
        _make_entry(format_date(offset), user_id=user)
        for user, offsets in entry_offsets.items()
        for offset in offsets
    ]
    events = [
        _make_event(format_date(0), "CRD", 5, user_id=user) for user in entry_offsets
    ]
    events += [
        _make_event(format_date(29), "RCM"),
        *(
            _make_event(format_date(offset), "RCM", user_id="bo")
            for offset in (30, 89, 90)
        ),
    ]
    result_df = run(
        retention.retention_by_early_behavior,
        main_goals=goals,
        main_datapoints=entries,
        raw_pledges=events,
    )
    expected = [
        ("medium", True, 1, 1, 1.0, 0),
        ("low", False, 1, 0, 0.0, 10),
        ("none", False, 1, 0, 0.0, 0),
    ]
    assert_same_rows(result_df, expected)


def test_windows_around_report_year_derailments_include_entries_from_adjacent_years(
    run,
):
    derailment_times = (
        "2018-12-31T23:59:59",
        "2019-01-01",
        "2019-12-31T23:59:59",
        "2020-01-01",
    )
    events = [_make_event(time, "RCM") for time in derailment_times]
    entry_times = (
        "2018-12-17T23:59:59",
        "2018-12-18",
        "2018-12-18",
        "2020-01-14T23:59:59",
        "2020-01-15",
    )
    result_df = run(
        pledges.entries_around_derailments,
        raw_pledges=events,
        main_datapoints=list(map(_make_entry, entry_times)),
    )
    assert_same_rows(
        result_df,
        [
            (-14, 2, 1, 1.0),
            *((offset, 0, 0, 0.0) for offset in range(-13, 14)),
            (14, 1, 1, 0.5),
        ],
    )


def test_heatmap_derives_local_weekday_and_hour_from_utc_offset_in_entry_key(run):
    created_at_values = [
        "2018-12-31T19:00:00-05:00",
        *["2019-01-01T05:45:00+05:45"] * 3,
    ]
    entries = [
        _make_entry("2019-07-01T00:15:00", created_at=created_at)
        for created_at in created_at_values
    ]
    heatmap_df = run(
        engagement.entry_time_heatmap,
        main_goals=[{"autodata_source": ""}],
        main_datapoints=entries,
    )
    assert_same_rows(
        heatmap_df, [("manual", 7, 19, 1, 1, 0.25), ("manual", 1, 6, 3, 1, 0.75)]
    )


def test_entry_uses_last_pledge_amount_when_timestamps_tie(run):
    events = [
        _make_event("2019-03-02", "RCM", 10),
        _make_event("2019-03-02", "P++", 30),
        _make_event("2019-03-02", "SDN"),
    ]
    entries = list(
        map(
            _make_entry,
            ("2019-03-01T23:59:59", "2019-03-02", "2019-03-02T12:00:00", "2019-03-31"),
        )
    )
    levels_df = run(
        pledges.entries_by_pledge_level, raw_pledges=events, main_datapoints=entries
    )
    assert_same_rows(
        levels_df, [(date(2019, 3, 1), 0, 1, 1, 1), (date(2019, 3, 1), 10, 3, 1, 2)]
    )


def test_weekly_rate_uses_segment_ending_on_monday_then_falls_back_to_slope(run):
    slope_history = [
        {"end_date": epoch("2019-01-14"), "rate": rate} for rate in ("1", "2", "-")
    ]
    entries = [{"entry_date": f"2019-01-{day}", "value": 7.0} for day in (14, 20, 21)]
    goals = [{"goal_type": "Hustler", "slope": -1.0}]
    weekly_df = run(
        paths.weekly_progress_vs_rate,
        main_goals=goals,
        main_datapoints=entries,
        raw_slope_history=slope_history,
    )
    assert_same_rows(
        weekly_df,
        [
            (*DEFAULT_GOAL_KEY, date(2019, 1, 14), 14.0, 14.0, 1.0),
            (*DEFAULT_GOAL_KEY, date(2019, 1, 21), 7.0, -7.0, None),
        ],
    )


def test_tied_payers_are_assigned_different_deciles(run):
    pledge_by_user = {"ann": 50, "bo": 20, "cy": 20, "di": 10, "ed": 0}
    event_codes = "CRD", "RCM"
    events = [
        _make_event("2017-01-01", code, amount, user_id=user)
        for user, amount in pledge_by_user.items()
        for code in event_codes
    ]
    expected = [
        (3, 1, 50, 50, 50, 0.5),
        (5, 1, 20, 20, 20, 0.7),
        (8, 1, 20, 20, 20, 0.9),
        (10, 1, 10, 10, 10, 1.0),
    ]
    assert_same_rows(run(revenue.revenue_concentration, raw_pledges=events), expected)


def test_outlier_detection_requires_ten_entries_and_nonzero_deviation(run):
    # The first goal has median 5.5 and median absolute deviation 2.5, so its threshold is 12.97 from the median.
    values_by_goal = {
        "read": [-7.4, 2, 3, 4, 5, 6, 7, 8, 9, 18.5],
        "few": [*range(8), 900],
        "flat": [1] * 9 + [900],
    }
    entries = [
        {"goal_id": goal, "value": float(value)}
        for goal, values in values_by_goal.items()
        for value in values
    ]
    assert_same_rows(
        run(quality.report_value_outliers, main_datapoints=entries),
        [(*DEFAULT_GOAL_KEY, 10, 5.5, 2.5, 1, 13.0)],
    )


def test_delay_percentiles_use_nearest_rank(run):
    delays = [-2, *[-1] * 49, *[1] * 48, 2, 30]
    entries = [
        _make_entry(
            "2019-06-30T23:59:59", entry_date=str(date(2019, 6, 30) - timedelta(days=d))
        )
        for d in delays
    ]
    profile_df = run(engagement.entry_delay_profile, main_datapoints=entries)
    assert_same_rows(profile_df, [("main", date(2019, 6, 1), 100, 1, 2, -1, 2, 30)])


def test_only_strictly_newer_rows_change_a_plan(run):
    def make_goal_rows(updated_at, **plans):
        return [
            {
                "user_id": user,
                "premium_plan": plan,
                "updated_at": _format_utc_timestamp(updated_at),
            }
            for user, plan in plans.items()
        ]

    existing_rows = make_goal_rows(
        "2019-06-01", ann="beelite", bo="beeplus", cy="beelite", di="beelite"
    )
    incoming_rows = make_goal_rows(
        "2020-01-02", ann="BeeMium", bo="", di="beelite", ed="planbee"
    ) + make_goal_rows("2019-06-01", cy="beemium")
    expected = [
        ("beelite", "beemium", 1, 24),
        ("beeplus", "none", 1, -16),
        ("new", "planbee", 1, Decimal(16)),
    ]
    assert_same_rows(
        run(revenue.plan_changes, main_goals=existing_rows, next_goals=incoming_rows),
        expected,
    )


def test_goal_abandonment_is_attributed_to_derailments_in_prior_14_days(run):
    events = [
        _make_event("2019-01-01", "CRD", 5),
        _make_event("2019-02-13T23:59:59", "RCM", 10),
        _make_event("2019-02-14", "RCM", 30),
    ]
    goals = [
        {"end_state": "lost", "end_date": _format_utc_timestamp("2019-02-28T23:59:59")}
    ]
    events.append(events[1] | {"goal_id": "unlisted"})
    result_df = run(pledges.derailment_ladder, main_goals=goals, raw_pledges=events)
    assert_same_rows(result_df, [(1, 1, 5, 0, 5.0, 0.0), (2, 1, 10, 1, 10.0, 1.0)])


def test_cohort_revenue_averages_cumulative_charges_over_all_cohort_users(run):
    goals = [
        {"user_id": user, "created_at": _format_utc_timestamp("2019-10-05")}
        for user in ("ann", "bo")
    ]
    derailment_dates = "2019-10-31", "2019-12-31", "2020-01-01"
    events = [
        _make_event("2019-10-05", "CRD", 5),
        *(_make_event(day, "RCM", 10) for day in derailment_dates),
    ]
    result_df = run(
        revenue.cohort_revenue, main_goals=goals, raw_pledges=events
    ).orderBy("month")
    assert [row[2:] for row in result_df.collect()] == [
        (2, 1, 5, 2.5),
        (2, 0, 0, 2.5),
        (2, 1, 10, 7.5),
    ]


def test_restarts_are_grouped_by_previous_outcome(run):
    versions = [
        ("01", "lost", "03"),
        ("07", "lost", "12"),
        ("11", "won", "20"),
        ("20", "", None),
    ]
    goals = [
        {
            "created_at": _format_utc_timestamp(f"2019-01-{start}"),
            "end_state": state,
            "end_date": end and _format_utc_timestamp(f"2019-01-{end}"),
        }
        for start, state, end in versions
    ]
    expected = [
        ("none", 1, 0, 1, None, 0.0),
        ("lost", 2, 1, 1, 1.5, 0.5),
        ("won", 1, 0, 0, 0.0, None),
    ]
    assert_same_rows(run(outcomes.goal_restart_outcomes, main_goals=goals), expected)


def test_timeline_audit_allows_timestamps_up_to_one_day_before_goal_creation(run):
    entries = [
        _make_entry("2018-12-31", entry_date="2018-12-01"),
        _make_entry("2018-12-30T23:59:59"),
        {"created_at": None},
    ]
    expected = [
        ("stg_datapoints", "logged_at", 2, 1, 2),
        ("stg_datapoints", "entry_date", 1, 1, 31),
    ]
    assert_same_rows(run(audits.audit_timelines, main_datapoints=entries), expected)


def test_lookalike_audit_normalizes_only_case_and_surrounding_spaces(run):
    entries = [
        {"user_id": user} for user in ("ann", " ANN", " ANN", "a nn", "änn", None)
    ]
    result_df = run(
        audits.audit_lookalike_users, main_goals=[{}], main_datapoints=entries
    )
    assert_same_rows(result_df, [("ann", "ann", 1, 1, 2), ("ann", " ANN", 0, 2, 2)])
