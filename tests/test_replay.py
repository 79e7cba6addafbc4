"""Tests that derailment replay matches a day-by-day reference implementation on synthetic goals."""

import random
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from tallyhouse.plans.ledger import pledge_ledger
from tallyhouse.reports.replay import (
    CUMULATIVE_GOAL_TYPES,
    UPPER_BOUND_GOAL_TYPES,
    replay_goal_derailments,
)
from tests.exports import DEFAULT_GOAL_KEY, epoch, write_exports
from tests.support import assert_same_rows, get_expected_rows

PATH_DAYS = 40
# Target path as (day, value, rate): starts at 100, rises by 2 per day for 20 days, then falls to 120.
PATH = [(0, "100", "-"), (20, "-", "2"), (PATH_DAYS, "120", "-")]


def _get_day_start(day: int) -> datetime:
    return DEFAULT_GOAL_KEY[2] + timedelta(days=day)


def _get_target_at_day_end(day: int) -> float:
    return 100.0 + 2 * (day + 1) if day < 20 else 140.0 - (day + 1 - 20)


@dataclass
class Goal:
    name: str
    goal_type: str
    respite_days: int
    entries: list[tuple[int, float]]
    recorded: set[int]

    def export_rows(self) -> dict[str, list[dict]]:
        entries = [
            {"entry_date": str(_get_day_start(day).date()), "value": value}
            for day, value in self.entries
        ]
        invalid_entries = [
            {"entry_date": "2019-01-05", "value": float("nan")},
            {"value": 1e6},
        ]
        derailments = [
            {"logged_at": epoch(_get_day_start(day)), "event": "RCM"}
            for day in self.recorded
        ]
        tables = {
            "main_goals": [
                {"goal_type": self.goal_type, "respite_days": self.respite_days}
            ],
            "main_datapoints": entries + invalid_entries,
            "raw_pledges": [
                {"logged_at": epoch(_get_day_start(0)), "new_amount": "5"},
                *derailments,
                *derailments,
            ],
            "raw_slope_history": [
                {"end_date": epoch(_get_day_start(d)), "value": v, "rate": r}
                for d, v, r in PATH
            ],
        }
        return {
            name: [row | {"goal_id": self.name} for row in rows]
            for name, rows in tables.items()
        }

    def walk(self) -> list[tuple]:
        is_cumulative = self.goal_type in CUMULATIVE_GOAL_TYPES
        sign = -1 if self.goal_type in UPPER_BOUND_GOAL_TYPES else 1
        actual = 100.0 if is_cumulative else None
        max_deficit = 0.0
        shortfall_by_day = {}
        replayed_days = set()
        for day in range(PATH_DAYS):
            if values := [
                value for entry_day, value in self.entries if entry_day == day
            ]:
                actual = (
                    actual + sum(values)
                    if is_cumulative
                    else max(values, key=lambda value: sign * value)
                )
            if actual is None:
                continue
            replayed_days.add(day)
            deficit = sign * (_get_target_at_day_end(day) - actual)
            if deficit > max_deficit and (
                not shortfall_by_day or day - max(shortfall_by_day) > self.respite_days
            ):
                shortfall_by_day[day] = deficit - max_deficit
            max_deficit = max(max_deficit, deficit)

        rows = []
        for day in shortfall_by_day.keys() | self.recorded:
            match_window = set(range(day - 2, day + 3))
            recorded_count = int(day in self.recorded)
            if match_window & shortfall_by_day.keys():
                finding = "confirmed" if match_window & self.recorded else "unrecorded"
            else:
                finding = "unexplained" if day in replayed_days else "not_replayed"
            key = (
                DEFAULT_GOAL_KEY[0],
                self.name,
                DEFAULT_GOAL_KEY[2],
                _get_day_start(day).date(),
            )
            rows.append(
                (
                    *key,
                    day in shortfall_by_day,
                    shortfall_by_day.get(day),
                    recorded_count,
                    5 * recorded_count,
                    finding,
                )
            )
        return rows


def _generate_random_goal(seed: int) -> Goal:
    rng = random.Random(seed)
    goal_type = ["hustler", "drinker", "gainer", "fatloser"][seed % 4]
    low, high = (0, 6) if goal_type in CUMULATIVE_GOAL_TYPES else (100, 140)
    entries = [
        (rng.randrange(PATH_DAYS), float(rng.randint(low, high))) for _ in range(20)
    ]
    recorded_days = set(rng.sample(range(1, PATH_DAYS + 10), 3))
    return Goal(str(seed), goal_type, rng.choice([0, 3, 7]), entries, recorded_days)


def test_replay_matches_reference_implementation(spark, tmp_path, either_scale):
    goals = [_generate_random_goal(seed) for seed in range(24)]
    goal_exports = [goal.export_rows() for goal in goals]
    tables = {
        name: [row for export in goal_exports for row in export[name]]
        for name in goal_exports[0]
    }
    # Duplicate the first goal's slope history to make it a hot key.
    tables["raw_slope_history"] += goal_exports[0]["raw_slope_history"] * 12
    expected = [row for goal in goals for row in goal.walk()]

    assert {row[-1] for row in expected} == {
        "confirmed",
        "unrecorded",
        "unexplained",
        "not_replayed",
    }
    assert_same_rows(
        replay_goal_derailments(spark, write_exports(tmp_path, **tables)), expected
    )


def test_replay_reconciles_with_ledger_and_has_one_row_per_goal_and_day(
    spark, any_exports
):
    replay_rows = replay_goal_derailments(spark, any_exports).collect()
    charges = [
        row.charge
        for row in get_expected_rows(pledge_ledger, any_exports)
        if row.event == "RCM"
    ]
    assert len(replay_rows) == len({row[:4] for row in replay_rows})
    assert sum(row.recorded_derailments for row in replay_rows) == len(charges)
    assert sum(row.charged for row in replay_rows) == sum(charges)


def test_replay_carries_surplus_across_years_and_stops_at_end_of_data(spark, tmp_path):
    goal_key = {"created_at": "2018-12-01T00:00:00+00:00"}
    slope_history = [
        {"end_date": epoch("2018-12-01"), "value": "0"},
        {"end_date": epoch("2100-01-01"), "rate": "1"},
    ]
    recorded_days = "2018-11-30", "2018-12-24", "2020-01-06"
    tables = {
        "main_goals": [{"goal_type": "hustler", "respite_days": 7}],
        # The first entry covers 400 days, so the first shortfall occurs at the end of 5 January 2020.
        "main_datapoints": [
            {"entry_date": "2018-12-01", "value": 400.0},
            {"logged_at": "2020-01-15T00:00:00Z"},
        ],
        "raw_pledges": [
            {"logged_at": epoch(day), "event": "RCM"} for day in recorded_days
        ],
        "raw_slope_history": slope_history,
    }
    source = write_exports(
        tmp_path,
        **{name: [row | goal_key for row in rows] for name, rows in tables.items()},
    )
    expected = [
        (date(2018, 11, 30), "not_replayed"),
        (date(2018, 12, 24), "unexplained"),
        (date(2020, 1, 5), "confirmed"),
        (date(2020, 1, 6), "confirmed"),
        (date(2020, 1, 13), "unrecorded"),
    ]
    assert_same_rows(
        replay_goal_derailments(spark, source).select("day", "finding"), expected
    )


def test_replay_falls_back_to_slope_when_target_path_is_missing_or_ends_early(
    spark, tmp_path
):
    goal_types = {"adding": "hustler", "level": "gainer", "short path": "hustler"}
    goals = [
        {"goal_id": name, "goal_type": goal_type, "slope": 2.0, "respite_days": 30}
        for name, goal_type in goal_types.items()
    ]
    datapoints = [
        ("adding", 1, 5.0),
        ("level", 3, 100.0),
        ("level", 4, 105.0),
        ("short path", 1, 17.0),
    ]
    entries = [
        {"goal_id": name, "entry_date": f"2019-01-0{day}", "value": value}
        for name, day, value in datapoints
    ]
    slope_history = [
        {
            "goal_id": "short path",
            "end_date": epoch(f"2019-01-0{day}"),
            "value": f"{day}0",
        }
        for day in (3, 4)
    ]
    source = write_exports(
        tmp_path,
        main_goals=goals,
        main_datapoints=entries,
        raw_slope_history=slope_history,
    )
    replay_df = replay_goal_derailments(spark, source, last_day=date(2019, 1, 20))
    shortfalls_df = replay_df.selectExpr("goal_id", "day(day)", "shortfall")
    assert_same_rows(
        shortfalls_df, [("adding", 3, 1.0), ("level", 6, 1.0), ("short path", 5, 1.0)]
    )
