"""Tests that estimates and samples stay within their documented error bounds."""

from collections import Counter, defaultdict
from pathlib import Path

import pytest

from tallyhouse.plans.builds import build_users
from tallyhouse.plans.cleaning import clean_datapoints, load_staging_tables
from tallyhouse.plans.repairs import dedupe_goals
from tallyhouse.reports import estimates, extracts
from tallyhouse.schema.lookups import GOAL_TYPES
from tests.exports import write_exports
from tests.support import assert_same_rows, get_expected_rows


def test_active_users_are_estimated_within_five_percent(spark, any_exports):
    entry_counts = Counter()
    active_users = defaultdict(set)
    for row in get_expected_rows(clean_datapoints, any_exports):
        if row.user_id is not None and row.logged_at is not None:
            for feed in (row.data_source, "all"):
                for period in (f"{row.logged_at:%Y-%m}", f"{row.logged_at:%Y}", "all"):
                    entry_counts[feed, period] += 1
                    active_users[feed, period].add(row.user_id)

    actual = {
        row[:2]: row
        for row in estimates.approx_active_users(spark, any_exports).collect()
    }
    assert {key: row.entries for key, row in actual.items()} == entry_counts
    for key, row in actual.items():
        assert row.approx_users == pytest.approx(len(active_users[key]), rel=0.05)


def test_merged_high_cardinality_sketches_are_within_five_percent(spark, tmp_path):
    days = [f"2019-01-{day:02}T00:00:00Z" for day in range(1, 4)]
    datapoints = [
        {"user_id": f"user{n % 40_000}", "logged_at": days[n % 3]}
        for n in range(90_000)
    ]
    actual = estimates.approx_active_users(
        spark, write_exports(tmp_path, main_datapoints=datapoints)
    ).collect()
    assert [row.approx_users for row in actual] == [pytest.approx(40_000, rel=0.05)] * 6


def test_quantiles_are_observed_values_within_rank_tolerance(spark, any_exports):
    goal_types, values_by_type = {}, defaultdict(list)
    for goal in get_expected_rows(dedupe_goals, any_exports):
        label = (goal.goal_type or "").lower()
        goal_types[goal.user_id, goal.goal_id, goal.created_at] = (
            label if label in GOAL_TYPES.labels else "unknown"
        )
    for row in get_expected_rows(clean_datapoints, any_exports):
        if (
            row[:3] in goal_types
            and row.value is not None
            and abs(row.value) < float("inf")
        ):
            values_by_type[goal_types[row[:3]]].append(row.value)

    actual = estimates.approx_value_quantiles(spark, any_exports).collect()
    assert sorted(row[:2] for row in actual) == [
        (label, p) for label in sorted(values_by_type) for p in estimates.PERCENTILES
    ]
    for label, percentile, count, estimate in actual:
        rank = count * percentile / 100
        tolerance = count * 0.005 + 1
        assert count == len(values_by_type[label]) and estimate in values_by_type[label]
        assert (
            sum(value < estimate for value in values_by_type[label]) <= rank + tolerance
        )
        assert (
            sum(value <= estimate for value in values_by_type[label])
            >= rank - tolerance
        )


def test_sample_contains_all_rows_for_ten_percent_of_users(spark, realistic, target):
    summary_rows = extracts.sample_users_extract(spark, realistic, target).collect()
    sampled_ids = {row.user_id for row in summary_rows}
    all_ids = {user.id for user in get_expected_rows(build_users, realistic)}
    assert sampled_ids <= all_ids and len(summary_rows) == pytest.approx(
        len(all_ids) / 10, abs=1.5 * len(all_ids) ** 0.5
    )

    full_tables = load_staging_tables(spark, realistic)
    sampled_tables = load_staging_tables(spark, target)
    for name, count_column in extracts.SAMPLE_COUNT_COLUMNS.items():
        expected = [
            row for row in full_tables[name].collect() if row.user_id in sampled_ids
        ]
        assert_same_rows(sampled_tables[name], expected)
        assert Counter(
            {row.user_id: row[count_column] for row in summary_rows}
        ) == Counter(row.user_id for row in expected)


def test_user_sampling_is_stable_when_rows_are_added(spark, tmp_path):
    def get_sampled_ids(goal_user_ids, datapoint_user_ids):
        goals, datapoints = (
            [{"user_id": str(user_id)} for user_id in user_ids]
            for user_ids in (goal_user_ids, datapoint_user_ids)
        )
        source = write_exports(
            tmp_path / str(len(goal_user_ids)),
            main_goals=goals,
            main_datapoints=datapoints,
        )
        return {
            int(row.user_id)
            for row in extracts.sample_users_extract(spark, source).collect()
        }

    assert (
        get_sampled_ids(range(200), range(400))
        == get_sampled_ids(range(399, -1, -1), []) & set(range(200))
        != set()
    )


def test_every_reporting_extract_file_has_header(spark, messy, target):
    header = ",".join(extracts.goal_reporting_extract(spark, messy, target).columns)
    files = list(Path(target).glob("extracts/goals/*.csv"))
    assert files and all(
        file.read_text(encoding="utf-8").startswith(header + "\n") for file in files
    )
