"""Tests for the physical plan properties that jobs need to scale: shuffles, pushdown and join strategies."""

import re

import pytest

from tallyhouse.plans.cleaning import load_staging_tables
from tallyhouse.plans.ledger import pledge_ledger
from tallyhouse.plans.repairs import dedupe_goals
from tallyhouse.plans.validation import check_goal_references
from tallyhouse.reports.engagement import goal_logging_streaks, user_engagement_summary
from tallyhouse.reports.paths import goal_target_path
from tallyhouse.reports.pledges import (
    entries_around_derailments,
    entries_by_pledge_level,
)
from tallyhouse.reports.retention import monthly_user_flows
from tallyhouse.schema.exports import FEEDS
from tests.support import get_physical_plan


def test_cleaning_uses_no_shuffles_or_python_udfs(spark, realistic):
    for staging_df in load_staging_tables(spark, realistic).load():
        assert not re.search("Exchange|Python", get_physical_plan(staging_df))


def test_report_prunes_columns_pushes_down_filters_and_parses_once(spark, realistic):
    plan = get_physical_plan(monthly_user_flows(spark, realistic))
    assert plan.count("ReadSchema: struct<user_id:string,logged_at:string>") == len(
        FEEDS
    )
    assert plan.count("PushedFilters: [IsNotNull(user_id)]") == len(FEEDS)
    assert plan.count("RLIKE") == len(FEEDS)


@pytest.mark.parametrize("job", [dedupe_goals, pledge_ledger, goal_target_path])
def test_deduplication_and_ordering_share_one_shuffle(spark, realistic, job):
    assert get_physical_plan(job(spark, realistic)).count("Exchange") == 1


@pytest.mark.parametrize(
    "job",
    [
        check_goal_references,
        user_engagement_summary,
        goal_logging_streaks,
        entries_by_pledge_level,
    ],
)
def test_large_tables_avoid_broadcast_cartesian_and_single_partition_plans(
    spark, messy, at_scale, job
):
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition", get_physical_plan(job(spark, messy))
    )


def test_date_range_join_is_planned_as_equi_join(spark, realistic):
    assert not re.search(
        "NestedLoop|Cartesian",
        get_physical_plan(entries_around_derailments(spark, realistic)),
    )
