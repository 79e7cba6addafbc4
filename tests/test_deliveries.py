"""Tests that delivery merges are idempotent and preserve existing rows."""

from collections import Counter

import pytest

from tallyhouse.plans import deliveries, inspection
from tallyhouse.plans.cleaning import clean_datapoints
from tallyhouse.plans.quality import audit_delivery_drift
from tallyhouse.plans.warehouse import build_warehouse
from tallyhouse.reports.engagement import user_engagement_summary
from tallyhouse.reports.revenue import plan_changes
from tallyhouse.sources.versioned import VersionedTable
from tests.exports import write_exports
from tests.support import (
    assert_same_rows,
    get_expected_rows,
    get_file_mtimes,
    periods_read,
)


@pytest.mark.parametrize("job", [deliveries.upsert_goals, deliveries.upsert_users])
def test_upsert_is_idempotent(spark, messy, target, job):
    job(spark, messy, target)
    assert_same_rows(
        job(spark, messy, target),
        [(*row[:-1], "kept") for row in get_expected_rows(job, messy)],
    )


def test_goals_with_invalid_keys_are_quarantined_once(spark, tmp_path, target):
    source = write_exports(
        tmp_path, next_goals=[{}, {"created_at": "never"}, {"created_at": "never"}]
    )
    deliveries.upsert_goals(spark, source, target)
    deliveries.upsert_goals(spark, source, target)
    quarantined_df = VersionedTable(
        spark, f"{target}/quarantine/delivered_goals"
    ).read()
    assert_same_rows(quarantined_df.select("created_at"), [("never",), ("never",)])


def test_stale_delivery_does_not_revert_plan_change(spark, tmp_path, target):
    def make_goals(plan, month):
        return [{"premium_plan": plan, "updated_at": f"2019-{month}-01T00:00:00+00:00"}]

    source = write_exports(
        tmp_path / "first",
        main_goals=make_goals("beelite", "01"),
        next_goals=make_goals("", "09"),
    )
    stale_delivery = write_exports(
        tmp_path / "outdated", next_goals=make_goals("beemium", "05")
    )
    assert_same_rows(
        deliveries.upsert_users(spark, source, target),
        [("ann", False, None, "updated")],
    )
    assert_same_rows(
        deliveries.upsert_users(spark, source, target, stale_delivery),
        [("ann", False, None, "kept")],
    )


def test_extend_integrations_is_idempotent(spark, realistic, target):
    first_run_rows = deliveries.extend_integrations(spark, realistic, target).collect()
    second_run_df = deliveries.extend_integrations(spark, realistic, target)
    assert any(row.is_new for row in first_run_rows)
    assert_same_rows(
        second_run_df,
        [(row.id, row.name, False, row.delivered_rows) for row in first_run_rows],
    )


def test_repeated_append_does_not_duplicate_rows_or_ids(spark, messy, target):
    appended_count = deliveries.append_datapoints(spark, messy, target).count()
    mtimes_before = get_file_mtimes(target)
    assert (
        appended_count > 0
        and deliveries.append_datapoints(spark, messy, target).isEmpty()
    )
    assert mtimes_before.items() <= get_file_mtimes(target).items()
    ids = sorted(
        row.id
        for row in VersionedTable(spark, f"{target}/current/datapoints")
        .read()
        .collect()
    )
    assert ids == list(
        range(1, len(get_expected_rows(clean_datapoints, messy)) + appended_count + 1)
    )


def test_append_scans_only_affected_month_partitions(spark, tmp_path, target):
    existing_rows = [
        {},
        *(
            {"logged_at": f"{month}-02T00:00:00Z"}
            for month in ("2019-01", "2019-12", "2020-01")
        ),
    ]
    incoming_rows = [
        existing_rows[0],
        existing_rows[3],
        existing_rows[3] | {"value": 1.0},
    ]
    with periods_read() as periods:
        source = write_exports(
            tmp_path, main_datapoints=existing_rows, next_datapoints=incoming_rows
        )
        assert_same_rows(
            deliveries.append_datapoints(spark, source, target).select("id", "value"),
            [(5, 1.0)],
        )
    assert periods == {"2020-01-01", "none"}


def test_merged_deliveries_propagate_to_reports_model_and_checks(
    spark, tmp_path, target
):
    def write_goal_exports(directory, prefix, *goals):
        datapoints = [
            {"user_id": goal["user_id"], "logged_at": goal["updated_at"][:19] + "Z"}
            for goal in goals
        ]
        return write_exports(
            tmp_path / directory,
            **{f"{prefix}_goals": goals, f"{prefix}_datapoints": datapoints},
        )

    def make_goal(user_id, plan, integration, month):
        updated_at = f"2019-{month}-01T00:00:00+00:00"
        return {
            "user_id": user_id,
            "premium_plan": plan,
            "autodata_source": integration,
            "updated_at": updated_at,
        }

    def get_summary():
        return user_engagement_summary(spark, target).select(
            "user_id", "premium_plan_id", "goals", "entries"
        )

    build_warehouse(
        spark,
        write_goal_exports("first", "main", make_goal("ann", "beelite", "watch", "01")),
        target,
    )
    february_delivery = write_goal_exports(
        "february",
        "next",
        make_goal("ann", "beemium", "watch", "02"),
        make_goal("bo", "", "Scale", "02"),
    )
    deliveries.merge_delivery(spark, target, target, february_delivery)
    assert_same_rows(get_summary(), [("ann", 5, 1, 2), ("bo", None, 1, 1)])
    assert plan_changes(spark, target, february_delivery).isEmpty()
    assert deliveries.merge_delivery(spark, target, target, february_delivery).isEmpty()

    deliveries.merge_delivery(
        spark,
        target,
        target,
        write_goal_exports("march", "next", make_goal("ann", "", "app", "03")),
    )
    assert_same_rows(get_summary(), [("ann", None, 1, 3), ("bo", None, 1, 1)])
    sql = """SELECT user_id, i.id, i.name, count(*) FROM datapoints JOIN goals USING (user_id, goal_id, created_at)
             JOIN autodata_integrations AS i ON i.id = autodata_id GROUP BY ALL"""
    assert_same_rows(
        inspection.query_warehouse(spark, target, sql),
        [("ann", 3, "app", 3), ("bo", 2, "scale", 1)],
    )
    assert (
        inspection.audit_normalization_loss(spark, target)
        .filter("lost_values > 0")
        .isEmpty()
    )

    orphan_delivery = write_exports(
        tmp_path / "april", next_datapoints=[{"goal_id": "unlisted"}]
    )
    deliveries.append_datapoints(spark, target, target, orphan_delivery)
    violations_df = (
        inspection.check_model_keys(spark, target)
        .filter("violating_rows > 0")
        .drop("key_columns")
    )
    assert_same_rows(violations_df, [("datapoints", "goals", 1)])


def test_reload_feed_leaves_other_feeds_unchanged(spark, tmp_path, target):
    source = write_exports(
        tmp_path / "old", main_datapoints=[{}] * 2, fitbit_datapoints=[{}] * 3
    )
    reload_source = write_exports(tmp_path / "fresh", fitbit_datapoints=[{}] * 5)
    first_run_df = deliveries.reload_feed(spark, source, target, reload_source)
    assert_same_rows(first_run_df, [("main", None, 2, 2), ("fitbit", None, 3, 5)])

    main_mtimes = get_file_mtimes(f"{target}/current/stg_datapoints/main")
    second_run_df = deliveries.reload_feed(spark, source, target, reload_source)
    assert_same_rows(second_run_df, [("main", None, 2, 2), ("fitbit", None, 5, 5)])
    assert (
        main_mtimes
        and get_file_mtimes(f"{target}/current/stg_datapoints/main") == main_mtimes
    )


def test_detects_date_format_drift(spark, tmp_path):
    existing_rows = [{"entry_date": "2019-03-10"}] * 50
    incoming_rows = [{"entry_date": "10.03.2019"}] * 20
    drift_df = audit_delivery_drift(
        spark,
        write_exports(
            tmp_path, main_datapoints=existing_rows, next_datapoints=incoming_rows
        ),
    )
    assert Counter(
        row.column_name for row in drift_df.filter("z_score > 3").collect()
    ) == {"entry_date": 1}
