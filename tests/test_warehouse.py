"""Tests for warehouse build output, validation and idempotency."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, when

from tallyhouse.errors import IntegrityError, TableExistsError
from tallyhouse.plans import (
    audits,
    builds,
    cleaning,
    inspection,
    publishing,
    quality,
    repairs,
    warehouse,
)
from tallyhouse.reports.engagement import dormant_goals, user_engagement_summary
from tallyhouse.reports.outcomes import goal_survival_curve
from tallyhouse.reports.pledges import entries_around_derailments
from tallyhouse.schema.keys import ALL_KEYS, FOREIGN_KEYS, MODEL_TABLES
from tallyhouse.session import changed_settings
from tallyhouse.sources import scratch
from tallyhouse.sources.files import exists
from tallyhouse.sources.tables import TableStore, LazyTables
from tallyhouse.sources.versioned import VersionedTable
from tests.exports import (
    DEFAULT_CREATED_AT,
    DEFAULT_GOAL_KEY,
    write_export,
    write_exports,
)
from tests.support import (
    assert_same_rows,
    get_expected_rows,
    get_file_mtimes,
    get_physical_plan,
)

VALID_GOAL = {"target_date": DEFAULT_CREATED_AT, "updated_at": DEFAULT_CREATED_AT}


@pytest.fixture(scope="module")
def built(spark, messy, tmp_path_factory) -> TableStore:
    """Build the staging tables, then the rest of the warehouse in a separate run."""
    location = str(tmp_path_factory.mktemp("warehouse"))
    warehouse.build_staging(spark, messy, location)
    warehouse.build_warehouse(spark, messy, location)
    return TableStore(spark, location)


@pytest.mark.parametrize(
    ("name", "job"),
    [
        ("staging/stg_goals", cleaning.clean_goals),
        ("staging/stg_datapoints", cleaning.clean_datapoints),
        ("staging/stg_strava_autodata", cleaning.clean_strava),
        ("audits/duplicate_pledges", audits.audit_pledge_duplicates),
        ("audits/plan_conflicts", audits.audit_plan_conflicts),
        ("model/users", builds.build_users),
        ("model/goals", builds.build_goals),
        ("model/pledges", builds.build_pledges),
        ("model/strava_autodata", builds.build_strava),
        ("checks/model", inspection.check_model_keys),
    ],
)
def test_stored_tables_match_standalone_job_output(built, messy, name, job):
    assert_same_rows(built.read(name), get_expected_rows(job, messy))


def test_model_has_17_tables_and_38_keys(built):
    assert sum(built.has(f"model/{name}") for name in set(MODEL_TABLES)) == 17
    assert built.read("checks/model").count() == len(set(ALL_KEYS)) == 38


@pytest.mark.parametrize(
    "job", [user_engagement_summary, dormant_goals, inspection.audit_normalization_loss]
)
def test_jobs_return_same_rows_from_warehouse_and_exports(spark, built, messy, job):
    assert_same_rows(job(spark, built.location), get_expected_rows(job, messy))


@pytest.mark.parametrize("job", [dormant_goals, entries_around_derailments])
def test_time_filters_are_pushed_down_to_datapoints_scan(spark, built, job):
    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        (scan,) = [
            line
            for line in get_physical_plan(job(spark, built.location)).splitlines()
            if "stg_datapoints" in line
        ]
    assert re.search(r"PushedFilters: [^\]]*LessThan\(logged_at,2020-01", scan)
    assert re.search(r"PartitionFilters: [^\]]*filed_under", scan)


def test_date_range_prunes_monthly_datapoint_partitions(spark, built):
    def get_loaded_months(**date_filters):
        entries_df = cleaning.load_staging_tables(
            spark, built.location, **date_filters
        )["stg_datapoints"]
        return {
            row.logged_at and row.logged_at.strftime("%Y-%m")
            for row in entries_df.collect()
        }

    assert (
        get_loaded_months(logged=(date(2019, 2, 28), date(2019, 3, 1)))
        == {"2019-02", "2019-03"}
        < get_loaded_months()
    )


def test_report_prunes_unused_goal_columns(spark, built):
    (columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_physical_plan(goal_survival_curve(spark, built.location)),
    )
    assert re.findall(r"(\w+)#", columns) == [
        "created_at",
        "completion_status",
        "end_date",
        "goal_type",
    ]


@pytest.mark.parametrize(
    "moved", inspection.MOVED_COLUMNS, ids=lambda moved: f"{moved.table}.{moved.column}"
)
def test_null_foreign_key_or_empty_lookup_is_reported_as_lost_values(
    spark, built, moved
):
    def count_lost(**table_overrides):
        model = LazyTables(
            spark,
            MODEL_TABLES,
            lambda name: table_overrides.get(name) or built.read(f"model/{name}"),
        )
        return inspection.count_lost_values(staging, model, [moved]).first().lost_values

    staging, (child, parent) = (
        cleaning.load_staging_tables(spark, built.location),
        (moved.table, *moved.via)[-2:],
    )
    (fk_column,) = next(
        key.columns
        for key in FOREIGN_KEYS
        if (key.table, key.parent) == (child, parent)
    )
    null_fk_df = built.read(f"model/{child}").withColumn(
        fk_column, when(lit(False), col(fk_column))
    )
    assert count_lost() < min(
        count_lost(**{child: null_fk_df}),
        count_lost(**{parent: built.read(f"model/{parent}").limit(0)}),
    )


@pytest.mark.parametrize(
    "job",
    [
        warehouse.build_warehouse,
        builds.build_datapoints,
        publishing.publish_valid_warehouse,
    ],
)
def test_intermediate_tables_are_deleted_after_commit(
    spark, messy, target, monkeypatch, job
):
    created_paths = []
    original_scratch_path = scratch.scratch_path
    monkeypatch.setattr(
        scratch,
        "scratch_path",
        lambda session: created_paths.append(path := original_scratch_path(session))
        or path,
    )
    assert not job(spark, messy, target).isEmpty()
    assert created_paths and not any(exists(spark, path) for path in created_paths)


@pytest.mark.parametrize("job", [warehouse.build_staging, warehouse.build_warehouse])
def test_build_is_idempotent(spark, built, messy, job):
    mtimes_before = get_file_mtimes(built.location)
    assert_same_rows(job(spark, messy, built.location), get_expected_rows(job, messy))
    assert get_file_mtimes(built.location) == mtimes_before


def test_existing_build_rejects_different_exports(spark, built, empty):
    with pytest.raises(TableExistsError, match="other exports"):
        warehouse.build_warehouse(spark, empty, built.location)


def test_resume_rejects_modified_exports(spark, tmp_path, target):
    warehouse.WarehouseBuild(TableStore(spark, target), write_exports(tmp_path))
    write_exports(tmp_path, main_goals=[VALID_GOAL])
    with pytest.raises(TableExistsError, match="other exports"):
        warehouse.resume_warehouse(spark, target)


def test_resume_rejects_export_replaced_with_same_size_file(spark, tmp_path, target):
    warehouse.WarehouseBuild(
        TableStore(spark, target),
        write_exports(tmp_path, main_goals=[{"user_id": "ann"}]),
    )
    original_size = (tmp_path / "main_goals.parquet").stat().st_size
    write_export(tmp_path / "main_goals.parquet", "main_goals", [{"user_id": "amy"}])
    assert (tmp_path / "main_goals.parquet").stat().st_size == original_size
    with pytest.raises(TableExistsError, match="other exports"):
        warehouse.resume_warehouse(spark, target)


def test_only_strict_build_rejects_integration_name_over_50_characters(spark, tmp_path):
    def write_source(name_length):
        return write_exports(
            tmp_path / str(name_length),
            main_goals=[VALID_GOAL | {"autodata_source": "x" * name_length}],
        )

    at_limit_source = write_source(50)
    over_limit_source = write_source(51)
    assert (
        builds.build_integrations(spark, at_limit_source, strict=True).first().name
        == "x" * 50
    )
    assert builds.build_integrations(spark, over_limit_source).first().name == "x" * 51
    with pytest.raises(
        SparkRuntimeException, match="autodata_source is longer than 50"
    ):
        warehouse.build_warehouse(spark, over_limit_source, strict=True)


def test_lookup_label_length_is_checked_after_normalization(spark, tmp_path):
    names = ["x" * 51, "X" * 51, "é" * 50, "İ" * 26, None]
    goals = [VALID_GOAL | {"autodata_source": name} for name in names]
    source = write_exports(
        tmp_path / "all",
        main_goals=goals,
        strava_autodata=[{"activitytypes": "aB" * 17}, {}],
    )
    assert quality.check_staging_widths(spark, source).isEmpty()
    assert_same_rows(
        inspection.check_model_widths(spark, source),
        [
            ("autodata_integrations", 1, "x" * 51, 51, 2),
            ("autodata_integrations", 2, "İ".lower() * 26, 52, 1),
            ("activities", 1, "a_b" * 17, 51, 1),
        ],
    )
    with pytest.raises(SparkRuntimeException, match="activity_type is longer than 50"):
        builds.build_activities(spark, source, strict=True)
    with pytest.raises(
        SparkRuntimeException, match="autodata_source is longer than 50"
    ):
        builds.build_integrations(
            spark, write_exports(tmp_path / "dotted", main_goals=goals[2:]), strict=True
        )


def test_build_rejects_tables_written_by_another_job(spark, empty, messy, target):
    cleaning.clean_fitbit(spark, empty, target)
    with pytest.raises(TableExistsError, match="another job wrote"):
        warehouse.build_warehouse(spark, messy, target)


def test_resume_builds_only_missing_tables(spark, messy, built, target):
    warehouse.WarehouseBuild(TableStore(spark, target), messy).model.load("users")
    mtimes_before = get_file_mtimes(target)
    summary_df = warehouse.resume_warehouse(spark, target)
    assert {row.table_name for row in summary_df.filter("reused").collect()} == {
        "stg_goals",
        "users",
    }
    assert mtimes_before.items() < get_file_mtimes(target).items()
    assert_same_rows(
        TableStore(spark, target).read("model/datapoints"),
        built.read("model/datapoints"),
    )


def test_model_can_be_queried_in_sql(spark, built):
    sql = "SELECT count(*) FROM goals JOIN completion_status AS s ON status_id = s.id WHERE s.type = 'won'"
    won_count = built.read("staging/stg_goals").filter("completion_status = 1").count()
    assert (
        inspection.query_warehouse(spark, built.location, sql).first()[0]
        == won_count
        > 0
    )


def test_clone_preserves_source_tables_and_rejects_existing_target(
    spark, built, target
):
    mtimes_before = get_file_mtimes(built.location)
    warehouse.clone_staging_tables(spark, built.location, target)
    with pytest.raises(TableExistsError):
        warehouse.clone_staging_tables(spark, built.location, target)
    assert get_file_mtimes(built.location) == mtimes_before


def test_strict_build_accepts_valid_exports(spark, tmp_path, target):
    source = write_exports(
        tmp_path,
        main_goals=[VALID_GOAL],
        raw_pledges=[{"logged_at": "-", "new_amount": "-"}],
    )
    assert (
        warehouse.build_staging(spark, source, target, strict=True)
        .filter("row_count = 1")
        .count()
        == 2
    )
    assert warehouse.build_warehouse(spark, source, target, strict=True).count() == 17


@pytest.mark.parametrize(
    ("pledge", "error", "message"),
    [
        (
            {"new_amount": "five"},
            SparkRuntimeException,
            "unreadable value in new_amount: five",
        ),
        ({"event": "x" * 51}, SparkRuntimeException, "text in event is longer than 50"),
        ({"goal_id": "unlisted"}, IntegrityError, "-> goals by 1 rows"),
    ],
)
def test_strict_build_fails_on_each_data_quality_violation(
    spark, tmp_path, pledge, error, message
):
    source = write_exports(tmp_path, main_goals=[VALID_GOAL], raw_pledges=[pledge])
    with pytest.raises(error, match=message):
        warehouse.build_warehouse(spark, source, strict=True)


def test_published_model_has_no_key_violations(spark, messy, target):
    publishing.publish_valid_warehouse(spark, messy, target)
    published_store = TableStore(spark, f"{target}/published")
    assert (
        inspection.check_model_keys(spark, published_store.location)
        .filter("violating_rows > 0")
        .isEmpty()
    )
    deduplicated_rows = [
        row[:-1] for row in get_expected_rows(repairs.dedupe_goals, messy)
    ]
    quarantined_rows = published_store.read("quarantine/goals").drop("reason").collect()
    assert_same_rows(
        deduplicated_rows + quarantined_rows,
        get_expected_rows(cleaning.clean_goals, messy),
    )


def test_model_that_fails_validation_is_not_published(
    spark, tmp_path, target, monkeypatch
):
    monkeypatch.setattr(publishing, "unique_goals", lambda goals_df: goals_df)
    with pytest.raises(IntegrityError):
        publishing.publish_valid_warehouse(
            spark, write_exports(tmp_path, main_goals=[{}, {}]), target
        )
    assert not (Path(target) / "published").exists()


def test_unparseable_rows_are_quarantined_with_raw_values(spark, tmp_path, target):
    # The malformed values are synthetic test data.
    source = write_exports(
        tmp_path,
        raw_pledges=[{"logged_at": "soon", "new_amount": "$5"}, {"logged_at": "-"}],
    )
    quality.report_unreadable_values(spark, source, target)
    (row,) = (
        TableStore(spark, target).read("quarantine/unreadable/stg_pledges").collect()
    )
    assert (row.created_at, row.logged_at) == (DEFAULT_CREATED_AT, "soon")
    assert row.unreadable == {"logged_at": "soon", "new_amount": "$5"}


def test_deduplicated_user_rows_match_users_table(spark, messy, target):
    assert not repairs.delete_surplus_user_rows(spark, messy, target).isEmpty()
    assert repairs.delete_surplus_user_rows(spark, messy, target).isEmpty()
    remaining_df = VersionedTable(spark, f"{target}/current/user_rows").read()
    assert_same_rows(remaining_df, get_expected_rows(builds.build_users, messy))


def test_reattach_updates_only_orphans_within_one_day_of_goal_creation(
    spark, tmp_path, target
):
    timestamps = [
        DEFAULT_CREATED_AT,
        "2019-01-02T00:00:00+00:00",
        "2019-01-02T00:00:01+00:00",
        None,
    ]
    entries = [
        {"created_at": timestamp, "value": float(index)}
        for index, timestamp in enumerate(timestamps)
    ]
    repairs.reattach_orphan_datapoints(
        spark, write_exports(tmp_path, main_goals=[{}], main_datapoints=entries), target
    )
    repaired_rows = (
        TableStore(spark, target)
        .read("repaired/reattached_datapoints")
        .orderBy("value")
        .collect()
    )
    assert [str(row.created_at) for row in repaired_rows] == [
        str(DEFAULT_GOAL_KEY[2]),
        str(DEFAULT_GOAL_KEY[2]),
        "2019-01-02 00:00:01",
        "None",
    ]
