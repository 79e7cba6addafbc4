"""Tests that erasure removes all data for inactive users and leaves other data unchanged."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.errors import TableExistsError
from tallyhouse.plans.deliveries import append_datapoints
from tallyhouse.plans.erasure import erase_inactive_users
from tallyhouse.plans.summaries import refresh_goal_summaries
from tallyhouse.plans.warehouse import build_warehouse
from tallyhouse.sources.tables import TableStore
from tests.exports import epoch, write_exports
from tests.support import assert_same_rows, get_file_mtimes

CUTOFF = "2019-07-01T00:00:00"
JUST_BEFORE = "2019-06-30T23:59:59"
ERASED_USER_IDS = {"idle", "Logger", "unlisted"}


def read_all_parquet_rows(directory: Path | str) -> list[dict]:
    """Read all rows from every Parquet file under a directory, including hidden and superseded files."""
    return [
        row
        for file in Path(directory).rglob("*.parquet")
        for row in pq.ParquetFile(file).read().to_pylist()
    ]


def get_stored_user_ids(directory: Path | str) -> set:
    return {
        row.get("user_id", row.get("id")) for row in read_all_parquet_rows(directory)
    }


@pytest.fixture(scope="module")
def exports(tmp_path_factory) -> str:
    inactive_datapoint = {
        "user_id": "idle",
        "logged_at": f"{JUST_BEFORE}Z",
        "entry_date": "2019-12-01",
    }
    return write_exports(
        tmp_path_factory.mktemp("exports"),
        main_goals=[
            {"user_id": "creator", "created_at": f"{CUTOFF}+00:00"},
            {"user_id": "editor", "updated_at": f"{CUTOFF}+00:00"},
            {
                "user_id": "idle",
                "premium_plan": "beelite",
                "updated_at": f"{CUTOFF}+00:01",
            },
            {"user_id": "idle", "premium_plan": "beemium", "autodata_source": "watch"},
            *(
                {"user_id": user_id}
                for user_id in ("logger", "Logger", "returner", None)
            ),
        ],
        main_datapoints=[
            inactive_datapoint,
            inactive_datapoint,
            {"user_id": "logger", "logged_at": f"{CUTOFF}Z"},
            {"user_id": None},
        ],
        raw_pledges=[
            {"user_id": "payer", "logged_at": epoch(CUTOFF)},
            {"user_id": "idle", "logged_at": "1"},
        ],
        raw_slope_history=[{"user_id": "unlisted", "end_date": epoch(CUTOFF)}],
        next_datapoints=[{"user_id": "returner", "logged_at": "2020-01-02T00:00:00Z"}],
    )


@pytest.fixture(scope="module")
def warehouse(spark, exports, tmp_path_factory) -> str:
    """Build a warehouse, apply one delivery and return the warehouse path."""
    warehouse_path = str(tmp_path_factory.mktemp("warehouse"))
    build_warehouse(spark, exports, warehouse_path)
    refresh_goal_summaries(spark, warehouse_path, warehouse_path, exports)
    return warehouse_path


def test_erases_only_inactive_users_from_all_files(spark, warehouse, target):
    mtimes_before = get_file_mtimes(warehouse)
    counts = {
        name: tuple(metrics)
        for name, *metrics in erase_inactive_users(spark, warehouse, target).collect()
    }
    assert counts["users"] == (2, 2, 4) and counts["stg_goals"] == counts["goals"] == (
        3,
        2,
        5,
    )
    assert counts["datapoints"] == (2, 1, 2) and counts["slope_history"] == (1, 1, 0)

    for directory in ("audits", "reporting", "current/goal_summaries"):
        assert "idle" in get_stored_user_ids(f"{warehouse}/{directory}")
    assert {
        user_id
        for user_id in get_stored_user_ids(warehouse) - get_stored_user_ids(target)
        if isinstance(user_id, str)
    } == ERASED_USER_IDS
    for name in ("datapoints", "pledges", "autodata_integrations"):
        retained_rows = [
            row
            for row in read_all_parquet_rows(f"{warehouse}/model/{name}")
            if row.get("user_id") not in ERASED_USER_IDS
        ]
        assert_same_rows(
            map(dict.values, read_all_parquet_rows(f"{target}/model/{name}")),
            map(dict.values, retained_rows),
        )
    assert get_file_mtimes(warehouse) == mtimes_before
    assert erase_inactive_users(spark, target).filter("erased_rows > 0").isEmpty()


def test_interrupted_erasure_resumes_and_target_accepts_deliveries(
    spark, warehouse, tmp_path, target
):
    def fail_on_goals_write(store, name, *args, original_write=TableStore.write):
        if name == "model/goals":
            raise InterruptedError
        return original_write(store, name, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableStore, "write", fail_on_goals_write)
        erase_inactive_users(spark, warehouse, target)
    mtimes_before_resume = get_file_mtimes(target)
    assert not TableStore(spark, target).has("checks/model")
    with pytest.raises(TableExistsError, match="another cutoff"):
        erase_inactive_users(spark, warehouse, target, date(2019, 1, 1))

    resumed_df = erase_inactive_users(spark, warehouse, target).filter(
        "table_name IN ('goals', 'users')"
    )
    assert_same_rows(resumed_df, [("goals", 3, 2, 5), ("users", 2, 2, 4)])
    assert mtimes_before_resume.items() < get_file_mtimes(target).items()

    # The two datapoints retained from the initial build have IDs 3 and 4, and the delivered one has ID 5.
    next_delivery = write_exports(tmp_path, next_datapoints=[{"user_id": "logger"}])
    assert_same_rows(
        append_datapoints(spark, target, target, next_delivery).select("id"), [(6,)]
    )


def test_rejects_in_place_erasure(spark, warehouse):
    with pytest.raises(TableExistsError, match="needs a new folder"):
        erase_inactive_users(spark, warehouse, warehouse)
