"""Monthly goal summaries count each delivered entry exactly once."""

from datetime import date

import pytest

from tallyhouse.plans import summaries
from tallyhouse.plans.summaries import refresh_goal_summaries
from tests.exports import write_exports
from tests.support import assert_same_rows, get_file_mtimes

JANUARY, FEBRUARY, MARCH = (date(2019, month, 1) for month in (1, 2, 3))


def make_entry(
    entry_day: str, value: float | None, logged_day: str | None = None
) -> dict:
    return {
        "entry_date": f"2019-{entry_day}",
        "value": value,
        "logged_at": logged_day and f"2019-{logged_day}T00:00:00Z",
    }


def run_summary_refresh(*args):
    return refresh_goal_summaries(*args).drop("user_id", "goal_id", "created_at")


@pytest.fixture
def source(tmp_path) -> str:
    existing_entries = [
        make_entry("01-31", 9.0),
        make_entry("01-31", 2.0, "02-01"),
        make_entry("02-01", float("nan")),
        {"value": 1.0},
    ]
    late_entries = [
        make_entry("01-01", 50.0, "12-01"),
        make_entry("01-31", 3.0, "02-01"),
        make_entry("01-31", float("inf"), "12-01"),
    ]
    incoming_entries = [
        *late_entries,
        existing_entries[2],
        make_entry("03-05", 1.0),
        make_entry("03-05", 1.0),
        make_entry("03-05", 1.0) | {"goal_id": None},
    ]
    return write_exports(
        tmp_path / "first",
        main_datapoints=existing_entries,
        next_datapoints=incoming_entries,
    )


EXPECTED_FIRST_REFRESH = [
    (JANUARY, 5, 2, 64.0, 3.0, "updated"),
    (FEBRUARY, 1, 1, None, None, "kept"),
    (MARCH, 2, 1, 2.0, 1.0, "inserted"),
]


def test_incremental_refresh_rewrites_only_affected_goal_months(
    spark, source, tmp_path, target
):
    assert_same_rows(run_summary_refresh(spark, source, target), EXPECTED_FIRST_REFRESH)
    mtimes_before = get_file_mtimes(f"{target}/{summaries.SUMMARY_TABLE_PATH}")
    changed_partitions = {
        file.parent.name for file in mtimes_before if "delta" in file.parent.parent.name
    }
    assert changed_partitions == {f"filed_under={JANUARY}", f"filed_under={MARCH}"}

    assert_same_rows(
        run_summary_refresh(spark, source, target),
        [(*row[:-1], "kept") for row in EXPECTED_FIRST_REFRESH],
    )
    assert get_file_mtimes(f"{target}/{summaries.SUMMARY_TABLE_PATH}") == mtimes_before

    second_delivery = write_exports(
        tmp_path / "second", next_datapoints=[make_entry("03-06", 4.0)]
    )
    changes_df = run_summary_refresh(spark, source, target, second_delivery).filter(
        "action != 'kept'"
    )
    assert_same_rows(changes_df, [(MARCH, 3, 2, 6.0, 4.0, "updated")])


def test_refresh_is_exactly_once_after_failure_between_append_and_upsert(
    spark, source, target
):
    def raise_interrupted(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(summaries.VersionedTable, "upsert", raise_interrupted)
        refresh_goal_summaries(spark, source, target)
    assert_same_rows(run_summary_refresh(spark, source, target), EXPECTED_FIRST_REFRESH)
