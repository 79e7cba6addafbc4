"""Team reports are published atomically as a complete, consistent set."""

from pathlib import Path

import pytest

from tallyhouse.errors import IntegrityError
from tallyhouse.jobs import JOBS
from tallyhouse.plans.warehouse import WarehouseBuild
from tallyhouse.reports import team
from tallyhouse.sources.delimited import MALFORMED_RECORD_COLUMN, read_csv
from tallyhouse.sources.tables import TableStore
from tests.exports import write_exports
from tests.support import assert_same_rows, get_expected_rows, get_file_mtimes


def test_published_reports_match_standalone_job_output(spark, messy, target):
    scorecard = team.publish_team_reports(spark, messy, target).collect()
    report_paths = [
        path
        for path in Path(target, "reports/2019").iterdir()
        if path.name != "scorecard"
    ]
    assert len(report_paths) == 10
    for path in report_paths:
        job = JOBS[path.name]
        published_df = read_csv(spark, str(path), job(spark, messy).schema).drop(
            MALFORMED_RECORD_COLUMN
        )
        assert_same_rows(published_df, get_expected_rows(job, messy))
        assert len(list(path.glob("*.csv"))) == 1

    mtimes_before = get_file_mtimes(target)
    assert_same_rows(team.publish_team_reports(spark, messy, target), scorecard)
    assert get_file_mtimes(target) == mtimes_before


def test_publish_aborts_if_export_changes_during_run(
    spark, tmp_path, target, monkeypatch
):
    def run_and_touch_export(build, original_run=WarehouseBuild.run):
        original_run(build)
        (tmp_path / "main_goals.parquet").touch()

    monkeypatch.setattr(WarehouseBuild, "run", run_and_touch_export)
    with pytest.raises(IntegrityError, match="changed since"):
        team.publish_team_reports(spark, write_exports(tmp_path), target)
    assert not Path(target, "reports/2019").exists()


def test_publish_aborts_if_delivery_was_merged(spark, empty, target):
    WarehouseBuild(TableStore(spark, target), empty)
    JOBS["extend_integrations"](spark, empty, target)
    with pytest.raises(IntegrityError, match="deliveries were merged"):
        team.publish_team_reports(spark, empty, target)
