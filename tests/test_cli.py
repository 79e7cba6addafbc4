"""Tests for the command-line interface."""

import inspect
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

import tallyhouse
from tallyhouse.cli import main
from tallyhouse.jobs import JOBS
from tallyhouse.sources.tables import TableStore
from tests.exports import DEFAULT_GOAL_KEY, write_exports
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_every_job_is_documented(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    readme = (Path(tallyhouse.__file__).parent.parent / "README.md").read_text(
        encoding="utf-8"
    )
    assert all(name in help_text and inspect.getdoc(job) for name, job in JOBS.items())
    assert not [
        name
        for name, job in JOBS.items()
        if name not in readme and not job.__module__.endswith("steps")
    ]


def test_job_writes_to_target_and_prints_result(spark, tmp_path, target, capsys):
    main(
        [
            "clean_fitbit",
            write_exports(tmp_path, fitbit_autodata=[{"fitbit_field": "steps"}]),
            "--target",
            target,
        ]
    )
    assert "steps" in capsys.readouterr().out
    assert_same_rows(
        TableStore(spark, target).read("staging/stg_fitbit_autodata"),
        [(*DEFAULT_GOAL_KEY, "steps")],
    )


def test_parses_typed_options_and_saves_result(spark, tmp_path, target):
    source = write_exports(tmp_path, main_goals=[{}])
    main(
        [
            "dormant_goals",
            source,
            "--as-of",
            "2019-01-04",
            "--min-idle-days",
            "3",
            "--save",
            target,
        ]
    )
    assert_same_rows(spark.read.parquet(target), [(*DEFAULT_GOAL_KEY, None, 3, 0)])


def test_write_job_requires_target(empty, capsys):
    with pytest.raises(SystemExit):
        main(["build_warehouse", empty])
    assert "required: --target" in capsys.readouterr().err


def test_exits_with_message_when_target_table_exists(empty, target):
    main(["clean_fitbit", empty, "--target", target])
    with pytest.raises(SystemExit, match="stg_fitbit_autodata already exists"):
        main(["clean_fitbit", empty, "--target", target])


def test_strict_flag_raises_on_unparseable_value(tmp_path, target):
    source = write_exports(tmp_path, fitbit_autodata=[{"createdat": ""}])
    with pytest.raises(SparkRuntimeException, match="unreadable value in created_at"):
        main(["clean_fitbit", source, "--target", target, "--strict"])
