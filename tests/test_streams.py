"""Streaming jobs produce the same tables regardless of arrival order, batching or restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.errors import SchemaError
from tallyhouse.schema.exports import DATAPOINTS_SCHEMA, FEEDS
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.streaming import datapoints, goals, positions, sessions
from tests.exports import EXPORT_NAMES, epoch, generate_edge_case_rows, write_export
from tests.support import assert_same_rows, get_expected_rows, periods_read

JOBS_WITH_OWN_SINK = [
    datapoints.stream_dedupe_datapoints,
    datapoints.stream_hourly_entry_counts,
    datapoints.stream_validate_datapoints,
    goals.stream_goal_upserts,
    goals.stream_new_goal_activation,
    positions.stream_current_pledge,
    sessions.stream_logging_sessions,
]
STATIC_GOAL_TABLES = ["main_goals", "strava_goals", "fitbit_goals"]


def _write_export_files(directory: Path, file_stem: str, **tables) -> str:
    """Add one Parquet file to each export directory."""
    for name in EXPORT_NAMES:
        write_export(
            directory / f"{name}.parquet" / f"{file_stem}.parquet",
            name,
            tables.get(name, []),
        )
    return str(directory)


def _write_export_batch(directory: Path, batch_index: int) -> str:
    rows = generate_edge_case_rows(seed=2)
    streaming_tables = {
        name: rows[name][batch_index::3]
        for name in EXPORT_NAMES
        if name not in STATIC_GOAL_TABLES
    }
    static_tables = {
        name: rows[name] for name in STATIC_GOAL_TABLES if batch_index == 0
    }
    return _write_export_files(
        directory, f"part{batch_index}", **streaming_tables, **static_tables
    )


def test_cleaning_stream_processes_only_new_files_on_restart(spark, tmp_path, target):
    job = datapoints.stream_clean_datapoints
    for batch_index in range(3):
        source = _write_export_batch(tmp_path, batch_index)
        job(spark, source, target)
    assert_same_rows(job(spark, source, target), get_expected_rows(job, source))


@pytest.mark.parametrize("job", JOBS_WITH_OWN_SINK)
def test_output_is_exactly_once_after_failure_between_write_and_checkpoint(
    spark, tmp_path, target, monkeypatch, job
):
    def fail_after(write):
        def wrapper(*args):
            write(*args)
            raise RuntimeError("the application was lost")

        return wrapper

    source = _write_export_batch(tmp_path, 0)
    job(spark, source, target)
    _write_export_batch(tmp_path, 1)
    _write_export_batch(tmp_path, 2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the application was lost"
    ):
        patch.setattr(VersionedTable, "append", fail_after(VersionedTable.append))
        patch.setattr(VersionedTable, "upsert", fail_after(VersionedTable.upsert))
        job(spark, source, target, files_per_batch=1)

    assert_same_rows(
        job(spark, source, target, files_per_batch=1), get_expected_rows(job, source)
    )


def test_late_entry_merges_two_sessions(spark, tmp_path, target):
    def ingest(file_stem, *times):
        source = _write_export_files(
            tmp_path,
            file_stem,
            main_datapoints=[{"logged_at": f"2019-05-01T{time}Z"} for time in times],
        )
        session_rows = (
            sessions.stream_logging_sessions(spark, source, target)
            .orderBy("session_start")
            .collect()
        )
        return [(str(row.session_start.time()), row.entries) for row in session_rows]

    assert ingest("first", "10:00:00", "11:00:00", "11:30:01") == [
        ("10:00:00", 1),
        ("11:00:00", 1),
        ("11:30:01", 1),
    ]
    assert ingest("late", "10:30:00") == [("10:00:00", 3), ("11:30:01", 1)]


def test_daily_batch_reads_only_its_month_partition_and_cross_month_sessions(
    spark, tmp_path, target
):
    def ingest(file_stem, *times):
        source = _write_export_files(
            tmp_path,
            file_stem,
            main_datapoints=[{"logged_at": f"2019-{time}:00Z"} for time in times],
        )
        with periods_read() as periods:
            sessions_df = sessions.stream_logging_sessions(spark, source, target)
        assert_same_rows(
            sessions_df, get_expected_rows(sessions.stream_logging_sessions, source)
        )
        return periods

    ingest("first", "01-15T10:00", "02-28T23:10", "02-28T23:50", "03-15T10:00")
    assert ingest("across", "03-01T00:20") == {"2019-02-01", "2019-03-01"}
    assert ingest("day", "03-01T00:50", "03-01T09:00") == {"2019-03-01", "none"}
    assert ingest("late", "02-28T23:25") == {"2019-02-01", "none"}


def test_pledge_event_rereads_only_its_month_partition(spark, tmp_path, target):
    def make_event(month, code, amount):
        return {
            "logged_at": epoch(f"2019-{month}-05"),
            "event": code,
            "new_amount": amount,
        }

    job = positions.stream_current_pledge
    events = [
        make_event("02", "CRD", "5"),
        make_event("03", "SDN", "-"),
        make_event("04", "RCM", "-"),
    ]
    job(spark, _write_export_files(tmp_path, "first", raw_pledges=events), target)
    with periods_read() as periods:
        source = _write_export_files(
            tmp_path, "late", raw_pledges=[make_event("03", "P++", "9"), events[1]]
        )
        (position,) = job(spark, source, target).collect()
    # The goal's own row is in the January partition, the month it was created.
    assert periods == {"2019-01-01", "2019-03-01"} and (
        position.events,
        position.charged,
    ) == (4, 9)


@pytest.mark.parametrize(
    "headers",
    [list("abcdef"), ["user_id", "goal_id"], [*DATAPOINTS_SCHEMA.names, "surplus"]],
)
def test_restarted_stream_rejects_mismatched_headers_and_reports_file_name(
    spark, tmp_path, target, headers
):
    source = _write_export_files(tmp_path, "first", main_datapoints=[{"value": 1.0}])
    datapoints.stream_clean_datapoints(spark, source, target)
    columns = {name: [2.0 if name == "value" else "2"] for name in headers}
    pq.write_table(
        pa.table(columns), tmp_path / "main_datapoints.parquet" / "odd.parquet"
    )
    with pytest.raises((SchemaError, StreamingQueryException), match="odd.parquet"):
        datapoints.stream_clean_datapoints(spark, source, target)
    assert_same_rows(
        spark.read.parquet(f"{target}/streams/clean_datapoints/stg_datapoints").select(
            "value"
        ),
        [(1.0,)],
    )


def test_deduplication_across_batches_treats_signed_zeros_as_equal(
    spark, tmp_path, target
):
    for file_stem, value in (("first", 0.0), ("second", -0.0)):
        source = _write_export_files(
            tmp_path,
            file_stem,
            main_datapoints=[{"value": value}] * 2,
            next_datapoints=[{"value": -value}],
        )
    assert (
        datapoints.stream_dedupe_datapoints(
            spark, source, target, files_per_batch=1
        ).count()
        == 1
    )


def test_late_pledge_increase_updates_existing_charge(spark, tmp_path, target):
    def ingest(file_stem, *events):
        rows = [
            {"logged_at": epoch(day), "event": event, "new_amount": amount}
            for day, event, amount in events
        ]
        source = _write_export_files(tmp_path, file_stem, raw_pledges=rows)
        (position,) = positions.stream_current_pledge(spark, source, target).collect()
        return position.current_amount, position.charged

    assert ingest("first", ("2019-01-01", "CRD", "5"), ("2019-03-01", "RCM", "10")) == (
        10,
        5,
    )
    assert ingest("late", ("2019-02-01", "P++", "30")) == (10, 30)


def test_processing_time_trigger_ingests_new_files_until_stopped(
    spark, tmp_path, target
):
    source = _write_export_files(tmp_path, "first", main_datapoints=[{"value": 1.0}])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            datapoints.stream_clean_datapoints,
            spark,
            source,
            target,
            every="200 milliseconds",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                write_export(
                    tmp_path / "upload.parquet", "main_datapoints", [{"value": 2.0}]
                )
                (tmp_path / "upload.parquet").rename(
                    tmp_path / "main_datapoints.parquet" / "second.parquet"
                )
                query.processAllAvailable()
            finally:
                query.stop()
    assert_same_rows(future.result().select("value"), [(1.0,), (2.0,)])


def test_stream_maps_columns_by_position_and_starts_on_empty_directory(spark, tmp_path):
    for feed in FEEDS:
        (tmp_path / f"{feed}_datapoints.parquet").mkdir()
    pq.write_table(
        pa.table({name: ["2"] for name in "uvwxyz"}),
        tmp_path / "main_datapoints.parquet" / "a.parquet",
    )
    cleaned_df = datapoints.stream_clean_datapoints(spark, str(tmp_path))
    assert_same_rows(cleaned_df, [("2", "2", None, None, 2.0, None, "main")])


def test_large_state_uses_rocksdb_without_changing_session_config(spark, empty, target):
    conf_before = spark.conf.getAll
    datapoints.stream_dedupe_datapoints(spark, empty, target)
    assert (
        "RocksDBStateStoreProvider"
        in Path(target, "streams/dedupe_datapoints/checkpoint/offsets/0").read_text()
    )
    assert spark.conf.getAll == conf_before
