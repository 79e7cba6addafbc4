"""Tests for reading Parquet and CSV exports. The malformed records are synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from tallyhouse.errors import SchemaError
from tallyhouse.plans.ingest import ingest_csv
from tallyhouse.schema.exports import FEEDS
from tallyhouse.schema.staging import STG_FITBIT, STG_PLEDGES
from tallyhouse.sources.delimited import MALFORMED_RECORD_COLUMN, read_csv, write_csv
from tallyhouse.sources.exports import load_merged_exports, read_raw_export
from tallyhouse.sources.scratch import scratch_path
from tallyhouse.sources.tables import TableStore
from tests.exports import write_export
from tests.support import assert_same_rows, table

EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        "-",
        "NULL",
        "null",
        r"\N",
        " padded ",
        "\t",
        "#comment",
        "\ufeffmark",
        "čé🏃",
    ),
    *(
        ",",
        '"',
        '""',
        'a,"b"',
        "\\",
        '\\"',
        "end\\",
        "x\ny",
        "x\r\ny",
        "\r",
        "\n",
        "\u2028",
    ),
]

DATAPOINT_CSV = """\
u,g,c,l,v,e
ann,read,,"",1.5,-
too,few
one,too,many,fields,1,in,here
bo,run,,,lots,
"""


def _assert_round_trip(spark, schema, rows):
    df = table(spark, schema, rows)
    path = scratch_path(spark)
    write_csv(df, path)
    assert_same_rows(read_csv(spark, path, df.schema), [(*row, None) for row in rows])


def test_csv_round_trips_edge_case_strings_in_any_column(spark):
    pairs = [(first, last) for first in EDGE_CASE_STRINGS for last in EDGE_CASE_STRINGS]
    _assert_round_trip(
        spark,
        "a string, b string",
        [*pairs, ("a", "b"), ("a", "b"), ("x" * 100_000, None)],
    )


def test_csv_round_trips_edge_case_numbers(spark):
    doubles = [0.1, 1e-300, 16777217.0, float("nan"), float("inf"), float("-inf"), None]
    _assert_round_trip(
        spark,
        "value double, days int",
        [(value, days) for value in doubles for days in (-1, None)],
    )


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(*[st.none() | st.text('a ,"\\\r\n\0#é', max_size=5)] * 3),
        min_size=50,
        max_size=100,
    )
)
def test_csv_round_trips_special_characters(spark, rows):
    _assert_round_trip(spark, "a string, b string, c string", rows)


@pytest.mark.parametrize("single_line", [False, True])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_malformed_records_are_quarantined(
    spark, tmp_path, target, line_end, single_line
):
    (tmp_path / "main_datapoints.csv").write_text(DATAPOINT_CSV, newline=line_end)
    profile_df = ingest_csv(spark, str(tmp_path), target, single_line=single_line)

    assert_same_rows(
        read_raw_export(spark, target, "main_datapoints"),
        [("ann", "read", None, "", 1.5, "-")],
    )
    quarantined_rows = (
        TableStore(spark, target).read("quarantine/malformed/main_datapoints").collect()
    )
    assert {row[MALFORMED_RECORD_COLUMN].strip() for row in quarantined_rows} == set(
        DATAPOINT_CSV.splitlines()[2:]
    )
    metrics = {row.column_name: row[2:] for row in profile_df.collect()}
    assert (metrics["created_at"], metrics["logged_at"]) == (
        (1, 1, 0, 0, 0),
        (1, 0, 1, 1, 0),
    )


def test_preserves_embedded_newlines_in_crlf_file(spark, tmp_path, target):
    (tmp_path / "fitbit_autodata.csv").write_bytes(
        b'a,b,c,d\r\n"x\r\ny","x\ny","x\ry",steps\r\n'
    )
    ingest_csv(spark, str(tmp_path), target)
    assert_same_rows(
        read_raw_export(spark, target, "fitbit_autodata"),
        [("x\r\ny", "x\ny", "x\ry", "steps")],
    )


def test_strict_ingest_fails_on_malformed_records_without_writing_table(
    spark, tmp_path, target
):
    (tmp_path / "main_datapoints.csv").write_text(DATAPOINT_CSV)
    with pytest.raises(SchemaError, match="3 malformed records"):
        ingest_csv(spark, str(tmp_path), target, strict=True)
    assert not (Path(target) / "main_datapoints.parquet").exists()


def test_raises_when_directory_has_no_csv_exports(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest_csv(spark, str(tmp_path))


def test_feeds_are_mapped_by_position_and_require_all_columns(spark, tmp_path):
    pq.write_table(
        pa.table({name: ["2"] for name in "uvwxyz"}),
        tmp_path / "main_datapoints.parquet",
    )
    pq.write_table(
        pa.table({name: ["2"] for name in "uvwxy"}),
        tmp_path / "strava_datapoints.parquet",
    )
    assert read_raw_export(spark, str(tmp_path), "main_datapoints").first().value == 2.0
    with pytest.raises(SchemaError, match="expected the 6 columns"):
        read_raw_export(spark, str(tmp_path), "strava_datapoints")


def _write_files(directory: Path, **tables: dict) -> str:
    directory.mkdir()
    for file_prefix, columns in tables.items():
        pq.write_table(
            pa.table({name: [value] for name, value in columns.items()}),
            directory / f"{file_prefix} 1.parquet",
        )
    return str(directory.parent)


def test_each_feed_file_is_read_with_its_own_schema(spark, tmp_path):
    base_row = dict.fromkeys("uvwxyz", "1")
    renamed_row = dict.fromkeys("abcdef", "2")
    source = _write_files(
        tmp_path / "main_datapoints.parquet",
        a=base_row,
        b=renamed_row,
        c=base_row,
        d=base_row | {"y": 3},
    )
    datapoints_df = read_raw_export(spark, source, "main_datapoints")
    assert_same_rows(
        datapoints_df.select("user_id", "value"),
        [("1", 1.0), ("2", 2.0), ("1", 1.0), ("1", 3.0)],
    )


@pytest.mark.parametrize("headers", ["uvwxy", "uvwxyz_", "abcde"])
def test_column_count_mismatch_error_includes_file_name(spark, tmp_path, headers):
    valid_row = dict.fromkeys("uvwxyz", "1")
    invalid_row = dict.fromkeys(headers, "1")
    source = _write_files(
        tmp_path / "main_datapoints.parquet", a=valid_row, odd=invalid_row, z=valid_row
    )
    with pytest.raises((SchemaError, SparkRuntimeException), match="odd.*1.parquet"):
        read_raw_export(spark, source, "main_datapoints").collect()


def test_integration_files_may_use_different_user_column_names(spark, tmp_path):
    common_fields = {"slug": "walk", "createdat": "then", "fitbit_field": "steps"}
    files = {
        "a": common_fields | {"user": "ann", "n": 1},
        "b": common_fields | {"username": "bo"},
    }
    source = _write_files(tmp_path / "fitbit_autodata.parquet", **files)
    assert_same_rows(
        read_raw_export(spark, source, "fitbit_autodata"),
        [(user_id, *common_fields.values()) for user_id in ("ann", "bo")],
    )


def test_integration_export_columns_are_resolved_by_name(spark, tmp_path):
    export = {
        "token": ["-"],
        "fitbit_field": ["steps"],
        "createdAt": ["then"],
        "slug": ["walk"],
        "user": ["ann"],
    }
    pq.write_table(pa.table(export), tmp_path / "fitbit_autodata.parquet")
    assert_same_rows(
        load_merged_exports(spark, str(tmp_path))[STG_FITBIT],
        [("ann", "walk", "then", "steps")],
    )


def test_loads_pledges_from_per_feed_tables(spark, tmp_path):
    for feed in FEEDS:
        write_export(
            tmp_path / f"{feed}_pledges.parquet", f"{feed}_pledges", [{"event": feed}]
        )
    pledges_df = load_merged_exports(spark, str(tmp_path))[STG_PLEDGES]
    assert_same_rows(
        pledges_df.select("event", "data_source"), [(feed, feed) for feed in FEEDS]
    )
