"""Task and file counts scale with table size, so individual tasks and files do not grow."""

import pytest
from pyspark.sql.functions import col, pmod

from tallyhouse.concurrency import map_concurrently
from tallyhouse.operators.duplicates import build_duplicate_report
from tallyhouse.operators.numbering import partition_in_order, add_surrogate_key
from tallyhouse.operators.sizing import estimate_num_partitions
from tallyhouse.plans import summaries
from tallyhouse.plans.quality import report_value_outliers
from tallyhouse.plans.warehouse import WarehouseBuild
from tallyhouse.reports.engagement import entry_time_heatmap
from tallyhouse.session import TASK_BYTES, changed_settings, get_shuffle_partitions
from tallyhouse.sources.delimited import write_csv
from tallyhouse.sources.files import get_size_bytes
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import TableStore
from tallyhouse.streaming.sessions import compute_session_changes
from tests.support import assert_same_rows, get_expected_rows, get_physical_plan


@pytest.fixture
def small_tasks(spark, at_scale):
    """Set the target bytes per task far below the size of the test tables."""
    with changed_settings(spark, {TASK_BYTES.name: "20000"}):
        yield


def _has_extra_shuffle_partitions(df, first_key: str) -> bool:
    """Return whether a shuffle on the key uses more partitions than the session default."""
    shuffles = [
        line
        for line in get_physical_plan(df).splitlines()
        if f"partitioning({first_key}#" in line
    ]
    partition_counts = [
        int(line.rpartition("), ")[0].rpartition(" ")[2]) for line in shuffles
    ]
    return max(partition_counts, default=0) > get_shuffle_partitions(df.sparkSession)


def test_heatmap_join_scales_shuffle_partitions(spark, realistic, small_tasks):
    heatmap_df = entry_time_heatmap(spark, realistic)
    assert _has_extra_shuffle_partitions(heatmap_df, "user_id")
    assert_same_rows(heatmap_df, get_expected_rows(entry_time_heatmap, realistic))


def test_session_merge_scales_shuffle_partitions(spark, small_tasks):
    timestamp_exprs = [
        f"timestamp_ntz'2019-01-01 10:00:00' AS session_{bound}"
        for bound in ("start", "end")
    ]
    incoming_df = spark.range(40_000).selectExpr(
        "string(id DIV 2) AS user_id", *timestamp_exprs, "1L AS entries"
    )
    changes_df = compute_session_changes(incoming_df.limit(0), incoming_df)
    assert _has_extra_shuffle_partitions(changes_df, "user_id")
    assert_same_rows(changes_df.groupBy("entries").count(), [(2, 20_000)])


def test_duplicate_report_scales_shuffle_partitions_with_skewed_user_and_row(
    spark, small_tasks
):
    user_expr = "if(id < 30000, NULL, id DIV 2) AS user"
    skewed_df = spark.range(40_000).selectExpr(
        user_expr, "if(id < 10000, NULL, id DIV 2) AS value"
    )
    report_df = build_duplicate_report(skewed_df, ["user", "value"])
    assert _has_extra_shuffle_partitions(report_df, "_route")
    duplicate_pairs = [
        (None if value < 15_000 else value, value, 2) for value in range(5_000, 20_000)
    ]
    assert_same_rows(
        report_df,
        [
            *duplicate_pairs,
            *((None, None, row_number) for row_number in range(2, 10_001)),
        ],
    )


def test_outlier_medians_scale_shuffle_partitions(spark, realistic, small_tasks):
    outliers_df = report_value_outliers(spark, realistic)
    assert _has_extra_shuffle_partitions(outliers_df, "user_id")
    assert_same_rows(outliers_df, get_expected_rows(report_value_outliers, realistic))


def test_duplicate_audit_scales_shuffle_partitions_in_resumed_build(
    spark, realistic, target, small_tasks
):
    written_dfs = {}

    class RecordingStore(TableStore):
        def write(self, name, df, period=None):
            written_dfs[name] = df
            return super().write(name, df, period)

    WarehouseBuild(TableStore(spark, target), realistic)
    WarehouseBuild(RecordingStore(spark, target), realistic).duplicates.load(
        "stg_datapoints"
    )
    assert list(written_dfs) == ["audits/duplicate_datapoints"]
    assert _has_extra_shuffle_partitions(
        written_dfs["audits/duplicate_datapoints"], "_route"
    )


def _get_max_group_count(plan) -> int:
    """Return the largest output row count of any aggregate node in an executed plan."""
    group_count = (
        plan.longMetric("numOutputRows").value()
        if plan.nodeName().endswith("Aggregate")
        else 0
    )
    children = plan.children()
    return max(
        [
            group_count,
            *(
                _get_max_group_count(children.apply(index))
                for index in range(children.size())
            ),
        ]
    )


def test_duplicate_report_does_not_aggregate_unique_rows(spark, small_tasks):
    df = spark.range(40_000).selectExpr(
        "id % 39900 DIV 10 AS user", "id % 39900 AS value"
    )
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        report_df = build_duplicate_report(df, ["user", "value"])
        assert_same_rows(report_df, [(value // 10, value, 2) for value in range(100)])
    assert _get_max_group_count(report_df._jdf.queryExecution().executedPlan()) == 100


def test_partition_estimate_matches_for_written_and_reused_table(
    spark, target, small_tasks
):
    df = spark.range(100_000).selectExpr("xxhash64(id) AS value")
    written_df, reused_df = (
        TableStore(spark, target).ensure("values", lambda: df, pmod("value", 3))
        for _ in range(2)
    )
    assert (
        estimate_num_partitions(reused_df)
        == estimate_num_partitions(written_df)
        > get_shuffle_partitions(spark)
    )
    assert_same_rows(reused_df, df)


def test_concurrent_partitioned_writes_skip_sort_and_restore_session_config(
    spark, target, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    observed_limits = []
    df = spark.range(0, 120, 1, 1)
    writer_cls = type(spark.range(0).write)
    original_parquet = writer_cls.parquet

    def write_and_record_limit(*args, **kwargs):
        original_parquet(*args, **kwargs)
        observed_limits.append(int(spark.conf.get(conf_key)))

    monkeypatch.setattr(writer_cls, "parquet", write_and_record_limit)
    stored_dfs = map_concurrently(
        spark,
        lambda n: TableStore(spark, target).write(f"in_{n}", df, col("id") % n),
        [3, 40],
    )
    assert (
        len(observed_limits) == 2
        and min(observed_limits) > 12
        and spark.conf.get(conf_key, None) is None
    )
    for stored_df in stored_dfs.values():
        assert_same_rows(stored_df, df)


def test_surrogate_key_generation_scales_shuffle_partitions(spark, small_tasks):
    df = spark.range(40_000).selectExpr("40000 - id AS value")
    assert _has_extra_shuffle_partitions(partition_in_order(df, ["value"]), "value")
    assert add_surrogate_key(df).filter("id = value").count() == 40_000


def test_entry_summary_scales_shuffle_partitions(spark, small_tasks):
    timestamp_exprs = [
        f"timestamp_ntz'2019-01-01 10:00:00' AS {name}"
        for name in ("created_at", "logged_at")
    ]
    entry_exprs = [
        "double(id) AS value",
        "date'2019-01-01' AS entry_date",
        "string(NULL) AS delivered_by",
    ]
    entries_df = spark.range(40_000).selectExpr(
        "id",
        "string(id % 2) AS user_id",
        "'run' AS goal_id",
        *timestamp_exprs,
        *entry_exprs,
    )
    summary_df = summaries._summarize_entries(entries_df)
    assert _has_extra_shuffle_partitions(summary_df, "user_id")
    assert_same_rows(
        summary_df.select("entries", "latest.value"),
        [(20_000, 39_998.0), (20_000, 39_999.0)],
    )


def test_single_task_splits_large_table_into_multiple_csv_files(spark, tmp_path):
    write_csv(spark.range(0, 300_000, 1, 1), str(tmp_path / "long"))
    lines_per_file = [
        path.read_text().split() for path in sorted((tmp_path / "long").glob("*.csv"))
    ]
    assert [(lines[0], len(lines) - 1) for lines in lines_per_file] == [
        ("id", 250_000),
        ("id", 50_000),
    ]


def _get_input_size_bytes(df) -> int:
    return sum(get_size_bytes(df.sparkSession, file) for file in df.inputFiles())


@pytest.mark.parametrize("is_filed", [False, True])
def test_stored_tables_compress_better_than_default(spark, target, is_filed):
    df = spark.range(0, 100_000, 1, 1)
    stored_df = TableStore(spark, target).write(
        "ids", df, col("id") % 2 if is_filed else None
    )
    assert _get_input_size_bytes(stored_df) < 0.7 * _get_input_size_bytes(
        materialize(df)
    )


def test_surrogate_key_intermediate_table_compresses_better_than_default(spark):
    keyed_df = add_surrogate_key(spark.range(100_000).toDF("value"))
    assert _get_input_size_bytes(keyed_df) < 0.7 * _get_input_size_bytes(
        materialize(keyed_df)
    )
