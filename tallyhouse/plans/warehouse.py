"""End-to-end build from raw exports to audited staging tables and the normalized model, with all keys validated.

Warehouse directory layout:

    build/      the source and mode of the build
    audits/     six duplicate reports and the plan conflicts, computed on the raw text
    staging/    six typed tables, with datapoints partitioned by logging month
    model/      17 normalized tables
    checks/     violation counts per key constraint
    reporting/  deduplicated goals and the pledge ledger, the inputs to most reports

Tables become visible only once fully written and are never overwritten, so an interrupted build can be resumed.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_distinct, count_if, lit

from tallyhouse.concurrency import map_concurrently, run_concurrently
from tallyhouse.errors import IntegrityError, TableExistsError
from tallyhouse.functions.times import start_of_month
from tallyhouse.operators.conversions import get_error_columns
from tallyhouse.operators.integrity import has_null_key
from tallyhouse.operators.loading import exceeds_max_length, union_reports
from tallyhouse.plans.audits import plan_conflicts, report_staging_duplicates
from tallyhouse.plans.cleaning import clean_table, standardize
from tallyhouse.plans.ledger import ledger_rows
from tallyhouse.plans.model import derive_model, unique_goals
from tallyhouse.plans.validation import (
    KeyCheckResult,
    check_keys,
    build_key_violation_report,
)
from tallyhouse.schema.keys import ALL_KEYS, MODEL_TABLES
from tallyhouse.schema.staging import (
    GOAL_KEY,
    STAGING_TABLES,
    STG_DATAPOINTS,
    STG_GOALS,
    STG_PLEDGES,
    get_entity_name,
    get_text_column_widths,
)
from tallyhouse.sources.exports import export_fingerprint, load_merged_exports
from tallyhouse.sources.files import qualify_path
from tallyhouse.sources.literals import create_literal_table
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.tables import TableStore, LazyTables, clone_table

_SETTINGS_PATH = "build/settings"
_SETTINGS_SCHEMA = "source string, export_fingerprint bigint, strict boolean"

# Maps each table in `reporting/` to its source staging table and the transformation that derives it.
REPORTING_TABLES = {
    "goals": (STG_GOALS, unique_goals),
    "ledger": (STG_PLEDGES, ledger_rows),
}


def get_staging_partition_expr(table: str) -> Column | None:
    """Return the partition expression for a staging table, or None if it is unpartitioned."""
    return start_of_month("logged_at") if table == STG_DATAPOINTS else None


class WarehouseBuild:
    """Lazily built warehouse tables. Accessing a table builds it and its dependencies unless it already exists."""

    def __init__(self, store: TableStore, source: str, strict: bool = False):
        self.store = store
        self.spark = store.spark
        self.source = source
        self.strict = strict
        self._record_settings(qualify_path(self.spark, source))
        self.exports = load_merged_exports(self.spark, source)
        self.staging = LazyTables(self.spark, STAGING_TABLES, self._stage)
        self.duplicates = LazyTables(self.spark, STAGING_TABLES, self._audit)
        self.reporting = LazyTables(self.spark, list(REPORTING_TABLES), self._prepare)
        self.model = derive_model(
            self.staging, partial(self._ensure, "model"), strict=strict
        )

    def _record_settings(self, source: str) -> None:
        """Save or verify the settings so different builds are never mixed. The fingerprint detects changed exports."""
        settings = (source, export_fingerprint(self.spark, source), self.strict)
        location = self.store.location
        if self.store.has(_SETTINGS_PATH):
            saved_settings = self.store.read(_SETTINGS_PATH).first()
            if saved_settings != settings:
                raise TableExistsError(
                    f"{location} was built from other exports or settings: {saved_settings.asDict()}"
                )
        elif self.store.has("staging") or self.store.has("model"):
            raise TableExistsError(f"{location} holds tables that another job wrote")
        else:
            self.store.write(
                _SETTINGS_PATH,
                create_literal_table(self.spark, [settings], _SETTINGS_SCHEMA),
            )

    def _ensure(
        self, layer: str, name: str, build_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        """Build a table if it doesn't exist, then release its intermediate scratch tables."""
        with scratch_scope(self.spark):
            return self.store.ensure(f"{layer}/{name}", build_fn)

    def _prepare(self, name: str) -> DataFrame:
        staging_table, transform = REPORTING_TABLES[name]
        return self._ensure(
            "reporting", name, lambda: transform(self.staging[staging_table])
        )

    def _stage(self, table: str) -> DataFrame:
        name = f"staging/{table}"
        return self.store.ensure(
            name,
            lambda: clean_table(table, self.exports[table], self.strict),
            get_staging_partition_expr(table),
        )

    def _audit(self, table: str) -> DataFrame:
        if table == STG_GOALS:
            self.store.ensure(
                "audits/plan_conflicts", lambda: plan_conflicts(self.exports[table])
            )
        name = f"audits/duplicate_{get_entity_name(table)}"
        return self.store.ensure(
            name, lambda: report_staging_duplicates(table, self.exports[table])
        )

    def require_same_data(self) -> None:
        """Raise `IntegrityError` unless the warehouse is in sync with its exports, so a job can safely read both."""
        if self.store.has("current"):
            raise IntegrityError(
                f"deliveries were merged into {self.store.location}, which {self.source} lacks"
            )
        if self.store.read(
            _SETTINGS_PATH
        ).first().export_fingerprint != export_fingerprint(self.spark, self.source):
            raise IntegrityError(
                f"{self.source} has changed since {self.store.location} was built from it"
            )

    def run(self) -> KeyCheckResult:
        """Build all tables, then validate all 38 key constraints against the written data."""
        run_concurrently(
            self.spark,
            self.staging.load,
            self.duplicates.load,
            self.model.load,
            self.reporting.load,
        )
        check_result = check_keys(self.spark, self.model, ALL_KEYS, self.strict)
        self.store.ensure(
            "checks/model", lambda: build_key_violation_report(self.spark, check_result)
        )
        return check_result


def _write_staging_with_metrics(
    store: TableStore, table: str, raw_df: DataFrame, strict: bool
) -> dict[str, int]:
    """Write a staging table if it doesn't exist, collecting row count and data quality metrics in the same pass."""
    flagged = raw_df.withColumn(
        "_overlong", exceeds_max_length(get_text_column_widths(table, raw_df.schema))
    )
    cleaned = (
        clean_table(table, flagged, strict=True)
        if strict
        else standardize(table, flagged, "flag")
    )
    error_columns = get_error_columns(cleaned).values()
    metrics = [
        F.count("*").alias("row_count"),
        F.count(coalesce(*error_columns, lit(None))).alias("unreadable_rows"),
        count_if("_overlong").alias("overlong_rows"),
        count_if(has_null_key(GOAL_KEY)).alias("incomplete_key_rows"),
    ]
    if store.has(f"staging/{table}"):
        return cleaned.agg(*metrics).first().asDict()
    observation = Observation()
    observed = cleaned.observe(observation, *metrics).drop("_overlong", *error_columns)
    store.write(f"staging/{table}", observed, get_staging_partition_expr(table))
    return observation.get


def build_staging(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Build the staging and audit tables, and return each staging table's row count and data quality metrics."""
    build = WarehouseBuild(TableStore(spark, target), source, strict)
    metric_names = [
        "row_count",
        "duplicate_rows",
        "unreadable_rows",
        "overlong_rows",
        "incomplete_key_rows",
    ]

    def stage_and_summarize(table: str) -> tuple:
        metrics, duplicate_count = run_concurrently(
            spark,
            lambda: _write_staging_with_metrics(
                build.store, table, build.exports[table], strict
            ),
            lambda: build.duplicates[table].count(),
        )
        metrics["duplicate_rows"] = duplicate_count
        return table, *(metrics[name] for name in metric_names)

    schema = ", ".join(
        ["table_name string", *(f"{name} bigint" for name in metric_names)]
    )
    return create_literal_table(
        spark,
        map_concurrently(spark, stage_and_summarize, STAGING_TABLES).values(),
        schema,
    )


def build_warehouse(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Build the full warehouse, and return each model table's row count and key violation counts.

    Violating rows are counted but not dropped. With `strict`, unparseable values, text over the length limit and
    key violations fail the build instead.
    """
    check_result = WarehouseBuild(TableStore(spark, target), source, strict).run()
    violations = {
        (key.table, key.parent): count for key, count in check_result.violations.items()
    }
    rows = [
        (
            table,
            check_result.row_counts[table],
            *(
                violations.get((table, parent), 0)
                for parent in (None, "users", "goals")
            ),
        )
        for table in MODEL_TABLES
    ]
    counts_ddl = "row_count bigint, primary_key_violations bigint, missing_user_rows bigint, missing_goal_rows bigint"
    return create_literal_table(spark, rows, f"table_name string, {counts_ddl}")


def resume_warehouse(spark: SparkSession, source: str) -> DataFrame:
    """Resume the interrupted build in the warehouse directory `source`, and report which tables were `reused`."""
    store = TableStore(spark, source)
    reused = {table: store.has(f"staging/{table}") for table in STAGING_TABLES}
    reused |= {table: store.has(f"model/{table}") for table in MODEL_TABLES}
    saved_settings = store.read(_SETTINGS_PATH).first()
    build = WarehouseBuild(store, saved_settings.source, saved_settings.strict)
    row_counts = build.run().row_counts | map_concurrently(
        spark, lambda table: build.staging[table].count(), STAGING_TABLES
    )
    rows = [
        (table, row_counts[table], was_reused) for table, was_reused in reused.items()
    ]
    return create_literal_table(
        spark, rows, "table_name string, row_count bigint, reused boolean"
    )


def clone_staging_tables(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Copy the staging tables to `target` and verify the copies, so that experiments leave the originals intact.

    If `source` contains raw exports, they are staged first.
    """
    source_store = TableStore(spark, source)
    target_store = TableStore(spark, target)
    exports = load_merged_exports(spark, source)
    if not source_store.has("staging"):
        source_store = TableStore(spark)

    def clone_and_summarize(table: str) -> DataFrame:
        name = f"staging/{table}"
        source_store.ensure(name, lambda: clean_table(table, exports[table]))
        cloned = clone_table(spark, source_store.path(name), target_store.path(name))
        return cloned.agg(
            lit(",".join(cloned.columns)).alias("column_names"),
            F.count("*").alias("row_count"),
            count_distinct(*GOAL_KEY).alias("goal_keys"),
        )

    return union_reports(
        map_concurrently(spark, clone_and_summarize, STAGING_TABLES), "table_name"
    )
