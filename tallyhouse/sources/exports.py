"""Readers for the app's raw exports: a folder with one Parquet file or folder per table, named `<table>.parquet`."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.concurrency import map_concurrently
from tallyhouse.errors import SchemaError
from tallyhouse.operators.columns import project_columns
from tallyhouse.operators.loading import apply_schema, union_all, union_sources
from tallyhouse.schema.exports import (
    EXPORT_SCHEMAS,
    FEED_COLUMN,
    FEEDS,
    INTEGRATION_COLUMN_MAPPINGS,
)
from tallyhouse.schema.staging import STAGING_TABLES, get_entity_name
from tallyhouse.sources.files import (
    exists,
    compute_files_fingerprint,
    is_file,
    join_path,
)
from tallyhouse.sources.layouts import (
    list_data_files,
    group_paths_by_schema,
    read_with_required_columns,
)
from tallyhouse.sources.tables import LazyTables

# Column aliases in the integration exports: alias -> canonical name.
_HEADER_ALIASES = {"user": "username"}


def get_export_path(source: str, name: str) -> str:
    """Return the path of the named export in the source folder."""
    return join_path(source, f"{name}.parquet")


def export_fingerprint(spark: SparkSession, source: str) -> int | None:
    """Return a hash that changes when any export file changes, excluding incremental (`next_*`) exports."""
    names = ",".join(name for name in EXPORT_SCHEMAS if not name.startswith("next_"))
    return compute_files_fingerprint(spark, get_export_path(source, "{" + names + "}"))


def _get_header_candidates(name: str, layout: StructType) -> dict[str, list[str]]:
    """Map each column of an integration export to its matching headers, with the canonical name before aliases."""
    headers = sorted(layout.names, key=lambda header: header.lower() in _HEADER_ALIASES)
    canonical_names = {
        header: _HEADER_ALIASES.get(header.lower(), header.lower())
        for header in headers
    }
    columns = EXPORT_SCHEMAS[name].names
    return {
        column: [header for header in headers if canonical_names[header] == column]
        for column in columns
    }


def _is_compatible_layout(name: str, layout: StructType) -> bool:
    if name in INTEGRATION_COLUMN_MAPPINGS:
        return all(
            len(headers) == 1
            for headers in _get_header_candidates(name, layout).values()
        )
    return len(layout) == len(EXPORT_SCHEMAS[name])


def _apply_export_schema(raw_df: DataFrame, name: str, path: str) -> DataFrame:
    if name in INTEGRATION_COLUMN_MAPPINGS:
        candidates = _get_header_candidates(name, raw_df.schema)
        raw_df = project_columns(
            raw_df,
            {column: headers[0] for column, headers in candidates.items() if headers},
        )
    try:
        return apply_schema(raw_df, EXPORT_SCHEMAS[name])
    except SchemaError as error:
        raise SchemaError(f"{path}: {error}") from None


def read_raw_export(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read an export with its declared schema. A wrong column count raises an error that names the file.

    Feed columns are resolved by position because their names vary, even between files of the same export.
    Integration export columns are resolved by name because those exports contain extra columns.
    """
    path = get_export_path(source, name)
    if is_file(spark, path):
        return _apply_export_schema(spark.read.parquet(path), name, path)

    def read_group(layout: StructType, paths: list[str]) -> DataFrame:
        return _apply_export_schema(
            read_with_required_columns(
                lambda schema: spark.read.schema(schema).parquet(*paths), layout
            ),
            name,
            paths[0],
        )

    return union_all(
        read_group(*group)
        for group in group_paths_by_schema(
            spark, path, partial(_is_compatible_layout, name)
        ).items()
    )


def stream_raw_export(
    spark: SparkSession, source: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a feed's existing and newly arriving files, applying its declared schema by position.

    All files must match the schema of the existing files, or the declared schema if the folder is empty. A mismatch
    raises an error naming the file before its rows are committed. Only extra columns go undetected until a restart.
    """
    path = get_export_path(source, name)
    default_layouts = {EXPORT_SCHEMAS[name]: [path]}
    layouts = (
        group_paths_by_schema(spark, path, partial(_is_compatible_layout, name))
        if list_data_files(spark, path)
        else default_layouts
    )
    if len(layouts) > 1:
        examples = "; ".join(
            f"{paths[0]} has {layout.simpleString()}"
            for layout, paths in layouts.items()
        )
        raise SchemaError(
            f"the files of a stream must have the same headers, but {examples}"
        )
    # By default, Spark ignores files that are a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path has to be a folder; a glob may also match a single file.
    glob_pattern = get_export_path(source, "{" + name + "}")
    ((layout, paths),) = layouts.items()
    return _apply_export_schema(
        read_with_required_columns(
            lambda schema: reader.schema(schema).parquet(glob_pattern), layout
        ),
        name,
        paths[0],
    )


def load_merged_exports(spark: SparkSession, source: str) -> LazyTables:
    """Lazily load the raw, uncleaned rows for each staging table, with feeds unioned and tagged by source."""

    def load_table(table: str) -> DataFrame:
        entity = get_entity_name(table)
        if entity in INTEGRATION_COLUMN_MAPPINGS:
            return project_columns(
                read_raw_export(spark, source, entity),
                INTEGRATION_COLUMN_MAPPINGS[entity],
            )
        if exists(spark, get_export_path(source, f"raw_{entity}")):
            return read_raw_export(spark, source, f"raw_{entity}")
        feed_dfs = map_concurrently(
            spark,
            lambda feed: read_raw_export(spark, source, f"{feed}_{entity}"),
            FEEDS,
        )
        return union_sources(feed_dfs, FEED_COLUMN)

    return LazyTables(spark, STAGING_TABLES, load_table)
