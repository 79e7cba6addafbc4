"""Intermediate tables, materialized to shared storage so that they survive executor loss."""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import TemporaryFolder, join_path

_application_folders: dict[str, TemporaryFolder] = {}
_application_folders_lock = threading.Lock()
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    app_id = spark.sparkContext.applicationId
    with _application_folders_lock:
        if app_id not in _application_folders:
            _application_folders[app_id] = TemporaryFolder(
                spark, _get_shared_folder(spark)
            )
        return _application_folders[app_id]


def scratch_path(spark: SparkSession) -> str:
    """An unused path in this application's own folder under `spark.checkpoint.dir`, which goes when it ends."""
    return join_path(
        (_scope_folder.get() or _get_application_folder(spark)).path, uuid4().hex
    )


def materialize(df: DataFrame, codec: str | None = None) -> DataFrame:
    """Write `df` to scratch storage and read it back to truncate lineage, freeze its rows and get size statistics."""
    path = scratch_path(df.sparkSession)
    df.write.parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables this thread materialized in the block, so streaming jobs don't accumulate them."""
    folder = TemporaryFolder(spark, _get_shared_folder(spark))
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()
