"""Spark session setup and configuration tuned for these jobs. The jobs also run on any other session."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock
from typing import NamedTuple

from pyspark.sql import SparkSession


class NumericSetting(NamedTuple):
    """An integer setting that can be overridden in the session configuration."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the configured value, or the default if it is unset."""
        return int(spark.conf.get(self.name, str(self.default)))


# Keys at or below this row count are never worth splitting as hot keys.
MIN_HOT_KEY_ROWS = NumericSetting("spark.tallyhouse.minHotKeyRows", 10_000)
# Below this size, processing a table directly is cheaper than materializing it or detecting hot keys.
TINY_TABLE_BYTES = NumericSetting("spark.tallyhouse.tinyTableBytes", 1 << 20)
# Target on-disk input size per sort or aggregation task. The data is roughly 20 times larger in memory.
TASK_BYTES = NumericSetting("spark.tallyhouse.taskBytes", 8 << 20)

LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    # Export files compress well, so even small ones are worth splitting across the cores.
    "spark.sql.files.openCostInBytes": "512k",
    # The three feeds run the same cleaning code; let them share one compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time taken to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_default_ref_counts_lock = Lock()


def create_local_session(
    cores: int, driver_memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local Spark session with one shuffle partition per core."""
    resource_settings = {
        "spark.driver.memory": driver_memory,
        "spark.sql.shuffle.partitions": str(cores),
    }
    builder = SparkSession.builder.appName("tallyhouse").master(f"local[{cores}]")
    return builder.config(
        map={**LOCAL_SETTINGS, **resource_settings, **(settings or {})}
    ).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before any adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def changed_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Apply a default to an unset session setting until the last concurrent context using it exits."""
    key = spark, name
    with _default_ref_counts_lock:
        if (
            uses_default := key in _default_ref_counts
            or spark.conf.get(name, None) is None
        ):
            spark.conf.set(name, value)
            _default_ref_counts[key] += 1
    try:
        yield
    finally:
        if uses_default:
            with _default_ref_counts_lock:
                _default_ref_counts[key] -= 1
                if not _default_ref_counts[key]:
                    del _default_ref_counts[key]
                    spark.conf.unset(name)
