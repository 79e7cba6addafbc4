"""File system helpers built on the Hadoop FileSystem API, so that paths resolve as they do in Spark."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64


def join_path(folder: str, *segments: str) -> str:
    """Join path segments onto a folder path."""
    return "/".join([str(folder).rstrip("/"), *segments])


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file rather than a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that it resolves to the same location in later runs."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes, or 0 if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def compute_files_fingerprint(spark: SparkSession, glob_pattern: str) -> int | None:
    """Hash the path, size and modification time of every file at or under a glob, without opening the files."""
    files_df = spark.read.load(glob_pattern, "binaryFile", recursiveFileLookup=True)
    return files_df.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]


class PendingFolder:
    """A hidden, uniquely named folder next to the target. Spark readers ignore it until it is committed."""

    def __init__(self, spark: SparkSession, target: str):
        parent, _, name = qualify_path(spark, target).rpartition("/")
        self.path = join_path(parent, f"_pending-{name}-{uuid4().hex}")
        self._system, self._own = _resolve_hadoop_path(spark, self.path)
        self._target = _resolve_hadoop_path(spark, target)[1]

    def commit(self) -> None:
        """Move the folder to the target path in a single rename. The target must not already exist."""
        if self._system.exists(self._target) or not self._system.rename(
            self._own, self._target
        ):
            raise OSError(f"could not rename {self.path} to {self._target}")


class TemporaryFolder:
    """A new, uniquely named folder that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = join_path(parent, f"tallyhouse-{uuid4().hex}")
        self._system, self._own = _resolve_hadoop_path(spark, self.path)
        if self._system.exists(self._own) or not self._system.mkdirs(self._own):
            raise OSError(f"could not create a new folder at {self.path}")
        self._system.deleteOnExit(self._own)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._system.delete(self._own, True)
        self._system.cancelDeleteOnExit(self._own)
