"""Scratch directories and file system helpers for the cluster's shared storage.

Intermediate results are written under `spark.checkpoint.dir`, never kept on executors, so losing an
executor costs only the tasks that it was running.
"""

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from pathlib import PurePath
from typing import Self
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from repurchase.errors import SettingsError
from repurchase.session import is_local_mode, session_settings


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise SettingsError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="repurchase-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a unique directory on shared storage that is deleted when the application exits."""
    scratch_dir = f"{get_shared_dir(spark)}/repurchase/{prefix}-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return scratch_dir


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to a scratch table and read it back, truncating lineage and giving the planner an accurate size."""
    return _materialize(df, create_scratch_dir(df.sparkSession, prefix))


class IntermediateTables:
    """A context manager that stores a job's intermediate tables and deletes them on exit.

    A table's shuffle files are cleaned up as soon as it is written, so a long job needs disk space for its largest
    step rather than for all steps together. Use the module-level `materialize` for results that outlive the block.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = create_scratch_dir(spark, prefix)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        file_system, path = _resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(path, True)

    def materialize(self, df: DataFrame, prefix: str) -> DataFrame:
        """Write `df` to an intermediate table and read it back."""
        with session_settings(
            self._spark,
            {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
        ):
            return _materialize(df, f"{self._folder}/{prefix}-{uuid.uuid4().hex}")


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI (scheme and absolute path) that Spark resolves `location` to."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def contains_path(parent_dir: str, location: str) -> bool:
    """Return whether `location` is `parent_dir` or is nested under it, comparing the paths lexically."""
    parent = urlparse(parent_dir)
    child = urlparse(location)
    is_subpath = PurePath(os.path.abspath(child.path)).is_relative_to(
        os.path.abspath(parent.path or "/")
    )
    return is_subpath and (parent.scheme or "file", parent.netloc) == (
        child.scheme or "file",
        child.netloc,
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def count(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return len(file_system.globStatus(path) or [])


def find_latest_committed_version(
    spark: SparkSession, base_dir: str, table: str
) -> int | None:
    """Return the highest version n for which `base_dir/n/table` has a _SUCCESS marker, or None if there is none."""
    markers = glob_paths(spark, f"{base_dir}/[0-9]*/{table}/_SUCCESS")
    return max((int(marker.split("/")[-3]) for marker in markers), default=None)


@contextmanager
def replacing_file(spark: SparkSession, location: str, content: bytes) -> Iterator[str]:
    """Write a small temporary file and yield its path for validation. Rename it to `location` if the block succeeds."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_location = f"{location}.{uuid.uuid4().hex}.draft"
    file_system, temp_path = _resolve_hadoop_path(spark, temp_location)
    try:
        with closing(file_system.create(temp_path)) as file:
            file.write(content)
        yield temp_location
        rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(
            file_system.getUri(), spark._jsc.hadoopConfiguration()
        )
        file_context.rename(temp_path, hadoop.Path(location), rename_options)
    finally:
        file_system.delete(temp_path, False)


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
