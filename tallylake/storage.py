"""Utilities for Hadoop-compatible file systems, and shared scratch storage for intermediate results."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"

_scratch_roots: dict[str, str] = {}


def unique_name(label: str) -> str:
    """Generate a name that is unique across runs and valid for both directories and catalog objects."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A session on a single machine may leave it unset and gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return absolute_path(spark, checkpoint_dir)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="tallylake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return absolute_path(spark, sc.getCheckpointDir())


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this process's scratch root in shared storage."""
    shared_dir = shared_folder(spark)
    scratch_root = _scratch_roots.setdefault(
        shared_dir, f"{shared_dir}/{unique_name('tallylake')}"
    )
    return f"{scratch_root}/{unique_name(label)}"


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directories. DataFrames that still read from them become invalid."""
    if scratch_root := _scratch_roots.pop(shared_folder(spark), None):
        file_system, hadoop_path = _resolve_hadoop_path(spark, scratch_root)
        file_system.delete(hadoop_path, True)


def materialize(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to shared storage and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark, label)
    rows.write.parquet(scratch_path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(scratch_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def has_data(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains anything besides markers and hidden files. Stops at the first match."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return False
    children = file_system.listStatusIterator(hadoop_path)
    while children.hasNext():
        if not children.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def writer_with_success_marker(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker on commit, even if markers are disabled on the cluster."""
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def list_completed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """List directories that match a glob pattern and have a ``_SUCCESS`` marker (see ``writer_with_success_marker``)."""
    return [
        marker.rsplit("/", 1)[0]
        for marker in glob_paths(spark, f"{pattern}/{SUCCESS_MARKER}")
    ]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.globStatus(hadoop_path)
    )
    # Fetching one joined string from the JVM is much faster than a Py4J round trip per path.
    return (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
        if paths
        else []
    )


def list_files_recursive(
    spark: SparkSession, folder: str
) -> Iterator[tuple[str, int, int]]:
    """Yield path, size and modification time (ms) for every file under ``folder``, including hidden and empty files."""
    file_system, root = _resolve_hadoop_path(spark, folder)
    pending_dirs = [root]
    while pending_dirs:
        children = file_system.listStatusIterator(pending_dirs.pop())
        while children.hasNext():
            status = children.next()
            if status.isDirectory():
                pending_dirs.append(status.getPath())
            else:
                yield status.getPath().toString(), status.getLen(), status.getModificationTime()


def ensure_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` if it is missing. Raises if the destination is unreachable or is not a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"Cannot reach or create {folder}")


class TrackedFolderWriter:
    """A Parquet writer that tracks its output directories so that cleanup deletes only what it wrote."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._written: set[str] = set()

    def write(self, rows: DataFrame, folder: str) -> None:
        """Write ``rows`` to ``folder``, which must not already exist."""
        writer_with_success_marker(rows).parquet(folder)
        self._written.add(folder)

    def release(self, folder: str) -> None:
        """Delete ``folder`` if this instance wrote it; otherwise do nothing."""
        if folder in self._written:
            file_system, hadoop_path = _resolve_hadoop_path(self._spark, folder)
            file_system.delete(hadoop_path, True)
            self._written.remove(folder)


class RollingCheckpoint:
    """Checkpoints loop state to shared storage after each iteration, retaining only the latest checkpoint."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._label = label
        self._folders = TrackedFolderWriter(spark)
        self._current = ""

    def save(self, state_df: DataFrame) -> DataFrame:
        """Checkpoint ``state_df`` and read it back. The previous checkpoint is deleted and can no longer be read."""
        checkpoint_path = new_scratch_path(self._spark, self._label)
        self._folders.write(state_df, checkpoint_path)
        self._folders.release(self._current)
        self._current = checkpoint_path
        return self._spark.read.schema(state_df.schema).parquet(checkpoint_path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
