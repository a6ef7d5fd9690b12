"""Hadoop FileSystem helpers for folders and marker files on HDFS, object stores or local disk."""

import re
import uuid
from datetime import date

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def entry_names(spark: SparkSession, path: str) -> list[str]:
    """Return a folder's sorted entry names, a file's own name, or `[]` for a missing path."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    # Fetch the listing from the JVM as one string; a Py4J call per entry is slow on large folders.
    jvm_paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    paths = spark._jvm.scala.Predef.genericWrapArray(jvm_paths).mkString("\n")
    return sorted(path.rpartition("/")[2] for path in paths.split("\n") if path)


def list_daily_folders(spark: SparkSession, path: str) -> dict[date, str]:
    """Return the paths of the entries with an ISO date in their name, keyed by that date."""
    matches = (re.search(r"\d{4}-\d\d-\d\d", name) for name in entry_names(spark, path))
    return {
        date.fromisoformat(match[0]): f"{path}/{match.string}"
        for match in matches
        if match
    }


def has_data(spark: SparkSession, path: str) -> bool:
    """Check whether the path is a file, or a folder with an entry Spark's readers don't skip."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return False
    entries = file_system.listStatusIterator(hadoop_path)
    while entries.hasNext():
        if not entries.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def total_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def paths_overlap(spark: SparkSession, first: str, second: str) -> bool:
    """Check whether two paths are equal or one is nested under the other."""
    a, b = (
        file_system.makeQualified(hadoop_path).toString().rstrip("/") + "/"
        for file_system, hadoop_path in (
            _get_fs_and_path(spark, first),
            _get_fs_and_path(spark, second),
        )
    )
    return a.startswith(b) or b.startswith(a)


def create_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted on application exit. `parent` is kept."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def create_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file. It is empty, so readers can never see a partial write."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder without overwriting. Raise OSError if the target exists."""
    (file_system, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def set_modification_time(spark: SparkSession, path: str, epoch_seconds: int) -> None:
    """Set a file's modification time. Raise OSError if it is ignored, as on some object stores."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.setTimes(hadoop_path, epoch_seconds * 1000, -1)
    if (
        file_system.getFileStatus(hadoop_path).getModificationTime()
        != epoch_seconds * 1000
    ):
        raise OSError(f"the file system of {path} can't set modification times")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
