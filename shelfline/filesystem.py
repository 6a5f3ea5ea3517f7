"""Hadoop FileSystem helpers for any storage that the session can access (HDFS, S3, local)."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession

COMPLETE_MARKER = "complete"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return the sorted entry names starting with ``prefix``; empty if the folder is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name.startswith(prefix))


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Resolve an existing path to its fully qualified URI on the underlying file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.resolvePath(hadoop_path).toUri().toString()


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {folder}")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"cannot rename {source} to {target}")


def write_marker(spark: SparkSession, folder: str, marker: str) -> None:
    """Atomically create a marker in a folder. Spark's readers ignore it."""
    make_folder(spark, f"{folder}/_{marker}")


def has_marker(spark: SparkSession, folder: str, marker: str) -> bool:
    """Return whether :func:`write_marker` has created the given marker in the folder."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/_{marker}")
    return fs.exists(hadoop_path)


def write_metadata(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write a small metadata file to a folder. Spark's readers ignore it."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/_{name}")
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_metadata(spark: SparkSession, folder: str, name: str) -> str:
    """Read the text stored by :func:`write_metadata`."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/_{name}")
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


class ManagedFolder:
    """A new, randomly named folder. This is the only kind of path that this module can delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        self.path = f"{parent}/{prefix}{uuid.uuid4().hex}"
        make_folder(spark, self.path)
        self._system, self._location = _get_fs_and_path(spark, self.path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._location, True)
