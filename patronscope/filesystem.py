"""Small-file utilities for any file system Spark is configured for (HDFS, S3, local, ...)."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def build_glob_pattern(folder: str, names: Sequence[str]) -> str:
    """Build a glob pattern that matches exactly the given entries of ``folder``."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    return f"{escaped_folder}/{{{','.join(names)}}}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small file, failing if it already exists."""
    fs, target_path = _get_fs_and_path(spark, path)
    _, staging_path = _get_fs_and_path(spark, f"{path}.{uuid4().hex}.draft")
    stream = fs.create(staging_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(staging_path, target_path):
        raise FileExistsError(f"{path} was written by someone else")


@contextmanager
def replacing_folder(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a sibling staging path that replaces ``folder`` if the block succeeds.

    Existing content is never deleted. It is moved to ``<folder>.replaced-<id>`` and must be
    removed manually. On failure, only the staging folder is cleaned up.
    """
    fs, target_path = _get_fs_and_path(spark, folder)
    target_path, run_id = fs.makeQualified(target_path), uuid4().hex
    staging_path, backup_path = (
        target_path.suffix(f".{tag}-{run_id}") for tag in ("draft", "replaced")
    )
    try:
        yield staging_path.toString()
        target_existed = fs.exists(target_path)
        if target_existed and not fs.rename(target_path, backup_path):
            raise OSError(f"cannot set {folder} aside")
        if not fs.rename(staging_path, target_path):
            if target_existed:
                fs.rename(backup_path, target_path)
            raise OSError(f"cannot publish {folder}")
    finally:
        fs.delete(staging_path, True)


class TemporaryFolder:
    """A uniquely named temporary folder in ``parent``, deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._fs, self._location = _get_fs_and_path(spark, self.path)
        self._fs.mkdirs(self._location)
        self._fs.deleteOnExit(self._location)

    def release(self) -> None:
        """Delete the folder immediately."""
        self._fs.delete(self._location, True)
        self._fs.cancelDeleteOnExit(self._location)
