"""Helpers for paths and small marker files on any Hadoop file system configured in Spark."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from quotelake.errors import StorageError


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that equivalent paths compare equal."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists. Storage errors raise rather than return False."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def count_files(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern, which must contain a wildcard."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return len(fs.globStatus(hadoop_path))


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's files and subfolders; empty if it doesn't exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def last_number(spark: SparkSession, path_of: Callable[[int], str]) -> int:
    """Find the highest file number without listing. Files must be numbered consecutively from 1."""
    number, step = 0, 1
    while step:
        if exists(spark, path_of(number + step)):
            number, step = number + step, step * 2
        else:
            step //= 2
    return number


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parents, unless it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def remove_temp_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a uniquely named folder that the caller created during this run."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it doesn't exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode(errors="replace")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def publish_file(spark: SparkSession, draft: str, path: str) -> None:
    """Atomically rename a staged file to its final path, which must not already exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_path(spark, draft)[1], hadoop_path
    ):
        raise StorageError(f"cannot create {path}; is another job writing here?")
