"""File and directory operations for any Hadoop-compatible file system."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

# Matches the names that Spark's readers do not treat as hidden.
VISIBLE_GLOB = "[^_.]*"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Resolve ``path`` to a local path, or return None if it is in HDFS or an object store."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory ``path`` and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory in ``parent`` that is deleted on application exit."""
    path = posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in ``folder`` visible to Spark's readers; empty if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match the glob ``pattern``."""
    return [status.getPath().toString() for status in _glob(spark, folder, pattern)]


def get_last_path(spark: SparkSession, folder: str) -> str | None:
    """Return the lexicographically last visible path in ``folder``, or None if there is none."""
    statuses = _glob(spark, folder, VISIBLE_GLOB)
    return statuses[-1].getPath().toString() if len(statuses) else None


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files under ``folder``, or 0 if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file. The file must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def set_modification_time(spark: SparkSession, path: str, epoch_seconds: int) -> None:
    """Set a file's modification time. Raise OSError if it has no effect, as on object stores."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.setTimes(hadoop_path, epoch_seconds * 1000, -1)
    if fs.getFileStatus(hadoop_path).getModificationTime() != epoch_seconds * 1000:
        raise OSError(f"the file system of {path} does not let files be dated")


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new hidden staging path under ``parent``. Unpublished data is deleted on exit."""
    staging_dir = posixpath.join(parent, f"_staging-{uuid.uuid4().hex}")
    try:
        yield f"{staging_dir}/rows"
    finally:
        delete_owned_path(spark, staging_dir)


def delete_owned_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory. Only use on paths that this process created."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def publish(spark: SparkSession, staged: str, target: str) -> None:
    """Move a fully written file or directory to the new path ``target`` with a single rename."""
    fs, source = _get_fs_and_path(spark, staged)
    _, destination = _get_fs_and_path(spark, target)
    if fs.exists(destination):
        raise FileExistsError(f"{target} is already published")
    make_folder(spark, posixpath.dirname(target))
    if not fs.rename(source, destination):
        raise OSError(f"could not publish {staged} as {target}")
