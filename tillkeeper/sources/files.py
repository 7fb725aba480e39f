"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def get_fingerprint(spark: SparkSession, location: str) -> str:
    """Return a fingerprint that changes when files at `location` are added, removed or rewritten."""
    fs, path = _get_fs_and_path(spark, location)
    summary = fs.getContentSummary(path)
    modification_time = fs.getFileStatus(path).getModificationTime()
    return (
        f"{location} {summary.getFileCount()} {summary.getLength()} {modification_time}"
    )


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a text file atomically, without overwriting an existing file.

    The existence check and rename are a single atomic operation only on HDFS. On local file
    systems and object stores, two concurrent writers can both succeed.
    """
    fs, path = _get_fs_and_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(location)


class TempFolder:
    """A uniquely named temporary directory under `parent`, deleted on application exit or earlier.

    These are the only directories that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.location = f"{parent.rstrip('/')}/tillkeeper-{uuid.uuid4().hex}"
        self._system, self._path = _get_fs_and_path(spark, self.location)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory immediately instead of on application exit."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
