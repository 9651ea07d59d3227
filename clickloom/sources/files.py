"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can write to."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

# Compression codec for tables and intermediate data. Snappy, the default, compresses URLs and IDs much less.
COMPRESSION = "zstd"
_TEMP_SUFFIX = ".draft"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def make_directory(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the text last written to `path` by `write_text`, or None if there is none."""
    # Where rename is implemented as delete then move, a crash in between leaves only the complete temp file.
    for candidate in (path, path + _TEMP_SUFFIX):
        file_system, hadoop_path = _get_filesystem_and_path(spark, candidate)
        if file_system.exists(hadoop_path):
            with closing(file_system.open(hadoop_path)) as stream:
                return bytes(stream.readAllBytes()).decode()
    return None


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file via a temp file and rename, so readers see the old or new text, never a partial write."""
    file_system, temp_path = _get_filesystem_and_path(spark, path + _TEMP_SUFFIX)
    with closing(file_system.create(temp_path, True)) as stream:
        stream.write(text.encode())
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileUtil.rename(file_system, temp_path, hadoop.Path(path), options)


@contextmanager
def temporary_folder(
    spark: SparkSession,
    parent: str,
    is_needed: Callable[[str], bool] = lambda folder: False,
) -> Iterator[str]:
    """Yield a unique directory path under `parent` and delete it on exit, unless `is_needed` returns True for it."""
    folder = f"{parent}/{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    try:
        yield folder
    finally:
        if not is_needed(folder):
            file_system.delete(hadoop_path, True)
