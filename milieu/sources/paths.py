"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not expose."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


def _hadoop_path(spark: SparkSession, path):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory. The path must exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, including the file system scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def uri_to_path(spark: SparkSession, uri: str) -> str:
    """Convert a file URI reported by Spark to a path."""
    return _hadoop_path(spark, spark._jvm.java.net.URI(uri)).toString()


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """List a directory's entries, skipping markers and hidden files; empty if there is no directory."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.isDirectory(hadoop_path):
        return []
    # Fetch the listing from the JVM as a single string to avoid a Py4J round trip per entry.
    children = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(children).mkString("\0")
    names = (child.rpartition("/")[2] for child in listing.split("\0"))
    return [name for name in names if name and not name.startswith(("_", "."))]


def count_files(spark: SparkSession, path: str) -> int:
    """Count the files in a directory recursively, including marker files."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getFileCount()


def version(spark: SparkSession, path: str) -> str:
    """Return a fingerprint: size and mtime for a file, total size and file count for a directory."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return "absent"
    status = file_system.getFileStatus(hadoop_path)
    if status.isFile():
        return f"{status.getLen()}-bytes-at-{status.getModificationTime()}"
    summary = file_system.getContentSummary(hadoop_path)
    return f"{summary.getLength()}-bytes-in-{summary.getFileCount()}-files"


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, creating parent directories. ``new_path`` must not exist."""
    file_system, source = _get_filesystem_and_path(spark, path)
    _, target = _get_filesystem_and_path(spark, new_path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(f"Cannot move {path} to {new_path}.")


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a small marker file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a marker file, or None if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
