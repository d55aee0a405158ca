"""Lightweight file operations on any Spark-accessible storage, using the Hadoop FileSystem API.

Intended for metadata only: listings, marker files and header lines. Bulk data I/O uses Spark jobs.
"""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    """A file or directory in a listing."""

    name: str
    path: str
    is_folder: bool


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def find_existing_paths(
    spark: SparkSession, directory: str, names: Sequence[str]
) -> list[str]:
    """Return the paths of the `names` that exist in a directory, without listing it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    return [
        f"{directory}/{name}"
        for name in names
        if fs.exists(hadoop_path.suffix(f"/{name}"))
    ]


def is_hidden(path: str) -> bool:
    """Return whether Spark's readers skip a file or directory because of its name."""
    return path.rpartition("/")[2].startswith(("_", "."))


def list_folder(
    spark: SparkSession, path: str, with_hidden: bool = False
) -> list[FileEntry]:
    """Return a directory's entries sorted by name, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    entries = []
    for status in fs.listStatus(hadoop_path):
        entry_path = status.getPath().toString()
        name = entry_path.rpartition("/")[2]
        if with_hidden or not is_hidden(name):
            entries.append(FileEntry(name, entry_path, status.isDirectory()))
    return sorted(entries, key=lambda entry: entry.name)


def first_line(spark: SparkSession, path: str) -> str:
    """Return the first line of a UTF-8 file, or an empty string if the file is empty."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream_reader = _get_java_class(spark, "java.io.InputStreamReader")(
        fs.open(hadoop_path), "UTF-8"
    )
    reader = _get_java_class(spark, "java.io.BufferedReader")(stream_reader)
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def publish(spark: SparkSession, staged_path: str, target_path: str) -> None:
    """Rename a staged file or directory to its target path, which must not already exist."""
    fs, source = _get_filesystem_and_path(spark, staged_path)
    _, destination = _get_filesystem_and_path(spark, target_path)
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"Could not publish {staged_path} as {target_path}")


def publish_with_overwrite(
    spark: SparkSession, staged_path: str, target_path: str
) -> None:
    """Rename a staged file to its target path, overwriting any existing file."""
    fs, source = _get_filesystem_and_path(spark, staged_path)
    _, destination = _get_filesystem_and_path(spark, target_path)
    fs.mkdirs(destination.getParent())
    rename_enum = _get_java_class(spark, "org.apache.hadoop.fs.Options$Rename")
    rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    rename_options[0] = rename_enum.OVERWRITE
    file_context = _get_java_class(
        spark, "org.apache.hadoop.fs.FileContext"
    ).getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(source, destination, rename_options)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def to_spark_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to the URI format used by Spark's `_metadata.file_path` column."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    qualified_path = fs.makeQualified(hadoop_path).toString()
    return (
        _get_java_class(spark, "org.apache.hadoop.fs.Path")(qualified_path)
        .toUri()
        .toString()
    )


def to_portable_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to an absolute, percent-encoded URI that non-Hadoop libraries can open."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    scheme = re.sub(r"^s3[an]$", "s3", uri.getScheme())
    return f"{scheme}://{uri.getAuthority() or ''}{quote(uri.getPath())}"


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_java_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)
